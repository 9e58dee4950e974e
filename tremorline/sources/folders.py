"""Folder operations on any Hadoop-compatible file system.

Output is published atomically by writing to a hidden staging folder and then renaming it. This
module only deletes paths that it created.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

# Hadoop URI schemes of object stores, where renaming a folder copies all of its contents.
OBJECT_STORES = ("s3", "s3a", "gs", "wasb", "wasbs", "oss")


class Folder:
    """A path on a Hadoop-compatible file system. The path may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: object) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path or "/")

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The fully qualified URI, such as ``hdfs://host/data``."""
        return self._files.makeQualified(self._location).toString()

    @property
    def absolute(self) -> str:
        """The absolute path within its file system, such as ``/data``."""
        return self._files.makeQualified(self._location).toUri().getPath()

    @property
    def in_object_store(self) -> bool:
        """Whether the path is in an object store, where renames are expensive and not atomic."""
        return self.qualified.partition(":")[0] in OBJECT_STORES

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        return [name for name in self._entries() if not name.startswith(("_", "."))]

    def notes(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with ``prefix``, including hidden ones."""
        return [name for name in self._entries() if name.startswith(prefix)]

    def _entries(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._location).getLength()

    def write_note(self, name: str, text: str) -> None:
        """Write a small text file in this folder, failing if the file already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Read a small text file in this folder."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def date_in_name_order(self) -> None:
        """Set the mtimes of non-hidden entries one second apart in name order, ending now."""
        now_ms = int(time.time() * 1000)
        for age_s, name in enumerate(reversed(self.names())):
            self._files.setTimes((self / name)._location, now_ms - 1000 * age_s, -1)

    def move_to(self, target: Folder) -> None:
        """Rename this folder or file to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named temporary subfolder and delete it on exit."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.create()
        try:
            yield temp_dir
        finally:
            temp_dir._files.delete(temp_dir._location, True)

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield an unused staging path and rename it to this folder if the block succeeds."""
        if self.exists():
            raise FileExistsError(self.path)
        parent_dir = Folder(self.spark, self.qualified.rpartition("/")[0])
        with parent_dir.temporary_child("_staging") as staging:
            yield staging / "content"
            (staging / "content").move_to(self)
