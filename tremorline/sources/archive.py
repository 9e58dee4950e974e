"""The monthly archive: JSON Lines files of event documents in ``<root>/<yyyyMM01>/``.

On a file system, a month is committed by an atomic rename. Object stores can only rename by
copying, so months are written in place: a marker file records that the write has started, each
attempt writes to its own subfolder, and a commit marker names the successful attempt. Readers
ignore uncommitted months.
For a month synced to an object store, the latest manifest lists its files; see :mod:`.manifests`.
"""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, replace, substring_index

from tremorline import schemas
from tremorline.sources.folders import Folder
from tremorline.sources.manifests import current_manifest

_BEGUN, _COMMITTED = "_BEGUN", "_COMMITTED"


def list_months(spark: SparkSession, root: str) -> list[int]:
    """Return the archive's committed months in ascending order."""
    return sorted(_list_paths_by_month(Folder(spark, root), None))


def read_archive(
    spark: SparkSession, root: str, months: Iterable[int] | None = None
) -> DataFrame:
    """Read raw ``(archive_month, json_line)`` rows for the given months, or all by default.

    Other months are pruned before their files are listed, and missing months are ignored.
    """
    paths = [
        path
        for month_paths in _list_paths_by_month(Folder(spark, root), months).values()
        for path in month_paths
    ]
    if not paths:
        return spark.createDataFrame([], schemas.ARCHIVE_LINE_SCHEMA)
    return with_archive_month(spark.read.text(paths, lineSep="\n"))


def with_archive_month(lines: DataFrame) -> DataFrame:
    """Derive ``archive_month`` from the file path in a batch or streaming archive text scan."""
    suffixes = (substring_index("_metadata.file_path", "/", -depth) for depth in (2, 3))
    month = coalesce(
        *(substring_index(path, "/", 1).try_cast("int") for path in suffixes)
    )
    return lines.select(month.alias("archive_month"), col("value").alias("json_line"))


def begin_month(folder: Folder) -> None:
    """Hide a new month from readers until it is committed. Existing months are unaffected."""
    if not folder.names() and not (folder / _BEGUN).exists():
        folder.write_note(_BEGUN, "")


def write_month(
    lines: DataFrame, root: str, month: int, compression: str = "none"
) -> None:
    """Atomically add one month of ``json_line`` rows to the archive."""
    folder = Folder(lines.sparkSession, root) / month
    writer = lines.select("json_line").write
    if folder.in_object_store:
        if _list_committed_paths(folder):
            raise FileExistsError(folder.path)
        begin_month(folder)
        attempt = f"attempt-{uuid.uuid4().hex}"
        writer.text((folder / attempt).path, compression=compression)
        folder.write_note(_COMMITTED, attempt)
        return
    with folder.publishing() as staging:
        writer.text(staging.path, compression=compression)
        for name in staging.names():
            (staging / name).move_to(staging / name.replace(".txt", ".json"))


def write_archive(lines: DataFrame, root: str) -> None:
    """Write ``(archive_month, json_line)`` rows to a new archive, one line per row."""
    # A line feed would split the record. Use a carriage return, which JSON treats identically.
    single_line = replace("json_line", lit("\n"), lit("\r")).alias("json_line")
    with Folder(lines.sparkSession, root).publishing() as staging:
        writer = lines.select("archive_month", single_line).write.partitionBy(
            "archive_month"
        )
        writer.text(staging.path)
        for name in staging.names():
            (staging / name).move_to(staging / name.removeprefix("archive_month="))


def _list_paths_by_month(
    root: Folder, months: Iterable[int] | None
) -> dict[int, list[str]]:
    if not root.exists():
        raise FileNotFoundError(f"no archive at {root.path}")
    available = {int(name) for name in root.names() if re.fullmatch(r"-?[0-9]+", name)}
    selected = sorted(available if months is None else available.intersection(months))
    return {
        month: paths
        for month in selected
        if (paths := _list_committed_paths(root / month))
    }


def _list_committed_paths(folder: Folder) -> list[str]:
    """Return a month's file or folder paths, or an empty list if it is not committed."""
    if manifest := current_manifest(folder):
        return [(folder / name).path for name in manifest.objects]
    if not (folder / _BEGUN).exists():
        return [folder.path] if folder.exists() else []
    return (
        [(folder / folder.read_note(_COMMITTED)).path]
        if (folder / _COMMITTED).exists()
        else []
    )
