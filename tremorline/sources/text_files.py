"""Read and write folders of small text files, such as pick files or single-event JSON documents.

Files are listed and read on the executors. Spark's built-in file sources would hold the entire
file listing on the driver and silently skip empty files.
"""

import math
import re
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, regexp_replace, url_decode

from tremorline.runtime import checkpointed, get_shuffle_partition_count
from tremorline.sources.folders import Folder

# Marker file written by `write_text_files` to indicate that file names are percent-encoded.
_ESCAPED_NAMES_MARKER = "_ESCAPED_NAMES"
_FILES_PER_FOLDER = 500
_MAX_NAME_LENGTH = 200

# Target bytes per task, and the estimated cost of opening a file (equivalent to reading 16 kB).
_TASK_BYTES, _OPENING_BYTES = 2**27, 2**14
_FILES_PER_BATCH = 1000


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read files, including empty ones, as ``(file_path, file_text, modified_at)``.

    ``file_path`` is relative to ``path``. Names that start with ``_`` or ``.`` are skipped.
    """
    folder = Folder(spark, path)
    return read_listed_files(list_files(folder), folder)


def list_files(folder: Folder) -> DataFrame:
    """Recursively list non-hidden files as ``(file_path, size, modified_at)`` rows.

    The tree is traversed breadth-first, and each folder is listed once by a single task.
    """
    if not folder.exists():
        raise FileNotFoundError(folder.path)
    # Start from an RDD because it has no size estimate. Otherwise Spark would estimate the listing
    # and everything derived from it at one row, and broadcast them in joins.
    pending_df = folder.spark.createDataFrame(
        folder.spark.sparkContext.parallelize([("",)], 1), "file_path string"
    )
    list_entries = partial(_list_folders, address=folder.qualified)
    level_dfs = []
    while True:
        entries_df = pending_df.mapInArrow(
            list_entries, "file_path string, size bigint, modified_at timestamp"
        )
        level_dfs.append(checkpointed(entries_df))
        subfolders_df = level_dfs[-1].filter(col("size").isNull()).select("file_path")
        if subfolders_df.isEmpty():
            return reduce(DataFrame.union, level_dfs).filter(col("size").isNotNull())
        pending_df = subfolders_df.repartition(
            get_shuffle_partition_count(folder.spark), "file_path"
        )


def read_listed_files(listing_df: DataFrame, folder: Folder) -> DataFrame:
    """Read files from :func:`list_files` as UTF-8 into ``(file_path, file_text, modified_at)``."""
    cost_bytes = listing_df.agg(F.sum(col("size") + _OPENING_BYTES)).first()[0] or 0
    num_tasks = max(
        folder.spark.sparkContext.defaultParallelism,
        math.ceil(cost_bytes / _TASK_BYTES),
    )
    files_df = (
        listing_df.select("file_path", "modified_at")
        .repartition(num_tasks, "file_path")
        .mapInArrow(
            partial(_read_files, address=folder.qualified),
            "file_path string, modified_at timestamp, content binary",
        )
    )
    path_col = col("file_path")
    if (folder / _ESCAPED_NAMES_MARKER).exists():
        path_col = url_decode(regexp_replace(path_col, r"^\d+/file-|/|\.txt$", ""))
    text_col = make_valid_utf8(col("content").cast("string"))
    return files_df.select(
        path_col.alias("file_path"), text_col.alias("file_text"), "modified_at"
    )


def write_text_files(files_df: DataFrame, text_column: str, path: str) -> None:
    """Write ``text_column`` to a new folder as one file per row, named after ``file_path``.

    Files are written on the executors. Paths come from the data, so they are escaped to prevent
    path traversal, hidden files and name collisions. :func:`read_text_files` decodes them.
    """
    num_folders = files_df.count() // _FILES_PER_FOLDER + 1
    with Folder(files_df.sparkSession, path).publishing() as staging:
        staging.write_note(
            _ESCAPED_NAMES_MARKER, "File names in this folder are percent-encoded.\n"
        )
        staging_uri = staging.qualified

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = open_file_system(staging_uri)
            created_dirs = set()
            for batch in batches:
                for file_path, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                    target_path = f"{root}/{_escape_path(file_path, num_folders)}"
                    parent_dir = target_path.rpartition("/")[0]
                    if parent_dir not in created_dirs:
                        file_system.create_dir(parent_dir)
                        created_dirs.add(parent_dir)
                    with file_system.open_output_stream(target_path) as stream:
                        stream.write(text)
            yield from ()

        content_df = files_df.select("file_path", col(text_column).cast("binary"))
        content_df.mapInArrow(write_partition, "file_path string").write.format(
            "noop"
        ).mode("append").save()


def open_file_system(address: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and path, for use on executors."""
    scheme, host, path = re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", address).groups("")
    scheme = "s3" if scheme == "s3a" else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}://{host}{quote(path)}")


def _escape_path(file_path: str, num_folders: int) -> str:
    name = "file-" + quote(file_path, safe="").replace(".", "%2E").replace("_", "%5F")
    segments = [
        name[i : i + _MAX_NAME_LENGTH] for i in range(0, len(name), _MAX_NAME_LENGTH)
    ]
    return "/".join([str(zlib.crc32(name.encode()) % num_folders), *segments]) + ".txt"


def _list_folders(
    batches: Iterator[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    """List each folder's non-hidden entries. Subfolders have a trailing slash and a null size."""
    file_system, root = open_file_system(address)
    entries = (
        {
            "file_path": parent_dir + entry.base_name + ("" if entry.is_file else "/"),
            "size": entry.size if entry.is_file else None,
            "modified_at": entry.mtime,
        }
        for batch in batches
        for parent_dir in batch["file_path"].to_pylist()
        for entry in file_system.get_file_info(
            arrow_fs.FileSelector(f"{root}/{parent_dir}")
        )
        if not entry.base_name.startswith(("_", "."))
    )
    schema = pa.schema(
        {
            "file_path": pa.string(),
            "size": pa.int64(),
            "modified_at": pa.timestamp("us", "UTC"),
        }
    )
    for rows in batched(entries, _FILES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _read_files(
    batches: Iterator[pa.RecordBatch], address: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_file_system(address)

    def read_bytes(file_path: str) -> bytes:
        with file_system.open_input_file(f"{root}/{file_path}") as stream:
            return stream.read()

    for batch in batches:
        for offset in range(0, len(batch), _FILES_PER_BATCH):
            chunk = batch.slice(offset, _FILES_PER_BATCH)
            contents = [
                read_bytes(file_path) for file_path in chunk["file_path"].to_pylist()
            ]
            yield chunk.append_column("content", pa.array(contents, pa.binary()))
