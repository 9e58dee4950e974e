"""Read and write event document collections stored outside the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorline.sources.text_files import read_text_files
from tremorline.sources.versioned import VersionedTable


def write_documents(documents_df: DataFrame, path: str) -> None:
    """Write ``documents_df`` to ``path``, replacing the existing collection.

    Documents are stored as JSON Lines, one per line. Writing one file per event would overload the
    file system with small files even at modest data volumes.
    """
    VersionedTable(documents_df.sparkSession, path, file_format="json").replace(
        documents_df
    )


def write_document_lines(lines_df: DataFrame, path: str) -> None:
    """Like :func:`write_documents`, for documents already serialized in a ``json_line`` column."""
    VersionedTable(lines_df.sparkSession, path, file_format="text").replace(
        lines_df.select("json_line")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a collection as one ``(file_path, json_text)`` row per document.

    ``path`` is either the output of :func:`write_documents` or a tree of single-document files.
    """
    table = VersionedTable(spark, path)
    if not table.version():
        return read_text_files(spark, path).select(
            "file_path", col("file_text").alias("json_text")
        )
    lines_df = spark.read.text(table.current_folders(), lineSep="\n")
    return lines_df.select("_metadata.file_path", col("value").alias("json_text"))
