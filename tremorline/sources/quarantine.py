"""Quarantine tables that store rejected input records and their rejection reasons for review."""

from pyspark.sql import DataFrame, SparkSession

from tremorline.sources.versioned import VersionedTable


def write_quarantine(rejected_df: DataFrame, path: str) -> None:
    """Write a run's rejected records as a new table version, retaining earlier versions."""
    VersionedTable(rejected_df.sparkSession, path).replace(rejected_df)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the records quarantined by the latest run."""
    return VersionedTable(spark, path).read()
