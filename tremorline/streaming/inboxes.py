"""Streaming sources for landing folders and feed heartbeats."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tremorline.sources.archive import with_archive_month
from tremorline.sources.folders import Folder


def read_table_stream(
    spark: SparkSession, inbox: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream incoming Parquet files, oldest first, with up to ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(inbox)


def watch_archive(spark: SparkSession, root: str) -> DataFrame:
    """Stream incoming files of the monthly archive as ``(archive_month, json_line)`` rows."""
    return with_archive_month(spark.readStream.text(f"{root}/[0-9]*", lineSep="\n"))


def read_heartbeat_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the ``complete_until`` timestamps written by :func:`send_heartbeat`."""
    Folder(spark, inbox).create()
    return read_table_stream(spark, inbox, "complete_until timestamp")


def send_heartbeat(spark: SparkSession, inbox: str, complete_until: datetime) -> None:
    """Mark the feed complete up to ``complete_until``. Older rows that arrive afterwards are late.

    The watermark only advances with new data, so a job does not emit its final windows or unmatched
    rows while its feed is idle. A heartbeat advances the watermark to flush them.
    """
    heartbeat_df = spark.range(1, numPartitions=1).select(
        lit(complete_until).alias("complete_until")
    )
    with (
        Folder(spark, inbox) / f"heartbeat-{uuid.uuid4().hex}"
    ).publishing() as staging:
        heartbeat_df.write.parquet(staging.path)


def with_heartbeats(
    df: DataFrame, heartbeats_df: DataFrame, event_time_col: str, **fill_values: object
) -> DataFrame:
    """Union a stream with heartbeat rows, flagged by ``is_heartbeat``.

    Heartbeat rows carry their timestamp in ``event_time_col``, plus any ``fill_values``.
    """
    dtypes = dict(df.dtypes)
    heartbeat_rows_df = heartbeats_df.select(
        col("complete_until").alias(event_time_col),
        lit(True).alias("is_heartbeat"),
        *(
            lit(value).cast(dtypes[name]).alias(name)
            for name, value in fill_values.items()
        ),
    )
    return df.withColumn("is_heartbeat", lit(False)).unionByName(
        heartbeat_rows_df, allowMissingColumns=True
    )
