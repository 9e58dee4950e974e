"""Corpus table loading, document row keys, and staging of intermediate tables in shared storage."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, struct, xxhash64

from tremorline.operators.joins import join_lookup
from tremorline.runtime import scratch_folder

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key() -> Column:
    """Return the composite key that identifies and orders documents: ``doc_id``, then a text hash.

    Unlike a bare ID, this struct still matches in joins when the ID is null. Null IDs sort first.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``row_key, row``, nesting each row in a struct to avoid column name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def join_by_row_key(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join to a narrow lookup table with one row per ``row_key``, handling skew from duplicates."""
    salted = df.withColumn("read_in", spark_partition_id())
    return join_lookup(salted, lookup, "row_key", how, spread_by="read_in").drop(
        "read_in"
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materialises a DataFrame as a Parquet table and reads it back.

    Tables are written to shared storage, so they survive executor loss, and are deleted when the
    context exits. A step's shuffle files are released as soon as its table is written.
    """
    table_ids = count()

    def stage(df: DataFrame) -> DataFrame:
        path = f"{staging_dir}/{next(table_ids)}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_folder(spark) as staging_dir:
            yield stage
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
