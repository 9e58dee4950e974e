"""Bucketed intermediate tables that preserve partitioning by a key.

Checkpoints lose their partitioning metadata, so Spark reshuffles them for every join or
aggregation. Bucketed tables retain it, so an iterative job only shuffles its rows once.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorline.runtime import checkpointed, scratch_folder
from tremorline.sources.folders import Folder

# Each task sorts one bucket, and this many narrow rows fit in task memory.
_ROWS_PER_BUCKET = 500_000


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets by ``key``. A count of 0 falls back to plain checkpoints."""

    key: str
    count: int
    folder: str
    cleanup: ExitStack

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by key into one partition per bucket."""
        return rows.repartition(self.count, self.key) if self.count else rows

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the shared folder.

        The input should be repartitioned with :meth:`deal` or derived from stored tables.
        """
        if not self.count:
            return checkpointed(rows)
        spark = rows.sparkSession
        name = f"tremorline_scratch_{uuid.uuid4().hex}"
        writer = rows.write.bucketBy(self.count, self.key).sortBy(self.key)
        writer.saveAsTable(
            name, "parquet", path=f"{self.folder}/{name}", compression="zstd"
        )
        self.cleanup.callback(spark.sql, f"DROP TABLE {name}")
        return spark.table(name)


@contextmanager
def buckets_for(rows: DataFrame, key: str, most_per_key: int) -> Iterator[BucketSpec]:
    """Yield a :class:`BucketSpec` sized for ``rows`` and drop its tables on exit.

    Skewed buckets cannot be split, so bucketing is disabled if a key exceeds ``most_per_key`` rows.
    """
    spark = rows.sparkSession
    total_rows, max_key_rows = (
        rows.groupBy(key).count().agg(F.sum("count"), F.max("count")).first()
    )
    cores = spark.sparkContext.defaultParallelism
    n_buckets = (
        cores * math.ceil(total_rows / _ROWS_PER_BUCKET / cores)
        if total_rows and max_key_rows <= most_per_key
        else 0
    )
    with scratch_folder(spark) as folder, ExitStack() as cleanup:
        yield BucketSpec(key, n_buckets, Folder(spark, folder).qualified, cleanup)
