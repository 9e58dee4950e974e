"""Seeded sampling that is deterministic regardless of input partitioning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, row_number, shiftright

from tremorline.functions.randomness import DEFAULT_SEED, random_bits, uniform
from tremorline.operators.joins import join_lookup
from tremorline.operators.keyed import number_copies
from tremorline.runtime import checkpointed

_BUCKET_BITS = 14


def sample_exact_share(
    df: DataFrame, group_col: str, percent: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``percent`` of each group's rows without replacement, rounding half to even.

    Each row gets a seeded hash and the lowest hashes are selected. Hashes are counted per bucket,
    so buckets beyond the sample size are pruned and rows are ranked per bucket, not per group.
    """
    hashed = number_copies(df).withColumn(
        "_ticket", random_bits(seed, "exact sample", *df.columns, "copy_no")
    )
    hashed = hashed.withColumn("_bucket", shiftright("_ticket", 64 - _BUCKET_BITS))
    group_window = Window.partitionBy(group_col)
    sample_size = bround(F.sum("count").over(group_window) * percent / 100)
    n_preceding = F.sum("count").over(group_window.orderBy("_bucket")) - col("count")
    bucket_quotas = checkpointed(
        hashed.groupBy(group_col, "_bucket")
        .count()
        .select(group_col, "_bucket", (sample_size - n_preceding).alias("_places"))
        .filter(col("_places") > 0)
    )
    bucket_window = Window.partitionBy(group_col, "_bucket").orderBy(
        "_ticket", *df.columns
    )
    return (
        join_lookup(hashed, bucket_quotas, [group_col, "_bucket"], spread_by="_ticket")
        .withColumn("_place", row_number().over(bucket_window))
        .filter(col("_place") <= col("_places"))
        .select(*df.columns)
    )


def sample_keys(
    df: DataFrame, key_col: str, percent: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all rows for about ``percent`` of the keys, sampled independently with no shuffle."""
    return df.filter(uniform(seed, "key sample", key_col) < percent / 100)
