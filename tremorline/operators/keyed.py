"""Per-key deduplication, upserts and row numbering that handle skewed keys."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
)

from tremorline.operators.joins import join_splitting_hot_keys
from tremorline.runtime import checkpointed

_COPIES_PER_TASK = 100_000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's row with the greatest ``order_by``, plus any aggregates over all its rows.

    Map-side partial aggregation means a key with many versions shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    aggregated = df.groupBy(*keys).agg(latest, *aggregates)
    agg_cols = aggregated.columns[len(keys) + 1 :]
    return aggregated.select(*keys, "_latest.*", *agg_cols).select(
        *df.columns, *agg_cols
    )


def replace_by_key(
    stored: DataFrame, fresh: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``fresh``, replacing all stored rows with the same key. Adds an ``action`` column."""
    existing_keys = stored.select(*keys).distinct().withColumn("action", lit("updated"))
    upserted = fresh.join(existing_keys, list(keys), "left").fillna(
        "inserted", ["action"]
    )
    # Salt by input partition id, since nothing else distinguishes duplicate stored rows.
    with_partition_id = stored.withColumn("_read_in", spark_partition_id())
    unchanged = join_splitting_hot_keys(
        with_partition_id, fresh, keys, "left_anti", spread_by="_read_in"
    )
    return unchanged.select(*stored.columns, lit("kept").alias("action")).unionByName(
        upserted
    )


def number_copies(df: DataFrame) -> DataFrame:
    """Number duplicate rows with a zero-based ``copy_no`` that is independent of partitioning.

    Duplicates are counted and then regenerated in chunks, so no task holds every copy of a heavily
    duplicated row.
    """
    last_copy_no = col("_copies") - 1
    chunks = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_start", explode(sequence(lit(0), last_copy_no, lit(_COPIES_PER_TASK)))
        )
        .repartition(*df.columns, "_start")
    )
    copy_numbers = sequence(
        "_start", least(col("_start") + (_COPIES_PER_TASK - 1), last_copy_no)
    )
    return chunks.select(*df.columns, explode(copy_numbers).alias("copy_no"))


def number_in_order(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a zero-based global row number without moving all rows to a single partition.

    ``order_by`` must define a total order. The rows are range-partitioned, sorted and checkpointed,
    and only the partition sizes are collected to the driver.
    """
    numbered = checkpointed(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    # The generated id is the partition id shifted left, plus the row's index in that partition.
    partition_id = shiftright(output_col, 33)
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offset = get(lit(list(offsets)), partition_id.cast("int"))
    return numbered.withColumn(
        output_col, offset + col(output_col) - shiftleft(partition_id, 33)
    )
