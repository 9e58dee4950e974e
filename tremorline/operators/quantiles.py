"""Exact per-group quantiles, including for groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log1p,
    percentile,
    signum,
    struct,
    try_divide,
    when,
)

from tremorline.operators.joins import join_lookup
from tremorline.runtime import checkpointed

# Maximum number of values from one group to sort at once.
SORT_LIMIT = 200_000
_BINS_PER_E_FOLD = 32
_SLICES = 1024


def summarise_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *aggregates: Column,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Compute ``aggregates`` and quantiles of ``value_col`` by ``keys``, including null keys.

    Quantile ``q`` is interpolated at position ``q * (n - 1)`` of the sorted non-null values.
    Spark's ``percentile`` buffers a whole group in memory, so it is used only when no group has
    more than ``sort_limit`` values; otherwise the target ranks are found by histogram refinement.
    ``df`` is evaluated several times, so checkpoint it first if it is expensive to compute.
    """
    groups = df.groupBy(*keys)
    group_stats = groups.agg(count(value_col).alias("_size"), *aggregates)
    if group_stats.filter(col("_size") > sort_limit).isEmpty():
        quantile_values = percentile(value_col, list(quantiles.values()))
        return groups.agg(
            *aggregates,
            *(quantile_values[i].alias(name) for i, name in enumerate(quantiles)),
        )
    # Wrap the keys in a struct for a null-safe join: null struct fields compare as equal.
    group_key = struct(*keys).alias("_group")
    values = df.select(group_key, col(value_col).alias("_value")).filter(
        col("_value").isNotNull()
    )
    quantile_values = _quantiles_by_narrowing(values, ["_group"], quantiles, sort_limit)
    return (
        group_stats.select("*", group_key)
        .join(quantile_values, "_group", "left")
        .drop("_size", "_group")
    )


def _quantiles_by_narrowing(
    values: DataFrame, keys: list[str], quantiles: Mapping[str, float], sort_limit: int
) -> DataFrame:
    """Compute quantiles by refining each rank's value range until it is small enough to sort.

    Only histograms are shuffled, never the values of a whole group.
    """
    value = col("_value")
    low = col("_low")
    high = col("_high")
    log_scale = signum(value) * log1p(F.abs(value) * 1000)
    values = values.withColumn("_bin", floor(log_scale * _BINS_PER_E_FOLD))
    positions = {name: (col("_total") - 1) * q for name, q in quantiles.items()}
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]

    bins = (
        _build_histogram(values, keys, col("_bin"))
        .withColumn("_total", F.sum("_count").over(Window.partitionBy(*keys)))
        .withColumn("_rank", explode(array_distinct(array(*ranks))))
        .withColumns({"_bin": col("_slot"), "_skip": col("_rank")})
    )

    def refine_ranges(ranges: DataFrame, bin_expr: Column) -> DataFrame:
        candidates = join_lookup(values, ranges, [*keys, "_bin"], spread_by="_value")
        group_cols = [*keys, "_total", "_rank", "_bin", "_skip"]
        return _find_bin_for_rank(
            _build_histogram(
                candidates.filter(value.between(low, high)), group_cols, bin_expr
            )
        )

    ranges = checkpointed(_find_bin_for_rank(bins))
    while not ranges.filter((col("_count") > sort_limit) & (low < high)).isEmpty():
        range_fraction = coalesce(try_divide(value - low, high - low), lit(0.0))
        ranges = checkpointed(refine_ranges(ranges, floor(range_fraction * _SLICES)))

    def interpolate(position: Column) -> Column:
        lower_value = F.max(when(col("_rank") == floor(position), low))
        upper_value = F.max(when(col("_rank") == ceil(position), low))
        return lower_value + (upper_value - lower_value) * F.max(
            position - floor(position)
        )

    rank_values = refine_ranges(ranges, value).groupBy(*keys)
    return rank_values.agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def _build_histogram(
    values: DataFrame, group_cols: list[str], bin_expr: Column
) -> DataFrame:
    bins = values.groupBy(*group_cols, bin_expr.alias("_slot")).agg(
        count("*").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    cumulative_count = F.sum("_count").over(
        Window.partitionBy(*group_cols).orderBy("_slot")
    )
    return bins.withColumn("_before", cumulative_count - col("_count"))


def _find_bin_for_rank(bins: DataFrame) -> DataFrame:
    """Select the bin containing offset ``_skip`` and make ``_skip`` relative to that bin."""
    with_offsets = bins.withColumn("_skip", col("_skip") - col("_before"))
    return with_offsets.filter(col("_skip").between(0, col("_count") - 1)).drop(
        "_slot", "_before"
    )
