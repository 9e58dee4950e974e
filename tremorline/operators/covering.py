"""Find the best-ranked window that covers each point in space and time.

A window is a sphere in space with a start time and a duration. Enumerating all covering pairs
would be quadratic in an earthquake swarm, so space and time are partitioned into blocks instead:

* In a sparse block, points are compared with every overlapping window (the block's *candidates*).
* In a dense block, a window that covers the whole block prunes all worse-ranked candidates.
* If too many candidates remain, the block is split and the same steps apply to its sub-blocks.

This keeps one side small in every block where points and candidates are compared.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tremorline.functions import geo
from tremorline.functions.times import SECONDS_PER_DAY
from tremorline.operators import proximity
from tremorline.operators.joins import (
    fits_broadcast,
    join_lookup,
    join_splitting_hot_keys,
)
from tremorline.operators.proximity import AXES
from tremorline.runtime import checkpointed

# Maximum number of comparisons for a single point or window within one block.
DENSE_BLOCK_LIMIT = 384

_BLOCK_KM = 64.0
_BLOCK_SECONDS = 8.0 * SECONDS_PER_DAY
_MAX_TIME_SLOTS = 512
_TIME_SPLITS = 8
_SPACE_SPLITS = 2
_MARGIN_S = 0.001
_DIMENSIONS = (*AXES, "time")


class _BlockTable:
    """A checkpointed lookup table keyed by ``block``, size-checked once for all of its joins."""

    def __init__(self, df: DataFrame):
        self.rows = checkpointed(df)
        self.is_empty = self.rows.isEmpty()
        self._small = self.is_empty or fits_broadcast(self.rows)

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join points or candidates to this table on ``block``."""
        return join_lookup(
            df, self.rows, "block", how, spread_by=df.columns, small=self._small
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the points or candidates whose block is not in this table."""
        return df if self.is_empty else self.attach(df, "left_anti")


def best_covering_window(
    points: DataFrame, windows: DataFrame, dense_limit: int = DENSE_BLOCK_LIMIT
) -> DataFrame:
    """Return ``event_id`` and the minimum covering ``rank`` for each point covered by a window.

    ``points`` has ``event_id, px, py, pz, time``. ``windows`` has a unique ``rank`` and
    ``px, py, pz, time, reach, duration``. A window covers the points within chord distance
    ``reach`` that are strictly later by at most ``duration`` seconds. Both inputs are read
    several times.
    """
    points, candidates = _assign_initial_blocks(points, windows)
    sparse_levels, pruned_levels = [], []
    while True:
        dense_blocks = _BlockTable(
            points.groupBy("block")
            .agg(count("*").alias("n_points"), *proximity.bounding_box(_DIMENSIONS))
            .filter(col("n_points") > dense_limit)
        )
        sparse_levels.append(
            (dense_blocks.outside(candidates), dense_blocks.outside(points))
        )
        if dense_blocks.is_empty:
            break
        remaining = _prune_candidates(candidates, dense_blocks)
        blocks_to_split = _find_blocks_to_split(remaining, dense_blocks, dense_limit)
        pruned_levels.append((points, blocks_to_split.outside(remaining.drop("lasts"))))
        if blocks_to_split.is_empty:
            break
        points, candidates = _split_blocks(
            points, remaining.drop("lasts"), blocks_to_split
        )

    pairs = join_splitting_hot_keys(
        *_union_levels(sparse_levels), "block", spread_by="window"
    )
    if pruned_levels:
        pairs = pairs.unionByName(join_lookup(*_union_levels(pruned_levels), "block"))
    window = col("window")
    elapsed_s = col("time") - window.time
    in_reach = (
        proximity.squared_chord(struct(*AXES), window) <= window.reach * window.reach
    )
    covering_pairs = pairs.filter(
        (elapsed_s > 0) & (elapsed_s <= window.duration) & in_reach
    )
    return covering_pairs.groupBy("event_id").agg(F.min("window.rank").alias("rank"))


def _union_levels(levels: list[tuple[DataFrame, DataFrame]]) -> list[DataFrame]:
    """Union each side of a join across split levels. Block keys are distinct between levels."""
    return [reduce(DataFrame.unionByName, side) for side in zip(*levels)]


def _assign_initial_blocks(
    points: DataFrame, windows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign points to blocks and emit a ``(block, window)`` candidate for each possible overlap.

    Block size scales with the largest window, so even an extreme outlier spans a bounded number
    of blocks.
    """
    max_time_subquery = points.agg(F.max("time")).scalar()
    bounds = windows.agg(F.max("reach"), F.max("duration"), F.min("time")).select(
        "*", max_time_subquery
    )
    max_reach, max_duration, first_time, last_time = (
        value or 0.0 for value in bounds.first()
    )
    block_size = lit(max(_BLOCK_KM, max_reach))
    slot_s = max(
        _BLOCK_SECONDS, min(max_duration, last_time - first_time) / _MAX_TIME_SLOTS
    )

    time = col("time")
    end = least(time + col("duration") + _MARGIN_S, lit(last_time))
    slots = explode(sequence(floor(time / slot_s), floor(end / slot_s)))
    window_slots = windows.filter(time < last_time).withColumn("slot", slots)
    candidates = proximity.with_blocks_in_reach(
        window_slots, col("reach"), block_size, col("slot")
    )
    return (
        proximity.with_own_block(points, block_size, floor(time / slot_s)),
        candidates.select("block", struct(*windows.columns).alias("window")),
    )


def _prune_candidates(candidates: DataFrame, dense_blocks: _BlockTable) -> DataFrame:
    """Keep the candidates that overlap a dense block's bounding box and could still rank best.

    ``lasts`` indicates whether the candidate's window spans the full time range of the block's
    points.
    """
    window = col("window")
    low = col("low")
    high = col("high")
    min_distances = (
        greatest(low[a] - window[a], window[a] - high[a], lit(0.0)) for a in AXES
    )
    max_distances = (greatest(window[a] - low[a], high[a] - window[a]) for a in AXES)
    squared_reach = window.reach * window.reach
    min_elapsed_s = low.time - window.time
    max_elapsed_s = high.time - window.time
    overlapping = (
        dense_blocks.attach(candidates)
        .filter((max_elapsed_s > 0) & (min_elapsed_s <= window.duration))
        .filter(geo.squared_norm(*min_distances) <= squared_reach)
        .withColumn("lasts", (min_elapsed_s > 0) & (max_elapsed_s <= window.duration))
    )
    rank_cutoffs = _BlockTable(
        overlapping.filter(
            col("lasts") & (geo.squared_norm(*max_distances) <= squared_reach)
        )
        .groupBy("block")
        .agg(F.min("window.rank").alias("bar"))
    )
    with_cutoff = rank_cutoffs.attach(
        overlapping.select("block", "window", "lasts"), "left"
    )
    within_cutoff = col("bar").isNull() | (col("window.rank") <= col("bar"))
    return checkpointed(with_cutoff.filter(within_cutoff).drop("bar"))


def _find_blocks_to_split(
    candidates: DataFrame, dense_blocks: _BlockTable, dense_limit: int
) -> _BlockTable:
    """Find the blocks that still have more than ``dense_limit`` candidates.

    ``in_space`` is true if most candidates span the block's full time range, in which case only a
    spatial split helps.
    """
    counts = candidates.groupBy("block").agg(
        count("*").alias("n_claims"),
        (2 * count_if("lasts") > count("*")).alias("in_space"),
    )
    return _BlockTable(
        dense_blocks.attach(counts.filter(col("n_claims") > dense_limit))
    )


def _split_blocks(
    points: DataFrame, candidates: DataFrame, blocks: _BlockTable
) -> tuple[DataFrame, DataFrame]:
    """Split each block's bounding box evenly and reassign its points and candidates to sub-blocks."""

    def split_index(dimension: str, value: Column) -> Column:
        if_spatial, if_temporal = (
            (1, _TIME_SPLITS) if dimension == "time" else (_SPACE_SPLITS, 1)
        )
        n_splits = when(col("in_space"), if_spatial).otherwise(if_temporal)
        low = col("low")[dimension]
        high = col("high")[dimension]
        index = floor(try_divide(value - low, high - low) * n_splits)
        return least(greatest(index, lit(0)), n_splits - 1)

    point_block = xxhash64(
        "block", *(split_index(name, col(name)) for name in _DIMENSIONS)
    )
    reassigned = (
        blocks.attach(points).withColumn("block", point_block).select(*points.columns)
    )

    window = col("window")
    reach = window.reach + proximity.ROUNDING_MARGIN_KM
    extent = {axis: (window[axis] - reach, window[axis] + reach) for axis in AXES}
    extent["time"] = (window.time, window.time + window.duration + _MARGIN_S)
    exploded = blocks.attach(candidates)
    for dimension, bounds in extent.items():
        indices = sequence(*(split_index(dimension, bound) for bound in bounds))
        exploded = exploded.withColumn(f"part_{dimension}", explode(indices))
    candidate_block = xxhash64(
        "block", *(f"part_{dimension}" for dimension in _DIMENSIONS)
    )
    return checkpointed(reassigned), exploded.select(
        candidate_block.alias("block"), "window"
    )
