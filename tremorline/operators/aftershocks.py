"""Identify mainshocks, aftershocks and their families using Gardner-Knopoff space-time windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    when,
)

from tremorline.functions import geo
from tremorline.functions.columns import all_not_null
from tremorline.functions.times import SECONDS_PER_DAY
from tremorline.operators.covering import DENSE_BLOCK_LIMIT, best_covering_window
from tremorline.operators.graphs import follow_to_roots
from tremorline.operators.joins import join_lookup, join_splitting_hot_keys
from tremorline.operators.picks import ORIGIN
from tremorline.operators.proximity import AXES, sphere_axes
from tremorline.runtime import checkpointed


def window_days(magnitude: Column) -> Column:
    """Return the aftershock window duration in days for the given magnitude."""
    return F.pow(10.0, 0.5409 * magnitude - 0.547)


def window_km(magnitude: Column) -> Column:
    """Return the aftershock window radius in kilometres for the given magnitude."""
    return F.pow(10.0, 0.1238 * magnitude + 0.983)


def decluster(quakes: DataFrame, crowd_limit: int = DENSE_BLOCK_LIMIT) -> DataFrame:
    """Classify quakes as mainshocks or aftershocks.

    An aftershock falls within the window of a quake of equal or greater magnitude. ``parent_id``
    is the strongest such quake, with ties broken by earliest time, then lowest ID.
    """
    shocks = _rank_shocks(quakes, desc("magnitude"), asc("time"))
    # If the strongest covering quake is too weak to be the parent, then so are all the others.
    edges = checkpointed(
        _assign_parents(shocks, crowd_limit).select(
            "event_id",
            when(col("parent_magnitude") >= col("magnitude"), col("parent_id")).alias(
                "parent_id"
            ),
        )
    )
    child_counts = edges.groupBy(col("parent_id").alias("event_id")).count()
    return edges.join(child_counts, "event_id", "left").select(
        "event_id",
        "parent_id",
        col("parent_id").isNull().alias("is_mainshock"),
        coalesce("count", lit(0)).alias("n_children"),
    )


def build_aftershock_trees(
    quakes: DataFrame, crowd_limit: int = DENSE_BLOCK_LIMIT
) -> DataFrame:
    """Link each quake to the latest quake whose window contains it, and resolve its tree's root."""
    shocks = _rank_shocks(quakes, desc("time"))
    edges = checkpointed(
        _assign_parents(shocks, crowd_limit).select(
            col("event_id").alias("node"), col("parent_id").alias("parent"), "time"
        )
    )
    nodes = checkpointed(follow_to_roots(edges, near_by="time").join(edges, "node"))
    family_sizes = checkpointed(nodes.groupBy("root").count())
    return join_lookup(nodes, family_sizes, "root", spread_by="node").select(
        col("node").alias("event_id"),
        col("parent").alias("parent_id"),
        col("root").alias("root_id"),
        col("steps").alias("generation"),
        col("count").alias("family_size"),
    )


def _rank_shocks(quakes: DataFrame, *order_by: Column) -> DataFrame:
    """Rank quakes with a known origin and magnitude. A lower ``rank`` is preferred as a parent."""
    shocks = quakes.filter(all_not_null(*ORIGIN) & (col("magnitude") != 0)).select(
        "event_id", "magnitude", *sphere_axes(), col("ref_time").alias("time")
    )
    sorted_shocks = shocks.orderBy(*order_by, "event_id")
    return checkpointed(sorted_shocks.withColumn("rank", monotonically_increasing_id()))


def _assign_parents(shocks: DataFrame, crowd_limit: int) -> DataFrame:
    """Add ``parent_id`` and ``parent_magnitude`` from the best-ranked covering window, if any."""
    windows = shocks.select(
        "rank",
        *AXES,
        "time",
        geo.arc_to_chord(window_km(col("magnitude"))).alias("reach"),
        (window_days(col("magnitude")) * SECONDS_PER_DAY).alias("duration"),
    )
    points = shocks.select("event_id", *AXES, "time")
    matches = checkpointed(best_covering_window(points, windows, crowd_limit))
    parents = shocks.select(
        "rank",
        col("event_id").alias("parent_id"),
        col("magnitude").alias("parent_magnitude"),
    )
    event_parents = join_splitting_hot_keys(matches, parents, "rank").drop("rank")
    return shocks.join(event_parents, "event_id", "left")
