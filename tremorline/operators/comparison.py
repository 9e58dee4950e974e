"""Evaluate the location methods against the arrival times and against each other."""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from tremorline.functions import geo
from tremorline.functions.batches import batch_of, source_id_of
from tremorline.functions.columns import all_not_null
from tremorline.functions.misfit import Grid
from tremorline.operators.grid_search import OriginShift, pool_picks, search_grid
from tremorline.operators.locate import Method, locate_at_centroid, locate_on_grid
from tremorline.operators.picks import ORIGIN
from tremorline.operators.quantiles import summarise_with_quantiles
from tremorline.runtime import checkpointed

# Distances below this many km are rounding noise.
_NEGLIGIBLE_KM = 1e-6


def score_methods(
    events: DataFrame, stations: DataFrame, min_picks: int = 4
) -> DataFrame:
    """Summarise the RMS residual and shift from the catalog epicentre per batch and ``locator``.

    All locators are scored on the same events: those searched with at least ``min_picks`` usable
    picks.
    """
    events = _checkpoint_events(events)
    pooled = pool_picks(events, stations).filter(
        (col("status") == "searched") & (col("n_usable") >= min_picks)
    )
    centroids = locate_at_centroid(events, stations).select(
        "event_id", struct("longitude", "latitude").alias("centroid")
    )
    located = search_grid(
        pooled.join(centroids, "event_id"), *OriginShift, keep_picks=True
    )
    positions = {
        "catalog": (lit(0.0), lit(0.0)),
        "centroid": geo.offset_km(col("centroid.longitude"), col("centroid.latitude")),
        "grid": (col("sum_x"), col("sum_y")),
        "grid_demeaned": (col("mean_x"), col("mean_y")),
    }
    position_structs = [
        struct(lit(name).alias("locator"), x.alias("x"), y.alias("y"))
        for name, (x, y) in positions.items()
    ]
    scores = located.select(
        "event_id", "n_usable", "picks", inline(array(*position_structs))
    )
    scores = _with_rms(scores).select(
        batch_of(col("event_id")).alias("batch"),
        "locator",
        "rms",
        geo.vector_norm(col("x"), col("y")).alias("shift"),
    )
    summary = summarise_with_quantiles(
        checkpointed(scores),
        ["batch", "locator"],
        "rms",
        {"median_rms": 0.5},
        count("*").alias("n_events"),
        avg("rms").alias("mean_rms"),
        avg("shift").alias("mean_shift_km"),
    )
    return summary.select(
        "batch", "locator", "n_events", "mean_rms", "median_rms", "mean_shift_km"
    )


def report_grid_edges(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Count events per batch by search status, grid edge hits and agreement of origin shifts."""
    pooled = pool_picks(_checkpoint_events(events), stations).select(
        "event_id", "status", "picks"
    )
    is_searched = col("status") == "searched"

    def is_on_edge(shift: OriginShift) -> Column:
        return greatest(F.abs(f"{shift}_x"), F.abs(f"{shift}_y")) == Grid().edge_km

    is_same_node = (col("sum_x") == col("mean_x")) & (col("sum_y") == col("mean_y"))
    return (
        search_grid(pooled, *OriginShift)
        .groupBy(batch_of(col("event_id")).alias("batch"))
        .agg(
            count("*").alias("n_events"),
            *(
                count_if(col("status") == status).alias(f"n_{status}")
                for status in ("too_few", "incomplete", "searched")
            ),
            *(
                count_if(is_searched & is_on_edge(s)).alias(f"n_edge_{s}")
                for s in OriginShift
            ),
            count_if(is_searched & is_same_node).alias("n_same_node"),
        )
    )


def measure_ensemble_scatter(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the mean relocated position and scatter of each source event's perturbed copies."""
    events = _checkpoint_events(events.filter(col("event_id") >= 0))
    copies = locate_on_grid(
        events, stations, shift=OriginShift.MEAN, searched_only=True
    )
    # Most copies share a few grid nodes, so pre-aggregating by position reduces source id skew.
    position_counts = checkpointed(
        copies.groupBy(
            source_id_of(col("event_id")).alias("source_id"),
            col("longitude").alias("spot_longitude"),
            col("latitude").alias("spot_latitude"),
        ).count()
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("count")) / F.sum("count")

    def zero_if_negligible(km: Column) -> Column:
        return when(km < _NEGLIGIBLE_KM, 0.0).otherwise(km)

    centroids = position_counts.groupBy("source_id").agg(
        F.sum("count").alias("n_copies"),
        weighted_mean(col("spot_longitude")).alias("longitude"),
        weighted_mean(col("spot_latitude")).alias("latitude"),
    )
    squared_dist = geo.squared_norm(
        *geo.offset_km(col("spot_longitude"), col("spot_latitude"))
    )
    return (
        position_counts.join(centroids.filter(col("n_copies") >= 2), "source_id")
        .groupBy(*centroids.columns)
        .agg(
            zero_if_negligible(sqrt(weighted_mean(squared_dist))).alias("scatter_km"),
            zero_if_negligible(sqrt(F.max(squared_dist))).alias("max_km"),
        )
    )


def summarise_method_shifts(locations: DataFrame) -> DataFrame:
    """Summarise event overlap and location differences per batch and pair of stored methods."""
    methods = [int(method) for method in Method]

    def mean_position(method: int) -> Column:
        is_method = col("method") == method
        return struct(
            *(avg(when(is_method, col(c))).alias(c) for c in ("longitude", "latitude"))
        )

    positions = (
        locations.filter(
            all_not_null("longitude", "latitude") & col("method").isin(methods)
        )
        .groupBy("event_id")
        .agg(*(mean_position(method).alias(f"by_{method}") for method in methods))
    )
    method_pairs = [
        struct(
            lit(a).alias("method_a"),
            lit(b).alias("method_b"),
            col(f"by_{a}").alias("a"),
            col(f"by_{b}").alias("b"),
        )
        for a, b in combinations(methods, 2)
    ]
    has_a = col("a.longitude").isNotNull()
    has_b = col("b.longitude").isNotNull()
    offset = geo.offset_km(
        col("b.longitude"), col("b.latitude"), "a.longitude", "a.latitude"
    )
    shifts = (
        positions.select("event_id", inline(array(*method_pairs)))
        .filter(has_a | has_b)
        .select(
            batch_of(col("event_id")).alias("batch"),
            "method_a",
            "method_b",
            (~has_b).alias("only_a"),
            (~has_a).alias("only_b"),
            geo.vector_norm(*offset).alias("km"),
        )
    )
    return summarise_with_quantiles(
        checkpointed(shifts),
        ["batch", "method_a", "method_b"],
        "km",
        {"median_km": 0.5, "p90_km": 0.9},
        count("km").alias("n_both"),
        count_if("only_a").alias("n_only_a"),
        count_if("only_b").alias("n_only_b"),
        avg("km").alias("mean_km"),
    )


def _checkpoint_events(events: DataFrame) -> DataFrame:
    return checkpointed(events.select("event_id", *ORIGIN, "observations"))


def _with_rms(positions: DataFrame) -> DataFrame:
    """Add ``rms``, the standard deviation of the residuals of pooled ``picks`` at ``(x, y)``."""

    def residual(pick: Column) -> Column:
        return (
            pick.travel_time
            - geo.vector_norm(col("x") - pick.x, col("y") - pick.y) / geo.P_SPEED
        )

    def mean_over_picks(term: Callable[[Column], Column]) -> Column:
        total = aggregate("picks", lit(0.0), lambda acc, pick: acc + term(pick))
        return total / col("n_usable")

    def sum_of_squares(pick: Column) -> Column:
        return pick.scatter + pick.weight * geo.squared_norm(
            residual(pick) - col("mean")
        )

    with_mean = positions.withColumn(
        "mean", mean_over_picks(lambda pick: pick.weight * residual(pick))
    )
    return with_mean.withColumn("rms", sqrt(mean_over_picks(sum_of_squares)))
