"""Batch operators for the feed of automatic picks."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    trunc,
    try_multiply,
    unix_micros,
    when,
)

from tremorline.functions.columns import all_not_null
from tremorline.functions.times import (
    MICROS_PER_DAY,
    epoch_seconds,
    utc_date,
    seconds_to_millis,
)
from tremorline.operators.joins import fits_broadcast, join_lookup
from tremorline.operators.keyed import latest_per_key
from tremorline.operators.picks import unnest_picks
from tremorline.runtime import checkpointed
from tremorline.schemas import EVENT_COLUMNS

SLOT = ("event_id", "station", "phase")

# 2^14 registers: at most 16 kB per sketch and a relative standard error of 0.8%.
_SKETCH_BITS = 14
# Spark sizes tasks by shuffle bytes, but nested picks take many times that much memory.
_PICKS_PER_TASK = 250_000


def filter_assigned_picks(feed: DataFrame) -> DataFrame:
    """Keep the messages with a non-null event id, station and arrival time."""
    return feed.filter(all_not_null("event_id", "station", "arrived_at"))


def current_picks(feed: DataFrame) -> DataFrame:
    """Return the last received pick per event, station and phase; ties go to the highest id."""
    complete_picks = filter_assigned_picks(feed).filter(all_not_null("phase"))
    return latest_per_key(complete_picks, SLOT, ["received_at", "pick_id"])


def nest_feed_picks(feed: DataFrame, quakes: DataFrame) -> DataFrame:
    """Nest automatic picks under their catalog events as observations, sorted by arrival time.

    Station and pick counts are recomputed. Each event becomes one row, as the document format
    requires; redelivered, unassigned and uncatalogued picks are dropped first. The task count for
    filtering and nesting scales with the feed, which keeps task size bounded.
    """
    tasks = _estimate_task_count(feed)
    picks = (
        _filter_by_catalog_membership(feed, quakes, tasks, known=True)
        .repartition(tasks, "event_id")
        .distinct()
    )
    observation = struct(
        "station",
        "channel",
        lit("Phase").alias("obs_type"),
        "phase",
        "first_motion",
        epoch_seconds("arrived_at").alias("arrival_time"),
        "pick_quality",
        "uncertainty",
        lit(None).cast("double").alias("residual"),
    )
    sorted_picks = sort_array(
        collect_list(struct("arrived_at", "pick_id", observation.alias("o")))
    )
    nested = picks.groupBy("event_id").agg(sorted_picks["o"].alias("observations"))
    counts = {
        "n_sta": size(array_distinct("observations.station")),
        "n_phase": size("observations"),
    }
    headers = quakes.drop("observations").repartition(tasks, "event_id")
    events = headers.hint("merge").join(nested, "event_id")
    return events.withColumns(counts).select(*EVENT_COLUMNS)


def find_uncatalogued_picks(feed: DataFrame, quakes: DataFrame) -> DataFrame:
    """Return the distinct picks whose event is missing from the catalog."""
    return _filter_by_catalog_membership(
        feed, quakes, _estimate_task_count(feed), known=False
    ).distinct()


def compare_with_catalog(
    feed: DataFrame, quakes: DataFrame, tolerance_ms: int = 250
) -> DataFrame:
    """Reconcile feed and catalog picks, reporting matches and time differences per station and phase."""
    is_p_or_s = col("phase").isin("P", "S")
    feed_picks = (
        current_picks(
            feed.filter(is_p_or_s).select(*SLOT, "arrived_at", "received_at", "pick_id")
        )
        .join(quakes.select("event_id"), "event_id")
        .select(*SLOT, F.round(unix_micros("arrived_at") / 1000).alias("feed_ms"))
    )
    catalog_picks = (
        unnest_picks(quakes, "station", "phase", "arrival_time")
        .filter(is_p_or_s & all_not_null("station", "arrival_time"))
        .groupBy(*SLOT)
        .agg(F.round(F.min("arrival_time") * 1000).alias("catalog_ms"))
    )
    abs_diff_ms = F.abs(col("feed_ms") - col("catalog_ms"))
    return (
        feed_picks.join(catalog_picks, list(SLOT), "full")
        .groupBy("station", "phase")
        .agg(
            count(abs_diff_ms).alias("n_matched"),
            count_if(col("catalog_ms").isNull()).alias("n_feed_only"),
            count_if(col("feed_ms").isNull()).alias("n_catalog_only"),
            count_if(abs_diff_ms <= tolerance_ms).alias("n_close"),
            avg(abs_diff_ms).alias("mean_abs_ms"),
        )
    )


def find_outages(
    feed: DataFrame, quakes: DataFrame, longer_than_days: int = 7
) -> DataFrame:
    """Find long gaps between each station's consecutive picks and count the quakes in each gap.

    An outage always lasts longer than a day, so picks are pre-aggregated to the first and last per
    station and day. Each window partition therefore has at most one row per day to sort.
    """
    if longer_than_days < 1:
        raise ValueError("an outage lasts longer than at least one day")
    arrival_micros = unix_micros("arrived_at")
    daily_bounds = (
        feed.filter(all_not_null("station", "arrived_at"))
        .groupBy("station", _day_of(arrival_micros).alias("day"))
        .agg(F.min(arrival_micros).alias("until"), F.max(arrival_micros).alias("last"))
    )
    previous_arrival = lag("last").over(Window.partitionBy("station").orderBy("day"))
    outages = checkpointed(
        daily_bounds.select("station", previous_arrival.alias("since"), "until").filter(
            col("until") - col("since") > longer_than_days * MICROS_PER_DAY
        )
    )
    quake_times = quakes.select(
        try_multiply(seconds_to_millis(col("ref_time")), lit(1000)).alias("at")
    )
    return _count_times_between(outages, quake_times.filter(all_not_null("at"))).select(
        "station",
        timestamp_micros("since").alias("silent_from"),
        timestamp_micros("until").alias("silent_until"),
        "n_quakes",
    )


def sketch_station_months(feed: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of event ids per ``station`` and UTC ``month``."""
    arrival_date = utc_date(epoch_seconds("arrived_at"))
    grouped = filter_assigned_picks(feed).groupBy(
        "station", trunc(arrival_date, "month").alias("month")
    )
    return grouped.agg(hll_sketch_agg("event_id", _SKETCH_BITS).alias("sketch"))


def estimate_station_usage(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct events per station by month, year and ``all``."""
    year, month = F.year("month"), F.month("month")
    periods = array(
        format_string("%04d-%02d", year, month), format_string("%04d", year), lit("all")
    )
    return (
        sketches.select("station", explode(periods).alias("period"), "sketch")
        .groupBy("station", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_events"))
    )


def _estimate_task_count(feed: DataFrame) -> int:
    cores = feed.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(feed.count() / _PICKS_PER_TASK / cores), 1)


def _filter_by_catalog_membership(
    feed: DataFrame, quakes: DataFrame, tasks: int, known: bool
) -> DataFrame:
    """Keep the assigned picks of catalogued events if ``known``, otherwise of uncatalogued ones."""
    # Use a left join: Spark would push a semi or anti join below the repartition that sizes tasks.
    catalog_ids = quakes.select("event_id").distinct().withColumn("_known", lit(True))
    picks = filter_assigned_picks(feed)
    can_broadcast = fits_broadcast(quakes)
    picks = join_lookup(
        picks,
        catalog_ids,
        "event_id",
        "left",
        spread_by="pick_id",
        small=can_broadcast,
        tasks=tasks,
    )
    return picks.filter(col("_known").isNotNull() == known).select(*feed.columns)


def _day_of(micros: Column) -> Column:
    return ((micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast(
        "bigint"
    )


def _count_times_between(outages: DataFrame, times: DataFrame) -> DataFrame:
    """Count the timestamps that fall strictly within each outage.

    Interior days use daily totals; timestamps are only compared on the first and last day.
    """
    times = times.withColumn("day", _day_of(col("at")))
    first_day = _day_of(col("since"))
    last_day = _day_of(col("until"))
    outage_days = outages.withColumn("day", explode(sequence(first_day, last_day)))
    is_interior_day = (col("day") > first_day) & (col("day") < last_day)
    interior_counts = outage_days.join(
        times.groupBy("day").count(), "day", "left"
    ).select(*outages.columns, when(is_interior_day, col("count")).alias("count"))
    boundary_days = outages.withColumn("day", explode(array(first_day, last_day)))
    boundary_counts = (
        join_lookup(times, boundary_days, "day", spread_by="at")
        .filter((col("at") > col("since")) & (col("at") < col("until")))
        .select(*outages.columns, lit(1).alias("count"))
    )
    total = coalesce(F.sum("count"), lit(0)).alias("n_quakes")
    return (
        interior_counts.unionByName(boundary_counts)
        .groupBy(*outages.columns)
        .agg(total)
    )
