"""Streaming jobs that maintain live views of the automatic pick feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tremorline.functions import geo
from tremorline.functions.columns import all_not_null
from tremorline.functions.numbers import finite
from tremorline.functions.times import epoch_seconds, utc_date, seconds_to_millis
from tremorline.operators.feed import SLOT, filter_assigned_picks
from tremorline.operators.joins import join_lookup
from tremorline.operators.picks import attach_positions
from tremorline.runtime import checkpointed
from tremorline.sources.changelog import ChangeLog
from tremorline.streaming.event_time import (
    from_stream_time,
    quarantine_late_rows,
    with_watermark,
    union_with_inputs,
)
from tremorline.streaming.inboxes import with_heartbeats
from tremorline.streaming.sinks import (
    StreamTarget,
    append_batch,
    get_or_init_setting,
    start_stream,
)

# Maximum latency from the station to the log before a pick counts as late.
PROMPT_SECONDS = 60
# Slide interval of the trigger windows, in seconds. The window duration is twice this.
_TRIGGER_STEP_S = 10
# Each origin is replicated this many times in the join state, so this must not scale with the job.
_ORIGIN_COPIES = 4


def keep_current_picks(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain a :class:`ChangeLog` of the latest pick for each event, station and phase.

    The table itself holds the state, so late and duplicate messages are always handled correctly.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pick_log = ChangeLog(
            batch_df.sparkSession, target.table, SLOT, ["received_at", "pick_id"]
        )
        pick_log.append(
            filter_assigned_picks(batch_df).filter(all_not_null("phase")), batch_id
        )

    return start_stream(feed, target, process_batch)


def track_station_activity(feed: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain a :class:`ChangeLog` of daily pick counts, false triggers and delays per station.

    Messages that arrive behind the watermark are quarantined.
    """
    station_picks_df = feed.filter(all_not_null("station"))
    deduplicated_df = with_watermark(station_picks_df, "received_at").dropDuplicates(
        ["pick_id", "clock"]
    )
    daily_df = deduplicated_df.groupBy("station", F.window("clock", "1 day")).agg(
        count("*").alias("n_picks"),
        count_if(col("event_id").isNull()).alias("n_unassigned"),
        count_if(_delay_seconds() > PROMPT_SECONDS).alias("n_late"),
        F.max(_delay_seconds()).alias("max_delay_s"),
    )
    received_on = utc_date(epoch_seconds(from_stream_time("window.start"))).alias(
        "received_on"
    )
    metrics_df = daily_df.select("station", received_on, *daily_df.columns[2:])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        activity_log = ChangeLog(
            batch_df.sparkSession, target.table, ["received_on", "station"]
        )
        activity_log.append(quarantine_late_rows(batch_df, batch_id, target), batch_id)

    union_df = union_with_inputs(metrics_df, pick=(station_picks_df, "received_at"))
    return start_stream(union_df, target, process_batch, output_mode="update")


def detect_network_triggers(
    feed: DataFrame,
    heartbeats: DataFrame,
    stations: DataFrame,
    target: StreamTarget,
    min_stations: int = 4,
) -> StreamingQuery:
    """Append a trigger when at least ``min_stations`` stations in a cell report on-time P picks.

    Picks are grouped by one-degree cell and 20 s sliding window. Each window's state is its set of
    distinct stations, regardless of pick volume. A pick that arrives after any of its windows has
    closed is quarantined.
    """
    on_time_df = feed.filter(
        (col("phase") == "P") & _delay_seconds().between(0, PROMPT_SECONDS)
    )
    cell_picks_df = attach_positions(on_time_df, stations, spread_by="pick_id").select(
        *geo.map_cell(1, "station_longitude", "station_latitude"),
        "station",
        "arrived_at",
    )
    window = F.window(
        "clock", f"{2 * _TRIGGER_STEP_S} seconds", f"{_TRIGGER_STEP_S} seconds"
    )
    triggers_df = (
        with_watermark(
            with_heartbeats(cell_picks_df, heartbeats, "arrived_at"), "arrived_at"
        )
        .groupBy("cell_x", "cell_y", window)
        .agg(
            size(collect_set("station")).alias("n_stations"),
            F.min("arrived_at").alias("first_arrival"),
        )
        .filter(col("n_stations") >= min_stations)
        .withColumn("window", from_stream_time("window.start"))
        .withColumnRenamed("window", "window_start")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            quarantine_late_rows(batch_df, batch_id, target), target.table, batch_id
        )

    slide_index = floor(unix_seconds("arrived_at") / _TRIGGER_STEP_S)
    first_window_end = timestamp_seconds((slide_index + 1) * _TRIGGER_STEP_S)
    return start_stream(
        union_with_inputs(triggers_df, pick=(on_time_df, first_window_end)),
        target,
        process_batch,
    )


def join_picks_to_origins(
    feed: DataFrame, quakes: DataFrame, heartbeats: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Left join assigned picks to their reviewed origins, appending each pick once.

    An origin matches if it is loaded between one hour before and one day after the pick is
    received; after that the pick is emitted as unmatched. This time range and the watermarks bound
    the state on both sides. Picks and origins behind the watermark are quarantined. The join key is
    salted to spread an event's picks over a few state partitions, each with a copy of the origin.
    """
    spark = feed.sparkSession
    num_salts = get_or_init_setting(spark, target, "salts", _ORIGIN_COPIES)
    assigned_df = feed.filter(all_not_null("event_id"))
    projected_df = assigned_df.select(
        "pick_id", "event_id", "station", "arrived_at", "received_at"
    )
    # Heartbeats need a join key, or the join's null filter would drop them before the watermark.
    picks_df = with_watermark(
        with_heartbeats(projected_df, heartbeats, "received_at", pick_id=0, event_id=0),
        "received_at",
    ).dropDuplicates(["pick_id", "clock", "is_heartbeat"])
    headers_df = quakes.select(
        col("event_id").alias("origin_id"),
        "loaded_at",
        *(finite(name).alias(name) for name in ("ref_time", "magnitude")),
    )
    salted_df = headers_df.withColumn(
        "salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    origins_df = with_watermark(
        with_heartbeats(salted_df, heartbeats, "loaded_at", origin_id=0, salt=-1).drop(
            "is_heartbeat"
        ),
        "loaded_at",
        "origin_clock",
    )
    join_condition = (
        (col("event_id") == col("origin_id"))
        & (pmod(F.hash("pick_id"), lit(num_salts)) == col("salt"))
        & (col("origin_clock") >= col("clock") - expr("INTERVAL 1 HOUR"))
        & (col("origin_clock") <= col("clock") + expr("INTERVAL 24 HOURS"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        results_df = quarantine_late_rows(batch_df, batch_id, target)
        output_df = results_df.filter(~col("is_heartbeat")).select(
            "pick_id",
            "event_id",
            "station",
            col("origin_id").isNotNull().alias("matched"),
            "magnitude",
            seconds_to_millis(epoch_seconds("arrived_at") - col("ref_time")).alias(
                "travel_ms"
            ),
        )
        append_batch(output_df, target.table, batch_id)

    joined_df = picks_df.join(origins_df, join_condition, "left").drop(
        "clock", "origin_clock"
    )
    union_df = union_with_inputs(
        joined_df, pick=(assigned_df, "received_at"), origin=(headers_df, "loaded_at")
    )
    return start_stream(union_df, target, process_batch)


def announce_events(
    feed: DataFrame, stations: DataFrame, target: StreamTarget, min_stations: int = 4
) -> StreamingQuery:
    """Maintain a :class:`ChangeLog` of events reported by enough stations, with their centroids.

    A pick can arrive arbitrarily late and change the alert, so the pick history is stored in a
    separate change log. Each micro-batch recomputes only the events that appear in it.
    """
    pick_cols = ("event_id", "pick_id", "station", "received_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        pick_log = ChangeLog(spark, f"{target.folder}/picks", pick_cols)
        pick_log.append(
            batch_df.filter(all_not_null("event_id", "station")).select(*pick_cols),
            batch_id,
        )
        event_picks_df = pick_log.rows_matching(
            pick_log.rows_of_batch(batch_id).select("event_id")
        )
        enriched_df = checkpointed(
            attach_positions(event_picks_df, stations, spread_by="pick_id")
        )
        event_log = ChangeLog(spark, target.table, ["event_id"])
        event_log.append(summarise_alerts(enriched_df, min_stations), batch_id)

    return start_stream(feed, target, process_batch)


def summarise_alerts(picks: DataFrame, min_stations: int) -> DataFrame:
    """Return when each event reached ``min_stations``, with its alert-time and current centroids.

    ``picks`` must be deduplicated and include station coordinates. Only each station's first pick
    is ranked within an event. Events below the threshold are omitted.
    """
    picks = picks.withColumn("turn", struct("received_at", "pick_id"))
    alerts_df = checkpointed(
        picks.groupBy("event_id", "station")
        .agg(F.min("turn").alias("alert"))
        .withColumn(
            "place", row_number().over(Window.partitionBy("event_id").orderBy("alert"))
        )
        .filter(col("place") == min_stations)
        .select("event_id", "alert")
    )
    axes = ("longitude", "latitude")
    received_by_alert = col("turn") <= col("alert")
    return (
        join_lookup(picks, alerts_df, "event_id", spread_by="pick_id")
        .groupBy("event_id", col("alert.received_at").alias("alert_at"))
        .agg(
            *(
                avg(when(received_by_alert, col(f"station_{a}"))).alias(f"alert_{a}")
                for a in axes
            ),
            count("*").alias("n_picks"),
            *(avg(f"station_{axis}").alias(axis) for axis in axes),
        )
    )


def _delay_seconds() -> Column:
    return (unix_micros("received_at") - unix_micros("arrived_at")) / 1e6
