"""Track earthquake swarms incrementally as catalog events arrive out of order.

An event that arrives months late may still merge two sessions, so no watermark could safely close
a session window. Instead, the job stores one small summary per grid cell and day. A cell's events
on the same day always belong to one session, so sessions can be derived from these summaries.
State size is bounded by the number of cells and days, regardless of the number of events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag, lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from tremorline.functions import geo
from tremorline.functions.columns import all_not_null
from tremorline.functions.numbers import finite, null_if_zero
from tremorline.functions.times import SECONDS_PER_DAY, seconds_to_millis
from tremorline.operators.catalog import filter_natural_epicentres
from tremorline.operators.seismicity import CELL
from tremorline.runtime import checkpointed
from tremorline.sources.changelog import ChangeLog
from tremorline.streaming.sinks import StreamTarget, start_stream

_QUIET_MS = SECONDS_PER_DAY * 1000


def track_swarms(
    quakes: DataFrame, target: StreamTarget, min_events: int = 5
) -> StreamingQuery:
    """Start a streaming query that maintains a :class:`ChangeLog` of earthquake swarms.

    A swarm is a session of at least ``min_events`` quakes in one 0.2-degree grid cell, with less
    than 24 hours between consecutive events. Each micro-batch upserts the affected daily summaries
    and recomputes the sessions in their cells, then upserts new or changed swarms and deletes
    obsolete ones.
    """
    finite_cols = {
        name: finite(name)
        for name in ("ref_time", "longitude", "latitude", "magnitude")
    }
    event_time_ms = seconds_to_millis(col("ref_time"))
    event_summaries = filter_natural_epicentres(quakes.withColumns(finite_cols)).select(
        *geo.map_cell(5),
        floor(event_time_ms / _QUIET_MS).alias("day"),
        event_time_ms.alias("first_ms"),
        event_time_ms.alias("last_ms"),
        lit(1).cast("bigint").alias("n_events"),
        null_if_zero("magnitude").alias("max_magnitude"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_log = ChangeLog(
            batch_df.sparkSession, f"{target.folder}/days", [*CELL, "day"]
        )
        partial_aggs = checkpointed(_aggregate_by_day(batch_df))
        affected_cells = partial_aggs.select(*CELL)
        if daily_log.last_batch() >= 0:
            partial_aggs = partial_aggs.unionByName(
                daily_log.rows_matching(partial_aggs.select(*daily_log.keys))
            )
        daily_log.append(_aggregate_by_day(partial_aggs), batch_id)

        sessions = sessionize_daily_summaries(daily_log.rows_matching(affected_cells))
        current = checkpointed(sessions.filter(col("n_events") >= min_events))
        swarm_log = ChangeLog(
            batch_df.sparkSession, target.table, [*CELL, "started_at"]
        )
        previous = current.limit(0)
        if swarm_log.last_batch() >= 0:
            previous = checkpointed(swarm_log.rows_matching(affected_cells))
        swarm_log.append(
            current.subtract(previous),
            batch_id,
            previous.join(current, swarm_log.keys, "left_anti"),
        )

    return start_stream(
        event_summaries.filter(all_not_null(*CELL, "day")), target, process_batch
    )


def _aggregate_by_day(partial_aggs: DataFrame) -> DataFrame:
    return partial_aggs.groupBy(*CELL, "day").agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("n_events").alias("n_events"),
        F.max("max_magnitude").alias("max_magnitude"),
    )


def sessionize_daily_summaries(days: DataFrame) -> DataFrame:
    """Merge each cell's daily summaries into sessions, split at event gaps of 24 hours or more."""
    cell_window = Window.partitionBy(*CELL).orderBy("day")
    is_new_session = col("first_ms") - lag("last_ms").over(cell_window) >= _QUIET_MS
    return (
        days.withColumn("after_quiet", is_new_session)
        .withColumn("run", count_if("after_quiet").over(cell_window))
        .groupBy(*CELL, "run")
        .agg(
            timestamp_millis(F.min("first_ms")).alias("started_at"),
            timestamp_millis(F.max("last_ms")).alias("ended_at"),
            F.sum("n_events").alias("n_events"),
            F.max("max_magnitude").alias("max_magnitude"),
        )
        .drop("run")
    )
