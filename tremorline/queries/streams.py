"""Queries that replay the landing tables through the streaming jobs.

Each query delivers its input in chunks, stops and restarts the job between them, and returns the
job's final output table.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tremorline.functions.columns import length_or_zero
from tremorline.operators.feed import SLOT
from tremorline.runtime import create_work_folder, scratch_folder
from tremorline.sources.changelog import ChangeLog
from tremorline.sources.tables import load_table
from tremorline.streaming import files, picks, swarms
from tremorline.streaming.replay import Replay
from tremorline.streaming.sinks import StreamTarget, read_appended_batches

# Rows added to state per core in one micro-batch, which take a few hundred megabytes of heap.
_STATE_ROWS_PER_CORE = 200_000


def stream_pickfile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode pick files as they arrive, keeping the latest version of each event."""
    with _replay_context(spark) as (replay, target):
        pickfiles = replay.stream(load_table(spark, data_dir, "pickfiles", spread=True))
        replay.run(lambda: files.ingest_pickfiles(pickfiles, target))
    n_picks = length_or_zero("observations.phase").alias("n_picks")
    events = ChangeLog(spark, target.table).read()
    return events.select(
        "event_id",
        "file_path",
        "modified_at",
        "latitude",
        "longitude",
        "magnitude",
        n_picks,
    )


def stream_archive_relocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relocate archived events by grid search, processing each incoming line exactly once."""
    stations = load_table(spark, data_dir, "stations")
    with _replay_context(spark) as (replay, target):
        lines = replay.stream(load_table(spark, data_dir, "archive_lines", spread=True))
        replay.run(lambda: files.relocate_lines(lines, stations, target))
    return read_appended_batches(spark, target.table)


def stream_pick_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert picks by event, station and phase, handling duplicate and out-of-order messages."""
    columns = (*SLOT, "pick_id", "arrived_at", "pick_quality", "received_at")
    with _replay_context(spark) as (replay, target):
        feed = replay.stream(load_table(spark, data_dir, "pick_feed").select(*columns))
        replay.run(lambda: picks.keep_current_picks(feed, target))
    return ChangeLog(spark, target.table).read().select(*columns)


def stream_station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily health metrics per station: pick count, false triggers and latency."""
    with _rate_limited_replay_context(spark) as (replay, target):
        feed = _stream_ordered_feed(replay, data_dir)
        replay.run(lambda: picks.track_station_activity(feed, target))
    return ChangeLog(spark, target.table).read()


def stream_event_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on events once four stations report, with the alert-time and final centroids."""
    stations = load_table(spark, data_dir, "stations")
    with _replay_context(spark) as (replay, target):
        feed = _stream_ordered_feed(replay, data_dir)
        replay.run(lambda: picks.announce_events(feed, stations, target))
    return ChangeLog(spark, target.table).read()


def stream_pick_origin_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join automatic picks to reviewed origins, emitting unmatched picks after a day."""
    with _rate_limited_replay_context(spark) as (replay, target):
        feed = _stream_ordered_feed(replay, data_dir)
        heartbeats = replay.heartbeats()
        quakes = load_table(spark, data_dir, "quakes").drop("observations")
        origins = replay.stream(quakes, "loaded_at")
        replay.run(
            lambda: picks.join_picks_to_origins(feed, origins, heartbeats, target)
        )
    return read_appended_batches(spark, target.table)


def stream_network_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect candidate earthquakes from coincident P picks at nearby stations."""
    stations = load_table(spark, data_dir, "stations")
    with _rate_limited_replay_context(spark) as (replay, target):
        feed = _stream_ordered_feed(replay, data_dir)
        heartbeats = replay.heartbeats()
        replay.run(
            lambda: picks.detect_network_triggers(feed, heartbeats, stations, target)
        )
    return read_appended_batches(spark, target.table)


def stream_swarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize quakes into swarms per grid cell with a one-day gap, updating on late data."""
    with _replay_context(spark) as (replay, target):
        quakes = load_table(spark, data_dir, "quakes").drop("observations")
        quake_stream = replay.stream(quakes, "loaded_at")
        replay.run(lambda: swarms.track_swarms(quake_stream, target))
    return ChangeLog(spark, target.table).read()


@contextmanager
def _replay_context(spark: SparkSession) -> Iterator[tuple[Replay, StreamTarget]]:
    with scratch_folder(spark) as input_dir:
        yield Replay(spark, input_dir), StreamTarget(
            create_work_folder(spark, "stream")
        )


@contextmanager
def _rate_limited_replay_context(
    spark: SparkSession,
) -> Iterator[tuple[Replay, StreamTarget]]:
    """Cap the micro-batch size so that in-memory state stays bounded as the input grows."""
    cores = spark.sparkContext.defaultParallelism
    with scratch_folder(spark) as input_dir:
        replay = Replay(spark, input_dir, rows_per_core=_STATE_ROWS_PER_CORE)
        yield replay, StreamTarget(
            create_work_folder(spark, "stream"), partitions=cores
        )


def _stream_ordered_feed(replay: Replay, data_dir: str) -> DataFrame:
    feed = load_table(replay.spark, data_dir, "pick_feed")
    return replay.stream(
        feed.select("pick_id", *SLOT, "arrived_at", "received_at"), "received_at"
    )
