"""Test that streaming output is unaffected by micro-batch boundaries, restarts and batch retries."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    START,
    STATIONS,
    document,
    frame,
    make_message,
    make_pickfile,
    quake,
    to_sorted_rows,
    write_files,
)
from tests.comparing import assert_same_rows, run_sql
from tremorline import schemas
from tremorline.functions.columns import length_or_zero
from tremorline.queries import streams_sql
from tremorline.sources.changelog import ChangeLog
from tremorline.sources.tables import load_table
from tremorline.streaming import files, inboxes, picks, sinks, swarms
from tremorline.streaming.replay import Replay
from tremorline.streaming.sinks import StreamTarget, read_appended_batches

DAY = 86_400


@pytest.fixture
def target(tmp_path):
    return StreamTarget(f"{tmp_path}/job")


@pytest.fixture
def crashing(monkeypatch):
    """Wrap a job to fail once, after writing a micro-batch but before Spark commits it, then restart."""
    failed_batch_ids = []

    def start_stream(rows, target, on_batch, **options):
        def write_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise OSError("lost the cluster")

        return sinks.start_stream(rows, target, write_then_fail, **options)

    for module in (files, picks, swarms):
        monkeypatch.setattr(module, "start_stream", start_stream)

    def run_with_restart(start_job):
        query = start_job()
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            assert "lost the cluster" in str(error)
            return start_job()
        return query

    yield lambda start_job: lambda: run_with_restart(start_job)
    assert failed_batch_ids


# Job name -> (start function, input names, whether the sink is append-only rather than a change log).
JOBS = {
    "pickfile_ingest": (files.ingest_pickfiles, ["files"], False),
    "archive_relocation": (files.relocate_lines, ["lines", "stations"], True),
    "pick_upsert": (picks.keep_current_picks, ["shuffled feed"], False),
    "station_activity": (picks.track_station_activity, ["feed"], False),
    "event_centroid": (picks.announce_events, ["feed", "stations"], False),
    "pick_origin_join": (
        picks.join_picks_to_origins,
        ["feed", "quakes", "heartbeats"],
        True,
    ),
    "network_triggers": (
        picks.detect_network_triggers,
        ["feed", "heartbeats", "stations"],
        True,
    ),
    "swarms": (swarms.track_swarms, ["quakes"], False),
}


def read_sink(spark, target, append_only):
    return (
        read_appended_batches(spark, target.table)
        if append_only
        else ChangeLog(spark, target.table).read()
    )


@pytest.mark.parametrize("job", JOBS)
def test_output_is_unaffected_by_batching_and_restart(
    spark, awkward_dir, tmp_path, target, crashing, job
):
    replay = Replay(spark, f"{tmp_path}/replay", deliveries=3)
    load = partial(load_table, spark, awkward_dir)
    sources = {
        "files": lambda: replay.stream(load("pickfiles")),
        "lines": lambda: replay.stream(load("archive_lines")),
        "shuffled feed": lambda: replay.stream(load("pick_feed")),
        "feed": lambda: replay.stream(load("pick_feed"), "received_at"),
        "quakes": lambda: replay.stream(load("quakes"), "loaded_at"),
        "stations": lambda: load("stations"),
        "heartbeats": replay.heartbeats,
    }
    start_job, input_names, append_only = JOBS[job]
    input_dfs = [sources[name]() for name in input_names]
    replay.run(crashing(lambda: start_job(*input_dfs, target)))

    result_df = read_sink(spark, target, append_only)
    if "observations" in result_df.columns:
        result_df = result_df.withColumn("n_picks", length_or_zero("observations"))
    expected = run_sql(getattr(streams_sql, f"STREAM_{job.upper()}"), awkward_dir)
    assert_same_rows(result_df.select(*expected.column_names).toArrow(), expected)


def test_late_quake_merges_two_swarms(spark, tmp_path, target):
    def process_batch(days):
        rows = [quake(int(day * 100), ref_time=day * DAY) for day in days]
        frame(spark, rows, schemas.QUAKE_SCHEMA).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        quakes_df = inboxes.read_table_stream(
            spark, f"{tmp_path}/inbox", schemas.QUAKE_SCHEMA
        )
        swarms.track_swarms(quakes_df, target).awaitTermination()
        return sorted(
            row.n_events for row in ChangeLog(spark, target.table).read().collect()
        )

    assert process_batch([0.0, 0.25, 0.5, 1.0, 1.5, 3.0, 3.25, 3.5, 3.75, 4.0]) == [
        5,
        5,
    ]
    assert process_batch([2.25]) == [11]


def test_out_of_order_pick_updates_alert_time(spark, tmp_path, target):
    stations_df = frame(spark, STATIONS, schemas.STATION_SCHEMA)

    def process_batch(*rows):
        frame(spark, rows, schemas.FEED_PICK_SCHEMA).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        feed_df = inboxes.read_table_stream(
            spark, f"{tmp_path}/inbox", schemas.FEED_PICK_SCHEMA
        )
        picks.announce_events(feed_df, stations_df, target).awaitTermination()
        alerts = ChangeLog(spark, target.table).read().toArrow().to_pylist()
        return [(row["alert_at"] - START, row["n_picks"]) for row in alerts]

    first_batch = [
        make_message(n, 1, code, n)
        for n, code in enumerate(["AAA", "AAA", "BBB", "CCC"], start=1)
    ]
    assert process_batch(*first_batch) == []
    assert process_batch(first_batch[0], make_message(9, 1, "DDD", 9)) == [
        (timedelta(seconds=11), 5)
    ]
    assert process_batch(make_message(0, 1, "EEE", 0)) == [(timedelta(seconds=6), 6)]


@pytest.fixture
def delivered(spark, tmp_path):
    """Return a factory for streams with one micro-batch per list of rows."""

    def make_stream(batches, schema):
        input_dir = f"{tmp_path}/inbox-{len(list(tmp_path.glob('inbox-*')))}"
        for rows in batches:
            frame(spark, rows, schema).coalesce(1).write.mode("append").parquet(
                input_dir
            )
        return inboxes.read_table_stream(spark, input_dir, schema, max_files=1)

    return make_stream


def test_write_amplification_is_bounded_over_twenty_batches(spark, delivered, tmp_path):
    codes = ["AAA", "BBB", "CCC", "DDD"]
    events = range(20)
    messages = (
        [make_message(4 * n + k, n, code, n) for k, code in enumerate(codes)]
        for n in events
    )
    quakes = (
        [quake(5 * n + k, ref_time=3.0 * DAY * n + k) for k in range(5)] for n in events
    )
    feed_df = delivered(messages, schemas.FEED_PICK_SCHEMA)
    quakes_df = delivered(quakes, schemas.QUAKE_SCHEMA)
    pickfiles_df = delivered(
        ([(str(n), make_pickfile(n), START)] for n in events), schemas.PICKFILE_SCHEMA
    )
    stations_df = frame(spark, STATIONS, schemas.STATION_SCHEMA)
    for query in [
        picks.keep_current_picks(feed_df, StreamTarget(f"{tmp_path}/upsert")),
        picks.announce_events(feed_df, stations_df, StreamTarget(f"{tmp_path}/alerts")),
        files.ingest_pickfiles(pickfiles_df, StreamTarget(f"{tmp_path}/ingest")),
        swarms.track_swarms(quakes_df, StreamTarget(f"{tmp_path}/swarms")),
    ]:
        query.awaitTermination()

    expected_counts = dict.fromkeys(["upsert/table", "alerts/picks"], 80)
    expected_counts |= dict.fromkeys(
        ["alerts/table", "ingest/table", "swarms/table", "swarms/days"], 20
    )
    for log, n_rows in expected_counts.items():
        assert ChangeLog(spark, f"{tmp_path}/{log}").read().count() == n_rows
        rows_written = (
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob(f"{log}/*/*.parquet")
        )
        assert sum(rows_written) <= 2 * n_rows


@pytest.mark.parametrize(
    "job", ["station_activity", "pick_origin_join", "network_triggers"]
)
def test_processes_pre_epoch_feed_and_quarantines_late_pick(
    spark, delivered, tmp_path, target, job
):
    offset = -40 * 365 * DAY
    first_batch = [
        make_message(n, 1, code, offset + 11 + n)
        for n, code in enumerate(["AAA", "BBB", "CCC"])
    ]
    first_batch += [
        make_message(3, None, "DDD", offset + 20, 60.0),
        make_message(4, 2, "DDD", offset + 12, 61.0),
    ]
    batches = [
        [*first_batch, first_batch[0]],
        [make_message(5, 2, "EEE", offset + 7 * DAY)],
        [make_message(6, None, None, offset + 7 * DAY)],
        [make_message(7, 1, "EEE", offset + 15)],
    ]
    feed_start = START + timedelta(seconds=offset)
    origin = quake(
        1,
        ref_time=feed_start.timestamp(),
        loaded_at=feed_start + timedelta(hours=24, seconds=14),
    )
    sources = {
        "feed": lambda: delivered(batches, schemas.FEED_PICK_SCHEMA),
        "quakes": lambda: delivered(
            [[origin, quake(3, loaded_at=feed_start + timedelta(7))]],
            schemas.QUAKE_SCHEMA,
        ),
        "stations": lambda: frame(
            spark, [(s[0], -121.5, 46.5) for s in STATIONS], schemas.STATION_SCHEMA
        ),
        "heartbeats": lambda: inboxes.read_heartbeat_stream(spark, f"{tmp_path}/beats"),
    }
    start_job, input_names, append_only = JOBS[job]
    start_job(*(sources[name]() for name in input_names), target).awaitTermination()

    day = feed_start.date()
    week_later = feed_start.date() + timedelta(7)
    expected = {
        "station_activity": [
            *((code, day, 1, 0, 0, 2.0) for code in ("AAA", "BBB", "CCC")),
            ("DDD", day, 2, 1, 1, 61.0),
            ("EEE", week_later, 1, 0, 0, 2.0),
        ],
        "pick_origin_join": [
            (0, 1, "AAA", False, None, None),
            (1, 1, "BBB", True, 1.5, 12_000),
            (2, 1, "CCC", True, 1.5, 13_000),
            (4, 2, "DDD", False, None, None),
        ],
        "network_triggers": [
            (-122, 46, feed_start + timedelta(0, 10), 4, feed_start + timedelta(0, 11))
        ],
    }
    result_df = read_sink(spark, target, append_only)
    assert (
        sorted(tuple(row.values()) for row in result_df.toArrow().to_pylist())
        == expected[job]
    )
    late_df = read_appended_batches(spark, target.quarantine)
    assert to_sorted_rows(late_df.select("pick.pick_id", "reason")) == [(7, "late")]


def test_skips_late_row_scan_for_on_time_micro_batches(spark, delivered, tmp_path):
    duplicate = make_message(1, 1, "AAA", 5)
    unassigned = make_message(2, None, "AAA", 6)
    batches = [
        [duplicate, duplicate, unassigned],
        [duplicate, make_message(3, 1, None, 7)],
    ]
    streams = (
        delivered(batches, schemas.FEED_PICK_SCHEMA),
        delivered([[quake(1, loaded_at=START)]], schemas.QUAKE_SCHEMA),
        inboxes.read_heartbeat_stream(spark, f"{tmp_path}/beats"),
    )
    target = StreamTarget(f"{tmp_path}/job", partitions=2)
    picks.join_picks_to_origins(*streams, target).awaitTermination()

    result_df = read_appended_batches(spark, target.table).select(
        "pick_id", "station", "matched"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, "AAA", True),
        (3, None, True),
    ]
    late_df = read_appended_batches(spark, target.quarantine)
    assert late_df.columns == ["pick", "origin", "reason"] and late_df.isEmpty()
    assert [path.name for path in tmp_path.glob("job/quarantine/micro*")] == [
        "micro_batch=0"
    ]


def test_upsert_keeps_latest_received_pick_regardless_of_batch_order(
    spark, delivered, target
):
    latest, tied, older = (
        make_message(n, 1, "AAA", 0, delay)
        for n, delay in ((5, 9.0), (4, 9.0), (6, 1.0))
    )
    other_picks = [
        make_message(7, 1, "AAA ", 0),
        make_message(8, 1, "AAA", 0, phase=None),
        make_message(9, None, "AAA", 0),
    ]
    feed_df = delivered(
        [[latest, *other_picks], [tied, older, latest]], schemas.FEED_PICK_SCHEMA
    )
    picks.keep_current_picks(feed_df, target).awaitTermination()
    assert to_sorted_rows(ChangeLog(spark, target.table).read().select("pick_id")) == [
        (5,),
        (7,),
    ]


def test_ingests_files_from_watched_folders(spark, tmp_path):
    target = StreamTarget(f"{tmp_path}/events")
    initial_files = {
        "desk/1": make_pickfile(1),
        "desk/2": make_pickfile("pending"),
        "0": "",
    }
    for new_files in (initial_files, {}, {"desk/3": ""}):
        raw_dir = write_files(tmp_path / "raw", new_files)
        files.ingest_folder(spark, raw_dir, target).awaitTermination()
    assert to_sorted_rows(
        ChangeLog(spark, target.table).read().select("file_path")
    ) == [("desk/1",)]
    rejected = to_sorted_rows(
        read_appended_batches(spark, target.quarantine).select("file_path", "reason")
    )
    assert rejected == [
        ("0", "no_header"),
        ("desk/2", "bad_id"),
        ("desk/3", "no_header"),
    ]

    archive_files = {
        "19800201/a.json": f"{document(1)}\n{document(1)}\njunk",
        "_staging/content/b": document(2),
    }
    lines_df = inboxes.watch_archive(
        spark, write_files(tmp_path / "archive", archive_files)
    )
    target = StreamTarget(f"{tmp_path}/locations")
    files.relocate_lines(
        lines_df, frame(spark, STATIONS, schemas.STATION_SCHEMA), target
    ).awaitTermination()
    assert [
        row[:2] for row in to_sorted_rows(read_appended_batches(spark, target.table))
    ] == [(19800201, 1)] * 2
    quarantine_df = read_appended_batches(spark, target.quarantine)
    assert to_sorted_rows(quarantine_df) == [(19800201, "junk", "not_a_document")]


def test_rate_limited_replay_keeps_state_size_bounded(spark, tmp_path):
    n_events = 400
    n_cores = spark.sparkContext.defaultParallelism
    messages = [
        make_message(n, n // 10, "AAA", n // 10 * DAY + n % 10)
        for n in range(10 * n_events)
    ]
    origins = [
        quake(n, [], loaded_at=START + timedelta(days=n, hours=5))
        for n in range(n_events)
    ]
    replay = Replay(
        spark, f"{tmp_path}/replay", deliveries=1, rows_per_core=560 // n_cores
    )
    streams = (
        replay.stream(
            frame(spark, messages + messages[::9], schemas.FEED_PICK_SCHEMA),
            "received_at",
        ),
        replay.stream(frame(spark, origins[::2], schemas.QUAKE_SCHEMA), "loaded_at"),
        replay.heartbeats(),
    )
    target = StreamTarget(f"{tmp_path}/job", partitions=2)
    queries = []

    def start_job():
        queries.append(picks.join_picks_to_origins(*streams, target))
        return queries[-1]

    replay.run(start_job)
    result_df = read_appended_batches(spark, target.table).select("pick_id", "matched")
    assert sorted(to_sorted_rows(result_df)) == [
        (n, n // 10 % 2 == 0) for n in range(len(messages))
    ]
    state_ops = [
        op
        for query in queries
        for progress in query.recentProgress
        for op in progress.stateOperators
    ]
    assert max(op.numRowsTotal for op in state_ops) < len(messages) / 3
    assert {op.numShufflePartitions for op in state_ops} == {2}
