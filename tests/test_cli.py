"""CLI tests using small directories of synthetic input files."""

import pytest

from tests.builders import START, frame, make_message, quake
from tremorline import cli, schemas
from tremorline.sources.database import JdbcDatabase, TableExistsError
from tremorline.streaming.sinks import read_appended_batches


@pytest.fixture
def run(spark):
    def run_command(command, **options):
        arg_pairs = [
            (f"--{name.replace('_', '-')}", str(value))
            for name, value in options.items()
        ]
        cli.main([command, *(arg for pair in arg_pairs for arg in pair)], spark)

    return run_command


def test_custom_locator_results_are_merged_and_published(
    spark, run, archive, station_csv, tmp_path
):
    table_options = {"database": tmp_path / "trial", "table": "own"}
    locator = "tremorline.operators.custom:station_centroid"
    run(
        "relocate-with",
        archive=archive,
        stations=station_csv,
        locator=locator,
        **table_options,
    )
    run("merge-locations", output=tmp_path / "store", **table_options)
    run("publish", locations=tmp_path / "store", database=tmp_path / "live")
    assert spark.read.parquet(f"{tmp_path}/live/locations_centroid").count() == 3


def test_passes_parameters_to_custom_locator(
    spark, run, archive, station_csv, tmp_path
):
    locator_options = {
        "locator": "tremorline.operators.custom:earliest_stations",
        "parameters": '{"k": 1}',
    }
    table_options = {"database": tmp_path / "trial", "table": "own"}
    run(
        "relocate-with",
        archive=archive,
        stations=station_csv,
        **locator_options,
        **table_options,
    )
    locations = spark.read.parquet(f"{tmp_path}/trial/own").collect()
    assert {(row.longitude, row.latitude) for row in locations} == {(-121.75, 45.75)}


def test_heartbeat_flushes_unmatched_picks_from_idle_stream(spark, run, tmp_path):
    feed_options = {"inbox": tmp_path / "feed", "heartbeats": tmp_path / "beats"}
    picks = [make_message(n, event_id, "AAA", 0.0) for n, event_id in enumerate([1, 2])]
    frame(spark, picks, schemas.FEED_PICK_SCHEMA).write.parquet(
        str(feed_options["inbox"])
    )
    frame(spark, [quake(1, loaded_at=START)], schemas.QUAKE_SCHEMA).write.parquet(
        f"{tmp_path}/origins"
    )

    def run_stream_join():
        run(
            "watch-origins",
            **feed_options,
            origins=tmp_path / "origins",
            output=tmp_path / "job",
        )
        joined_df = read_appended_batches(spark, f"{tmp_path}/job/table")
        return dict(joined_df.select("event_id", "matched").collect())

    assert run_stream_join() == {1: True}
    run("heartbeat", heartbeats=feed_options["heartbeats"], until="2001-03-10")
    assert run_stream_join() == {1: True, 2: False}


def test_rejects_unknown_method_before_spark_starts():
    with pytest.raises(SystemExit):
        cli.main(
            "relocate --archive a --stations s --table t --quarantine q --method 3".split()
        )


def test_scores_custom_locator_with_parameters(spark, run, small_dir, tmp_path):
    locator_options = {
        "locator": "tremorline.operators.custom:earliest_stations",
        "parameters": '{"k": 2}',
    }
    run(
        "score-locator",
        data_dir=small_dir,
        output=tmp_path / "scores",
        **locator_options,
    )
    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    mean_errors = dict(scores_df.groupBy("locator").avg("error_km").collect())
    assert mean_errors["grid_demeaned"] < min(
        mean_errors["centroid"], mean_errors["custom"]
    )


def test_passes_jdbc_options_to_database(spark, run, archive, station_csv, tmp_path):
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    url = f"jdbc:derby:{tmp_path}/tables"
    job_options = {
        "archive": archive,
        "stations": station_csv,
        "quarantine": tmp_path / "bad",
        "method": 2,
    }
    job_options |= {"database": url, "jdbc_options": '{"create": true}'}
    with pytest.raises(ValueError, match="cannot share"):
        run("relocate", **job_options, table="grid", usage_table="GRID")
    run("relocate", **job_options, table="grid", usage_table="used")
    with pytest.raises(TableExistsError):
        run("relocate", **job_options, table="again", usage_table="used")
    database = JdbcDatabase(spark, url)
    assert [database.read_table(name).count() for name in ("grid", "used")] == [3, 4]
    assert not database.has_table("again")
