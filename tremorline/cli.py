"""Command-line interface with one subcommand per job."""

import argparse
import importlib
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, percentile_approx

from tremorline import schemas
from tremorline.functions import batches
from tremorline.operators import network, periods, recovery
from tremorline.operators.augment import Perturbation
from tremorline.operators.custom import Locator
from tremorline.operators.grid_search import OriginShift
from tremorline.operators.locate import Method
from tremorline.operators.pickfiles import HeaderRules
from tremorline.plans import augment, chain, ingest, publish, relocate, sync, upkeep
from tremorline.queries.index import all_queries
from tremorline.runtime import build_session
from tremorline.sources.archive import read_archive
from tremorline.sources.database import URL_ENV_VAR, open_database
from tremorline.sources.stations import read_station_lines, read_station_list
from tremorline.sources.tables import load_catalog, load_table
from tremorline.sources.text_files import read_text_files
from tremorline.sources.versioned import VersionedTable
from tremorline.streaming import files, inboxes, picks, swarms
from tremorline.streaming.sinks import StreamTarget

_PATHS = {
    "pickfiles": "folder of raw pick files",
    "documents": "folder of event documents",
    "archive": "root of the monthly archive",
    "store": "address of the archive's copy, such as s3a://bucket/archive",
    "stations": "headerless station CSV",
    "lists": "folder of later station lists",
    "inbox": "folder in which the stream's files land",
    "origins": "folder in which catalog rows land",
    "heartbeats": "folder in which heartbeats land",
    "locations": "location store that merge-locations keeps",
    "data_dir": "folder of the landing tables",
    "output": "where the result is kept",
    "quarantine": "where unusable input is set aside",
}

# argparse settings for each command parameter. A parameter without a default is required.
_OPTIONS = {
    **{name: {"help": text, "metavar": "PATH"} for name, text in _PATHS.items()},
    "database": {"help": f"JDBC URL or folder (default: ${URL_ENV_VAR})"},
    "jdbc_class": {"help": "class of the JDBC library, if the URL does not tell it"},
    "jdbc_options": {
        "type": json.loads,
        "metavar": "JSON",
        "help": "of the connection",
    },
    "table": {"help": "name of a table in the database"},
    "usage_table": {"help": "also store the stations' usage, under this name"},
    "method": {
        "type": int,
        "choices": [int(m) for m in Method],
        "help": "catalog, centroid, grid",
    },
    "shift": {
        "type": OriginShift,
        "choices": list(OriginShift),
        "help": "origin-time correction",
    },
    "months": {
        "type": int,
        "nargs": "+",
        "metavar": "yyyyMM01",
        "help": "default: all",
    },
    "max_months": {"type": int, "help": "stop after this many months"},
    "batch": {"type": int, "metavar": "yyyyMMdd"},
    "first_month": {"type": int, "help": "counted from January 1980 as 0"},
    "end_month": {"type": int, "help": "the first month that is not built"},
    "copies": {"type": int, "help": "batches per month"},
    "compression": {"help": "none, gzip, snappy, ..."},
    "seed": {"type": int},
    "period": {"type": int, "help": f"0 to {batches.PERIOD_COUNT - 1}"},
    "fraction_divisor": {
        "type": int,
        "help": "100 reads the origin's fraction as hundredths",
    },
    "time_zone": {"help": "of the headers' clock times"},
    "hemispheres": {
        "action": "store_true",
        "help": "honour the headers' N/S and E/W letters",
    },
    "include_unused": {
        "action": "store_true",
        "help": "list stations without events too",
    },
    "locator": {
        "metavar": "MODULE:FUNCTION",
        "help": "must be importable on the executors",
    },
    "parameters": {"type": json.loads, "metavar": "JSON", "help": 'such as {"k": 3}'},
    "interval": {"help": "such as '1 minute' (default: catch up and stop)"},
    "until": {
        "type": datetime.fromisoformat,
        "help": "ISO time, in UTC unless it says otherwise",
    },
    "name": {"help": "see the command 'queries'"},
}


def _ingest(
    spark,
    pickfiles,
    output,
    quarantine,
    fraction_divisor=1000,
    time_zone="UTC",
    hemispheres=False,
):
    """Parse raw pick files into event documents."""
    rules = HeaderRules(fraction_divisor, time_zone, hemispheres)
    ingest.ingest_pickfiles(spark, pickfiles, output, quarantine, rules)


def _augment(spark, documents, output, quarantine, batch, seed=0):
    """Write one perturbed copy of the documents."""
    augment.augment_batch(
        spark, documents, output, quarantine, batch, Perturbation(seed=seed)
    )


def _build_archive(
    spark,
    documents,
    output,
    quarantine,
    first_month=0,
    end_month=12,
    copies=batches.BATCHES_PER_MONTH,
    seed=0,
    compression="none",
):
    """Build a monthly archive of perturbed batches, or add its missing months."""
    calendar_args = (first_month, end_month, copies)
    added_months = augment.build_monthly_archive(
        spark,
        documents,
        output,
        quarantine,
        *calendar_args,
        Perturbation(seed=seed),
        compression,
    )
    print("months added:", *added_months)


def _sync_archive(spark, archive, store, months=None):
    """Sync new and changed archive months to an object store; rerun to resume."""
    for month, action in sync.sync_archive(
        read_archive(spark, archive, months), store
    ).items():
        print(month, action)


def _relocate(
    spark,
    archive,
    stations,
    table,
    method,
    quarantine,
    database=None,
    months=None,
    shift="sum",
    usage_table=None,
    jdbc_class=None,
    jdbc_options=None,
):
    """Locate the archive's events and write them to a new table."""
    db = open_database(spark, database, jdbc_class=jdbc_class, options=jdbc_options)
    relocate.relocate(
        spark,
        archive,
        stations,
        db,
        table,
        method,
        quarantine,
        months,
        shift,
        usage_table,
    )


def _relocate_with(
    spark,
    archive,
    stations,
    table,
    locator,
    database=None,
    months=None,
    parameters=None,
):
    """Locate the archive's events with a custom pandas function."""
    relocate.relocate_with(
        read_archive(spark, archive, months),
        read_station_list(spark, stations),
        open_database(spark, database),
        table,
        _import_locator(locator),
        parameters=parameters,
    )


def _score_locator(spark, data_dir, locator, output, parameters=None):
    """Measure location error of a custom locator and the built-in methods on synthetic events."""
    errors_df = recovery.score_recovery(
        *load_catalog(spark, data_dir), _import_locator(locator), parameters
    )
    errors_df.write.parquet(output)
    median_error = percentile_approx("error_km", 0.5).alias("median_error_km")
    by_locator = spark.read.parquet(output).groupBy("locator")
    by_locator.agg(count("error_km").alias("n_located"), median_error).show()


def _backfill(spark, archive, stations, output, quarantine, method=2, max_months=None):
    """Backfill locations for pending months, one month at a time."""
    completed_months = relocate.relocate_by_month(
        spark, archive, stations, output, quarantine, method, max_months
    )
    print("months finished:", *completed_months)


def _station_usage(
    spark,
    archive,
    stations,
    database=None,
    table=publish.USAGE_TABLE,
    months=None,
    include_unused=False,
):
    """Write per-station event counts to a table."""
    db = open_database(spark, database)
    relocate.store_station_usage(
        spark, archive, stations, db, table, months, include_unused
    )


def _run_all(spark, pickfiles, stations, output):
    """Run the pipeline from raw pick files to locations for all methods; rerun to resume."""
    chain.pickfiles_to_locations(spark, pickfiles, stations, output)


def _compact(spark, archive, output, quarantine):
    """Compact the archive into a typed table with one version of each event."""
    upkeep.compact_archive(read_archive(spark, archive), output, quarantine)


def _merge_pickfiles(spark, pickfiles, output, quarantine):
    """Upsert pick files into a stored catalog."""
    _show_action_counts(
        upkeep.merge_pickfiles(read_text_files(spark, pickfiles), output, quarantine)
    )


def _merge_duplicates(spark, data_dir, output):
    """Write a deduplicated catalog and a mapping from original to canonical event ids."""
    upkeep.merge_duplicates(load_table(spark, data_dir, "quakes"), output)


def _merge_locations(spark, table, output, database=None):
    """Upsert a table of locations into a location store."""
    _show_action_counts(
        upkeep.merge_locations(open_database(spark, database).read_table(table), output)
    )


def _merge_stations(spark, lists, output, quarantine):
    """Upsert station lists into a stored station table."""
    _show_action_counts(
        upkeep.merge_station_lists(read_station_lines(spark, lists), output, quarantine)
    )


def _publish(spark, locations, database=None):
    """Copy a location store into one new database table per method."""
    publish.publish_locations(
        VersionedTable(spark, locations).read(), open_database(spark, database)
    )


def _map(spark, period, output, database=None, seed=0):
    """Write a period's map points, the map extent and the station ranking as JSON."""
    db = open_database(spark, database)
    usage = db.read_table(publish.USAGE_TABLE)
    locations = publish.read_locations(db, period)
    periods.map_layers(locations, usage, period, seed).write.json(f"{output}/points")
    network.network_extent(usage).write.json(f"{output}/extent")
    network.rank_stations(usage).write.json(f"{output}/ranking")


def _watch_pickfiles(spark, pickfiles, output, interval=None):
    """Stream: keep the latest pick file for each event."""
    files.ingest_folder(
        spark, pickfiles, StreamTarget(output, interval)
    ).awaitTermination()


def _watch_archive(spark, archive, stations, output, interval=None):
    """Stream: relocate events as new archive files arrive."""
    lines = inboxes.watch_archive(spark, archive)
    station_list = read_station_list(spark, stations)
    files.relocate_lines(
        lines, station_list, StreamTarget(output, interval)
    ).awaitTermination()


def _watch_picks(spark, inbox, output, interval=None):
    """Stream: maintain the current picks from a feed of Parquet files."""
    feed_df = inboxes.read_table_stream(spark, inbox, schemas.FEED_PICK_SCHEMA)
    picks.keep_current_picks(feed_df, StreamTarget(output, interval)).awaitTermination()


def _watch_activity(spark, inbox, output, interval=None):
    """Stream: maintain daily health metrics for each station."""
    feed_df = inboxes.read_table_stream(spark, inbox, schemas.FEED_PICK_SCHEMA)
    picks.track_station_activity(
        feed_df, StreamTarget(output, interval)
    ).awaitTermination()


def _watch_alerts(spark, inbox, stations, output, interval=None):
    """Stream: emit an alert once four stations report an event, and maintain its centroid."""
    feed_df = inboxes.read_table_stream(spark, inbox, schemas.FEED_PICK_SCHEMA)
    target = StreamTarget(output, interval)
    picks.announce_events(
        feed_df, read_station_list(spark, stations), target
    ).awaitTermination()


def _watch_triggers(spark, inbox, heartbeats, stations, output, interval=None):
    """Stream: detect coincident P picks at nearby stations."""
    picks.detect_network_triggers(
        inboxes.read_table_stream(spark, inbox, schemas.FEED_PICK_SCHEMA),
        inboxes.read_heartbeat_stream(spark, heartbeats),
        read_station_list(spark, stations),
        StreamTarget(output, interval),
    ).awaitTermination()


def _watch_origins(spark, inbox, origins, heartbeats, output, interval=None):
    """Stream: join automatic picks to reviewed origins."""
    picks.join_picks_to_origins(
        inboxes.read_table_stream(spark, inbox, schemas.FEED_PICK_SCHEMA),
        inboxes.read_table_stream(spark, origins, schemas.QUAKE_SCHEMA),
        inboxes.read_heartbeat_stream(spark, heartbeats),
        StreamTarget(output, interval),
    ).awaitTermination()


def _heartbeat(spark, heartbeats, until):
    """Send a heartbeat marking an idle feed as complete up to the given time."""
    inboxes.send_heartbeat(
        spark, heartbeats, until if until.tzinfo else until.replace(tzinfo=UTC)
    )


def _watch_swarms(spark, inbox, output, interval=None):
    """Stream: track swarms in catalog rows that arrive as Parquet files."""
    quakes_df = inboxes.read_table_stream(spark, inbox, schemas.QUAKE_SCHEMA)
    swarms.track_swarms(quakes_df, StreamTarget(output, interval)).awaitTermination()


def _query(spark, name, data_dir, output=None):
    """Run a built-in query; show its first rows or write the full result as Parquet."""
    if name not in all_queries():
        raise SystemExit(f"there is no query {name!r}")
    result_df = all_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _queries():
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _import_locator(locator: str) -> Locator:
    module_name, _, function_name = locator.partition(":")
    return getattr(importlib.import_module(module_name), function_name)


def _show_action_counts(merged_df: DataFrame) -> None:
    merged_df.groupBy("action").count().show()


COMMANDS: dict[str, Callable[..., None]] = {
    "ingest": _ingest,
    "augment": _augment,
    "build-archive": _build_archive,
    "sync-archive": _sync_archive,
    "relocate": _relocate,
    "relocate-with": _relocate_with,
    "score-locator": _score_locator,
    "backfill": _backfill,
    "station-usage": _station_usage,
    "run-all": _run_all,
    "compact": _compact,
    "merge-pickfiles": _merge_pickfiles,
    "merge-duplicates": _merge_duplicates,
    "merge-locations": _merge_locations,
    "merge-stations": _merge_stations,
    "publish": _publish,
    "map": _map,
    "watch-pickfiles": _watch_pickfiles,
    "watch-archive": _watch_archive,
    "watch-picks": _watch_picks,
    "watch-activity": _watch_activity,
    "watch-alerts": _watch_alerts,
    "watch-triggers": _watch_triggers,
    "watch-origins": _watch_origins,
    "watch-swarms": _watch_swarms,
    "heartbeat": _heartbeat,
    "query": _query,
    "queries": _queries,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one option per parameter of each command."""
    parser = argparse.ArgumentParser(
        prog="tremorline", description="Earthquake jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in inspect.signature(command).parameters.values():
            if parameter.name != "spark":
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=required,
                    default=None if required else parameter.default,
                    **_OPTIONS[parameter.name],
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the job, creating a Spark session after parsing if needed."""
    arguments = vars(build_parser().parse_args(argv))
    command = COMMANDS[arguments.pop("command")]
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = spark or build_session()
    command(**arguments)
