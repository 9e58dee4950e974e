"""Queries for station metadata, station usage and network coverage."""

from pyspark.sql import DataFrame, SparkSession

from tremorline.operators import coverage, network, siting
from tremorline.operators.documents import parse_archive_events
from tremorline.plans import relocate, upkeep
from tremorline.plans.publish import USAGE_TABLE
from tremorline.queries.workspace import workspace
from tremorline.sources.stations import parse_station_lines
from tremorline.sources.tables import load_catalog, load_table


def station_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the station list updates into typed rows with a validity flag."""
    return parse_station_lines(load_table(spark, data_dir, "station_lines")).drop(
        "csv_line"
    )


def station_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the number of distinct archive events recorded by each listed station."""
    with workspace(spark, data_dir, "usage") as ws:
        relocate.store_station_usage(
            spark, ws.unpack_archive(), ws.unpack_stations(), ws.database, USAGE_TABLE
        )
    return ws.database.read_table(USAGE_TABLE)


def station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five stations by event count."""
    lines = load_table(spark, data_dir, "archive_lines", spread=True)
    events = parse_archive_events(lines, header=(), picks=["station"])
    usage = network.station_usage(events, load_table(spark, data_dir, "stations"))
    return network.rank_stations(usage)


def station_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unlisted, duplicate and unused stations, and missing or conflicting coordinates."""
    return network.audit_stations(*load_catalog(spark, data_dir))


def merge_station_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the station list updates into a stored copy of the station table."""
    lines = load_table(spark, data_dir, "station_lines")
    with workspace(spark, data_dir, "stations") as ws:
        upkeep.store_stations(load_table(spark, data_dir, "stations"), ws.output)
        return upkeep.merge_station_lists(lines, ws.output, ws.quarantine)


def relocate_after_station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new centroids of events affected by the station list updates."""
    station_updates = parse_station_lines(load_table(spark, data_dir, "station_lines"))
    corrections = network.latest_corrections(station_updates)
    return network.compare_corrected_centroids(
        *load_catalog(spark, data_dir), corrections
    )


def station_detection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's detection rate for events within 50 km."""
    return coverage.detection_rates(*load_catalog(spark, data_dir))


def station_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five most similar stations by Jaccard similarity of recorded events."""
    return coverage.rank_station_partners(load_table(spark, data_dir, "quakes"))


def azimuthal_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest azimuthal gap between the stations that recorded each event."""
    return coverage.azimuthal_gaps(*load_catalog(spark, data_dir))


def plan_new_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten new station sites that close the most azimuthal gaps for poorly covered events."""
    return siting.choose_sites(*load_catalog(spark, data_dir, spread=True))
