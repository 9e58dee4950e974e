"""Batch queries on the automatic pick feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, get

from tremorline.operators import association, feed
from tremorline.operators.documents import parse_documents
from tremorline.plans import ingest
from tremorline.queries.workspace import workspace
from tremorline.runtime import create_work_folder
from tremorline.sources.documents import read_documents
from tremorline.sources.tables import load_table
from tremorline.sources.versioned import VersionedTable


def assemble_feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest feed picks into event documents for the location jobs; return one row per document."""
    with workspace(spark, data_dir, "assemble") as work:
        ingest.assemble_feed_events(
            *_load_feed_and_quakes(spark, data_dir), work.output, work.quarantine
        )
    header = ("ref_time", "latitude", "longitude", "n_sta", "n_phase")
    documents = read_documents(spark, work.output)
    return parse_documents(
        documents, "json_text", header, ["station", "arrival_time"]
    ).select(
        "event_id",
        *header,
        get("observations.arrival_time", 0).alias("first_arrival"),
        array_join("observations.station", ",").alias("station_order"),
    )


def feed_catalog_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched, missed and extra feed pick counts and timing error per station and phase."""
    return feed.compare_with_catalog(*_load_feed_and_quakes(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over a week in each station's picks and count the quakes during each gap."""
    return feed.find_outages(*_load_feed_and_quakes(spark, data_dir))


def station_usage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events per station by month, year and overall from stored sketches."""
    sketches = VersionedTable(spark, create_work_folder(spark, "sketches"))
    sketches.replace(
        feed.sketch_station_months(load_table(spark, data_dir, "pick_feed"))
    )
    return feed.estimate_station_usage(sketches.read())


def associate_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group feed picks into earthquakes by travel-time consistency, without using event ids."""
    picks, stations = (
        load_table(spark, data_dir, name) for name in ("pick_feed", "stations")
    )
    return association.associate_picks(picks, stations)


def uncatalogued_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List earthquakes detected in the raw feed but missing from the catalog, for review."""
    quakes = load_table(spark, data_dir, "quakes")
    return association.uncatalogued_quakes(associate_picks(spark, data_dir), quakes)


def _load_feed_and_quakes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "pick_feed"), load_table(
        spark, data_dir, "quakes"
    )
