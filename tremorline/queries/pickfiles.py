"""Queries that ingest and process raw pick files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from tremorline.functions.columns import length_or_zero
from tremorline.operators.documents import parse_documents
from tremorline.operators.pickfiles import (
    HeaderRules,
    select_invalid_files,
    decode_pickfiles,
    flatten_picks,
    select_valid_files,
)
from tremorline.plans import chain, ingest, upkeep
from tremorline.plans.publish import read_locations
from tremorline.queries.workspace import workspace
from tremorline.schemas import EVENT_HEADER_COLUMNS
from tremorline.sources.documents import read_documents
from tremorline.sources.quarantine import read_quarantine, write_quarantine
from tremorline.sources.tables import load_table


def ingest_pickfiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pick files as one JSON document per event ID and return one row per document."""
    with workspace(spark, data_dir, "ingest") as ws:
        ingest.ingest_pickfiles(spark, ws.unpack_pickfiles(), ws.output, ws.quarantine)
    events = parse_documents(
        read_documents(spark, ws.output), "json_text", picks=["phase"]
    )
    return events.select(
        *EVENT_HEADER_COLUMNS, array_size("observations").alias("n_picks")
    )


def pickfile_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pick in the valid files, with its absolute arrival time."""
    files = load_table(spark, data_dir, "pickfiles", spread=True)
    return flatten_picks(select_valid_files(decode_pickfiles(files)))


def pickfile_headers_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid files' headers with fractional seconds as hundredths and hemispheres applied."""
    files = load_table(spark, data_dir, "pickfiles", spread=True)
    decoded = decode_pickfiles(
        files, HeaderRules(fraction_divisor=100, hemispheres=True)
    )
    return select_valid_files(decoded).select("file_path", *EVENT_HEADER_COLUMNS)


def pickfile_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine files that cannot be decoded and return each with its first validation error."""
    files = load_table(spark, data_dir, "pickfiles", spread=True)
    with workspace(spark, data_dir, "validate") as ws:
        write_quarantine(select_invalid_files(decode_pickfiles(files)), ws.quarantine)
    return read_quarantine(spark, ws.quarantine).select("file_path", "reason")


def pickfiles_to_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on pick files and return the stored locations for all methods."""
    with workspace(spark, data_dir, "chain") as ws:
        database = chain.pickfiles_to_locations(
            spark, ws.unpack_pickfiles(), ws.unpack_stations(), ws.output
        )
    return read_locations(database)


def merge_pickfiles_into_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pick files into a stored copy of the catalog and return one row per merged event."""
    files = load_table(spark, data_dir, "pickfiles", spread=True)
    with workspace(spark, data_dir, "catalog") as ws:
        upkeep.store_catalog(load_table(spark, data_dir, "quakes"), ws.output)
        merged = upkeep.merge_pickfiles(files, ws.output, ws.quarantine)
    return merged.select(
        "event_id",
        "action",
        "latitude",
        "longitude",
        "magnitude",
        length_or_zero("observations.phase").alias("n_picks"),
        col("loaded_at").alias("version_at"),
    )
