"""Restartable end-to-end pipeline from raw pick files to stored locations."""

from functools import partial

from pyspark.sql import SparkSession

from tremorline.operators.augment import EXACT_COPY, Perturbation
from tremorline.operators.grid_search import GRID_HEADER, GRID_PICKS
from tremorline.operators.locate import Method, locate
from tremorline.operators.network import station_usage
from tremorline.operators.pickfiles import HeaderRules
from tremorline.plans.augment import build_monthly_archive
from tremorline.plans.ingest import ingest_pickfiles
from tremorline.plans.publish import USAGE_TABLE, location_table
from tremorline.plans.screening import screen_archive
from tremorline.runtime import run_concurrently
from tremorline.sources.archive import read_archive
from tremorline.sources.database import FolderDatabase
from tremorline.sources.stations import read_station_list
from tremorline.sources.versioned import VersionedTable


def pickfiles_to_locations(
    spark: SparkSession,
    pickfiles_path: str,
    stations_path: str,
    output: str,
    num_months: int = 1,
    copies: int = 1,
    perturbation: Perturbation = EXACT_COPY,
    rules: HeaderRules = HeaderRules(),
) -> FolderDatabase:
    """Decode, archive, locate by all methods and count station usage; return the result tables.

    Writes ``documents``, ``archive``, ``tables`` and ``quarantine`` folders under ``output``. Each
    stage commits its result atomically, so a restart skips only the completed stages.
    By default, events are archived unperturbed as the single batch 19800101.
    """
    documents_path = f"{output}/documents"
    archive_path = f"{output}/archive"
    if not VersionedTable(spark, documents_path).version():
        ingest_pickfiles(
            spark,
            pickfiles_path,
            documents_path,
            f"{output}/quarantine/pickfiles",
            rules,
        )
    build_monthly_archive(
        spark,
        documents_path,
        archive_path,
        f"{output}/quarantine/documents",
        0,
        num_months,
        copies,
        perturbation,
    )

    database = FolderDatabase(spark, f"{output}/tables")
    table_builders = {
        location_table(method): partial(locate, method=method) for method in Method
    }
    table_builders[USAGE_TABLE] = station_usage
    missing_tables = [
        table for table in table_builders if not database.has_table(table)
    ]
    if missing_tables:
        lines = read_archive(spark, archive_path)
        stations = read_station_list(spark, stations_path)
        events = screen_archive(
            lines, f"{output}/quarantine/archive", GRID_HEADER, GRID_PICKS
        )

        def write_table(table: str) -> None:
            database.create_table(table, table_builders[table](events, stations))

        run_concurrently(
            spark, [partial(write_table, table) for table in missing_tables]
        )
    return database
