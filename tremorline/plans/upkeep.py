"""Maintenance jobs for the stored catalog, locations, station table and archive.

Each job commits one new table version. An interrupted job leaves the previous version readable,
and reapplying the same input is idempotent. Merges return the merged table with the
``action`` taken on each row: ``inserted``, ``updated`` or ``kept``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tremorline.functions.batches import batch_of
from tremorline.functions.numbers import integer_divide
from tremorline.operators import catalog, duplicates, network
from tremorline.operators.archive import deduplicate_events
from tremorline.operators.documents import parse_documents, select_rejected
from tremorline.operators.keyed import replace_by_key
from tremorline.plans.ingest import decode_and_quarantine
from tremorline.runtime import checkpointed, run_concurrently
from tremorline.sources.folders import Folder
from tremorline.sources.quarantine import write_quarantine
from tremorline.sources.stations import parse_station_lines
from tremorline.sources.versioned import MergeResult, VersionedTable, with_id_block


def store_catalog(quakes: DataFrame, path: str) -> None:
    """Write a catalog in the table layout that :func:`merge_pickfiles` expects."""
    _catalog_table(quakes.sparkSession, path).replace(with_id_block(quakes))


def merge_pickfiles(files: DataFrame, path: str, quarantine: str) -> DataFrame:
    """Upsert incoming pick files into a stored catalog, keeping each event's latest version."""
    latest_events = catalog.get_latest_versions(
        decode_and_quarantine(files, quarantine)
    )
    updates = with_id_block(catalog.to_catalog_rows(latest_events))
    merged = _catalog_table(files.sparkSession, path).merge(
        updates, catalog.upsert_newer
    )
    return _union_with_actions(merged).drop("id_block")


def merge_duplicates(quakes: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write an ``id_map`` from every id to its ``kept_id``, and a deduplicated ``catalog``.

    Both tables are published atomically to a new folder, then read back and returned.
    """
    spark = quakes.sparkSession
    survivors = duplicates.choose_survivors(quakes)
    tables = {
        "id_map": duplicates.build_id_map(quakes, survivors),
        "catalog": duplicates.merge_entries(quakes, survivors),
    }
    with Folder(spark, output).publishing() as staging:
        for name, df in tables.items():
            df.write.parquet((staging / name).path)
    return tuple(spark.read.parquet(f"{output}/{name}") for name in tables)


def store_locations(locations: DataFrame, path: str) -> None:
    """Write locations in the table layout that :func:`merge_locations` expects."""
    _location_table(locations.sparkSession, path).replace(_with_batch_year(locations))


def merge_locations(fresh: DataFrame, path: str) -> DataFrame:
    """Upsert locations by event and method, rewriting only the affected method/year partitions."""
    merged = _location_table(fresh.sparkSession, path).merge(
        checkpointed(_with_batch_year(fresh)),
        partial(replace_by_key, keys=["event_id", "method"]),
    )
    return _union_with_actions(merged).drop("batch_year")


def store_stations(stations: DataFrame, path: str) -> None:
    """Write stations in the table layout that :func:`merge_station_lists` expects."""
    VersionedTable(stations.sparkSession, path).replace(stations)


def merge_station_lists(lines: DataFrame, path: str, quarantine: str) -> DataFrame:
    """Parse the raw lines of newer station lists and merge them into a stored station table."""
    parsed = parse_station_lines(lines)
    reason = (
        when(col("sta").isNull(), "no_code").otherwise("bad_position").alias("reason")
    )
    write_quarantine(
        parsed.filter(~col("valid")).select(*lines.columns, reason), quarantine
    )
    table = VersionedTable(lines.sparkSession, path)
    return _union_with_actions(
        table.merge(network.latest_corrections(parsed), network.apply_corrections)
    )


def compact_archive(lines: DataFrame, path: str, quarantine: str) -> VersionedTable:
    """Compact archive lines into a typed Parquet table, deduplicated by event.

    The table is partitioned by ``batch_month``, and every partition with an event in ``lines`` is
    overwritten. Lines may be archived under the wrong month, so pass the whole archive.
    """
    table = VersionedTable(lines.sparkSession, path, partition_by=["batch_month"])
    rejected = select_rejected(
        parse_documents(lines, header=(), picks=()), *lines.columns
    )
    run_concurrently(
        lines.sparkSession,
        [
            lambda: table.replace_partitions(deduplicate_events(lines)),
            lambda: write_quarantine(rejected, quarantine),
        ],
    )
    return table


def _union_with_actions(merged: MergeResult) -> DataFrame:
    return merged.rewritten.unionByName(
        merged.untouched.withColumn("action", lit("kept"))
    )


def _catalog_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, partition_by=["id_block"])


def _location_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, partition_by=["method", "batch_year"])


def _with_batch_year(locations: DataFrame) -> DataFrame:
    return locations.withColumn(
        "batch_year", integer_divide(batch_of(col("event_id")), 10_000)
    )
