"""Queries that build, scan, audit and compact the monthly archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min

from tremorline.functions import batches
from tremorline.functions.columns import length_or_zero
from tremorline.operators import archive
from tremorline.plans import augment, upkeep
from tremorline.plans.screening import screen_archive
from tremorline.queries.workspace import workspace
from tremorline.sources.archive import read_archive
from tremorline.sources.tables import load_table


def augment_batch(
    spark: SparkSession, data_dir: str, batch: int = 19800101
) -> DataFrame:
    """Write a perturbed copy of the parsed catalog and return one row per source observation."""
    with workspace(spark, data_dir, "batch") as work:
        documents_path = work.unpack_event_docs()
        return augment.augment_batch(
            spark, documents_path, work.output, work.quarantine, batch
        )


def build_monthly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a year of perturbed batches and return per-batch counts from the written files."""
    with workspace(spark, data_dir, "archive") as work:
        augment.build_monthly_archive(
            spark,
            work.unpack_event_docs(),
            work.output,
            work.quarantine,
            compression="snappy",
        )
    return archive.count_batches(read_archive(spark, work.output))


def archive_month_scan(
    spark: SparkSession, data_dir: str, months_per_year: int = 1, years: int = 1
) -> DataFrame:
    """Return one typed event per line from the first months of the archive's first years."""
    months = batches.leading_months(months_per_year, years)
    with workspace(spark, data_dir, "scan") as work:
        lines = read_archive(spark, work.unpack_archive(), months)
        events = screen_archive(
            lines,
            work.quarantine,
            archive.SUMMARY_HEADER_FIELDS,
            archive.SUMMARY_PICK_FIELDS,
        )
    return archive.describe_events(events)


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into a typed, deduplicated table and return a summary of each event."""
    lines = load_table(spark, data_dir, "archive_lines", spread=True)
    with workspace(spark, data_dir, "compact") as work:
        table = upkeep.compact_archive(lines, work.output, work.quarantine)
    return table.read().select(
        "event_id",
        "batch",
        "batch_month",
        "n_lines",
        "latitude",
        "longitude",
        length_or_zero("observations.arrival_time").alias("n_picks"),
        array_min("observations.arrival_time").alias("first_arrival"),
    )


def archive_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each batch for missing events, duplicates and lines archived under the wrong month."""
    return archive.audit_batches(
        load_table(spark, data_dir, "archive_lines", spread=True)
    )
