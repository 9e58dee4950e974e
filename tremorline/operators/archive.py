"""Summaries, audits and compaction of the monthly archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    sha2,
    unhex,
)

from tremorline.functions.batches import batch_of, month_of, source_id_of
from tremorline.operators.documents import (
    accepted,
    parse_archive_events,
    parse_documents,
)
from tremorline.operators.keyed import latest_per_key
from tremorline.runtime import checkpointed
from tremorline.schemas import EVENT_COLUMNS

# Document fields required by `describe_events`.
SUMMARY_HEADER_FIELDS = (
    "event_type",
    "ref_time",
    "latitude",
    "longitude",
    "depth",
    "magnitude",
)
SUMMARY_PICK_FIELDS = ("arrival_time",)


def describe_events(events: DataFrame) -> DataFrame:
    """Return one flat row per archive event with its header, pick count and arrival time range."""
    return events.select(
        "archive_month",
        "event_id",
        *SUMMARY_HEADER_FIELDS,
        array_size("observations").alias("n_picks"),
        array_min("observations.arrival_time").alias("first_arrival"),
        array_max("observations.arrival_time").alias("last_arrival"),
    )


def count_batches(lines: DataFrame) -> DataFrame:
    """Return the event count, pick count and event id range per batch and archive month."""
    events = accepted(parse_documents(lines, header=(), picks=(), count_picks=True))
    batch = batch_of(col("event_id")).try_cast("int").alias("batch")
    return events.groupBy(batch, "archive_month").agg(
        count("*").alias("n_events"),
        F.sum("n_picks").alias("n_picks"),
        F.min("event_id").alias("min_event_id"),
        F.max("event_id").alias("max_event_id"),
    )


def audit_batches(lines: DataFrame) -> DataFrame:
    """Count the lines and events per batch, and how many are missing, conflicting or misfiled.

    Lines are compared by SHA-256 digest to avoid shuffling their text.
    """
    event_id = col("event_id")
    is_misfiled = col("archive_month") != month_of(batch_of(event_id))
    event_stats = checkpointed(
        parse_archive_events(lines, header=(), picks=())
        .filter(event_id >= 0)
        .groupBy("event_id", unhex(sha2("json_line", 256)))
        .agg(count("*").alias("n_lines"), count_if(is_misfiled).alias("n_misfiled"))
        .groupBy("event_id")
        .agg(
            count("*").alias("n_texts"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_misfiled").alias("n_misfiled"),
        )
    )
    n_sources = event_stats.agg(count_distinct(source_id_of(event_id))).scalar()
    batches = event_stats.groupBy(batch_of(event_id).alias("batch")).agg(
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_events"),
        count_if(col("n_texts") > 1).alias("n_conflicts"),
        F.sum("n_misfiled").alias("n_misfiled"),
    )
    n_missing = (n_sources - col("n_events")).alias("n_missing")
    return batches.select(
        "batch", "n_lines", "n_events", n_missing, "n_conflicts", "n_misfiled"
    )


def deduplicate_events(lines: DataFrame) -> DataFrame:
    """Return one fully parsed event per id from its latest month, breaking ties by greatest text.

    Adds ``batch``, ``batch_month`` (the expected archive month) and ``n_lines`` (the line count
    before deduplication). Only ids are parsed before the shuffle, and only the retained lines are
    parsed in full.
    """
    keyed_lines = parse_archive_events(lines, header=(), picks=())
    order_by = ("archive_month", "json_line")
    latest = latest_per_key(
        keyed_lines, ["event_id"], order_by, count("*").alias("n_lines")
    )
    batch = batch_of(col("event_id"))
    return parse_archive_events(latest.drop("event_id")).select(
        *EVENT_COLUMNS,
        "n_lines",
        batch.alias("batch"),
        month_of(batch).alias("batch_month"),
    )
