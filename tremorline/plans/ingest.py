"""Ingest raw pick files or the automatic pick feed as event documents."""

from pyspark.sql import DataFrame, SparkSession

from tremorline.operators.documents import to_documents
from tremorline.operators.feed import nest_feed_picks, find_uncatalogued_picks
from tremorline.operators.keyed import latest_per_key
from tremorline.operators.pickfiles import (
    HeaderRules,
    select_invalid_files,
    decode_pickfiles,
    select_valid_files,
)
from tremorline.runtime import checkpointed, run_concurrently
from tremorline.sources.documents import write_documents
from tremorline.sources.quarantine import write_quarantine
from tremorline.sources.text_files import read_text_files


def decode_and_quarantine(
    files: DataFrame, quarantine: str, rules: HeaderRules = HeaderRules()
) -> DataFrame:
    """Decode pick files once, quarantine invalid files and return the events from valid ones."""
    decoded = checkpointed(decode_pickfiles(files, rules))
    write_quarantine(select_invalid_files(decoded), quarantine)
    return select_valid_files(decoded)


def ingest_pickfiles(
    spark: SparkSession,
    pickfiles_path: str,
    output: str,
    quarantine: str,
    rules: HeaderRules = HeaderRules(),
) -> None:
    """Decode a folder of pick files into one JSON document per event id.

    Deduplicates by event id, keeping the file whose path sorts last. A rerun overwrites the output.
    """
    events = decode_and_quarantine(
        read_text_files(spark, pickfiles_path), quarantine, rules
    )
    write_documents(
        to_documents(latest_per_key(events, ["event_id"], ["file_path"])), output
    )


def assemble_feed_events(
    feed: DataFrame, quakes: DataFrame, output: str, quarantine: str
) -> None:
    """Write catalog events with their automatic picks as documents for the location jobs.

    Picks with no matching catalog event are quarantined.
    """
    run_concurrently(
        feed.sparkSession,
        [
            lambda: write_documents(
                to_documents(nest_feed_picks(feed, quakes)), output
            ),
            lambda: write_quarantine(find_uncatalogued_picks(feed, quakes), quarantine),
        ],
    )
