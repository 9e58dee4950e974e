"""Streaming jobs that decode incoming pick files and relocate events from new archive lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremorline.operators.catalog import VERSION_ORDER
from tremorline.operators.documents import accepted, select_rejected
from tremorline.operators.grid_search import GRID_HEADER, GRID_PICKS
from tremorline.operators.locate import locate_on_grid
from tremorline.operators.pickfiles import (
    HeaderRules,
    select_invalid_files,
    decode_pickfiles,
    select_valid_files,
)
from tremorline.plans.screening import parse_lines_once
from tremorline.runtime import checkpointed
from tremorline.sources.changelog import ChangeLog
from tremorline.sources.folders import Folder
from tremorline.sources.text_files import list_files, read_listed_files
from tremorline.streaming.sinks import StreamTarget, append_batch, start_stream


def ingest_pickfiles(
    files: DataFrame, target: StreamTarget, rules: HeaderRules = HeaderRules()
) -> StreamingQuery:
    """Maintain a :class:`ChangeLog` of each event's latest pick file, regardless of arrival order."""
    return start_stream(
        files,
        target,
        lambda batch_df, batch_id: _ingest_batch(batch_df, batch_id, target, rules),
    )


def ingest_folder(
    spark: SparkSession,
    inbox: str,
    target: StreamTarget,
    rules: HeaderRules = HeaderRules(),
) -> StreamingQuery:
    """Like :func:`ingest_pickfiles`, but poll a folder for new or modified raw files.

    Spark's file stream source lists files on the driver and skips empty ones. Here the stream only
    triggers each poll: executors list the folder, and a log of ingested files identifies new ones.
    """

    def poll_inbox(trigger_df: DataFrame, batch_id: int) -> None:
        folder = Folder(trigger_df.sparkSession, inbox)
        new_files_df = list_files(folder)
        file_log = ChangeLog(
            trigger_df.sparkSession, f"{target.folder}/files", new_files_df.columns
        )
        if file_log.last_batch() >= 0:
            new_files_df = checkpointed(
                new_files_df.join(file_log.read(), new_files_df.columns, "left_anti")
            )
            if file_log.last_batch() < batch_id and new_files_df.isEmpty():
                return
        # Write the log first so that a retried micro-batch reads the same files.
        file_log.append(new_files_df, batch_id)
        _ingest_batch(
            read_listed_files(file_log.rows_of_batch(batch_id), folder),
            batch_id,
            target,
            rules,
        )

    rate_df = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    return start_stream(rate_df, target, poll_inbox)


def relocate_lines(
    lines: DataFrame, stations: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Append the grid-search location of each archive line, without grouping or shuffling lines."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines_once(
            batch_df, GRID_HEADER, GRID_PICKS, needs_origin=True
        )
        append_batch(
            select_rejected(parsed_df, *batch_df.columns), target.quarantine, batch_id
        )
        locations_df = locate_on_grid(
            accepted(parsed_df), stations, "archive_month", each_row=True
        )
        append_batch(locations_df, target.table, batch_id)

    return start_stream(lines, target, process_batch)


def _ingest_batch(
    files: DataFrame, batch_id: int, target: StreamTarget, rules: HeaderRules
) -> None:
    decoded_df = checkpointed(decode_pickfiles(files, rules))
    append_batch(select_invalid_files(decoded_df), target.quarantine, batch_id)
    event_log = ChangeLog(files.sparkSession, target.table, ["event_id"], VERSION_ORDER)
    event_log.append(select_valid_files(decoded_df), batch_id)
