"""Incrementally sync the monthly archive to an object store."""

from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    crc32,
    create_map,
    lit,
    octet_length,
    replace,
    try_sum,
    xxhash64,
)

from tremorline.sources import archive
from tremorline.sources.folders import Folder
from tremorline.sources.manifests import (
    Manifest,
    commit_manifest,
    current_manifest,
    upload_lines,
)

ADDED = "added"
REPLACED = "replaced"
UNCHANGED = "unchanged"


def sync_archive(lines: DataFrame, store: str) -> dict[int, str]:
    """Sync ``archive_month, json_line`` rows to the store and return the action taken per month.

    Lines are stored verbatim, including malformed lines and duplicates, except that embedded line
    breaks become spaces. A month is uploaded if it is new or its lines have changed, ignoring
    order. Unchanged months and months that exist only in the store are left untouched. Writes are
    append-only (no file is renamed, modified or deleted), so concurrent reads are safe and
    rerunning resumes an interrupted sync.
    """
    root = Folder(lines.sparkSession, store)
    root.create()
    for line_break in "\r\n":
        lines = lines.withColumn(
            "json_line", replace("json_line", lit(line_break), lit(" "))
        )
    source_summaries = _collect_month_summaries(lines)
    stored_digests = _read_stored_digests(root, set(source_summaries))
    changed = {
        month: summary
        for month, summary in source_summaries.items()
        if summary.digest != stored_digests.get(month)
    }
    if changed:
        _upload_months(lines.filter(col("archive_month").isin(*changed)), root, changed)
    return {
        month: (
            UNCHANGED
            if month not in changed
            else REPLACED if month in stored_digests else ADDED
        )
        for month in sorted(source_summaries)
    }


def report_sync(spark: SparkSession, store: str, actions: dict[int, str]) -> DataFrame:
    """Return each synced month's action with its stored line count, byte count and checksum."""
    action_map = create_map(*(lit(value) for pair in actions.items() for value in pair))
    action = action_map.cast("map<int, string>")[col("archive_month")].alias("action")
    summaries = summarise_months(archive.read_archive(spark, store, actions))
    return summaries.select("archive_month", action, "n_lines", "n_bytes", "checksum")


def summarise_months(lines: DataFrame) -> DataFrame:
    """Compute ``n_lines``, ``n_bytes`` and two hash sums per month, all independent of row order.

    ``checksum`` sums each line's CRC-32, so external tools can verify it. Because CRCs are linear,
    edits to two lines can cancel out; ``hash_sum`` detects these collisions.
    """
    return lines.groupBy("archive_month").agg(
        count("*").alias("n_lines"),
        F.sum(octet_length("json_line")).alias("n_bytes"),
        try_sum(crc32("json_line")).alias("checksum"),
        F.sum(xxhash64("json_line").cast("decimal(38, 0)")).alias("hash_sum"),
    )


def _collect_month_summaries(lines: DataFrame) -> dict[int, Row]:
    summaries = summarise_months(lines).select(
        "archive_month",
        (col("n_bytes") + col("n_lines")).alias("size"),
        concat_ws(":", "n_lines", "n_bytes", "checksum", "hash_sum").alias("digest"),
    )
    return {row.archive_month: row for row in summaries.collect()}


def _read_stored_digests(root: Folder, months: set[int]) -> dict[int, str]:
    """Read digests from manifests, scanning only months that another job wrote without one."""
    manifests = {month: current_manifest(root / month) for month in months}
    digests = {
        month: manifest.digest for month, manifest in manifests.items() if manifest
    }
    if untracked_months := months.intersection(
        archive.list_months(root.spark, root.path)
    ) - set(digests):
        summaries = _collect_month_summaries(
            archive.read_archive(root.spark, root.path, untracked_months)
        )
        digests |= {month: summary.digest for month, summary in summaries.items()}
    return digests


def _upload_months(lines: DataFrame, root: Folder, summaries: dict[int, Row]) -> None:
    for month in summaries:
        archive.begin_month(root / month)
    uploads_by_month = defaultdict(list)
    for upload in upload_lines(lines, root).collect():
        uploads_by_month[upload.archive_month].append(upload)
    for month, summary in sorted(summaries.items()):
        if sum(upload.size for upload in uploads_by_month[month]) != summary.size:
            raise OSError(
                f"month {month} changed while it was being sent; run the sync again"
            )
        file_names = sorted(upload.name for upload in uploads_by_month[month])
        commit_manifest(root / month, Manifest(file_names, summary.digest))
