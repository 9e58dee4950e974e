"""Streaming query startup and idempotent micro-batch sinks.

After a failure, Spark replays the unfinished micro-batch with the same batch ID. Every sink
skips batch IDs that it has already committed.
"""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremorline.runtime import is_local_mode, get_shuffle_partition_count
from tremorline.sources.folders import Folder

_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamTarget:
    """Output location, trigger and state partitioning for a streaming job.

    Attributes:
        folder: Shared storage for the job's ``table``, ``quarantine`` and ``checkpoint``.
        interval: The trigger interval, such as ``"1 minute"``. If unset, the job processes
            the data that has arrived since its last run and stops.
        partitions: The number of state partitions; defaults to the session's shuffle partition
            count. Each is checkpointed in every micro-batch. Fixed when the stream first starts.
    """

    folder: str
    interval: str | None = None
    partitions: int | None = None

    @property
    def table(self) -> str:
        """The path of the result table."""
        return f"{self.folder}/table"

    @property
    def quarantine(self) -> str:
        """The path of the rejected input records."""
        return f"{self.folder}/quarantine"

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the stream's offsets and state."""
        return f"{self.folder}/checkpoint"


def start_stream(
    df: DataFrame,
    target: StreamTarget,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a stream that calls ``process_batch`` with each micro-batch and its ID."""
    spark = df.sparkSession
    trigger = (
        {"processingTime": target.interval}
        if target.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    conf = (
        {"spark.sql.shuffle.partitions": str(target.partitions)}
        if target.partitions
        else {}
    )
    # A streaming query captures the session settings at startup, so the overrides can be temporary.
    with _override_settings(spark, _get_local_mode_settings(spark) | conf):
        return writer.start(checkpointLocation=target.checkpoint)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to an append-only table exactly once."""
    batch_dir = Folder(df.sparkSession, path) / f"micro_batch={batch_id}"
    if batch_dir.exists():
        # The batch is already written, but stateful operators must still run to commit their state.
        df.write.format("noop").mode("append").save()
        return
    with batch_dir.publishing() as staging_dir:
        df.write.parquet(staging_dir.path)


def read_appended_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows written by :func:`append_batch`."""
    return spark.read.parquet(path).drop("micro_batch")


def get_or_init_setting(
    spark: SparkSession, target: StreamTarget, name: str, default: int
) -> int:
    """Return a persisted setting that the job's state depends on, storing ``default`` if unset."""
    setting_dir = Folder(spark, target.folder) / "settings" / name
    if not setting_dir.exists():
        with setting_dir.publishing() as staging_dir:
            staging_dir.write_note("value", str(default))
    return int(setting_dir.read_note("value"))


def _get_local_mode_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that reduce overhead in local mode, or an empty dict on a cluster."""
    if not is_local_mode(spark):
        return {}
    return {
        # AQE cannot coalesce state partitions, and more partitions than cores only add overhead.
        "spark.sql.shuffle.partitions": str(get_shuffle_partition_count(spark)),
        # The default manager spawns several processes for each local file that it renames.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
