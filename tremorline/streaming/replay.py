"""Replay stored tables through a streaming job for backfills or testing."""

import math
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    greatest,
    least,
    lit,
    pmod,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tremorline.sources.folders import Folder
from tremorline.streaming.inboxes import (
    send_heartbeat,
    read_heartbeat_stream,
    read_table_stream,
)

# Far-future heartbeat timestamp that signals the end of the input.
_END_OF_REPLAY = datetime(9999, 1, 1, tzinfo=UTC)


class Replay:
    """Splits tables into deliveries and writes them to inbox folders one at a time.

    No rows are added or modified. The job stops after each delivery and resumes from its
    checkpoint for the next, like a scheduled job.

    By default each delivery is one micro-batch, which Spark's stateful operators hold entirely in
    memory. If ``rows_per_core`` is set, time-ordered tables are instead read in order, in
    micro-batches of about that many rows per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deliveries: int = 2,
        rows_per_core: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, folder)
        self.deliveries = deliveries
        # Files are read in order of modification time, which cannot be set on an object store.
        self.rows_per_core = None if self.folder.in_object_store else rows_per_core
        self._cores = spark.sparkContext.defaultParallelism
        self._tables: list[tuple[DataFrame, Column, Folder, str | None]] = []
        self._time_span: tuple[int, int] | None = None

    def stream(self, df: DataFrame, event_time_col: str | None = None) -> DataFrame:
        """Register ``df`` for replay and return its stream, ordered by ``event_time_col`` if given.

        All time-ordered tables in a replay are split at the same time boundaries.
        """
        if event_time_col is None:
            delivery_col = pmod(xxhash64(*df.columns), lit(self.deliveries))
        else:
            micros = unix_micros(event_time_col)
            self._time_span = self._time_span or tuple(
                df.agg(F.min(micros), F.max(micros)).first()
            )
            min_micros, max_micros = (bound or 0 for bound in self._time_span)
            bucket = floor(
                (micros - min_micros) / (max_micros - min_micros + 1) * self.deliveries
            )
            delivery_col = least(greatest(bucket, lit(0)), lit(self.deliveries - 1))
        inbox = self.folder / f"inbox-{len(self._tables)}"
        inbox.create()
        range_col = event_time_col if self.rows_per_core else None
        self._tables.append((df, delivery_col, inbox, range_col))
        max_files = self._cores if range_col else None
        return read_table_stream(self.spark, inbox.path, df.schema.toDDL(), max_files)

    def heartbeats(self) -> DataFrame:
        """Return a heartbeat stream that signals the end of the replay with the last delivery."""
        return read_heartbeat_stream(self.spark, (self.folder / "heartbeats").path)

    def run(self, start_job: Callable[[], StreamingQuery]) -> None:
        """Write each delivery and run the job, which must stop after processing available data."""
        for delivery_id in range(self.deliveries):
            num_batches = self._land(delivery_id)
            if (
                delivery_id == self.deliveries - 1
                and (self.folder / "heartbeats").exists()
            ):
                if num_batches > 1:
                    # Process the data first. Otherwise the heartbeat would be read in the first
                    # micro-batch and make the rows in the remaining ones late.
                    start_job().awaitTermination()
                send_heartbeat(
                    self.spark, (self.folder / "heartbeats").path, _END_OF_REPLAY
                )
            start_job().awaitTermination()

    def _land(self, delivery_id: int) -> int:
        """Write one delivery to every inbox and return its maximum number of micro-batches."""
        batch_counts = (
            math.ceil(
                df.filter(delivery_col == delivery_id).count()
                / (self.rows_per_core * self._cores)
            )
            for df, delivery_col, _, range_col in self._tables
            if range_col
        )
        num_batches = max([1, *batch_counts])
        for df, delivery_col, inbox, range_col in self._tables:
            delivery_df = df.filter(delivery_col == delivery_id)
            with (inbox / f"delivery-{delivery_id}").publishing() as staging:
                if range_col:
                    partitioned_df = delivery_df.repartitionByRange(
                        num_batches * self._cores, range_col
                    )
                    partitioned_df.write.option("maxRecordsPerFile", 0).parquet(
                        staging.path
                    )
                    staging.date_in_name_order()
                else:
                    delivery_df.write.parquet(staging.path)
        return num_batches
