"""Watermarking for historical data, with support for pre-1970 events and late-row quarantine.

Spark's watermark starts at 1970, and rows behind it are silently dropped. Streams therefore use
*stream time*, which is event time shifted forward by 2,000 years. A copy of the input also bypasses
the stateful operators, so that the sink can quarantine the rows those operators dropped as late.
"""

import json

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)

from tremorline.functions.times import MICROS_PER_DAY
from tremorline.runtime import checkpointed
from tremorline.sources.folders import Folder
from tremorline.streaming.sinks import StreamTarget, append_batch

# Allowed lateness for out-of-order rows. State is retained for this long.
WATERMARK_DELAY = "1 day"

# A whole number of days, so that the shift preserves the boundaries of daily and shorter windows.
_CLOCK_OFFSET_MICROS = 5 * 146_097 * MICROS_PER_DAY


def to_stream_time(event_time: Column | str) -> Column:
    """Shift an event timestamp forward to stream time."""
    return timestamp_micros(unix_micros(event_time) + _CLOCK_OFFSET_MICROS)


def from_stream_time(stream_time: Column | str) -> Column:
    """Convert stream time back to event time. Inverse of :func:`to_stream_time`."""
    return timestamp_micros(unix_micros(stream_time) - _CLOCK_OFFSET_MICROS)


def with_watermark(
    df: DataFrame, event_time_col: str, watermark_col: str = "clock"
) -> DataFrame:
    """Add ``watermark_col`` as ``event_time_col`` in stream time, and set the watermark on it."""
    return df.withColumn(watermark_col, to_stream_time(event_time_col)).withWatermark(
        watermark_col, WATERMARK_DELAY
    )


def union_with_inputs(
    results_df: DataFrame, **inputs: tuple[DataFrame, Column | str]
) -> DataFrame:
    """Union a result stream with its named input streams, for :func:`quarantine_late_rows`.

    Each input is a ``(df, deadline)`` pair. A row is fully processed only if the watermark has not
    yet reached its deadline.
    """
    union_df = results_df.select(struct("*").alias("result"))
    for name, (input_df, deadline) in inputs.items():
        passthrough_df = input_df.select(
            to_stream_time(deadline).alias("deadline"), struct("*").alias(name)
        )
        union_df = union_df.unionByName(passthrough_df, allowMissingColumns=True)
    return union_df


def quarantine_late_rows(
    batch_df: DataFrame, batch_id: int, target: StreamTarget
) -> DataFrame:
    """Quarantine late input in a :func:`union_with_inputs` micro-batch and return the results."""
    is_late = col("deadline") <= timestamp_millis(
        lit(_read_watermark_ms(batch_df, batch_id, target))
    )
    # Count late rows while checkpointing to avoid an extra scan when there are none.
    observation = Observation()
    filtered_df = batch_df.filter(col("result").isNotNull() | is_late)
    checkpointed_df = checkpointed(
        filtered_df.observe(observation, count_if(is_late).alias("n_late"))
    )
    late_df = (
        checkpointed_df.filter(is_late)
        .drop("result", "deadline")
        .withColumn("reason", lit("late"))
    )
    if observation.get["n_late"]:
        append_batch(late_df, target.quarantine, batch_id)
    elif batch_id == 0:
        # Initialize the quarantine table so that it is readable even if no row is ever late.
        append_batch(late_df.limit(0), target.quarantine, batch_id)
    return checkpointed_df.filter(col("result").isNotNull()).select("result.*")


def _read_watermark_ms(batch_df: DataFrame, batch_id: int, target: StreamTarget) -> int:
    """Read the previous batch's watermark from the offset log. Spark uses it to drop late rows."""
    if batch_id == 0:
        return 0
    log_entry = Folder(batch_df.sparkSession, f"{target.checkpoint}/offsets").read_note(
        str(batch_id - 1)
    )
    return json.loads(log_entry.splitlines()[1])["batchWatermarkMs"]
