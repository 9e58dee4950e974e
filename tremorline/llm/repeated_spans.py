"""Exact substring deduplication using a depth-limited suffix sort.

Two suffixes start with the same window if and only if their first ``window`` bytes match, so
suffixes are sorted only to that depth, using a most-significant-digit radix sort. Singleton groups
are dropped as soon as they appear, and the groups that remain are the repeated windows.

The first digit is a window's *anchor* (its minimizer): the minimum hash of the byte n-grams inside
it. Equal windows have equal anchors, and about thirty consecutive windows share one, so Spark runs
this pass on whole *segments* of suffixes instead of one row per byte. The remaining digits are the
raw bytes, eight at a time, so hash collisions cost time but never change the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tremorline.llm.batches import (
    enumerate_lists,
    slice_byte_ranges,
    run_starts,
    slices,
    to_utf8_buffer,
    rebatch_by_group,
)
from tremorline.llm.expressions import (
    cut,
    gaps,
    merge_adjacent_spans,
    let,
    drop_empty_spans,
    span,
)
from tremorline.llm.hashing import (
    GOLDEN_GAMMA,
    sliding_64bit_values,
    mix64,
    sliding_minimum,
)
from tremorline.llm.tables import Stage, row_key, staging
from tremorline.operators.joins import join_lookup
from tremorline.runtime import checkpointed

# Windows per block when computing anchors, sized to fit in the CPU cache.
_BLOCK = 2**15
# Long texts are sent to Python in chunks of at most this many windows.
_PIECE_WINDOWS = 2**18


def remove_repeated_spans(
    docs: DataFrame, window: int = 100, bucket_stretches: int = 20_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller ``row_key``, or at a lower offset in the same one.
    Substrings may overlap, never cross documents, and are matched against the original input.
    ``bucket_stretches`` caps the segments a task sorts per anchor, which bounds memory usage
    without affecting the result.

    Returns, for every row, ``doc_id, row_key, n_bytes``, the maximal ``removed`` byte spans, and
    the ``kept`` bytes. A removal may split a multi-byte character. Null texts are treated as empty,
    and texts shorter than the window are unchanged. Rows with the same id and text are treated as
    one document rather than as duplicates of each other, and get the same result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = docs.select(
        row_key(), coalesce("text", lit("")).cast("binary").alias("data")
    )
    with staging(docs.sparkSession) as stage:
        unique_ranges = stage(
            _merge_first_occurrence_ranges(_find_unique_anchor_segments(texts, window))
        )
        resolved_spans = coalesce("firsts", array())
        unresolved_chunks = _pieces(
            texts.join(unique_ranges, "row_key", "left"), resolved_spans, window
        )
        segments = stage(
            _deduplicate_segments(
                _split_into_segments(unresolved_chunks, window, with_bytes=True)
            )
        )
        segment_ranges = (
            _split_skewed_buckets(segments, window, bucket_stretches, stage)
            .repartition("anchor")
            .sortWithinPartitions("anchor", "row_key", "start")
            .mapInArrow(
                partial(_find_first_occurrences, window=window),
                _schema(texts, "start int, end int"),
            )
        )
        first_occurrences = segment_ranges.unionByName(
            unique_ranges.select("row_key", inline("firsts"))
        )
        first_occurrences = checkpointed(
            _merge_first_occurrence_ranges(first_occurrences)
        )
    return _strip_repeated_bytes(
        texts.join(first_occurrences, "row_key", "left"), window
    )


def _schema(df: DataFrame, fields: str) -> str:
    return f"row_key {df.schema['row_key'].dataType.simpleString()}, {fields}"


def _split_into_segments(chunks: DataFrame, window: int, with_bytes: bool) -> DataFrame:
    """Split ``row_key, start, data`` chunks into runs of consecutive windows sharing an anchor."""
    fields = "anchor bigint, start int, " + ("data binary" if with_bytes else "end int")
    segment_fn = partial(_segment_batches, window=window, with_bytes=with_bytes)
    return chunks.mapInArrow(segment_fn, _schema(chunks, fields))


def _find_unique_anchor_segments(texts: DataFrame, window: int) -> DataFrame:
    """Find segments with a unique anchor. This resolves most text without shuffling its bytes."""
    empty_spans = array(span(lit(0), lit(0)))
    # Flat numeric columns allow hash aggregation. Only single-row groups are used, so max is safe.
    fields = ("row_key.doc_id", "row_key.text_hash", "start", "end")
    return (
        _split_into_segments(
            _pieces(texts, empty_spans, window), window, with_bytes=False
        )
        .groupBy("anchor")
        .agg(
            count("*").alias("n"),
            *(F.max(name).alias(name.split(".")[-1]) for name in fields),
        )
        .filter(col("n") == 1)
        .select(struct("doc_id", "text_hash").alias("row_key"), "start", "end")
    )


def _merge_first_occurrence_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's adjacent ranges of offsets at which a window first occurs."""
    grouped = ranges.groupBy("row_key").agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    return grouped.select(
        "row_key", merge_adjacent_spans(col("starts"), col("ends")).alias("firsts")
    )


def _pieces(texts: DataFrame, resolved_spans: Column, window: int) -> DataFrame:
    """Return bounded ``row_key, start, data`` chunks for all windows outside ``resolved_spans``."""

    def chunk_gap(data: Column, gap: Column) -> Column:
        return transform(
            sequence(gap["start"], gap["end"] - 1, lit(_PIECE_WINDOWS)),
            lambda start: struct(
                start.alias("start"),
                cut(
                    data, start, least(start + _PIECE_WINDOWS, gap["end"]) + window - 1
                ),
            ),
        )

    def chunk_text(data: Column) -> Column:
        unresolved_spans = gaps(resolved_spans, length(data) - window + 1)
        return flatten(transform(unresolved_spans, lambda gap: chunk_gap(data, gap)))

    return texts.select(
        "row_key", inline(let(col("data"), chunk_text)).alias("start", "data")
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the earliest copy of each segment, since only it can contain a first occurrence.

    Partial aggregation drops duplicates map-side.
    """
    earliest = F.min(struct("row_key", "start")).alias("first")
    return (
        segments.groupBy("anchor", "data")
        .agg(earliest)
        .select("anchor", "data", "first.*")
    )


def _split_skewed_buckets(
    segments: DataFrame, window: int, limit: int, stage: Stage
) -> DataFrame:
    """Explode anchors with over ``limit`` segments into single windows, rekeyed by content hash."""
    skewed_anchors = stage(
        segments.groupBy("anchor").count().filter(col("count") > limit).drop("count")
    )
    if skewed_anchors.isEmpty():
        return segments
    shift = col("shift")
    windows = (
        join_lookup(segments, skewed_anchors, "anchor", spread_by="data")
        .withColumn("shift", explode(sequence(lit(0), length("data") - window)))
        .withColumn("start", col("start") + shift)
        .withColumn("data", cut(col("data"), shift, shift + window))
        .withColumn("anchor", xxhash64("data"))
    )
    non_skewed = join_lookup(
        segments, skewed_anchors, "anchor", "left_anti", spread_by="data"
    )
    return non_skewed.unionByName(_deduplicate_segments(windows))


def _strip_repeated_bytes(texts: DataFrame, window: int) -> DataFrame:
    n_bytes = length("data")

    def to_retained_span(run: Column) -> Column:
        """Map a run of first occurrences to the bytes not covered by a repeat on either side."""
        return span(
            when(run["start"] == 0, 0).otherwise(run["start"] + window - 1),
            when(run["end"] + window > col("n_bytes"), col("n_bytes")).otherwise(
                run["end"]
            ),
        )

    def concat_retained_bytes(data: Column) -> Column:
        parts = transform(
            "ranges", lambda r: cut(data, r["start"], r["end"]).cast("string")
        )
        return array_join(parts, "").cast("binary")

    ranges = when(n_bytes < window, array(span(lit(0), n_bytes))).otherwise(
        transform(coalesce("firsts", array()), to_retained_span)
    )
    return (
        texts.withColumn("n_bytes", n_bytes)
        .withColumn("ranges", drop_empty_spans(ranges))
        .select(
            "row_key.doc_id",
            "row_key",
            col("n_bytes").cast("bigint"),
            gaps(col("ranges"), col("n_bytes")).alias("removed"),
            let(col("data"), concat_retained_bytes).alias("kept"),
        )
    )


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(batch["data"]):
            chunks = batch[row_slice]
            data, offsets = to_utf8_buffer(chunks["data"])
            if len(data) < window:
                continue
            data = data.tobytes()
            chunk_idx, starts, ends, anchors = _anchor_runs(data, offsets, window)
            shift = (chunks["start"].to_numpy() - offsets[:-1])[chunk_idx]
            columns = {
                "row_key": chunks["row_key"].take(chunk_idx),
                "anchor": anchors.view(np.int64),
                "start": (starts + shift).astype(np.int32),
            }
            if with_bytes:
                columns["data"] = slice_byte_ranges(data, starts, ends + window - 1)
            else:
                columns["end"] = (ends + shift).astype(np.int32)
            yield pa.record_batch(columns)


def _anchor_runs(
    data: bytes, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the chunk index, start, end and anchor of each run sharing an anchor position.

    The anchor is at a different offset in each window of a run, so those windows are all distinct.
    """
    n_windows = len(data) - window + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        np.maximum(offsets[1:] - window + 1, offsets[:-1])
    ] = True
    packed_bytes = sliding_64bit_values(data)
    starts = []
    anchors = []
    for block_start in range(0, n_windows, _BLOCK):
        # Overlap by one window to detect runs that continue from the previous block.
        low = max(block_start - 1, 0)
        high = min(block_start + _BLOCK, n_windows)
        hashes, minimizers = _choose_anchors(
            packed_bytes[low : high + window - 1], window
        )
        run_offsets = np.flatnonzero(
            run_starts(minimizers[: high - low]) | is_boundary[low:high]
        )
        run_offsets = run_offsets[block_start - low :]
        starts.append(run_offsets + low)
        anchors.append(hashes[minimizers[run_offsets].astype(np.uint32)])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    chunk_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[chunk_idx + 1]
    return (
        chunk_idx[in_bounds],
        starts[in_bounds],
        np.append(starts[1:], n_windows)[in_bounds],
        anchors[in_bounds],
    )


def _choose_anchors(
    packed_bytes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and each window's leftmost minimizer (position in the low 32 bits)."""
    ngram_size = min(window, 8)
    multiplier = GOLDEN_GAMMA
    hashes = mix64(packed_bytes << (64 - 8 * ngram_size))
    while 4 * ngram_size <= window:
        hashes = hashes[:-ngram_size] * multiplier + hashes[ngram_size:]
        ngram_size = 2 * ngram_size
        multiplier = multiplier**2 % 2**64
    sort_keys = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    return hashes, sliding_minimum(sort_keys, window - ngram_size + 1)


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield ranges of first-occurrence windows from segments sorted by anchor and position."""
    for batch in rebatch_by_group(batches, "anchor"):
        data, offsets = to_utf8_buffer(batch["data"])
        row_idx, shift = enumerate_lists(np.diff(offsets) - window + 1)
        suffixes = offsets[row_idx] + shift
        is_first = np.zeros(len(data) + 1, bool)
        is_first[suffixes] = True
        is_group_start = run_starts(batch["anchor"].to_numpy()[row_idx])
        is_first[
            _find_duplicate_suffixes(data.tobytes(), suffixes, is_group_start, window)
        ] = False
        is_first = is_first[suffixes]

        run_offsets = np.flatnonzero(run_starts(is_first) | (shift == 0))
        lengths = np.diff(run_offsets, append=len(suffixes))[is_first[run_offsets]]
        run_offsets = run_offsets[is_first[run_offsets]]
        starts = batch["start"].to_numpy()[row_idx[run_offsets]] + shift[run_offsets]
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(row_idx[run_offsets]),
                "start": starts.astype(np.int32),
                "end": (starts + lengths).astype(np.int32),
            }
        )


def _find_duplicate_suffixes(
    data: bytes, suffixes: np.ndarray, is_group_start: np.ndarray, depth: int
) -> np.ndarray:
    """Radix-sort suffix groups by their first ``depth`` bytes and return the later duplicates.

    ``is_group_start`` marks group boundaries. The sort is stable, so each group's earliest suffix
    stays first.
    """
    packed_bytes = sliding_64bit_values(data, ">u8")
    for offset in range(0, depth, 8):
        non_singleton = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[non_singleton]
        is_group_start = is_group_start[non_singleton]
        digits = packed_bytes[suffixes + offset] >> (8 * max(offset + 8 - depth, 0))
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(len(is_group_start) + 1, bool)
        needs_split[group_ids[run_starts(digits) & ~is_group_start]] = True
        unsorted_idx = np.flatnonzero(needs_split[group_ids])
        sorted_idx = unsorted_idx[
            np.lexsort((digits[unsorted_idx], group_ids[unsorted_idx]))
        ]
        suffixes[unsorted_idx], digits[unsorted_idx] = (
            suffixes[sorted_idx],
            digits[sorted_idx],
        )
        is_group_start |= run_starts(digits)
    return suffixes[~is_group_start]
