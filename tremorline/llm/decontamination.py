"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson, Aiken 2003).

A window's fingerprint is the minimum hash of its k-grams. It depends only on the words in the
window, so a window shared by a document and a benchmark item has the same fingerprint in both and
there are no false negatives. Adjacent windows usually share a fingerprint, which keeps the join
small. Each match is then expanded to the windows that selected it, which are compared exactly.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    transform,
    unhex,
)

from tremorline.llm.batches import (
    enumerate_lists,
    slice_byte_ranges,
    lists,
    map_texts,
    counts_to_offsets,
    run_starts,
    make_struct_array,
)
from tremorline.llm.expressions import merge_adjacent_spans, let
from tremorline.llm.hashing import Words, ngram_hashes, sliding_minimum, split_words
from tremorline.llm.tables import join_by_row_key, wrap_with_row_key, row_key
from tremorline.operators.joins import join_lookup
from tremorline.runtime import checkpointed

# Words are runs of ASCII digits, ASCII letters and any non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Size of the broadcast bitset of benchmark fingerprints: 8 MB regardless of benchmark size.
_FILTER_BITS = 2**26

_PASSAGE = "struct<fingerprint bigint, width int, start int, words string>"
_SCAN = f"n_words bigint, passages array<{_PASSAGE}>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Report the word overlap between each row of ``docs`` and the ``benchmark`` items.

    A-Z are lowercased first. A window is ``window`` consecutive words of an item, or the entire
    item if it is shorter. A document word is a hit if it falls within an occurrence of a window.
    ``gram`` is the length of the hashed k-grams and only affects performance.

    Returns ``doc_id, row_key, n_words, n_hit``, the ``spans`` of matched words (zero-based, end
    exclusive) and the sorted distinct ``item_ids``. In either table, a null or empty text has no
    words. An item with a null id still matches but is omitted from ``item_ids``. Duplicate rows
    each get the same result, and an empty benchmark matches nothing.
    """
    word_counts, matches = _find_matches(docs, benchmark, window, gram)
    return word_counts.join(matches, "row_key", "left").select(
        "row_key.doc_id",
        "row_key",
        "n_words",
        coalesce("n_hit", lit(0)).cast("bigint").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, preserving all columns."""
    _, matches = _find_matches(docs, benchmark, window, gram)
    contaminated = checkpointed(matches.select("row_key"))
    return join_by_row_key(wrap_with_row_key(docs), contaminated, "left_anti").select(
        "row.*"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all rows and match details for the contaminated documents."""
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    winnow_items = partial(_scan_items, window=window, gram=gram)
    items = benchmark.select(
        "item_id", map_texts("text", winnow_items, _SCAN).alias("scan")
    )
    items = checkpointed(items.select("item_id", inline("scan.passages")))

    widths = sorted(row.width for row in items.select("width").distinct().collect())
    bitset = docs.sparkSession.sparkContext.broadcast(_build_fingerprint_bitset(items))
    scan = map_texts(
        "text",
        lambda texts: _scan_documents(texts, widths or [window], gram, bitset.value),
        _SCAN,
    )
    scanned = checkpointed(
        docs.select(row_key(), scan.alias("scan")).select("row_key", "scan.*")
    )

    passages = scanned.select("row_key", inline("passages"))
    candidates = _filter_matching(passages, items, "fingerprint")
    item_windows = checkpointed(
        _expand_to_windows(items, "item_id").select("window", "item_id").distinct()
    )
    occurrences = _filter_matching(
        _expand_to_windows(candidates, "row_key"), item_windows, "window"
    )
    return scanned.select("row_key", "n_words"), _aggregate_by_document(
        occurrences, item_windows
    )


def _build_fingerprint_bitset(items: DataFrame) -> np.ndarray:
    """Set one bit per fingerprint, so tasks can filter out definite non-matches before the join."""
    bit_idx = pmod("fingerprint", lit(_FILTER_BITS)).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_idx % 64)
    nonzero_blocks = items.groupBy(shiftright(bit_idx, 6)).agg(bit_or(mask)).toArrow()
    bitset = np.zeros(_FILTER_BITS // 64, np.int64)
    bitset[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    return bitset


def _filter_matching(df: DataFrame, items: DataFrame, join_key: str) -> DataFrame:
    return join_lookup(
        df, items.select(join_key).distinct(), join_key, spread_by=["row_key", "start"]
    )


def _expand_to_windows(passages: DataFrame, id_col: str) -> DataFrame:
    """Expand fingerprints to the windows that selected them, each keyed by a digest of its words."""
    width = col("width")

    def hash_windows(words: Column) -> Column:
        return transform(
            sequence(lit(1), size(words) - width + 1),
            lambda start: unhex(
                sha2(array_join(F.slice(words, start, width), " "), 256)
            ),
        )

    windows = let(regexp_extract_all("words", lit(_WORD), 0), hash_windows)
    exploded = passages.select(
        id_col, "start", "width", posexplode(windows).alias("shift", "window")
    )
    return exploded.select(
        id_col, (col("start") + col("shift")).alias("start"), "width", "window"
    )


def _aggregate_by_document(
    occurrences: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Aggregate matches per document, deduplicating windows first to limit item join fan-out."""
    word_positions = sequence("start", col("start") + col("width") - 1)
    hit_positions = col("hit")
    coverage = (
        occurrences.groupBy("row_key")
        .agg(array_distinct(flatten(collect_set(word_positions))).alias("hit"))
        .select(
            "row_key",
            size(hit_positions).alias("n_hit"),
            merge_adjacent_spans(
                hit_positions, transform(hit_positions, lambda pos: pos + 1)
            ).alias("spans"),
        )
    )
    windows = occurrences.select("row_key", "window").distinct()
    matched_items = (
        join_lookup(windows, item_windows, "window", spread_by="row_key")
        .groupBy("row_key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return coverage.join(matched_items, "row_key", "left")


def _scan_items(texts: pa.Array, window: int, gram: int) -> pa.Array:
    words = split_words(texts, _SEPARATORS)
    widths = np.minimum(np.diff(words.offsets), window)
    parts = [_winnow(words, width, gram) for width in range(1, window + 1)]
    return _build_scan_result(
        words, [part[widths[part["text"]] == part["width"]] for part in parts]
    )


def _scan_documents(
    texts: pa.Array, widths: Sequence[int], gram: int, bitset: np.ndarray
) -> pa.Array:
    words = split_words(texts, _SEPARATORS)
    parts = []
    for width in widths:
        part = _winnow(words, width, gram)
        bit_idx = part["fingerprint"] & (_FILTER_BITS - 1)
        parts.append(part[(bitset[bit_idx >> 6] >> (bit_idx & 63)) & 1 == 1])
    return _build_scan_result(words, parts)


def _winnow(words: Words, width: int, gram: int) -> np.ndarray:
    """Return one record per selected k-gram, with the word range of the windows that selected it."""
    gram = min(gram, width)
    gram_hashes = ngram_hashes(words.hashes, gram)
    # Pack the position into the low 32 bits, so the minimum includes its index and ties break left.
    packed = (gram_hashes >> 32 << 32) | np.arange(len(gram_hashes), dtype=np.uint64)
    text_idx, window_idx = enumerate_lists(
        np.maximum(np.diff(words.offsets) - width + 1, 0)
    )
    starts = words.offsets[text_idx] + window_idx
    selected = sliding_minimum(packed, width - gram + 1)[starts].astype(np.uint32)
    first_windows = np.flatnonzero(run_starts(selected))
    fields = {
        "text": text_idx[first_windows],
        "fingerprint": gram_hashes[selected[first_windows]].view(np.int64),
        "width": np.full(len(first_windows), width, np.int32),
        "start": starts[first_windows],
        "end": starts[first_windows]
        + np.diff(first_windows, append=len(selected))
        + width
        - 1,
    }
    return np.rec.fromarrays(list(fields.values()), names=list(fields))


def _build_scan_result(words: Words, parts: list[np.ndarray]) -> pa.Array:
    records = np.concatenate(parts)
    records = records[np.argsort(records["text"], kind="stable")]
    passages = slice_byte_ranges(
        words.lowered, words.starts[records["start"]], words.ends[records["end"] - 1]
    )
    n_words = np.diff(words.offsets)
    return make_struct_array(
        n_words=n_words,
        passages=lists(
            counts_to_offsets(np.bincount(records["text"], minlength=len(n_words))),
            make_struct_array(
                fingerprint=records["fingerprint"].copy(),
                width=records["width"].copy(),
                start=(records["start"] - words.offsets[records["text"]]).astype(
                    np.int32
                ),
                words=passages.view(pa.string()),
            ),
        ),
    )
