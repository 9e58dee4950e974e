"""Sets of word shingles and their MinHash sketches."""

import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tremorline.llm.batches import (
    enumerate_lists,
    lists,
    map_texts,
    counts_to_offsets,
    run_starts,
    make_struct_array,
)
from tremorline.llm.hashing import ngram_hashes, mix64, split_words

SKETCH_SIZE = 128

_WHITE_SPACE = b" \t\n\v\f\r"


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the sorted 64-bit hashes of a text's distinct ``width``-word shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``width`` words yields one shingle; a null text or one with no words yields none.
    """

    def shingle_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = _shingle_sets(texts, width)
        return lists(offsets, hashes.view(np.int64))

    return map_texts(text, shingle_batch, "array<bigint>")


def set_summary(text: Column | str, width: int) -> Column:
    """Return ``n_shingles, digest, sketch`` for the text's :func:`shingle_set`.

    Equal sets have equal digests.
    """
    return_type = "n_shingles bigint, digest binary, sketch array<int>"
    return map_texts(text, partial(_summarise_shingle_sets, width=width), return_type)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, _WHITE_SPACE)
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    text_indices, positions = enumerate_lists(counts)
    offsets = counts_to_offsets(counts)
    hashes = ngram_hashes(np.pad(words.hashes, (0, width)), width)[
        words.offsets[text_indices] + positions
    ]
    for short_index in np.flatnonzero((n_words > 0) & (n_words < width)):
        word_hashes = words.hashes[
            words.offsets[short_index] : words.offsets[short_index + 1]
        ]
        hashes[offsets[short_index]] = ngram_hashes(word_hashes, len(word_hashes))[0]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = np.flatnonzero(run_starts(hashes) | (positions == 0))
    return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _summarise_shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    hashes, offsets = _shingle_sets(texts, width)
    sizes = np.diff(offsets)
    hashes32 = hashes.astype(np.uint32)
    non_empty = np.flatnonzero(sizes)
    # The hashes are already random, so multiplying by an odd number is a sufficient permutation.
    multipliers = (
        mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    sketches = np.zeros((len(sizes), SKETCH_SIZE), np.uint32)
    for i, multiplier in enumerate(multipliers):
        sketches[non_empty, i] = np.minimum.reduceat(
            hashes32 * multiplier, offsets[non_empty]
        )
    digests = [
        hashlib.sha256(hashes[a:b]).digest()[:16] for a, b in pairwise(offsets.tolist())
    ]
    return make_struct_array(
        n_shingles=sizes,
        digest=pa.array(digests, pa.binary()),
        sketch=lists(
            np.arange(len(sizes) + 1) * SKETCH_SIZE, sketches.view(np.int32).ravel()
        ),
    )
