"""Vectorised hashing of words and word n-grams over batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tremorline.llm.batches import enumerate_lists, counts_to_offsets, to_utf8_buffer

# Odd 64-bit multipliers: 2^64 divided by the golden ratio, and the SplitMix64 finaliser constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Words of a batch of texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    lowered: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_64bit_values(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Read a 64-bit value at every byte offset, zero-padding past the end of ``data``."""
    return np.ndarray(len(data), dtype, data + bytes(8), strides=(1,))


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Lowercase A-Z, split on the given ASCII separators, and hash each word over all its bytes."""
    data, offsets = to_utf8_buffer(texts)
    lowered = data.tobytes().lower()
    is_word_byte = np.frombuffer(
        lowered.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    blocks = sliding_64bit_values(lowered)
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    )
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_idx, block_idx = enumerate_lists(n_tail_blocks)
    block_starts = starts[long_words][word_idx] + 8 * (block_idx + 1)
    tail = (
        blocks[block_starts]
        & _BYTE_MASKS[np.minimum(ends[long_words][word_idx] - block_starts, 8)]
    )
    tail = mix64(tail + (block_idx + 1).view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_words] += np.add.reduceat(tail, counts_to_offsets(n_tail_blocks)[:-1])
    return Words(lowered, starts, ends, hashes, np.searchsorted(starts, offsets))


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of ``length`` words."""
    count = max(len(hashes) - length + 1, 0)
    gram_hashes = hashes[:count].copy()
    for offset in range(1, length):
        gram_hashes *= GOLDEN_GAMMA
        gram_hashes += hashes[offset : offset + count]
    return mix64(gram_hashes)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
