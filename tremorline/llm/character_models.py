"""Interpolated Kneser-Ney character 4-gram models (Chen, Goodman 1998), stored in sorted arrays.

Each character is a 16-bit symbol, so a 4-gram packs into a 64-bit key that is a perfect hash.
The earliest character occupies the lowest bits: shifting right shortens the history, and masking
drops the predicted character and leaves its context.
"""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tremorline.llm.batches import counts_to_offsets

ORDER = 4
SYMBOL_BITS = 16
DISCOUNT = 0.75

_IGNORED, _SPACE = 0, ord(" ")
# Letters above U+FFFF are hashed into the surrogate range, which valid text never uses.
_SURROGATES = range(0xD800, 0xE000)


class NgramLevel(NamedTuple):
    """One model order: ``P(gram) = shares[gram] + backoffs[context] * P(lower-order gram)``."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


def build_symbol_table() -> np.ndarray:
    """Map code points to symbols: lowercase letters, ignore marks and treat the rest as spaces."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint16)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(len(table))))
    ):
        if category[0] == "L":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = (
                lower if lower < 2**16 else _SURROGATES[lower % len(_SURROGATES)]
            )
        elif category[0] == "M":
            table[code_point] = _IGNORED
    return table


def extract_char_ngrams(
    texts: pa.Array, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter and word end, and the n-gram count per text."""
    pad_len = ORDER - 1
    decoded = (
        text.decode(errors="replace")
        for text in texts.cast("binary").fill_null(b"").to_pylist()
    )
    padded = [f"{' ' * pad_len}{text} " for text in decoded]
    symbols = table[np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")]
    is_padding = np.zeros(len(symbols), bool)
    is_padding[
        counts_to_offsets([len(text) for text in padded])[:-1, None]
        + np.arange(pad_len)
    ] = True
    if not (not_ignored := symbols != _IGNORED).all():
        symbols = symbols[not_ignored]
        is_padding = is_padding[not_ignored]
    is_letter = symbols != _SPACE
    keep_mask = is_padding | is_letter | np.roll(is_letter, 1)
    symbols = symbols[keep_mask].astype("<u2", copy=False)
    is_padding = is_padding[keep_mask]
    ngrams = np.ndarray(len(symbols) - pad_len, "<u8", symbols, strides=(2,))[
        ~is_padding[pad_len:]
    ]
    return (
        ngrams,
        np.diff(np.flatnonzero(is_padding)[::pad_len], append=len(symbols)) - pad_len,
    )


def smooth_kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Build smoothed levels, unigrams first, from the counts of distinct highest-order n-grams.

    Lower orders use continuation counts: the number of distinct characters preceding each n-gram.
    """
    sort_order = np.argsort(ngrams)
    ngrams = ngrams[sort_order]
    counts = counts[sort_order]
    levels = []
    for order in range(ORDER, 0, -1):
        contexts, context_idx, n_successors = np.unique(
            _context(ngrams, order), return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts)
        probs = (counts - DISCOUNT) / totals[context_idx]
        backoffs = DISCOUNT * n_successors / totals
        levels.append(
            NgramLevel(
                ngrams, probs.astype(np.float32), contexts, backoffs.astype(np.float32)
            )
        )
        ngrams, counts = np.unique(ngrams >> SYMBOL_BITS, return_counts=True)
    return levels[::-1]


def surprisal(levels: list[NgramLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the surprisal, in bits, of each n-gram's last character given its context."""
    probs = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
    for order, level in enumerate(levels, 1):
        keys = ngrams >> (SYMBOL_BITS * (ORDER - order))
        probs *= _look_up(level.contexts, level.backoffs, _context(keys, order), 1.0)
        probs += _look_up(level.grams, level.shares, keys, 0.0)
    return -np.log2(probs)


def _context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (2 ** (SYMBOL_BITS * (order - 1)) - 1)


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
