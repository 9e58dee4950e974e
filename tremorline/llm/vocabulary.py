"""Byte-level BPE vocabularies and pre-tokenisation of texts into words.

Words come from the normaliser and pre-tokeniser in the tokenizer file. These run only on distinct
*chunks* (text between spaces or punctuation), so most of the work on a corpus is cache lookups.
"""

import json
import os
import re
import string
from collections.abc import Callable, Collection, Container, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tremorline.llm.batches import to_utf8_buffer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Number of chunks a Python worker caches before evicting.
_REMEMBERED = 2**19

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_SPECIAL_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# UTF-8 lead bytes of all non-ASCII whitespace. Other characters share these lead bytes too.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXT = "It's  a\n\nb .\nc, d.-e 12 'd \t é \u0301f \u2003 É\n x "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. A token ID pair with rank ``ranks[left, right]`` becomes ``merged[rank]``."""

    ids: dict[str, int]
    ranks: dict[tuple[int, int], int]
    merged: list[int]
    word_end: str
    specials: dict[str, int]
    special_pattern: re.Pattern
    splitter: Tokenizer

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` if its IDs cannot be reproduced."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        if model.get("type") != "BPE":
            raise ValueError(f"{path} holds no BPE model")
        unsupported = [model.get(name) for name in _UNSUPPORTED_MODEL_OPTIONS]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in _UNSUPPORTED_SPECIAL_TOKEN_OPTIONS
        ]
        ids = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        special_regex = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        vocabulary = cls(
            ids=ids,
            ranks={
                (ids[left], ids[right]): rank
                for rank, (left, right) in enumerate(pairs)
            },
            merged=[ids[left + right] for left, right in pairs],
            word_end=word_end,
            specials=special_tokens,
            special_pattern=re.compile(f"({special_regex or '(?!)'})"),
            splitter=Tokenizer.from_str(json.dumps(config | empty_model)),
        )
        is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"]) and all(
            symbol in ids and symbol + word_end in ids
            for symbol in ByteLevel.alphabet()
        )
        if any(unsupported) or not is_byte_level or not vocabulary._splits_at_chunks():
            raise ValueError(
                f"{path} is not a plain byte-level BPE that splits at spaces"
            )
        return vocabulary

    def words(self, text: str) -> Iterator[str | int]:
        """Pre-tokenise a text, yielding words in the byte-level alphabet and special token IDs."""
        normalizer = self.splitter.normalizer
        pre_tokenizer = self.splitter.pre_tokenizer
        for i, segment in enumerate(self.special_pattern.split(text)):
            if i % 2:
                yield self.specials[segment]
                continue
            if normalizer is not None:
                segment = normalizer.normalize_str(segment)
            for word, _ in pre_tokenizer.pre_tokenize_str(segment):
                yield word

    def chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Apply :func:`split_into_chunks`, keeping this vocabulary's special tokens intact."""
        return split_into_chunks(texts, self.specials)

    def _splits_at_chunks(self) -> bool:
        probe = _PROBE_TEXT + "  ".join(self.specials)
        chunks = self.chunks(pa.array([probe]))[0].to_pylist()
        chunked_words = [
            word for chunk in chunks for word in self.words(chunk.decode())
        ]
        return chunked_words == list(self.words(probe))


def split_into_chunks(
    texts: pa.Array, special_tokens: Collection[str]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks of all texts and the offsets of each text's chunks.

    A chunk starts at a space or newline whose next character is known to be neither whitespace nor
    the start of a special token, or at punctuation that follows a letter.
    """
    data, offsets = to_utf8_buffer(texts)
    can_start_word = np.arange(256) > ord(" ")
    can_start_word[
        _UNICODE_SPACE_LEAD_BYTES + [token.encode()[0] for token in special_tokens]
    ] = False
    is_separator = _is_one_of(data, " \n").copy()
    # Skip each text's last byte so the lookahead never reads into the next text.
    is_separator[offsets[offsets > 0] - 1] = False
    separators = np.flatnonzero(is_separator)
    punctuation = set(string.punctuation).difference("'", *special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _is_one_of(data[:-1], string.ascii_letters) & _is_one_of(
        data[1:], punctuation
    )
    is_boundary[separators[can_start_word[data[separators + 1]]]] = is_boundary[
        offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return chunks.dictionary_encode(), np.searchsorted(boundaries, offsets)


class ChunkCache:
    """Cache the results of a per-chunk function in Arrow arrays of up to about 20 MB.

    When the cache is full, the least frequently used half is evicted.
    """

    def __init__(self, function: Callable[[str], object], return_type: pa.DataType):
        self.function = function
        self.chunks = pa.array([], pa.large_binary())
        self.results = pa.array([], return_type)
        self.uses = np.zeros(0, np.int32)

    def __call__(self, chunks: pa.DictionaryArray) -> pa.Array:
        if len(self.uses) > _REMEMBERED:
            most_used = np.argpartition(-self.uses, _REMEMBERED // 2)[
                : _REMEMBERED // 2
            ]
            self.chunks, self.results = self.chunks.take(most_used), self.results.take(
                most_used
            )
            self.uses = self.uses[most_used] // 2
        dictionary_indices = (
            pc.index_in(self.chunks, chunks.dictionary).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(dictionary_indices >= 0)
        slots = np.full(len(chunks.dictionary), -1, np.int32)
        slots[dictionary_indices[hit_slots]] = hit_slots
        self.uses[hit_slots] += 1

        misses = chunks.dictionary.filter(slots < 0)
        slots[slots < 0] = len(self.uses) + np.arange(len(misses))
        results = [
            self.function(chunk.decode(errors="replace"))
            for chunk in misses.to_numpy(False)
        ]
        self.chunks = pa.concat_arrays([self.chunks, misses])
        self.results = pa.concat_arrays(
            [self.results, pa.array(results, self.results.type)]
        )
        self.uses = np.pad(self.uses, (0, len(misses)))
        return self.results.take(slots[chunks.indices.to_numpy()])


def _is_one_of(data: np.ndarray, characters: Container[str]) -> np.ndarray:
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)
