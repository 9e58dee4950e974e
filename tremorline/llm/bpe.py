"""Encode and decode byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*:
encoding their concatenated text yields the same two tokens (van Antwerpen, Neubeck 2024). Every
prefix of a word therefore has one possible last token: the one that ends there and is compatible
with the last token of the preceding prefix. An Aho-Corasick automaton finds the tokens that are
suffixes of each prefix, and the ids are recovered by backtracking from the end. No merges are
applied to the text.
"""

import struct
from collections.abc import Callable
from functools import lru_cache, partial

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import decoders

from tremorline.llm.batches import (
    lists,
    map_texts,
    counts_to_offsets,
    cache_per_worker,
    make_struct_array,
    to_utf8_buffer,
)
from tremorline.llm.vocabulary import ChunkCache, Vocabulary

# Code point offset applied to a word's last symbol when the vocabulary has an end-of-word suffix.
_WORD_END_SHIFT = 0x1000
_ID_BYTES = 4
_PAIR_CACHE_SIZE = 2**16


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``ids``, matching ``tokenizers`` on the full text without adding special tokens.

    A special token within a text is encoded as its own id. Null text produces an empty list.
    Rows are encoded independently, with no deduplication or shuffle.
    """
    get_codec = _broadcast_codec(docs, tokenizer_path)
    ids = map_texts("text", lambda texts: get_codec().encode(texts), "array<int>")
    return docs.withColumn("ids", ids)


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text that ``tokenizers`` decodes from ``ids``, keeping special tokens.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    get_codec = _broadcast_codec(df, tokenizer_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return get_codec().decode(ids)

    return df.withColumn("decoded", decode("ids"))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine :func:`encode_texts` and :func:`decode_ids` in one pass to inspect model input.

    Besides ``ids`` and ``decoded`` this adds ``packed_ids``: the ids as little-endian unsigned
    32-bit integers, the format that training data loaders memory-map.
    """
    get_codec = _broadcast_codec(docs, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        buffers = [
            None,
            pa.py_buffer(ids.offsets.to_numpy() * _ID_BYTES),
            ids.values.buffers()[1],
        ]
        packed = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
        return make_struct_array(
            ids=ids, packed_ids=packed, decoded=get_codec().decode(ids)
        )

    schema = "ids array<int>, packed_ids binary, decoded string"
    result = docs.withColumn("ids", map_texts("text", encode_and_decode, schema))
    return result.withColumns(
        {name: col("ids")[name] for name in ("ids", "packed_ids", "decoded")}
    )


class Codec:
    """BPE encoder and decoder that holds a vocabulary's lookup tables on one Python worker."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.made_by: dict[int, tuple[int, int, int]] = {}
        self.automaton = self._automaton()
        self.spellings, self.separator = _build_decoding_table(vocabulary)
        self.compatible = lru_cache(_PAIR_CACHE_SIZE)(self._compatible)
        self.packed_ids = ChunkCache(self._pack, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks, offsets = self.vocabulary.chunks(texts)
        data, byte_offsets = to_utf8_buffer(self.packed_ids(chunks))
        return lists(byte_offsets[offsets] // _ID_BYTES, data.view("<i4"))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        offsets = counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if not is_valid.all():
            flat_ids = flat_ids[is_valid]
            offsets = counts_to_offsets(is_valid)[offsets]
        joined = pc.binary_join(
            lists(offsets, self.spellings.take(flat_ids)), self.separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_numpy(False)],
            pa.string(),
        )

    def encode_word(self, word: str) -> list[int]:
        """Return the token ids of a word that is already mapped to the byte-level alphabet."""
        last_match = [None] * (len(word) + 1)
        is_compatible = self.compatible
        for pos, match in self.automaton.iter(word[:-1] + self._as_last(word[-1])):
            if last_match[pos + 1] is None:
                start = pos + 1 - match[1]
                if start == 0 or is_compatible(last_match[start][0], match[0]):
                    last_match[pos + 1] = match
        ids, end = [], len(word)
        while end:
            token_id, length = last_match[end]
            ids.append(token_id)
            end -= length
        return ids[::-1]

    def _pack(self, chunk: str) -> bytes:
        ids = []
        for word in self.vocabulary.words(chunk):
            ids += [word] if isinstance(word, int) else self.encode_word(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _as_last(self, symbol: str) -> str:
        return (
            chr(ord(symbol) + _WORD_END_SHIFT) if self.vocabulary.word_end else symbol
        )

    def _automaton(self) -> ahocorasick.Automaton:
        """Build an automaton yielding ``(id, length)`` for reachable tokens; record their merges."""
        ids, patterns = self.vocabulary.ids, {}
        for symbol in _byte_alphabet():
            patterns[ids[symbol]] = symbol
            patterns[ids[symbol + self.vocabulary.word_end]] = self._as_last(symbol)
        self.made_by.update(dict.fromkeys(patterns, (-1, -1, -1)))
        for (left, right), rank in self.vocabulary.ranks.items():
            if (
                left in patterns
                and right in patterns
                and not self._merge_across(left, right)
            ):
                token_id = self.vocabulary.merged[rank]
                patterns[token_id] = patterns[left] + patterns[right]
                self.made_by[token_id] = (rank, left, right)
        automaton = ahocorasick.Automaton()
        for token_id, pattern in patterns.items():
            automaton.add_word(pattern, (token_id, len(pattern)))
        automaton.make_automaton()
        return automaton

    def _compatible(self, left: int, right: int) -> bool:
        return (left, right) not in self.vocabulary.ranks and not self._merge_across(
            left, right
        )

    def _merge_across(self, left: int, right: int) -> bool:
        """Return whether a merge would cross the boundary of two tokens before both are formed.

        Their merges are undone in reverse rank order. At each step, the pair at the boundary is
        checked for a merge that takes priority over the one just undone.
        """
        ranks = self.vocabulary.ranks
        merges = self.made_by
        while True:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                merges[left],
                merges[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which is the one across the boundary.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return False
            if ranks.get((left, right), rank_limit) < rank_limit:
                return True


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Callable[[], Codec]:
    vocabulary = Vocabulary.read(tokenizer_path)
    creation_ranks = {token_id: rank for rank, token_id in enumerate(vocabulary.merged)}
    merge_inputs = (
        (token_id, rank) for pair, rank in vocabulary.ranks.items() for token_id in pair
    )
    if any(creation_ranks.get(token_id, -1) > rank for token_id, rank in merge_inputs):
        raise ValueError(f"{tokenizer_path} uses tokens in merges before it makes them")
    if not isinstance(vocabulary.splitter.decoder, decoders.ByteLevel | None):
        raise ValueError(
            f"{tokenizer_path} has a decoder other than the byte-level one"
        )
    return cache_per_worker(df.sparkSession, partial(Codec, vocabulary))


def _byte_alphabet() -> dict[str, int]:
    """Map symbols to bytes. Printable Latin-1 maps to itself; other bytes use U+0100 onward."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def _build_decoding_table(vocabulary: Vocabulary) -> tuple[pa.Array, bytes]:
    """Return the bytes of each token id and the separator (a space if no decoder is configured)."""
    id_to_token = {
        token_id: token
        for token, token_id in (vocabulary.ids | vocabulary.specials).items()
    }
    has_decoder = vocabulary.splitter.decoder is not None
    alphabet = _byte_alphabet()

    def token_to_bytes(token: str) -> bytes:
        if has_decoder and all(symbol in alphabet for symbol in token):
            return bytes(map(alphabet.get, token))
        return token.encode()

    table = [
        token_to_bytes(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)
    ]
    return pa.array(table, pa.binary()), b"" if has_decoder else b" "
