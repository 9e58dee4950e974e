"""Count BPE tokens without materialising them.

A word's symbols are stored in a linked list, and its mergeable pairs in a min-heap ordered by rank.
Each merge removes one symbol, so the count is the number of symbols minus the number of merges.
"""

from collections.abc import Callable
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tremorline.llm.batches import map_texts, counts_to_offsets, cache_per_worker
from tremorline.llm.vocabulary import ChunkCache, Vocabulary


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, matching ``tokenizers`` on the full text without adding special tokens.

    A special token in the text counts as one token, and null text counts as zero. Rows are counted
    independently, including duplicates, without a shuffle.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, partial(_make_token_counter, Vocabulary.read(tokenizer_path))
    )
    counts = map_texts("text", lambda texts: get_counter()(texts), "bigint")
    return docs.withColumn("n_tokens", counts)


def count_word_tokens(word: str, vocabulary: Vocabulary) -> int:
    """Count the tokens of a word in the byte-level alphabet. Equal-rank pairs merge left to right."""
    ids, ranks = vocabulary.ids, vocabulary.ranks
    # The trailing None is a sentinel for both ends, since index -1 also points to it.
    symbols = [*map(ids.get, word[:-1]), ids[word[-1] + vocabulary.word_end], None]
    prev_index = list(range(-1, len(word)))
    next_index = list(range(1, len(word) + 1))
    heap = [
        (ranks[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in ranks
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        n_merges += 1
        symbols[left], symbols[right] = vocabulary.merged[rank], None
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        for first, second in ((prev_index[left], left), (left, next_index[left])):
            if (pair := (symbols[first], symbols[second])) in ranks:
                heappush(heap, (ranks[pair], first))
    return len(word) - n_merges


def _make_token_counter(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    def count_chunk_tokens(chunk: str) -> int:
        words = vocabulary.words(chunk)
        return sum(
            1 if isinstance(word, int) else count_word_tokens(word, vocabulary)
            for word in words
        )

    count_cache = ChunkCache(count_chunk_tokens, pa.int32())

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        chunks, offsets = vocabulary.chunks(texts)
        return pa.array(
            np.diff(counts_to_offsets(count_cache(chunks).to_numpy())[offsets])
        )

    return count_batch_tokens
