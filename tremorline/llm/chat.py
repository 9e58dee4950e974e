"""Convert conversations into training examples with a loss mask over the assistant's tokens.

Each conversation is rendered in full and encoded once, so its token ids are exactly those the model
will see. The mask is derived from the tokenizer's offsets: each assistant span is located among the
sorted token spans by binary search.

The turn template is ``<|im_start|>role<|im_sep|>text<|im_end|>``. Each of the three markers is a
single token, so no token crosses a text boundary. To prevent marker injection, roles and texts are
escaped by adding a backslash after every ``<`` that is followed by zero or more backslashes and
then ``|``.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    floor,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer

from tremorline.llm.batches import (
    SLICE_BYTES,
    lists,
    counts_to_offsets,
    cache_per_worker,
    make_struct_array,
    to_utf8_buffer,
)
from tremorline.llm.expressions import cut
from tremorline.llm.vocabulary import ChunkCache, Vocabulary, split_into_chunks

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
SECTION_TURNS = 1024

_EXAMPLE_FIELDS = (
    "section bigint, part int, formatted string, input_ids array<int>, loss_mask array<boolean>, "
    "loss_spans array<struct<start int, end int>>"
)


def chat_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from JSON and add the markers. Existing special tokens encode as text."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_tokens(
        [AddedToken(marker, normalized=False) for marker in (START, SEPARATOR, END)]
    )
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class OffsetEncoder:
    """Batch encoder that produces the same token ids and offsets as :func:`chat_tokenizer`.

    Tokens never cross a marker or chunk boundary, so only distinct chunks are tokenized. Their
    offsets are then shifted to each chunk's position in the input.
    """

    def __init__(self, definition: str, specials: Collection[str]):
        self.tokenizer = chat_tokenizer(definition)
        self.specials = (*specials, START, SEPARATOR, END)
        self.tokens_of = ChunkCache(self._pack, pa.binary())

    def encode(self, formatted: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids with their start and end code point offsets in the concatenated texts."""
        chunks, _ = split_into_chunks(_split_on_markers(formatted), self.specials)
        packed, offsets = to_utf8_buffer(self.tokens_of(chunks))
        ids, starts, ends = packed.view(np.int32).reshape(-1, 3).T
        n_tokens = np.diff(offsets) // (3 * ids.itemsize)
        lengths = pc.utf8_length(chunks.dictionary.view(pa.large_string())).take(
            chunks.indices
        )
        chunk_starts = np.repeat(counts_to_offsets(lengths.to_numpy())[:-1], n_tokens)
        return ids.copy(), chunk_starts + starts, chunk_starts + ends

    def _pack(self, chunk: str) -> bytes:
        encoding = self.tokenizer.encode(chunk, add_special_tokens=False)
        tokens = [
            (token_id, *span) for token_id, span in zip(encoding.ids, encoding.offsets)
        ]
        return np.array(tokens, np.int32).tobytes()


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    trained_role: str = "assistant",
    section_turns: int = SECTION_TURNS,
    part_chars: int = 2**19,
) -> DataFrame:
    """Return ``conv_id, section, part, formatted, input_ids, loss_mask, loss_spans`` examples.

    ``turns`` has the columns ``conv_id, turn, role, text``. ``loss_spans`` holds the code point
    ranges of ``formatted`` covered by each run of tokens whose ``loss_mask`` is true.

    Each conversation produces one row, but oversized ones are split across rows without truncation.
    Every ``section_turns`` turn numbers form a section, which can be processed by any task, and a
    new part starts at the first turn after ``part_chars`` characters. Splits fall on markers, so
    they do not change the token ids. The parts of a section are emitted consecutively and in order
    within one partition.

    A null role or text is treated as empty. A null turn number sorts before turn 0, ties are broken
    by role and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id``
    form a single conversation.
    """
    header = concat(lit(START), escape(coalesce("role", lit(""))), lit(SEPARATOR))
    body = escape(coalesce("text", lit("")))
    section = floor(coalesce("turn", lit(0)) / section_turns).alias("section")
    rendered = (
        turns.select("conv_id", section, "turn", "role", "text")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .select(
            "conv_id",
            "section",
            concat(header, body, lit(END)).alias("rendered"),
            when(col("role") == trained_role, length(header)).alias("loss_from"),
        )
    )
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    specials = Vocabulary.read(tokenizer_path).specials
    encoder = cache_per_worker(
        turns.sparkSession, partial(OffsetEncoder, definition, specials)
    )
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(_EXAMPLE_FIELDS)])
    kernel = partial(
        _build_examples,
        encoder=encoder,
        limit=part_chars,
        schema=to_arrow_schema(schema),
    )
    return rendered.mapInArrow(kernel, schema)


def escape(text: Column) -> Column:
    """Escape text so that no part of it can be parsed as a marker."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of ``role, text`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, SEPARATOR, 1), lit(len(START) + 1))
        text = substring_index(turn, SEPARATOR, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, re.escape(END)), ""), parse_turn)


def texts_under_loss(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped training target text of each loss span."""
    return transform(
        loss_spans, lambda span: unescape(cut(formatted, span["start"], span["end"]))
    )


def _split_on_markers(formatted: pa.Array) -> pa.Array:
    """Split into markers and the texts between them. After escaping, only markers contain ``<|``."""
    data, _ = to_utf8_buffer(formatted)
    starts = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    close_brackets = np.flatnonzero(data == ord(">"))
    offsets = np.column_stack(
        [starts, close_brackets[np.searchsorted(close_brackets, starts)] + 1]
    ).ravel()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _build_examples(
    batches: Iterator[pa.RecordBatch],
    encoder: Callable[[], OffsetEncoder],
    limit: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    turns = (turn for batch in batches for turn in batch.to_pylist())
    parts = (
        {
            "conv_id": conv_id,
            "section": section,
            "part": part_idx,
            **_concat_turns(part),
        }
        for (conv_id, section), group in groupby(
            turns, itemgetter("conv_id", "section")
        )
        for part_idx, part in enumerate(_batch_by_length(group, "rendered", limit))
    )
    base_schema = pa.schema(
        map(schema.field, ("conv_id", "section", "part", "formatted"))
    )
    for rows in _batch_by_length(parts, "formatted", SLICE_BYTES):
        base_batch = pa.RecordBatch.from_pylist(rows, base_schema)
        token_columns = _build_loss_masks(
            rows, *encoder().encode(base_batch["formatted"])
        )
        yield pa.record_batch([*base_batch.columns, *token_columns], schema=schema)


def _batch_by_length(
    rows: Iterable[dict], text_key: str, limit: int
) -> Iterator[list[dict]]:
    """Batch consecutive rows, flushing once their total text length reaches ``limit`` characters."""
    batch, n_chars = [], 0
    for row in rows:
        batch.append(row)
        n_chars += len(row[text_key])
        if n_chars >= limit:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _concat_turns(turns: list[dict]) -> dict:
    """Concatenate rendered turns and record the training target spans under ``trained``."""
    target_spans, end = [], 0
    for turn in turns:
        start, end = end, end + len(turn["rendered"])
        if turn["loss_from"] is not None:
            target_spans.append((start + turn["loss_from"], end - len(END)))
    return {
        "formatted": "".join(turn["rendered"] for turn in turns),
        "trained": target_spans,
    }


def _build_loss_masks(
    rows: list[dict], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[pa.ListArray]:
    """Build ``input_ids, loss_mask, loss_spans`` from the concatenated tokens of ``rows``."""
    row_offsets = counts_to_offsets([len(row["formatted"]) for row in rows])
    target_spans = [(i, *span) for i, row in enumerate(rows) for span in row["trained"]]
    row, start, end = np.array(target_spans, np.int64).reshape(-1, 3).T
    first = np.searchsorted(ends, row_offsets[row] + start, "right")
    stop = np.searchsorted(starts, row_offsets[row] + end)
    row, first, stop = (values[first < stop] for values in (row, first, stop))

    is_boundary = np.zeros(len(ids), bool)
    is_boundary[first] = is_boundary[stop] = True
    span_bounds = (np.stack([starts[first], ends[stop - 1]]) - row_offsets[row]).astype(
        np.int32
    )
    token_offsets = np.searchsorted(starts, row_offsets)
    span_offsets = counts_to_offsets(np.bincount(row, minlength=len(rows)))
    return [
        lists(token_offsets, ids),
        lists(token_offsets, np.logical_xor.accumulate(is_boundary)),
        lists(
            span_offsets, make_struct_array(start=span_bounds[0], end=span_bounds[1])
        ),
    ]
