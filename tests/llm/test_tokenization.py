"""Both BPE implementations match the tokenizers library exactly."""

import hashlib
import json
import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    get_physical_plan,
    make_random_text,
    read_table_rows,
)
from tremorline.llm import bpe, queries
from tremorline.llm.token_counts import count_tokens, count_word_tokens
from tremorline.llm.vocabulary import Vocabulary, resolve_tokenizer_path

TOKENIZER_FILES = [queries.COUNTING_TOKENIZER, queries.ENCODING_TOKENIZER]

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000\u0301\u0338<|>'.!0aAsßİΣé漢😀",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        "ing",
        "aaa",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]
_RNG = random.Random(3)
TEXTS = [
    *("".join(_RNG.choices(TEXT_FRAGMENTS, k=_RNG.randint(1, 40))) for _ in range(500)),
    "<|ENDOFTEXT|> a  <|endoftext|>  b",
    "a" * 50_001,
    make_random_text(1, 20_000).replace(" ", ""),
    make_random_text(2, 2000) * 300,
]
DOCS = [*enumerate(TEXTS), *EDGE_CASE_DOCS]


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def codec(name):
    return bpe.Codec(Vocabulary.read(resolve_tokenizer_path(name)))


@cache
def ids_of(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def reference_decode(name, ids):
    return library(name).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_edge_case_counts_ids_and_decoded_text_match_reference(spark, file):
    docs_df = documents(spark, DOCS)
    path = resolve_tokenizer_path(file)
    rows = count_tokens(bpe.round_trip(docs_df, path), path).toArrow().to_pylist()
    assert len(rows) == len(DOCS)
    for row in rows:
        ids = ids_of(file, row["text"])
        assert (row["n_tokens"], row["ids"], row["decoded"]) == (
            len(ids),
            ids,
            reference_decode(file, ids),
        )
        assert row["packed_ids"] == struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_trailing_whitespace_tokenization_is_independent_of_next_row(spark, file):
    texts = [
        "",
        "end\n\n",
        "next",
        "\n\n",
        "",
        "after an empty one",
        "\xa0 ",
        "x",
        "last\n\n",
    ]
    docs_df = spark.createDataFrame(pa.table({"text": texts})).repartition(1)
    rows = count_tokens(
        bpe.round_trip(docs_df, resolve_tokenizer_path(file)),
        resolve_tokenizer_path(file),
    ).collect()
    expected = [(len(ids_of(file, text)), ids_of(file, text)) for text in texts]
    assert [(row.n_tokens, row.ids) for row in rows] == expected


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    pieces=st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4), max_size=30)
)
def test_arbitrary_text_matches_reference(file, pieces):
    text = "".join(pieces)
    vocabulary = codec(file).vocabulary
    assert codec(file).encode(pa.array([text])).to_pylist() == [ids_of(file, text)]
    counts = (
        1 if isinstance(w, int) else count_word_tokens(w, vocabulary)
        for w in vocabulary.words(text)
    )
    assert sum(counts) == len(ids_of(file, text))


def test_chunk_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("tremorline.llm.vocabulary._REMEMBERED", 40)
    for seed in range(12):
        text = f"{make_random_text(seed % 3, 20)}, {make_random_text(seed, 30)}."
        assert codec(TOKENIZER_FILES[0]).encode(pa.array([text])).to_pylist() == [
            ids_of(TOKENIZER_FILES[0], text)
        ]


def test_byte_level_encoding_round_trips(spark):
    path = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    decoded_df = bpe.decode_ids(
        bpe.encode_texts(documents(spark, DOCS[:99] + EDGE_CASE_DOCS), path), path
    )
    assert all((row.text or "") == row.decoded for row in decoded_df.collect())


def test_decode_skips_invalid_ids_and_replaces_partial_characters(spark):
    file = queries.COUNTING_TOKENIZER
    partial_char_ids = ids_of(file, "😀")[:1]
    rows = [(None,), ([],), ([64, None, -5, 10**6, 65],), (partial_char_ids,)]
    decoded_df = bpe.decode_ids(
        spark.createDataFrame(rows, "ids array<int>"), resolve_tokenizer_path(file)
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "ab", "\ufffd"]


def test_empty_table(spark):
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    assert (
        count_tokens(bpe.round_trip(documents(spark, []), path), path).collect() == []
    )


@pytest.mark.parametrize(
    ("part", "change"),
    [
        ("model", {"dropout": 0.1}),
        ("model", {"type": "Unigram"}),
        ("pre_tokenizer", {"use_regex": False}),
    ],
)
def test_rejects_unsupported_tokenizer_config(tmp_path, part, change):
    config = json.loads(
        Path(resolve_tokenizer_path(TOKENIZER_FILES[0])).read_text(encoding="utf-8")
    )
    config[part] |= change
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        Vocabulary.read(str(tmp_path / "changed.json"))


def test_corpus_reports_match_reference_without_shuffle(spark, medium_dir):
    counts, encodings = [], []
    for doc_id, text in sorted(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    ):
        count = len(ids_of(TOKENIZER_FILES[0], text))
        ids = ids_of(TOKENIZER_FILES[1], text)
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference_decode(TOKENIZER_FILES[1], ids).encode(),
        )
        counts.append((doc_id, len(text.encode()), count, count > 1024))
        encodings.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    for query, expected in (
        (queries.token_count_report, counts),
        (queries.encoding_report, encodings),
    ):
        report_df = query(spark, medium_dir)
        assert sorted(report_df.collect()) == expected
        assert (
            "Exchange" not in get_physical_plan(report_df)
            and get_physical_plan(report_df).count("ArrowEvalPython") == 1
        )
