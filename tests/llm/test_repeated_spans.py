"""Suffix-sort span removal matches a brute-force sliding-window implementation."""

import hashlib
import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    replace_random_words,
    sort_rows,
    make_random_text,
    read_table_rows,
)
from tremorline.llm import queries
from tremorline.llm.repeated_spans import remove_repeated_spans
from tremorline.llm.tables import row_key


def brute_force_repeated_spans(ordered_docs, window):
    seen = set()
    for doc_id, text in ordered_docs:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (ngram := data[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(ngram)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            b for b, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, docs, window, **options):
    df = documents(spark, docs)
    distinct_rows = df.select("doc_id", "text").distinct().orderBy(row_key()).collect()
    expected = dict(
        zip(
            map(tuple, distinct_rows), brute_force_repeated_spans(distinct_rows, window)
        )
    )
    rows = remove_repeated_spans(df, window, **options).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    ]
    assert sort_rows(actual) == sort_rows(expected[doc] for doc in docs)


def test_injected_repeats_and_edge_cases_match_brute_force(spark):
    passage = make_random_text(1, 60)
    long_text = make_random_text(2, 80_000)
    docs = [
        (5, f"{make_random_text(3, 40)} {passage} {make_random_text(4, 40)}"),
        (1, f"{passage} {make_random_text(5, 30)} {passage}"),
        (2, replace_random_words(passage, 1, 2)),
        (3, "x" * 100),
        (4, "y" * 101),
        (6, "naïve " * 300),
        (7, long_text),
        (8, long_text[250_000:280_000] + long_text[-100:]),
        (9, "z" * 50),
        (10, "z" * 50),
        (11, "z" * 100),
        (12, make_random_text(6, 50)),
        (12, make_random_text(6, 50)),
        (12, make_random_text(6, 70)),
        (None, make_random_text(3, 30)),
        *EDGE_CASE_DOCS,
    ]
    assert_matches_brute_force(spark, docs, 100)


@pytest.mark.parametrize("window", [1, 9, 33])
def test_binary_alphabet_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [9, 1], k=rng.randint(0, 300))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), window)


def test_splitting_skewed_bucket_preserves_result(spark):
    line = make_random_text(7, 9)
    docs = [
        (
            n,
            f"{make_random_text(100 + n % 25, 12)} {line} {make_random_text(200 + n % 30, 12)}",
        )
        for n in range(90)
    ]
    assert_matches_brute_force(spark, docs, 100, bucket_stretches=3)


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 100)


def test_corpus_report_matches_brute_force(spark, medium_dir):
    docs = sorted(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeated_spans(docs, 100)
    ]
    assert sorted(queries.repeated_span_report(spark, medium_dir).collect()) == expected
