"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    make_random_text,
    read_table_rows,
)
from tremorline.llm import queries
from tremorline.llm.decontamination import drop_contaminated, find_contamination
from tremorline.operators import joins


def extract_words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(docs, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = extract_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in docs:
        words = extract_words(text)
        hit_positions = set()
        item_ids = set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - width + 1):
                if (ngram := tuple(words[start : start + width])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), sorted(hit_positions), sorted(item_ids)


def collect_contamination(spark, docs, items, **options):
    benchmark_df = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    for row in find_contamination(
        documents(spark, docs), benchmark_df, **options
    ).collect():
        hit_positions = [
            pos for span in row.spans for pos in range(span.start, span.end)
        ]
        assert len(hit_positions) == row.n_hit
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))
        yield row.doc_id, row.n_words, hit_positions, row.item_ids


LONG_ITEM = make_random_text(1, 30)
ITEMS = [
    (1, LONG_ITEM),
    (1, LONG_ITEM),
    (20, " ".join(LONG_ITEM.split()[5:18])),
    (3, "Three, short WORDS"),
    (4, "漢字"),
    (None, "with two texts"),
    (5, None),
    (6, "?!"),
]
DOCS = [
    (1, f"{make_random_text(2, 20)} {LONG_ITEM.title()} {make_random_text(3, 20)}"),
    (2, "; ".join(LONG_ITEM.split()[3:13])),
    (3, " ".join(LONG_ITEM.split()[3:12])),
    (4, "three short words and three_short-words"),
    (5, "three short"),
    (6, "words"),
    (7, f"{make_random_text(4, 200_000)} {LONG_ITEM}"),
    *EDGE_CASE_DOCS,
]


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_ROW_LIMIT, 1])
def test_matches_brute_force_on_contaminated_and_edge_case_rows(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_limit)
    assert sort_rows(collect_contamination(spark, DOCS, ITEMS)) == sort_rows(
        brute_force_contamination(DOCS, ITEMS)
    )


def test_matches_brute_force_with_frequent_hash_ties(spark):
    rng = random.Random(5)

    def make_text(length):
        return " ".join(rng.choices("ab", k=length))

    docs = [(n, make_text(rng.randint(0, 60))) for n in range(80)]
    items = [(n, make_text(length)) for n, length in enumerate([6, 7, 8, 9, 12, 20])]
    actual = collect_contamination(spark, docs, items, window=8, gram=3)
    assert sort_rows(actual) == sort_rows(brute_force_contamination(docs, items, 8))


def test_empty_tables(spark):
    assert list(collect_contamination(spark, [], ITEMS)) == []
    assert list(collect_contamination(spark, [(1, "two words")], [])) == [
        (1, 2, [], [])
    ]


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(spark, DOCS)
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame(ITEMS, "item_id long, text string")
    )
    expected = [
        doc
        for doc, (_, _, hit_positions, _) in zip(
            DOCS, brute_force_contamination(DOCS, ITEMS)
        )
        if not hit_positions
    ]
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


def test_corpus_report_matches_brute_force(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    items = read_table_rows(medium_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, hit_positions, item_ids in brute_force_contamination(
        docs, items
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert sort_rows(
        queries.contamination_report(spark, medium_dir).collect()
    ) == sort_rows(expected)
