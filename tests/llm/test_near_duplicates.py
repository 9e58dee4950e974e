"""Chosen-path clustering matches a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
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
from tremorline.llm.chosen_path import Forest
from tremorline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tremorline.llm.shingles import SKETCH_SIZE, set_summary
from tremorline.llm.tables import row_key
from tremorline.operators import joins


def extract_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_clusters(ordered_docs, width):
    shingle_sets = [extract_shingles(text, width) for _, text in ordered_docs]
    labels = list(range(len(shingle_sets)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 5 * min(len(set_a), len(set_b)) >= 4 * max(len(set_a), len(set_b)):
            if 100 * len(set_a & set_b) >= 80 * len(set_a | set_b):
                min_label, max_label = sorted((labels[a], labels[b]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [
        (doc_id, len(shingle_sets[n]), ordered_docs[labels[n]][0], labels[n] == n)
        for n, (doc_id, _) in enumerate(ordered_docs)
    ]


def get_expected_clusters(df, width):
    distinct_rows = df.select("doc_id", "text").distinct().orderBy(row_key()).collect()
    return dict(
        zip(map(tuple, distinct_rows), brute_force_clusters(distinct_rows, width))
    )


def assert_matches_brute_force(spark, docs, config):
    df = documents(spark, docs)
    expected = get_expected_clusters(df, config.shingle_words)
    actual = cluster_near_duplicates(df, config).drop("row_key").collect()
    assert sort_rows(actual) == sort_rows(expected[doc] for doc in docs)
    return actual


def first_words(seed, count):
    return " ".join(make_random_text(seed, 200).split()[:count])


CHAIN_WORDS = make_random_text(3, 400).split()
LONG_TEXT = make_random_text(4, 150_000)
SYNTHETIC_DOCS = [
    (1, first_words(1, 104)),
    (2, first_words(1, 84)),
    (3, first_words(2, 104)),
    (4, first_words(2, 83)),
    *((30 - step, " ".join(CHAIN_WORDS[8 * step :][:104])) for step in range(20)),
    (40, "Two  Words"),
    (41, "two\nwords"),
    (42, "words two"),
    (43, LONG_TEXT),
    (44, replace_random_words(LONG_TEXT, 1, 500)),
    (45, LONG_TEXT[: len(LONG_TEXT) // 2] + make_random_text(5, 75_000)),
    (None, first_words(6, 100)),
    (46, first_words(6, 99)),
    *EDGE_CASE_DOCS,
]


def test_clustering_handles_thresholds_chains_long_texts_and_edge_cases(spark):
    cluster_ids = {
        row.doc_id: row.component_id
        for row in assert_matches_brute_force(spark, SYNTHETIC_DOCS, SimilarityConfig())
    }
    assert [cluster_ids[n] for n in (2, 4, 30, 41, 42, 44, 45, 46)] == [
        1,
        4,
        11,
        40,
        42,
        43,
        45,
        None,
    ]


def test_large_clusters_near_threshold_with_all_size_limits_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 1)
    text = make_random_text(7, 150)
    texts = [replace_random_words(text, seed, 1 + seed % 6) for seed in range(150)]
    texts += [
        replace_random_words(texts[seed], 1000 + seed, 1) for seed in range(0, 150, 5)
    ] + [text] * 60
    actual = assert_matches_brute_force(
        spark,
        list(enumerate(texts)),
        SimilarityConfig(leaf_size=4, block_shingles=3000),
    )
    assert 10 < len({row.component_id for row in actual}) < 150


def test_deduplication_keeps_one_row_per_cluster(spark):
    df = documents(spark, SYNTHETIC_DOCS)
    deduplicated_df = drop_near_duplicates(df)
    expected = [
        doc for doc, result in get_expected_clusters(df, 5).items() if result[3]
    ]
    assert deduplicated_df.columns == df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sketch_agreement_matches_recall_bound_assumptions(spark):
    texts = [first_words(seed, count) for seed in range(400) for count in (104, 84)]
    sketches_df = documents(spark, enumerate(texts)).select(
        "doc_id", set_summary("text", 5)["sketch"]
    )
    sketches = np.array([sketch for _, sketch in sorted(sketches_df.collect())])
    agreement = (sketches[::2] == sketches[1::2]).sum(axis=1)
    assert agreement.mean() == pytest.approx(0.8 * SKETCH_SIZE, abs=1)
    assert agreement.var() == pytest.approx(0.16 * SKETCH_SIZE, rel=0.25)
    assert (
        Forest.for_recall(0.8, 0.9, 64).trees < Forest.for_recall(0.8, 0.9999, 64).trees
    )


def test_corpus_report_matches_brute_force(spark, medium_dir):
    expected = brute_force_clusters(
        sorted(read_table_rows(medium_dir, "documents", "doc_id", "text")), 4
    )
    assert (
        sorted(queries.near_duplicate_report(spark, medium_dir).collect()) == expected
    )
