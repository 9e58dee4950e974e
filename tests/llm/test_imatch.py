"""Test that I-Match fingerprints depend only on the terms within the IDF range."""

import math
import random
import re
from collections import Counter
from itertools import batched

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpora import EDGE_CASE_DOCS, documents, get_physical_plan
from tremorline.llm import imatch
from tremorline.llm.imatch import (
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
)
from tremorline.operators import joins

TOPIC_TERMS = [f"topic{number}" for number in range(3000)]
IDF_RANGE = {"min_idf": math.log(4), "max_idf": math.log(70)}


def make_article(seed):
    return f"the of and rare{seed} " + " ".join(
        random.Random(seed).sample(TOPIC_TERMS, 200)
    )


CORPUS = [(seed, make_article(seed)) for seed in range(200)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(documents(spark, CORPUS), **IDF_RANGE)


def compute_fingerprints(spark, lexicon, texts):
    rows = fingerprint_texts(documents(spark, enumerate(texts)), lexicon).collect()
    return [row.fingerprint for row in sorted(rows)]


def test_lexicon_keeps_only_terms_in_idf_range(spark, lexicon):
    doc_frequency = Counter(term for _, text in CORPUS for term in set(text.split()))
    expected_terms = {
        term for term, count in doc_frequency.items() if 4 <= 200 / count <= 70
    }
    assert lexicon.count() == len(expected_terms)
    fingerprints_df = fingerprint_texts(documents(spark, CORPUS), lexicon)
    assert dict(fingerprints_df.select("doc_id", "n_terms").collect()) == {
        doc_id: len(expected_terms.intersection(text.split()))
        for doc_id, text in CORPUS
    }
    assert fingerprints_df.select("fingerprint").distinct().count() == len(CORPUS)


def test_fingerprint_ignores_order_case_repeats_and_terms_outside_idf_range(
    spark, lexicon
):
    text = make_article(1)
    variants = [
        text,
        ", ".join(reversed(text.upper().split())),
        f"{text} unheardof rare7".replace("the ", ""),
        "the " * 400_000 + text,
    ]
    assert len(set(compute_fingerprints(spark, lexicon, variants))) == 1


def test_similarity_decreases_with_edit_size(spark, lexicon):
    def make_edited_article(seed, n_edits):
        return " ".join(
            make_article(seed).split()[: 204 - n_edits]
            + make_article(seed + 50).split()[4:][:n_edits]
        )

    edit_counts = (0, 2, 20, 100, 200)
    fingerprints = compute_fingerprints(
        spark,
        lexicon,
        [make_edited_article(s, count) for count in edit_counts for s in range(40)],
    )
    pairs = [
        (n // 40, fingerprints[n % 40], other) for n, other in enumerate(fingerprints)
    ]
    df = spark.createDataFrame(pairs, "edit int, a string, b string")
    means = (
        df.groupBy("edit")
        .agg(avg(fingerprint_similarity(col("a"), col("b"))))
        .collect()
    )
    identical, small_edit, medium_edit, large_edit, unrelated = (
        mean for _, mean in sorted(means)
    )
    assert (
        1 == identical > small_edit > medium_edit > large_edit > unrelated
        and unrelated < 0.02
    )


def test_half_overlap_almost_always_scores_above_unrelated_text(spark, lexicon):
    def make_variants(seed):
        original = make_article(seed).split()
        unrelated = make_article(seed + 100).split()
        return map(" ".join, (original, original[:102] + unrelated[102:], unrelated))

    fingerprints = compute_fingerprints(
        spark, lexicon, [text for seed in range(100) for text in make_variants(seed)]
    )
    df = spark.createDataFrame(
        list(batched(fingerprints, 3)), "own string, half string, other string"
    )
    overlap_scores_higher = fingerprint_similarity(
        col("own"), col("half")
    ) > fingerprint_similarity(col("own"), col("other"))
    assert df.filter(overlap_scores_higher).count() >= 95


def test_duplicate_rows_do_not_change_lexicon(spark, lexicon):
    lexicon_from_duplicates = build_lexicon(
        documents(spark, CORPUS + CORPUS[:1] * 100), **IDF_RANGE
    )
    assert sorted(lexicon_from_duplicates.collect()) == sorted(lexicon.collect())


@pytest.mark.parametrize("n_edits, least", [(1, 0.7), (8, 0.4)])
def test_near_duplicates_stay_similar_when_a_third_of_the_corpus(spark, n_edits, least):
    def make_near_duplicate(seed):
        return " ".join(
            make_article(0).split()[:-n_edits] + make_article(seed).split()[-n_edits:]
        )

    texts = [text for _, text in CORPUS] + [
        make_near_duplicate(seed) for seed in range(1, 101)
    ]
    fingerprints = compute_fingerprints(
        spark, build_lexicon(documents(spark, enumerate(texts))), texts
    )
    df = spark.createDataFrame(list(enumerate(fingerprints)), "n int, other string")
    rows = df.select(
        "n", fingerprint_similarity(lit(fingerprints[0]), col("other"))
    ).collect()
    similarities = [similarity for _, similarity in sorted(rows)]
    assert sum(similarities[200:]) / 100 > least
    assert min(similarities[200:]) > max(similarities[1:200])


def test_edge_case_rows(spark, lexicon):
    rows = fingerprint_texts(documents(spark, EDGE_CASE_DOCS), lexicon).collect()
    assert sum(row.n_copies for row in rows) == len(EDGE_CASE_DOCS) == len(rows) + 1
    empty_text_fingerprints = {
        row.fingerprint for row in rows if row.doc_id in (9001, 9002, 9003)
    }
    assert len(empty_text_fingerprints) == 1
    assert len({row.fingerprint for row in rows}) == 6


def test_lookup_join_does_not_emit_a_row_per_lexicon_term(spark, lexicon, monkeypatch):
    joined_dfs = []

    def spy_join_lookup(*args, **kwargs):
        joined_dfs.append(joins.join_lookup(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(imatch, "join_lookup", spy_join_lookup)
    term_counts = (
        fingerprint_texts(documents(spark, CORPUS), lexicon).select("n_terms").collect()
    )
    n_unmatched_terms = sum(len(set(text.split())) for _, text in CORPUS) - sum(
        n for (n,) in term_counts
    )
    assert [df.count() for df in joined_dfs] == [len(CORPUS) + n_unmatched_terms]


def test_edge_case_fingerprints_match_when_lexicon_exceeds_broadcast_limit(
    spark, lexicon, monkeypatch
):
    rows = [(None, make_article(1)), (1, None), (1, ""), (2, "?!"), (3, "the of")]
    docs_df = documents(spark, rows + [(4, make_article(1))] * 3 + [(4, "the of")])
    broadcast_rows = fingerprint_texts(docs_df, lexicon).collect()
    [reference] = fingerprint_texts(documents(spark, CORPUS[1:2]), lexicon).collect()
    n = reference.n_terms
    counts = Counter((row.doc_id, row.n_copies, row.n_terms) for row in broadcast_rows)
    assert counts == Counter(
        [(None, 1, n), (1, 2, 0), (2, 1, 0), (3, 1, 0), (4, 3, n), (4, 1, 0)]
    )
    assert {row.fingerprint for row in broadcast_rows if row.n_terms} == {
        reference.fingerprint
    }
    assert {row.doc_id for row in broadcast_rows if not row.fingerprint.strip("-")} == {
        1,
        2,
    }
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 10)
    assert Counter(fingerprint_texts(docs_df, lexicon).collect()) == Counter(
        broadcast_rows
    )


def test_empty_table_and_empty_lexicon(spark):
    empty_lexicon = build_lexicon(documents(spark, []))
    assert fingerprint_texts(documents(spark, []), empty_lexicon).collect() == []
    original, reordered, different = compute_fingerprints(
        spark, empty_lexicon, ["a b", "B a", "a c"]
    )
    assert original == reordered != different


def test_plan_has_no_python_udfs(spark, small_dir, lexicon):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert not re.search(
        "Python|Arrow", get_physical_plan(fingerprint_texts(docs_df, lexicon))
    )
