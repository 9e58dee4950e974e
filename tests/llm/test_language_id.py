"""Test Kneser-Ney models against the textbook definition, and language ID on held-out texts."""

import math
import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from tests.llm.corpora import EDGE_CASE_DOCS, documents, read_table_rows
from tremorline.llm import character_models, queries
from tremorline.llm.language_id import (
    identify_languages,
    filter_identified,
    train_identifier,
)
from tremorline.llm.tables import load


@pytest.fixture(scope="module")
def identifier(spark, medium_dir):
    return train_identifier(load(spark, medium_dir, "documents"))


@pytest.fixture(scope="module")
def sample_of(medium_dir):
    rows = read_table_rows(medium_dir, "documents", "lang", "text")
    return lambda lang: " ".join([text for label, text in rows if label == lang][:20])


def make_gibberish(seed):
    """Generate 200 words of random letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(200)
    )


def get_accepted_ids(spark, rows):
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return {
        row.doc_id
        for row in filter_identified(docs_df, train_identifier(docs_df)).collect()
    }


def test_probabilities_match_recursive_definition():
    def extract_ngrams(text):
        padded = f"   {text} "
        return [padded[i : i + 4] for i in range(len(padded) - 3)]

    counts = {4: Counter(extract_ngrams("the cat and the hat that sat at a mat"))}
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram):
        if not ngram:
            return 2**-16
        context_counts = [
            n for seen, n in counts[len(ngram)].items() if seen[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        discounted = max(counts[len(ngram)][ngram] - 0.75, 0)
        return (discounted + 0.75 * len(context_counts) * probability(ngram[1:])) / sum(
            context_counts
        )

    texts = pa.array(
        ["The cat, and the hat -- that sat at a 2 mat.", "¡THAT  ze\u0301bra chats"]
    )
    ngrams, lengths = character_models.extract_char_ngrams(
        texts, character_models.build_symbol_table()
    )
    model = character_models.smooth_kneser_ney(
        *np.unique(ngrams[: lengths[0]], return_counts=True)
    )
    expected = [
        -math.log2(probability(ngram)) for ngram in extract_ngrams("that zebra chats")
    ]
    assert character_models.surprisal(model, ngrams[lengths[0] :]) == pytest.approx(
        expected, 1e-5
    )

    continuations = (ngrams[5] & (2**48 - 1)) | (
        np.arange(2**16, dtype=np.uint64) << 48
    )
    assert np.exp2(
        -character_models.surprisal(model, continuations)
    ).sum() == pytest.approx(1)


def test_held_out_documents_are_identified_and_accepted(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = queries.language_report(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) > 0.98
    )
    assert np.mean([row.accepted for row in held_out_rows]) > 0.99


def test_unknown_languages_and_noise_get_a_label_but_are_rejected(
    spark, identifier, sample_of
):
    noise = "".join(random.Random(1).choices("qwzxjkvfgy ", k=400))
    texts = [
        sample_of("de"),
        noise,
        "Это предложение придумано для проверки",
        "这句话是为测试而编的",
    ]
    docs_df = documents(spark, enumerate(texts))
    rows = sorted(identify_languages(docs_df, identifier).collect())
    assert [row.accepted for row in rows] == [True, False, False, False]
    assert all(row.lang_pred in identifier.models for row in rows)
    assert rows[0].score > 0.99 and max(row.score for row in rows[1:]) < 0.01
    accepted_df = filter_identified(docs_df, identifier)
    assert accepted_df.columns == docs_df.columns and [
        row.doc_id for row in accepted_df.collect()
    ] == [0]


@pytest.mark.parametrize(
    "n_junk, labels",
    [(10, ["en"]), (500, ["en"]), (500, ["es"]), (500, ["de", "en", "es", "fr"])],
)
def test_drops_labelled_gibberish_and_keeps_clean_documents(
    spark, medium_dir, n_junk, labels
):
    clean_docs = read_table_rows(medium_dir, "documents", "doc_id", "text", "lang")
    junk_docs = [
        (-1 - n, make_gibberish(n), labels[n % len(labels)]) for n in range(n_junk)
    ]
    accepted_ids = get_accepted_ids(spark, clean_docs + junk_docs)
    assert sum(doc_id < 0 for doc_id in accepted_ids) == 0
    assert len(accepted_ids) > 0.99 * len(clean_docs)


@pytest.mark.parametrize("n_docs", [60, 200])
def test_rejects_noise_and_unseen_scripts_with_small_corpus(spark, small_dir, n_docs):
    clean_docs = read_table_rows(small_dir, "documents", "doc_id", "text", "lang")[
        :n_docs
    ]
    # The Russian sentence is synthetic test data.
    outliers = [
        (-1, make_gibberish(1), None),
        (-2, "Это предложение придумано для проверки", None),
    ]
    accepted_ids = get_accepted_ids(spark, clean_docs + outliers)
    assert min(accepted_ids) >= 0 and len(accepted_ids) > 0.98 * n_docs


def test_handles_edge_case_rows_and_scores_long_text_in_full(
    spark, identifier, sample_of
):
    docs = [
        (1, sample_of("en") + sample_of("fr") * 60),
        (2, "12 + 30 = 42"),
        *EDGE_CASE_DOCS,
    ]
    rows = identify_languages(documents(spark, docs), identifier).collect()
    assert len(rows) == len(docs)
    assert [row.lang_pred for row in rows if row.doc_id == 1] == ["fr"]
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in identifier.models
        else:
            assert (row.lang_pred, row.score, row.accepted) == ("und", 0, False)


def test_model_size_respects_max_grams(spark, small_dir, sample_of):
    capped_identifier = train_identifier(
        load(spark, small_dir, "documents"), max_grams=2000
    )
    assert (
        1000
        < sum(len(levels[-1].grams) for levels in capped_identifier.models.values())
        <= 2000
    )
    docs_df = documents(spark, enumerate(map(sample_of, capped_identifier.models)))
    rows = sorted(identify_languages(docs_df, capped_identifier).collect())
    assert [row.lang_pred for row in rows] == list(capped_identifier.models)


def test_max_grams_does_not_change_results(spark, medium_dir, identifier):
    capped_identifier = train_identifier(
        load(spark, medium_dir, "documents"), max_grams=2000
    )
    docs_df = documents(
        spark,
        read_table_rows(medium_dir, "documents", "doc_id", "text")[:100]
        + EDGE_CASE_DOCS,
    )
    expected, actual = (
        identify_languages(docs_df, model).sort("doc_id", "text").toArrow().to_pydict()
        for model in (identifier, capped_identifier)
    )
    for name in ("bits_per_char", "score"):
        assert actual.pop(name) == pytest.approx(expected.pop(name), abs=1e-5)
    assert actual == expected and capped_identifier.limits == pytest.approx(
        identifier.limits
    )


def test_ties_between_models_are_broken_alphabetically(spark):
    docs_df = documents(spark, [(1, "same words")]).withColumn(
        "lang", explode(lit(["b", "a"]))
    )
    rows = identify_languages(docs_df, train_identifier(docs_df)).collect()
    assert {row.lang_pred for row in rows} == {"a"}


@pytest.mark.parametrize("docs", [[], EDGE_CASE_DOCS])
def test_no_labelled_training_data(spark, docs):
    unlabelled_df = documents(spark, docs).withColumn("lang", lit(None).cast("string"))
    rows = identify_languages(unlabelled_df, train_identifier(unlabelled_df)).collect()
    assert [row.lang_pred for row in rows] == ["und"] * len(docs)
    assert all(row.accepted == any(map(str.isalpha, row.text or "")) for row in rows)
