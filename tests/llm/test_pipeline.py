"""Each corpus pipeline stage affects only the injected test records that target it."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

import corpus_pipeline
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tremorline.llm.tables import load

SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def planted(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "lang", "text")
    words = sorted(
        {w for lang, text in rows if lang == "en" for w in text.split() if w.isalpha()}
    )

    def make_text(offset, length=200):
        return " ".join(words[(offset + 7919 * n) % len(words)] for n in range(length))

    benchmark_passage = read_table_rows(medium_dir, "benchmark", "text")[0][0]
    texts = [
        (-1, "Это предложение придумано для проверки"),
        (-2, None),
        (-3, ""),
        (-5, make_text(1)),
        (-4, make_text(1, 197)),
        (-6, f"{make_text(2)} {benchmark_passage}"),
        # The password is a dummy test value.
        (-7, f"{make_text(3)} password = madeup-value"),
        (-8, make_text(4)),
        (-8, make_text(4)),
        (None, make_text(5)),
        (-9, make_text(6, 150_000)),
    ]
    injected_df = spark.createDataFrame(
        [(n, text, None, None) for n, text in texts], SCHEMA
    )
    injected_df = injected_df.withColumn("n_chars", F.length("text").cast("bigint"))
    return with_conflicting_columns(
        load(spark, medium_dir, "documents").unionByName(injected_df)
    )


def test_each_stage_affects_only_its_target_records(
    spark, medium_dir, planted, tmp_path
):
    docs_df, rows_by_stage = planted, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == planted.dtypes
        stage(spark, docs_df, medium_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        rows_by_stage[name] = (
            docs_df.filter("doc_id < 0 OR doc_id IS NULL")
            .orderBy(desc("doc_id"))
            .collect()
        )

    ids = {name: [row.doc_id for row in rows] for name, rows in rows_by_stage.items()}
    assert ids["language_id"] == [-4, -5, -6, -7, -8, -8, -9, None]
    assert ids["near_dedup"] == [-5, -6, -7, -8, -9, None]
    assert ids["decontamination"] == ids["secret_scan"] == [-5, -7, -8, -9, None]
    assert ids["bpe_encoding"] == ids["secret_scan"]
    [redacted] = set(rows_by_stage["secret_scan"]) - set(
        rows_by_stage["decontamination"]
    )
    assert redacted.text.endswith("password = [REDACTED]") and redacted.n_chars == len(
        redacted.text
    )
    assert all(
        len(row.ids) == row.n_tokens > 200 for row in rows_by_stage["bpe_encoding"]
    )


def test_empty_table(spark, small_dir):
    empty_df = load(spark, small_dir, "documents").limit(0)
    assert all(
        stage(spark, empty_df, small_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_end_to_end_run_keeps_most_documents(spark, small_dir):
    total = load(spark, small_dir, "documents").count()
    assert 0.7 * total < corpus_pipeline.run(spark, small_dir).count() < total
