"""Turn a raw corpus into token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables. All
stages accept an empty DataFrame, and all but the last preserve the input columns, regardless of
their names. Usage: ``spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tremorline.llm import bpe, language_id
from tremorline.llm.decontamination import drop_contaminated
from tremorline.llm.near_duplicates import drop_near_duplicates
from tremorline.llm.queries import ENCODING_TOKENIZER, encoding_digests
from tremorline.llm.secret_scan import redact_secrets
from tremorline.llm.tables import load
from tremorline.llm.vocabulary import resolve_tokenizer_path
from tremorline.runtime import build_session, create_work_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match none of the labelled languages.

    Unlabelled rows are classified too. If no row is labelled, every text with a letter is kept.
    """
    return language_id.filter_identified(docs, language_id.train_identifier(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the lowest id.

    Exact duplicate rows are reduced to one. Null and empty texts never match another text.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a marker. All rows are kept; clean or null texts are unchanged."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row, with checksums of the ids and decoded text. Nulls have no ids."""
    encoded_df = bpe.round_trip(docs, resolve_tokenizer_path(ENCODING_TOKENIZER))
    return encoded_df.select(*encoding_digests(), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", blank_out_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared work folder."""
    work_dir = create_work_folder(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{work_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
