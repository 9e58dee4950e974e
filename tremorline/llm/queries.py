"""Predefined reports over a directory of corpus tables. Each report takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from tremorline.llm import bpe, language_id, secret_scan
from tremorline.llm.decontamination import find_contamination
from tremorline.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from tremorline.llm.repeated_spans import remove_repeated_spans
from tremorline.llm.sharding import assign_shards
from tremorline.llm.tables import load
from tremorline.llm.token_counts import count_tokens
from tremorline.llm.vocabulary import resolve_tokenizer_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
SHARDS = 16


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, how many words overlap benchmark 10-grams and which items match."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    contamination = find_contamination(docs, benchmark)
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match counts by pattern, a hash of those matches, and all spans."""
    pattern_kinds = [pattern.kind for pattern in secret_scan.PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        parts = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return secret_scan.find_secrets(
        load(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is removed per document when deduplicating 100-byte substrings (keep first)."""
    return remove_repeated_spans(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, checksum and assignment across 16 shards of equal row count.

    ``law`` names the guarantee that the layout provides. Balanced assignment depends on all rows,
    not just the key, so ``grown_shard`` (the assignment after adding a shard) is left null.
    """
    text_bytes = _text_or_empty().cast("binary")
    metadata = load(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(metadata, SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster, using a Jaccard threshold of 0.8 on four-word shingles."""
    docs = load(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, SimilarityConfig(shingle_words=4)).drop(
        "row_key"
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training for evaluation."""
    fold = crc32(col("doc_id").cast("string")) % 3
    docs = load(spark, data_dir, "documents").withColumn("held_out", fold.eqNullSafe(1))
    identifier = language_id.train_identifier(docs.filter(~col("held_out")))
    return language_id.identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted", "bits_per_char"
    )


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    docs = load(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        octet_length(_text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report checksums of each document's token ids and decoded text."""
    docs = load(spark, data_dir, "documents")
    return bpe.round_trip(docs, resolve_tokenizer_path(ENCODING_TOKENIZER)).select(
        *encoding_digests()
    )


def encoding_digests() -> list[Column]:
    """Return the id, token count and checksum columns for the output of :func:`bpe.round_trip`."""
    return [
        col("doc_id"),
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))
