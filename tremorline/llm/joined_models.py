"""Kneser-Ney character models too large for one process, stored as tables and scored with joins.

Probabilities match those of :mod:`character_models` using all n-grams. Probabilities of the most
frequent n-grams are precomputed and cached on every executor, so only rare n-grams are shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log2,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
)

from tremorline.llm.batches import lists, cache_per_worker, slices
from tremorline.llm.character_models import (
    DISCOUNT,
    ORDER,
    SYMBOL_BITS,
    NgramLevel,
    extract_char_ngrams,
)
from tremorline.operators.joins import join_lookup
from tremorline.runtime import checkpointed


class ModelTables(NamedTuple):
    """Tables per n-gram order, unigrams first: ``lang, key, n`` and ``lang, context, total, kinds``."""

    languages: list[str]
    levels: list[tuple[DataFrame, DataFrame]]


def smooth_tables(counts: DataFrame) -> ModelTables:
    """Build the model tables from ``lang, gram, n`` counts of distinct highest-order n-grams."""
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    grams = counts.withColumnRenamed("gram", "key")
    levels = []
    for order in range(ORDER, 0, -1):
        grams = checkpointed(grams)
        contexts = grams.groupBy("lang", _context(order).alias("context")).agg(
            F.sum("n").alias("total"), count("*").alias("kinds")
        )
        levels.append((grams, checkpointed(contexts)))
        lower_order_key = shiftrightunsigned("key", SYMBOL_BITS).alias("key")
        grams = grams.groupBy("lang", lower_order_key).agg(count("*").alias("n"))
    return ModelTables(languages, levels[::-1])


def build_frequent_ngram_models(
    tables: ModelTables, max_grams: int
) -> dict[str, list[NgramLevel]]:
    """Build a single-level model per language over the same set of frequent n-grams.

    Each level's ``shares`` holds the fully interpolated probabilities.
    """
    totals = (
        tables.levels[-1][0]
        .groupBy(col("key").alias("gram"))
        .agg(F.sum("n").alias("n"))
    )
    frequent_grams = totals.orderBy(desc("n"), "gram").limit(
        max(max_grams // len(tables.languages), 1)
    )
    prob_table = _compute_probabilities(frequent_grams, tables).toArrow()
    grams = prob_table["gram"].to_numpy().view(np.uint64)
    probs = (
        prob_table["chances"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(grams), -1)
    )
    sort_idx = np.argsort(grams)
    grams, probs = grams[sort_idx], probs[sort_idx].T.copy()
    return {
        lang: [NgramLevel(grams, lang_probs, grams[:0], lang_probs[:0])]
        for lang, lang_probs in zip(tables.languages, probs)
    }


def total_bits(
    texts: DataFrame,
    tables: ModelTables,
    frequent_models: dict[str, list[NgramLevel]],
    symbols: np.ndarray,
) -> DataFrame:
    """Return the n-gram count ``n`` and per-language ``bits`` for distinct ``text_hash, text`` rows."""
    shared = cache_per_worker(
        texts.sparkSession,
        lambda: (symbols, [level for [level] in frequent_models.values()]),
    )
    partial_scores = checkpointed(
        texts.mapInArrow(
            partial(_score_frequent_ngrams, shared=shared),
            "text_hash bigint, gram bigint, n bigint, bits array<double>",
        )
    )
    rare_grams = partial_scores.filter(col("gram").isNotNull())
    rare_scores = (
        join_lookup(
            rare_grams,
            checkpointed(_compute_probabilities(rare_grams, tables)),
            "gram",
            spread_by="text_hash",
        )
        .withColumn("bits", transform("chances", lambda prob: -col("n") * log2(prob)))
        .drop("chances")
    )
    bit_sums = (
        F.sum(col("bits")[lang_idx]) for lang_idx in range(len(tables.languages))
    )
    return (
        rare_scores.unionByName(partial_scores.filter(col("gram").isNull()))
        .groupBy("text_hash")
        .agg(F.sum("n").alias("n"), array(*bit_sums).alias("bits"))
    )


def _context(order: int) -> Column:
    return col("key").bitwiseAND(2 ** (SYMBOL_BITS * (order - 1)) - 1)


def _compute_probabilities(grams: DataFrame, tables: ModelTables) -> DataFrame:
    """Return each distinct ``gram`` with ``chances``, its last character's probability per language."""
    gram_probs = checkpointed(grams.select("gram").distinct()).select(
        "gram",
        explode(lit(tables.languages)).alias("lang"),
        lit(2.0**-SYMBOL_BITS).alias("chance"),
    )
    discounted_count = coalesce(col("n") - DISCOUNT, lit(0.0))
    prob = (discounted_count + DISCOUNT * col("kinds") * col("chance")) / col("total")
    for order, (counts, contexts) in enumerate(tables.levels, 1):
        gram_probs = gram_probs.withColumn(
            "key", shiftrightunsigned("gram", SYMBOL_BITS * (ORDER - order))
        )
        gram_probs = gram_probs.withColumn("context", _context(order))
        gram_probs = join_lookup(
            gram_probs, contexts, ["lang", "context"], "left", spread_by="gram"
        )
        gram_probs = join_lookup(
            gram_probs, counts, ["lang", "key"], "left", spread_by="gram"
        )
        gram_probs = gram_probs.select(
            "gram", "lang", coalesce(prob, "chance").alias("chance")
        )
    sorted_by_lang = sort_array(collect_list(struct("lang", "chance")))
    return gram_probs.groupBy("gram").agg(sorted_by_lang["chance"].alias("chances"))


def _score_frequent_ngrams(
    batches: Iterator[pa.RecordBatch],
    shared: Callable[[], tuple[np.ndarray, list[NgramLevel]]],
) -> Iterator[pa.RecordBatch]:
    """Per text, yield one row of bits for its frequent n-grams and an unscored row per rare n-gram."""
    for batch in batches:
        symbols, levels = shared()
        for row_slice in slices(batch["text"]):
            hashes = batch["text_hash"][row_slice]
            frequent_grams = levels[0].grams
            grams, lengths = extract_char_ngrams(batch["text"][row_slice], symbols)
            text_idx = np.repeat(np.arange(len(hashes)), lengths)
            gram_idx = np.minimum(
                np.searchsorted(frequent_grams, grams), len(frequent_grams) - 1
            )
            is_frequent = frequent_grams[gram_idx] == grams
            sum_per_text = partial(
                np.bincount, text_idx[is_frequent], minlength=len(hashes)
            )
            bits = np.array(
                [
                    sum_per_text(-np.log2(level.shares[gram_idx[is_frequent]]))
                    for level in levels
                ],
                float,
            )
            yield pa.record_batch(
                {
                    "text_hash": hashes,
                    "gram": pa.nulls(len(hashes), pa.int64()),
                    "n": sum_per_text(),
                    "bits": lists(
                        np.arange(len(hashes) + 1) * len(levels), bits.T.ravel()
                    ),
                }
            )
            rare_columns = {
                "text_hash": hashes.take(text_idx[~is_frequent]),
                "gram": grams[~is_frequent].view(np.int64),
            }
            rare_counts = (
                pa.table(rare_columns)
                .group_by(list(rare_columns))
                .aggregate([([], "count_all")])
            )
            null_bits = pa.nulls(len(rare_counts), pa.list_(pa.float64()))
            rare_counts = rare_counts.rename_columns({"count_all": "n"}).append_column(
                "bits", [null_bits]
            )
            yield from rare_counts.to_batches()
