"""Language identification with per-language character n-gram models and a rejection threshold.

Spark counts the n-grams of all labelled texts. Each text is assigned the language whose model gives
the lowest cross-entropy, in bits per character. Rejection thresholds are calibrated on a held-out
tenth of the labelled texts: cross-entropy under the labelled language represents in-distribution
text, and cross-entropy under the second-best language approximates text in an unseen language. The
threshold is the midpoint, raised if it would otherwise reject too many in-distribution texts.
Labels may be noisy, so calibration ignores noise and outliers, and labelled texts that exceed the
threshold are excluded from the final models.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    get,
    lit,
    log2,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tremorline.llm.batches import (
    lists,
    map_texts,
    counts_to_offsets,
    cache_per_worker,
    slices,
    make_struct_array,
)
from tremorline.llm.character_models import (
    ORDER,
    SYMBOL_BITS,
    NgramLevel,
    extract_char_ngrams,
    smooth_kneser_ney,
    surprisal,
    build_symbol_table,
)
from tremorline.llm.joined_models import (
    ModelTables,
    build_frequent_ngram_models,
    smooth_tables,
    total_bits,
)
from tremorline.operators.joins import join_lookup
from tremorline.runtime import checkpointed

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 20
# Resolution of the cross-entropy histogram used for calibration.
_BINS_PER_BIT = 20
# Texts above this multiple of their language's median cross-entropy cannot raise the threshold.
_OUTLIER_RATIO = 1.5

_PREDICTION_SCHEMA = "lang string, score double, accepted boolean, bits double, bits_by_language array<double>"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and their rejection thresholds (``limits``), in bits per character.

    Models too large for one process are stored in ``tables``, and ``models`` then holds only the
    frequent n-grams.
    """

    symbols: np.ndarray
    models: dict[str, list[NgramLevel]]
    limits: dict[str, float] = field(default_factory=dict)
    tables: ModelTables | None = None


def train_identifier(
    docs: DataFrame, max_grams: int = 1_000_000, false_rejection_rate: float = 0.001
) -> LanguageIdentifier:
    """Train on all rows with non-null ``text`` and ``lang``. Duplicate rows count each time.

    ``max_grams`` caps the size of the models held by each executor. Larger models give the same
    scores, but the remaining n-grams require a join. ``false_rejection_rate`` is the maximum
    fraction of in-distribution calibration texts that may exceed a threshold.

    A language with too few calibration texts uses the highest threshold of the other languages. If
    no language has enough, more folds are held out one at a time until every language is covered
    and the combined sample is large enough; all languages then share the highest threshold.
    Threshold-based rejection is disabled only if there are no in-distribution calibration texts.
    """
    labelled = docs.where(col("lang").isNotNull() & col("text").isNotNull()).select(
        col("lang").cast("string"),
        # Duplicates hash to the same fold, so training texts cannot leak into calibration.
        pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)).alias("fold"),
        "text",
    )
    symbols = build_symbol_table()

    def evaluate_fold(fold: int) -> tuple[DataFrame, pd.DataFrame]:
        split = labelled.select("lang", (col("fold") == fold).alias("held"), "text")
        counts = checkpointed(_count_ngrams(split, symbols))
        fold_identifier = _fit_models(counts, "n_learned", symbols, max_grams)
        return counts, _held_out_costs(split.where("held"), fold_identifier, counts)

    counts, costs = evaluate_fold(0)
    if not any(
        _has_enough_samples(lang_costs) for _, lang_costs in costs.groupby("lang")
    ):
        languages = {row.lang for row in counts.select("lang").distinct().collect()}
        for [fold] in sorted(
            labelled.select("fold").where("fold > 0").distinct().collect()
        ):
            if _has_enough_samples(costs) and set(costs["lang"]) == languages:
                break
            costs = pd.concat([costs, evaluate_fold(fold)[1]], ignore_index=True)
    thresholds = _calibrate_thresholds(costs, false_rejection_rate)
    # Subtract one from every n-gram count so that the models do not memorise rare noise.
    discounted_counts = counts.withColumn("n", col("n") - 1)
    noise_filter = replace(
        _fit_models(discounted_counts, "n", symbols, max_grams), limits=thresholds
    )
    clean_counts = _subtract_rejected_counts(counts, labelled, noise_filter)
    return replace(
        _fit_models(clean_counts, "n", symbols, max_grams), limits=thresholds
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred, score, accepted`` and ``bits_per_char``, based only on each row's full text.

    ``score`` is the confidence, from 0 to 1, in the predicted language relative to all other
    languages and to rejection. Ties go to the language that sorts first. Null texts and texts
    without letters are labelled ``und`` with score 0 and rejected. An identifier with no trained
    languages also labels every text ``und``, but accepts those that contain letters.
    """
    row = col("row").withField("lang_pred", col("verdict"))
    predictions = (
        _with_prediction(docs, identifier).select(row.alias("row")).select("row.*")
    )
    fields = {
        "lang_pred": "lang",
        "score": "score",
        "accepted": "accepted",
        "bits_per_char": "bits",
    }
    return predictions.withColumns(
        {name: col("lang_pred")[source] for name, source in fields.items()}
    )


def filter_identified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return the rows accepted by :func:`identify_languages`, unchanged."""
    return _with_prediction(docs, identifier).where("verdict.accepted").select("row.*")


def _count_ngrams(labelled: DataFrame, symbols: np.ndarray) -> DataFrame:
    get_symbols = cache_per_worker(labelled.sparkSession, lambda: symbols)
    partial_counts = labelled.mapInArrow(
        partial(_count_partition_ngrams, table=get_symbols),
        "lang string, held boolean, gram bigint, n bigint",
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"),
        F.sum(when(col("held"), 0).otherwise(col("n"))).alias("n_learned"),
    )


def _fit_models(
    counts: DataFrame, count_col: str, symbols: np.ndarray, max_grams: int
) -> LanguageIdentifier:
    counts = counts.select("lang", "gram", col(count_col).alias("n")).where("n > 0")
    if counts.count() > max_grams:
        tables = smooth_tables(counts)
        return LanguageIdentifier(
            symbols, build_frequent_ngram_models(tables, max_grams), tables=tables
        )
    counts_pdf = counts.toArrow().to_pandas(strings_to_categorical=True)
    models = {
        lang: smooth_kneser_ney(
            group["gram"].to_numpy().view(np.uint64), group["n"].to_numpy()
        )
        for lang, group in counts_pdf.groupby("lang", observed=True)
    }
    return LanguageIdentifier(symbols, dict(sorted(models.items())))


def _subtract_rejected_counts(
    counts: DataFrame, labelled: DataFrame, noise_filter: LanguageIdentifier
) -> DataFrame:
    """Subtract the n-gram counts of rejected texts whose label has a calibrated threshold."""
    texts = labelled.where(col("lang").isin(list(noise_filter.limits)))
    rejected = (
        _with_prediction(texts, noise_filter)
        .where("NOT verdict.accepted")
        .select("row.*")
    )
    rejected = checkpointed(rejected.select("lang", lit(False).alias("held"), "text"))
    negated_counts = _count_ngrams(rejected, noise_filter.symbols).withColumn(
        "n", -col("n")
    )
    return checkpointed(
        counts.union(negated_counts).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )


def _held_out_costs(
    held_out: DataFrame, identifier: LanguageIdentifier, counts: DataFrame
) -> pd.DataFrame:
    """Build a cross-entropy histogram (``lang, own, foreign, count``) of correctly predicted texts.

    In natural language, context makes letters easier to predict. Texts whose cross-entropy exceeds
    the language's unigram entropy are therefore dropped as noise, even if they make up most of the
    texts with that label.
    """

    def round_up_to_bin(bits: Column) -> Column:
        return ceil(bits * _BINS_PER_BIT) / _BINS_PER_BIT

    correct = _with_prediction(held_out, identifier).where(
        col("row.lang") == col("verdict.lang")
    )
    label_cost = round_up_to_bin(col("verdict.bits")).alias("own")
    runner_up_cost = round_up_to_bin(
        get(sort_array("verdict.bits_by_language"), 1)
    ).alias("foreign")
    costs = (
        correct.groupBy("verdict.lang", label_cost, runner_up_cost)
        .count()
        .toArrow()
        .to_pandas()
    )
    return costs[
        costs["own"] <= costs["lang"].map(_letter_entropies(counts)).astype(float)
    ]


def _letter_entropies(counts: DataFrame) -> dict[str, float]:
    letter = shiftrightunsigned("gram", SYMBOL_BITS * (ORDER - 1))
    n = col("n")
    letter_counts = counts.groupBy("lang", letter).agg(F.sum(n).alias("n"))
    entropy = log2(F.sum(n)) - F.sum(n * log2(n)) / F.sum(n)
    return dict(letter_counts.groupBy("lang").agg(entropy).collect())


def _has_enough_samples(costs: pd.DataFrame) -> bool:
    return costs["count"].sum() >= _MIN_CALIBRATION_TEXTS


def _calibrate_thresholds(
    costs: pd.DataFrame, false_rejection_rate: float
) -> dict[str, float]:
    thresholds = {
        lang: _calibrate_threshold(group, false_rejection_rate)
        for lang, group in costs.groupby("lang")
    }
    reliable = {
        lang: thresholds[lang]
        for lang, group in costs.groupby("lang")
        if _has_enough_samples(group)
    }
    return reliable or dict.fromkeys(
        thresholds, max(thresholds.values(), default=np.inf)
    )


def _calibrate_threshold(costs: pd.DataFrame, false_rejection_rate: float) -> float:
    def weighted_quantile(histogram: pd.DataFrame, column: str, q: float) -> float:
        values = histogram[column].to_numpy()
        weights = histogram["count"].to_numpy()
        return float(np.quantile(values, q, weights=weights, method="inverted_cdf"))

    label_median = weighted_quantile(costs, "own", 0.5)
    # With a single language there is no runner-up, so default to twice the label's median.
    runner_up_median = weighted_quantile(
        costs.fillna({"foreign": 2 * label_median}), "foreign", 0.5
    )
    inliers = costs[costs["own"] <= _OUTLIER_RATIO * label_median]
    return max(
        (label_median + runner_up_median) / 2,
        weighted_quantile(inliers, "own", 1 - false_rejection_rate),
    )


def _with_prediction(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return each input row as a ``row`` struct, with its language prediction in ``verdict``."""
    serializable = replace(identifier, tables=None)
    get_identifier = cache_per_worker(docs.sparkSession, lambda: serializable)
    row = struct("*").alias("row")
    if identifier.tables is None:
        prediction = map_texts(
            "text",
            lambda texts: _classify_texts(texts, get_identifier()),
            _PREDICTION_SCHEMA,
        )
        return docs.select(row, prediction.alias("verdict"))

    def predict_batch(totals: pa.Array, counts: pa.Array) -> pa.Array:
        lengths = counts.to_numpy()
        bits = totals.flatten().to_numpy().reshape(-1, len(get_identifier().models))
        return _predict_from_bits(
            bits / np.maximum(lengths, 1)[:, None], lengths, get_identifier()
        )

    text = coalesce("text", lit(""))
    text_hash = xxhash64(text).alias("text_hash")
    texts = docs.select(text_hash, text.alias("text")).distinct()
    totals = checkpointed(
        total_bits(texts, identifier.tables, serializable.models, serializable.symbols)
    )
    scored = join_lookup(
        docs.select(row, text_hash), totals, "text_hash", spread_by="row"
    )
    prediction = arrow_udf(predict_batch, _PREDICTION_SCHEMA).asNondeterministic()(
        "bits", "n"
    )
    return scored.select("row", prediction.alias("verdict"))


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], table: Callable[[], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group_key in (
            pa.table(batch).group_by(["lang", "held"]).aggregate([]).to_pylist()
        ):
            in_group = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group_key.items())
            )
            texts = batch["text"].filter(in_group)
            for row_slice in slices(texts):
                ngrams, counts = np.unique(
                    extract_char_ngrams(texts[row_slice], table())[0],
                    return_counts=True,
                )
                key_columns = {
                    name: pa.repeat(value, len(ngrams))
                    for name, value in group_key.items()
                }
                yield pa.record_batch(
                    {**key_columns, "gram": ngrams.view(np.int64), "n": counts}
                )


def _classify_texts(texts: pa.Array, identifier: LanguageIdentifier) -> pa.Array:
    ngrams, lengths = extract_char_ngrams(texts, identifier.symbols)
    # N-grams repeat heavily, so dictionary-encode them and look up each distinct value once.
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    has_letters = lengths > 0
    n_languages = len(identifier.models)
    start_offsets = counts_to_offsets(lengths)[:-1][has_letters]
    bits = np.zeros((len(lengths), max(n_languages, 1)))
    for lang_idx, levels in enumerate(identifier.models.values()):
        costs = surprisal(levels, unique_ngrams)[indices]
        bits[has_letters, lang_idx] = (
            np.add.reduceat(costs, start_offsets) / lengths[has_letters]
        )
    return _predict_from_bits(bits, lengths, identifier)


def _predict_from_bits(
    bits: np.ndarray, lengths: np.ndarray, identifier: LanguageIdentifier
) -> pa.Array:
    has_letters = lengths > 0
    n_languages = len(identifier.models)
    labels = np.array([*identifier.models, UNDETERMINED], object)
    default_threshold = max(identifier.limits.values(), default=np.inf)
    is_scored = has_letters & (n_languages > 0)
    best_idx = np.where(is_scored, bits.argmin(axis=1), n_languages)
    min_bits = bits.min(axis=1)
    thresholds = np.array(
        [identifier.limits.get(lang, default_threshold) for lang in labels]
    )[best_idx]
    # The standard error of a mean over n characters is about 1 / sqrt(n), so scale by sqrt(n).
    scaled_costs = (
        np.column_stack([bits, thresholds]) * np.sqrt(np.maximum(lengths, 1))[:, None]
    )
    weights = np.exp2(scaled_costs.min(axis=1, keepdims=True) - scaled_costs)
    return make_struct_array(
        lang=pa.array(labels[best_idx], pa.string()),
        score=np.where(
            is_scored, weights[:, :-1].max(axis=1) / weights.sum(axis=1), 0.0
        ),
        accepted=has_letters & (min_bits <= thresholds),
        bits=pa.array(min_bits, mask=~is_scored),
        bits_by_language=lists(
            counts_to_offsets(is_scored * n_languages), bits[is_scored].ravel()
        ),
    )
