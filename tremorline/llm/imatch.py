"""I-Match fingerprints with randomised lexicons (Kolcz, Chowdhury, Alspector 2004).

Very common terms say nothing about a document, and very rare ones are mostly noise. A signature is
the hash of a text's sorted distinct terms from the band in between. One changed term changes it, so
further signatures are taken over random subsets of the lexicon: an edit leaves alone those whose
subset it misses. Heavy edits touch every wide subset, so the last signatures are those of narrow,
disjoint *slices* of the lexicon. Everything is done with built-in functions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    inline,
    length,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tremorline.llm.expressions import let
from tremorline.operators.joins import join_lookup
from tremorline.runtime import checkpointed

# The share of the lexicon behind each wide signature. These tell close copies from equal ones.
SHARES = (1.0, 0.67, 0.67, 0.67, 0.25, 0.25, 0.06, 0.06)
# How many slices are signed. A slice is the 256th of the lexicon whose hashes end in one byte.
SLICES = 32

_TERM = r"[\p{L}\p{M}\p{N}]+"
_NO_TERMS = ""


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(1000)
) -> DataFrame:
    """``term, idf`` for the terms whose ``ln(texts / texts with the term)`` lies in the band.

    Terms are runs of letters and digits, in lower case, held as 64-bit hashes. Equal texts count
    once, and null counts as empty. The lexicon does not grow with the corpus: it has at most
    ``exp(max_idf)`` times as many terms as an average text.
    """
    text = coalesce("text", lit(""))
    # As one string, a text's terms take less room in the shuffle than the text or an array.
    texts = docs.select(
        xxhash64(text).alias("text_hash"),
        array_join(_extract_terms(text), " ").alias("terms"),
    )
    idf = log(lit(float(texts.select("text_hash").distinct().count())) / col("count"))
    terms = texts.distinct().select(explode(F.split("terms", " ")).alias("term"))
    counted = (
        terms.filter(col("term") != "").groupBy(xxhash64("term").alias("term")).count()
    )
    return checkpointed(
        counted.select("term", idf.alias("idf")).filter(idf.between(min_idf, max_idf))
    )


def fingerprint_texts(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    shares: Sequence[float] = SHARES,
    min_terms: int = 5,
    slices: int = SLICES,
    min_coverage: float = 0.15,
) -> DataFrame:
    """``keys, n_copies, n_chars, text_sha256, n_terms, fingerprint`` for every distinct document.

    The fingerprint joins, with dashes, one signature per entry of ``shares`` and per slice; that of
    a subset without any of the text's terms is blank. Equal texts have equal fingerprints. Where the
    lexicon has fewer than ``min_terms`` of a text's terms, or less than the share ``min_coverage``,
    subsets and slices are taken of all its terms instead. That serves scraps, and texts with so
    many near copies that their terms are too common and only those of the edits are in the lexicon.
    A null text counts as empty. Rows equal in ``keys`` and text give one row, with their number.
    """
    if not 1 <= slices <= 256:
        raise ValueError("slices must lie between 1 and 256")
    text = coalesce("text", lit(""))
    slots = [f"key_{number}" for number in range(len(keys))]
    split = docs.select(
        xxhash64(text).alias("text_hash"),
        *(col(key).alias(slot) for key, slot in zip(keys, slots)),
        length(text).cast("bigint").alias("n_chars"),
        sha2(text, 256).alias("text_sha256"),
        transform(_extract_terms(text), lambda term: xxhash64(term)).alias("terms"),
    )

    # A text's first row has no term and holds all that is known of it. The other rows stay narrow.
    term = array_prepend("terms", lit(None).cast("bigint")).alias("term")
    whole = array(struct("n_chars", "text_sha256", "terms")).alias("whole")
    postings = split.select("text_hash", *slots, inline(arrays_zip(term, whole)))
    # Gathering sorts every row that it gets, so it gets only the terms that the lexicon lacks.
    gathered = (
        join_lookup(
            postings,
            lexicon.select("term"),
            "term",
            "left_anti",
            spread_by=["text_hash", *slots],
        )
        .groupBy("text_hash", *slots)
        .agg(
            collect_set("term").alias("other_terms"),
            first("whole", ignorenulls=True).alias("whole"),
            count("whole").alias("n_copies"),
        )
        .withColumn("terms", array_except("whole.terms", "other_terms"))
    )
    all_terms = concat("terms", "other_terms")
    is_covered = size("terms") >= greatest(
        lit(min_terms), min_coverage * size(all_terms)
    )
    signed = sort_array(when(is_covered, col("terms")).otherwise(all_terms))

    def fingerprint(terms: Column) -> Column:
        wide = (_signature(terms, subset, share) for subset, share in enumerate(shares))
        return concat_ws("-", *wide, _slice_signatures(terms, slices))

    return gathered.select(
        *(col(slot).alias(key) for key, slot in zip(keys, slots)),
        "n_copies",
        "whole.n_chars",
        "whole.text_sha256",
        size("terms").alias("n_terms"),
        let(signed, fingerprint).alias("fingerprint"),
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """The share of signatures that agree, among those with terms in either of two fingerprints."""
    agreements = zip_with(
        F.split(one, "-"),
        F.split(other, "-"),
        lambda a, b: when((a != _NO_TERMS) | (b != _NO_TERMS), a == b),
    )
    share = let(
        array_compact(agreements),
        lambda told: size(F.filter(told, lambda x: x)) / size(told),
    )
    return when(one == other, 1.0).otherwise(share)


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM), 0))


def _signature(terms: Column, subset: int, share: float) -> Column:
    greatest_draw = round(share * 2**64) - 2**63 - 1
    return let(
        F.filter(terms, lambda t: xxhash64(t, lit(subset)) <= greatest_draw),
        _hash_terms,
    )


def _slice_signatures(terms: Column, slices: int) -> Column:
    def each_slice(chosen: Column) -> Column:
        return transform(
            sequence(lit(0), lit(slices - 1)),
            lambda byte: let(
                F.filter(chosen, lambda t: t.bitwiseAND(255) == byte), _hash_terms
            ),
        )

    return let(F.filter(terms, lambda t: t.bitwiseAND(255) < slices), each_slice)


def _hash_terms(members: Column) -> Column:
    return when(size(members) > 0, _as_hex(xxhash64(members))).otherwise(_NO_TERMS)


def _as_hex(number: Column) -> Column:
    return lpad(lower(F.hex(number)), 16, "0")
