"""Tests for handling data skew and large lookups, triggered on small data by low thresholds."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    sha2,
    spark_partition_id,
)

from tests.builders import index_by_key, frame, to_sorted_rows
from tremorline.operators import joins, keyed
from tremorline.operators.gram import gram_matrix
from tremorline.operators.quantiles import summarise_with_quantiles


@pytest.fixture(scope="module")
def facts(spark):
    return spark.range(3000).selectExpr(
        "id AS event_id", "nullif(if(id % 3 = 0, 0, id % 50), 7) AS k"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(60).selectExpr("nullif(id % 40, 9) AS k", "id AS label")


@pytest.mark.parametrize("limit", [59, 60])
def test_lookup_is_broadcast_only_within_the_limit(
    facts, lookup, limit, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", limit)
    joined = joins.join_lookup(facts, lookup, "k", "left")
    joined.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (limit == 60)
    assert to_sorted_rows(joined) == to_sorted_rows(facts.join(lookup, "k", "left"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limit", [0, 1000])
def test_salted_join_matches_plain_join(facts, lookup, how, limit, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", limit)
    joined = joins.join_splitting_hot_keys(facts, lookup, "k", how, piece_rows=30)
    joined.explain()
    assert re.search(r"hashpartitioning\(k#\w+, _piece", capsys.readouterr().out)
    assert to_sorted_rows(joined) == to_sorted_rows(facts.join(lookup, "k", how))


def test_rows_are_numbered_across_partitions(spark):
    padded = spark.range(400_000).select(
        "id", sha2(col("id").cast("string"), 256).alias("pad")
    )
    numbered = keyed.number_in_order(padded.repartition(5), "place", desc("id"))
    assert numbered.select(spark_partition_id()).distinct().count() > 1
    assert numbered.filter("place + id <> 399999").isEmpty()


def test_duplicates_are_numbered_across_slices(spark):
    numbered = keyed.number_copies(
        spark.range(250_000).select(lit("same").alias("text"))
    )
    stats = numbered.agg(
        count("*"), count_distinct("copy_no"), F.max("copy_no")
    ).first()
    assert tuple(stats) == (250_000, 250_000, 249_999)


@pytest.mark.parametrize("sort_limit", [5, 100_000])
def test_quantiles_are_exact_for_any_distribution(spark, sort_limit):
    rng = np.random.default_rng(1)
    groups = {
        "normal": rng.normal(size=2001),
        "narrow": 1e9 + rng.random(2000) * 1e-3,
        "clumped": np.concatenate([1 + rng.random(500) * 1e-9, [1.001, 1e300, -1e300]]),
        "repeats": rng.integers(-2, 3, 1000).astype(float),
        "single": np.array([4.0]),
        None: np.arange(10.0),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"least": 0.0, "p10": 0.1, "median": 0.5, "most": 1.0}
    values = frame(spark, [*rows, ("unknown", None)], "name string, value double")
    summary = summarise_with_quantiles(
        values,
        ["name"],
        "value",
        quantiles,
        count("*").alias("n"),
        sort_limit=sort_limit,
    )
    actual = index_by_key(summary, "name")
    assert tuple(actual.pop("unknown")) == ("unknown", 1, None, None, None, None)
    for name, values in groups.items():
        expected = np.quantile(values, list(quantiles.values()))
        assert actual[name][2:] == pytest.approx(tuple(expected), rel=1e-15)


def test_gram_matrix_with_keys_spanning_multiple_blocks(spark):
    rng = np.random.default_rng(2)
    matrix = np.where(
        rng.random((150, 2500)) < 0.008, rng.integers(1, 9, (150, 2500)), 0
    )
    rows = [
        ([{"key": k, "value": float(row[k])} for k in np.flatnonzero(row)],)
        for row in matrix
    ]
    entries = frame(
        spark,
        [*rows, ([],), (None,)],
        "entries array<struct<key bigint, value double>>",
    )
    product = gram_matrix(entries.coalesce(1)).toArrow()
    actual = np.zeros((2500, 2500))
    actual[product["key"], product["other_key"]] = product["total"]
    assert np.array_equal(actual, matrix.T.astype(float) @ matrix)
