"""Tests for map periods, batch lookups and sampling."""

from collections import Counter

import pytest

from tests.builders import frame, to_sorted_rows
from tremorline.functions import batches
from tremorline.operators.sampling import sample_exact_share


@pytest.mark.parametrize(
    "period",
    [
        (0, "1970-01", 19800101),
        (9, "1970-10", 19800110),
        (10, "1970-11", 19800201),
        (120, "1980-01", 19810101),
        (250, "1990-11", 19820201),
        (599, "2019-12", 19841210),
    ],
)
def test_period_maps_to_label_and_batch(period):
    assert batches.get_map_period(period[0]) == period


def test_leading_months():
    assert batches.leading_months(2, 2) == [19800101, 19800201, 19810101, 19810201]


def test_exact_sample_rounds_half_to_even_and_ignores_partitioning(spark):
    sample_sizes = {10: 0, 50: 2, 150: 4, 250: 8, 1000: 30, 30_000: 900}
    df = frame(
        spark,
        [(size, n) for size in sample_sizes for n in range(size)],
        "size int, n int",
    )
    sample = to_sorted_rows(sample_exact_share(df, "size", 3))
    assert Counter(size for size, _ in set(sample)) == Counter(sample_sizes)
    assert sample == to_sorted_rows(sample_exact_share(df.repartition(7), "size", 3))
    assert sample != to_sorted_rows(sample_exact_share(df, "size", 3, seed=1))


def test_duplicate_rows_are_sampled_individually(spark):
    df = spark.range(30_000).selectExpr("0 AS kind", "if(id % 3 = 0, NULL, id) AS n")
    sample = [row.n for row in sample_exact_share(df, "kind", 3).collect()]
    assert len(sample) == 900 and abs(sample.count(None) - 300) < 60
