"""Tests for nesting a large pick feed into events."""

import re

from pyspark.sql.functions import spark_partition_id

from tests.builders import frame, make_message, quake
from tremorline import schemas
from tremorline.operators import feed, joins


def test_nesting_keeps_partition_size_bounded_as_feed_grows(spark, monkeypatch):
    monkeypatch.setattr(feed, "_PICKS_PER_TASK", 200, raising=False)
    for n_events in (400, 2000):
        picks = [make_message(n, n // 2, "AAA", float(n)) for n in range(2 * n_events)]
        nested = feed.nest_feed_picks(
            frame(spark, picks + picks[:10], schemas.FEED_PICK_SCHEMA),
            frame(spark, [quake(n, []) for n in range(n_events)], schemas.QUAKE_SCHEMA),
        )
        picks_per_partition = dict(
            nested.groupBy(spark_partition_id()).sum("n_phase").collect()
        )
        assert sum(picks_per_partition.values()) == len(picks)
        assert max(picks_per_partition.values()) < 300


def test_large_catalog_join_keeps_partition_size_bounded(spark, monkeypatch, capsys):
    monkeypatch.setattr(feed, "_PICKS_PER_TASK", 200)
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 10)
    rows = [make_message(n, n // 2, "AAA", float(n)) for n in range(4000)]
    picks = frame(spark, rows + rows[-10:], schemas.FEED_PICK_SCHEMA)
    quakes = frame(spark, [quake(n, []) for n in range(500)], schemas.QUAKE_SCHEMA)
    uncatalogued = feed.find_uncatalogued_picks(picks, quakes)
    picks_per_partition = dict(
        uncatalogued.groupBy(spark_partition_id()).count().collect()
    )
    assert sum(picks_per_partition.values()) == 3000
    assert max(picks_per_partition.values()) < 300

    nested = feed.nest_feed_picks(picks, quakes)
    nested.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput.*arrived_at", capsys.readouterr().out)) == 1
    )
    assert [row.n_phase for row in nested.collect()] == [2] * 500
