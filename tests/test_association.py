"""Tests for shuffles in pick association, which determine how it scales to large feeds."""

import math
import re

from tests.builders import frame, make_message
from tremorline import schemas
from tremorline.operators import association, joins
from tremorline.runtime import checkpointed


def test_seed_onset_pairs_are_not_shuffled(spark, capsys):
    seeds_df = frame(
        spark,
        [(0.0, -122.0, 46.0)],
        "seed_time double, longitude double, latitude double",
    )
    onsets_df = frame(
        spark,
        [("AAA", -122.0, 46.0, 6.0, 0.0)],
        "station string, station_longitude double, station_latitude double, "
        "speed double, time double",
    )
    association._propose_origins(
        checkpointed(seeds_df), checkpointed(onsets_df), 4, 150.0
    ).explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)#\w+, \d+\)", capsys.readouterr().out
    )
    assert shuffle_keys == ["slot", "slot"]


def test_picks_are_not_reshuffled_unless_slot_is_oversized(spark, monkeypatch, capsys):
    ring_coords = [(40 * math.cos(n), 40 * math.sin(n)) for n in range(6)]
    station_rows = [
        (f"S{n}", x / 111.1, y / 111.1, 0.0) for n, (x, y) in enumerate(ring_coords)
    ]
    stations_df = frame(spark, station_rows, schemas.STATION_SCHEMA)
    # Each event's picks span a minute boundary, so one event also spans a slot boundary.
    rows = [
        make_message(
            10 * minute + n,
            None,
            f"S{n}",
            60 * minute - 7 + math.hypot(x - 10, y, 6) / 6,
        )
        for minute in range(4)
        for n, (x, y) in enumerate(ring_coords)
    ]
    feed_df = frame(
        spark,
        [*rows, *rows, make_message(99, None, "S0", 900.0)],
        schemas.FEED_PICK_SCHEMA,
    )

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return checkpointed(df)

    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", len(station_rows))
    monkeypatch.setattr(association, "checkpointed", explain_and_checkpoint)
    baseline_rows = (
        association.associate_picks(feed_df, stations_df).sort("pick_id").collect()
    )
    assert [row.group_id for row in baseline_rows] == sorted([0, 10, 20, 30] * 6) + [
        None
    ]
    exchanges = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchanges and not [
        exchange
        for exchange in exchanges
        if "pick_id" in exchange and " time#" in exchange
    ]
    assert not spark.catalog.listTables(pattern="tremorline_scratch_*")

    monkeypatch.setattr(association, "PIECE_ROWS", 1)
    assert (
        association.associate_picks(feed_df, stations_df).sort("pick_id").collect()
        == baseline_rows
    )
