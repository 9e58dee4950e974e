"""Tests for merging duplicate earthquake records in a synthetic catalog."""

import pytest

from tests.builders import (
    BASE_PICKS,
    ORIGIN_TIME,
    index_by_key,
    frame,
    make_observation,
    quake,
    to_sorted_rows,
)
from tremorline import schemas
from tremorline.operators import duplicates, joins
from tremorline.plans.upkeep import merge_duplicates


def entry(event_id, offset_seconds, *picks, shared=2):
    shared_picks = [
        make_observation(station, "P", 10.0 + event_id)
        for station, _, _ in BASE_PICKS[:shared]
    ]
    return quake(
        event_id,
        ref_time=ORIGIN_TIME + offset_seconds,
        observations=[*shared_picks, *picks],
    )


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_merges_transitive_duplicates_into_one_event(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", broadcast_rows)
    tied_picks = [
        make_observation("AAA", "S", 30.0, channel=channel)
        for channel in ("ZZZ", "BBB", "AAA")
    ]
    earliest_pick = make_observation("BBB", "p", 40.0)
    null_time_pick = make_observation("CCC", "S", None)
    invalid_picks = [
        make_observation("DDD", "S", float("nan")),
        make_observation(None, "S", 98.0),
    ]
    rows = [
        entry(1, 0.0, *tied_picks[:2], make_observation("BBB", "p", 41.0)),
        entry(2, 1.5, tied_picks[2], earliest_pick, make_observation("CCC", "S", 99.0)),
        entry(3, 3.0, null_time_pick, null_time_pick, shared=4),
        entry(4, 4.5, *invalid_picks, shared=4),
        entry(5, 60.0),
        quake(6, ref_time=None, observations=None),
    ]
    quakes_df = frame(spark, rows, schemas.QUAKE_SCHEMA)
    id_map_df, catalog_df = merge_duplicates(quakes_df, f"{tmp_path}/merged")
    assert catalog_df.dtypes == quakes_df.dtypes
    before = index_by_key(quakes_df)
    after = index_by_key(catalog_df)
    assert (sorted(after), after[5], after[6]) == ([3, 5, 6], before[5], before[6])
    added_picks = [before[1].observations[2], before[2].observations[3]]
    merged_fields = {"observations": before[3].observations + added_picks}
    assert after[3].asDict() == before[3].asDict() | merged_fields
    assert to_sorted_rows(duplicates.describe_merged(id_map_df, catalog_df)) == [
        *((event_id, 3, 4, 8, 4, 40.0) for event_id in (1, 2, 3, 4)),
        (5, 5, 1, 2, 2, 15.0),
        (6, 6, 1, 0, 0, None),
    ]
    with pytest.raises(FileExistsError):
        merge_duplicates(quakes_df, f"{tmp_path}/merged")


def test_exact_duplicates_skip_pairwise_comparison(spark):
    event_df = frame(spark, [quake(0)], schemas.QUAKE_SCHEMA).drop("event_id")
    copies_df = event_df.selectExpr("explode(sequence(1L, 40000L)) AS event_id", "*")
    no_picks_df = frame(spark, [quake(-1, []), quake(-2, [])], schemas.QUAKE_SCHEMA)
    survivors_df = duplicates.choose_survivors(copies_df.unionByName(no_picks_df))
    assert to_sorted_rows(survivors_df.groupBy("kept_id", "group_size").count()) == [
        (1, 40_000, 40_000)
    ]
