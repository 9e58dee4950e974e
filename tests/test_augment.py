"""Tests for augmenting the catalog with perturbed copies of events."""

from collections import Counter

import numpy as np
import pytest

from tests.builders import (
    ORIGIN_TIME,
    index_by_key,
    frame,
    make_observation,
    quake,
    to_sorted_rows,
)
from tests.comparing import assert_same_rows, run_sql
from tremorline import schemas
from tremorline.operators.augment import EXACT_COPY, Perturbation, copy_into_batches
from tremorline.queries import archive, shared_sql

BATCH = 19800101
FIRST_ID = BATCH * 10**8


@pytest.fixture(scope="module")
def events(spark):
    picks = [(station, "P", 0.0) for station in "ABCD"]
    return frame(
        spark, [quake(n, picks, n_phase=4) for n in range(2000)], schemas.EVENT
    )


def test_drops_one_pick_uniformly_and_adds_gaussian_noise(events):
    copies = index_by_key(copy_into_batches(events, [BATCH]))
    assert sorted(copies) == list(range(FIRST_ID, FIRST_ID + 2000))
    assert {copy.n_phase for copy in copies.values()} == {4}
    subset_counts = Counter(
        "".join(pick.station for pick in copy.observations) for copy in copies.values()
    )
    assert sorted(subset_counts) == ["ABC", "ABD", "ACD", "BCD"]
    assert all(abs(count - 500) < 80 for count in subset_counts.values())

    arrival_times = [
        [pick.arrival_time for pick in copy.observations] for copy in copies.values()
    ]
    noise = np.array(arrival_times) - ORIGIN_TIME
    assert abs(noise.mean()) < 0.015 and abs(noise.std() - 0.25) < 0.01
    assert np.mean(np.abs(noise) < 0.25) == pytest.approx(0.683, abs=0.025)
    assert abs(np.corrcoef(noise[:, 0], noise[:, 1])[0, 1]) < 0.08


def test_copies_depend_on_seed_and_batch_but_not_on_partitioning(events):
    sample_df = events.where("event_id < 30")
    copies_df = copy_into_batches(sample_df, [BATCH, BATCH + 1])
    assert to_sorted_rows(copies_df) == to_sorted_rows(
        copy_into_batches(sample_df.repartition(7), [BATCH + 1, BATCH])
    )
    both_seeds_df = copies_df.union(
        copy_into_batches(sample_df, [BATCH], Perturbation(seed=1))
    )
    assert both_seeds_df.select("observations").distinct().count() == 90


def test_perturbs_only_phase_arrivals_and_preserves_events_without_picks(spark):
    non_phase_picks = [
        make_observation("A", "P", 5.0, obs_type=obs_type)
        for obs_type in ("Coda", "phase", None)
    ]
    rows = [
        quake(1, observations=non_phase_picks),
        quake(2, []),
        quake(3, observations=None),
    ]
    events_df = frame(spark, rows, schemas.EVENT)
    copies = index_by_key(copy_into_batches(events_df, [BATCH]))
    assert [pick.arrival_time for pick in copies[FIRST_ID + 1].observations] == [
        5.0,
        5.0,
    ]
    assert (copies[FIRST_ID + 2].observations, copies[FIRST_ID + 3].observations) == (
        [],
        None,
    )
    exact_copies_df = copy_into_batches(events_df, [BATCH], EXACT_COPY)
    assert to_sorted_rows(exact_copies_df.drop("event_id")) == to_sorted_rows(
        events_df.drop("event_id")
    )


def test_written_batch_accounts_for_every_source_observation(spark, awkward_dir):
    lineage_table = archive.augment_batch(spark, awkward_dir).toArrow()
    source_sql = f"""
        WITH {shared_sql.documents("event_docs", "json_text")}
        SELECT {FIRST_ID} + event_id AS event_id,
               generate_subscripts(observations, 1)::INT AS pick_no,
               unnest(observations).station AS station,
               unnest(observations).arrival_time AS source_time
        FROM (FROM documents WHERE event_id BETWEEN 0 AND 99999999
              QUALIFY file_path = max(file_path) OVER (PARTITION BY event_id))"""
    assert_same_rows(
        lineage_table.drop(["kept", "arrival_time"]), run_sql(source_sql, awkward_dir)
    )

    pdf = lineage_table.to_pandas()
    assert ((~pdf.kept).groupby(pdf.event_id).sum() == 1).all()
    assert (pdf.arrival_time.notna() == (pdf.kept & pdf.source_time.notna())).all()
    noise = (pdf.arrival_time - pdf.source_time).dropna()
    assert abs(noise.std() - 0.25) < 1 / np.sqrt(len(noise))
