"""Approximate results, validated against brute force, synthetic ground truth or error bounds."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    START,
    offset_to_lon_lat,
    frame,
    make_message,
    quake,
    to_sorted_rows,
)
from tests.comparing import assert_same_rows, run_sql
from tremorline import schemas
from tremorline.operators import association
from tremorline.operators.association import associate_picks, uncatalogued_quakes
from tremorline.operators.catalog import filter_natural_epicentres
from tremorline.operators.seismicity import bootstrap_b_values
from tremorline.operators.tomography import invert_for_speed
from tremorline.queries import feed, seismicity, shared_sql, travel_times
from tremorline.sources.tables import load_catalog, load_table


def select(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(f"WITH {shared_sql.TIMED_PICKS} {sql}", data_dir).to_pandas()


def make_station_ring(spark, count=10):
    """Return synthetic stations around (-122, 46) and their offsets in km."""
    angle = np.linspace(0, 2 * np.pi, count, endpoint=False)
    offsets = np.c_[np.cos(angle), np.sin(angle)] * np.resize([18, 40], count)[:, None]
    rows = [
        (f"S{n}", *offset_to_lon_lat(*offset), 0.0) for n, offset in enumerate(offsets)
    ]
    return frame(spark, rows, schemas.STATION_SCHEMA), offsets


def test_tomography_matches_dense_solution_for_every_cell(spark, medium_dir):
    rays = select(
        "FROM timed WHERE phase = 'P' AND d >= 20 AND abs(t - d / 6) <= 5", medium_dir
    )

    def get_strip_crossings(axis):
        """Return each grid strip's index and the fraction along each ray at its two boundaries."""
        start = 2 * rays[axis].to_numpy()
        end = 2 * rays[f"station_{axis}"].to_numpy()
        lines = np.arange(np.floor(np.min([start, end])), np.max([start, end]))
        return [
            (n, np.sort(([[n], [n + 1]] - start) / (end - start), 0).clip(0, 1))
            for n in lines
        ]

    matrix = pd.DataFrame(
        {
            (x, y): rays.d
            * (np.minimum(east[1], north[1]) - np.maximum(east[0], north[0])).clip(0)
            for x, east in get_strip_crossings("longitude")
            for y, north in get_strip_crossings("latitude")
        }
    )
    normal_matrix = matrix.T @ matrix + 10_000 * np.eye(matrix.shape[1])
    speed = 1 / (
        1 / 6 + np.linalg.solve(normal_matrix, matrix.T @ (rays.t - rays.d / 6))
    )
    crossed = (matrix.sum() >= 1).to_numpy()

    actual = (
        travel_times.velocity_tomography(spark, medium_dir)
        .sort("cell_x", "cell_y")
        .toPandas()
    )
    assert list(zip(actual.cell_x, actual.cell_y)) == list(matrix.columns[crossed])
    assert actual.path_km.to_numpy() == pytest.approx(
        matrix.sum()[crossed].to_numpy(), abs=1e-6
    )
    assert actual.speed.to_numpy() == pytest.approx(speed[crossed], abs=1e-6)


def test_distributed_tomography_matches_in_memory_result(spark, awkward_dir):
    quakes, stations = load_catalog(spark, awkward_dir)
    subset = quakes.where("event_id BETWEEN 0 AND 30")
    in_memory = invert_for_speed(subset, stations).toArrow()
    assert in_memory.num_rows > 4
    assert_same_rows(
        invert_for_speed(subset, stations, local_limit=0).toArrow(), in_memory
    )


def test_association_separates_overlapping_quakes_from_noise(spark):
    stations, offsets = make_station_ring(spark)
    sources = {100: ((10, 5), 0.0), 200: ((-20, -12), 14.0), 300: ((0, 25), 4000.0)}
    sources |= {400: ((3, 2), 8001.0), 500: ((4, 3), 8005.5)}
    rows = [
        make_message(
            base_id + 2 * s + (phase == "S"),
            None,
            f"S{s}",
            start + km / speed,
            phase=phase,
        )
        for base_id, (position, start) in sources.items()
        for s, km in enumerate(np.sqrt(np.square(offsets - position).sum(axis=1) + 36))
        for phase, speed in (("P", 6), ("S", 3.5))
    ]
    noise = [make_message(n, None, f"S{n}", 500.0 + 300 * n) for n in range(10)]
    noise += [
        make_message(10, None, "UNLISTED", 3.0),
        make_message(11, None, "S1", 0.0, arrived_at=None),
    ]
    messages = frame(spark, [*rows, *rows[:5], *noise], schemas.FEED_PICK_SCHEMA)
    associated = associate_picks(messages, stations)
    actual = associated.collect()
    assert len(actual) == len(rows) + len(noise)
    for pick in actual:
        assert pick.group_id == (pick.pick_id // 100 * 100 or None)
        if pick.group_id:
            position = offset_to_lon_lat(*sources[pick.group_id][0])
            assert (pick.longitude, pick.latitude) == pytest.approx(position, abs=0.03)

    start = START.timestamp()
    catalog = [
        quake(1, ref_time=start - 10),
        quake(2, ref_time=start + 4000, longitude=-110.0),
    ]
    uncatalogued = uncatalogued_quakes(
        associated, frame(spark, catalog, schemas.QUAKE_SCHEMA)
    )
    assert to_sorted_rows(uncatalogued.select("group_id", "n_picks")) == [
        (n, 20) for n in (200, 300, 400, 500)
    ]


def test_uncatalogued_quake_search_scans_quiet_periods_once(spark, monkeypatch):
    stations, offsets = make_station_ring(spark)
    distances = np.sqrt(np.square(offsets).sum(axis=1) + 36)
    rows = [make_message(s, None, f"S{s}", km / 6) for s, km in enumerate(distances)]
    rows += [
        make_message(100 + n, None, f"S{n % 10}", 1000.0 + 300 * n) for n in range(200)
    ]
    original_thinned = association._thinned
    input_counts = []

    def record_input_count(picks):
        input_counts.append(picks.count())
        return original_thinned(picks)

    monkeypatch.setattr(association, "_thinned", record_input_count)
    associated = associate_picks(frame(spark, rows, schemas.FEED_PICK_SCHEMA), stations)
    uncatalogued = uncatalogued_quakes(
        associated, frame(spark, [], schemas.QUAKE_SCHEMA)
    )
    assert to_sorted_rows(uncatalogued.select("group_id", "n_picks")) == [(0, 10)]
    assert input_counts == [210, 0]


def assert_recovers_events(picks: pd.DataFrame, least_purity: float) -> None:
    labelled = picks.dropna(subset="event_id")
    overlap_counts = labelled.groupby(["event_id", "group_id"]).size()
    assert (
        overlap_counts.groupby("group_id").max().sum() / overlap_counts.sum()
        > least_purity
    )
    assert overlap_counts.groupby("event_id").max().sum() / len(labelled) > 0.85
    assert picks.group_id.nunique() < 1.05 * labelled.event_id.nunique()


def test_association_recovers_labelled_and_uncatalogued_events(spark, medium_dir):
    labels = run_sql(
        "SELECT DISTINCT pick_id, event_id FROM pick_feed", medium_dir
    ).to_pandas()
    associated = feed.associate_picks(spark, medium_dir)
    quakes = load_table(spark, medium_dir, "quakes")
    picks = associated.toArrow().to_pandas().merge(labels)
    assert len(picks) == len(labels)
    assert_recovers_events(picks, least_purity=0.97)

    reported_picks = picks[
        picks.group_id.isin(uncatalogued_quakes(associated, quakes).toPandas().group_id)
    ]
    reported_ids = set(
        reported_picks.groupby("group_id").event_id.agg(lambda ids: ids.mode().min())
    )
    uncatalogued_picks = picks[
        ~picks.event_id.isin(quakes.select("event_id").toPandas().event_id)
    ]
    n_stations = uncatalogued_picks.groupby("event_id").station.nunique()
    well_recorded_ids = set(n_stations.index[n_stations >= 5])
    assert len(reported_ids & well_recorded_ids) > 0.8 * len(well_recorded_ids) > 10
    assert len(reported_ids.intersection(n_stations.index)) > 0.8 * len(reported_ids)


def test_association_recovers_closely_spaced_events(spark, medium_dir):
    # Compress three years into one day, preserving the spacing of picks around each event.
    dense_feed = run_sql(
        """WITH picks AS (SELECT DISTINCT pick_id, event_id, station, phase,
                                 epoch_us(arrived_at) AS t FROM pick_feed),
                events AS (SELECT median(t)::BIGINT - 60e6::BIGINT AS start FROM picks
                           WHERE event_id IS NOT NULL GROUP BY event_id)
           SELECT pick_id, event_id, station, phase,
                  make_timestamptz(if(t - start < 180e6, t - start + start // 1000, t // 1000))
                      AS arrived_at
           FROM picks ASOF LEFT JOIN events ON t >= start""",
        medium_dir,
    )
    messages = spark.createDataFrame(dense_feed)
    stations = load_table(spark, medium_dir, "stations")
    picks = associate_picks(messages, stations).select("pick_id", "group_id").toPandas()
    # One in seven events is now within a second of another, usually its own aftershock.
    assert_recovers_events(picks.merge(dense_feed.to_pandas()), least_purity=0.89)


def test_approx_station_usage_is_close_to_exact_count(spark, awkward_dir):
    exact = run_sql(
        """SELECT station, period, count(DISTINCT event_id) AS exact
           FROM (SELECT *, unnest([day[1:7], day[1:4], 'all']) AS period
                 FROM (SELECT *, make_timestamp(epoch_us(arrived_at))::VARCHAR AS day
                       FROM pick_feed))
           WHERE event_id IS NOT NULL AND station IS NOT NULL AND day IS NOT NULL GROUP BY ALL""",
        awkward_dir,
    ).to_pandas()
    joined = (
        feed.station_usage_approx(spark, awkward_dir)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert len(joined) == len(exact)
    assert ((joined.n_events - joined.exact).abs() <= 0.05 * joined.exact).all()


def test_approx_quantiles_have_rank_error_within_one_percent(spark, medium_dir):
    residuals = select(
        "SELECT station, phase, t - d / v AS r FROM timed ORDER BY r", medium_dir
    )
    groups = {
        key: group.r.to_numpy()
        for key, group in residuals.groupby(["station", "phase"])
    }
    actual = travel_times.residual_quantiles_approx(spark, medium_dir).collect()
    assert {row[:2]: row.n_picks for row in actual} == {
        key: len(r) for key, r in groups.items()
    }
    for row in actual:
        for q, estimate in zip((0.05, 0.5, 0.95), row[3:]):
            ranks = [
                np.floor((q - 0.01) * row.n_picks),
                np.ceil((q + 0.01) * row.n_picks),
            ]
            low, high = groups[row[:2]][np.clip(ranks, 1, row.n_picks).astype(int) - 1]
            assert low - 1e-6 <= estimate <= high + 1e-6


def test_bootstrap_errors_match_numpy_resampling(spark, medium_dir):
    cells = select(
        "SELECT floor(longitude) AS x, floor(latitude) AS y, magnitude FROM epicentres "
        "WHERE magnitude >= 1.3",
        medium_dir,
    )
    actual = to_sorted_rows(seismicity.b_value_bootstrap(spark, medium_dir))
    assert {row[:2]: row[2] for row in actual} == Counter(zip(cells.x, cells.y))
    assert any(row[2] >= 30 for row in actual)
    for x, y, count, b_value, b_error in actual:
        magnitudes = cells.magnitude[(cells.x == x) & (cells.y == y)].to_numpy()
        assert b_value == pytest.approx(np.log10(np.e) / (magnitudes.mean() - 1.25))
        means = np.random.default_rng(9).choice(magnitudes, (5000, count)).mean(axis=1)
        expected = np.std(np.log10(np.e) / (means - 1.25))
        assert b_error == (pytest.approx(expected, rel=0.25) if count >= 30 else None)
    shuffled = filter_natural_epicentres(
        load_table(spark, medium_dir, "quakes")
    ).repartition(7)
    assert to_sorted_rows(bootstrap_b_values(shuffled)) == actual
