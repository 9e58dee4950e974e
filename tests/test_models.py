"""Tests for ML models: held-out accuracy, target leakage and finite predictions on edge cases."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, transform

from tests.builders import frame, quake, to_sorted_rows
from tests.comparing import assert_same_rows, run_sql
from tremorline import schemas
from tremorline.learning import blasts, locator, magnitudes, travel_times, zones
from tremorline.queries import models, shared_sql
from tremorline.sources.tables import load_catalog


def select(sql: str, data_dir: str):
    return run_sql(f"WITH {shared_sql.TIMED_PICKS} {sql}", data_dir).to_pandas()


def matched(result, expected):
    """Join the result to the expected rows, asserting that their keys match one-to-one."""
    actual = result.toPandas()
    joined = actual.merge(expected, validate="one_to_one")
    assert len(actual) == len(joined) == len(expected)
    return joined


def test_travel_time_model_beats_constant_speeds(spark, medium_dir):
    held_out = select(
        "SELECT event_id, pick_no, t, d, v FROM timed WHERE event_id % 5 = 0",
        medium_dir,
    )
    picks = matched(models.travel_time_model(spark, medium_dir), held_out)
    assert (picks.observed_s == picks.t).all()
    baseline = (picks.t - picks.d / picks.v).abs().median()
    assert (picks.t - picks.predicted_s).abs().median() < 0.8 * baseline


def test_learned_locator_beats_the_centroid(spark, medium_dir):
    centroids = select(
        """SELECT event_id, count(*) AS n_picks, sqrt(avg(sx) ^ 2 + avg(sy) ^ 2) AS centroid_km
           FROM (SELECT *, 111.1 * (station_latitude - latitude) AS sy,
                        111.1 * cos(radians(latitude)) * (station_longitude - longitude) AS sx
                 FROM observed JOIN positions USING (station))
           WHERE phase = 'P' AND arrival_time + sx IS NOT NULL AND event_id % 5 = 0
           GROUP BY event_id HAVING count(DISTINCT station) >= 4""",
        medium_dir,
    )
    quakes = matched(models.learned_locator(spark, medium_dir), centroids)
    assert quakes.error_km.median() < 0.4 * quakes.centroid_km.median()


def test_blast_scores_rank_blasts_above_earthquakes(spark, medium_dir):
    labels = select(
        "SELECT event_id, event_type = 'X' AS is_blast FROM catalog "
        "WHERE event_id % 5 = 0 AND is_blast IS NOT NULL",
        medium_dir,
    )
    quakes = matched(models.blast_classifier(spark, medium_dir), labels)
    score = quakes.score.to_numpy()
    is_blast = quakes.is_blast.to_numpy()
    assert np.mean(score[is_blast, None] > score[~is_blast]) > 0.9


def test_magnitude_estimates_beat_the_median(spark, medium_dir):
    unseen = select(
        """SELECT event_id, (SELECT median(magnitude) FROM catalog WHERE magnitude <> 0) AS guess
           FROM catalog
           WHERE len(observations) > 0 AND (event_id % 5 = 0 OR coalesce(magnitude, 0) = 0)""",
        medium_dir,
    )
    quakes = matched(models.magnitude_estimator(spark, medium_dir), unseen)
    error = (quakes.magnitude - quakes.estimate).abs().mean()
    assert error < 0.7 * (quakes.magnitude - quakes.guess).abs().mean()


def test_zones_converge_with_lower_squared_error_than_regular_grid(spark, medium_dir):
    epicentres = select(
        "SELECT event_id, longitude, latitude FROM epicentres", medium_dir
    )
    quakes = matched(models.source_zones(spark, medium_dir), epicentres)
    km_per_deg = 111.1 * np.array([np.cos(np.radians(quakes.latitude.mean())), 1])
    points = quakes[["longitude", "latitude"]] * km_per_deg
    centres = (
        quakes.groupby("zone")[["center_longitude", "center_latitude"]].first()
        * km_per_deg
    )
    assert list(centres.index) == list(range(20))
    squared_distances = np.square(points.to_numpy()[:, None] - centres.to_numpy()).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) == quakes.zone).all()
    means = points.groupby(quakes.zone).mean().to_numpy()
    assert np.linalg.norm(means - centres.to_numpy(), axis=1).max() < 1
    cells = np.minimum(
        (points - points.min()) / (points.max() - points.min()) * [5, 4] // 1, [4, 3]
    )
    grid_residuals = points - points.groupby(
        [cells.longitude, cells.latitude]
    ).transform("mean")
    assert (
        squared_distances.min(axis=1).sum() < np.square(grid_residuals.to_numpy()).sum()
    )


@pytest.mark.parametrize("positions", [1, 4])
def test_few_distinct_positions_get_one_zone_each(spark, positions):
    longitudes = [-122.0, -122.00001, -121.0, -100.0][:positions]
    rows = [quake(n, longitude=longitudes[n % positions]) for n in range(12)]
    epicentres = frame(spark, rows, schemas.QUAKE_SCHEMA)
    assigned = zones.assign_zones(zones.fit_zones(epicentres), epicentres).collect()
    assert {row.zone for row in assigned} == set(range(positions))
    for row in assigned:
        assert row.center_longitude == pytest.approx(
            longitudes[row.event_id % positions], abs=1e-9
        )


def test_predictions_are_finite_on_edge_cases_and_have_no_target_leakage(
    spark, small_dir, awkward_dir
):
    training = load_catalog(spark, small_dir)
    quakes, stations = load_catalog(spark, awkward_dir)

    def assert_finite_without_leakage(predict, column, **overrides):
        before, after = (
            predict(df).select("event_id", column).toArrow()
            for df in (quakes, quakes.withColumns(overrides))
        )
        assert before.num_rows and np.isfinite(before[column].to_numpy()).all()
        assert_same_rows(before, after)

    model = travel_times.fit_travel_times(*training)
    delayed = transform(
        "observations", lambda o: o.withField("arrival_time", o.arrival_time + 9)
    )
    assert_finite_without_leakage(
        lambda df: travel_times.predict_travel_times(model, df, stations),
        "predicted_s",
        observations=delayed,
    )

    model = locator.fit_locator(*training)
    header = dict.fromkeys(("ref_time", "longitude", "latitude", "depth"), lit(0.0))
    assert_finite_without_leakage(
        lambda df: locator.predict_epicentres(model, df, stations),
        "longitude",
        **header,
    )

    model = blasts.fit_blast_classifier(training[0])
    assert_finite_without_leakage(
        lambda df: blasts.score_blasts(model, df), "score", event_type=lit("X")
    )

    model = magnitudes.fit_magnitudes(magnitudes.summarise_recording(*training))
    assert_finite_without_leakage(
        lambda df: magnitudes.estimate_magnitudes(
            model, magnitudes.summarise_recording(df, stations)
        ),
        "estimate",
        magnitude=lit(7.0),
    )


def test_blast_scores_are_zero_for_catalog_without_blasts(spark):
    quakes = frame(spark, [quake(n) for n in range(5)], schemas.QUAKE_SCHEMA)
    scores = blasts.score_blasts(blasts.fit_blast_classifier(quakes), quakes).select(
        "score"
    )
    assert to_sorted_rows(scores) == [(0.0,)] * 5
