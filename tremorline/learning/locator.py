"""Locate epicentres without a catalog position.

The initial estimate is the station centroid, weighted toward the earliest arrivals. It is refined
by taking the posterior mean over nested grids around that point. The wave slowness, station delays,
pick noise and typical error of the initial estimate are fitted on events with known locations.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    hypot,
    lit,
    median,
    rank,
    size,
    struct,
)

from tremorline.functions import geo
from tremorline.functions.columns import all_not_null
from tremorline.functions.misfit import Grid
from tremorline.learning.models import Model, fit_group_effects, fit_linear
from tremorline.operators.joins import join_lookup
from tremorline.operators.picks import (
    attach_positions,
    unnest_picks,
    with_station_offsets,
)
from tremorline.operators.relocation import MIN_STATIONS
from tremorline.operators.solving import solve_events
from tremorline.runtime import checkpointed

_GRIDS = (Grid(7, 12.0), Grid(7, 3.0), Grid(5, 1.0))
_OUTLIER_THRESHOLD_S = 3.0


def fit_locator(quakes: DataFrame, stations: DataFrame) -> Model:
    """Fit the locator on events with a known epicentre, using only relative arrival times."""
    picks = _with_initial_estimate(
        quakes.filter(all_not_null("longitude", "latitude")), stations
    )
    event_window = Window.partitionBy("event_id")
    start_km = geo.vector_norm(
        *geo.offset_km(col("start_longitude"), col("start_latitude"))
    )
    reduced_time = col("delay") - col("ray_km") / geo.P_SPEED
    examples = checkpointed(
        with_station_offsets(picks)
        .withColumn("ray_km", hypot("distance_km", lit(geo.TYPICAL_DEPTH_KM)))
        .select(
            "station",
            start_km.alias("start_km"),
            (col("ray_km") - median("ray_km").over(event_window)).alias("farther_km"),
            (reduced_time - median(reduced_time).over(event_window)).alias("late_s"),
        )
        .filter(F.abs("late_s") <= _OUTLIER_THRESHOLD_S)
    )
    coefficients = fit_linear(examples, {"per_km": col("farther_km")}, col("late_s"))
    slope = coefficients.get("per_km", 0.0)
    residual = col("late_s") - slope * col("farther_km")
    noise_s, start_error_km = examples.agg(
        avg(F.abs(residual)), avg("start_km")
    ).first()
    parameters = {
        "slowness_s_per_km": 1 / geo.P_SPEED + slope,
        "noise_s": max(noise_s or 0.3, 0.02),
        "start_error_km": max(start_error_km or 20.0, 1.0),
    }
    return Model(
        parameters,
        {"delays": fit_group_effects(examples, ["station"], residual, "site_s")},
    )


def predict_epicentres(
    model: Model, quakes: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return ``event_id, n_picks, longitude, latitude`` from P picks, ignoring event headers."""
    slowness = model.parameters["slowness_s_per_km"]
    noise_s = model.parameters["noise_s"]
    start_error_km = model.parameters["start_error_km"]

    def posterior_mean(x, y, delay):
        east, north = np.zeros((2, len(x), 1))
        for grid in _GRIDS:
            ray_km = grid.ray_lengths(x - east, y - north, geo.TYPICAL_DEPTH_KM)
            residuals = np.sort(
                (delay[..., None] - slowness * ray_km).transpose(0, 2, 1), axis=2
            )
            residuals -= residuals[..., x.shape[1] // 2, None].copy()
            # A heavy-tailed likelihood is robust to outliers. Coarse grids add discretisation error.
            variance = 3 * (noise_s**2 + (slowness * grid.step_km) ** 2 / 6)
            node_x, node_y = grid.offsets()
            node_x, node_y = east + node_x, north + node_y
            prior = np.log1p((node_x**2 + node_y**2) / start_error_km**2)
            cost = 2 * (np.log1p(residuals**2 / variance).sum(axis=2) + prior)
            weights = np.exp(cost.min(axis=1, keepdims=True) - cost)
            east, north = (
                np.average(n, 1, weights, keepdims=True) for n in (node_x, node_y)
            )
        return east[:, 0], north[:, 0]

    picks = _with_initial_estimate(
        quakes.select("event_id", "observations"), stations
    ).withColumnsRenamed({"start_longitude": "longitude", "start_latitude": "latitude"})
    corrected_delay = (col("delay") - coalesce("site_s", lit(0.0))).alias("delay")
    events = (
        with_station_offsets(
            join_lookup(picks, model.tables["delays"], "station", "left")
        )
        .groupBy("event_id", "longitude", "latitude")
        .agg(collect_list(struct("x", "y", corrected_delay)).alias("picks"))
        .withColumn("n_picks", size("picks"))
    )
    located = solve_events(events, posterior_mean, "x double, y double", _GRIDS[0].size)
    return located.select("event_id", "n_picks", *geo.shift_epicentre("x", "y"))


def with_location_error(predictions: DataFrame, quakes: DataFrame) -> DataFrame:
    """Add ``error_km``, the distance from the catalog epicentre. Events without one are dropped."""
    catalog = quakes.filter(all_not_null("longitude", "latitude")).select(
        "event_id", struct("longitude", "latitude").alias("catalog")
    )
    error = geo.great_circle_km(
        "longitude", "latitude", "catalog.longitude", "catalog.latitude"
    )
    return predictions.join(catalog, "event_id").select(
        *predictions.columns, error.alias("error_km")
    )


def _with_initial_estimate(quakes: DataFrame, stations: DataFrame) -> DataFrame:
    """Return P picks with the initial epicentre and ``delay`` relative to the median arrival.

    Events with P picks from fewer than ``MIN_STATIONS`` stations are dropped.
    """
    picks = unnest_picks(quakes, "station", "phase", "arrival_time").filter(
        (col("phase") == "P") & all_not_null("arrival_time")
    )
    event_window = Window.partitionBy("event_id")
    # Weight by arrival rank, which is robust to a single outlying arrival time.
    weight = F.pow(0.6, col("order"))

    def weighted_mean(name: str) -> Column:
        return F.sum(weight * col(name)).over(event_window) / F.sum(weight).over(
            event_window
        )

    return (
        attach_positions(picks, stations)
        .withColumn("order", rank().over(event_window.orderBy("arrival_time")))
        .withColumns(
            {
                "n_stations": size(collect_set("station").over(event_window)),
                "delay": col("arrival_time")
                - median("arrival_time").over(event_window),
                "start_longitude": weighted_mean("station_longitude"),
                "start_latitude": weighted_mean("station_latitude"),
            }
        )
        .filter(col("n_stations") >= MIN_STATIONS)
    )
