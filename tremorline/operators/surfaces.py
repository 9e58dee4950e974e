"""Assess the uncertainty and sensitivity of catalog locations from full misfit surfaces."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    var_pop,
    when,
)

from tremorline.functions import geo, misfit
from tremorline.functions.misfit import Grid
from tremorline.operators.picks import gather_picks, station_positions, timed_picks
from tremorline.operators.quantiles import summarise_with_quantiles
from tremorline.operators.solving import solve_events
from tremorline.runtime import checkpointed

_RMS_TOLERANCE = 1e-9


def misfit_surfaces(events: DataFrame, half_width_km: int = Grid().reach) -> DataFrame:
    """Compute ``origin_shift``, ``misfit`` and ``is_best`` per event and node of a 1 km grid.

    ``events`` must have nested picks, as returned by :func:`gather_picks`.
    """
    axis = sequence(lit(-half_width_km), lit(half_width_km))
    nodes = (
        events.select("event_id", explode("picks").alias("pick"))
        .withColumn("x", explode(axis))
        .withColumn("y", explode(axis))
    )
    distance = geo.vector_norm(col("x") - col("pick.x"), col("y") - col("pick.y"))
    residual = col("pick.travel_time") - distance / geo.P_SPEED
    surfaces = nodes.groupBy("event_id", "x", "y").agg(
        avg(residual).alias("origin_shift"),
        (var_pop(residual) * count("*")).alias("misfit"),
    )
    event_window = Window.partitionBy("event_id")
    node = struct("y", "x")
    is_minimum = (
        col("misfit") <= F.min("misfit").over(event_window) + misfit.TIE_TOLERANCE
    )
    best_node = F.min(when(col("is_best"), node)).over(event_window)
    return surfaces.withColumn("is_best", is_minimum).withColumn(
        "is_best", node == best_node
    )


def worst_fitting_surfaces(
    quakes: DataFrame, stations: DataFrame, top_n: int = 25
) -> DataFrame:
    """Return :func:`misfit_surfaces` for the quakes with the highest minimum misfit per pick."""
    grid = Grid()

    def compute_min_misfit(x, y, travel_time):
        surface, _ = misfit.least_squares(
            grid.residuals(x, y, travel_time, geo.P_SPEED)
        )
        return (surface.min(axis=1) / x.shape[1],)

    events = gather_picks(quakes, station_positions(stations), min_stations=4)
    scored = solve_events(
        events, compute_min_misfit, "misfit_per_pick double", keep_picks=True
    )
    return misfit_surfaces(
        scored.orderBy(desc("misfit_per_pick"), "event_id").limit(top_n)
    )


def estimate_uncertainty(
    quakes: DataFrame,
    stations: DataFrame,
    grid: Grid = Grid(),
    pick_error_s: float = 0.25,
) -> DataFrame:
    """Estimate location uncertainty, assuming Gaussian pick errors of ``pick_error_s``.

    Converts each misfit surface to a likelihood and returns the expected position and its standard
    deviations, including grid discretisation error. The confidence region (about 95%) contains the
    nodes with at least ``exp(-3)`` of the peak likelihood. If it touches the grid's edge,
    ``open_region`` is true and the errors are underestimated.
    """
    scale = 2 * pick_error_s**2
    offsets = np.stack(grid.offsets())
    on_edge = grid.on_edge()

    def compute_moments(x, y, travel_time):
        surface, _ = misfit.least_squares(
            grid.residuals(x, y, travel_time, geo.P_SPEED)
        )
        delta_misfit = surface - surface.min(axis=1, keepdims=True)
        weight = np.exp(-delta_misfit / scale)
        weight /= weight.sum(axis=1, keepdims=True)
        mean = np.einsum("en,an->ae", weight, offsets)
        variance = np.einsum("en,an->ae", weight, offsets**2) - mean**2
        in_region = delta_misfit <= 3 * scale
        sigma = np.sqrt(variance + grid.step_km**2 / 12)
        return *mean, *sigma, in_region.sum(axis=1), in_region[:, on_edge].any(axis=1)

    error_schema = (
        "sigma_x_km double, sigma_y_km double, region_nodes int, open_region boolean"
    )
    events = gather_picks(quakes, station_positions(stations), min_stations=3)
    return solve_events(
        events, compute_moments, f"x double, y double, {error_schema}", grid.size
    ).select(
        "event_id",
        *geo.shift_epicentre("x", "y"),
        "sigma_x_km",
        "sigma_y_km",
        "region_nodes",
        "open_region",
    )


def jackknife_stations(
    quakes: DataFrame, stations: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Compute each quake's leave-one-station-out location shifts and most influential station.

    Each station's contribution is subtracted from the full surface, so the whole jackknife
    costs about as much as one grid search.
    """

    def compute_shifts(x, y, travel_time, weight):
        residuals = grid.residuals(x, y, travel_time, geo.P_SPEED)
        surface, origin_shift = misfit.least_squares(residuals, weight)
        total_weight = weight.sum(axis=1, keepdims=True)
        leverage = weight * total_weight / (total_weight - weight)
        contribution = leverage[..., None] * (residuals - origin_shift[:, None]) ** 2
        full_x, full_y = grid.offsets(misfit.argmin_with_tolerance(surface)[:, None])
        loo_x, loo_y = grid.offsets(
            misfit.argmin_with_tolerance(surface[:, None] - contribution)
        )
        shift_km = np.sqrt((loo_x - full_x) ** 2 + (loo_y - full_y) ** 2)
        return shift_km.mean(axis=1), shift_km.max(axis=1), shift_km.argmax(axis=1)

    by_station = (
        timed_picks(quakes, stations)
        .repartition("event_id")
        .groupBy("event_id", "station", "x", "y")
        .agg(avg("travel_time").alias("travel_time"), F.sum(lit(1.0)).alias("weight"))
    )
    sorted_picks = sort_array(
        collect_list(struct("station", "x", "y", "travel_time", "weight"))
    )
    events = (
        by_station.groupBy("event_id")
        .agg(sorted_picks.alias("picks"))
        .filter(size("picks") >= 5)
        .withColumn("codes", col("picks.station"))
    )
    schema = "mean_shift_km double, max_shift_km double, key_index int"
    return solve_events(events, compute_shifts, schema, grid.size).select(
        "event_id",
        size("codes").alias("n_stations"),
        "mean_shift_km",
        "max_shift_km",
        get("codes", "key_index").alias("key_station"),
    )


def sweep_speeds(
    quakes: DataFrame,
    stations: DataFrame,
    speeds_m_s: Sequence[int] = range(5000, 7001, 250),
    grid: Grid = Grid(),
) -> DataFrame:
    """Summarise the grid search RMS residual and count best-fitting quakes per trial P speed."""
    speeds = sorted(speeds_m_s)

    def compute_rms_by_speed(x, y, travel_time):
        distance = np.sqrt(grid.squared_distances(x, y))
        distance -= distance.mean(axis=1, keepdims=True)
        demeaned_time = travel_time - travel_time.mean(axis=1, keepdims=True)
        slowness = 1000 / np.array(speeds)[:, None]
        # The misfit is quadratic in slowness, so two sums over the picks are reused for all speeds.
        sum_sq = np.einsum("epn,epn->en", distance, distance)[:, None]
        sum_products = misfit.weighted_sum(distance, demeaned_time)[:, None]
        node = (slowness * (slowness * sum_sq - 2 * sum_products)).argmin(axis=2)
        best_distance = np.take_along_axis(distance, node[:, None, :], axis=2)
        rms = (demeaned_time[..., None] - best_distance * slowness[:, 0]).std(axis=1)
        return rms, misfit.argmin_with_tolerance(rms, _RMS_TOLERANCE)

    events = gather_picks(quakes, station_positions(stations), min_stations=4)
    fits = (
        solve_events(
            events, compute_rms_by_speed, "by_speed array<double>, best int", grid.size
        )
        .select("best", posexplode("by_speed").alias("index", "rms"))
        .select(
            get(lit(speeds), "index").alias("speed_m_s"),
            "rms",
            (col("index") == col("best")).alias("is_best"),
        )
    )
    summary = summarise_with_quantiles(
        checkpointed(fits),
        ["speed_m_s"],
        "rms",
        {"median_rms": 0.5},
        count("*").alias("n_events"),
        avg("rms").alias("mean_rms"),
        count_if("is_best").alias("n_best"),
    )
    return summary.select("speed_m_s", "n_events", "mean_rms", "median_rms", "n_best")
