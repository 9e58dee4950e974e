"""Alternative locators for the reviewed catalog that address limitations of the basic grid search.

All take ``quakes`` and ``stations``, require no shuffle and return one row per quake that has
picks at four or more stations of known position.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, lit

from tremorline.functions import geo, misfit
from tremorline.functions.descent import minimise_misfit
from tremorline.functions.misfit import Grid
from tremorline.functions.numbers import finite
from tremorline.operators.pickfiles import DEFAULT_UNCERTAINTY
from tremorline.operators.picks import gather_picks, station_positions
from tremorline.operators.solving import solve_events

MIN_STATIONS = 4
MIN_UNCERTAINTY_S = 0.05
_VARIANCE_TOLERANCE = 1e-9


def locate_robust(
    quakes: DataFrame, stations: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Locate quakes by minimising the L1 misfit about the median, which is robust to outliers."""

    def find_best_node(x, y, travel_time):
        residuals = (
            grid.residuals(x, y, travel_time, geo.P_SPEED).transpose(0, 2, 1).copy()
        )
        residuals.sort(axis=2)
        n_picks = x.shape[1]
        # The L1 misfit about the median is the sum of the upper half minus that of the lower half.
        signs = np.sign(np.arange(n_picks) - (n_picks - 1) / 2)
        node = misfit.argmin_with_tolerance(np.einsum("enp,p->en", residuals, signs))
        return *grid.offsets(node), np.median(misfit.value_at(residuals, node), axis=1)

    events = gather_picks(quakes, station_positions(stations), MIN_STATIONS)
    located = solve_events(
        events, find_best_node, "x double, y double, origin_shift double", grid.size
    )
    return located.select(
        "event_id", "n_picks", *geo.shift_epicentre("x", "y"), "origin_shift"
    )


def locate_weighted_3d(
    quakes: DataFrame,
    stations: DataFrame,
    grid: Grid = Grid(),
    depths_km: Sequence[float] = range(0, 41, 2),
) -> DataFrame:
    """Grid-search epicentre and depth using P and S picks weighted by inverse reported variance."""
    depths = np.array(depths_km, dtype=float)

    def find_best_node(x, y, travel_time, speed, weight):
        norm_weight = weight / weight.sum(axis=1, keepdims=True)
        mean_time = (norm_weight * travel_time).sum(axis=1, keepdims=True)
        # Expand the variance (up to a constant) into sums over the picks, so that each pick-node
        # pair costs one square root and its part of a single matrix product.
        coeffs = np.stack(
            [norm_weight / speed, 2 * norm_weight / speed * (travel_time - mean_time)],
            axis=1,
        )
        horizontal_sq = grid.squared_distances(x, y)
        sq_coeffs = norm_weight / speed**2
        sum_sq = misfit.weighted_sum(horizontal_sq, sq_coeffs)
        depth_coeff = sq_coeffs.sum(axis=1)[:, None]
        variance = np.empty((len(x), len(depths), grid.size))
        dist_km = np.empty_like(horizontal_sq)
        for layer, depth in enumerate(depths):
            sums = coeffs @ np.sqrt(
                np.add(horizontal_sq, depth**2, out=dist_km), out=dist_km
            )
            variance[:, layer] = (
                sum_sq + depth_coeff * depth**2 - sums[:, 0] ** 2 - sums[:, 1]
            )
        best_index = misfit.argmin_with_tolerance(
            variance.reshape(len(x), -1), _VARIANCE_TOLERANCE
        )
        layer, node = np.divmod(best_index, grid.size)
        dist_km = np.sqrt(
            horizontal_sq[np.arange(len(x)), :, node] + depths[layer, None] ** 2
        )
        return (
            *grid.offsets(node),
            depths[layer],
            (norm_weight * (travel_time - dist_km / speed)).sum(axis=1),
        )

    def compute_weight(pair: Column) -> Column:
        uncertainty = coalesce(finite(pair.pick.uncertainty), lit(DEFAULT_UNCERTAINTY))
        return 1 / geo.squared_norm(greatest(uncertainty, lit(MIN_UNCERTAINTY_S)))

    events = gather_picks(
        quakes,
        station_positions(stations),
        MIN_STATIONS,
        phases=("P", "S"),
        fields=["uncertainty"],
        speed=lambda pair: geo.wave_speed(pair.pick.phase),
        weight=compute_weight,
    )
    schema = "x double, y double, depth double, origin_shift double"
    located = solve_events(events, find_best_node, schema, grid.size)
    return located.select(
        "event_id", *geo.shift_epicentre("x", "y"), "depth", "origin_shift"
    )


def locate_refined(
    quakes: DataFrame,
    stations: DataFrame,
    grid: Grid = Grid(),
    iterations: int = 4,
    zoom: int = 5,
) -> DataFrame:
    """Locate quakes by iterative grid refinement, recentring the grid on each result.

    The step shrinks by a factor of ``zoom`` unless the best node is on the grid's edge.
    ``step_km`` is the step of the last search, and therefore the resolution of the result.
    """

    def refine_location(x, y, travel_time):
        east, north = np.zeros((2, len(x), 1))
        next_scale = np.ones((len(x), 1))
        for _ in range(iterations):
            scale = next_scale
            # Rescale to each event's current step so that all events can share one grid.
            speed = (geo.P_SPEED / scale)[..., None]
            residuals = grid.residuals(
                (x - east) / scale, (y - north) / scale, travel_time, speed
            )
            node = misfit.argmin_with_tolerance(misfit.least_squares(residuals)[0])[
                :, None
            ]
            node_x, node_y = grid.offsets(node)
            east = east + node_x * scale
            north = north + node_y * scale
            next_scale = np.where(grid.on_edge(node), scale, scale / zoom)
        return east[:, 0], north[:, 0], scale[:, 0] * grid.step_km

    events = gather_picks(quakes, station_positions(stations), MIN_STATIONS)
    located = solve_events(
        events, refine_location, "x double, y double, step_km double", grid.size
    )
    return located.select("event_id", *geo.shift_epicentre("x", "y"), "step_km")


def locate_least_squares(
    quakes: DataFrame, stations: DataFrame, damping: float = 0.001
) -> DataFrame:
    """Locate quakes off-grid by damped least squares, starting from the best grid node.

    ``cost`` is the misfit plus ``damping`` times the squared distance in km from the catalog
    epicentre. The penalty keeps events with poor azimuthal coverage from diverging.
    """
    grid = Grid()
    penalty = damping * np.square(grid.offsets()).sum(axis=0)

    def fit_location(x, y, travel_time):
        surface, _ = misfit.least_squares(
            grid.residuals(x, y, travel_time, geo.P_SPEED)
        )
        start = np.column_stack(grid.offsets((surface + penalty).argmin(axis=1)))
        point, cost = minimise_misfit(
            start, np.stack([x, y], axis=2), travel_time, geo.P_SPEED, damping
        )
        return point[:, 0], point[:, 1], cost

    events = gather_picks(quakes, station_positions(stations), MIN_STATIONS)
    located = solve_events(
        events, fit_location, "x double, y double, cost double", values_per_pick=32
    )
    return located.select("event_id", "n_picks", *geo.shift_epicentre("x", "y"), "cost")
