"""Cluster epicentres into source zones with k-means, warm-started to reduce passes over the data.

Spark first aggregates the epicentres on a fixed raster. Lloyd's algorithm runs on that small
summary, initialised from a coarse regular grid, to approximate the centres. It then continues in
Spark over all epicentres until convergence. No step can increase the sum of squared distances, so
the zones are never worse than the regular grid. No random seed is needed.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    get,
    least,
    lit,
    max_by,
    zip_with,
)

from tremorline.functions import geo
from tremorline.learning.models import Model
from tremorline.runtime import checkpointed

# Number of raster cells along each side of a box in the coarse grid.
_CELLS_PER_BOX = 48
# K-means has converged when every centre is within this distance of its cluster mean.
_CONVERGENCE_TOLERANCE_KM = 0.9

# Maps centres to the means of the non-empty clusters and the point farthest from its centre.
_Assignment = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def fit_zones(epicentres: DataFrame, n_cols: int = 5, n_rows: int = 4) -> Model:
    """Fit ``n_cols * n_rows`` cluster centres, or one per distinct position if there are fewer."""
    positions = checkpointed(epicentres.select("longitude", "latitude"))
    mean_latitude, west, east, south, north = positions.agg(
        avg("latitude"),
        *(agg_fn(c) for c in positions.columns for agg_fn in (F.min, F.max))
    ).first()
    if mean_latitude is None:
        return Model({"km_east": geo.KM_PER_DEGREE, "centres_km": [[0.0, 0.0]]})
    km_per_lon_degree = geo.KM_PER_DEGREE * float(np.cos(np.radians(mean_latitude)))
    points = _project_to_plane(positions, km_per_lon_degree)

    def cell_index(name: str, low: float, high: float, n_boxes: int) -> Column:
        n_cells = n_boxes * _CELLS_PER_BOX
        return least(
            floor((col(name) - low) / (high - low or 1.0) * n_cells), lit(n_cells - 1)
        )

    summary = (
        points.groupBy(
            cell_index("longitude", west, east, n_cols),
            cell_index("latitude", south, north, n_rows),
        )
        .agg(count("*"), avg("x"), avg("y"))
        .collect()
    )
    cell_stats = np.array(sorted(summary))
    initial_labels = (cell_stats[:, :2].astype(int) // _CELLS_PER_BOX) @ [n_rows, 1]
    weight = cell_stats[:, 2]
    means = cell_stats[:, 3:]

    centres = _weighted_means(means, weight, initial_labels)
    centres = _run_kmeans(
        centres, n_cols * n_rows, partial(_assign_summary, means, weight), 0.01
    )
    centres = _run_kmeans(
        centres,
        n_cols * n_rows,
        partial(_assign_points, points),
        _CONVERGENCE_TOLERANCE_KM,
    )
    return Model({"km_east": km_per_lon_degree, "centres_km": centres.tolist()})


def assign_zones(model: Model, epicentres: DataFrame) -> DataFrame:
    """Return each event's nearest ``zone`` and that zone's centre in degrees."""
    km_per_lon_degree = model.parameters["km_east"]
    centres = np.array(model.parameters["centres_km"])
    longitudes, latitudes = (centres / [km_per_lon_degree, geo.KM_PER_DEGREE]).T
    return _with_nearest_centre(
        _project_to_plane(epicentres, km_per_lon_degree), centres
    ).select(
        "event_id",
        "zone",
        get(lit(longitudes), "zone").alias("center_longitude"),
        get(lit(latitudes), "zone").alias("center_latitude"),
    )


def _run_kmeans(
    centres: np.ndarray, k: int, assign: _Assignment, tolerance_km: float
) -> np.ndarray:
    """Run Lloyd's algorithm, seeding each missing centre at the point farthest from its centre."""
    while True:
        means, farthest = assign(centres)
        can_split = len(means) < k and np.hypot(*(centres - farthest).T).min() > 1e-6
        if can_split:
            means = np.vstack([means, farthest])
        elif (
            len(means) == len(centres)
            and np.hypot(*(means - centres).T).max() <= tolerance_km
        ):
            return centres
        centres = means


def _weighted_means(
    points: np.ndarray, weight: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    totals = np.column_stack(
        [np.bincount(labels, weight * value) for value in (1, *points.T)]
    )
    totals = totals[totals[:, 0] > 0]
    return totals[:, 1:] / totals[:, :1]


def _assign_summary(points: np.ndarray, weight: np.ndarray, centres: np.ndarray):
    sq_distances = sum(
        np.subtract.outer(points[:, axis], centres[:, axis]) ** 2 for axis in (0, 1)
    )
    farthest = points[sq_distances.min(axis=1).argmax()]
    return _weighted_means(points, weight, sq_distances.argmin(axis=1)), farthest


def _assign_points(points: DataFrame, centres: np.ndarray):
    zone_stats = (
        _with_nearest_centre(points, centres)
        .groupBy("zone")
        .agg(
            avg("x"), avg("y"), F.max("squared"), *(max_by(c, "squared") for c in "xy")
        )
        .collect()
    )
    zone_stats = np.array(sorted(zone_stats))
    return zone_stats[:, 1:3], zone_stats[zone_stats[:, 3].argmax(), 4:]


def _project_to_plane(epicentres: DataFrame, km_per_lon_degree: float) -> DataFrame:
    coords = {
        "x": km_per_lon_degree * col("longitude"),
        "y": geo.KM_PER_DEGREE * col("latitude"),
    }
    return epicentres.withColumns(coords)


def _with_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the index of the nearest centre as ``zone``, and the ``squared`` distance to it."""
    sq_distances = zip_with(
        *map(lit, centres.T), lambda x, y: geo.squared_norm(col("x") - x, col("y") - y)
    )
    return (
        points.withColumn("squares", sq_distances)
        .withColumn("squared", array_min("squares"))
        .withColumn("zone", (array_position("squares", col("squared")) - 1).cast("int"))
    )
