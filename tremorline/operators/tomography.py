"""Straight-ray travel-time tomography: invert the catalog's residuals for a P-wave speed map."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tremorline.functions import geo
from tremorline.functions.linear import conjugate_gradients
from tremorline.operators.gram import gram_matrix
from tremorline.operators.joins import has_at_most, join_lookup
from tremorline.operators.picks import catalog_residual, timed_picks
from tremorline.runtime import checkpointed

CELLS_PER_DEGREE = 2

# Normal equations with at most this many entries (48 MB) are solved in driver memory.
LOCAL_ENTRY_LIMIT = 2_000_000

# A cell's key is `cell_x * 2^32 + cell_y`. Two sentinel keys outside the cell range identify extra
# columns of the ray matrix: the residuals and a column of ones. Their dot products with the cell
# columns give the right-hand side of the normal equations and the total path length per cell.
_KEY_BITS = 32
_RESIDUAL_KEY = 2**63 - 2
_ONES_KEY = 2**63 - 1


def invert_for_speed(
    quakes: DataFrame,
    stations: DataFrame,
    damping: float = 10_000.0,
    min_distance_km: float = 20.0,
    max_residual_s: float = 5.0,
    local_limit: int = LOCAL_ENTRY_LIMIT,
) -> DataFrame:
    """Return ``cell_x, cell_y, path_km, speed`` for half-degree cells with at least 1 km of rays.

    Solves for the slowness perturbation per cell by damped least squares. A single pass aggregates
    the rays into normal equations, whose size depends only on the mapped area. The solver's
    vectors hold one value per cell (259,200 for the whole globe). The matrix stays distributed if
    it has more than ``local_limit`` entries.
    """
    rays = (
        timed_picks(quakes, stations)
        .withColumn("residual", catalog_residual())
        .filter(
            (col("distance_km") >= min_distance_km)
            & (F.abs("residual") <= max_residual_s)
        )
    )
    gram = checkpointed(
        gram_matrix(_trace_rays(rays)).filter(col("key") < _RESIDUAL_KEY)
    )

    def dot_product_with(key: int) -> Column:
        return F.sum(when(col("other_key") == key, col("total")).otherwise(0.0))

    cells = gram.groupBy("key").agg(
        dot_product_with(_ONES_KEY).alias("path_km"),
        dot_product_with(_RESIDUAL_KEY).alias("target"),
        F.sum(when(col("other_key") == col("key"), col("total"))).alias("diagonal"),
    )
    cells = cells.toArrow().sort_by("key")
    keys = cells["key"].to_numpy()
    matvec = _make_matvec(
        gram.filter(col("other_key") < _RESIDUAL_KEY), keys, local_limit
    )
    diagonal = cells["diagonal"].to_numpy() + damping
    slowness_delta = conjugate_gradients(
        lambda vector: matvec(vector) + damping * vector,
        cells["target"].to_numpy(),
        lambda vector: vector / diagonal,
        tolerance=1e-9,
    )
    solution = quakes.sparkSession.createDataFrame(
        cells.append_column("change", pa.array(slowness_delta))
    )
    cell_x = shiftright(col("key") + 2 ** (_KEY_BITS - 1), _KEY_BITS)
    return solution.filter(col("path_km") >= 1).select(
        cell_x.cast("int").alias("cell_x"),
        (col("key") - shiftleft(cell_x, _KEY_BITS)).cast("int").alias("cell_y"),
        "path_km",
        try_divide(lit(1.0), 1 / geo.P_SPEED + col("change")).alias("speed"),
    )


def _trace_rays(rays: DataFrame) -> DataFrame:
    """Build each ray's sparse matrix row: its path length per cell from epicentre to station."""
    endpoints = [
        (col(axis) * CELLS_PER_DEGREE, col(f"station_{axis}") * CELLS_PER_DEGREE)
        for axis in ("longitude", "latitude")
    ]

    def make_entry(key: Column, value: Column) -> Column:
        return struct(key.alias("key"), value.alias("value"))

    def find_crossings(start: Column, end: Column) -> Column:
        first = floor(least(start, end)) + 1
        last = floor(greatest(start, end))
        fractions = transform(
            sequence(first, last), lambda line: (line - start) / (end - start)
        )
        return when(first <= last, fractions).otherwise(array())

    def make_segment(t_enter: Column, t_exit: Column) -> Column:
        x, y = (
            floor(start + (end - start) * (t_enter + t_exit) / 2)
            for start, end in endpoints
        )
        return make_entry(
            shiftleft(x, _KEY_BITS) + y, (t_exit - t_enter) * col("distance_km")
        )

    crossings = sort_array(
        concat(*(find_crossings(start, end) for start, end in endpoints))
    )
    segments = zip_with(
        concat(lit([0.0]), col("cuts")), concat(col("cuts"), lit([1.0])), make_segment
    )
    sentinel_entries = [
        make_entry(lit(_RESIDUAL_KEY), col("residual")),
        make_entry(lit(_ONES_KEY), lit(1.0)),
    ]
    return rays.withColumn("cuts", crossings).select(
        concat(segments, array(*sentinel_entries)).alias("entries")
    )


def _make_matvec(
    matrix: DataFrame, keys: np.ndarray, local_limit: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies ``matrix`` by a vector aligned with the sorted ``keys``."""
    if has_at_most(matrix, local_limit):
        entries = matrix.toArrow()
        row_idx, col_idx = (
            keys.searchsorted(entries[name].to_numpy()) for name in ("key", "other_key")
        )
        values = entries["total"].to_numpy()
        return lambda vector: np.bincount(row_idx, values * vector[col_idx], len(keys))

    def distributed_matvec(vector: np.ndarray) -> np.ndarray:
        vector_df = matrix.sparkSession.createDataFrame(
            pa.table({"other_key": keys, "by": vector})
        )
        terms = join_lookup(matrix, vector_df, "other_key", spread_by="key")
        sums = terms.groupBy("key").agg(F.sum(col("total") * col("by")).alias("sum"))
        return sums.toArrow().sort_by("key")["sum"].to_numpy()

    return distributed_matvec
