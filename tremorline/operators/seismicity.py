"""Seismicity maps and statistics: spatial distribution, event rates and magnitudes.

All take epicentres, e.g. from :func:`tremorline.operators.catalog.filter_natural_epicentres`, and
pre-aggregate them per map cell before any shuffle.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    covar_pop,
    degrees,
    exp,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    log10,
    max_by,
    pmod,
    posexplode,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from tremorline.functions import geo, times
from tremorline.functions.columns import all_not_null
from tremorline.functions.numbers import null_if_zero
from tremorline.functions.randomness import DEFAULT_SEED, random_bits
from tremorline.operators.quantiles import summarise_with_quantiles

CELL = ("cell_x", "cell_y")
_LOG10_E = math.log10(math.e)
_HALF_MAGNITUDE_STEP = 0.05


def map_activity(
    epicentres: DataFrame, zoom_levels: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Compute count, maximum magnitude, total moment (N m) and median depth per cell and zoom."""
    cells = epicentres.withColumn(
        "cells_per_degree", explode(lit(list(zoom_levels)))
    ).select(
        "cells_per_degree",
        *geo.map_cell(col("cells_per_degree")),
        null_if_zero("magnitude").alias("magnitude"),
        null_if_zero("depth").alias("depth"),
    )
    return summarise_with_quantiles(
        cells,
        ["cells_per_degree", *CELL],
        "depth",
        {"median_depth": 0.5},
        F.count("*").alias("n_events"),
        F.max("magnitude").alias("max_magnitude"),
        F.sum(F.pow(10.0, 1.5 * col("magnitude") + 9.1)).alias("moment"),
    )


def fit_magnitude_frequency(epicentres: DataFrame, min_events: int = 20) -> DataFrame:
    """Fit the Gutenberg-Richter law per one-degree cell.

    The magnitude of completeness is the most frequent magnitude (maximum curvature), and the
    b-value is Aki's maximum-likelihood estimate over the quakes at or above it.
    """
    tenths, count = col("tenths"), col("count")
    cumulative_window = Window.partitionBy(*CELL).orderBy(tenths.desc())
    histogram = (
        epicentres.filter(col("magnitude") != 0)
        .groupBy(*geo.map_cell(1), F.round(col("magnitude") * 10).alias("tenths"))
        .count()
        .withColumn("n_complete", F.sum(count).over(cumulative_window))
        .withColumn(
            "mean",
            F.sum(count * tenths).over(cumulative_window) / col("n_complete") / 10,
        )
    )
    peak = max_by(struct("tenths", "n_complete", "mean"), struct(count, -tenths))
    cells = histogram.groupBy(*CELL).agg(
        F.sum(count).alias("n_events"), peak.alias("peak")
    )
    completeness = col("peak.tenths") / 10
    n_complete = col("peak.n_complete")
    b_value = when(n_complete >= min_events, _b_value(col("peak.mean"), completeness))
    return cells.select(
        *CELL,
        "n_events",
        completeness.alias("completeness"),
        n_complete.alias("n_complete"),
        b_value.alias("b_value"),
        (log10(n_complete) + b_value * completeness).alias("a_value"),
    )


def bootstrap_b_values(
    epicentres: DataFrame,
    completeness: float = 1.3,
    n_resamples: int = 200,
    min_events: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the b-value and its Poisson bootstrap standard error per one-degree cell.

    A resample gives each quake a Poisson(1) weight, so the ``n`` quakes of one magnitude have a
    Poisson(``n``) total weight. Drawing per magnitude makes the cost of resampling independent
    of the number of quakes.
    """

    def draw_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [
                np.random.default_rng(row_seed % 2**64).poisson(count, n_resamples)
                for row_seed, count in zip(
                    batch["bits"].to_pylist(), batch["count"].to_pylist()
                )
            ]
            yield batch.append_column("taken", pa.array(weights, pa.list_(pa.int64())))

    def estimate_b_value(weight_col: str) -> Column:
        mean = try_divide(F.sum(col(weight_col) * col("magnitude")), F.sum(weight_col))
        # Round off floating-point error, which depends on the order of summation.
        return _b_value(F.round(mean, 12), lit(completeness))

    histogram = (
        epicentres.filter(col("magnitude") >= completeness)
        .groupBy(*geo.map_cell(1), "magnitude")
        .count()
        .withColumn("bits", random_bits(seed, "bootstrap", *CELL, "magnitude"))
    )
    resampled = histogram.mapInArrow(
        draw_weights, f"{histogram.schema.toDDL()}, taken array<bigint>"
    )
    estimates = (
        resampled.select(
            *CELL, "magnitude", "count", posexplode("taken").alias("resample", "times")
        )
        .groupBy(*CELL, "resample")
        .agg(
            F.sum("count").alias("n_events"),
            estimate_b_value("count").alias("b_value"),
            estimate_b_value("times").alias("resampled"),
        )
    )
    n_events = F.max("n_events")
    return estimates.groupBy(*CELL).agg(
        n_events.alias("n_events"),
        F.max("b_value").alias("b_value"),
        when(n_events >= min_events, F.round(stddev_samp("resampled"), 10)).alias(
            "b_error"
        ),
    )


def find_rate_anomalies(
    epicentres: DataFrame, baseline_weeks: int = 26, min_score: float = 3.0
) -> DataFrame:
    """Find half-degree cells and weeks with event counts well above the trailing weekly mean."""
    day = times.epoch_day(col("ref_time"))
    weekly_counts = (
        epicentres.filter(all_not_null("ref_time"))
        .groupBy(*geo.map_cell(2), (day - times.days_since_monday(day)).alias("monday"))
        .agg(F.count("*").alias("n_events"))
    )
    baseline_window = (
        Window.partitionBy(*CELL)
        .orderBy("monday")
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    baseline = (
        coalesce(F.sum("n_events").over(baseline_window), lit(0)) / baseline_weeks
    )
    week_start = times.epoch_day_to_date(col("monday")).alias("week_start")
    return (
        weekly_counts.select(*CELL, week_start, "n_events", baseline.alias("baseline"))
        .withColumn(
            "score", (col("n_events") - col("baseline")) / sqrt(col("baseline") + 1)
        )
        .filter(col("score") >= min_score)
    )


def fit_fault_orientations(epicentres: DataFrame, min_events: int = 10) -> DataFrame:
    """Compute the principal axes of the epicentres in each quarter-degree cell.

    ``strike`` is the major axis in degrees clockwise from north, or null if the distribution is
    nearly isotropic.
    """
    cells = epicentres.groupBy(*geo.map_cell(4)).agg(
        F.count("*").alias("n_events"),
        avg("longitude").alias("longitude"),
        avg("latitude").alias("latitude"),
        var_pop("longitude").alias("east"),
        var_pop("latitude").alias("north"),
        covar_pop("longitude", "latitude").alias("both"),
    )
    km_east = geo.km_per_degree_east("latitude")
    var_x = col("east") * km_east * km_east
    var_y = col("north") * geo.KM_PER_DEGREE**2
    cov_xy = col("both") * km_east * geo.KM_PER_DEGREE
    mean_eigenvalue = (var_x + var_y) / 2
    half_gap = hypot((var_x - var_y) / 2, cov_xy)
    width = sqrt(greatest(mean_eigenvalue - half_gap, lit(0.0)))
    strike = pmod(degrees(atan2(2 * cov_xy, var_y - var_x)) / 2, lit(180.0))
    return (
        cells.filter((col("n_events") >= min_events) & (col("east") + col("north") > 0))
        .withColumn("length_km", sqrt(mean_eigenvalue + half_gap))
        .withColumn("width_km", when(width < 0.001, 0.0).otherwise(width))
        .withColumn("strike", when(col("length_km") >= 1.2 * col("width_km"), strike))
        .drop("east", "north", "both")
    )


def smooth_density(
    epicentres: DataFrame,
    sigma_km: float = 10.0,
    cutoff_km: float = 30.0,
    nodes_per_degree: int = 10,
) -> DataFrame:
    """Estimate event density per square km at map nodes using a truncated Gaussian kernel."""

    def explode_nearby_nodes(coord_col: str, km_per_degree: Column) -> Column:
        radius_deg = cutoff_km * (1 + 1e-9) / F.abs(km_per_degree)
        first = floor((col(coord_col) - radius_deg) * nodes_per_degree)
        return explode(
            sequence(first, floor((col(coord_col) + radius_deg) * nodes_per_degree))
        )

    distance_sq = geo.squared_norm(
        col("km_east") * (col("node_x") / nodes_per_degree - col("longitude")),
        geo.KM_PER_DEGREE * (col("node_y") / nodes_per_degree - col("latitude")),
    )
    two_sigma_sq = 2 * sigma_km**2
    return (
        epicentres.select(
            "longitude", "latitude", geo.km_per_degree_east("latitude").alias("km_east")
        )
        .withColumn("node_y", explode_nearby_nodes("latitude", lit(geo.KM_PER_DEGREE)))
        .withColumn("node_x", explode_nearby_nodes("longitude", col("km_east")))
        .filter(sqrt(distance_sq) <= cutoff_km)
        .groupBy(col("node_x").cast("int"), col("node_y").cast("int"))
        .agg(
            F.count("*").alias("n_events"),
            (F.sum(exp(-distance_sq / two_sigma_sq)) / (two_sigma_sq * math.pi)).alias(
                "density"
            ),
        )
    )


def _b_value(mean_magnitude: Column, completeness: Column) -> Column:
    return _LOG10_E / (mean_magnitude - completeness + _HALF_MAGNITUDE_STEP)
