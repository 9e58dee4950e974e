"""Probabilistic seismic hazard: ground-motion levels and exceedance rates at each grid site."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asin,
    atan2,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    cos,
    exp,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log,
    pmod,
    radians,
    rint,
    sequence,
    sin,
    sqrt,
    struct,
    when,
)

from tremorline.functions import geo
from tremorline.functions.numbers import finite
from tremorline.functions.times import SECONDS_PER_DAY
from tremorline.operators.aftershocks import decluster
from tremorline.operators.joins import join_lookup
from tremorline.runtime import checkpointed, get_shuffle_partition_count

SITES_PER_DEGREE = 10
# Standard deviation of log acceleration around the modelled mean.
LOG_ACCELERATION_SIGMA = 0.6

_SITE_KEY = ["node_x", "node_y"]
_SITES_PER_PARALLEL = 360 * SITES_PER_DEGREE
_SECONDS_PER_YEAR = 365.25 * SECONDS_PER_DAY
# Source means in the same bin are approximated by their average; the error is under 0.4%.
_BIN_WIDTH = 0.05
_TIE_TOLERANCE = 1e-9


def mean_log_acceleration(magnitude: Column, distance_km: Column) -> Column:
    """Return the ground-motion model's mean natural log of peak ground acceleration (PGA) in g."""
    return 0.9 * magnitude - 3.5 - 0.65 * log(distance_km * distance_km + 100)


def map_hazard(
    quakes: DataFrame, return_period_years: float = 475, radius_km: float = 100
) -> DataFrame:
    """Run :func:`hazard_at_sites` on a catalog's mainshocks, excluding quarry blasts.

    The observation period runs from the first to the last origin time, with a minimum of one year.
    """
    span_seconds = quakes.agg(F.max("ref_time") - F.min("ref_time")).first()[0] or 0.0
    mainshock_ids = decluster(quakes).filter("is_mainshock").select("event_id")
    natural_quakes = quakes.filter(~col("event_type").eqNullSafe("X"))
    exceedances = max(span_seconds / _SECONDS_PER_YEAR, 1) / return_period_years
    return hazard_at_sites(
        natural_quakes.join(mainshock_ids, "event_id"), exceedances, radius_km
    )


def hazard_at_sites(
    sources: DataFrame, exceedances: float, radius_km: float = 100
) -> DataFrame:
    """Return ``node_x, node_y, n_sources, pga_g, main_source`` for sites with a source in range.

    ``pga_g`` is the acceleration expected to be exceeded ``exceedances`` times across all sources,
    or null if there are too few sources. ``main_source`` is the source with the highest mean
    acceleration at the site, with ties broken by the lowest id.

    Source-site pairs are aggregated map-side into a histogram of a few hundred bins per site, so
    sites near an earthquake swarm do not cause task skew.
    """
    projected = sources.select("event_id", "magnitude", "longitude", "latitude")
    # Each source explodes into hundreds of pairs, which adaptive query execution cannot predict.
    repartitioned = projected.repartition(
        get_shuffle_partition_count(sources.sparkSession), "event_id"
    )
    pairs = _find_sites_in_range(checkpointed(repartitioned), radius_km).withColumn(
        "mean", mean_log_acceleration(col("magnitude"), col("distance_km"))
    )
    bins = pairs.groupBy(*_SITE_KEY, rint(col("mean") / _BIN_WIDTH)).agg(
        F.count("*").alias("count"),
        avg("mean").alias("mean"),
        F.max("mean").alias("peak"),
    )
    sites = bins.groupBy(*_SITE_KEY).agg(
        F.sum("count").alias("n_sources"),
        F.max("peak").alias("peak"),
        collect_list(struct("mean", "count")).alias("bins"),
    )
    acceleration = finite(exp(_bisect_hazard_curve("bins", exceedances)))
    pga = when(col("n_sources") > exceedances, acceleration)
    sites = checkpointed(sites.withColumn("pga_g", pga).drop("bins"))
    return sites.join(
        _find_dominant_sources(pairs, sites.select(*_SITE_KEY, "peak")), _SITE_KEY
    ).drop("peak")


def _find_sites_in_range(sources: DataFrame, radius_km: float) -> DataFrame:
    """Return source-site pairs within ``radius_km``, handling the poles and the antimeridian."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    def inverse_haversine(value: Column) -> Column:
        clamped = least(greatest(value, lit(0.0)), lit(1.0))
        return F.degrees(2 * asin(sqrt(clamped)))

    def explode_grid_nodes(center_col: str, half_width: Column) -> Column:
        first = floor((col(center_col) - half_width) * SITES_PER_DEGREE)
        last = ceil((col(center_col) + half_width) * SITES_PER_DEGREE)
        capped_last = least(last, first + _SITES_PER_PARALLEL - 1)
        return explode(sequence(first.cast("int"), capped_last.cast("int")))

    x, y, z = geo.to_cartesian()
    normalized_coords = {
        "longitude": F.degrees(atan2(y, x)),
        "latitude": F.degrees(atan2(z, hypot(x, y))),
    }
    radius_deg = lit(radius_km / geo.KM_PER_DEGREE)
    wrap_offset = _SITES_PER_PARALLEL // 2
    site_longitude, site_latitude = (col(node) / SITES_PER_DEGREE for node in _SITE_KEY)
    lat_haversine = col("northward")
    cos_lat_product = col("narrowing")
    half_width = inverse_haversine(
        (haversine(radius_deg) - lat_haversine) / cos_lat_product
    )
    arc_deg = inverse_haversine(
        lat_haversine + cos_lat_product * haversine(site_longitude - col("longitude"))
    )
    return (
        sources.withColumns(normalized_coords)
        .withColumn("node_y", explode_grid_nodes("latitude", radius_deg))
        .filter(F.abs(site_latitude) <= 90)
        .withColumn("northward", haversine(site_latitude - col("latitude")))
        .withColumn("narrowing", cos(radians(site_latitude)) * cos(radians("latitude")))
        .withColumn("node_x", explode_grid_nodes("longitude", half_width))
        .withColumn("distance_km", geo.KM_PER_DEGREE * arc_deg)
        .filter(col("distance_km") <= radius_km)
        .withColumn(
            "node_x",
            pmod(col("node_x") + wrap_offset, _SITES_PER_PARALLEL) - wrap_offset,
        )
    )


def _find_dominant_sources(pairs: DataFrame, peaks: DataFrame) -> DataFrame:
    """Return the lowest event id among the sources tied for each site's ``peak``."""
    grid_cell = struct(
        *(floor(col(node) / SITES_PER_DEGREE) for node in _SITE_KEY)
    ).alias("square")
    # There are at most 65,160 one-degree cells, so their minimum peaks can always be broadcast.
    # This filters out most pairs before the join to the sites, which may need a shuffle.
    min_peaks = peaks.groupBy(grid_cell).agg(F.min("peak").alias("lowest"))
    candidates = (
        pairs.select(*_SITE_KEY, "event_id", "mean", grid_cell)
        .join(broadcast(min_peaks), "square")
        .filter(col("mean") >= col("lowest") - _TIE_TOLERANCE)
    )
    tied = join_lookup(candidates, peaks, _SITE_KEY).filter(
        col("mean") >= col("peak") - _TIE_TOLERANCE
    )
    return tied.groupBy(*_SITE_KEY).agg(F.min("event_id").alias("main_source"))


def _bisect_hazard_curve(bins_col: str, exceedances: float) -> Column:
    """Solve each histogram's hazard curve by bisection over the log range of positive doubles."""
    z_scores = np.linspace(-9, 30, 4000)
    log_survival = np.log([math.erfc(z / math.sqrt(2)) / 2 for z in z_scores])

    def solve(histograms: pa.Array) -> pa.Array:
        mean, count = (field.to_numpy() for field in histograms.flatten().flatten())
        site_idx = np.repeat(
            np.arange(len(histograms)), histograms.value_lengths().to_numpy()
        )
        log_pga, step = np.zeros(len(histograms)), 512.0
        while step > 1e-5:
            probability = np.exp(
                np.interp(
                    (log_pga[site_idx] - mean) / LOG_ACCELERATION_SIGMA,
                    z_scores,
                    log_survival,
                )
            )
            expected = np.bincount(site_idx, count * probability, len(log_pga))
            log_pga += np.where(expected > exceedances, step, -step)
            step /= 2
        return pa.array(log_pga)

    return arrow_udf(solve, "double")(bins_col)
