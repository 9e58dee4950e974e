"""Estimate an event's magnitude from the number and distance of the stations that recorded it."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    log1p,
    size,
    when,
)

from tremorline.functions import geo
from tremorline.functions.numbers import null_if_zero
from tremorline.learning.models import (
    Model,
    apply_linear,
    clip_and_fill,
    fit_group_effects,
    fit_linear,
)
from tremorline.operators.joins import join_lookup
from tremorline.operators.picks import (
    attach_positions,
    unnest_picks,
    with_station_offsets,
)

# More stations record an event where the network is dense, so each region gets a correction term.
_REGION_KEYS = ("cell_x", "cell_y")
_REGIONS_PER_DEGREE = 2
# Magnitude is piecewise linear in the log station count. The knots are at low counts because one or
# two stations more often indicate an incomplete record than a very small event.
_STATION_COUNT_KNOTS = (2, 3, 5, 12)
_DEFAULT_DISTANCE_KM = 30.0


def summarise_recording(quakes: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the catalog ``magnitude`` and station coverage of each event with observations."""
    picks = with_station_offsets(
        attach_positions(unnest_picks(quakes, "station"), stations, "left")
    )
    log_distance = log1p(when(col("distance_km") < 20_000, col("distance_km")))
    header_cols = (null_if_zero(name).alias(name) for name in ("magnitude", "depth"))
    return picks.groupBy(
        "event_id", *header_cols, *geo.map_cell(_REGIONS_PER_DEGREE)
    ).agg(
        count("*").alias("n_picks"),
        size(collect_set("station")).alias("n_stations"),
        F.min(log_distance).alias("log_nearest"),
        avg(log_distance).alias("log_mean"),
        F.max(log_distance).alias("log_farthest"),
    )


def fit_magnitudes(recordings: DataFrame) -> Model:
    """Fit the model on the rows of :func:`summarise_recording` with a known magnitude."""
    examples = recordings.filter(col("magnitude").isNotNull())
    features = _features()
    weights = fit_linear(examples, features, col("magnitude"))
    residual = col("magnitude") - apply_linear(weights, features)
    region_terms = fit_group_effects(
        examples, _REGION_KEYS, residual, "region_term", caution=20.0
    )
    return Model({"weights": weights}, {"regions": region_terms})


def estimate_magnitudes(model: Model, recordings: DataFrame) -> DataFrame:
    """Return ``event_id``, the catalog ``magnitude`` and an ``estimate`` computed without it."""
    estimate = apply_linear(model.parameters["weights"], _features())
    estimate += coalesce("region_term", lit(0.0))
    with_regions = join_lookup(
        recordings, model.tables["regions"], _REGION_KEYS, "left"
    )
    return with_regions.select("event_id", "magnitude", estimate.alias("estimate"))


def _features() -> dict[str, Column]:
    log_stations = log1p("n_stations")
    hinge_features = {
        f"beyond_{knot}_stations": greatest(log_stations - math.log1p(knot), lit(0.0))
        for knot in _STATION_COUNT_KNOTS
    }
    distance_features = {
        name: coalesce(name, lit(math.log1p(_DEFAULT_DISTANCE_KM)))
        for name in ("log_nearest", "log_mean", "log_farthest")
    }
    return {
        "log_stations": log_stations,
        **hinge_features,
        **distance_features,
        "log_picks": log1p("n_picks"),
        "log_depth": log1p(
            clip_and_fill(col("depth"), 0.0, 700.0, geo.TYPICAL_DEPTH_KM)
        ),
    }
