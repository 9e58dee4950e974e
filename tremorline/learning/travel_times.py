"""Model travel times as a per-phase curve over distance and depth, plus station delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hypot, lit, log1p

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
from tremorline.operators.picks import timed_picks
from tremorline.runtime import checkpointed

_DELAY_KEYS = ("station", "phase")
# Picks that deviate from the straight-ray time by more than this are excluded from training.
_OUTLIER_THRESHOLD_S = 4.0
# Clip residuals so that months with a faulty clock have little effect on a station's delay.
_RESIDUAL_CLIP_S = 1.0


def fit_travel_times(quakes: DataFrame, stations: DataFrame) -> Model:
    """Fit P and S travel-time corrections to a constant-velocity, straight-ray baseline."""
    picks = checkpointed(
        _compute_ray_paths(quakes, stations)
        .withColumn("excess", col("travel_time") - col("straight_s"))
        .filter(F.abs("excess") <= _OUTLIER_THRESHOLD_S)
        .select(*_DELAY_KEYS, "ray_km", "depth", "excess")
    )
    features = _curve_features()
    coefficients = fit_linear(picks, features, col("excess"))
    residual = col("excess") - apply_linear(coefficients, features)
    clipped = clip_and_fill(residual, -_RESIDUAL_CLIP_S, _RESIDUAL_CLIP_S, 0.0)
    return Model(
        {"curve": coefficients},
        {"delays": fit_group_effects(picks, _DELAY_KEYS, clipped, "delay")},
    )


def predict_travel_times(
    model: Model, quakes: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return ``observed_s`` and ``predicted_s`` per P and S pick. Unseen stations get zero delay."""
    picks = join_lookup(
        _compute_ray_paths(quakes, stations),
        model.tables["delays"],
        _DELAY_KEYS,
        "left",
    )
    correction = apply_linear(model.parameters["curve"], _curve_features())
    predicted = col("straight_s") + correction + coalesce("delay", lit(0.0))
    return picks.select(
        "event_id",
        "pick_no",
        col("travel_time").alias("observed_s"),
        predicted.alias("predicted_s"),
    )


def _compute_ray_paths(quakes: DataFrame, stations: DataFrame) -> DataFrame:
    surface_km = geo.great_circle_km(
        "longitude", "latitude", "station_longitude", "station_latitude"
    )
    return (
        timed_picks(quakes, stations, ("P", "S"))
        .withColumn(
            "depth",
            clip_and_fill(null_if_zero("depth"), 0.0, 700.0, geo.TYPICAL_DEPTH_KM),
        )
        .withColumn("ray_km", hypot(surface_km, "depth"))
        .withColumn("straight_s", col("ray_km") / geo.wave_speed(col("phase")))
    )


def _curve_features() -> dict[str, Column]:
    is_s = (col("phase") == "S").cast("double")
    base = {
        "ray_km": col("ray_km"),
        "log_ray": log1p("ray_km"),
        "log_depth": log1p("depth"),
    }
    return {
        **base,
        "is_s": is_s,
        **{f"s_{name}": is_s * value for name, value in base.items()},
    }
