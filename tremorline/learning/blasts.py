"""Classify seismic events as quarry blasts or earthquakes.

Blasts occur during working hours, at the surface, and at a few fixed sites. They push the ground
outward in every direction, so nearly all of their first-motion polarities are up.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    exp,
    lit,
    log,
    log1p,
    pmod,
    sin,
)

from tremorline.functions import geo, times
from tremorline.functions.columns import length_or_zero
from tremorline.functions.numbers import null_if_zero
from tremorline.learning.models import Model, apply_linear, clip_and_fill, fit_linear
from tremorline.operators.catalog import QUARRY_BLAST
from tremorline.operators.joins import join_lookup
from tremorline.operators.picks import prune_pick_fields
from tremorline.runtime import checkpointed

_SITE_KEYS = ("cell_x", "cell_y")
_SITES_PER_DEGREE = 10


def is_blast() -> Column:
    """Return the analyst's label: true for a quarry blast, null if ``event_type`` is null."""
    return (col("event_type") == QUARRY_BLAST).alias("is_blast")


def fit_blast_classifier(quakes: DataFrame) -> Model:
    """Fit a logistic regression on the events with a non-null ``event_type``."""
    features = _features()
    labelled = quakes.filter(col("event_type").isNotNull())
    examples = checkpointed(
        prune_pick_fields(labelled, "phase", "first_motion").select(
            "event_id",
            is_blast().cast("int").alias("label"),
            *geo.map_cell(_SITES_PER_DEGREE),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    site_counts = checkpointed(
        examples.groupBy(*_SITE_KEYS).agg(
            F.sum("label").alias("n_blasts"), count("*").alias("n_events")
        )
    )
    # Leave-one-out target encoding avoids label leakage and matches how new events are scored.
    site_log_odds = _site_log_odds(col("n_blasts") - col("label"), col("n_events") - 1)
    weights = fit_linear(
        join_lookup(examples, site_counts, _SITE_KEYS, "left"),
        {**{name: col(name) for name in features}, "site_odds": site_log_odds},
        col("label"),
        LogisticRegression(regParam=0.002, maxIter=20, tol=1e-4, family="binomial"),
    )
    return Model({"weights": weights}, {"sites": site_counts})


def score_blasts(model: Model, quakes: DataFrame) -> DataFrame:
    """Add ``score``, the probability that each event is a blast. Labels are not read."""
    with_cells = quakes.select("*", *geo.map_cell(_SITES_PER_DEGREE))
    features = {
        **_features(),
        "site_odds": _site_log_odds(col("n_blasts"), col("n_events")),
    }
    score = 1 / (1 + exp(-apply_linear(model.parameters["weights"], features)))
    with_sites = join_lookup(with_cells, model.tables["sites"], _SITE_KEYS, "left")
    return with_sites.select(*quakes.columns, score.alias("score"))


def _site_log_odds(n_blasts: Column, n_events: Column) -> Column:
    blasts = coalesce(n_blasts, lit(0))
    events = coalesce(n_events, lit(0))
    return log((blasts + 0.1) / (events - blasts + 1))


def _features() -> dict[str, Column]:
    def count_picks(field: str, value: str) -> Column:
        return length_or_zero(F.filter(f"observations.{field}", lambda x: x == value))

    time_of_day_angle = math.tau * col("ref_time") / times.SECONDS_PER_DAY
    weekday = times.days_since_monday(pmod(times.epoch_day(col("ref_time")), lit(7)))
    n_up = count_picks("first_motion", "U")
    n_down = count_picks("first_motion", "D")
    magnitude = clip_and_fill(null_if_zero("magnitude"), -2.0, 9.0, 1.5)
    n_picks = length_or_zero("observations.phase")
    return {
        "day_sine": clip_and_fill(sin(time_of_day_angle), -1.0, 1.0, 0.0),
        "day_cosine": clip_and_fill(cos(time_of_day_angle), -1.0, 1.0, 0.0),
        "weekend": coalesce(weekday >= 5, lit(False)),
        "log_depth": log1p(
            clip_and_fill(null_if_zero("depth"), 0.0, 700.0, geo.TYPICAL_DEPTH_KM)
        ),
        "depth_unknown": null_if_zero("depth").isNull(),
        "size": magnitude,
        "size_squared": magnitude * magnitude,
        "log_up_to_down": log((n_up + 1) / (n_down + 1)),
        "share_of_s": count_picks("phase", "S") / (n_picks + 1),
    }
