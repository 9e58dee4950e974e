"""Evaluate location methods on synthetic events with known sources and real station positions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, struct, transform

from tremorline.functions import geo
from tremorline.functions.numbers import finite
from tremorline.operators.custom import Locator, locate_with
from tremorline.operators.grid_search import OriginShift
from tremorline.operators.locate import locate_at_centroid, locate_on_grid
from tremorline.operators.picks import (
    gather_picks,
    build_locator_input,
    station_positions,
)
from tremorline.operators.relocation import MIN_STATIONS
from tremorline.runtime import checkpointed


def true_offset_km() -> tuple[Column, Column]:
    """Return the synthetic source's east/north offset from the epicentre, never on a grid node."""
    return pmod("event_id", lit(13)) - 6.3, pmod("event_id", lit(11)) - 5.2


def generate_synthetic_events(quakes: DataFrame, positions: DataFrame) -> DataFrame:
    """Generate an event per quake with timed P picks at four or more stations of known position.

    Each event reuses the quake's id, epicentre and picks, with origin time 0. A pick's arrival time
    is the travel time from the synthetic source plus its stored residual, which simulates noise.
    """
    true_x, true_y = true_offset_km()

    def build_observation(pick: Column) -> Column:
        time = (
            geo.vector_norm(pick.x - true_x, pick.y - true_y) / geo.P_SPEED + pick.noise
        )
        return struct(
            pick.station.alias("station"),
            lit("P").alias("phase"),
            time.alias("arrival_time"),
        )

    events = gather_picks(
        quakes,
        positions,
        MIN_STATIONS,
        fields=["residual"],
        station=lambda pair: pair.pick.station,
        noise=lambda pair: coalesce(finite(pair.pick.residual), lit(0.0)),
    )
    return events.select(
        "event_id",
        lit(" ").alias("event_type"),
        lit(0.0).alias("ref_time"),
        "latitude",
        "longitude",
        transform("picks", build_observation).alias("observations"),
    )


def score_recovery(
    quakes: DataFrame,
    stations: DataFrame,
    locator: Locator,
    parameters: Mapping | None = None,
) -> DataFrame:
    """Return ``event_id, locator, longitude, latitude, error_km`` for every synthetic source.

    Runs the production centroid, both grid searches and the given ``locator``, labelled ``custom``,
    on the synthetic events only. If the custom locator returns no rows for an event, position and
    error are null; if it returns several, each is scored.
    """
    positions = checkpointed(station_positions(stations))
    events = checkpointed(generate_synthetic_events(quakes, positions))
    station_df = positions.withColumnRenamed("station", "sta")
    results = {
        "centroid": locate_at_centroid(events, station_df),
        "grid": locate_on_grid(events, station_df, each_row=True),
        "grid_demeaned": locate_on_grid(
            events, station_df, shift=OriginShift.MEAN, each_row=True
        ),
        "custom": locate_with(
            build_locator_input(events, station_df), locator, parameters=parameters
        ),
    }
    position = struct("longitude", "latitude").alias("found")
    labelled = (
        df.select("event_id", lit(name).alias("locator"), position)
        for name, df in results.items()
    )
    estimates = reduce(lambda acc, df: acc.union(df), labelled)
    trials = events.withColumn("locator", explode(lit(list(results))))
    x, y = geo.offset_km(col("found.longitude"), col("found.latitude"))
    true_x, true_y = true_offset_km()
    return trials.join(estimates.hint("merge"), ["event_id", "locator"], "left").select(
        "event_id",
        "locator",
        "found.*",
        geo.vector_norm(x - true_x, y - true_y).alias("error_km"),
    )
