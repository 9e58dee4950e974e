"""The three standard location methods. Each returns ``event_id, longitude, latitude, method``."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tremorline.functions import geo
from tremorline.operators.grid_search import (
    GRID_HEADER,
    GRID_PICKS,
    OriginShift,
    SearchModel,
    pool_picks,
    search_grid,
)
from tremorline.operators.picks import attach_station_rows, unnest_picks


class Method(IntEnum):
    """Method codes stored with each location. ``Method(n)`` raises for unknown codes."""

    CATALOG = 0
    CENTROID = 1
    GRID = 2


# The header and pick fields that each method reads, so that nothing else needs to be parsed.
FIELDS_READ = {
    Method.CATALOG: (("longitude", "latitude"), ()),
    Method.CENTROID: ((), ("station",)),
    Method.GRID: (GRID_HEADER, GRID_PICKS),
}


def locate(
    events: DataFrame,
    stations: DataFrame,
    method: int,
    shift: OriginShift = OriginShift.SUM,
) -> DataFrame:
    """Locate events using the given method code. ``shift`` applies only to the grid search."""
    match Method(method):
        case Method.CATALOG:
            return locate_at_catalog(events)
        case Method.CENTROID:
            return locate_at_centroid(events, stations)
        case Method.GRID:
            return locate_on_grid(events, stations, shift=shift)


def locate_at_catalog(events: DataFrame) -> DataFrame:
    """Method 0: return each row's catalog position, including for events without picks."""
    return events.select(
        "event_id", "longitude", "latitude", _method_column(Method.CATALOG)
    )


def locate_at_centroid(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Method 1: return the mean position of the recording stations, weighted by pick count."""

    def weighted_mean(axis: str) -> Column:
        value = col(f"station_{axis}")
        weight = col("n_rows")
        return (F.sum(weight * value) / F.sum(when(value.isNotNull(), weight))).alias(
            axis
        )

    picks_by_event = attach_station_rows(
        unnest_picks(events, "station"), stations
    ).groupBy("event_id")
    return picks_by_event.agg(
        weighted_mean("longitude"),
        weighted_mean("latitude"),
        _method_column(Method.CENTROID),
    )


def locate_on_grid(
    events: DataFrame,
    stations: DataFrame,
    *group_cols: str,
    shift: OriginShift = OriginShift.SUM,
    model: SearchModel = SearchModel(),
    searched_only: bool = False,
    each_row: bool = False,
) -> DataFrame:
    """Method 2: return the grid node around the catalog epicentre that best fits the P arrivals.

    Rows with the same event id and ``group_cols`` are located together, or independently if
    ``each_row`` is set. Events with too few or incomplete picks default to the grid's south-west
    corner, or are dropped if ``searched_only`` is set.
    """
    pooled = pool_picks(events, stations, *group_cols, each_row=each_row)
    if searched_only:
        pooled = pooled.filter(col("status") == "searched")
    search_input = pooled.select(
        *group_cols, "event_id", "longitude", "latitude", "picks"
    )
    position = geo.shift_epicentre(f"{shift}_x", f"{shift}_y")
    return search_grid(search_input, shift, model=model).select(
        *group_cols, "event_id", *position, _method_column(Method.GRID)
    )


def _method_column(method: Method) -> Column:
    return lit(int(method)).alias("method")
