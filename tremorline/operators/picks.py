"""Flatten nested events into picks, join station coordinates, and regroup picks by event."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    flatten,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from tremorline.functions import geo
from tremorline.functions.columns import all_not_null, evaluate_once
from tremorline.functions.numbers import finite
from tremorline.operators.joins import fits_broadcast, inline_lookup, join_lookup
from tremorline.runtime import checkpointed
from tremorline.schemas import STATION_POSITION_COLUMNS

ORIGIN = ("ref_time", "latitude", "longitude")

# Per-pick columns passed to a location function.
LOCATOR_COLUMNS = (
    "event_id",
    "latitude",
    "longitude",
    "station_latitude",
    "station_longitude",
    "sta",
    "event_type",
    "phase",
    "ref_time",
    "arrival_time",
)

# Source document fields for the locator columns.
LOCATOR_HEADER = ("event_type", *ORIGIN)
LOCATOR_PICKS = ("station", "phase", "arrival_time")

_NUMERIC_FIELDS = ("arrival_time", "uncertainty", "residual")


def prune_pick_fields(events: DataFrame, *fields: str) -> DataFrame:
    """Prune ``observations`` to the given fields so that a Parquet scan skips the rest.

    Catalyst applies nested schema pruning only to the simplest plans, and not through ``explode``.
    """
    pruned = arrays_zip(*(col(f"observations.{name}").alias(name) for name in fields))
    return events.withColumn("observations", pruned)


def unnest_picks(
    events: DataFrame, *fields: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per observation with the event columns, one-based ``pick_no`` and ``fields``.

    Events without observations are dropped unless ``keep_empty`` is set, in which case each yields
    one row with null pick columns.
    """
    header_cols = [name for name in events.columns if name != "observations"]
    # With a non-outer explode, Catalyst adds a size filter that would evaluate the array twice.
    exploded = prune_pick_fields(events, *fields).select(
        *header_cols, posexplode_outer("observations").alias("_index", "_pick")
    )
    if not keep_empty:
        exploded = exploded.filter(col("_index").isNotNull())
    pick_cols = (
        (finite if name in _NUMERIC_FIELDS else col)(f"_pick.{name}").alias(name)
        for name in fields
    )
    return exploded.select(
        *header_cols, (col("_index") + 1).alias("pick_no"), *pick_cols
    )


def build_locator_input(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Join picks to station rows on the exact station code and select :data:`LOCATOR_COLUMNS`."""
    picks = unnest_picks(events, *LOCATOR_PICKS).withColumnRenamed("station", "sta")
    return join_lookup(picks, stations, "sta").select(*LOCATOR_COLUMNS)


def attach_station_rows(
    picks: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each pick to every distinct position of its station, with the row count ``n_rows``.

    This is the same join as :func:`build_locator_input`, but duplicate station rows become a weight
    instead of duplicating picks.
    """
    stations, can_broadcast = _prepare_station_lookup(stations)
    return join_lookup(
        picks, station_rows(stations), "station", how, small=can_broadcast
    )


def station_rows(stations: DataFrame) -> DataFrame:
    """Return the distinct positions per ``station`` code, each with its row count ``n_rows``."""
    grouped = stations.groupBy(col("sta").alias("station"), *STATION_POSITION_COLUMNS)
    return grouped.agg(count("*").alias("n_rows"))


def pair_picks_with_sites(
    events: DataFrame, sites: DataFrame, *fields: str
) -> DataFrame:
    """Replace ``observations`` with ``pairs`` of ``pick`` and ``site``, matched on ``station``.

    Picks keep only ``fields``. Sites are matched with an inline lookup to avoid a shuffle. If
    ``sites`` is too large to inline, the picks are exploded, joined and regrouped instead.
    """
    pruned = prune_pick_fields(events, *fields)
    header_cols = pruned.drop("observations").columns
    if lookup_sites := inline_lookup(sites, "station"):

        def build_pairs(pick: Column) -> Column:
            return transform(
                lookup_sites(pick.station),
                lambda site: struct(pick.alias("pick"), site.alias("site")),
            )

        pairs = flatten(transform(coalesce("observations", array()), build_pairs))
        return evaluate_once(pruned, pairs=pairs).drop("observations")
    # Checkpoint the row ids: they are nondeterministic and could change if a task is recomputed.
    numbered = checkpointed(pruned.withColumn("_row", monotonically_increasing_id()))
    picks = numbered.select(
        "_row", *header_cols, explode_outer("observations").alias("pick")
    )
    site_lookup = sites.select("station", struct("*").alias("site"))
    joined = join_lookup(
        picks.select("*", "pick.station"),
        site_lookup,
        "station",
        "left",
        spread_by="_row",
    )
    pairs = collect_list(when(col("site").isNotNull(), struct("pick", "site")))
    return joined.groupBy("_row", *header_cols).agg(pairs.alias("pairs")).drop("_row")


def station_positions(stations: DataFrame) -> DataFrame:
    """Return the mean position per ``station`` code, ignoring rows with a null coordinate."""
    return (
        stations.filter(all_not_null("sta", *STATION_POSITION_COLUMNS))
        .groupBy(col("sta").alias("station"))
        .agg(*(avg(name).alias(name) for name in STATION_POSITION_COLUMNS))
    )


def attach_positions(
    picks: DataFrame,
    stations: DataFrame,
    how: str = "inner",
    spread_by: str = "event_id",
) -> DataFrame:
    """Join each pick to its station's mean position, so that no pick is duplicated."""
    stations, can_broadcast = _prepare_station_lookup(stations)
    positions = station_positions(stations)
    return join_lookup(
        picks, positions, "station", how, spread_by=spread_by, small=can_broadcast
    )


def with_station_offsets(picks: DataFrame) -> DataFrame:
    """Add the station's planar ``x`` and ``y`` offsets and ``distance_km`` from the epicentre."""
    x, y = geo.offset_km(col("station_longitude"), col("station_latitude"))
    offsets = picks.withColumns({"x": x, "y": y})
    return offsets.withColumn("distance_km", geo.vector_norm(col("x"), col("y")))


def timed_picks(
    quakes: DataFrame, stations: DataFrame, phases: Sequence[str] = ("P",), *fields: str
) -> DataFrame:
    """Return the catalog picks whose travel time can be modelled.

    A pick needs a complete event origin, a phase in ``phases``, an arrival time and a station with
    known coordinates. Adds the station offsets and ``travel_time``. Picks are not deduplicated.
    """
    picks = unnest_picks(
        quakes.filter(all_not_null(*ORIGIN)),
        "station",
        "phase",
        "arrival_time",
        *fields,
    ).filter(col("phase").isin(*phases) & col("arrival_time").isNotNull())
    with_offsets = with_station_offsets(attach_positions(picks, stations))
    return with_offsets.withColumn("travel_time", col("arrival_time") - col("ref_time"))


def catalog_residual() -> Column:
    """Return observed minus modelled travel time of :func:`timed_picks` at the catalog position."""
    return col("travel_time") - col("distance_km") / geo.wave_speed(col("phase"))


def gather_picks(
    quakes: DataFrame,
    positions: DataFrame,
    min_stations: int,
    phases: Sequence[str] = ("P",),
    fields: Sequence[str] = (),
    **derived: Callable[[Column], Column],
) -> DataFrame:
    """Return nested :func:`timed_picks` for quakes with ``min_stations`` or more distinct stations.

    ``positions`` is the output of :func:`station_positions`, optionally with extra columns. Each
    element of ``picks`` has ``x``, ``y``, ``travel_time`` and one field per ``derived`` function.
    These functions take a struct of ``pick`` and ``site``; list any extra pick fields they read in
    ``fields``.
    """

    def is_timed_pick(pair: Column) -> Column:
        return (
            pair.pick.phase.isin(*phases) & finite(pair.pick.arrival_time).isNotNull()
        )

    def build_pick_struct(pair: Column) -> Column:
        x, y = geo.offset_km(*(pair.site[axis] for axis in STATION_POSITION_COLUMNS))
        values = {
            "x": x,
            "y": y,
            "travel_time": pair.pick.arrival_time - col("ref_time"),
        }
        values |= {name: derive(pair) for name, derive in derived.items()}
        return struct(*(value.alias(name) for name, value in values.items()))

    located_quakes = quakes.filter(all_not_null(*ORIGIN)).select(
        "event_id", *ORIGIN, "observations"
    )
    paired = pair_picks_with_sites(located_quakes, positions, *LOCATOR_PICKS, *fields)
    events = evaluate_once(
        paired.withColumn("pairs", F.filter("pairs", is_timed_pick)),
        n_stations=size(array_distinct("pairs.pick.station")),
        picks=transform("pairs", build_pick_struct),
    )
    return events.filter(col("n_stations") >= min_stations).select(
        "event_id",
        "longitude",
        "latitude",
        "n_stations",
        "picks",
        size("picks").alias("n_picks"),
    )


def _prepare_station_lookup(stations: DataFrame) -> tuple[DataFrame, bool]:
    """Return the station table and whether it can be broadcast.

    A broadcastable table is coalesced to one partition so that grouping it needs no shuffle.
    """
    can_broadcast = fits_broadcast(stations)
    return stations.coalesce(1) if can_broadcast else stations, can_broadcast
