"""Station usage statistics, plus audits and corrections of the station list."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    size,
    translate,
    trim,
    try_divide,
    when,
)

from tremorline.functions.columns import all_not_null
from tremorline.operators.joins import join_lookup
from tremorline.operators.keyed import latest_per_key, replace_by_key
from tremorline.operators.picks import unnest_picks
from tremorline.runtime import checkpointed
from tremorline.schemas import STATION_COLUMNS, STATION_POSITION_COLUMNS

# Map padding around the outermost stations, in degrees.
LONGITUDE_MARGIN = 0.6
LATITUDE_MARGIN = 0.5


def recording_station_codes() -> Column:
    """Return the distinct non-null station codes in an event's observations."""
    return array_distinct(array_compact("observations.station"))


def count_station_events(events: DataFrame) -> DataFrame:
    """Count distinct event ids per station code ``sta`` as ``n_events``."""
    codes = events.select("event_id", explode(recording_station_codes()).alias("sta"))
    return codes.groupBy("sta").agg(count_distinct("event_id").alias("n_events"))


def station_usage(
    events: DataFrame, stations: DataFrame, include_unused: bool = False
) -> DataFrame:
    """Add ``n_events`` to station rows, dropping unused ones unless ``include_unused`` is set."""
    usage = stations.join(
        count_station_events(events), "sta", "left" if include_unused else "inner"
    )
    return usage.fillna(0, ["n_events"]) if include_unused else usage


def filter_used_stations(events: DataFrame, stations: DataFrame) -> DataFrame:
    """Return station rows with at least one observation.

    Cheaper than :func:`station_usage` because only the events' station codes are shuffled.
    """
    codes = events.select(explode("observations.station").alias("sta")).distinct()
    return stations.join(codes, "sta", "left_semi")


def rank_stations(usage: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the ``most`` and ``least`` used :func:`station_usage` rows by one-based ``place``."""
    is_most_used = col("ranking") == "most"
    rank_window = Window.partitionBy("ranking").orderBy(
        when(is_most_used, -col("n_events")).otherwise(col("n_events")),
        when(is_most_used, col("sta")),
        desc("sta"),
        *(asc_nulls_last(name) for name in STATION_COLUMNS[1:]),
    )
    return (
        usage.withColumn("ranking", explode(lit(["most", "least"])))
        .select(
            "ranking", row_number().over(rank_window).alias("place"), *usage.columns
        )
        .filter(col("place") <= top_n)
    )


def network_extent(stations: DataFrame) -> DataFrame:
    """Return one row with the stations' centroid and padded bounding box."""
    return stations.agg(
        avg("station_longitude").alias("center_longitude"),
        avg("station_latitude").alias("center_latitude"),
        (F.min("station_longitude") - LONGITUDE_MARGIN).alias("west"),
        (F.max("station_longitude") + LONGITUDE_MARGIN).alias("east"),
        (F.min("station_latitude") - LATITUDE_MARGIN).alias("south"),
        (F.max("station_latitude") + LATITUDE_MARGIN).alias("north"),
    )


def audit_stations(quakes: DataFrame, stations: DataFrame) -> DataFrame:
    """Report a data quality status for each station code in the station list or the catalog.

    Relocation silently drops picks at ``unlisted`` codes and duplicates those at ``repeated`` or
    ``conflict`` codes. ``likely_code`` suggests a listed code that differs only in case or padding.
    """
    station_counts = (
        stations.filter(all_not_null("sta"))
        .groupBy("sta")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(*STATION_POSITION_COLUMNS).alias("n_positions"),
        )
    )
    # Event ids are unique, so counting each code's first pick per row counts distinct events.
    codes = quakes.select(col("observations.station").alias("codes"))
    picks = codes.select("codes", posexplode("codes").alias("index", "sta"))
    is_first = array_position("codes", col("sta")) == col("index") + 1
    pick_counts = (
        picks.filter(all_not_null("sta"))
        .groupBy("sta")
        .agg(count("*").alias("n_picks"), count_if(is_first).alias("n_events"))
    )
    count_cols = ["n_rows", "n_positions", "n_picks", "n_events"]
    n_rows, n_positions, n_picks, _ = map(col, count_cols)
    status = (
        when(n_rows == 0, "unlisted")
        .when(n_positions == 0, "no_position")
        .when(n_positions > 1, "conflict")
        .when(n_rows > 1, "repeated")
        .when(n_picks == 0, "unused")
        .otherwise("ok")
    )
    normalized_code_window = Window.partitionBy(
        translate(trim("sta"), ascii_lowercase, ascii_uppercase)
    )
    likely_code = when(
        n_rows == 0, F.min(when(n_rows > 0, col("sta"))).over(normalized_code_window)
    )
    return (
        station_counts.join(pick_counts, "sta", "full")
        .fillna(0, count_cols)
        .select(
            "sta", status.alias("status"), *count_cols, likely_code.alias("likely_code")
        )
    )


def latest_corrections(parsed_lines: DataFrame) -> DataFrame:
    """Return the latest valid station row for each code in the correction files."""
    order_by = ("file_path", "line_no")
    valid_lines = parsed_lines.filter("valid").select(*STATION_COLUMNS, *order_by)
    return latest_per_key(valid_lines, ["sta"], order_by).drop(*order_by)


def apply_corrections(stations: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert :func:`latest_corrections` into the station list, adding each row's ``action``."""
    return replace_by_key(stations, corrections, ["sta"])


def compare_corrected_centroids(
    quakes: DataFrame, stations: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return old and new centroids for quakes recorded at a station changed by a correction."""
    axes = ("longitude", "latitude")
    old_totals = stations.groupBy("sta").agg(
        count("*").alias("n_rows"),
        *(F.sum(f"station_{axis}").alias(f"old_{axis}") for axis in axes),
        *(count(f"station_{axis}").alias(f"n_old_{axis}") for axis in axes),
    )
    has_correction = col("station_longitude").isNotNull()
    is_unchanged = col("n_rows").eqNullSafe(1)
    new_total_exprs = {}
    for axis in axes:
        new = col(f"station_{axis}")
        old = col(f"old_{axis}")
        is_unchanged &= new.eqNullSafe(old)
        new_total_exprs[f"new_{axis}"] = coalesce(new, old)
        new_total_exprs[f"n_new_{axis}"] = when(has_correction, 1).otherwise(
            col(f"n_old_{axis}")
        )
    station_lookup = checkpointed(
        old_totals.join(corrections, "sta", "full")
        .withColumns({**new_total_exprs, "changed": has_correction & ~is_unchanged})
        .withColumnRenamed("sta", "station")
    )
    coord_cols = [f"{version}_{axis}" for version in ("old", "new") for axis in axes]
    return (
        join_lookup(unnest_picks(quakes, "station"), station_lookup, "station")
        .groupBy("event_id")
        .agg(
            size(collect_set(when(col("changed"), col("station")))).alias("n_changed"),
            *(
                try_divide(F.sum(name), F.sum(f"n_{name}")).alias(name)
                for name in coord_cols
            ),
        )
        .filter(col("n_changed") > 0)
    )
