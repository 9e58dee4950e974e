"""Station network coverage metrics: azimuthal gaps, detection rates and redundancy."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    atan2,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_if,
    degrees,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    radians,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tremorline.functions import geo
from tremorline.functions.columns import all_not_null
from tremorline.functions.numbers import null_if_zero
from tremorline.operators.gram import gram_matrix
from tremorline.operators.joins import join_lookup
from tremorline.operators.network import recording_station_codes
from tremorline.operators.picks import (
    attach_positions,
    station_positions,
    with_station_offsets,
)
from tremorline.runtime import checkpointed


def station_azimuths(quakes: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each epicentre with its sorted station ``azimuths`` and ``nearest`` recording station."""
    event_stations = quakes.filter(all_not_null("longitude", "latitude")).select(
        "event_id",
        "longitude",
        "latitude",
        explode(recording_station_codes()).alias("station"),
    )
    with_offsets = with_station_offsets(attach_positions(event_stations, stations))
    return with_offsets.groupBy("event_id", "longitude", "latitude").agg(
        sort_array(collect_list(degrees(atan2("x", "y")))).alias("azimuths"),
        F.min(struct("distance_km", "station")).alias("nearest"),
    )


def azimuthal_gaps(quakes: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute each quake's largest azimuthal gap and nearest recording station."""

    def gap_to_next(azimuth: Column, index: Column) -> Column:
        return coalesce(get("azimuths", index + 1), get("azimuths", 0) + 360) - azimuth

    return station_azimuths(quakes, stations).select(
        "event_id",
        size("azimuths").alias("n_stations"),
        array_max(transform("azimuths", gap_to_next)).alias("gap_degrees"),
        col("nearest.distance_km").alias("nearest_km"),
        col("nearest.station").alias("nearest_station"),
    )


def detection_rates(
    quakes: DataFrame, stations: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Count the quakes within ``radius_km`` of each station and compute the fraction it recorded.

    Stations without a position are excluded. Each station is replicated to its own grid cell and
    the eight neighbouring cells, each at least one radius wide, so a quake only needs to be joined
    to the stations in its own cell.
    """
    band_height = radius_km / geo.KM_PER_DEGREE * 1.001

    def grid_column_index(longitude_col: str) -> Column:
        edge_latitudes = (
            F.abs(col("band") + offset) * band_height for offset in (0, 1)
        )
        min_cos_latitude = cos(
            least(radians(greatest(*edge_latitudes)), lit(math.pi / 2))
        )
        return floor(col(longitude_col) * min_cos_latitude / band_height)

    def explode_with_neighbours(index: Column) -> Column:
        return explode(sequence(index - 1, index + 1))

    positions = checkpointed(station_positions(stations))
    station_cells = positions.withColumn(
        "band", explode_with_neighbours(floor(col("station_latitude") / band_height))
    ).withColumn(
        "column", explode_with_neighbours(grid_column_index("station_longitude"))
    )
    header_columns = ("event_id", "longitude", "latitude", "magnitude")
    epicentres = (
        quakes.filter(all_not_null("longitude", "latitude"))
        .select(*header_columns, col("observations.station").alias("codes"))
        .withColumn("band", floor(col("latitude") / band_height))
        .withColumn("column", grid_column_index("longitude"))
    )
    is_recorded = coalesce(array_contains("codes", col("station")), lit(False))
    counts = (
        with_station_offsets(join_lookup(epicentres, station_cells, ["band", "column"]))
        .filter(col("distance_km") <= radius_km)
        .withColumn("recorded", is_recorded)
        .groupBy("station")
        .agg(
            count("*").alias("n_near"),
            count_if("recorded").alias("n_recorded"),
            F.max(when(~col("recorded"), null_if_zero("magnitude"))).alias(
                "largest_missed"
            ),
        )
    )
    return (
        positions.join(counts, "station", "left")
        .withColumn("rate", col("n_recorded") / col("n_near"))
        .fillna(0, ["n_near", "n_recorded"])
        .select(
            col("station").alias("sta"),
            "n_near",
            "n_recorded",
            "rate",
            "largest_missed",
        )
    )


def rank_station_partners(quakes: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each station's ``top_n`` partners by ``overlap``, the Jaccard index of their events."""
    entries = transform(
        recording_station_codes(),
        lambda code: struct(code.alias("key"), lit(1.0).alias("value")),
    )
    cooccurrences = checkpointed(
        gram_matrix(quakes.select(entries.alias("entries"))).select(
            col("key").alias("station"),
            col("other_key").alias("partner"),
            col("total").cast("bigint").alias("n_shared"),
        )
    )
    is_self_pair = col("station") == col("partner")
    totals = cooccurrences.filter(is_self_pair).select("station", "n_shared")
    pairs = join_lookup(
        cooccurrences.filter(~is_self_pair),
        totals.toDF("station", "n_station"),
        "station",
        spread_by="partner",
    )
    pairs = join_lookup(
        pairs, totals.toDF("partner", "n_partner"), "partner", spread_by="station"
    )
    n_union = col("n_station") + col("n_partner") - col("n_shared")
    rank_window = Window.partitionBy("station").orderBy(desc("overlap"), "partner")
    return (
        pairs.withColumn("overlap", col("n_shared") / n_union)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("station", "place", "partner", "n_shared", "overlap")
    )
