"""Data quality checks and maintenance for the reviewed catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_size,
    arrays_zip,
    col,
    concat,
    count,
    explode_outer,
    least,
    lit,
    when,
)

from tremorline.functions.columns import all_not_null, length_or_zero
from tremorline.functions.numbers import finite
from tremorline.operators.keyed import latest_per_key
from tremorline.operators.network import recording_station_codes
from tremorline.operators.picks import ORIGIN
from tremorline.schemas import EVENT_COLUMNS

QUARRY_BLAST = "X"
# Sort key for an event's pick files; the greatest value is the latest version.
VERSION_ORDER = ("modified_at", "file_path")


def filter_natural_epicentres(quakes: DataFrame) -> DataFrame:
    """Keep the quakes that have both coordinates and are not labelled as quarry blasts."""
    is_blast = col("event_type").eqNullSafe(QUARRY_BLAST)
    return quakes.filter(all_not_null("longitude", "latitude") & ~is_blast)


def audit_catalog(quakes: DataFrame) -> DataFrame:
    """Return one row per quake and ``issue`` in its header or picks. Requires no shuffle."""
    key_fields = ("station", "channel", "phase")
    pick_keys = arrays_zip(
        *(col(f"observations.{name}").alias(name) for name in key_fields)
    )
    prepared = quakes.select(
        "event_id",
        *ORIGIN,
        "n_sta",
        "n_phase",
        length_or_zero("observations.station").alias("n_picks"),
        length_or_zero(recording_station_codes()).alias("n_codes"),
        F.filter(
            "observations.arrival_time", lambda time: finite(time).isNotNull()
        ).alias("times"),
        F.filter(
            pick_keys, lambda key: concat(key.station, key.phase).isNotNull()
        ).alias("named"),
    )
    complete_keys = F.filter("named", lambda key: key.channel.isNotNull())
    checks = {
        "no_origin": ~all_not_null(*ORIGIN),
        "no_picks": col("n_picks") == 0,
        "station_count": col("n_sta") != col("n_codes"),
        "phase_count": col("n_phase") != col("n_picks"),
        "incomplete_pick": least(array_size("named"), array_size("times"))
        < col("n_picks"),
        "early_arrival": array_min("times") < col("ref_time"),
        "repeated_pick": array_size(array_distinct(complete_keys))
        < array_size(complete_keys),
    }
    issues = array(*(when(condition, issue) for issue, condition in checks.items()))
    exploded = prepared.select("event_id", "n_picks", issues.alias("issues")).select(
        "event_id", explode_outer("issues").alias("issue"), "n_picks"
    )
    return exploded.filter(col("issue").isNotNull())


def get_latest_versions(decoded_events: DataFrame) -> DataFrame:
    """Return each event's most recently modified pick file, breaking ties by greatest path."""
    return latest_per_key(decoded_events, ["event_id"], VERSION_ORDER)


def to_catalog_rows(decoded_events: DataFrame) -> DataFrame:
    """Project decoded pick files to the catalog schema, using ``modified_at`` as ``loaded_at``."""
    return decoded_events.select(*EVENT_COLUMNS, col("modified_at").alias("loaded_at"))


def upsert_newer(catalog: DataFrame, delivered: DataFrame) -> DataFrame:
    """Insert new events and update those with a strictly newer version. Adds ``action``."""
    combined = catalog.withColumn("stored", lit(True)).unionByName(
        delivered.withColumn("stored", lit(False))
    )
    merged = latest_per_key(
        combined, ["event_id"], ["loaded_at", "stored"], count("*").alias("n")
    )
    action = (
        when(col("stored"), "kept").when(col("n") > 1, "updated").otherwise("inserted")
    )
    return merged.select(*catalog.columns, action.alias("action"))
