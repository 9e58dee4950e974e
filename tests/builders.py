"""Builders for test input rows. All stations, events and files are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ORIGIN_TIME = 327511920.0
START = datetime(2001, 3, 1, tzinfo=UTC)

HEADER = "AF198005181532 11.43 46N1244 122W1129  1.51* 5.7  3/004"
PICK_LINES = (
    ".AAA.EHZ (P P U 13.20 0 0.02 -0.05) (P S _ 14.90 2 _ _) (D 45.0)",
    ".BBB.EHZ (P P D 15.05 1 0.05 0.11)",
    ".CCC.BHZ.UW (P P _ 61.75 3 0.20 _)",
)

STATIONS = [
    ("AAA", -122.25, 46.25, 0.0),
    ("BBB", -121.75, 46.25, 0.0),
    ("CCC", -121.75, 45.75, 0.0),
    ("DDD", -122.25, 45.75, 0.0),
    ("EEE", -121.0, 47.0, 0.0),
    ("NLA", -122.5, None, 0.0),
    ("NLO", None, 46.5, 0.0),
]

# P travel times to the four corner stations from 3 km east and 4 km south of (-122, 46).
BASE_PICKS = [
    ("AAA", "P", 6.47),
    ("BBB", "P", 5.95),
    ("CCC", "P", 4.80),
    ("DDD", "P", 5.43),
]


def arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing keys become null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def frame(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Build a DataFrame from tuples or dicts via :func:`arrow_table`."""
    return spark.createDataFrame(arrow_table(rows, schema), StructType.fromDDL(schema))


def to_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def index_by_key(df: DataFrame, key: str = "event_id") -> dict:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def write_files(output_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def make_pickfile(
    event_id: object = 10123456, header: str = HEADER, lines=PICK_LINES
) -> str:
    return "\n".join(
        [header, "E ignored", *lines, "", "C a comment", f"C EVENT ID {event_id}", ""]
    )


def document(event_id: object, picks=BASE_PICKS, **changes: object) -> str:
    """Build an event's archive line at (-122, 46) from ``(station, phase, travel time)`` picks."""
    observations = [
        {
            "Station": station,
            "Type": "Phase",
            "Phase": phase,
            "Arrival_time": (
                str(ORIGIN_TIME + time) if isinstance(time, float) else time
            ),
        }
        for station, phase, time in picks
    ]
    header = {
        "Type": " ",
        "RefTime": str(ORIGIN_TIME),
        "Latitude": 46.0,
        "Longitude": -122.0,
    }
    return json.dumps(
        {"Event_id": event_id, **header, "Observations": observations, **changes}
    )


def make_observation(
    station: str | None, phase: str | None, time: float | None, **changes
) -> dict:
    defaults = {
        "channel": "EHZ",
        "obs_type": "Phase",
        "first_motion": "_",
        "uncertainty": 0.1,
    }
    return {
        "station": station,
        "phase": phase,
        "arrival_time": time,
        **defaults,
        **changes,
    }


def quake(event_id: int, picks=BASE_PICKS, **changes: object) -> dict:
    """Build a catalog row at (-122, 46) from ``(station, phase, travel time)`` picks."""
    row = {
        "event_id": event_id,
        "event_type": " ",
        "ref_time": ORIGIN_TIME,
        "latitude": 46.0,
        "longitude": -122.0,
        "depth": 5.0,
        "magnitude": 1.5,
        "loaded_at": START,
    } | changes
    origin_time = row["ref_time"] or 0.0
    return {
        "observations": [make_observation(s, p, origin_time + t) for s, p, t in picks]
    } | row


def make_message(
    pick_id: int, event_id, station, arrival_s, delay_s=2.0, **changes: object
) -> dict:
    """Build a pick feed row that arrives ``arrival_s`` seconds after :data:`START`."""
    arrived_at = START + timedelta(seconds=arrival_s)
    return {
        "pick_id": pick_id,
        "event_id": event_id,
        "station": station,
        "phase": "P",
        "arrived_at": arrived_at,
        "received_at": arrived_at + timedelta(seconds=delay_s),
    } | changes


def offset_to_lon_lat(east_km: float, north_km: float) -> tuple[float, float]:
    """Return the longitude and latitude at an offset from (-122, 46)."""
    return -122 + east_km / (111.1 * math.cos(math.radians(46))), 46 + north_km / 111.1


def distance_matrix(longitude, latitude) -> np.ndarray:
    """Return pairwise haversine distances in km."""
    lon = np.radians(longitude)
    lat = np.radians(latitude)
    lon_term = (
        np.cos(lat) * np.cos(lat[:, None]) * np.sin((lon - lon[:, None]) / 2) ** 2
    )
    half_chord = np.sqrt(np.sin((lat - lat[:, None]) / 2) ** 2 + lon_term)
    return 111.1 * np.degrees(2 * np.arcsin(np.minimum(half_chord, 1)))
