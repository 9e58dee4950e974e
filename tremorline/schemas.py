"""Schema definitions for the tables that the library reads and writes."""

OBSERVATION_SCHEMA = (
    "station string, channel string, obs_type string, phase string, first_motion string, "
    "arrival_time double, pick_quality int, uncertainty double, residual double"
)

EVENT = (
    "event_id bigint, event_type string, ref_time double, latitude double, longitude double, "
    "depth double, magnitude double, n_sta int, n_phase int, "
    f"observations array<struct<{OBSERVATION_SCHEMA}>>"
)
EVENT_HEADER_COLUMNS = (
    "event_id",
    "event_type",
    "ref_time",
    "latitude",
    "longitude",
    "depth",
    "magnitude",
    "n_sta",
    "n_phase",
)
EVENT_COLUMNS = (*EVENT_HEADER_COLUMNS, "observations")

STATION_SCHEMA = "sta string, station_longitude double, station_latitude double, station_depth double"
STATION_POSITION_COLUMNS = ("station_longitude", "station_latitude")
STATION_COLUMNS = ("sta", *STATION_POSITION_COLUMNS, "station_depth")

LOCATION_SCHEMA = "event_id bigint, longitude double, latitude double, method int"
LOCATION_COLUMNS = ("event_id", "longitude", "latitude", "method")

PICKFILE_SCHEMA = "file_path string, file_text string, modified_at timestamp"
EVENT_DOCUMENT_SCHEMA = "file_path string, json_text string"
ARCHIVE_LINE_SCHEMA = "archive_month int, json_line string"
STATION_LINE_SCHEMA = "file_path string, line_no int, csv_line string"
QUAKE_SCHEMA = f"{EVENT}, loaded_at timestamp"
FEED_PICK_SCHEMA = (
    "pick_id bigint, event_id bigint, station string, channel string, phase string, "
    "first_motion string, arrived_at timestamp, pick_quality int, uncertainty double, "
    "received_at timestamp"
)
