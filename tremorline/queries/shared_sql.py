"""Shared common table expressions (CTEs) and helpers for the DuckDB reference SQL.

The SQL favours readability over performance, using all-pairs comparisons and exhaustive grid
searches.
"""

_NUMBER_PATTERN = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_double(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or yields null if it is invalid."""
    cast_expr = finite_or_null(f"TRY_CAST({expr} AS DOUBLE)")
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN {cast_expr} END"
    )


def parse_bigint(expr: str) -> str:
    """Return SQL that parses a string as a 64-bit integer, or yields null if it is invalid."""
    pattern = r"[ \t]*[+-]?[0-9]+[ \t]*"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS BIGINT) END"


def haversine_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between the epicentres of two table aliases."""
    return f"""111.1e0 * degrees(2 * asin(sqrt(least(1,
        pow(sin(radians({left}.latitude - {right}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
          * pow(sin(radians({left}.longitude - {right}.longitude) / 2), 2)))))"""


def documents(table: str, json_col: str) -> str:
    """Build the ``documents`` CTE, which parses JSON events and drops rows without a valid ID."""
    return f"""
documents AS (
    SELECT * EXCLUDE (doc), doc ->> 'Type' AS event_type,
           {parse_double("(doc ->> 'RefTime')")} AS ref_time,
           {parse_double("(doc ->> 'Latitude')")} AS latitude,
           {parse_double("(doc ->> 'Longitude')")} AS longitude,
           {parse_double("(doc ->> 'Depth')")} AS depth,
           {parse_double("(doc ->> 'Magnitude')")} AS magnitude,
           CASE WHEN json_type(doc, '$.Observations') = 'ARRAY' THEN list_transform(
               json_extract(doc, '$.Observations[*]'),
               lambda o: struct_pack(
                   station := (o ->> 'Station'), phase := (o ->> 'Phase'),
                   arrival_time := {parse_double("(o ->> 'Arrival_time')")})) END AS observations
    FROM (SELECT *, {parse_bigint("CAST(json_extract(doc, '$.Event_id') AS VARCHAR)")} AS event_id
          FROM (SELECT *, CASE WHEN json_valid({json_col}) THEN {json_col} ELSE 'null' END AS doc
                FROM {table}))
    WHERE event_id IS NOT NULL
)"""


ARCHIVE = documents("archive_lines", "json_line")

STATION_ROWS = f"""
station_rows AS (
    SELECT sta, {finite_or_null("station_longitude")} AS station_longitude,
           {finite_or_null("station_latitude")} AS station_latitude,
           {finite_or_null("station_depth")} AS station_depth
    FROM stations
)"""

STATION_POSITIONS = f"""{STATION_ROWS},
positions AS (
    SELECT sta AS station, avg(station_longitude) AS station_longitude,
           avg(station_latitude) AS station_latitude
    FROM station_rows
    WHERE sta IS NOT NULL AND station_longitude IS NOT NULL AND station_latitude IS NOT NULL
    GROUP BY sta
)"""

STORED_LOCATIONS = f"""
stored AS (
    SELECT event_id, {finite_or_null("longitude")} AS longitude, {finite_or_null("latitude")} AS latitude, method
    FROM stored_locations
)"""

# Joins each observation to all station rows with the same code. Requires the `documents` CTE.
PICK_STATION_PAIRS = f"""{STATION_ROWS},
pairs AS (
    SELECT * FROM (SELECT * EXCLUDE (observations), unnest(observations, recursive := true)
                   FROM documents)
    JOIN station_rows ON sta = station
),
centroids AS (
    SELECT event_id, avg(station_longitude) AS longitude, avg(station_latitude) AS latitude,
           1 AS method
    FROM pairs GROUP BY event_id
),
station_counts AS (
    SELECT * FROM station_rows
    JOIN (SELECT sta, count(DISTINCT event_id) AS n_events FROM pairs GROUP BY sta) USING (sta)
)"""

STATION_X = "111.1e0 * cos(radians(latitude)) * (station_longitude - longitude)"
STATION_Y = "111.1e0 * (station_latitude - latitude)"
NODE_LONGITUDE = "longitude + x / (111.1e0 * cos(radians(latitude)))"
NODE_LATITUDE = "latitude + y / 111.1e0"
NODE_DISTANCE = "sqrt((x - sx) * (x - sx) + (y - sy) * (y - sy))"
UNNEST_GRID_NODES = """unnest(list_transform(range(441),
    lambda i: struct_pack(x := (i % 21 - 10)::INT, y := (i // 21 - 10)::INT)), recursive := true)"""


def min_misfit_clause(
    keys: str, tolerance: str = "1e-6", order_by: str = "y, x"
) -> str:
    """Build a clause that selects the row with the minimum ``misfit`` in each group.

    Rows within ``tolerance`` of ``least_misfit`` count as ties, which are broken by ``order_by``.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by})"
    return f"WHERE misfit <= least_misfit + {tolerance} QUALIFY {rank_expr} = 1"


def archive_grid_search(keys: str = "event_id") -> str:
    """Build the grid search CTEs, which require the ``documents`` and ``pairs`` CTEs.

    ``located`` holds each group's best-fit node for both origin time shifts (sum and mean).
    """
    return f"""
origins AS (
    SELECT {keys}, ref_time, latitude, longitude FROM documents
    WHERE ref_time + latitude + longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY ref_time, latitude, longitude) = 1
),
pooled AS (
    SELECT {keys}, latitude, longitude, arrival_time - ref_time AS t,
           {STATION_X} AS sx, {STATION_Y} AS sy,
           coalesce(phase = 'P' AND station_latitude IS NOT NULL, false) AS usable
    FROM (SELECT * EXCLUDE (ref_time, latitude, longitude) FROM pairs
          WHERE ref_time + latitude + longitude IS NOT NULL)
    JOIN origins USING ({keys})
),
statuses AS (
    SELECT {keys}, latitude, longitude, count(*) FILTER (usable) AS n_usable,
           CASE WHEN n_usable < 2 THEN 'too_few'
                WHEN bool_or(usable AND t + sx IS NULL) THEN 'incomplete'
                ELSE 'searched' END AS status
    FROM pooled GROUP BY {keys}, latitude, longitude
),
node_residuals AS (
    SELECT {keys}, x, y, list(t - {NODE_DISTANCE} / 6) AS r
    FROM (SELECT *, {UNNEST_GRID_NODES} FROM pooled WHERE usable) GROUP BY {keys}, x, y
),
misfits AS (
    SELECT {keys}, shift, x, y,
           list_sum(list_transform(r, lambda v: (v - t0) * (v - t0))) AS misfit,
           min(misfit) OVER (PARTITION BY {keys}, shift) AS least_misfit
    FROM (SELECT *, unnest(['sum', 'mean']) AS shift, unnest([list_sum(r), list_avg(r)]) AS t0
          FROM node_residuals)
),
chosen AS (
    SELECT statuses.*, shift, x, y
    FROM statuses JOIN (SELECT * FROM misfits {min_misfit_clause(f"{keys}, shift")}) USING ({keys})
    WHERE status = 'searched'
    UNION ALL
    SELECT *, unnest(['sum', 'mean']), -10, -10 FROM statuses WHERE status <> 'searched'
),
located AS (
    SELECT * REPLACE ({NODE_LONGITUDE} AS longitude, {NODE_LATITUDE} AS latitude), 2 AS method
    FROM chosen
)"""


CATALOG = f"""
catalog AS (
    SELECT * REPLACE ({finite_or_null("ref_time")} AS ref_time, {finite_or_null("latitude")} AS latitude,
                      {finite_or_null("longitude")} AS longitude, {finite_or_null("depth")} AS depth,
                      {finite_or_null("magnitude")} AS magnitude)
    FROM quakes
),
observed AS (
    SELECT * REPLACE ({finite_or_null("arrival_time")} AS arrival_time,
                      {finite_or_null("uncertainty")} AS uncertainty)
    FROM (SELECT * EXCLUDE (observations), generate_subscripts(observations, 1)::INT AS pick_no,
                 unnest(observations, recursive := true)
          FROM catalog)
),
recorded AS (SELECT DISTINCT event_id, station FROM observed WHERE station IS NOT NULL),
epicentres AS (
    SELECT * EXCLUDE (observations) FROM catalog
    WHERE latitude + longitude IS NOT NULL AND event_type IS DISTINCT FROM 'X'
)"""

# P and S picks with an arrival time and station coordinates, for events with a complete origin.
TIMED_PICKS = f"""{CATALOG}, {STATION_POSITIONS},
timed AS (
    SELECT *, arrival_time - ref_time AS t, {STATION_X} AS sx, {STATION_Y} AS sy,
           sqrt(sx * sx + sy * sy) AS d, CASE phase WHEN 'P' THEN 6e0 ELSE 3.5e0 END AS v
    FROM observed JOIN positions USING (station)
    WHERE phase IN ('P', 'S') AND arrival_time + ref_time + latitude + longitude IS NOT NULL
)"""
