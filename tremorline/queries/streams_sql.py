"""DuckDB SQL equivalents of the queries in :mod:`tremorline.queries.streams`."""

from tremorline.queries.feed_sql import CURRENT_PICKS
from tremorline.queries.pickfiles_sql import DECODED_PICKFILES
from tremorline.queries.shared_sql import (
    CATALOG,
    PICK_STATION_PAIRS,
    STATION_POSITIONS,
    archive_grid_search,
    documents,
)

_MESSAGES = """
messages AS (
    SELECT DISTINCT *, epoch_us(arrived_at) AS arrived_us, epoch_us(received_at) AS received_us,
           (received_us - arrived_us) / 1e6 AS delay
    FROM pick_feed
)"""

STREAM_PICKFILE_INGEST = f"""
WITH {DECODED_PICKFILES}
SELECT event_id, file_path, make_timestamp(epoch_us(modified_at)) AS modified_at, latitude,
       longitude, magnitude, coalesce(n_packets, 0) AS n_picks
FROM newest
"""

STREAM_ARCHIVE_RELOCATION = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS line_no FROM archive_lines),
{documents("numbered", "json_line")}, {PICK_STATION_PAIRS}, {archive_grid_search("line_no, archive_month, event_id")}
SELECT archive_month, event_id, longitude, latitude, method FROM located WHERE shift = 'sum'
"""

STREAM_PICK_UPSERT = f"""
WITH {CURRENT_PICKS}
SELECT event_id, station, phase, pick_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       pick_quality, make_timestamp(epoch_us(received_at)) AS received_at
FROM current_picks
"""

STREAM_STATION_ACTIVITY = f"""
WITH {_MESSAGES}
SELECT station, make_timestamp(received_us)::DATE AS received_on, count(*) AS n_picks,
       count(*) - count(event_id) AS n_unassigned, count(*) FILTER (delay > 60) AS n_late,
       max(delay) AS max_delay_s
FROM messages WHERE station IS NOT NULL GROUP BY station, received_on
"""

STREAM_EVENT_CENTROID = f"""
WITH {_MESSAGES}, {STATION_POSITIONS},
running AS (
    SELECT event_id, received_us, pick_id, count(DISTINCT station) OVER so_far AS n_codes,
           avg(station_longitude) OVER so_far AS alert_longitude,
           avg(station_latitude) OVER so_far AS alert_latitude, count(*) OVER whole AS n_picks,
           avg(station_longitude) OVER whole AS longitude,
           avg(station_latitude) OVER whole AS latitude
    FROM messages JOIN positions USING (station) WHERE event_id IS NOT NULL
    WINDOW whole AS (PARTITION BY event_id),
           so_far AS (PARTITION BY event_id ORDER BY received_us, pick_id)
)
SELECT event_id, make_timestamp(received_us) AS alert_at, alert_longitude, alert_latitude, n_picks,
       longitude, latitude
FROM running WHERE n_codes = 4
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_us, pick_id) = 1
"""

STREAM_PICK_ORIGIN_JOIN = f"""
WITH {_MESSAGES}, {CATALOG}
SELECT pick_id, m.event_id, station, q.event_id IS NOT NULL AS matched, magnitude,
       round((arrived_us / 1e6 - ref_time) * 1000)::BIGINT AS travel_ms
FROM messages m LEFT JOIN catalog q ON q.event_id = m.event_id
    AND epoch_us(loaded_at) - received_us BETWEEN -3600000000 AND 86400000000
WHERE m.event_id IS NOT NULL
"""

STREAM_NETWORK_TRIGGERS = f"""
WITH {_MESSAGES}, {STATION_POSITIONS}
SELECT floor(station_longitude)::INT AS cell_x, floor(station_latitude)::INT AS cell_y,
       make_timestamp((floor(arrived_us / 1e7)::BIGINT - back) * 10000000) AS window_start,
       count(DISTINCT station)::INT AS n_stations, make_timestamp(min(arrived_us)) AS first_arrival
FROM (SELECT *, unnest([0, 1]) AS back FROM messages) JOIN positions USING (station)
WHERE phase = 'P' AND delay BETWEEN 0 AND 60
GROUP BY cell_x, cell_y, window_start HAVING n_stations >= 4
"""

STREAM_SWARMS = f"""
WITH {CATALOG},
spaced AS (
    SELECT event_id, floor(longitude * 5)::INT AS cell_x, floor(latitude * 5)::INT AS cell_y,
           magnitude, round(ref_time * 1000)::BIGINT AS ms,
           ms - lag(ms) OVER (PARTITION BY cell_x, cell_y ORDER BY ms, event_id) AS quiet
    FROM epicentres WHERE ref_time IS NOT NULL
)
SELECT cell_x, cell_y, make_timestamp(min(ms) * 1000) AS started_at,
       make_timestamp(max(ms) * 1000) AS ended_at, count(*) AS n_events,
       max(nullif(magnitude, 0)) AS max_magnitude
FROM (SELECT *, count(*) FILTER (quiet >= 86400000)
                    OVER (PARTITION BY cell_x, cell_y ORDER BY ms, event_id) AS run
      FROM spaced)
GROUP BY cell_x, cell_y, run HAVING count(*) >= 5
"""
