"""DuckDB reference SQL for :mod:`tremorline.queries.stations`."""

from tremorline.queries.shared_sql import (
    ARCHIVE,
    CATALOG,
    PICK_STATION_PAIRS,
    STATION_POSITIONS,
    STATION_ROWS,
    STATION_X,
    STATION_Y,
    parse_double,
)

_PARSED_STATIONS = rf"""
fields AS (
    SELECT file_path, line_no, list_transform(
        regexp_extract_all(csv_line || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')) AS f
    FROM station_lines WHERE trim(csv_line, ' ') <> ''
),
listed AS (
    SELECT file_path, line_no, f[1] AS sta, {parse_double("f[2]")} AS station_longitude,
           {parse_double("f[3]")} AS station_latitude, {parse_double("f[4]")} AS station_depth,
           coalesce(sta IS NOT NULL AND abs(station_longitude) <= 180
                    AND abs(station_latitude) <= 90, false) AS valid
    FROM fields
)"""

_MERGED_STATIONS = f"""{_PARSED_STATIONS}, {STATION_ROWS},
corrections AS (
    SELECT sta, station_longitude, station_latitude, station_depth FROM listed WHERE valid
    QUALIFY row_number() OVER (PARTITION BY sta ORDER BY file_path DESC, line_no DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS action FROM station_rows ANTI JOIN corrections USING (sta)
    UNION ALL SELECT *, 'updated' FROM corrections SEMI JOIN station_rows USING (sta)
    UNION ALL SELECT *, 'inserted' FROM corrections ANTI JOIN station_rows USING (sta)
)"""

STATION_CSV_SCAN = f"WITH {_PARSED_STATIONS} SELECT * FROM listed"

STATION_USAGE = f"WITH {ARCHIVE}, {PICK_STATION_PAIRS} SELECT * FROM station_counts"

STATION_RANKING = f"""
WITH {ARCHIVE}, {PICK_STATION_PAIRS}
SELECT 'most' AS ranking, (row_number() OVER (
    ORDER BY n_events DESC, sta, station_longitude, station_latitude, station_depth
))::INT AS place, *
FROM station_counts QUALIFY place <= 5
UNION ALL
SELECT 'least', (row_number() OVER (
    ORDER BY n_events, sta DESC, station_longitude, station_latitude, station_depth
))::INT AS place, *
FROM station_counts QUALIFY place <= 5
"""

STATION_AUDIT = f"""
WITH {CATALOG}, {STATION_ROWS},
codes AS (
    SELECT sta, coalesce(listings, 0) AS n_rows, coalesce(places, 0) AS n_positions,
           coalesce(picks, 0) AS n_picks, coalesce(events, 0) AS n_events,
           translate(trim(sta, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS spelling
    FROM (SELECT sta, count(*) AS listings,
                 count(DISTINCT (station_longitude, station_latitude))
                     FILTER (station_longitude + station_latitude IS NOT NULL) AS places
          FROM station_rows GROUP BY sta)
    FULL JOIN (SELECT station AS sta, count(*) AS picks, count(DISTINCT event_id) AS events
               FROM observed GROUP BY station) USING (sta)
    WHERE sta IS NOT NULL
)
SELECT sta, CASE WHEN n_rows = 0 THEN 'unlisted' WHEN n_positions = 0 THEN 'no_position'
                 WHEN n_positions > 1 THEN 'conflict' WHEN n_rows > 1 THEN 'repeated'
                 WHEN n_picks = 0 THEN 'unused' ELSE 'ok' END AS status,
       n_rows, n_positions, n_picks, n_events,
       (SELECT min(sta) FROM codes other
        WHERE other.spelling = codes.spelling AND other.n_rows > 0 AND codes.n_rows = 0
       ) AS likely_code
FROM codes
"""

MERGE_STATION_LISTS = f"WITH {_MERGED_STATIONS} SELECT * FROM merged"

RELOCATE_AFTER_STATION_CHANGES = f"""
WITH {CATALOG}, {_MERGED_STATIONS},
changed AS (
    SELECT sta FROM corrections
    ANTI JOIN (SELECT * FROM station_rows QUALIFY count(*) OVER (PARTITION BY sta) = 1)
        USING (sta, station_longitude, station_latitude)
)
SELECT * FROM (SELECT event_id, count(*)::INT AS n_changed
               FROM recorded JOIN changed ON sta = station GROUP BY event_id)
LEFT JOIN (SELECT event_id, avg(station_longitude) AS old_longitude,
                  avg(station_latitude) AS old_latitude
           FROM observed JOIN station_rows ON sta = station GROUP BY event_id) USING (event_id)
LEFT JOIN (SELECT event_id, avg(station_longitude) AS new_longitude,
                  avg(station_latitude) AS new_latitude
           FROM observed JOIN merged ON sta = station GROUP BY event_id) USING (event_id)
"""

STATION_DETECTION_RATE = f"""
WITH {CATALOG}, {STATION_POSITIONS},
near AS (
    SELECT station, event_id, magnitude FROM positions JOIN catalog
    ON sqrt(pow({STATION_X}, 2) + pow({STATION_Y}, 2)) <= 50
)
SELECT station AS sta, count(event_id) AS n_near, count(seen) AS n_recorded,
       n_recorded / nullif(n_near, 0) AS rate,
       max(nullif(magnitude, 0)) FILTER (seen IS NULL) AS largest_missed
FROM positions LEFT JOIN near USING (station)
LEFT JOIN (SELECT *, true AS seen FROM recorded) USING (event_id, station)
GROUP BY station
"""

STATION_PAIRS = f"""
WITH {CATALOG},
counted AS (SELECT *, count(*) OVER (PARTITION BY station) AS n FROM recorded),
shared AS (
    SELECT a.station, b.station AS partner, count(*) AS n_shared,
           n_shared / (a.n + b.n - n_shared) AS overlap
    FROM counted a JOIN counted b ON a.event_id = b.event_id AND a.station <> b.station
    GROUP BY a.station, b.station, a.n, b.n
)
SELECT station,
       (row_number() OVER (PARTITION BY station ORDER BY overlap DESC, partner))::INT AS place,
       partner, n_shared, overlap
FROM shared QUALIFY place <= 5
"""

AZIMUTHAL_GAP = f"""
WITH {CATALOG}, {STATION_POSITIONS},
bearings AS (
    SELECT event_id, station, {STATION_X} AS sx, {STATION_Y} AS sy, sqrt(sx * sx + sy * sy) AS d,
           degrees(atan2(sx, sy)) AS azimuth
    FROM recorded JOIN positions USING (station) JOIN catalog USING (event_id)
    WHERE latitude + longitude IS NOT NULL
)
SELECT event_id, count(*)::INT AS n_stations,
       greatest(max(step), 360 - max(azimuth) + min(azimuth)) AS gap_degrees,
       min(d) AS nearest_km, first(station ORDER BY d, station) AS nearest_station
FROM (SELECT *, azimuth - lag(azimuth) OVER (PARTITION BY event_id ORDER BY azimuth) AS step
      FROM bearings)
GROUP BY event_id
"""
