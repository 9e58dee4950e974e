"""DuckDB reference queries for :mod:`tremorline.queries.dashboard`."""

from tremorline.queries.shared_sql import ARCHIVE, PICK_STATION_PAIRS, STORED_LOCATIONS

PERIOD_LOOKUP = f"""
WITH {STORED_LOCATIONS}
SELECT '1990-11' AS label, 19820201 AS batch, * FROM stored
WHERE method IN (0, 1, 2) AND event_id BETWEEN 1982020100000000 AND 1982020200000000
"""

PERIOD_COUNTS = f"""
WITH {STORED_LOCATIONS},
calendar AS (
    SELECT v::INT AS period, unnest([0, 1, 2]) AS method,
           printf('%d-%02d', 1970 + v // 12, v % 12 + 1) AS label,
           (1980 + v // 120) * 10000 + (v % 120 // 10 + 1) * 100 + v % 10 + 1 AS day
    FROM range(600) AS periods(v)
)
SELECT period, calendar.method, label, day::INT AS batch, count(event_id) AS n_rows,
       count(DISTINCT event_id) AS n_events
FROM calendar LEFT JOIN stored
    ON stored.method = calendar.method
    AND event_id BETWEEN day * 100000000 AND (day + 1) * 100000000
GROUP BY period, calendar.method, label, day
"""

NETWORK_EXTENT = f"""
WITH {ARCHIVE}, {PICK_STATION_PAIRS}
SELECT avg(station_longitude) AS center_longitude, avg(station_latitude) AS center_latitude,
       min(station_longitude) - 0.6e0 AS west, max(station_longitude) + 0.6e0 AS east,
       min(station_latitude) - 0.5e0 AS south, max(station_latitude) + 0.5e0 AS north
FROM station_counts
"""

METHOD_SHIFT_SUMMARY = f"""
WITH {STORED_LOCATIONS},
placed AS (
    SELECT *, unnest([0, 0, 1]) AS method_a, unnest([1, 2, 2]) AS method_b
    FROM (SELECT event_id, method, avg(longitude) AS longitude, avg(latitude) AS latitude
          FROM stored WHERE longitude + latitude IS NOT NULL GROUP BY event_id, method)
),
compared AS (
    SELECT event_id, method_a, method_b, a.method AS in_a, b.method AS in_b,
           sqrt(pow(111.1e0 * cos(radians(a.latitude)) * (b.longitude - a.longitude), 2)
                + pow(111.1e0 * (b.latitude - a.latitude), 2)) AS km
    FROM (SELECT * FROM placed WHERE method = method_a) a
    FULL JOIN (SELECT * FROM placed WHERE method = method_b) b USING (event_id, method_a, method_b)
)
SELECT event_id // 100000000 AS batch, method_a, method_b, count(km) AS n_both,
       count(*) FILTER (in_b IS NULL) AS n_only_a, count(*) FILTER (in_a IS NULL) AS n_only_b,
       avg(km) AS mean_km, median(km) AS median_km, quantile_cont(km, 0.9) AS p90_km
FROM compared GROUP BY batch, method_a, method_b
"""

PUBLISH_LOCATIONS_DATABASE = f"""
WITH {STORED_LOCATIONS}
SELECT method, event_id // 100000000 AS batch, count(*) AS n_rows,
       count(*) FILTER (longitude + latitude IS NULL) AS n_unplaced,
       min(event_id) AS min_event_id, max(event_id) AS max_event_id,
       avg(longitude) AS mean_longitude, avg(latitude) AS mean_latitude
FROM stored WHERE method IN (0, 1, 2) GROUP BY method, batch
"""
