"""DuckDB reference SQL for :mod:`tremorline.queries.relocation`."""

from tremorline.queries.shared_sql import (
    ARCHIVE,
    NODE_DISTANCE,
    PICK_STATION_PAIRS,
    STORED_LOCATIONS,
    archive_grid_search,
)

_GRID_SEARCH_CTES = f"{ARCHIVE}, {PICK_STATION_PAIRS}, {archive_grid_search()}"

RELOCATE_CATALOG = f"""
WITH {ARCHIVE}
SELECT event_id, longitude, latitude, 0 AS method FROM documents
"""

RELOCATE_CENTROID = f"WITH {ARCHIVE}, {PICK_STATION_PAIRS} SELECT * FROM centroids"

RELOCATE_GRID = f"""
WITH {_GRID_SEARCH_CTES}
SELECT event_id, longitude, latitude, method FROM located WHERE shift = 'sum'
"""

RELOCATE_GRID_DEMEANED = f"""
WITH {_GRID_SEARCH_CTES}
SELECT event_id, longitude, latitude, method FROM located WHERE shift = 'mean'
"""

RELOCATE_CUSTOM = f"""
WITH {ARCHIVE}, {PICK_STATION_PAIRS},
earliest AS (
    SELECT * FROM pairs
    WHERE phase = 'P' AND arrival_time + station_longitude + station_latitude IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY arrival_time, sta, station_longitude, station_latitude) <= 3
)
SELECT * FROM centroids
UNION ALL
SELECT event_id, avg(station_longitude), avg(station_latitude), 3
FROM earliest GROUP BY event_id HAVING count(*) = 3
"""

RELOCATE_BY_MONTH_RESUMABLE = f"""
WITH {ARCHIVE}, {PICK_STATION_PAIRS}, {archive_grid_search("archive_month, event_id")}
SELECT archive_month, event_id, longitude, latitude, method FROM located WHERE shift = 'sum'
"""

MERGE_RELOCATIONS = f"""
WITH {ARCHIVE}, {PICK_STATION_PAIRS}, {STORED_LOCATIONS}
SELECT *, 'kept' AS action FROM stored ANTI JOIN centroids USING (event_id, method)
UNION ALL SELECT *, 'updated' FROM centroids SEMI JOIN stored USING (event_id, method)
UNION ALL SELECT *, 'inserted' FROM centroids ANTI JOIN stored USING (event_id, method)
"""

LOCATOR_INPUT = f"""
WITH {ARCHIVE}, {PICK_STATION_PAIRS}
SELECT event_id, latitude, longitude, station_latitude, station_longitude, sta, event_type, phase,
       ref_time, arrival_time
FROM pairs
"""

METHOD_SCORECARD = f"""
WITH {_GRID_SEARCH_CTES},
placements AS (
    SELECT event_id, 'catalog' AS locator, 0e0 AS x, 0e0 AS y FROM origins
    UNION ALL
    SELECT event_id, 'centroid', 111.1e0 * cos(radians(o.latitude)) * (c.longitude - o.longitude),
           111.1e0 * (c.latitude - o.latitude)
    FROM origins o JOIN centroids c USING (event_id)
    UNION ALL
    SELECT event_id, CASE shift WHEN 'sum' THEN 'grid' ELSE 'grid_demeaned' END, x, y FROM chosen
),
scores AS (
    SELECT event_id, locator, stddev_pop(t - {NODE_DISTANCE} / 6) AS rms,
           sqrt(x * x + y * y) AS shift_km
    FROM placements JOIN pooled USING (event_id) JOIN statuses USING (event_id)
    WHERE usable AND status = 'searched' AND n_usable >= 4
    GROUP BY event_id, locator, x, y
)
SELECT event_id // 100000000 AS batch, locator, count(*) AS n_events, avg(rms) AS mean_rms,
       median(rms) AS median_rms, avg(shift_km) AS mean_shift_km
FROM scores GROUP BY batch, locator
"""

ENSEMBLE_SCATTER = f"""
WITH {_GRID_SEARCH_CTES},
copies AS (
    SELECT event_id % 100000000 AS source_id, longitude, latitude,
           avg(longitude) OVER (PARTITION BY source_id) AS mean_longitude,
           avg(latitude) OVER (PARTITION BY source_id) AS mean_latitude
    FROM located WHERE shift = 'mean' AND status = 'searched' AND event_id >= 0
),
distances AS (
    SELECT *, sqrt(pow(111.1e0 * cos(radians(mean_latitude)) * (longitude - mean_longitude), 2)
                   + pow(111.1e0 * (latitude - mean_latitude), 2)) AS km
    FROM copies
)
SELECT source_id, count(*) AS n_copies, avg(longitude) AS longitude, avg(latitude) AS latitude,
       CASE WHEN sqrt(avg(km * km)) < 1e-6 THEN 0 ELSE sqrt(avg(km * km)) END AS scatter_km,
       CASE WHEN max(km) < 1e-6 THEN 0 ELSE max(km) END AS max_km
FROM distances GROUP BY source_id HAVING count(*) >= 2
"""

GRID_EDGE_REPORT = f"""
WITH {_GRID_SEARCH_CTES}
SELECT event_id // 100000000 AS batch, count(*) AS n_events,
       count(*) FILTER (status = 'too_few') AS n_too_few,
       count(*) FILTER (status = 'incomplete') AS n_incomplete,
       count(*) FILTER (status = 'searched') AS n_searched,
       count(*) FILTER (status = 'searched' AND 10 IN (abs(s.x), abs(s.y))) AS n_edge_sum,
       count(*) FILTER (status = 'searched' AND 10 IN (abs(m.x), abs(m.y))) AS n_edge_mean,
       count(*) FILTER (status = 'searched' AND s.x = m.x AND s.y = m.y) AS n_same_node
FROM chosen s JOIN chosen m USING (event_id, status)
WHERE s.shift = 'sum' AND m.shift = 'mean'
GROUP BY batch
"""

RELOCATE_TO_DATABASE = f"""
WITH {_GRID_SEARCH_CTES}
SELECT 'location' AS kind, event_id, method, NULL::VARCHAR AS sta, longitude, latitude,
       NULL::DOUBLE AS station_depth, NULL::BIGINT AS n_events
FROM located WHERE shift = 'sum'
UNION ALL
SELECT 'usage', NULL, NULL, sta, station_longitude, station_latitude, station_depth, n_events
FROM station_counts
"""
