"""DuckDB reference SQL for :mod:`tremorline.queries.seismicity`."""

from tremorline.queries.shared_sql import CATALOG, haversine_km

_AFTERSHOCK_WINDOWS = f"""{CATALOG},
shocks AS (
    SELECT event_id, ref_time, latitude, longitude, magnitude FROM catalog
    WHERE ref_time + latitude + longitude IS NOT NULL AND magnitude <> 0
),
covers AS (
    SELECT c.event_id, p.event_id AS parent_id, p.ref_time, p.magnitude,
           p.magnitude >= c.magnitude AS strong_enough
    FROM shocks p JOIN shocks c ON c.ref_time > p.ref_time
        AND c.ref_time <= p.ref_time + 86400 * pow(10, 0.5409e0 * p.magnitude - 0.547e0)
    WHERE {haversine_km("p", "c")} <= pow(10, 0.1238e0 * p.magnitude + 0.983e0)
)"""

CATALOG_AUDIT = f"""
WITH {CATALOG},
counted AS (
    SELECT *, coalesce(len(observations), 0)::INT AS n_picks,
           (SELECT count(*) FROM recorded WHERE recorded.event_id = catalog.event_id) AS n_codes
    FROM catalog
),
issues AS (
    SELECT event_id, 'no_origin' AS issue FROM counted WHERE ref_time + latitude + longitude IS NULL
    UNION SELECT event_id, 'no_picks' FROM counted WHERE n_picks = 0
    UNION SELECT event_id, 'station_count' FROM counted WHERE n_sta <> n_codes
    UNION SELECT event_id, 'phase_count' FROM counted WHERE n_phase <> n_picks
    UNION SELECT event_id, 'incomplete_pick' FROM observed
          WHERE station IS NULL OR phase IS NULL OR arrival_time IS NULL
    UNION SELECT event_id, 'early_arrival' FROM observed WHERE arrival_time < ref_time
    UNION SELECT event_id, 'repeated_pick' FROM observed
          WHERE (station || channel || phase) IS NOT NULL
          GROUP BY event_id, station, channel, phase HAVING count(*) > 1
)
SELECT event_id, issue, n_picks FROM issues JOIN counted USING (event_id)
"""

DUPLICATE_EVENTS = f"""
WITH {CATALOG},
entries AS (
    SELECT event_id, ref_time, latitude, longitude, list(station) AS codes
    FROM catalog JOIN recorded USING (event_id) WHERE ref_time + latitude + longitude IS NOT NULL
    GROUP BY event_id, ref_time, latitude, longitude
)
SELECT a.event_id, b.event_id AS other_id, abs(a.ref_time - b.ref_time) AS seconds_apart,
       {haversine_km("a", "b")} AS distance_km,
       len(list_intersect(a.codes, b.codes))::INT AS n_shared
FROM entries a JOIN entries b ON b.ref_time BETWEEN a.ref_time - 2 AND a.ref_time + 2
WHERE a.event_id < b.event_id AND distance_km <= 15
    AND 2 * n_shared >= least(len(a.codes), len(b.codes))
"""

SEISMICITY_MAP = f"""
WITH {CATALOG}
SELECT c AS cells_per_degree, floor(longitude * c)::INT AS cell_x,
       floor(latitude * c)::INT AS cell_y, count(*) AS n_events,
       max(nullif(magnitude, 0)) AS max_magnitude,
       sum(pow(10, 1.5e0 * nullif(magnitude, 0) + 9.1e0)) AS moment,
       median(nullif(depth, 0)) AS median_depth
FROM (SELECT *, unnest([1, 10, 100]) AS c FROM epicentres) GROUP BY c, cell_x, cell_y
"""

SMOOTHED_SEISMICITY = f"""
WITH {CATALOG},
nodes AS (
    SELECT *, floor(latitude * 10) + unnest(range(-4, 5)) AS y
    FROM (SELECT *, floor(longitude * 10) + unnest(range(-span, span + 1)) AS x
          FROM (SELECT *, ceil(4 / cos(radians(latitude)))::INT AS span FROM epicentres))
)
SELECT x::INT AS node_x, y::INT AS node_y, count(*) AS n_events,
       sum(exp(-d * d / 200) / (200 * pi())) AS density
FROM (SELECT *, sqrt(pow(111.1e0 * cos(radians(latitude)) * (x / 10 - longitude), 2)
                     + pow(111.1e0 * (y / 10 - latitude), 2)) AS d
      FROM nodes)
WHERE d <= 30 GROUP BY node_x, node_y
"""

MAGNITUDE_FREQUENCY = f"""
WITH {CATALOG},
sized AS (
    SELECT floor(longitude)::INT AS cell_x, floor(latitude)::INT AS cell_y, round(magnitude, 1) AS m
    FROM epicentres WHERE magnitude <> 0
),
peaks AS (
    SELECT cell_x, cell_y, m AS completeness FROM sized GROUP BY cell_x, cell_y, m
    QUALIFY row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY count(*) DESC, m) = 1
)
SELECT cell_x, cell_y, count(*) AS n_events, completeness,
       count(*) FILTER (m >= completeness) AS n_complete,
       CASE WHEN n_complete >= 20 THEN
           log10(exp(1)) / (avg(m) FILTER (m >= completeness) - completeness + 0.05e0)
       END AS b_value,
       log10(n_complete) + b_value * completeness AS a_value
FROM sized JOIN peaks USING (cell_x, cell_y) GROUP BY cell_x, cell_y, completeness
"""

SEISMICITY_RATE_ANOMALIES = f"""
WITH {CATALOG},
weekly AS (
    SELECT floor(longitude * 2)::INT AS cell_x, floor(latitude * 2)::INT AS cell_y,
           date_trunc('week', DATE '1970-01-01' + floor(ref_time / 86400)::INT)::DATE AS week_start,
           count(*) AS n_events
    FROM epicentres WHERE ref_time IS NOT NULL GROUP BY cell_x, cell_y, week_start
)
SELECT w.*, coalesce(sum(b.n_events), 0) / 26 AS baseline,
       (w.n_events - baseline) / sqrt(baseline + 1) AS score
FROM weekly w LEFT JOIN weekly b
    ON b.cell_x = w.cell_x AND b.cell_y = w.cell_y AND w.week_start - b.week_start BETWEEN 7 AND 182
GROUP BY w.cell_x, w.cell_y, w.week_start, w.n_events HAVING score >= 3
"""

FAULT_ORIENTATIONS = f"""
WITH {CATALOG},
centred AS (
    SELECT *, 111.1e0 * cos(radians(avg(latitude) OVER cell))
                  * (longitude - avg(longitude) OVER cell) AS x,
           111.1e0 * (latitude - avg(latitude) OVER cell) AS y
    FROM (SELECT *, floor(longitude * 4)::INT AS cell_x, floor(latitude * 4)::INT AS cell_y
          FROM epicentres)
    WINDOW cell AS (PARTITION BY cell_x, cell_y)
),
moments AS (
    SELECT cell_x, cell_y, count(*) AS n_events, avg(longitude) AS mean_longitude,
           avg(latitude) AS mean_latitude, avg(x * x) AS xx, avg(y * y) AS yy, avg(x * y) AS xy,
           (xx + yy + sqrt(pow(xx - yy, 2) + 4 * xy * xy)) / 2 AS larger,
           xx + yy - larger AS smaller
    FROM centred GROUP BY cell_x, cell_y
    HAVING count(*) >= 10 AND count(DISTINCT (longitude, latitude)) > 1
)
SELECT cell_x, cell_y, n_events, mean_longitude AS longitude, mean_latitude AS latitude,
       sqrt(larger) AS length_km,
       CASE WHEN smaller < 1e-6 THEN 0 ELSE sqrt(smaller) END AS width_km,
       CASE WHEN length_km >= 1.2e0 * width_km
            THEN (90 - degrees(atan2(2 * xy, xx - yy)) / 2) % 180 END AS strike
FROM moments
"""

FAULT_CLUSTERS = f"""
WITH RECURSIVE {CATALOG},
near AS (
    SELECT a.event_id, b.event_id AS other_id FROM epicentres a JOIN epicentres b
        ON b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
    WHERE {haversine_km("a", "b")} <= 2
),
cores AS (SELECT event_id FROM near GROUP BY event_id HAVING count(*) >= 5),
core_links AS (SELECT * FROM near WHERE event_id IN (FROM cores) AND other_id IN (FROM cores)),
reached(event_id, source) AS (
    SELECT event_id, event_id FROM core_links GROUP BY event_id HAVING min(other_id) = event_id
    UNION
    SELECT other_id, source FROM reached JOIN core_links USING (event_id)
),
members AS (
    SELECT near.event_id, min(source) AS cluster_id
    FROM near LEFT JOIN (SELECT event_id, min(source) AS source FROM reached GROUP BY event_id) core
        ON core.event_id = other_id
    GROUP BY near.event_id
)
SELECT event_id, event_id IN (FROM cores) AS is_core, cluster_id,
       nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM members
"""

DECLUSTER_CATALOG = f"""
WITH {_AFTERSHOCK_WINDOWS},
parents AS (
    SELECT event_id, first(parent_id ORDER BY magnitude DESC, ref_time, parent_id) AS parent_id
    FROM covers WHERE strong_enough GROUP BY event_id
)
SELECT event_id, parent_id, parent_id IS NULL AS is_mainshock,
       (SELECT count(*) FROM parents p WHERE p.parent_id = shocks.event_id) AS n_children
FROM shocks LEFT JOIN parents USING (event_id)
"""

AFTERSHOCK_FAMILIES = f"""
WITH RECURSIVE {_AFTERSHOCK_WINDOWS},
parents AS MATERIALIZED (
    SELECT event_id, first(parent_id ORDER BY ref_time DESC, parent_id) AS parent_id
    FROM covers GROUP BY event_id
),
family(event_id, parent_id, root_id, generation) AS (
    SELECT event_id, NULL::BIGINT, event_id, 0::BIGINT
    FROM shocks ANTI JOIN parents USING (event_id)
    UNION ALL
    SELECT child.event_id, child.parent_id, root_id, generation + 1
    FROM family JOIN parents child ON child.parent_id = family.event_id
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM family
"""
