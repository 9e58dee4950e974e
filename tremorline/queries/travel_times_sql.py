"""DuckDB SQL equivalents of the queries in :mod:`tremorline.queries.travel_times`."""

from tremorline.queries.shared_sql import CATALOG, TIMED_PICKS, haversine_km

PICK_RESIDUALS = f"""
WITH {TIMED_PICKS}
SELECT event_id, pick_no, station, phase, d AS distance_km, t - d / v AS residual,
       abs(t - d / v - median(t - d / v) OVER (PARTITION BY event_id)) > 2 AS outlier
FROM timed
"""

PICK_QUALITY_CALIBRATION = f"""
WITH {TIMED_PICKS}
SELECT phase, pick_quality, count(*) AS n_picks, avg(uncertainty) AS mean_stated_s,
       median(off) AS median_error_s, quantile_cont(off, 0.9) AS p90_error_s
FROM (SELECT *, abs(t - d / v - median(t - d / v) OVER peers) AS off FROM timed
      WINDOW peers AS (PARTITION BY event_id, phase) QUALIFY count(*) OVER peers >= 4)
WHERE pick_quality IS NOT NULL GROUP BY phase, pick_quality
"""

STATION_CLOCK_DRIFT = f"""
WITH {TIMED_PICKS},
errors AS (
    SELECT station, t - d / 6 AS r, median(r) OVER (PARTITION BY station) AS station_median,
           date_trunc('month', DATE '1970-01-01' + floor(ref_time / 86400)::INT)::DATE
               AS month_start
    FROM timed WHERE phase = 'P'
)
SELECT station, month_start, count(*) AS n_picks, median(r) AS month_median, station_median,
       abs(month_median - station_median) > 0.75e0 AS suspect
FROM errors GROUP BY station, month_start, station_median HAVING count(*) >= 3
"""

TRAVEL_TIME_CURVE = f"""
WITH {TIMED_PICKS}
SELECT phase, (10 * floor(d / 10))::INT AS band_km, count(*) AS n_picks, avg(d) AS mean_km,
       quantile_cont(t, 0.1) AS p10_s, median(t) AS median_s, quantile_cont(t, 0.9) AS p90_s
FROM timed GROUP BY phase, band_km
"""

VELOCITY_RATIO = f"""
WITH {CATALOG},
arrivals AS (
    SELECT event_id, min(arrival_time) FILTER (phase = 'P') AS p,
           min(arrival_time) FILTER (phase = 'S') AS s
    FROM observed WHERE station IS NOT NULL GROUP BY event_id, station HAVING s > p
),
fitted AS (
    SELECT event_id, count(*)::INT AS n_stations, covar_pop(s - p, u) / var_pop(u) AS b,
           avg(s - p) - b * avg(u) AS a
    FROM (SELECT *, p - min(p) OVER (PARTITION BY event_id) AS u FROM arrivals)
    GROUP BY event_id HAVING count(*) >= 3 AND max(u) > 0
)
SELECT event_id, n_stations, 1 + b AS vp_vs, CASE WHEN b > 0.01e0 THEN a / b END AS lead_s
FROM fitted
"""

DIFFERENTIAL_TIMES = f"""
WITH {CATALOG},
first_times AS (
    SELECT event_id, longitude, latitude, station, min(arrival_time) - ref_time AS t FROM observed
    WHERE phase = 'P' AND station IS NOT NULL
        AND arrival_time + ref_time + latitude + longitude IS NOT NULL
    GROUP BY event_id, longitude, latitude, ref_time, station
),
used AS (SELECT DISTINCT event_id, longitude, latitude FROM first_times),
links AS (
    SELECT a.event_id, b.event_id AS neighbour_id,
           round(1000 * {haversine_km("a", "b")})::INT AS distance_m
    FROM used a JOIN used b
        ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1 AND a.event_id <> b.event_id
    WHERE distance_m <= 10000
    QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY distance_m, neighbour_id) <= 5
)
SELECT links.event_id, neighbour_id, a.station, distance_m, a.t - b.t AS dt
FROM links JOIN first_times a USING (event_id)
JOIN first_times b ON b.event_id = neighbour_id AND b.station = a.station
"""
