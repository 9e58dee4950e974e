"""DuckDB reference queries for :mod:`tremorline.queries.locators`."""

from tremorline.queries.shared_sql import (
    UNNEST_GRID_NODES,
    NODE_DISTANCE,
    NODE_LATITUDE,
    NODE_LONGITUDE,
    TIMED_PICKS,
    min_misfit_clause,
)

_NODE_COORDINATES = f"{NODE_LONGITUDE} AS longitude, {NODE_LATITUDE} AS latitude"
_MIN_MISFIT = "min(misfit) OVER (PARTITION BY event_id) AS least_misfit"


def _trials_cte(min_stations: int, phases: str = "'P'") -> str:
    """Build the grid search CTEs for quakes recorded by at least ``min_stations`` stations.

    ``trials`` has one row per pick and grid node, with the P residual ``r``.
    """
    return f"""{TIMED_PICKS},
picks AS (
    SELECT event_id, longitude, latitude, station, uncertainty, sx, sy, t, v
    FROM timed WHERE phase IN ({phases})
    QUALIFY count(DISTINCT station) OVER (PARTITION BY event_id) >= {min_stations}
),
trials AS NOT MATERIALIZED (
    SELECT *, t - {NODE_DISTANCE} / 6 AS r FROM (SELECT *, {UNNEST_GRID_NODES} FROM picks)
),
surfaces AS (
    SELECT event_id, longitude, latitude, x, y, count(*) AS n, avg(r) AS origin_shift,
           var_pop(r) * n AS misfit, {_MIN_MISFIT}
    FROM trials GROUP BY event_id, longitude, latitude, x, y
)"""


def _refinement_cte(number: int) -> str:
    """Build the ``centre_<number>`` CTE: one grid search iteration around the previous centre."""
    return f"""
centre_{number} AS (
    SELECT event_id, cx + x * step AS cx, cy + y * step AS cy, step AS used_step,
           CASE WHEN 10 IN (abs(x), abs(y)) THEN step ELSE step / 5 END AS step
    FROM (SELECT event_id, cx, cy, step, x, y, count(*) * var_pop(
                     t - sqrt(pow(cx + x * step - sx, 2) + pow(cy + y * step - sy, 2)) / 6
                 ) AS misfit, {_MIN_MISFIT}
          FROM trials JOIN centre_{number - 1} USING (event_id)
          GROUP BY event_id, cx, cy, step, x, y)
    {min_misfit_clause("event_id")}
)"""


def _correction_cte(number: int) -> str:
    """Build the ``corrections_<number>`` CTE.

    It relocates events using the previous station corrections, then updates those corrections.
    """
    return f"""
corrections_{number} AS (
    SELECT station, count(*) AS n_picks,
           correction + median(t - {NODE_DISTANCE} / 6 - correction - shift) AS correction
    FROM picks JOIN corrections_{number - 1} USING (station)
    JOIN (SELECT * FROM (SELECT event_id, x, y, avg(r - correction) AS shift,
                                count(*) * var_pop(r - correction) AS misfit, {_MIN_MISFIT}
                         FROM trials JOIN corrections_{number - 1} USING (station)
                         GROUP BY event_id, x, y)
          {min_misfit_clause("event_id")}) USING (event_id)
    GROUP BY station, correction
)"""


LOCATE_WEIGHTED_3D = f"""
WITH {_trials_cte(4, "'P', 'S'")},
layered AS (
    SELECT *, 1 / pow(greatest(coalesce(uncertainty, 0.3e0), 0.05e0), 2) AS w,
           t - sqrt(pow(x - sx, 2) + pow(y - sy, 2) + z * z) / v AS e
    FROM (SELECT *, unnest(range(0, 41, 2)) AS z FROM trials)
)
SELECT event_id, {_NODE_COORDINATES}, z::DOUBLE AS depth, shift AS origin_shift
FROM (SELECT event_id, longitude, latitude, x, y, z, sum(w * e) / sum(w) AS shift,
             sum(w * e * e) / sum(w) - shift * shift AS misfit, {_MIN_MISFIT}
      FROM layered GROUP BY event_id, longitude, latitude, x, y, z)
{min_misfit_clause("event_id", "1e-9", "z, y, x")}
"""

LOCATE_ROBUST = f"""
WITH {_trials_cte(4)}
SELECT event_id, len(rs)::INT AS n_picks, {_NODE_COORDINATES}, middle AS origin_shift
FROM (SELECT *, list_sum(list_transform(rs, lambda r: abs(r - middle))) AS misfit, {_MIN_MISFIT}
      FROM (SELECT event_id, longitude, latitude, x, y, list(r) AS rs, median(r) AS middle
            FROM trials GROUP BY event_id, longitude, latitude, x, y))
{min_misfit_clause("event_id")}
"""

LOCATE_GRID_REFINED = f"""
WITH {_trials_cte(4)},
centre_0 AS (SELECT DISTINCT event_id, 0e0 AS cx, 0e0 AS cy, 1e0 AS step FROM picks),
{", ".join(map(_refinement_cte, range(1, 5)))}
SELECT event_id, {_NODE_COORDINATES}, used_step AS step_km
FROM (SELECT event_id, cx AS x, cy AS y, used_step FROM centre_4) JOIN catalog USING (event_id)
"""

JOINT_STATION_CORRECTIONS = f"""
WITH {_trials_cte(4)},
corrections_0 AS (SELECT DISTINCT station, 0e0 AS correction FROM picks),
{", ".join(map(_correction_cte, range(1, 4)))}
SELECT * FROM corrections_3
"""

MISFIT_SURFACES_WORST = f"""
WITH {_trials_cte(4)},
worst AS (
    SELECT event_id, x AS best_x, y AS best_y FROM surfaces {min_misfit_clause("event_id")}
    ORDER BY least_misfit / n DESC, event_id LIMIT 25
)
SELECT event_id, x, y, origin_shift, misfit, x = best_x AND y = best_y AS is_best
FROM surfaces JOIN worst USING (event_id)
"""

LOCATION_UNCERTAINTY = f"""
WITH {_trials_cte(3)},
weighted AS (
    SELECT * EXCLUDE (x, y), x AS nx, y AS ny, misfit - least_misfit AS excess,
           exp(-excess / 0.125e0) AS w
    FROM surfaces
)
SELECT event_id, {_NODE_COORDINATES}, sqrt(1 / 12 + xx - x * x) AS sigma_x_km,
       sqrt(1 / 12 + yy - y * y) AS sigma_y_km, region_nodes, open_region
FROM (SELECT event_id, longitude, latitude, sum(w * nx) / sum(w) AS x, sum(w * ny) / sum(w) AS y,
             sum(w * nx * nx) / sum(w) AS xx, sum(w * ny * ny) / sum(w) AS yy,
             (count(*) FILTER (excess <= 0.375e0))::INT AS region_nodes,
             bool_or(excess <= 0.375e0 AND 10 IN (abs(nx), abs(ny))) AS open_region
      FROM weighted GROUP BY event_id, longitude, latitude)
"""

LOCATION_JACKKNIFE = f"""
WITH {_trials_cte(5)},
own AS (
    SELECT event_id, station, x, y, count(*) AS k, sum(r - origin_shift) AS s,
           sum(pow(r - origin_shift, 2)) AS ss, any_value(n) AS n, any_value(misfit) AS whole
    FROM trials JOIN surfaces USING (event_id, x, y) GROUP BY event_id, station, x, y
),
left_out AS (
    SELECT * FROM (SELECT *, whole - ss - s * s / (n - k) AS misfit,
                          min(misfit) OVER (PARTITION BY event_id, station) AS least_misfit
                   FROM own)
    {min_misfit_clause("event_id, station")}
),
shifts AS (
    SELECT event_id, station, sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS km
    FROM left_out a JOIN (SELECT * FROM surfaces {min_misfit_clause("event_id")}) b USING (event_id)
)
SELECT event_id, count(*)::INT AS n_stations, avg(km) AS mean_shift_km, max(km) AS max_shift_km,
       first(station ORDER BY km DESC, station) AS key_station
FROM shifts GROUP BY event_id
"""

VELOCITY_SWEEP = f"""
WITH {_trials_cte(4)},
fits AS (
    SELECT event_id, speed, min(rms) AS misfit, {_MIN_MISFIT}
    FROM (SELECT event_id, speed, stddev_pop(t - {NODE_DISTANCE} / (speed / 1000)) AS rms
          FROM (SELECT *, unnest(range(5000, 7001, 250)) AS speed FROM trials)
          GROUP BY event_id, speed, x, y)
    GROUP BY event_id, speed
)
SELECT speed::INT AS speed_m_s, count(*) AS n_events, avg(misfit) AS mean_rms,
       median(misfit) AS median_rms, count(*) FILTER (speed = best) AS n_best
FROM fits JOIN (SELECT event_id, speed AS best FROM fits {min_misfit_clause("event_id", "1e-9", "speed")})
    USING (event_id)
GROUP BY speed
"""
