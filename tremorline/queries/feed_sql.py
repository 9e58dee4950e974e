"""DuckDB reference queries for :mod:`tremorline.queries.feed`."""

from tremorline.queries.shared_sql import CATALOG

CURRENT_PICKS = """
current_picks AS (
    SELECT * FROM pick_feed
    WHERE event_id IS NOT NULL AND (station || phase) IS NOT NULL AND arrived_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id, station, phase ORDER BY received_at DESC, pick_id DESC) = 1
)"""

ASSEMBLE_FEED_EVENTS = f"""
WITH {CATALOG}
SELECT event_id, ref_time, latitude, longitude, count(DISTINCT station)::INT AS n_sta,
       count(*)::INT AS n_phase, epoch_us(min(arrived_at)) / 1e6 AS first_arrival,
       string_agg(station, ',' ORDER BY arrived_at, pick_id) AS station_order
FROM (SELECT DISTINCT * FROM pick_feed) JOIN catalog USING (event_id)
WHERE station IS NOT NULL AND arrived_at IS NOT NULL
GROUP BY event_id, ref_time, latitude, longitude
"""

FEED_CATALOG_AGREEMENT = f"""
WITH {CATALOG}, {CURRENT_PICKS},
automatic AS (
    SELECT event_id, station, phase, round(epoch_us(arrived_at) / 1000) AS feed_ms
    FROM current_picks SEMI JOIN catalog USING (event_id)
),
reviewed AS (
    SELECT event_id, station, phase, round(min(arrival_time) * 1000) AS catalog_ms FROM observed
    WHERE station IS NOT NULL AND arrival_time IS NOT NULL GROUP BY event_id, station, phase
)
SELECT station, phase, count(feed_ms - catalog_ms) AS n_matched,
       count(feed_ms) - n_matched AS n_feed_only, count(catalog_ms) - n_matched AS n_catalog_only,
       count(*) FILTER (abs(feed_ms - catalog_ms) <= 250) AS n_close,
       avg(abs(feed_ms - catalog_ms)) AS mean_abs_ms
FROM automatic FULL JOIN reviewed USING (event_id, station, phase)
WHERE phase IN ('P', 'S') GROUP BY station, phase
"""

STATION_OUTAGES = f"""
WITH {CATALOG},
silences AS (
    SELECT station, epoch_us(arrived_at) AS until_us,
           lag(until_us) OVER (PARTITION BY station ORDER BY arrived_at) AS from_us
    FROM pick_feed WHERE station IS NOT NULL AND arrived_at IS NOT NULL
    QUALIFY until_us - from_us > 604800000000
),
times AS (SELECT round(ref_time * 1000) * 1000 AS us FROM catalog)
SELECT station, make_timestamp(from_us) AS silent_from, make_timestamp(until_us) AS silent_until,
       count(us) AS n_quakes
FROM silences LEFT JOIN times ON us > from_us AND us < until_us
GROUP BY station, from_us, until_us
"""
