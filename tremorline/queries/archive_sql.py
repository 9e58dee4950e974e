"""DuckDB reference queries for :mod:`tremorline.queries.archive`."""

from tremorline.queries.shared_sql import ARCHIVE, documents

_ARRIVAL_TIMES = "list_transform(observations, lambda o: o.arrival_time)"

BUILD_MONTHLY_ARCHIVE = f"""
WITH {documents("event_docs", "json_text")},
sources AS (
    SELECT event_id, coalesce(len(observations), 0) AS n FROM documents
    WHERE event_id BETWEEN 0 AND 99999999
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_path DESC) = 1
),
copies AS (
    SELECT *, 19800101 + i // 10 * 100 + i % 10 AS day
    FROM (SELECT *, unnest(range(120)) AS i FROM sources)
)
SELECT day::INT AS batch, (day // 100 * 100 + 1)::INT AS archive_month, count(*) AS n_events,
       sum(greatest(n - 1, 0))::BIGINT AS n_picks,
       min(day * 100000000 + event_id) AS min_event_id,
       max(day * 100000000 + event_id) AS max_event_id
FROM copies GROUP BY day
"""

ARCHIVE_MONTH_SCAN = f"""
WITH {ARCHIVE}
SELECT archive_month, event_id, event_type, ref_time, latitude, longitude, depth, magnitude,
       len(observations)::INT AS n_picks,
       list_min({_ARRIVAL_TIMES}) AS first_arrival, list_max({_ARRIVAL_TIMES}) AS last_arrival
FROM documents WHERE archive_month = 19800101
"""

COMPACT_ARCHIVE = f"""
WITH {ARCHIVE}
SELECT event_id, event_id // 100000000 AS batch, batch // 100 * 100 + 1 AS batch_month,
       count(*) OVER (PARTITION BY event_id) AS n_lines, latitude, longitude,
       coalesce(len(observations), 0)::INT AS n_picks, list_min({_ARRIVAL_TIMES}) AS first_arrival
FROM documents
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY archive_month DESC, json_line DESC) = 1
"""

ARCHIVE_BATCH_AUDIT = f"""
WITH {ARCHIVE},
filed AS (
    SELECT *, event_id // 100000000 AS batch,
           count(DISTINCT json_line) OVER (PARTITION BY event_id) AS n_texts
    FROM documents WHERE event_id >= 0
)
SELECT batch, count(*) AS n_lines, count(DISTINCT event_id) AS n_events,
       (SELECT count(DISTINCT event_id % 100000000) FROM filed) - n_events AS n_missing,
       count(DISTINCT event_id) FILTER (n_texts > 1) AS n_conflicts,
       count(*) FILTER (archive_month <> batch // 100 * 100 + 1) AS n_misfiled
FROM filed GROUP BY batch
"""
