"""DuckDB reference SQL for :mod:`tremorline.queries.pickfiles`."""

from tremorline.queries.shared_sql import (
    CATALOG,
    PICK_STATION_PAIRS,
    archive_grid_search,
    parse_bigint,
    parse_double,
)

DECODED_PICKFILES = rf"""
lines AS (
    SELECT file_path, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS all_lines FROM pickfiles)
),
headers AS (
    SELECT file_path, n_headers, header_no, h, h[2] AS event_type,
           CASE WHEN regexp_full_match(h[3:14], '[0-9]{{12}}') AND h[3:6] <> '0000'
                THEN epoch(try_strptime(h[3:14], '%Y%m%d%H%M')) END AS header_minute,
           header_minute + {parse_bigint("h[16:17]")} + {parse_bigint("h[19:20]")} / 1000 AS ref_time,
           {parse_bigint("h[22:23]")} + {parse_double("h[25:28]")} / 100 / 60 AS latitude,
           -({parse_bigint("h[30:32]")} + {parse_double("h[34:37]")} / 100 / 60) AS longitude,
           coalesce({parse_double("trim(h[39:43], '*')")}, 0) AS depth,
           coalesce({parse_double("h[45:48]")}, 0) AS magnitude,
           ({parse_bigint("h[49:51]")})::INT AS n_sta, ({parse_bigint("h[53:55]")})::INT AS n_phase
    FROM (SELECT file_path, count(*) AS n_headers, min(line_no) AS header_no, min(line) AS h
          FROM lines WHERE line[1] = 'A' GROUP BY file_path)
),
channel_lines AS (
    SELECT *, string_split(split_part(line[2:], '(', 1), '.') AS dotted,
           nullif(trim(dotted[1], E' \t'), '') AS station,
           nullif(trim(dotted[2], E' \t'), '') AS channel,
           regexp_extract_all(line, '\(([^()]*)', 1) AS packets
    FROM lines WHERE line[1] = '.'
),
packets AS (
    SELECT file_path, station, channel, w[2] AS phase, w[3] AS first_motion, len(w) AS n_words,
           (row_number() OVER (PARTITION BY file_path ORDER BY line_no, packet_no))::INT AS pick_no,
           {parse_double("w[4]")} AS offset_s, {parse_bigint("w[5]")} AS quality,
           coalesce({parse_double("w[6]")}, 0.3e0) AS uncertainty,
           coalesce({parse_double("w[7]")}, 0.5e0) AS residual
    FROM (SELECT *, regexp_extract_all(unnest(packets), '\S+') AS w,
                 generate_subscripts(packets, 1) AS packet_no
          FROM channel_lines)
    WHERE w[1] = 'P'
),
ids AS (
    SELECT file_path, arg_max(id, line_no) AS event_id, bool_and(id IS NOT NULL) AS ids_sound
    FROM (SELECT *, {parse_bigint("w[4]")} AS id
          FROM (SELECT *, regexp_extract_all(line, '\S+') AS w FROM lines WHERE line[1] = 'C')
          WHERE len(w) = 4 AND w[2] = 'EVENT')
    GROUP BY file_path
),
judged AS (
    SELECT *, CASE
        WHEN n_headers IS NULL THEN 'no_header'
        WHEN n_headers > 1 THEN 'many_headers'
        WHEN ref_time + latitude + longitude + n_sta + n_phase IS NULL THEN 'bad_header'
        WHEN first_channel_no < header_no THEN 'pick_before_header'
        WHEN nameless OR broken THEN 'bad_pick'
        WHEN ids_sound IS NOT true THEN 'bad_id' END AS reason
    FROM pickfiles LEFT JOIN headers USING (file_path) LEFT JOIN ids USING (file_path)
    LEFT JOIN (SELECT file_path, min(line_no) AS first_channel_no,
                      bool_or(station IS NULL OR channel IS NULL) AS nameless
               FROM channel_lines GROUP BY file_path) USING (file_path)
    LEFT JOIN (SELECT file_path, count(*)::INT AS n_packets,
                      list(struct_pack(station, phase, offset_s)) AS picks,
                      bool_or(n_words < 7 OR offset_s IS NULL OR quality IS NULL) AS broken
               FROM packets GROUP BY file_path) USING (file_path)
),
sound AS (SELECT * FROM judged WHERE reason IS NULL),
by_path AS (
    SELECT * FROM sound
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_path DESC) = 1
),
newest AS (
    SELECT * FROM sound QUALIFY row_number()
        OVER (PARTITION BY event_id ORDER BY modified_at DESC, file_path DESC) = 1
)"""

INGEST_PICKFILES = f"""
WITH {DECODED_PICKFILES}
SELECT event_id, event_type, ref_time, latitude, longitude, depth, magnitude, n_sta, n_phase,
       CASE WHEN first_channel_no IS NOT NULL THEN coalesce(n_packets, 0) END AS n_picks
FROM by_path
"""

PICKFILE_PICKS = f"""
WITH {DECODED_PICKFILES}
SELECT file_path, pick_no, event_id, station, channel, phase, first_motion,
       header_minute + offset_s AS arrival_time, TRY_CAST(quality AS INT) AS pick_quality,
       uncertainty, residual
FROM packets JOIN sound USING (file_path)
"""

PICKFILE_HEADERS_CORRECTED = f"""
WITH {DECODED_PICKFILES}
SELECT file_path, event_id, event_type,
       header_minute + h[16:17]::INT + h[19:20]::INT / 100 AS ref_time,
       if(h[24] = 'S', -latitude, latitude) AS latitude,
       if(h[33] = 'E', -longitude, longitude) AS longitude, depth, magnitude, n_sta, n_phase
FROM sound
"""

PICKFILE_REJECTS = f"WITH {DECODED_PICKFILES} SELECT file_path, reason FROM judged WHERE reason IS NOT NULL"

PICKFILES_TO_LOCATIONS = f"""
WITH {DECODED_PICKFILES},
documents AS (
    SELECT 1980010100000000 + event_id AS event_id, ref_time, latitude, longitude,
           list_transform(picks, lambda p: struct_pack(
               station := p.station, phase := p.phase, arrival_time := header_minute + p.offset_s
           )) AS observations
    FROM by_path WHERE by_path.event_id BETWEEN 0 AND 99999999
), {PICK_STATION_PAIRS}, {archive_grid_search()}
SELECT event_id, longitude, latitude, 0 AS method FROM documents
UNION ALL SELECT * FROM centroids
UNION ALL SELECT event_id, longitude, latitude, method FROM located WHERE shift = 'sum'
"""

MERGE_PICKFILES_INTO_CATALOG = f"""
WITH {DECODED_PICKFILES}, {CATALOG},
applied AS (
    SELECT event_id, CASE WHEN loaded_at IS NULL THEN 'inserted' ELSE 'updated' END AS action,
           f.latitude, f.longitude, f.magnitude, coalesce(n_packets, 0) AS n_picks,
           modified_at AS version_at
    FROM newest f LEFT JOIN catalog USING (event_id)
    WHERE loaded_at IS NULL OR modified_at > loaded_at
)
SELECT * REPLACE (make_timestamp(epoch_us(version_at)) AS version_at) FROM (
    SELECT * FROM applied
    UNION ALL
    SELECT event_id, 'kept', latitude, longitude, magnitude, coalesce(len(observations), 0)::INT,
           loaded_at
    FROM catalog ANTI JOIN applied USING (event_id)
)
"""
