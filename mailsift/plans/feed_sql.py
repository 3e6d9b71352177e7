"""Reference SQL (DuckDB dialect) for the feed jobs, over views named after the tables."""

from __future__ import annotations

RECORDS_CTE = """
lines AS (SELECT DISTINCT line_id, stream, sent_at, received_at, value FROM mail_lines),
parsed AS (
  SELECT l.*,
    CASE WHEN json_valid(value) AND json_type(value::JSON) = 'ARRAY'
          AND len(list_filter(json_extract(value, '$[*]'),
                              lambda r: json_type(r) NOT IN ('ARRAY', 'NULL'))) = 0
         THEN json_extract(value, '$[*]') END AS recs
  FROM lines l
),
records AS (
  SELECT line_id, stream, received_at, unnest(recs) AS rec,
         unnest(range(len(recs)))::INTEGER AS pos
  FROM parsed WHERE recs IS NOT NULL
),
checked_records AS (
  SELECT *,
    CASE WHEN json_type(rec) = 'NULL' THEN 'null_record'
         WHEN json_array_length(rec) < 3 THEN 'short_record'
         WHEN json_extract_string(rec, '$[1]') IS NULL THEN 'null_body'
         WHEN lower(trim(json_extract_string(rec, '$[2]'))) IS NULL
           OR lower(trim(json_extract_string(rec, '$[2]'))) NOT IN ('spam', 'ham') THEN 'bad_class'
    END AS reason
  FROM records
)"""

DECODE_FEED = f"""
WITH {RECORDS_CTE}
SELECT line_id, pos, stream, received_at,
  json_extract_string(rec, '$[0]') AS subject,
  json_extract_string(rec, '$[1]') AS body,
  lower(trim(json_extract_string(rec, '$[2]'))) AS class,
  CASE WHEN lower(trim(json_extract_string(rec, '$[2]'))) = 'spam' THEN 1.0 ELSE 0.0 END::DOUBLE
    AS label
FROM checked_records WHERE reason IS NULL
"""

QUARANTINE_FEED = f"""
WITH {RECORDS_CTE}
SELECT line_id, NULL::INTEGER AS pos, stream, received_at, 'malformed_line' AS reason,
       value AS raw
FROM parsed WHERE recs IS NULL
UNION ALL
SELECT line_id, pos, stream, received_at, reason,
  CASE WHEN json_type(rec) = 'NULL' THEN 'null'
       ELSE to_json(json_extract_string(rec, '$[*]'))::VARCHAR END AS raw
FROM checked_records WHERE reason IS NOT NULL
"""

FEED_BATCH_SUMMARY = f"""
WITH {RECORDS_CTE},
raw_rows AS (
  SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, stream,
         count(*)::BIGINT AS rows, count(DISTINCT line_id)::BIGINT AS lines
  FROM mail_lines GROUP BY 1, 2
),
per_line AS (
  SELECT CAST(timezone('UTC', p.received_at) AS DATE) AS day, p.stream,
    coalesce(len(p.recs), 0) AS n_records,
    (SELECT count(*) FROM checked_records j WHERE j.line_id = p.line_id AND j.reason IS NULL) AS n_acc,
    CASE WHEN p.recs IS NULL THEN 1
         ELSE (SELECT count(*) FROM checked_records j WHERE j.line_id = p.line_id AND j.reason IS NOT NULL)
    END AS n_rej
  FROM parsed p
)
SELECT r.day, r.stream, r.rows, r.lines, (r.rows - r.lines)::BIGINT AS repeated_rows,
  sum(p.n_records)::BIGINT AS records, sum(p.n_acc)::BIGINT AS accepted,
  sum(p.n_rej)::BIGINT AS rejected
FROM raw_rows r JOIN per_line p USING (day, stream)
GROUP BY r.day, r.stream, r.rows, r.lines
"""
