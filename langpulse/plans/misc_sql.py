"""Reference SQL (DuckDB dialect) for the line, import, log and weekly-trend jobs."""

from __future__ import annotations

from langpulse.plans.activity_sql import TYPED_QUESTION_STREAM_SQL

TAKE_LAST_LINES_SQL = """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY line_id DESC) AS rank, line_id, line FROM post_xml) WHERE rank <= 100000"""

EMPLOYEE_IMPORT_SQL = "SELECT * FROM employees"

_EVENTS = """events AS (
  SELECT batch_id, unnest(generate_series(1, CAST(json_array_length(payload) AS BIGINT))) AS position, payload
  FROM log_batches
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END),
parsed AS (
  SELECT batch_id, CAST(position AS INTEGER) AS position,
         json_extract_string(payload, '$[' || (position - 1) || '].headers.host') AS host,
         json_extract_string(payload, '$[' || (position - 1) || '].headers.timestamp') AS header_ts,
         json_extract_string(payload, '$[' || (position - 1) || '].body') AS body
  FROM events)"""

LOG_RELAY_INGEST_SQL = f"WITH {_EVENTS} SELECT * FROM parsed"

LOG_ARCHIVE_FILES_SQL = f"WITH {_EVENTS} SELECT body FROM parsed WHERE body IS NOT NULL"

WEEKLY_TAG_TREND_SQL = f"""WITH q AS ({TYPED_QUESTION_STREAM_SQL}),
t AS (SELECT CAST(record_ts AS TIMESTAMP) AS ts, unnest(string_split(Tags, '|')) AS Tag FROM q WHERE Tags IS NOT NULL)
SELECT time_bucket(INTERVAL '7 days', ts, TIMESTAMP '2024-01-01') AS week_start, Tag, count(*) AS mentions
FROM t WHERE Tag <> '' GROUP BY 1, 2"""
