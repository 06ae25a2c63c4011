"""Reference SQL (DuckDB dialect) for the log stream queries, used by the tests."""

STREAM_LINE_SOURCE_SQL = "SELECT line_id, host, recv_ts, value FROM log_lines"

ERROR_LOG_STREAM_JOB_SQL = "SELECT line_id, host, recv_ts, value FROM log_lines WHERE contains(value, 'error')"

STREAM_BATCH_PREVIEW_SQL = """
SELECT date_trunc('second', recv_ts) AS batch_start, line_id, value FROM log_lines
WHERE contains(value, 'error')
QUALIFY row_number() OVER (PARTITION BY date_trunc('second', recv_ts) ORDER BY line_id) <= 10"""

ERROR_COUNTS_BY_HOST_MINUTE_SQL = """
SELECT host, date_trunc('minute', recv_ts) AS minute, count(*) AS error_lines FROM log_lines
WHERE contains(value, 'error') GROUP BY 1, 2"""

ERROR_INCIDENTS_SQL = """
WITH matches AS (
    SELECT host, recv_ts, coalesce(recv_ts > lag(recv_ts) OVER w + INTERVAL 5 MINUTE, true) AS starts
    FROM log_lines WHERE contains(value, 'error') WINDOW w AS (PARTITION BY host ORDER BY recv_ts)
),
numbered AS (
    SELECT host, recv_ts, sum(starts::INT) OVER (PARTITION BY host ORDER BY recv_ts ROWS UNBOUNDED PRECEDING) AS incident
    FROM matches
)
SELECT host, min(recv_ts) AS first_ts, max(recv_ts) AS last_ts, count(*) AS error_lines
FROM numbered GROUP BY host, incident"""

HOST_SILENCES_SQL = """
WITH seen AS (SELECT DISTINCT host, recv_ts FROM log_lines),
     pauses AS (
  SELECT host, recv_ts AS last_ts, lead(recv_ts) OVER (PARTITION BY host ORDER BY recv_ts) AS resumed_ts,
         max(recv_ts) OVER () AS now
  FROM seen)
SELECT host, last_ts, resumed_ts FROM pauses
WHERE coalesce(resumed_ts, now) - last_ts > INTERVAL 1 MINUTE
"""
