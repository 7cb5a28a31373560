"""DuckDB reference queries for the ingestion jobs."""

from feedrank.plans.common_sql import PARSED_LINES, PARSE_TIMESTAMP

INGEST_FEED_CSV = f"""
    WITH {PARSED_LINES}
    SELECT file_id, line_no, ts, user_id, post_id, action, target FROM parsed_lines WHERE verdict = 'valid'
"""

FEED_CSV_QUARANTINE = f"""
    WITH {PARSED_LINES}
    SELECT file_id, line_no, line, verdict AS reason FROM parsed_lines
    WHERE verdict NOT IN ('valid', 'header')
"""

APPEND_FEED_BATCHES = f"""
    WITH {PARSED_LINES},
    combined AS (
        SELECT ts, user_id, target, false AS appended FROM feed_data
        UNION ALL
        SELECT ts, user_id, target, true FROM parsed_lines WHERE verdict = 'valid'
    )
    SELECT ts::DATE AS event_date, count(*) AS row_count, count(*) FILTER (appended) AS appended_rows,
           count(*) FILTER (target = 1) AS positives, count(DISTINCT user_id) AS users
    FROM combined GROUP BY ALL
"""

TIME_ORDER_CHECK = f"""
    WITH lines AS (
        SELECT file_id, line_no, {PARSE_TIMESTAMP.format(text="split_part(line, ',', 1)")} AS ts
        FROM feed_export WHERE contains(line, ',')
    ),
    steps AS (
        SELECT *, ts < lag(ts) OVER w AS backwards, file_id = lag(file_id) OVER w AS same_file
        FROM lines WHERE ts IS NOT NULL WINDOW w AS (ORDER BY file_id, line_no)
    )
    SELECT file_id, count(ts) AS timed_lines, count(*) FILTER (backwards AND same_file) AS descents,
           min(line_no) FILTER (backwards AND same_file) AS first_descent, descents = 0 AS is_ordered,
           count(*) FILTER (backwards AND NOT same_file) > 0 AS starts_early
    FROM (SELECT DISTINCT file_id FROM feed_export) LEFT JOIN steps USING (file_id) GROUP BY file_id
"""

POSTS_CSV_ROUND_TRIP = (
    "SELECT update_id, post_id, updated_at, text, topic FROM post_updates"
)
