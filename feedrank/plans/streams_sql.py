"""DuckDB reference queries for the streaming jobs, written as batch equivalents."""

from feedrank.plans.common_sql import LOG_STATISTICS, PARSED_LINES

STREAM_INGEST_FEED_CSV = f"""
    WITH {PARSED_LINES}
    SELECT file_id, count(*) FILTER (verdict = 'valid') AS loaded,
           count(*) FILTER (verdict = 'header') AS headers,
           count(*) FILTER (verdict NOT IN ('valid', 'header')) AS quarantined,
           min(ts) FILTER (verdict = 'valid') AS first_ts, max(ts) FILTER (verdict = 'valid') AS last_ts
    FROM parsed_lines GROUP BY file_id
"""

STREAM_LIKES_TABLE = """
    SELECT user_id, post_id, min(ts) AS first_liked_at FROM feed_data WHERE target = 1 GROUP BY ALL
"""

STREAM_USER_FEATURES = f"WITH {LOG_STATISTICS} SELECT * FROM log_statistics"

STREAM_TOPIC_ENGAGEMENT = """
    SELECT date_trunc('hour', ts) AS hour_start, topic, count(*) FILTER (action = 'view') AS view_rows,
           count(*) FILTER (action = 'like') AS like_rows, count(target) AS labelled_rows,
           count(*) FILTER (target = 1) AS positives, positives / nullif(labelled_rows, 0) AS like_rate
    FROM feed_data JOIN post_text USING (post_id) GROUP BY hour_start, topic
"""

STREAM_LABEL_VIEWS = """
    SELECT ts, user_id, post_id, target,
           EXISTS (
               SELECT 1 FROM feed_data l
               WHERE l.action = 'like' AND l.user_id = v.user_id AND l.post_id = v.post_id
                 AND l.ts BETWEEN v.ts AND v.ts + INTERVAL 60 SECOND
           )::INT AS liked_at_once
    FROM feed_data v WHERE action = 'view'
"""
