"""DuckDB reference queries for the incremental jobs, written as full rebuilds."""

from feedrank.plans.common_sql import CURRENT_POSTS

MERGE_LIKES_BATCHES = """
    WITH weekly AS (SELECT *, date_trunc('week', ts)::DATE AS week FROM feed_data),
    offers AS (SELECT DISTINCT week, user_id, post_id FROM weekly WHERE target = 1),
    firsts AS (SELECT min(week) AS week FROM offers GROUP BY user_id, post_id)
    SELECT week_start, (SELECT count(*) FROM offers WHERE week = week_start) AS offered,
           (SELECT count(*) FROM firsts WHERE week = week_start) AS inserted,
           (SELECT count(*) FROM firsts WHERE week <= week_start) AS table_rows
    FROM (SELECT DISTINCT week AS week_start FROM weekly)
"""

REFRESH_USER_FEATURES = """
    WITH months AS (SELECT DISTINCT date_trunc('month', ts)::DATE AS month_start FROM feed_data)
    SELECT month_start, user_id, count(target) / count(DISTINCT ts::DATE) AS user_avg_actions_per_day,
           count(target) / sum(count(*)) OVER (PARTITION BY month_start) AS user_target_ratio,
           count(*) FILTER (target = 1) / nullif(count(target), 0) AS user_like_ratio
    FROM months JOIN feed_data ON ts < month_start + INTERVAL 1 MONTH GROUP BY month_start, user_id
"""

UPSERT_POST_TABLE = f"""
    WITH {CURRENT_POSTS}
    SELECT post_id, text, topic, length(text)::INT AS length, update_id, updated_at FROM current_posts
"""
