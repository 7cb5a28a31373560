"""DuckDB reference queries for the serving tables."""

from feedrank.plans.common_sql import EMBEDDING_COMPONENTS, LIKED_PAIRS, LOG_STATISTICS

USER_FEATURE_TABLE = f"""
    WITH {LOG_STATISTICS}
    SELECT user_id, gender, age, city, exp_group, os, source,
           user_avg_actions_per_day, user_target_ratio, user_like_ratio
    FROM user_data LEFT JOIN log_statistics USING (user_id)
"""

POST_FEATURE_TABLE = (
    "SELECT post_id, text, topic, length(text)::INT AS length FROM post_text"
)

LIKES_TABLE = f"WITH {LIKED_PAIRS} SELECT user_id, post_id FROM likes"

POST_EMBEDDING_TABLE = f"""
    SELECT post_id, text, topic, length(text)::INT AS length, {EMBEDDING_COMPONENTS}
    FROM post_text LEFT JOIN post_vectors USING (post_id)
"""

SERVING_TABLE_SIZES = f"""
    SELECT 'users' AS table_name, count(*) AS row_count FROM user_data
    UNION ALL SELECT 'posts', count(*) FROM post_text
    UNION ALL SELECT 'likes', count(*) FROM ({LIKES_TABLE})
"""

REHEARSE_PUBLISHING = f"""
    WITH steps(step, mode, outcome, copies) AS (
        VALUES (1, 'fail', 'written', 1), (2, 'append', 'written', 2),
               (3, 'fail', 'refused', 2), (4, 'replace', 'written', 1)
    )
    SELECT step, table_name, mode, outcome, row_count * copies AS row_count
    FROM steps, ({SERVING_TABLE_SIZES})
"""

PUBLISH_SAVED_TABLES = f"""
    SELECT table_name, user_id, post_id, * EXCLUDE (table_name, user_id, post_id) FROM (
        SELECT 'users' AS table_name, * FROM ({USER_FEATURE_TABLE})
        UNION ALL BY NAME SELECT 'posts' AS table_name, * FROM ({POST_FEATURE_TABLE})
        UNION ALL BY NAME SELECT 'likes' AS table_name, * FROM ({LIKES_TABLE})
    )
"""
