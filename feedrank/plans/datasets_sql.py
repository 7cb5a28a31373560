"""DuckDB reference queries for the dataset job results that do not depend on random sampling."""

from feedrank.plans.common_sql import EMBEDDING_COMPONENTS

STRATUM_QUOTAS = """
    WITH whole_log AS (SELECT count(*)::HUGEINT AS total FROM feed_data)
    SELECT user_id, target, count(*) AS group_rows,
           ((count(*) * (total // 16) + total - 1) // total)::BIGINT AS quota
    FROM feed_data, whole_log WHERE target IS NOT NULL GROUP BY user_id, target, total
"""

SPLIT_BY_TIME = """
    SELECT *, CASE WHEN row_number() OVER (ORDER BY ts, user_id, post_id, action, target NULLS FIRST)
                        > count(*) OVER () - count(*) OVER () // 5
                   THEN 'test' ELSE 'train' END AS split
    FROM feed_data
"""

TRAINING_SET_WITH_EMBEDDINGS = f"""
    SELECT ts, user_id, post_id, action, target, gender, age, country, city, exp_group, os, source, topic,
           length(text)::INT AS length, {EMBEDDING_COMPONENTS}
    FROM feed_data JOIN user_data USING (user_id) JOIN post_text USING (post_id)
    JOIN (SELECT post_id, embedding[:10] AS embedding FROM post_vectors) USING (post_id)
    WHERE target IS NOT NULL
"""
