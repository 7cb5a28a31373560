"""DuckDB reference query for the row counts of a full rebuild."""

from feedrank.plans.common_sql import LIKED_PAIRS
from feedrank.plans.datasets_sql import TRAINING_SET_WITH_EMBEDDINGS
from feedrank.plans.serving_sql import SERVING_TABLE_SIZES

REBUILD_RECOMMENDER = f"""
    WITH {LIKED_PAIRS},
    training AS (SELECT count(*) AS n FROM ({TRAINING_SET_WITH_EMBEDDINGS})),
    lists AS (
        SELECT least(10, (SELECT count(*) FROM post_text) - count(post_id)) AS n
        FROM user_data LEFT JOIN (FROM likes SEMI JOIN post_text USING (post_id)) USING (user_id)
        GROUP BY user_id
    )
    SELECT * FROM ({SERVING_TABLE_SIZES})
    UNION ALL SELECT 'training_set', n FROM training
    UNION ALL SELECT 'test_scores', n // 5 FROM training
    UNION ALL SELECT 'recommendations', coalesce(sum(n), 0)::BIGINT FROM lists
"""
