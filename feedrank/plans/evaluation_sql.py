"""DuckDB reference queries for the evaluation reports."""

from feedrank.plans.common_sql import LABELLED_SPLIT, LOG_STATISTICS, TRAIN_STATISTICS
from feedrank.schemas import USER_STATISTICS

_BASELINE = f"""
    {LABELLED_SPLIT},
    by_user AS (SELECT user_id, count(*) AS m, count(*) FILTER (target = 1) AS a FROM train GROUP BY ALL),
    by_post AS (SELECT post_id, count(*) AS n, count(*) FILTER (target = 1) AS b FROM train GROUP BY ALL),
    scored AS (
        SELECT ts, user_id, post_id, target, m IS NOT NULL AS user_seen, n IS NOT NULL AS post_seen,
               ((coalesce(a, 0) + 1) * (coalesce(b, 0) + 1))
                   / ((coalesce(m, 0) + 10) * (coalesce(n, 0) + 10)) AS score
        FROM test LEFT JOIN by_user USING (user_id) LEFT JOIN by_post USING (post_id)
    )
"""

# Expects a `grouped` CTE of scored rows with group key `g`. ROC-AUC is computed from mid-ranks (Mann-Whitney).
_QUALITY = """
    ranked AS (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
               avg((target = 1)::INT) OVER (PARTITION BY g ORDER BY score DESC) AS precision_at,
               row_number() OVER (PARTITION BY g, user_id ORDER BY score DESC, ts, post_id, target) AS place
        FROM grouped WINDOW rising AS (PARTITION BY g ORDER BY score)
    ),
    quality AS (
        SELECT {key} count(*) AS test_rows, count(DISTINCT user_id) AS test_users,
               count(*) FILTER (target = 1) AS positives,
               (sum(mid_rank) FILTER (target = 1) - positives * (positives + 1) / 2)
                   / nullif(positives * (test_rows - positives), 0) AS roc_auc,
               avg(precision_at) FILTER (target = 1) AS average_precision,
               count(DISTINCT user_id) FILTER (target = 1 AND place <= 5) / nullif(test_users, 0) AS hit_rate
        FROM ranked GROUP BY {key} ()
    )
"""

MODEL_REPORT = f"""
    WITH {_BASELINE}, grouped AS (SELECT *, 0 AS g FROM scored), {_QUALITY.format(key="")}
    SELECT * FROM quality
"""

THRESHOLD_CURVE = f"""
    WITH {_BASELINE}
    SELECT DISTINCT dense_rank() OVER w AS position, score AS threshold,
           count(*) FILTER (target = 1) OVER w AS true_positives,
           count(*) FILTER (target <> 1) OVER w AS false_positives,
           true_positives / (true_positives + false_positives) AS precision_at,
           true_positives / nullif(count(*) FILTER (target = 1) OVER (), 0) AS recall_at,
           false_positives / nullif(count(*) FILTER (target <> 1) OVER (), 0) AS false_positive_rate
    FROM scored WINDOW w AS (ORDER BY score DESC)
"""

TOP_FIVE_PER_USER = f"""
    WITH {_BASELINE}
    SELECT user_id, (row_number() OVER w)::INT AS rank, ts, post_id, target, score,
           bool_or(target = 1) OVER w AS hit
    FROM scored WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, ts, post_id, target) QUALIFY rank <= 5
"""

METRICS_BY_EXP_GROUP = f"""
    WITH {_BASELINE},
    grouped AS (SELECT scored.*, exp_group AS g FROM scored LEFT JOIN user_data USING (user_id)),
    {_QUALITY.format(key="g,")}
    SELECT g AS exp_group, test_rows, positives, roc_auc, average_precision, hit_rate FROM quality
"""

COLD_START_REPORT = f"""
    WITH {_BASELINE},
    grouped AS (SELECT *, [user_seen, post_seen] AS g FROM scored),
    {_QUALITY.format(key="g,")}
    SELECT g[1] AS user_seen, g[2] AS post_seen, test_rows, test_users AS users, positives, roc_auc
    FROM quality
"""

WEEKLY_BACKTEST = f"""
    WITH labelled AS (SELECT *, date_trunc('week', ts)::DATE AS g FROM feed_data WHERE target IS NOT NULL),
    grouped AS (
        SELECT *, ((count(*) FILTER (target = 1) OVER u + 1) * (count(*) FILTER (target = 1) OVER p + 1))
                      / ((count(*) OVER u + 10) * (count(*) OVER p + 10)) AS score
        FROM labelled
        WINDOW u AS (PARTITION BY user_id ORDER BY g RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
               p AS (PARTITION BY post_id ORDER BY g RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
    ),
    {_QUALITY.format(key="g,")}
    SELECT g AS week_start, (SELECT count(*) FROM labelled WHERE labelled.g < quality.g) AS train_rows,
           test_rows, roc_auc, hit_rate
    FROM quality WHERE g > (SELECT min(g) FROM labelled)
"""

TRAIN_SERVE_SKEW = (
    f"WITH {LABELLED_SPLIT}, {TRAIN_STATISTICS}, {LOG_STATISTICS} "
    + " UNION ALL ".join(f"""
    SELECT '{name}' AS statistic, count(*) AS users, avg(t.{name}) AS train_mean, avg(s.{name}) AS serve_mean,
           avg(abs(t.{name} - s.{name})) AS mean_gap, max(abs(t.{name} - s.{name})) AS max_gap
    FROM train_statistics t JOIN log_statistics s USING (user_id) HAVING count(*) > 0
    """ for name in USER_STATISTICS)
)

RECOMMENDATION_BACKTEST = f"""
    WITH {LABELLED_SPLIT},
    likes AS (SELECT DISTINCT user_id, post_id FROM train WHERE target = 1),
    chart AS (
        SELECT post_id, count(user_id) AS likers FROM post_text LEFT JOIN likes USING (post_id) GROUP BY ALL
    ),
    lists AS (
        SELECT user_id, post_id, row_number() OVER (PARTITION BY user_id ORDER BY likers DESC, post_id) AS place
        FROM (SELECT * FROM (SELECT DISTINCT user_id FROM test), chart)
        ANTI JOIN likes USING (user_id, post_id) QUALIFY place <= 10
    ),
    hits AS (SELECT user_id, place FROM lists JOIN test USING (user_id, post_id) WHERE target = 1),
    counts AS (
        SELECT k::INT AS k, (SELECT count(DISTINCT user_id) FROM test) AS users,
               (SELECT count(DISTINCT user_id) FROM hits WHERE place <= k) AS hit_users,
               (SELECT count(DISTINCT post_id) FROM lists WHERE place <= k) AS posts_listed
        FROM range(1, 11) sizes(k)
    )
    SELECT k, users, hit_users, hit_users / nullif(users, 0) AS hit_rate, posts_listed FROM counts
"""
