"""DuckDB reference queries for the exploration reports."""

from feedrank.plans.common_sql import CURRENT_POSTS
from feedrank.schemas import FEED, ONE_HOT_COLUMNS, POSTS, USERS

_COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count("{column}") AS null_count, count(DISTINCT "{column}") AS distinct_count
    FROM {table}
    """
    for table, schema in [
        ("user_data", USERS),
        ("post_text", POSTS),
        ("feed_data", FEED),
    ]
    for column in schema.names
)

PROFILE_TABLES = f"""
    SELECT *, sum(null_count) OVER (PARTITION BY table_name)::BIGINT AS table_null_count
    FROM ({_COLUMN_PROFILES})
"""

FEED_SUMMARY = """
    SELECT count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts,
           count(DISTINCT ts::DATE) AS active_days, count(DISTINCT user_id) AS users,
           count(DISTINCT post_id) AS posts,
           count(*) FILTER (action = 'view') AS view_rows, count(*) FILTER (action = 'like') AS like_rows,
           count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
           count(*) FILTER (target IS NULL) AS unlabelled
    FROM feed_data
"""

SORT_FEED_BY_TIME = """
    SELECT row_number() OVER (ORDER BY ts, user_id, post_id, action, target NULLS FIRST) AS position, *
    FROM feed_data
"""

FEED_PREVIEW = f"SELECT * REPLACE (position::INT AS position) FROM ({SORT_FEED_BY_TIME}) WHERE position <= 5"

AGE_HISTOGRAM = """
    WITH span AS (SELECT min(age)::BIGINT AS lo, max(age)::BIGINT AS hi FROM user_data),
    binned AS (
        SELECT CASE WHEN lo = hi THEN 0 ELSE least(20 * (age - lo) // (hi - lo), 19) END AS bin
        FROM user_data, span WHERE age IS NOT NULL
    )
    SELECT b::INT AS bin, lo + b * (hi - lo) / 20 AS bin_start, lo + (b + 1) * (hi - lo) / 20 AS bin_end,
           (SELECT count(*) FROM binned WHERE binned.bin = b) AS users
    FROM range(20) bins(b), span WHERE lo < hi OR (lo = hi AND b = 0)
"""

PROFILE_VALUE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {column}::VARCHAR AS level, count(*) AS users
    FROM user_data WHERE {column} IS NOT NULL GROUP BY {column}
    """ for column in ("country", *ONE_HOT_COLUMNS))

POST_LENGTH_STATS = f"""
    WITH {CURRENT_POSTS}
    SELECT topic, count(*) AS posts, count(*) - count(text) AS null_texts,
           min(length(text))::INT AS min_length, max(length(text))::INT AS max_length,
           avg(length(text)) AS avg_length
    FROM current_posts GROUP BY topic
"""

DAILY_ACTIONS = """
    SELECT user_id, ts::DATE AS event_date, count(*) AS all_rows, count(target) AS labelled_rows,
           count(*) FILTER (target = 1) AS positives
    FROM feed_data GROUP BY ALL
"""

WEEKEND_ACTIVITY = f"""
    SELECT user_id, avg(labelled_rows) FILTER (isodow(event_date) = 6) AS saturday_avg,
           avg(labelled_rows) FILTER (isodow(event_date) = 7) AS sunday_avg,
           avg(labelled_rows) FILTER (isodow(event_date) < 6) AS weekday_avg
    FROM ({DAILY_ACTIONS}) GROUP BY user_id
"""

USER_ACTIVITY_EXTRACTS = """
    SELECT user_id, count(*) AS actions, count(*) / count(DISTINCT ts::DATE) AS avg_actions_per_day,
           count(*) / (SELECT count(*) FROM feed_data) AS row_share,
           count(*) FILTER (target = 1) / count(*) AS like_share
    FROM feed_data GROUP BY user_id
"""

ACTIVITY_VALUES = f"""
    SELECT user_id, unnest(['avg_actions_per_day', 'row_share']) AS measure,
           unnest([avg_actions_per_day, row_share]) AS value
    FROM ({USER_ACTIVITY_EXTRACTS})
"""

_USER_IQR_FENCES = f"""
    quartiles AS (
        SELECT measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM ({ACTIVITY_VALUES}) GROUP BY measure
    ),
    fenced AS (
        SELECT *, value BETWEEN low - 1e-9 * abs(low) AND high + 1e-9 * abs(high) AS inside
        FROM ({ACTIVITY_VALUES}) JOIN quartiles USING (measure)
    )
"""

ACTIVITY_BOX_STATS = f"""
    WITH {_USER_IQR_FENCES}
    SELECT measure, count(*) AS users, q1, median, q3, min(value) FILTER (inside) AS whisker_low,
           max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
    FROM fenced GROUP BY ALL
"""

DROP_ACTIVITY_OUTLIERS = f"""
    WITH {_USER_IQR_FENCES}
    SELECT * FROM feed_data
    WHERE user_id IN (SELECT user_id FROM fenced WHERE inside AND measure = 'avg_actions_per_day')
"""

JOIN_LOSS_REPORT = """
    WITH outcomes AS (SELECT unnest(['unknown_user', 'unknown_post', 'no_vector', 'kept']) AS outcome),
    sorted_rows AS (
        SELECT *, CASE WHEN user_id NOT IN (SELECT user_id FROM user_data) THEN 'unknown_user'
                       WHEN post_id NOT IN (SELECT post_id FROM post_text) THEN 'unknown_post'
                       WHEN post_id NOT IN (SELECT post_id FROM post_vectors) THEN 'no_vector'
                       ELSE 'kept' END AS outcome
        FROM feed_data
    )
    SELECT outcome, count(ts) AS row_count, count(target) AS labelled_rows,
           count(*) FILTER (target = 1) AS positives, count(DISTINCT user_id) AS users,
           count(DISTINCT post_id) AS posts
    FROM outcomes LEFT JOIN sorted_rows USING (outcome) GROUP BY outcome
"""

ENGAGEMENT_BY_SEGMENT = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {column}::VARCHAR AS level, topic, count(DISTINCT user_id) AS users,
           count(*) AS labelled_rows, count(*) FILTER (target = 1) AS positives,
           positives / labelled_rows AS like_rate
    FROM feed_data JOIN user_data USING (user_id) JOIN post_text USING (post_id)
    WHERE target IS NOT NULL GROUP BY {column}, topic
    """ for column in ONE_HOT_COLUMNS)

LATE_LIKES = """
    WITH late AS (
        SELECT user_id, post_id, min(ts) FILTER (action = 'like') AS first_like_at,
               count(*) FILTER (action = 'like') AS like_rows
        FROM feed_data GROUP BY ALL HAVING like_rows > 0 AND count(*) FILTER (target = 1) = 0
    )
    SELECT user_id, post_id, first_like_at, like_rows,
           count(*) FILTER (action = 'view' AND ts <= first_like_at) AS views_before
    FROM late JOIN feed_data USING (user_id, post_id) GROUP BY ALL
"""

LIKE_DELAY = """
    WITH like_times AS (SELECT DISTINCT user_id, post_id, ts FROM feed_data WHERE action = 'like'),
    view_times AS (
        SELECT user_id, post_id, ts, max(target) AS target FROM feed_data WHERE action = 'view' GROUP BY ALL
    )
    SELECT l.user_id, l.post_id, l.ts AS liked_at, v.ts AS viewed_at,
           (epoch_us(l.ts) - epoch_us(v.ts)) // 1000000 AS delay_seconds, v.target AS view_target
    FROM like_times l
    ASOF LEFT JOIN view_times v ON l.user_id = v.user_id AND l.post_id = v.post_id AND l.ts >= v.ts
"""
