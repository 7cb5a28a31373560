"""DuckDB reference queries for the feature jobs."""

from feedrank.plans.common_sql import (
    CURRENT_POSTS,
    LABELLED_SPLIT,
    TRAIN_STATISTICS,
    WIDENED_SPLIT,
)
from feedrank.schemas import ONE_HOT_COLUMNS, TARGET_ENCODED_COLUMNS

APPLY_USER_FEATURES = f"""
    WITH {WIDENED_SPLIT}, {TRAIN_STATISTICS}
    SELECT ts, user_id, post_id, target, split, coalesce(age, 0) AS age, coalesce(city, '0') AS city,
           coalesce(exp_group, 0) AS exp_group, coalesce(gender, 0) AS gender,
           coalesce(length(text), 0)::INT AS length, coalesce(os, '0') AS os,
           coalesce(source, '0') AS source, coalesce(topic, '0') AS topic,
           coalesce(user_avg_actions_per_day, 0) AS user_avg_actions_per_day,
           coalesce(user_like_ratio, 0) AS user_like_ratio,
           coalesce(user_target_ratio, 0) AS user_target_ratio
    FROM split_rows LEFT JOIN train_statistics USING (user_id)
"""

_TARGET_ENCODINGS = """
    SELECT level, n, CASE WHEN n < 2 THEN prior ELSE trust * mean + (1 - trust) * prior END AS code
    FROM (
        SELECT {column} AS level, count(*) FILTER (split = 'train') AS n, 1 / (1 + exp(1 - n)) AS trust,
               avg((target = 1)::INT) FILTER (split = 'train') AS mean,
               (SELECT avg((target = 1)::INT) FROM {source} WHERE split = 'train') AS prior
        FROM {source} GROUP BY {column}
    )
"""

_ONE_HOT = """
    list_transform(
        (SELECT coalesce(list_sort(list(DISTINCT {column}), 'ASC', 'NULLS FIRST'), [])
         FROM {source} WHERE split = 'train'),
        lambda known: (known IS NOT DISTINCT FROM {column})::INT
    )
"""

TARGET_ENCODE = f"WITH {WIDENED_SPLIT} " + " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, level, n AS train_rows, code AS encoded
    FROM ({_TARGET_ENCODINGS.format(column=column, source="split_rows")})
    """ for column in TARGET_ENCODED_COLUMNS)

_USER_SLOTS = [
    f"{_ONE_HOT.format(column=name, source='split_rows')} AS {name}_hot"
    for name in ONE_HOT_COLUMNS
]

ONE_HOT_ENCODE = (
    f"WITH {WIDENED_SPLIT} SELECT user_id, {', '.join(_USER_SLOTS)} FROM user_data"
)

ENCODE_TRAIN_TEST = f"""
    WITH filled AS ({APPLY_USER_FEATURES}),
    cities AS ({_TARGET_ENCODINGS.format(column="city", source="filled")}),
    topics AS ({_TARGET_ENCODINGS.format(column="topic", source="filled")})
    SELECT ts, user_id, post_id, target, split, age, length,
           user_avg_actions_per_day, user_target_ratio, user_like_ratio,
           cities.code AS city_code, topics.code AS topic_code,
           {" || ".join(_ONE_HOT.format(column=name, source="filled") for name in ONE_HOT_COLUMNS)} AS one_hot
    FROM filled JOIN cities ON city = cities.level JOIN topics ON topic = topics.level
"""

CHOOSE_ENCODERS = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(DISTINCT {column}) AS levels,
           CASE WHEN levels < 6 THEN 'one_hot' ELSE 'target' END AS encoder
    FROM feed_data JOIN user_data USING (user_id) JOIN post_text USING (post_id) WHERE target IS NOT NULL
    """ for column in ("country", *ONE_HOT_COLUMNS, *TARGET_ENCODED_COLUMNS))

CLASS_WEIGHTS = f"""
    WITH {LABELLED_SPLIT}
    SELECT target, count(*) AS train_rows, count(*) / sum(count(*)) OVER () AS share,
           max(count(*)) OVER () / count(*) AS weight
    FROM train GROUP BY target
"""

_OPENING_WORDS = rf"""
    {CURRENT_POSTS},
    openings AS (
        SELECT post_id, regexp_split_to_array(text, '[.!?][\s\v\x85\pZ]*|\n\n')[:3] AS sentences,
               regexp_extract_all(lower(array_to_string(sentences, ' ')), '[\pL\pN_]+') AS words
        FROM current_posts
    ),
    frequency AS (
        SELECT word, count(DISTINCT post_id) AS posts
        FROM (SELECT post_id, unnest(words) AS word FROM openings) GROUP BY word
    )
"""

WORD_DOCUMENT_FREQUENCY = f"WITH {_OPENING_WORDS} SELECT word, posts FROM frequency"

FULL_TEXT_WORD_FREQUENCY = rf"""
    WITH {CURRENT_POSTS}
    SELECT word, count(DISTINCT post_id) AS posts
    FROM (SELECT post_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]+')) AS word FROM current_posts)
    GROUP BY word
"""

POPULAR_WORD_FLAGS = f"""
    WITH {_OPENING_WORDS},
    popular AS (SELECT coalesce(list(word ORDER BY posts DESC, word)[:10], []) AS chosen FROM frequency)
    SELECT post_id, list_transform(chosen, lambda w: coalesce(list_contains(words, w), false)::INT) AS flags
    FROM openings, popular
"""

BACKFILL_POINT_IN_TIME_FEATURES = """
    WITH history AS (
        SELECT *, rank() OVER (ORDER BY ts) - 1 AS n, count(target) OVER earlier AS c,
               count(*) FILTER (target = 1) OVER earlier AS s, count(DISTINCT ts::DATE) OVER earlier AS d
        FROM feed_data
        WINDOW earlier AS (
            PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
        )
    )
    SELECT ts, user_id, post_id, target, if(c = 0, 0, c / d) AS user_avg_actions_per_day,
           if(c = 0, 0, c / n) AS user_target_ratio, if(c = 0, 0, s / c) AS user_like_ratio
    FROM history WHERE target IS NOT NULL
"""
