"""Common table expressions shared by the DuckDB reference queries of several plans."""

_SPLIT = """
    split_rows AS (
        SELECT *, CASE WHEN row_number() OVER (ORDER BY ts, user_id, post_id, target)
                            > count(*) OVER () - count(*) OVER () // 5
                       THEN 'test' ELSE 'train' END AS split
        FROM {source} WHERE target IS NOT NULL
    ),
    train AS (SELECT * FROM split_rows WHERE split = 'train'),
    test AS (SELECT * FROM split_rows WHERE split = 'test')
"""

LABELLED_SPLIT = _SPLIT.format(source="feed_data")

WIDENED_SPLIT = _SPLIT.format(
    source="feed_data JOIN user_data USING (user_id) JOIN post_text USING (post_id)"
)

LIKED_PAIRS = (
    "likes AS (SELECT DISTINCT user_id, post_id FROM feed_data WHERE target = 1)"
)

_USER_STATISTICS = """
    {name} AS (
        SELECT user_id, count(target) AS labelled_rows, count(DISTINCT ts::DATE) AS active_days,
               count(target) / count(DISTINCT ts::DATE) AS user_avg_actions_per_day,
               count(target) / (SELECT count(*) FROM {source}) AS user_target_ratio,
               count(*) FILTER (target = 1) / nullif(count(target), 0) AS user_like_ratio
        FROM {source} GROUP BY user_id
    )
"""

LOG_STATISTICS = _USER_STATISTICS.format(name="log_statistics", source="feed_data")

TRAIN_STATISTICS = _USER_STATISTICS.format(name="train_statistics", source="train")

CURRENT_POSTS = """
    current_posts AS (
        SELECT post_id, text, topic, update_id, updated_at FROM post_updates
        QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY updated_at DESC, update_id DESC) = 1
        UNION ALL
        SELECT post_id, text, topic, NULL, NULL FROM post_text ANTI JOIN post_updates USING (post_id)
    )
"""

EMBEDDING_COMPONENTS = ", ".join(
    f"CASE WHEN NOT isnan(embedding[{i + 1}]) THEN embedding[{i + 1}] END AS embedding_{i}"
    for i in range(10)
)

PARSE_TIMESTAMP = r"""
    CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND NOT starts_with({text}, '0000')
         THEN try_cast({text} AS TIMESTAMP) END
"""

PARSED_LINES = rf"""
    cut_lines AS (
        SELECT *, regexp_replace(coalesce(line, ''), '\r\z', '') AS content, string_split(content, ',') AS f
        FROM feed_export
    ),
    parsed_lines AS (
        SELECT file_id, line_no, line, {PARSE_TIMESTAMP.format(text="f[1]")} AS ts,
               CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS user_id,
               CASE WHEN regexp_full_match(f[3], '[0-9]+') THEN try_cast(f[3] AS BIGINT) END AS post_id,
               f[4] AS action,
               CASE WHEN f[5] IN ('1', '1.0') THEN 1 WHEN f[5] IN ('0', '0.0') THEN 0 END AS target,
               CASE WHEN content = 'timestamp,user_id,post_id,action,target' THEN 'header'
                    WHEN content = '' THEN 'blank'
                    WHEN len(f) <> 5 THEN 'field_count'
                    WHEN ts IS NULL THEN 'timestamp'
                    WHEN user_id IS NULL THEN 'user_id'
                    WHEN post_id IS NULL THEN 'post_id'
                    WHEN f[4] NOT IN ('view', 'like') THEN 'action'
                    WHEN f[5] NOT IN ('0', '1', '0.0', '1.0', '') THEN 'target'
                    ELSE 'valid' END AS verdict
        FROM cut_lines
    )
"""
