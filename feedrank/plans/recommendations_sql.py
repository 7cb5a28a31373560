"""DuckDB reference queries for the model-free recommenders, using brute force over all user-post pairs."""

from feedrank.plans.common_sql import LIKED_PAIRS

_POST_POPULARITY = f"""
    {LIKED_PAIRS},
    chart AS (
        SELECT post_id, count(user_id) AS likers FROM post_text LEFT JOIN likes USING (post_id) GROUP BY ALL
    )
"""

RECOMMEND_FIXED_SCORER = f"""
    WITH {LIKED_PAIRS},
    pairs AS (
        SELECT user_id, post_id, coalesce(age, 0)::HUGEINT * 37 + size + (user_id::HUGEINT + 1) * post_id AS raw
        FROM user_data, (SELECT post_id, coalesce(length(text), 0) AS size FROM post_text)
        WHERE user_id IN (SELECT user_id FROM feed_data)
    ),
    lists AS (
        SELECT user_id, post_id, ((raw % 1009 + 1009) % 1009)::DOUBLE / 1009 AS score,
               row_number() OVER (PARTITION BY user_id ORDER BY score DESC, post_id) AS place
        FROM pairs ANTI JOIN likes USING (user_id, post_id) QUALIFY place <= 10
    )
    SELECT user_id, place::INT AS rank, post_id AS id, text, topic, score
    FROM lists JOIN post_text USING (post_id)
"""

TOP_POSTS = f"""
    WITH {_POST_POPULARITY}
    SELECT (row_number() OVER (ORDER BY likers DESC, post_id))::INT AS rank, post_id AS id, text, topic, likers
    FROM chart JOIN post_text USING (post_id) QUALIFY rank <= 10
"""

RECOMMEND_POPULAR = f"""
    WITH {_POST_POPULARITY}
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY likers DESC, post_id))::INT AS rank,
           post_id, likers
    FROM (SELECT user_id, chart.* FROM user_data, chart) ANTI JOIN likes USING (user_id, post_id)
    QUALIFY rank <= 10
"""

RECOMMEND_AS_OF_REQUEST = """
    WITH requests AS (
        SELECT DISTINCT request_id, user_id, request_time, request_time::DATE AS day,
               coalesce(post_limit, 10) AS wanted
        FROM rec_requests SEMI JOIN user_data USING (user_id) WHERE request_time IS NOT NULL
    ),
    likes AS (SELECT user_id, post_id, min(ts) AS ts FROM feed_data WHERE target = 1 GROUP BY ALL),
    charts AS (
        SELECT day, post_id, count(*) FILTER (ts::DATE < day) AS likers
        FROM (SELECT day, post_id FROM (SELECT DISTINCT day FROM requests), post_text)
        LEFT JOIN likes USING (post_id) GROUP BY ALL
    )
    SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY likers DESC, post_id))::INT AS rank,
           user_id, post_id, likers
    FROM requests JOIN charts USING (day) LEFT JOIN likes USING (user_id, post_id)
    WHERE ts IS NULL OR ts >= request_time QUALIFY rank <= wanted
"""

VALIDATE_REQUESTS = f"""
    WITH {LIKED_PAIRS},
    liked AS (SELECT user_id, count(*) AS n FROM likes JOIN post_text USING (post_id) GROUP BY ALL),
    checked AS (
        SELECT DISTINCT request_id, user_id, post_limit, (SELECT count(*) FROM post_text) AS catalogue,
               CASE WHEN user_id IS NULL THEN 'missing_user' WHEN request_time IS NULL THEN 'missing_time'
                    WHEN user_id NOT IN (SELECT user_id FROM user_data) THEN 'unknown_user'
                    ELSE 'ok' END AS status
        FROM rec_requests
    )
    SELECT request_id, user_id, status, CASE WHEN status = 'ok' THEN coalesce(n, 0) END AS liked_posts,
           catalogue - liked_posts AS candidates,
           CASE WHEN status = 'ok' THEN least(candidates, greatest(coalesce(post_limit, 10), 0))
           END AS list_size
    FROM checked LEFT JOIN liked USING (user_id)
"""
