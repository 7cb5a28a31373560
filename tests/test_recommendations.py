"""Tests for recommendations from the like model and the latent factor model."""

import shutil
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from feedrank.ml.recommender import Recommender
from feedrank.ml.shortlists import (
    ShortlistLimits,
    segment_shortlists,
    assign_user_segments,
)
from feedrank.operators.training_rows import Views
from feedrank.plans import (
    incremental,
    ingestion_sql,
    recommendations,
    recommendations_sql,
    serving_sql,
    streams,
)
from feedrank.plans.common_sql import CURRENT_POSTS, LABELLED_SPLIT
from feedrank.plans.serving import ServingTables, TableNames, embed_new_posts
from feedrank.schemas import EMBEDDING_COLUMNS, LIKES, USER_STATISTICS, SchemaError
from feedrank.sources.folders import Folder
from feedrank.sources.inputs import RawTables
from feedrank.sources.publishing import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_ranked_lists,
    run_duckdb_query,
    fail_before_commit,
    collect_sorted_rows,
    write_tables,
)

RANKED_SQL = """
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, post_id))::INT AS rank,
           post_id, text, topic, score
    FROM all_pairs JOIN post_text USING (post_id)
    ANTI JOIN (FROM feed_data WHERE target = 1) USING (user_id, post_id)
"""
RESPONSES_SQL = f"""
    SELECT request_id, rank, user_id, post_id, text, topic, score
    FROM (SELECT DISTINCT * FROM rec_requests) JOIN ({RANKED_SQL}) USING (user_id)
    WHERE request_time IS NOT NULL AND rank <= coalesce(post_limit, 10)
"""
FACTOR_CANDIDATES_SQL = f"""
    WITH {LABELLED_SPLIT},
    likes AS (SELECT DISTINCT user_id, post_id FROM train SEMI JOIN post_text USING (post_id) WHERE target = 1)
    SELECT user_id, post_id, (user_id, post_id) IN (SELECT (user_id, post_id) FROM test WHERE target = 1) AS hit
    FROM (FROM (SELECT DISTINCT user_id FROM likes), (SELECT DISTINCT post_id FROM likes))
    ANTI JOIN likes USING (user_id, post_id)
"""


@pytest.fixture(scope="module")
def served(spark, odd_dir, tmp_path_factory):
    """Save a model trained on the edge-case tables and compute Spark ML reference scores for all user-post pairs."""
    out = Folder(spark, str(tmp_path_factory.mktemp("served")))
    model, tables = recommendations.load_for_serving(RawTables(spark, odd_dir), out)
    pairs = create_df(
        spark,
        collect_sorted_rows(
            run_duckdb_query(
                odd_dir, "SELECT user_id, post_id FROM user_data, post_text"
            )
        ),
        LIKES,
    )
    all_pairs = model.score(Views(pairs, tables.users, tables.posts)).toArrow()
    return SimpleNamespace(
        out=out,
        model=model,
        expected=lambda sql: run_duckdb_query(odd_dir, sql, all_pairs=all_pairs),
    )


@pytest.fixture
def with_model(served, folder):
    """Return a per-test output folder containing a copy of the served model."""
    shutil.copytree((served.out / "models").path, (folder / "models").path)
    return folder


@pytest.fixture(scope="module")
def medium_out(tmp_path_factory):
    return str(tmp_path_factory.mktemp("medium"))


@pytest.fixture(scope="module")
def exact_lists(spark, medium_dir, medium_out):
    return recommendations.recommend_all_users(spark, medium_dir, medium_out)


def test_recommendations_match_brute_force_scoring(spark, odd_dir, served):
    actual = recommendations.recommend_all_users(spark, odd_dir, served.out.path)
    assert_same_rows(
        actual,
        served.expected(f"SELECT * EXCLUDE text FROM ({RANKED_SQL}) WHERE rank <= 10"),
    )
    assert len((served.out / "models").names()) == 1


def test_serves_valid_requests_and_rejects_invalid_ones(spark, odd_dir, served):
    responses = recommendations.recommend_requests(spark, odd_dir, served.out.path)
    assert_same_rows(
        responses.withColumnRenamed("id", "post_id"), served.expected(RESPONSES_SQL)
    )
    invalid_sql = f"SELECT request_id, status FROM ({recommendations_sql.VALIDATE_REQUESTS}) WHERE status <> 'ok'"
    rejected = (
        Warehouse(served.out).read("rejected_requests").select("request_id", "status")
    )
    assert_same_rows(rejected, run_duckdb_query(odd_dir, invalid_sql))


@pytest.mark.parametrize(
    "keeper", [streams.stream_likes_table, incremental.merge_likes_batches]
)
def test_post_is_excluded_after_its_like_is_ingested(
    spark, tmp_path, with_model, keeper
):
    data_dir = write_tables(tmp_path / "raw", make_edge_case_tables())
    before = collect_ranked_lists(
        recommendations.recommend_all_users(spark, data_dir, with_model.path), "user_id"
    )
    user, (top_post, *other_posts) = min(before.items())
    keeper(
        spark,
        write_tables(data_dir, {"feed_data": [(at(), user, top_post, "view", 1)]}),
        with_model.path,
    )
    after = collect_ranked_lists(
        recommendations.recommend_all_users(spark, data_dir, with_model.path), "user_id"
    )[user]
    assert top_post not in after and after[: len(other_posts)] == other_posts


def test_serving_tolerates_duplicate_rows_but_rejects_conflicting_rows(
    spark, odd_dir, served, with_model
):
    tables = ServingTables.build(RawTables(spark, odd_dir))
    warehouse = Warehouse(with_model)
    for _ in range(2):
        tables.publish(warehouse, mode="append")
    actual = recommendations.recommend_all_users(spark, odd_dir, with_model.path)
    assert_same_rows(
        actual,
        served.expected(f"SELECT * EXCLUDE text FROM ({RANKED_SQL}) WHERE rank <= 10"),
    )
    warehouse.write(
        "posts", tables.posts.limit(1).withColumn("topic", lit("another")), append=True
    )
    with pytest.raises(SchemaError, match="share a post_id"):
        recommendations.recommend_all_users(spark, odd_dir, with_model.path)


def test_new_posts_are_embedded_published_and_ranked_with_existing_posts(
    spark, odd_dir, served, with_model
):
    merged_posts_sql = f"""
        WITH {CURRENT_POSTS}
        SELECT * FROM ({serving_sql.POST_EMBEDDING_TABLE}) ANTI JOIN post_updates USING (post_id)
        UNION ALL BY NAME SELECT * EXCLUDE updated_at FROM current_posts JOIN embedded USING (update_id, post_id)
    """
    posts = run_duckdb_query(
        odd_dir, merged_posts_sql, embedded=embed_new_posts(spark, odd_dir)
    )
    pairs = create_df(
        spark,
        collect_sorted_rows(
            run_duckdb_query(
                odd_dir, "SELECT user_id, post_id FROM user_data, posts", posts=posts
            )
        ),
        LIKES,
    )
    all_pairs = served.model.score(
        Views(pairs, RawTables(spark, odd_dir).users, spark.createDataFrame(posts))
    )
    expected_sql = f"""
        WITH post_text AS (FROM posts)
        SELECT request_id, rank, user_id, post_id, update_id, posts.text, posts.topic, length,
               [{", ".join(EMBEDDING_COLUMNS)}] AS embedding, score
        FROM ({RESPONSES_SQL}) JOIN posts USING (post_id)
    """
    expected = run_duckdb_query(odd_dir, expected_sql, posts=posts, all_pairs=all_pairs)
    assert expected["update_id"].null_count < expected.num_rows
    assert_same_rows(
        recommendations.recommend_new_posts(spark, odd_dir, with_model.path), expected
    )
    assert_same_rows(
        recommendations.recommend_new_posts(
            spark, odd_dir, with_model.path, encoder=None
        ),
        expected,
    )


def test_refreshed_recommendations_use_published_statistics_and_likes(
    spark, odd_dir, served, with_model
):
    raw = RawTables(spark, odd_dir)
    log = f"FROM feed_data UNION ALL SELECT * EXCLUDE (file_id, line_no) FROM ({ingestion_sql.INGEST_FEED_CSV})"
    log = run_duckdb_query(odd_dir, log)
    users = run_duckdb_query(
        odd_dir,
        f"WITH feed_data AS (FROM log) FROM ({serving_sql.USER_FEATURE_TABLE})",
        log=log,
    )

    def score_all_pairs(statistics):
        encoded_users, posts = served.model.features.encode(
            raw.users, ServingTables.build(raw).posts
        )
        statistics_df = (
            spark.createDataFrame(statistics)
            .select("user_id", *USER_STATISTICS)
            .fillna(0)
        )
        pairs = (
            encoded_users.drop(*USER_STATISTICS)
            .join(statistics_df, "user_id")
            .crossJoin(posts)
        )
        return served.model.score_encoded(pairs).select("user_id", "post_id", "score")

    expected_sql = f"""
        WITH feed_data AS (FROM log)
        SELECT user_id, rank, post_id, lists.score, earlier.score AS previous_score, {", ".join(USER_STATISTICS)}
        FROM ({RANKED_SQL}) lists JOIN earlier USING (user_id, post_id) JOIN users USING (user_id) WHERE rank <= 10
    """
    previous_scores = score_all_pairs(
        run_duckdb_query(odd_dir, serving_sql.USER_FEATURE_TABLE)
    )
    expected = run_duckdb_query(
        odd_dir,
        expected_sql,
        log=log,
        users=users,
        all_pairs=score_all_pairs(users),
        earlier=previous_scores,
    )
    for _ in range(2):
        assert_same_rows(
            recommendations.refresh_recommendations(spark, odd_dir, with_model.path),
            expected,
        )


def run_two_batches_with_restart(
    spark, tmp_path, served, job, source_table, failing_write
):
    tables = make_edge_case_tables()
    half = len(tables[source_table]) // 2
    data_dir = write_tables(
        tmp_path, tables | {source_table: tables[source_table][:half]}
    )
    with fail_before_commit(failing_write), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, data_dir, served.out.path)
    return job(
        spark,
        write_tables(data_dir, {source_table: tables[source_table][half:]}),
        served.out.path,
    )


def test_streamed_requests_are_served_exactly_once(spark, tmp_path, served):
    responses = run_two_batches_with_restart(
        spark,
        tmp_path,
        served,
        streams.stream_recommend_requests,
        "rec_requests",
        "/responses/",
    )
    assert_same_rows(
        responses,
        served.expected(f"SELECT * EXCLUDE (text, topic) FROM ({RESPONSES_SQL})"),
    )


def test_score_monitor_computes_daily_averages(spark, tmp_path, served):
    daily_scores = run_two_batches_with_restart(
        spark,
        tmp_path,
        served,
        streams.stream_score_monitor,
        "feed_data",
        "daily_scores",
    )
    expected_sql = """
        SELECT ts::DATE AS event_date, count(*) AS scored_rows, count(*) FILTER (target = 1) AS positives,
               avg(score) FILTER (target = 1) AS positive_mean, avg(score) FILTER (target <> 1) AS negative_mean
        FROM feed_data JOIN all_pairs USING (user_id, post_id) WHERE target IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(daily_scores, served.expected(expected_sql))


def test_top_ranked_posts_have_above_average_like_rate(medium_dir, exact_lists):
    lift_sql = """
        SELECT avg(rate) / (SELECT avg(target) FROM feed_data), count(DISTINCT score) > count(DISTINCT post_id)
        FROM lists JOIN (SELECT post_id, avg(target) AS rate FROM feed_data GROUP BY ALL) USING (post_id)
        WHERE rank = 1
    """
    ((lift, is_personalized),) = collect_sorted_rows(
        run_duckdb_query(medium_dir, lift_sql, lists=exact_lists)
    )
    assert lift >= 1.3 and is_personalized


def test_approx_recommend_has_high_recall_with_small_shortlists(
    spark, medium_dir, medium_out, exact_lists
):
    exact = collect_ranked_lists(exact_lists, "user_id")
    approximate = collect_ranked_lists(
        recommendations.approx_recommend(spark, medium_dir, medium_out), "user_id"
    )
    assert (
        np.mean([post in approximate[user] for user in exact for post in exact[user]])
        >= 0.95
    )

    model, tables = recommendations.load_for_serving(
        RawTables(spark, medium_dir), Folder(spark, medium_out)
    )
    recommender = Recommender.prepare(model, *tables)
    shortlists = segment_shortlists(
        assign_user_segments(recommender, ShortlistLimits()),
        recommender,
        10,
        ShortlistLimits(),
    )
    sizes = collect_sorted_rows(shortlists.groupBy("segment").count())
    assert len(sizes) > 1 and max(size for _, size in sizes) < tables.posts.count() / 5


def test_approx_recommend_covers_every_eligible_user(spark, odd_dir, served):
    approximate = recommendations.approx_recommend(
        spark, odd_dir, served.out.path, size=1
    )
    assert collect_sorted_rows(approximate.select("user_id")) == collect_sorted_rows(
        served.expected(f"SELECT DISTINCT user_id FROM ({RANKED_SQL})")
    )
    candidate_scores = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            served.expected(f"SELECT user_id, post_id, score FROM ({RANKED_SQL})")
        )
    }
    assert all(
        score == pytest.approx(candidate_scores[user, post])
        for user, _, post, score in collect_sorted_rows(approximate)
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_latent_factors_exclude_liked_posts_and_predict_future_likes(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    candidates = {}
    for user, post, hit in collect_sorted_rows(
        run_duckdb_query(data_dir, FACTOR_CANDIDATES_SQL)
    ):
        candidates.setdefault(user, {})[post] = hit
    ranked = recommendations.recommend_latent_factors(spark, data_dir).toArrow()
    posts_by_user = collect_ranked_lists(ranked, "user_id")
    assert {user: len(set(posts)) for user, posts in posts_by_user.items()} == {
        user: min(10, len(posts)) for user, posts in candidates.items()
    }
    assert all(
        scores == sorted(scores, reverse=True)
        for scores in collect_ranked_lists(ranked, "user_id", "score").values()
    )
    hits = [
        candidates[user][post] for user in posts_by_user for post in posts_by_user[user]
    ]
    if tables == "medium_dir":
        assert np.mean(hits) >= 3 * np.mean(
            [hit for posts in candidates.values() for hit in posts.values()]
        )
