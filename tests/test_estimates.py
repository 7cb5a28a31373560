"""Tests that each approximation is within its documented error bound of the exact result."""

from bisect import bisect_left, bisect_right

import pytest
from feedrank.plans import estimates, evaluation_sql, exploration_sql, features_sql
from tests.support import run_duckdb_query, records, collect_sorted_rows


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_profile(spark, data_dir):
    exact = [
        row
        for row in collect_sorted_rows(
            run_duckdb_query(data_dir, exploration_sql.PROFILE_TABLES)
        )
        if row[0] != "post_text"
    ]
    estimated = collect_sorted_rows(estimates.approx_distinct_profile(spark, data_dir))
    for (table, column, row_count, null_count, distinct_count, _), actual in zip(
        exact, estimated, strict=True
    ):
        assert actual == (
            table,
            column,
            row_count - null_count,
            pytest.approx(distinct_count, rel=0.03),
        )


def test_approx_activity_quartiles(spark, data_dir):
    users = records(run_duckdb_query(data_dir, exploration_sql.ACTIVITY_VALUES))
    estimated = collect_sorted_rows(
        estimates.approx_activity_quartiles(spark, data_dir)
    )
    assert len(estimated) == (8 if users else 0)
    for measure, pct, user_count, estimate in estimated:
        values = sorted(user["value"] for user in users if user["measure"] == measure)
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert user_count == len(values)
        assert any(
            abs(rank - user_count * pct / 100) <= 0.001 * user_count + 1
            for rank in ranks
        )


def test_approx_time_cutoff(spark, data_dir):
    timestamps = [
        ts
        for (ts,) in collect_sorted_rows(
            run_duckdb_query(
                data_dir, "SELECT ts FROM feed_data WHERE target IS NOT NULL"
            )
        )
    ]
    ((row_count, cutoff, train_rows, test_rows),) = collect_sorted_rows(
        estimates.approx_time_cutoff(spark, data_dir)
    )
    assert cutoff in (timestamps or [None])
    assert (row_count, train_rows, test_rows) == (
        len(timestamps),
        bisect_right(timestamps, cutoff),
        row_count - train_rows,
    )
    assert (
        bisect_left(timestamps, cutoff) <= 0.801 * row_count + 1
        and train_rows >= 0.799 * row_count - 1
    )


def test_approx_model_report(spark, data_dir):
    (exact,) = records(run_duckdb_query(data_dir, evaluation_sql.MODEL_REPORT))
    assert records(estimates.approx_model_report(spark, data_dir)) == [
        {
            "test_rows": exact["test_rows"],
            "positives": exact["positives"],
            "roc_auc": pytest.approx(exact["roc_auc"], abs=0.002),
            "average_precision": pytest.approx(exact["average_precision"], abs=0.005),
        }
    ]


def test_approx_post_reach(spark, data_dir):
    exact_sql = """
        SELECT post_id, count(*), count(DISTINCT user_id) FILTER (action = 'view'),
               count(DISTINCT user_id) FILTER (target = 1)
        FROM feed_data GROUP BY post_id
    """
    assert collect_sorted_rows(estimates.approx_post_reach(spark, data_dir)) == [
        (
            post_id,
            row_count,
            *(
                user_count and pytest.approx(user_count, rel=0.05, abs=1)
                for user_count in reach
            ),
        )
        for post_id, row_count, *reach in collect_sorted_rows(
            run_duckdb_query(data_dir, exact_sql)
        )
    ]


def test_approx_popular_words(spark, configure, data_dir):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "600"})
    exact = dict(
        collect_sorted_rows(
            run_duckdb_query(data_dir, features_sql.WORD_DOCUMENT_FREQUENCY)
        )
    )
    post_count = run_duckdb_query(data_dir, features_sql.POPULAR_WORD_FLAGS).num_rows
    estimated = dict(
        collect_sorted_rows(estimates.approx_popular_words(spark, data_dir))
    )
    assert {word for word, count in exact.items() if count >= 0.01 * post_count} <= set(
        estimated
    )
    for word, estimate in estimated.items():
        assert (
            exact[word] >= 0.005 * post_count
            and 0 <= exact[word] - estimate <= 0.004 * post_count
        )
