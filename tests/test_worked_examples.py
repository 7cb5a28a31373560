"""Small test cases with hand-computed expected results."""

import pytest
from pyspark.sql.functions import lit

from feedrank.functions.numbers import ceil_mul_div
from feedrank.operators import activity, likes, log_lines, profiling, quantiles, words
from feedrank.plans import ingestion_sql
from feedrank.schemas import FEED, LOG_LINES, POST_UPDATES, POSTS
from feedrank.sources.inputs import RawTables
from tests.odd_tables import MALFORMED_LINES
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    run_duckdb_query,
    collect_sorted_rows,
)

FEED_ROWS = [
    (at(0), 1, 10, "view", 1),
    (at(60), 1, 10, "like", None),
    (at(3_600), 1, 11, "view", 0),
    (at(7_200), 2, 10, "view", 0),
    (at(0, days=1), 1, 11, "like", None),
    (at(3_600, days=1), 2, 11, "view", 1),
    (at(7_200, days=1), 2, 12, "view", 1),
    (at(0, days=2), 2, 11, "view", 1),
    (at(0, days=2), 3, 12, "view", 0),
    (at(3_600, days=2), 1, 13, "view", 0),
]


def create_scored_df(spark, rows):
    scored_rows = [
        (at(i), user, i, target, score) for i, (user, target, score) in enumerate(rows)
    ]
    return create_df(
        spark,
        scored_rows,
        "ts timestamp_ntz, user_id long, post_id long, target int, score double",
    )


def test_like_only_day_counts_as_active_with_zero_actions(spark):
    assert collect_sorted_rows(
        activity.user_statistics(create_df(spark, FEED_ROWS, FEED))
    ) == [
        (1, 1.0, 0.3, 1 / 3),
        (2, 4 / 3, 0.4, 0.75),
        (3, 1.0, 0.1, 0.0),
    ]


def test_liked_pairs_includes_late_likes_only_when_requested(spark):
    feed = create_df(spark, FEED_ROWS, FEED)
    assert collect_sorted_rows(likes.liked_pairs(feed)) == [(1, 10), (2, 11), (2, 12)]
    assert collect_sorted_rows(likes.liked_pairs(feed, include_late=True)) == [
        (1, 10),
        (1, 11),
        (2, 11),
        (2, 12),
    ]


def test_like_delay_uses_wall_clock_time_across_dst_transition(spark):
    delays = likes.match_likes_to_views(create_df(spark, FEED_ROWS, FEED)).select(
        "post_id", "delay_seconds", "view_target"
    )
    assert collect_sorted_rows(delays) == [(10, 60, 1), (11, 23 * 3_600, 0)]


@pytest.mark.usefixtures("many_partitions")
def test_box_stats(spark):
    values = [("spread", value) for value in (1, 2, 3, 4, 5, 100)] + [("single", 7)]
    assert collect_sorted_rows(
        quantiles.box_stats(create_df(spark, values, "measure string, value double"))
    ) == [
        ("single", 1, 7, 7, 7, 7, 7, 0),
        ("spread", 6, 2.25, 3.5, 4.75, 1, 5, 1),
    ]


def test_histogram_handles_constant_and_extreme_values(spark):
    assert collect_sorted_rows(
        profiling.histogram(create_df(spark, [(5,), (5,), (None,)], "v int"), "v", 20)
    ) == [(0, 5, 5, 2)]
    extremes = profiling.histogram(
        create_df(spark, [(-(2**31),), (2**31 - 1,)], "v int"), "v", 3
    )
    assert collect_sorted_rows(extremes.select("bin", "count")) == [
        (0, 1),
        (1, 0),
        (2, 1),
    ]


def test_quota_arithmetic_does_not_overflow(spark):
    stratum_rows = 7 * 10**11 + 1
    sample_size = 125 * 10**9
    total_rows = 2 * 10**12
    assert spark.range(1).select(
        ceil_mul_div(lit(stratum_rows), sample_size, total_rows)
    ).first()[0] == -(-stratum_rows * sample_size // total_rows)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Red fox. Red hen! Blue jay? Last one.", ["red", "fox", "hen", "blue", "jay"]),
        ("wait...then", ["wait"]),
        ("a.\n\nb\n\nc\nd\n\ne", ["a", "b", "c", "d"]),
        (
            "It's snake_case, Мир 🙂 cafe\u0301",
            ["it", "s", "snake_case", "мир", "cafe"],
        ),
        (None, []),
    ],
)
def test_tokenizes_leading_sentences(spark, text, expected):
    posts = create_df(spark, [(1, text, None)], POSTS)
    updates = create_df(spark, [], POST_UPDATES)
    assert words.current_words(posts, updates).first().words == expected


def test_malformed_lines_are_quarantined_with_first_failure_reason(spark):
    lines = create_df(
        spark, [(1, i, line) for i, line in enumerate(MALFORMED_LINES)], LOG_LINES
    )
    reasons = log_lines.quarantined(log_lines.parse_lines(lines)).select(
        "line", "reason"
    )
    assert dict(collect_sorted_rows(reasons)) == MALFORMED_LINES


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("lines_per_chunk", [1, 4])
def test_time_order_is_checked_across_chunk_boundaries(spark, odd_dir, lines_per_chunk):
    report = log_lines.check_time_order(
        RawTables(spark, odd_dir).log_lines, lines_per_chunk
    )
    assert_same_rows(report, run_duckdb_query(odd_dir, ingestion_sql.TIME_ORDER_CHECK))
