import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from feedrank.operators import sampling
from feedrank.schemas import FEED
from feedrank.sources.inputs import RawTables
from tests.support import assert_same_rows, at, create_df, collect_sorted_rows

SAMPLERS = [sampling.stratified_draws, sampling.exact_sample, sampling.random_sample]


def is_within_sampling_error(actual, expected):
    return abs(actual - expected) <= 6 * math.sqrt(expected) + 5


@pytest.mark.parametrize("draw", SAMPLERS)
def test_sample_is_subset_of_input_and_depends_only_on_seed_and_data(
    spark, odd_dir, draw
):
    feed = RawTables(spark, odd_dir).feed
    sampled_rows = collect_sorted_rows(draw(feed, 200, 1))
    assert not Counter(row[:5] for row in sampled_rows) - Counter(
        collect_sorted_rows(feed)
    )
    assert sampled_rows == collect_sorted_rows(
        draw(feed.repartition(5).sortWithinPartitions(desc("post_id")), 200, 1)
    )
    assert sampled_rows != collect_sorted_rows(draw(feed, 200, 2))


@pytest.mark.parametrize("draw", SAMPLERS)
def test_empty_log_returns_empty_sample(spark, draw):
    assert draw(create_df(spark, [], FEED)).count() == 0


def test_sample_size_above_row_count_returns_all_eligible_rows(spark, odd_dir):
    feed = RawTables(spark, odd_dir).feed
    assert collect_sorted_rows(
        sampling.exact_sample(feed, 10**9)
    ) == collect_sorted_rows(feed)
    assert collect_sorted_rows(
        sampling.random_sample(feed, 10**9)
    ) == collect_sorted_rows(feed)
    assert collect_sorted_rows(
        sampling.stratified_sample(feed, 10**9)
    ) == collect_sorted_rows(feed.dropna())


def test_quota_is_free_of_floating_point_error(spark):
    feed = create_df(spark, [(at(i), 1, 1, "view", 0) for i in range(100)], FEED)
    assert math.ceil(7 / 100 * 100) == 8
    assert sampling.compute_stratum_quotas(feed, 7).first().quota == 7


def test_splitting_large_strata_across_tasks_does_not_change_sample(spark, odd_dir):
    feed = RawTables(spark, odd_dir).feed
    assert_same_rows(
        sampling.stratified_draws(feed, 300, rows_per_task=9),
        sampling.stratified_draws(feed, 300),
    )


def test_stratified_sample_treats_duplicates_as_separate_rows(spark):
    rows = [(at(), 1, 1, "view", 0)] * 4_000 + [
        (at(i), 1, 2 + i // 1_000, "view", 0) for i in range(4_000)
    ]
    counts_by_post = dict(
        collect_sorted_rows(
            sampling.stratified_sample(create_df(spark, rows, FEED), 2_000)
            .groupBy("post_id")
            .count()
        )
    )
    assert is_within_sampling_error(counts_by_post.pop(1), 1_000)
    assert len(counts_by_post) == 4 and all(
        is_within_sampling_error(count, 250) for count in counts_by_post.values()
    )
