import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, floor, input_file_name, when

from feedrank.operators import ordering
from feedrank.operators.ordering import (
    top_n_per_group,
    flag_first_n,
    with_position,
    with_previous,
    with_running_totals,
)
from feedrank.operators.splitting import split_chronologically
from feedrank.schemas import FEED
from tests.support import at, get_final_plan, create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_positions_follow_sort_order_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(20), rng.choice([None, "a", "B", "é"])) for _ in range(500)]
    numbered = with_position(
        create_df(spark, rows, "a int, b string"), [desc("a"), "b"]
    )
    expected = sorted(rows, key=lambda row: (-row[0], row[1] or ""))
    assert collect_sorted_rows(numbered.select("position", "a", "b")) == [
        (i, *row) for i, row in enumerate(expected, 1)
    ]


def test_duplicate_sort_keys_are_distributed_across_tasks(spark):
    duplicates = spark.range(8_000, numPartitions=16).select(
        (col("id") * 0).alias("value")
    )
    numbered = with_position(duplicates, ["value"])
    assert [position for _, position in collect_sorted_rows(numbered)] == list(
        range(1, 8_001)
    )
    counts_by_file = (
        numbered.select(input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(count for _, count in collect_sorted_rows(counts_by_file)) <= 2_000


def test_running_totals_reset_per_group_including_null_group(spark):
    rng = random.Random(2)
    groups = {
        group: [rng.randrange(5) for _ in range(size)]
        for group, size in [(None, 300), (1, 1), (2, 90)]
    }
    rows = [
        (group, i, amount)
        for group, amounts in groups.items()
        for i, amount in enumerate(amounts)
    ]
    totals = with_running_totals(
        create_df(spark, rows, "g int, i int, n int"), ["i"], ["n"], within=["g"]
    )
    assert collect_sorted_rows(totals.drop("n")) == [
        (group, i, running_total, sum(amounts))
        for group, amounts in groups.items()
        for i, running_total in enumerate(accumulate(amounts))
    ]


def test_previous_value_is_forward_filled_across_all_null_partitions(spark):
    df = spark.range(1_000)
    filled = with_previous(
        df, ["id"], when(col("id").isin(3, 4, 900), col("id")), "before"
    )
    assert collect_sorted_rows(filled) == [
        (i, max((value for value in (3, 4, 900) if value < i), default=None))
        for i in range(1_000)
    ]


@pytest.mark.parametrize("size", [0, 1, 30, 44, 90, 500])
@pytest.mark.parametrize("rows_per_task", [5, 1_000])
def test_flag_first_n_is_exact_for_any_cutoff(spark, monkeypatch, size, rows_per_task):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", rows_per_task)
    df = create_df(spark, [(i // 3,) for i in range(90)], "v int")
    flagged = flag_first_n(df, ["v"], floor(col("v") / 10), lambda _: size, "first")
    assert collect_sorted_rows(flagged) == sorted((i // 3, i < size) for i in range(90))


@pytest.mark.parametrize(
    "rows, share, held_out", [(4, 0.2, 0), (100, 0.29, 29), (7, 1, 7)]
)
def test_split_rounds_test_size_down_without_float_error(spark, rows, share, held_out):
    feed = create_df(
        spark, [(at(i * 700.5), 1, 1, "view", 0) for i in range(rows)], FEED
    )
    assert (
        collect_sorted_rows(split_chronologically(feed, share).test)
        == collect_sorted_rows(feed)[rows - held_out :]
    )


def test_split_rejects_out_of_range_test_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_chronologically(create_df(spark, [], FEED), 1.5)


def test_split_does_not_shuffle_the_log(spark, small_dir):
    plan = get_final_plan(
        split_chronologically(
            spark.read.parquet(f"{small_dir}/feed_data.parquet")
        ).tagged
    )
    assert "Exchange" not in plan


def test_group_limit_applies_before_the_shuffle(spark):
    df = spark.range(1_000).withColumn("key", col("id") % 2)
    top_rows = top_n_per_group(df, ["key"], [desc("id")], 2)
    assert collect_sorted_rows(top_rows) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]
    assert "row_number(), 2, Partial" in get_final_plan(top_rows)
