import pytest
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from feedrank.operators.joins import (
    is_broadcastable,
    lookup_join,
    lookup_joins,
    with_match_flag,
)
from feedrank.sources.scratch import materialize
from tests.support import with_row_counter, get_final_plan, collect_sorted_rows

ROWS = 60_000


def make_skewed_log(session):
    """Return a skewed DataFrame in which half of the rows have key 7 and a few have a null key."""
    key = when(col("id") % 2 == 0, 7).when(col("id") % 101 > 0, col("id") % 997)
    return session.range(ROWS, numPartitions=32).select(key.alias("key"))


def table(session):
    return materialize(
        session.range(0, 900).select(
            col("id").alias("key"), (col("id") * 2).alias("value")
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large_scale, how):
    log = make_skewed_log(large_scale)
    lookup = table(large_scale)
    assert collect_sorted_rows(
        lookup_join(log, lookup, ["key"], how)
    ) == collect_sorted_rows(log.join(lookup, "key", how))


def test_hot_key_is_distributed_across_partitions(large_scale):
    joined = lookup_join(make_skewed_log(large_scale), table(large_scale), ["key"])
    partition_counts = (
        joined.withColumn("task", spark_partition_id())
        .filter("key = 7")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in collect_sorted_rows(partition_counts)) < ROWS / 5


def test_hot_keys_for_two_joins_are_detected_in_one_pass(large_scale):
    other_key = when(monotonically_increasing_id() % 3 == 0, 11).otherwise(
        monotonically_increasing_id() % 950
    )
    log = make_skewed_log(large_scale).withColumn("other", other_key)
    lookup = table(large_scale)
    other_lookup = table(large_scale).toDF("other", "other_value")
    instrumented_log, counter = with_row_counter(log)
    joined = lookup_joins(instrumented_log, {"key": lookup, "other": other_lookup})
    joined = materialize(joined.withColumn("task", spark_partition_id()))
    assert counter.value == 2 * ROWS
    assert collect_sorted_rows(joined.drop("task")) == collect_sorted_rows(
        log.join(lookup, "key").join(other_lookup, "other")
    )
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                joined.filter("other = 11").groupBy("task").count()
            )
        )
        < ROWS / 5
    )


def test_only_small_tables_are_broadcast(spark):
    assert "hashpartitioning" not in get_final_plan(
        lookup_join(make_skewed_log(spark), table(spark), ["key"])
    )
    assert not is_broadcastable(spark.range(10**9))


def test_match_flags_are_identical_with_and_without_broadcast(spark, large_scale):
    broadcast_rows, shuffle_rows = (
        collect_sorted_rows(
            with_match_flag(
                make_skewed_log(session).dropna(), table(session), "key", "found"
            )
        )
        for session in (spark, large_scale)
    )
    assert (
        broadcast_rows
        == shuffle_rows
        == [(key, key < 900) for key, _ in broadcast_rows]
    )
