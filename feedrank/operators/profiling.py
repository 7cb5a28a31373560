"""Data profiling: row counts, null counts, cardinality and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from feedrank.functions.clock import calendar_date
from feedrank.functions.events import (
    is_labelled,
    is_like,
    is_positive,
    is_view,
    label_counts,
    like_rate,
)
from feedrank.functions.numbers import sum_columns
from feedrank.operators.frames import (
    levels,
    create_literal_df,
    aggregate_per_column,
    union_with_label,
)
from feedrank.operators.joins import lookup_join, with_match_flag

JOIN_OUTCOMES = ("unknown_user", "unknown_post", "no_vector", "kept")


def column_profile(df: DataFrame) -> DataFrame:
    """Return the row count, null count and exact distinct count for each column.

    Each column is scanned and aggregated separately, because a single aggregation would expand
    every row once per column.
    """

    def profile_column(name: str) -> DataFrame:
        counts = df.groupBy(col(name).alias("value")).agg(count("*").alias("row_count"))
        counts = counts.withColumn(
            "null_count", when(isnull("value"), col("row_count"))
        )
        return counts.agg(
            *sum_columns("row_count", "null_count"),
            count("value").alias("distinct_count"),
        )

    return union_with_label(
        {name: profile_column(name) for name in df.columns}, "column_name"
    )


def one_pass_profile(df: DataFrame) -> DataFrame:
    """Compute `column_profile` in a single scan, for tables where job overhead costs more than row expansion."""

    def build_aggregates(name: str) -> list[Column]:
        null_count = count_if(isnull(name)).alias("null_count")
        return [
            count("*").alias("row_count"),
            null_count,
            count_distinct(name).alias("distinct_count"),
        ]

    return aggregate_per_column(df, build_aggregates)


def column_totals(df: DataFrame, columns_to_sum: Sequence[str]) -> DataFrame:
    """Return the row count and null count for each column, plus a `total` for those in `columns_to_sum`."""

    def build_aggregates(name: str) -> list[Column]:
        total = zeroifnull(F.sum(name)) if name in columns_to_sum else lit(None)
        null_count = count_if(isnull(name)).alias("null_count")
        return [
            count("*").alias("row_count"),
            null_count,
            total.cast("double").alias("total"),
        ]

    return aggregate_per_column(df, build_aggregates)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `count` of each non-null level in each of `columns`."""
    return (
        levels(df, columns)
        .dropna(subset="level")
        .groupBy("column_name", "level")
        .count()
    )


def histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Count an integer column's values in equal-width bins, including empty bins.

    The last bin includes the maximum value. A constant column produces a single bin.
    """
    if num_bins < 1:
        raise ValueError(f"A histogram needs at least one bin, not {num_bins}")
    values = df.select(col(column).cast("long").alias("value")).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        low, high, num_bins = 0, 0, 0
    elif low == high:
        num_bins = 1
    bin_index = call_function(
        "div", (col("value") - low) * num_bins, lit(max(high - low, 1))
    )
    counts = values.groupBy(least(bin_index, lit(num_bins - 1)).alias("id")).count()

    def bin_edge(index: Column) -> Column:
        return low + try_divide(index * (high - low), lit(num_bins))

    return (
        df.sparkSession.range(num_bins, numPartitions=1)
        .join(counts, "id", "left")
        .select(
            col("id").cast("int").alias("bin"),
            bin_edge(col("id")).alias("bin_start"),
            bin_edge(col("id") + 1).alias("bin_end"),
            zeroifnull("count").alias("count"),
        )
    )


def log_summary(feed: DataFrame) -> DataFrame:
    """Return one row with the log's row count, time range, distinct users and posts, and class balance."""
    count_conditions = {
        "view_rows": is_view(),
        "like_rows": is_like(),
        "positives": is_positive(),
        "negatives": col("target") == 0,
        "unlabelled": ~is_labelled(),
    }
    daily_stats = feed.groupBy(calendar_date()).agg(
        count("*").alias("row_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    # Count distinct ids in separate single-column scans; a combined aggregation would expand every row.
    return daily_stats.agg(
        *sum_columns("row_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        count("*").alias("active_days"),
        feed.agg(count_distinct("user_id")).scalar().alias("users"),
        feed.agg(count_distinct("post_id")).scalar().alias("posts"),
        *sum_columns(*count_conditions),
    )


def join_losses(
    feed: DataFrame, users: DataFrame, posts: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Count log rows by the first matching entry in `JOIN_OUTCOMES`, including outcomes with no rows."""
    flagged = with_match_flag(feed, users, "user_id", "has_user")
    flagged = with_match_flag(flagged, posts, "post_id", "has_post")
    flagged = with_match_flag(flagged, vectors, "post_id", "has_vector")
    outcome = (
        when(~col("has_user"), "unknown_user")
        .when(~col("has_post"), "unknown_post")
        .when(~col("has_vector"), "no_vector")
        .otherwise("kept")
    )
    counts = flagged.groupBy(outcome.alias("outcome")).agg(
        count("*").alias("row_count"),
        *label_counts(),
        count_distinct("user_id").alias("users"),
        count_distinct("post_id").alias("posts"),
    )
    outcomes = create_literal_df(
        feed.sparkSession, [{"outcome": name} for name in JOIN_OUTCOMES]
    )
    return outcomes.join(counts, "outcome", "left").fillna(0)


def user_topic_counts(feed: DataFrame, users: DataFrame, posts: DataFrame) -> DataFrame:
    """Count labels per known user and topic, joining the user profile after aggregation."""
    views = lookup_join(
        feed.filter(is_labelled()), posts.select("post_id", "topic"), ["post_id"]
    )
    return views.groupBy("user_id", "topic").agg(*label_counts()).join(users, "user_id")


def segment_engagement(user_topics: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the user count, label counts and like rate per topic and level of each profile column."""
    return (
        levels(user_topics, columns, keep=["topic", "labelled_rows", "positives"])
        .groupBy("column_name", "level", "topic")
        .agg(count("*").alias("users"), *sum_columns("labelled_rows", "positives"))
        .withColumn("like_rate", like_rate())
    )


def encoder_choice(
    df: DataFrame, columns: Sequence[str], one_hot_threshold: int
) -> DataFrame:
    """Choose `one_hot` encoding for columns with fewer than `one_hot_threshold` levels, otherwise `target`."""
    cardinalities = aggregate_per_column(
        df.select(*columns), lambda name: [count_distinct(name).alias("levels")]
    )
    encoder = when(col("levels") < one_hot_threshold, "one_hot").otherwise("target")
    return cardinalities.withColumn("encoder", encoder)
