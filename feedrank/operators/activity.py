"""User activity metrics.

All metrics derive from four additive counts per user. The log is pre-aggregated by day on the map side,
so even the most active user contributes only a few rows per input partition to the shuffle.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    expr,
    first,
    inline,
    isnotnull,
    lag,
    last,
    lit,
    rank,
    row_number,
    shiftright,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from feedrank.concurrency import parallel_map
from feedrank.functions.clock import calendar_date, month_start
from feedrank.functions.events import is_labelled, is_positive, label_counts, like_rate
from feedrank.functions.numbers import look_up, sum_columns
from feedrank.operators.joins import lookup_join
from feedrank.operators.quantiles import with_iqr_fences
from feedrank.operators.splitting import LABELLED_ORDER
from feedrank.schemas import DATE, LONG, USER_FEATURES, USER_STATISTICS, schema_of
from feedrank.sources.scratch import materialize

COUNT_COLUMNS = ("all_rows", "labelled_rows", "positives", "active_days")
USER_MONTHS = schema_of(
    user_id=LONG,
    month_start=DATE,
    all_rows=LONG,
    labelled_rows=LONG,
    positives=LONG,
    day_bits=LONG,
)

_SATURDAY, _SUNDAY = 5, 6
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_ROWS_PER_PERIOD = 500_000
_SAMPLES_PER_PERIOD = 100


def daily_counts(feed: DataFrame) -> DataFrame:
    """Count `all_rows`, `labelled_rows` and `positives` per user and active date."""
    by_user_day = feed.groupBy("user_id", calendar_date().alias("event_date"))
    return by_user_day.agg(count("*").alias("all_rows"), *label_counts())


def user_counts(feed: DataFrame) -> DataFrame:
    """Compute `COUNT_COLUMNS` per user. The counts are additive across periods with no date in common."""
    return sum_counts(daily_counts(feed).withColumn("active_days", lit(1)))


def monthly_counts(feed: DataFrame) -> DataFrame:
    """Aggregate the log to `USER_MONTHS`. Active dates form a bitmask, so any partial aggregates can be merged."""
    day_bits = bit_or(expr("shiftleft(1L, day(CAST(ts AS DATE)))")).alias("day_bits")
    by_user_month = feed.groupBy("user_id", month_start().alias("month_start"))
    return by_user_month.agg(count("*").alias("all_rows"), *label_counts(), day_bits)


def merge_months(months: DataFrame) -> DataFrame:
    """Merge partial `USER_MONTHS` aggregates into one row per user and month."""
    counts = sum_columns("all_rows", "labelled_rows", "positives")
    return months.groupBy("user_id", "month_start").agg(
        *counts, bit_or("day_bits").alias("day_bits")
    )


def aggregate_monthly_statistics(months: DataFrame) -> DataFrame:
    """Compute per-user counts and behaviour statistics from merged monthly aggregates."""
    return with_statistics(
        materialize(sum_counts(months.withColumn("active_days", bit_count("day_bits"))))
    )


def sum_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum `COUNT_COLUMNS` by user and `group_cols`."""
    return counts.groupBy("user_id", *group_cols).agg(*sum_columns(*COUNT_COLUMNS))


def with_statistics(counts: DataFrame) -> DataFrame:
    """Add the three behaviour statistics used as model features.

    Only labelled rows count as actions, but every row counts towards active days and the total
    log size. `user_target_ratio` is the user's share of the log, not a like rate.
    """
    return counts.withColumns(_statistics(counts.agg(F.sum("all_rows")).scalar()))


def user_statistics(feed: DataFrame) -> DataFrame:
    """Compute behaviour statistics for every user in `feed`."""
    return with_statistics(materialize(user_counts(feed))).select(
        "user_id", *USER_STATISTICS
    )


def user_features(users: DataFrame, feed: DataFrame) -> DataFrame:
    """Join user profiles, excluding country, to behaviour statistics, which are null for inactive users."""
    return users.join(user_statistics(feed), "user_id", "left").select(
        *USER_FEATURES.names
    )


def point_in_time_statistics(feed: DataFrame) -> DataFrame:
    """Return each labelled row with its user's statistics over strictly earlier rows, or 0 if none is labelled.

    Rows are shuffled once, into periods of bounded size. Each user-day in a period starts with a carry-in row
    holding the user's prior counts, so the history of a very active user can be spread across many tasks.
    """
    events, num_partitions = _with_periods(feed.select(*LABELLED_ORDER))
    events = events.withColumn("event_date", calendar_date())
    day_keys = ["period", "user_id", "event_date"]
    daily = materialize(
        events.groupBy(*day_keys).agg(count("*").alias("all_rows"), *label_counts())
    )
    period_sizes = dict(sorted(daily.groupBy("period").sum("all_rows").collect()))
    offset = look_up(
        dict(zip(period_sizes, accumulate(period_sizes.values(), initial=0))),
        col("period"),
    )

    user_window = Window.partitionBy("user_id").orderBy("period", "event_date")
    is_same_day = lag("event_date").over(user_window).eqNullSafe(col("event_date"))
    is_new_day = (row_number().over(user_window) == 1) | ~is_same_day
    daily = daily.withColumn("active_days", is_new_day.cast("long"))
    count_cols = ("labelled_rows", "positives", "active_days")
    prior_counts = [
        F.sum(name).over(user_window.rowsBetween(*_PRECEDING_FRAME)).alias(name)
        for name in count_cols
    ]
    carry_in = materialize(
        daily.select(*day_keys, col("active_days").alias("new_days"), *prior_counts)
    )

    # Rows with the same timestamp are excluded from each other's history, so these periods need no sort.
    is_boundary = col("period") % 2 == 0
    boundary = materialize(events.filter(is_boundary & is_labelled()))
    joined = lookup_join(
        boundary, materialize(carry_in.filter(is_boundary)), day_keys
    ).withColumn("all_rows", offset)

    deltas = events.withColumns(
        {
            "labelled_rows": is_labelled().cast("long"),
            "positives": is_positive().cast("long"),
        }
    )
    interior = deltas.unionByName(carry_in, allowMissingColumns=True).filter(
        ~is_boundary
    )
    interior = interior.withColumn("period", shiftright("period", 1)).repartitionById(
        num_partitions, "period"
    )
    interior = _with_prior_counts(interior, day_keys, count_cols).withColumn(
        "period", col("period") * 2 + 1
    )
    interior = interior.withColumn("all_rows", offset + col("all_rows"))
    combined = interior.filter(is_labelled() & isnotnull("user_id")).unionByName(joined)
    ratios = _statistics(col("all_rows"))
    return combined.select(
        *LABELLED_ORDER,
        *[zeroifnull(ratio).alias(name) for name, ratio in ratios.items()],
    )


def activity_measures(feed: DataFrame) -> DataFrame:
    """Compute exploratory versions of the behaviour statistics, which also count likes as actions."""
    counts = materialize(user_counts(feed))
    return counts.select(
        "user_id",
        col("all_rows").alias("actions"),
        (col("all_rows") / col("active_days")).alias("avg_actions_per_day"),
        (col("all_rows") / counts.agg(F.sum("all_rows")).scalar()).alias("row_share"),
        (col("positives") / col("all_rows")).alias("like_share"),
    )


def activity_values(
    feed: DataFrame, measures: tuple[str, ...] = ("avg_actions_per_day", "row_share")
) -> DataFrame:
    """Unpivot activity to one row of `user_id`, `measure` and `value` per user and measure."""
    return activity_measures(feed).unpivot(
        "user_id", list(measures), "measure", "value"
    )


def weekend_averages(feed: DataFrame) -> DataFrame:
    """Compute each user's mean actions on their active Saturdays, Sundays and weekdays."""
    day = weekday("event_date")
    day_types = {
        "saturday_avg": day == _SATURDAY,
        "sunday_avg": day == _SUNDAY,
        "weekday_avg": day < _SATURDAY,
    }
    averages = [
        avg(when(condition, col("labelled_rows"))).alias(name)
        for name, condition in day_types.items()
    ]
    return daily_counts(feed).groupBy("user_id").agg(*averages)


def remove_outlier_users(feed: DataFrame) -> DataFrame:
    """Filter out users whose mean row count per active day is outside the IQR fences."""
    values = activity_values(feed, ("avg_actions_per_day",))
    outliers = materialize(
        with_iqr_fences(values).filter(~col("is_inside")).select("user_id")
    )
    return lookup_join(feed, outliers, ["user_id"], "left_anti").select(*feed.columns)


def compute_statistic_skew(train: DataFrame, feed: DataFrame) -> DataFrame:
    """Measure training-serving skew per statistic by comparing user values over `train` and the full log."""
    train_stats, serving_stats = parallel_map(
        feed.sparkSession, user_statistics, [train, feed]
    )
    joined = train_stats.alias("train").join(serving_stats.alias("serve"), "user_id")
    pairs = [
        struct(
            lit(name).alias("statistic"),
            col(f"train.{name}").alias("trained"),
            col(f"serve.{name}").alias("served"),
        )
        for name in USER_STATISTICS
    ]
    abs_diff = F.abs(col("trained") - col("served"))
    return (
        joined.select(inline(array(*pairs)))
        .groupBy("statistic")
        .agg(
            count("*").alias("users"),
            avg("trained").alias("train_mean"),
            avg("served").alias("serve_mean"),
            avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
        )
    )


def _with_periods(events: DataFrame) -> tuple[DataFrame, int]:
    """Return `events` with a chronological `period` index, and the number of odd periods.

    Period 0 holds null timestamps, other even periods hold one boundary timestamp, and odd periods lie between.
    The boundaries are quantiles, so they include any timestamp with too many rows for one task.
    """
    num_rows = events.count()
    num_periods = max(
        events.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / _ROWS_PER_PERIOD),
    )
    sample = (
        events.select("ts")
        .sample(min(1.0, _SAMPLES_PER_PERIOD * num_periods / max(num_rows, 1)), seed=0)
        .dropna()
    )
    timestamps = np.sort(sample.toArrow()["ts"].to_numpy())
    boundaries = np.unique(
        timestamps[:: max(1, math.ceil(len(timestamps) / num_periods))][1:]
    )

    @arrow_udf("int")
    def assign_period(column: pa.Array) -> pa.Array:
        ts = column.to_numpy(zero_copy_only=False)
        period_ids = (
            np.searchsorted(boundaries, ts, "left")
            + np.searchsorted(boundaries, ts, "right")
            + 1
        )
        return pa.array(np.where(np.isnat(ts), 0, period_ids), pa.int32())

    return events.withColumn("period", assign_period("ts")), len(boundaries) + 1


def _with_prior_counts(
    df: DataFrame, day_keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Sum `count_cols` over strictly earlier rows per `day_keys`, and count the period's earlier rows as `all_rows`.

    Each day's carry-in row has a null timestamp. Its `new_days` applies from the day's second distinct timestamp.
    """
    period_window = Window.partitionBy("period").orderBy(asc_nulls_last("ts"))
    day_window = Window.partitionBy(*day_keys).orderBy("ts")
    prior = day_window.rowsBetween(*_PRECEDING_FRAME)
    running = day_window.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("all_rows", rank().over(period_window) - 1)
    is_new_ts = ~lag("ts").over(day_window).eqNullSafe(col("ts"))
    df = df.withColumns(
        {
            name: when(is_new_ts, zeroifnull(F.sum(name).over(prior)))
            for name in count_cols
        }
    )
    counts = {name: last(name, ignorenulls=True).over(running) for name in count_cols}
    counts["active_days"] += when(
        rank().over(day_window) > 2, first("new_days").over(running)
    ).otherwise(0)
    return df.withColumns(counts)


def _statistics(total_rows: Column) -> dict[str, Column]:
    return {
        "user_avg_actions_per_day": try_divide("labelled_rows", "active_days"),
        "user_target_ratio": try_divide("labelled_rows", total_rows),
        "user_like_ratio": like_rate(),
    }
