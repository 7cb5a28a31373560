"""Exact window operations over a global sort order, without a single-partition sort.

A window without `partitionBy`, or with a hot key, sends all its rows to one task. These operators
range-partition rows by the sort order instead. Each range is processed independently, with one
carry-in row per range that summarizes the preceding ranges.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from feedrank.functions.numbers import look_up, sum_columns
from feedrank.sources.scratch import materialize

Order = Sequence[Column | str]

# Maximum number of rows to sort in one task before switching to a distributed sort.
ROWS_PER_TASK = 250_000

_EARLIER = (Window.unboundedPreceding, -1)
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def with_position(df: DataFrame, order: Order, name: str = "position") -> DataFrame:
    """Add a 1-based global row number by `order`. Tied rows get consecutive numbers."""
    sorted_df = _range_partition_and_sort(df, order)
    # Collects one row per shuffle partition, regardless of table size.
    range_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in range_stats), initial=1)
    offsets = {
        range_id: start - first_row
        for (range_id, first_row, _), start in zip(range_stats, starts)
    }
    return sorted_df.select(
        *df.columns, (col("_row") + look_up(offsets, col("_range"))).alias(name)
    )


def with_running_totals(
    df: DataFrame, order: Order, cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add `running_<col>`, the cumulative sum by `order` including the current row, and `total_<col>`.

    Both are computed per `within` group, and a group may span any number of ranges.
    """
    sorted_df = _range_partition_and_sort(df, [*within, *order])
    group_window = Window.partitionBy(*within)
    preceding_ranges = group_window.orderBy("_range").rowsBetween(*_EARLIER)
    offsets = [F.sum(name).over(preceding_ranges).alias(name) for name in cols]
    totals = [F.sum(name).over(group_window).alias(f"total_{name}") for name in cols]
    carry = (
        sorted_df.groupBy("_range", *within)
        .agg(*sum_columns(*cols))
        .select("_range", *within, *offsets, *totals)
    )

    running_window = (
        Window.partitionBy("_range", *within).orderBy("_row").rowsBetween(*_SO_FAR)
    )
    window_exprs = {
        f"running_{name}": F.sum(name).over(running_window) for name in cols
    }
    window_exprs |= {
        f"total_{name}": first(f"total_{name}").over(running_window) for name in cols
    }
    return _apply_windows_with_carry_in(sorted_df, carry, window_exprs).select(
        *df.columns, *window_exprs
    )


def with_previous(df: DataFrame, order: Order, value: Column, name: str) -> DataFrame:
    """Add the last non-null `value` from the preceding rows in `order`."""
    sorted_df = _range_partition_and_sort(df, order).withColumn("_value", value)
    last_value = max_by("_value", when(col("_value").isNotNull(), col("_row")))
    preceding_ranges = Window.orderBy("_range").rowsBetween(*_EARLIER)
    carry = (
        sorted_df.groupBy("_range")
        .agg(last_value.alias("_value"))
        .withColumn("_value", last("_value", ignorenulls=True).over(preceding_ranges))
    )
    preceding_rows = Window.partitionBy("_range").orderBy("_row").rowsBetween(*_EARLIER)
    previous = last("_value", ignorenulls=True).over(preceding_rows)
    return _apply_windows_with_carry_in(sorted_df, carry, {name: previous}).select(
        *df.columns, name
    )


def flag_first_n(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    compute_n: Callable[[int], int],
    name: str,
    stored: bool = False,
) -> DataFrame:
    """Add a flag that is true for exactly the first `compute_n(row count)` rows by `order`.

    `bucket` must map the first sort column, which must be non-null, to a bounded number of values
    while preserving order. Bucket counts identify the bucket that contains the cutoff, and only that
    bucket is sorted. All other rows are flagged by comparison, without a shuffle.

    With `stored`, the input is scanned twice in total and materialized, partitioned by side of the cutoff,
    so that a later filter on the flag can use partition pruning.
    """
    sort_key = col(order[0])
    bounds = [
        F.min(sort_key).cast("string").alias("low"),
        F.max(sort_key).cast("string").alias("high"),
    ]
    counts = (
        df.withColumn("_bucket", bucket)
        .groupBy("_bucket")
        .agg(count("*").alias("size"), *bounds)
    )
    buckets = sorted(counts.collect())
    remaining = compute_n(sum(row.size for row in buckets))
    for boundary in buckets:
        if remaining < boundary.size:
            break
        remaining -= boundary.size
    else:
        return df.withColumn(name, lit(True))

    low, high = (
        lit(bound).cast(df.schema[order[0]].dataType)
        for bound in (boundary.low, boundary.high)
    )
    tagged = df.withColumn(
        "_side",
        when(sort_key < low, "before").when(sort_key > high, "after").otherwise("edge"),
    )
    if stored:
        tagged = materialize(tagged, "_side")
    boundary_rows = tagged.filter(col("_side") == "edge").select(*df.columns)
    if boundary.size <= ROWS_PER_TASK:
        numbered = materialize(
            boundary_rows.withColumn(
                "_position", row_number().over(Window.orderBy(*order))
            )
        )
    else:
        numbered = with_position(materialize(boundary_rows), order, "_position")
    flagged = numbered.select(*df.columns, (col("_position") <= remaining).alias(name))
    other_rows = tagged.filter(col("_side") != "edge")
    return other_rows.select(
        *df.columns, (col("_side") == "before").alias(name)
    ).unionByName(flagged)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, size: int
) -> DataFrame:
    """Keep each group's first `size` rows and add their 1-based `rank`.

    For a `size` of up to 1,000, Spark also applies the limit before the shuffle, so a hot key
    shuffles at most `size` rows per input partition.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col("rank") <= size)


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort by `order`, adding the partition id `_range` and `_row`, consecutive within it.

    The input partition id is the last range key, so large groups of tied rows are spread across ranges.
    The result is materialized because every job resamples the range bounds.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order, "_origin")
        .sortWithinPartitions(*order)
    )
    position_cols = [
        spark_partition_id().alias("_range"),
        monotonically_increasing_id().alias("_row"),
    ]
    return materialize(sorted_df.select(*df.columns, *position_cols))


def _apply_windows_with_carry_in(
    sorted_df: DataFrame, carry: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    """Evaluate window expressions per range, prepending carry-in rows that summarize the preceding ranges.

    Carry-in rows have a null `_row`, so they sort first. Each range was written as one file and gets one task.
    """
    combined = sorted_df.unionByName(carry, allowMissingColumns=True)
    by_range = combined.repartitionById(max(1, len(sorted_df.inputFiles())), "_range")
    return by_range.withColumns(window_exprs).filter(isnotnull("_row"))
