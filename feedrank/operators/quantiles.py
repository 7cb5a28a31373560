"""Exact quartiles and box plot statistics of `value` per `measure`.

Spark's `percentile` holds all distinct values of a group in one task's memory. Cumulative counts
over the distinct values give the same order statistics in parallel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    first,
    floor,
    when,
)

from feedrank.operators.ordering import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Tukey's rule: outliers lie more than this many interquartile ranges below Q1 or above Q3.
FENCE_DISTANCE = 1.5
# Relative tolerance, so floating-point error does not turn a value on a fence into an outlier.
FENCE_TOLERANCE = 1e-9


def with_iqr_fences(df: DataFrame) -> DataFrame:
    """Add each measure's linearly interpolated quartiles and an `is_inside` flag for values within the IQR fences."""
    counts = df.groupBy("measure", "value").count()
    running_counts = with_running_totals(
        counts, ["value"], ["count"], within=["measure"]
    )
    quartiles = running_counts.groupBy("measure").agg(
        *[_quantile(p).alias(name) for name, p in QUARTILES.items()]
    )
    margin = (col("q3") - col("q1")) * FENCE_DISTANCE
    low = col("q1") - margin
    high = col("q3") + margin
    is_inside = col("value").between(
        low - F.abs(low) * FENCE_TOLERANCE, high + F.abs(high) * FENCE_TOLERANCE
    )
    # Safe to broadcast: there is only one row per measure.
    return df.join(broadcast(quartiles), "measure").withColumn("is_inside", is_inside)


def box_stats(df: DataFrame) -> DataFrame:
    """Return each measure's `size`, quartiles, whiskers (min and max within the fences) and outlier count."""
    inlier_value = when(col("is_inside"), col("value"))
    return (
        with_iqr_fences(df)
        .groupBy("measure")
        .agg(
            count("*").alias("size"),
            *[first(name).alias(name) for name in QUARTILES],
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            count_if(inlier_value.isNull()).alias("outliers"),
        )
    )


def _quantile(p: float) -> Column:
    """Build an aggregate for the `p` quantile from distinct values with their running and total counts."""
    position = (col("total_count") - 1) * p
    lower, upper = (
        F.min(when(col("running_count") > index, col("value")))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * first(position - floor(position))
