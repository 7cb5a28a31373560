"""Approximate aggregations using bounded-size sketches, for cases where exact results need a large shuffle.

All rows are processed; no sampling is used.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    ln,
    percentile_approx,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from feedrank.functions.clock import epoch_seconds, week_start
from feedrank.functions.events import is_positive, is_view
from feedrank.functions.numbers import sum_columns
from feedrank.operators.frames import aggregate_per_column
from feedrank.operators.metrics import accumulate_scores, class_counts, curve_areas
from feedrank.sources.scratch import materialize

# HyperLogLog sketches of 2**14 registers take 8 KiB and have a standard error of 0.8%.
REGISTER_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Width of each score bin on a logarithmic scale.
SCORE_BIN_WIDTH = 1e-3

_MERGE_BRANCHES = 512


def distinct_estimates(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column.

    Sketches are merged in two stages so that no task receives one from every input partition.
    """

    def build_partial_aggregate(name: str) -> Column:
        sketch = _sketch(isnotnull(name), xxhash64(name))
        return struct(count(name).alias("cells"), sketch.alias("sketch")).alias(name)

    def build_final_aggregates(name: str) -> list[Column]:
        estimate = hll_sketch_estimate(hll_union_agg(f"{name}.sketch"))
        return [
            zeroifnull(F.sum(f"{name}.cells")).alias("non_null_rows"),
            estimate.alias("distinct_estimate"),
        ]

    branches = df.withColumn("_branch", spark_partition_id() % _MERGE_BRANCHES).groupBy(
        "_branch"
    )
    return aggregate_per_column(
        branches.agg(*map(build_partial_aggregate, df.columns)).drop("_branch"),
        build_final_aggregates,
    )


def percentile_estimates(df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return the exact row count (`size`) and approximate percentile of `value` (`estimate`) per `measure` and `pct`."""
    estimates = percentile_approx(
        "value", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    summary = df.groupBy("measure").agg(
        count("*").alias("size"), estimates.alias("estimate")
    )
    return summary.withColumn("pct", lit(list(percentiles))).select(
        "measure", "size", inline(arrays_zip("pct", "estimate"))
    )


def time_cutoff(df: DataFrame, test_share: float) -> DataFrame:
    """Return a cutoff timestamp that holds out about `test_share` of the rows, with exact train and test counts."""
    seconds = epoch_seconds()
    # Unlike `percentile_approx`, `approxQuantile` merges per-partition sketches with a tree aggregation.
    quantiles = df.select(seconds.alias("seconds")).approxQuantile(
        "seconds", [1 - test_share], 1 / QUANTILE_ACCURACY
    )
    in_train = seconds <= max(quantiles, default=0)
    return df.agg(
        count("*").alias("labelled_rows"),
        F.max(when(in_train, col("ts"))).alias("cutoff"),
        count_if(in_train).alias("train_rows"),
        count_if(~in_train).alias("test_rows"),
    )


def estimate_ranking_quality(
    predictions: DataFrame, auc_tolerance: float, precision_tolerance: float
) -> DataFrame:
    """Approximate `ranking_quality` within the given absolute tolerances by counting positive scores in narrow bins.

    Scores in the same bin are treated as ties, and an error bound is computed for each bin. If the bounds sum to
    more than a tolerance, bins that exceed an equal share of it are split into their distinct scores.
    """
    predictions = predictions.withColumn("bin", floor(ln("score") / SCORE_BIN_WIDTH))
    has_multiple_scores = (F.min("score") < F.max("score")).alias("is_mixed")
    counts = predictions.groupBy("bin").agg(
        *class_counts(), F.max("score").alias("score"), has_multiple_scores
    )
    bins = materialize(accumulate_scores(counts).withColumns(_binning_errors()))

    def exceeds_tolerance(error_column: str, tolerance: float) -> Column:
        return (bins.agg(F.sum(error_column)).scalar() > tolerance) & (
            col(error_column) * col("total_points") > tolerance
        )

    # Safe to broadcast: the range of a double bounds the number of bins, regardless of row count.
    coarse_bins = materialize(
        bins.filter(
            exceeds_tolerance("auc_error", auc_tolerance)
            | exceeds_tolerance("precision_error", precision_tolerance)
        )
    )
    if coarse_bins.isEmpty():
        return bins.agg(*curve_areas())
    refined_bins = (
        predictions.join(broadcast(coarse_bins), "bin", "left_semi")
        .groupBy("score")
        .agg(*class_counts())
    )
    unchanged_bins = bins.join(broadcast(coarse_bins), "bin", "left_anti").select(
        *refined_bins.columns
    )
    return accumulate_scores(unchanged_bins.union(refined_bins)).agg(*curve_areas())


def weekly_reach(feed: DataFrame) -> DataFrame:
    """Return `row_count` and HyperLogLog sketches of `viewers` and `likers` per post and week."""
    return feed.groupBy("post_id", week_start().alias("week_start")).agg(
        count("*").alias("row_count"),
        _sketch(is_view(), col("user_id")).alias("viewers"),
        _sketch(is_positive(), col("user_id")).alias("likers"),
    )


def merge_weekly_reach(weekly_sketches: DataFrame) -> DataFrame:
    """Merge `weekly_reach` sketches into per-post estimates, counting each user once across weeks."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("viewers", "likers")
    ]
    return weekly_sketches.groupBy("post_id").agg(*sum_columns("row_count"), *estimates)


def frequent_words(
    post_words: DataFrame, min_support: float, max_error: float
) -> DataFrame:
    """Find every word with a document frequency of at least `min_support`, undercounting by at most `max_error`.

    Both are fractions of the post count. Uses lossy counting (Manku and Motwani, 2002): each batch drops
    words whose frequency in it is at most `max_error`, so the vocabulary's long tail is never shuffled.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.RecordBatch.from_struct_array(
                pc.value_counts(batch.column("words").flatten())
            )
            frequent_counts = counts.filter(
                pc.greater(counts.column("counts"), max_error * batch.num_rows)
            )
            yield frequent_counts.rename_columns(["word", "posts"])

    partial_counts = post_words.select("words").mapInArrow(
        count_words, "word string, posts bigint"
    )
    estimates = partial_counts.groupBy("word").agg(
        F.sum("posts").alias("posts_estimate")
    )
    return estimates.filter(
        col("posts_estimate")
        >= post_words.agg(count("*")).scalar() * (min_support - max_error)
    )


def _sketch(condition: Column, value: Column) -> Column:
    return hll_sketch_agg(when(condition, value), REGISTER_BITS)


def _binning_errors() -> dict[str, Column]:
    """Return per-bin bounds on the error in each curve area from treating scores as ties. Requires running totals."""
    positives = col("positives").cast("double")
    negatives = col("negatives")
    true_positives = col("running_positives")
    false_positives = col("running_negatives")
    best_precision = try_divide(
        true_positives, true_positives + false_positives - negatives
    )
    worst_precision = (true_positives - positives + 1) / (
        true_positives - positives + 1 + false_positives
    )
    mixed_bin_weight = when(col("is_mixed"), try_divide(positives, "total_positives"))
    return {
        "auc_error": mixed_bin_weight * try_divide(negatives, "total_negatives") / 2,
        "precision_error": mixed_bin_weight * (best_precision - worst_precision),
    }
