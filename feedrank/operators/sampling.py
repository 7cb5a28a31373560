"""Deterministic sampling of the event log.

Random keys are hashes of the seed and the row's values, so the same seed and data produce the same
sample regardless of input order or task retries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    rank,
    row_number,
    sequence,
    when,
)

from feedrank.functions.events import is_labelled
from feedrank.functions.numbers import ceil_mul_div, seeded_uniform, sum_columns
from feedrank.operators.ordering import ROWS_PER_TASK, flag_first_n
from feedrank.operators.splitting import LOG_ORDER
from feedrank.sources.scratch import materialize

STRATUM = ["user_id", "target"]
# When no size is given, the sample size is the row count divided by this factor.
DEFAULT_DOWNSAMPLING_FACTOR = 16

_KEY_BUCKETS = 4096
_MAX_LARGE_GROUPS = 500_000
_SAMPLE_ORDER = ["_key", *LOG_ORDER, "_copy"]


def bernoulli_sample_mask(probability: float, seed: float) -> Column:
    """Return a mask selecting log rows with the given probability. Exact duplicates are kept or dropped together."""
    return seeded_uniform(seed, *LOG_ORDER) < probability


def random_sample(
    feed: DataFrame, size: int | None = None, seed: float = 0.42
) -> DataFrame:
    """Return a Bernoulli sample of approximately `size` rows, without a shuffle."""
    sample_size, total_rows = _sample_size_and_total(feed, size)
    return feed.filter(bernoulli_sample_mask(sample_size / total_rows, seed))


def exact_sample(
    feed: DataFrame, size: int | None = None, seed: float = 42
) -> DataFrame:
    """Sample exactly `size` rows without replacement, or all rows if there are fewer.

    Selects the rows with the lowest random keys, so only rows near the cutoff key are shuffled.
    Exact duplicates share a key and are kept or dropped together, except at the cutoff.
    """
    keyed = feed.withColumn("_key", seeded_uniform(seed, *LOG_ORDER))
    bucket = floor(col("_key") * _KEY_BUCKETS)
    flagged = flag_first_n(
        keyed,
        ["_key", *LOG_ORDER],
        bucket,
        lambda total_rows: _resolve_sample_size(size, total_rows),
        "_drawn",
    )
    return flagged.filter("_drawn").select(*feed.columns)


def stratified_sample(
    feed: DataFrame, size: int | None = None, seed: float = 42
) -> DataFrame:
    """Sample approximately `size` rows, preserving each user's proportion of liked and unliked views."""
    return stratified_draws(feed, size, seed).select(*feed.columns)


def get_sampler(method: str) -> Callable[[DataFrame, int | None, float], DataFrame]:
    """Return the training set sampling function for `method`."""
    samplers = {"stratified": stratified_sample, "random": random_sample}
    if method not in samplers:
        raise ValueError(
            f"Unknown sampling method {method!r}; choose {' or '.join(samplers)}"
        )
    return samplers[method]


def compute_stratum_quotas(feed: DataFrame, size: int | None = None) -> DataFrame:
    """Return the row count and sample quota of each labelled (user, label) stratum."""
    return _group_sizes(feed.filter(is_labelled())).withColumn(
        "quota", _quota(feed, size)
    )


def stratified_draws(
    feed: DataFrame,
    size: int | None = None,
    seed: float = 42,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Sample each group's quota of rows, adding `group_rows`, `quota` and a 1-based `draw_no`.

    Quotas are rounded up so that every labelled group is represented. Duplicates are sampled independently.
    Groups larger than `rows_per_task` are split across tasks, which does not change the rows selected.
    """
    labelled = feed.filter(is_labelled())
    sample_size, total_rows = _sample_size_and_total(feed, size)
    quota = ceil_mul_div(col("group_rows"), sample_size, total_rows)
    # Bound the number of large groups and their slices so that both can be broadcast.
    rows_per_task = max(rows_per_task, total_rows // _MAX_LARGE_GROUPS)
    large_groups = broadcast(
        materialize(_group_sizes(labelled).filter(col("group_rows") > rows_per_task))
    )
    if large_groups.isEmpty():
        numbered = _shuffle_small_groups(labelled, seed)
    else:
        numbered = _shuffle_small_groups(
            labelled.join(large_groups, STRATUM, "left_anti"), seed
        ).unionByName(
            _shuffle_large_groups(
                labelled.join(large_groups, STRATUM), quota, seed, rows_per_task
            )
        )
    numbered = numbered.select(
        *feed.columns, "group_rows", quota.alias("quota"), col("draw_no").cast("long")
    )
    return numbered.filter(col("draw_no") <= col("quota"))


def compute_sample_coverage(
    feed: DataFrame, users: DataFrame, size: int | None, probability: float, seed: float
) -> DataFrame:
    """Count each user's rows in the full log, a stratified sample and a random sample.

    The quotas determine the stratified counts, so neither sample needs to be materialized.
    """
    group_counts = feed.groupBy(*STRATUM).agg(
        count("*").alias("group_rows"),
        count_if(bernoulli_sample_mask(probability, seed)).alias("random_rows"),
    )
    counts_by_user = group_counts.groupBy("user_id").agg(
        F.sum("group_rows").alias("feed_rows"),
        F.sum(when(is_labelled(), _quota(feed, size))).alias("stratified_rows"),
        *sum_columns("random_rows"),
    )
    return (
        users.select("user_id")
        .join(counts_by_user, "user_id", "left")
        .fillna(0)
        .select(
            "user_id",
            "feed_rows",
            "stratified_rows",
            (col("stratified_rows") > 0).alias("in_stratified"),
            "random_rows",
            (col("random_rows") > 0).alias("in_random"),
        )
    )


def _resolve_sample_size(size: int | None, total_rows: int) -> int:
    if size is not None and size < 0:
        raise ValueError(f"A sample cannot have {size} rows")
    return (
        total_rows // DEFAULT_DOWNSAMPLING_FACTOR
        if size is None
        else min(size, total_rows)
    )


def _sample_size_and_total(feed: DataFrame, size: int | None) -> tuple[int, int]:
    """Return the sampling rate as (numerator, denominator). The denominator includes unlabelled rows."""
    total_rows = feed.count()
    return _resolve_sample_size(size, total_rows), max(total_rows, 1)


def _quota(feed: DataFrame, size: int | None) -> Column:
    return ceil_mul_div(col("group_rows"), *_sample_size_and_total(feed, size))


def _group_sizes(df: DataFrame) -> DataFrame:
    return df.groupBy(*STRATUM).agg(count("*").alias("group_rows"))


def _shuffle_small_groups(df: DataFrame, seed: float) -> DataFrame:
    """Number each group's rows in random order. Both sorts share one exchange."""
    group_window = Window.partitionBy(*STRATUM)
    ordered_window = group_window.orderBy(*LOG_ORDER)
    duplicate_index = row_number().over(ordered_window) - rank().over(ordered_window)
    group_size = count("*").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        df.withColumns(
            {"_copy": duplicate_index.cast("long"), "group_rows": group_size}
        )
        .withColumn("_key", seeded_uniform(seed, *LOG_ORDER, "_copy"))
        .select(
            *df.columns,
            "group_rows",
            row_number().over(group_window.orderBy(*_SAMPLE_ORDER)).alias("draw_no"),
        )
    )


def _shuffle_large_groups(
    df: DataFrame, quota: Column, seed: float, rows_per_task: int
) -> DataFrame:
    """Number each group's rows in random order, at least up to its quota.

    The key range is split into slices of about `rows_per_task` rows. Cumulative slice sizes give each
    slice's row number offset, and slices that start beyond the quota are pruned before sorting.
    """
    keyed = _number_duplicates(df, rows_per_task).withColumn(
        "_key", seeded_uniform(seed, *LOG_ORDER, "_copy")
    )
    keyed = keyed.withColumn(
        "_slice", floor(col("_key") * ceil(col("group_rows") / rows_per_task))
    )
    slice_key = [*STRATUM, "_slice"]
    slice_offset = F.sum("count").over(
        Window.partitionBy(*STRATUM).orderBy("_slice")
    ) - col("count")
    slices = (
        keyed.groupBy(*slice_key, "group_rows")
        .count()
        .withColumn("_before", slice_offset)
    )
    required_slices = materialize(
        slices.filter(col("_before") < quota).select(*slice_key, "_before")
    )
    draw_no = col("_before") + row_number().over(
        Window.partitionBy(*slice_key).orderBy(*_SAMPLE_ORDER)
    )
    return keyed.join(broadcast(required_slices), slice_key).select(
        *df.columns, draw_no.alias("draw_no")
    )


def _number_duplicates(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Add a 0-based duplicate index as `_copy`, exploding duplicates in chunks of at most `rows_per_task`."""
    counts = df.groupBy(*df.columns).count()
    needs_chunking = col("count") > rows_per_task
    chunk_starts = sequence(lit(0).cast("long"), col("count") - 1, lit(rows_per_task))
    chunks = (
        counts.filter(needs_chunking)
        .withColumn("_first", explode(chunk_starts))
        .repartition(*LOG_ORDER, "_first")
    )
    chunks = chunks.unionByName(
        counts.filter(~needs_chunking).withColumn("_first", lit(0))
    )
    chunk_end = least(col("_first") + rows_per_task, col("count")) - 1
    return chunks.select(
        *df.columns, explode(sequence("_first", chunk_end)).alias("_copy")
    )
