"""Compact encoding of training examples, a few bytes each, for iterative learners.

Trees only compare a feature with a few thresholds, and every feature belongs to either the user or the post. A
block of examples therefore stores the binned features of its users and posts once, and examples reference them by
index. For learners that need exact values, blocks store the raw bytes of those values instead of bins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    spark_partition_id,
    when,
)

from feedrank.ml.folding import coalesce_batches
from feedrank.operators.training_rows import Views
from feedrank.sources.scratch import materialize

BINS = 32
# Approximate sample size for quantile thresholds, as in Spark ML. All examples are then binned and used for training.
QUANTILE_EXAMPLES = 10_000
EXAMPLES_PER_BLOCK = 500_000
EXAMPLES_PER_TASK = 4_000_000

_SUMS_AT_ONCE = 64


class EntityBins(NamedTuple):
    """The dictionary-encoded user or post features of a block.

    `bins` has a row per feature and a column per distinct user or post, and `members` maps each example to its column.
    No feature in any block has more than `bin_count` bins.
    """

    bins: np.ndarray
    members: np.ndarray
    bin_count: int = BINS

    def values(self) -> np.ndarray:
        """Decode the exact feature values of an `unbinned` block, one row per user or post."""
        return np.ascontiguousarray(self.bins.T).view("<f8")


class Block(NamedTuple):
    """A block of examples. `kinds` holds each example's index into the distinct `weights`, negative for label 0.

    `lots` holds a 32-bit hash of each example's key, for random sampling that does not depend on partitioning.
    """

    users: EntityBins
    posts: EntityBins
    weights: np.ndarray
    kinds: np.ndarray
    lots: np.ndarray | None = None


class BinnedDataset(NamedTuple):
    """An RDD of `Block`s, the bin thresholds (user features first, then post features), and the total weight."""

    blocks: RDD
    thresholds: dict[str, np.ndarray]
    weight: float


class UnbinnedDataset(NamedTuple):
    """An RDD of `Block`s and the feature names (user features first, then post features)."""

    blocks: RDD
    columns: list[str]


@contextmanager
def binned(
    examples: Views,
    laid_out: DataFrame,
    columns: Sequence[str],
    seed: int,
    with_lots: bool = False,
) -> Iterator[BinnedDataset]:
    """Cache examples that have a `label` and a `weight` on the executors, with the values of `columns` binned.

    `laid_out` holds the examples' unique key columns, in the fixed partitioning and order used to sample for
    quantiles. Blocks are smallest when the examples are clustered by user.
    """
    count, total_weight = _count_and_total_weight(examples.log)
    fraction = min(1.0, QUANTILE_EXAMPLES / count)
    keys_df = materialize(_drawn(laid_out, fraction, seed))
    sample_df = examples.with_log(
        materialize(examples.log.join(broadcast(keys_df), keys_df.columns, "left_semi"))
    ).widened()
    rows = sample_df.select(
        [col(name).cast("double") for name in ("weight", *columns)]
    ).collect()
    weights, *features = np.array(sorted(rows)).T
    thresholds = {
        name: _quantile_thresholds(
            values, weights, fraction * total_weight, min(BINS, count)
        )
        for name, values in zip(columns, features)
    }
    user_thresholds = {
        name: thresholds[name] for name in columns if name in examples.users.columns
    }
    post_thresholds = {
        name: thresholds[name] for name in columns if name not in user_thresholds
    }
    hash_cols = (
        [F.hash(lit(seed), "user_id", "post_id", "label").alias("lot")]
        if with_lots
        else []
    )
    bin_count = max(BINS, 1 + max(map(len, thresholds.values())))
    with _cached_blocks(
        examples,
        count,
        _bin_columns(user_thresholds),
        _bin_columns(post_thresholds),
        *hash_cols,
        bin_count=bin_count,
    ) as blocks:
        yield BinnedDataset(blocks, user_thresholds | post_thresholds, total_weight)


@contextmanager
def unbinned(examples: Views, columns: Sequence[str]) -> Iterator[UnbinnedDataset]:
    """Cache examples that have a `label` and a `weight` on the executors, with the exact values of `columns`."""
    user_cols = [name for name in columns if name in examples.users.columns]
    post_cols = [name for name in columns if name not in user_cols]
    encoded_cols = (
        _encode_as_bytes(dict.fromkeys(names, np.asarray), "<f8")
        for names in (user_cols, post_cols)
    )
    with _cached_blocks(examples, examples.log.count(), *encoded_cols) as blocks:
        yield UnbinnedDataset(blocks, user_cols + post_cols)


def sum_arrays(rdd: RDD) -> np.ndarray:
    """Sum an RDD of arrays, using tree reduction as needed to bound the number of results sent to the driver."""
    depth = max(1, math.ceil(math.log(rdd.getNumPartitions(), _SUMS_AT_ONCE)))
    return rdd.reduce(np.add) if depth == 1 else rdd.treeReduce(np.add, depth)


@contextmanager
def _cached_blocks(
    examples: Views,
    count: int,
    of_user: Column,
    of_post: Column,
    *lots: Column,
    bin_count: int = BINS,
) -> Iterator[RDD]:
    """Pack `count` examples into a persisted RDD of `Block`s. `of_user` and `of_post` are the encoded features."""
    users_df = materialize(examples.users.select("user_id", of_user.alias("user_bins")))
    posts_df = materialize(examples.posts.select("post_id", of_post.alias("post_bins")))
    cores = examples.log.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(count / EXAMPLES_PER_BLOCK),
        cores * math.ceil(count / EXAMPLES_PER_TASK / cores),
    )
    signed_weight = (
        when(col("label") == 1, col("weight")).otherwise(-col("weight")).alias("weight")
    )
    joined_df = Views(examples.log, users_df, posts_df).widened_in(lambda df: df)
    projected_df = joined_df.select("user_bins", "post_bins", signed_weight, *lots)
    packed_df = projected_df.mapInArrow(
        _pack_blocks,
        "arrays array<struct<type: string, shape: array<int>, data: binary>>, turn int",
    )
    # Distribute blocks round-robin, with each input partition starting at a different offset.
    repartitioned_df = packed_df.repartitionById(
        num_partitions,
        spark_partition_id() * math.ceil(num_partitions / cores) + col("turn"),
    )
    blocks = repartitioned_df.rdd.map(
        lambda row: _block(row.arrays, bin_count)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _count_and_total_weight(examples: DataFrame) -> tuple[int, float]:
    """Return the example count and exact total weight. Weights derive from counts, so they have low cardinality."""
    weight_counts = (
        examples.groupBy("weight")
        .count()
        .select(col("weight").cast("decimal(38, 18)"), "count")
        .collect()
    )
    return sum(count for _, count in weight_counts), float(
        sum(Fraction(weight) * count for weight, count in weight_counts)
    )


def _drawn(df: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample the same rows as Spark ML's trees do for this seed, so that both learners produce the same model."""
    if share == 1:
        return df
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, share, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, expected: float, bins: int
) -> np.ndarray:
    """Compute thresholds that split `values` into bins of roughly equal weight.

    Zero is assigned the `expected` total weight minus the weight of the nonzero values. As in Spark ML, a sample that
    weighs more than expected can yield more than `bins` bins. Bins are widened if their indices would overflow a byte.
    """
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected - weights.sum()) > 100 * len(values) * np.finfo(
        float
    ).eps:
        values = np.append(values, 0)
        weights = np.append(weights, zero_weight)
    distinct_values, value_idx = np.unique(values, return_inverse=True)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(midpoints) < bins:
        return midpoints
    cum_weights = np.bincount(value_idx, weights).cumsum()
    target = expected / bins
    thresholds = []
    for threshold, cum_weight, next_cum_weight in zip(
        midpoints, cum_weights, cum_weights[1:]
    ):
        if abs(cum_weight - target) < abs(next_cum_weight - target):
            thresholds.append(threshold)
            target += expected / bins
    return (
        np.array(thresholds)
        if len(thresholds) <= 0xFF
        else _quantile_thresholds(values, weights, weights.sum(), bins)
    )


def _bin_columns(thresholds: Mapping[str, np.ndarray]) -> Column:
    """Encode each column as a one-byte bin index: the number of its thresholds that the value exceeds."""
    return _encode_as_bytes(
        {name: partial(np.searchsorted, splits) for name, splits in thresholds.items()},
        "u1",
    )


def _encode_as_bytes(
    encoders: Mapping[str, Callable[[np.ndarray], np.ndarray]], kind: str
) -> Column:
    """Apply each column's encoder, cast to the NumPy dtype `kind` and concatenate the results into a binary column."""

    @arrow_udf("binary")
    def encode_columns(*columns: pa.Array) -> pa.Array:
        encoded = [
            encoder(column.to_numpy())
            for encoder, column in zip(encoders.values(), columns)
        ]
        return pa.array(map(bytes, np.stack(encoded, axis=1).astype(kind)), pa.binary())

    return (
        encode_columns(*[col(name).cast("double") for name in encoders])
        if encoders
        else lit(b"")
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each block as one row: the dictionary values and indices of each column, then any sampling hashes."""
    for block_idx, block in enumerate(coalesce_batches(batches, EXAMPLES_PER_BLOCK)):
        arrays, columns = [], block.columns
        for column in columns[:3]:
            encoded = column.combine_chunks().dictionary_encode()
            values = encoded.dictionary.to_numpy(zero_copy_only=False)
            indices = encoded.indices.to_numpy().astype(np.min_scalar_type(len(values)))
            if values.dtype == object:
                values = (
                    np.frombuffer(b"".join(values), np.uint8)
                    .reshape(len(values), len(values[0]))
                    .T
                )
            arrays += [values, indices]
        arrays += [hashes.to_numpy().view(np.uint32) for hashes in columns[3:]]
        serialized = [
            {"type": array.dtype.str, "shape": array.shape, "data": array.tobytes()}
            for array in arrays
        ]
        fields = [
            ("type", pa.string()),
            ("shape", pa.list_(pa.int32())),
            ("data", pa.binary()),
        ]
        yield pa.record_batch(
            {
                "arrays": pa.array([serialized], pa.list_(pa.struct(fields))),
                "turn": np.int32([block_idx]),
            }
        )


def _block(serialized: Sequence[tuple], bin_count: int) -> Block:
    arrays = [
        np.frombuffer(data, dtype).reshape(shape) for dtype, shape, data in serialized
    ]
    return Block(
        EntityBins(*arrays[:2], bin_count),
        EntityBins(*arrays[2:4], bin_count),
        *arrays[4:],
    )
