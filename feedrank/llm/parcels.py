"""Shuffle large numbers of small records in blocks, with one row per input batch and target bucket.

Spark then sorts and serializes one row per block instead of one per record. Blocks are byte-transposed (the first
byte of every record, then the second, and so on) so that bytes that rarely vary compress well in the shuffle.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedrank.llm.batches import to_binary_array, buffers, sizes_to_offsets
from feedrank.llm.hashing import mix64

SHUFFLE_BLOCK_SCHEMA = "bucket int, records binary"

_BUCKETS_PER_TASK = 4


def to_shuffle_blocks(
    records: np.ndarray, keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Hash-partition `records` by key into `buckets` buckets, one `SHUFFLE_BLOCK_SCHEMA` row per non-empty bucket."""
    bucket_ids = (mix64(keys.astype(np.uint64)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    bucket_sizes = np.bincount(bucket_ids)
    record_size = records.itemsize
    nonempty_buckets = np.flatnonzero(bucket_sizes)
    sorted_records = (
        records.view(np.uint8)
        .reshape(-1, record_size)
        .take(np.argsort(bucket_ids, kind="stable"), axis=0)
    )
    offsets = sizes_to_offsets(bucket_sizes[nonempty_buckets]) * record_size
    blocks = to_binary_array(
        _transpose_bytes(sorted_records.ravel(), offsets, (-1, record_size)), offsets
    )
    return pa.record_batch(
        {"bucket": nonempty_buckets.astype(np.int32), "records": blocks}
    )


def map_buckets(
    blocks_df: DataFrame,
    buckets: int,
    dtype: np.dtype,
    func: Callable[[np.ndarray], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Group shuffle blocks by bucket and apply `func` to each bucket's records, decoded as `dtype`."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        data, offsets = buffers(bucket["records"].combine_chunks())
        return pa.table(
            func(_transpose_bytes(data, offsets, (dtype.itemsize, -1)).view(dtype))
        )

    num_partitions = max(
        blocks_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(buckets / _BUCKETS_PER_TASK),
    )
    return (
        blocks_df.repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def _transpose_bytes(
    data: np.ndarray, offsets: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Reshape the bytes between consecutive offsets to `shape` and flatten them in column-major order."""
    transposed = np.empty_like(data)
    for start, stop in pairwise(offsets.tolist()):
        transposed[start:stop] = data[start:stop].reshape(shape).ravel("F")
    return transposed
