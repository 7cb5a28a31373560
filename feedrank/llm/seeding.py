"""Join the seed at each word of a corpus to its first occurrence, using little more disk than the corpus itself.

Seeds are packed into shuffle blocks and processed in waves. Each wave covers a subset of the hashes and releases its
shuffle files. To limit skew, the occurrences of a seed that is frequent within a text slice form a group (the `team`
field): only the group's first occurrence is joined by key, and its source is then propagated to the other members.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.types import StructType

from feedrank.llm.batches import sizes_to_offsets, iter_text_slices
from feedrank.llm.hashing import mix64
from feedrank.llm.parcels import SHUFFLE_BLOCK_SCHEMA, map_buckets, to_shuffle_blocks
from feedrank.sources.scratch import materialize_and_release

SEED_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
        ("team", "<u2"),
    ]
)
# A match retains only the lowest 16 bits of its seed's key, stored in `tag`.
MATCH_DTYPE = np.dtype(
    [*SEED_DTYPE.descr, ("source_id", "<i8"), ("source_start", "<i4"), ("tag", "<u2")]
)

_WAVES = 2
_TEXT_PER_BUCKET = 2 << 20
_MIN_GROUP_SIZE = 8


def map_matches_by_document(
    texts_df: DataFrame,
    seeds: Callable[[pa.RecordBatch], np.ndarray],
    process_matches: Callable[[np.ndarray], pa.RecordBatch],
    schema: str | StructType,
) -> DataFrame:
    """Apply `process_matches` to the `MATCH_DTYPE` records of seeds that also occur in a document with a smaller id.

    `seeds` extracts `SEED_DTYPE` records from a batch of `texts_df`. Each `process_matches` call receives all matches
    for a subset of the documents.
    """
    (total_bytes,) = texts_df.agg(F.sum(octet_length("text"))).first()
    cores = texts_df.sparkSession.sparkContext.defaultParallelism
    buckets = max(cores, math.ceil((total_bytes or 0) / _TEXT_PER_BUCKET / _WAVES))

    def emit_seed_blocks(
        wave: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            records = seeds(batch)
            yield _partition_by_key(
                records.compress(
                    (records["key"] >> np.uint64(16)) % np.uint64(_WAVES) == wave
                ),
                buckets,
            )

    def find_matches(wave: int) -> DataFrame:
        by_key_df = texts_df.mapInArrow(
            partial(emit_seed_blocks, wave), SHUFFLE_BLOCK_SCHEMA
        )
        by_group_df = map_buckets(
            by_key_df,
            buckets,
            SEED_DTYPE,
            partial(_partition_by_group, buckets=buckets),
            SHUFFLE_BLOCK_SCHEMA,
        )
        by_doc_df = map_buckets(
            by_group_df,
            buckets,
            MATCH_DTYPE,
            partial(_partition_by_document, buckets=buckets * _WAVES),
            SHUFFLE_BLOCK_SCHEMA,
        )
        return materialize_and_release(by_doc_df)

    return map_buckets(
        reduce(DataFrame.union, map(find_matches, range(_WAVES))),
        buckets * _WAVES,
        MATCH_DTYPE,
        process_matches,
        schema,
    )


def _partition_by_key(seeds: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Partition seeds by key. Group members other than the first are partitioned by group id instead."""
    first_idx, counts = _first_occurrences(
        seeds["key"], seeds["doc_id"], seeds["start"]
    )
    grouped_idx = np.flatnonzero(counts >= _MIN_GROUP_SIZE)
    first_doc_ids = seeds["doc_id"][first_idx[grouped_idx]].view(np.uint64)
    seeds["team"][grouped_idx] = (
        mix64(seeds["key"][grouped_idx] + first_doc_ids).astype(np.uint16) | 1
    )
    partition_keys = seeds["key"].copy()
    duplicate_idx = grouped_idx[first_idx[grouped_idx] != grouped_idx]
    partition_keys[duplicate_idx] = seeds["team"][duplicate_idx]
    return to_shuffle_blocks(seeds, partition_keys, buckets)


def _partition_by_group(seeds: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Match seeds to their first occurrence in this bucket, then partition by group id, or by document if ungrouped.

    That occurrence is also the first in the corpus, except for group members that were partitioned by group id.
    """
    first_idx, _ = _first_occurrences(seeds["key"], seeds["doc_id"], seeds["start"])
    is_candidate = (seeds["doc_id"][first_idx] < seeds["doc_id"]) | (seeds["team"] > 0)
    matches = np.empty(is_candidate.sum(), MATCH_DTYPE)
    sources = seeds.take(first_idx[is_candidate])
    matches[list(SEED_DTYPE.names)] = seeds.compress(is_candidate)
    matches["source_id"], matches["source_start"] = sources["doc_id"], sources["start"]
    matches["tag"] = matches["key"].astype(np.uint16)
    matches["key"][matches["team"] == 0] = 0
    matches = _sort_matches(matches)
    return to_shuffle_blocks(
        matches,
        np.where(matches["team"] > 0, matches["team"], matches["doc_id"]),
        buckets,
    )


def _partition_by_document(matches: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Propagate each group's earliest source to its members, drop self-matches and partition by document."""
    grouped_idx = np.flatnonzero(matches["team"])
    first_idx, _ = _first_occurrences(
        *(matches[name][grouped_idx] for name in ("key", "source_id", "source_start"))
    )
    for name in ("source_id", "source_start"):
        matches[name][grouped_idx] = matches[name][grouped_idx[first_idx]]
    matches["key"] = matches["team"] = 0
    matches = _sort_matches(matches.compress(matches["source_id"] < matches["doc_id"]))
    return to_shuffle_blocks(matches, matches["doc_id"], buckets)


def _sort_matches(matches: np.ndarray) -> np.ndarray:
    """Sort matches by document and position. Adjacent matches are similar, so this order compresses best."""
    return matches.take(
        np.argsort((matches["doc_id"] << 20) + matches["start"], kind="stable")
    )


def _first_occurrences(
    keys: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the index of its key's first occurrence (by document id, then start) and the key's count."""
    duplicate_idx, sizes = _find_duplicate_keys(keys)
    counts = np.ones(len(keys), np.int64)
    first_idx = np.arange(len(keys))
    offsets = sizes_to_offsets(sizes)[:-1]
    is_first = np.ones(len(duplicate_idx), bool)
    for column in (doc_ids[duplicate_idx], starts[duplicate_idx], duplicate_idx):
        values = np.where(is_first, column.astype(np.int64), np.iinfo(np.int64).max)
        min_values = np.repeat(np.minimum.reduceat(values, offsets), sizes)
        is_first &= values == min_values
    first_idx[duplicate_idx], counts[duplicate_idx] = min_values, np.repeat(
        sizes, sizes
    )
    return first_idx, counts


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all keys that occur more than once, grouped by key, and the count of each such key."""
    keys, index_bits = np.ascontiguousarray(keys), np.uint64(len(keys).bit_length())
    # np.sort is much faster than np.argsort, so pack each index into the low bits of its key's hash.
    packed = np.sort(mix64(keys) << index_bits | np.arange(len(keys), dtype=np.uint64))
    hashes = packed >> index_bits
    order = (packed - (hashes << index_bits)).view(np.int64)
    is_duplicate = np.diff(keys.take(order)) == 0
    if (is_duplicate != (hashes[1:] == hashes[:-1])).any():
        order = np.argsort(keys)
        is_duplicate = np.diff(keys.take(order)) == 0
    first_idx, last_idx = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    sizes = last_idx - first_idx + 1
    offsets = sizes_to_offsets(sizes)
    return (
        order.take(np.arange(offsets[-1]) + np.repeat(first_idx - offsets[:-1], sizes)),
        sizes,
    )
