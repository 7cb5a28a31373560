"""Exact top-k search by integer inner product, using MaxScore (Turtle and Flood, 1995).

A term is a vector component, and its posting list holds every row's weight for it. Rows are
partitioned into shards and queries into blocks. Each block searches each shard, and the per-shard
top-k results are merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from feedrank.operators.ordering import top_n_per_group

_INITIAL_CHUNK_SIZE = 256
_CHUNK_GROWTH_FACTOR = 8


def quantize(vector: Column | str, scale: int) -> Column:
    """Return `floor(scale * x)` for each component, or null if the vector or any component is null or not finite."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return when(
        forall(scaled, lambda x: F.abs(x) < float("inf")),
        transform(scaled, lambda x: floor(x)),
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_queries: int = 1_024,
) -> DataFrame:
    """Return the top `k` rows of `corpus` for each query, as `query_id`, `rank` (one-based), `vec_id` and `score`.

    Both inputs have a `vec_id` and integer `weights`. Ties are broken by the smaller `vec_id`, and a query never
    matches a row with its own id. Rows with a null id or null weights are skipped; null or missing components
    count as 0. Queries with the same id share one result list, and duplicate rows can be returned more than
    once. Raises an error if the weights are so large that a score might not fit in 63 bits.
    """
    queries, corpus = (
        df.select(col("vec_id").cast("long"), col("weights").cast("array<long>"))
        for df in (queries, corpus)
    )
    num_blocks, num_shards = (
        max(1, math.ceil(df.count() / size))
        for df, size in ((queries, block_queries), (corpus, shard_rows))
    )

    def partition_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            df.dropna()
            .withColumn(
                bucket_col, pmod(xxhash64("vec_id", "weights"), num_buckets).cast("int")
            )
            .withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))
            .groupBy("block", "shard")
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard.sort_by("vec_id"), k)

    candidates = (
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            partition_and_replicate(corpus, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    ranked = top_n_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def max_score(
    query: np.ndarray,
    postings: np.ndarray,
    upper_bounds: np.ndarray,
    allowed: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top `k` allowed rows in one shard, breaking ties by the earlier row.

    `postings` has one row per term, and `upper_bounds` holds each term's maximum contribution to a score. Rows are
    processed in chunks of increasing size. Before each chunk, the lowest-bound terms whose combined bounds cannot
    exceed the current k-th score are marked non-essential. Only the essential terms' postings are traversed.
    Non-essential terms are then probed, highest bound first, for the rows that can still reach the top `k`.
    """
    terms = np.flatnonzero(query)
    terms = terms[np.argsort(upper_bounds[terms])]
    cumulative_bounds = np.cumsum(upper_bounds[terms])
    top_rows = np.empty(0, np.int64)
    top_scores = np.empty(0, postings.dtype)
    start, stop = 0, _INITIAL_CHUNK_SIZE
    while start < len(allowed):
        threshold = top_scores[-1] if len(top_rows) == k else -math.inf
        pivot = np.searchsorted(cumulative_bounds, threshold, side="right")
        essential = terms[pivot:]
        rows = start + np.flatnonzero(allowed[start:stop])
        scores = (query[essential] @ postings[essential, start:stop])[
            allowed[start:stop]
        ]
        for term, remaining_bound in zip(
            terms[:pivot][::-1], cumulative_bounds[:pivot][::-1]
        ):
            competitive = (scores > threshold - remaining_bound).nonzero()[0]
            rows = rows.take(competitive)
            scores = scores.take(competitive) + query[term] * postings[term].take(rows)
        competitive = scores > threshold
        rows = np.append(top_rows, rows[competitive])
        scores = np.append(top_scores, scores[competitive])
        order = np.argsort(-scores, kind="stable")[:k]
        top_rows, top_scores = rows[order], scores[order]
        start, stop = stop, stop * _CHUNK_GROWTH_FACTOR
    return top_rows, top_scores


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    num_terms = max(
        pc.max(pc.list_value_length(table["weights"])).as_py() or 0
        for table in (block, shard)
    )
    queries, weights = (
        _to_matrix(table["weights"], num_terms) for table in (block, shard)
    )
    exact_type = _exact_type(queries, weights)
    postings = np.ascontiguousarray(weights.T, exact_type)
    min_weights = postings.min(axis=1, initial=0)
    max_weights = postings.max(axis=1, initial=0)
    ids = shard["vec_id"].to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(block["vec_id"].to_pylist(), queries.astype(exact_type)):
        upper_bounds = np.maximum(query * min_weights, query * max_weights)
        rows, scores = max_score(query, postings, upper_bounds, ids != query_id, k)
        results.append(
            np.stack([np.full(len(rows), query_id), ids[rows], scores.astype(np.int64)])
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    is_present = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[is_present] = pc.list_flatten(vectors).fill_null(0).to_numpy()
    return matrix


def _exact_type(queries: np.ndarray, weights: np.ndarray) -> type:
    """Return the fastest numeric type that represents every sum and difference of partial scores exactly."""
    query_max, row_max = (
        np.abs(matrix, dtype=np.float64).max(axis=0, initial=0)
        for matrix in (queries, weights)
    )
    for exact_type, bits in ((np.float32, 24), (np.float64, 53), (np.int64, 63)):
        if 2 * (query_max @ row_max) < 2**bits:
            return exact_type
    raise OverflowError("The weights are too large for exact 64-bit scores")
