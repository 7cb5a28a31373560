"""Tests comparing MaxScore top-k search with brute-force scoring."""

import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from feedrank.llm import jobs
from feedrank.llm.search import max_score, quantize, top_k
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def vectors(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, "vec_id long, weights array<long>")
    )


@pytest.mark.parametrize(
    "low, high, filled", [(-30, 30, 1), (0, 2, 1), (-9, 0, 1), (0, 99, 0.1), (0, 1, 1)]
)
@pytest.mark.parametrize("k", [1, 20, 400])
def test_pruning_preserves_exact_top_k(low, high, filled, k):
    rng = np.random.default_rng(k)
    postings = rng.integers(low, high, (24, 3_000)) * (rng.random((24, 3_000)) < filled)
    allowed = rng.random(3_000) < 0.9
    for query in rng.integers(-20, 20, (20, 24)):
        rows, scores = max_score(
            query,
            postings,
            (query[:, None] * postings).max(axis=1, initial=0),
            allowed,
            k,
        )
        exact_scores = query @ postings
        assert (
            rows.tolist()
            == [
                row for row in np.argsort(-exact_scores, kind="stable") if allowed[row]
            ][:k]
        )
        assert scores.tolist() == exact_scores[rows].tolist()


@pytest.mark.parametrize("scale", [1, 10_001, 100_000_001])
def test_sharded_top_k_matches_brute_force_on_edge_cases(spark, many_partitions, scale):
    rng = random.Random(2)
    rows = [
        (n, [rng.randint(-2, 2) * scale for _ in range(rng.randint(2, 5))])
        for n in range(60)
    ]
    rows += [
        (60, []),
        (61, [None, scale]),
        rows[1],
        *((n, rows[2][1]) for n in range(70, 90)),
    ]
    queries = [row for row in rows if row[0] % 10 == 0]
    expected = []
    for query_id, query in queries:
        scored = [
            (-sum(a * (b or 0) for a, b in zip(query, row)), n)
            for n, row in rows
            if n != query_id
        ]
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scored)[:7], 1)
        ]
    null_rows = [(None, [1]), (100, None)]
    result_df = top_k(
        vectors(spark, queries + null_rows),
        vectors(spark, rows + null_rows),
        7,
        shard_rows=9,
        block_queries=2,
    )
    assert collect_sorted_rows(result_df) == expected


def test_top_k_handles_fewer_than_k_candidates(spark):
    vectors_df = vectors(spark, [(0, [1]), (1, [2])])
    empty_df = vectors(spark, [])
    assert collect_sorted_rows(top_k(vectors_df, vectors_df, 5)) == [
        (0, 1, 1, 2),
        (1, 1, 0, 2),
    ]
    assert (
        collect_sorted_rows(top_k(vectors_df, empty_df, 5))
        == collect_sorted_rows(top_k(empty_df, vectors_df, 5))
        == []
    )


def test_raises_on_int64_score_overflow(spark):
    vectors_df = vectors(spark, [(0, [2**40]), (1, [2**40])])
    with pytest.raises(PythonException, match="too large"):
        top_k(vectors_df, vectors_df, 1).collect()


def test_only_finite_vectors_are_quantized(spark):
    rows = [[0.99, -0.01], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    result_df = create_df(spark, list(enumerate(rows)), "n int, v array<float>").select(
        "n", quantize("v", 64)
    )
    assert [weights for _, weights in collect_sorted_rows(result_df)] == [
        [63, -1],
        [],
        None,
        None,
        None,
        None,
    ]


def test_nearest_vectors_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(jobs.NEAREST_VECTORS_SQL).arrow())
    assert_same_rows(jobs.nearest_vectors(spark, medium_dir), expected)
