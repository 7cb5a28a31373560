"""Tests that packing never drops or duplicates a token, and that differencing matches a reference implementation."""

import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedrank.llm import jobs
from feedrank.llm.differencing import balance_windows, fit
from feedrank.llm.packing import pack_sequences, padded_sequences
from tests.llm.corpus import read_parquet_rows, with_clashing_columns
from tests.support import create_df, records, collect_sorted_rows


def tokens(spark, rows):
    serialized_rows = [
        (doc_id, None if ids is None else np.array(ids, "<u4").tobytes())
        for doc_id, ids in rows
    ]
    return with_clashing_columns(
        create_df(spark, serialized_rows, "doc_id long, ids binary")
    )


def get_sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]] and chunk["length"] > 0
        lengths[chunk["sequence_id"]] += chunk["length"]
    return list(lengths.values())


def test_differencing_matches_reference_implementation():
    rng = np.random.default_rng(1)
    for num_windows in range(1, 12):
        lengths = rng.integers(1, 10**9, 40).tolist()
        partials = [[length] + [0] * (num_windows - 1) for length in lengths]
        while len(partials) > 1:
            *partials, second, first = sorted(
                partials, key=lambda sums: max(sums) - min(sums)
            )
            partials.append(
                [a + b for a, b in zip(sorted(first), sorted(second, reverse=True))]
            )
        assert sorted(
            total for total, _ in balance_windows(lengths, num_windows)
        ) == sorted(partials[0])


def test_window_count_increases_only_on_overflow():
    assert len(fit([8, 7, 6, 5, 4], 16)) == 2
    assert len(fit([8, 7, 6, 5, 4], 15)) == 3


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 30))
def test_windows_cover_each_position_exactly_once(lengths, capacity):
    windows = fit(lengths, capacity)
    assert all(
        0 < sum(chunk.length for chunk in window) <= capacity for window in windows
    )
    positions = [
        (item, start + i)
        for window in windows
        for item, start, length in window
        for i in range(length)
    ]
    assert sorted(positions) == [
        (item, i) for item, length in enumerate(lengths) for i in range(length)
    ]


def test_items_over_half_capacity_need_little_padding():
    assert len(fit([600] * 1_000, 1024)) * 1024 < 1.02 * 600_000


def test_packing_edge_cases_is_independent_of_row_order_and_partitioning(
    spark, many_partitions
):
    rows = [
        (1, None),
        (2, []),
        (None, [5, 6]),
        (3, range(16)),
        (4, range(50_001)),
        *[(5, [7, 8, 9])] * 40,
    ]
    rows += [(i, range(i)) for i in range(10, 40)]
    packed_df = pack_sequences(tokens(spark, rows), capacity=16, group_size=8)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_sequences(tokens(spark, rows[::-1]).repartition(5), 16, 8)
    )
    chunks = records(packed_df)
    assert max(get_sequence_lengths(chunks)) == 16
    actual = [
        (chunk["doc_id"] or 0, position, token)
        for chunk in chunks
        for position, token in enumerate(
            np.frombuffer(chunk["ids"], "<u4").tolist(), chunk["start"]
        )
    ]
    assert sorted(actual) == sorted(
        (doc_id or 0, *token) for doc_id, ids in rows for token in enumerate(ids or [])
    )


def test_sequences_are_padded_to_capacity(spark):
    packed_df = pack_sequences(tokens(spark, [(1, [1, 2]), (2, [3])]), capacity=5)
    ((_, ids, lengths),) = collect_sorted_rows(
        padded_sequences(packed_df, capacity=5, pad_id=9)
    )
    assert np.frombuffer(ids, "<u4").tolist() == [1, 2, 3, 9, 9] and lengths == [2, 1]


def test_packs_entire_corpus_with_under_one_percent_padding(
    spark, medium_dir, library_ids
):
    ids_by_doc = {
        doc["doc_id"]: np.array([*library_ids(doc["text"]), 0], "<u4")
        for doc in read_parquet_rows(medium_dir, "documents")
    }
    chunks = records(jobs.pack_documents(spark, medium_dir))
    token_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids = ids_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            token_counts[chunk["doc_id"]],
            len(token_ids),
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[chunk["start"] :][: chunk["length"]]
        )
        token_counts[chunk["doc_id"]] += chunk["length"]
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = get_sequence_lengths(chunks)
    assert max(lengths) == 1024 and np.mean(lengths) > 0.99 * 1024
