"""Tests that check the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from feedrank.llm import components, jobs
from feedrank.llm.components import LINKS, connected_components
from feedrank.llm.jaccard import BlockSize, drop_near_duplicates, jaccard_classes
from feedrank.llm.partenum import SLOT_BITS, PartEnum, slot_indices
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    find_connected_components,
    read_parquet_rows,
    words,
)
from tests.support import create_df, collect_sorted_rows


def shingles(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + size])
        for start in range(max(bool(tokens), len(tokens) - size + 1))
    }


def brute_force_clusters(rows, shingle_size, threshold_percent):
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    candidates = sorted(
        ((n, ngrams) for n, ngrams in shingle_sets if ngrams and n is not None),
        key=lambda row: len(row[1]),
    )
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if 100 * len(a) >= threshold_percent * len(b)
        and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    component_ids = find_connected_components(
        [doc_id for doc_id, _ in shingle_sets], edges
    )
    return sorted(
        ((n, len(ngrams), component_ids[n]) for n, ngrams in shingle_sets),
        key=lambda row: (row[0] is not None, row[:2]),
    )


def make_edge_case_rows():
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE ",
        "one two",
        "one\x0btwo",
        "É",
        "é",
        "one\xa0two",
    ]
    texts += ["same " * 40, "same " * 9]
    for seed, size in enumerate([8, 15, 40, 40, 90, 300]):
        texts += [
            " ".join(apply_random_edits(words(size, seed), variant % 5, variant))
            for variant in range(25)
        ]
    long_doc = words(100_000, "long")
    texts += [
        " ".join(long_doc),
        " ".join(apply_random_edits(long_doc, 100, 1)),
        " ".join(long_doc[:70_000]),
    ]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts, -5), (3, texts[8]), (4, texts[20]), (None, texts[30])]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10)])
def test_sets_at_the_threshold_share_a_signature(threshold):
    rng = np.random.default_rng(1)
    scheme = PartEnum(threshold, rng.random(1 << SLOT_BITS) < 0.3)
    for union_size in [*range(2, 150), 1_000] * 4:
        # Small hashes are concentrated in a few PartEnum partitions, leaving the others empty.
        elements = rng.integers(
            0, 2 ** int(rng.choice([61, 64])), union_size, np.uint64
        )
        num_differences = int(union_size * (1 - threshold))
        num_right_only = rng.choice([0, rng.integers(num_differences + 1)])
        left = np.sort(elements[num_right_only:])
        right = np.sort(elements[: union_size - num_differences + num_right_only])
        assert (
            not num_differences
            or np.intersect1d(scheme.signatures(left), scheme.signatures(right)).size
        )


def test_common_passage_generates_few_candidate_pairs():
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 2**64, 60, np.uint64)
    is_common = np.zeros(1 << SLOT_BITS, bool)
    sets = [
        np.sort(np.append(passage, rng.integers(0, 2**64, 60, np.uint64)))
        for _ in range(200)
    ]

    def count_collisions():
        signatures = np.concatenate(
            [
                PartEnum(Fraction(4, 5), is_common).signatures(elements)
                for elements in sets
            ]
        )
        return len(signatures) - len(np.unique(signatures))

    baseline_collisions = count_collisions()
    is_common[slot_indices(passage)] = True
    assert count_collisions() < baseline_collisions / 20


@pytest.mark.parametrize(
    "session, size, percent, block",
    [("spark", 3, 90, BlockSize()), ("large_scale", 5, 80, BlockSize(3, 300_000))],
)
def test_edge_case_clusters_match_brute_force(request, session, size, percent, block):
    docs_df = documents(request.getfixturevalue(session), make_edge_case_rows())
    assert collect_sorted_rows(
        jaccard_classes(docs_df, size, percent / 100, block)
    ) == brute_force_clusters(make_edge_case_rows(), size, percent)


@pytest.mark.parametrize(
    "session, block", [("spark", BlockSize()), ("large_scale", BlockSize(6, 300_000))]
)
def test_edge_case_link_counts_match_brute_force(request, session, block):
    shingle_sets = [
        (doc_id, shingles(text, 5)) for doc_id, text in make_edge_case_rows()
    ]
    candidates = [
        (index, ngrams)
        for index, (doc_id, ngrams) in enumerate(shingle_sets)
        if ngrams and doc_id is not None
    ]
    link_counts = Counter(
        index
        for (left_index, a), (right_index, b) in combinations(candidates, 2)
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
        for index in (left_index, right_index)
    )
    clusters_df = jaccard_classes(
        documents(request.getfixturevalue(session), make_edge_case_rows()),
        block=block,
        count_links=True,
    )
    expected = Counter(
        (doc_id, len(ngrams), link_counts[index])
        for index, (doc_id, ngrams) in enumerate(shingle_sets)
    )
    assert Counter(collect_sorted_rows(clusters_df.drop("component_id"))) == expected


def test_link_counts_on_empty_input(spark):
    clusters_df = jaccard_classes(documents(spark, []), count_links=True)
    assert (
        clusters_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
        and clusters_df.isEmpty()
    )


def test_corpus_clusters_match_brute_force(spark, medium_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_parquet_rows(medium_dir, "documents")
    ]
    assert collect_sorted_rows(
        jobs.similar_documents(spark, medium_dir)
    ) == brute_force_clusters(rows, 3, 90)


def test_deduplication_keeps_one_row_per_cluster(spark):
    base_words = words(14, 1)
    full_text, at_threshold, below_threshold = (
        " ".join(base_words[:size]) for size in (14, 12, 10)
    )
    rows = [
        (5, full_text),
        (2, at_threshold),
        (2, at_threshold),
        (7, below_threshold),
        (8, None),
        (9, None),
        (None, full_text),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
        (None, full_text),
        (2, at_threshold),
        (7, below_threshold),
        (8, None),
        (9, None),
    ]


@pytest.mark.parametrize("links_per_task", [0, 1_000])
def test_components_are_the_same_with_and_without_star_steps(spark, links_per_task):
    path = random.Random(3).sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((50, leaf) for leaf in range(30, 70)),
        (80, 80),
        (90, 91),
        (91, 90),
    ]
    component_ids = find_connected_components(
        {node_id for edge in edges for node_id in edge}, edges
    )
    expected = sorted(pair for pair in component_ids.items() if pair[0] != pair[1])
    assert (
        collect_sorted_rows(
            connected_components(create_df(spark, edges, LINKS), links_per_task)
        )
        == expected
    )


def test_star_steps_merge_contracted_partitions_even_for_small_graphs(
    spark, monkeypatch
):
    original_large_star = components._large_star
    edge_counts = []

    def large_star_spy(edges_df):
        edge_counts.append(edges_df.count())
        return original_large_star(edges_df)

    monkeypatch.setattr(components, "_large_star", large_star_spy)
    edges = [
        *combinations(range(30), 2),
        *((node_id, node_id + 1) for node_id in range(29, 40)),
        (None, 5),
    ]
    components_df = connected_components(create_df(spark, edges, LINKS).repartition(4))
    assert collect_sorted_rows(components_df) == [
        (node_id, 0) for node_id in range(1, 41)
    ]
    assert edge_counts and edge_counts[0] <= 4 * 40
