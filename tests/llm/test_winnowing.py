"""Tests that winnowing matches a naive sliding-window minimum and meets its detection guarantee."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from feedrank.llm.hashing import code_points, rolling_hashes, window_minima
from feedrank.llm.winnowing import (
    digest,
    compute_fingerprints,
    fingerprint_similarity,
    winnow,
)
from tests.llm.corpus import documents, generate_text, words
from tests.support import create_df, records, collect_sorted_rows

SIZES = st.integers(1, 6)


@settings(deadline=None)
@given(st.text("ab🙂\0", min_size=6, max_size=60), SIZES, SIZES)
def test_selects_rightmost_minimum_in_each_window(text, ngram_size, window_size):
    ngrams = [
        text[start : start + ngram_size] for start in range(len(text) - ngram_size + 1)
    ]
    hashes = [
        int(rolling_hashes(code_points(ngram), ngram_size)[0]) for ngram in ngrams
    ]
    windows = [
        range(len(ngrams))[start : start + window_size]
        for start in range(max(1, len(ngrams) - window_size + 1))
    ]
    expected = sorted(
        {min(window, key=lambda i: (hashes[i] >> 32, -i)) for window in windows}
    )
    fingerprints, positions = winnow(text, ngram_size, window_size)
    assert positions.tolist() == expected and fingerprints.view(np.uint64).tolist() == [
        hashes[i] for i in expected
    ]
    assert len(set(hashes)) == len(set(ngrams))


@settings(deadline=None)
@given(
    st.lists(st.text(max_size=20), min_size=4, max_size=4), st.randoms(), SIZES, SIZES
)
def test_locates_shared_substring_of_guaranteed_length(
    affixes, rng, ngram_size, window_size
):
    substring = "".join(rng.choices("abc", k=ngram_size + window_size - 1))
    fingerprints = [
        {
            (value, position - len(prefix))
            for value, position in zip(
                *winnow(prefix + substring + suffix, ngram_size, window_size)
            )
        }
        for prefix, suffix in (affixes[:2], affixes[2:])
    ]
    assert fingerprints[0] & fingerprints[1]


def test_winnowing_long_text_matches_unchunked_result():
    text = "".join(random.Random(1).choices("ab", k=800_000))
    assert np.array_equal(
        winnow(text, 5, 16)[1], window_minima(rolling_hashes(code_points(text), 5), 16)
    )


def test_only_equal_texts_have_equal_digests(spark):
    long_text = generate_text(100_000, 1)
    texts = [
        None,
        "",
        "a",
        "a",
        "b",
        "\0",
        "\0\0",
        long_text,
        long_text,
        long_text + " with a longer and different end",
    ]
    fingerprints_df = compute_fingerprints(
        documents(spark, enumerate(texts)), {"score": "text"}, ["doc_id"]
    )
    digests = [
        value
        for _, value in collect_sorted_rows(
            fingerprints_df.select("doc_id", digest(fingerprints_df.score))
        )
    ]
    assert [digests.index(value) for value in digests] == [0, 0, 2, 2, 4, 5, 6, 7, 7, 9]
    assert (
        records(compute_fingerprints(documents(spark, []), {"own": "text"}, [])) == []
    )


def test_similarity_reflects_text_overlap(spark):
    a, b, c = (" ".join(words(500, seed)) for seed in "abc")
    pairs = [(0, a, a), (1, a + b, a + c), (2, a, b), (3, a, None), (4, "", None)]
    df = compute_fingerprints(
        create_df(spark, pairs, "n int, x string, y string"),
        {"x": "x", "y": "y"},
        ["n"],
    )
    identical_score, partial_score, *other_scores = (
        score
        for _, score in collect_sorted_rows(
            df.select("n", fingerprint_similarity(df.x, df.y))
        )
    )
    assert (
        identical_score == 1
        and 0.28 < partial_score < 0.38
        and other_scores == [0, 0, 1]
    )
