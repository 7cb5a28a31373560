"""Tests for matches resolved in batches, without per-match alignment. All text is synthetic."""

import random

import numpy as np
import pyarrow as pa

from feedrank.llm import passages
from feedrank.llm.chaining import Match, WindowExhaustedError
from feedrank.llm.hashing import flat_word_hashes

RULE = passages.PassageRule(min_words=12)


def make_window_pair(seed):
    rng = random.Random(seed)
    shared = [
        rng.randrange(rng.choice([1, 3, 999])) for _ in range(rng.randrange(3, 25))
    ]
    row = {}
    match = {}
    match_offset = rng.randrange(len(shared) - 2)
    for side, start_key in (("words", "start"), ("source", "source_start")):
        prefix, suffix = (
            rng.sample(range(1000, 3000), rng.choice([0, 1, 17, 18, 19, 25]))
            for _ in range(2)
        )
        row[side] = np.array(prefix + shared + suffix, "<u4").tobytes()
        row[f"{side}_skipped"], row[f"{side}_follow"] = (
            rng.choice([0, 5]),
            rng.random() < 0.4,
        )
        match[start_key] = row[f"{side}_skipped"] + len(prefix) + match_offset
    return {**row, "chain": [{**match, "length": 3}]}


def outcome(chain, target_window, source_window):
    try:
        return RULE.aligned(chain, target_window.words, source_window.words)
    except WindowExhaustedError:
        return None


def test_batched_chain_classification_matches_individual_alignment():
    batch = pa.RecordBatch.from_pylist([make_window_pair(seed) for seed in range(1000)])
    is_open, indices, chains = passages._classify_chains(batch, RULE)
    remaining_chains = dict(zip(indices.tolist(), chains))
    assert (
        is_open.sum() > 100 and len(batch) - len(remaining_chains) - is_open.sum() > 30
    )
    sides = (passages._iter_windows(batch, side, RULE) for side in ("words", "source"))
    for index, (link, *windows) in enumerate(
        zip(passages._relative_links(batch)[0].tolist(), *sides)
    ):
        actual = (
            None
            if is_open[index]
            else outcome(remaining_chains.get(index, []), *windows)
        )
        assert actual == outcome([Match(*link)], *windows)


def make_repetitive_pair(seed):
    rng = random.Random(seed)
    phrase = [*range(rng.randint(1, 3))]
    row = {}
    match = {}
    for side, start_key in (("words", "start"), ("source", "source_start")):
        prefix, suffix = (
            rng.sample(range(1000, 9000), rng.choice([0, rng.randrange(22), 25]))
            for _ in range(2)
        )
        repeats = rng.randrange(12, 40) // len(phrase)
        row[side] = np.array(prefix + phrase * repeats + suffix, "<u4").tobytes()
        row[f"{side}_skipped"], row[f"{side}_follow"] = (
            rng.choice([0, 0, 0, 5]),
            rng.random() < 0.25,
        )
        match[start_key] = (
            row[f"{side}_skipped"]
            + len(prefix)
            + rng.randrange(repeats - 2) * len(phrase)
        )
    return {**row, "chain": [{**match, "length": 3}]}


def align_with_shifts(chain, target_window, source_window):
    if not (aligned := outcome(chain, target_window, source_window)):
        return aligned
    ends = [end for passage in aligned for end in RULE.ends(passage)]
    shifted = outcome(
        RULE.shifted(ends, aligned, target_window, source_window),
        target_window,
        source_window,
    )
    return None if shifted is None else aligned + shifted


def test_batched_shifts_of_repeated_phrase_match_individual_alignment():
    batch = pa.RecordBatch.from_pylist(
        [make_repetitive_pair(seed) for seed in range(6000)]
    )
    is_open, indices, chains = passages._classify_chains(batch, RULE)
    resolved, is_open[indices], is_unresolved = passages._resolve_exact_chains(
        batch.take(indices), chains, RULE
    )
    num_shifted = len(resolved) - len(set(resolved[:, 0]))
    assert (
        num_shifted > 1000
        and is_open[indices].sum() > 30
        and is_unresolved.sum() < len(batch) / 5
    )
    sides = (passages._iter_windows(batch, side, RULE) for side in ("words", "source"))
    for index, (link, *windows) in enumerate(
        zip(passages._relative_links(batch)[0].tolist(), *sides)
    ):
        if index not in indices[is_unresolved]:
            actual = [
                *map(tuple, resolved[indices[resolved[:, 0]] == index, 1:].tolist())
            ]
            assert (None if is_open[index] else actual) == align_with_shifts(
                [Match(*link)], *windows
            )


def test_seeds_are_independent_of_adjacent_texts():
    texts = [
        " ".join(str(pos % period) for pos in range(size))
        for period in (1, 3, 99)
        for size in range(30)
    ]
    word_hashes, offsets = flat_word_hashes(pa.array(texts))

    def compute_seeds(bounds):
        groups = RULE.seeds(word_hashes[bounds[0] : bounds[-1]], bounds - bounds[0])
        return [
            (bounds[0] + pos, length, key)
            for keys, positions, length in groups
            for key, pos in zip(keys, positions)
        ]

    per_text_seeds = [
        seed
        for index in range(len(texts))
        for seed in compute_seeds(offsets[index : index + 2])
    ]
    assert sorted(compute_seeds(offsets)) == sorted(per_text_seeds)
