"""Collinear chaining and alignment of the matches between one document and one source.

Positions and lengths are measured in words.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Chaining penalty per word skipped in either text. Each matched word scores 1.
GAP_COST = 0.25
# Extension penalty per edit. Each word scores 1, so the score increases wherever most words match.
EDIT_COST = 2
# X-drop threshold: extension stops once the score falls below the best by the cost of this many edits.
MAX_EDIT_LENGTH = 8
# Maximum number of consecutive substitutions before extension stops.
MAX_SUBSTITUTIONS = MAX_EDIT_LENGTH * EDIT_COST // (EDIT_COST - 1)
# Maximum distance an alignment can advance on edits alone. Substitutions are the cheapest edit.
EDIT_LOOKAHEAD = MAX_SUBSTITUTIONS + 2
# Minimum length for a match near the end of an alignment to count as significant rather than coincidental.
MIN_ANCHOR_LENGTH = 3
# Sentinel that replaces the first or last word of a window when the text continues beyond it.
TRUNCATION_MARKER = None

# Matches on either side of an insertion can overlap when the inserted words repeat adjacent ones.
OVERLAP = 3

_STRIDE = 10


class WindowExhaustedError(Exception):
    """Raised when an alignment reaches `TRUNCATION_MARKER`."""


class Match(NamedTuple):
    """An exact match of consecutive words between the document and the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length


class Alignment(NamedTuple):
    """A document span, a source span, and the number of word edits used to align them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


# A `Match`, or a plain sequence of its fields.
_Fields = Sequence[int]
# The matches along an alignment, each paired with the cumulative edit count before it.
_Path = list[tuple[Match, int]]


class MaxFenwickTree:
    """A Fenwick tree for exclusive prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int, min_value):
        self._least = min_value
        self._tree = [min_value] * (size + 1)

    def offer(self, position: int, entry) -> None:
        tree, position = self._tree, position + 1
        # Safe to stop early: each ancestor covers this node's range, so its value is at least as large.
        while position < len(tree) and tree[position] < entry:
            tree[position] = entry
            position += position & -position

    def before(self, position: int):
        best = self._least
        while position:
            if best < (entry := self._tree[position]):
                best = entry
            position -= position & -position
        return best


def merge_seeds(seeds: Iterable[tuple[int, int, int]]) -> list[Match]:
    """Merge overlapping or adjacent seeds on the same diagonal into longer matches, sorted by start."""
    _, merged = merge_seeds_batch(np.array(list(seeds), np.int32).reshape(-1, 3).T)
    return list(map(Match._make, merged.tolist()))


def merge_seeds_batch(
    seeds: np.ndarray, *pair_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge seeds as `merge_seeds` does, for many text pairs at once.

    `seeds` has one row per `Match` field, and `pair_ids` identify each seed's text pair. Returns the index
    of each match's first seed and one row of fields per match, sorted by text pair and then by start.
    """
    group_keys = (*pair_ids, seeds[1] - seeds[0])
    order = np.lexsort((seeds[0], *group_keys))
    # Offset each diagonal into its own range so that seeds on different diagonals never merge.
    starts = seeds[0][order].astype(np.int64)
    starts[1:] += (
        np.any([np.diff(key[order]) != 0 for key in group_keys], axis=0).cumsum() << 32
    )
    ends = starts + seeds[2][order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = starts[1:] > np.maximum.accumulate(ends)[:-1]
    run_offsets = np.flatnonzero(is_first)
    first_seed_indices = order[run_offsets]
    merged = seeds[:, first_seed_indices]
    merged[2] = np.maximum.reduceat(ends, run_offsets) - starts[run_offsets]
    by_start = np.lexsort(
        (merged[1], merged[0], *(ids[first_seed_indices] for ids in pair_ids))
    )
    return first_seed_indices[by_start], merged.T[by_start]


def chain_scores(matches: Sequence[_Fields]) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each of the sorted matches, and its predecessor index (-1 if none).

    The gap cost is a sum over both texts, so it separates into one term for the earlier match and one for
    the later. A sweep over the document inserts each match that has ended into a Fenwick tree keyed by
    source position, so a later match finds its best predecessor with a single query.
    """
    ends = [
        (start + length - OVERLAP, source_start + length - OVERLAP)
        for start, source_start, length in matches
    ]
    source_ends = sorted({source_end for _, source_end in ends})
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    tree = MaxFenwickTree(len(source_ends), (float("-inf"), -1))
    scores, predecessors = [], []
    for index, (start, source_start, length) in enumerate(matches):
        while pending and (prior := pending[-1]) < index and ends[prior][0] <= start:
            end, source_end = ends[pending.pop()]
            tree.offer(
                bisect_left(source_ends, source_end),
                (scores[prior] + GAP_COST * (end + source_end), prior),
            )
        prefix_max, predecessor = tree.before(bisect_right(source_ends, source_start))
        gain = prefix_max - GAP_COST * (start + source_start)
        scores.append(length + gain if gain > 0 else length)
        predecessors.append(predecessor if gain > 0 else -1)
    return scores, predecessors


def chains(matches: Sequence[_Fields]) -> Iterator[list[_Fields]]:
    """Yield disjoint chains, best first. Every match belongs to exactly one chain, possibly a singleton."""
    scores, predecessors = chain_scores(matches)
    unused = set(range(len(matches)))
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Iterable[Match],
    words: list[int],
    source: list[int],
    edit_cost: float,
    min_words: int = 1,
) -> list[Alignment]:
    """Extend the chain's matches across its gaps and past its ends for as long as the texts remain similar.

    Returns the maximal alignments with at least `min_words` words and at least `edit_cost` words per edit.
    A gap larger than a small edit splits the chain, so original text between two copied passages is excluded.
    """
    reversed_words = words[::-1]
    reversed_source = source[::-1]
    alignments: list[Alignment] = []
    path_end, source_span = 0, range(0)
    for start, source_start, length in chain:
        if (
            alignments
            and start + length <= alignments[-1].end
            or start + length <= path_end
            and source_start in source_span
        ):
            continue
        backward_paths = _extend_alignment(
            reversed_words,
            reversed_source,
            len(words) - start,
            len(source) - source_start,
        )
        for backward_path, forward_path in zip(
            backward_paths, _extend_alignment(words, source, start, source_start)
        ):
            path = [
                (
                    Match(
                        len(words) - run.end,
                        len(source) - run.source_start - run.length,
                        run.length,
                    ),
                    -edits,
                )
                for run, edits in reversed(backward_path)
            ] + forward_path
            if path:
                (first, _), (last, _) = path[0], path[-1]
                path_end = last.end
                source_span = range(first.source_start, last.source_start + last.length)
            if path_alignments := list(_maximal_alignments(path, edit_cost, min_words)):
                alignments += path_alignments
                break
    return alignments


def _maximal_alignments(
    path: _Path, edit_cost: float, min_words: int
) -> Iterator[Alignment]:
    """Yield the subpaths that meet the length and edit-rate limits and are not contained in another that does."""
    net_costs = [edits * edit_cost - run.end for run, edits in path]
    suffix_min = [*accumulate(reversed(net_costs), min)][::-1]
    covered_end = 0
    for first, edits_before in path:
        last, edits = path[
            bisect_right(suffix_min, edits_before * edit_cost - first.start) - 1
        ]
        if last.end > covered_end and last.end - first.start >= min_words:
            covered_end = last.end
            source_end = last.source_start + last.length
            yield Alignment(
                first.start,
                last.end,
                first.source_start,
                source_end,
                edits - edits_before,
            )


def _extend_alignment(
    words: list[int], source: list[int], start: int, source_start: int
) -> tuple[_Path, _Path]:
    """Run greedy X-drop extension (Zhang et al., 2000) from the given start positions.

    Returns the best-scoring path and the longest path that does not end in a coincidental match.

    An alignment scores its length minus `EDIT_COST` per edit. For each edit count, only the furthest
    point on each diagonal is kept, and a diagonal is pruned once it falls far below the best score.
    """
    best_score = 0.0
    best_trace = None
    furthest_end = start
    longest_trace = None
    frontier = {source_start - start: (start, None)}
    edits = 0
    size, source_size = len(words), len(source)
    while frontier:
        next_frontier: dict[int, tuple] = {}
        score_offset = (start + source_start) / 2 + edits * EDIT_COST
        for diagonal, (run_start, trace) in frontier.items():
            end, stop = run_start, source_size - diagonal
            if size < stop:
                stop = size
            if not 0 <= end <= stop or end + diagonal < 0:
                continue
            while (
                end + _STRIDE < stop
                and (word := words[end]) == source[end + diagonal]
                and word is not TRUNCATION_MARKER
            ):
                if (
                    words[end : end + _STRIDE]
                    != source[end + diagonal : end + diagonal + _STRIDE]
                ):
                    break
                end += _STRIDE
            while end < stop:
                word = words[end]
                source_word = source[end + diagonal]
                if word is TRUNCATION_MARKER or source_word is TRUNCATION_MARKER:
                    raise WindowExhaustedError
                if word != source_word:
                    break
                end += 1
            score = end + diagonal / 2 - score_offset
            if end > run_start:
                trace = run_start, end, diagonal, edits, trace
                if end > furthest_end and (
                    score >= best_score or end - run_start >= MIN_ANCHOR_LENGTH
                ):
                    furthest_end, longest_trace = end, trace
                if score > best_score:
                    best_score, best_trace = score, trace
            if not edits and _texts_diverge(words, source, end, end + diagonal):
                break
            if score > best_score - MAX_EDIT_LENGTH * EDIT_COST:
                # Try a substitution, an insertion and a deletion.
                if diagonal not in next_frontier or end >= next_frontier[diagonal][0]:
                    next_frontier[diagonal] = end + 1, trace
                if (
                    diagonal - 1 not in next_frontier
                    or end >= next_frontier[diagonal - 1][0]
                ):
                    next_frontier[diagonal - 1] = end + 1, trace
                if (
                    diagonal + 1 not in next_frontier
                    or end > next_frontier[diagonal + 1][0]
                ):
                    next_frontier[diagonal + 1] = end, trace
        frontier, edits = next_frontier, edits + 1
    path = _backtrack_path(best_trace)
    return path, path if longest_trace is best_trace else _backtrack_path(longest_trace)


def _texts_diverge(
    words: list[int], source: list[int], start: int, source_start: int
) -> bool:
    """Return whether the next `EDIT_LOOKAHEAD` words of the two texts are disjoint. False if either is truncated."""
    lookahead = set(words[start : start + EDIT_LOOKAHEAD])
    if TRUNCATION_MARKER in lookahead:
        return False
    lookahead.add(TRUNCATION_MARKER)
    return lookahead.isdisjoint(source[source_start : source_start + EDIT_LOOKAHEAD])


def _backtrack_path(trace: tuple | None) -> _Path:
    path = []
    while trace:
        run_start, end, diagonal, edits, trace = trace
        path.append((Match(run_start, run_start + diagonal, end - run_start), edits))
    return path[::-1]
