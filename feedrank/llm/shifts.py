"""Vectorized search for shifted alignments at the boundaries of exactly matching passages.

Text that repeats a few words matches exactly at every shift of the repeat. Nearly all of these passages, and those at
their boundaries, end where the texts diverge permanently, so they need no word-level alignment.
"""

from typing import NamedTuple

import numpy as np

from feedrank.llm.diagonals import Windows, extend_matches
from feedrank.llm.hashing import rolling_hashes


class ExactMatchResult(NamedTuple):
    """Resolved passages and per-row status. Each entry of `found` is a row index followed by the `Alignment` fields.

    `found` excludes rows flagged `is_open` (more words are needed) or `is_left` (an alignment with edits is needed).
    """

    found: np.ndarray
    is_open: np.ndarray
    is_left: np.ndarray


def resolve_exact_matches(
    target: Windows, source: Windows, lengths: np.ndarray, min_words: int, overlap: int
) -> ExactMatchResult:
    """Find the matches of the given `lengths` that are already complete passages, plus passages at their boundaries.

    Boundary passages are extended from each n-gram of `min_words` words that overlaps the match by at least `overlap`
    words and occurs in the source near that boundary. N-grams are processed in order, skipping any that are contained
    in the passage of an earlier n-gram.
    """
    needs_context = np.zeros(len(lengths), bool)
    needs_alignment = np.ones(len(lengths), bool)
    rows = np.flatnonzero(lengths >= min_words)
    backward, forward, is_complete, _ = extend_matches(
        *(side.at(rows, side.starts[rows]) for side in (target, source))
    )
    rows = rows[is_complete & (backward == 0) & (forward == lengths[rows])]
    needs_alignment[rows] = False
    passages = [
        _build_passages(
            rows, target.starts[rows], source.starts[rows], 0, lengths[rows]
        )
    ]
    ngrams = _find_boundary_ngrams(
        target, source, rows, lengths[rows], min_words, overlap
    )
    while len(ngrams):
        is_first_in_row = np.diff(ngrams[:, 0], prepend=-1) != 0
        rows, starts, source_starts = ngrams[is_first_in_row].T
        backward, forward, is_complete, needs_context[rows] = extend_matches(
            target.at(rows, starts), source.at(rows, source_starts)
        )
        is_complete &= forward >= min_words
        needs_alignment[rows] = ~(is_complete | needs_context[rows])
        passages.append(_build_passages(rows, starts, source_starts, backward, forward))
        group_idx = is_first_in_row.cumsum() - 1
        ngrams = ngrams[
            is_complete[group_idx]
            & (ngrams[:, 1] + min_words > (starts + forward)[group_idx])
        ]
    passages = np.concatenate(passages)
    return ExactMatchResult(
        passages[~(needs_context | needs_alignment)[passages[:, 0]]],
        needs_context,
        needs_alignment,
    )


def _build_passages(
    rows: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    backward: np.ndarray | int,
    forward: np.ndarray,
) -> np.ndarray:
    bounds = (
        starts - backward,
        starts + forward,
        source_starts - backward,
        source_starts + forward,
    )
    return np.column_stack([rows, *bounds, np.zeros_like(rows)])


def _find_boundary_ngrams(
    target: Windows,
    source: Windows,
    rows: np.ndarray,
    lengths: np.ndarray,
    ngram_size: int,
    overlap: int,
) -> np.ndarray:
    """Return the row, start and first nearby source position of each shared n-gram that crosses a match boundary."""
    if not len(rows):
        return np.empty((0, 3), np.int64)
    overhang = ngram_size - overlap
    rows = rows.repeat(2)
    starts = (
        target.starts[rows]
        - overhang
        + np.column_stack([0 * lengths, lengths - overlap + 1]).ravel()
    )
    search_starts = (
        source.starts[rows]
        - overhang
        - ngram_size
        + np.column_stack([0 * lengths, lengths - overlap]).ravel()
    )
    positions, hashes = _ngram_hashes_from(target, rows, starts, overhang, ngram_size)
    source_positions, source_hashes = _ngram_hashes_from(
        source, rows, search_starts, overhang + 2 * ngram_size + 1, ngram_size
    )
    first_idx = np.empty(hashes.shape, np.intp)
    for offset in range(overhang):
        first_idx[:, offset] = (hashes[:, offset, None] == source_hashes).argmax(axis=1)
    in_bounds = positions == starts[:, None] + np.arange(overhang)
    boundary_idx, offsets = np.nonzero(
        in_bounds & (np.take_along_axis(source_hashes, first_idx, axis=1) == hashes)
    )
    return np.column_stack(
        [
            rows[boundary_idx],
            positions[boundary_idx, offsets],
            source_positions[boundary_idx, first_idx[boundary_idx, offsets]],
        ]
    )


def _ngram_hashes_from(
    windows: Windows, rows: np.ndarray, starts: np.ndarray, count: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of `count` n-grams from each start, clipping positions to the window bounds."""
    window_starts = windows.firsts[rows, None]
    window_ends = windows.lasts[rows, None]
    positions = np.clip(
        starts[:, None] + np.arange(count), 0, window_ends - window_starts - ngram_size
    )
    min_start = window_starts.min()
    return positions, rolling_hashes(
        windows.words[min_start : window_ends.max()], ngram_size
    ).take(window_starts - min_start + positions)
