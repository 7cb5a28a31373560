"""Vectorized first step of alignment: extend each match along its diagonal (ungapped extension).

Most matches need no further alignment, because either the texts fully diverge on both sides of the matching words
or the context window is exhausted first.
"""

from typing import NamedTuple

import numpy as np

from feedrank.llm.chaining import EDIT_LOOKAHEAD, MAX_SUBSTITUTIONS

_INITIAL_STRIDE = 8


class Windows(NamedTuple):
    """Possibly overlapping slices of `words` from `firsts` up to `lasts`, with relative match offsets in `starts`.

    If a text continues before or after its window, the outermost word on that side represents `TRUNCATION_MARKER`.
    """

    words: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    starts: np.ndarray
    more_before: np.ndarray
    more_after: np.ndarray

    def at(self, rows: np.ndarray, starts: np.ndarray) -> "Windows":
        """Select the windows at `rows` and replace their `starts`."""
        return Windows(self.words, *(column[rows] for column in self[1:]))._replace(
            starts=starts
        )


class MatchExtensions(NamedTuple):
    """The number of matching words `behind` and `ahead` of each match's start, and how the extension ended.

    `is_whole` means the run is the complete alignment. `is_open` means the alignment reaches `TRUNCATION_MARKER`
    within or just past the run.
    """

    behind: np.ndarray
    ahead: np.ndarray
    is_whole: np.ndarray
    is_open: np.ndarray


class _ScanRanges(NamedTuple):
    """Per-match ranges of `sizes` words from `origins` in one direction. `more` flags a final truncation marker."""

    words: np.ndarray
    origins: np.ndarray
    direction: int
    sizes: np.ndarray
    more: np.ndarray

    def read(
        self, rows: np.ndarray | slice, offsets: np.ndarray, count: int
    ) -> np.ndarray:
        """Read one row of `count` words per match. Values past the end of a range are arbitrary."""
        starts = self.origins[rows] + self.direction * offsets
        return self.words.take(
            starts[:, None] + self.direction * np.arange(count), mode="clip"
        )


def extend_matches(target: Windows, source: Windows) -> MatchExtensions:
    """Extend every match in both directions. A match that starts outside its window is neither whole nor open."""
    backward, forward = zip(_scan_ranges(target), _scan_ranges(source))
    in_bounds = np.all(
        [ranges.sizes >= ranges.more for ranges in backward + forward], axis=0
    )
    (behind, ahead), diverged, truncated = zip(
        _extend_one_direction(*backward), _extend_one_direction(*forward)
    )
    return MatchExtensions(
        behind,
        ahead,
        in_bounds & np.all(diverged, axis=0),
        in_bounds & np.any(truncated, axis=0),
    )


def _scan_ranges(windows: Windows) -> tuple[_ScanRanges, _ScanRanges]:
    words = windows.words if len(windows.words) else np.zeros(1, np.uint32)
    origins = windows.firsts + windows.starts
    backward = _ScanRanges(words, origins - 1, -1, windows.starts, windows.more_before)
    return backward, _ScanRanges(
        words, origins, 1, windows.lasts - origins, windows.more_after
    )


def _extend_one_direction(
    target: _ScanRanges, source: _ScanRanges
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the matching word count, whether the texts then diverge, and whether they reach `TRUNCATION_MARKER`."""
    limits = np.minimum(target.sizes - target.more, source.sizes - source.more)
    matched = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits > 0)
    stride = _INITIAL_STRIDE
    while len(active):
        mismatches = target.read(active, matched[active], stride) != source.read(
            active, matched[active], stride
        )
        advance = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), stride)
        matched[active] = np.minimum(matched[active] + advance, limits[active])
        active = active[(advance == stride) & (matched[active] < limits[active])]
        stride = 2 * stride

    def read_lookahead(ranges: _ScanRanges, fill_value: int) -> np.ndarray:
        is_word = np.arange(EDIT_LOOKAHEAD) < (ranges.sizes - matched)[:, None]
        return np.where(
            is_word,
            ranges.read(slice(None), matched, EDIT_LOOKAHEAD),
            np.int64(fill_value),
        ).T.copy()

    diverged = ~(read_lookahead(target, -1)[:, None] == read_lookahead(source, -2)).any(
        axis=(0, 1)
    )
    # If the texts share no words, the alignment substitutes word by word until it hits the substitution limit.
    reaches_limit = limits - matched <= np.where(diverged, MAX_SUBSTITUTIONS, 0)
    for ranges in (target, source):
        diverged &= ~ranges.more | (ranges.sizes - matched > EDIT_LOOKAHEAD)
    return (
        matched,
        diverged,
        reaches_limit & (limits < np.minimum(target.sizes, source.sizes)),
    )
