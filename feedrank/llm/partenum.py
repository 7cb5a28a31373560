"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets share at least one signature.

Set sizes are grouped into bands, which turns the Jaccard threshold into a bound on the Hamming distance
between two sets. For each band, the element domain is partitioned into parts, and each part into cells.
There are enough parts that some part contains at most one differing element, so the two sets agree on
all but one of its cells. A signature is a hash of a set's elements in one such subset of a part's cells.

Prefix filtering reduces the number of signatures emitted. All sets rank signatures in the same order, and
each emits the shortest prefix that the allowed differences cannot fully invalidate. Two similar sets
therefore both emit their first shared signature. Signatures with few elements, or only common ones, rank
last, which keeps empty cells and boilerplate from generating candidate pairs of unrelated documents.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from feedrank.llm.hashing import mix64

CELLS_PER_PART = 3
SLOT_BITS = 22

_SUBSETS = np.array(list(combinations(range(CELLS_PER_PART), CELLS_PER_PART - 1)))
_BAND_GROWTH = Fraction(3, 2)
# Use more parts than the recall guarantee requires, so that even a band's largest sets can omit some signatures.
_SPARE_PARTS = Fraction(5, 4)


def slot_indices(elements: np.ndarray) -> np.ndarray:
    """Return each element's index in the lookup table of common-element flags."""
    return (elements & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int32)


@dataclass(frozen=True)
class PartEnum:
    """Signature generator for a Jaccard `threshold`. The `common` flags affect ranking, not the recall guarantee."""

    threshold: Fraction
    common: np.ndarray

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        """Return the signatures of a sorted set of 64-bit hashes, or an empty array if only identical sets can match.

        A pair is matched in the larger set's band, so each set also emits signatures for the bands of
        larger sets it could match.
        """
        max_distance = self._most_differences(len(elements))
        band_signatures = [np.empty(0, np.uint64)]
        band_min = 1
        while max_distance and band_min <= len(elements) + max_distance:
            band_max = band_min * _BAND_GROWTH.numerator // _BAND_GROWTH.denominator
            if band_max >= len(elements):
                band_signatures.append(
                    self._first_signatures(elements, band_max, max_distance)
                )
            band_min = band_max + 1
        return np.concatenate(band_signatures)

    def _most_differences(self, size: int) -> int:
        """Return the maximum Hamming distance the threshold allows for a set of this size."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _first_signatures(
        self, elements: np.ndarray, band_max: int, max_distance: int
    ) -> np.ndarray:
        num_parts = int(self._most_differences(band_max) * _SPARE_PARTS) // 2 + 1
        num_cells = num_parts * CELLS_PER_PART
        cell_ids = (
            (elements >> np.uint64(32)) * np.uint64(num_cells) >> np.uint64(32)
        ).astype(np.int64)
        # One rare element outweighs any number of common ones.
        weights = np.where(
            self.common[slot_indices(elements)], np.uint64(1), np.uint64(1 << 32)
        )

        def sum_by_subset(values: np.ndarray) -> np.ndarray:
            cell_sums = np.zeros(num_cells, np.uint64)
            np.add.at(cell_sums, cell_ids, values)
            return sum(
                cell_sums.reshape(num_parts, CELLS_PER_PART)[:, members]
                for members in _SUBSETS.T
            ).ravel()

        subset_ids = np.arange(num_parts * len(_SUBSETS), dtype=np.uint64) + np.uint64(
            band_max << 32
        )
        signatures = sum_by_subset(elements) + mix64(subset_ids)
        order = np.lexsort((signatures, ~sum_by_subset(weights)))
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        ranks = ranks.reshape(num_parts, len(_SUBSETS))
        # Invalidating some of a part's signatures takes one differing element; invalidating all of them takes two.
        cutoff_ranks = np.sort(np.concatenate([ranks.min(axis=1), ranks.max(axis=1)]))
        return signatures[order[: cutoff_ranks[max_distance] + 1]]
