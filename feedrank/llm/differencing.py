"""Karmarkar-Karp multiway differencing: partition a bounded list of lengths into balanced windows."""

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

# The total length of a window, and the indices of its items in the list of lengths.
Window = tuple[int, tuple[int, ...]]


class ItemSlice(NamedTuple):
    """A slice of the item at index `item` in the list of lengths."""

    item: int
    start: int
    length: int


def balance_windows(lengths: Sequence[int], n_windows: int) -> list[Window]:
    """Partition the items into at most `n_windows` windows using the largest differencing method.

    Each item starts as its own partial partition. The two partitions with the largest spread between
    their largest and smallest window are merged, pairing largest with smallest, until one remains.
    A partition is a heap of its non-empty windows, so the cost of a merge scales with its smaller side.
    """
    partitions = [
        (-length, item, length, [(length, (item,))])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, item, max_total, larger = heapq.heappop(partitions)
        _, _, other_max_total, smaller = heapq.heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        least_loaded = [(0, ())] * min(len(smaller), n_windows - len(larger))
        least_loaded += [
            heapq.heappop(larger) for _ in range(len(smaller) - len(least_loaded))
        ]
        for (total, items), (other_total, other_items) in zip(
            least_loaded, sorted(smaller, reverse=True)
        ):
            heapq.heappush(larger, (total + other_total, items + other_items))
            max_total = max(max_total, other_max_total, total + other_total)
        spread = max_total - (larger[0][0] if len(larger) == n_windows else 0)
        heapq.heappush(partitions, (-spread, item, max_total, larger))
    return partitions[0][3] if partitions else []


def fit(lengths: Sequence[int], capacity: int) -> list[list[ItemSlice]]:
    """Pack the items into windows of at most `capacity`, starting from the minimum possible window count.

    On overflow, a window is added and all items are rebalanced. Each overflowing window also splits
    off its excess as a new item. Otherwise, items longer than half a window would each need their
    own window, no matter how many windows are added.
    """
    slices = [ItemSlice(item, 0, length) for item, length in enumerate(lengths)]
    n_windows = math.ceil(sum(lengths) / capacity)
    while True:
        windows = balance_windows(
            [item_slice.length for item_slice in slices], n_windows
        )
        overflowing = [
            (total, indices) for total, indices in windows if total > capacity
        ]
        if not overflowing:
            return [[slices[i] for i in indices] for _, indices in windows]
        n_windows += 1
        for total, indices in overflowing:
            shortest = min(
                indices, key=lambda i: (slices[i].length == 1, slices[i].length)
            )
            item, start, length = slices[shortest]
            if excess := min(total - capacity, length // 2):
                slices[shortest] = ItemSlice(item, start, length - excess)
                slices.append(ItemSlice(item, start + length - excess, excess))
