"""A minimal acyclic transducer from byte strings to lists of ids (Mihov and Maurel, 2001).

Words share states for common prefixes, as in a trie. Each id is emitted on the earliest arc
that determines it, and equivalent states are deduplicated, so suffixes are shared too.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from feedrank.llm.batches import to_binary_array, buffers, sizes_to_offsets

Entry = tuple[bytes, tuple[int, ...]]

# Arcs are labelled with a byte value or the end-of-word marker.
_END_LABEL = 256
_NUM_LABELS = 257
_CELL_DTYPE = "<u4"


def compile_transducer(entries: Iterable[Entry]) -> bytes:
    """Build and serialize a transducer that maps each word to its ids. Words must be distinct and short."""
    # State ids keyed by outgoing arcs. State 0 has no arcs and is the final state for all words.
    states: dict[tuple, int] = {(): 0}

    def build_state(state_entries: list[Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for label, group in groupby(
            state_entries,
            lambda entry: entry[0][depth] if depth < len(entry[0]) else _END_LABEL,
        ):
            group = list(group)
            output_prefix = (
                group[0][1]
                if len(group) == 1
                else commonprefix([ids for _, ids in group])
            )
            target = (
                0
                if label == _END_LABEL
                else build_state(group, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[num_emitted:]))
        return states.setdefault(tuple(sorted(arcs)), len(states))

    root = build_state(sorted(entries), 0, 0)
    keys = [
        state * _NUM_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [ids for arcs in states for _, _, ids in arcs]
    sections = [
        [root, len(keys)],
        keys,
        targets,
        sizes_to_offsets([*map(len, outputs)]),
        [i for ids in outputs for i in ids],
    ]
    return b"".join(np.array(section, _CELL_DTYPE).tobytes() for section in sections)


@dataclass(frozen=True)
class Transducer:
    """A compiled transducer: arcs sorted by state and label, each with its target state and output ids."""

    root: int
    keys: np.ndarray
    targets: np.ndarray
    outputs: pa.Array

    @classmethod
    def open(cls, path: str) -> Transducer:
        """Memory-map a compiled file so that all workers on a machine share its pages."""
        cells = np.asarray(np.memmap(path, _CELL_DTYPE, mode="r"))
        root, num_arcs = cells[:2].tolist()
        keys, targets, offsets, ids = np.split(
            cells[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )
        return cls(root, keys, targets, to_binary_array(ids, offsets))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return whether each word is accepted and, if so, its packed ids. Traversal is vectorized across words."""
        data, offsets = buffers(words)
        labels = np.insert(data.astype(np.uint32), offsets[1:], _END_LABEL)
        label_offsets = offsets + np.arange(len(offsets))
        visited_arcs = np.full(len(labels), -1)
        cursors = label_offsets[:-1]
        states = np.full(len(words), self.root, np.uint32)
        while len(cursors) and len(self.keys):
            lookup_keys = states * np.uint32(_NUM_LABELS) + labels[cursors]
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == lookup_keys
            visited_arcs[cursors[has_arc]] = arcs[has_arc]
            is_active = has_arc & (labels[cursors] != _END_LABEL)
            cursors = cursors[is_active] + 1
            states = self.targets[arcs[is_active]]
        output_data, output_offsets = buffers(
            self.outputs.take(pa.array(visited_arcs, mask=visited_arcs < 0))
        )
        return visited_arcs[label_offsets[1:] - 1] >= 0, to_binary_array(
            output_data, output_offsets[label_offsets]
        )
