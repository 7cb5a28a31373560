"""A byte-level BPE vocabulary that pre-tokenizes text into words and encodes words as token ids."""

from __future__ import annotations

import heapq
import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from feedrank.llm.batches import to_binary_array, buffers, sizes_to_offsets
from feedrank.llm.hashing import code_points

ID_TYPE = np.dtype("<u4")

_MAX_MATRIX_WORD_LENGTH = 48
_LETTER, _NUMBER, _SYMBOL, _SPACE = range(4)
# English contraction suffixes that byte-level tokenizers treat as separate words.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: token bytes by id, token id by byte, merges in rank order, and special tokens."""

    tokens: pa.Array
    byte_ids: list[int]
    merges: np.ndarray
    special: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a `tokenizers` JSON file. Raise `ValueError` unless it is a plain byte-level BPE tokenizer."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        tokens = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in ids.items()
        }
        tokens |= {token_id: token for token, token_id in special_tokens.items()}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        )
        ordered_tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        )
        return cls(
            ordered_tokens, [ids[char] for char in alphabet], merges, special_tokens
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into a flat array of words and per-text offsets. Merges never cross word boundaries.

        A word is a special token, a contraction, a run of letters, numbers or symbols with
        an optional leading space, or a run of whitespace.
        """
        data, offsets = buffers(texts)
        raw = data.tobytes()
        char_classes = self._kinds_of_bytes(data)
        special_spans = [
            match.span()
            for text_span in pairwise(offsets.tolist())
            for match in self._special.finditer(raw, *text_span)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = True
        is_hard_boundary[np.array(special_spans, np.int64)] = True
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before non-whitespace. If it is a space, attach it to the next word.
        last_space_idx = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        is_word_start[last_space_idx + 1] = data[last_space_idx] != ord(" ")
        while (is_continuation_byte := data[last_space_idx] & 0xC0 == 0x80).any():
            last_space_idx -= is_continuation_byte
        is_word_start[last_space_idx] = True

        for match in _CONTRACTION.finditer(raw):
            start, end = match.span()
            if is_word_start[start] and not is_hard_boundary[start + 1 : end].any():
                is_word_start[start + 1], is_word_start[end] = False, True
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_word_start)
        return to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )

    def merge(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token ids, applying BPE merges lowest rank first and leftmost on ties."""
        data, offsets = buffers(words)
        lengths = np.diff(offsets)
        is_special = pc.is_in(words, pa.array(self.special, pa.binary())).to_numpy(
            zero_copy_only=False
        )
        needs_fallback = is_special | (lengths > _MAX_MATRIX_WORD_LENGTH)
        ids = self._merge_together(data, offsets, np.where(needs_fallback, 0, lengths))
        for word_idx in np.flatnonzero(needs_fallback).tolist():
            merged = self._merge_one(words[word_idx].as_py())
            ids[offsets[word_idx] : offsets[word_idx] + len(merged)] = merged
        return to_binary_array(
            ids[ids >= 0].astype(ID_TYPE), sizes_to_offsets(ids >= 0)[offsets]
        )

    def _merge_together(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Batch-encode short words into an array aligned with `data`: each word's token ids, right-padded with -1.

        Words with the same number of symbols form the rows of a matrix. In each iteration, a word either finishes
        or applies its lowest-rank merge and is batched with the words whose initial length equals its new length.
        """
        ids = np.full(len(data), -1)
        byte_ids = np.array(self.byte_ids)
        word_idx = np.empty(0, np.int64)
        symbols = np.empty(0, np.int64)
        for width in range(lengths.max(initial=0), 0, -1):
            columns = np.arange(width)
            new_word_idx = np.flatnonzero(lengths == width)
            word_idx = np.append(word_idx, new_word_idx)
            symbols = np.append(
                symbols, byte_ids[data[starts[new_word_idx, None] + columns]]
            ).reshape(-1, width)
            pairs = symbols[:, :-1] * len(self.tokens) + symbols[:, 1:]
            ranks = np.full(symbols.shape, -1)
            ranks[:, :-1] = self._pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
            # View as unsigned so that -1, which marks a pair with no merge rule, becomes the highest rank.
            merge_positions = ranks.view(np.uint64).argmin(axis=1, keepdims=True)
            best_ranks = np.take_along_axis(ranks, merge_positions, axis=1)
            is_finished = best_ranks[:, 0] < 0
            ids[starts[word_idx[is_finished], None] + columns] = symbols[is_finished]
            np.put_along_axis(
                symbols, merge_positions, self.merges[best_ranks, 2], axis=1
            )
            word_idx = word_idx[~is_finished]
            symbols = symbols[(columns != merge_positions + 1) & (best_ranks >= 0)]
        return ids

    def _merge_one(self, word: bytes) -> list[int]:
        """Encode a single word of any length using a min-heap of candidate merges."""
        if word in self.special:
            return [self.special[word]]
        ranks = self._ranks
        # A linked list terminated by a None sentinel, which also serves as the first symbol's left neighbour.
        symbols = [*(self.byte_ids[byte] for byte in word), None]
        prev_idx = list(range(-1, len(word)))
        next_idx = list(range(1, len(word) + 2))
        queue = [
            (ranks[pair], position)
            for position, pair in enumerate(pairwise(symbols))
            if pair in ranks
        ]
        heapq.heapify(queue)
        while queue:
            merge, left = heapq.heappop(queue)
            right = next_idx[left]
            if ranks.get((symbols[left], symbols[right])) != merge:
                continue
            symbols[left], symbols[right] = merge[1], None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for position, neighbour in ((prev_idx[left], left), (left, next_idx[left])):
                if (pair := (symbols[position], symbols[neighbour])) in ranks:
                    heapq.heappush(queue, (ranks[pair], position))
        return [symbol for symbol in symbols if symbol is not None]

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the UTF-8 character that each byte belongs to."""
        multibyte_idx = np.flatnonzero(data >= 0x80)
        points = code_points(data[multibyte_idx].tobytes().decode())
        for point in np.unique(points[self._kinds[points] < 0]).tolist():
            self._kinds[point] = _character_class(chr(point))
        char_classes = self._kinds.take(data)
        char_classes[multibyte_idx] = np.repeat(
            self._kinds[points], 2 + (points >= 0x800) + (points >= 0x10000)
        )
        return char_classes

    @cached_property
    def _kinds(self) -> np.ndarray:
        """Character class cache indexed by code point, with -1 for code points not yet classified."""
        char_classes = np.full(0x110000, -1, np.int8)
        char_classes[:0x80] = [_character_class(chr(point)) for point in range(0x80)]
        return char_classes

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(
            self.merges[:, 0].astype(np.int64) * len(self.tokens) + self.merges[:, 1]
        )

    @cached_property
    def _ranks(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(self.merges.tolist())
        }

    @cached_property
    def _special(self) -> re.Pattern:
        return re.compile(
            b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
            or b"(?!)"
        )


def _character_class(character: str) -> int:
    """Classify a character using the `tokenizers` library, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


def _byte_alphabet() -> list[str]:
    """Return each byte's character in tokenizer files: visible bytes map to themselves, the rest to U+0100 onwards."""
    placeholders = map(chr, range(0x100, 0x200))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(placeholders)
        )
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
