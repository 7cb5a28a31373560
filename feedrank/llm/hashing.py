"""64-bit hashes of words and of word or character n-grams. All hashes are deterministic across machines."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedrank.llm.batches import sizes_to_offsets

# The base must be odd to have an inverse modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_POWERS_PER_ROW = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers so that all output bits are well distributed."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def string_hashes(strings: pa.Array) -> np.ndarray:
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with the text boundary offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.dictionary_encode().filter(non_empty),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's word hashes in order, after ASCII lowercasing."""
    hashes, offsets = flat_word_hashes(texts)
    return [hashes[start:stop] for start, stop in pairwise(offsets.tolist())]


def flat_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated `word_hashes` of all texts with the text boundary offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    return string_hashes(words.dictionary).take(words.indices.to_numpy()), offsets


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of `width` values using prefix sums."""
    n_windows = len(values) - width + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    # Adding the width distinguishes a window from a longer one with trailing zeros.
    return mix64(
        (sums[width:] - sums[:n_windows]) * _powers(_INVERSE_BASE, n_windows)
        + np.uint64(width << 32)
    )


def window_minima(
    hashes: np.ndarray, window: int, starts: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Return the distinct positions, in order, of the minimum hash in each sliding window of size `window`.

    Hashes are compared by their upper 32 bits, and ties go to the rightmost. An input shorter than
    `window` is treated as one window. If `starts` is given, only windows at those offsets are used.
    """
    if len(hashes) == 0:
        return np.empty(0, np.int64)
    window = min(window, len(hashes))
    minima = (hashes | _LOW_32_MASK) - np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (~drop_consecutive_duplicates(minima[starts]) & _LOW_32_MASK).astype(
        np.int64
    )


def drop_consecutive_duplicates(values: np.ndarray) -> np.ndarray:
    """Drop each value that equals the one before it."""
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return values[is_new]


def _powers(base: int, count: int) -> np.ndarray:
    """Return powers 1 to `count` of `base`, modulo 2 ** 64. An outer product is faster than one long `cumprod`."""
    row = np.cumprod(np.full(min(count, _POWERS_PER_ROW), base, np.uint64))
    factors = np.full(-(-count // _POWERS_PER_ROW), row[-1])
    factors[0] = 1
    return np.outer(np.cumprod(factors), row).ravel()[:count]
