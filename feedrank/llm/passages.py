"""Detect and remove passages that are exact or near duplicates of text in an earlier document.

1. Use all word k-mers as seeds, with k small enough that at least one survives a passage's edits.
2. Join each seed to its first occurrence in the corpus. This yields one match per seed, regardless of how
   many documents share it.
3. Chain the matches of each document/source pair in order, with a gap penalty. Chains that start close together
   in both texts are grouped into a bundle, because periodic text produces a chain at every word. Bundles are
   filtered out if the two texts share too few seeds around them to contain a passage.
4. Fetch a window of words around each bundle from both texts and align each chain, falling back to the full texts
   if the window is too small. Periodic text matches at many offsets, so passage boundaries and long matches
   outside any passage are also retried at the other offsets.
5. A long match that remains uncovered may still belong to a passage whose pieces all first occurred in
   other documents. The word n-grams around these matches are therefore compared with each other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedrank.llm.batches import (
    to_binary_array,
    buffers,
    select_id_and_text,
    sizes_to_offsets,
    sanitize_text,
    sliced_udf,
    iter_row_slices,
)
from feedrank.llm.chaining import (
    TRUNCATION_MARKER,
    OVERLAP,
    Alignment,
    Match,
    WindowExhaustedError,
    align_chain,
    chains,
    merge_seeds_batch,
)
from feedrank.llm.diagonals import Windows, extend_matches
from feedrank.llm.hashing import (
    code_points,
    flat_word_hashes,
    rolling_hashes,
    window_minima,
)
from feedrank.llm.seeding import SEED_DTYPE, map_matches_by_document
from feedrank.llm.shifts import ExactMatchResult, resolve_exact_matches
from feedrank.operators.joins import broadcast_if_small, salted_join
from feedrank.sources.scratch import materialize, materialize_and_release

_WORD_TYPE = np.dtype("<u4")
_MARK_TYPE = np.dtype("u1")
_IDS = [("doc_id", pa.int64()), ("source_id", pa.int64())]
_CHAIN = pa.list_(pa.struct([(name, pa.int32()) for name in Match._fields]))
# The columns holding a bundle's start and end word offsets, in the document and in the source.
_SIDES = {"words": ("start", "end"), "source": ("source_start", "source_end")}
_EXTENT = [(name, pa.int32()) for names in _SIDES.values() for name in names]
_BUNDLES = pa.schema([*_IDS, *_EXTENT, ("chains", pa.list_(_CHAIN))])
_TAGGED_BUNDLES = pa.schema([*_BUNDLES, ("tags", pa.binary())])
_PASSAGES = pa.schema(
    [
        *_IDS,
        ("text_hash", pa.int64()),
        *[(name, pa.int32()) for name in Alignment._fields],
    ]
)
_ALIGNED = pa.schema(
    [*_PASSAGES, ("open_runs", pa.list_(pa.int64())), ("open_chain", _CHAIN)]
)
_PAIR = _ALIGNED.names[:3]
_CHAINS_AT_ONCE = 4096


class _Window(NamedTuple):
    """A slice of a text's `words` starting at offset `skipped`, with the hashes of its `min_words`-grams in `runs`.

    `TRUNCATION_MARKER` replaces the first or last word if the text continues past that end of the window.
    """

    skipped: int
    words: list[int]
    runs: np.ndarray


@dataclass(frozen=True)
class PassageRule:
    """Thresholds for a repeated passage: at least `min_words` words, with at most `edit_share` edits per word.

    There are two seed lengths. Short seeds start at every word and fit between edits. Long seeds catch exact
    passages whose short seeds all first occurred in other documents, as is typical of common phrases.
    """

    min_words: int = 50
    edit_share: float = 0.2

    @property
    def long_seed_words(self) -> int:
        return self.min_words // 2 + 1

    @cached_property
    def seed_words(self) -> int:
        """The short seed length: the largest for which every passage has at least one unedited seed."""
        return max(
            (
                size
                for size in range(1, self.long_seed_words)
                if self._intact_runs[size] > 0
            ),
            default=1,
        )

    @property
    def least_seeds(self) -> int:
        return max(1, self._intact_runs[self.seed_words])

    @property
    def core_words(self) -> int:
        """Every passage contains a core passage shorter than this, since one of its halves has no higher edit rate."""
        return 2 * self.min_words

    @cached_property
    def sure_words(self) -> int:
        """The exact match length that guarantees as many shared seeds and bigrams as a passage core requires."""
        return max(self._intact_runs[size] + size - 1 for size in (self.seed_words, 2))

    @cached_property
    def _intact_runs(self) -> list[int]:
        """The minimum number of unedited n-grams in a passage core, indexed by size. An edit breaks `size` n-grams."""
        lengths = np.arange(self.min_words, self.core_words)
        edits = np.floor(np.round(lengths * self.edit_share, 9))
        return [
            int((lengths - size + 1 - size * edits).min())
            for size in range(self.core_words + 1)
        ]

    def crowded(self, starts: np.ndarray) -> np.ndarray:
        """Return a mask of a text's shared seeds, from any source, that cluster densely enough for a passage core."""
        positions, inverse = np.unique(starts, return_inverse=True)
        num_groups = len(positions) - self.least_seeds + 1
        if num_groups <= 0:
            return np.zeros(len(starts), bool)
        is_dense = positions[-num_groups:] - positions[:num_groups] < self.core_words
        return np.convolve(is_dense, np.ones(self.least_seeds))[inverse] > 0

    def runs_around(self, match: Match, ngrams: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the start offset and hashes of the `min_words`-grams that contain a long seed of the match."""
        start = max(0, match.start - self.min_words + self.long_seed_words)
        return start, ngrams[start : max(0, match.end - self.long_seed_words + 1)]

    def shifted(
        self,
        matches: list[Match],
        passages: list[Alignment],
        own: _Window,
        source: _Window,
    ) -> list[Match]:
        """Match the n-grams around each match against nearby source offsets, skipping those inside a passage."""
        is_uncovered = np.ones(len(own.runs), bool)
        shifted_matches = set()
        for passage in passages:
            is_uncovered[passage.start : passage.end - self.min_words + 1] = False
        for match in matches:
            start, ngrams = self.runs_around(match, own.runs)
            (offsets,) = is_uncovered[start : start + len(ngrams)].nonzero()
            if not len(offsets):
                continue
            search_region = Match(
                match.source_start - self.min_words,
                match.start,
                match.length + 2 * self.min_words,
            )
            src_start, src_ngrams = self.runs_around(search_region, source.runs)
            positions = dict(
                zip(
                    src_ngrams[::-1].tolist(),
                    range(src_start + len(src_ngrams) - 1, -1, -1),
                )
            )
            for offset, ngram in zip(offsets.tolist(), ngrams[offsets].tolist()):
                if ngram in positions:
                    shifted_matches.add(
                        (start + offset, positions[ngram], self.min_words)
                    )
        return list(map(Match._make, sorted(shifted_matches)))

    def aligned(
        self, chain: list[Match], words: list[int], source: list[int]
    ) -> list[Alignment]:
        """Extend a chain into passages. The result is empty if the texts share too few n-grams for a passage core."""

        def is_strong_match(match: Match) -> bool:
            run = words[match.start : match.start + self.sure_words]
            return (
                len(run) == self.sure_words
                and run == source[match.source_start : match.source_start + len(run)]
            )

        checks = (
            _has_shared_ngrams(words, source, size, self._intact_runs[size])
            for size in (self.seed_words, 2)
        )
        if not chain or not (any(map(is_strong_match, chain)) or all(checks)):
            return []
        return align_chain(chain, words, source, 1 / self.edit_share, self.min_words)

    def ends(self, passage: Alignment) -> tuple[Match, Match]:
        """Return matches for the first and last `long_seed_words` words of a passage."""
        size = self.long_seed_words
        head = Match(passage.start, passage.source_start, size)
        return head, Match(passage.end - size, passage.source_end - size, size)

    def left_over(
        self, chain: list[Match], passages: list[Alignment]
    ) -> Iterator[Match]:
        """Yield the long matches that are not contained in any passage."""
        for match in chain:
            if match.length >= self.long_seed_words:
                if not any(
                    passage.start <= match.start and match.end <= passage.end
                    for passage in passages
                ):
                    yield match

    def seeds(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield `(hashes, positions, length)` for the short seeds, then the long seeds, of concatenated texts."""
        sizes = np.diff(offsets)
        words_left = np.repeat(offsets[1:], sizes) - np.arange(len(words))
        long_window = self.min_words - self.long_seed_words + 1
        for length, window in (
            (self.seed_words, 1),
            (self.long_seed_words, long_window),
        ):
            hashes = rolling_hashes(words, length)
            if window == 1:
                starts = np.flatnonzero(words_left >= length)
                yield hashes[starts], starts, length
                continue
            # A k-mer that crosses a text boundary cannot be a minimizer. Texts shorter than a window still get one.
            hashes = np.where(
                words_left >= length,
                np.pad(hashes, (0, len(words) - len(hashes))),
                ~np.uint64(0),
            )
            is_window_start = words_left >= self.min_words
            is_window_start[offsets[:-1][sizes >= length]] = True
            starts = window_minima(hashes, window, np.flatnonzero(is_window_start))
            # All k-mers tie where a text repeats a single word, so keep only one per window.
            keep = np.ones(len(starts), bool)
            keep[1:] = (np.diff(hashes[starts]) != 0) | (
                np.diff(starts + words_left[starts]) != 0
            )
            tie_starts = np.maximum.accumulate(starts * keep)
            keep[1:] |= np.diff((starts - tie_starts) // window) != 0
            yield hashes[starts[keep]], starts[keep], length


def repeated_passages(docs: DataFrame, rule: PassageRule = PassageRule()) -> DataFrame:
    """Find the passages in `docs` (`doc_id`, `text`) that also occur in a document with a smaller id.

    Returns `doc_id`, `source_id`, the word ranges `start` to `end` and `source_start` to `source_end`
    (zero-based, end-exclusive), the number of `edits` between them, and `text_hash`, which distinguishes rows
    with the same id. Passages within a document may overlap. Words are split on ASCII whitespace, with A-Z
    lowercased. Rows with a null text or id are excluded both as documents and as sources, and text that repeats
    only within one id is not reported. Other columns are ignored.
    """
    texts = select_id_and_text(docs).dropna(subset="doc_id")
    tagged = map_matches_by_document(
        texts,
        partial(_extract_seeds, rule),
        partial(_bundle_chains, rule),
        from_arrow_schema(_TAGGED_BUNDLES),
    )
    bundles = materialize_and_release(
        _filter_candidate_bundles(materialize_and_release(tagged), texts, rule)
    )
    candidate_ids = materialize(
        bundles.select(explode(array("doc_id", "source_id")).alias("doc_id")).distinct()
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_ids), "doc_id", "left_semi"
    )
    packed = sliced_udf(_packed_words, "binary")("text")
    words = materialize_and_release(
        candidate_texts.select("doc_id", _text_hash(), packed.alias("words")).distinct()
    )
    aligned = materialize_and_release(
        _aligned(_with_words(bundles, words, rule.core_words), rule)
    )
    unresolved = aligned.where(isnotnull("open_chain"))
    if not unresolved.isEmpty():
        retries = materialize(_merge_unresolved_chains(unresolved))
        aligned = aligned.where(isnull("open_chain")).union(
            materialize(_aligned(_with_words(retries, words), rule))
        )
    passages = aligned.where(isnull("open_runs")).select(*_PASSAGES.names)
    return passages.unionByName(_find_duplicate_runs(aligned, rule)).distinct()


def cut_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule(), spans: str | None = None
) -> DataFrame:
    """Remove all `repeated_passages` from `text`, keeping first occurrences and all rows and columns of `docs`.

    Whitespace after a passage is removed with it. Null texts and texts with no repeated passage are unchanged. If
    `spans` is set, that column lists the `start` and `end` of each removed range, in code points of the original text.
    """
    by_text = repeated_passages(docs, rule).groupBy("doc_id", "text_hash")
    cuts_by_text = materialize(
        by_text.agg(collect_set(array("start", "end")).alias("cuts"))
    )

    @arrow_udf("struct<text: string, spans: array<struct<start: long, end: long>>>")
    def remove(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        cleaned, removed = zip(
            *(
                _remove_word_ranges(text.as_py(), cuts.as_py() or [])
                for text, cuts in zip(texts, ranges)
            )
        )
        span_lists = pa.array(
            removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        )
        return pa.StructArray.from_arrays(
            [pa.array(cleaned, pa.string()), span_lists], ["text", "spans"]
        )

    rows = docs.select(
        struct("*").alias("row"), col("doc_id").cast("long"), _text_hash()
    )
    joined = rows.join(
        broadcast_if_small(cuts_by_text), ["doc_id", "text_hash"], "left"
    )
    result = joined.select(
        "row",
        remove(when(isnotnull("cuts"), sanitize_text("row.text")), "cuts").alias("cut"),
    )
    row = col("row").withField("text", coalesce("cut.text", "row.text"))
    return result.select(
        (row.withField(spans, col("cut.spans")) if spans else row).alias("row")
    ).select("row.*")


def _has_shared_ngrams(
    words: list[int], source: list[int], size: int, min_count: int
) -> bool:
    """Return whether at least `min_count` of the `size`-grams in `words` also occur in `source`."""
    ngrams, source_ngrams = (
        zip(*[text[shift:] for shift in range(size)]) for text in (words, source)
    )
    return min_count <= 0 or any(
        islice(filter(set(source_ngrams).__contains__, ngrams), min_count - 1, None)
    )


def _text_hash() -> Column:
    return xxhash64(sanitize_text("text")).alias("text_hash")


def _extract_seeds(rule: PassageRule, texts: pa.RecordBatch) -> np.ndarray:
    """Extract `SEED_DTYPE` records. The low 16 bits of a key hold the tag of the short seed at the same position."""
    words, offsets = flat_word_hashes(texts["text"])
    tags = _ngram_tags(words.astype(_MARK_TYPE), rule.seed_words)
    seed_groups = list(rule.seeds(words, offsets))
    group_offsets = sizes_to_offsets(
        [len(positions) for _, positions, _ in seed_groups]
    )
    seeds = np.zeros(group_offsets[-1], SEED_DTYPE)
    for group, (keys, positions, length) in zip(
        np.split(seeds, group_offsets[1:-1]), seed_groups
    ):
        counts = np.diff(np.searchsorted(positions, offsets))
        group["key"] = keys & ~np.uint64(0xFFFF) | tags[positions]
        group["doc_id"] = np.repeat(texts["doc_id"].to_numpy(), counts)
        group["start"], group["length"] = (
            positions - np.repeat(offsets[:-1], counts),
            length,
        )
    return seeds


def _ngram_tags(low_bytes: np.ndarray, size: int) -> np.ndarray:
    """Compute a 16-bit hash of every n-gram of `size` words from the low byte of each word's hash."""
    tags = np.zeros(max(0, len(low_bytes) - size + 1), np.uint32)
    for shift in range(size):
        tags += low_bytes[shift : shift + len(tags)]
        tags *= np.uint32(0x9E3779B1)
    return (tags >> np.uint32(16)).astype(np.uint16)


def _build_chains(
    matches: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Chain the matches at `indices`. For each chain, return the index of a match from its text pair, and the chain."""
    ids, source_ids = (matches[name][indices] for name in ("doc_id", "source_id"))
    leading, merged = merge_seeds_batch(
        np.stack([matches[name][indices] for name in Match._fields]), ids, source_ids
    )
    is_first = np.ones(len(leading) + 1, bool)
    is_first[1:-1] = (np.diff(ids[leading]) != 0) | (np.diff(source_ids[leading]) != 0)
    offsets = np.flatnonzero(is_first)
    # Matches that all overlap in the source cannot be chained together.
    earliest_end = np.minimum.reduceat(merged[:, 1] + merged[:, 2], offsets[:-1])
    is_singleton = (np.diff(offsets) == 1) | (
        np.maximum.reduceat(merged[:, 1], offsets[:-1]) < earliest_end - OVERLAP
    )
    pair_starts, sizes, links = [], [], []
    for start, end in zip(
        offsets[:-1][~is_singleton].tolist(), offsets[1:][~is_singleton].tolist()
    ):
        for chain in chains(merged[start:end].tolist()):
            pair_starts.append(start)
            sizes.append(len(chain))
            links += chain
    singletons = np.flatnonzero(np.repeat(is_singleton, np.diff(offsets)))
    chain_offsets = sizes_to_offsets(
        np.append(np.ones_like(singletons), np.array(sizes, int))
    )
    fields = np.concatenate(
        [merged[singletons], np.array(links, np.int32).reshape(-1, 3)]
    ).T.copy()
    chain_array = pa.ListArray.from_arrays(
        chain_offsets, pa.StructArray.from_arrays(list(fields), Match._fields)
    )
    return (
        indices[leading[np.append(singletons, np.array(pair_starts, int))]],
        chain_array,
    )


def _bundle_chains(rule: PassageRule, matches: np.ndarray) -> pa.RecordBatch:
    """Group chains that start in the same bucket of `core_words` words in both texts into one row per bundle.

    A bundle with too few seeds of its own for a passage includes the `tags` of the document's shared short seeds
    around it. No other seed can occur in the source, because the source is an earlier document.
    """
    positions = (np.unique(matches["doc_id"], return_inverse=True)[1] << 32) + matches[
        "start"
    ]
    match_idx, chain_array = _build_chains(
        matches, np.flatnonzero(rule.crowded(positions))
    )
    links, chain_offsets = _flatten_chains(chain_array)
    starts, ends = _chain_extents(links, chain_offsets)
    buckets = starts.T // rule.core_words
    # Sort in text order so that adjacent bundles have nearly identical tags, which compress well.
    keys = np.stack(
        [
            buckets[1],
            matches["source_id"][match_idx],
            buckets[0],
            matches["doc_id"][match_idx],
        ]
    )
    order = np.lexsort(keys)
    is_first = np.ones(len(match_idx) + 1, bool)
    is_first[1:-1] = np.diff(keys[:, order]).any(axis=0)
    bounds = np.flatnonzero(is_first)
    match_idx = match_idx[order[bounds[:-1]]]
    starts = np.minimum.reduceat(starts[order], bounds[:-1]).T
    ends = np.maximum.reduceat(ends[order], bounds[:-1]).T
    seed_counts = (
        np.maximum.reduceat(links[:, 2], chain_offsets[:-1]) - rule.seed_words + 1
    )
    has_enough_seeds = (
        np.add.reduceat(seed_counts[order], bounds[:-1]) >= rule.least_seeds
    )

    short_idx = np.flatnonzero(matches["length"] == rule.seed_words)
    short_idx = short_idx[np.argsort(positions[short_idx])]
    doc_offsets = positions[match_idx] - matches["start"][match_idx]
    search_range = starts[0] - rule.core_words, ends[0] + rule.core_words
    low, high = np.searchsorted(
        positions[short_idx], doc_offsets + np.stack(search_range)
    )
    counts = np.where(has_enough_seeds, 0, high - low)
    offsets = sizes_to_offsets(counts)
    tags = matches["tag"][short_idx][
        np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], counts)
    ]
    ids = (matches[name][match_idx] for name, _ in _IDS)
    bundled = pa.ListArray.from_arrays(bounds, chain_array.take(order))
    columns = [
        *ids,
        starts[0],
        ends[0],
        starts[1],
        ends[1],
        bundled,
        to_binary_array(tags, offsets),
    ]
    return pa.record_batch(columns, _TAGGED_BUNDLES)


def _flatten_chains(chain_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row of `Match` fields per chain link, and the offsets of the chains within it."""
    links = np.stack(
        [chain_array.flatten().field(name).to_numpy() for name in Match._fields], axis=1
    )
    return links, sizes_to_offsets(chain_array.value_lengths().to_numpy())


def _chain_extents(
    links: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end positions of the chains, each with one `(document, source)` row per chain."""
    heads = links[offsets[:-1]]
    tails = links[offsets[1:] - 1]
    return heads[:, :2], tails[:, :2] + tails[:, 2:]


def _filter_candidate_bundles(
    tagged: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Keep the bundles whose source window may share enough seeds with the document to contain a passage.

    Most bundles are just a common phrase. Comparing tags rules them out without shuffling the words around each one.
    """

    def pack_bytes(column: pa.Array) -> pa.Array:
        return _packed_words(column, _MARK_TYPE)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full[rows]
            for full in batches
            for rows in iter_row_slices(full["source"], full["tags"])
        ):
            (source, source_offsets), (tags, tag_offsets) = buffers(
                batch["source"]
            ), buffers(batch["tags"])
            rows = np.arange(len(batch), dtype=np.min_scalar_type(len(batch) << 16))
            source_keys = _ngram_tags(source, rule.seed_words)
            source_keys = np.sort(
                np.repeat(rows << 16, np.diff(source_offsets))[: len(source_keys)]
                | source_keys
            )
            probe_rows = np.repeat(rows, np.diff(tag_offsets) // 2)
            probe_keys = probe_rows << 16 | tags.view(np.uint16)
            is_match = (
                np.append(source_keys, -1)[np.searchsorted(source_keys, probe_keys)]
                == probe_keys
            )
            is_candidate = (
                np.bincount(probe_rows[is_match].astype(np.intp), minlength=len(batch))
                >= rule.least_seeds
            )
            yield batch.select(_BUNDLES.names).filter(is_candidate)

    skip_check = F.length("tags") == 0
    sources = texts.select(
        col("doc_id").alias("source_id"),
        sliced_udf(pack_bytes, "binary")("text").alias("source"),
    )
    unverified = salted_join(
        tagged.where(~skip_check), sources, ["source_id"], probe=tagged
    )
    windows = unverified.withColumns(
        _slice_around_bundle("source", rule.core_words, _MARK_TYPE)
    )
    return (
        tagged.where(skip_check)
        .drop("tags")
        .union(windows.mapInArrow(prune, from_arrow_schema(_BUNDLES)).distinct())
    )


def _packed_words(texts: pa.Array, kind: np.dtype = _WORD_TYPE) -> pa.Array:
    words, offsets = flat_word_hashes(texts)
    return to_binary_array(words.astype(kind), offsets)


def _with_words(
    chained: DataFrame, words: DataFrame, margin: int | None = None
) -> DataFrame:
    """Join in the `words` and `source` within `margin` of each bundle, or the full texts if `margin` is None."""
    with_doc_words = chained.join(words, "doc_id").withColumns(
        _slice_around_bundle("words", margin)
    )
    sources = words.select(
        col("doc_id").alias("source_id"), col("words").alias("source")
    )
    joined = salted_join(with_doc_words, sources, ["source_id"], probe=chained)
    return joined.withColumns(_slice_around_bundle("source", margin))


def _slice_around_bundle(
    words: str, margin: int | None, kind: np.dtype = _WORD_TYPE
) -> dict[str, Column]:
    """Return columns for packed `words` sliced to a bundle plus `margin`, the slice offset, and whether more follow."""
    if margin is None:
        return {f"{words}_skipped": lit(0), f"{words}_follow": lit(False)}
    bundle_start, bundle_end = map(col, _SIDES[words])
    start = greatest(bundle_start - margin, lit(0))
    end = bundle_end + margin
    width = kind.itemsize
    return {
        f"{words}_skipped": start,
        f"{words}_follow": F.length(words) > end * width,
        words: substring(words, start * width + 1, (end - start) * width),
    }


def _unpack_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flat word hashes of a packed binary or list view column, with each row's start and end offsets."""
    if pa.types.is_large_list_view(column.type):
        starts = column.offsets.to_numpy()
        return column.values.to_numpy(), starts, starts + column.sizes.to_numpy()
    data, offsets = buffers(column)
    offsets //= _WORD_TYPE.itemsize
    return data.view(_WORD_TYPE), offsets[:-1], offsets[1:]


def _iter_chain_batches(
    batches: Iterator[pa.RecordBatch], margin: int
) -> Iterator[pa.RecordBatch]:
    """Yield size-limited batches with one row per chain, from batches of chains or bundles."""
    for batch in (
        full[rows]
        for full in batches
        for rows in iter_row_slices(full["words"], full["source"])
    ):
        chained = (
            _explode_bundles(batch, margin) if "chains" in batch.column_names else batch
        )
        yield from (
            chained.slice(start, _CHAINS_AT_ONCE)
            for start in range(0, len(chained), _CHAINS_AT_ONCE)
        )


def _explode_bundles(bundles: pa.RecordBatch, margin: int) -> pa.RecordBatch:
    """Explode bundles into one row per chain, with views of the bundle's words within `margin` of that chain."""
    bundle_idx = np.repeat(
        np.arange(len(bundles)), bundles["chains"].value_lengths().to_numpy()
    )
    columns = {name: bundles[name].take(bundle_idx) for name in _PAIR} | {
        "chain": bundles["chains"].flatten()
    }
    starts, ends = _chain_extents(*_flatten_chains(columns["chain"]))
    for side, start, end in zip(
        _SIDES, np.maximum(starts - margin, 0).T, (ends + margin).T
    ):
        words, row_starts, row_ends = _unpack_words(bundles[side])
        base_offsets = (row_starts - bundles[f"{side}_skipped"].to_numpy())[bundle_idx]
        stops = row_ends[bundle_idx]
        low = np.minimum(base_offsets + start, stops)
        high = np.minimum(base_offsets + end, stops)
        columns[side] = pa.LargeListViewArray.from_arrays(
            low, high - low, pa.array(words)
        )
        columns[f"{side}_skipped"] = start
        columns[f"{side}_follow"] = bundles[f"{side}_follow"].to_numpy(
            zero_copy_only=False
        )[bundle_idx] | (high < stops)
    return pa.record_batch(columns)


def _relative_links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the output of `_flatten_chains` with positions relative to each row's windows."""
    links, offsets = _flatten_chains(batch["chain"])
    for starts, side in zip(links.T, _SIDES):
        starts -= np.repeat(batch[f"{side}_skipped"].to_numpy(), np.diff(offsets))
    return links, offsets


def _iter_windows(
    batch: pa.RecordBatch, side: str, rule: PassageRule
) -> Iterator[_Window]:
    words, starts, ends = _unpack_words(batch[side])
    offsets = sizes_to_offsets(ends - starts)
    if offsets[-1] < len(words):
        words = words.take(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
        )
        starts, ends = offsets[:-1], offsets[1:]
    ngrams = rolling_hashes(words, rule.min_words).view(np.int64)
    margins = (batch[f"{side}_{name}"].to_pylist() for name in ("skipped", "follow"))
    for start, end, skipped, has_more in zip(starts.tolist(), ends.tolist(), *margins):
        window_words = words[start:end].tolist()
        if window_words and skipped:
            window_words[0] = TRUNCATION_MARKER
        if window_words and has_more:
            window_words[-1] = TRUNCATION_MARKER
        yield _Window(
            skipped, window_words, ngrams[start : max(0, end - rule.min_words + 1)]
        )


def _batch_windows(batch: pa.RecordBatch, heads: np.ndarray) -> Iterator[Windows]:
    """Yield the document windows, then the source windows, given the `Match` fields of each row's first match."""
    for starts, side in zip(heads.T, _SIDES):
        has_more = batch[f"{side}_follow"].to_numpy(zero_copy_only=False)
        yield Windows(
            *_unpack_words(batch[side]),
            starts,
            batch[f"{side}_skipped"].to_numpy() > 0,
            has_more,
        )


def _classify_chains(
    batch: pa.RecordBatch, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray, list[list[Match]]]:
    """Return a mask of rows known to need a larger window, and the indices and chains of the remaining candidates.

    Single-match chains are extended along their diagonals in one vectorized pass. If an extension is already a
    complete passage, it replaces the match.
    """
    links, offsets = _relative_links(batch)
    heads = links[offsets[:-1]]
    backward, forward, is_complete, is_unresolved = extend_matches(
        *_batch_windows(batch, heads)
    )
    is_singleton = np.diff(offsets) == 1
    lengths = backward + forward
    is_unresolved &= is_singleton & (lengths >= rule.sure_words)
    is_too_short = (
        is_singleton
        & is_complete
        & (lengths < rule.min_words)
        & (heads[:, 2] < rule.long_seed_words)
    )
    is_passage = (
        is_singleton
        & is_complete
        & (lengths >= rule.min_words)
        & (heads[:, 2] <= forward)
    )
    links[offsets[:-1][is_passage]] = np.column_stack(
        [heads[:, :2] - backward[:, None], lengths]
    )[is_passage]
    candidates = np.flatnonzero(~(is_unresolved | is_too_short))
    spans = zip(offsets[candidates].tolist(), offsets[candidates + 1].tolist())
    return (
        is_unresolved,
        candidates,
        [list(map(Match._make, links[start:end].tolist())) for start, end in spans],
    )


def _resolve_exact_chains(
    batch: pa.RecordBatch, chained: list[list[Match]], rule: PassageRule
) -> ExactMatchResult:
    """Resolve the chains that consist of a single exact passage."""
    heads = np.fromiter(
        (field for chain in chained for field in chain[0]), np.int64
    ).reshape(-1, len(Match._fields))
    lengths = np.where(np.fromiter(map(len, chained), np.int64) == 1, heads[:, 2], 0)
    return resolve_exact_matches(
        *_batch_windows(batch, heads), lengths, rule.min_words, rule.long_seed_words
    )


def _aligned(windows: DataFrame, rule: PassageRule) -> DataFrame:
    """Align chains, returning a row per passage and a row of `open_runs` from `start` per uncovered long match.

    Chains that need a larger window are returned as a single `open_chain` per text pair.
    """

    def find_passages(
        chain: list[Match], own: _Window, source: _Window
    ) -> tuple[list[tuple], list[tuple]]:
        passages = rule.aligned(chain, own.words, source.words)
        if to_retry := [
            *rule.left_over(chain, passages),
            *(end for passage in passages for end in rule.ends(passage)),
        ]:
            passages += rule.aligned(
                rule.shifted(to_retry, passages, own, source), own.words, source.words
            )
        nearby_ngrams = (
            rule.runs_around(match, own.runs)
            for match in rule.left_over(chain, passages)
        )
        return passages, [
            (start + own.skipped, ngrams) for start, ngrams in nearby_ngrams
        ]

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_chain_batches(batches, rule.core_words):
            is_unresolved, candidates, candidate_chains = _classify_chains(batch, rule)
            exact, is_unresolved[candidates], is_pending = _resolve_exact_chains(
                batch.take(candidates), candidate_chains, rule
            )
            exact[:, 0] = candidates[exact[:, 0]]
            pending = batch.take(candidates[is_pending])
            passages = []
            uncovered = []
            sides = _iter_windows(pending, "words", rule), _iter_windows(
                pending, "source", rule
            )
            for row_idx, *row in zip(
                candidates[is_pending].tolist(),
                compress(candidate_chains, is_pending),
                *sides,
            ):
                try:
                    for rows, new_rows in zip(
                        (passages, uncovered), find_passages(*row)
                    ):
                        rows += [(row_idx, *fields) for fields in new_rows]
                except WindowExhaustedError:
                    is_unresolved[row_idx] = True
            ids = np.column_stack([batch[name].to_numpy() for name in _PAIR])
            yield _passage_rows(
                batch, ids, np.vstack([exact, passages]) if passages else exact
            )
            yield _unresolved_rows(
                ids[is_unresolved], batch["chain"].filter(is_unresolved)
            )
            if uncovered:
                row_indices, starts, ngrams = map(list, zip(*uncovered))
                yield _aligned_rows(ids[row_indices], start=starts, open_runs=ngrams)

    return windows.mapInArrow(align_batches, from_arrow_schema(_ALIGNED))


def _aligned_rows(ids: np.ndarray, **columns) -> pa.RecordBatch:
    """Build an `_ALIGNED` batch from `_PAIR` ids and the given columns, filling the other columns with nulls."""
    columns |= zip(_PAIR, ids.T)
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(len(ids), field.type)) for field in _ALIGNED],
        _ALIGNED,
    )


def _passage_rows(
    batch: pa.RecordBatch, ids: np.ndarray, passages: np.ndarray
) -> pa.RecordBatch:
    """Build passage rows, deduplicated across chains. Each row of `passages` is a chain index and an `Alignment`."""
    indices = passages[:, 0]
    fields = passages[:, 1:].copy()
    fields[:, :4] += np.column_stack(
        [batch[f"{side}_skipped"].to_numpy()[indices] for side in _SIDES]
    ).repeat(2, axis=1)
    pairs, fields = _distinct_rows(ids[indices], fields)
    return _aligned_rows(pairs, **dict(zip(Alignment._fields, fields.T)))


def _unresolved_rows(ids: np.ndarray, chain_array: pa.Array) -> pa.RecordBatch:
    """Build one `open_chain` row per text pair, containing the matches of all its chains."""
    links, offsets = _flatten_chains(chain_array)
    pairs, links = _distinct_rows(ids.repeat(np.diff(offsets), axis=0), links)
    starts = _group_starts(pairs)
    matches = pa.StructArray.from_arrays(list(links.T), Match._fields)
    return _aligned_rows(
        pairs[starts],
        open_chain=pa.ListArray.from_arrays(np.append(starts, len(links)), matches),
    )


def _distinct_rows(
    ids: np.ndarray, fields: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the rows of two matrices on their combined columns."""
    rows = np.hstack([ids, fields])
    order = np.lexsort(rows.T[::-1])
    unique_idx = order[_group_starts(rows[order])]
    return ids[unique_idx], fields[unique_idx]


def _group_starts(rows: np.ndarray) -> np.ndarray:
    """Return the start index of each group of consecutive equal rows."""
    is_first = np.ones(len(rows), bool)
    is_first[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return np.flatnonzero(is_first)


def _merge_unresolved_chains(unresolved: DataFrame) -> DataFrame:
    """Merge unresolved matches into one `chain` per document and source, dropping duplicates caused by shared ids."""
    matches = sort_array(flatten(collect_list("open_chain")))
    pairs = unresolved.groupBy("doc_id", "source_id").agg(matches.alias("matches"))
    deduplicated = F.filter(
        "matches", lambda match, i: ~match.eqNullSafe(get("matches", i - 1))
    )
    return pairs.select("doc_id", "source_id", deduplicated.alias("chain"))


def _find_duplicate_runs(aligned: DataFrame, rule: PassageRule) -> DataFrame:
    """Find n-grams in the `open_runs` of both a document and an earlier one, and merge adjacent ones into passages."""
    ngrams = aligned.select(
        "doc_id", "text_hash", "start", posexplode("open_runs").alias("step", "key")
    )
    ngrams = ngrams.withColumn("place", col("start") + col("step"))
    id_ranges = ngrams.groupBy("key").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    )
    shared = materialize(
        salted_join(ngrams, id_ranges.where(col("source_id") < col("last_id")), ["key"])
    )
    is_source = col("doc_id") == col("source_id")
    sources = (
        shared.where(is_source).groupBy("key").agg(F.min("place").alias("source_place"))
    )
    diagonal = col("source_place") - col("place")
    return (
        salted_join(shared.where(~is_source), sources, ["key"])
        .groupBy(
            "doc_id", "source_id", "text_hash", col("start").alias("match"), diagonal
        )
        .agg(
            F.min("place").alias("start"),
            (F.max("place") + rule.min_words).alias("end"),
            F.min("source_place").alias("source_start"),
            (F.max("source_place") + rule.min_words).alias("source_end"),
            lit(0).alias("edits"),
        )
        .select(*_PASSAGES.names)
    )


def _remove_word_ranges(
    text: str | None, word_ranges: list[list[int]]
) -> tuple[str | None, list[tuple[int, int]]]:
    """Return the text without `word_ranges` and the removed code point ranges, or `(None, [])` if there are none."""
    if not word_ranges:
        return None, []
    chars = code_points(f" {text}")
    is_space = (chars == ord(" ")) | (chars >= ord("\t")) & (chars <= ord("\r"))
    starts = [*np.flatnonzero(is_space[:-1] & ~is_space[1:]).tolist(), len(text)]
    spans: list[tuple[int, int]] = []
    for start_word, end_word in sorted(word_ranges):
        if spans and starts[start_word] <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], starts[end_word]))
        else:
            spans.append((starts[start_word], starts[end_word]))
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        spans,
    )
