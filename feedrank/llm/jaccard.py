"""Exact Jaccard self-join of documents on word shingles, and the connected components of the resulting links.

1. Documents with identical shingle sets are linked to the first one, which represents them in later steps.
2. For each of its PartEnum signatures, a document joins the group of the pivot: the first document with that
   signature. Similar documents share a signature, so they share a group without any pairs being enumerated.
3. Groups are split into blocks of bounded size, and connected components are computed within each block.
4. Blocks in the same group are then compared pairwise, unless both are already known to be in the group's
   main component. The cost of a large cluster of near-duplicates is therefore linear in its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from feedrank.llm.batches import (
    to_binary_array,
    buffers,
    select_id_and_text,
    to_list_array,
    sizes_to_offsets,
    sanitize_text,
    sliced_udf,
    iter_text_slices,
)
from feedrank.llm.components import LINKS, connected_components, star_links
from feedrank.llm.hashing import (
    rolling_hashes,
    drop_consecutive_duplicates,
    word_hashes,
)
from feedrank.llm.holders import (
    KEY_OCCURRENCES_SCHEMA,
    build_key_occurrences,
    with_first_occurrence,
)
from feedrank.llm.partenum import SLOT_BITS, PartEnum, slot_indices
from feedrank.operators.joins import broadcast_if_small, salted_join
from feedrank.sources.scratch import materialize

_CLASS_COLUMNS = ("doc_id", "n_shingles", "component_id")
_SUMMARY_SCHEMA = "doc_id long, n_shingles long, digest binary, common_slots array<int>"
# A shingle is common within a text slice if at least this many of the slice's documents contain it.
_COMMON_SHINGLE_THRESHOLD = 3
_MAX_COMMON_SLOTS = 1 << (SLOT_BITS - 5)
_COLUMNS_PER_PRODUCT = 2_048


@dataclass(frozen=True)
class BlockSize:
    """Approximate limits on the number of sets and total shingles per block. A task compares two blocks at a time."""

    sets: int = 512
    shingles: int = 250_000

    def load(self, n_shingles: str) -> Column:
        return greatest(n_shingles, lit(self.shingles // self.sets))

    def count(self, load: Column) -> Column:
        return ceil(load / self.shingles)


def jaccard_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block: BlockSize = BlockSize(),
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs` (`doc_id`, `text`).

    Text is ASCII-lowercased and split on ASCII whitespace. A document's set contains its distinct n-grams
    of `shingle_words` words, or a single shingle of all its words if it has fewer. Shingles are compared by
    64-bit hash. Two documents are linked if the Jaccard similarity of their sets is at least `threshold`,
    and `component_id` is the minimum id in the document's connected component, including its own.

    A null or blank text has an empty set and no links. A row with a null id has no links and a null
    component. Rows that share an id belong to the same component. Other columns are ignored.

    `count_links` adds `n_links`, the number of other rows linked to each row. Pairs are not materialized,
    but all distinct sets in a component are compared blockwise, so the cost is quadratic in their number.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    join = _SimilarityJoin(
        shingle_words, Fraction(str(threshold)).limit_denominator(10**6), block
    )
    texts = select_id_and_text(docs)
    summaries = materialize(texts.mapInArrow(join.summarize, _SUMMARY_SCHEMA))
    linkable = summaries.filter(_is_linkable())
    canonical = materialize(
        linkable.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("linked_id"))
    )
    exact_links = salted_join(linkable, canonical, ["digest", "n_shingles"]).select(
        "doc_id", "linked_id"
    )

    members = join.members(
        texts,
        _common_slots(summaries),
        canonical.withColumnRenamed("linked_id", "doc_id"),
    )
    sets = join.sets(texts, members)
    block_counts = materialize(
        members.groupBy("pivot").agg(block.count(F.sum("load")).alias("blocks"))
    )
    members = salted_join(members, block_counts, ["pivot"])
    components = connected_components(
        exact_links.union(
            join.links(members.withColumn("tile", _assign_block("blocks")), sets)
        )
    )
    if not block_counts.filter(col("blocks") > 1).isEmpty():
        tiles = join.open_tiles(members.filter(col("blocks") > 1), components)
        components = connected_components(components.union(join.links(tiles, sets)))
    classes = summaries.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("linked_id", "doc_id")
    )
    if count_links:
        return join.with_link_counts(
            materialize(classes.select(*_CLASS_COLUMNS, "digest")), texts
        )
    return classes.select(*_CLASS_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_classes` component, plus all rows with a null id.

    If several rows share that id, the one with the maximum text is kept. All columns are preserved.
    """
    classes = jaccard_classes(docs, shingle_words, threshold).dropna()
    duplicates = materialize(
        classes.groupBy("doc_id", (col("doc_id") == col("component_id")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )
    repeated_ids = duplicates.filter("stays")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
    deduplicated = repeated_docs.groupBy("doc_id").agg(
        max_by(struct("*"), sanitize_text("text")).alias("row")
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    return [
        drop_consecutive_duplicates(
            np.sort(rolling_hashes(words, max(1, min(shingle_words, len(words)))))
        )
        for words in word_hashes(texts)
    ]


@dataclass(frozen=True)
class _SimilarityJoin:
    """The join parameters and the stages that depend on them."""

    shingle_words: int
    threshold: Fraction
    block: BlockSize

    def summarize(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each set's size and 128-bit digest. The first row of a slice also lists its common shingle slots."""
        for batch in iter_text_slices(batches):
            sets = shingle_sets(batch["text"], self.shingle_words)
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            all_shingles = np.sort(
                np.concatenate(list(dict(zip(digests, sets)).values()))
            )
            shifted = all_shingles[_COMMON_SHINGLE_THRESHOLD - 1 :]
            common_slots = slot_indices(
                drop_consecutive_duplicates(
                    shifted[shifted == all_shingles[: len(shifted)]]
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": digests,
                    "common_slots": to_list_array(
                        [common_slots, *[common_slots[:0]] * (len(sets) - 1)]
                    ),
                }
            )

    def members(
        self, texts: DataFrame, common_mask: np.ndarray, canonical: DataFrame
    ) -> DataFrame:
        """Return the members of each candidate group, including pivots: `doc_id`, `pivot` and block `load`."""
        scheme = PartEnum(self.threshold, common_mask)

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches):
                sets = shingle_sets(batch["text"], self.shingle_words)
                yield build_key_occurrences(
                    batch["doc_id"],
                    [scheme.signatures(shingles) for shingles in sets],
                    {},
                )

        shared = with_first_occurrence(
            texts.dropna(subset="doc_id").mapInArrow(
                compute_signatures, KEY_OCCURRENCES_SCHEMA
            )
        )
        loads = canonical.select("doc_id", self.block.load("n_shingles").alias("load"))
        candidates = (
            shared.select("doc_id", col("first.doc_id").alias("pivot"))
            .distinct()
            .join(loads, "doc_id")
        )
        # Estimate a pivot's load from its candidates, since sets that share a signature are similar in size.
        with_pivots = candidates.withColumn("doc_id", explode(array("doc_id", "pivot")))
        return materialize(
            with_pivots.groupBy("doc_id", "pivot").agg(F.max("load").alias("load"))
        )

    def sets(self, texts: DataFrame, members: DataFrame) -> DataFrame:
        """Return the packed `shingles` of every document that belongs to a candidate group."""

        def pack_shingles(column: pa.Array) -> pa.Array:
            return _pack_sets(shingle_sets(column, self.shingle_words))

        packed = sliced_udf(pack_shingles, "binary")("text").alias("shingles")
        return materialize(_lookup_texts(members, texts).select("doc_id", packed))

    def open_tiles(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Assign members to one `tile` per pair of blocks that could still produce a new link."""
        component = coalesce("linked_id", "doc_id").alias("component")
        assigned = materialize(
            members.join(components, "doc_id", "left").select(
                "doc_id", "pivot", "load", component
            )
        )
        layout = materialize(
            assigned.groupBy("pivot", "component")
            .agg(F.sum("load").alias("load"))
            .groupBy("pivot")
            .agg(
                max_by("component", struct("load", "component")).alias("main"),
                self.block.count(F.max("load")).alias("main_blocks"),
                self.block.count(F.sum("load") - F.max("load")).alias("open_blocks"),
            )
            .filter(col("open_blocks") > 0)
        )
        is_main = col("component") == col("main")
        open_blocks = col("open_blocks")
        block_id = when(is_main, open_blocks + _assign_block("main_blocks")).otherwise(
            _assign_block("open_blocks")
        )
        n_other_blocks = when(is_main, open_blocks).otherwise(
            open_blocks + col("main_blocks")
        )
        other_block_id = explode(sequence(lit(0), n_other_blocks - 1))
        paired = salted_join(assigned, layout, ["pivot"]).withColumn(
            "other", other_block_id
        )
        return paired.withColumn(
            "tile",
            shiftleft(least(block_id, "other"), 32) + greatest(block_id, "other"),
        )

    def links(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        """Return links that exactly preserve the connected components within each `tile` of a `pivot`'s group."""

        def link_tile(tile: pa.Table) -> pa.Table:
            left, right = self._linked_pairs(tile)
            ids = tile["doc_id"].to_numpy()
            return pa.table(star_links(ids[left], ids[right]))

        with_shingles = tiles.select("doc_id", "pivot", "tile").join(sets, "doc_id")
        return with_shingles.groupBy("pivot", "tile").applyInArrow(link_tile, LINKS)

    def with_link_counts(self, classes: DataFrame, texts: DataFrame) -> DataFrame:
        """Add `n_links` to `classes`. Identical sets are compared once and weighted by their `copies` count."""
        by_set = classes.filter(_is_linkable()).groupBy(
            "digest", "n_shingles", "component_id"
        )
        distinct_sets = materialize(
            by_set.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )
        duplicate_counts = distinct_sets.select(
            "digest", (col("copies") - 1).alias("n_links")
        )
        counts = duplicate_counts.union(
            self._links_to_other_sets(distinct_sets, texts)
        ).filter(col("n_links") > 0)
        totals = materialize(
            counts.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
        )
        n_links = coalesce(when(_is_linkable(), col("n_links")), lit(0)).alias(
            "n_links"
        )
        return salted_join(classes, totals, ["digest"], "left").select(
            *_CLASS_COLUMNS, n_links
        )

    def _links_to_other_sets(
        self, distinct_sets: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return partial `n_links` by `digest`. Each pair of sets in a component is counted in exactly one tile."""

        def digest_and_pack(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches):
                sets = shingle_sets(batch["text"], self.shingle_words)
                yield pa.record_batch(
                    {
                        "digest": list(map(xxhash.xxh3_128_digest, sets)),
                        "shingles": _pack_sets(sets),
                    }
                )

        def count_tile_links(tile_key: tuple, tile: pa.Table) -> pa.Table:
            _, low, high = (part.as_py() for part in tile_key)
            block_ids = tile["own"].to_numpy()
            copies = tile["copies"].to_numpy()
            pairs = np.stack(self._linked_pairs(tile))
            pairs = pairs[:, block_ids[pairs].sum(axis=0) == low + high]
            n_links = np.zeros(len(tile), np.int64)
            np.add.at(n_links, pairs, copies[pairs[::-1]])
            return pa.table({"digest": tile["digest"], "n_links": n_links})

        n_blocks = self.block.count(F.sum(self.block.load("n_shingles"))).alias(
            "blocks"
        )
        layout = (
            distinct_sets.groupBy("component_id")
            .agg(n_blocks, F.count("*").alias("sets"))
            .filter(col("sets") > 1)
        )
        members = materialize(
            salted_join(distinct_sets, materialize(layout), ["component_id"])
        )
        sets = _lookup_texts(members, texts).mapInArrow(
            digest_and_pack, "digest binary, shingles binary"
        )
        return (
            members.join(sets.dropDuplicates(["digest"]), "digest")
            .withColumn("own", pmod(xxhash64("digest"), col("blocks")))
            .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
            .withColumns(
                {"low": least("own", "other"), "high": greatest("own", "other")}
            )
            .groupBy("component_id", "low", "high")
            .applyInArrow(count_tile_links, "digest binary, n_links long")
        )

    def _linked_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of each unordered pair whose `shingles` meet the similarity threshold."""
        data, offsets = buffers(tile["shingles"].combine_chunks())
        sizes = np.diff(offsets) // 8
        intersections = _intersection_sizes(data.view(np.uint64), sizes)
        unions = sizes[:, None] + sizes - intersections
        return np.triu(
            intersections * self.threshold.denominator
            >= unions * self.threshold.numerator,
            1,
        ).nonzero()


def _is_linkable() -> Column:
    return isnotnull("doc_id") & (col("n_shingles") > 0)


def _lookup_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the distinct rows of `texts` whose `doc_id` appears in `members`."""
    ids = materialize(members.select("doc_id").distinct())
    return texts.join(broadcast_if_small(ids), "doc_id", "left_semi").distinct()


def _pack_sets(sets: list[np.ndarray]) -> pa.Array:
    return to_binary_array(
        np.concatenate(sets), sizes_to_offsets([len(shingles) for shingles in sets])
    )


def _common_slots(summaries: DataFrame) -> np.ndarray:
    """Build a fixed-size mask of the shingle slots that are common in the most slices of the corpus."""
    counts = (
        summaries.select(explode("common_slots").alias("slot")).groupBy("slot").count()
    )
    mask = np.zeros(1 << SLOT_BITS, bool)
    mask[
        counts.orderBy(desc("count"), "slot")
        .limit(_MAX_COMMON_SLOTS)
        .toArrow()["slot"]
        .to_numpy()
    ] = True
    return mask


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), col(block_count_col))


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying their incidence matrix by its transpose."""
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_new = np.append(True, elements[1:] != elements[:-1])
    is_shared = ~(is_new & np.append(is_new[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_new[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for first_column in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        start, stop = np.searchsorted(
            columns, [first_column, first_column + _COLUMNS_PER_PRODUCT]
        )
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] - first_column + 1), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - first_column] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
