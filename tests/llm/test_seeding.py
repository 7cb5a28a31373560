"""Tests for joining seeds to their first occurrence and for pruning before alignment. All texts are synthetic."""

import numpy as np
import pyarrow as pa

from feedrank.llm import passages
from feedrank.llm.parcels import to_shuffle_blocks
from feedrank.llm.seeding import SEED_DTYPE, map_matches_by_document
from tests.llm.corpus import documents, words
from tests.support import collect_sorted_rows


def test_rare_and_frequent_seeds_match_their_first_occurrence(spark):
    keys = np.random.default_rng(0).zipf(1.3, (200, 30))
    rows = [
        (doc_id, " ".join(map(str, doc_keys)))
        for doc_id, doc_keys in enumerate(keys, -100)
    ]
    first_occurrences, expected = {}, []
    for doc_id, text in rows:
        for start, key in enumerate(text.split()):
            if first_occurrences.setdefault(key, (doc_id, start))[0] < doc_id:
                expected.append((doc_id, start, *first_occurrences[key]))

    def extract_seeds(batch):
        tokens = [
            (row["doc_id"], *token)
            for row in batch.to_pylist()
            for token in enumerate(row["text"].split())
        ]
        return np.array(
            [
                (int(key) * 65_537 % 2**64, doc_id, start, 1, 0)
                for doc_id, start, key in tokens
            ],
            SEED_DTYPE,
        )

    def to_record_batch(matches):
        columns = "doc_id", "start", "source_id", "source_start"
        return pa.record_batch({name: matches[name].copy() for name in columns})

    docs_df = documents(spark, rows[::-1]).repartition(5)
    matches_df = map_matches_by_document(
        docs_df,
        extract_seeds,
        to_record_batch,
        "doc_id long, start int, source_id long, source_start int",
    )
    assert sorted(collect_sorted_rows(matches_df)) == expected


def test_compressed_shuffle_blocks_use_under_12_bytes_per_seed():
    seeds = np.zeros(100_000, SEED_DTYPE)
    seeds["key"] = np.random.default_rng(0).integers(
        2**64, size=len(seeds), dtype=np.uint64
    )
    seeds["doc_id"], seeds["start"] = np.divmod(np.arange(len(seeds)), 500)
    blocks = to_shuffle_blocks(seeds, seeds["key"], 50)["records"].to_pylist()
    assert len(blocks) == 50 and sum(
        len(pa.compress(block, "lz4")) for block in blocks
    ) < 12 * len(seeds)


def test_skips_word_lookup_for_short_phrases_from_different_sources(spark, monkeypatch):
    phrases = [words(5, f"phrase {i}") for i in range(12)]
    passage = words(60, "passage")
    texts = [
        *phrases,
        [word for phrase in phrases for word in phrase],
        passage,
        passage,
    ]
    lookup_inputs = []
    original_with_words = passages._with_words
    monkeypatch.setattr(
        passages,
        "_with_words",
        lambda df, *args: lookup_inputs.append(df) or original_with_words(df, *args),
    )
    matches_df = passages.repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert (
        collect_sorted_rows(lookup_inputs[0].select("doc_id", "source_id"))
        == collect_sorted_rows(matches_df.select("doc_id", "source_id"))
        == [(14, 13)]
    )


def test_fetches_words_once_for_all_offsets_of_repeated_bigram(spark, monkeypatch):
    bigram = words(2, "pair")
    texts = [
        words(30, 0) + bigram * 40 + words(30, 1),
        *(words(30, i) + bigram * 300 for i in range(2, 12)),
    ]
    alignment_inputs = []
    original_aligned = passages._aligned
    monkeypatch.setattr(
        passages,
        "_aligned",
        lambda df, rule: alignment_inputs.append(df) or original_aligned(df, rule),
    )
    result_df = passages.cut_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    expected_texts = [
        " ".join(texts[0]),
        *(" ".join(text[:30]) + " " for text in texts[1:]),
    ]
    assert sorted(collect_sorted_rows(result_df.select("doc_id", "text"))) == list(
        enumerate(expected_texts)
    )
    assert alignment_inputs[0].count() <= 7 * len(texts[1:])


def test_incomplete_alignments_of_repeated_bigram_share_one_row(spark, monkeypatch):
    bigram = words(2, "pair")
    texts = [words(30, i) + bigram * 300 for i in range(12)]
    aligned_dfs = []
    original_aligned = passages._aligned
    monkeypatch.setattr(
        passages,
        "_aligned",
        lambda df, rule: aligned_dfs.append(original_aligned(df, rule))
        or aligned_dfs[-1],
    )
    result_df = passages.cut_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    expected_texts = [
        " ".join(texts[0]),
        *(" ".join(text[:30]) + " " for text in texts[1:]),
    ]
    assert sorted(collect_sorted_rows(result_df.select("doc_id", "text"))) == list(
        enumerate(expected_texts)
    )
    open_chains = (
        aligned_dfs[0].filter("open_chain IS NOT NULL").select("open_chain").collect()
    )
    assert len(open_chains) <= 7 * len(texts[1:]) and sum(
        len(chain) for (chain,) in open_chains
    ) > 250 * len(texts[1:])
