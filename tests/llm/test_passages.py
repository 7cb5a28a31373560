"""Tests for chaining against a quadratic reference implementation, and for deduplicating synthetic passages."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import trim

from feedrank.llm import jobs
from feedrank.llm.chaining import (
    GAP_COST,
    OVERLAP,
    Match,
    align_chain,
    chain_scores,
    merge_seeds,
)
from feedrank.llm.passages import cut_repeated_passages, repeated_passages
from tests.llm.corpus import documents, apply_random_edits, read_parquet_rows, words
from tests.support import records, collect_sorted_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def runs(text, ngram_size):
    tokens = text.encode().lower().split()
    return {
        hash(tuple(tokens[start : start + ngram_size]))
        for start in range(len(tokens) - ngram_size + 1)
    }


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 120), st.integers(0, 120), st.integers(4, 20)),
        max_size=30,
    )
)
def test_chain_scores_match_quadratic_reference(seeds):
    matches, expected_scores = merge_seeds(seeds), []
    for match in matches:
        gains = [0]
        for predecessor, score in zip(matches, expected_scores):
            min_offset = predecessor.length - OVERLAP
            gaps = (
                match.start - predecessor.start - min_offset,
                match.source_start - predecessor.source_start - min_offset,
            )
            gains += [score - GAP_COST * sum(gaps)] * (min(gaps) >= 0)
        expected_scores.append(match.length + max(gains))
    assert chain_scores(matches)[0] == expected_scores


@pytest.mark.parametrize("seed", range(20))
def test_alignment_finds_minimum_edit_distance(seed):
    source = words(120, seed)
    copy = source[:20] + apply_random_edits(source[20:90], 5, seed) + source[90:]
    (alignment,) = align_chain(
        [Match(2, 2, 8), Match(len(copy) - 9, 111, 8)], copy, source, edit_cost=5
    )
    assert alignment == (0, len(copy), 0, 120, edit_distance(copy, source))


def test_alignment_stops_early_when_remaining_texts_share_no_words():
    reads = []

    class ReadTrackingList(list):
        def __getitem__(self, index):
            reads.append(index)
            return super().__getitem__(index)

    copy = ReadTrackingList([*range(50), *[-1] * 99])
    source = [*range(50), *[-2] * 99]
    assert align_chain([Match(0, 0, 4)], copy, source, edit_cost=5) == [
        (0, 50, 0, 50, 0)
    ]
    assert len(reads) < 60


def test_long_exact_matches_are_compared_in_batches():
    reads = []

    class ReadTrackingList(list):
        def __getitem__(self, index):
            reads.append(index)
            return super().__getitem__(index)

    copy = ReadTrackingList([*range(497), -1, *range(498, 1000)])
    assert align_chain([Match(0, 0, 4)], copy, [*range(1000)], edit_cost=5) == [
        (0, 1000, 0, 1000, 1)
    ]
    assert len(reads) < 400


def test_edited_copy_is_aligned_to_its_source_span(spark):
    passage = words(90, "passage")
    copy = [
        *passage[:22],
        "changed",
        *passage[23:45],
        *passage[46:68],
        "added",
        *passage[68:],
    ]
    rows = [
        (1, " ".join(words(300, 1) + passage + words(40, 2))),
        (2, " ".join(words(7, 3) + copy + words(200, 4))),
    ]
    assert collect_sorted_rows(
        repeated_passages(documents(spark, rows)).drop("text_hash")
    ) == [(2, 1, 7, 97, 300, 390, 3)]


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_removes_later_duplicates_and_preserves_other_content(request, session):
    passage, second_passage, unique_text, long_text = (
        " ".join(words(size, size)) for size in (50, 200, 30, 150_000)
    )
    first_half = " ".join(passage.split()[:25])
    last_half = " ".join(passage.split()[25:])
    too_short = " ".join(passage.split()[1:])
    unchanged = [
        (0, f"{last_half} and before that {first_half}"),
        (1, f"é🙂 {passage} {unique_text} {second_passage}"),
        (2, too_short),
        *[
            (3, None),
            (4, ""),
            (5, " \n"),
            (None, passage),
            (6, long_text),
            (7, "again " * 300),
        ],
        *[(8, " ".join(words(60, 8) * 2))] * 2,
    ]
    changed = [
        (10, f"ü🙂\n{passage.upper()}\n\nend", "ü🙂\nend"),
        (
            11,
            f"{passage} {unique_text[::-1]} {second_passage}",
            f"{unique_text[::-1]} ",
        ),
        (12, f"{long_text} tail", "tail"),
        (13, "again " * 300, ""),
        *[
            (14, f"a {second_passage}", "a "),
            (14, f"a {second_passage}", "a "),
            (14, f"b c {second_passage} d", "b c d"),
        ],
        *((i, f"n{i} {passage}", f"n{i} ") for i in range(100, 400)),
    ]
    docs_df = documents(
        request.getfixturevalue(session), unchanged + [row[:2] for row in changed]
    )
    result = cut_repeated_passages(docs_df, spans="spans").toArrow()
    assert result.column_names == [*docs_df.columns, "spans"] and set(
        result["cuts"].to_pylist()
    ) == {"extra"}
    expected_df = documents(
        docs_df.sparkSession,
        unchanged + [(doc_id, text) for doc_id, _, text in changed],
    )
    assert collect_sorted_rows(
        result.select(["doc_id", "text"])
    ) == collect_sorted_rows(expected_df.select("doc_id", "text"))
    spans = {row["doc_id"]: row["spans"] for row in records(result)}
    assert (
        spans[10] == [{"start": 3, "end": 5 + len(passage)}]
        and spans[3] == spans[1] == []
    )


def test_detects_passage_when_all_its_fragments_occur_earlier(spark):
    passage = words(60, "passage")
    texts = [
        passage[:45],
        passage[15:],
        words(10, 1) + passage,
        passage + words(10, 2),
        words(5, 3) + passage,
    ]
    matches_df = repeated_passages(documents(spark, enumerate(map(" ".join, texts))))
    assert set(collect_sorted_rows(matches_df.select("doc_id", "source_id"))) == {
        (3, 2),
        (4, 2),
    }
    assert collect_sorted_rows(
        matches_df.groupBy("doc_id").agg(F.min("start"), F.max("end"))
    ) == [(3, 0, 60), (4, 5, 65)]


def test_removes_periodic_passage_at_any_offset(spark):
    rows, expected = [], []
    for i in range(60):
        repeated_words = words(1 + i % 3, f"chant {i}") * 80
        source_prefix, source_suffix, copy_prefix, copy_suffix = (
            words(i % 7 * 6, f"{j} {i}") for j in range(4)
        )
        source_row = (
            i,
            " ".join(source_prefix + repeated_words[: 60 + i % 20] + source_suffix),
        )
        rows += [
            source_row,
            (
                100 + i,
                " ".join(copy_prefix + repeated_words[: 50 + i % 9] + copy_suffix),
            ),
        ]
        expected += [source_row, (100 + i, " ".join(copy_prefix + copy_suffix))]
    result_df = cut_repeated_passages(documents(spark, rows))
    assert collect_sorted_rows(result_df.select("doc_id", trim("text"))) == sorted(
        expected
    )


def test_detects_most_lightly_edited_copies(spark):
    passages = [words(100, seed) for seed in range(100)]
    copies = [
        apply_random_edits(passage, random.Random(seed).randint(1, 6), seed)
        for seed, passage in enumerate(passages)
    ]
    matches_df = repeated_passages(
        documents(spark, enumerate(map(" ".join, passages + copies)))
    )
    pairs = set(collect_sorted_rows(matches_df.select("doc_id", "source_id")))
    assert len(pairs) >= 98 and all(
        doc_id == source_id + 100 for doc_id, source_id in pairs
    )


def test_removes_entire_copy_up_to_max_edit_ratio(spark):
    cases = [
        (50, range(4, 44, 4)),
        (50, range(2, 50, 5)),
        (50, range(20, 30)),
        (500, range(2, 500, 5)),
    ]
    cases += [
        (60, random.Random(seed).sample(range(4, 56), edits))
        for edits in (3, 6, 12)
        for seed in range(20)
    ]
    over_limit_case = (50, range(4, 48, 4))
    rows, expected = [], []
    for i, (size, edit_positions) in enumerate([*cases, over_limit_case]):
        passage = words(size, f"passage {i}")
        copy = " ".join(
            f"new{position}" if position in edit_positions else word
            for position, word in enumerate(passage)
        )
        source_row = (i, " ".join(passage))
        copy_row = (100 + i, f"before {copy} after")
        rows += [source_row, copy_row]
        expected += [
            source_row,
            (100 + i, "before after") if i < len(cases) else copy_row,
        ]
    assert collect_sorted_rows(
        cut_repeated_passages(documents(spark, rows)).select("doc_id", "text")
    ) == sorted(expected)


def test_alignment_extends_single_seed_to_full_passage(spark):
    passage = words(700, "passage")
    copy = [
        "new" if position % 10 == 5 else word for position, word in enumerate(passage)
    ]
    # All but one of the seeds first occur in this document, in reverse order so that they cannot be chained.
    fragments = [
        word
        for start in range(696, -1, -1)
        if start != 350
        for word in passage[start : start + 4] + ["x"] * 20
    ]
    matches_df = repeated_passages(
        documents(spark, enumerate(map(" ".join, [fragments, passage, copy])))
    )
    assert collect_sorted_rows(matches_df.drop("text_hash")) == [
        (2, 1, 0, 700, 0, 700, 70)
    ]


def test_corpus_deduplication_removes_repeated_ngrams_and_preserves_unique_documents(
    spark, medium_dir
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(medium_dir, "documents")
    }
    rows = sorted(
        records(jobs.deduplicate_passages(spark, medium_dir)),
        key=lambda row: row["doc_id"],
    )
    assert [row["doc_id"] for row in rows] == sorted(texts) and any(
        row["removed_chars"] for row in rows
    )
    seen_long_ngrams, seen_short_ngrams = set(), set()
    for row in rows:
        text = texts[row["doc_id"]]
        assert seen_long_ngrams.isdisjoint(runs(row["text"], 50))
        assert row["text"] == text or not seen_short_ngrams.isdisjoint(runs(text, 8))
        assert len(text) - len(row["text"]) == row["removed_chars"]
        seen_long_ngrams |= runs(text, 50)
        seen_short_ngrams |= runs(text, 8)
