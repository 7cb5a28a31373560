"""Tests comparing the BPE encoder with the `tokenizers` library, and its lexicon with a plain dict."""

import hashlib
import os
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from feedrank.llm import bpe, jobs
from feedrank.llm.transducer import Transducer, compile_transducer
from feedrank.llm.vocabulary import Vocabulary
from tests.llm.corpus import documents, generate_text, read_parquet_rows
from tests.support import create_df, collect_sorted_rows

FRAGMENTS = [
    *"'strevmld S1!é中🙂\n\t\x1c\x85\xa0　́²",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "the" * 9,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b \n c\t\td ",
    "it's  's '''ll",
    "x<|endoftext|> y ",
    "\0﻿🙂",
    "a" * 50_000,
]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def build_transducer(tmp_path, entries):
    (tmp_path / "lexicon").write_bytes(compile_transducer(entries.items()))
    return Transducer.open(str(tmp_path / "lexicon"))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        ),
        min_size=1,
    )
)
def test_split_and_merge_match_reference_tokenizer(vocabulary, library_ids, texts):
    pretokens, offsets = vocabulary.split(pa.array(texts))
    for text, (start, stop) in zip(texts, pairwise(offsets), strict=True):
        assert unpack_token_ids(
            b"".join(vocabulary.merge(pretokens[start:stop]).to_pylist())
        ) == library_ids(text)


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab\0", max_size=4).map(str.encode),
        st.lists(st.integers(0, 2), max_size=3).map(tuple),
    )
)
def test_transducer_lookup_matches_dict(tmp_path_factory, entries):
    queries = [
        bytes(word) for size in range(6) for word in product(b"ab\0", repeat=size)
    ]
    is_known, ids = build_transducer(
        tmp_path_factory.mktemp("lexicon"), entries
    ).look_up(pa.array(queries))
    actual = {
        word: tuple(unpack_token_ids(packed))
        for word, packed, hit in zip(queries, ids.to_pylist(), is_known)
        if hit
    }
    assert actual == entries


def test_words_with_common_suffixes_share_arcs(tmp_path):
    stems = {b"a": 1, b"b": 2, b"c": 3}
    suffixes = {b"-ing": 7, b"-ed": 8}
    entries = {
        stem + suffix: (stems[stem], suffixes[suffix])
        for stem, suffix in product(stems, suffixes)
    }
    assert (
        len(build_transducer(tmp_path, entries).keys)
        == len("abc" + "-" + "ing" + "ed") + 1
    )


@pytest.mark.parametrize("lexicon_words", [0, 20, 10_000])
def test_edge_case_texts_round_trip_for_any_lexicon_size(
    spark, vocabulary, library_ids, lexicon_words
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(400_000, 1)]
    docs_df = documents(spark, enumerate(texts))
    encoded_df = docs_df.select(
        "doc_id",
        bpe.build_encoder(docs_df, vocabulary, lexicon_words)
        .encode("text")
        .alias("ids"),
    )
    for doc_id, ids, decoded in collect_sorted_rows(
        encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary))
    ):
        assert unpack_token_ids(ids) == library_ids(texts[doc_id]) and decoded == (
            texts[doc_id] or ""
        )


def test_decoding_invalid_ids_matches_reference_tokenizer(
    spark, vocabulary, library_tokenizer, library_ids
):
    cases = [library_ids("a🙂b")[:2], library_ids("中文")[1:], [50_256, 60_000, 0], []]
    ids_df = create_df(
        spark,
        [*enumerate(np.array(ids, "<u4").tobytes() for ids in cases), (9, None)],
        "n int, ids binary",
    )
    decoded = [
        text
        for _, text in collect_sorted_rows(
            ids_df.select("n", bpe.decode("ids", vocabulary))
        )
    ]
    assert decoded == [
        *(library_tokenizer.decode(ids, skip_special_tokens=False) for ids in cases),
        "",
    ]


def test_invalid_utf8_is_encoded_as_replacement_character(
    spark, vocabulary, library_ids
):
    # The text is corrupted on purpose.
    docs_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    ((ids,),) = collect_sorted_rows(
        docs_df.select(bpe.build_encoder(docs_df, vocabulary).encode("text"))
    )
    assert unpack_token_ids(ids) == library_ids("a�b")


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_corpus_digests_match_reference_tokenizer(spark, medium_dir, library_ids):
    def compute_digests(text):
        ids = np.array(library_ids(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc["doc_id"], *compute_digests(doc["text"]))
        for doc in read_parquet_rows(medium_dir, "documents")
    ]
    assert collect_sorted_rows(jobs.encode_and_decode(spark, medium_dir)) == sorted(
        expected
    )
