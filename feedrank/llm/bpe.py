"""Byte-level BPE encoding and decoding, using a precomputed lexicon of frequent corpus words.

Spark counts the words and applies the BPE merges once per frequent word. The results are compiled into
a minimal transducer, which every executor fetches and memory-maps. Words missing from the lexicon are
merged on the fly, so token ids match the `tokenizers` library regardless of the lexicon's contents.

Token ids are packed into a binary value as little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, make_valid_utf8

from feedrank.llm.batches import (
    to_binary_array,
    buffers,
    sanitize_text,
    sliced_udf,
    iter_text_slices,
)
from feedrank.llm.transducer import Transducer, compile_transducer
from feedrank.llm.vocabulary import ID_TYPE, Vocabulary
from feedrank.sources.scratch import distribute_file, materialize

MAX_LEXICON_WORD_LENGTH = 48


@dataclass(frozen=True)
class Encoder:
    """BPE encoder backed by a vocabulary and a compiled lexicon file distributed to this application's executors."""

    vocabulary: Vocabulary
    lexicon_file: str

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as packed token ids. Null or empty text yields no tokens.

        Special token strings in the text are encoded as those tokens. No extra tokens are added.
        """
        return sliced_udf(self._encode, "binary")(sanitize_text(text))

    def _encode(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self.vocabulary.split(texts)
        words = words.dictionary_encode()
        in_lexicon, ids = self._lexicon.look_up(words.dictionary)
        misses = np.flatnonzero(~in_lexicon)
        merged_ids = self.vocabulary.merge(words.dictionary.take(misses))
        positions = np.arange(len(ids))
        positions[misses] = len(ids) + np.arange(len(misses))
        data, offsets = buffers(
            pa.concat_arrays([ids, merged_ids]).take(
                positions[words.indices.to_numpy()]
            )
        )
        return to_binary_array(data, offsets[text_offsets])

    @cached_property
    def _lexicon(self) -> Transducer:
        return Transducer.open(SparkFiles.get(self.lexicon_file))


def build_encoder(
    docs: DataFrame, vocabulary: Vocabulary, max_lexicon_words: int = 200_000
) -> Encoder:
    """Build an encoder whose lexicon holds up to `max_lexicon_words` of the most frequent words in `text`.

    The limit trades lexicon size against time spent on BPE merges. It does not affect the token ids.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words, _ = vocabulary.split(batch["text"])
            yield pa.record_batch(pc.value_counts(words).flatten(), ["word", "uses"])

    word_counts = materialize(
        docs.select(sanitize_text("text").alias("text"))
        .mapInArrow(count_words, "word binary, uses long")
        .filter(length("word") <= MAX_LEXICON_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .filter(col("uses") > 1)
    )
    frequent_words = word_counts.filter(
        col("uses") > _frequency_cutoff(word_counts, max_lexicon_words)
    )
    lexicon = frequent_words.select(
        "word", sliced_udf(vocabulary.merge, "binary")("word").alias("ids")
    ).toArrow()
    outputs = (
        tuple(np.frombuffer(ids, ID_TYPE).tolist())
        for ids in lexicon["ids"].to_pylist()
    )
    compiled_lexicon = compile_transducer(zip(lexicon["word"].to_pylist(), outputs))
    return Encoder(vocabulary, distribute_file(docs.sparkSession, compiled_lexicon))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to text, including special tokens. Null decodes to an empty string.

    Out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokens = pa.concat_arrays([vocabulary.tokens, pa.array([b""])])

    def token_bytes(packed_ids: pa.Array) -> pa.Array:
        data, row_offsets = buffers(packed_ids)
        data, offsets = buffers(
            tokens.take(np.minimum(data.view(ID_TYPE), len(tokens) - 1))
        )
        return to_binary_array(data, offsets[row_offsets // ID_TYPE.itemsize])

    return make_valid_utf8(sliced_udf(token_bytes, "binary")(ids).cast("string"))


def token_count(ids: Column | str) -> Column:
    return (length(ids) / ID_TYPE.itemsize).cast("long")


def _frequency_cutoff(word_counts: DataFrame, word_budget: int) -> int:
    """Return the lowest frequency that at most `word_budget` words exceed.

    A corpus of n words has fewer than sqrt(2n) distinct frequencies, so this collects the frequency
    histogram instead of sorting the words.
    """
    for freq, num_words in (
        word_counts.groupBy("uses")
        .count()
        .orderBy(desc("uses"))
        .limit(word_budget + 1)
        .collect()
    ):
        word_budget -= num_words
        if word_budget < 0:
            return freq
    return 0
