"""Batch inference of text embeddings for posts."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from feedrank.functions.vectors import embedding_columns
from feedrank.schemas import EMBEDDING_COLUMNS

Encoder = Callable[[list[str]], np.ndarray]
"""Takes untruncated texts and returns one embedding per text. Must be picklable."""

# Context length and output dimension of a base-size transformer encoder.
MAX_TOKENS = 512
EMBEDDING_DIM = 768

_HASH_BITS = 64
_TOKEN = re.compile(r"\w+|\S")


def with_text_embeddings(
    posts: DataFrame, encoder: Encoder, batch_size: int = 64
) -> DataFrame:
    """Add the leading dimensions of each text's embedding, or nulls for a null text.

    Each task unpickles the encoder once. Texts are deduplicated within each Arrow batch and batched
    by length to minimize padding. Embeddings are truncated before they are sent to the JVM.
    """
    num_dims = len(EMBEDDING_COLUMNS)

    @pandas_udf("array<float>")
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            unique_texts, vectors = sorted(set(texts.dropna()), key=len), {}
            for start in range(0, len(unique_texts), batch_size):
                text_batch = unique_texts[start : start + batch_size]
                vectors.update(
                    zip(
                        text_batch,
                        np.array(encoder(text_batch), np.float32)[:, :num_dims].copy(),
                        strict=True,
                    )
                )
            yield pd.Series([vectors.get(text) for text in texts], dtype=object)

    return posts.withColumn("_vector", embed("text")).select(
        *posts.columns, *embedding_columns("_vector")
    )


def stand_in_encoder(texts: list[str]) -> np.ndarray:
    """Return deterministic, case-insensitive placeholder embeddings with no semantic meaning.

    Each token is hashed to 64 values of 1 or -1. These are averaged per text, with weights that decay
    by position, then projected to the output dimension by a fixed matrix.
    """
    projection = np.cos(
        np.outer(np.arange(1, _HASH_BITS + 1), np.arange(1, EMBEDDING_DIM + 1))
    ) / np.sqrt(_HASH_BITS)
    vectors = np.zeros((len(texts), EMBEDDING_DIM), np.float32)
    for row, text in enumerate(texts):
        tokens = np.array(_TOKEN.findall(text.lower())[:MAX_TOKENS], dtype=object)
        if len(tokens):
            bits = np.unpackbits(
                pd.util.hash_array(tokens, categorize=False).view(np.uint8)
            )
            weights = 1 / np.arange(1, len(tokens) + 1)
            vectors[row] = (
                2 * weights @ bits.reshape(-1, _HASH_BITS) / weights.sum() - 1
            ) @ projection
    return vectors


@dataclass
class OnnxEncoder:
    """Encodes each text as the first token's last hidden state, using a transformer exported to ONNX.

    Both files must be readable on the executors, for example through `spark-submit --files`.
    """

    model_path: str
    tokenizer_path: str
    providers: tuple[str, ...] = ("CPUExecutionProvider",)

    def __call__(self, texts: list[str]) -> np.ndarray:
        tokenizer, session = self._loaded
        encodings = tokenizer.encode_batch(texts)
        inputs = {
            "input_ids": [encoding.ids for encoding in encodings],
            "attention_mask": [encoding.attention_mask for encoding in encodings],
            "token_type_ids": [encoding.type_ids for encoding in encodings],
        }
        input_feed = {
            model_input.name: np.array(inputs[model_input.name], np.int64)
            for model_input in session.get_inputs()
        }
        return session.run(None, input_feed)[0][:, 0]

    def __reduce__(self):
        return type(self), (self.model_path, self.tokenizer_path, self.providers)

    @cached_property
    def _loaded(self):
        import onnxruntime
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_file(self.tokenizer_path)
        tokenizer.enable_truncation(MAX_TOKENS)
        tokenizer.enable_padding()
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return tokenizer, onnxruntime.InferenceSession(
            self.model_path, options, providers=list(self.providers)
        )
