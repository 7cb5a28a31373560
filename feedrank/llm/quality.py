"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into buckets, each with a learned embedding. A
document is represented by the mean of its embeddings, and a softmax layer on that mean predicts its class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from feedrank.llm.batches import sanitize_text, sliced_udf
from feedrank.llm.examples import (
    SampleLimits,
    sample_balanced_indices,
    labelled_sample,
    sigmoid,
)
from feedrank.llm.hashing import code_points, rolling_hashes, word_hashes

BUCKET_BITS = 18
MAX_CHAR_NGRAM = 4

_MULTIPLIER = np.uint32(0x9E3779B1)
# Maximum change in a document's log-odds per SGD step. The two layers amplify each other, so without
# clipping, mislabelled examples could make both diverge.
_MAX_STEP_SIZE = 1.0


def subword_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each text's words, word bigrams and character n-grams of length two to four."""
    for text, words in zip(texts.to_pylist(), word_hashes(texts)):
        bigrams = rolling_hashes(words, 2)
        # All repeated-word bigrams share one bucket, so repetition is detected even for unseen words.
        bigrams[words[1:] == words[:-1]] = 0
        hashes = [words.astype(np.uint32), bigrams.astype(np.uint32)]
        characters = code_points(text)
        char_ngrams = characters * _MULTIPLIER
        for offset in range(1, MAX_CHAR_NGRAM):
            char_ngrams = (char_ngrams[:-1] + characters[offset:]) * _MULTIPLIER
            hashes.append(char_ngrams)
        yield np.concatenate(hashes) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class QualityModel:
    """Model weights: one embedding per bucket and a softmax layer with one row per class."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of class 1, computed over the full text. Null or empty text scores 0.5."""
        # The output layer is linear, so applying it before averaging sends only one number per bucket to executors.
        margins = self.embeddings @ (self.output[1] - self.output[0])

        def predict_quality(texts: pa.Array) -> pa.Array:
            means = [
                margins.take(ids).sum(dtype=np.float64) / max(1, len(ids))
                for ids in subword_buckets(texts)
            ]
            return pa.array(sigmoid(np.array(means)))

        return sliced_udf(predict_quality, "double")(sanitize_text(text))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(rows_per_class=2_000),
    dimensions: int = 8,
    steps: int = 20_000,
    learning_rate: float = 2.0,
    seed: int = 42,
) -> QualityModel:
    """Fit on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`) by stochastic gradient descent.

    The training set size is limited by `sample`. Each of the `steps` draws one document from it, choosing
    either class with equal probability, and the learning rate decays linearly to zero. Null ids and labels are
    skipped. If there are no labelled documents, the model scores every text 0.5.
    """
    examples = labelled_sample(docs, labels, subword_buckets, sample)
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(size=(2, dimensions)).astype(np.float32)
    for step, example_idx in enumerate(sample_balanced_indices(examples, steps, rng)):
        example = examples[example_idx]
        weights = example.counts.astype(np.float32) / max(1, int(example.counts.sum()))
        vectors = embeddings.take(example.buckets, axis=0)
        doc_embedding = weights @ vectors
        logits = output @ doc_embedding
        errors = np.exp(logits - np.logaddexp(*logits))
        errors[example.label] -= 1
        errors *= learning_rate * (1 - step / steps)
        sensitivity = 2 * doc_embedding @ doc_embedding + weights @ weights * np.sum(
            (output[1] - output[0]) ** 2
        )
        errors /= max(1, abs(errors[0]) * sensitivity / _MAX_STEP_SIZE)
        embeddings[example.buckets] = vectors - np.outer(weights, errors @ output)
        output -= np.outer(errors, doc_embedding)
    return QualityModel(embeddings, output)
