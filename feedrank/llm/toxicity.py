"""A toxicity classifier: a factorization machine over hashed terms (Rendle, 2010).

Each term has a weight and a short factor vector. A text's margin is the sum of its term weights
plus the pairwise inner products of their factors. This captures interactions that a linear model cannot,
where two terms, such as an insult and the name of a group, are toxic only in combination.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from feedrank.llm.batches import to_binary_array, buffers, sanitize_text, sliced_udf
from feedrank.llm.examples import (
    Example,
    SampleLimits,
    sample_balanced_indices,
    labelled_sample,
    sigmoid,
)
from feedrank.llm.hashing import split_words, string_hashes

BUCKET_BITS = 20
STEM_LENGTHS = (3, 4, 5, 6, 7)

_INITIAL_BIAS = -1.0
_FACTOR_INIT_SCALE = 0.05
# Clip factor updates: factors amplify each other, so contradictory labels could otherwise make them diverge.
_MAX_FACTOR_STEP = 0.1
_SMOOTHING_TEXTS = 6
_MIN_EVIDENCE = 0.3


def term_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the terms in each text.

    Terms are lowercased alphanumeric tokens and their prefixes. The prefixes act as stems,
    so the model generalizes across inflections of a word.
    """
    tokens, token_offsets = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+", " "
    )
    words, word_offsets = split_words(normalized)
    forms = [
        words.dictionary,
        *(
            pc.utf8_slice_codeunits(words.dictionary, 0, length)
            for length in STEM_LENGTHS
        ),
    ]
    word_buckets = np.stack(
        [string_hashes(form) >> np.uint64(64 - BUCKET_BITS) for form in forms], axis=1
    ).astype(np.int32)
    token_buckets = to_binary_array(
        word_buckets[words.indices.to_numpy()].ravel(), word_offsets * len(forms)
    )
    data, offsets = buffers(token_buckets.take(tokens.indices))
    return (
        data[start:stop].view(np.int32)
        for start, stop in pairwise(offsets[token_offsets].tolist())
    )


@dataclass(frozen=True)
class _TermMatrix:
    """A sparse document-term matrix. Each value is the square root of the term's relative frequency in its text."""

    texts: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, term_counts: Sequence[tuple[np.ndarray, np.ndarray]]) -> _TermMatrix:
        rows = np.repeat(
            np.arange(len(term_counts)), [len(buckets) for buckets, _ in term_counts]
        )
        buckets, counts = (np.concatenate(column) for column in zip(*term_counts))
        return cls(
            len(term_counts),
            rows,
            buckets,
            np.sqrt(counts / np.bincount(rows, counts)[rows]),
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, values, self.texts)


@dataclass
class ToxicityModel:
    """Model parameters: a bias, a weight per bucket, and a factor matrix with one row per latent dimension."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of class 1 for the full text. Nulls and texts without terms use only the bias."""

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            terms = _TermMatrix.of(
                [
                    np.unique(buckets, return_counts=True)
                    for buckets in term_buckets(texts)
                ]
            )
            return pa.array(sigmoid(self._margins(terms)))

        return sliced_udf(predict_toxicity, "double")(sanitize_text(text))

    def _margins(self, terms: _TermMatrix) -> np.ndarray:
        margins = self.bias + terms.per_text(self.weights[terms.buckets] * terms.values)
        for factors in self.factors:
            # Sum the pairwise interactions in linear time as (square of the sum - sum of the squares) / 2.
            contributions = factors[terms.buckets] * terms.values
            margins += (
                terms.per_text(contributions) ** 2 - terms.per_text(contributions**2)
            ) / 2
        return margins

    def _descend(
        self, batch: Sequence[Example], weight_rates: np.ndarray, factor_rate: float
    ) -> None:
        """Take one gradient descent step on the batch's mean logistic loss."""
        terms = _TermMatrix.of([(example.buckets, example.counts) for example in batch])
        errors = (
            sigmoid(self._margins(terms)) - [example.label for example in batch]
        ) / len(batch)
        gradients = errors[terms.rows] * terms.values
        self.bias -= errors.sum()
        np.subtract.at(
            self.weights,
            terms.buckets,
            (weight_rates[terms.buckets] * gradients).astype(np.float32),
        )
        for factors in self.factors:
            contributions = factors[terms.buckets] * terms.values
            other_contributions = (
                terms.per_text(contributions)[terms.rows] - contributions
            )
            updates = np.clip(
                factor_rate * gradients * other_contributions,
                -_MAX_FACTOR_STEP,
                _MAX_FACTOR_STEP,
            )
            np.subtract.at(factors, terms.buckets, updates.astype(np.float32))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(rows_per_class=4_000),
    dimensions: int = 4,
    steps: int = 1_000,
    batch_size: int = 32,
    learning_rate: float = 10.0,
    seed: int = 42,
) -> ToxicityModel:
    """Fit on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`) by stochastic gradient descent.

    Training uses a subset bounded by `sample`, in batches that draw each class with equal probability.
    Null ids and labels are skipped. With no labelled documents, the model classifies every text as non-toxic.
    """
    examples = labelled_sample(docs, labels, term_buckets, sample)
    rng = np.random.default_rng(seed)
    doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for example in examples:
        doc_freqs[example.label, example.buckets] += 1
    factors = (
        _FACTOR_INIT_SCALE
        * rng.standard_normal((dimensions, 1 << BUCKET_BITS), np.float32)
        * doc_freqs.any(axis=0)
    )
    model = ToxicityModel(
        _INITIAL_BIAS, np.zeros(1 << BUCKET_BITS, np.float32), factors
    )
    weight_rates = learning_rate * _term_evidence(doc_freqs) ** 2
    for batch_idx in sample_balanced_indices(examples, steps * batch_size, rng).reshape(
        -1, batch_size
    ):
        model._descend([examples[i] for i in batch_idx], weight_rates, learning_rate)
    return model


def _term_evidence(doc_freqs: np.ndarray) -> np.ndarray:
    """Score each term's association with class 1 from its per-class document frequencies.

    Only a few of a text's hundreds of words determine its label. Each weight's learning rate grows with this
    smoothed log-count ratio (Wang and Manning, 2012), so the model learns those words before overfitting to the rest.
    """
    class_shares = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    clean_freqs, toxic_freqs = doc_freqs / class_shares + _SMOOTHING_TEXTS
    return _MIN_EVIDENCE + np.maximum(np.log(toxic_freqs / clean_freqs), 0) ** 2
