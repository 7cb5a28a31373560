"""Bounded sampling of labelled documents for classifier training."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from feedrank.llm.batches import select_id_and_text, to_list_array, iter_text_slices
from feedrank.sources.scratch import materialize

Featurizer = Callable[[pa.Array], Iterator[np.ndarray]]


@dataclass(frozen=True)
class SampleLimits:
    """Upper bounds on a sample: documents per class, and the sum of distinct features per document.

    Each feature takes eight bytes, so the feature limit bounds memory regardless of text length.
    """

    rows_per_class: int
    features: int = 8_000_000


@dataclass(frozen=True)
class Example:
    """A document's label, its distinct hashed features and their counts."""

    label: int
    buckets: np.ndarray
    counts: np.ndarray


def labelled_sample(
    docs: DataFrame, labels: DataFrame, featurize: Featurizer, limits: SampleLimits
) -> list[Example]:
    """Sample the `docs` that have a `label` of 0 or 1 in `labels` and featurize their full texts.

    Documents are sampled by a hash of `doc_id`, so the sample and its order do not depend on the partitioning
    or row order of either table. Repeated ids are deduplicated, keeping the maximum label and minimum text.
    """
    texts = select_id_and_text(docs)
    labelled_ids = (
        labels.filter(col("label").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("label").cast("int").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64("doc_id"))
    )
    negatives, positives = (
        labelled_ids.filter(col("label") == label)
        .orderBy("draw")
        .limit(limits.rows_per_class)
        for label in (0, 1)
    )
    sampled_docs = texts.join(broadcast(negatives.unionByName(positives)), "doc_id")

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            buckets, counts = zip(
                *(
                    np.unique(features, return_counts=True)
                    for features in featurize(batch["text"])
                )
            )
            columns = [
                to_list_array(arrays).cast(pa.list_(pa.int32()))
                for arrays in (buckets, counts)
            ]
            yield pa.record_batch(
                [batch["draw"], batch["label"], *columns],
                ["draw", "label", "buckets", "counts"],
            )

    featurized = materialize(
        sampled_docs.groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
        .mapInArrow(
            featurize_batches,
            "draw long, label int, buckets array<int>, counts array<int>",
        )
    )
    sample = _limit_by_feature_count(featurized, limits.features).toArrow()
    examples = [
        Example(label.as_py(), buckets.values.to_numpy(), counts.values.to_numpy())
        for label, buckets, counts in zip(
            sample["label"], sample["buckets"], sample["counts"]
        )
    ]
    return [examples[i] for i in np.argsort(sample["draw"].to_numpy())]


def sample_balanced_indices(
    examples: list[Example], count: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `count` indices into `examples` with replacement, weighted so both classes are equally likely."""
    if not examples:
        return np.empty(0, np.int64)
    labels = np.array([example.label for example in examples])
    weights = 1 / np.bincount(labels)[labels]
    return rng.choice(len(examples), count, p=weights / weights.sum())


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _limit_by_feature_count(featurized: DataFrame, feature_budget: int) -> DataFrame:
    """Return the first rows in `draw` order whose total feature count is at most `feature_budget`."""
    for sample_key, size in sorted(
        featurized.select("draw", F.size("buckets")).collect()
    ):
        feature_budget -= size
        if feature_budget < 0:
            return featurized.filter(col("draw") < sample_key)
    return featurized
