"""Tests for the quality and toxicity classifiers: held-out accuracy, label leakage and training edge cases."""

import random
import shutil
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedrank.llm import jobs
from feedrank.llm.examples import SampleLimits, labelled_sample
from feedrank.llm.quality import fit_quality_model
from feedrank.llm.toxicity import (
    BUCKET_BITS,
    ToxicityModel,
    fit_toxicity_model,
    term_buckets,
)
from tests.llm.corpus import documents, generate_text, read_parquet_rows
from tests.support import create_df, collect_sorted_rows

JOBS = {"quality": (jobs.score_quality, 3, 1), "toxic": (jobs.score_toxicity, 5, 0)}


def create_labels_df(spark, rows):
    return create_df(spark, list(rows), "doc_id long, label int")


def collect_scores(model, docs_df):
    return [
        score
        for _, score in collect_sorted_rows(
            docs_df.select("doc_id", model.score("text"))
        )
    ]


@pytest.mark.parametrize("label", JOBS)
def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path, pool, label
):
    job, num_folds, test_fold = JOBS[label]
    labels = read_parquet_rows(medium_dir, "labels")
    true_labels = {
        row["doc_id"]: row[label]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % num_folds == test_fold
    }
    flipped_labels = [
        row | {label: row[label] ^ (row["doc_id"] in true_labels)}
        for row in reversed(labels)
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    rows, rows_after_flip = pool.map(
        lambda data_dir: collect_sorted_rows(job(spark, str(data_dir))),
        [medium_dir, tmp_path],
    )

    assert rows == rows_after_flip and len(rows) == len(
        read_parquet_rows(medium_dir, "documents")
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows
    )
    test_rows = [
        (true_labels[doc_id], *row) for doc_id, *row in rows if doc_id in true_labels
    ]
    actual, held_out, score, predicted = map(np.array, zip(*test_rows))
    assert held_out.all() and np.mean(actual == predicted) >= 0.96
    assert np.mean(score[actual == 1][:, None] > score[actual == 0]) >= 0.98


def test_margin_sums_linear_terms_and_pairwise_interactions(spark):
    rng = np.random.default_rng(3)
    model = ToxicityModel(
        0.25,
        rng.normal(size=1 << BUCKET_BITS),
        rng.normal(size=(2, 1 << BUCKET_BITS)) / 2,
    )
    text = "One word, another WORD; ещё слово"
    counts = Counter(next(term_buckets(pa.array([text]))).tolist())
    values = {
        bucket: (count / counts.total()) ** 0.5 for bucket, count in counts.items()
    }
    margin = model.bias + sum(
        model.weights[bucket] * value for bucket, value in values.items()
    )
    margin += sum(
        model.factors[:, a] @ model.factors[:, b] * values[a] * values[b]
        for a, b in combinations(values, 2)
    )
    assert collect_scores(model, documents(spark, [(1, text)])) == pytest.approx(
        [1 / (1 + np.exp(-margin))]
    )


def test_learns_word_pairs_that_are_not_linearly_separable(spark):
    # The insults and groups are fictional. Each word is equally frequent in toxic and non-toxic texts.
    pair_labels = {
        ("grubby", "zorbs"): 1,
        ("sly", "quibs"): 1,
        ("grubby", "quibs"): 0,
        ("sly", "zorbs"): 0,
    }
    samples = random.Random(1).choices(list(pair_labels), k=1_200)
    docs_df = documents(
        spark,
        [
            (n, f"{insult} {generate_text(6, n)} {group}")
            for n, (insult, group) in enumerate(samples)
        ],
    )
    true_labels = [pair_labels[pair] for pair in samples]
    model = fit_toxicity_model(
        docs_df, create_labels_df(spark, enumerate(true_labels[:1_000]))
    )
    assert (
        np.mean(
            (np.array(collect_scores(model, docs_df)) >= 0.5)[1_000:]
            == true_labels[1_000:]
        )
        >= 0.95
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_trains_on_edge_case_rows_and_scores_without_truncation(spark, fit):
    rows = [
        (doc_id, generate_text(30, doc_id) + " zzyzx!!" * 10 * (doc_id % 2))
        for doc_id in range(40)
    ]
    rows += [(40, None), (41, ""), (None, "no id"), rows[0], (1, "the same id")]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(42)),
        (None, 1),
        (2, None),
        (3, 1),
        (4, 7),
        (99, 1),
    ]
    model = fit(documents(spark, rows), create_labels_df(spark, labels), steps=300)
    prefix = generate_text(200_000, "long")
    scores = collect_scores(
        model,
        documents(spark, enumerate([None, "", prefix, prefix + " zzyzx!!" * 100_000])),
    )
    assert 0 < scores[0] == scores[1] < 1 and scores[2] < 0.5 < scores[3]


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_scores_are_finite_with_conflicting_labels(spark, fit):
    docs_df = documents(
        spark, enumerate(["a", "a", "some other words", "some other words"])
    )
    model = fit(docs_df, create_labels_df(spark, enumerate([0, 1, 0, 1])))
    assert all(0 <= score <= 1 for score in collect_scores(model, docs_df))


def test_no_documents_are_rejected_without_labels(spark):
    docs_df = documents(spark, enumerate([None, generate_text(50, 1)]))
    labels_df = create_labels_df(spark, [])
    assert collect_scores(fit_quality_model(docs_df, labels_df), docs_df) == [0.5, 0.5]
    assert max(collect_scores(fit_toxicity_model(docs_df, labels_df), docs_df)) < 0.5


def test_sample_respects_row_and_feature_limits(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(20, doc_id)) for doc_id in range(50)]
    )
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id < 3)) for doc_id in range(80)]
    )
    row_limited_sample = labelled_sample(
        docs_df, labels_df, term_buckets, SampleLimits(10)
    )
    assert Counter(example.label for example in row_limited_sample) == {0: 10, 1: 3}
    feature_budget = sum(len(example.buckets) for example in row_limited_sample[:4])
    assert (
        len(
            labelled_sample(
                docs_df, labels_df, term_buckets, SampleLimits(10, feature_budget + 1)
            )
        )
        == 4
    )
