"""Tests comparing models trained on binned examples with Spark ML's built-in training. All data is synthetic."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql.functions import lit, monotonically_increasing_id

from feedrank.ml import binning, like_model
from feedrank.ml.binning import binned
from feedrank.ml.boosting import can_boost
from feedrank.ml.like_model import SEED, Trainer, boosted_trees
from feedrank.operators.training_rows import Views
from feedrank.sources.scratch import materialize

FEATURE_COLUMNS = ("age", "user_like_ratio", "length")


@pytest.fixture(scope="module")
def trainer(spark):
    users_df = spark.range(300).selectExpr(
        "id AS user_id", "id * 7 % 61 AS age", "id % 47 / 47 AS user_like_ratio"
    )
    posts_df = spark.range(200).selectExpr(
        "id AS post_id", "id * 13 % 150 - 20 AS length"
    )
    pairs_df = spark.range(40_000).selectExpr(
        "id", "pmod(hash(id), 300L) user_id", "pmod(hash(id, 1), 200L) post_id"
    )
    liked_expr = "pmod(hash(id, 2), 400) < user_id % 47 * 2 + user_id * 7 % 61 * (post_id * 13 % 150) / 50"
    log_df = pairs_df.selectExpr("user_id", "post_id", f"int({liked_expr}) AS target")
    class_counts = dict(log_df.groupBy("target").count().collect())
    return Trainer(
        None,
        Views(*map(materialize, (log_df, users_df, posts_df))),
        class_counts,
        0.0,
        least_binned_views=1,
    )


def collect_scores(trainer, model):
    scored_df = model.score_encoded(trainer.train.pairs().widened())
    return [
        row.score
        for row in scored_df.orderBy("user_id", "post_id").select("score").collect()
    ]


@pytest.mark.parametrize(("depth", "newcomer_share"), [(4, 0.0), (2, 0.3)])
def test_boosted_trees_match_spark_ml(trainer, depth, newcomer_share):
    trainer = replace(trainer, newcomer_share=newcomer_share)
    actual, expected = (
        fit(boosted_trees(depth, 3), FEATURE_COLUMNS)
        for fit in (trainer.fit, trainer.fit_columns)
    )
    assert collect_scores(trainer, actual) == pytest.approx(
        collect_scores(trainer, expected), abs=1e-9
    )
    importances = [
        model.classifier.featureImportances.toArray() for model in (actual, expected)
    ]
    assert importances[0] == pytest.approx(importances[1])


def test_can_boost_rejects_unsupported_params(spark):
    assert can_boost(boosted_trees(6))
    assert not any(
        map(
            can_boost,
            [
                boosted_trees(7),
                boosted_trees().setSubsamplingRate(0.5),
                GBTClassifier(),
            ],
        )
    )


def test_binned_examples_are_compact_and_unpersisted_on_exit(trainer):
    examples_df = trainer.examples()
    with binned(
        trainer.train.with_log(examples_df), examples_df, FEATURE_COLUMNS, SEED
    ) as binned_data:
        blocks = binned_data.blocks.collect()
    assert (
        sum(len(block.kinds) for block in blocks)
        == examples_df.count()
        > len(pickle.dumps(blocks)) / 6
    )
    assert not binned_data.blocks.is_cached


def test_model_variants_reuse_binned_examples(trainer, monkeypatch):
    calls = []
    monkeypatch.setattr(
        like_model, "binned", lambda *args: calls.append(args) or binned(*args)
    )
    _, length_model = trainer.fit_all(
        [(boosted_trees(1, 1), FEATURE_COLUMNS), (boosted_trees(2, 2), ["length"])]
    )
    assert len(calls) == 1
    assert collect_scores(trainer, length_model) == collect_scores(
        trainer, trainer.fit(boosted_trees(2, 2), ["length"])
    )


def test_other_estimators_get_ordered_examples_without_checkpointing(
    trainer, monkeypatch
):
    monkeypatch.setattr(
        type(trainer.train.log),
        "checkpoint",
        lambda *_: pytest.fail("The examples were stored"),
    )
    assert (
        trainer.fit(
            LogisticRegression(maxIter=2, weightCol="weight"), FEATURE_COLUMNS
        ).classifier.numFeatures
        == 3
    )
    columns = [
        monotonically_increasing_id(),
        "user_id",
        "post_id",
        "label",
        *FEATURE_COLUMNS,
    ]
    expected_df = trainer._laid_out(trainer.encoded(trainer.examples()))
    assert (
        trainer._laid_out_with_features().select(*columns).collect()
        == expected_df.select(*columns).collect()
    )


def test_binned_random_forest_approximates_spark_ml_and_is_independent_of_block_size(
    trainer, monkeypatch
):
    forest = RandomForestClassifier(
        numTrees=30, maxDepth=7, weightCol="weight", seed=SEED
    )
    expected = trainer.fit_columns(forest, FEATURE_COLUMNS)
    monkeypatch.setattr(
        Trainer, "fit_columns", lambda *_: pytest.fail("Wide examples were kept")
    )
    actual = trainer.fit(forest, FEATURE_COLUMNS)
    actual_scores = collect_scores(trainer, actual)
    assert (
        np.abs(np.subtract(actual_scores, collect_scores(trainer, expected))).mean()
        < 0.02
    )
    assert [tree.depth for tree in actual.classifier.trees] == [7] * 30
    importances = [
        model.classifier.featureImportances.toArray() for model in (actual, expected)
    ]
    assert importances[0] == pytest.approx(importances[1], abs=0.03)
    monkeypatch.setattr(binning, "EXAMPLES_PER_BLOCK", 20_000)
    assert (
        collect_scores(trainer, trainer.fit(forest, FEATURE_COLUMNS)) == actual_scores
    )


@pytest.mark.parametrize(
    ("standardization", "inputs"),
    [(True, ("length", "same", "age")), (False, ("length",))],
)
def test_logistic_regression_on_compact_examples_matches_spark_ml(
    trainer, monkeypatch, standardization, inputs
):
    trainer = replace(
        trainer,
        train=replace(
            trainer.train, users=trainer.train.users.withColumn("same", lit(0.1))
        ),
    )
    estimator = LogisticRegression(
        regParam=0.01, standardization=standardization, tol=1e-14, weightCol="weight"
    )
    expected = trainer.fit_columns(estimator, inputs)
    monkeypatch.setattr(
        Trainer, "fit_columns", lambda *_: pytest.fail("Wide examples were kept")
    )
    assert collect_scores(trainer, trainer.fit(estimator, inputs)) == pytest.approx(
        collect_scores(trainer, expected), abs=1e-7
    )


def test_extra_bin_matches_spark_ml_when_sample_weight_exceeds_expected(trainer):
    examples, ordered_df = trainer._stored_examples()
    for seed in range(20):
        with binned(examples, ordered_df, FEATURE_COLUMNS, seed) as binned_data:
            if (
                has_extra_bin := max(map(len, binned_data.thresholds.values()))
                >= binning.BINS
            ):
                break
    assert has_extra_bin
    actual, expected = (
        fit(boosted_trees(4, 2).setSeed(seed), FEATURE_COLUMNS)
        for fit in (trainer.fit, trainer.fit_columns)
    )
    assert collect_scores(trainer, actual) == pytest.approx(
        collect_scores(trainer, expected), abs=1e-9
    )
    forest = RandomForestClassifier(
        numTrees=2, maxDepth=2, weightCol="weight", seed=seed
    )
    assert [
        tree.depth for tree in trainer.fit(forest, FEATURE_COLUMNS).classifier.trees
    ] == [2, 2]


def test_bin_indices_fit_in_one_byte_with_skewed_sample_weights():
    weights = np.append(1e6, np.ones(999))
    assert (
        0
        < len(
            binning._quantile_thresholds(
                np.arange(1.0, 1001), weights, 1000, binning.BINS
            )
        )
        <= 255
    )
