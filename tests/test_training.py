"""Tests for trained models, using holdout metrics and brute-force reference implementations."""

import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, lit
from feedrank.ml.like_model import LikeModel, Trainer, boosted_trees, fit_like_model
from feedrank.ml.store import ModelStore, ModelNotFoundError
from feedrank.operators.sampling import stratified_sample
from feedrank.operators.training_rows import Views
from feedrank.plans import datasets_sql, training
from feedrank.plans.common_sql import WIDENED_SPLIT
from feedrank.plans.recommendations import recommend_all_users
from feedrank.plans.serving import ServingTables
from feedrank.schemas import EMBEDDING_COLUMNS, LIKES, USER_STATISTICS
from feedrank.sources.folders import Folder
from feedrank.sources.inputs import RawTables
from feedrank.sources.publishing import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    create_df,
    run_duckdb_query,
    records,
    fail_before_commit,
    collect_sorted_rows,
    write_tables,
)

ORDERED_TRAINING_SET_SQL = f"FROM ({datasets_sql.TRAINING_SET_WITH_EMBEDDINGS}) ORDER BY ts, user_id, post_id, target"


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("training"))


@pytest.fixture(scope="module")
def results(spark, medium_dir, out_dir, pool):
    job_args = {
        training.train_and_evaluate: (out_dir, "evaluated"),
        training.train_from_saved_set: (out_dir, "saved"),
        training.tune_like_model: (out_dir, "tuned"),
        training.compare_classifiers: (),
        training.feature_ablation: (),
        training.boosting_curve: (),
        training.model_backtest: (),
    }

    def run_job(job):
        return records(job(spark, medium_dir, *job_args[job]))

    futures = {job: pool.submit(run_job, job) for job in job_args}
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def odd_split(spark, odd_dir):
    return training.load_labelled_views(RawTables(spark, odd_dir)).split()


@pytest.fixture(scope="module")
def trainer(odd_split):
    return Trainer.prepare(odd_split.train)


@pytest.fixture(scope="module")
def small_models(trainer):
    return {num_trees: trainer.fit(boosted_trees(3, num_trees)) for num_trees in (2, 4)}


def test_cold_start_examples_prevent_low_scores_for_new_users(
    spark, medium_dir, out_dir
):
    training.train_and_evaluate(
        spark, medium_dir, out_dir, "welcoming", newcomer_share=0.1
    )
    train, test, _ = training.load_labelled_views(RawTables(spark, medium_dir)).split()
    cold_start_views = test.with_log(test.log.join(train.log, "user_id", "left_anti"))
    scored = (
        ModelStore.within(Folder(spark, out_dir))
        .load("welcoming")
        .score(cold_start_views)
    )
    assert 0.3 < scored.agg(avg("score")).first()[0] < 0.7


def test_tuning_saves_model_with_best_hyperparameters(spark, out_dir, results):
    grid = results(training.tune_like_model)
    assert sorted((row["depth"], row["trees"]) for row in grid) == [
        (3, 10),
        (3, 30),
        (6, 10),
        (6, 30),
    ]
    (chosen,) = [row for row in grid if row["chosen"]]
    assert chosen["roc_auc"] == max(row["roc_auc"] for row in grid) >= 0.65
    classifier = ModelStore.within(Folder(spark, out_dir)).load("tuned").classifier
    assert (classifier.getMaxDepth(), classifier.getNumTrees) == (
        chosen["depth"],
        chosen["trees"],
    )


def test_all_classifiers_reach_minimum_auc(results):
    auc_by_model = {
        row["model"]: row["roc_auc"] for row in results(training.compare_classifiers)
    }
    assert set(auc_by_model) == {"boosted_trees", "random_forest", "logistic"}
    assert min(auc_by_model.values()) >= 0.65 and len(set(auc_by_model.values())) == 3


def test_ablating_embeddings_reduces_auc(results):
    variants = {row["variant"]: row for row in results(training.feature_ablation)}
    assert [variants[name]["input_count"] for name in training.ABLATIONS] == [
        21,
        20,
        20,
        20,
        20,
        11,
    ]
    assert all(
        row["auc_drop"] == variants["all"]["roc_auc"] - row["roc_auc"]
        for row in variants.values()
    )
    assert variants["no_embeddings"]["auc_drop"] > 0.01


def test_boosting_reduces_loss(results):
    curve = sorted(results(training.boosting_curve), key=lambda row: row["iteration"])
    assert [row["iteration"] for row in curve] == list(range(1, 31))
    assert curve[-1]["train_loss"] < curve[0]["train_loss"]
    (best,) = [row for row in curve if row["is_best"]]
    assert (
        best == min(curve, key=lambda row: row["test_loss"])
        and best["test_loss"] < 0.69
    )


def test_backtest_hits_are_non_decreasing_in_k(results):
    metrics_at_k = sorted(results(training.model_backtest), key=lambda row: row["k"])
    hits = [row["hit_users"] for row in metrics_at_k]
    assert (
        len(metrics_at_k) == 10
        and hits == sorted(hits)
        and 0 < hits[-1] <= metrics_at_k[-1]["users"]
    )


def test_backtest_matches_brute_force_ranking(spark, tmp_path):
    tables = make_edge_case_tables()
    user = tables["user_data"][0][0]
    tables["post_text"].append((555, "liked, but without a vector", "sport"))
    tables["feed_data"].append((at(days=400), user, 555, "view", 1))
    data_dir = write_tables(tmp_path, tables)
    num_posts = len(tables["post_text"])
    raw = RawTables(spark, data_dir)
    train = (
        Views.matching(raw.feed, raw.users, ServingTables.build(raw).posts.drop("text"))
        .split()
        .train
    )
    pairs = create_df(
        spark,
        collect_sorted_rows(
            run_duckdb_query(
                data_dir, "SELECT user_id, post_id FROM user_data, post_text"
            )
        ),
        LIKES,
    )
    expected_sql = f"""
        WITH {WIDENED_SPLIT}, lists AS (
            SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 10) DESC, post_id) AS rank,
                   (user_id, post_id) IN (SELECT (user_id, post_id) FROM test WHERE target = 1) AS hit
            FROM scored SEMI JOIN test USING (user_id) ANTI JOIN (FROM train WHERE target = 1) USING (user_id, post_id)
        )
        SELECT k::INT AS k, (SELECT count(DISTINCT user_id) FROM test) AS users,
               count(DISTINCT user_id) FILTER (hit) AS hit_users, count(DISTINCT post_id) AS posts_listed
        FROM generate_series(1, {num_posts}) sizes(k) JOIN lists ON rank <= k GROUP BY k
    """
    scored = fit_like_model(train).score(train.with_log(pairs))
    actual = training.model_backtest(spark, data_dir, num_posts).drop("hit_rate")
    assert_same_rows(actual, run_duckdb_query(data_dir, expected_sql, scored=scored))
    assert collect_sorted_rows(actual)[-1][-1] == num_posts


def test_scores_do_not_depend_on_parallelism(medium_dir, tmp_path, pool):
    def score_in_subprocess(cores):
        # Parallelism is fixed when a Spark application starts, so each run needs a separate process.
        submit_args = f"--master local[{cores}] --conf spark.sql.shuffle.partitions={2 * cores} pyspark-shell"
        job_args = [
            "score_holdout",
            "--data-dir",
            medium_dir,
            "--save",
            str(tmp_path / str(cores)),
        ]
        env = os.environ | {
            "PYSPARK_SUBMIT_ARGS": submit_args,
            "PYTHONPATH": str(Path(__file__).parents[1]),
        }
        subprocess.run(
            [sys.executable, "-m", "feedrank", *job_args],
            env=env,
            cwd=tmp_path,
            check=True,
        )
        return pq.read_table(tmp_path / str(cores))

    assert_same_rows(*pool.map(score_in_subprocess, [1, 4]))


def test_saved_set_matches_raw_table_auc_and_trains_profile_model(
    spark, medium_dir, out_dir, results
):
    scored = pa.Table.from_pylist(results(training.train_from_saved_set))
    reports = [
        Warehouse(Folder(spark, out_dir)).read(f"{name}_metrics").first()
        for name in ("saved", "saved_profile")
    ]
    (expected,) = results(training.train_and_evaluate)
    assert scored.num_rows == expected["test_rows"] and reports[
        0
    ].roc_auc == pytest.approx(expected["roc_auc"])
    assert reports[1].roc_auc >= 0.62 and scored["score"] != scored["profile_score"]
    assert set(USER_STATISTICS).isdisjoint(
        ModelStore.within(Folder(spark, out_dir)).load("saved_profile").columns
    )


def test_scores_do_not_depend_on_test_labels_or_row_order(
    spark, odd_dir, tmp_path, pool
):
    tables = make_edge_case_tables()
    tables["feed_data"] = [
        (*row[:4], 1 - row[4]) if row[0] >= at(days=23) and row[4] is not None else row
        for row in reversed(tables["feed_data"])
    ]
    original, flipped = pool.map(
        lambda data_dir: training.score_holdout(spark, data_dir),
        [odd_dir, write_tables(tmp_path, tables)],
    )
    assert collect_sorted_rows(original) != collect_sorted_rows(flipped)
    assert_same_rows(original.drop("target"), flipped.drop("target"))
    assert all(0 <= row["score"] <= 1 for row in records(original))


def test_sample_size_downsamples_only_training_set(spark, odd_dir, odd_split):
    report = training.train_and_evaluate(
        spark, odd_dir, depth=2, trees=1, sample_size=200
    ).first()
    sampled = stratified_sample(
        odd_split.train.log.withColumn("action", lit("view")), 200
    )
    assert report.train_rows == sampled.count() < odd_split.train.log.count()
    assert report.test_rows == odd_split.test.log.count()


def test_reloaded_model_reproduces_holdout_scores(spark, odd_dir, odd_split):
    scores = collect_sorted_rows(training.reload_saved_model(spark, odd_dir))
    assert [row[:2] for row in scores] == collect_sorted_rows(
        odd_split.test.pairs().log
    )
    assert all(before == after for _, _, before, after in scores)


def test_weights_of_each_class_sum_to_majority_class_count(odd_split, trainer):
    log = odd_split.train.log
    weights = dict(
        collect_sorted_rows(trainer.examples().groupBy("label").sum("weight"))
    )
    assert weights == pytest.approx(
        dict.fromkeys([0, 1], log.where("target != 1").count())
    )


def test_model_store_keeps_versions_and_ignores_uncommitted_ones(
    small_models, odd_split, folder
):
    store, test = ModelStore(folder), odd_split.test
    first_version, second_version = (
        store.save(model, "likes") for model in small_models.values()
    )
    with fail_before_commit("likes"), pytest.raises(Stopped):
        store.save(small_models[2], "likes")
    assert (
        store.versions("likes") == [first_version, second_version]
        and len(list(Path(folder.path).iterdir())) == 3
    )
    assert (
        first_version.removeprefix("likes").isdigit()
        and len(first_version) == len("likes") + 12
    )

    assert store.load("likes").classifier.getNumTrees == 4
    model_with_reloaded_head = LikeModel(
        small_models[4].features, store.load(first_version).head
    )
    assert_same_rows(model_with_reloaded_head.score(test), small_models[2].score(test))
    with pytest.raises(ModelNotFoundError, match="'like'"):
        store.load("like")


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_logistic_scores_match_newtons_method(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = run_duckdb_query(data_dir, ORDERED_TRAINING_SET_SQL).to_pandas()
    is_train = np.arange(len(pdf)) < len(pdf) - len(pdf) // 5
    train_labels = (pdf.target == 1)[is_train]
    pdf["like_ratio"] = pdf.user_id.map(train_labels.groupby(pdf.user_id).mean())
    features = (
        pdf[["age", "length", *EMBEDDING_COLUMNS, "like_ratio"]]
        .fillna(0)
        .to_numpy(np.float64)
    )
    features = np.c_[
        np.ones(len(pdf)),
        (features - features[is_train].mean(0)) / features[is_train].std(0),
    ]

    x, y = features[is_train], train_labels.to_numpy()
    weight = np.where(y, 0.5 / y.sum(), 0.5 / (~y).sum())
    penalty = np.diag([0] + [0.01] * 13)
    coefficients = np.zeros(14)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (weight * (p - y)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * weight * p * (1 - p)) @ x + penalty, gradient
        )

    pdf["score"] = 1 / (1 + np.exp(-features @ coefficients))
    expected = pdf[~is_train].set_index(["user_id", "post_id"]).score.to_dict()
    scores = collect_sorted_rows(training.logistic_like_model(spark, data_dir))
    assert len(scores) == len(expected)
    assert {row[:2]: row[2] for row in scores} == pytest.approx(expected, abs=1e-7)


def test_training_handles_empty_test_split(spark, tmp_path):
    tables = make_edge_case_tables() | {
        "feed_data": [(at(i), 10 + i, 101, "view", 0) for i in range(4)]
    }
    data_dir = write_tables(tmp_path, tables)
    assert collect_sorted_rows(training.logistic_like_model(spark, data_dir)) == []
    assert collect_sorted_rows(
        training.tune_like_model(spark, data_dir, depths=(2,), tree_counts=(1, 2))
    ) == [
        (2, 1, 4, 0, None, True),
        (2, 2, 4, 0, None, False),
    ]
