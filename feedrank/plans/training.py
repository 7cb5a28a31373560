"""Train the like classifier on older rows and evaluate it on the most recent 20%."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnotnull,
    lit,
    raise_error,
    when,
)

from feedrank.concurrency import run_in_parallel
from feedrank.functions.events import is_labelled
from feedrank.ml import experiments
from feedrank.ml.features import MODEL_INPUTS, inputs_without
from feedrank.ml.like_model import (
    DEPTH,
    SEED,
    TREES,
    LikeModel,
    Trainer,
    boosted_trees,
    fit_like_model,
)
from feedrank.ml.logistic import fit_logistic
from feedrank.ml.recommender import Recommender
from feedrank.ml.store import MODEL_NAME, ModelStore
from feedrank.ml.trees import truncate_ensemble
from feedrank.operators import metrics
from feedrank.operators.backtest import hits_by_list_size
from feedrank.operators.frames import union_with_label
from feedrank.operators.likes import liked_pairs
from feedrank.operators.posts import with_embeddings
from feedrank.operators.ranking import LIST_SIZE
from feedrank.operators.training_rows import (
    Views,
    ViewSplit,
    post_inputs,
    join_users_and_posts,
)
from feedrank.plans.datasets import load_training_set
from feedrank.schemas import EMBEDDING_COLUMNS, POST_VECTORS, USER_STATISTICS
from feedrank.sources.folders import Folder
from feedrank.sources.inputs import RawTables
from feedrank.sources.scratch import materialize, output_folder
from feedrank.sources.tables import Table, save_table

RELOAD_TOLERANCE = 1e-9
ABLATIONS = {
    "all": (),
    "no_avg_actions": ("user_avg_actions_per_day",),
    "no_target_ratio": ("user_target_ratio",),
    "no_like_ratio": ("user_like_ratio",),
    "no_length": ("length",),
    "no_embeddings": EMBEDDING_COLUMNS,
}

_log = logging.getLogger(__name__)


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = MODEL_NAME,
    depth: int = DEPTH,
    trees: int = TREES,
    without: Sequence[str] = (),
    sample_size: int | None = None,
    newcomer_share: float = 0.0,
) -> DataFrame:
    """Train and save the like model, verify that its scores match after reloading, and return its metrics.

    `without` lists features to exclude. With `sample_size`, the trees are fitted on a stratified sample of about that
    many training rows, and the report counts the sample; feature computation and evaluation still use every row.
    `newcomer_share` is the fraction of examples whose user statistics are masked, which improves cold-start scores.
    """
    train, test, _ = _split(spark, data_dir)
    inputs = inputs_without(*without)
    trainer = Trainer.prepare(train, inputs, sample_size, newcomer_share)
    model = trainer.fit(boosted_trees(depth, trees), inputs)
    scored = _score_before_and_after_reload(
        model, output_folder(spark, out_dir), name, test
    )
    # If the scores match on every holdout row, the metrics match too.
    scores_match = F.abs(col("score") - col("reloaded_score")) <= RELOAD_TOLERANCE
    score = when(scores_match, col("score")).otherwise(
        raise_error("The saved model scores differently")
    )
    return _build_quality_report(scored.withColumn("score", score)).select(
        _train_rows(trainer),
        lit(trainer.class_rows.get(1, 0)).cast("long").alias("train_positives"),
        "test_rows",
        col("positives").alias("test_positives"),
        "roc_auc",
        "average_precision",
        "hit_rate",
    )


def fit_saved_set(
    spark: SparkSession,
    set_path: str,
    vectors_path: str | None = None,
    out_dir: str | None = None,
    name: str = MODEL_NAME,
    without: Sequence[str] = (),
) -> DataFrame:
    """Train the like model on the output of a `training_set_*` job, save it, and return its metrics.

    The raw log is not required. If the training set has no embeddings, they are read from Parquet at `vectors_path`.
    `without` lists features to exclude, for example `length` or `user_like_ratio`.
    """
    out = output_folder(spark, out_dir)
    train, test, _ = _load_and_split_training_set(Folder(spark, set_path), vectors_path)
    inputs = inputs_without(*without)
    model = _save_and_reload(
        Trainer.prepare(train, inputs).fit(boosted_trees(), inputs), out, name
    )
    return _save_report(model.score(test), out, name)


def train_from_saved_set(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = MODEL_NAME,
) -> DataFrame:
    """Train models with and without user statistics on the saved training set, and score its test split with both.

    If `out_dir` has no training set, one is first built from all labelled rows joined to their user and post.
    The model without statistics is saved as `<name>_profile`, and each model's metrics as the table `<model>_metrics`.
    """
    raw = RawTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    training_set = Table(out / "training_set")
    if not training_set.exists():
        training_set.replace(
            join_users_and_posts(
                raw.feed.filter(is_labelled()), raw.users, post_inputs(raw.posts)
            )
        )
    train, test, _ = _load_and_split_training_set(
        training_set.folder, raw.path("post_vectors")
    )
    variants = [
        (boosted_trees(), inputs)
        for inputs in (MODEL_INPUTS, inputs_without(*USER_STATISTICS))
    ]
    full, reduced = Trainer.prepare(train).fit_all(variants)
    full_model, profile_model = run_in_parallel(
        spark,
        lambda: _save_and_reload(full, out, name),
        lambda: _save_and_reload(
            LikeModel(reduced.features.without_statistics(), reduced.head),
            out,
            f"{name}_profile",
        ),
    )
    scored = materialize(
        profile_model.score(test.with_log(full_model.score(test)), "profile_score")
    )
    run_in_parallel(
        spark,
        lambda: _save_report(scored, out, name),
        lambda: _save_report(
            scored.withColumn("score", col("profile_score")), out, f"{name}_profile"
        ),
    )
    return scored


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the like probability for each holdout row."""
    train, test, _ = _split(spark, data_dir)
    return fit_like_model(train).score(test)


def reload_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = MODEL_NAME,
) -> DataFrame:
    """Save the like model under a versioned name, and score the holdout pairs before and after reloading it."""
    train, test, _ = _split(spark, data_dir)
    return _score_before_and_after_reload(
        fit_like_model(train), output_folder(spark, out_dir), name, test.pairs()
    )


def tune_like_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = MODEL_NAME,
    depths: tuple[int, ...] = (3, 6),
    tree_counts: tuple[int, ...] = (10, 30),
) -> DataFrame:
    """Run a grid search over depth and tree count, and save the best model as a new version.

    One fit per depth covers all tree counts, since a smaller boosted ensemble is a prefix of a larger one.
    """
    train, test, _ = _split(spark, data_dir)
    trainer = Trainer.prepare(train)
    variants = [
        (boosted_trees(depth, max(tree_counts)), MODEL_INPUTS) for depth in depths
    ]
    models = dict(zip(depths, trainer.fit_all(variants)))
    encoded = trainer.encoded(test.log)
    scored = {
        depth: experiments.scores_by_tree_count(model, encoded, tree_counts)
        for depth, model in models.items()
    }
    metrics_df = experiments.for_every(
        [{"depth": depth, "trees": trees} for depth in depths for trees in tree_counts],
        metrics.ranking_quality(union_with_label(scored, "depth"), ["depth", "trees"]),
    )
    is_best = experiments.is_first(desc_nulls_last("roc_auc"), "depth", "trees")
    grid = materialize(
        metrics_df.select(
            "depth",
            "trees",
            _train_rows(trainer),
            "test_rows",
            "roc_auc",
            is_best.alias("chosen"),
        )
    )
    best = grid.filter("chosen").first()
    ModelStore.within(output_folder(spark, out_dir)).save(
        truncate_ensemble(models[best.depth], best.trees), name
    )
    return grid


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the features once and compare boosted trees, a random forest and logistic regression."""
    classifiers = {
        "boosted_trees": boosted_trees(),
        "random_forest": RandomForestClassifier(
            numTrees=30, maxDepth=7, weightCol="weight", seed=SEED
        ),
        "logistic": LogisticRegression(maxIter=50, regParam=0.01, weightCol="weight"),
    }
    train, test, _ = _split(spark, data_dir)
    trainer = Trainer.prepare(train)
    models = dict(
        zip(
            classifiers,
            trainer.fit_all(
                [(estimator, MODEL_INPUTS) for estimator in classifiers.values()]
            ),
        )
    )
    report = _build_quality_report(
        experiments.scores_by_model(models, trainer.encoded(test.log), "model"), "model"
    )
    return experiments.for_every([{"model": name} for name in models], report).select(
        "model",
        _train_rows(trainer),
        "test_rows",
        "roc_auc",
        "average_precision",
        "hit_rate",
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the classifier without each optional feature, and report the drop in ROC-AUC."""
    train, test, _ = _split(spark, data_dir)
    trainer = Trainer.prepare(train)
    feature_sets = {
        variant: inputs_without(*excluded) for variant, excluded in ABLATIONS.items()
    }
    models = trainer.fit_all(
        [(boosted_trees(), inputs) for inputs in feature_sets.values()]
    )
    scored = experiments.scores_by_model(
        dict(zip(feature_sets, models)), trainer.encoded(test.log), "variant"
    )
    metrics_df = experiments.for_every(
        [
            {"variant": variant, "input_count": len(inputs)}
            for variant, inputs in feature_sets.items()
        ],
        metrics.ranking_quality(scored, ["variant"]),
    )
    baseline_auc = F.max(when(col("variant") == "all", col("roc_auc"))).over(
        Window.partitionBy()
    )
    auc_drop = (baseline_auc - col("roc_auc")).alias("auc_drop")
    return metrics_df.select("variant", "input_count", "test_rows", "roc_auc", auc_drop)


def boosting_curve(
    spark: SparkSession, data_dir: str, depth: int = DEPTH, trees: int = 30
) -> DataFrame:
    """Compute the training and holdout loss per boosting iteration, to help choose an early stopping point."""
    train, _, tagged = _split(spark, data_dir)
    trainer = Trainer.prepare(train)
    return experiments.loss_curve(
        trainer.fit(boosted_trees(depth, trees)), trainer.encoded(tagged.log)
    )


def logistic_like_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout pairs with the logistic baseline; return no rows if the training split lacks a class."""
    train, test, _ = _split(spark, data_dir)
    model = fit_logistic(train)
    if model is None:
        return test.pairs().log.withColumn("score", lit(0.0)).limit(0)
    return model.score(test.pairs())


def model_backtest(
    spark: SparkSession, data_dir: str, size: int = LIST_SIZE
) -> DataFrame:
    """Backtest the model's recommendations against users' subsequent likes, by list size.

    The hit rate in `train_and_evaluate` ranks only the posts that a user was shown. This job ranks
    the full catalogue, as serving does, and also counts likes of posts without an embedding.
    """
    raw = RawTables(spark, data_dir)
    catalogue = materialize(with_embeddings(post_inputs(raw.posts), raw.vectors))
    train, test, _ = Views.matching(raw.feed, raw.users, catalogue).split()
    test_users = test.users.join(test.log.select("user_id").distinct(), "user_id")
    recommender = Recommender.prepare(
        fit_like_model(train), test_users, test.posts, liked_pairs(train.log)
    )
    return hits_by_list_size(
        materialize(recommender.for_all_users(size)), test.log, size
    )


def load_labelled_views(raw: RawTables) -> Views:
    """Load the like model's training data: labelled rows with a matching user, post and embedding."""
    return Views.matching(raw.feed, raw.users, post_inputs(raw.posts, raw.vectors))


def _split(spark: SparkSession, data_dir: str) -> ViewSplit:
    return load_labelled_views(RawTables(spark, data_dir)).split()


def _load_and_split_training_set(folder: Folder, vectors_path: str | None) -> ViewSplit:
    vectors = (
        folder.spark.read.schema(POST_VECTORS).parquet(vectors_path)
        if vectors_path
        else None
    )
    return Views.narrowed(load_training_set(folder), vectors).split()


def _save_and_reload(model: LikeModel, out: Folder, name: str) -> LikeModel:
    """Save a model and return the reloaded copy."""
    store = ModelStore.within(out)
    return store.load(store.save(model, name))


def _save_report(scored: DataFrame, out: Folder, name: str) -> DataFrame:
    report = save_table(_build_quality_report(scored), out / f"{name}_metrics")
    _log.info("Model %s on its test rows: %s", name, report.first().asDict())
    return report


def _score_before_and_after_reload(
    model: LikeModel, out: Folder, name: str, views: Views
) -> DataFrame:
    """Save the model, and add `score` from the original and `reloaded_score` from the reloaded copy."""
    store = ModelStore.within(out)
    scored, reloaded_model = run_in_parallel(
        out.spark,
        lambda: materialize(model.score(views)),
        lambda: store.load(store.save(model, name)),
    )
    return reloaded_model.score(views.with_log(scored), "reloaded_score")


def _train_rows(trainer: Trainer) -> Column:
    return lit(sum(trainer.class_rows.values())).cast("long").alias("train_rows")


def _build_quality_report(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute evaluation metrics. Average precision is null for a single-class test set, where it is meaningless."""
    precision = when(isnotnull("roc_auc"), col("average_precision"))
    return metrics.quality_report(scored, group_cols).withColumn(
        "average_precision", precision
    )
