"""Evaluate the like-rate baseline and popularity-based recommendations on held-out data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedrank.operators import baseline, metrics
from feedrank.operators.activity import compute_statistic_skew
from feedrank.operators.backtest import hits_by_list_size
from feedrank.operators.joins import lookup_join
from feedrank.operators.likes import liked_pairs
from feedrank.operators.popularity import popular_lists
from feedrank.operators.ranking import LIST_SIZE
from feedrank.operators.splitting import split_labelled
from feedrank.sources.inputs import RawTables
from feedrank.sources.scratch import materialize


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's exact ROC-AUC, average precision and hit rate@5."""
    return metrics.quality_report(baseline_scores(RawTables(spark, data_dir)))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's full ROC and precision-recall curves."""
    return metrics.curve_points(baseline_scores(RawTables(spark, data_dir)))


def top_five_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five highest-scoring test rows, which are used to compute the hit rate."""
    top_rows = metrics.best_rows(baseline_scores(RawTables(spark, data_dir)))
    return top_rows.select("user_id", "rank", "ts", "post_id", "target", "score", "hit")


def metrics_by_exp_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline metrics per experiment group; unknown users are assigned to the null group."""
    raw = RawTables(spark, data_dir)
    split = split_labelled(raw.feed)
    user_groups = raw.users.select("user_id", "exp_group")
    scored = lookup_join(
        baseline.score_test_rows(split),
        user_groups,
        ["user_id"],
        "left",
        probe=split.test,
    )
    return metrics.quality_report(scored, ["exp_group"]).drop("test_users")


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test row counts and ROC-AUC by whether the user and post were seen in the training set."""
    seen_columns = ["user_seen", "post_seen"]
    report = metrics.quality_report(
        baseline_scores(RawTables(spark, data_dir)), seen_columns
    )
    return report.select(
        *seen_columns,
        "test_rows",
        col("test_users").alias("users"),
        "positives",
        "roc_auc"
    )


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline on each week, fitting on an expanding window of all prior weeks."""
    weekly_metrics = metrics.quality_report(
        baseline.score_weeks(RawTables(spark, data_dir).feed), ["week_start"]
    )
    prior_weeks_window = Window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    train_rows = F.sum("test_rows").over(prior_weeks_window).alias("train_rows")
    return weekly_metrics.select(
        "week_start", train_rows, "test_rows", "roc_auc", "hit_rate"
    ).dropna(subset="train_rows")


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew between user statistics computed on the training set and on the full log."""
    feed = RawTables(spark, data_dir).feed
    return compute_statistic_skew(split_labelled(feed).train, feed)


def recommendation_backtest(
    spark: SparkSession, data_dir: str, size: int = LIST_SIZE
) -> DataFrame:
    """Evaluate popularity-based recommendations from the training set against test set likes, by list size."""
    raw = RawTables(spark, data_dir)
    split = split_labelled(raw.feed)
    recommendations = popular_lists(
        split.test.select("user_id").distinct(),
        raw.posts,
        liked_pairs(split.train),
        size,
    )
    return hits_by_list_size(materialize(recommendations), split.test, size)


def baseline_scores(raw: RawTables) -> DataFrame:
    """Score the latest 20% of the labelled rows using like rates from the remaining rows."""
    return baseline.score_test_rows(split_labelled(raw.feed))
