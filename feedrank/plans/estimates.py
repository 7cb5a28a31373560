"""Cheaper, approximate versions of the exact reports, each with a known error bound."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedrank.functions.events import is_labelled
from feedrank.operators import sketches
from feedrank.operators.activity import activity_values
from feedrank.operators.frames import union_with_label
from feedrank.operators.splitting import TEST_SHARE
from feedrank.operators.words import current_words
from feedrank.plans.evaluation import baseline_scores
from feedrank.sources.inputs import RawTables
from feedrank.sources.scratch import output_folder
from feedrank.sources.tables import save_table


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every column in the log and user tables, in one pass per table."""
    raw = RawTables(spark, data_dir)
    table_names = ("feed_data", "user_data")
    return union_with_label(
        {name: sketches.distinct_estimates(raw.read(name)) for name in table_names},
        "table_name",
    )


def approx_activity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of user activity without a global sort."""
    estimates = sketches.percentile_estimates(
        activity_values(RawTables(spark, data_dir).feed), (25, 50, 75, 99)
    )
    return estimates.select("measure", "pct", col("size").alias("users"), "estimate")


def approx_time_cutoff(
    spark: SparkSession, data_dir: str, test_share: float = TEST_SHARE
) -> DataFrame:
    """Estimate the cutoff timestamp that holds out the latest `test_share` of the labelled rows."""
    return sketches.time_cutoff(
        RawTables(spark, data_dir).feed.filter(is_labelled()), test_share
    )


def approx_model_report(
    spark: SparkSession,
    data_dir: str,
    auc_error: float = 0.002,
    precision_error: float = 0.005,
) -> DataFrame:
    """Estimate the baseline's ROC-AUC and average precision from binned scores."""
    return sketches.estimate_ranking_quality(
        baseline_scores(RawTables(spark, data_dir)), auc_error, precision_error
    )


def approx_post_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save weekly sketches of each post's viewers and likers, and merge them to estimate its reach."""
    weekly_sketches = sketches.weekly_reach(RawTables(spark, data_dir).feed)
    return sketches.merge_weekly_reach(
        save_table(weekly_sketches, output_folder(spark, out_dir) / "weekly_reach")
    )


def approx_popular_words(
    spark: SparkSession, data_dir: str, support: float = 0.01, error: float = 0.004
) -> DataFrame:
    """Find words in the opening sentences of at least a `support` fraction of posts, ignoring the long tail."""
    raw = RawTables(spark, data_dir)
    return sketches.frequent_words(
        current_words(raw.posts, raw.updates), support, error
    )
