"""Exploratory data analysis reports on the log, users and posts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from feedrank.operators import activity, likes, posts, profiling, quantiles
from feedrank.operators.frames import union_with_label
from feedrank.operators.ordering import with_position
from feedrank.operators.splitting import LOG_ORDER
from feedrank.schemas import FEED, ONE_HOT_COLUMNS
from feedrank.sources.inputs import RawTables
from feedrank.sources.scratch import output_folder
from feedrank.sources.tables import save_csv


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, null and distinct counts for every column of the user, post and log tables."""
    raw = RawTables(spark, data_dir)
    profiles = {
        name: profiling.one_pass_profile(raw.read(name))
        for name in ("user_data", "post_text")
    }
    column_stats = union_with_label(
        profiles | {"feed_data": profiling.column_profile(raw.feed)}, "table_name"
    )
    return column_stats.withColumn(
        "table_null_count", F.sum("null_count").over(Window.partitionBy("table_name"))
    )


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log in one row: row count, time range, distinct users and posts, and class balance."""
    return profiling.log_summary(RawTables(spark, data_dir).feed)


def feed_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the earliest rows of the log. Each task keeps only the top N rows of its partition."""
    earliest_rows = RawTables(spark, data_dir).feed.orderBy(*LOG_ORDER).limit(rows)
    return earliest_rows.select(
        row_number().over(Window.orderBy(*LOG_ORDER)).alias("position"), "*"
    )


def sort_feed_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each log row a global row number in chronological order."""
    return with_position(RawTables(spark, data_dir).feed, LOG_ORDER).select(
        "position", *FEED.names
    )


def age_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Count users in equal-width age bins."""
    return profiling.histogram(
        RawTables(spark, data_dir).users, "age", bins
    ).withColumnRenamed("count", "users")


def profile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per value of each categorical profile column; city is excluded due to its high cardinality."""
    counts = profiling.value_counts(
        RawTables(spark, data_dir).users, ("country", *ONE_HOT_COLUMNS)
    )
    return counts.withColumnRenamed("count", "users")


def post_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text length statistics per topic, using the latest version of each post."""
    raw = RawTables(spark, data_dir)
    return posts.length_by_topic(raw.posts, raw.updates)


def daily_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's rows, labelled rows and positives on each day they were active."""
    return activity.daily_counts(RawTables(spark, data_dir).feed)


def weekend_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each user's daily actions separately over Saturdays, Sundays and weekdays."""
    return activity.weekend_averages(RawTables(spark, data_dir).feed)


def user_activity_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each user's daily activity, share of log rows and like share as CSV."""
    measures = activity.activity_measures(RawTables(spark, data_dir).feed)
    return save_csv(measures, output_folder(spark, out_dir) / "user_activity_csv")


def activity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for users' daily activity and share of log rows."""
    values = activity.activity_values(RawTables(spark, data_dir).feed)
    return quantiles.box_stats(values).withColumnRenamed("size", "users")


def drop_activity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log without the users whose daily activity is an outlier."""
    return activity.remove_outlier_users(RawTables(spark, data_dir).feed)


def join_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the log rows dropped by the joins to users, posts and vectors, grouped by reason."""
    raw = RawTables(spark, data_dir)
    return profiling.join_losses(raw.feed, raw.users, raw.posts, raw.vectors)


def engagement_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like rates per topic for each value of the low-cardinality profile columns."""
    raw = RawTables(spark, data_dir)
    user_topics = profiling.user_topic_counts(raw.feed, raw.users, raw.posts)
    return profiling.segment_engagement(user_topics, ONE_HOT_COLUMNS)


def late_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (user, post) pairs with a like event but no positive label, which the likes table omits."""
    return likes.find_late_likes(RawTables(spark, data_dir).feed)


def like_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each like to the latest view at or before it, with the delay and that view's label."""
    return likes.match_likes_to_views(RawTables(spark, data_dir).feed)
