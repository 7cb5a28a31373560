"""Entry points that run each streaming job until all available raw data is processed.

Rerunning a job on the same `out_dir` processes only files that arrived since the last run. For a
long-running query, call `start` on the job's class instead.
"""

from pyspark.sql import DataFrame, SparkSession

from feedrank.ml.recommender import Recommender
from feedrank.ml.store import MODEL_NAME
from feedrank.plans.recommendations import current_likes, load_for_serving
from feedrank.sources.inputs import RawTables
from feedrank.sources.scratch import output_folder
from feedrank.streaming.ingest import LineIngestJob
from feedrank.streaming.labels import ViewLabellingJob
from feedrank.streaming.monitoring import ScoreMonitoringJob, TopicEngagementJob
from feedrank.streaming.requests import RequestServingJob
from feedrank.streaming.serving import LiveLikesJob, LiveUserStatisticsJob


def stream_ingest_feed_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV lines exactly once as they arrive, and return a per-file load report."""
    job = LineIngestJob(output_folder(spark, out_dir) / "live_ingest")
    return job.catch_up(RawTables(spark, data_dir).stream("feed_export"))


def stream_likes_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the liked pairs from the feed stream. Recommendations served from `out_dir` exclude these pairs."""
    job = LiveLikesJob.within(output_folder(spark, out_dir))
    return job.catch_up(RawTables(spark, data_dir).stream("feed_data"))


def stream_user_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each user's behaviour statistics from the feed stream."""
    job = LiveUserStatisticsJob(output_folder(spark, out_dir) / "live_user_statistics")
    return job.catch_up(RawTables(spark, data_dir).stream("feed_data"))


def stream_topic_engagement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate views, likes and like rate by topic and hour from the feed stream."""
    raw = RawTables(spark, data_dir)
    job = TopicEngagementJob(
        output_folder(spark, out_dir) / "live_topic_engagement", raw.posts
    )
    return job.catch_up(raw.stream("feed_data"))


def stream_label_views(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each view in the feed stream by whether a like followed within a minute."""
    job = ViewLabellingJob(output_folder(spark, out_dir) / "live_view_labels")
    return job.catch_up(RawTables(spark, data_dir).stream("feed_data"))


def stream_recommend_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = MODEL_NAME,
) -> DataFrame:
    """Serve each incoming request exactly once, using the saved model and serving tables."""
    raw = RawTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    model, tables = load_for_serving(raw, out, name)
    job = RequestServingJob(
        out / "live_responses",
        Recommender.prepare(model, *tables),
        lambda: current_likes(out),
    )
    return job.catch_up(raw.stream("rec_requests"))


def stream_score_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = MODEL_NAME,
) -> DataFrame:
    """Score incoming views with the saved model and track its daily classification performance."""
    raw = RawTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    model, tables = load_for_serving(raw, out, name)
    job = ScoreMonitoringJob(out / "live_scores", model, tables.users, tables.posts)
    return job.catch_up(raw.stream("feed_data"))
