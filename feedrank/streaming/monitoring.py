"""Monitor engagement and model quality on the event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when
from pyspark.sql.types import DecimalType

from feedrank.functions.clock import calendar_date, hour_start
from feedrank.functions.events import (
    is_labelled,
    is_like,
    is_positive,
    is_view,
    label_counts,
    like_rate,
)
from feedrank.functions.numbers import sum_columns
from feedrank.ml.like_model import LikeModel
from feedrank.operators.joins import lookup_join
from feedrank.operators.training_rows import join_users_and_posts
from feedrank.schemas import DATE, LONG, STRING, WALL_CLOCK, schema_of
from feedrank.sources.folders import Folder
from feedrank.sources.tables import MergeOnReadTable, Table
from feedrank.streaming.job import StreamJob

_HOURLY_COUNT_COLUMNS = ("view_rows", "like_rows", "labelled_rows", "positives")
_SCORE_SUM_COLUMNS = ("positive_sum", "negative_sum")
# Unlike doubles, decimals give the same sum regardless of batching or row order.
_SCORE_SUM_TYPE = DecimalType(38, 18)

HOURLY_TOPIC_SCHEMA = schema_of(
    hour_start=WALL_CLOCK, topic=STRING, **dict.fromkeys(_HOURLY_COUNT_COLUMNS, LONG)
)
DAILY_SCORES_SCHEMA = schema_of(
    event_date=DATE,
    scored_rows=LONG,
    positives=LONG,
    **dict.fromkeys(_SCORE_SUM_COLUMNS, _SCORE_SUM_TYPE)
)


class TopicEngagementJob(StreamJob):
    """Aggregates views, likes and like rate per topic and wall-clock hour. Events for unknown posts are dropped.

    This is a streaming aggregation. Its state grows with the time range covered, not with event volume.
    """

    def __init__(self, folder: Folder, posts: DataFrame):
        super().__init__(folder)
        self.topics = posts.select("post_id", "topic")
        self.hours = MergeOnReadTable(
            Table(folder / "topic_hours", HOURLY_TOPIC_SCHEMA), self._latest
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            lookup_join(stream, self.topics, ["post_id"])
            .groupBy(hour_start().alias("hour_start"), "topic")
            .agg(
                count_if(is_view()).alias("view_rows"),
                count_if(is_like()).alias("like_rows"),
                *label_counts()
            )
        )

    def write(self, batch: DataFrame, label: str) -> None:
        self.hours.upsert(batch, label)

    def result(self) -> DataFrame:
        return self.hours.read().withColumn("like_rate", like_rate())

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        """Return the latest counts per hour and topic. Counts never decrease, so the maximum is the latest."""
        return df.groupBy("hour_start", "topic").agg(
            *[F.max(name).alias(name) for name in _HOURLY_COUNT_COLUMNS]
        )


class ScoreMonitoringJob(StreamJob):
    """Tracks the model's daily mean score for liked and for unliked views of known users and posts.

    Each micro-batch is scored as a static DataFrame, so skewed user keys can be split across tasks.
    Its partial sums are then merged into the stored report.
    """

    def __init__(
        self, folder: Folder, model: LikeModel, users: DataFrame, posts: DataFrame
    ):
        super().__init__(folder)
        self.model = model
        self.users, self.posts = model.features.encode(users, posts)
        self.days = MergeOnReadTable(
            Table(folder / "daily_scores", DAILY_SCORES_SCHEMA), self._add_up
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_labelled()).drop("action")

    def write(self, batch: DataFrame, label: str) -> None:
        scored = self.model.score_encoded(
            join_users_and_posts(batch, self.users, self.posts)
        )
        score = col("score").cast(_SCORE_SUM_TYPE)
        view_metrics = scored.select(
            calendar_date().alias("event_date"),
            lit(1).alias("scored_rows"),
            is_positive().cast("int").alias("positives"),
            when(is_positive(), score).alias("positive_sum"),
            when(~is_positive(), score).alias("negative_sum"),
        )
        self.days.upsert(self._add_up(view_metrics), label)

    def result(self) -> DataFrame:
        negatives = col("scored_rows") - col("positives")
        return self.days.read().select(
            "event_date",
            "scored_rows",
            "positives",
            try_divide(col("positive_sum").cast("double"), "positives").alias(
                "positive_mean"
            ),
            try_divide(col("negative_sum").cast("double"), negatives).alias(
                "negative_mean"
            ),
        )

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("event_date").agg(
            *sum_columns("scored_rows", "positives", *_SCORE_SUM_COLUMNS)
        )
