"""Streaming jobs that incrementally update likes and user statistics from the event log.

Both tables grow with the number of users, so neither is held as streaming state. Each micro-batch is
reduced to a partial aggregate that can be merged in any order, and the stored table is the only state.
"""

from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedrank.concurrency import parallel_map
from feedrank.functions.clock import date_literal
from feedrank.functions.events import is_positive
from feedrank.operators import activity
from feedrank.operators.likes import PAIR, first_likes
from feedrank.schemas import (
    DATE,
    DOUBLE,
    LIKES,
    LONG,
    USER_STATISTICS,
    WALL_CLOCK,
    schema_of,
)
from feedrank.sources.folders import Folder
from feedrank.sources.scratch import materialize
from feedrank.sources.tables import MergeOnReadTable, Table
from feedrank.streaming.job import StreamJob

FIRST_LIKES_SCHEMA = schema_of(LIKES, first_liked_at=WALL_CLOCK)
LIVE_STATISTICS_SCHEMA = schema_of(
    user_id=LONG,
    labelled_rows=LONG,
    active_days=LONG,
    **dict.fromkeys(USER_STATISTICS, DOUBLE)
)
USER_SNAPSHOTS_SCHEMA = schema_of(
    month_start=DATE, user_id=LONG, **dict.fromkeys(USER_STATISTICS, DOUBLE)
)


class LiveLikesJob(StreamJob):
    """Maintains the liked (user, post) pairs, each with the timestamp of its earliest positive view."""

    caches_batches = False

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.likes = MergeOnReadTable(
            Table(folder / "likes", FIRST_LIKES_SCHEMA), self._earliest
        )

    @classmethod
    def within(cls, output_folder: Folder) -> Self:
        """Create the job at its standard location under the shared `output_folder`."""
        return cls(output_folder / "live_likes")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_positive()).drop("action")

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.likes.upsert(first_likes(batch_df), label)

    def result(self) -> DataFrame:
        return self.likes.read()

    @staticmethod
    def _earliest(likes_df: DataFrame) -> DataFrame:
        return likes_df.groupBy(*PAIR).agg(
            F.min("first_liked_at").alias("first_liked_at")
        )


class _MonthlyUserCountsJob(StreamJob):
    """Base job that maintains counts per user and month, so statistics can be computed without rereading the log."""

    caches_batches = False

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.months = MergeOnReadTable(
            Table(folder / "user_months", activity.USER_MONTHS), activity.merge_months
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("ts", "user_id", "target")


class LiveUserStatisticsJob(_MonthlyUserCountsJob):
    """Maintains per-user behaviour statistics.

    Any new row changes every user's share, so each batch overwrites the table.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.statistics = Table(folder / "statistics", LIVE_STATISTICS_SCHEMA)

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.months.upsert(activity.monthly_counts(batch_df), label)
        self.statistics.replace(
            activity.aggregate_monthly_statistics(self.months.read()), label
        )

    def result(self) -> DataFrame:
        return self.statistics.read()


class MonthlySnapshotsJob(_MonthlyUserCountsJob):
    """Maintains month-end snapshots of user statistics, with one table for each month that has data.

    Each batch overwrites the snapshots from its earliest month onwards, so late-arriving rows are always included.
    """

    def write(self, batch_df: DataFrame, label: str) -> None:
        updates_df = materialize(activity.monthly_counts(batch_df))
        self.months.upsert(updates_df, label)
        counts_df = materialize(self.months.read(), "month_start")
        affected_df = counts_df.filter(
            col("month_start") >= updates_df.agg(F.min("month_start")).scalar()
        )

        def overwrite_snapshot(month: date) -> None:
            stats_df = activity.aggregate_monthly_statistics(
                counts_df.filter(col("month_start") <= date_literal(month))
            )
            self._snapshot(month.isoformat()).replace(
                stats_df.withColumn("month_start", date_literal(month)), label
            )

        parallel_map(
            self.folder.spark,
            overwrite_snapshot,
            [row[0] for row in affected_df.select("month_start").distinct().collect()],
        )

    def result(self) -> DataFrame:
        paths = [
            path
            for month in (self.folder / "user_snapshots").names()
            for path in self._snapshot(month).paths()
        ]
        return self.folder.spark.read.load(paths, "parquet", USER_SNAPSHOTS_SCHEMA)

    def _snapshot(self, month: str) -> Table:
        return Table(self.folder / "user_snapshots" / month, USER_SNAPSHOTS_SCHEMA)
