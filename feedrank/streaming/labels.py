"""Label views in the event stream."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sequence

from feedrank.functions.clock import calendar_date
from feedrank.functions.events import is_like, is_view
from feedrank.operators.joins import lookup_join
from feedrank.operators.likes import IMMEDIATE_LIKE_SECONDS, with_immediate_like_flag
from feedrank.schemas import DATE, INT, LONG, WALL_CLOCK, schema_of
from feedrank.sources.folders import Folder
from feedrank.sources.tables import MergeOnReadTable, Table
from feedrank.streaming.job import StreamJob

EVENT_SCHEMA = schema_of(ts=WALL_CLOCK, user_id=LONG, post_id=LONG)
LABELLED_VIEWS_SCHEMA = schema_of(EVENT_SCHEMA, target=INT, liked_at_once=INT)


class DatePartitionedTable(Table):
    """A table whose writes are partitioned by `event_date` to allow partition pruning on read."""

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        partitions = {f"day={day.isoformat()}" for day in dates}
        parts = (Folder(self.folder.spark, path) for path in self.paths())
        return self._read(
            [
                (part / name).path
                for part in parts
                for name in partitions.intersection(part.names())
            ]
        )

    def _write(self, df: DataFrame, path: str) -> None:
        df.withColumn("day", col("event_date")).hint("rebalance", "day").write.parquet(
            path, partitionBy="day"
        )

    def _read(self, paths: list[str]) -> DataFrame:
        return self.folder.spark.read.load(
            paths, "parquet", self.schema, recursiveFileLookup=True
        )


class ViewLabellingJob(StreamJob):
    """Labels each view by whether a like followed within `seconds`, regardless of arrival order.

    A stream-stream outer join would need a watermark to emit unmatched views, and would then drop
    late likes. Instead, each view is written immediately with a label based on the likes seen so far,
    and a late-arriving like writes a correction. To bound the files read per batch, only date partitions
    within the join window are scanned, and each table is compacted once it reaches `max_parts` parts.
    """

    def __init__(
        self, folder: Folder, seconds: int = IMMEDIATE_LIKE_SECONDS, max_parts: int = 32
    ):
        super().__init__(folder)
        self.seconds = seconds
        likes = DatePartitionedTable(
            folder / "likes", schema_of(EVENT_SCHEMA, event_date=DATE)
        )
        views = DatePartitionedTable(
            folder / "labelled_views", schema_of(LABELLED_VIEWS_SCHEMA, event_date=DATE)
        )
        self.likes, self.views = (
            MergeOnReadTable(table, lambda df: df, max_parts)
            for table in (likes, views)
        )
        self.corrections = MergeOnReadTable(
            Table(folder / "corrections", EVENT_SCHEMA), DataFrame.distinct, max_parts
        )

    def write(self, batch: DataFrame, label: str) -> None:
        batch = batch.withColumn("event_date", calendar_date())
        new_likes = batch.filter(is_like()).drop("action", "target")
        new_views = batch.filter(is_view()).drop("action")
        self.likes.upsert(new_likes, label)
        if self.views.table.exists():
            unliked = self.near(self.views.table, new_likes).filter(
                col("liked_at_once") == 0
            )
            corrected = with_immediate_like_flag(
                unliked, new_likes, self.seconds
            ).filter(col("liked_at_once") == 1)
            self.corrections.upsert(
                corrected.select(*EVENT_SCHEMA.names).distinct(), label
            )
        self.views.upsert(
            with_immediate_like_flag(
                new_views, self.near(self.likes.table, new_views), self.seconds
            ),
            label,
        )

    def result(self) -> DataFrame:
        corrections = self.corrections.read().withColumn("corrected", lit(1))
        views = lookup_join(self.views.read(), corrections, EVENT_SCHEMA.names, "left")
        corrected_label = coalesce("corrected", "liked_at_once")
        return views.withColumn("liked_at_once", corrected_label).select(
            *LABELLED_VIEWS_SCHEMA.names
        )

    def near(self, table: DatePartitionedTable, events: DataFrame) -> DataFrame:
        """Read the date partitions of `table` that fall within `self.seconds` of any row in `events`."""
        interval = lit(timedelta(seconds=self.seconds))
        start_date = (col("ts") - interval).cast("date")
        end_date = (col("ts") + interval).cast("date")
        dates = (
            events.select(explode(sequence(start_date, end_date))).distinct().collect()
        )
        return table.read_dates(day for (day,) in dates)
