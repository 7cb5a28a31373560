"""Incremental updates to stored tables, avoiding full rebuilds.

Each batch is a single atomic write tagged with a batch ID. Rerunning a job on the same `out_dir` skips
committed batches and resumes from the first uncommitted one.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, when, xxhash64

from feedrank.functions.clock import date_literal, week_start
from feedrank.functions.events import is_positive
from feedrank.operators.likes import PAIR
from feedrank.operators.posts import get_latest_versions, with_length
from feedrank.schemas import DATE, LIKES, LONG, POST_FEATURES, WALL_CLOCK, schema_of
from feedrank.sources.folders import Folder
from feedrank.sources.inputs import RawTables
from feedrank.sources.scratch import materialize, output_folder
from feedrank.sources.tables import Table
from feedrank.streaming.serving import MonthlySnapshotsJob

MERGED_LIKES = schema_of(LIKES, week_start=DATE)
VERSIONED_POSTS = schema_of(POST_FEATURES, update_id=LONG, updated_at=WALL_CLOCK)


def merged_likes(out: Folder) -> Table:
    """Return the likes table that `merge_likes_batches` maintains in `out`."""
    return Table(out / "merged_likes", MERGED_LIKES)


def merge_likes_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge weekly batches of liked pairs into the stored likes table and return row counts per week.

    The batch ID combines the week and a content hash, so a week with new likes is merged again.
    """
    feed_df = RawTables(spark, data_dir).feed
    likes_table = merged_likes(output_folder(spark, out_dir))
    # Partition the pairs by week in one pass so that no merge has to scan the feed. A week's
    # non-positive rows collapse to one null pair, which keeps weeks without likes in the report.
    pair_cols = [when(is_positive(), col(name)).alias(name) for name in PAIR]
    batches_df = materialize(
        feed_df.select(*pair_cols, week_start().alias("week_start")).distinct(),
        "week_start",
    )
    weeks_df = batches_df.groupBy("week_start").agg(
        count("user_id").alias("offered"),
        F.hex(bit_xor(xxhash64(*PAIR))).alias("content"),
    )
    for week in sorted(weeks_df.collect()):
        batch_df = batches_df.filter(
            col("week_start") == date_literal(week.week_start)
        ).dropna()
        likes_table.append(
            batch_df.join(likes_table.read(), PAIR, "left_anti"),
            f"{week.week_start}.{week.content}",
        )

    insert_counts_df = (
        likes_table.read().groupBy("week_start").agg(count("*").alias("inserted"))
    )
    return (
        weeks_df.drop("content")
        .join(insert_counts_df, "week_start", "left")
        .fillna(0)
        .withColumn("table_rows", F.sum("inserted").over(Window.orderBy("week_start")))
    )


def refresh_user_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: str | None = None,
) -> DataFrame:
    """Update the stored counts from new feed files and return all monthly snapshots.

    Each file is read once, so new rows must arrive in new files. Late-arriving rows update the snapshots from
    their month onwards. If `today` (yyyy-MM-dd) is given, the incomplete month is excluded from the result.
    """
    job = MonthlySnapshotsJob(output_folder(spark, out_dir) / "monthly_statistics")
    snapshots_df = job.catch_up(RawTables(spark, data_dir).stream("feed_data"))
    if today is None:
        return snapshots_df
    return snapshots_df.filter(
        col("month_start") < date_literal(date.fromisoformat(today).replace(day=1))
    )


def upsert_post_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and edited posts into the stored post table, seeding it from the catalogue on the first run."""
    raw = RawTables(spark, data_dir)
    table = Table(output_folder(spark, out_dir) / "current_posts", VERSIONED_POSTS)
    existing_df = table.read() if table.exists() else with_length(raw.posts)
    table.replace(get_latest_versions(existing_df, with_length(raw.updates)))
    return table.read()
