"""Point-in-time popularity recommendations for historical requests.

Each request uses the popularity ranking as of the start of its day, excluding posts the user liked
before the request time. Likes from earlier days are excluded once per user-day to build a shortlist.
Each request then excludes only same-day likes, which avoids joining all of an active user's
requests to their full like history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lead,
    lit,
    sequence,
    zeroifnull,
)

from feedrank.concurrency import parallel_map
from feedrank.functions.clock import calendar_date
from feedrank.functions.numbers import sum_columns
from feedrank.operators.joins import broadcast_if_small, lookup_join
from feedrank.operators.likes import filter_likes_by_posts
from feedrank.operators.ordering import with_position
from feedrank.operators.popularity import find_available_positions
from feedrank.sources.scratch import materialize

USER_DAY_KEYS = ["user_id", "day"]


def popular_as_of(
    requests: DataFrame, posts: DataFrame, first_likes: DataFrame
) -> DataFrame:
    """Return `request_id`, `rank`, `user_id`, `post_id` and `likers` for each request's top `list_size` posts."""
    catalogue_size = posts.count()
    requests = requests.withColumn("day", calendar_date("request_time"))
    likes = filter_likes_by_posts(first_likes, posts).withColumn(
        "day", calendar_date("first_liked_at")
    )
    requests, likes = parallel_map(posts.sparkSession, materialize, [requests, likes])
    daily_rankings = _rank_posts_by_day(
        _likers_by_day(requests.select("day").distinct(), posts, likes), catalogue_size
    )
    shortlists = materialize(
        _shortlists(requests, likes, broadcast_if_small(daily_rankings), catalogue_size)
    )

    same_day_likes = lookup_join(
        requests, shortlists.join(likes, [*USER_DAY_KEYS, "post_id"]), USER_DAY_KEYS
    )
    likes_before_request = same_day_likes.filter(
        col("first_liked_at") < col("request_time")
    )
    available_positions = find_available_positions(
        requests, likes_before_request, ["request_id", *USER_DAY_KEYS], catalogue_size
    )
    return available_positions.join(shortlists, [*USER_DAY_KEYS, "place"]).select(
        "request_id", "rank", "user_id", "post_id", "likers"
    )


def _shortlists(
    requests: DataFrame,
    likes: DataFrame,
    daily_rankings: DataFrame,
    catalogue_size: int,
) -> DataFrame:
    """Return `place`, `post_id` and `likers` per user-day for the top posts not liked before that day.

    The shortlist size is the user-day's maximum `list_size`, plus one extra post per same-day like.
    """
    user_days = requests.groupBy(*USER_DAY_KEYS).agg(
        F.max("list_size").alias("longest")
    )
    padded_size = (col("longest") + zeroifnull("count")).alias("list_size")
    shortlist_sizes = user_days.join(
        likes.groupBy(*USER_DAY_KEYS).count(), USER_DAY_KEYS, "left"
    ).select(*USER_DAY_KEYS, padded_size)
    prior_likes = user_days.join(likes.drop("day"), "user_id").filter(
        calendar_date("first_liked_at") < col("day")
    )
    available_positions = find_available_positions(
        shortlist_sizes,
        prior_likes.join(daily_rankings, ["day", "post_id"]),
        USER_DAY_KEYS,
        catalogue_size,
    )
    return available_positions.join(daily_rankings, ["day", "place"]).select(
        *USER_DAY_KEYS, col("rank").alias("place"), "post_id", "likers"
    )


def _rank_posts_by_day(liker_counts: DataFrame, catalogue_size: int) -> DataFrame:
    """Add each post's daily rank as `place`. Every day has the full catalogue, so a global row number suffices."""
    numbered = with_position(liker_counts, ["day", desc("likers"), "post_id"])
    return numbered.select(
        *liker_counts.columns,
        ((col("position") - 1) % catalogue_size + 1).alias("place")
    )


def _likers_by_day(
    request_days: DataFrame, posts: DataFrame, likes: DataFrame
) -> DataFrame:
    """Return `day`, `post_id` and `likers` for every post and request day, counting likes from earlier dates.

    Request days are numbered in order, and each like counts from the next request day onwards.
    A post's cumulative count is forward-filled between changes.
    """
    dates = request_days.withColumn("is_asked", lit(1)).unionByName(
        likes.select("day", lit(0).alias("is_asked"))
    )
    # With one row per date, the calendar is small enough for an unpartitioned window and a broadcast.
    calendar = dates.groupBy("day").agg(F.max("is_asked").alias("is_asked"))
    calendar = broadcast(
        calendar.withColumn("day_no", F.sum("is_asked").over(Window.orderBy("day")))
    )

    increments = likes.join(calendar, "day").select(
        "post_id", col("day_no") + 1, lit(1)
    )
    initial_counts = posts.select("post_id", lit(1), lit(0))
    changes = increments.union(initial_counts).toDF("post_id", "from_no", "gain")

    post_window = Window.partitionBy("post_id").orderBy("from_no")
    end_day_no = lead("from_no", default=request_days.count() + 1).over(post_window) - 1
    return (
        changes.groupBy("post_id", "from_no")
        .agg(*sum_columns("gain"))
        .withColumns({"likers": F.sum("gain").over(post_window), "to_no": end_day_no})
        .filter(col("from_no") <= col("to_no"))
        .withColumn("day_no", explode(sequence("from_no", "to_no")))
        .join(calendar.filter(col("is_asked") == 1), "day_no")
        .select("day", "post_id", "likers")
    )
