"""Popularity-based recommendations: one global ranking, excluding the posts each user has already liked.

Each user's list is derived from the gaps between their liked posts in the ranking, so the cost scales
with the number of likes and recommendations rather than with users times posts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lag,
    least,
    lit,
    row_number,
    sequence,
    zeroifnull,
)

from feedrank.operators.joins import lookup_join, materialized_lookup_join
from feedrank.operators.ordering import with_position
from feedrank.operators.ranking import LIST_SIZE
from feedrank.sources.scratch import materialize


def with_liker_counts(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Add `likers`, the number of users who liked each post. `likes` must contain distinct (user, post) pairs."""
    liker_counts = likes.groupBy("post_id").agg(count("*").alias("likers"))
    return posts.join(liker_counts, "post_id", "left").fillna(0, "likers")


def most_liked(posts: DataFrame, likes: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """Return the top `size` posts by liker count with their `rank`, breaking ties by lowest id."""
    order = [desc("likers"), "post_id"]
    top_posts = with_liker_counts(posts, likes).orderBy(*order).limit(size)
    return top_posts.withColumn("rank", row_number().over(Window.orderBy(*order)))


def popular_lists(
    users: DataFrame, posts: DataFrame, likes: DataFrame, size: int = LIST_SIZE
) -> DataFrame:
    """Return `user_id`, `rank`, `post_id` and `likers` for the most popular posts each user has not liked."""
    likes = materialize(likes)
    ranking = with_position(
        with_liker_counts(posts.select("post_id"), likes),
        [desc("likers"), "post_id"],
        "place",
    )
    limits = users.select("user_id", lit(size).alias("list_size"))
    available = find_available_positions(
        limits, lookup_join(likes, ranking, ["post_id"]), ["user_id"], ranking.count()
    )
    joined = materialized_lookup_join(
        available.withColumn("place", col("place").cast("long")), ranking, ["place"]
    )
    return joined.select("user_id", "rank", "post_id", "likers")


def find_available_positions(
    limits: DataFrame, excluded: DataFrame, keys: Sequence[str], max_pos: int
) -> DataFrame:
    """For each key in `limits`, find the first `list_size` positions from 1 to `max_pos` not in `excluded`.

    Returns the keys, `rank` and `place`. A key's i-th excluded position p has p - i available positions before it,
    so each excluded position ends a known range of ranks. A sentinel at `max_pos + 1` ends the last range.
    """
    sentinels = limits.select(*keys, "list_size", lit(max_pos + 1).alias("place"))
    boundaries = excluded.select(*keys, "place").unionByName(
        sentinels, allowMissingColumns=True
    )
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy("place")
    excluded_before = row_number().over(ordered_window) - 1
    rank_ranges = boundaries.select(
        *keys,
        excluded_before.alias("taken_before"),
        (lag("place", 1, 0).over(ordered_window) - excluded_before + 1).alias("first"),
        least(
            col("place") - 1 - excluded_before,
            zeroifnull(F.max("list_size").over(key_window)),
        ).alias("last"),
    ).filter(col("first") <= col("last"))
    ranks = rank_ranges.withColumn(
        "rank", explode(sequence("first", "last").cast("array<int>"))
    )
    return ranks.select(
        *keys, "rank", (col("rank") + col("taken_before")).alias("place")
    )
