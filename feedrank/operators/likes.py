"""Liked (user, post) pairs and attribution of likes to preceding views."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    lit,
    posexplode,
    struct,
    when,
)

from feedrank.functions.clock import time_bucket_start, seconds_between
from feedrank.functions.events import is_like, is_positive, is_view
from feedrank.operators.joins import lookup_join, materialized_lookup_join
from feedrank.operators.ordering import with_previous
from feedrank.sources.scratch import materialize

PAIR = ["user_id", "post_id"]
IMMEDIATE_LIKE_SECONDS = 60


def liked_pairs(feed: DataFrame, include_late: bool = False) -> DataFrame:
    """Return distinct (user, post) pairs with a positive view, plus those with any like if `include_late`."""
    return (
        feed.filter(is_positive() | is_like() if include_late else is_positive())
        .select(*PAIR)
        .distinct()
    )


def filter_likes_by_posts(likes: DataFrame, posts: DataFrame) -> DataFrame:
    """Keep only likes whose post exists in `posts`."""
    return materialized_lookup_join(
        likes, posts.select("post_id"), ["post_id"], "left_semi"
    )


def first_likes(feed: DataFrame) -> DataFrame:
    """Return liked pairs with `first_liked_at`, the timestamp of their earliest positive view."""
    return (
        feed.filter(is_positive())
        .groupBy(*PAIR)
        .agg(F.min("ts").alias("first_liked_at"))
    )


def find_late_likes(feed: DataFrame) -> DataFrame:
    """Find pairs with a like but no positive view, and count their views at or before the first like."""
    late_likes = materialize(
        feed.filter(is_like() | is_positive())
        .groupBy(*PAIR)
        .agg(
            F.min("ts").alias("first_like_at"),
            count("*").alias("like_rows"),
            bool_or(is_positive()).alias("at_once"),
        )
        .filter(~col("at_once"))
        .drop("at_once")
    )
    views = lookup_join(feed.filter(is_view()), late_likes, PAIR).filter(
        col("ts") <= col("first_like_at")
    )
    view_counts = views.groupBy(*PAIR).agg(count("*").alias("views_before"))
    return late_likes.join(view_counts, PAIR, "left").fillna(0, "views_before")


def match_likes_to_views(feed: DataFrame) -> DataFrame:
    """Match each distinct like to the pair's latest view at or before it, if there is one.

    This as-of join unions and sorts likes and views, then forward-fills the latest view. A pair with
    many of both therefore causes no join explosion and is not confined to one task.
    """
    likes = materialize(feed.filter(is_like()).select(*PAIR, "ts").distinct())
    like_keys = materialize(likes.select(*PAIR).distinct())
    views = lookup_join(feed.filter(is_view()), like_keys, PAIR, "left_semi").select(
        *PAIR, "ts", "target"
    )
    events = views.withColumn("is_like", lit(False)).unionByName(
        likes.withColumn("is_like", lit(True)), allowMissingColumns=True
    )
    # On timestamp ties, views sort before likes, and the view with the highest label is the last view.
    order = [*PAIR, "ts", "is_like", "target"]
    events = with_previous(
        events, order, when(~col("is_like"), struct(*views.columns)), "view"
    )
    is_same_pair = (col("view.user_id") == col("user_id")) & (
        col("view.post_id") == col("post_id")
    )
    view = when(is_same_pair, col("view"))
    return events.filter("is_like").select(
        *PAIR,
        col("ts").alias("liked_at"),
        view["ts"].alias("viewed_at"),
        seconds_between(view["ts"], col("ts")).alias("delay_seconds"),
        view["target"].alias("view_target"),
    )


def with_immediate_like_flag(
    views: DataFrame, likes: DataFrame, seconds: int = IMMEDIATE_LIKE_SECONDS
) -> DataFrame:
    """Set `liked_at_once` to 1 for views followed by a like of the same pair within `seconds`, otherwise 0.

    Time is bucketed into intervals of `seconds`. Only the last like in a view's bucket and the first in
    the next can affect its flag, so the range join becomes an equi-join with at most one match per view.
    """
    max_delay = lit(timedelta(seconds=seconds))
    buckets = array("own_slot", col("own_slot") - max_delay)
    is_same_bucket = col("slots_back") == 0
    candidates = (
        likes.withColumn("own_slot", time_bucket_start(seconds))
        .select(*PAIR, "ts", posexplode(buckets).alias("slots_back", "slot"))
        .groupBy(*PAIR, "slot")
        .agg(
            F.max(when(is_same_bucket, col("ts"))).alias("last_in_slot"),
            F.min(when(~is_same_bucket, col("ts"))).alias("first_in_next"),
        )
    )
    has_immediate_like = (col("last_in_slot") >= col("ts")) | (
        col("first_in_next") <= col("ts") + max_delay
    )
    joined = lookup_join(
        views.withColumn("slot", time_bucket_start(seconds)),
        candidates,
        [*PAIR, "slot"],
        "left",
    )
    label = when(has_immediate_like, 1).otherwise(0).alias("liked_at_once")
    return joined.select(*views.drop("liked_at_once").columns, label)
