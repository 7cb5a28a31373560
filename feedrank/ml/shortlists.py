"""Approximate like-model recommendations that cut scoring cost with per-segment candidate generation.

Users on the same side of the trees' most important user-feature splits rank posts similarly and form a
segment. A few probe users per segment are scored against the full catalogue, and the rest of the segment
only against the probes' top-ranked posts. The scores themselves are always exact model scores.
"""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from feedrank.ml.recommender import Recommender
from feedrank.operators.ordering import top_n_per_group
from feedrank.operators.ranking import LIST_SIZE, rank_unliked_posts
from feedrank.sources.scratch import materialize


@dataclass(frozen=True)
class ShortlistLimits:
    """Limits on candidate generation. Higher values bring the results closer to the exact ranking.

    Users are split into up to 2 ** `segment_bits` segments. Each has up to `probes` probe users, and each
    probe retrieves `probe_depth` times the requested number of posts.
    """

    segment_bits: int = 8
    probes: int = 8
    probe_depth: int = 5


def recommend_from_shortlists(
    recommender: Recommender,
    size: int = LIST_SIZE,
    limits: ShortlistLimits = ShortlistLimits(),
) -> DataFrame:
    """Return `user_id`, `rank`, `post_id` and `score`, with as many rows per user as the exact ranking.

    Users with too few candidates after excluding their liked posts move to a fallback segment that
    contains the full catalogue.
    """
    posts = recommender.posts
    likes = recommender.likes
    scorer = recommender.scorer
    users = assign_user_segments(recommender, limits)
    shortlists = materialize(segment_shortlists(users, recommender, size, limits))

    liked_candidates = likes.join(users.select("user_id", "segment"), "user_id").join(
        shortlists, ["segment", "post_id"]
    )
    num_remaining = zeroifnull("listed") - zeroifnull("count")
    fallback_segment = lit(1 << limits.segment_bits)
    has_enough_candidates = num_remaining >= greatest(lit(size), col("listed") / 2)
    users = materialize(
        users.join(liked_candidates.groupBy("user_id").count(), "user_id", "left")
        # Safe to broadcast: the number of segments is bounded by `limits`.
        .join(
            broadcast(shortlists.groupBy("segment").agg(count("*").alias("listed"))),
            "segment",
            "left",
        )
        .withColumn(
            "segment",
            when(has_enough_candidates, col("segment")).otherwise(fallback_segment),
        )
        .select(*users.columns)
    )
    candidates = posts.join(shortlists, "post_id").unionByName(
        posts.withColumn("segment", fallback_segment)
    )
    return rank_unliked_posts(
        users, materialize(candidates), likes, scorer, size, segment="segment"
    )


def segment_shortlists(
    users: DataFrame, recommender: Recommender, size: int, limits: ShortlistLimits
) -> DataFrame:
    """Return the distinct (`segment`, `post_id`) pairs among the top posts of each segment's probe users."""
    probes = top_n_per_group(
        users, ["segment"], [xxhash64("user_id"), "user_id"], limits.probes
    )
    probes = materialize(probes.drop("rank"))
    empty_likes = recommender.likes.limit(0)
    rankings = rank_unliked_posts(
        probes,
        recommender.posts,
        empty_likes,
        recommender.scorer,
        size * limits.probe_depth,
    )
    return rankings.join(probes, "user_id").select("segment", "post_id").distinct()


def assign_user_segments(
    recommender: Recommender, limits: ShortlistLimits
) -> DataFrame:
    """Add a `segment` bitmask to the users, with one bit for each of the most important user-feature splits.

    Only leaves that also have post conditions can change a ranking, so only they count towards importance.
    """
    importance = Counter()
    for user_conditions, leaves in recommender.scorer.groups.items():
        weight = sum(abs(leaf.log_odds) for leaf in leaves if leaf.tests)
        importance.update(
            {
                (condition.column, condition.value): weight
                for condition in user_conditions
            }
        )
    top_splits = sorted(importance, key=lambda split: (-importance[split], split))[
        : limits.segment_bits
    ]
    flags = [
        (col(column) > threshold).cast("int") * (1 << bit)
        for bit, (column, threshold) in enumerate(top_splits)
    ]
    return recommender.users.withColumn("segment", sum(flags, lit(0)))
