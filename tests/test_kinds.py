"""Tests for ranking a large catalogue once per group of users with identical scores."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, pmod, xxhash64

from feedrank.ml.recommender import Recommender
from feedrank.ml.trees import Leaf, SplitCondition, TreeScorer
from feedrank.operators.ranking import TileSize, rank_unliked_posts_by_group
from feedrank.schemas import LIKES
from tests.support import create_df, collect_sorted_rows


def brute_force_recommendations(users, posts, likes, scorer):
    rows, liked_pairs = [], set(likes)
    for user_id, list_size, scores in zip(
        users["user_id"], users["size"], scorer(users, posts)
    ):
        ranked = sorted(zip(-scores, posts["post_id"]))
        top_posts = [
            (post_id, -score)
            for score, post_id in ranked
            if (user_id, post_id) not in liked_pairs
        ][:list_size]
        rows += [(user_id, rank, *post) for rank, post in enumerate(top_posts, 1)]
    return rows


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_users_with_same_split_outcomes_are_scored_once(request, session):
    spark = request.getfixturevalue(session)
    scored_pair_count = spark.sparkContext.accumulator(0)

    class CountingScorer(TreeScorer):
        def __call__(self, users, posts):
            scored_pair_count.add(len(users) * len(posts))
            return TreeScorer.__call__(self, users, posts)

    leaf_groups = {
        frozenset({SplitCondition("age", 40, is_older)}): [
            Leaf(
                tree, frozenset({SplitCondition("length", 10 * tree, is_older)}), 0.125
            )
            for tree in range(9)
        ]
        for is_older in (False, True)
    }
    users = pd.DataFrame({"user_id": range(80), "age": range(80), "size": 10})
    posts = pd.DataFrame({"post_id": range(9000), "length": np.arange(9000) % 97})
    likes = [
        (user_id, post_id)
        for user_id in range(0, 80, 7)
        for post_id in range(5 * user_id)
    ] * 2
    recommender = Recommender(
        *map(spark.createDataFrame, (users, posts)),
        create_df(spark, likes, LIKES),
        CountingScorer(leaf_groups)
    )
    assert sorted(
        collect_sorted_rows(recommender.for_all_users())
    ) == brute_force_recommendations(users, posts, likes, TreeScorer(leaf_groups))
    assert scored_pair_count.value == 2 * len(posts)


def test_rankings_are_complete_when_top_posts_are_in_one_block(spark):
    def scorer(users, posts):
        return (
            users["taste"].to_numpy()[:, None] == posts["block"].to_numpy()
        ) + posts["post_id"].to_numpy() % 3 / 4

    posts = spark.range(800).select(
        col("id").alias("post_id"), pmod(xxhash64("id"), 8).alias("block")
    )
    users = pd.DataFrame(
        {
            "user_id": range(7),
            "taste": [0, 0, 0, 1, 1, 9, 9],
            "size": [70, 3, 0, 5, 5000, 40, 1],
        }
    )
    likes = [
        (user_id, post_id)
        for user_id, count in ((1, 50), (3, 900), (6, 30))
        for post_id in range(count)
    ]
    users_df = spark.createDataFrame(users)
    tile = TileSize(posts=100)
    rankings = rank_unliked_posts_by_group(
        users_df,
        posts,
        create_df(spark, likes, LIKES),
        scorer,
        col("taste"),
        col("size"),
        tile,
    )
    assert sorted(collect_sorted_rows(rankings)) == brute_force_recommendations(
        users, posts.toPandas(), likes, scorer
    )
