"""Full-catalogue ranking with the like model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from feedrank.concurrency import run_in_parallel
from feedrank.ml.features import USER_INPUTS
from feedrank.ml.like_model import LikeModel, numeric_columns
from feedrank.ml.trees import TreeScorer, build_tree_scorer
from feedrank.operators.joins import lookup_join
from feedrank.operators.ranking import LIST_SIZE, rank_unliked_posts_by_group
from feedrank.operators.requests import (
    filter_answerable_requests,
    build_responses,
    max_list_size_per_user,
)
from feedrank.sources.scratch import materialize


@dataclass(frozen=True)
class Recommender:
    """Ranks pre-encoded posts for pre-encoded users with the model's trees, excluding already liked posts."""

    users: DataFrame
    posts: DataFrame
    likes: DataFrame
    scorer: TreeScorer

    @classmethod
    def prepare(
        cls, model: LikeModel, users: DataFrame, posts: DataFrame, likes: DataFrame
    ) -> Recommender:
        """Encode the serving tables, using the user statistics saved in the model to match training."""
        user_columns = [
            name for name in model.columns if name in numeric_columns(USER_INPUTS)
        ]
        post_columns = [name for name in model.columns if name not in user_columns]
        (users, posts), scorer = run_in_parallel(
            likes.sparkSession,
            lambda: model.features.encode(users, posts),
            lambda: build_tree_scorer(model, user_columns),
        )
        return cls(
            users.select("user_id", *user_columns),
            posts.select("post_id", *post_columns),
            likes,
            scorer,
        )

    def for_all_users(self, size: int = LIST_SIZE) -> DataFrame:
        """Return each user's top posts not yet liked, as `user_id`, `rank`, `post_id` and `score`."""
        return self._lists(self.users, self.likes, size)

    def for_requests(self, validated_requests: DataFrame) -> DataFrame:
        """Return recommendations for each valid request, with the `for_all_users` columns plus `request_id`.

        Posts are ranked once per user, and the ranking is shared by all of that user's requests.
        """
        requests = filter_answerable_requests(validated_requests, self.posts.count())
        requesting_users = materialize(
            self.users.join(max_list_size_per_user(requests), "user_id")
        )
        likes = lookup_join(
            self.likes, requesting_users.select("user_id"), ["user_id"], "left_semi"
        )
        return build_responses(
            requests, self._lists(requesting_users, likes, col("list_size"))
        )

    def _lists(
        self, users: DataFrame, likes: DataFrame, size: int | Column
    ) -> DataFrame:
        return rank_unliked_posts_by_group(
            users, self.posts, likes, self.scorer, self.scorer.user_kind(), size
        )
