"""Latent factor recommendations trained only on likes."""

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from feedrank.ml.like_model import SEED
from feedrank.operators.ordering import with_position
from feedrank.operators.ranking import LIST_SIZE, rank_unliked_posts
from feedrank.operators.training_rows import join_users_and_posts
from feedrank.sources.scratch import materialize

BLOCKS = 16


def latent_factor_lists(
    likes: DataFrame, top_k: int = LIST_SIZE, rank: int = 8, blocks: int = BLOCKS
) -> DataFrame:
    """Recommend the top posts for each user in `likes`, from those liked by others but not yet by that user."""
    likes = materialize(likes)
    users, posts = learn_factors(likes, rank, blocks)
    return rank_unliked_posts(users, posts, likes, inner_product, top_k)


def learn_factors(
    likes: DataFrame, rank: int, blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Fit user and post `factors` with implicit-feedback alternating least squares (Hu et al., 2008).

    Users and posts are each split into `blocks` partitions, which sets the number of tasks per step.
    """
    if likes.isEmpty():
        empty_df = likes.withColumn("factors", array().cast("array<float>"))
        return empty_df.drop("post_id"), empty_df.drop("user_id")

    # ALS requires 32-bit IDs, so map the 64-bit IDs to contiguous indices first.
    users = with_position(likes.select("user_id").distinct(), ["user_id"], "user")
    posts = with_position(likes.select("post_id").distinct(), ["post_id"], "item")
    als = ALS(
        rank=rank, implicitPrefs=True, alpha=4.0, regParam=0.5, maxIter=8, seed=SEED
    )
    ratings = join_users_and_posts(likes, users, posts).withColumn("rating", lit(1.0))
    model = als.setNumBlocks(blocks).fit(ratings)

    def restore_ids(factors: DataFrame, id_mapping: DataFrame) -> DataFrame:
        index_col = id_mapping.columns[1]
        return materialize(
            id_mapping.join(factors.toDF(index_col, "factors"), index_col).drop(
                index_col
            )
        )

    return restore_ids(model.userFactors, users), restore_ids(model.itemFactors, posts)


def inner_product(users: pd.DataFrame, posts: pd.DataFrame) -> np.ndarray:
    """Score each user-post pair by the inner product of their `factors`. Implements `PairScorer`."""
    user_factors, post_factors = (
        np.stack(pdf["factors"].to_list(), dtype=np.float64) for pdf in (users, posts)
    )
    return user_factors @ post_factors.T
