"""Exact top-k posts per user for any scorer, without materializing the user-post cross join.

Users are hash-partitioned into shards and posts into blocks. Each shard is cogrouped with each
block to form a tile of bounded size. The scorer computes a score matrix for the tile, and only each
user's top-k entries are emitted as rows. No task holds a full table, so both inputs can scale.

When a scorer gives identical scores to all users in a group, only one representative per group is
scored. The cost then grows with users plus posts rather than with their product.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    desc,
    explode,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    try_add,
    xxhash64,
    zeroifnull,
)

from feedrank.functions.numbers import look_up
from feedrank.operators.joins import lookup_join
from feedrank.operators.likes import PAIR, filter_likes_by_posts
from feedrank.session import shuffle_partitions
from feedrank.sources.scratch import materialize

PairScorer = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]
"""Maps batches of users and posts to a matrix of finite scores, with a row per user and a column per post."""

LIST_SIZE = 10

_RANKED_SCHEMA = "user_id bigint, rank int, post_id bigint, score double, _size bigint"
_USERS_PER_MATRIX = 1024
_MIN_USERS_PER_SHARD = 512
_SPARE_POSTS_PER_BLOCK = 16


@dataclass(frozen=True)
class TileSize:
    """Target average number of users and posts per tile."""

    users: int = 32_768
    posts: int = 4_096


def rank_unliked_posts(
    users: DataFrame,
    posts: DataFrame,
    likes: DataFrame,
    scorer: PairScorer,
    size: int | Column = LIST_SIZE,
    segment: str | None = None,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Return `user_id`, `rank`, `post_id` and `score` for each user's top `size` posts, excluding `likes`.

    The scorer receives all columns of `users` and `posts`. Ties are broken by ascending `post_id`.
    `size` may be a column of `users`. If set, `segment` names a column of small non-negative numbers
    in both inputs, and users are scored only against posts in the same segment.
    """
    grid = _TileGrid.covering(users, posts, col(segment) if segment else lit(0), tile)
    ranked = grid.ranked(
        users.withColumn("_size", lit(size).cast("long")),
        posts,
        filter_likes_by_posts(likes, posts),
        scorer,
    )
    if grid.blocks > 1:
        ranked = _rerank(ranked).where(col("rank") <= col("_size"))
    return ranked.drop("_size")


def rank_unliked_posts_by_group(
    users: DataFrame,
    posts: DataFrame,
    likes: DataFrame,
    scorer: PairScorer,
    group_key: Column,
    size: int | Column = LIST_SIZE,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Compute `rank_unliked_posts` for a scorer that gives identical scores to users sharing a `group_key`.

    `group_key` must not be null. A catalogue spanning multiple blocks is ranked once per group, with
    enough extra candidates to make up for any user's liked posts.
    """
    if (catalogue_size := posts.count()) <= tile.posts:
        return rank_unliked_posts(users, posts, likes, scorer, size, tile=tile)
    likes = materialize(filter_likes_by_posts(likes, posts).select(*PAIR).distinct())
    users = materialize(
        users.join(
            likes.groupBy("user_id").agg(F.count("*").alias("_depth")),
            "user_id",
            "left",
        )
        .withColumns({"_kind": group_key, "_size": lit(size).cast("long")})
        .withColumn(
            "_depth", least(try_add("_size", zeroifnull("_depth")), lit(catalogue_size))
        )
        .where(col("_size") > 0)
    )
    max_depth_user = max_by(struct(*users.columns), "_depth").alias("user")
    representatives = materialize(
        users.groupBy("_kind").agg(max_depth_user).select("user.*")
    )
    group_rankings = materialize(
        _rank_group_candidates(representatives, posts, likes.limit(0), scorer, tile)
    )
    user_ranks = users.select(
        "user_id", "_size", "_kind", explode(sequence(lit(1), "_depth")).alias("rank")
    )
    candidates = lookup_join(user_ranks, group_rankings, ["_kind", "rank"]).join(
        likes, PAIR, "left_anti"
    )
    return (
        _rerank(candidates)
        .where(col("rank") <= col("_size"))
        .select("user_id", "rank", "post_id", "score")
    )


def stand_in_score(users: pd.DataFrame, posts: pd.DataFrame) -> np.ndarray:
    """Placeholder `PairScorer` for testing ranking without a model. Scores vary by user and include ties.

    The score is (age * 37 + length + (user_id + 1) * post_id) mod 1009, divided by 1009. The modulus
    is applied to each input first, so 64-bit ids cannot overflow.
    """
    modulus = 1009
    user_id, age = (
        users[name].fillna(0).to_numpy(np.int64)[:, None] % modulus
        for name in ("user_id", "age")
    )
    post_id, length = (
        posts[name].fillna(0).to_numpy(np.int64) % modulus
        for name in ("post_id", "length")
    )
    return (age * 37 + length + (user_id + 1) * post_id) % modulus / modulus


def _rerank(candidates: DataFrame) -> DataFrame:
    score_window = Window.partitionBy("user_id").orderBy(desc("score"), "post_id")
    return candidates.withColumn("rank", row_number().over(score_window))


def _rank_group_candidates(
    users: DataFrame,
    posts: DataFrame,
    likes: DataFrame,
    scorer: PairScorer,
    tile: TileSize,
) -> DataFrame:
    """Return `_kind`, `rank`, `post_id` and `score` for each group's top `_depth` posts, given one user per group.

    Posts are hash-partitioned, so the first pass takes only about twice the expected share from each block. If that
    limit may have dropped a top post, the user is ranked again with the full `_depth` from every block.
    """
    grid = _TileGrid.covering(users, posts, lit(0), tile)
    depth = col("_depth")

    def rank_for_users(user_subset: DataFrame, block_limit: Column) -> DataFrame:
        ranked = grid.ranked(
            user_subset.withColumn("_size", block_limit), posts, likes, scorer
        )
        merged = _rerank(ranked.withColumn("_ends_block", col("rank") == col("_size")))
        return merged.join(
            user_subset.select("user_id", "_kind", depth), "user_id"
        ).where(col("rank") <= depth)

    candidates = materialize(
        rank_for_users(
            users, least(depth, 2 * ceil(depth / grid.blocks) + _SPARE_POSTS_PER_BLOCK)
        )
    )
    retry_users = candidates.where(col("_ends_block") & (col("rank") < depth)).select(
        "user_id"
    )
    if not retry_users.isEmpty():
        reranked = rank_for_users(
            users.join(retry_users, "user_id", "left_semi"), depth
        )
        candidates = candidates.join(retry_users, "user_id", "left_anti").unionByName(
            reranked
        )
    return candidates.select("_kind", col("rank").cast("long"), "post_id", "score")


@dataclass(frozen=True)
class _TileGrid:
    """Partitioning scheme with one tile per (user shard, post block) pair in each segment."""

    segment: Column
    shards: dict[int, int]
    blocks: int

    @classmethod
    def covering(
        cls, users: DataFrame, posts: DataFrame, segment: Column, tile: TileSize
    ) -> _TileGrid:
        """Build a grid whose tiles fit the `tile` size, adding shards if cores would otherwise be idle."""
        user_counts = dict(users.groupBy(segment.alias("_segment")).count().collect())
        users_per_core = math.ceil(
            sum(user_counts.values())
            / users.sparkSession.sparkContext.defaultParallelism
        )
        users_per_shard = min(tile.users, max(users_per_core, _MIN_USERS_PER_SHARD))
        shard_counts = {
            segment_id: math.ceil(count / users_per_shard)
            for segment_id, count in user_counts.items()
        }
        num_blocks = math.ceil(posts.select("post_id").distinct().count() / tile.posts)
        return cls(segment, shard_counts, max(num_blocks, 1))

    def ranked(
        self, users: DataFrame, posts: DataFrame, likes: DataFrame, scorer: PairScorer
    ) -> DataFrame:
        """Return each user's top `_size` posts per block, ranked within the block."""
        tiles = self.user_tiles(users, likes).cogroup(self.post_tiles(posts))
        return tiles.applyInPandas(
            lambda users_pdf, posts_pdf: _rank_tile(users_pdf, posts_pdf, scorer),
            _RANKED_SCHEMA,
        )

    def user_tiles(self, users: DataFrame, likes: DataFrame) -> GroupedData:
        """Replicate users across blocks, attaching only that block's likes so the block size bounds the array."""
        block_likes = likes.groupBy("user_id", self._block().alias("_block")).agg(
            collect_set("post_id").alias("_liked")
        )
        user_blocks = users.withColumn(
            "_block", explode(sequence(lit(0), lit(self.blocks - 1)))
        )
        shard = pmod(xxhash64("user_id"), look_up(self.shards, self.segment))
        return self._by_tile(
            user_blocks.join(block_likes, ["user_id", "_block"], "left").withColumn(
                "_shard", shard
            )
        )

    def post_tiles(self, posts: DataFrame) -> GroupedData:
        """Replicate posts across user shards and group them by tile."""
        shard = explode(sequence(lit(0), look_up(self.shards, self.segment) - 1))
        return self._by_tile(
            posts.withColumn("_block", self._block()).withColumn("_shard", shard)
        )

    def _block(self) -> Column:
        return pmod(xxhash64("post_id"), self.blocks).cast("int")

    def _by_tile(self, df: DataFrame) -> GroupedData:
        """Group by tile id, assigning tiles to partitions round-robin; hashing so few keys would cause skew."""
        spark = df.sparkSession
        shard_offsets = dict(
            zip(self.shards, accumulate(self.shards.values(), initial=0))
        )
        tile_id = (
            look_up(shard_offsets, self.segment) + col("_shard")
        ) * self.blocks + col("_block")
        max_partitions = max(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        num_partitions = max(
            1, min(sum(self.shards.values()) * self.blocks, max_partitions)
        )
        # `toDF` assigns new expression ids, avoiding ambiguity when both sides derive from the same DataFrame.
        tiled = df.toDF(*df.columns).withColumn("_tile", tile_id.cast("int"))
        return tiled.repartitionById(num_partitions, "_tile").groupBy("_tile")


def _rank_tile(
    users: pd.DataFrame, posts: pd.DataFrame, scorer: PairScorer
) -> pd.DataFrame:
    users = users[users["_size"] > 0]
    if users.empty or posts.empty:
        return pd.DataFrame()
    posts = posts.sort_values("post_id", ignore_index=True)
    offsets = range(0, len(users), _USERS_PER_MATRIX)
    return pd.concat(
        _rank_matrix(users.iloc[offset : offset + _USERS_PER_MATRIX], posts, scorer)
        for offset in offsets
    )


def _rank_matrix(
    users: pd.DataFrame, posts: pd.DataFrame, scorer: PairScorer
) -> pd.DataFrame:
    scores = np.array(scorer(users, posts), dtype=np.float64)
    if scores.shape != (len(users), len(posts)) or not np.isfinite(scores).all():
        raise ValueError("A scorer must return one finite score per user and post")
    post_ids = posts["post_id"].to_numpy()
    list_sizes = users["_size"].to_numpy()
    scores[_liked_indices(users["_liked"], post_ids)] = -np.inf
    rows, columns = _top_k_indices(scores, np.minimum(list_sizes, len(posts)))
    return pd.DataFrame(
        {
            "user_id": users["user_id"].to_numpy()[rows],
            "rank": np.arange(len(rows)) - np.searchsorted(rows, rows) + 1,
            "post_id": post_ids[columns],
            "score": scores[rows, columns],
            "_size": list_sizes[rows],
        }
    )


def _liked_indices(
    liked_post_ids: pd.Series, post_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of liked posts, given a nullable array of post ids per row."""
    pairs = liked_post_ids.reset_index(drop=True).dropna().explode()
    columns = pd.Index(post_ids).get_indexer(pairs.to_numpy(np.int64))
    in_tile = columns >= 0
    return pairs.index.to_numpy()[in_tile], columns[in_tile]


def _top_k_indices(
    scores: np.ndarray, k_per_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top-k finite scores, highest first, breaking ties by lowest column index."""
    max_k = k_per_row.max()
    top_scores = np.sort(np.partition(scores, -max_k, axis=1)[:, -max_k:], axis=1)
    cutoff = top_scores[np.arange(len(scores)), -k_per_row][:, None]
    above_cutoff = scores > cutoff
    at_cutoff = (scores == cutoff) & np.isfinite(cutoff)
    max_ties = (k_per_row - above_cutoff.sum(axis=1))[:, None]
    rows, columns = np.nonzero(
        above_cutoff
        | (at_cutoff & (at_cutoff.cumsum(axis=1, dtype=np.int32) <= max_ties))
    )
    order = np.lexsort((columns, -scores[rows, columns], rows))
    return rows[order], columns[order]
