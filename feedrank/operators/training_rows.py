"""Join log rows with user and post attributes. Rows for deleted users or posts are dropped."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, monotonically_increasing_id

from feedrank.functions.events import is_labelled, label_counts
from feedrank.operators.activity import user_counts
from feedrank.operators.joins import (
    is_broadcastable,
    lookup_joins,
    deduplicate_by_key,
    with_match_flag,
)
from feedrank.operators.posts import with_embeddings, with_length
from feedrank.operators.splitting import LABELLED_ORDER, split_labelled
from feedrank.schemas import EMBEDDING_COLUMNS, USERS, SchemaError
from feedrank.sources.scratch import materialize


def join_users_and_posts(
    feed: DataFrame, users: DataFrame, posts: DataFrame
) -> DataFrame:
    """Append user columns, then post columns, to the log. Post columns come last as they may include text."""
    columns = [
        *feed.columns,
        *users.drop("user_id").columns,
        *posts.drop("post_id").columns,
    ]
    return lookup_joins(feed, {"user_id": users, "post_id": posts}).select(*columns)


def post_inputs(posts: DataFrame, vectors: DataFrame | None = None) -> DataFrame:
    """Return each post's topic and text length. The text is dropped so it is never joined onto log rows.

    If `vectors` is given, embeddings are added with an inner join. Posts without a row in `vectors`
    are dropped, but null or short vectors are allowed.
    """
    inputs = with_length(posts).drop("text")
    return (
        inputs
        if vectors is None
        else materialize(with_embeddings(inputs, vectors, "inner"))
    )


@dataclass(frozen=True)
class Views:
    """A narrow fact table of labelled log rows with its user and post dimension tables.

    Every model input is a user or post attribute, so features are fitted and applied on the
    dimension tables, which are joined to the much larger log only in the last step.
    """

    log: DataFrame
    users: DataFrame
    posts: DataFrame

    @classmethod
    def matching(cls, feed: DataFrame, users: DataFrame, posts: DataFrame) -> Views:
        """Build views from the labelled rows of `feed` that match both a user and a post."""
        log = with_match_flag(feed.filter(is_labelled()), users, "user_id", "has_user")
        log = with_match_flag(log, posts, "post_id", "has_post").filter(
            "has_user AND has_post"
        )
        return cls(log.select(*LABELLED_ORDER), users, posts)

    @classmethod
    def narrowed(
        cls, training_set: DataFrame, vectors: DataFrame | None = None
    ) -> Views:
        """Normalize the labelled rows of a training set into log, user and post tables.

        If the set has no embeddings, they are joined from `vectors` and rows for unmatched posts are dropped.
        """
        training_set = training_set.filter(is_labelled())
        if "text" in training_set.columns:
            training_set = materialize(post_inputs(training_set))
        users = materialize(training_set.select(*USERS.names).distinct())
        post_columns = [
            c
            for c in training_set.columns
            if c in ("post_id", "topic", "length", *EMBEDDING_COLUMNS)
        ]
        posts = training_set.select(*post_columns).distinct()
        if not set(EMBEDDING_COLUMNS) <= set(post_columns):
            if vectors is None:
                raise SchemaError(
                    "The training set has no embeddings, and no vectors were given"
                )
            posts = with_embeddings(posts, vectors, "inner")
        return cls.matching(
            training_set,
            deduplicate_by_key(users, "user_id"),
            deduplicate_by_key(materialize(posts), "post_id"),
        )

    def with_log(self, log: DataFrame) -> Views:
        return replace(self, log=log)

    def split(self) -> ViewSplit:
        """Split by time, holding out the latest 20% of rows for testing. Each split is materialized once."""
        split = split_labelled(self.log, stored=True)
        return ViewSplit(*map(self.with_log, (split.train, split.test, split.tagged)))

    def pairs(self) -> Views:
        """Deduplicate the log to (user, post) pairs; model inputs are the same for every view of a pair."""
        return self.with_log(self.log.select("user_id", "post_id").distinct())

    def per_user(self) -> DataFrame:
        """Return the users that appear in the log, with their activity counts."""
        return self.users.join(user_counts(self.log), "user_id")

    def per_post(self) -> DataFrame:
        """Return the posts that appear in the log, with their label counts."""
        return self.posts.join(
            self.log.groupBy("post_id").agg(*label_counts()), "post_id"
        )

    def widened(self) -> DataFrame:
        return join_users_and_posts(self.log, self.users, self.posts)

    def widened_in(
        self, partition_and_sort: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Denormalize the log and apply `partition_and_sort`. Small tables are joined last to avoid shuffling them."""
        dimensions = {"user_id": self.users, "post_id": self.posts}
        large_dimensions = {
            key: table
            for key, table in dimensions.items()
            if not is_broadcastable(table)
        }
        df = partition_and_sort(lookup_joins(self.log, large_dimensions))
        for key in [key for key in dimensions if key not in large_dimensions]:
            # The always-true row ID filter stops Spark from optimizing away a sort that is followed by a join.
            df = df.filter(monotonically_increasing_id() >= 0).join(
                broadcast(dimensions[key]), key
            )
        return df


class ViewSplit(NamedTuple):
    """The train and test sets of a time-based split, plus their union tagged with a `split` column."""

    train: Views
    test: Views
    tagged: Views


def class_balance(df: DataFrame) -> DataFrame:
    """Return each class's `row_count`, `share`, and the `weight` that balances it with the majority class."""
    class_counts = (
        df.filter(is_labelled()).groupBy("target").agg(count("*").alias("row_count"))
    )
    global_window = Window.partitionBy()
    return class_counts.withColumns(
        {
            "share": col("row_count") / F.sum("row_count").over(global_window),
            "weight": F.max("row_count").over(global_window) / col("row_count"),
        }
    )
