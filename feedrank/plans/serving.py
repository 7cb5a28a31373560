"""Jobs that build and publish the user, post and likes tables used to serve recommendations."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from feedrank import schemas
from feedrank.concurrency import parallel_map
from feedrank.ml.embedding import Encoder, stand_in_encoder, with_text_embeddings
from feedrank.operators.activity import user_features
from feedrank.operators.frames import create_literal_df, union_with_label
from feedrank.operators.likes import PAIR, liked_pairs
from feedrank.operators.posts import get_latest_versions, with_embeddings, with_length
from feedrank.operators.profiling import column_totals, row_counts
from feedrank.session import shuffle_partitions
from feedrank.sources.csv_files import read_csv, read_feed_csv
from feedrank.sources.inputs import RawTables
from feedrank.sources.publishing import (
    Catalog,
    TableExistsError,
    Target,
    Warehouse,
    publish,
)
from feedrank.sources.scratch import materialize, output_folder
from feedrank.sources.tables import Table, save_csv, save_table

SERVING_SCHEMAS = (schemas.USER_FEATURES, schemas.POST_FEATURES, schemas.LIKES)


class TableNames(NamedTuple):
    """Names of the serving tables in a publish target."""

    users: str = "users"
    posts: str = "posts"
    likes: str = "likes"


class ServingTables(NamedTuple):
    """User features, post features, and the liked user-post pairs to exclude from recommendations."""

    users: DataFrame
    posts: DataFrame
    likes: DataFrame

    @staticmethod
    def builders(
        raw: RawTables, embeddings: bool = True
    ) -> tuple[Callable[[], DataFrame], ...]:
        """Return one function per serving table that builds it from the raw tables."""
        return (
            lambda: user_features(raw.users, raw.feed),
            lambda: (
                with_embeddings(with_length(raw.posts), raw.vectors)
                if embeddings
                else with_length(raw.posts)
            ),
            lambda: liked_pairs(raw.feed),
        )

    @classmethod
    def build(cls, raw: RawTables, embeddings: bool = True) -> ServingTables:
        return cls(*(builder() for builder in cls.builders(raw, embeddings)))

    @classmethod
    def load(cls, target: Target, names: TableNames = TableNames()) -> ServingTables:
        return cls(*map(target.read, names))

    def publish(
        self, target: Target, names: TableNames = TableNames(), mode: str = "replace"
    ) -> None:
        """Validate all three schemas, then write the tables in `fail`, `replace` or `append` mode."""
        if len(set(names)) < len(names):
            raise ValueError(
                f"Each serving table needs a name of its own, unlike in {names}"
            )
        for name, df, schema in zip(names, self, SERVING_SCHEMAS):
            schemas.require_schema(df, schema, name)
        publish(dict(zip(names, self)), target, mode)


def user_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save user profiles (excluding country) with behaviour statistics computed over the full feed."""
    raw = RawTables(spark, data_dir)
    return save_table(
        user_features(raw.users, raw.feed), output_folder(spark, out_dir) / "users"
    )


def post_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the post catalogue with a text length column."""
    return save_table(
        with_length(RawTables(spark, data_dir).posts),
        output_folder(spark, out_dir) / "posts",
    )


def likes_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    include_late: bool = False,
) -> DataFrame:
    """Save the posts that each user liked at view time, plus later likes if `include_late` is set."""
    likes_df = liked_pairs(RawTables(spark, data_dir).feed, include_late)
    return save_table(likes_df, output_folder(spark, out_dir) / "likes")


def post_embedding_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: Target | None = None,
    name: str = "posts",
) -> DataFrame:
    """Save the catalogue with text lengths and embeddings as CSV, and publish it as the post table.

    The table is published to `target`, which defaults to `out_dir`, alongside the CSV.
    """
    raw = RawTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    target = target or Warehouse(out)
    posts_df = save_csv(
        with_embeddings(with_length(raw.posts), raw.vectors), out / "posts_csv"
    )
    publish({name: posts_df}, target)
    return target.read(name)


def embed_new_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    encoder: Encoder = stand_in_encoder,
) -> DataFrame:
    """Save the leading embedding components of every new or edited post version.

    The default encoder is a placeholder without pretrained weights; pass an `OnnxEncoder` in production.
    """
    versions_df = (
        RawTables(spark, data_dir)
        .updates.select("update_id", "post_id", "text")
        .distinct()
    )
    embedded_df = _embed_post_versions(versions_df, encoder).drop("text")
    return save_table(embedded_df, output_folder(spark, out_dir) / "embedded_updates")


def apply_post_updates(
    posts: DataFrame, updates: DataFrame, encoder: Encoder
) -> DataFrame:
    """Upsert the latest version of each post into `posts`, embedding only versions not already present."""
    posts = posts.unionByName(updates.limit(0), allowMissingColumns=True)
    latest_df = get_latest_versions(
        posts.filter(isnotnull("update_id")).select(*updates.columns), updates
    )
    changed_df = materialize(
        _embed_post_versions(
            latest_df.join(posts, ["post_id", "update_id"], "left_anti"), encoder
        )
    )
    return posts.join(changed_df, "post_id", "left_anti").unionByName(changed_df)


def build_serving_tables(
    spark: SparkSession,
    feed_path: str,
    users_path: str,
    posts_path: str,
    out_dir: str | None = None,
    users: bool = True,
    posts: bool = True,
    likes: bool = True,
) -> DataFrame:
    """Build the enabled serving tables from CSV files, then read them back and profile every column.

    Files needed only by disabled tables are not read.
    """
    tables = {}
    if users or likes:
        feed_df = read_feed_csv(spark, feed_path).drop("action")
        # Materializing is cheaper than parsing the CSV again for the second table.
        feed_df = materialize(feed_df) if users and likes else feed_df
    if users:
        tables["users"] = user_features(
            read_csv(spark, users_path, schemas.USERS), feed_df
        )
    if posts:
        tables["posts"] = with_length(read_csv(spark, posts_path, schemas.POSTS))
    if likes:
        tables["likes"] = liked_pairs(feed_df)
    if not tables:
        raise ValueError("All three serving tables are switched off")
    warehouse = Warehouse(output_folder(spark, out_dir))
    publish(tables, warehouse)
    derived_cols = ("length", *schemas.USER_STATISTICS)
    return union_with_label(
        {name: column_totals(warehouse.read(name), derived_cols) for name in tables},
        "table_name",
    )


def publish_serving_tables(
    spark: SparkSession,
    data_dir: str,
    target: Target,
    names: TableNames = TableNames(),
    mode: str = "replace",
) -> DataFrame:
    """Build and publish the three serving tables, and return their row counts as read back from `target`."""
    ServingTables.build(RawTables(spark, data_dir)).publish(target, names, mode)
    return row_counts(dict(zip(names, ServingTables.load(target, names))))


def save_serving_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    users_path: str | None = None,
    posts_path: str | None = None,
) -> DataFrame:
    """Save the three serving tables as CSV, and return the `path` of each.

    Raw users and posts are read from the CSV files at `users_path` and `posts_path`, if provided.
    """
    raw = RawTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    users_df = read_csv(spark, users_path, schemas.USERS) if users_path else raw.users
    posts_df = read_csv(spark, posts_path, schemas.POSTS) if posts_path else raw.posts
    tables = ServingTables(
        user_features(users_df, raw.feed), with_length(posts_df), liked_pairs(raw.feed)
    )._asdict()

    def export_table(name: str) -> dict[str, str]:
        folder = out / "serving_csv" / name
        save_csv(tables[name], folder)
        return {"table_name": name, "path": Table(folder).paths()[0]}

    return create_literal_df(spark, parallel_map(spark, export_table, tables))


def publish_serving_csv(
    spark: SparkSession,
    users_path: str,
    posts_path: str,
    likes_path: str,
    target: Target,
    names: TableNames = TableNames(),
    mode: str = "replace",
) -> DataFrame:
    """Publish the serving tables directly from their CSV files, then read them back and return their union.

    All three are fully parsed before any is published. Columns missing from a table are null in the result.
    """
    dfs = [
        read_csv(spark, *source)
        for source in zip((users_path, posts_path, likes_path), SERVING_SCHEMAS)
    ]
    ServingTables(*parallel_map(spark, materialize, dfs)).publish(target, names, mode)
    published_df = union_with_label(
        ServingTables.load(target, names)._asdict(), "table_name"
    )
    return published_df.select(
        "table_name", *PAIR, *published_df.drop("table_name", *PAIR).columns
    )


def publish_saved_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the serving tables as CSV and publish them to `out_dir` from those files."""
    out = output_folder(spark, out_dir)
    paths = dict(save_serving_csv(spark, data_dir, out.path).collect())
    return publish_serving_csv(
        spark, paths["users"], paths["posts"], paths["likes"], Warehouse(out)
    )


def rehearse_publishing(
    spark: SparkSession,
    data_dir: str,
    target: Target | None = None,
    names: TableNames = TableNames(),
) -> DataFrame:
    """Smoke-test every write mode against `target` and return the row counts after each step.

    The steps create the tables, append to them, attempt a write that should fail, and replace them,
    leaving one copy of the data. If a table already exists, the job fails without modifying it. The
    default target is a new namespace in the session catalog.
    """
    target = target or Catalog.create(
        f"feedrank_{uuid.uuid4().hex}", output_folder(spark, None)
    )
    lazy_tables = ServingTables.build(RawTables(spark, data_dir), embeddings=False)
    tables = ServingTables(*parallel_map(spark, materialize, lazy_tables))
    report = []
    for step, mode in enumerate(("fail", "append", "fail", "replace"), start=1):
        try:
            tables.publish(target, names, mode)
            outcome = "written"
        except TableExistsError:
            if step == 1:
                raise
            outcome = "refused"
        for name, row_count in row_counts(
            ServingTables.load(target, names)._asdict()
        ).collect():
            report.append(
                {
                    "step": step,
                    "table_name": name,
                    "mode": mode,
                    "outcome": outcome,
                    "row_count": row_count,
                }
            )
    return create_literal_df(spark, report).withColumn(
        "row_count", col("row_count").cast("long")
    )


def _embed_post_versions(versions_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add text lengths and embeddings. Encoding is costly per byte, so prevent coalescing of small partitions."""
    repartitioned_df = versions_df.repartition(
        shuffle_partitions(versions_df.sparkSession), "update_id"
    )
    return with_text_embeddings(with_length(repartitioned_df), encoder)
