"""Post features and post versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, desc_nulls_last, isnull, length

from feedrank.functions.vectors import embedding_columns
from feedrank.operators.ordering import top_n_per_group


def with_length(posts: DataFrame) -> DataFrame:
    """Add `length`, the number of code points in the text, or null if the text is null."""
    return posts.withColumn("length", length("text"))


def with_embeddings(
    posts: DataFrame, vectors: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the leading embedding components, selected before the join to avoid shuffling full vectors."""
    return posts.join(vectors.select("post_id", *embedding_columns()), "post_id", how)


def get_latest_versions(posts: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `posts`, returning the latest version of each post in either table.

    The whole row is taken from the latest version by `updated_at`, then `update_id`. `posts` may have those
    columns from an earlier merge, so duplicate and late-arriving updates never overwrite a newer version.
    """
    versions = posts.unionByName(updates, allowMissingColumns=True)
    latest_first = [desc_nulls_last("updated_at"), desc_nulls_last("update_id")]
    return top_n_per_group(versions, ["post_id"], latest_first, 1).drop("rank")


def length_by_topic(posts: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarize text length per topic over the latest post versions. Lengths are computed before the shuffle."""
    latest_posts = get_latest_versions(
        with_length(posts).drop("text"), with_length(updates).drop("text")
    )
    return latest_posts.groupBy("topic").agg(
        count("*").alias("posts"),
        count_if(isnull("length")).alias("null_texts"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        avg("length").alias("avg_length"),
    )
