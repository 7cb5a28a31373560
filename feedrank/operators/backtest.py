"""Backtesting of ranked recommendations against users' subsequent likes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    try_divide,
)

from feedrank.operators.likes import PAIR, liked_pairs


def hits_by_list_size(
    recommendations: DataFrame, test: DataFrame, max_k: int
) -> DataFrame:
    """For each `k` up to `max_k`, report test users, users with a top-k hit, hit rate and distinct posts listed.

    Only the best rank of each user's hits and of each listed post is needed, as it counts towards
    every `k` greater than or equal to that rank.
    """

    def count_distinct_at_k(df: DataFrame, key: str, output_col: str) -> DataFrame:
        best_rank_counts = (
            df.groupBy(key).agg(F.min("rank").alias("rank")).groupBy("rank").count()
        )
        k_values = explode(sequence("rank", lit(max_k))).alias("k")
        return (
            best_rank_counts.select(k_values, "count")
            .groupBy("k")
            .agg(F.sum("count").alias(output_col))
        )

    recommendations = recommendations.filter(col("rank") <= max_k)
    hits = recommendations.join(liked_pairs(test), PAIR, "left_semi")
    user_count = test.agg(count_distinct("user_id")).scalar()
    return (
        test.sparkSession.range(1, max_k + 1, numPartitions=1)
        .select(col("id").cast("int").alias("k"), user_count.alias("users"))
        .join(count_distinct_at_k(hits, "user_id", "hit_users"), "k", "left")
        .join(
            count_distinct_at_k(recommendations, "post_id", "posts_listed"), "k", "left"
        )
        .fillna(0)
        .select(
            "k",
            "users",
            "hit_users",
            try_divide("hit_users", "users").alias("hit_rate"),
            "posts_listed",
        )
    )
