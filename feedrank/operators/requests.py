"""Validation of recommendation requests, and sizing and assembly of their responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from feedrank.operators.joins import lookup_join
from feedrank.operators.likes import filter_likes_by_posts
from feedrank.operators.ranking import LIST_SIZE
from feedrank.schemas import REQUESTS, STRING, schema_of
from feedrank.sources.scratch import materialize

CHECKED_REQUESTS = schema_of(REQUESTS, status=STRING)


def with_status(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Deduplicate requests and set `status` to `missing_user`, `missing_time`, `unknown_user` or `ok`."""
    status = (
        when(isnull("user_id"), "missing_user")
        .when(isnull("request_time"), "missing_time")
        .when(isnull("is_known"), "unknown_user")
        .otherwise("ok")
    )
    known_users = users.select("user_id", lit(True).alias("is_known"))
    joined = lookup_join(
        requests.distinct(), known_users, ["user_id"], "left", probe=requests
    )
    return joined.select(*REQUESTS.names, status.alias("status"))


def rejected(checked_requests: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their `status`."""
    return checked_requests.filter(col("status") != "ok")


def filter_answerable_requests(
    checked_requests: DataFrame, catalogue_size: int
) -> DataFrame:
    """Return valid requests for at least one post, with `list_size` capped at the catalogue size."""
    sized_requests = checked_requests.withColumn(
        "list_size", least(_requested_list_size(), lit(catalogue_size))
    )
    return sized_requests.filter((col("status") == "ok") & (col("list_size") > 0)).drop(
        "status", "post_limit"
    )


def max_list_size_per_user(requests: DataFrame) -> DataFrame:
    """Return the maximum `list_size` per user, so a single ranking can serve all of the user's requests."""
    return requests.groupBy("user_id").agg(F.max("list_size").alias("list_size"))


def build_responses(requests: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each request to the top `list_size` rows of its user's ranking."""
    ranks = explode(sequence(lit(1), "list_size")).alias("rank")
    request_ranks = requests.select("request_id", ranks, "user_id")
    value_columns = rankings.drop("user_id", "rank").columns
    return lookup_join(request_ranks, rankings, ["user_id", "rank"]).select(
        *request_ranks.columns, *value_columns
    )


def compute_response_sizes(
    checked_requests: DataFrame, posts: DataFrame, likes: DataFrame
) -> DataFrame:
    """Count each request's liked catalogue posts, candidates and returned posts. Invalid requests get nulls."""
    like_counts = materialize(
        filter_likes_by_posts(likes, posts).groupBy("user_id").count()
    )
    is_valid = col("status") == "ok"
    candidate_count = posts.agg(count("*")).scalar() - zeroifnull("count")
    return lookup_join(checked_requests, like_counts, ["user_id"], "left").select(
        "request_id",
        "user_id",
        "status",
        when(is_valid, zeroifnull("count")).alias("liked_posts"),
        when(is_valid, candidate_count).alias("candidates"),
        when(is_valid, least(candidate_count, _requested_list_size())).alias(
            "list_size"
        ),
    )


def _requested_list_size() -> Column:
    return greatest(coalesce("post_limit", lit(LIST_SIZE)), lit(0))
