"""Jobs that rank the posts a user has not yet liked, using the like model, a custom scorer or popularity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from feedrank.concurrency import run_in_parallel
from feedrank.ml.embedding import Encoder, stand_in_encoder
from feedrank.ml.factors import BLOCKS, latent_factor_lists
from feedrank.ml.like_model import LikeModel, fit_like_model
from feedrank.ml.recommender import Recommender
from feedrank.ml.shortlists import ShortlistLimits, recommend_from_shortlists
from feedrank.ml.store import MODEL_NAME, ModelStore
from feedrank.operators import popularity, requests
from feedrank.operators.activity import user_features, user_statistics
from feedrank.operators.joins import (
    broadcast_if_small,
    materialized_lookup_join,
    deduplicate_by_key,
)
from feedrank.operators.likes import (
    PAIR,
    first_likes,
    liked_pairs,
    filter_likes_by_posts,
)
from feedrank.operators.posts import with_embeddings, with_length
from feedrank.operators.ranking import (
    LIST_SIZE,
    PairScorer,
    rank_unliked_posts,
    stand_in_score,
)
from feedrank.operators.replay import popular_as_of
from feedrank.operators.splitting import split_labelled
from feedrank.operators.training_rows import Views
from feedrank.plans.incremental import merged_likes
from feedrank.plans.ingestion import take_in_lines
from feedrank.plans.serving import ServingTables, TableNames, apply_post_updates
from feedrank.plans.training import load_labelled_views
from feedrank.schemas import EMBEDDING_COLUMNS, FEED, LOADED_LINES, USER_STATISTICS
from feedrank.sources.folders import Folder
from feedrank.sources.inputs import RawTables
from feedrank.sources.publishing import Target, Warehouse, publish
from feedrank.sources.scratch import materialize, output_folder
from feedrank.sources.tables import Table, save_table
from feedrank.streaming.serving import LiveLikesJob


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = MODEL_NAME,
    size: int = LIST_SIZE,
    target: Target | None = None,
    names: TableNames = TableNames(),
    published_statistics: bool = False,
) -> DataFrame:
    """Save the top posts for every user, ranked by the saved like model.

    Serving tables are read under `names` from `target`, which defaults to `out_dir`. If `published_statistics`
    is set, scoring uses the statistics in the published user table instead of those saved with the model.
    """
    out = output_folder(spark, out_dir)
    model, tables = load_for_serving(
        RawTables(spark, data_dir), out, name, target, names, published_statistics
    )
    return save_table(lists_for_all_users(model, tables, size), out / "recommendations")


def recommend_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = MODEL_NAME,
    target: Target | None = None,
    names: TableNames = TableNames(),
    published_statistics: bool = False,
) -> DataFrame:
    """Serve valid requests with the saved like model and quarantine invalid ones.

    Serving tables are read under `names` from `target`, which defaults to `out_dir`. If `published_statistics`
    is set, scoring uses the statistics in the published user table instead of those saved with the model.
    """
    raw = RawTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    model, tables = load_for_serving(
        raw, out, name, target, names, published_statistics
    )
    return save_table(
        _as_response(_serve_requests(raw, out, model, tables), tables.posts),
        out / "responses",
    )


def recommend_new_posts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = MODEL_NAME,
    encoder: Encoder = stand_in_encoder,
    target: Target | None = None,
    names: TableNames = TableNames(),
) -> DataFrame:
    """Embed new and edited posts, publish the updated post table, and serve requests from it.

    The model is not retrained. The default encoder is a placeholder without pretrained weights.
    """
    raw = RawTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    target = target or Warehouse(out)
    model, tables = load_for_serving(raw, out, name, target, names)
    publish(
        {
            names.posts: materialize(
                apply_post_updates(tables.posts, raw.updates, encoder)
            )
        },
        target,
    )
    posts = target.read(names.posts)
    responses_df = materialized_lookup_join(
        _serve_requests(raw, out, model, tables._replace(posts=posts)),
        posts,
        ["post_id"],
    )
    post_cols = [
        "post_id",
        "update_id",
        "text",
        "topic",
        "length",
        array(*EMBEDDING_COLUMNS).alias("embedding"),
    ]
    return save_table(
        responses_df.select("request_id", "rank", "user_id", *post_cols, "score"),
        out / "responses",
    )


def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = MODEL_NAME,
    size: int = LIST_SIZE,
    target: Target | None = None,
    names: TableNames = TableNames(),
) -> DataFrame:
    """Ingest new log lines, republish user statistics and likes, and rerank without retraining.

    `previous_score` is the user-post pair's score using statistics from the raw feed only.
    """
    raw = RawTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    target = target or Warehouse(out)
    ingested_df = take_in_lines(
        Table(out / "loaded_lines", LOADED_LINES), raw.log_lines
    )
    feed_df = raw.feed.union(ingested_df.select(*FEED.names))
    publish(
        {
            names.users: user_features(raw.users, feed_df),
            names.likes: liked_pairs(feed_df),
        },
        target,
    )
    model, tables = load_for_serving(
        raw, out, name, target, names, published_statistics=True
    )
    recommendations = Views(
        materialize(Recommender.prepare(model, *tables).for_all_users(size)),
        tables.users,
        tables.posts,
    )
    scored_df = model.with_statistics_of(user_statistics(raw.feed)).score(
        recommendations, "previous_score"
    )
    user_stats_df = broadcast_if_small(tables.users.select("user_id", *USER_STATISTICS))
    return save_table(scored_df.join(user_stats_df, "user_id"), out / "recommendations")


def approx_recommend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = MODEL_NAME,
    size: int = LIST_SIZE,
    segment_bits: int = ShortlistLimits.segment_bits,
    probes: int = ShortlistLimits.probes,
    probe_depth: int = ShortlistLimits.probe_depth,
) -> DataFrame:
    """Approximate the like model's recommendations by scoring only the shortlist for each user's segment.

    There are up to 2 ** `segment_bits` segments. A segment's shortlist combines the top `size * probe_depth`
    posts for each of up to `probes` of its users.
    """
    model, tables = load_for_serving(
        RawTables(spark, data_dir), output_folder(spark, out_dir), name
    )
    return recommend_from_shortlists(
        Recommender.prepare(model, *tables),
        size,
        ShortlistLimits(segment_bits, probes, probe_depth),
    )


def recommend_fixed_scorer(
    spark: SparkSession,
    data_dir: str,
    scorer: PairScorer = stand_in_score,
    size: int = LIST_SIZE,
) -> DataFrame:
    """Rank posts for each active user with `scorer`, which can use the user profile, post topic and text length."""
    raw = RawTables(spark, data_dir)
    active_users_df = raw.users.join(raw.feed.select("user_id").distinct(), "user_id")
    ranked_df = rank_unliked_posts(
        active_users_df,
        with_length(raw.posts).drop("text"),
        liked_pairs(raw.feed),
        scorer,
        size,
    )
    return _as_response(ranked_df, raw.posts)


def recommend_latent_factors(
    spark: SparkSession, data_dir: str, size: int = LIST_SIZE, blocks: int = BLOCKS
) -> DataFrame:
    """Recommend posts using latent factors fitted only on likes from the training split.

    Training runs as `blocks` tasks. Use one block for every few million likes.
    """
    raw = RawTables(spark, data_dir)
    train_likes_df = filter_likes_by_posts(
        liked_pairs(split_labelled(raw.feed).train), raw.posts
    )
    return latent_factor_lists(train_likes_df, size, blocks=blocks)


def top_posts(spark: SparkSession, data_dir: str, size: int = LIST_SIZE) -> DataFrame:
    """Return the most liked posts in the catalogue as a fallback for any user."""
    raw = RawTables(spark, data_dir)
    top_posts_df = popularity.most_liked(
        raw.posts.select("post_id"), liked_pairs(raw.feed), size
    )
    return _as_response(top_posts_df.select("rank", "post_id", "likers"), raw.posts)


def recommend_popular(
    spark: SparkSession, data_dir: str, size: int = LIST_SIZE
) -> DataFrame:
    """Recommend the most popular posts that each user has not yet liked."""
    raw = RawTables(spark, data_dir)
    return popularity.popular_lists(raw.users, raw.posts, liked_pairs(raw.feed), size)


def recommend_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical requests, ranking by point-in-time popularity to avoid leaking future data."""
    raw = RawTables(spark, data_dir)
    valid_df = requests.filter_answerable_requests(
        requests.with_status(raw.requests, raw.users), raw.posts.count()
    )
    return popular_as_of(valid_df, raw.posts, first_likes(raw.feed))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status and, for valid requests, the response size."""
    raw = RawTables(spark, data_dir)
    return requests.compute_response_sizes(
        requests.with_status(raw.requests, raw.users), raw.posts, liked_pairs(raw.feed)
    )


def load_for_serving(
    raw: RawTables,
    out: Folder,
    name: str = MODEL_NAME,
    target: Target | None = None,
    names: TableNames = TableNames(),
    published_statistics: bool = False,
) -> tuple[LikeModel, ServingTables]:
    """Load the latest model version from `out` and the serving tables from `target` (default: `out`).

    A missing model is first trained on the full feed, and missing tables are first built. Users and posts
    are deduplicated by ID, and likes come from `current_likes`.
    """
    store, target = ModelStore.within(out), target or Warehouse(out)

    def load_model() -> LikeModel:
        if not store.versions(name):
            store.save(fit_like_model(load_labelled_views(raw)), name)
        return store.load(name)

    def load_tables() -> ServingTables:
        missing_tables = [table for table in names if not target.exists(table)]
        builders = dict(zip(names, ServingTables.builders(raw)))
        publish({table: builders[table]() for table in missing_tables}, target)
        users_df = deduplicate_by_key(target.read(names.users), "user_id")
        posts_df = deduplicate_by_key(target.read(names.posts), "post_id")
        if not set(EMBEDDING_COLUMNS) <= set(posts_df.columns):
            posts_df = with_embeddings(posts_df, raw.vectors)
        return ServingTables(users_df, posts_df, current_likes(out, target, names))

    model, tables = run_in_parallel(raw.spark, load_model, load_tables)
    return (
        model.with_statistics_of(tables.users) if published_statistics else model
    ), tables


def current_likes(
    out: Folder, target: Target | None = None, names: TableNames = TableNames()
) -> DataFrame:
    """Union the published likes with the streamed and weekly merged likes in `out`. May contain duplicates."""
    published_df = (target or Warehouse(out)).read(names.likes)
    streamed_df = LiveLikesJob.within(out).likes.table.read()
    merged_df = merged_likes(out).read()
    return (
        published_df.select(*PAIR)
        .union(streamed_df.select(*PAIR))
        .union(merged_df.select(*PAIR))
    )


def lists_for_all_users(
    model: LikeModel, tables: ServingTables, size: int = LIST_SIZE
) -> DataFrame:
    """Build the recommendations table with the top `size` posts for each user."""
    ranked_df = Recommender.prepare(model, *tables).for_all_users(size)
    enriched_df = materialized_lookup_join(
        ranked_df, tables.posts.select("post_id", "topic"), ["post_id"]
    )
    return enriched_df.select("user_id", "rank", "post_id", "topic", "score")


def _serve_requests(
    raw: RawTables, out: Folder, model: LikeModel, tables: ServingTables
) -> DataFrame:
    """Rank posts for valid requests and save invalid requests with their rejection reason."""
    requests_df = materialize(requests.with_status(raw.requests, tables.users))
    save_table(requests.rejected(requests_df), out / "rejected_requests")
    return Recommender.prepare(model, *tables).for_requests(requests_df)


def _as_response(lists: DataFrame, posts: DataFrame) -> DataFrame:
    """Replace `post_id` with the post's `id`, `text` and `topic`. Text is joined only for recommended posts."""
    post_id_idx = lists.columns.index("post_id")
    post_cols = [col("post_id").alias("id"), "text", "topic"]
    return materialized_lookup_join(lists, posts, ["post_id"]).select(
        *lists.columns[:post_id_idx], *post_cols, *lists.columns[post_id_idx + 1 :]
    )
