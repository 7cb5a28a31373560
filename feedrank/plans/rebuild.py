"""End-to-end pipeline from raw tables to published recommendations."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedrank.concurrency import parallel_map
from feedrank.functions.events import is_labelled
from feedrank.ml.like_model import (
    DEPTH,
    TREES,
    LikeModel,
    boosted_trees,
    fit_like_model,
)
from feedrank.ml.store import MODEL_NAME, ModelStore
from feedrank.operators.activity import user_features
from feedrank.operators.frames import create_literal_df
from feedrank.operators.likes import liked_pairs
from feedrank.operators.metrics import quality_report
from feedrank.operators.posts import with_embeddings, with_length
from feedrank.operators.profiling import row_counts
from feedrank.operators.splitting import LABELLED_ORDER
from feedrank.operators.training_rows import (
    Views,
    ViewSplit,
    post_inputs,
    join_users_and_posts,
)
from feedrank.plans.recommendations import lists_for_all_users
from feedrank.plans.serving import ServingTables
from feedrank.sources.inputs import RawTables
from feedrank.sources.publishing import Warehouse
from feedrank.sources.scratch import output_folder

INPUTS = ("feed_data", "user_data", "post_text", "post_vectors")
# Each stage writes the table of the same name. Stages in a group depend only on earlier groups.
STAGES = (
    ("users", "posts", "likes", "training_set"),
    ("model_version",),
    ("test_scores",),
    ("metrics", "recommendations"),
)
REPORTED_TABLES = (
    "users",
    "posts",
    "likes",
    "training_set",
    "test_scores",
    "recommendations",
)

_log = logging.getLogger(__name__)


def rebuild_recommender(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
    depth: int = DEPTH,
    trees: int = TREES,
) -> DataFrame:
    """Build the serving tables, train and evaluate the model, and publish recommendations for all users.

    Each stage ends in a single atomic write tagged with `run_id`. Rerunning with the same `run_id`
    and `out_dir` skips completed stages; a new `run_id` rebuilds them all. The default `run_id` is
    derived from the input files, `trees` and `depth`. Returns the row count of each table.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(output_folder(spark, out_dir))
    raw.validate(*INPUTS)
    run_id = run_id or f"{raw.version(*INPUTS)}-{trees}x{depth}"
    stages = _RebuildStages(raw, warehouse, depth, trees)

    def run_stage(name: str) -> None:
        table = warehouse.table(name)
        if table.has(run_id):
            _log.info("Run %s has already written %s", run_id, name)
        else:
            table.replace(getattr(stages, name)(), run_id)

    for stage_group in STAGES:
        parallel_map(spark, run_stage, stage_group)
    return row_counts({name: warehouse.read(name) for name in REPORTED_TABLES})


@dataclass
class _RebuildStages:
    """Builds each stage's output. Stages share data only via stored tables, so a run can resume at any stage."""

    raw: RawTables
    warehouse: Warehouse
    depth: int
    trees: int

    def users(self) -> DataFrame:
        return user_features(self.raw.users, self.raw.feed)

    def posts(self) -> DataFrame:
        return with_embeddings(with_length(self.raw.posts), self.raw.vectors)

    def likes(self) -> DataFrame:
        return liked_pairs(self.raw.feed)

    def training_set(self) -> DataFrame:
        posts_df = post_inputs(self.raw.posts, self.raw.vectors)
        return join_users_and_posts(
            self.raw.feed.filter(is_labelled()), self.raw.users, posts_df
        )

    def model_version(self) -> DataFrame:
        model = fit_like_model(self._split.train, boosted_trees(self.depth, self.trees))
        version = ModelStore.within(self.warehouse.folder).save(model, MODEL_NAME)
        return create_literal_df(self.raw.spark, [{"version": version}])

    def test_scores(self) -> DataFrame:
        return self._model.score(self._split.test)

    def metrics(self) -> DataFrame:
        return quality_report(self.warehouse.read("test_scores"))

    def recommendations(self) -> DataFrame:
        return lists_for_all_users(self._model, ServingTables.load(self.warehouse))

    @cached_property
    def _split(self) -> ViewSplit:
        labelled_df, users_df, posts_df = map(
            self.warehouse.read, ("training_set", "users", "posts")
        )
        return Views(
            labelled_df.select(*LABELLED_ORDER), users_df, posts_df.drop("text")
        ).split()

    @cached_property
    def _model(self) -> LikeModel:
        return ModelStore.within(self.warehouse.folder).load(
            self.warehouse.read("model_version").first().version
        )
