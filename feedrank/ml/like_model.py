"""Like classifier: a fitted feature pipeline followed by class-balanced gradient-boosted trees."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from feedrank.concurrency import run_in_parallel
from feedrank.functions.events import is_positive
from feedrank.functions.numbers import seeded_uniform
from feedrank.ml.binning import binned, unbinned
from feedrank.ml.boosting import boost, can_boost
from feedrank.ml.encoders import code_column
from feedrank.ml.features import MODEL_INPUTS, Features
from feedrank.ml.folding import (
    EXAMPLE_KEY,
    POSITION_COLUMNS,
    aggregate_views,
    example_positions,
)
from feedrank.ml.forest import can_grow, grow_forest
from feedrank.ml.newton import can_solve, solve
from feedrank.operators.joins import is_broadcastable
from feedrank.operators.sampling import stratified_sample
from feedrank.operators.training_rows import Views
from feedrank.schemas import ONE_HOT_COLUMNS, TARGET_ENCODED_COLUMNS, USER_STATISTICS
from feedrank.sources.scratch import materialize

SEED = 42
# Target-encode all categorical columns: trees split best when levels are ordered by like rate, and
# the encoding stays a single column regardless of cardinality.
CATEGORIES = (*ONE_HOT_COLUMNS, *TARGET_ENCODED_COLUMNS)
DEPTH = 4
TREES = 15
LEARNING_RATE = 0.3

# Spark ML samples split candidates per partition, so partitioning affects the fitted model. It depends
# only on these two constants and the data, never on the cluster size.
LEAST_PARTITIONS = 8
VIEWS_PER_PARTITION = 1_000_000
# Below this many views the data fits in any executor's memory, so train with Spark ML directly.
LEAST_BINNED_VIEWS = 1_000_000

_log = logging.getLogger(__name__)


def boosted_trees(depth: int = DEPTH, trees: int = TREES) -> GBTClassifier:
    """Create the default classifier, with a fixed seed and sample weights from the `weight` column."""
    return GBTClassifier(
        maxDepth=depth,
        maxIter=trees,
        stepSize=LEARNING_RATE,
        weightCol="weight",
        seed=SEED,
    )


def numeric_columns(inputs: Sequence[str]) -> list[str]:
    """Return the column names of `inputs` after feature encoding."""
    return [code_column(name) if name in CATEGORIES else name for name in inputs]


@dataclass(frozen=True)
class LikeModel:
    """Fitted feature pipelines and a `head` pipeline that predicts like probability from their output."""

    features: Features
    head: PipelineModel

    @property
    def classifier(self) -> Model:
        return self.head.stages[-1]

    @property
    def columns(self) -> list[str]:
        """The classifier's numeric input columns, in feature vector order."""
        return self.head.stages[-2].getInputCols()

    def with_statistics_of(self, users: DataFrame) -> LikeModel:
        """Return a copy that scores with the behaviour statistics in `users` instead of the training statistics."""
        return LikeModel(self.features.with_statistics_of(users), self.head)

    def score(self, views: Views, name: str = "score") -> DataFrame:
        """Add the like probability to each log row. Supports streaming input."""
        encoded = self.features.transform(views).widened()
        return self.score_encoded(encoded, name).select(*views.log.columns, name)

    def score_encoded(self, df: DataFrame, name: str = "score") -> DataFrame:
        """Add the like probability to rows already joined with their encoded features."""
        return self.head.transform(df).select(
            *df.columns, vector_to_array("probability")[1].alias(name)
        )


@dataclass(frozen=True)
class Trainer:
    """Trains multiple classifiers, reusing the same fitted features and encoded training data."""

    features: Features
    train: Views
    class_rows: dict[int, int]
    newcomer_share: float
    least_binned_views: int = LEAST_BINNED_VIEWS

    @classmethod
    def prepare(
        cls,
        train: Views,
        inputs: Sequence[str] = MODEL_INPUTS,
        sample_size: int | None = None,
        newcomer_share: float = 0.0,
    ) -> Trainer:
        """Fit the features on all of `train`.

        If `sample_size` is set, classifiers train on a stratified sample of about that many rows.
        `newcomer_share` is the fraction of examples whose user statistics are masked to simulate cold start.
        Without it, a like rate of 0 only means "never likes" in training, but also means "new user" in serving.
        """
        log = train.log
        if sample_size is not None:
            log = materialize(
                stratified_sample(
                    log.withColumn("action", lit("view")), sample_size
                ).drop("action")
            )
        features, class_counts = run_in_parallel(
            log.sparkSession,
            lambda: Features.fit(train, inputs, target_encoded=CATEGORIES),
            lambda: dict(log.groupBy(_label()).count().collect()),
        )
        return cls(
            features,
            features.transform(train).with_log(log),
            class_counts,
            newcomer_share,
        )

    def examples(self) -> DataFrame:
        """Aggregate duplicate views into examples with a `label` and a class-balanced `weight`."""
        return (
            self.train.log.groupBy("user_id", "post_id", _label())
            .count()
            .select(*EXAMPLE_KEY, self._weight())
        )

    def encoded(self, log: DataFrame) -> DataFrame:
        """Join another log of the same users and posts with their encoded features."""
        return self.train.with_log(log).widened()

    def fit(
        self, classifier: Estimator, inputs: Sequence[str] = MODEL_INPUTS
    ) -> LikeModel:
        """Fit a classifier on some or all of the inputs. It should use `weight` as its weight column."""
        (model,) = self.fit_all([(classifier, inputs)])
        return model

    def fit_all(
        self, variants: Sequence[tuple[Estimator, Sequence[str]]]
    ) -> list[LikeModel]:
        """Fit each classifier on its inputs. On a large log, tree models with the same seed share binned examples.

        Fits run sequentially because each keeps per-example state in executor memory or on executor disks.
        """
        specs = [
            (classifier, numeric_columns(inputs)) for classifier, inputs in variants
        ]
        models = {}
        tree_specs_by_seed = defaultdict(dict)
        linear_specs = {}
        is_large = sum(self.class_rows.values()) >= self.least_binned_views
        for index, (classifier, columns) in enumerate(specs):
            if is_large and columns and (can_boost(classifier) or can_grow(classifier)):
                tree_specs_by_seed[classifier.getSeed()][index] = classifier, columns
            elif (
                is_large
                and columns
                and can_solve(classifier)
                and len(self.class_rows) == 2
            ):
                linear_specs[index] = classifier, columns
            else:
                models[index] = self.fit_columns(classifier, columns)
        if tree_specs_by_seed or linear_specs:
            examples, positions = self._stored_examples()
            for seed, tree_specs in tree_specs_by_seed.items():
                models.update(
                    zip(
                        tree_specs,
                        self._trees(
                            examples, positions, list(tree_specs.values()), seed
                        ),
                    )
                )
            for index, (classifier, columns) in linear_specs.items():
                with unbinned(examples, columns) as dataset:
                    models[index] = self._model(
                        solve(examples.log.sparkSession, dataset, classifier, columns),
                        columns,
                    )
        return [models[index] for index in range(len(specs))]

    def fit_columns(
        self, classifier: Estimator, columns: Sequence[str], *stages: Transformer
    ) -> LikeModel:
        """Fit a classifier with Spark ML on numeric `columns`, which may be derived by additional `stages`."""
        stages = [*stages, _assembler(columns)]
        # Estimators cache their own copy of the examples, and their first passes reuse the last shuffle output.
        enriched = _simulate_cold_start(
            self._laid_out_with_features(), self.newcomer_share
        )
        examples = (
            PipelineModel(stages)
            .transform(enriched)
            .select("label", "weight", "features")
        )
        if not self.class_rows:
            _log.warning(
                "There are no labelled rows to learn from, so every pair will score alike"
            )
            examples = _placeholder_examples(examples.sparkSession, len(columns))
        fitted = classifier.fit(examples)
        if isinstance(fitted, HasTrainingSummary):
            # The training summary captures the session in every scoring task, which fails to serialize in
            # Spark 4.1 once the session has used an `Observation`.
            fitted._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
        return LikeModel(self.features, PipelineModel([*stages, fitted]))

    def _weight(self) -> Column:
        weights = {
            label: max(self.class_rows.values()) / count
            for label, count in self.class_rows.items()
        }
        class_weight = when(col("label") == 1, weights.get(1, 1.0)).otherwise(
            weights.get(0, 1.0)
        )
        return (col("count") * class_weight).alias("weight")

    def _stored_examples(self) -> tuple[Views, DataFrame]:
        """Materialize examples clustered by user. Return their `Views` and positions in the deterministic layout."""
        views = self.train.log.select("user_id", "post_id", _label())
        num_partitions = self._partitions()
        view_counts = aggregate_views(
            views, sum(self.class_rows.values()), num_partitions
        )
        materialized = materialize(
            view_counts.select(*EXAMPLE_KEY, self._weight(), *POSITION_COLUMNS)
        )
        examples = self.train.with_log(materialized)
        if self.newcomer_share:
            # Use a composite join key so that each user's masked copy counts as a separate user.
            user_key = struct(
                "user_id", _is_cold_start(self.newcomer_share).alias("is_new")
            )
            user_variants = _mask_user_statistics(
                examples.users.withColumn("is_new", explode(lit([False, True]))),
                col("is_new"),
            )
            users = materialize(
                user_variants.withColumn("user_id", struct("user_id", "is_new"))
            )
            examples = Views(
                materialized.withColumn("user_id", user_key), users, examples.posts
            )
        return examples, example_positions(materialized, num_partitions)

    def _trees(
        self,
        examples: Views,
        positions: DataFrame,
        specs: Sequence[tuple[Estimator, list[str]]],
        seed: int,
    ) -> list[LikeModel]:
        required_columns = list(
            dict.fromkeys(name for _, columns in specs for name in columns)
        )
        fit_fns = [
            boost if can_boost(classifier) else grow_forest for classifier, _ in specs
        ]
        with binned(
            examples, positions, required_columns, seed, grow_forest in fit_fns
        ) as dataset:
            return [
                self._model(
                    fit_fn(examples.log.sparkSession, dataset, classifier, columns),
                    columns,
                )
                for fit_fn, (classifier, columns) in zip(fit_fns, specs)
            ]

    def _model(self, fitted: Model, columns: Sequence[str]) -> LikeModel:
        return LikeModel(self.features, PipelineModel([_assembler(columns), fitted]))

    def _partitions(self) -> int:
        return max(
            LEAST_PARTITIONS,
            math.ceil(sum(self.class_rows.values()) / VIEWS_PER_PARTITION),
        )

    def _laid_out(self, examples: DataFrame) -> DataFrame:
        return examples.repartition(
            self._partitions(), xxhash64(*EXAMPLE_KEY)
        ).sortWithinPartitions(*EXAMPLE_KEY)

    def _laid_out_with_features(self) -> DataFrame:
        """Return the examples joined with their features, deterministically partitioned and sorted.

        The examples are materialized first if the join has to count hot keys.
        """
        can_broadcast = is_broadcastable(self.train.users) and is_broadcastable(
            self.train.posts
        )
        examples = self.examples() if can_broadcast else materialize(self.examples())
        return self.train.with_log(examples).widened_in(self._laid_out)


def fit_like_model(train: Views, classifier: Estimator | None = None) -> LikeModel:
    """Fit the features and classifier together, using only `train` to avoid data leakage."""
    return Trainer.prepare(train).fit(classifier or boosted_trees())


def _assembler(columns: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol="features")


def _label() -> Column:
    return is_positive().cast("int").alias("label")


def _simulate_cold_start(examples: DataFrame, share: float) -> DataFrame:
    """Zero out the user statistics for a random `share` of user-post pairs."""
    return _mask_user_statistics(examples, _is_cold_start(share))


def _is_cold_start(share: float) -> Column:
    return seeded_uniform(SEED, "user_id", "post_id") < share


def _mask_user_statistics(df: DataFrame, is_cold_start: Column) -> DataFrame:
    stat_columns = [name for name in USER_STATISTICS if name in df.columns]
    return df.withColumns(
        {name: when(is_cold_start, 0.0).otherwise(col(name)) for name in stat_columns}
    )


def _placeholder_examples(spark: SparkSession, width: int) -> DataFrame:
    """Create one all-zero example per class, because Spark ML estimators reject empty input."""
    zero_vector = array_to_vector(array_repeat(lit(0.0), width))
    return spark.range(2).select(
        col("id").alias("label"),
        lit(1.0).alias("weight"),
        zero_vector.alias("features"),
    )
