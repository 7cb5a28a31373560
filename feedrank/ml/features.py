"""Feature pipelines: impute missing values, encode categories and join fitted behaviour statistics."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.sql import DataFrame

from feedrank.concurrency import parallel_map, run_in_parallel
from feedrank.ml.encoders import MAX_ONE_HOT_SLOTS, OneHotEncoder, TargetEncoder
from feedrank.ml.stages import Stage, TableModel
from feedrank.operators.activity import with_statistics
from feedrank.operators.training_rows import Views
from feedrank.schemas import EMBEDDING_COLUMNS, USER_STATISTICS
from feedrank.sources.scratch import materialize

USER_INPUTS = ("age", "gender", "exp_group", "os", "source", "city", *USER_STATISTICS)
POST_INPUTS = ("topic", "length", *EMBEDDING_COLUMNS)
MODEL_INPUTS = (*USER_INPUTS, *POST_INPUTS)


class FillMissing(Stage, Transformer, HasInputCols):
    """Replaces null and NaN in `inputCols` with 0, or with '0' in string columns."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.fillna(0, self.getInputCols()).fillna("0", self.getInputCols())


class UserStatisticsModel(TableModel, HasOutputCols):
    """Joins the fitted statistics on `user_id`, replacing any existing ones; unseen users get 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stat_cols = self.getOutputCols()
        return (
            dataset.drop(*stat_cols)
            .join(self.table, "user_id", "left")
            .fillna(0, stat_cols)
        )


class UserStatistics(Stage, Estimator, HasOutputCols):
    """Computes the behaviour statistics named in `outputCols` from per-user activity counts."""

    def _fit(self, dataset: DataFrame) -> UserStatisticsModel:
        stats_df = with_statistics(dataset).select("user_id", *self.getOutputCols())
        return UserStatisticsModel(stats_df, outputCols=self.getOutputCols())


class Features(NamedTuple):
    """One fitted pipeline for users and one for posts."""

    users: PipelineModel
    posts: PipelineModel

    @classmethod
    def fit(
        cls,
        train: Views,
        input_cols: Sequence[str],
        target_encoded: Sequence[str] = (),
        one_hot: Sequence[str] = (),
        max_slots: int = MAX_ONE_HOT_SLOTS,
    ) -> Features:
        """Fit the stages that impute `input_cols`, encode the given categorical columns and add the statistics."""

        def fit_pipeline(
            counts_df: DataFrame, entity_cols: Sequence[str]
        ) -> PipelineModel:
            selected_cols = [name for name in input_cols if name in entity_cols]
            return _build_pipeline(
                selected_cols, target_encoded, one_hot, max_slots
            ).fit(materialize(counts_df))

        user_pipeline, post_pipeline = run_in_parallel(
            train.log.sparkSession,
            lambda: fit_pipeline(train.per_user(), USER_INPUTS),
            lambda: fit_pipeline(train.per_post(), POST_INPUTS),
        )
        return cls(user_pipeline, post_pipeline)

    def with_statistics_of(self, users: DataFrame) -> Features:
        """Return a copy that uses the behaviour statistics in `users` instead of the fitted ones."""

        def replace_statistics(stage: Transformer) -> Transformer:
            if not isinstance(stage, UserStatisticsModel):
                return stage
            stat_cols = stage.getOutputCols()
            return UserStatisticsModel(
                users.select("user_id", *stat_cols), outputCols=stat_cols
            )

        return self._replace(
            users=PipelineModel(
                [replace_statistics(stage) for stage in self.users.stages]
            )
        )

    def without_statistics(self) -> Features:
        """Return a copy with no behaviour statistics, equivalent to refitting on the same rows without them."""
        remaining_stages = [
            stage
            for stage in self.users.stages
            if not isinstance(stage, UserStatisticsModel)
        ]
        return self._replace(users=PipelineModel(remaining_stages))

    def encode(self, users: DataFrame, posts: DataFrame) -> list[DataFrame]:
        """Apply the feature pipelines to `users` and `posts` and materialize both results."""
        encoded_dfs = [
            self.users.transform(users),
            self.posts.transform(posts.drop("text")),
        ]
        return parallel_map(users.sparkSession, materialize, encoded_dfs)

    def transform(self, views: Views) -> Views:
        return Views(views.log, *self.encode(views.users, views.posts))


def inputs_without(*excluded_cols: str) -> tuple[str, ...]:
    """Return the model's input columns except `excluded_cols`."""
    unknown = [name for name in excluded_cols if name not in MODEL_INPUTS]
    if unknown:
        raise ValueError(f"Cannot switch off unknown inputs: {', '.join(unknown)}")
    return tuple(name for name in MODEL_INPUTS if name not in excluded_cols)


def _build_pipeline(
    input_cols: Sequence[str],
    target_encoded: Sequence[str],
    one_hot: Sequence[str],
    max_slots: int,
) -> Pipeline:
    """Build the user or post feature pipeline, skipping encoder and statistics stages that have no columns."""
    stages = [
        FillMissing(
            inputCols=[name for name in input_cols if name not in USER_STATISTICS]
        )
    ]
    if columns := [name for name in one_hot if name in input_cols]:
        stages.append(OneHotEncoder(inputCols=columns, maxSlots=max_slots))
    if columns := [name for name in target_encoded if name in input_cols]:
        stages.append(TargetEncoder(inputCols=columns))
    if columns := [name for name in USER_STATISTICS if name in input_cols]:
        stages.append(UserStatistics(outputCols=columns))
    return Pipeline(stages=stages)
