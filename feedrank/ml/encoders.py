"""Pipeline stages for categorical encoding. Levels are matched exactly, and null is its own level."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from feedrank.functions.events import like_rate
from feedrank.functions.numbers import sum_columns
from feedrank.ml.stages import Stage, TableModel
from feedrank.operators.frames import levels
from feedrank.operators.joins import lookup_join
from feedrank.sources.scratch import materialize

MAX_ONE_HOT_SLOTS = 4_096

_LABEL_COUNTS = ("labelled_rows", "positives")


def code_column(column: str) -> str:
    return f"{column}_code"


def hot_column(column: str) -> str:
    return f"{column}_hot"


class TargetEncoderModel(TableModel, HasInputCols):
    """Adds `<column>_code` from a lookup table of `column_name`, `level`, `train_rows` and `encoded`."""

    prior = Param(
        Params._dummy(), "prior", "the code of unseen levels", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Wrap each join key in a struct to make the join null-safe.
        keyed_df = dataset.withColumns(
            {f"_{name}": _level_key(name) for name in self.getInputCols()}
        )
        encoded_df = keyed_df
        for name in self.getInputCols():
            lookup_df = self.table.filter(col("column_name") == name)
            lookup_df = lookup_df.select(
                _level_key("level").alias(f"_{name}"),
                col("encoded").alias(code_column(name)),
            )
            encoded_df = lookup_join(
                encoded_df, lookup_df, [f"_{name}"], "left", probe=keyed_df
            )
        output_cols = [code_column(name) for name in self.getInputCols()]
        return encoded_df.select(*dataset.columns, *output_cols).fillna(
            self.getOrDefault(self.prior), output_cols
        )

    def codes_with(self, dataset: DataFrame) -> DataFrame:
        """Return the fitted lookup table plus any unseen levels in `dataset`, encoded as the prior."""
        levels_df = levels(dataset, self.getInputCols()).unionByName(
            self.table, allowMissingColumns=True
        )
        encoded = coalesce(F.max("encoded"), lit(self.getOrDefault(self.prior)))
        return levels_df.groupBy("column_name", "level").agg(
            *sum_columns("train_rows"), encoded.alias("encoded")
        )


class TargetEncoder(Stage, Estimator, HasInputCols):
    """Learns each level's like rate, shrinking rare levels towards the overall rate.

    Expects pre-aggregated rows, such as one per user, with the counts `labelled_rows` and `positives`.
    A level with n rows gets the weight 1 / (1 + exp((midpoint - n) / smoothing)), following
    Micci-Barreca (2001); a level seen once gets the prior. Spark's own encoder uses additive smoothing.
    """

    midpoint = Param(
        Params._dummy(),
        "midpoint",
        "rows at which a level counts half",
        TypeConverters.toFloat,
    )
    smoothing = Param(
        Params._dummy(),
        "smoothing",
        "how slowly trust grows with rows",
        TypeConverters.toFloat,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(midpoint=1.0, smoothing=1.0)

    def _fit(self, dataset: DataFrame) -> TargetEncoderModel:
        levels_df = levels(dataset, self.getInputCols(), keep=_LABEL_COUNTS)
        counts_df = materialize(
            levels_df.groupBy("column_name", "level").agg(*sum_columns(*_LABEL_COUNTS))
        )
        # Each row is counted once per column, so the rate across all columns equals the overall like rate.
        (prior,) = (
            counts_df.agg(*sum_columns(*_LABEL_COUNTS))
            .select(zeroifnull(like_rate()))
            .first()
        )

        row_count = col("labelled_rows")
        weight = 1 / (
            1
            + exp(
                (self.getOrDefault(self.midpoint) - row_count)
                / self.getOrDefault(self.smoothing)
            )
        )
        encoded = when(
            row_count > 1, weight * like_rate() + (1 - weight) * prior
        ).otherwise(prior)
        lookup_df = counts_df.select(
            "column_name",
            "level",
            row_count.alias("train_rows"),
            encoded.alias("encoded"),
        )
        return TargetEncoderModel(lookup_df, inputCols=self.getInputCols(), prior=prior)


class OneHotEncoderModel(Stage, Model):
    """Adds `<column>_hot`, an array with one 0/1 slot per fitted level; an unseen value is all zeros."""

    levels = Param(Params._dummy(), "levels", "the ordered levels of each column")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                hot_column(name): array(
                    *[col(name).eqNullSafe(level) for level in column_levels]
                ).cast("array<int>")
                for name, column_levels in self.getOrDefault(self.levels).items()
            }
        )


class OneHotEncoder(Stage, Estimator, HasInputCols):
    """Learns the levels of low-cardinality integer or string columns: ascending, null first, none dropped.

    Every row gets a slot per level, so fitting fails if the total number of levels exceeds `maxSlots`.
    """

    maxSlots = Param(
        Params._dummy(),
        "maxSlots",
        "the most levels of all columns",
        TypeConverters.toInt,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(maxSlots=MAX_ONE_HOT_SLOTS)

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        max_slots = self.getOrDefault(self.maxSlots)
        distinct_levels = (
            levels(dataset, self.getInputCols()).distinct().take(max_slots + 1)
        )
        if len(distinct_levels) > max_slots:
            raise ValueError(
                f"More than {max_slots} levels; raise maxSlots or use TargetEncoder for such columns"
            )
        levels_by_column = {name: [] for name in self.getInputCols()}
        for name, level in distinct_levels:
            is_integer = level is not None and isinstance(
                dataset.schema[name].dataType, IntegralType
            )
            levels_by_column[name].append(int(level) if is_integer else level)
        for column_levels in levels_by_column.values():
            column_levels.sort(key=lambda level: (level is not None, level))
        return OneHotEncoderModel(levels=levels_by_column)


def _level_key(column: str) -> Column:
    return struct(col(column).cast("string").alias("level"))
