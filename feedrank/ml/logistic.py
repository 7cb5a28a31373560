"""Class-balanced logistic regression baseline on the numeric inputs."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_pop, struct, when

from feedrank.functions.events import is_positive
from feedrank.ml.like_model import LikeModel, Trainer
from feedrank.operators.training_rows import Views
from feedrank.schemas import EMBEDDING_COLUMNS

LOGISTIC_INPUTS = ("age", "length", *EMBEDDING_COLUMNS, "user_like_ratio")
# L2 regularization strength: adds RIDGE_PENALTY * sum(coefficients ** 2) / 2 to the loss.
RIDGE_PENALTY = 0.01

_SCALED_COLUMNS = [f"{name}_scaled" for name in LOGISTIC_INPUTS]


def fit_logistic(train: Views) -> LikeModel | None:
    """Fit the baseline to convergence. Return `None` if `train` lacks a class, as the loss then has no minimum."""
    if train.log.select(is_positive()).distinct().count() < 2:
        return None
    trainer = Trainer.prepare(train, LOGISTIC_INPUTS)
    classifier = LogisticRegression(
        weightCol="weight",
        regParam=RIDGE_PENALTY,
        standardization=False,
        maxIter=500,
        tol=1e-14,
    )
    scale_exprs = _standardization_exprs(trainer.encoded(train.log))
    # Scale the user and post tables before the join so that the examples of a large log stay compact.
    users, posts = (
        table.selectExpr(
            key, *[scale_exprs[name] for name in scale_exprs if name in table.columns]
        )
        for key, table in (
            ("user_id", trainer.train.users),
            ("post_id", trainer.train.posts),
        )
    )
    model = replace(trainer, train=Views(train.log, users, posts)).fit(
        classifier, _SCALED_COLUMNS
    )
    standardizer = SQLTransformer(
        statement=f"SELECT *, {', '.join(scale_exprs.values())} FROM __THIS__"
    )
    return LikeModel(model.features, PipelineModel([standardizer, *model.head.stages]))


def _standardization_exprs(df: DataFrame) -> dict[str, str]:
    """Build SQL expressions that standardize each input by its unweighted mean and population standard deviation.

    Constant inputs become 0. `StandardScaler` uses the sample standard deviation and the classifier's
    built-in standardization uses the class weights. Either would change the effective L2 penalty.
    """
    moments = [
        struct(avg(name), when(F.min(name) < F.max(name), stddev_pop(name)))
        for name in LOGISTIC_INPUTS
    ]
    return {
        name: (
            f"({name} - {mean!r}D) / {stddev!r}D AS {alias}"
            if stddev
            else f"0D AS {alias}"
        )
        for name, alias, (mean, stddev) in zip(
            LOGISTIC_INPUTS, _SCALED_COLUMNS, df.agg(*moments).first()
        )
    }
