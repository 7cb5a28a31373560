"""Newton's method solver for fitting a `LogisticRegression` on compact examples.

Spark ML's solver stores a dense vector per example and makes dozens of passes over the data. With few features,
each pass can also accumulate the Hessian, so a few passes are enough to minimize the same loss.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from feedrank.ml.binning import Block, UnbinnedDataset, sum_arrays
from feedrank.ml.model_files import metadata, get_explicit_params, written

_SUPPORTED_PARAMS = {"maxIter", "regParam", "standardization", "tol", "weightCol"}
_EXAMPLES_PER_BATCH = 4_096
# Relative differences below this are treated as rounding error.
_EPSILON = 1e-12
_COEFFICIENTS_SCHEMA = (
    StructType()
    .add("numClasses", "integer")
    .add("numFeatures", "integer")
    .add("interceptVector", VectorUDT())
    .add("coefficientMatrix", MatrixUDT())
    .add("isMultinomial", "boolean")
)


def can_solve(classifier: Estimator) -> bool:
    """Return whether `solve` supports all the classifier's parameters and regularization ensures a unique minimum."""
    if not isinstance(classifier, LogisticRegression) or classifier.getRegParam() <= 0:
        return False
    explicit_params = get_explicit_params(classifier)
    return (
        set(explicit_params) <= _SUPPORTED_PARAMS
        and explicit_params.get("weightCol") == "weight"
    )


def solve(
    spark: SparkSession,
    examples: UnbinnedDataset,
    classifier: LogisticRegression,
    columns: Sequence[str],
) -> LogisticRegressionModel:
    """Fit a logistic regression on `examples`, which must contain both classes.

    The model expects features in `columns` order and ignores constant features.
    """
    moments = sum_arrays(examples.blocks.flatMap(_iter_dense_batches).map(_moments))
    squared_weight_sum = moments[0]
    weight_sum = moments[1]
    means = moments[2:] / moments[1]

    def compute_derivatives(
        coefficients: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        return _mean_derivatives(
            examples.blocks, np.append(0, means), coefficients, weight_sum
        )

    coefficients = np.zeros(1 + len(means))
    loss, gradient, hessian = compute_derivatives(coefficients)
    # With zero coefficients every probability is 0.5, so the Hessian is a quarter of the covariance matrix.
    variances = 4 * hessian.diagonal()[1:]
    is_active = np.append(True, variances > (_EPSILON * means) ** 2)
    scales = (
        variances / (1 - squared_weight_sum / weight_sum**2)
        if classifier.getStandardization()
        else np.ones(len(means))
    )
    penalties = np.append(0, classifier.getRegParam() * scales)

    best_loss = np.inf
    step = np.zeros(len(coefficients))
    for _ in range(classifier.getMaxIter()):
        loss = loss + penalties @ coefficients**2 / 2
        gradient = gradient + penalties * coefficients
        if loss > best_loss * (1 + _EPSILON):
            step /= 2
            coefficients = coefficients + step
        else:
            active_hessian = (hessian + np.diag(penalties))[
                np.ix_(is_active, is_active)
            ]
            best_loss, step[is_active] = loss, np.linalg.solve(
                active_hessian, gradient[is_active]
            )
            coefficients = coefficients - step
            if gradient @ step <= classifier.getTol() * loss:
                break
        loss, gradient, hessian = compute_derivatives(coefficients)

    ordered_coefficients = [
        coefficients[1 + examples.columns.index(name)] for name in columns
    ]
    intercept = DenseVector([coefficients[0] - means @ coefficients[1:]])
    matrix = DenseMatrix(1, len(columns), ordered_coefficients, True)
    metadata_json = metadata(
        spark,
        "classification.LogisticRegressionModel",
        classifier.uid,
        get_explicit_params(classifier),
        {},
    )
    tables = {
        "data": ([(2, len(columns), intercept, matrix, False)], _COEFFICIENTS_SCHEMA)
    }
    return LogisticRegressionModel.load(written(spark, metadata_json, tables))


def _iter_dense_batches(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (signed weights, design matrix) batches. The matrix starts with a column of ones for the intercept."""
    users = block.users.values()
    posts = block.posts.values()
    users = np.hstack([np.ones((len(users), 1)), users])
    for start in range(0, len(block.kinds), _EXAMPLES_PER_BATCH):
        batch = slice(start, start + _EXAMPLES_PER_BATCH)
        features = users.take(block.users.members[batch], axis=0), posts.take(
            block.posts.members[batch], axis=0
        )
        yield block.weights.take(block.kinds[batch]), np.hstack(features)


def _moments(examples: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Return the sum of squared weights, followed by the weighted sum of the feature rows."""
    signed_weights, features = examples
    return np.append(signed_weights @ signed_weights, np.abs(signed_weights) @ features)


def _mean_derivatives(
    blocks: RDD, means: np.ndarray, coefficients: np.ndarray, weight_sum: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss, gradient and Hessian at `coefficients`, with features centred on `means`."""

    def compute_batch_sums(examples: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        signed_weights = examples[0]
        features = examples[1] - means
        weights = np.abs(signed_weights)
        neg_margins = -np.sign(signed_weights) * (features @ coefficients)
        losses = np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
        error_probs = np.exp(neg_margins - losses)
        hessian = (features.T * (weights * error_probs * (1 - error_probs))) @ features
        return np.concatenate(
            [
                [weights @ losses],
                -(signed_weights * error_probs) @ features,
                hessian.ravel(),
            ]
        )

    (loss,), gradient, hessian = np.split(
        sum_arrays(blocks.flatMap(_iter_dense_batches).map(compute_batch_sums))
        / weight_sum,
        [1, 1 + len(coefficients)],
    )
    return loss, gradient, hessian.reshape(len(coefficients), -1)
