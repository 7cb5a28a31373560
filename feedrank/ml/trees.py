"""All-pairs scoring and staged prediction for fitted gradient-boosted trees, which Spark ML does not provide.

`TreeScorer` scores many users against many posts. Every feature belongs to either the user or the post,
so a pair reaches a leaf when the user and the post each satisfy their own split conditions.
The log-odds of all pairs are then one matrix product, (users x leaves) @ (leaves x posts), which is
exact and far cheaper than traversing the trees for each pair.

`staged_log_odds` scores rows with only the first N trees, and `truncate_ensemble` builds a model from them.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, pandas_udf, struct

from feedrank.ml.like_model import LikeModel
from feedrank.ml.model_files import NODES_SCHEMA, TREES_SCHEMA, written
from feedrank.sources.scratch import scratch_path

# Leaf values are rounded to multiples of this. Their sums are then exact in any order, so a score
# does not depend on which other users and posts are in the same batch.
_QUANTIZATION_STEP = 2.0**-43


class SplitCondition(NamedTuple):
    """A condition on the path to a leaf, satisfied when `(column > value) == above`."""

    column: str
    value: float
    above: bool


class Leaf(NamedTuple):
    """A leaf's zero-based tree index, split conditions (`tests`) and log-odds contribution to matching rows."""

    tree: int
    tests: frozenset[SplitCondition]
    log_odds: float


def extract_leaves(model: LikeModel) -> list[Leaf]:
    """Return all leaves of a gradient-boosted tree model."""
    if not isinstance(model.classifier, GBTClassificationModel):
        raise TypeError(
            f"Expected boosted trees, not {type(model.classifier).__name__}"
        )
    columns = model.columns
    nodes = _load_tree_nodes(model.classifier)

    def iter_leaves(
        tree_id: int, node_id: int, conditions: frozenset[SplitCondition]
    ) -> Iterator[tuple[frozenset[SplitCondition], float]]:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            yield conditions, node.prediction
            return
        (threshold,) = node.split.leftCategoriesOrThreshold
        for child_id, above in ((node.leftChild, False), (node.rightChild, True)):
            yield from iter_leaves(
                tree_id,
                child_id,
                conditions
                | {SplitCondition(columns[node.split.featureIndex], threshold, above)},
            )

    # Spark's boosted trees predict half the log-odds.
    return [
        Leaf(
            tree_id,
            conditions,
            round(2 * weight * prediction / _QUANTIZATION_STEP) * _QUANTIZATION_STEP,
        )
        for tree_id, weight in enumerate(model.classifier.treeWeights)
        for conditions, prediction in iter_leaves(tree_id, 0, frozenset())
    ]


@dataclass(frozen=True)
class TreeScorer:
    """A `PairScorer` that returns the model's like probability.

    `groups` maps each set of user conditions to the leaves that share it. The leaves keep only their post conditions.
    """

    groups: dict[frozenset[SplitCondition], list[Leaf]]

    def __call__(self, users: pd.DataFrame, posts: pd.DataFrame) -> np.ndarray:
        membership = self._membership(users).astype(np.float64)
        evaluate_posts = _make_condition_evaluator(posts)
        group_log_odds = [
            sum(evaluate_posts(leaf.tests) * leaf.log_odds for leaf in leaves)
            for leaves in self.groups.values()
        ]
        return 1 / (1 + np.exp(-(membership.T @ np.array(group_log_odds))))

    def user_kind(self) -> Column:
        """Return a bitmask of the `groups` an encoded user matches. Equal bitmasks give equal scores on every post."""
        columns = sorted(
            {condition.column for conditions in self.groups for condition in conditions}
        )

        @pandas_udf("binary")
        def pack_membership(users: pd.DataFrame) -> pd.Series:
            return pd.Series(map(bytes, np.packbits(self._membership(users).T, axis=1)))

        return pack_membership(struct(*columns)) if columns else lit(b"")

    def _membership(self, users: pd.DataFrame) -> np.ndarray:
        evaluate_users = _make_condition_evaluator(users)
        return np.array([evaluate_users(conditions) for conditions in self.groups])


def build_tree_scorer(model: LikeModel, user_columns: Sequence[str]) -> TreeScorer:
    """Build a scorer that treats `user_columns` as user features and all other inputs as post features."""
    groups = defaultdict(list)
    for leaf in extract_leaves(model):
        user_conditions = frozenset(
            condition for condition in leaf.tests if condition.column in user_columns
        )
        groups[user_conditions].append(
            leaf._replace(tests=leaf.tests - user_conditions)
        )
    return TreeScorer(dict(groups))


def staged_log_odds(model: LikeModel, tree_counts: Sequence[int]) -> Column:
    """Return an array column with each encoded row's log-odds from the first N trees, for each N in `tree_counts`.

    Boosting never updates earlier trees, so the results match models trained with fewer iterations.
    """
    leaves_by_tree = defaultdict(list)
    for leaf in extract_leaves(model):
        leaves_by_tree[leaf.tree].append(leaf)
    columns = model.columns
    conditions = list(
        {
            condition
            for leaves in leaves_by_tree.values()
            for leaf in leaves
            for condition in leaf.tests
        }
    )
    condition_indices = {
        condition: index for index, condition in enumerate(conditions, 1)
    }
    trees = [
        _tree_to_arrays(leaves_by_tree[tree_id], condition_indices)
        for tree_id in range(max(tree_counts))
    ]

    @arrow_udf("array<double>")
    def predict_staged(*inputs: pa.Array) -> pa.Array:
        values = {
            name: column.to_numpy(zero_copy_only=False)
            for name, column in zip(columns, inputs)
        }
        condition_masks = np.ones((1 + len(conditions), len(inputs[0])), np.uint8)
        for index, condition in enumerate(conditions, 1):
            condition_masks[index] = (
                values[condition.column] > condition.value
            ) == condition.above
        tree_log_odds = []
        for paths, log_odds in trees:
            leaf_masks = np.bitwise_and.reduce(condition_masks[paths], axis=1)
            leaf_indices = np.arange(len(paths), dtype=np.min_scalar_type(len(paths)))
            tree_log_odds.append(
                log_odds.take((leaf_masks * leaf_indices[:, None]).max(axis=0))
            )
        predictions = np.cumsum(tree_log_odds, axis=0)[np.array(tree_counts) - 1].T
        return pa.ListArray.from_arrays(
            np.arange(len(predictions) + 1) * len(tree_counts), predictions.ravel()
        )

    return predict_staged(*[col(name).cast("double") for name in columns])


def truncate_ensemble(model: LikeModel, num_trees: int) -> LikeModel:
    """Return a model with at most the first `num_trees` trees, equivalent to stopping training there."""
    if num_trees >= model.classifier.getNumTrees:
        return model
    spark = SparkSession.active()
    path = scratch_path(spark)
    model.classifier.save(path)
    metadata = json.loads(spark.read.text(f"{path}/metadata").first().value)
    metadata["numTrees"] = metadata["paramMap"]["maxIter"] = num_trees
    tables = {
        name: (
            [
                tuple(row)
                for row in spark.read.parquet(f"{path}/{name}").collect()
                if row[0] < num_trees
            ],
            schema,
        )
        for name, schema in (("data", NODES_SCHEMA), ("treesMetadata", TREES_SCHEMA))
    }
    truncated = GBTClassificationModel.load(
        written(spark, json.dumps(metadata), tables)
    )
    return LikeModel(
        model.features, PipelineModel([*model.head.stages[:-1], truncated])
    )


def _tree_to_arrays(
    leaves: Sequence[Leaf], condition_indices: dict[SplitCondition, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of each leaf's condition indices and an array of leaf log-odds."""
    paths = np.zeros(
        (len(leaves), max(1, *(len(leaf.tests) for leaf in leaves))), np.intp
    )
    for path, leaf in zip(paths, leaves):
        path[: len(leaf.tests)] = [
            condition_indices[condition] for condition in leaf.tests
        ]
    return paths, np.array([leaf.log_odds for leaf in leaves])


def _load_tree_nodes(classifier: GBTClassificationModel) -> dict[tuple[int, int], Row]:
    """Load the nodes, keyed by (tree ID, node ID), via Spark ML's backward-compatible persistence format."""
    spark = SparkSession.active()
    path = scratch_path(spark)
    classifier.save(path)
    return {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{path}/data").collect()
    }


def _make_condition_evaluator(
    pdf: pd.DataFrame,
) -> Callable[[Iterable[SplitCondition]], np.ndarray]:
    """Build a function that returns a mask of the rows satisfying all given conditions, caching each condition."""

    @cache
    def evaluate_condition(condition: SplitCondition) -> np.ndarray:
        return (
            pdf[condition.column].to_numpy(np.float64) > condition.value
        ) == condition.above

    def evaluate_all(conditions: Iterable[SplitCondition]) -> np.ndarray:
        mask = np.ones(len(pdf), dtype=bool)
        for condition in conditions:
            mask &= evaluate_condition(condition)
        return mask

    return evaluate_all
