"""Train `GBTClassifier` trees on binned examples.

Spark ML's implementation caches on the order of a hundred bytes of objects per example. Once these exceed executor
memory, it reads them from disk for every level of every tree. Here each level is a single histogram aggregation over
compact blocks. The loss, thresholds and split gain are the same, and the result is a standard Spark ML model. Spark ML
breaks ties between equivalent splits through rounding error, so the two models may then score unseen rows differently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

from feedrank.ml.binning import BinnedDataset, Block, EntityBins, sum_arrays
from feedrank.ml.model_files import (
    NODES_SCHEMA,
    TREES_SCHEMA,
    metadata,
    get_explicit_params,
    written,
)

# A user's or post's split decisions at all nodes above this level fit in a 64-bit mask.
MAX_LEVEL = 6
_SUPPORTED_PARAMS = {"maxDepth", "maxIter", "stepSize", "weightCol", "seed"}


class Node(NamedTuple):
    """A node's total weight and weighted residual. At a split, examples whose feature `input` exceeds `bin` go right."""

    weight: float
    residual: float
    input: int | None = None
    bin: int | None = None
    gain: float = -1.0


# Nodes keyed by ID: the root is 1, and the children of n are 2n and 2n + 1.
Tree = dict[int, Node]
# A block and its examples' current margins (half log-odds), which are `None` before the first tree.
_ScoredBlock = tuple[Block, np.ndarray | None]


def can_boost(classifier: Estimator) -> bool:
    """Return whether `boost` supports all of the classifier's params."""
    if (
        not isinstance(classifier, GBTClassifier)
        or not 0 < classifier.getMaxDepth() <= MAX_LEVEL
    ):
        return False
    params = get_explicit_params(classifier)
    return set(params) <= _SUPPORTED_PARAMS and params.get("weightCol") == "weight"


def boost(
    spark: SparkSession,
    examples: BinnedDataset,
    classifier: GBTClassifier,
    columns: Sequence[str],
) -> GBTClassificationModel:
    """Fit a GBT model on the given binned columns. Ties between splits go to the first column, then the lowest bin."""
    feature_indices = [list(examples.thresholds).index(name) for name in columns]
    # Round terms to multiples of this step so that their sums are exact regardless of partitioning.
    quantum = 2.0 ** (math.ceil(math.log2(4 * examples.weight)) - 52)
    tree_weights = [1.0] + [classifier.getStepSize()] * (classifier.getMaxIter() - 1)
    scored = prev_scored = examples.blocks.map(lambda block: (block, None))
    trees = []
    try:
        for rate in tree_weights:
            trees.append(
                _grow_tree(scored, feature_indices, classifier.getMaxDepth(), quantum)
            )
            prev_scored.unpersist()
            prev_scored, scored = scored, scored.map(
                partial(_update_margins, trees[-1], rate)
            )
            scored.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        prev_scored.unpersist()
        scored.unpersist()
    nodes = [
        (tree_id, row)
        for tree_id, tree in enumerate(trees)
        for row in node_rows(tree, examples, feature_indices, _node_stats)
    ]
    return _to_spark_model(spark, classifier, nodes, tree_weights, len(columns))


def _grow_tree(
    scored: RDD, feature_indices: list[int], max_depth: int, quantum: float
) -> Tree:
    """Grow the next tree with one Spark job per level, using histogram subtraction for each split's heavier child."""
    tree: Tree = {}
    parent_sums = None
    for level in range(max_depth):
        sums = sum_arrays(scored.map(partial(_histograms, dict(tree), level, quantum)))
        for lighter_idx in np.flatnonzero(_lighter_child_mask(tree, level)):
            sums[lighter_idx ^ 1] = parent_sums[lighter_idx // 2] - sums[lighter_idx]
        parent_sums = sums
        for node_id, histograms in enumerate(sums, 1 << level):
            if node_id == 1 or node_id in tree:
                tree |= split_node(
                    node_id, histograms[:, feature_indices], feature_indices
                )
        if max(tree) < 2 << level:
            break
    return tree


def _lighter_child_mask(tree: Tree, level: int) -> np.ndarray:
    """Return a left-to-right mask of a level's nodes marking each split's lower-weight child. Ties go left."""
    is_lighter = np.zeros(1 << level, bool)
    for left_id in range(1 << level, 2 << level, 2):
        if left_id in tree:
            is_lighter[
                left_id
                - (1 << level)
                + (tree[left_id + 1].weight < tree[left_id].weight)
            ] = True
    return is_lighter


def split_node(
    node_id: int, histograms: np.ndarray, feature_indices: list[int]
) -> Tree:
    """Return the node, plus the children of its best split if that reduces the residual variance."""
    left = histograms.cumsum(axis=-1)
    right, (weight, residual) = left[..., -1:] - left, left[:, 0, -1].tolist()
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / weight) ** 2
        )
    gains[(left[0] == 0) | (right[0] == 0)] = 0
    best_feature, best_bin = divmod(int(gains.argmax()), gains.shape[-1])
    if gains[best_feature, best_bin] <= 0:
        return {node_id: Node(weight, residual)}
    return {
        node_id: Node(
            weight,
            residual,
            feature_indices[best_feature],
            best_bin,
            float(gains[best_feature, best_bin]),
        ),
        2 * node_id: Node(*left[:, best_feature, best_bin].tolist()),
        2 * node_id + 1: Node(*right[:, best_feature, best_bin].tolist()),
    }


def _node_indices(tree: Tree, level: int, block: Block) -> np.ndarray:
    """Return each example's left-to-right node index within a level. Examples that reach a leaf earlier go left."""
    mask_type = np.min_scalar_type((1 << (1 << level)) - 1).type
    decisions = np.zeros(len(block.kinds), mask_type)
    feature_offset = 0
    for entity in (block.users, block.posts):
        entity_decisions = np.zeros(entity.bins.shape[1], mask_type)
        for node_id, node in tree.items():
            if node.input is not None and 0 <= node.input - feature_offset < len(
                entity.bins
            ):
                entity_decisions |= (
                    entity.bins[node.input - feature_offset] > node.bin
                ).astype(mask_type) << mask_type(node_id)
        decisions |= entity_decisions.take(entity.members)
        feature_offset += len(entity.bins)
    node_ids = np.ones(len(decisions), mask_type)
    for _ in range(level):
        node_ids += node_ids + (decisions >> node_ids & mask_type(1))
    return (node_ids - mask_type(1 << level)).astype(np.intp)


def _update_margins(tree: Tree, rate: float, scored: _ScoredBlock) -> _ScoredBlock:
    block, margins = scored
    depth = max(tree).bit_length() - 1
    leaf_values = np.zeros(1 << depth)
    for node_id, node in tree.items():
        if node.input is None:
            leaf_values[
                (node_id << depth + 1 - node_id.bit_length()) - len(leaf_values)
            ] = rate * (node.residual / node.weight)
    deltas = leaf_values.take(_node_indices(tree, depth, block))
    return block, deltas if margins is None else margins + deltas


def _histograms(
    tree: Tree, level: int, quantum: float, scored: _ScoredBlock
) -> np.ndarray:
    """Compute the `level_sums` of the current residuals, for the root or the nodes in `_lighter_child_mask`."""
    block, margins = scored
    if level:
        row_indices = np.flatnonzero(
            _lighter_child_mask(tree, level).take(_node_indices(tree, level, block))
        )
        entities = (
            entity._replace(members=entity.members.take(row_indices))
            for entity in (block.users, block.posts)
        )
        block = Block(*entities, block.weights, block.kinds.take(row_indices))
        margins = None if margins is None else margins.take(row_indices)
    quantized_weights = np.rint(block.weights / quantum)
    weight_indices = block.kinds.astype(np.intp)
    weights = np.abs(quantized_weights).take(weight_indices)
    residuals = quantized_weights.take(weight_indices)
    if margins is not None:
        residuals = np.rint(
            4
            * residuals
            / (
                1
                + np.exp(
                    (2 * np.sign(quantized_weights)).take(weight_indices) * margins
                )
            )
        )
    return quantum * level_sums(tree, level, block, weights, residuals)


def level_sums(
    tree: Tree, level: int, block: Block, weights: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Sum weights and weighted residuals by feature and bin for each node of a level."""
    node_indices = _node_indices(tree, level, block)
    sums = [
        feature_sums
        for entity in block[:2]
        for feature_sums in _sum_by_bin(
            entity, node_indices, 1 << level, [weights, residuals]
        )
    ]
    return np.reshape(
        sums, (len(sums), 2, 1 << level, block.users.bin_count)
    ).transpose(2, 1, 0, 3)


def _sum_by_bin(
    entity: EntityBins,
    node_indices: np.ndarray,
    num_nodes: int,
    terms: list[np.ndarray],
) -> list[list[np.ndarray]]:
    """Sum the terms by node and bin for each feature of one entity (users or posts)."""
    members, num_members = entity.members, entity.bins.shape[1]
    if num_nodes * num_members < len(members):
        # Pre-aggregate by node and member once, then reuse the result for all of the entity's features.
        group_keys = node_indices * num_members + members
        terms = [
            np.bincount(group_keys, term, num_nodes * num_members) for term in terms
        ]
        nonempty_keys = np.flatnonzero(terms[0])
        (node_indices, members), terms = np.divmod(nonempty_keys, num_members), [
            term[nonempty_keys] for term in terms
        ]
    keys_by_feature = (
        node_indices * entity.bin_count + bins.take(members) for bins in entity.bins
    )
    return [
        [np.bincount(group_keys, term, num_nodes * entity.bin_count) for term in terms]
        for group_keys in keys_by_feature
    ]


def _node_stats(node: Node) -> tuple:
    return (
        node.residual / node.weight,
        [node.weight, node.residual, math.nan],
        node.gain,
    )


def node_rows(
    tree: Tree,
    examples: BinnedDataset,
    feature_indices: list[int],
    stats_fn: Callable[[Node], tuple],
) -> list[tuple]:
    """Convert a tree to `NODES_SCHEMA` rows, taking each node's prediction, impurity stats and gain from `stats_fn`.

    Impurities and unweighted counts are placeholders, as neither scoring nor feature importance needs them.
    """
    row_ids = {node_id: idx for idx, node_id in enumerate(sorted(tree))}
    thresholds = list(examples.thresholds.values())
    rows = []
    for node_id, node in tree.items():
        split_fields = -1, -1, (-1, [], -1)
        if node.input is not None:
            split = (
                feature_indices.index(node.input),
                [float(thresholds[node.input][node.bin])],
                -1,
            )
            split_fields = row_ids[2 * node_id], row_ids[2 * node_id + 1], split
        prediction, impurity_stats, gain = stats_fn(node)
        rows.append(
            (
                row_ids[node_id],
                prediction,
                math.nan,
                impurity_stats,
                -1,
                gain,
                *split_fields,
            )
        )
    return rows


def _to_spark_model(
    spark: SparkSession,
    classifier: GBTClassifier,
    nodes: list[tuple],
    tree_weights: list[float],
    num_features: int,
) -> GBTClassificationModel:
    build_metadata = partial(
        metadata, spark, uid=classifier.uid, defaults={"impurity": "variance"}
    )
    sizes = {"numFeatures": num_features, "numTrees": len(tree_weights)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel",
        chosen=get_explicit_params(classifier),
        **sizes,
    )
    tree_metadata = build_metadata(
        "regression.DecisionTreeRegressionModel",
        chosen={"maxDepth": classifier.getMaxDepth()},
    )
    trees = [
        (tree_id, tree_metadata, rate) for tree_id, rate in enumerate(tree_weights)
    ]
    return GBTClassificationModel.load(
        written(
            spark,
            model_metadata,
            {"data": (nodes, NODES_SCHEMA), "treesMetadata": (trees, TREES_SCHEMA)},
        )
    )
