"""Train `RandomForestClassifier` trees on binned examples.

Spark ML's implementation stores each example's bootstrap count for every tree. Here the counts are derived on demand
from a per-example random value (`Block.lots`). The algorithm is the same: Poisson bootstrap, sqrt(n) candidate features
per node, and Gini gain. The random numbers differ, so the forests differ as if trained with different seeds.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from feedrank.ml.binning import BinnedDataset, Block, sum_arrays
from feedrank.ml.boosting import (
    MAX_LEVEL,
    Node,
    Tree,
    split_node,
    level_sums,
    node_rows,
)
from feedrank.ml.model_files import (
    NODES_SCHEMA,
    TREES_SCHEMA,
    metadata,
    get_explicit_params,
    written,
)

_SUPPORTED_PARAMS = {"maxDepth", "numTrees", "weightCol", "seed"}
_POISSON_PMF = [math.exp(-1) / math.factorial(k) for k in range(16)]
# Inverse CDF of Poisson(1), evaluated at 2 ** 16 evenly spaced probabilities.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum(_POISSON_PMF), (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


def can_grow(classifier: Estimator) -> bool:
    """Return whether `grow_forest` supports all of the classifier's params."""
    if (
        not isinstance(classifier, RandomForestClassifier)
        or not 0 < classifier.getMaxDepth() <= MAX_LEVEL + 1
    ):
        return False
    params = get_explicit_params(classifier)
    return (
        set(params) <= _SUPPORTED_PARAMS
        and params.get("weightCol") == "weight"
        and classifier.getNumTrees() > 1
    )


def grow_forest(
    spark: SparkSession,
    examples: BinnedDataset,
    classifier: RandomForestClassifier,
    columns: Sequence[str],
) -> RandomForestClassificationModel:
    """Fit a forest on the given binned columns. Blocks must have `lots`. Each Spark job adds a level to all trees."""
    feature_indices = [list(examples.thresholds).index(name) for name in columns]
    # Round weights to multiples of this step so that their sums are exact regardless of partitioning.
    quantum = 2.0 ** (math.ceil(math.log2(len(_POISSON_PMF) * examples.weight)) - 52)
    rng = np.random.default_rng(classifier.getSeed() % (1 << 64))
    multipliers = (
        rng.integers(1 << 32, size=classifier.getNumTrees(), dtype=np.uint32) | 1
    )
    trees: list[Tree] = [{} for _ in multipliers]
    for level in range(classifier.getMaxDepth()):
        permuted_features = rng.permuted(
            np.tile(feature_indices, (len(trees), 1 << level, 1)), axis=-1
        )
        feature_subsets = permuted_features[
            ..., : math.ceil(math.sqrt(len(feature_indices)))
        ]
        sums = sum_arrays(
            examples.blocks.map(
                partial(
                    _histograms,
                    list(zip(trees, multipliers, feature_subsets)),
                    level,
                    quantum,
                )
            )
        )
        for tree, tree_sums, tree_features in zip(
            trees, sums, feature_subsets.tolist()
        ):
            for node_id, (histograms, node_features) in enumerate(
                zip(tree_sums, tree_features), 1 << level
            ):
                if node_id == 1 or node_id in tree:
                    tree.update(split_node(node_id, histograms, node_features))

    trees = list(map(_prune_tree, trees))
    nodes = [
        (tree_id, row)
        for tree_id, tree in enumerate(trees)
        for row in node_rows(tree, examples, feature_indices, _node_stats)
    ]
    build_metadata = partial(
        metadata, spark, uid=classifier.uid, defaults={"impurity": "gini"}
    )
    sizes = {"numFeatures": len(columns), "numClasses": 2, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.RandomForestClassificationModel",
        chosen=get_explicit_params(classifier),
        **sizes
    )
    tree_metadata = build_metadata(
        "classification.DecisionTreeClassificationModel",
        chosen={"maxDepth": classifier.getMaxDepth()},
    )
    tables = {
        "data": (nodes, NODES_SCHEMA),
        "treesMetadata": (
            [(tree_id, tree_metadata, 1.0) for tree_id in range(len(trees))],
            TREES_SCHEMA,
        ),
    }
    return RandomForestClassificationModel.load(written(spark, model_metadata, tables))


def _histograms(
    trees: Sequence[tuple[Tree, np.uint32, np.ndarray]],
    level: int,
    quantum: float,
    block: Block,
) -> np.ndarray:
    """Compute `level_sums` over each tree's bootstrap sample for each node's candidate features. Labels are 1 or -1."""
    quantized_weights = np.rint(block.weights / quantum).take(block.kinds)
    sums = []
    for tree, multiplier, tree_features in trees:
        bootstrap_weights = quantized_weights * _POISSON_LOOKUP.take(
            block.lots * multiplier >> 16
        )
        all_feature_sums = level_sums(
            tree, level, block, np.abs(bootstrap_weights), bootstrap_weights
        )
        sums.append(
            np.take_along_axis(
                all_feature_sums, tree_features[:, None, :, None], axis=2
            )
        )
    return quantum * np.array(sums)


def _prune_tree(tree: Tree) -> Tree:
    """Collapse each split whose two leaves predict the same class into one leaf, as Spark ML does."""
    pruned = dict(tree)
    for node_id in sorted(
        (node_id for node_id in tree if tree[node_id].input is not None), reverse=True
    ):
        left = pruned[2 * node_id]
        right = pruned[2 * node_id + 1]
        if (
            left.input is None
            and right.input is None
            and (left.residual > 0) == (right.residual > 0)
        ):
            del pruned[2 * node_id], pruned[2 * node_id + 1]
            pruned[node_id] = Node(tree[node_id].weight, tree[node_id].residual)
    return pruned


def _node_stats(node: Node) -> tuple:
    """Return the prediction, class weights and gain. Binary Gini impurity is half the variance of labels of 1 and -1."""
    class_weights = [
        (node.weight - node.residual) / 2,
        (node.weight + node.residual) / 2,
    ]
    return (
        float(node.residual > 0),
        class_weights,
        node.gain if node.input is None else node.gain / 2,
    )
