"""Tests for aggregating a large log into weighted examples, compared with Spark's groupBy and sort on synthetic data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import monotonically_increasing_id

from feedrank.ml import boosting, folding
from feedrank.ml.binning import Block, EntityBins, binned
from feedrank.ml.folding import EXAMPLE_KEY, POSITION_COLUMNS
from feedrank.ml.like_model import SEED, Trainer
from feedrank.operators.training_rows import Views
from feedrank.sources.scratch import materialize


def make_skewed_trainer(spark):
    """Build a Trainer on skewed data that includes negative, very large and null IDs.

    One user has about a third of the views, and one user-post pair has a tenth.
    """
    user_expr = "CASE WHEN id % 10 = 0 THEN 5 WHEN id % 3 = 0 THEN -7 ELSE nullif(hash(id) % 40, 9) END * 100000000000000001"
    post_expr = "IF(id % 10 = 0, 1, nullif(hash(id, 1) % 90L, 9))"
    log = spark.range(30_000).selectExpr(
        f"{user_expr} user_id",
        f"{post_expr} post_id",
        "int(hash(id, 2) % 5 = 0) target",
    )
    users = spark.range(-40, 40).selectExpr(
        "id * 100000000000000001 AS user_id", "id + 60 AS age"
    )
    posts = spark.range(-90, 90).selectExpr("id AS post_id", "id * id AS length")
    class_counts = dict(log.groupBy("target").count().collect())
    return Trainer(
        None,
        Views(*map(materialize, (log, users, posts))),
        class_counts,
        0.0,
        least_binned_views=1,
    )


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_example_positions_match_spark_layout_and_all_non_null_examples_are_binned(
    request, session
):
    trainer = make_skewed_trainer(request.getfixturevalue(session))
    examples, positions = trainer._stored_examples()
    by_position = {
        row[:3]: row[3:]
        for row in examples.log.select(
            *POSITION_COLUMNS, *EXAMPLE_KEY, "weight"
        ).collect()
    }
    actual = [
        (row[0], *by_position[row[1:]])
        for row in positions.select(
            monotonically_increasing_id(), *POSITION_COLUMNS
        ).collect()
    ]
    expected = trainer._laid_out(trainer.examples()).select(
        monotonically_increasing_id(), "*"
    )
    assert actual == list(map(tuple, expected.collect()))
    with binned(examples, positions, ["age", "length"], SEED) as binned_data:
        assert (
            binned_data.blocks.map(lambda block: len(block.kinds)).sum()
            == trainer.examples().dropna().count()
        )


def test_duplicates_are_aggregated_and_packed_into_one_row_per_range_before_shuffle():
    views = pa.table(
        {
            "user_id": np.arange(6000) % 6,
            **dict.fromkeys(("post_id", "label", "part"), [0] * 6000),
        }
    )
    (batch,) = folding._partition_by_range(
        views.take([2, 2]), iter(views.to_batches(100))
    )
    assert batch.select(["range", "user_id", "count"]).to_pydict() == {
        "range": [0, 2],
        "user_id": [[0, 1], [2, 3, 4, 5]],
        "count": [[1000] * 2, [1000] * 4],
    }


def test_histogram_is_computed_only_for_smaller_child_of_split():
    users = EntityBins(np.array([[0, 1]], np.uint8), np.array([0, 0, 0, 1], np.uint8))
    posts = EntityBins(np.zeros((1, 1), np.uint8), np.zeros(4, np.uint8))
    block = Block(users, posts, np.ones(1), np.zeros(4, np.uint8))
    tree = {
        1: boosting.Node(4, 4, 0, 0),
        2: boosting.Node(3, 3),
        3: boosting.Node(1, 1),
    }
    assert boosting._histograms(tree, 1, 1.0, (block, None))[:, 0, 0].sum(
        axis=1
    ).tolist() == [0, 1]
