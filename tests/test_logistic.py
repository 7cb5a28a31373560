"""Tests for the large-log code path of the logistic regression baseline, using synthetic data."""

from dataclasses import replace

import pytest

from feedrank.ml.like_model import Trainer
from feedrank.ml.logistic import fit_logistic
from feedrank.operators.training_rows import Views
from feedrank.schemas import EMBEDDING_COLUMNS


def test_large_log_path_produces_same_scores_from_compact_examples(spark, monkeypatch):
    users = spark.range(0, 30, 1, 1).selectExpr(
        "id AS user_id", "nullif(id * 7 % 61, 7) AS age"
    )
    embedding_exprs = [
        f"hash(id, '{name}') / 2e9 AS {name}" for name in EMBEDDING_COLUMNS
    ]
    posts = spark.range(0, 40, 1, 1).selectExpr(
        "id AS post_id", "5 AS length", *embedding_exprs
    )
    target_expr = "int(pmod(hash(id), 60) < id % 30) AS target"
    log_exprs = (
        "timestamp_ntz'2024-01-01' AS ts",
        "id % 30 AS user_id",
        "pmod(hash(id, 1), 40L) AS post_id",
        target_expr,
    )
    views = Views(spark.range(0, 900, 1, 1).selectExpr(*log_exprs), users, posts)

    def fit_and_score():
        return [
            row.score
            for row in sorted(fit_logistic(views).score(views.pairs()).collect())
        ]

    expected = fit_and_score()
    original_prepare = Trainer.prepare
    monkeypatch.setattr(
        Trainer,
        "prepare",
        lambda *args: replace(original_prepare(*args), least_binned_views=1),
    )
    monkeypatch.setattr(
        Trainer, "fit_columns", lambda *_: pytest.fail("Wide examples were kept")
    )
    assert fit_and_score() == pytest.approx(expected, abs=1e-7)
