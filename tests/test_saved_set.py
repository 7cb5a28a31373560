"""Tests that the two models trained from a saved training set share feature preparation."""

from feedrank.ml.features import UserStatisticsModel
from feedrank.ml.like_model import LikeModel, Trainer
from feedrank.ml.store import ModelStore
from feedrank.plans.training import train_from_saved_set


def test_rows_are_encoded_once_and_scored_once_by_each_model(
    spark, odd_dir, folder, monkeypatch
):
    calls = []
    original_prepare = Trainer.prepare
    original_score = LikeModel.score
    monkeypatch.setattr(
        Trainer,
        "prepare",
        lambda *args: calls.append("prepare") or original_prepare(*args),
    )
    monkeypatch.setattr(
        LikeModel, "score", lambda *args: calls.append("score") or original_score(*args)
    )
    train_from_saved_set(spark, odd_dir, folder.path, "likes")
    assert calls == ["prepare", "score", "score"]
    stages = [
        ModelStore.within(folder).load(name).features.users.stages[-1]
        for name in ("likes", "likes_profile")
    ]
    assert [isinstance(stage, UserStatisticsModel) for stage in stages] == [True, False]
