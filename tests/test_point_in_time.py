"""Tests for point-in-time statistics, compared with a brute-force reference on synthetic logs."""

import random

import pytest

from feedrank.operators.activity import point_in_time_statistics
from feedrank.schemas import FEED
from tests.support import at, create_df, collect_sorted_rows


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_statistics_include_all_strictly_earlier_rows_across_periods(request, session):
    rng = random.Random(0)
    timestamps = [at(rng.randrange(12), days=rng.randrange(4)) for _ in range(400)] + [
        at(5, days=2)
    ] * 200
    log = [
        (
            ts,
            rng.choice([1, 1, 1, rng.randrange(40)]),
            7,
            "view",
            rng.choice([0, 1, None]),
        )
        for ts in timestamps
    ]
    expected = []
    for ts, user_id, post_id, _, target in log:
        history = [row for row in log if row[0] < ts]
        labels = [row[4] for row in history if row[1] == user_id and row[4] is not None]
        active_days = {row[0].date() for row in history if row[1] == user_id}
        ratios = (
            (
                len(labels) / len(active_days),
                len(labels) / len(history),
                sum(labels) / len(labels),
            )
            if labels
            else [0] * 3
        )
        expected += [(ts, user_id, post_id, target, *ratios)] * (target is not None)
    actual = point_in_time_statistics(
        create_df(request.getfixturevalue(session), log, FEED)
    )
    assert sorted(collect_sorted_rows(actual)) == sorted(expected)


def test_full_log_is_not_materialized(spark, monkeypatch):
    log = create_df(
        spark,
        [(at(second), second % 3, 7, "view", second % 2) for second in range(20_000)],
        FEED,
    )
    written_paths = []
    original_parquet = type(log.write).parquet

    def record_write(writer, path, **options):
        written_paths.append(path)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(type(log.write), "parquet", record_write)
    assert point_in_time_statistics(log).count() == 20_000
    assert sum(spark.read.parquet(path).count() for path in written_paths) < 10_000
