"""Tests for incremental jobs: reruns, new and late-arriving data, and recovery from interrupted runs."""

from pathlib import Path

import pytest

from feedrank.plans import incremental, incremental_sql, rebuild_sql
from feedrank.plans.rebuild import rebuild_recommender
from feedrank.schemas import SchemaError
from feedrank.sources.publishing import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    run_duckdb_query,
    fail_before_commit,
    collect_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize(
    "comes_later",
    [
        lambda row: row[2] % 3 == 0,
        lambda row: row[0] >= at(),
        lambda row: row[0].month < 3,
    ],
    ids=["late rows of applied months", "a month in halves", "an earlier month last"],
)
def test_snapshots_match_full_rebuild_without_rereading_files(
    spark, odd_dir, tmp_path, folder, comes_later
):
    feed = make_edge_case_tables()["feed_data"]
    assert 0 < sum(map(comes_later, feed)) < len(feed)
    data_dir = write_tables(
        tmp_path / "raw", {"feed_data": [row for row in feed if not comes_later(row)]}
    )
    incremental.refresh_user_features(spark, data_dir, folder.path)
    for file in Path(data_dir).glob("feed_data.parquet/*"):
        # Corrupt the processed file so that any attempt to reread it fails.
        file.write_bytes(b"no longer Parquet")
    write_tables(data_dir, {"feed_data": list(filter(comes_later, feed))})
    snapshots = incremental.refresh_user_features(spark, data_dir, folder.path)
    assert_same_rows(
        snapshots, run_duckdb_query(odd_dir, incremental_sql.REFRESH_USER_FEATURES)
    )


def test_late_arriving_likes_are_added_to_already_merged_week(spark, tmp_path, folder):
    for likes in ([(at(), 1, 1), (at(days=7), 1, 2)], [(at(60), 1, 3), (at(60), 1, 2)]):
        data_dir = write_tables(
            tmp_path / "raw", {"feed_data": [(*like, "view", 1) for like in likes]}
        )
        incremental.merge_likes_batches(spark, data_dir, folder.path)
    assert collect_sorted_rows(
        Warehouse(folder).read("merged_likes").drop("week_start")
    ) == [(1, 1), (1, 2), (1, 3)]


def test_partial_month_is_deferred_until_complete(spark, tmp_path, folder):
    feed = make_edge_case_tables()["feed_data"]
    data_dir = write_tables(
        tmp_path / "raw", {"feed_data": [row for row in feed if row[0] < at()]}
    )
    incremental.refresh_user_features(
        spark, data_dir, folder.path, today=at().date().isoformat()
    )
    write_tables(data_dir, {"feed_data": [row for row in feed if row[0] >= at()]})
    snapshots = incremental.refresh_user_features(spark, data_dir, folder.path)
    assert_same_rows(
        snapshots, run_duckdb_query(data_dir, incremental_sql.REFRESH_USER_FEATURES)
    )


def test_upsert_does_not_overwrite_newer_version_with_stale_update(
    spark, odd_dir, tmp_path, folder
):
    tables = make_edge_case_tables()
    stale_updates = [update for update in tables["post_updates"] if update[0] in (3, 9)]
    for batch_id, batch in enumerate(
        (
            [
                update
                for update in tables["post_updates"]
                if update not in stale_updates
            ],
            stale_updates,
        )
    ):
        data_dir = write_tables(
            tmp_path / str(batch_id),
            {"post_text": tables["post_text"], "post_updates": batch},
        )
        merged = incremental.upsert_post_table(spark, data_dir, folder.path)
    assert_same_rows(
        merged, run_duckdb_query(odd_dir, incremental_sql.UPSERT_POST_TABLE)
    )


def test_rebuild_resumes_from_first_incomplete_stage(spark, odd_dir, folder):
    with fail_before_commit("test_scores/"), pytest.raises(Stopped):
        rebuild_recommender(spark, odd_dir, folder.path)
    counts = rebuild_recommender(spark, odd_dir, folder.path)
    assert_same_rows(counts, run_duckdb_query(odd_dir, rebuild_sql.REBUILD_RECOMMENDER))
    write_counts = {name: len((folder / name).names()) for name in folder.names()}
    assert write_counts.pop("test_scores") == 2
    assert "models" in write_counts and set(write_counts.values()) == {1}


def test_rebuild_restarts_when_inputs_change(spark, tmp_path, folder):
    data_dir = write_tables(tmp_path / "raw", make_edge_case_tables())
    rebuild_recommender(spark, data_dir, folder.path, depth=1, trees=1)
    write_tables(data_dir, {"feed_data": [(at(), 987_654, 1, "view", 1)]})
    counts = rebuild_recommender(spark, data_dir, folder.path, depth=1, trees=1)
    assert_same_rows(
        counts, run_duckdb_query(data_dir, rebuild_sql.REBUILD_RECOMMENDER)
    )


def test_rebuild_validates_input_schemas_before_writing(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path / "raw", dict.fromkeys(["feed_data", "user_data", "post_text"], ())
    )
    spark.range(1).toDF("post_id").write.parquet(f"{data_dir}/post_vectors.parquet")
    with pytest.raises(SchemaError, match="post_vectors: embedding"):
        rebuild_recommender(spark, data_dir, folder.path)
    assert not folder.exists()
