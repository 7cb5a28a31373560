"""Streaming results must not depend on micro-batch boundaries, arrival order or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from feedrank.plans import ingestion_sql, streams, streams_sql
from feedrank.schemas import FEED
from feedrank.sources.inputs import RawTables
from feedrank.sources.tables import Table
from feedrank.streaming.ingest import LineIngestJob
from feedrank.streaming.labels import ViewLabellingJob
from feedrank.streaming.serving import LiveUserStatisticsJob
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    run_duckdb_query,
    fail_before_commit,
    collect_sorted_rows,
    write_tables,
)


def make_out_of_order_batches(rows, num_batches=3):
    """Split the rows into randomly ordered batches so that most of them arrive late."""
    shuffled = random.Random(5).sample(rows, len(rows))
    return [shuffled[i::num_batches] for i in range(num_batches)]


@pytest.mark.parametrize(
    "name, streamed, last_write",
    [
        ("stream_ingest_feed_csv", "feed_export", "load_report"),
        ("stream_likes_table", "feed_data", "likes"),
        ("stream_user_features", "feed_data", "user_months"),
        ("stream_topic_engagement", "feed_data", "topic_hours"),
        ("stream_label_views", "feed_data", "labelled_views"),
    ],
)
def test_late_data_and_mid_batch_failure_do_not_affect_results(
    spark, tmp_path, folder, name, streamed, last_write
):
    job = getattr(streams, name)
    tables = make_edge_case_tables()
    first, second, third = make_out_of_order_batches(tables[streamed])
    data_dir = write_tables(
        tmp_path / "raw", {"post_text": tables["post_text"], streamed: first}
    )
    job(spark, data_dir, folder.path)
    write_tables(data_dir, {streamed: second})
    with fail_before_commit(f"{last_write}/00000002"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, data_dir, folder.path)
    write_tables(data_dir, {streamed: third})
    assert_same_rows(
        job(spark, data_dir, folder.path),
        run_duckdb_query(data_dir, getattr(streams_sql, name.upper())),
    )


def test_ingest_writes_each_line_exactly_once_across_micro_batches(
    spark, tmp_path, folder
):
    for lines in make_out_of_order_batches(make_edge_case_tables()["feed_export"], 4):
        data_dir = write_tables(tmp_path / "raw", {"feed_export": lines})
    job = LineIngestJob(folder)
    for _ in range(2):
        job.catch_up(
            RawTables(spark, data_dir).stream("feed_export", bytes_per_batch=1)
        )
    assert len(job.log.paths()) == 4
    assert_same_rows(
        job.log.read(), run_duckdb_query(data_dir, ingestion_sql.INGEST_FEED_CSV)
    )
    assert_same_rows(
        job.quarantine.read(),
        run_duckdb_query(data_dir, ingestion_sql.FEED_CSV_QUARANTINE),
    )


@pytest.mark.parametrize("likes_first", [True, False])
def test_like_labels_views_in_preceding_minute(spark, tmp_path, folder, likes_first):
    seconds = [39.999999, 40, 70, 100, 100, 100.000001]
    views = [(at(second), 1, 1, "view", None) for second in seconds] + [
        (at(100), 1, 2, "view", 1)
    ]
    likes = [(at(100), 1, 1, "like", None)] * 2
    for batch in (likes, views) if likes_first else (views, likes):
        labelled = streams.stream_label_views(
            spark, write_tables(tmp_path / "raw", {"feed_data": batch}), folder.path
        )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            labelled.select("post_id", "ts", "liked_at_once")
        )
    ] == [0, 1, 1, 1, 1, 0, 0]


def test_input_file_count_stays_bounded_across_batches(spark, tmp_path, folder):
    job = ViewLabellingJob(folder, max_parts=2)
    file_counts = []
    for batch_id in range(6):
        times, events = [at(batch_id), at(days=3 * batch_id + 3)], [
            (batch_id, "like"),
            (batch_id + 1, "view"),
        ]
        batch = [
            (time, 1, post, action, None) for time in times for post, action in events
        ]
        data_dir = write_tables(tmp_path / "raw", {"feed_data": batch})
        job.write(create_df(spark, batch, FEED), f"batch-{batch_id}")
        file_counts.append(
            len(
                job.near(
                    job.views.table, create_df(spark, batch[:1], FEED)
                ).inputFiles()
            )
        )
    assert set(file_counts) == {1, 2}
    assert_same_rows(
        job.result(), run_duckdb_query(data_dir, streams_sql.STREAM_LABEL_VIEWS)
    )


def test_running_query_keeps_stored_statistics_up_to_date(spark, tmp_path, folder):
    data_dir = write_tables(tmp_path / "raw", {"feed_data": []})
    stream = RawTables(spark, data_dir).stream("feed_data")
    query = LiveUserStatisticsJob(folder).start(stream, processingTime="1 second")
    try:
        for rows in make_out_of_order_batches(make_edge_case_tables()["feed_data"], 2):
            write_tables(data_dir, {"feed_data": rows})
            query.processAllAvailable()
            assert_same_rows(
                Table(folder / "statistics").read(),
                run_duckdb_query(data_dir, streams_sql.STREAM_USER_FEATURES),
            )
    finally:
        query.stop()
