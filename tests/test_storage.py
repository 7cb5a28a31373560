"""Tests for CSV files, table storage and the shared scratch folder."""

from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from feedrank.functions.numbers import sum_columns
from feedrank.schemas import FEED, LIKES, LONG, POSTS, SchemaError, schema_of
from feedrank.sources.scratch import SHARED_FOLDER_SETTING, materialize, shared_folder
from feedrank.sources.tables import CsvTable, MergeOnReadTable, Table, save_csv
from tests.support import assert_same_rows, at, create_df, collect_sorted_rows

ID_SCHEMA = schema_of(id=LONG)


def create_failing_df(spark):
    return spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99, "stopped").isNull()
    )


def test_csv_round_trip_preserves_special_characters(spark, folder):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "\t", "\0", "N", "\ufeff", "🙂", "#"]
    texts = [
        None,
        *(
            "".join(chars)
            for size in range(5)
            for chars in product(alphabet, repeat=size)
        ),
    ]
    posts = create_df(
        spark,
        [(i, text, texts[-i]) for i, text in enumerate([*texts, 'x"\r\n' * 600_000])],
        POSTS,
    )
    assert_same_rows(save_csv(posts, folder), posts)


@pytest.mark.parametrize("kind", [Table, CsvTable])
def test_append_is_idempotent_per_label_and_replace_overwrites_rows(
    spark, folder, kind
):
    table = kind(folder, ID_SCHEMA)
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    for label in ("a", "b", "a"):
        table.append(spark.range(1), label)
    assert collect_sorted_rows(table.read()) == [(0,), (0,)]
    table.replace(table.read().distinct())
    table.append(spark.range(5, 6), "b")
    table.append(spark.range(7, 8))
    assert collect_sorted_rows(table.read()) == [(0,), (7,)]


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_is_not_committed_and_can_be_retried(spark, folder, write):
    table = Table(folder, ID_SCHEMA)
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException, match="stopped"):
        write(table, create_failing_df(spark), "next")
    assert table.read().count() == 2 and not table.has("next")
    write(table, spark.range(100), "next")
    assert table.read().count() == (100 if write is Table.replace else 102)


def test_table_rejects_schema_mismatch_and_unsafe_labels(spark, folder):
    with pytest.raises(SchemaError, match="user_id should be bigint but is missing"):
        Table(folder, LIKES).replace(spark.range(1))
    with pytest.raises(ValueError, match="label"):
        Table(folder, ID_SCHEMA).replace(spark.range(1), "../outside")


def test_merge_on_read_upserts_stay_idempotent_after_compaction(spark, folder):
    base_table = Table(folder, schema_of(id=LONG, n=LONG))
    table = MergeOnReadTable(
        base_table, lambda df: df.groupBy("id").agg(*sum_columns("n")), max_parts=2
    )
    for label in "aabbccdbea":
        table.upsert(create_df(spark, [(1, 1), (2, 10)], base_table.schema), label)
        assert len(base_table.paths()) <= 2
    assert collect_sorted_rows(table.read()) == [(1, 5), (2, 50)]


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in file for file in files
    )


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
