"""Tests for publishing to databases and other targets. The database is Derby, embedded in the Spark process."""

import uuid

import pytest
from pyspark.errors import SparkRuntimeException
from feedrank.plans import serving, serving_sql
from feedrank.plans.serving import ServingTables, TableNames
from feedrank.schemas import USER_FEATURES, SchemaError
from feedrank.sources.inputs import RawTables
from feedrank.sources.publishing import TableExistsError, Warehouse, publish
from tests.support import assert_same_rows, at, run_duckdb_query, collect_sorted_rows

TABLE_NAMES = TableNames("my_users", "my_posts", "my_likes")


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return ServingTables.build(RawTables(spark, odd_dir))


def test_trial_publish_does_not_overwrite_existing_tables(
    spark, odd_dir, tables, folder
):
    target = Warehouse(folder)
    tables.publish(target)
    with pytest.raises(TableExistsError):
        serving.rehearse_publishing(spark, odd_dir, target)
    assert all(len((folder / name).names()) == 1 for name in TableNames())


def test_publish_overwrites_by_default(spark, odd_dir, folder):
    for _ in range(2):
        table_sizes = serving.publish_serving_tables(spark, odd_dir, Warehouse(folder))
        assert_same_rows(
            table_sizes, run_duckdb_query(odd_dir, serving_sql.SERVING_TABLE_SIZES)
        )


def test_publish_writes_nothing_unless_all_tables_pass_validation(
    spark, tables, folder
):
    target = Warehouse(folder)
    publish({"likes": spark.range(1)}, target)
    with pytest.raises(TableExistsError, match="likes"):
        tables.publish(target, mode="fail")
    with pytest.raises(SchemaError, match="Table likes"):
        tables.publish(target, mode="append")
    with pytest.raises(SchemaError, match="post_id"):
        tables._replace(likes=tables.likes.drop("post_id")).publish(target)
    with pytest.raises(ValueError, match="Unknown mode 'merge'"):
        tables.publish(target, mode="merge")
    with pytest.raises(ValueError, match="name of its own"):
        tables.publish(target, TableNames("a", "a", "b"))
    assert folder.names() == ["likes"] and collect_sorted_rows(
        target.read("likes")
    ) == [(0,)]


def write_windows_csv_files(tmp_path, **contents):
    for name, lines in contents.items():
        (tmp_path / f"{name}.csv").write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    return [str(tmp_path / f"{name}.csv") for name in contents]


def write_raw_files(tmp_path, label):
    return write_windows_csv_files(
        tmp_path,
        feed=[
            "timestamp,user_id,post_id,action,target",
            f"2024-03-10 00:30:00,1,7,view,{label}",
        ],
        users=[
            "user_id,gender,age,country,city,exp_group,os,source",
            "1,,20.0,Peru,Lima,3.0,iOS,ads",
        ],
        posts=["post_id,text,topic", '7,"two\r\nlines",sport'],
    )


def test_csv_files_are_published_only_if_all_parse(spark, tmp_path, folder):
    def publish_csv_files(liked_post_id):
        paths = write_windows_csv_files(
            tmp_path,
            users=[",".join(USER_FEATURES.names), "1,0.0,20.0,NULL,,,,,,"],
            posts=["post_id,text,topic,length", '7,"a\r\n","",3.0'],
            likes=["user_id,post_id", f"1,{liked_post_id}"],
        )
        return serving.publish_serving_csv(
            spark, *paths, Warehouse(folder), TABLE_NAMES
        )

    with pytest.raises(SparkRuntimeException, match="unlike 0.9"):
        publish_csv_files("0.9")
    assert not folder.exists()
    assert collect_sorted_rows(
        publish_csv_files("7.0").select(
            "table_name", "post_id", "age", "city", "text", "topic"
        )
    ) == [
        ("likes", 7, None, None, None, None),
        ("posts", 7, None, None, "a\r\n", ""),
        ("users", None, 20, "NULL", None, None),
    ]
