"""Helpers for building small test inputs and comparing results."""

import math
import uuid
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedrank.sources.folders import Folder
from feedrank.sources.inputs import RAW_SCHEMAS

# 90 minutes before the DST transition (02:00 to 03:00) in the test session's time zone.
START = datetime(2024, 3, 10, 0, 30)


def at(seconds=0.0, days=0):
    return START + timedelta(days=days, seconds=seconds)


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark, rows, schema):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir, tables):
    """Append one Parquet file to each of the raw `tables` in `data_dir`."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
        pq.write_table(
            create_arrow_table(rows, RAW_SCHEMAS[name]), table_dir / "_unfinished"
        )
        (table_dir / "_unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def run_duckdb_query(data_dir, sql, **tables):
    """Run DuckDB SQL over the tables in `data_dir` and the given DataFrames or Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in RAW_SCHEMAS or path.stem in sql.split():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(path.stem)
        for name, data in tables.items():
            connection.register(name, _to_arrow(data))
        return pa.table(connection.sql(sql).arrow())


def collect_sorted_rows(data):
    """Collect a DataFrame or Arrow table as tuples in a deterministic order, with nulls first."""
    table = _to_arrow(data)
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema[i].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def records(data):
    return _to_arrow(data).to_pylist()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that column names, types and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)


def collect_ranked_lists(data, key_col, item_col="post_id"):
    """Return each key's items in rank order, asserting that ranks are consecutive from 1."""
    items_by_key = defaultdict(list)
    for row in sorted(records(data), key=lambda row: row["rank"]):
        items_by_key[row[key_col]].append(row[item_col])
        assert row["rank"] == len(items_by_key[row[key_col]])
    return dict(items_by_key)


def get_final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans():
    """Capture the physical plan of every DataFrame written or checkpointed within the context."""
    plans = []

    def capture_plan(original):
        def wrapper(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return original(df, *args)

        return wrapper

    write = property(capture_plan(DataFrame.write.fget))
    checkpoint = capture_plan(DataFrame.checkpoint)
    with mock.patch.multiple(DataFrame, write=write, checkpoint=checkpoint):
        yield plans


def with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it across all jobs."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def fail_before_commit(path_fragment):
    """Return a patch that fails writes to paths containing `path_fragment` after writing files, before the commit."""
    mark_complete = Folder.mark_complete

    def mark_complete_or_fail(folder):
        if path_fragment in folder.path:
            raise Stopped(folder.path)
        mark_complete(folder)

    return mock.patch.object(Folder, "mark_complete", mark_complete_or_fail)


def _to_arrow(data):
    return data if isinstance(data, pa.Table) else data.toArrow()


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return a == b
