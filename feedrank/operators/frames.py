"""DataFrame reshaping helpers shared by reports."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literals, such as report labels, without using a Python worker."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return spark.tvf.inline(array(*structs))


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, prepending each one's key as `label_col`. Missing columns are filled with null."""
    tagged = [df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)


def levels(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns into `column_name` and `level`, with values cast to string."""
    string_df = df.select(*keep, *[col(name).cast("string") for name in columns])
    return string_df.unpivot(list(keep), list(columns), "column_name", "level")


def aggregate_per_column(
    df: DataFrame, build_aggs: Callable[[str], list[Column]]
) -> DataFrame:
    """Return one row per column with `column_name` and the `build_aggs(column)` aggregates, in a single pass."""
    structs = [
        struct(lit(name).alias("column_name"), *build_aggs(name)) for name in df.columns
    ]
    return df.agg(array(*structs).alias("reports")).select(inline("reports"))
