"""Skew-aware joins between lookup tables and the log, where one key may hold a third of the rows.

Small tables are broadcast. Large tables use a shuffle join with salted hot keys. Spark's skew join
optimization stays enabled as a fallback, but is not enough on its own: it is disabled in stateful
streams, and skips joins directly upstream or downstream of an aggregation on the same key.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

from feedrank.functions.numbers import look_up
from feedrank.schemas import SchemaError
from feedrank.session import shuffle_partitions
from feedrank.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.feedrank.maxBroadcastBytes"
BROADCAST_LIMIT = 10 << 20

_BUCKETS_PER_PART = 8
_STREAM_SALTS = 16


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table fits the broadcast limit. Size estimates are only reliable for file-backed tables."""
    limit = int(
        table.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT))
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= limit
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Broadcast a small table and leave a large one to Spark. Use when the other join side has no hot keys."""
    return broadcast(table) if is_broadcastable(table) else table


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-aware `df.join(table, keys, how)`. Supports inner, left, left semi and left anti joins.

    Hot keys are detected in `probe` if given: a DataFrame with the same keys that is cheaper to compute than `df`.
    """
    _require_equal_types(df, table, keys)
    if is_broadcastable(table):
        return df.join(broadcast(table), list(keys), how)
    return salted_join(df, table, keys, how, probe)


def lookup_joins(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run an inner `lookup_join` to each table on its key, detecting hot keys for all joins in a single pass."""
    shuffle_keys = [key for key, table in tables.items() if not is_broadcastable(table)]
    num_salts = dict(
        zip(shuffle_keys, _salt_counts(df, [[key] for key in shuffle_keys]))
    )
    for key, table in tables.items():
        _require_equal_types(df, table, [key])
        df = (
            _join_by_salt(df, table, [key], num_salts[key])
            if key in num_salts
            else df.join(broadcast(table), key)
        )
    return df


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a salted shuffle join regardless of table size, for tables that must not be collected on one machine."""
    (num_salts,) = _salt_counts(
        df if probe is None or df.isStreaming else probe, [keys]
    )
    return _join_by_salt(df, table, keys, num_salts, how)


def materialized_lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join`, materializing an expensive `df` first if hot key detection would compute it twice."""
    return lookup_join(
        df if is_broadcastable(table) else materialize(df), table, keys, how
    )


def deduplicate_by_key(table: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates. Raise `SchemaError` if different rows share a key, as neither takes precedence."""

    def find_duplicate_keys(df: DataFrame) -> list:
        return [
            row[key] for row in df.groupBy(key).count().filter(col("count") > 1).take(3)
        ]

    if not find_duplicate_keys(table):
        return table
    table = materialize(table.distinct())
    if conflicts := find_duplicate_keys(table):
        raise SchemaError(
            f"Different rows share a {key}, for example {', '.join(map(str, conflicts))}"
        )
    return table


def with_match_flag(
    df: DataFrame, table: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in `table`.

    There are usually few unmatched keys, even when the table is large. Finding them first allows
    `df` to be flagged without shuffling its rows.
    """
    table_keys = table.select(key)
    if is_broadcastable(table_keys):
        flagged = lookup_join(
            df, table_keys.withColumn(flag_col, lit(True)), [key], "left"
        )
        return flagged.fillna(False, flag_col)
    unmatched_keys = materialize(
        df.select(key).distinct().join(table_keys, key, "left_anti")
    )
    return lookup_join(
        df, unmatched_keys.withColumn(flag_col, lit(False)), [key], "left"
    ).fillna(True, flag_col)


def _require_equal_types(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> None:
    if df.select(*keys).dtypes != table.select(*keys).dtypes:
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides to hash alike"
        )


def _join_by_salt(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    num_salts: Column,
    how: str = "inner",
) -> DataFrame:
    # Salting by input partition spreads even identical rows, and is deterministic across task retries.
    df = df.withColumn("_salt", spark_partition_id() % num_salts)
    table = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return df.join(table, [*keys, "_salt"], how).drop("_salt")


def _salt_counts(df: DataFrame, key_sets: Sequence[Sequence[str]]) -> list[Column]:
    """For each join, compute the number of salts per key so that no salted key exceeds half a shuffle partition.

    Rows are counted per hash bucket of keys, which bounds the number of rows shuffled and collected.
    The few other keys that share a bucket with a hot key are salted too, which is harmless.
    """
    if df.isStreaming or not key_sets:
        return [lit(_STREAM_SALTS)] * len(key_sets)
    num_splits = 2 * shuffle_partitions(df.sparkSession)
    buckets = [
        pmod(xxhash64(*keys), num_splits * _BUCKETS_PER_PART).cast("int")
        for keys in key_sets
    ]
    counts = (
        df.select(posexplode(array(*buckets))).groupBy("pos", "col").count().collect()
    )

    def build_salt_count(join_index: int) -> Column:
        bucket_sizes = {
            bucket: size for position, bucket, size in counts if position == join_index
        }
        total = sum(bucket_sizes.values())
        hot_buckets = {
            b: math.ceil(n * num_splits / total)
            for b, n in bucket_sizes.items()
            if n * num_splits > total
        }
        return coalesce(look_up(hot_buckets, buckets[join_index]), lit(1))

    return [build_salt_count(join_index) for join_index in range(len(key_sets))]
