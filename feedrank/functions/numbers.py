"""Exact integer arithmetic, deterministic random numbers and aggregation helpers."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    from_json,
    get,
    lit,
    shiftrightunsigned,
    xxhash64,
)

_DOUBLE_BITS = 53


def ceil_mul_div(count: Column, numerator: int, denominator: int) -> Column:
    """Compute `ceil(count * numerator / denominator)` without floating point or 64-bit overflow."""
    product = count.cast("decimal(19,0)") * lit(numerator).cast("decimal(19,0)")
    return call_function("div", product + lit(denominator - 1), lit(denominator))


def seeded_uniform(seed: float, *columns: str) -> Column:
    """Return a uniform value in [0, 1) that depends only on `seed` and the values of `columns`.

    Unlike `rand`, it is deterministic regardless of partitioning, input order and task retries.
    """
    hash_value = xxhash64(lit(float(seed)), *columns)
    return shiftrightunsigned(hash_value, 64 - _DOUBLE_BITS) / float(1 << _DOUBLE_BITS)


def look_up(mapping: Mapping[int, int], key: Column) -> Column:
    """Return `mapping[key]`, or null if absent. Uses a dense array literal, so keys must be small and non-negative."""
    dense = [mapping.get(index) for index in range(max(mapping, default=0) + 1)]
    return get(from_json(lit(json.dumps(dense)), "array<bigint>"), key)


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name and defaulting to 0 for empty input."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in columns]
