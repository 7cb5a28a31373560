"""Aggregate a large view log into training examples with a single shuffle.

Most user-post pairs occur only once or twice, so a row-level group by, repartition and sort would each shuffle nearly
the whole log. Instead, tasks aggregate and sort map-side, then emit a row of arrays per key range. The examples come
out grouped by user, as training requires, and carry their position in the fixed layout without being shuffled into it.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

EXAMPLE_KEY = ("user_id", "post_id", "label")
# An example's layout partition, its key range, and its row number within that partition and range.
POSITION_COLUMNS = ("part", "range", "number")
VIEWS_PER_RANGE = 500_000

_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 50


def aggregate_views(
    views: DataFrame, approx_count: int, num_partitions: int
) -> DataFrame:
    """Aggregate about `approx_count` views into one row per `EXAMPLE_KEY`, with its `count` and `POSITION_COLUMNS`.

    The layout is that of `repartition(num_partitions, xxhash64(*EXAMPLE_KEY)).sortWithinPartitions(*EXAMPLE_KEY)`.
    """
    views = views.select(
        *EXAMPLE_KEY, pmod(F.hash(xxhash64(*EXAMPLE_KEY)), num_partitions).alias("part")
    )
    parallelism = views.sparkSession.sparkContext.defaultParallelism
    num_ranges = parallelism * math.ceil(approx_count / VIEWS_PER_RANGE / parallelism)
    fields = [*views.dtypes, ("count", "bigint")]
    array_schema = ", ".join(f"{name} array<{dtype}>" for name, dtype in fields)
    row_schema = ", ".join(f"{name} {dtype}" for name, dtype in fields)
    packed_df = views.mapInArrow(
        partial(
            _partition_by_range, _range_boundaries(views, approx_count, num_ranges)
        ),
        f"{array_schema}, range int",
    )
    shuffled_df = packed_df.repartitionById(
        parallelism * math.ceil(num_ranges / _RANGES_PER_TASK / parallelism), "range"
    )
    return shuffled_df.groupBy("range").applyInArrow(
        _number_examples, f"{row_schema}, range int, number int"
    )


def example_positions(examples: DataFrame, num_partitions: int) -> DataFrame:
    """Return each aggregated example's `POSITION_COLUMNS`, partitioned and sorted as in the layout. Shuffles only counts."""
    counts_df = (
        examples.groupBy("part", "range")
        .count()
        .repartitionById(num_partitions, "part")
        .sortWithinPartitions("range")
    )
    return counts_df.select(
        "part",
        "range",
        explode(sequence(lit(1), col("count").cast("int"))).alias("number"),
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least `min_rows` rows. The last table may be smaller."""
    for batch in batches:
        buffer, num_rows = [batch], len(batch)
        while num_rows < min_rows and (next_batch := next(batches, None)) is not None:
            buffer.append(next_batch)
            num_rows += len(next_batch)
        yield pa.Table.from_batches(buffer)


def _range_boundaries(views: DataFrame, approx_count: int, num_ranges: int) -> pa.Table:
    """Sample the lower bound of every range but the first. Bounds balance the load without changing the examples."""
    sample = views.sample(
        min(1.0, num_ranges * _SAMPLES_PER_RANGE / approx_count), seed=0
    ).toArrow()
    order = np.argsort(_sort_keys(sample))
    return (
        sample.take(order[np.arange(1, num_ranges) * len(order) // num_ranges])
        if len(order)
        else sample
    )


def _sort_keys(table: pa.Table) -> np.ndarray:
    """Encode each row's `EXAMPLE_KEY` as an integer that preserves sort order within this table."""
    keys = np.zeros(len(table), np.int64)
    for name in EXAMPLE_KEY:
        encoded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        keys *= len(encoded.dictionary)
        order = pc.array_sort_indices(encoded.dictionary, null_placement="at_start")
        keys += np.argsort(order.to_numpy()).take(encoded.indices.to_numpy())
    return keys


def _merge_duplicates(
    table: pa.Table, keys: np.ndarray, counts: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Deduplicate rows by key, summing their `counts`. Return the rows and their keys, both sorted by key."""
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys.take(order), prepend=-1))
    first_indices = order.take(group_starts)
    sums = np.add.reduceat(counts.take(order), group_starts)
    return table.take(first_indices).append_column("count", pa.array(sums)), keys.take(
        first_indices
    )


def _partition_by_range(
    borders: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack views into arrays by key range, merging duplicates before the shuffle so a hot key cannot skew a task."""
    for views in coalesce_batches(batches, VIEWS_PER_RANGE):
        keys, boundary_keys = np.split(
            _sort_keys(pa.concat_tables([views, borders.cast(views.schema)])),
            [len(views)],
        )
        examples, keys = _merge_duplicates(views, keys, np.ones(len(views), np.int64))
        range_ids, range_starts = np.unique(
            np.searchsorted(boundary_keys, keys, "right"), return_index=True
        )
        offsets = np.append(range_starts, len(keys))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, column.combine_chunks())
            for column in examples.columns
        ]
        yield pa.record_batch(
            [*list_arrays, range_ids.astype(np.int32)],
            [*examples.column_names, "range"],
        )


def _number_examples(sent: pa.Table) -> pa.Table:
    """Merge one range's partial aggregates and assign 1-based row numbers within each layout partition."""
    flattened = pa.table(
        {name: pc.list_flatten(sent[name]) for name in (*EXAMPLE_KEY, "part")}
    )
    examples, _ = _merge_duplicates(
        flattened, _sort_keys(flattened), pc.list_flatten(sent["count"]).to_numpy()
    )
    partition_ids = examples["part"].to_numpy()
    sizes = np.bincount(partition_ids)
    row_numbers = np.empty(len(partition_ids), np.int32)
    partition_order = np.argsort(
        partition_ids.astype(np.min_scalar_type(len(sizes))), kind="stable"
    )
    row_numbers[partition_order] = np.arange(1, len(partition_ids) + 1) - np.repeat(
        sizes.cumsum() - sizes, sizes
    )
    examples_with_range = examples.append_column(
        "range", pa.repeat(sent["range"][0], len(partition_ids))
    )
    return examples_with_range.append_column("number", pa.array(row_numbers))
