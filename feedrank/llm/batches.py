"""Handing texts to NumPy in slices of bounded size, and its results back to Spark."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Working arrays are some tens of times the size of the text they describe.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Have Spark send texts to Python two slices at a time, unless the session has chosen a size.

    By default a batch has up to 64 MiB, of which every task holds several copies outside the heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(2 * SLICE_BYTES))


def release_memory() -> None:
    """Hand what Arrow and NumPy have freed back to the system.

    Spark keeps Python workers between tasks, and each would otherwise stay as large as it has ever been.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def sanitize_text(text: Column | str) -> Column:
    """The text as every operator reads it: empty for null, with broken UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only `doc_id` and `text`, so that no other column of the input can clash with a working one."""
    return docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and the offsets at which they part."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary per pair of neighbouring offsets, holding the raw bytes of the items between them."""
    byte_offsets = (offsets * items.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(items)],
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    """One Arrow list per array."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def iter_row_slices(*columns: pa.Array) -> Iterator[slice]:
    """Runs of whole rows, each with at most `SLICE_BYTES` plus one row in these columns."""
    starts = sum(buffers(column)[1][:-1] for column in columns)
    cuts = np.flatnonzero(np.diff(starts // SLICE_BYTES, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(starts)])
    )


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the size of their column `text`."""
    yield from (
        batch[rows] for batch in batches for rows in iter_row_slices(batch["text"])
    )
    release_memory()


def sliced_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column], Column]:
    """A column function that runs `compute` on slices of a string or binary column."""

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from (
            compute(column[rows])
            for column in columns
            for rows in iter_row_slices(column)
        )
        release_memory()

    run.__name__ = compute.__name__
    return arrow_udf(run, returns)
