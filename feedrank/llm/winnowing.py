"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of `ngram_size` code points is hashed, and the minimum of every `window_size` consecutive hashes is
selected with its position, taking the rightmost on ties. Two texts that share `ngram_size + window_size - 1`
consecutive code points are guaranteed to share a selected hash, and matches shorter than `ngram_size` are ignored.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    coalesce,
    format_string,
    lit,
    size,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType

from feedrank.llm.batches import to_list_array, sanitize_text, iter_row_slices
from feedrank.llm.hashing import code_points, rolling_hashes, window_minima

FINGERPRINT_SCHEMA = "struct<hashes: array<long>, positions: array<int>>"

_WINDOWS_PER_BATCH = 1 << 18


def winnow(
    text: str, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected hashes of a text and their positions, ordered by position."""
    points = code_points(text)
    ngram_size = max(1, min(ngram_size, len(points)))
    overlap = ngram_size + window_size - 2
    hashes, positions, last_position = [], [], -1
    for start in range(0, max(1, len(points) - overlap), _WINDOWS_PER_BATCH):
        ngram_hashes = rolling_hashes(
            points[start : start + _WINDOWS_PER_BATCH + overlap], ngram_size
        )
        selected_idx = window_minima(ngram_hashes, window_size)
        selected_idx = selected_idx[start + selected_idx > last_position]
        hashes.append(ngram_hashes[selected_idx])
        positions.append(start + selected_idx)
        last_position = positions[-1].max(initial=last_position)
    return np.concatenate(hashes).view(np.int64), np.concatenate(
        positions, dtype=np.int32
    )


def compute_fingerprints(
    df: DataFrame,
    text_cols: Mapping[str, Column | str],
    keep_cols: Sequence[Column | str],
    ngram_size: int = 12,
    window_size: int = 16,
) -> DataFrame:
    """Return `keep_cols` plus a full-text fingerprint (`FINGERPRINT_SCHEMA`) under each name in `text_cols`.

    A text shorter than `ngram_size` is hashed as a single n-gram. Null or empty text has an empty fingerprint.
    """
    passthrough_schema = df.select(*keep_cols).schema
    names = list(text_cols)

    def fingerprint_column(column: pa.Array) -> pa.Array:
        hashes, positions = zip(
            *(winnow(text, ngram_size, window_size) for text in column.to_pylist())
        )
        return pa.StructArray.from_arrays(
            [to_list_array(hashes), to_list_array(positions)], ["hashes", "positions"]
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_row_slices(*(batch[name] for name in names)):
                columns = {name: batch[name][row_slice] for name in batch.column_names}
                yield pa.record_batch(
                    columns
                    | {name: fingerprint_column(columns[name]) for name in names}
                )

    output_schema = StructType(
        [
            *passthrough_schema,
            *(
                StructField(name, DataType.fromDDL(FINGERPRINT_SCHEMA))
                for name in names
            ),
        ]
    )
    return df.select(
        *keep_cols,
        *(sanitize_text(text).alias(name) for name, text in text_cols.items())
    ).mapInArrow(fingerprint_batches, output_schema)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(
            intersection_size, size(array_union(left["hashes"], right["hashes"]))
        ),
        lit(1.0),
    )


def digest(fingerprint: Column) -> Column:
    """Return a 32-character hex digest of a fingerprint's hashes and positions."""
    halves = (
        xxhash64(lit(salt), fingerprint["hashes"], fingerprint["positions"])
        for salt in range(2)
    )
    return format_string("%016x%016x", *halves)
