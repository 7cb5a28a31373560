"""Pack tokenized documents into fixed-length training sequences with little padding."""

import math
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from feedrank.llm.differencing import fit
from feedrank.llm.vocabulary import ID_TYPE

PIECES_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("sequence_id", "offset", "doc_id", "doc_tokens", "start", "length")
    ]
    + [("ids", pa.binary())]
)

# A document slice not yet assigned to a sequence: (doc_id, doc_tokens, start, packed token ids).
_Piece = tuple[int | None, int, int, bytes]
_BYTES_PER_TOKEN = ID_TYPE.itemsize
_PIECES_PER_BATCH = 2_048


def pack_sequences(
    tokens_df: DataFrame, capacity: int = 1024, group_size: int = 4_096
) -> DataFrame:
    """Assign each token in `tokens_df` (`doc_id`, packed `ids`) to exactly one sequence of at most `capacity` tokens.

    Returns one row per document piece, with schema `PIECES_SCHEMA`: `start` is the piece's token position
    in its document, and `offset` is its position in the sequence. Sequence ids are unique but not consecutive.

    Documents are hash-partitioned into groups of about `group_size`, which mixes sources and makes the
    result independent of input partitioning and order. Each document fills as many full sequences as it
    can, and each group's remainders are bin-packed with Karmarkar-Karp differencing. A task buffers at
    most `2 * group_size` remainders at a time, even if a row is heavily duplicated.

    Null or empty `ids` produce no pieces. Rows are not deduplicated, and a null `doc_id` stays null.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        output_rows = (
            piece
            for group_id, documents in groupby(rows, itemgetter(0))
            for sequence_id, pieces in enumerate(
                _iter_sequences(documents, capacity, 2 * group_size), group_id << 32
            )
            for piece in _piece_rows(sequence_id, pieces)
        )
        for chunk in batched(output_rows, _PIECES_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), PIECES_SCHEMA)

    num_groups = max(1, math.ceil(tokens_df.count() / group_size))
    documents_df = tokens_df.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return (
        documents_df.select(
            pmod(xxhash64("doc_id", "ids"), num_groups).alias("group"), "doc_id", "ids"
        )
        .repartition("group")
        .sortWithinPartitions("group", "doc_id", "ids")
        .mapInArrow(pack_partition, from_arrow_schema(PIECES_SCHEMA))
    )


def padded_sequences(
    pieces_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids` padded to `capacity`, and the piece `lengths` in order."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(
        ids,
        capacity * _BYTES_PER_TOKEN,
        lit(pad_id.to_bytes(_BYTES_PER_TOKEN, "little")),
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _iter_sequences(
    documents: Iterable[list], capacity: int, max_remainders: int
) -> Iterator[list[_Piece]]:
    remainders: list[_Piece] = []
    for _, doc_id, ids in documents:
        doc_tokens = len(ids) // _BYTES_PER_TOKEN
        for start in range(0, doc_tokens, capacity):
            piece = _slice_piece((doc_id, doc_tokens, 0, ids), start, capacity)
            if start + capacity <= doc_tokens:
                yield [piece]
            else:
                remainders.append(piece)
        if len(remainders) == max_remainders:
            yield from _pack_remainders(remainders, capacity)
            remainders = []
    yield from _pack_remainders(remainders, capacity)


def _pack_remainders(remainders: list[_Piece], capacity: int) -> Iterator[list[_Piece]]:
    for sequence in fit(
        [len(ids) // _BYTES_PER_TOKEN for *_, ids in remainders], capacity
    ):
        yield [
            _slice_piece(remainders[index], start, length)
            for index, start, length in sorted(sequence)
        ]


def _slice_piece(piece: _Piece, offset: int, length: int) -> _Piece:
    doc_id, doc_tokens, start, ids = piece
    return (
        doc_id,
        doc_tokens,
        start + offset,
        ids[offset * _BYTES_PER_TOKEN : (offset + length) * _BYTES_PER_TOKEN],
    )


def _piece_rows(sequence_id: int, pieces: list[_Piece]) -> Iterator[tuple]:
    offset = 0
    for doc_id, doc_tokens, start, ids in pieces:
        yield sequence_id, offset, doc_id, doc_tokens, start, len(
            ids
        ) // _BYTES_PER_TOKEN, ids
        offset += len(ids) // _BYTES_PER_TOKEN
