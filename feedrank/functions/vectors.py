"""Scalar features extracted from text embeddings."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nanvl

from feedrank.schemas import EMBEDDING_COLUMNS


def embedding_columns(vector_col: str = "embedding") -> list[Column]:
    """Return one column per leading embedding dimension. Missing, null and NaN values become null."""
    null_float = lit(None).cast("float")
    return [
        nanvl(get(vector_col, i), null_float).alias(name)
        for i, name in enumerate(EMBEDDING_COLUMNS)
    ]
