"""Skew-resistant join of every occurrence of a hashed key to that key's first occurrence.

Within a batch, the document with the smallest id is the leader for each shared key. Only leaders are
grouped by key alone in the shuffle; followers get the result by joining to their leader. The task for a
hot key, even one in a third of all documents, therefore sees one document per text slice, and no
document pairs are generated.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, first, isnotnull, isnull, struct, when

from feedrank.sources.scratch import materialize

KEY_OCCURRENCES_SCHEMA = "key long, doc_id long, leader long"


def build_key_occurrences(
    doc_ids: pa.Array,
    keys: Sequence[np.ndarray],
    extra_columns: Mapping[str, np.ndarray],
) -> pa.RecordBatch:
    """Build `KEY_OCCURRENCES_SCHEMA` rows plus `extra_columns`. A key in only one of `doc_ids` has a null leader."""
    occurrence_doc_ids = np.repeat(
        doc_ids.to_numpy(), [len(doc_keys) for doc_keys in keys]
    )
    all_keys = pa.array(np.concatenate(keys).view(np.int64))
    key_indices = all_keys.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(key_indices), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, key_indices, occurrence_doc_ids)
    leaders = min_doc_ids[key_indices]
    unshared = np.ones(len(key_indices), bool)
    unshared[key_indices[leaders != occurrence_doc_ids]] = False
    columns = {
        "key": all_keys,
        "doc_id": occurrence_doc_ids,
        "leader": pa.array(leaders, mask=unshared[key_indices]),
    }
    return pa.record_batch({**columns, **extra_columns})


def with_first_occurrence(occurrences: DataFrame) -> DataFrame:
    """Select the rows from `build_key_occurrences` whose key also occurs in a document with a smaller id.

    Returns their `doc_id` and extra columns, plus a `first` struct with the same fields from the key's minimum row.
    """
    value_cols = [name for name in occurrences.columns if name not in ("key", "leader")]
    following = when(col("leader") != col("doc_id"), col("leader"))
    window = (
        Window.partitionBy("key", "following")
        .orderBy(*value_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_later = col("first.doc_id") < col("doc_id")
    shared = materialize(
        occurrences.withColumn("following", following)
        .withColumn(
            "first",
            struct(*[first(name).over(window).alias(name) for name in value_cols]),
        )
        .filter(is_later | isnotnull("leader"))
    )
    leaders = shared.filter(isnull("following"))
    first_by_leader = (
        leaders.filter(isnotnull("leader")).select("key", "leader", "first").distinct()
    )
    followers = (
        shared.filter(isnotnull("following"))
        .drop("first")
        .join(first_by_leader, ["key", "leader"])
    )
    return leaders.filter(is_later).unionByName(followers).select(*value_cols, "first")
