"""Helpers for building small test corpora. All text is synthetic."""

import random
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"
# Names that the operators use for their intermediate columns.
CLASHING_COLUMN_NAMES = "label draw key row cut cuts text_hash n_shingles component_id count stays group part score".split()


def words(count, seed):
    """Generate `count` random words, nearly all distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def generate_text(count, seed):
    """Generate a text of `count` words sampled from a small vocabulary."""
    return " ".join(random.Random(seed).choices(words(300, "vocabulary"), k=count))


def apply_random_edits(text_words, num_edits, seed):
    """Return a copy of `text_words` with random substitutions, deletions and insertions."""
    rng = random.Random(seed)
    result = list(text_words)
    for new_word in words(num_edits, f"edits {seed}"):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice(
            [[new_word], [], [new_word, result[index]]]
        )
    return result


def documents(spark, rows):
    """Create a multi-partition documents DataFrame with extra columns to expose column name collisions."""
    return with_clashing_columns(
        create_df(spark, list(rows), DOCS_SCHEMA).repartition(3)
    )


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_COLUMN_NAMES, lit("extra")))


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def find_connected_components(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component."""
    component_ids = {node_id: node_id for node_id in node_ids}
    while pending_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in pending_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
