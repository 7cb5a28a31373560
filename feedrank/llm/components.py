"""Connected components over a graph of links between documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from feedrank.operators.joins import salted_join
from feedrank.sources.scratch import materialize

LINKS = "doc_id long, linked_id long"
LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Link each document to the minimum id in its component, omitting self-links. Input and output use `LINKS`.

    Each partition first contracts its own links to stars, about `links_per_task` at a time. Large-star and
    small-star steps then alternate until the graph is a star forest (Kiveris et al., 2014). Each step uses a
    min aggregation with map-side combine and a salted join, so high-degree nodes do not cause task skew.
    """
    non_self_links = links.filter(col("doc_id") != col("linked_id")).select(
        "doc_id", "linked_id"
    )
    contracted = non_self_links.mapInArrow(
        lambda batches: _contract_to_stars(batches, links_per_task), LINKS
    )
    links = materialize(contracted.distinct())
    while not _is_star_forest(links):
        links = _small_star(_large_star(links))
    return links


def star_links(ids: np.ndarray, linked_ids: np.ndarray) -> pa.RecordBatch:
    """Compute the same result as `connected_components` for links that fit in memory."""
    nodes, endpoints = np.unique(np.stack([ids, linked_ids]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    is_leaf = nodes[roots] != nodes
    return pa.record_batch(
        {"doc_id": nodes[is_leaf], "linked_id": nodes[roots[is_leaf]]}
    )


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffered, num_links = [batch], len(batch)
        while (
            num_links < chunk_size and (next_batch := next(batches, None)) is not None
        ):
            buffered.append(next_batch)
            num_links += len(next_batch)
        links = pa.Table.from_batches(buffered)
        yield star_links(links["doc_id"].to_numpy(), links["linked_id"].to_numpy())


def _orient_links(links: DataFrame, endpoint: str, other: str) -> DataFrame:
    """Direct each link from the larger id to the smaller, dropping self-links and duplicates."""
    oriented_cols = [
        greatest(endpoint, other).alias("doc_id"),
        least(endpoint, other).alias("linked_id"),
    ]
    return links.filter(col(endpoint) != col(other)).select(*oriented_cols).distinct()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return materialize(links.groupBy("doc_id").agg(F.min("linked_id").alias("least")))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each document's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("doc_id", "linked_id")
    joined = salted_join(links, min_neighbours, ["linked_id"], "left")
    return materialize(
        joined.select(
            "doc_id", coalesce("least", "linked_id").alias("linked_id")
        ).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each document and its smaller neighbours to the minimum id among them."""
    joined = salted_join(links, _min_neighbours(links), ["doc_id"])
    endpoints = joined.select(
        explode(array("doc_id", "linked_id")).alias("end"), "least"
    )
    return materialize(_orient_links(endpoints, "end", "least"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no document has multiple outgoing links, or both incoming and outgoing links."""
    endpoints = links.select("doc_id").union(links.select("linked_id").distinct())
    return endpoints.groupBy("doc_id").count().filter(col("count") > 1).isEmpty()
