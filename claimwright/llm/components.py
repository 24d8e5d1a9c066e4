"""Connected components of a graph given as an edge list of integer ids.

Alternating large-star and small-star steps (Kiveris et al., 2014) turn each component into a star rooted at its minimum
id. Between iterations each task contracts its local edges, which eliminates most iterations. Neither step collects a
node's neighbours: minima use map-side aggregation, and the joins that propagate them split skewed partitions.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.sources.workspace import store

LINKS_PER_TASK = 1_000_000


def connected_components(
    df: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return ``(id, component_id)`` for each id connected to a smaller one, given a materialized two-column edge list.

    Each component is labelled with its minimum id, which has no output row of its own. A task holds at most
    ``links_per_task`` edges plus one Arrow batch at a time.
    """
    edges_df = df.toDF("id", "component_id")
    n_tasks = max(1, math.ceil(edges_df.count() / links_per_task))
    while True:
        edges_df = store(
            edges_df.coalesce(n_tasks).mapInArrow(
                partial(_contract_partition, links_per_task), edges_df.schema
            )
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = store(_small_star(store(_large_star(edges_df))))


def _find_min_parents(edges_df: DataFrame, node_col: str) -> DataFrame:
    """Materialize each node's minimum parent, since Spark does not split a skewed join fed directly by an aggregate."""
    return store(
        edges_df.groupBy("id").agg(F.min("component_id")).toDF(node_col, "least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour."""
    joined_df = edges_df.join(
        _find_min_parents(edges_df, "component_id"), "component_id", "left"
    )
    return joined_df.select(
        "id", F.coalesce("least", "component_id").alias("component_id")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_id = F.when(F.col("component_id") == F.col("least"), F.col("id")).otherwise(
        F.col("component_id")
    )
    joined_df = edges_df.join(_find_min_parents(edges_df, "id"), "id")
    return joined_df.select(
        source_id.alias("id"), F.col("least").alias("component_id")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.select(
        F.stack(F.lit(2), "id", F.lit(1), "component_id", F.lit(0)).alias(
            "node", "parents"
        )
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("parents") > 0) & (F.col("edges") > 1)).count() == 0


def _contract_partition(
    links_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def contract_buffer() -> pa.RecordBatch:
        return pa.record_batch(
            list(contract_edges(np.hstack(buffer))), ["id", "component_id"]
        )

    buffer = []
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(edges.shape[1] for edges in buffer) >= links_per_task:
            yield contract_buffer()
            buffer = []
    if buffer:
        yield contract_buffer()


def contract_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the minimum id of its local component, given a (2, n) edge array."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    has_parent = ids[roots] != ids
    return np.stack([ids[has_parent], ids[roots][has_parent]])
