"""Distributed connected components for graphs of any size.

Two steps alternate until every component is a star. Each task contracts the edges in its partition, then
a join redirects every edge to the smallest neighbour of its lower endpoint (the "large star" step of Kiveris
et al., 2014). Neither step collects adjacency lists, so component sizes can be arbitrarily skewed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from boxwatch.llm.batches import Columns, map_partitions
from boxwatch.sources.scratch import Workspace

_LINKS = "node long, root long"
_LINKS_IN_MEMORY = 1 << 20


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Given edges (`a`, `b`), return each `node` with the smallest node in its component as `root`.

    Root nodes are omitted. `edges_df` should already be materialized, and the result is stored as a
    `workspace` step.
    """
    edges_df = edges_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    # Larger partitions in the first contraction mean fewer join iterations afterwards.
    forest_df = workspace.step(
        map_partitions(
            edges_df.coalesce(edges_df.count() // _LINKS_IN_MEMORY + 1),
            _LINKS,
            _contract_edges,
        )
    )
    while not (unconverged_df := _find_unconverged_roots(forest_df)).isEmpty():
        redirected_df = forest_df.join(workspace.step(unconverged_df), "root", "left")
        redirected_df = redirected_df.select(
            "node", coalesce("lowest", "root").alias("root")
        )
        forest_df = workspace.step(
            map_partitions(
                redirected_df.hint("rebalance", "node"), _LINKS, _contract_edges
            )
        )
    return forest_df


def with_roots(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the component `root` of each row's `node`, defaulting to the node itself."""
    return df.join(components_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def to_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connectivity, linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    left = endpoints[: len(a)]
    right = endpoints[len(a) :]
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _find_unconverged_roots(forest_df: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other edge as `root`, with their smallest parent as `lowest`.

    The result is empty once every component is a star.
    """
    endpoints_df = forest_df.unionByName(
        forest_df.select(col("root").alias("node")), allowMissingColumns=True
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.min("root").alias("lowest"), count("*").alias("degree"))
        .filter(col("lowest").isNotNull() & (col("degree") > 1))
        .select(col("node").alias("root"), "lowest")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()]))
        n_edges += len(batch)
        if n_edges >= _LINKS_IN_MEMORY:
            yield to_star_edges(*np.hstack(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield to_star_edges(*np.hstack(buffer))
