"""Distributed connected components for graphs too large for a single machine.

Each task contracts its local edges into stars centred on the minimum node, and a join then redirects every
edge to its target's minimum neighbour. The two steps alternate until only stars remain. This is the
small-star and large-star algorithm of Kiveris et al. (2014), with a stronger first step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from tagrhythm.llm.arrays import from_lists
from tagrhythm.llm.corpus import ColumnBatch, map_batches
from tagrhythm.llm.steps import salted_join, store, stored

# Approximate number of edges a task contracts at a time.
_MAX_BATCH_EDGES = 500_000


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root node to the minimum node of its component, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    def contract_buffer() -> ColumnBatch:
        return dict(
            zip(("node", "root"), to_star_edges(*np.concatenate(buffer, axis=1)))
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        neighbours, offsets = from_lists(batch["neighbours"])
        buffer.append(
            np.stack(
                [np.repeat(batch["node"].to_numpy(), np.diff(offsets)), neighbours]
            )
        )
        n_buffered += len(neighbours)
        if n_buffered >= _MAX_BATCH_EDGES:
            yield contract_buffer()
            buffer, n_buffered = [], 0
    if n_buffered:
        yield contract_buffer()


def _contract(links: DataFrame) -> DataFrame:
    return map_batches(
        links.select("node", "neighbours"), _contract_partition, "node long, root long"
    )


def pairs_to_adjacency(
    pairs: DataFrame, left: str = "node", right: str = "root"
) -> DataFrame:
    return pairs.select(col(left).alias("node"), array(right).alias("neighbours"))


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that violate the star structure, each with its minimum root and in-degree ``n``."""
    endpoints = array(
        struct("node", "root"),
        struct(col("root").alias("node"), lit(None).alias("root")),
    )
    nodes = edges.select(inline(endpoints)).groupBy("node")
    degrees = nodes.agg(
        F.min("root").alias("least"),
        count("root").alias("n_roots"),
        count("*").alias("degree"),
    )
    non_star = degrees.where((col("n_roots") > 0) & (col("degree") > 1))
    return non_star.select(
        col("node").alias("root"), "least", (col("degree") - col("n_roots")).alias("n")
    )


@stored
def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node of its component.

    ``links`` is an adjacency list with a long ``node`` and an array of ``neighbours``; a node may have many rows.
    Edges are contracted in the tasks that produce them, so a dense subgraph is never shuffled or stored as pairs.
    """
    edges = store(_contract(links), "edges")
    while not (non_star := store(_find_non_star_nodes(edges), "tangled")).isEmpty():
        rewired = salted_join(
            edges, non_star.drop("n"), ["root"], ["node"], "left", counts=non_star
        )
        rewired = rewired.select("node", coalesce("least", "root").alias("root"))
        # Spark splits skewed partitions when rebalancing, and each split still contracts to one edge per node.
        edges = store(
            _contract(
                pairs_to_adjacency(
                    rewired.hint("rebalance", "node").sortWithinPartitions("node")
                )
            ),
            "edges",
        )
    return edges


def with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Add ``root`` to ``df``, which must be unique on ``node_col``. An isolated node is its own root."""
    joined = df.join(roots.withColumnRenamed("node", node_col), node_col, "left")
    return joined.withColumn("root", coalesce("root", node_col))


@stored
def name_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component id and size to unique nodes, each representing ``n`` documents with minimum id ``first_id``.

    Returns ``node``, ``n``, ``component_id`` (the minimum document id) and ``component_size`` (the document count).
    """
    rooted = store(
        with_roots(nodes.select("node", "n", "first_id"), "node", roots), "rooted"
    )
    aggs = [F.min("first_id").alias("component_id"), F.sum("n").alias("component_size")]
    return salted_join(
        rooted, rooted.groupBy("root").agg(*aggs), ["root"], ["node"]
    ).drop("root", "first_id")
