"""Distributed connected components for graphs that need not fit on a single machine.

Each task contracts a bounded chunk of edges into stars. Overlapping stars are then merged by
hooking and shortcutting, following Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
Components", 2019. The edge count never increases, and the number of iterations is logarithmic in
component size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.corpus import materialize
from tillsight.operators.joins import lookup_join


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Given edges ``(node, other)``, map each non-root ``node`` to ``root``, the smallest node in its component."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for offset in range(0, len(batch), edges_per_task):
                buffer.append(batch.slice(offset, edges_per_task))
                if sum(map(len, buffer)) >= edges_per_task:
                    yield _to_star_edges(pa.concat_batches(buffer))
                    buffer = []
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    edges = input_edges.select("node", "other")
    while True:
        edges = materialize(edges)
        num_partitions = 1 + edges.count() // edges_per_task
        stars = materialize(
            edges.coalesce(num_partitions).mapInArrow(
                contract_partition, "node long, root long"
            )
        )
        if _are_stars_disjoint(stars):
            return stars
        edges = _hook_and_shortcut(stars)


def with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``class`` column holding the root of each row's ``node``, defaulting to the node itself."""
    return (
        nodes.join(roots, "node", "left")
        .withColumn("class", F.coalesce("root", "node"))
        .drop("root")
    )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` of an in-memory graph with the smallest node in their component."""
    labels = np.arange(num_nodes)
    while (labels_differ := labels[src] != labels[dst]).any():
        src = labels[src[labels_differ]]
        dst = labels[dst[labels_differ]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    roots = nodes[local_connected_components(len(nodes), *endpoints.reshape(2, -1))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Check that every node has exactly one root and no root is also a leaf."""
    node_roles = stars.select("node", F.lit(True).alias("is_leaf")).union(
        stars.select("root", F.lit(False))
    )
    degrees = node_roles.groupBy("node").agg(
        F.count("*").alias("uses"), F.bool_or("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND uses > 1").count() == 0


def _hook_and_shortcut(stars: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and reattach its other edges to its parent."""
    parents = materialize(stars.groupBy("node").agg(F.min("root").alias("parent")))
    edges = lookup_join(stars, parents, "node", row_id="root")
    edges = lookup_join(
        edges, parents.toDF("root", "above"), "root", row_id="node", probe=stars
    )
    src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    dst = F.coalesce("above", "root")
    new_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")
    )
    return new_edges.distinct()
