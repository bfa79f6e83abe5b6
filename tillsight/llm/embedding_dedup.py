"""Semantic near-duplicate detection on embeddings, following Abbas et al., "SemDeDup", 2023.

Spherical k-means clusters n vectors into about sqrt(n) cells, and each vector is assigned to its
nearest few. Cells too large for one task are split into blocks, and each block pair is compared in
one task. The task multiplies the blocks one row panel at a time, and returns link counts and a
spanning forest instead of pairs. Each vector is shuffled once per block in its cells, so blocks
are as large as memory allows, while panels keep the similarity matrices small.

Large duplicate groups are handled in linear time. Identical vectors are deduplicated before comparison.
Large groups within half the threshold angle of a centroid form a clique and skip pairwise comparison.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.draws import DEFAULT_SEED
from tillsight.llm.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from tillsight.llm.corpus import materialize, with_struct_fields, with_lookup_columns
from tillsight.llm.spherical_kmeans import fit_centroids, nearest_cells, to_unit_vectors
from tillsight.llm.words import as_lists
from tillsight.operators.joins import lookup_join

# Centroids are broadcast, so cap their total element count. Past the cap, cells get more blocks.
_MAX_CENTROID_ENTRIES = 2**24

# Approximate cap on elements per block, so blocks of high-dimensional vectors have fewer rows.
_BLOCK_ENTRIES = 2**23
_PANEL_ROWS = 1024

_NO_CLIQUE = -1
_CLIQUE_MARGIN = 1e-9


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    probes: int = 4,
    block_rows: int = 32_768,
    fit_rows_per_cell: int = 64,
    iterations: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with a ``vec_id`` and an ``embedding``.

    Two rows are linked when they share one of their ``probes`` nearest cells and their double-precision
    cosine similarity is at least ``threshold``. More probes improve recall on borderline pairs. Centroids
    are fitted on about ``fit_rows_per_cell`` vectors each; every vector is then assigned and compared.

    ``n_links`` counts the other directly linked rows. ``component_id`` is the smallest non-null
    ``vec_id`` in the connected component, and rows with that ID are marked ``kept``. Duplicate rows are
    linked to each other. Vectors that are null, empty or zero, or have a null or non-finite element, are
    never linked. Vectors of different dimensions are never linked to each other.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vector = _valid_vector_or_null(F.col("embedding"))
    by_vector = (
        vectors.select("vec_id", vector.alias("vector"))
        .dropna(subset="vector")
        .groupBy("vector")
    )
    points = by_vector.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    points = materialize(points.withColumn("node", F.monotonically_increasing_id()))
    assignments = materialize(
        _assign_cells(points, threshold, probes, fit_rows_per_cell, iterations, seed)
    )
    assignments = _unassign_small_cliques(assignments, min(block_rows, _PANEL_ROWS))
    links = materialize(
        _block_links(assignments, threshold, block_rows).unionByName(
            _clique_links(assignments)
        )
    )

    nodes = points.select(
        _fingerprint(F.col("vector")).alias("fingerprint"), "node", "copies", "first_id"
    )
    link_counts = nodes.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    components = materialize(with_component(link_counts, connected_components(links)))
    min_ids = components.groupBy("class").agg(F.min("first_id").alias("component_id"))
    n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    lookup_df = lookup_join(components, min_ids, "class", row_id="node").select(
        "fingerprint", n_links, "component_id"
    )
    component_id = F.coalesce("component_id", "vec_id")
    is_kept = component_id.eqNullSafe(F.col("vec_id"))
    joined_df = with_lookup_columns(vectors, _fingerprint(vector), lookup_df, "vec_id")
    return joined_df.withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": component_id,
            "kept": is_kept,
        }
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _fingerprint(vector: Column) -> Column:
    """Build a 128-bit join key so that results can be joined back without reshuffling the vectors."""
    return F.struct(
        F.xxhash64(vector).alias("forwards"),
        F.xxhash64(F.lit(1), F.reverse(vector)).alias("backwards"),
    )


def _assign_cells(
    points: DataFrame,
    threshold: float,
    probes: int,
    fit_rows: int,
    iterations: int,
    seed: int,
) -> DataFrame:
    """Add each vector's nearest ``cells``, and its ``clique`` if it is close enough to the nearest centroid."""
    dim_counts = points.groupBy(F.size("vector").alias("length")).count()
    num_points, modal_dim = dim_counts.agg(
        F.sum("count"), F.max_by("length", F.struct("count", "length"))
    ).first()
    if not num_points:
        return points.withColumns(
            {"cells": F.array(F.lit(0)), "clique": F.lit(_NO_CLIQUE)}
        )

    # Pad or truncate vectors to the most common dimension, for cell assignment only.
    resized = F.slice(
        F.concat("vector", F.array_repeat(F.lit(0.0), modal_dim)), 1, modal_dim
    )
    num_cells = max(1, min(math.isqrt(num_points), _MAX_CENTROID_ENTRIES // modal_dim))
    fraction = num_cells * fit_rows / num_points
    centroids = fit_centroids(
        points.select(resized.alias("vector")),
        num_cells,
        fraction,
        threshold,
        iterations,
        seed,
    )
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("cells array<int>, cosine double")
    def assign(batch: pa.Array) -> pa.Array:
        nearest, cosines = nearest_cells(
            to_unit_vectors(batch), broadcast_centroids.value, probes
        )
        cell_lists = as_lists(
            nearest.ravel(), np.arange(len(nearest) + 1) * nearest.shape[1]
        )
        return pa.record_batch(
            {"cells": cell_lists, "cosine": cosines}
        ).to_struct_array()

    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _CLIQUE_MARGIN
    is_near_centroid = (F.col("cosine") >= half_angle_cosine) & (
        F.size("vector") == modal_dim
    )
    clique = F.when(is_near_centroid, F.col("cells")[0]).otherwise(_NO_CLIQUE)
    return (
        with_struct_fields(points, assign(resized), ["cells", "cosine"])
        .withColumn("clique", clique)
        .drop("cosine")
    )


def _unassign_small_cliques(assignments: DataFrame, min_rows: int) -> DataFrame:
    """Unassign cliques too small to justify separate blocks, which require reshuffling the rest of their cells."""
    # Safe to broadcast: there is at most one clique per centroid.
    large_cliques = F.broadcast(
        materialize(
            assignments.groupBy("clique").count().filter(F.col("count") >= min_rows)
        )
    )
    clique = F.when(F.col("count").isNotNull(), F.col("clique")).otherwise(_NO_CLIQUE)
    return (
        assignments.join(large_cliques, "clique", "left")
        .withColumn("clique", clique)
        .drop("count")
    )


def _clique_links(assignments: DataFrame) -> DataFrame:
    members = assignments.filter(F.col("clique") != _NO_CLIQUE).select(
        "node", "copies", "clique"
    )
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("other")
    )
    # Safe to broadcast: there is at most one clique per centroid.
    joined_df = members.join(F.broadcast(cliques), "clique")
    return joined_df.select(
        "node", "other", (F.col("rows") - F.col("copies")).alias("links")
    )


def _block_links(
    assignments: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return the link count and local component root of each linked vector in each block pair."""
    members = assignments.select(
        "node", "copies", "vector", "cells", "clique", F.explode("cells").alias("cell")
    )
    members = members.withColumn(
        "space", F.shiftleft(F.col("cell").cast("long"), 32) + F.size("vector")
    )
    num_blocks = F.ceil(
        F.greatest(F.count("*") / block_rows, F.sum(F.size("vector")) / _BLOCK_ENTRIES)
    )
    block_counts = members.groupBy("space", "clique").agg(num_blocks.alias("blocks"))
    layout = F.map_from_entries(F.collect_list(F.struct("clique", "blocks")))
    layouts = block_counts.groupBy("space").agg(layout.alias("layout"))

    block_pairs = (
        lookup_join(members, materialize(layouts), "space", "inner", row_id="node")
        .withColumn(
            "block", F.pmod(F.xxhash64("node"), F.col("layout")[F.col("clique")])
        )
        .select("*", F.explode("layout").alias("other_clique", "other_blocks"))
        .filter(
            (F.col("clique") == _NO_CLIQUE) | (F.col("clique") != F.col("other_clique"))
        )
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
    )
    block_key = F.array("clique", "block")
    other_key = F.array("other_clique", "other_block")
    tile_keys = {
        "left": F.least(block_key, other_key),
        "right": F.greatest(block_key, other_key),
    }
    tiles = block_pairs.withColumns(
        {
            **tile_keys,
            "is_left": block_key <= other_key,
            "is_right": block_key >= other_key,
        }
    )
    tiles = tiles.select(
        "space",
        "left",
        "right",
        "is_left",
        "is_right",
        "cell",
        "node",
        "copies",
        "vector",
        "cells",
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compared(pa.concat_batches(tile.to_batches()), threshold)

    return tiles.groupBy("space", "left", "right").applyInArrow(
        compare_tile, "node long, other long, links long"
    )


def _compared(tile: pa.RecordBatch, threshold: float) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    cells = tile["cells"].flatten().to_numpy().reshape(len(tile), -1).T
    lower_cells = np.where(cells < tile["cell"][0].as_py(), cells, -1)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right, is_link in _linked_panels(tile, threshold):
        # Count a pair only in its lowest-numbered shared cell to avoid double counting.
        for left_cell, right_cell in product(
            lower_cells.take(left, axis=1), cells.take(right, axis=1)
        ):
            is_link &= left_cell[:, None] != right_cell
        link_counts[left] += is_link @ copies[right]
        link_counts[right] += copies[left] @ is_link
        new_left, new_right = np.nonzero(is_link & (roots[left, None] != roots[right]))
        roots = local_connected_components(
            len(tile), roots[left[new_left]], roots[right[new_right]]
        )[roots]
    return pa.table(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _linked_panels(
    tile: pa.RecordBatch, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the linked left and right row indices and their adjacency matrix for each panel pair with a link."""

    def split_panels(side_mask: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        row_indices = np.flatnonzero(side_mask.to_numpy(zero_copy_only=False))
        chunks = np.split(
            row_indices, range(_PANEL_ROWS, len(row_indices), _PANEL_ROWS)
        )
        return [
            (chunk, to_unit_vectors(tile["vector"].take(chunk))) for chunk in chunks
        ]

    left_panels = split_panels(tile["is_left"])
    is_self_join = tile["left"][0] == tile["right"][0]
    pairs = (
        combinations_with_replacement(left_panels, 2)
        if is_self_join
        else product(left_panels, split_panels(tile["is_right"]))
    )
    for (left, left_vectors), (right, right_vectors) in pairs:
        is_link = left_vectors @ right_vectors.T >= threshold
        if left is right:
            is_link = np.triu(is_link, 1)
        left_mask = is_link.any(axis=1)
        right_mask = is_link.any(axis=0)
        if left_mask.any():
            yield left[left_mask], right[right_mask], is_link[left_mask].compress(
                right_mask, axis=1
            )
