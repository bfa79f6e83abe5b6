"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): rows isolated by few random splits are anomalous.

Each tree is fitted within a single task on a small sample, and the forest is an ordinary table of nodes.
Its size depends only on the number of trees and the sample size, so it can be broadcast for scoring.
"""

import math
from collections.abc import Iterator, Sequence
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.draws import DEFAULT_SEED, KeyedRandom
from tillsight.operators.sampling import compute_oversample_size

# The root is node 1. Node i sends values up to its threshold to 2i and larger ones to 2i + 1.
NODE_SCHEMA = (
    "tree int, node int, depth int, size int, feature string, threshold double"
)

_NODE_TYPES = pa.schema(
    [(name, pa.int32()) for name in ("tree", "node", "depth", "size")]
    + [("feature", pa.string()), ("threshold", pa.float64())]
)
_WORD_BITS = 64
# Scoring processes this many mask words and rows at a time, so that its arrays stay in the CPU cache.
_BLOCK_WORDS = 32
_BLOCK_ROWS = 1024


def fit_isolation_forest(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    num_trees: int = 200,
    sample_size: int = 256,
    seed: int = DEFAULT_SEED,
    row_count: int | None = None,
) -> DataFrame:
    """Fit the forest and return its nodes. Null features are treated as 0.

    Candidate rows are Bernoulli-sampled independently for each tree, which keeps those with the smallest
    random draws. A row's first tree is drawn from a geometric distribution, so a single scan filters out
    rows that no tree samples. Pass ``row_count`` if it is known, to avoid an extra scan.
    """
    fraction = compute_oversample_size(sample_size) / max(
        df.count() if row_count is None else row_count, 1
    )
    row_rng = KeyedRandom(seed, key)
    tree_rng = KeyedRandom(seed, "row", "tree")
    first_tree = (
        F.floor(F.log(row_rng.uniform("first tree")) / math.log1p(-fraction))
        if fraction < 1
        else F.lit(0)
    )
    feature_cols = [F.zeroifnull(name).cast("double").alias(name) for name in features]
    candidates = (
        df.filter(first_tree < num_trees)
        .select(
            row_rng.bits("forest row").alias("row"),
            first_tree.cast("int").alias("first_tree"),
            *feature_cols
        )
        .withColumn("tree", F.explode(F.sequence("first_tree", F.lit(num_trees - 1))))
        .filter(
            (F.col("tree") == F.col("first_tree"))
            | (tree_rng.uniform("later tree") < fraction)
        )
        .select("tree", tree_rng.uniform("tree sample").alias("draw"), *features)
    )

    def fit_tree(tree_candidates: pa.Table) -> pa.Table:
        tree_id = tree_candidates["tree"][0].as_py()
        sample = tree_candidates.sort_by("draw").slice(0, sample_size)
        points = np.column_stack([sample[name].to_numpy() for name in features])
        nodes = [
            (tree_id, *node)
            for node in _grow_tree(
                points, features, np.random.default_rng([seed, tree_id])
            )
        ]
        return pa.table(list(zip(*nodes)), schema=_NODE_TYPES)

    num_partitions = min(num_trees, df.sparkSession.sparkContext.defaultParallelism)
    return (
        candidates.repartitionById(num_partitions, "tree")
        .groupBy("tree")
        .applyInArrow(fit_tree, NODE_SCHEMA)
    )


def _grow_tree(
    points: np.ndarray, features: Sequence[str], rng: np.random.Generator
) -> Iterator[tuple]:
    max_depth = math.ceil(math.log2(len(points)))
    stack = [(1, points)]
    while stack:
        node, node_points = stack.pop()
        depth = node.bit_length() - 1
        can_split = depth < max_depth and len(node_points) > 1
        splittable_features = (
            np.flatnonzero((node_points != node_points[0]).any(axis=0))
            if can_split
            else []
        )
        if not len(splittable_features):
            yield node, depth, len(node_points), None, None
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        values = node_points[:, feature]
        low, high = values.min(), values.max()
        threshold = min(rng.uniform(low, high), math.nextafter(high, low))
        yield node, depth, len(node_points), features[feature], threshold
        stack += [
            (2 * node + 1, node_points[values > threshold]),
            (2 * node, node_points[values <= threshold]),
        ]


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``size`` rows."""
    clamped_size = np.maximum(size, 2)
    estimate = (
        2 * (np.log(clamped_size - 1) + np.euler_gamma)
        - 2 * (clamped_size - 1) / clamped_size
    )
    return np.where(size > 2, estimate, np.maximum(size - 1, 0))


class ForestScorer:
    """Scores rows with a fitted forest, from -1 (most anomalous) to just under 0.

    Traversing 200 trees node by node is slow in NumPy. Instead, each leaf is assigned a bit, and each
    interval between a feature's thresholds has a bitmask of its reachable leaves. ANDing a row's
    masks leaves one set bit per tree. The approach is from Lucchese et al., SIGIR 2015.
    """

    def __init__(self, forest: DataFrame, features: Sequence[str]):
        self.features = tuple(features)
        self.nodes = forest.toArrow()
        mask_index = forest.sparkSession.sparkContext.broadcast(
            _build_leaf_mask_index(self.nodes, self.features)
        )

        @F.arrow_udf("double")
        def isolation_score(
            batches: Iterator[Tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            for columns in batches:
                yield pa.array(
                    _score([column.to_numpy() for column in columns], *mask_index.value)
                )

        self._udf = isolation_score

    def score(self, values: Sequence[Column | str] | None = None) -> Column:
        """Return a score expression over the feature columns, or over ``values`` if given. Nulls are treated as 0."""
        return self._udf(
            *(F.zeroifnull(value).cast("double") for value in values or self.features)
        )


def score_isolation_forest(
    df: DataFrame, forest: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``anomaly_raw_score`` to a DataFrame that contains the forest's features."""
    return df.withColumn("anomaly_raw_score", ForestScorer(forest, features).score())


def _compute_leaf_bounds(
    forest: pa.Table, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each leaf's bounds and normalized path length, padded so every tree starts on a word boundary."""
    nodes = forest.sort_by([("tree", "ascending"), ("node", "ascending")])
    tree, node, depth, size = (
        nodes[name].to_numpy().astype(np.int64)
        for name in ("tree", "node", "depth", "size")
    )
    feature = np.array(
        [
            -1 if name is None else features.index(name)
            for name in nodes["feature"].to_pylist()
        ],
        int,
    )
    threshold = nodes["threshold"].to_numpy()
    node_key = (tree << 32) + node

    low = np.full((len(node), len(features)), -np.inf)
    high = -low
    for level in range(1, depth.max(initial=0) + 1):
        child = np.flatnonzero(depth == level)
        parent = np.searchsorted(node_key, (tree[child] << 32) + node[child] // 2)
        low[child], high[child] = low[parent], high[parent]
        for bound, side_mask in (
            (high, node[child] % 2 == 0),
            (low, node[child] % 2 == 1),
        ):
            bound[child[side_mask], feature[parent[side_mask]]] = threshold[
                parent[side_mask]
            ]

    leaf = np.flatnonzero(feature < 0)
    leaf_counts = np.bincount(tree[leaf])
    pad_positions = np.repeat(np.cumsum(leaf_counts), -leaf_counts % _WORD_BITS)
    expected_length = average_path_length(size[node == 1]).sum()
    # Trees fitted on a single row have no splits, so they give every row the neutral score of -0.5.
    path_lengths = (
        (depth + average_path_length(size)) / expected_length
        if expected_length
        else np.ones(len(node)) / len(node)
    )
    return (
        np.insert(low[leaf], pad_positions, np.inf, axis=0),
        np.insert(high[leaf], pad_positions, np.inf, axis=0),
        np.insert(path_lengths[leaf], pad_positions, 0),
    )


def _build_leaf_mask_index(
    forest: pa.Table, features: Sequence[str]
) -> tuple[list, list]:
    """Return each feature's thresholds, and the bitmasks and normalized path lengths of each block of leaves."""
    low, high, path_lengths = _compute_leaf_bounds(forest, features)
    thresholds = [np.union1d(bounds, [np.inf]) for bounds in high.T]
    blocks = []
    for start in range(0, len(path_lengths), _BLOCK_WORDS * _WORD_BITS):
        leaf_slice = slice(start, start + _BLOCK_WORDS * _WORD_BITS)
        mask_tables = []
        for feature_thresholds, lows, highs in zip(
            thresholds, low[leaf_slice].T, high[leaf_slice].T
        ):
            block_thresholds = np.unique(np.concatenate([lows, highs, [np.inf]]))[
                :, None
            ]
            masks = np.packbits(
                (lows < block_thresholds) & (block_thresholds <= highs),
                axis=1,
                bitorder="little",
            ).view("<u8")
            mask_tables.append(
                (
                    np.searchsorted(block_thresholds[:, 0], feature_thresholds).astype(
                        np.int32
                    ),
                    masks,
                )
            )
        # A word with no set bit indexes the zero padding after its 64 leaves.
        blocks.append(
            (
                mask_tables,
                np.pad(
                    path_lengths[leaf_slice].reshape(-1, _WORD_BITS), ((0, 0), (0, 1))
                ),
            )
        )
    return thresholds, blocks


def _score(columns: Sequence[np.ndarray], thresholds: list, blocks: list) -> np.ndarray:
    intervals = [
        np.searchsorted(feature_thresholds, values)
        for feature_thresholds, values in zip(thresholds, columns)
    ]
    exponent = np.zeros(len(columns[0])) if blocks else np.ones(len(columns[0]))
    for mask_tables, path_lengths in blocks:
        word_offsets = np.arange(0, path_lengths.size, _WORD_BITS + 1)
        for start in range(0, len(exponent), _BLOCK_ROWS):
            row_slice = slice(start, start + _BLOCK_ROWS)
            feature_masks = [
                masks.take(mask_ids[interval_ids[row_slice]], axis=0)
                for (mask_ids, masks), interval_ids in zip(mask_tables, intervals)
            ]
            leaf_mask = feature_masks.pop()
            for masks in feature_masks:
                leaf_mask &= masks
            exponent[row_slice] += path_lengths.take(
                np.bitwise_count(leaf_mask - np.uint64(1)) + word_offsets
            ).sum(axis=1)
    return -np.exp2(-exponent)
