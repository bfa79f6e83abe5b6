"""Brute-force NumPy reference implementations of the models, written independently of the library."""

import math

import numpy as np
import pandas as pd


def average_path_length(size: int) -> float:
    if size <= 2:
        return max(size - 1, 0)
    return 2 * (math.log(size - 1) + 0.5772156649015329) - 2 * (size - 1) / size


def forest_scores(
    train_points: np.ndarray, points: np.ndarray, num_trees: int = 200, seed: int = 1
) -> np.ndarray:
    """Score points with an independent isolation forest that is built and traversed recursively."""
    rng = np.random.default_rng(seed)
    sample_size = min(256, len(train_points))
    path_lengths = np.zeros(len(points))

    def split_node(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        low, high = sample.min(axis=0), sample.max(axis=0)
        if 2**depth >= sample_size or (low == high).all():
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(np.flatnonzero(low < high))
        threshold = rng.uniform(low[feature], high[feature])
        split_node(
            sample[sample[:, feature] <= threshold],
            indices[points[indices, feature] <= threshold],
            depth + 1,
        )
        split_node(
            sample[sample[:, feature] > threshold],
            indices[points[indices, feature] > threshold],
            depth + 1,
        )

    for _ in range(num_trees):
        split_node(
            train_points[rng.choice(len(train_points), sample_size, replace=False)],
            np.arange(len(points)),
            0,
        )
    return -(2 ** (-path_lengths / num_trees / average_path_length(sample_size)))


def score_from_nodes(nodes: pd.DataFrame, points: pd.DataFrame) -> np.ndarray:
    """Score points against a table of tree nodes, traversing each tree from root to leaf."""
    nodes_by_key = {(node.tree, node.node): node for node in nodes.itertuples()}
    roots = [node for node in nodes_by_key.values() if node.node == 1]
    scores = []
    for point in points.to_dict("records"):
        total_path_length = 0.0
        for node in roots:
            while node.feature is not None:
                node = nodes_by_key[
                    node.tree, 2 * node.node + (point[node.feature] > node.threshold)
                ]
            total_path_length += node.depth + average_path_length(node.size)
        scores.append(
            -(
                2
                ** (
                    -total_path_length / len(roots) / average_path_length(roots[0].size)
                )
            )
        )
    return np.array(scores)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)


def lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, max_iter: int = 300
) -> np.ndarray:
    labels = None
    for _ in range(max_iter):
        previous_labels, labels = labels, nearest_centroids(points, centroids)
        if np.array_equal(previous_labels, labels):
            break
        centroids = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else c
                for j, c in enumerate(centroids)
            ]
        )
    return labels


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def best_inertia(points: np.ndarray, k: int, num_runs: int = 10) -> float:
    """Return the lowest inertia across several k-means++ runs on the full dataset."""
    rng = np.random.default_rng(3)
    inertias = []
    for _ in range(num_runs):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = (
                np.linalg.norm(points[:, None] - centroids, axis=2) ** 2
            ).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        inertias.append(inertia(points, lloyd_kmeans(points, centroids)))
    return min(inertias)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise distances."""
    _, clusters, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    axes = points.T.copy()
    for index, (point, cluster) in enumerate(zip(points, clusters)):
        dist_sums = np.bincount(
            clusters,
            np.sqrt(sum((axis - coord) ** 2 for axis, coord in zip(axes, point))),
        )
        if sizes[cluster] > 1:
            intra_dist = dist_sums[cluster] / (sizes[cluster] - 1)
            inter_dist = np.delete(dist_sums / sizes, cluster).min()
            scores[index] = (inter_dist - intra_dist) / (
                max(intra_dist, inter_dist) or 1
            )
    return scores


def logistic_scores(
    train_points: np.ndarray, labels: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return log odds from an unregularized logistic regression fitted with damped Newton steps."""

    def build_design_matrix(values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(values)),
                (values - train_points.mean(axis=0)) / train_points.std(axis=0),
            ]
        )

    x = build_design_matrix(train_points)
    weights = np.zeros(x.shape[1])
    for _ in range(80):
        probs = 0.5 + 0.5 * np.tanh(x @ weights / 2)
        weights += 0.5 * np.linalg.solve(
            (x.T * probs * (1 - probs)) @ x, x.T @ (labels - probs)
        )
    return build_design_matrix(points) @ weights


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    positives = labels.sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (
        (ranks[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )
