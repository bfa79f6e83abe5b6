"""Spherical k-means: cluster vectors into cells by cosine similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.draws import KeyedRandom
from tillsight.llm.corpus import materialize

# Maximum number of cosine similarities held in memory at once.
_PRODUCT_ENTRIES = 2**21


def to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with L2-normalised rows. Zero vectors stay zero."""
    return _normalise_rows(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``top_k`` nearest centroid indices, nearest first, and its cosine similarity to the nearest."""
    top_k, batch_size = min(top_k, len(centroids)), max(
        1, _PRODUCT_ENTRIES // len(centroids)
    )
    cosine_batches = (
        unit_vectors[start : start + batch_size] @ centroids.T
        for start in range(0, len(unit_vectors), batch_size)
    )
    cells = np.concatenate(
        [
            np.argpartition(-cosines, range(top_k))[:, :top_k].astype(np.int32)
            for cosines in cosine_batches
        ]
    )
    return cells, np.einsum("ij,ij->i", unit_vectors, centroids[cells[:, 0]])


def fit_centroids(
    vectors: DataFrame,
    n_cells: int,
    sample_fraction: float,
    merge_threshold: float,
    iterations: int,
    seed: int,
) -> np.ndarray:
    """Fit up to ``n_cells`` unit centroids on a sample of a non-empty DataFrame of equal-length ``vector`` values.

    Centroids with a cosine similarity of at least ``merge_threshold`` are deduplicated. Otherwise a large
    group of near-duplicates would get many centroids and be split across their cells.
    """
    sc = vectors.sparkSession.sparkContext
    random_value = KeyedRandom(seed, "vector").uniform("fit")
    sample = materialize(
        vectors.select("vector").filter(random_value < sample_fraction)
    )
    centroids = _deduplicate_centroids(
        to_unit_vectors(
            sample.orderBy(random_value)
            .limit(n_cells)
            .toArrow()["vector"]
            .combine_chunks()
        ),
        merge_threshold,
    )
    for _ in range(iterations):
        broadcast_centroids = sc.broadcast(centroids)
        totals = _sum_vectors_by_cell(sample, broadcast_centroids).toArrow()
        broadcast_centroids.destroy()
        sums = np.zeros_like(centroids)
        sums[totals["cell"].to_numpy(), totals["axis"].to_numpy()] = totals[
            "total"
        ].to_numpy()
        centroids = _deduplicate_centroids(
            _normalise_rows(sums[np.unique(totals["cell"])]), merge_threshold
        )
    return centroids


def _sum_vectors_by_cell(sample: DataFrame, broadcast_centroids) -> DataFrame:
    """Sum the unit vectors assigned to each cell, returning one row per cell and dimension."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = to_unit_vectors(batch["vector"])
            cells, codes = np.unique(
                nearest_cells(unit_vectors, broadcast_centroids.value, 1)[0][:, 0],
                return_inverse=True,
            )
            sums = np.zeros((len(cells), unit_vectors.shape[1]))
            np.add.at(sums, codes, unit_vectors)
            yield pa.record_batch({"cell": cells, "sums": pa.array(list(sums))})

    sums = sample.mapInArrow(compute_partial_sums, "cell int, sums array<double>")
    exploded = sums.select("cell", F.posexplode("sums").alias("axis", "part"))
    return exploded.groupBy("cell", "axis").agg(F.sum("part").alias("total"))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)


def _deduplicate_centroids(centroids: np.ndarray, merge_threshold: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to an earlier centroid is at least ``merge_threshold``."""
    batch_size = max(1, _PRODUCT_ENTRIES // len(centroids))
    is_duplicate = [
        np.tril(
            centroids[start : start + batch_size] @ centroids[: start + batch_size].T
            >= merge_threshold,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(centroids), batch_size)
    ]
    return centroids[~np.concatenate(is_duplicate)]
