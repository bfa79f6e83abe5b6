"""K-means with multiple initialisations and values of k, trained in shared passes over the data.

Fitting each run separately, as MLlib would, scans the data thousands of times for six values of k
with ten initialisations each. Here every run is initialised from all rows by k-means|| (Bahmani
et al., VLDB 2012), and each pass then updates the centres of every run that has not yet converged.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillsight.functions.draws import DEFAULT_SEED, KeyedRandom
from tillsight.session import cached

MAX_ITERATIONS = 300

# A run has converged when the sum of squared centre shifts is at most this fraction of the mean feature variance.
TOLERANCE = 2e-5

# Each initialisation round samples this many candidates per run, or twice the largest k if that is more.
_CANDIDATES = 24
_SEEDING_ROUNDS = 3
_SWAP_TRIALS = 3

# Partial totals from up to this many tasks are summed on the driver. Above that, Spark aggregates them first.
_FEW_TASKS = 64

_BLOCK_ROWS = 8192

# Squared distances below these are rounding error: the point equals the centre, or the mean has not moved.
_SAME_POINT_TOLERANCE = 1e-18
_SAME_MEAN_TOLERANCE = 1e-24


class Clustering(NamedTuple):
    """The ``means``, ``sizes`` and ``inertia`` obtained by assigning each row to the nearest of ``centres``."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: float


def squared_distances(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return an array column of the row's squared Euclidean distance to each centre."""
    diffs = [
        [f"(`{name}` - {value!r}D)" for name, value in zip(columns, centre)]
        for centre in centres.tolist()
    ]
    return F.array(
        *(
            F.expr(" + ".join(f"{diff} * {diff}" for diff in centre_diffs))
            for centre_diffs in diffs
        )
    )


def assign_nearest(
    df: DataFrame,
    columns: Sequence[str],
    centres: np.ndarray,
    output_col: str = "cluster",
) -> DataFrame:
    """Add the index of the nearest centre, or null if there are no centres. Ties go to the lowest index."""
    if not len(centres):
        return df.withColumn(output_col, F.lit(None).cast("int"))
    distances = squared_distances(columns, centres)
    return df.withColumn(
        output_col,
        (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
    )


def compute_group_means(df: DataFrame, group_col: str, columns: Sequence[str]) -> dict:
    """Collect each group's mean vector to the driver. Intended for a small number of groups."""
    means = df.groupBy(group_col).agg(*(F.avg(name) for name in columns))
    return {label: np.array(point) for label, *point in means.collect()}


def fit_kmeans(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    k_values: Sequence[int],
    n_init: int = 10,
    seed: int = DEFAULT_SEED,
) -> dict[int, Clustering]:
    """Return the lowest-inertia clustering of ``n_init`` runs for each k, or an empty dict for empty input.

    A cluster is empty only if there are fewer than k distinct points.
    """
    with cached(
        df.select(KeyedRandom(seed, key).bits("seeding").alias("_draw"), *columns)
    ) as points:
        runner = _KMeansPassRunner(points, columns)
        candidates = runner.candidate_cells(n_init, max(_CANDIDATES, 2 * max(k_values)))
        if not candidates:
            return {}
        initial_centres = [
            _select_initial_centres(cells, k, np.random.default_rng([seed, run, k]))
            for k in k_values
            for run, cells in enumerate(candidates)
        ]
        fitted = runner.iterate(
            initial_centres,
            TOLERANCE * _mean_variance(candidates[0]),
            MAX_ITERATIONS,
            refill=True,
        )
    return {
        k: min(
            (c for c in fitted if len(c.centres) == k),
            key=lambda c: float(f"{c.inertia:.9g}"),
        )
        for k in k_values
    }


def refine_centres(
    df: DataFrame,
    columns: Sequence[str],
    centres: np.ndarray,
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Run Lloyd's algorithm from ``centres`` until assignments stop changing. Empty clusters keep their centres."""
    with cached(df.select(*columns)) as points:
        return _KMeansPassRunner(points, columns).iterate(
            [centres], 0.0, max_iterations, refill=False
        )[0]


class _KMeansPassRunner:
    """Runs full passes over the cached points, evaluating multiple sets of centres in each pass."""

    def __init__(self, points: DataFrame, columns: Sequence[str]):
        self._points = points
        self._columns = list(columns)
        self._has_few_tasks = points.rdd.getNumPartitions() <= _FEW_TASKS

    def candidate_cells(self, n_init: int, samples_per_round: int) -> list[Clustering]:
        """For each run, sample candidate centres with k-means|| and assign every row to its nearest candidate."""
        candidates = [np.empty((0, len(self._columns)))] * n_init
        for _ in range(_SEEDING_ROUNDS):
            sampled = self._draw(candidates, samples_per_round)
            candidates = [
                np.unique(
                    np.vstack(
                        [centres, *(row.point for row in sampled if row.start == run)]
                    ),
                    axis=0,
                )
                for run, centres in enumerate(candidates)
            ]
            if not sampled:
                break
        return self.assign(candidates) if len(candidates[0]) else []

    def iterate(
        self,
        initial_centres: Sequence[np.ndarray],
        tolerance: float,
        max_iterations: int,
        refill: bool,
    ) -> list[Clustering]:
        """Run Lloyd's algorithm from each set of initial centres until the total squared shift is within tolerance."""
        clusterings, active_runs = self.assign(initial_centres), range(
            len(initial_centres)
        )
        for _ in range(max_iterations - 1):
            next_centres = {
                run: self._next_centres(clusterings[run], tolerance, refill)
                for run in active_runs
            }
            active_runs = [run for run in active_runs if next_centres[run] is not None]
            if not active_runs:
                break
            for run, clustering in zip(
                active_runs, self.assign([next_centres[run] for run in active_runs])
            ):
                clusterings[run] = clustering
        return clusterings

    def assign(self, centre_sets: Sequence[np.ndarray]) -> list[Clustering]:
        """Compute the clustering for every set of centres in a single pass."""
        offsets = np.cumsum([0, *map(len, centre_sets)])
        shape = offsets[-1], len(self._columns) + 2

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(shape)
            for block in _iter_blocks(batches):
                coordinates = np.array([column.to_numpy() for column in block.columns])
                for centres, run_totals in zip(
                    centre_sets, np.split(totals, offsets[1:-1])
                ):
                    labels, distances = _find_nearest_centres(coordinates, centres)
                    for index, weights in enumerate((None, distances, *coordinates)):
                        run_totals[:, index] += np.bincount(
                            labels, weights, len(centres)
                        )
            yield pa.record_batch({"totals": pa.array([totals.ravel()])})

        partial_totals = self._points.select(*self._columns).mapInArrow(
            aggregate_partition, "totals array<double>"
        )
        if self._has_few_tasks:
            totals = np.sum([row.totals for row in partial_totals.collect()], axis=0)
        else:
            summed = (
                partial_totals.select(F.posexplode("totals")).groupBy("pos").sum("col")
            )
            totals = np.array([total for _, total in sorted(summed.collect())])
        return [
            _build_clustering(*pair)
            for pair in zip(centre_sets, np.split(totals.reshape(shape), offsets[1:-1]))
        ]

    def _draw(self, candidates: Sequence[np.ndarray], sample_size: int) -> list[Row]:
        """Sample up to ``sample_size`` rows per run, weighted by squared distance to its nearest candidate.

        Each row gets an exponential random key with its weight as the rate, and the smallest keys are selected.
        """
        columns = self._columns

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                coordinates = np.array([block[name].to_numpy() for name in columns])
                for run, centres in enumerate(candidates):
                    weights = (
                        _pairwise_squared_distances(coordinates, centres).min(axis=0)
                        if len(centres)
                        else np.ones(len(block))
                    )
                    eligible = np.flatnonzero(weights > _SAME_POINT_TOLERANCE)
                    sort_keys = (
                        -np.log(
                            _draw_uniform(
                                block["_draw"].to_numpy()[eligible], run, len(centres)
                            )
                        )
                        / weights[eligible]
                    )
                    selected = np.argsort(sort_keys)[:sample_size]
                    points = pa.array(
                        coordinates.T[eligible[selected]].tolist(),
                        pa.list_(pa.float64()),
                    )
                    yield pa.record_batch(
                        {
                            "start": np.full(len(selected), run),
                            "time": sort_keys[selected],
                            "point": points,
                        }
                    )

        block_samples = self._points.mapInArrow(
            sample_partition, "start long, time double, point array<double>"
        )
        rank = F.row_number().over(Window.partitionBy("start").orderBy("time"))
        return (
            block_samples.withColumn("place", rank)
            .filter(F.col("place") <= sample_size)
            .collect()
        )

    def _next_centres(
        self, clustering: Clustering, tolerance: float, refill: bool
    ) -> np.ndarray | None:
        """Return the cluster means as the next centres, or None once converged.

        With ``refill``, one empty cluster is reinitialised at the point farthest from its nearest mean.
        """
        means = clustering.means.copy()
        is_empty = clustering.sizes == 0
        if refill and is_empty.any() and clustering.inertia > _SAME_POINT_TOLERANCE:
            min_distance = F.array_min(
                squared_distances(self._columns, means[~is_empty])
            )
            means[is_empty.argmax()] = (
                self._points.orderBy(min_distance.desc(), *self._columns)
                .select(*self._columns)
                .first()
            )
            return means
        return (
            means
            if ((means - clustering.centres) ** 2).sum()
            > max(tolerance, _SAME_MEAN_TOLERANCE)
            else None
        )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _BLOCK_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _BLOCK_ROWS)
    )


def _draw_uniform(random_bits: np.ndarray, *salt: int) -> np.ndarray:
    """Map each row's random bits to a uniform value in (0, 1), independently for each salt."""
    bits = random_bits.view(np.uint64)
    for multiplier in np.random.SeedSequence(salt).generate_state(
        2, np.uint64
    ) | np.uint64(1):
        bits = (bits ^ (bits >> 32)) * multiplier
    return ((bits >> 12) + 0.5) * 2.0**-52


def _build_clustering(centres: np.ndarray, totals: np.ndarray) -> Clustering:
    sizes = totals[:, 0]
    costs = totals[:, 1]
    sums = totals[:, 2:]
    means = np.divide(
        sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
    )
    inertia = max(
        float(costs.sum() - sizes @ ((means - centres) ** 2).sum(axis=1)), 0.0
    )
    return Clustering(centres, means, sizes.astype(np.int64), inertia)


def _mean_variance(clustering: Clustering) -> float:
    offsets = clustering.means - np.average(
        clustering.means, axis=0, weights=clustering.sizes
    )
    sum_of_squares = clustering.inertia + clustering.sizes @ (offsets**2).sum(axis=1)
    return sum_of_squares / clustering.sizes.sum() / offsets.shape[1]


def _pairwise_squared_distances(
    coordinates: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return squared distances with shape (centres, rows), summed in the same order as :func:`squared_distances`."""
    distances = np.zeros((len(centres), coordinates.shape[1]))
    for values, centre_values in zip(coordinates, centres.T):
        diffs = values - centre_values[:, None]
        distances += np.multiply(diffs, diffs, out=diffs)
    return distances


def _find_nearest_centres(
    coordinates: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = _pairwise_squared_distances(coordinates, centres)
    min_distances = distances.min(axis=0)
    # Find the first index of the minimum. This is several times faster than argmin(axis=0).
    reverse_index = np.arange(len(centres), 0, -1, dtype=np.int32)[:, None]
    return (
        len(centres)
        - ((distances == min_distances) * reverse_index).max(axis=0).astype(np.intp),
        min_distances,
    )


def _select_initial_centres(
    candidates: Clustering, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Reduce a run's candidate clusters, weighted by row count, to k initial centres.

    Distance-weighted initialisation tends to place centres on outliers, so this also tries moving a centre
    to a candidate sampled by size (Fränti's random swap, 2018), and keeps the swap if it lowers the inertia.
    """
    coordinates = candidates.means.T
    weights = candidates.sizes.astype(float)
    centres, cost = _run_weighted_lloyd(
        coordinates, weights, _init_kmeans_plus_plus(coordinates, weights, k, rng)
    )
    for _ in range(_SWAP_TRIALS):
        swapped = centres.copy()
        swapped[rng.integers(k)] = rng.choice(coordinates.T, p=weights / weights.sum())
        swapped, swapped_cost = _run_weighted_lloyd(coordinates, weights, swapped)
        if swapped_cost < cost * (1 - 1e-6):
            centres, cost = swapped, swapped_cost
    return centres


def _init_kmeans_plus_plus(
    coordinates: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose k initial centres with greedy k-means++ (Arthur and Vassilvitskii, SODA 2007)."""
    selected = []
    min_distances = np.full(len(weights), np.inf)
    for _ in range(k):
        sampling_weights = (
            weights * min_distances if selected and min_distances.any() else weights
        )
        trials = rng.choice(
            len(weights),
            size=3 if selected else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        trial_distances = np.minimum(
            min_distances,
            _pairwise_squared_distances(coordinates, coordinates.T[trials]),
        )
        best = (trial_distances @ weights).argmin()
        selected.append(trials[best])
        min_distances = trial_distances[best]
    return coordinates.T[selected]


def _run_weighted_lloyd(
    coordinates: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run weighted Lloyd iterations until assignments stop changing, and return the centres and inertia."""
    labels, weighted_coordinates = -1, coordinates * weights
    for _ in range(MAX_ITERATIONS):
        previous_labels, (labels, distances) = labels, _find_nearest_centres(
            coordinates, centres
        )
        if (labels == previous_labels).all() or not distances.any():
            break
        cluster_weights = np.bincount(labels, weights, len(centres))[:, None]
        sums = np.column_stack(
            [
                np.bincount(labels, values, len(centres))
                for values in weighted_coordinates
            ]
        )
        centres = np.divide(
            sums, cluster_weights, out=centres.copy(), where=cluster_weights > 0
        )
    return centres, distances @ weights
