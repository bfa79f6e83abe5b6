"""Streaming queries that update customer profiles and segments as payments arrive."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.kmeans import assign_nearest, fit_kmeans
from tillsight.operators.prepare import filter_status
from tillsight.operators.profiles import (
    RFM_FEATURES,
    RFM_SCALED,
    RFM_SCALED_NAMES,
    aggregate_customer_state,
    profiles_from_state,
)
from tillsight.operators.scaling import Scale, standardize
from tillsight.operators.segments import DEFAULT_K, label_segments, rank_clusters
from tillsight.session import create_small_dataframe
from tillsight.sources.batch_table import KeyedBatchTable, SnapshotTable
from tillsight.sources.workspace import stage
from tillsight.streaming.live_table import LiveTable

_PROFILE_SCHEMA = (
    "customer_id string, frequency long, monetary double, avg_order double, last_purchase date, "
    "categories_purchased long"
)
_CENTRE_SCHEMA = "slot int, centre array<double>, sums array<double>, latest_day int, next_section double"

# A variance below this fraction of the mean square is treated as rounding error in the running sums.
_VARIANCE_EPSILON = 1e-12

# Number of hash buckets used to reassign inactive customers in round-robin order.
_ROUND_ROBIN_SLOTS = 2**22


def customer_profiles(payments: DataFrame, folder: str) -> LiveTable:
    """Maintain each customer's frequency, spend, last purchase and distinct category count. State never expires."""
    table = KeyedBatchTable(
        payments.sparkSession, f"{folder}/profiles", _PROFILE_SCHEMA, ["customer_id"]
    )
    return LiveTable(
        profiles_from_state(aggregate_customer_state(filter_status(payments))),
        folder,
        table.write,
        table.read,
    )


class _Segments(NamedTuple):
    """Sufficient statistics for computing feature scales and cluster centres without scanning customers.

    ``sums`` holds the count, sum and sum of squares for each cluster and feature. Recency changes daily
    for every customer, so it is accumulated relative to day 0 and shifted to ``latest_day`` when needed.
    """

    centres: np.ndarray
    sums: np.ndarray
    latest_day: int | None
    next_section: float

    @classmethod
    def load(cls, snapshot_df: DataFrame, k: int) -> "_Segments":
        if not (rows := sorted(snapshot_df.collect())):
            return cls(
                np.zeros((k, len(RFM_FEATURES))),
                np.zeros((k, len(RFM_FEATURES), 3)),
                None,
                0.0,
            )
        _, centres, sums, latest_days, next_sections = zip(*rows)
        return cls(
            np.array(centres),
            np.reshape(sums, (k, -1, 3)),
            latest_days[0],
            next_sections[0],
        )

    def rows(self) -> list[tuple]:
        clusters = enumerate(
            zip(self.centres.tolist(), self.sums.reshape(len(self.sums), -1).tolist())
        )
        return [
            (index, centre, sums, self.latest_day, self.next_section)
            for index, (centre, sums) in clusters
        ]

    def sizes(self) -> np.ndarray:
        return self.sums[:, 1, 0]

    def standardize(self, profiles: DataFrame) -> DataFrame:
        """Add ``recency`` and the standardised features."""
        recency = F.lit(self.latest_day).cast("int") - F.unix_date("last_purchase")
        scales = {
            name: Scale(*stats)
            for name, stats in zip(RFM_FEATURES, np.transpose(self._scales()).tolist())
        }
        return standardize(
            profiles.withColumn("recency", recency), RFM_SCALED_NAMES, scales
        )

    def recentred(self) -> "_Segments":
        """Return a copy with each non-empty cluster's centre updated to its mean."""
        (means, stddevs), sizes = self._scales(), self.sizes()[:, None]
        offsets = self._moments()[0] / np.maximum(sizes, 1) - means
        centres = np.divide(
            offsets, stddevs, out=np.zeros_like(offsets), where=stddevs > 0
        )
        return self._replace(centres=np.where(sizes > 0, centres, self.centres))

    def _moments(self) -> tuple[np.ndarray, np.ndarray]:
        counts, totals, sum_squares = np.moveaxis(self.sums, 2, 0)
        shifts = np.eye(len(RFM_FEATURES))[0] * (self.latest_day or 0)
        return (
            totals + counts * shifts,
            sum_squares + 2 * shifts * totals + counts * shifts**2,
        )

    def _scales(self) -> tuple[np.ndarray, np.ndarray]:
        means, mean_squares = np.sum(self._moments(), axis=1) / max(
            self.sizes().sum(), 1
        )
        variances = mean_squares - means**2
        return means, np.sqrt(
            np.where(variances > _VARIANCE_EPSILON * mean_squares, variances, 0)
        )


def _compute_cluster_sums(members: DataFrame, k: int) -> np.ndarray:
    features = [-F.unix_date("last_purchase"), *map(F.zeroifnull, RFM_FEATURES[1:])]
    agg_exprs = [
        F.zeroifnull(F.sum(F.pow(feature, power)))
        for feature in features
        for power in range(3)
    ]
    sums = np.zeros((k, len(agg_exprs)))
    for index, *totals in members.groupBy("slot").agg(*agg_exprs).collect():
        sums[index] = totals
    return sums.reshape(k, len(features), 3)


def _in_round_robin_slice(key: str, start: float, fraction: float) -> Column:
    """Check whether a key hashes into the ``fraction`` of the range [0, 1) beginning at ``start``, with wraparound."""
    bucket = F.pmod(F.xxhash64(key), F.lit(_ROUND_ROBIN_SLOTS))
    low = int(start * _ROUND_ROBIN_SLOTS)
    high = int((start + fraction) * _ROUND_ROBIN_SLOTS)
    return bucket.between(low, high) | (bucket <= high - _ROUND_ROBIN_SLOTS)


def adaptive_segments(
    payments: DataFrame,
    folder: str,
    k: int = DEFAULT_K,
    steps: int = 5,
    revisits: float = 2.0,
) -> LiveTable:
    """Maintain customer segments with incremental k-means, at a cost that scales with the batch size.

    Centres are fitted once, as soon as there are ``k`` distinct customers. Each later batch subtracts its
    updated customers from their clusters' running sums and reassigns them over ``steps`` k-means iterations.
    About ``revisits`` inactive customers per updated customer are also reassigned, because their recency
    keeps increasing. Centres are in standardised units, so they stay comparable as spend accumulates.
    """
    spark, key = payments.sparkSession, "customer_id"
    member_table = KeyedBatchTable(
        spark, f"{folder}/members", f"{_PROFILE_SCHEMA}, slot int", [key]
    )
    model_table = SnapshotTable(spark, f"{folder}/centres", _CENTRE_SCHEMA)

    def update_clusters(
        profiles: DataFrame, base_model: _Segments, is_fitted: bool, batch_id: int
    ) -> None:
        model = base_model._replace(
            sums=base_model.sums
            + _compute_cluster_sums(profiles.withColumn("slot", F.lit(0)), k)
        )
        scaled_df = model.standardize(profiles)
        if not is_fitted and (
            fitted_models := fit_kmeans(scaled_df, key, RFM_SCALED, [k])
        ):
            model = model._replace(centres=fitted_models[k].centres)
        for _ in range(steps if is_fitted else 1):
            assigned_df = assign_nearest(scaled_df, RFM_SCALED, model.centres, "slot")
            model = model._replace(
                sums=base_model.sums + _compute_cluster_sums(assigned_df, k)
            ).recentred()
        member_table.write(assigned_df, batch_id)
        model_table.write(
            create_small_dataframe(spark, model.rows(), model_table.schema).coalesce(1),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stage rather than cache: caching keeps the lineage, so every task would report all state store metrics.
        batch_df = stage(batch_df)
        model = _Segments.load(model_table.read(before=batch_id), k)
        updated_df = profiles_from_state(batch_df)
        latest_day_expr = F.greatest(
            F.unix_date(F.max("last_purchase")), F.lit(model.latest_day)
        )
        latest_day, updated_count = batch_df.agg(latest_day_expr, F.count(key)).first()
        is_fitted = bool(model.sizes().all())
        fraction = (
            min(revisits * updated_count / float(model.sizes().sum()), 1.0)
            if is_fitted
            else 1.0
        )
        slice_df = member_table.read(before=batch_id).filter(
            _in_round_robin_slice(key, model.next_section, fraction)
        )
        inactive_df = stage(slice_df.join(updated_df.hint("merge"), key, "left_anti"))
        sums = model.sums - _compute_cluster_sums(
            member_table.matching(updated_df, batch_id).unionByName(inactive_df), k
        )
        base_model = _Segments(
            model.centres, sums, latest_day, (model.next_section + fraction) % 1
        )
        update_clusters(
            updated_df.unionByName(inactive_df.drop("slot")),
            base_model,
            is_fitted,
            batch_id,
        )

    def read_segments() -> DataFrame:
        committed_batches = model_table.batch_count()
        model = _Segments.load(model_table.read(before=committed_batches), k)
        scaled_df = model.standardize(member_table.read(before=committed_batches))
        segments = label_segments(
            rank_clusters(
                assign_nearest(scaled_df, RFM_SCALED, model.centres[model.sizes() > 0])
            )
        )
        return segments.select(key, *RFM_FEATURES, "cluster", "segment")

    return LiveTable(
        aggregate_customer_state(filter_status(payments)),
        folder,
        process_batch,
        read_segments,
    )
