"""Customer segmentation: k-means on standardised RFM features, with clusters ranked and named by spend."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.draws import DEFAULT_SEED
from tillsight.functions.money import amount_mean
from tillsight.operators.kmeans import (
    Clustering,
    assign_nearest,
    fit_kmeans,
    compute_group_means,
    refine_centres,
    squared_distances,
)
from tillsight.operators.profiles import (
    RFM_FEATURES,
    RFM_SCALED,
    RFM_SCALED_NAMES,
    compute_rfm_features,
)
from tillsight.operators.scaling import Scale, fit_feature_scales, standardize
from tillsight.operators.silhouette import silhouette
from tillsight.schemas import TIERS
from tillsight.sources import files
from tillsight.sources.workspace import stage

# Segment names in descending order of mean spend. Additional clusters are named "Segment <number>".
SEGMENT_NAMES = ("High-Value", "Mid-Tier", "Occasional", "At-Risk", "Dormant")

DEFAULT_K = 3
CANDIDATE_KS = range(2, 8)


@dataclass(frozen=True)
class Buyers:
    """One row per buyer with raw and standardised features, and the fitted scales."""

    rows: DataFrame
    scales: dict[str, Scale]

    @classmethod
    def from_features(cls, features: DataFrame) -> "Buyers":
        """Standardise ``features``, which should already be materialised or cached because models scan it repeatedly."""
        scales = fit_feature_scales(features, RFM_FEATURES)
        return cls(standardize(features, RFM_SCALED_NAMES, scales), scales)

    @classmethod
    def from_payments(cls, completed: DataFrame) -> "Buyers":
        return cls.from_features(stage(compute_rfm_features(completed)))


class Candidate(NamedTuple):
    """The best clustering for one k, and its mean silhouette score."""

    k: int
    clustering: Clustering
    silhouette: float


def select_k(
    buyers: Buyers, k_values: Sequence[int] = CANDIDATE_KS, seed: int = DEFAULT_SEED
) -> list[Candidate]:
    """Fit k-means for each k and sort the results by descending silhouette score, then ascending k.

    Skips any k that exceeds the number of distinct feature vectors or would produce only singleton clusters.
    """
    fitted = {
        k: clustering
        for k, clustering in fit_kmeans(
            buyers.rows, "customer_id", RFM_SCALED, k_values, seed=seed
        ).items()
        if clustering.sizes.all() and k < clustering.sizes.sum()
    }
    if not fitted:
        return []
    labelled = buyers.rows
    for k, clustering in fitted.items():
        labelled = assign_nearest(labelled, RFM_SCALED, clustering.centres, f"k{k}")
    scores = dict(
        silhouette(
            labelled, "customer_id", RFM_SCALED, [f"k{k}" for k in fitted]
        ).collect()
    )
    candidates = [
        Candidate(k, clustering, round(scores[f"k{k}"], 9))
        for k, clustering in fitted.items()
    ]
    return sorted(
        candidates, key=lambda candidate: (-candidate.silhouette, candidate.k)
    )


def rank_clusters(clustered: DataFrame) -> DataFrame:
    """Renumber ``cluster`` from 0 by descending mean spend, breaking ties by smallest customer id."""
    spend = clustered.groupBy("cluster").agg(
        (-amount_mean("monetary")).alias("order"), F.min("customer_id")
    )
    cluster_order = [
        row.cluster for row in sorted(spend.collect(), key=lambda row: row[1:])
    ]
    rank = (
        F.array_position(F.lit(cluster_order).cast("array<int>"), F.col("cluster")) - 1
    )
    return clustered.withColumn("cluster", rank.cast("int"))


def segment_name(cluster: Column) -> Column:
    return F.coalesce(
        F.get(F.lit(list(SEGMENT_NAMES)), cluster),
        F.concat(F.lit("Segment "), cluster.cast("string")),
    )


def label_segments(ranked: DataFrame) -> DataFrame:
    """Add the ``segment`` name of each ranked cluster. Names are based on spend only, not recency."""
    return ranked.withColumn("segment", segment_name(F.col("cluster")))


def assign_segments(buyers: Buyers, clustering: Clustering | None) -> DataFrame:
    """Add each buyer's ranked ``cluster``, ``segment`` and ``distance`` to the cluster's mean.

    If ``clustering`` is None (e.g. too few buyers to cluster), all buyers are assigned to one segment.
    """
    origin = np.zeros((1, len(RFM_SCALED)))
    centres, means = (
        (origin, origin)
        if clustering is None
        else (clustering.centres, clustering.means)
    )
    distance = F.sqrt(F.get(squared_distances(RFM_SCALED, means), "cluster"))
    clustered = assign_nearest(buyers.rows, RFM_SCALED, centres).withColumn(
        "distance", distance
    )
    return label_segments(rank_clusters(clustered))


def cluster_customers(
    buyers: Buyers, k: int = DEFAULT_K, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Segment buyers into ``k`` clusters."""
    return assign_segments(
        buyers,
        fit_kmeans(buyers.rows, "customer_id", RFM_SCALED, [k], seed=seed).get(k),
    )


@dataclass(frozen=True)
class Segmenter:
    """A fitted model for assigning profiles to segments: feature scales and cluster means in rank order."""

    scales: dict[str, Scale]
    means: list[list[float]]

    @classmethod
    def of(cls, buyers: Buyers, segments: DataFrame) -> "Segmenter":
        means = compute_group_means(segments, "cluster", RFM_SCALED)
        return cls(
            buyers.scales, [means[cluster].tolist() for cluster in sorted(means)]
        )

    @classmethod
    def load_or_fit(
        cls, completed: DataFrame, model_dir: str, k: int = DEFAULT_K
    ) -> "Segmenter":
        """Load the saved model. If none exists, fit one on ``completed`` and save it first."""
        spark = completed.sparkSession
        path = f"{model_dir}/segmenter.json"
        if not files.read_json_metadata(spark, path):
            buyers = Buyers.from_payments(completed)
            files.write_json_metadata(
                spark, path, asdict(cls.of(buyers, cluster_customers(buyers, k)))
            )
        metadata = files.read_json_metadata(spark, path)
        return cls(
            {name: Scale(*scale) for name, scale in metadata["scales"].items()},
            metadata["means"],
        )

    def place(self, features: DataFrame) -> DataFrame:
        """Assign each profile the ``cluster`` and ``segment`` with the nearest mean, without refitting."""
        scaled = standardize(features, RFM_SCALED_NAMES, self.scales)
        return label_segments(
            assign_nearest(scaled, RFM_SCALED, np.array(self.means))
        ).drop(*RFM_SCALED)


def compute_segment_migration(
    completed: DataFrame, lookback_days: int = 365, k: int = DEFAULT_K
) -> DataFrame:
    """Return each buyer's segment now and ``lookback_days`` earlier, both assigned using the current clusters."""
    buyers = Buyers.from_payments(completed)
    current_segments = cluster_customers(buyers, k)
    transaction_date = F.col("transaction_date")
    cutoff_date = F.lit(
        completed.agg(F.date_sub(F.max(transaction_date), lookback_days)).first()[0]
    ).cast("date")
    prior_profiles = Segmenter.of(buyers, current_segments).place(
        compute_rfm_features(
            completed.filter(transaction_date <= cutoff_date), cutoff_date
        )
    )
    prior_segments = prior_profiles.select(
        "customer_id", F.col("segment").alias("earlier_segment")
    )
    return current_segments.select("customer_id", "segment").join(
        prior_segments, "customer_id", "left"
    )


def refine_tiers(buyers: Buyers) -> DataFrame:
    """Suggest a tier for each buyer by running k-means initialised with the current tiers' feature means.

    Requires a ``customer_tier`` column in ``buyers.rows``.
    """
    members = buyers.rows.filter(F.col("customer_tier").isin(*TIERS))
    means = compute_group_means(members, "customer_tier", RFM_SCALED)
    tiers = [tier for tier in TIERS if tier in means]
    centres = np.array([means[tier] for tier in tiers])
    if tiers:
        centres = refine_centres(buyers.rows, RFM_SCALED, centres).centres
    suggested_tier = F.get(F.lit(tiers).cast("array<string>"), "cluster").alias(
        "suggested_tier"
    )
    return assign_nearest(buyers.rows, RFM_SCALED, centres).select(
        "customer_id", "customer_tier", suggested_tier
    )
