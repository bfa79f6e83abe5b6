"""Fraud analyst views: chart data for scored payments, the review queue and anomaly explanations."""

from collections.abc import Sequence
from functools import partial
from math import comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.money import percent
from tillsight.operators.anomalies import SCORE
from tillsight.operators.forest import ForestScorer
from tillsight.operators.ordering import exact_quantiles
from tillsight.operators.rules import add_zscore, amount_scale, compare_settings
from tillsight.session import run_concurrently, create_small_dataframe


def score_histogram(flagged: DataFrame, bins: int = 60) -> DataFrame:
    """Build equal-width score histograms for flagged and normal payments, each over its own score range.

    Empty bins are included, and the last bin includes its upper edge.
    """
    score = F.col(SCORE)
    low = F.col("low")
    high = F.col("high")
    score_bounds = (
        flagged.groupBy("is_anomaly").agg(F.min(score), F.max(score)).collect()
    )
    padded_bounds = [
        (label, lo, hi) if lo < hi else (label, lo - 0.5, hi + 0.5)
        for label, lo, hi in score_bounds
    ]
    ranges = create_small_dataframe(
        flagged.sparkSession, padded_bounds, "is_anomaly int, low double, high double"
    )

    def bin_edge(index):
        return F.when(index == bins, high).otherwise(
            low + index * ((high - low) / bins)
        )

    # Floating-point division can put a boundary score in an adjacent bin, so correct it against the reported edges.
    raw_bin = F.least(
        F.floor((score - low) / (high - low) * bins).cast("int") + 1, F.lit(bins)
    )
    correction = (
        F.when(score < bin_edge(raw_bin - 1), -1)
        .when((score >= bin_edge(raw_bin)) & (raw_bin < bins), 1)
        .otherwise(0)
    )
    grouped = flagged.join(F.broadcast(ranges), "is_anomaly").groupBy(
        "is_anomaly", (raw_bin + correction).alias("bin")
    )
    all_bins = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return all_bins.join(grouped.count(), ["is_anomaly", "bin"], "left").select(
        "is_anomaly",
        "bin",
        bin_edge(F.col("bin") - 1).alias("bin_low"),
        bin_edge(F.col("bin")).alias("bin_high"),
        F.zeroifnull("count").alias("row_count"),
    )


def anomaly_map(flagged: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Return scatter plot points of amount against quantity, for amounts from 0 up to the given quantile."""
    (max_amount,) = exact_quantiles(flagged, "total_amount", [quantile])
    in_range = flagged.filter(F.col("total_amount").between(0, max_amount))
    return in_range.select("transaction_id", "total_amount", "quantity", "is_anomaly")


def anomaly_heatmap(flagged: DataFrame) -> DataFrame:
    """Aggregate payment count, flagged count and flag rate by merchant and category at the time of sale."""
    row_count = F.count("*")
    flagged_count = F.sum("is_anomaly")
    return flagged.groupBy("merchant", "category").agg(
        row_count.alias("transaction_count"),
        flagged_count.alias("flagged"),
        percent(flagged_count, row_count).alias("flag_rate_pct"),
    )


def contamination_sweep(
    scored: DataFrame, percentages: Sequence[int] = (1, 2, 3, 5, 10)
) -> DataFrame:
    """Compare review workload with detected spikes across contamination rates, reusing the same scores."""
    cutoffs = exact_quantiles(
        scored, SCORE, [percentage / 100 for percentage in percentages]
    )
    flags = {
        percentage: F.col(SCORE) < cutoff
        for percentage, cutoff in zip(percentages, cutoffs)
    }
    return compare_settings(scored, "contamination_pct", flags)


def combined_review_queue(flagged: DataFrame) -> DataFrame:
    """Return payments flagged by the z-score rule or the isolation forest, with an indicator for each."""
    with_flags = add_zscore(flagged, amount_scale(flagged)).withColumn(
        "by_forest", F.col("is_anomaly") == 1
    )
    review_queue = with_flags.filter(F.col("by_zscore") | F.col("by_forest"))
    return review_queue.select(
        "transaction_id", "z_score", "by_zscore", SCORE, "by_forest"
    )


def anomaly_reasons(flagged: DataFrame, scorer: ForestScorer) -> DataFrame:
    """Compute how much each feature lowered the score of each flagged payment.

    The ``contribution`` is the feature's exact Shapley value relative to a baseline payment with
    the median of every feature. A payment's contributions therefore sum to the baseline score
    minus its own score. ``reason_rank`` 1 is the largest contribution.
    """
    features = scorer.features
    num_features = len(scorer.features)
    imputed = flagged.withColumns(
        {name: F.zeroifnull(name).cast("double") for name in features}
    )
    medians = run_concurrently(
        flagged.sparkSession,
        [partial(exact_quantiles, imputed, name, [0.5]) for name in features],
    )
    baselines = [median or 0.0 for (median,) in medians]

    # "blend" is a coalition bitmask: features whose bit is set keep their actual value, and the rest use the baseline.
    coalitions = imputed.filter(F.col("is_anomaly") == 1).withColumn(
        "blend", F.explode(F.lit(list(range(2**num_features))))
    )
    in_coalition = [
        F.getbit("blend", F.lit(index)) == 1 for index in range(num_features)
    ]
    values = [
        F.when(included, F.col(name)).otherwise(baseline)
        for included, name, baseline in zip(in_coalition, features, baselines)
    ]
    weights = F.lit(
        [1 / (num_features * comb(num_features - 1, k)) for k in range(num_features)]
    )
    coalition_size = F.bit_count("blend")
    reasons = [
        F.struct(
            F.lit(name).alias("feature"),
            F.max(name).alias("value"),
            F.lit(baseline).alias("typical_value"),
            F.sum(
                F.col("blend_score")
                * F.when(included, -F.get(weights, coalition_size - 1)).otherwise(
                    F.get(weights, coalition_size)
                )
            ).alias("contribution"),
        )
        for included, name, baseline in zip(in_coalition, features, baselines)
    ]
    contributions = (
        coalitions.withColumn("blend_score", scorer.score(values))
        .groupBy("transaction_id")
        .agg(F.max(SCORE).alias(SCORE), F.array(*reasons).alias("reasons"))
        .select("transaction_id", SCORE, F.inline("reasons"))
        .withColumn("contribution", F.round("contribution", 9))
    )
    rank_window = Window.partitionBy("transaction_id").orderBy(
        F.desc("contribution"), "feature"
    )
    return contributions.withColumn("reason_rank", F.row_number().over(rank_window))
