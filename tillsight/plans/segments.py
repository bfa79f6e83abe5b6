"""Customer segmentation jobs, with related reports and chart data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import exports, segment_views, segments
from tillsight.operators.prepare import filter_status, purchases_to_payments
from tillsight.operators.profiles import (
    RFM_SCALED,
    aggregate_customer_state,
    rfm_from_state,
)
from tillsight.operators.segments import Buyers, Segmenter
from tillsight.operators.silhouette import silhouette_by_group
from tillsight.plans.customers import rfm_profiles
from tillsight.plans.inputs import Inputs
from tillsight.session import create_small_dataframe
from tillsight.sources.csv_files import write_csv
from tillsight.sources.tables import replace_table
from tillsight.sources.workspace import resolve_output_folder, publish_summary, stage


def _load_buyers(spark: SparkSession, data_dir: str) -> Buyers:
    return Buyers.from_payments(Inputs(spark, data_dir).completed)


def _load_buyers_with_tier(spark: SparkSession, data_dir: str) -> Buyers:
    return Buyers.from_features(stage(rfm_profiles(spark, data_dir)))


def _build_default_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.cluster_customers(_load_buyers(spark, data_dir))


def scaled_rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's five RFM features, standardised for clustering."""
    return _load_buyers(spark, data_dir).rows.select("customer_id", *RFM_SCALED)


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign buyers to three clusters numbered by spend, and include each buyer's distance to their centroid."""
    return _build_default_segments(spark, data_dir).select(
        "customer_id", "cluster", F.round("distance", 10).alias("distance")
    )


def select_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia and silhouette score for k from 2 to 7, and flag the best k."""
    ranked_trials = segments.select_k(_load_buyers(spark, data_dir))
    rows = sorted(
        (trial.k, trial.clustering.inertia, trial.silhouette, trial is ranked_trials[0])
        for trial in ranked_trials
    )
    return create_small_dataframe(
        spark, rows, "k int, inertia double, silhouette double, is_best boolean"
    )


def segment_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster buyers using the k with the best silhouette score, label the segments and export them as CSV."""
    folder = resolve_output_folder(spark, data_dir, output_dir, "segments")
    buyers = _load_buyers(spark, data_dir)
    ranked_trials = segments.select_k(buyers)
    segmented = segments.assign_segments(
        buyers, ranked_trials[0].clustering if ranked_trials else None
    )
    exported = stage(
        exports.customer_segments(segmented, Inputs(spark, data_dir).customers)
    )
    write_csv(exported, f"{folder}/customer_segments")
    metrics = {
        "silhouettes": dict(
            sorted((trial.k, trial.silhouette) for trial in ranked_trials)
        ),
        "chosen_k": ranked_trials[0].k if ranked_trials else None,
        "segments": [
            row.asDict() for row in segment_views.segment_report(exported).collect()
        ],
    }
    publish_summary(spark, folder, "segmentation_summary", metrics)
    return exported


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and mean RFM features of each of the three segments."""
    return segment_views.segment_report(_build_default_segments(spark, data_dir))


def segment_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's segment, recency and spend for a scatter plot."""
    return segment_views.segment_scatter(_build_default_segments(spark, data_dir))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per segment for a bar chart."""
    return segment_views.segment_sizes(_build_default_segments(spark, data_dir))


def segment_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value of each segment's buyers for a bar chart."""
    return segment_views.segment_order_value(_build_default_segments(spark, data_dir))


def segment_bubbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, recency and lifetime value for a bubble chart."""
    return segment_views.segment_bubbles(_build_default_segments(spark, data_dir))


def segment_chart_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the data for the segment bar and bubble charts, and write the scatter points to a table."""
    segmented = _build_default_segments(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, output_dir, "segment-charts")
    replace_table(segment_views.segment_scatter(segmented), folder, "segment_scatter")
    return segment_views.segment_chart_data(segmented)


def segment_category_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each segment's category mix for targeting offers, and write the segment assignments to a table."""
    folder = resolve_output_folder(spark, data_dir, output_dir, "segment-mix")
    assignments = replace_table(
        _build_default_segments(spark, data_dir).select("customer_id", "segment"),
        folder,
        "buyer_segments",
    )
    return segment_views.segment_category_mix(
        Inputs(spark, data_dir).completed, assignments
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each buyer's current segment with their segment a year ago, for retention analysis."""
    return segments.compute_segment_migration(Inputs(spark, data_dir).completed)


def place_buyers_in_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each buyer to one of three saved segments, after merging in new purchases and corrections.

    The model is fitted on the stored payments on the first run and then reused, so segment definitions stay stable.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, output_dir, "segmenter")
    new_payments = stage(purchases_to_payments(inputs.purchases, inputs.products))
    merged_payments = inputs.payments.join(
        new_payments, "transaction_id", "left_anti"
    ).unionByName(new_payments)
    features = rfm_from_state(
        stage(aggregate_customer_state(filter_status(merged_payments)))
    )
    return Segmenter.load_or_fit(inputs.completed, folder).place(features)


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each of the three segments, to identify poorly separated ones.

    Every buyer is scored, and each mean is within 0.02 of the exact value.
    """
    scores = silhouette_by_group(
        _build_default_segments(spark, data_dir), "customer_id", RFM_SCALED, "segment"
    )
    return scores.withColumnRenamed("group_size", "customer_count")


def tier_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each loyalty tier on the scaled RFM features."""
    buyers_with_tier = _load_buyers_with_tier(spark, data_dir).rows.filter(
        F.col("customer_tier").isNotNull()
    )
    scores = silhouette_by_group(
        buyers_with_tier, "customer_id", RFM_SCALED, "customer_tier"
    )
    return scores.withColumnRenamed("group_size", "customer_count")


def refine_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a loyalty tier for each buyer using k-means initialised from the current tiers."""
    return segments.refine_tiers(_load_buyers_with_tier(spark, data_dir))
