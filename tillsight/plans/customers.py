"""Customer profiles, value rankings and retention."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import customers, lapses, profiles
from tillsight.operators.classifier import roc_auc
from tillsight.plans.inputs import Inputs
from tillsight.sources.workspace import resolve_output_folder, publish_summary


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, frequency, monetary value, average order value and distinct category count."""
    return profiles.compute_rfm_features(Inputs(spark, data_dir).completed)


def rfm_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's RFM features, enriched with their tier and country."""
    return profiles.attach_customer_profile(
        rfm_features(spark, data_dir), Inputs(spark, data_dir).customers
    )


def quarterly_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's RFM features as of the end of each quarter."""
    return profiles.quarterly_rfm_snapshots(Inputs(spark, data_dir).completed)


def top_customers_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-value customers per country and tier, for targeting local offers."""
    inputs = Inputs(spark, data_dir)
    return customers.top_customers_by_market(inputs.payments, inputs.customers)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share for each top percentage of buyers, ranked by spend."""
    return customers.revenue_concentration(Inputs(spark, data_dir).completed)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for each signup-month cohort."""
    inputs = Inputs(spark, data_dir)
    return customers.cohort_retention(inputs.completed, inputs.customers)


def lapse_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each buyer's probability of no purchase within 90 days, now and in a backtest, and report backtest ROC AUC."""
    predictions = lapses.predict_lapse_risk(Inputs(spark, data_dir).completed)
    folder = resolve_output_folder(spark, data_dir, output_dir, "lapse-risk")
    publish_summary(
        spark,
        folder,
        "lapse_backtest",
        {"roc_area": roc_auc(predictions, "lapse_probability", "lapsed")},
    )
    return predictions
