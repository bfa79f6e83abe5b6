"""Rule-based fraud and payment-health checks."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import rules
from tillsight.plans.inputs import Inputs


def zscore_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the z-score rule on known spikes for thresholds 1 to 6."""
    return rules.zscore_threshold_sweep(Inputs(spark, data_dir).completed)


def iterative_zscore_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three-sigma rule until convergence, since large outliers mask smaller ones."""
    return rules.iterative_zscore_trimming(Inputs(spark, data_dir).completed)


def product_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed payments whose amount is an outlier for their product."""
    return rules.product_amount_outliers(Inputs(spark, data_dir).completed)


def rapid_repeat_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with several payments on the same day, a pattern the isolation forest cannot detect."""
    return rules.rapid_repeat_days(Inputs(spark, data_dir).payments)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refund candidates: completed payments that duplicate an earlier one except for the ID."""
    return rules.double_charges(Inputs(spark, data_dir).completed)


def failure_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a payment method's failure rate far exceeds its rate over the previous four weeks."""
    return rules.failure_rate_alerts(Inputs(spark, data_dir).payments)
