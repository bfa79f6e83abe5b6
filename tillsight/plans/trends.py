"""Exact and approximate dashboard aggregates of revenue over time and across markets."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import sketches, trends
from tillsight.plans.inputs import Inputs
from tillsight.sources.tables import replace_table
from tillsight.sources.workspace import resolve_output_folder


def volume_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed payment count and amount by day, week and month."""
    return trends.volume_over_time(Inputs(spark, data_dir).completed)


def revenue_by_category_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue from completed payments by product category and customer country."""
    inputs = Inputs(spark, data_dir)
    return trends.revenue_by_category_country(inputs.completed, inputs.customers)


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and distinct customers for every combination of category, country and year filters."""
    inputs = Inputs(spark, data_dir)
    return trends.revenue_subtotals(inputs.completed, inputs.customers)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month and year-on-year revenue growth for each category."""
    return trends.monthly_growth(Inputs(spark, data_dir).completed)


def merchant_monthly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by monthly payment volume and report their rank changes."""
    inputs = Inputs(spark, data_dir)
    return trends.merchant_monthly_ranks(inputs.payments, inputs.products)


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers per merchant by month, year and overall, from stored sketches."""
    folder = resolve_output_folder(spark, data_dir, output_dir, "customer-reach")
    sketch_df = sketches.build_monthly_customer_sketches(
        Inputs(spark, data_dir).payments
    )
    return sketches.estimate_unique_customers_by_period(
        replace_table(sketch_df, folder, "monthly_customer_sketches")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per category, for review thresholds and chart ranges."""
    return sketches.estimate_amount_quantiles(Inputs(spark, data_dir).completed)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, products and merchants that each account for at least 0.2% of all payments."""
    return sketches.find_heavy_hitters(Inputs(spark, data_dir).payments)


def chart_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of up to 200 completed payments per category, for scatter charts."""
    return sketches.chart_sample(Inputs(spark, data_dir).completed)
