"""Steps that transform raw records into payments. Each can be run on its own to inspect a feed."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import prepare
from tillsight.plans.inputs import Inputs


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed payments, the input to the revenue reports and both models."""
    return Inputs(spark, data_dir).completed


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases with their date strings parsed. Invalid dates become null."""
    return prepare.parse_dates(Inputs(spark, data_dir).purchases)


def add_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year, month and weekday reporting columns to purchases."""
    return prepare.add_calendar(parse_dates(spark, data_dir))


def clip_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product catalogue with list prices clipped to the allowed range."""
    return prepare.clip_prices(Inputs(spark, data_dir).products)


def price_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate purchases and add the product's unit price and the total amount."""
    inputs = Inputs(spark, data_dir)
    priced = prepare.price_transactions(
        inputs.purchases.distinct(), inputs.products, probe=inputs.purchases
    )
    return priced.select(
        *inputs.purchases.columns, "unit_price", "category", "merchant", "total_amount"
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing payment amounts and quantities with 0, matching the models' preprocessing."""
    return prepare.fill_missing(
        Inputs(spark, data_dir).payments, ["total_amount", "quantity"]
    )
