"""Transformations from raw purchase records to priced payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import calendar_parts, parse_date
from tillsight.functions.money import round_to_cents
from tillsight.operators.joins import lookup_join
from tillsight.schemas import COMPLETED, MAX_PRICE, MIN_PRICE, PAYMENTS, PRODUCTS


def filter_status(
    payments: DataFrame, statuses: Sequence[str] = (COMPLETED,)
) -> DataFrame:
    """Keep payments whose status exactly matches one of ``statuses`` (completed by default)."""
    return payments.filter(F.col("status").isin(*statuses))


def parse_dates(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Parse ``yyyy-MM-dd`` strings, with or without a time, into dates. Invalid values become null."""
    return df.withColumn(column, parse_date(F.col(column), allow_time=True))


def add_calendar(payments: DataFrame) -> DataFrame:
    """Set ``year``, ``month`` and ``day_of_week`` from the transaction date."""
    return payments.withColumns(calendar_parts(F.col("transaction_date")))


def clip_prices(
    products: DataFrame, min_price: float = MIN_PRICE, max_price: float = MAX_PRICE
) -> DataFrame:
    """Clip list prices to the allowed range, preserving nulls."""
    price = F.col("unit_price")
    return products.withColumn(
        "unit_price",
        F.when(price < min_price, min_price)
        .when(price > max_price, max_price)
        .otherwise(price),
    )


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Fill nulls in numeric columns, since the models require non-null features."""
    return df.fillna(value, subset=list(columns))


def add_amount(df: DataFrame) -> DataFrame:
    """Set ``total_amount`` to quantity times unit price, rounded to cents."""
    return df.withColumn(
        "total_amount", round_to_cents(F.col("quantity") * F.col("unit_price"))
    )


def price_transactions(
    transactions: DataFrame, products: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Enrich transactions with the product's clipped price, category and merchant, and the amount charged.

    Transactions with no matching product are kept, with nulls. ``probe`` is passed to :func:`lookup_join`.
    """
    return add_amount(
        lookup_join(
            transactions,
            clip_prices(products.select(*PRODUCTS.names)),
            "product_id",
            probe=probe,
        )
    )


def as_new_payments(priced_df: DataFrame) -> DataFrame:
    """Conform dated, priced records to the payments schema, with the fraud label set to 0."""
    return (
        add_calendar(priced_df)
        .withColumn("anomaly_injected", F.lit(0))
        .select(*PAYMENTS.names)
    )


def purchases_to_payments(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Deduplicate redelivered purchase records and convert them to priced payments."""
    deduplicated = parse_dates(purchases.drop("received_at").distinct())
    return as_new_payments(price_transactions(deduplicated, products, probe=purchases))
