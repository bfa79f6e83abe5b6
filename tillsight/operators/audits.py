"""Data quality checks for the stored tables, which do not enforce keys or constraints."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import amount_total, exact_sum
from tillsight.operators.joins import lookup_join
from tillsight.operators.prepare import clip_prices
from tillsight.schemas import COMPLETED, STATUSES


def dataset_summary(
    payments: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row with each table's row count and the counts of completed payments and injected anomalies."""
    counts = payments.agg(
        F.count("*").alias("transaction_count"),
        F.count_if(F.col("status") == COMPLETED).alias("completed_count"),
        F.count_if(F.col("anomaly_injected") == 1).alias("injected_count"),
    )
    return counts.withColumns(
        {
            "customer_count": customers.agg(F.count("*")).scalar(),
            "product_count": products.agg(F.count("*")).scalar(),
        }
    )


def _aggregate_checks(payments: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    findings = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(is_failing).alias("failing_rows"),
            amount_total(F.when(is_failing, F.col("total_amount"))).alias(
                "failing_amount"
            ),
        )
        for name, is_failing in checks.items()
    ]
    return payments.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )


def integrity_audit(
    payments: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the count and total amount of payments that reports would silently drop or misstate, per check."""
    amount = F.col("total_amount")
    status = F.col("status")
    # Compare in whole millionths so that a difference of exactly half a cent is not a mismatch.
    diff_micros = F.rint(F.abs(amount - F.col("quantity") * F.col("unit_price")) * 1e6)
    row_checks = {
        "null_customer": F.col("customer_id").isNull(),
        "null_product": F.col("product_id").isNull(),
        "null_date": F.col("transaction_date").isNull(),
        "null_amount": amount.isNull(),
        "unknown_status": status.isNull() | ~status.isin(*STATUSES),
        "amount_mismatch": diff_micros > 5000,
    }
    findings = _aggregate_checks(payments, row_checks).union(
        _customer_findings(payments, customers)
    )
    return findings.union(_product_findings(payments, products))


def _customer_findings(payments: DataFrame, customers: DataFrame) -> DataFrame:
    customer_lookup = customers.select(
        "customer_id", "join_date", F.lit(True).alias("is_member")
    )
    checks = {
        "unknown_customer": F.col("is_member").isNull(),
        "before_join": F.col("transaction_date") < F.col("join_date"),
    }
    return _aggregate_checks(
        lookup_join(
            payments.filter(F.col("customer_id").isNotNull()),
            customer_lookup,
            "customer_id",
        ),
        checks,
    )


def _product_findings(payments: DataFrame, products: DataFrame) -> DataFrame:
    per_product = (
        payments.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").alias("payments"), exact_sum().alias("revenue"))
    )
    return per_product.join(products, "product_id", "left_anti").agg(
        F.lit("unknown_product"),
        F.zeroifnull(F.sum("payments")),
        F.zeroifnull(F.sum("revenue").cast("double")),
    )


def catalog_drift(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Return products whose stored payments differ from the current catalog price, category or merchant."""
    attributes = {
        "unit_price": "price_differs",
        "category": "category_differs",
        "merchant": "merchant_differs",
    }
    sales = payments.groupBy("product_id", *attributes).agg(
        F.count("*").alias("sold"), exact_sum().alias("revenue")
    )
    current_catalog = clip_prices(products).select(
        "product_id", F.struct(*attributes).alias("today")
    )
    mismatch_counts = [
        F.sum(
            F.when(F.col(name).eqNullSafe(F.col(f"today.{name}")), 0).otherwise(
                F.col("sold")
            )
        ).alias(output_col)
        for name, output_col in attributes.items()
    ]
    has_drifted = F.struct(*attributes) != F.col("today")
    per_product = (
        sales.join(current_catalog, "product_id")
        .groupBy("product_id")
        .agg(
            F.sum("sold").alias("payment_count"),
            *mismatch_counts,
            F.sum(F.when(has_drifted, F.col("revenue")))
            .cast("double")
            .alias("affected_amount"),
        )
    )
    return per_product.filter(F.greatest(*attributes.values()) > 0)
