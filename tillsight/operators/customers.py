"""Customer value rankings, revenue concentration and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_number
from tillsight.functions.money import exact_sum, percent
from tillsight.operators.ordering import add_global_row_number
from tillsight.operators.reports import lifetime_values
from tillsight.operators.trends import filter_dated_with_month_start


def top_customers_by_market(
    payments: DataFrame, customers: DataFrame, n: int = 20
) -> DataFrame:
    """Return the top ``n`` customers by lifetime value per country and tier, breaking ties by lowest ID.

    Spark applies the rank limit in every task before the shuffle, so a large market stays cheap.
    """
    market_window = Window.partitionBy("country", "customer_tier").orderBy(
        F.desc("lifetime_value"), "customer_id"
    )
    ranked = lifetime_values(payments, customers).withColumn(
        "market_rank", F.row_number().over(market_window)
    )
    top_customers = ranked.filter(F.col("market_rank") <= n)
    return top_customers.select(
        "customer_id",
        "country",
        "customer_tier",
        "market_rank",
        "total_orders",
        "lifetime_value",
    )


def revenue_concentration(completed_payments: DataFrame) -> DataFrame:
    """Compute the exact cumulative revenue of the top 1%, 2%, ... 100% of buyers by spend."""
    by_customer = completed_payments.filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id"
    )
    ranked, buyer_count = add_global_row_number(
        by_customer.agg(F.zeroifnull(exact_sum()).alias("spend")),
        F.desc("spend"),
        "customer_id",
    )
    # Bucket buyers by the first percentile that includes them, so there are at most 100 buckets.
    first_pct = (
        F.call_function(
            "div", (F.col("position") - 1) * 100, F.lit(max(buyer_count, 1))
        ).cast("int")
        + 1
    )
    buckets = ranked.groupBy(first_pct.alias("first_pct")).agg(
        F.count("*").alias("buyers"),
        F.sum("spend").alias("spend"),
        F.min("spend").alias("least"),
    )
    exploded = buckets.withColumn(
        "top_pct", F.explode(F.sequence("first_pct", F.lit(100)))
    )
    return exploded.groupBy("top_pct").agg(
        F.sum("buyers").alias("customer_count"),
        F.sum("spend").cast("double").alias("revenue"),
        F.min("least").cast("double").alias("min_spend"),
        percent(F.sum("spend"), ranked.agg(F.sum("spend")).scalar()).alias(
            "revenue_share_pct"
        ),
    )


def cohort_retention(completed_payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by monthly signup cohort and months since joining."""
    join_date = F.col("join_date")
    cohorts = customers.filter(join_date.isNotNull()).select(
        "customer_id", F.trunc(join_date, "month").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = (
        filter_dated_with_month_start(completed_payments)
        .groupBy("customer_id", "month_start")
        .agg(exact_sum().alias("revenue"))
    )
    months_since_join = (
        month_number("month_start") - month_number("cohort_month")
    ).alias("months_since_join")
    cohort_activity = (
        active_months.join(cohorts, "customer_id")
        .groupBy("cohort_month", months_since_join)
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )
    retention = percent(F.col("active_customers"), F.col("cohort_size")).alias(
        "retention_pct"
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since_join",
        "cohort_size",
        "active_customers",
        retention,
        "revenue",
    )
