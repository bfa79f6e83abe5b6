"""Revenue aggregations by period and market for dashboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_number
from tillsight.functions.money import amount_sum, exact_sum, percent, round_amount
from tillsight.operators.joins import lookup_join


def filter_dated_with_month_start(payments: DataFrame) -> DataFrame:
    """Drop payments with a null date and add ``month_start``, the first day of the payment's month."""
    transaction_date = F.col("transaction_date")
    return payments.filter(transaction_date.isNotNull()).withColumn(
        "month_start", F.trunc(transaction_date, "month")
    )


def _lag_months(column: str, partition_key: str, months: int) -> Column:
    """Lag ``column`` by ``months`` calendar months within each partition; null if that month has no row."""
    window = Window.partitionBy(partition_key).orderBy(month_number("month_start"))
    return F.first(column).over(window.rangeBetween(-months, -months))


def volume_over_time(
    completed: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Aggregate transaction count and total amount per period for each grain. Weeks start on Monday."""
    day = F.col("transaction_date")
    daily_totals = (
        filter_dated_with_month_start(completed)
        .groupBy(day)
        .agg(F.count("*").alias("payments"), exact_sum().alias("revenue"))
    )
    stack_args = [
        expr
        for grain in grains
        for expr in (F.lit(grain), day if grain == "day" else F.trunc(day, grain))
    ]
    periods = daily_totals.select(
        "*", F.stack(F.lit(len(grains)), *stack_args).alias("grain", "period_start")
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("payments").alias("transaction_count"),
        F.sum("revenue").cast("double").alias("total_amount"),
    )


def revenue_by_category_country(
    completed: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate revenue by category at the time of sale and customer country. Guests have a null country."""
    with_country = lookup_join(
        completed, customers.select("customer_id", "country"), "customer_id"
    )
    return with_country.groupBy("category", "country").agg(
        F.count("*").alias("transaction_count"), amount_sum().alias("total_revenue")
    )


def revenue_subtotals(completed: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute revenue and exact distinct customer counts over a cube of category, country and year.

    A distinct count under a cube would shuffle each row eight times. Since each customer has one
    country, it is enough to flag one row per customer and group in each grouping set of category
    and year. The flags are additive, so the cube can run on a small pre-aggregated table.
    """
    dimensions = ("category", "country", "year")
    customer_totals = completed.groupBy("customer_id", "category", "year").agg(
        F.count("*").alias("payments"), exact_sum().alias("revenue")
    )
    has_customer_id = F.col("customer_id").isNotNull()

    def is_first_customer_row(
        partition_columns: Sequence[str], order_columns: Sequence[str]
    ) -> Column:
        return has_customer_id & (
            F.row_number().over(
                Window.partitionBy("customer_id", *partition_columns).orderBy(
                    *order_columns
                )
            )
            == 1
        )

    distinct_flags = {
        "by_both": has_customer_id,
        "by_neither": is_first_customer_row([], ["category", "year"]),
        "by_category": is_first_customer_row(["category"], ["year"]),
        "by_year": is_first_customer_row(["year"], ["category"]),
    }
    flagged = customer_totals.join(
        customers.select("customer_id", "country"), "customer_id", "left"
    ).withColumns(distinct_flags)
    pre_aggregated = flagged.groupBy(*dimensions).agg(
        F.sum("payments").alias("payments"),
        F.sum("revenue").alias("revenue"),
        *(F.count_if(flag).alias(flag) for flag in distinct_flags),
    )
    all_categories, all_countries, all_years = (
        F.grouping(name) == 1 for name in dimensions
    )
    unique_customers = (
        F.when(all_categories & all_years, F.sum("by_neither"))
        .when(all_years, F.sum("by_category"))
        .when(all_categories, F.sum("by_year"))
        .otherwise(F.sum("by_both"))
    )
    return pre_aggregated.cube(*dimensions).agg(
        all_categories.alias("all_categories"),
        all_countries.alias("all_countries"),
        all_years.alias("all_years"),
        F.sum("payments").alias("transaction_count"),
        F.sum("revenue").cast("double").alias("total_revenue"),
        unique_customers.alias("unique_customers"),
    )


def monthly_growth(completed: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category."""
    monthly_revenue = (
        filter_dated_with_month_start(completed)
        .groupBy("category", "month_start")
        .agg(exact_sum().alias("exact"))
    )

    def growth_pct(months_back: int) -> Column:
        previous_revenue = _lag_months("exact", "category", months_back)
        return percent(F.col("exact") - previous_revenue, previous_revenue)

    return monthly_revenue.select(
        "category",
        "month_start",
        F.col("exact").cast("double").alias("revenue"),
        growth_pct(1).alias("mom_growth_pct"),
        growth_pct(12).alias("yoy_growth_pct"),
    )


def merchant_monthly_ranks(payments: DataFrame, products: DataFrame) -> DataFrame:
    """Rank catalogue merchants by revenue within each month, and add the previous month's rank."""
    product_revenue = (
        filter_dated_with_month_start(payments)
        .groupBy("product_id", "month_start")
        .agg(exact_sum().alias("revenue"))
    )
    merchant_revenue = (
        product_revenue.join(products, "product_id")
        .groupBy("merchant", "month_start")
        .agg(F.zeroifnull(round_amount(F.sum("revenue"))).alias("total_revenue"))
    )
    rank = F.rank().over(
        Window.partitionBy("month_start").orderBy(F.desc("total_revenue"))
    )
    ranked = merchant_revenue.withColumn("revenue_rank", rank)
    return ranked.withColumn(
        "previous_rank", _lag_months("revenue_rank", "merchant", 1)
    )
