"""Approximate aggregations using fixed-size sketches, for when exact results would need too large a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.draws import DEFAULT_SEED
from tillsight.operators.sampling import sample_per_group
from tillsight.operators.trends import filter_dated_with_month_start

# A single task merges all partial sketches of a group, so cap the number of partitions that build them.
_MAX_PARTIAL_SKETCHES = 20_000


def build_monthly_customer_sketches(
    payments: DataFrame, precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs for each merchant and month.

    At the default precision, a sketch uses at most 8 kB and has a relative error of about 0.8%.
    """
    customer_payments = filter_dated_with_month_start(payments).filter(
        F.col("customer_id").isNotNull()
    )
    # Hash the IDs because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), precision)
    return customer_payments.groupBy("merchant", "month_start").agg(
        F.count("*").alias("transaction_count"), sketch.alias("customers")
    )


def estimate_unique_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct customers per merchant by month, by year and overall."""
    month = F.col("month_start")
    period_starts = {
        "month": month,
        "year": F.trunc(month, "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.stack(
        F.lit(len(period_starts)),
        *(
            expr
            for grain, start in period_starts.items()
            for expr in (F.lit(grain), start)
        ),
    )
    return (
        sketches.select("*", periods.alias("grain", "period_start"))
        .groupBy("merchant", "grain", "period_start")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "unique_customers"
            ),
        )
    )


def estimate_amount_quantiles(
    completed: DataFrame,
    percentiles: Sequence[int] = (50, 90, 97, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate amount percentiles per category, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "total_amount", [percentile / 100 for percentile in percentiles], accuracy
    )
    category_quantiles = (
        completed.filter(F.col("total_amount").isNotNull())
        .coalesce(_MAX_PARTIAL_SKETCHES)
        .groupBy("category")
        .agg(F.count("*").alias("amount_count"), estimates.alias("amounts"))
    )
    percentile_amounts = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    ).alias("percentile", "amount")
    return category_quantiles.select("*", percentile_amounts).select(
        "category", "percentile", "amount_count", "amount"
    )


def find_heavy_hitters(
    payments: DataFrame,
    dimensions: Sequence[str] = ("customer_id", "product_id", "merchant"),
    min_support: float = 0.002,
) -> DataFrame:
    """Find the values of each string column that appear in at least a ``min_support`` fraction of rows.

    A frequent-items sketch yields at most ``2 / min_support`` candidates per column, with no false
    negatives. A second pass counts only those candidates, removing false positives and giving exact counts.
    """
    frequent_items = (
        payments.coalesce(_MAX_PARTIAL_SKETCHES)
        .freqItems(list(dimensions), min_support / 2)
        .toDF(*dimensions)
    )
    candidates = frequent_items.unpivot(
        [], list(dimensions), "dimension", "items"
    ).select("dimension", F.explode("items").alias("item"))
    unpivoted = payments.select(*dimensions).unpivot(
        [], list(dimensions), "dimension", "item"
    )
    counts = (
        unpivoted.join(F.broadcast(candidates), ["dimension", "item"], "left_semi")
        .groupBy("dimension", "item")
        .agg(F.count("*").alias("estimated_count"))
    )
    return counts.filter(
        F.col("estimated_count") / payments.agg(F.count("*")).scalar() >= min_support
    )


def chart_sample(
    completed: DataFrame, per_category: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a small weighted sample for plotting, stratified so rare categories are as visible as common ones."""
    points = completed.select("transaction_id", "category", "total_amount", "quantity")
    return sample_per_group(
        points, "category", "transaction_id", per_category, seed
    ).drop("group_size")
