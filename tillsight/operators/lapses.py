"""Lapse (churn) prediction from buyers' purchase history."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import combine_integer_sums, integer_sums
from tillsight.operators.classifier import fit_logistic
from tillsight.operators.profiles import RFM_FEATURES
from tillsight.sources.workspace import stage

HORIZON_DAYS = 90

_SPEND_PARTS = ("blocks", "units", "millionths")


def _aggregate_by_period(completed: DataFrame, cutoff_dates: set[date]) -> DataFrame:
    """Aggregate each buyer's payments per period between cutoffs, adding a row for their first purchase in each category.

    No period spans a cutoff, so its last purchase date can represent the whole period in cutoff comparisons.
    """
    transaction_date = F.col("transaction_date")
    valid_payments = completed.dropna(subset=["customer_id", "transaction_date"])
    period = sum(
        ((transaction_date > cutoff).cast("int") for cutoff in sorted(cutoff_dates)),
        F.lit(0),
    ).alias("period")
    totals = valid_payments.groupBy("customer_id", period).agg(
        F.max(transaction_date).alias("transaction_date"),
        F.count("*").alias("payments"),
        F.count("total_amount").alias("amounts"),
        *(
            part.alias(name)
            for name, part in zip(_SPEND_PARTS, integer_sums("total_amount"))
        ),
    )
    by_category = valid_payments.filter(F.col("category").isNotNull()).groupBy(
        "customer_id", "category"
    )
    first_purchases = by_category.agg(
        F.min(transaction_date).alias("transaction_date"),
        F.lit(True).alias("is_new_category"),
    )
    return totals.drop("period").unionByName(
        first_purchases.drop("category"), allowMissingColumns=True
    )


def build_labelled_snapshots(
    completed: DataFrame,
    snapshot_dates: Sequence[date],
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute buyer features as of each ``snapshot_date``, with ``lapsed`` = 1 if no payment follows within the horizon.

    Payments are pre-aggregated before being exploded per snapshot. Computing a distinct count alongside
    the totals would make every task hold all totals once per snapshot, buyer and category.
    """
    transaction_date = F.col("transaction_date")
    snapshot_date = F.col("snapshot_date")
    is_observed = transaction_date <= snapshot_date
    payment_count, amount_count, *spend_parts = (
        F.sum(F.when(is_observed, F.col(name)))
        for name in ("payments", "amounts", *_SPEND_PARTS)
    )
    cutoff_dates = {
        start + timedelta(days=days)
        for start in snapshot_dates
        for days in (0, horizon_days)
    }
    return (
        _aggregate_by_period(completed, cutoff_dates)
        .repartition("customer_id")
        .withColumn(
            "snapshot_date", F.explode(F.lit(list(snapshot_dates)).cast("array<date>"))
        )
        .filter(transaction_date <= F.date_add(snapshot_date, horizon_days))
        .groupBy(snapshot_date, "customer_id")
        .agg(
            F.datediff(
                snapshot_date, F.max(F.when(is_observed, transaction_date))
            ).alias("recency"),
            F.zeroifnull(payment_count).alias("frequency"),
            F.zeroifnull(combine_integer_sums(*spend_parts)).alias("monetary"),
            F.zeroifnull(
                F.try_divide(combine_integer_sums(*spend_parts), amount_count)
            ).alias("avg_order"),
            F.count_if(is_observed & F.col("is_new_category")).alias(
                "categories_purchased"
            ),
            F.bool_and(is_observed).cast("int").alias("lapsed"),
        )
        .filter(F.col("frequency") > 0)
    )


def predict_lapse_risk(
    completed: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each buyer's ``lapse_probability`` on the latest date, and one horizon earlier as a backtest.

    The model is trained on the snapshot from two horizons back, so backtest labels cannot leak into training.
    ``lapsed`` is null on the latest date. The result is empty unless the training data contains both classes.
    """
    latest_date = completed.agg(F.max("transaction_date")).first()[0]
    snapshot_dates = [
        latest_date - timedelta(days=offset * horizon_days)
        for offset in range(3)
        if latest_date
    ]
    snapshots = stage(build_labelled_snapshots(completed, snapshot_dates, horizon_days))

    days_back = F.datediff(F.lit(latest_date), "snapshot_date")
    features = [
        feature
        for name in RFM_FEATURES
        for feature in (F.col(name).cast("double"), F.asinh(name))
    ]
    probability = fit_logistic(
        snapshots.filter(days_back > horizon_days),
        features,
        "lapsed",
        regularization=1e-3,
    )
    return snapshots.filter(
        (days_back <= horizon_days) & F.lit(probability is not None)
    ).select(
        "snapshot_date",
        "customer_id",
        "monetary",
        F.when(days_back > 0, F.col("lapsed")).alias("lapsed"),
        F.lit(probability).cast("double").alias("lapse_probability"),
    )
