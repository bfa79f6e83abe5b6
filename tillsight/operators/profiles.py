"""Current and point-in-time recency, frequency and monetary (RFM) features per customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import quarter_end, quarter_number
from tillsight.functions.money import EXACT_DECIMAL_TYPE, exact_sum
from tillsight.operators.joins import aggregate_by_key, salted_join

# Maps each of the five RFM features to its standardised column name.
RFM_SCALED_NAMES = {
    "recency": "recency_z",
    "frequency": "frequency_z",
    "monetary": "monetary_z",
    "avg_order": "avg_order_z",
    "categories_purchased": "categories_z",
}
RFM_FEATURES = tuple(RFM_SCALED_NAMES)
RFM_SCALED = tuple(RFM_SCALED_NAMES.values())

STATE_SCHEMA = f"customer_id string, last_purchase date, frequency long, amounts long, spend {EXACT_DECIMAL_TYPE}, categories array<string>"


def _activity_aggregates() -> list[Column]:
    return [
        F.max("transaction_date").alias("last_purchase"),
        F.count("*").alias("frequency"),
        F.count("total_amount").alias("amounts"),
        exact_sum().alias("spend"),
    ]


def _activity_merge_aggregates() -> dict[str, Column]:
    """Return the expressions that merge partial results of :func:`_activity_aggregates`."""
    sums = {name: F.sum(name) for name in ("frequency", "amounts", "spend")}
    return {"last_purchase": F.max("last_purchase"), **sums}


def _spend_columns() -> list[Column]:
    spend = F.col("spend").cast("double")
    return [
        F.zeroifnull(spend).alias("monetary"),
        F.try_divide(spend, F.col("amounts")).alias("avg_order"),
    ]


def _rfm_columns(snapshot_date: Column) -> list[Column | str]:
    return [
        F.datediff(snapshot_date, "last_purchase").alias("recency"),
        "frequency",
        *_spend_columns(),
        "categories_purchased",
    ]


def compute_rfm_features(
    completed: DataFrame, snapshot_date: Column | None = None
) -> DataFrame:
    """Compute recency, frequency, spend, average order value and distinct category count per identified buyer.

    Recency is measured in days up to ``snapshot_date``, which defaults to the latest date in the data,
    including guest payments.
    """
    if snapshot_date is None:
        snapshot_date = completed.agg(F.max("transaction_date")).scalar()
    identified = completed.filter(F.col("customer_id").isNotNull())
    projected = identified.select(
        "customer_id", "transaction_date", "total_amount", "category"
    )
    category_count = F.count_distinct("category").alias("categories_purchased")
    totals = aggregate_by_key(
        projected, "customer_id", *_activity_aggregates(), category_count
    )
    return totals.select("customer_id", *_rfm_columns(snapshot_date))


def attach_customer_profile(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Join tier and country onto a DataFrame with one row per buyer. Both are null for unmatched customers."""
    return buyers.join(
        customers.select("customer_id", "customer_tier", "country"),
        "customer_id",
        "left",
    )


def aggregate_customer_state(completed: DataFrame) -> DataFrame:
    """Aggregate the per-customer state needed for incremental profile updates. Supports streaming input.

    Categories are stored as a set, so state size is bounded by the catalogue rather than the customer's
    payment count. Guests share one row, since their payments count towards the snapshot date.
    """
    return completed.groupBy("customer_id").agg(
        *_activity_aggregates(), F.collect_set("category").alias("categories")
    )


def merge_customer_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the merged state for only the customers present in ``updates``."""
    updated_ids = updates.select(F.col("customer_id").alias("touched"))
    previous_state = state.join(
        updated_ids, F.col("customer_id").eqNullSafe(F.col("touched")), "left_semi"
    )
    return (
        previous_state.unionByName(updates)
        .groupBy("customer_id")
        .agg(
            *(agg.alias(name) for name, agg in _activity_merge_aggregates().items()),
            F.array_distinct(F.flatten(F.collect_list("categories"))).alias(
                "categories"
            ),
        )
    )


def _buyers_from_state(state: DataFrame) -> DataFrame:
    category_count = F.size("categories").cast("long")
    return state.filter(F.col("customer_id").isNotNull()).withColumn(
        "categories_purchased", category_count
    )


def rfm_from_state(state: DataFrame) -> DataFrame:
    """Compute the same features as :func:`compute_rfm_features` from customer state instead of payments."""
    return _buyers_from_state(state).select(
        "customer_id", *_rfm_columns(state.agg(F.max("last_purchase")).scalar())
    )


def profiles_from_state(state: DataFrame) -> DataFrame:
    """Return each buyer's running profile, with the last purchase date instead of recency, which goes stale."""
    return _buyers_from_state(state).select(
        "customer_id",
        "frequency",
        *_spend_columns(),
        "last_purchase",
        "categories_purchased",
    )


def quarterly_rfm_snapshots(completed: DataFrame) -> DataFrame:
    """Compute each buyer's features as of every quarter end since their first purchase.

    Running totals are computed over a customer's active quarters, then forward-filled through
    the inactive quarters that follow.
    """
    last_quarter = completed.agg(quarter_number(F.max("transaction_date"))).scalar()
    per_category = (
        completed.dropna(subset=["customer_id", "transaction_date"])
        .groupBy(
            "customer_id",
            "category",
            quarter_number("transaction_date").alias("quarter"),
        )
        .agg(*_activity_aggregates())
        .repartition("customer_id")
    )
    is_first_occurrence = (
        F.row_number().over(
            Window.partitionBy("customer_id", "category").orderBy("quarter")
        )
        == 1
    )
    per_quarter = (
        per_category.withColumn(
            "is_new", is_first_occurrence & F.col("category").isNotNull()
        )
        .groupBy("customer_id", "quarter")
        .agg(
            *(agg.alias(name) for name, agg in _activity_merge_aggregates().items()),
            F.count_if("is_new").alias("new"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("quarter")
    running_totals = per_quarter.select(
        "customer_id",
        "quarter",
        (F.lead("quarter").over(customer_window) - 1).alias("quiet_until"),
        *(
            agg.over(customer_window).alias(name)
            for name, agg in _activity_merge_aggregates().items()
        ),
        F.sum("new").over(customer_window).alias("categories_purchased"),
    )
    snapshots = running_totals.withColumn(
        "quarters", F.sequence("quarter", F.coalesce("quiet_until", last_quarter))
    )
    snapshot_date = quarter_end(F.col("snapshot"))
    return snapshots.withColumn("snapshot", F.explode("quarters")).select(
        snapshot_date.alias("snapshot_date"),
        "customer_id",
        *_rfm_columns(snapshot_date),
    )


def prior_baseline_features(completed: DataFrame) -> DataFrame:
    """Compare each payment with its customer's history, using only earlier days to avoid look-ahead.

    The windows run over one row per customer and day, so their size is bounded by the number of days.
    """
    keys = ["customer_id", "transaction_date"]
    daily_totals = (
        completed.dropna(subset=keys).groupBy(*keys).agg(*_activity_aggregates())
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    prior_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_avg = F.try_divide(
        F.sum("spend").over(prior_window).cast("double"),
        F.sum("amounts").over(prior_window),
    )
    history = daily_totals.withColumn("day", F.unix_date("transaction_date")).select(
        *keys,
        F.zeroifnull(F.sum("frequency").over(prior_window)).alias("prior_count"),
        F.zeroifnull(
            F.sum("frequency").over(customer_window.rangeBetween(-30, -1))
        ).alias("prior_30d_count"),
        prior_avg.alias("prior_avg_amount"),
        (F.col("day") - F.lag("day").over(customer_window)).alias(
            "days_since_previous"
        ),
    )
    # Never broadcast the history: it has nearly one row per payment, however small Spark's size estimate is.
    return salted_join(completed, history.hint("merge"), keys).select(
        "transaction_id",
        "prior_count",
        "prior_30d_count",
        "prior_avg_amount",
        F.try_divide("total_amount", "prior_avg_amount").alias("amount_vs_prior_avg"),
        "days_since_previous",
    )
