"""Streaming aggregations that maintain dashboard totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.money import EXACT_DECIMAL_TYPE, exact_sum, percent
from tillsight.operators.merges import latest_changes
from tillsight.operators.prepare import filter_status, parse_dates, price_transactions
from tillsight.schemas import COMPLETED, FAILED
from tillsight.session import cached
from tillsight.sources.batch_table import KeyedBatchTable, SnapshotTable
from tillsight.streaming.live_table import LiveTable, deduplicate_stream

_HEALTH_SCHEMA = "window_start timestamp, payment_method string, attempts long, completed long, failed long, success_rate_pct double"
_STATUS_SCHEMA = (
    "transaction_id string, status string, payment_method string, total_amount double"
)


def _add_to_totals(totals: SnapshotTable, deltas: DataFrame, batch_id: int) -> None:
    """Add ``deltas`` (rows of grouping keys, count and amount) to the snapshot before ``batch_id`` and write it."""
    previous = totals.read(before=batch_id)
    *keys, count, value = previous.columns
    net_deltas = (
        deltas.toDF(*previous.columns)
        .groupBy(*keys)
        .agg(F.sum(count), exact_sum(value))
    )
    totals.write(
        previous.union(net_deltas)
        .groupBy(*keys)
        .agg(*(F.sum(c).alias(c) for c in (count, value))),
        batch_id,
    )


def daily_volume(purchases: DataFrame, products: DataFrame, folder: str) -> LiveTable:
    """Aggregate completed purchases and revenue by day and category. Late rows count on their transaction date."""
    schema = f"transaction_date date, category string, transaction_count long, revenue {EXACT_DECIMAL_TYPE}"
    totals = SnapshotTable(purchases.sparkSession, f"{folder}/daily_volume", schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            priced = price_transactions(parse_dates(batch_df), products)
            _add_to_totals(
                totals,
                priced.select("transaction_date", "category", F.lit(1), "total_amount"),
                batch_id,
            )

    def read_totals() -> DataFrame:
        return totals.read().withColumn("revenue", F.col("revenue").cast("double"))

    completed = filter_status(purchases).select(
        "transaction_id", "product_id", "transaction_date", "quantity"
    )
    return LiveTable(
        deduplicate_stream(completed, "transaction_id"),
        folder,
        write_batch,
        read_totals,
    )


def method_health(
    purchases: DataFrame, folder: str, length: str = "1 hour", every: str = "15 minutes"
) -> LiveTable:
    """Compute attempts, outcomes and success rate per payment method over a sliding window."""
    table = KeyedBatchTable(
        purchases.sparkSession,
        f"{folder}/method_health",
        _HEALTH_SCHEMA,
        ["window_start", "payment_method"],
    )
    attempt_count = F.count("*")
    completed_count = F.count_if(F.col("status") == COMPLETED)
    outcomes = purchases.select(
        "transaction_id", "payment_method", "status", "received_at"
    )
    window_metrics = (
        deduplicate_stream(outcomes, "transaction_id")
        .groupBy(F.window("received_at", length, every), "payment_method")
        .agg(
            attempt_count.alias("attempts"),
            completed_count.alias("completed"),
            F.count_if(F.col("status") == FAILED).alias("failed"),
            percent(completed_count, attempt_count).alias("success_rate_pct"),
        )
    )
    return LiveTable(
        window_metrics.withColumn("window_start", F.col("window.start")),
        folder,
        table.write,
        table.read,
    )


def status_totals(updates: DataFrame, payments: DataFrame, folder: str) -> LiveTable:
    """Maintain payment count and value by current status and method, allowing for out-of-order updates.

    ``payments`` is read once to initialize a narrow status table and the totals. Each micro-batch then
    looks up only the updated payments, subtracts them from their previous status and adds them to the new one.
    """
    spark = updates.sparkSession
    key = "transaction_id"
    statuses = KeyedBatchTable(spark, f"{folder}/statuses", _STATUS_SCHEMA, [key])
    schema = f"status string, payment_method string, transaction_count long, total_value {EXACT_DECIMAL_TYPE}"
    totals = SnapshotTable(spark, f"{folder}/status_totals", schema)
    method = F.col("payment_method")
    amount = F.col("total_amount")
    if not totals.batch_count():
        _add_to_totals(
            totals,
            statuses.write(payments, 0).select("status", method, F.lit(1), amount),
            0,
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = batch_df.select(key, F.col("change.status").alias("now"))
        new_status = F.col("now")
        with cached(changes), cached(
            statuses.matching(changes, batch_id + 1).join(changes, key)
        ) as matched:
            statuses.write(matched.withColumn("status", new_status), batch_id + 1)
            retraction = (F.col("status"), method, F.lit(-1), -amount)
            addition = (new_status, method, F.lit(1), amount)
            _add_to_totals(
                totals,
                matched.select(F.stack(F.lit(2), *retraction, *addition)),
                batch_id + 1,
            )

    def read_totals() -> DataFrame:
        non_empty_groups = totals.read().filter(F.col("transaction_count") > 0)
        return non_empty_groups.withColumn(
            "total_value", F.zeroifnull(F.col("total_value").cast("double"))
        )

    return LiveTable(latest_changes(updates), folder, write_batch, read_totals)
