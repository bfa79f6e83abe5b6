"""Streaming fraud detection for purchases before settlement."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.anomalies import Detector
from tillsight.operators.prepare import price_transactions
from tillsight.operators.rules import Z_THRESHOLD, amount_scale, beyond_threshold
from tillsight.operators.scaling import Scale
from tillsight.schemas import FAILED
from tillsight.session import cached
from tillsight.sources import files
from tillsight.sources.batch_table import BatchTable, KeyedBatchTable
from tillsight.streaming.live_table import LiveTable, deduplicate_stream

_ALERT_SCHEMA = "transaction_id string, customer_id string, received_at timestamp, total_amount double, z_score double"
_SCORE_SCHEMA = "transaction_id string, total_amount double, anomaly_raw_score double, cutoff double, is_anomaly int"
_RUN_SCHEMA = "customer_id string, burst_start timestamp, burst_end timestamp, purchase_count long, failed_count long"


def _deduplicate_purchases(purchases: DataFrame, *extra_columns: str) -> DataFrame:
    projected = purchases.select(
        "transaction_id", "customer_id", "product_id", "quantity", *extra_columns
    )
    return deduplicate_stream(projected, "transaction_id")


def load_or_fit_amount_scale(completed: DataFrame, folder: str) -> Scale:
    """Return the scale of historical amounts, fitted once and persisted to keep alerts consistent across restarts."""
    spark = completed.sparkSession
    path = f"{folder}/amount_scale.json"
    if not files.read_json_metadata(spark, path):
        files.write_json_metadata(spark, path, amount_scale(completed)._asdict())
    return Scale(**files.read_json_metadata(spark, path))


def zscore_alerts(
    purchases: DataFrame,
    products: DataFrame,
    scale: Scale,
    folder: str,
    threshold: float = Z_THRESHOLD,
) -> LiveTable:
    """Emit one alert per purchase whose amount is a z-score outlier against a fixed historical scale."""
    alerts = BatchTable(purchases.sparkSession, f"{folder}/alerts", _ALERT_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            alerts.write(
                beyond_threshold(
                    price_transactions(batch_df, products), scale, threshold
                ),
                batch_id,
            )

    return LiveTable(
        _deduplicate_purchases(purchases, "received_at"),
        folder,
        write_batch,
        alerts.read,
    )


def forest_scores(
    purchases: DataFrame, products: DataFrame, detector: Detector, folder: str
) -> LiveTable:
    """Score each purchase and flag anomalies with a pre-trained detector."""
    scores = BatchTable(purchases.sparkSession, f"{folder}/scores", _SCORE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            scores.write(
                detector.flag(price_transactions(batch_df, products)), batch_id
            )

    return LiveTable(
        _deduplicate_purchases(purchases), folder, write_batch, scores.read
    )


def repeat_bursts(
    purchases: DataFrame, folder: str, gap: timedelta = timedelta(minutes=10)
) -> LiveTable:
    """Detect bursts of two or more purchases by one customer, each at most ``gap`` after the previous one.

    Purchases are aggregated in Spark's state store per customer and time slot of length ``gap``. This keeps
    state small for high-volume accounts, and each micro-batch writes only the slots it updated. A slot never
    spans two bursts. Slots are merged on read, so a late-arriving purchase can still connect two bursts.
    """
    spark = purchases.sparkSession
    gap_micros = gap // timedelta(microseconds=1)
    if files.exists(spark, f"{folder}/runs"):
        raise ValueError(
            f"{folder} holds runs that its checkpoint knows nothing of; use a new output folder"
        )
    slots = KeyedBatchTable(
        spark, f"{folder}/slots", f"{_RUN_SCHEMA}, slot long", ["customer_id", "slot"]
    )

    def read_bursts() -> DataFrame:
        return _merge_runs(slots.read(), ["customer_id"], gap_micros).filter(
            F.col("purchase_count") > 1
        )

    with_customer_id = purchases.filter(F.col("customer_id").isNotNull())
    projected = with_customer_id.select(
        "transaction_id", "customer_id", "status", "received_at"
    )
    slot_totals = (
        deduplicate_stream(projected, "transaction_id")
        .groupBy(
            "customer_id",
            _floor_to_period(F.unix_micros("received_at"), gap_micros).alias("slot"),
        )
        .agg(
            F.min("received_at").alias("burst_start"),
            F.max("received_at").alias("burst_end"),
            F.count("*").alias("purchase_count"),
            F.count_if(F.col("status") == FAILED).alias("failed_count"),
        )
    )
    return LiveTable(slot_totals, folder, slots.write, read_bursts)


def _floor_to_period(epoch_micros: Column, period_micros: int) -> Column:
    return epoch_micros - F.pmod(epoch_micros, F.lit(period_micros))


def _merge_runs(runs: DataFrame, keys: list[str], gap_micros: int) -> DataFrame:
    """Merge runs with the same key that overlap or are at most ``gap_micros`` apart."""
    window = Window.partitionBy(*keys).orderBy("burst_start")
    previous_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "starts_run",
            F.unix_micros("burst_start") - F.unix_micros(previous_end) > gap_micros,
        )
        .withColumn("run", F.count_if("starts_run").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("purchase_count").alias("purchase_count"),
            F.sum("failed_count").alias("failed_count"),
        )
        .drop("run")
    )
