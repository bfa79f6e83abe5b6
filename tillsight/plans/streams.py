"""Jobs that replay a stored table as a stream, update a live table with the available data, and stop.

When rerun with the same output folder, a job resumes from its checkpoint and processes the rows
appended since the last run. Its state keeps the shuffle partition count of the first run's session.
To consume a live source, call the functions in :mod:`tillsight.streaming` on your own stream and
start the table they return.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.anomalies import Detector
from tillsight.plans.inputs import Inputs
from tillsight.sources.tables import refresh_table
from tillsight.sources.workspace import resolve_output_folder
from tillsight.streaming import customers, fraud, landing, totals
from tillsight.streaming.live_table import LiveTable
from tillsight.streaming.replay import replay_as_stream


def _stream_input_table(
    inputs: Inputs, name: str, folder: str, build_table: Callable[..., LiveTable]
) -> DataFrame:
    refresh_table(inputs.spark, inputs.data_dir, name)
    arrival_time = (
        F.unix_date("transaction_date")
        if name == "payments"
        else F.unix_seconds("received_at")
    )
    return replay_as_stream(inputs.table(name), arrival_time, folder, build_table)


def stream_price_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price purchases as they arrive, and append each to a table exactly once."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, output_dir, "priced-purchases")
    return _stream_input_table(
        inputs,
        "purchases",
        folder,
        partial(landing.priced_purchases, products=inputs.products),
    )


def stream_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Watch a folder for payment CSV files, ingest valid lines and quarantine invalid ones."""
    refresh_table(spark, data_dir, "csv_lines")
    lines = Inputs(spark, data_dir).feed_lines("payments")
    folder = resolve_output_folder(spark, data_dir, output_dir, "landed-payments")
    return replay_as_stream(
        lines,
        F.col("line_id"),
        folder,
        landing.landed_payments,
        text_column="line_text",
    )


def stream_daily_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily revenue per category from the purchase stream, including late-arriving purchases."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, output_dir, "daily-volume")
    return _stream_input_table(
        inputs,
        "purchases",
        folder,
        partial(totals.daily_volume, products=inputs.products),
    )


def stream_method_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor each payment method's success rate over a one-hour window that slides every 15 minutes."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, output_dir, "method-health")
    return _stream_input_table(inputs, "purchases", folder, totals.method_health)


def stream_status_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update payment count and amount by status and method, handling out-of-order status changes."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, output_dir, "status-totals")
    return _stream_input_table(
        inputs,
        "status_updates",
        folder,
        partial(totals.status_totals, payments=inputs.payments),
    )


def stream_zscore_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on each purchase more than three standard deviations from the historical mean amount."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, output_dir, "zscore-alerts")
    scale = fraud.load_or_fit_amount_scale(inputs.completed, folder)
    build_alerts = partial(fraud.zscore_alerts, products=inputs.products, scale=scale)
    return _stream_input_table(inputs, "purchases", folder, build_alerts)


def stream_forest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming purchases with a saved isolation forest to detect fraud before settlement."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, output_dir, "forest-scores")
    detector = Detector.load_or_fit(inputs.completed, f"{folder}/detector")
    build_scores = partial(
        fraud.forest_scores, products=inputs.products, detector=detector
    )
    return _stream_input_table(inputs, "purchases", folder, build_scores)


def stream_repeat_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of purchases by the same customer, each within ten minutes of the previous one."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, output_dir, "repeat-bursts")
    return _stream_input_table(inputs, "purchases", folder, fraud.repeat_bursts)


def stream_customer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's spending baseline and segmentation features as payments arrive."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, output_dir, "customer-profiles")
    return _stream_input_table(inputs, "payments", folder, customers.customer_profiles)


def stream_segment_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update three customer segments as payments arrive, and return each customer's latest segment."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, output_dir, "adaptive-segments")
    return _stream_input_table(inputs, "payments", folder, customers.adaptive_segments)
