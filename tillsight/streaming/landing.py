"""Exactly-once streaming ingestion into append-only tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.prepare import parse_dates, price_transactions
from tillsight.schemas import PAYMENTS
from tillsight.session import cached
from tillsight.sources.batch_table import BatchTable
from tillsight.sources.handoffs import accepted_lines, parse_lines, rejected_lines
from tillsight.streaming.live_table import LiveTable, deduplicate_stream

_PRICED_SCHEMA = (
    "transaction_id string, customer_id string, product_id string, transaction_date date, quantity long, "
    "payment_method string, status string, category string, merchant string, total_amount double, received_at timestamp"
)


def priced_purchases(
    purchases: DataFrame, products: DataFrame, folder: str
) -> LiveTable:
    """Price each incoming purchase against a static product catalogue."""
    table = BatchTable(
        purchases.sparkSession, f"{folder}/priced_purchases", _PRICED_SCHEMA
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.write(price_transactions(parse_dates(batch_df), products), batch_id)

    return LiveTable(
        deduplicate_stream(purchases, "transaction_id"), folder, write_batch, table.read
    )


def landed_payments(lines: DataFrame, folder: str) -> LiveTable:
    """Ingest valid lines from a watched folder of payment CSV files and quarantine invalid ones.

    ``lines`` is a text file stream with a single column.
    """
    spark = lines.sparkSession
    table = BatchTable(spark, f"{folder}/payments", PAYMENTS.toDDL())
    quarantine = BatchTable(
        spark,
        f"{folder}/quarantine",
        "file_path string, line_text string, reason string",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.write(rejected_lines(batch_df, PAYMENTS), batch_id)
            table.write(accepted_lines(batch_df), batch_id)

    lines_with_path = lines.select(
        F.col(lines.columns[0]).alias("line_text"), "_metadata.file_path"
    )
    return LiveTable(
        parse_lines(lines_with_path, PAYMENTS), folder, write_batch, table.read
    )
