"""Jobs that build the payment store, import and export CSV, and run data quality checks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import audits
from tillsight.operators.prepare import clip_prices, purchases_to_payments
from tillsight.operators.sizing import repartition_if_small
from tillsight.plans.inputs import Inputs
from tillsight.schemas import MONTH_COLUMNS, PAYMENTS
from tillsight.session import run_concurrently
from tillsight.sources import handoffs
from tillsight.sources.csv_files import read_csv, write_csv
from tillsight.sources.store import publish_store
from tillsight.sources.tables import load_table, replace_table
from tillsight.sources.workspace import resolve_output_folder, stage


def build_payment_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price raw purchases and publish them, with customers and products, as tables and CSV folders.

    Returns the stored payments. The output folder can be used as ``data_dir`` for any report or model job.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, data_dir, output_dir, "store")
    payments = purchases_to_payments(inputs.purchases, inputs.products)
    publish_store(payments, inputs.customers, clip_prices(inputs.products), folder)
    return load_table(spark, folder, "payments")


def store_payments_by_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write existing payments partitioned by month, so merges and monthly queries can prune partitions."""
    folder = resolve_output_folder(spark, data_dir, output_dir, "payments-by-month")
    return replace_table(
        Inputs(spark, data_dir).payments, folder, "payments", MONTH_COLUMNS
    )


def load_payments_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw payment CSV lines into a typed table, keeping the latest record for each ID.

    Malformed lines are written to a ``quarantine`` table with the rejection reason.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "loaded-payments")
    parsed = stage(
        handoffs.parse_lines(
            repartition_if_small(
                Inputs(spark, data_dir).feed_lines("payments"), "line_id"
            ),
            PAYMENTS,
        )
    )
    outputs = {
        "payments": handoffs.latest_records(parsed, PAYMENTS),
        "quarantine": handoffs.rejected_lines(parsed, PAYMENTS),
    }
    payments, _ = run_concurrently(
        spark,
        [partial(replace_table, df, folder, name) for name, df in outputs.items()],
    )
    return payments


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every line of each CSV feed as skipped, rejected (with the reason) or accepted."""
    return handoffs.audit_lines(Inputs(spark, data_dir).table("csv_lines"))


def payments_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export payments to a CSV folder and read them back as a downstream consumer would."""
    path = (
        f"{resolve_output_folder(spark, data_dir, output_dir, 'payments-csv')}/payments"
    )
    write_csv(repartition_if_small(Inputs(spark, data_dir).payments), path)
    return read_csv(spark, path, PAYMENTS)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size of the stored dataset as a sanity check after a load."""
    inputs = Inputs(spark, data_dir)
    return audits.dataset_summary(inputs.payments, inputs.customers, inputs.products)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total amount of payments that reports would silently drop or misstate, by cause."""
    inputs = Inputs(spark, data_dir)
    return audits.integrity_audit(inputs.payments, inputs.customers, inputs.products)


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose stored payments do not match the current catalogue."""
    inputs = Inputs(spark, data_dir)
    return audits.catalog_drift(inputs.payments, inputs.products)
