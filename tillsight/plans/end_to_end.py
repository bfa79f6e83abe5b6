"""Resumable end-to-end pipeline from raw purchases to the payment store, reports and model exports."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.money import amount_total
from tillsight.plans.dashboard import export_dashboard
from tillsight.plans.reports import REPORTS, run_report_suite
from tillsight.plans.store import build_payment_store
from tillsight.schemas import EXPORTS
from tillsight.sources import files
from tillsight.sources.csv_files import read_csv
from tillsight.sources.store import STORE_TABLES, csv_path
from tillsight.sources.tables import load_table, table_path
from tillsight.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def _run_stage_if_stale(
    spark: SparkSession,
    job: Callable,
    source: str,
    target: str,
    outputs: Sequence[str],
    basis: str,
) -> str:
    """Run a stage unless it already finished with the same input fingerprint (``basis``) and its outputs are complete.

    Returns a run ID that changes each time the stage executes, for use as the ``basis`` of downstream stages.
    """
    marker_path = f"{target}/_finished.json"
    run_metadata = files.read_json_metadata(spark, marker_path)
    if run_metadata.get("basis") == basis and all(
        files.is_complete(spark, path) for path in outputs
    ):
        log.info("%s has already finished", job.__name__)
    else:
        files.write_json_metadata(spark, marker_path, {})
        job(spark, source, target)
        run_metadata = {"basis": basis, "stamp": uuid4().hex}
        files.write_json_metadata(spark, marker_path, run_metadata)
    return run_metadata["stamp"]


def run_all_with_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the store, then the reports and model exports, and return control totals for the outputs.

    Rerunning with the same output folder skips completed stages. A stage runs again if it was
    interrupted, an output is missing, or its input has changed.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir, "full-run")
    store_dir, reports_dir, exports_dir = (
        f"{folder}/{name}" for name in ("store", "reports", "exports")
    )

    fingerprints = [
        files.fingerprint(spark, table_path(data_dir, name))
        for name in ("purchases", "customers", "products")
    ]
    store_outputs = [
        path_fn(store_dir, name)
        for name in STORE_TABLES
        for path_fn in (table_path, csv_path)
    ]
    store_run_id = _run_stage_if_stale(
        spark,
        build_payment_store,
        data_dir,
        store_dir,
        store_outputs,
        "; ".join(fingerprints),
    )
    _run_stage_if_stale(
        spark,
        run_report_suite,
        store_dir,
        reports_dir,
        [table_path(reports_dir, job.__name__) for job in REPORTS],
        store_run_id,
    )
    _run_stage_if_stale(
        spark,
        export_dashboard,
        store_dir,
        exports_dir,
        [f"{exports_dir}/{name}" for name in EXPORTS],
        store_run_id,
    )

    exported = {
        name: read_csv(spark, f"{exports_dir}/{name}", schema)
        for name, schema in EXPORTS.items()
    }
    totals = [
        _compute_control_totals(
            "transactions", load_table(spark, store_dir, "payments"), "total_amount"
        ),
        _compute_control_totals("customers", load_table(spark, store_dir, "customers")),
        _compute_control_totals("products", load_table(spark, store_dir, "products")),
        _compute_control_totals(
            "anomaly_results", exported["anomaly_results"], "total_amount"
        ),
        _compute_control_totals(
            "customer_segments", exported["customer_segments"], "monetary"
        ),
        _compute_control_totals("dashboard", exported["dashboard"], "total_amount"),
    ]
    return reduce(DataFrame.union, totals)


def _compute_control_totals(
    name: str, df: DataFrame, amount: str | None = None
) -> DataFrame:
    total = amount_total(amount) if amount else F.lit(None).cast("double")
    return df.agg(
        F.lit(name).alias("output"),
        F.count("*").alias("row_count"),
        total.alias("amount_total"),
    )
