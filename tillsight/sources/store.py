"""The payment store: the three tables that reports and models read, with a CSV copy of each."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillsight.schemas import MONTH_COLUMNS, TABLES
from tillsight.session import run_concurrently
from tillsight.sources.csv_files import read_csv, write_csv
from tillsight.sources.tables import load_table, replace_table
from tillsight.sources.workspace import publish_summary

STORE_TABLES = ("payments", "customers", "products")


def csv_path(location: str, name: str) -> str:
    return f"{location}/csv/{name}"


def publish_store(
    payments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    location: str,
    regroup: bool = True,
) -> dict[str, int]:
    """Create or replace the three tables and their CSV exports, and return each table's row count.

    ``regroup`` is forwarded to :func:`replace_table`.
    """

    def publish_table(name: str, df: DataFrame) -> int:
        stored_df = replace_table(
            df, location, name, MONTH_COLUMNS if name == "payments" else (), regroup
        )
        write_csv(stored_df, csv_path(location, name))
        return stored_df.count()

    spark = payments.sparkSession
    writes = [
        partial(publish_table, name, df)
        for name, df in zip(STORE_TABLES, (payments, customers, products))
    ]
    row_counts = dict(zip(STORE_TABLES, run_concurrently(spark, writes)))
    publish_summary(spark, location, "row_counts", row_counts)
    return row_counts


def import_store(
    spark: SparkSession, paths: Mapping[str, str], location: str, line_sep: str = "\n"
) -> dict[str, int]:
    """Publish a store from CSV data. ``paths`` maps each table name to a CSV file or folder."""
    return publish_store(
        *(
            read_csv(spark, paths[name], TABLES[name], line_sep)
            for name in STORE_TABLES
        ),
        location,
    )


def register_views(spark: SparkSession, location: str) -> None:
    """Register the store's tables as temporary views, with ``transactions`` as an alias for ``payments``."""
    for view, name in {
        **dict(zip(STORE_TABLES, STORE_TABLES)),
        "transactions": "payments",
    }.items():
        load_table(spark, location, name).createOrReplaceTempView(view)
