"""Read and write Parquet and catalog tables.

A location is a folder with one Parquet file or folder named ``<name>.parquet`` for each table, or
``catalog:<database>`` for the tables of a database in the session's catalog.
"""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.schemas import TABLES
from tillsight.sources import files

CATALOG_PREFIX = "catalog:"

_MIN_TASKS_PER_PARTITION = 4


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def _catalog_name(location: str, name: str) -> str | None:
    return (
        f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
        if location.startswith(CATALOG_PREFIX)
        else None
    )


def load_table(
    spark: SparkSession,
    location: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a stored table with an explicit schema, which defaults to ``TABLES[name]``."""
    read_schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or TABLES[name]
    )
    if catalog_table := _catalog_name(location, name):
        return spark.table(catalog_table).select(
            *(F.col(field.name).cast(field.dataType) for field in read_schema)
        )
    return (
        spark.read.schema(read_schema)
        .parquet(table_path(location, name))
        .select(*read_schema.names)
    )


def refresh_table(spark: SparkSession, location: str, name: str) -> None:
    """Invalidate a catalog table's cached file listing, so the next load sees externally added files."""
    if catalog_table := _catalog_name(location, name):
        spark.catalog.refreshTable(catalog_table)


def _rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns and a salt to limit the file count. Spark splits large partitions further."""
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(rows.columns[0]), F.lit(_MIN_TASKS_PER_PARTITION))
    )
    return salted_df.hint("rebalance", *partition_by, "_salt").drop("_salt")


def replace_table(
    rows: DataFrame,
    location: str,
    name: str,
    partition_by: Sequence[str] = (),
    regroup: bool = True,
) -> DataFrame:
    """Create or replace a stored table and return a DataFrame that reads it.

    With ``regroup=False``, each task writes directly to the output partitions. This avoids a shuffle
    several times the table's size, but produces up to one file per task per partition.
    """
    output_df = (
        _rebalance_for_write(rows, partition_by) if partition_by and regroup else rows
    )
    with nullcontext() if regroup else files.unsorted_writes(rows.sparkSession):
        if catalog_table := _catalog_name(location, name):
            output_df.write.saveAsTable(
                catalog_table, mode="overwrite", partitionBy=list(partition_by)
            )
        else:
            files.create_overwrite_writer(
                output_df, table_path(location, name)
            ).partitionBy(*partition_by).save()
    return load_table(rows.sparkSession, location, name, rows.schema)


def append_missing(
    rows: DataFrame, folder: str, name: str, keys: Sequence[str]
) -> None:
    """Append only rows whose key is not already in the table, making the write idempotent."""
    spark = rows.sparkSession
    path = table_path(folder, name)
    if files.exists(spark, path):
        rows = rows.join(
            load_table(spark, folder, name, rows.schema), list(keys), "left_anti"
        ).select(*rows.columns)
    rows.write.parquet(path, mode="append")
