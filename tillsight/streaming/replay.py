"""Resumable, multi-batch replay of a stored table into a live table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.session import cached
from tillsight.sources import files
from tillsight.sources.batch_table import BatchTable
from tillsight.streaming.live_table import LiveTable

NUM_DELIVERIES = 3

# Caps the micro-batch size so that a large delivery is processed in resumable steps.
_BATCH_BYTES_PER_CORE = 512 * 2**20

# By default, Spark ignores files more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "365000d"

_FILE_SCHEMA = "file_path string, file_size long, file_modification_time timestamp"


def replay_as_stream(
    source_df: DataFrame,
    arrival_order: Column,
    folder: str,
    build: Callable[..., LiveTable],
    text_column: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream unprocessed rows into the live table from ``build(stream, folder=folder)`` and return its contents.

    ``source_df`` must be read from files, by path or through the catalog. Each call records all new
    files, regardless of count or age, in a manifest under ``intakes``. Raises ``ValueError`` if a
    previously recorded file has been modified or deleted.

    A manifest's rows are split into deliveries by equal-width ranges of the numeric ``arrival_order``.
    Deliveries are moved one at a time into a watched inbox. After each, the stream processes the available
    data and stops, like a scheduled job. An interrupted manifest is completed before new files are ingested.
    If ``text_column`` is set, that column is written to the inbox as lines of text.
    """
    spark = source_df.sparkSession
    inbox_dir = f"{folder}/inbox"
    manifests = BatchTable(spark, f"{folder}/intakes", _FILE_SCHEMA)
    manifest_count = manifests.batch_count()
    if not manifest_count and files.exists(spark, f"{folder}/checkpoint"):
        raise ValueError(
            f"{folder} holds a stream whose input is unknown, so it cannot be continued"
        )

    fmt, columns = (
        ("text", [_protect_leading_bom(text_column)])
        if text_column
        else ("parquet", source_df.columns)
    )
    max_batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": max_batch_bytes,
        "maxFileAge": _UNLIMITED_FILE_AGE,
    }
    files.make_folder(spark, inbox_dir)
    table = build(
        spark.readStream.load(
            inbox_dir, fmt, source_df.select(*columns).schema, **options
        ),
        folder=folder,
    )

    def replay_manifest(manifest_id: int) -> None:
        staging_dir = f"{folder}/waiting/{manifest_id}"
        if not files.is_complete(spark, staging_dir):
            # Safe to collect: Spark already holds the table's file listing in memory, and this filter prunes it.
            paths = [
                row.file_path for row in manifests.read_batch(manifest_id).collect()
            ]
            new_rows = source_df.filter(F.col("_metadata.file_path").isin(paths))
            with_delivery = new_rows.select(
                *columns, _delivery_number(new_rows, arrival_order).alias("delivery")
            )
            with files.unsorted_writes(spark):
                files.create_overwrite_writer(with_delivery, staging_dir).format(
                    fmt
                ).partitionBy("delivery").save()
        for name in files.list_names(spark, staging_dir):
            if name.startswith("delivery="):
                files.move(
                    spark,
                    f"{staging_dir}/{name}",
                    f"{inbox_dir}/{manifest_id}-{name.removeprefix('delivery=')}",
                )
                table.catch_up(state_partitions)

    with cached(_find_new_files(source_df, manifests.read())) as new_files:
        if files.list_names(spark, inbox_dir):
            table.catch_up(state_partitions)
        if manifest_count:
            replay_manifest(manifest_count - 1)
        if new_files.count():
            manifests.write(new_files.coalesce(1), manifest_count)
            replay_manifest(manifest_count)
    return table.read()


def _find_new_files(source_df: DataFrame, ingested_files: DataFrame) -> DataFrame:
    current_files = source_df.select(
        *(f"_metadata.{name}" for name in ingested_files.columns)
    ).distinct()
    if stale := ingested_files.subtract(current_files).first():
        raise ValueError(
            f"{stale.file_path} was changed or removed after it was streamed; use a new output folder"
        )
    return current_files.subtract(ingested_files)


def _protect_leading_bom(column: str) -> Column:
    """Prepend a newline to lines starting with a byte order mark, which readers strip at the start of a file."""
    line = F.col(column)
    return (
        F.when(line.startswith("\ufeff"), F.concat(F.lit("\n"), line))
        .otherwise(line)
        .alias(column)
    )


def _delivery_number(df: DataFrame, arrival_order: Column) -> Column:
    arrival_order = arrival_order.cast("double")
    min_arrival, max_arrival = df.agg(
        F.zeroifnull(F.min(arrival_order)), F.zeroifnull(F.max(arrival_order))
    ).first()
    normalized_arrival = F.zeroifnull(
        F.try_divide(arrival_order - min_arrival, F.lit(max_arrival - min_arrival))
    )
    return F.least(
        F.floor(normalized_arrival * NUM_DELIVERIES), F.lit(NUM_DELIVERIES - 1)
    )
