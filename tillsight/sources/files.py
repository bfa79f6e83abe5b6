"""Helpers for output folders, success markers and JSON metadata on any Hadoop-compatible file system."""

import json
import re
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillsight.session import using_settings

_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|_temporary|\.spark-staging-.*|\w+=.*")

# Enough for four years of monthly partitions. Each open file has its own buffers, so keep this limit low.
_MAX_OPEN_FILES = 50


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, path: str, other_path: str) -> bool:
    return qualify_path(spark, path) == qualify_path(spark, other_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a Parquet writer that overwrites ``path`` and writes a ``_SUCCESS`` marker on save.

    Raise ``FileExistsError`` if the path holds anything other than complete or partial Spark output.
    """
    spark = df.sparkSession
    if not is_complete(spark, path) and not all(
        map(_SPARK_OUTPUT_PATTERN.fullmatch, list_names(spark, path))
    ):
        raise FileExistsError(
            f"{path} holds files that are not an earlier output, so it is not replaced"
        )
    writer = (
        df.write.format("parquet")
        .mode("overwrite")
        .options(path=path, partitionOverwriteMode="static")
    )
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers, so each task keeps one file open per output partition.

    Otherwise, Spark buffers, sorts and spills all of a task's rows before writing any.
    A task that exceeds the open file limit falls back to sorting its remaining rows.
    """
    return using_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_json_metadata(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file. Return an empty dict if it is missing or malformed, e.g. after a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def write_json_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(metadata, indent=2).encode())
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata fingerprint of a file or folder that changes on overwrite or append."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{qualify_path(spark, path)} files={summary.getFileCount()} bytes={summary.getLength()} modified={mtime}"


def make_session_folder(spark: SparkSession, folder: str) -> None:
    """Create a temporary folder that is deleted when the application exits. It must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
