"""Intermediate results and default outputs, stored in the cluster's shared checkpoint folder."""

import logging
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources import files
from tillsight.sources.tables import CATALOG_PREFIX

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillsight-"))
    return sc.getCheckpointDir()


def _generate_unique_path(spark: SparkSession, label: str) -> str:
    return f"{shared_root(spark)}/tillsight/{label}-{uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared folder and read it back, truncating its lineage.

    Later passes benefit from column pruning and accurate size statistics, and executor loss
    causes no recomputation. The staged files are deleted when the application exits.
    """
    spark = df.sparkSession
    folder = _generate_unique_path(spark, "staged")
    files.make_session_folder(spark, folder)
    df.write.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


def resolve_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None, label: str
) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the shared folder."""
    if output_dir is None:
        output_dir = _generate_unique_path(spark, label)
    elif not data_dir.startswith(CATALOG_PREFIX) and files.is_same_path(
        spark, output_dir, data_dir
    ):
        raise ValueError(
            "the output folder must differ from the input folder, whose tables it would replace"
        )
    log.info("%s is written to %s", label, output_dir)
    return output_dir


def publish_summary(spark: SparkSession, folder: str, name: str, metrics: dict) -> None:
    """Log a job's summary metrics and write them to ``<name>.json`` in its output folder."""
    log.info("%s: %s", name, metrics)
    files.write_json_metadata(spark, f"{folder}/{name}.json", metrics)
