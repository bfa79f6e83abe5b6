"""SparkSession setup and utilities."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Model jobs exceed the default codegen cache size of 100 classes, which causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Cached plans and streams run in cloned sessions, which share compiled classes only if isolation is disabled.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults applied only when the cluster or caller has not set a value. No job depends on them.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Avoid sorting the payments by using a shuffled hash join when every build-side partition fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let identical codegen stages in different parts of a plan share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
}

# For each session and overridden setting: the original value, followed by the active overrides in order.
_SETTING_LAYERS: WeakKeyDictionary[SparkSession, dict[str, dict]] = WeakKeyDictionary()
_SETTINGS_LOCK = Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Under ``spark-submit``, omit ``master`` so the launcher sets it."""
    builder = SparkSession.builder.appName("tillsight").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in _SQL_DEFAULTS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Contexts in different threads may exit in any order. The most recent active override takes precedence.
    """
    token = object()
    with _SETTINGS_LOCK:
        layers = _SETTING_LAYERS.setdefault(spark, {})
        for name, value in settings.items():
            layers.setdefault(name, {None: spark.conf.get(name, None)})[token] = value
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for name in settings:
                del layers[name][token]
                *shadowed_values, value = layers[name].values()
                if not shadowed_values:
                    del layers[name]
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, actions: Sequence[Callable]) -> list:
    """Run independent Spark actions concurrently, so straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a small set of driver-side rows."""
    parsed_schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(parsed_schema.names)
    }
    return spark.createDataFrame(pa.table(columns), parsed_schema)
