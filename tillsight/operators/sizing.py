"""Size-based heuristics for join strategy, partitioning and staging."""

from pyspark.sql import DataFrame

from tillsight.sources.workspace import stage

# Spark's file splits are at least a few megabytes, which is too coarse for expensive per-row work.
_BYTES_PER_REPARTITION_TASK = 64 * 2**10
_REPARTITION_THRESHOLD_BYTES = 8 * 2**20

# Rows take roughly ten times their on-disk size in a hash table, which cannot spill.
_HASHED_BYTES_PER_TASK = 32 * 2**20

# An aggregation with a distinct count builds several hash tables at once, with entries wider than the input rows.
_AGGREGATED_BYTES_PER_TASK = 4 * 2**20

# Spark assumes a huge size when statistics are missing, so estimates implying more tasks than this are ignored.
_MAX_ESTIMATED_TASKS = 100_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the query plan's size estimate in bytes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_broadcast_enabled(df: DataFrame) -> bool:
    """Return whether automatic broadcast joins are enabled in the DataFrame's session."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0


def fits_hash_join(df: DataFrame) -> bool:
    """Return whether an average shuffle partition is small enough for an in-memory hash table."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return estimate_size_bytes(df) <= num_partitions * _HASHED_BYTES_PER_TASK


def estimate_aggregation_tasks(df: DataFrame) -> int:
    """Estimate the task count needed to bound each task's aggregation input. Returns 1 for small inputs."""
    spark = df.sparkSession
    num_tasks = estimate_size_bytes(df) // _AGGREGATED_BYTES_PER_TASK + 1
    if num_tasks > _MAX_ESTIMATED_TASKS:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def stage_if_large(aggregated_df: DataFrame) -> DataFrame:
    """Materialise an aggregate unless its estimated size is within the broadcast threshold.

    Staging avoids rescanning the input on reuse and provides accurate size statistics. Otherwise Spark
    estimates an aggregate's size from its input and may needlessly shuffle the other side of a join.
    """
    return aggregated_df if fits_broadcast(aggregated_df) else stage(aggregated_df)


def repartition_if_small(df: DataFrame, row_id: str = "transaction_id") -> DataFrame:
    """Repartition a small input across cores before expensive per-row work. Large inputs are unchanged."""
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(
        size_bytes // _BYTES_PER_REPARTITION_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_tasks, row_id)
        if num_tasks > 1 and size_bytes < _REPARTITION_THRESHOLD_BYTES
        else df
    )
