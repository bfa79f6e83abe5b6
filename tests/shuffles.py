"""Helpers for measuring shuffle row counts, using executed plan metrics."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

# Plan nodes that wrap an inner plan instead of exposing it as a child.
_INNER_PLANS = {
    "AdaptiveSparkPlanExec": lambda node: node.executedPlan(),
    "QueryStageExec": lambda node: node.plan(),
    "InMemoryTableScanExec": lambda node: node.relation().cachedPlan(),
}


def _shuffled_rows(node) -> Iterator[int]:
    node_type = node.getClass().getSimpleName()
    children = node.children()
    if node_type == "ShuffleExchangeExec":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    inner_plans = [
        get_plan(node)
        for suffix, get_plan in _INNER_PLANS.items()
        if node_type.endswith(suffix)
    ]
    for child in (*inner_plans, *map(children.apply, range(children.size()))):
        yield from _shuffled_rows(child)


@contextmanager
def shuffle_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Record each shuffle's row count for the block's collects, writes and the last micro-batch of awaited streams."""
    df_class, row_counts = type(spark.range(0)), []

    def with_metrics(action):
        def wrapper(df):
            execution = df._jdf.queryExecution()
            execution.toRdd().count()
            row_counts.extend(_shuffled_rows(execution.executedPlan()))
            return action(df)

        return wrapper

    def await_and_measure(query, await_termination=StreamingQuery.awaitTermination):
        await_termination(query)
        row_counts.extend(
            _shuffled_rows(query._jsq.streamingQuery().lastExecution().executedPlan())
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamingQuery, "awaitTermination", await_and_measure)
        patch.setattr(df_class, "collect", with_metrics(df_class.collect))
        patch.setattr(df_class, "write", property(with_metrics(df_class.write.fget)))
        yield row_counts
