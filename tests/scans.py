"""Helpers for measuring table scan counts and rows read, using executed plan metrics."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.shuffles import _INNER_PLANS

_INNER_PLANS_WITH_REUSE = {
    **_INNER_PLANS,
    "ReusedExchangeExec": lambda node: node.child(),
}


def _row_metrics(node, path: str) -> Iterator:
    node_type = node.getClass().getSimpleName()
    children = node.children()
    if (
        node_type == "FileSourceScanExec"
        and path in node.relation().location().rootPaths().toString()
    ):
        yield node.metrics().apply("numOutputRows")
    inner_plans = [
        get_plan(node)
        for suffix, get_plan in _INNER_PLANS_WITH_REUSE.items()
        if node_type.endswith(suffix)
    ]
    for child in (*inner_plans, *map(children.apply, range(children.size()))):
        yield from _row_metrics(child, path)


@contextmanager
def scan_sizes(spark: SparkSession, path: str) -> Iterator[Collection[int]]:
    """Record the row count of each scan of ``path`` for collects and writes in the block. Reused scans count once."""
    df_class, row_counts = type(spark.range(0)), {}

    def with_metrics(action):
        def wrapper(df):
            execution = df._jdf.queryExecution()
            execution.toRdd().count()
            row_counts.update(
                {
                    metric.id(): metric.value()
                    for metric in _row_metrics(execution.executedPlan(), path)
                }
            )
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "collect", with_metrics(df_class.collect))
        patch.setattr(df_class, "write", property(with_metrics(df_class.write.fget)))
        yield row_counts.values()
