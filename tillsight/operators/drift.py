"""Feature drift between new payments and the anomaly model's training data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ordering import find_order_statistics, compute_value_range
from tillsight.session import run_concurrently
from tillsight.sources.workspace import stage

# Added to every bin count to avoid log(0) for empty bins.
_SMOOTHING = 0.5


def population_stability(
    training_df: DataFrame,
    new_df: DataFrame,
    features: Sequence[str],
    period_col: str,
    bins: int = 10,
) -> DataFrame:
    """Compute the population stability index ``psi`` of each feature, grouping the new rows by ``period_col``.

    Values are rounded to six decimal places, with nulls treated as 0. Bin edges are exact quantiles of the
    training values, so low-cardinality features have fewer bins. The result is empty without training rows.
    A PSI above 0.25 is a common threshold for retraining.
    """
    feature_cols = [
        F.round(F.zeroifnull(name).cast("double"), 6).alias(name) for name in features
    ]
    baseline = stage(training_df.select(*feature_cols))
    bin_edges = run_concurrently(
        baseline.sparkSession,
        [partial(_compute_bin_edges, baseline, name, bins) for name in features],
    )
    shares = [
        _bin_shares(name, edges).alias(name) for name, edges in zip(features, bin_edges)
    ]
    baseline_count, *baseline_shares = baseline.agg(F.count("*"), *shares).first()

    def compute_psi(name: str, expected: list[float]) -> Column:
        terms = [
            (F.col(name)[i] - share) * F.log(F.col(name)[i] / share)
            for i, share in enumerate(expected)
        ]
        bin_count = F.lit(len(expected)).alias("bin_count")
        return F.struct(
            F.lit(name).alias("feature"), "new_rows", bin_count, sum(terms).alias("psi")
        )

    by_period = (
        new_df.filter(F.lit(baseline_count > 0))
        .select(period_col, *feature_cols)
        .groupBy(period_col)
    )
    period_shares = by_period.agg(F.count("*").alias("new_rows"), *shares)
    return period_shares.select(
        period_col, F.inline(F.array(*map(compute_psi, features, baseline_shares)))
    )


def _compute_bin_edges(rows: DataFrame, column: str, bins: int) -> list[float]:
    value_range = compute_value_range(rows, column)
    positions = [
        -(-i * value_range.size // bins) - 1 for i in range(1, bins) if value_range.size
    ]
    return sorted(
        set(find_order_statistics(rows, column, positions, value_range).values())
    )


def _bin_shares(column: str, edges: Sequence[float]) -> Column:
    """Return an aggregate expression for the smoothed share of rows in each bin. Upper edges are inclusive."""
    bin_index = sum(((F.col(column) > edge).cast("int") for edge in edges), F.lit(0))
    bin_count = len(edges) + 1
    total = F.count("*") + _SMOOTHING * bin_count
    return F.array(
        *((F.count_if(bin_index == i) + _SMOOTHING) / total for i in range(bin_count))
    )
