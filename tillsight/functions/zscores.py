"""Column expressions for z-score threshold rules."""

from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative tolerance within which differences are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-14


def deviation(column: Column | str) -> Column:
    """Return the population standard deviation, or exactly 0 when all values are equal.

    Merging partial aggregates can leave a tiny deviation for a constant column, and dividing by it
    would turn rounding error into large z-scores.
    """
    min_value = F.min(column).cast("double")
    max_value = F.max(column).cast("double")
    return F.when(
        max_value - min_value > F.abs(max_value) * _ROUNDING_TOLERANCE,
        F.stddev_pop(column),
    ).otherwise(0.0)


def min_score_above(threshold: float) -> float:
    """Return the smallest score that exceeds ``threshold`` when rounded to two decimal places."""
    return float(
        Decimal(str(threshold)).quantize(Decimal("0.01"), ROUND_FLOOR)
        + Decimal("0.005")
    )


def exceeds_threshold(score: Column, threshold: float) -> Column:
    """Check whether the score, rounded to two decimal places, exceeds ``threshold``; false for null."""
    return score.isNotNull() & (score >= min_score_above(threshold))
