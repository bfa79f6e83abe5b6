"""Exact ranks and percentiles without sorting or collecting a column in a single task."""

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.sources.workspace import stage

_BUCKETS_PER_PASS = 2048


class ValueRange(NamedTuple):
    """A range of ``size`` consecutive values in a sorted column, from ``low`` to ``high``, at offset ``before``."""

    low: float
    high: float
    before: int
    size: int

    def value_at(self, position: int) -> float | None:
        """Return the value at a position in the full sorted column, or None if the bounds do not determine it."""
        if position == self.before or self.low == self.high:
            return self.low
        return self.high if position == self.before + self.size - 1 else None

    def cell(self, value: Column) -> Column:
        """Return the index of the equal-width bucket containing a value, or null outside the range.

        The two bounds always fall into different buckets, so splitting always makes progress.
        """
        scale = 0.5 if math.isinf(self.high - self.low) else 1.0
        fraction = (value * scale - self.low * scale) / (
            self.high * scale - self.low * scale
        )
        return F.when(
            value.between(self.low, self.high),
            F.floor(fraction * (_BUCKETS_PER_PASS - 1)),
        )


def compute_value_range(rows: DataFrame, column: str) -> ValueRange:
    low, high, size = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if size and not (math.isfinite(low) and math.isfinite(high)):
        raise ValueError(f"{column} must hold finite numbers only")
    return ValueRange(low, high, 0, size)


def find_order_statistics(
    rows: DataFrame, column: str, positions: Iterable[int], full_range: ValueRange
) -> dict[int, float]:
    """Return the values at the given zero-based positions in ascending order, ignoring nulls.

    Each pass builds an equal-width histogram of the ranges that contain a requested position,
    narrowing the search by a factor of about 2,000 while shuffling only bucket aggregates. Duplicate
    values end the search early, since their bucket has equal bounds.
    """
    ranges = dict.fromkeys(positions, full_range)
    while unresolved := [
        position
        for position, value_range in ranges.items()
        if value_range.value_at(position) is None
    ]:
        buckets = _split_ranges(
            rows, F.col(column), sorted({ranges[position] for position in unresolved})
        )
        for position in unresolved:
            ranges[position] = buckets[
                bisect_right(buckets, position, key=lambda bucket: bucket.before) - 1
            ]
    return {
        position: value_range.value_at(position)
        for position, value_range in ranges.items()
    }


def _split_ranges(
    rows: DataFrame, value: Column, ranges: Sequence[ValueRange]
) -> list[ValueRange]:
    bucket = F.coalesce(
        *(
            value_range.cell(value) + index * _BUCKETS_PER_PASS
            for index, value_range in enumerate(ranges)
        )
    )
    in_bounds = rows.filter(value.between(ranges[0].low, ranges[-1].high))
    histogram = (
        in_bounds.groupBy(bucket.alias("cell"))
        .agg(F.min(value), F.max(value), F.count(value))
        .dropna()
    )
    offsets = [value_range.before for value_range in ranges]
    buckets = []
    for bucket_id, low, high, size in sorted(histogram.collect()):
        buckets.append(
            ValueRange(low, high, offsets[bucket_id // _BUCKETS_PER_PASS], size)
        )
        offsets[bucket_id // _BUCKETS_PER_PASS] += size
    return buckets


def exact_quantiles(
    rows: DataFrame, column: str, shares: Sequence[float]
) -> list[float | None]:
    """Compute exact, linearly interpolated quantiles of a double column. Each is None if there are no values.

    Avoids Spark's built-in ``percentile``, which collects every distinct value in a single task.
    """
    full_range = compute_value_range(rows, column)
    if not full_range.size:
        return [None] * len(shares)
    ranks = [Fraction(str(quantile)) * (full_range.size - 1) for quantile in shares]
    values = find_order_statistics(
        rows,
        column,
        [round_fn(rank) for rank in ranks for round_fn in (math.floor, math.ceil)],
        full_range,
    )
    neighbours = [
        (values[math.floor(rank)], values[math.ceil(rank)], float(rank % 1))
        for rank in ranks
    ]
    return [lower + (upper - lower) * fraction for lower, upper, fraction in neighbours]


def add_global_row_number(
    rows: DataFrame, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Add a one-based global row number as ``position``, and return the result with its row count.

    The sort is range-partitioned, so global offsets need only one count per partition.
    """
    sorted_df = stage(
        rows.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    offsets, row_count = {}, 0
    for partition_id, first_id, size in sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets[partition_id] = row_count + 1 - first_id
        row_count += size
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    position = F.col("_id") + F.get(F.expr(f"array({offsets_sql})"), "_range")
    return sorted_df.select(*rows.columns, position.alias("position")), row_count
