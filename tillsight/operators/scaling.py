"""Z-score standardisation using the mean and population standard deviation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.zscores import deviation
from tillsight.operators.prepare import fill_missing


class Scale(NamedTuple):
    """The mean and population standard deviation of a column."""

    mean: float
    deviation: float

    def score(self, value: Column) -> Column:
        """Return the z-score of a value, or null if the standard deviation is zero."""
        return F.try_divide(value - self.mean, F.lit(self.deviation))


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Compute each column's mean and standard deviation in a single pass, ignoring nulls."""
    aggregates = [
        F.struct(F.zeroifnull(F.avg(name)), deviation(name)) for name in columns
    ]
    return {
        name: Scale(*stats) for name, stats in zip(columns, df.agg(*aggregates).first())
    }


def fit_feature_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit scales for model features, treating nulls as 0."""
    return fit_scales(fill_missing(df, columns), columns)


def standardize(
    df: DataFrame,
    output_names: Mapping[str, str],
    scales: Mapping[str, Scale] | None = None,
) -> DataFrame:
    """Add a z-score column for each feature, named according to ``output_names``.

    Nulls are treated as 0, and a constant feature has a z-score of 0. Pass ``scales`` to apply
    previously fitted scales to new data.
    """
    scales = scales or fit_feature_scales(df, list(output_names))
    scores = {
        scaled: F.zeroifnull(scales[raw].score(F.zeroifnull(raw)))
        for raw, scaled in output_names.items()
    }
    return df.withColumns(scores)
