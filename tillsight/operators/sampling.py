"""Deterministic uniform sampling that selects the rows with the smallest keyed random values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.draws import DEFAULT_SEED, KeyedRandom
from tillsight.operators.joins import lookup_join
from tillsight.operators.ordering import find_order_statistics, compute_value_range
from tillsight.operators.sizing import stage_if_large


def compute_oversample_size(sample_size: int) -> float:
    """Return the expected row count needed to sample at least ``sample_size`` rows with high probability.

    By the Chernoff bound, the probability of getting fewer than ``sample_size`` rows is below 1e-13.
    """
    return sample_size + 10 * sample_size**0.5 + 50


def sample_per_group(
    df: DataFrame, group_col: str, key: str, sample_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``sample_size`` rows per group, keeping all rows of smaller groups. Nulls form their own group.

    Adds ``group_size`` and a sampling ``weight`` that sums to it within each group. Rows whose random value
    is too large to be selected are filtered out before the shuffle, to avoid sorting entire groups.
    """
    # Wrap the group in a struct to make the join null-safe.
    randomised = df.withColumns(
        {
            "_group": F.struct(group_col),
            "_draw": KeyedRandom(seed, key).uniform("sample"),
        }
    )
    group_sizes = stage_if_large(
        randomised.groupBy("_group").agg(F.count("*").alias("group_size"))
    )
    candidates = lookup_join(randomised, group_sizes, "_group", row_id=key).filter(
        F.col("_draw") * F.col("group_size") < compute_oversample_size(sample_size)
    )
    rank = F.row_number().over(Window.partitionBy("_group").orderBy("_draw", key))
    weight = F.col("group_size") / F.least("group_size", F.lit(sample_size))
    sampled = candidates.withColumn("_place", rank).filter(
        F.col("_place") <= sample_size
    )
    return sampled.select(*df.columns, "group_size", weight.alias("weight"))


def exact_sample_predicate(
    df: DataFrame, key: str, sample_size: int, draw: Column
) -> Column:
    """Return a predicate that matches exactly ``sample_size`` rows, or all rows if there are fewer.

    It compares each row's random draw with a cutoff, so no join is needed regardless of sample size.
    """
    draws = df.select(key, draw.alias("draw"))
    full_range = compute_value_range(draws, "draw")
    if not 0 < sample_size < full_range.size:
        return F.lit(sample_size > 0)
    order_stats = find_order_statistics(
        draws, "draw", [sample_size - 1, sample_size], full_range
    )
    cutoff = order_stats[sample_size - 1]
    first_excluded = order_stats[sample_size]
    if cutoff < first_excluded:
        return draw <= cutoff
    remaining = sample_size - draws.filter(F.col("draw") < cutoff).count()
    cutoff_key = (
        draws.filter(F.col("draw") == cutoff)
        .orderBy(key)
        .limit(remaining)
        .agg(F.max(key))
        .first()[0]
    )
    return (draw < cutoff) | ((draw == cutoff) & (F.col(key) <= cutoff_key))
