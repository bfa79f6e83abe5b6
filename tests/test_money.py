import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tillsight.functions import money
from tillsight.functions.zscores import deviation, exceeds_threshold
from tillsight.session import create_small_dataframe


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_is_independent_of_partitioning(spark, partitions):
    rng = random.Random(0)
    amounts = [
        Decimal(rng.randrange(-(10**12), 10**12)).scaleb(-rng.choice([2, 6])) / 1000
        for _ in range(5000)
    ]
    amounts = [amount.quantize(Decimal("0.000001")) for amount in amounts]
    df = create_small_dataframe(
        spark,
        [(float(amount),) for amount in amounts] + [(None,)],
        "total_amount double",
    )
    assert df.repartition(partitions).agg(money.exact_sum()).first()[0] == sum(amounts)


def test_sum_exceeding_int64_micros_does_not_overflow(spark):
    df = spark.range(100_000).select(F.lit(2_000_000_000.25).alias("total_amount"))
    total, mean = df.agg(
        money.exact_sum(), money.rounded_ratio(money.exact_sum(), F.count("*"))
    ).first()
    assert (total, mean) == (Decimal("200000000025000"), 2_000_000_000.25)


def test_exact_sum_preserves_precision_when_an_amount_exceeds_int64(spark):
    df = create_small_dataframe(
        spark, [(1e19,), (0.25,), (-(2.0**41) - 0.5,)], "total_amount double"
    )
    exact, approx, mean = df.agg(
        money.exact_sum(), money.amount_sum(), money.amount_mean()
    ).first()
    assert exact == 10**19 - 2**41 - Decimal("0.25") and (approx, mean) == (
        float(exact),
        pytest.approx(approx / 3),
    )
    assert df.agg(money.rounded_ratio(money.exact_sum(), F.count("*"))).first()[
        0
    ] == pytest.approx(mean)


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    df = create_small_dataframe(spark, [(0.1,), (0.2,), (-0.3,)], "total_amount double")
    assert df.agg(money.amount_sum(), money.amount_mean()).first() == (0.0, 0.0)


def test_all_null_amounts_aggregate_to_null_unless_defaulted_to_zero(spark):
    df = create_small_dataframe(spark, [(None,)], "total_amount double")
    assert df.agg(
        money.amount_sum(), money.amount_mean(), money.amount_total()
    ).first() == (None, None, 0.0)


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randrange(-4000, 4000)) / 200, Decimal(rng.randrange(-8, 9)))
        for _ in range(2000)
    ]
    pairs.append((Decimal("4999999999.999999"), Decimal(10**12)))
    df = create_small_dataframe(spark, pairs, "top decimal(26,6), bottom decimal(26,6)")
    with localcontext(prec=60):
        expected = [
            float((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)) if b else None
            for a, b in pairs
        ]
    assert [
        row[0]
        for row in df.select(
            money.rounded_ratio(F.col("top"), F.col("bottom"))
        ).collect()
    ] == expected


def test_exceeds_threshold_compares_rounded_score(spark):
    scores = create_small_dataframe(
        spark, [(3.0,), (3.0049999,), (3.005,), (3.01,), (None,)], "z double"
    )
    assert [
        row[0] for row in scores.select(exceeds_threshold(F.col("z"), 3)).collect()
    ] == [False, False, True, True, False]


def test_constant_column_has_zero_stddev_across_partitions(spark):
    assert (
        spark.range(0, 1003, numPartitions=13)
        .agg(deviation(F.lit(19.99) + F.col("id") * 0))
        .first()[0]
        == 0
    )
