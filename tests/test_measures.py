import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import make_df, collect_rows
from tillhouse.functions.measures import mean, rounded_ratio, total


@pytest.mark.parametrize("decimals", [2, 4])
def test_rounded_ratio_rounds_half_away_from_zero(spark, decimals):
    numerators = [Decimal(n) / 1000 for n in [*range(-3100, 3100, 5), 123_456_789_015]]
    cases = [
        (num, Decimal(denom))
        for num in numerators
        for denom in ("1", "3", "-8", "0.375")
    ]
    df = make_df(
        spark, "top double, bottom double", [tuple(map(float, case)) for case in cases]
    )
    step = Decimal(10) ** -decimals
    expected = [
        (float((num / denom).quantize(step, ROUND_HALF_UP)),) for num, denom in cases
    ]
    assert collect_rows(df.select(rounded_ratio("top", "bottom", decimals))) == expected


def test_rounded_ratio_returns_null_for_zero_divisor_and_avoids_negative_zero(spark):
    df = make_df(spark, "top double, bottom bigint", [(1.0, 0), (-0.001, 7)])
    (null_ratio,), (zero_ratio,) = collect_rows(
        df.select(rounded_ratio("top", "bottom", 2))
    )
    assert null_ratio is None and math.copysign(1, zero_ratio) == 1


@pytest.mark.parametrize("partitions", [1, 7])
def test_total_is_exact_regardless_of_partitioning(spark, partitions):
    rng = random.Random(partitions)
    amounts = [Decimal(rng.randrange(-(10**6), 10**7)) / 1000 for _ in range(5000)]
    df = make_df(spark, "amount double", [(float(amount),) for amount in amounts])
    assert df.repartition(partitions).agg(total("amount")).first()[0] == float(
        sum(amounts)
    )


def test_total_and_mean_return_null_for_all_null_input(spark):
    df = make_df(spark, "amount double", [(None,)])
    assert collect_rows(df.agg(total("amount"), mean("amount"))) == [(None, None)]


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([2.5e9, 2.5e9], 5e9),
        ([1e12], 1e12),
        ([-1e12, -0.5], -1000000000000.5),
        ([1e303], 1e303),
        ([1e303, -1e303], 0.0),
        ([0.0000025], 0.000003),
        ([-0.000002, -0.0000005], -0.000003),
    ],
)
def test_total_preserves_large_values_and_rounds_half_away_from_zero(
    spark, amounts, expected
):
    df = make_df(spark, "amount double", [(amount,) for amount in amounts])
    assert df.agg(total("amount")).first()[0] == expected


def test_rounded_ratio_does_not_overflow_on_large_numerator(spark):
    df = make_df(spark, "top double, bottom bigint", [(1e303, 2)])
    assert df.select(rounded_ratio("top", "bottom", 2)).first()[0] == 5e302
