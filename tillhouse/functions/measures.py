"""Aggregation and rounding helpers. Sums use six decimal places and round half away from zero.

Amounts are scaled to whole millionths, which doubles add exactly. This makes results independent of
row order and avoids slow decimal arithmetic. Totals are exact up to one billion and have double
precision beyond that.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    nanvl,
    rint,
    stddev_samp,
    try_divide,
    try_multiply,
)

SUM_DECIMALS = 6
_MILLIONTHS_PER_UNIT = 10.0**SUM_DECIMALS

# Millionths are divided by this power of two before summing. This loses no precision and keeps
# finite amounts from overflowing when scaled.
_UNIT = 2.0**20


def _try_scale(value: Column | str, factor: float) -> Column:
    return try_multiply(value, lit(factor))


def _round_half_away_from_zero(value: Column) -> Column:
    """Round to an integer, adding a relative epsilon because ``rint`` rounds half to even.

    The modulo keeps the epsilon below 1/16, too small to affect integers, and turns an overflow
    into NaN. Adding zero normalizes -0.0.
    """
    return rint(value + _try_scale(value % 2.0**48, 2.0**-52)) + 0.0


def to_millionths(amount: Column | str) -> Column:
    """Scale an amount with at most six decimal places to a whole number of millionths."""
    return rint(_try_scale(amount, _MILLIONTHS_PER_UNIT)) + 0.0


def round_to_sum_precision(amount: Column | str) -> Column:
    """Round an amount to six decimal places."""
    return nanvl(
        _round_half_away_from_zero(_try_scale(amount, _MILLIONTHS_PER_UNIT))
        / _MILLIONTHS_PER_UNIT,
        amount,
    )


def total(values: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum the non-null values to six decimal places, returning null if there are none."""
    scaled_sum = F.sum(_try_scale(values, _MILLIONTHS_PER_UNIT / _UNIT))
    scaled_sum = scaled_sum if over is None else scaled_sum.over(over)
    return nanvl(
        _round_half_away_from_zero(_try_scale(scaled_sum, _UNIT))
        / _MILLIONTHS_PER_UNIT,
        scaled_sum / (_MILLIONTHS_PER_UNIT / _UNIT),
    )


def mean(values: Column | str) -> Column:
    """Return the unrounded mean of non-null values, with the same determinism as :func:`total`."""
    return try_divide(total(values), count(values))


def rounded_ratio(
    dividend: Column | str, divisor: Column | str, decimals: int
) -> Column:
    """Divide and round half away from zero, returning null if the divisor is zero.

    In floating point, 3.015 / 3 is just below 1.005. Dividing scaled integers keeps ties exact.
    """
    scaled_ratio = try_divide(
        _try_scale(to_millionths(dividend), 10.0**decimals), to_millionths(divisor)
    )
    return nanvl(
        _round_half_away_from_zero(scaled_ratio) / 10.0**decimals,
        try_divide(dividend, divisor),
    )


def rounded_mean(values: Column | str, decimals: int = 2) -> Column:
    """Return the mean of non-null values, rounded half away from zero."""
    return rounded_ratio(total(values), count(values), decimals)


def rounded_stddev(values: Column | str, decimals: int = 2) -> Column:
    """Return the sample standard deviation, rounded twice so float error does not affect ties."""
    return F.round(F.round(stddev_samp(values), decimals + 9), decimals)


def sales_totals() -> list[Column]:
    """Return the total quantity and spend aggregations used by most sales reports."""
    return [
        total("quantity").alias("total_quantity"),
        total("spend").alias("total_spend"),
    ]
