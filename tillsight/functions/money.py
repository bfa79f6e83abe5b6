"""Exact money arithmetic on amounts that are stored as doubles.

Floating-point sums depend on the order of addition, so they are non-deterministic and misround
averages that land on half a cent. Amounts are instead rounded to six decimal places and summed as integers.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "total_amount"
EXACT_DECIMAL_TYPE = "decimal(32,6)"

# Whole units are split into blocks of this size plus a remainder. Dividing a double by a power of two is exact.
_BLOCK_SIZE = 2**40

# Doubles of this magnitude or more cannot represent cents, so rounding is skipped.
_CENT_PRECISION_LIMIT = 1e15


def integer_sums(amount: Column | str) -> tuple[Column, Column, Column]:
    """Split amounts into whole blocks, remaining whole units and millionths, and sum each part.

    Three 64-bit sums keep per-row work on primitive types and can hold about nine trillion typical
    amounts, as well as an extreme value from a corrupt file. Totals must stay below 10^26.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    blocks = (amount / _BLOCK_SIZE).cast("long")
    remainder = amount - blocks * float(_BLOCK_SIZE)
    units = remainder.cast("long")
    return (
        F.sum(blocks),
        F.sum(units),
        F.sum(F.rint((remainder - units) * 1e6).cast("long")),
    )


def exact_sum(amount: Column | str = AMOUNT) -> Column:
    """Return the sum as a decimal for later rounding or aggregation, or null if there are no amounts."""
    blocks, units, millionths = integer_sums(amount)
    whole_units = (blocks * F.lit(Decimal(_BLOCK_SIZE)) + units).cast(
        EXACT_DECIMAL_TYPE
    )
    return (whole_units + millionths * F.lit(Decimal("0.000001"))).cast(
        EXACT_DECIMAL_TYPE
    )


def amount_sum(amount: Column | str = AMOUNT) -> Column:
    """Return the unrounded sum as a double, or null if there are no amounts."""
    return combine_integer_sums(*integer_sums(amount))


def combine_integer_sums(blocks: Column, units: Column, millionths: Column) -> Column:
    """Combine the outputs of :func:`integer_sums`, or sums of those outputs, into a double."""
    return blocks * float(_BLOCK_SIZE) + (units * 1e6 + millionths) / 1e6


def amount_total(amount: Column | str = AMOUNT) -> Column:
    """Return the unrounded sum as a double, or 0 if there are no amounts."""
    return F.zeroifnull(amount_sum(amount))


def amount_mean(amount: Column | str = AMOUNT) -> Column:
    """Return the unrounded mean of the non-null amounts."""
    return F.try_divide(amount_sum(amount), F.count(amount))


def round_amount(exact_amount: Column) -> Column:
    """Round an exact amount to two decimal places (half away from zero) and cast it to double."""
    return F.round(exact_amount, 2).cast("double")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two exact numbers and round to two decimal places (half away from zero); null on division by zero.

    Uses integer division to avoid double rounding, since decimal division would round its own
    result before it is rounded to cents.
    """
    dividend = numerator.cast("decimal(32,6)")
    divisor = denominator.cast("decimal(32,6)")
    half_hundredths = F.call_function(
        "div", dividend * 200, F.when(divisor != 0, divisor)
    )
    away_from_zero = half_hundredths + F.signum(half_hundredths).cast("long")
    quotient = F.try_divide(dividend.cast("double"), divisor.cast("double"))
    hundredths = F.call_function("div", away_from_zero, F.lit(2))
    return F.when(F.abs(quotient) < _CENT_PRECISION_LIMIT, hundredths / 100).otherwise(
        quotient
    )


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places; null if ``total`` is zero."""
    return rounded_ratio(part * 100, total)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``; null if ``total`` is zero."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))


def round_to_cents(value: Column) -> Column:
    """Round a computed price or charge to the nearest cent."""
    return F.rint(value * 100) / 100
