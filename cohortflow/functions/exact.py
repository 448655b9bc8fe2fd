"""Exact rounding of ratios.

Percentages and money are rounded from the exact rational value, computed with
integer arithmetic on ``decimal(38,0)``, so results do not depend on partition
order or on how a double happens to represent a tie such as 12.25. Floating sums
of money would change in the last digit with the order partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT = "decimal(38,0)"
# Money is carried in millionths of a currency unit: enough for any price with
# cents, and small enough that sums over billions of rows fit in 38 digits.
MONEY_SCALE = 1_000_000


def _integer(value: Column | int) -> Column:
    value = value if isinstance(value, Column) else F.lit(value)
    return value.cast(INT)


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Floor of ``numerator / denominator`` for integer values and a positive denominator."""
    a, b = _integer(numerator), _integer(denominator)
    return ((a - F.pmod(a, b)) / b).cast(INT)


def ratio_half_up(numerator: Column, denominator: Column, digits: int) -> Column:
    """``numerator / denominator`` rounded to ``digits`` decimals, halves upward.

    Both arguments are integer-valued. The result is NULL when the denominator is
    0 or NULL. For non-negative values "halves upward" and "half away from zero"
    agree.
    """
    scale = 10 ** digits
    sign = F.when(denominator < 0, F.lit(-1)).otherwise(F.lit(1))
    num, den = _integer(numerator) * sign, _integer(denominator) * sign
    quotient = floor_div(num * (2 * scale) + den, den * 2)
    return F.when(denominator != 0, quotient.cast("double") / F.lit(float(scale)))


def pct_1dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to one decimal; NULL when whole is 0."""
    return ratio_half_up(_integer(part) * 100, whole, 1)


def money_units(amount: Column) -> Column:
    """An amount as an exact integer number of millionths."""
    return (amount.cast("decimal(24,6)") * F.lit(MONEY_SCALE)).cast(INT)


def money_from_units(units: Column) -> Column:
    return units.cast("double") / F.lit(float(MONEY_SCALE))
