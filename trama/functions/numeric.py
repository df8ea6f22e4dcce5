"""Exact rounding of ratios.

Reports round means and rates half away from zero. Rounding a double after
dividing drifts on exact ties (57/800 is 0.07125, which must give 0.0713), so
these helpers round the exact ratio with decimal integer arithmetic and only
then turn the result into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _int_div(x: Column, y: Column) -> Column:
    """Exact floor division of non-negative decimals: (x - x mod y) / y."""
    return ((x - F.pmod(x, y)) / y).cast(_DEC)


def scaled_round_ratio(num: Column, den: Column, digits: int) -> Column:
    """round_half_away(num / den * 10**digits) as an exact decimal integer.

    ``den`` must be positive; NULL in either gives NULL.
    """
    scale = F.lit(10 ** digits).cast(_DEC)
    n = num.cast(_DEC)
    d = den.cast(_DEC)
    q = _int_div(F.abs(n) * scale * F.lit(2).cast(_DEC) + d, d * F.lit(2).cast(_DEC))
    return F.when(n < 0, -q).otherwise(q)


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """num / den rounded half away from zero to ``digits`` decimals, as double."""
    return scaled_round_ratio(num, den, digits).cast("double") / F.lit(float(10 ** digits))


def round_mean(total: Column, count: Column, digits: int) -> Column:
    """Mean from an exact sum and a count, rounded; NULL when count is 0."""
    return F.when(count > 0, round_ratio(total, count, digits))


def scaled_units(value: Column, digits: int) -> Column:
    """A double already rounded to ``digits`` decimals, as an exact integer."""
    return F.round(value * F.lit(float(10 ** digits))).cast("long")


def mean_of_rounded(values_scaled_sum: Column, count: Column, digits: int) -> Column:
    """Mean of values held as integers scaled by 10**digits, rounded to digits."""
    return F.when(
        count > 0,
        scaled_round_ratio(values_scaled_sum, count, 0).cast("double")
        / F.lit(float(10 ** digits)),
    )


def percentage(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole, rounded half away from zero."""
    return F.when(whole > 0, round_ratio(part.cast("long") * F.lit(100), whole, digits))
