"""Money arithmetic that stays exact.

Amounts are decimals with two places. Averages stored in the marts are
truncated toward zero to whole cents, percentages are rounded half to even,
and every comparison against a share cutoff is done in decimals so a value
sitting exactly on a boundary lands on the documented side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
TOTAL = "decimal(18,2)"
WHOLE = "decimal(38,0)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(total: str | Column = "total_amount", discount: str | Column = "discount_amount") -> Column:
    """Order value after discount; a missing discount counts as zero."""
    return col_(total) - F.coalesce(col_(discount), F.lit(0).cast(MONEY))


def money_total(c: str | Column) -> Column:
    """Sum of a money column, widened so totals never overflow ten digits."""
    return F.sum(col_(c)).cast(TOTAL)


def cents(c: str | Column) -> Column:
    """A two-place decimal as an exact whole number of cents."""
    return (col_(c) * 100).cast(WHOLE)


def int_div(num: str | Column, den: str | Column) -> Column:
    """Integral division truncating toward zero (SQL `div`)."""
    return F.call_function("div", col_(num).cast(WHOLE), col_(den).cast(WHOLE)).cast(WHOLE)


def truncated_mean(total: str | Column, count: str | Column, scale: str = MONEY) -> Column:
    """total / count truncated toward zero to cents; null when count is 0."""
    q = int_div(cents(total), count)
    return F.when(col_(count) != 0, (q / F.lit(100)).cast(scale))


def safe_ratio(num: str | Column, den: str | Column, default: float | None = 0.0) -> Column:
    """num / den as a double, or `default` unless the divisor is positive."""
    n, d = col_(num), col_(den)
    ratio = n.cast("double") / d.cast("double")
    if default is None:
        return F.when(d > 0, ratio)
    return F.when(d > 0, ratio).otherwise(F.lit(default))


def percent_half_even(part: str | Column, whole: str | Column) -> Column:
    """part * 100 / whole rounded half to even to two places, computed exactly.

    Works on whole-number counts: the exact quotient in hundredths comes from
    integer division, and the remainder decides the rounding, so 1 of 32
    gives 3.12 where a float round would give 3.13.
    """
    w = col_(whole).cast(WHOLE)
    num = col_(part).cast(WHOLE) * 10000
    q = int_div(num, w)
    r = num - q * w
    bump = (F.when(r * 2 > w, 1)
            .when((r * 2 == w) & (F.pmod(q, F.lit(2)) == 1), 1)
            .otherwise(0))
    return F.when(w > 0, ((q + bump) / 100).cast("double"))
