"""Exact money arithmetic and the report's text helpers.

Sums and means of amounts are computed on the decimal value of each double (its
shortest decimal spelling, so 12.99 is exactly 12.99) and rounded half away from
zero to two places only at the end.  This keeps results independent of the
order in which Spark adds partial sums.  NaN, infinities and values beyond the
decimal range are treated as missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type that holds every amount exactly: 20 integer and 18 fraction digits.
EXACT = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_amount(c) -> Column:
    """A double as an exact decimal; NaN, +-Infinity and out-of-range values as NULL."""
    x = _col(c)
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, x.try_cast(EXACT))


def round_half_up(c, places: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(_col(c), places).cast("double")


def rounded_mean(total, count) -> Column:
    """Mean of an exact decimal total over a count, rounded half up; NULL when count is 0."""
    count = _col(count)
    return F.when(count > 0, round_half_up(_col(total) / count.cast("decimal(20,0)")))


def full_name(first, last) -> Column:
    """First and last name joined by one space, NULL parts skipped; both NULL give ''."""
    return F.concat_ws(" ", _col(first), _col(last))
