"""Lenient conversion of raw text to int, double and date.

The rules are stated as patterns first and only text that fits a pattern is
cast, so the result does not depend on the session's ANSI setting and junk never
raises:

* int: optional blanks, optional sign, digits with an optional fraction that is
  cut off toward zero (``'12.7'`` -> 12, ``'.5'`` -> 0); out of the 32-bit range
  or anything else gives NULL.
* double: a decimal number with optional sign and exponent, or NaN / Infinity /
  inf in any case, the last two with optional sign; a sign before NaN counts only in that
  spelling; anything else (units, commas, currency signs, ``1d``) is NULL.
* date: month/day/year with one- or two-digit month and day and a four-digit
  year, nothing around it; impossible days give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
# Rewrites a valid int text to sign, "0", whole digits ("-12.7" -> "-012", ".5" -> "00");
# any other text stays as it is and fails the cast.
INT_WHOLE = r"^\s*([+-]?)(\d+)(?:\.\d*)?\s*$|^\s*([+-]?)\.\d+\s*$"
DOUBLE_TEXT = (
    r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?(?i:inf|infinity)|(?i:nan)|[+-]NaN)\s*$"
)
DATE_TEXT = r"^\d{1,2}/\d{1,2}/\d{4}$"
DATE_FORMAT = "M/d/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c) -> Column:
    """Text to int; the whole part of a plain decimal, else NULL."""
    c = _col(c)
    # Most texts are plain digits and need no pattern.
    return F.coalesce(c.try_cast("int"), F.regexp_replace(c, INT_WHOLE, "$1$30$2").try_cast("int"))


def parse_double(c) -> Column:
    """Text to double; decimal numbers, NaN and infinities, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DOUBLE_TEXT), F.coalesce(c.try_cast("double"), F.regexp_replace(c, "[+-]NaN", "NaN").try_cast("double")))


def parse_date(c) -> Column:
    """Month-first ``M/d/yyyy`` text to date; anything else or an impossible day is NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, DATE_FORMAT))


_PARSERS = {"int": parse_int, "double": parse_double, "date": parse_date}


def parse_as(c, staged_type: str) -> Column:
    """Convert a raw text column to its staged type; text stays unchanged."""
    if staged_type == "string":
        return _col(c)
    return _PARSERS[staged_type](c)
