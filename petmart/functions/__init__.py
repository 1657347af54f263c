"""Column-level functions, all built from Spark's own expressions."""

from petmart.functions.calendar import date_key, day_of_week, date_parts
from petmart.functions.measures import exact_amount, round_half_up, rounded_mean, full_name
from petmart.functions.parsing import parse_date, parse_double, parse_int, parse_as

__all__ = [
    "date_key",
    "day_of_week",
    "date_parts",
    "exact_amount",
    "round_half_up",
    "rounded_mean",
    "full_name",
    "parse_date",
    "parse_double",
    "parse_int",
    "parse_as",
]
