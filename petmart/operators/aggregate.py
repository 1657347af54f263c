"""Grouped sales measures, top-k and report orderings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.functions.measures import exact_amount, round_half_up, rounded_mean

# Partial measures that can be merged again after a coarser grouping.
N = "__rows"
QTY = "__qty"
AMOUNT = "__amount"
AMOUNT_N = "__amount_n"
WIDE = "__amount_wide"
BEYOND = "__amount_beyond"


def sales_measures(quantity="sale_quantity", amount="sale_total_price") -> list[Column]:
    """Aggregates that hold a group's rows, units and amounts.

    Amounts are summed exactly as decimals.  A sum in doubles is kept beside it for groups
    with amounts or totals that no decimal can hold.
    """
    x, exact = F.col(amount), exact_amount(amount)
    finite = F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)
    return [
        F.count(F.lit(1)).alias(N),
        F.sum(F.col(quantity).cast("long")).alias(QTY),
        F.try_sum(exact).alias(AMOUNT),
        F.count(finite).alias(AMOUNT_N),
        F.sum(finite).alias(WIDE),
        F.max(F.when(finite.isNotNull() & exact.isNull(), 1).otherwise(0)).alias(BEYOND),
    ]


def merged_measures() -> list[Column]:
    """Aggregates that combine groups already summed by ``sales_measures``."""
    return [
        F.sum(N).alias(N),
        F.sum(QTY).alias(QTY),
        F.try_sum(AMOUNT).alias(AMOUNT),
        F.sum(AMOUNT_N).alias(AMOUNT_N),
        F.sum(WIDE).alias(WIDE),
        F.max(F.when(_beyond_decimals(), 1).otherwise(0)).alias(BEYOND),
    ]


def _beyond_decimals() -> Column:
    return (F.col(BEYOND) == 1) | (F.col(AMOUNT).isNull() & (F.col(AMOUNT_N) > 0))


def partial_sales(facts: DataFrame, keys, quantity="sale_quantity", amount="sale_total_price") -> DataFrame:
    """Rows, quantity sum and amount sum per group.

    Spark aggregates map-side before the shuffle, so a hot key costs one
    partial row per task, not all its rows in one task.
    """
    return facts.groupBy(*keys).agg(*sales_measures(quantity, amount))


def merge_partial_sales(partial: DataFrame, keys) -> DataFrame:
    """Regroup partial measures by coarser keys."""
    return partial.groupBy(*keys).agg(*merged_measures())


def orders_count() -> Column:
    return F.col(N).cast("long")


def total_quantity() -> Column:
    return F.col(QTY).cast("long")


def total_amount() -> Column:
    return F.when(_beyond_decimals(), F.round(WIDE, 2)).otherwise(round_half_up(AMOUNT))


def mean_amount() -> Column:
    wide = F.round(F.col(WIDE) / F.col(AMOUNT_N), 2)
    return F.when(_beyond_decimals(), wide).otherwise(rounded_mean(AMOUNT, AMOUNT_N))


def top_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """The k rows with the largest measure, NULLs last, ties by key ascending.

    Planned as a per-partition top-k merged on one task (never a full sort).
    """
    return df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def attach_members(top: DataFrame, dim: DataFrame, key: str, columns) -> DataFrame:
    """Join at most k report rows to their dimension members.

    The few rows are broadcast and the dimension streamed past them, so a large
    dimension is never shuffled.  Every fact key comes from this dimension, so
    the inner join keeps every row.
    """
    return dim.select(key, *columns).join(F.broadcast(top), key, "inner")
