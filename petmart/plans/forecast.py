"""Units that each product category will sell in the next three months.

Several simple seasonal methods compete (``METHODS``).  For each category the one is used
that would have erred least at six earlier times, each time forecasting three months from the
sales before them.  Seasons and growth are taken from all categories together, because a
single category's months vary too much by chance.

The latest three months are forecast as well, as if they had not happened yet, so that each
forecast can be held against what was sold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.plans.staging import stage_typed
from petmart.sources.inputs import read_input, read_layout

AHEAD = 3  # months forecast at a time
TRIALS = 6  # earlier times at which the methods are compared
YEARS = 3  # years of sales that seasons are taken from
MOST_GROWTH = 2.0  # from one year to the next, either way
METHODS = ("as last year", "last year grown", "common season", "mean of the last two")


def _total(values: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, values)


def _seen_from(monthly: DataFrame, times: list[int]) -> DataFrame:
    """Every month's sales once for each time, with ``ago``, the months from it to the time."""
    seen = monthly.select("*", F.explode(F.array(*map(F.lit, times))).alias("time"))
    return seen.withColumn("ago", F.col("time") - F.col("month"))


def _common_seasons(seen: DataFrame) -> DataFrame:
    """Per time: ``growth`` over a year, and ``season``, the share of a year's sales in each of the next months.

    Years are counted back from the time, so a month's place in them is that of the month ahead.
    """
    in_year = [(F.col("ago") >= 12 * y) & (F.col("ago") < 12 * (y + 1)) for y in range(YEARS)]
    year = [F.sum(F.when(inside, F.col("quantity"))) for inside in in_year]
    same = [[F.sum(F.when(F.col("ago") == 12 * (y + 1) - h, F.col("quantity"))) for y in range(YEARS)] for h in range(1, AHEAD + 1)]

    def mean_share(months: list[Column]) -> Column:
        shares = F.array_compact(F.array(*[F.when(whole > 0, F.coalesce(part, F.lit(0)) / whole) for part, whole in zip(months, year, strict=True)]))
        return F.when(F.size(shares) > 0, F.aggregate(shares, F.lit(0.0), lambda a, b: a + b) / F.size(shares)).otherwise(1 / 12)

    # A first year that is not whole says nothing about growth.
    known = (F.max("ago") >= 23) & (year[0] > 0) & (year[1] > 0)
    growth = F.when(known, F.least(F.greatest(year[0] / year[1], F.lit(1 / MOST_GROWTH)), F.lit(MOST_GROWTH))).otherwise(1.0)
    return seen.where("ago >= 0").groupBy("time").agg(growth.alias("growth"), F.array(*map(mean_share, same)).alias("season"))


def _forecasts(seen: DataFrame) -> DataFrame:
    """Per category and time: ``forecasts``, three months by each method, and the ``errors`` each made."""
    quantity = F.col("quantity")

    def sold(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, quantity)), F.lit(0)).cast("double")

    own = seen.groupBy("product_category", "time").agg(
        sold((F.col("ago") >= 0) & (F.col("ago") < 12)).alias("year"),
        *[sold(F.col("ago") == 12 - h).alias(f"before_{h}") for h in range(1, AHEAD + 1)],
        *[sold(F.col("ago") == -h).alias(f"after_{h}") for h in range(1, AHEAD + 1)],
    )
    own = own.join(_common_seasons(seen), "time", "left").fillna(1.0, ["growth"])
    by_method: list[list[Column]] = [[] for _ in METHODS]
    for h in range(1, AHEAD + 1):
        last = F.col(f"before_{h}")
        grown = last * F.col("growth")
        season = F.col("year") * F.col("growth") * F.coalesce(F.get("season", F.lit(h - 1)), F.lit(0.0))
        for months, value in zip(by_method, (last, grown, season, (grown + season) / 2), strict=True):
            months.append(F.greatest(value, F.lit(0.0)))
    errors = [_total([F.abs(value - F.col(f"after_{h}")) for h, value in enumerate(months, 1)]) for months in by_method]
    sales = F.array(*[F.col(f"after_{h}").cast("long") for h in range(1, AHEAD + 1)])
    return own.select("product_category", "time", F.array(*[F.array(*m) for m in by_method]).alias("forecasts"), F.array(*errors).alias("errors"), sales.alias("sales"))


def forecast_demand(staged: DataFrame) -> DataFrame:
    """Sold and forecast units per product category for the latest three months and the next three.

    Months without sales count as zero.  A category without earlier sales is forecast at zero.
    """
    month = (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias("month")
    monthly = staged.where("sale_date is not null").groupBy("product_category", month).agg(F.coalesce(F.sum("sale_quantity"), F.lit(0)).alias("quantity"))
    latest = monthly.agg(F.max("month")).first()[0] or 0
    starts = (latest - AHEAD, latest)  # the proven forecast and the one to come
    trials = {start: [start - AHEAD - n for n in range(TRIALS)] for start in starts}
    times = sorted({*starts, *trials[starts[0]], *trials[starts[1]]})
    made = _forecasts(_seen_from(monthly, times))

    def at(start: int, column: str) -> Column:
        return F.max(F.when(F.col("time") == start, F.col(column)))

    def best(start: int) -> Column:
        errors = F.array(*[F.sum(F.when(F.col("time").isin(trials[start]), F.get("errors", F.lit(i)))) for i in range(len(METHODS))])
        return F.element_at(at(start, "forecasts"), F.array_position(errors, F.array_min(errors)).cast("int"))

    chosen = made.groupBy("product_category").agg(
        F.concat(*map(best, starts)).alias("forecast"), F.concat(at(starts[0], "sales"), F.array_repeat(F.lit(None).cast("long"), AHEAD)).alias("sold")
    )
    months = chosen.select("product_category", F.posexplode(F.arrays_zip("forecast", "sold")).alias("n", "both"))
    at_month = F.col("n") + (latest - AHEAD + 1)
    return months.select(
        "product_category",
        F.floor(at_month / 12).cast("int").alias("year"),
        (F.pmod(at_month, F.lit(12)) + 1).cast("int").alias("month"),
        F.col("both.sold").alias("total_quantity"),
        F.col("both.forecast").alias("forecast_quantity"),
    )


def forecast_category_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Sold and forecast units per product category of the raw sales in ``folder``."""
    return forecast_demand(stage_typed(read_input(spark, folder, "raw_sales"), read_layout(spark, folder)))
