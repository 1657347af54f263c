"""The demand forecast: its error, what it may depend on, and series with known continuations."""

import datetime as dt

from pyspark.sql import functions as F

from petmart.plans.forecast import forecast_demand
from petmart.plans.staging import stage_typed
from petmart.sources.inputs import read_input
from tests.conftest import tables

SCHEMA = "product_category string, sale_date date, sale_quantity int"


def test_errs_less_than_repeating_last_year(spark, layout):
    staged = stage_typed(read_input(spark, tables("sf0.1"), "raw_sales"), layout).select("product_category", "sale_date", "sale_quantity")
    rows = forecast_demand(staged).collect()
    sold = {tuple(r[:3]): r[3] for r in staged.where("sale_date is not null").groupBy("product_category", F.year("sale_date"), F.month("sale_date")).agg(F.sum("sale_quantity")).collect()}
    past = [r for r in rows if r["total_quantity"] is not None]
    assert len(past) == len(rows) / 2 > 0
    assert all(r["total_quantity"] == sold.get(tuple(r[:3]), 0) for r in past)
    error = sum(abs(r["forecast_quantity"] - r["total_quantity"]) for r in past)
    assert error < sum(abs(sold.get((r["product_category"], r["year"] - 1, r["month"]), 0) - r["total_quantity"]) for r in past)


def test_follows_season_and_growth_and_ignores_later_sales(spark):
    season = [5, 5, 5, 10, 10, 10, 5, 5, 5, 20, 30, 50]
    rows = [(c, dt.date(2020 + y, m + 1, 9), n * size * 2**y) for c, size in (("a", 10), (None, 3)) for y in range(4) for m, n in enumerate(season)]
    got = {tuple(r[:3]): r for r in forecast_demand(spark.createDataFrame(rows, SCHEMA)).collect()}
    for (category, year, month), r in got.items():
        expected = season[month - 1] * (10 if category else 3) * 2 ** (year - 2020)
        assert abs(r["forecast_quantity"] - expected) < 1e-6
        assert r["total_quantity"] == (expected if year == 2023 else None)
    assert sorted({k[1:] for k in got}) == [(2023, 10), (2023, 11), (2023, 12), (2024, 1), (2024, 2), (2024, 3)]

    changed = [(c, d, n * 7 + 1 if d >= dt.date(2023, 10, 1) else n) for c, d, n in rows]
    again = {tuple(r[:3]): r for r in forecast_demand(spark.createDataFrame(changed, SCHEMA)).collect()}
    assert all(again[k]["forecast_quantity"] == r["forecast_quantity"] for k, r in got.items() if k[1] == 2023)


def test_odd_sales(spark):
    assert forecast_demand(spark.createDataFrame([("a", None, 3)], SCHEMA)).count() == 0
    rows = [("new", dt.date(2021, 3, 1), None), ("back", dt.date(2019, 1, 1), -5), ("back", dt.date(2021, 2, 2), 4)]
    got = forecast_demand(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 12 and all(0 <= r["forecast_quantity"] < 1e6 for r in got)
    assert sorted(r["total_quantity"] for r in got if r["month"] < 4) == [0, 0, 0, 0, 0, 4]
