"""Laws of the star: row counts, dense keys, round trips and reruns."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from petmart.plans.reports import all_reports
from petmart.plans.staging import stage_typed
from petmart.plans.star import load_star, wide_view
from petmart.sources.inputs import read_input
from tests.conftest import tables


@pytest.fixture(scope="module")
def star(spark):
    return load_star(spark, tables("sf0.001"), snapshot=True)


def test_fact_rows_equal_raw_rows_and_keys_are_dense(spark, star):
    fact = star.fact()
    raw = read_input(spark, tables("sf0.001"), "raw_sales")
    assert fact.count() == raw.count()
    for name in ("customers", "sellers", "products", "stores", "suppliers"):
        spec = star.spec(name)
        dim = star.dimension(name)
        keys = sorted(r[0] for r in dim.select(spec.key).collect())
        assert keys == list(range(1, len(keys) + 1))
        assert dim.select(*spec.attributes).distinct().count() == len(keys)
        assert fact.where(F.col(spec.key).isNull()).count() == 0
    assert sorted(r[0] for r in fact.select("sale_key").collect()) == list(range(1, raw.count() + 1))


def test_wide_view_gives_back_staged_rows(spark, star):
    layout = star.layout
    staged = stage_typed(read_input(spark, tables("sf0.001"), "raw_sales"), layout).drop("id")
    wide = wide_view(star).drop("sale_key", "year", "quarter", "month", "day", "day_of_week")
    wide = wide.select(*staged.columns)
    assert wide.exceptAll(staged).count() == 0 and staged.exceptAll(wide).count() == 0


def test_report_counts_add_up(star):
    reports = all_reports(star)
    n = star.staged.count()
    for name in ("report_time_sales", "report_product_quality"):
        assert reports[name].agg(F.sum("orders_count")).first()[0] == n
    assert reports["report_product_quality"].count() == star.dimension("products").count()
