"""Every query with a reference SQL statement agrees with DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from petmart.plans import reports
from petmart.plans import  star_sql
from tests.conftest import tables
ORDERED = {"report_product_sales", "report_customer_sales", "report_time_sales",
           "report_store_sales", "report_supplier_sales", "report_product_quality"}


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("raw_sales", "raw_layout", "extract_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return [d[0] for d in con.description], [_norm(r) for r in rows]


ODD_CASES = [
    "customer_retention", "products_bought_together", "dim_products", "fact_sales", "report_time_sales", "report_product_quality",
]


def test_supplier_product_estimates_within_bounds(spark):
    folder = tables("sf0.01")
    got = {r.supplier_key: r for r in reports.approx_supplier_product_counts(spark, folder).collect()}
    exact_sql = f"""WITH {star_sql.STAR_CTES}
    SELECT supplier_key, CAST(count(*) AS BIGINT), CAST(count(DISTINCT product_key) AS BIGINT)
    FROM fact_sales GROUP BY supplier_key"""
    _, exact = _duck(folder, exact_sql)
    assert set(got) == {r[0] for r in exact}
    for key, orders, products in exact:
        est = got[key].products_estimate
        assert got[key].orders_count == orders and est >= 1
        assert abs(est - products) <= (1 if products < 20 else 0.05 * products)
