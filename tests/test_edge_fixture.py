"""A six-row sales table with repeats, NULLs, '030' ages, an impossible date and a
fractional quantity; every other raw column is NULL.  The rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from petmart.plans.reports import (
    customer_sales,
    product_quality,
    product_sales,
    store_sales,
    supplier_sales,
    time_sales,
)
from petmart.plans.star import Star

ROWS = [
    # id, first, last, age, product, rating, sale_date, quantity, total
    ("1", "Ann", "Lee", "30", "Bowl", "4.5", "1/2/2021", "2", "10.00"),
    ("1", "Ann", "Lee", "030", "Bowl", "4.5", "01/02/2021", "1", "5.01"),
    ("2", "Ann", None, "n/a", "Leash", None, "12/31/2021", "3.9", "20.00"),
    ("3", None, None, None, "Bowl", "3.0", "2/30/2021", "1", None),
    ("3", None, None, None, "Bowl", "3.0", "2/30/2021", "1", None),
    ("4", "Ann", "Lee", "30", "Leash", None, "1/15/2021", "4", None),
]
NAMES = ["id", "customer_first_name", "customer_last_name", "customer_age", "product_name",
         "product_rating", "sale_date", "sale_quantity", "sale_total_price"]


@pytest.fixture(scope="module")
def star(spark, layout):
    rows = [dict(zip(NAMES, r)) for r in ROWS]
    data = [tuple(r.get(c) for c in layout.columns) for r in rows]
    schema = ", ".join(f"{c} string" for c in layout.columns)
    raw = spark.createDataFrame(data, schema)
    return Star(raw, layout, snapshot=True)


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_customers(star):
    got = _rows(star.dimension("customers").orderBy("customer_key"),
                ["customer_key", "customer_first_name", "customer_last_name", "customer_age"])
    assert got == [(1, "Ann", "Lee", 30), (2, "Ann", None, None), (3, None, None, None)]


def test_products_and_single_member_dims(star):
    got = _rows(star.dimension("products").orderBy("product_key"), ["product_key", "product_name", "product_rating"])
    assert got == [(1, "Bowl", 3.0), (2, "Bowl", 4.5), (3, "Leash", None)]
    for name in ("sellers", "stores", "suppliers"):
        dim = star.dimension(name)
        assert dim.count() == 1 and dim.first()[0] == 1


def test_dates(star):
    got = _rows(star.dim_dates.orderBy("date_key"), ["date_key", "day_of_week"])
    assert sorted(got, key=lambda r: (r[0] is None, r[0])) == [
        (20210102, "Sat"), (20210115, "Fri"), (20211231, "Fri"), (None, None)
    ]


def test_fact(star):
    fact = star.fact()
    rows = _rows(fact.orderBy("sale_key"), ["sale_key", "source_id", "product_key", "date_key", "sale_quantity"])
    assert [r[0] for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r[1] for r in rows] == [1, 1, 2, 3, 3, 4]
    assert [r[3] for r in rows if r[1] == 3] == [None, None]
    assert rows[2][4] == 3


def test_reports(star):
    fact = star.fact(sale_key=False)
    dims = star.dimensions()
    r1 = _rows(product_sales(fact, dims["dim_products"]),
               ["product_key", "orders_count", "total_quantity_sold", "total_sales_amount", "avg_sale_amount"])
    assert r1 == [(3, 2, 7, 20.0, 20.0), (2, 2, 3, 15.01, 7.51), (1, 2, 2, None, None)]
    r2 = _rows(customer_sales(fact, dims["dim_customers"]),
               ["customer_key", "customer_name", "orders_count", "total_quantity", "total_spent", "avg_check"])
    assert r2 == [(2, "Ann", 1, 3, 20.0, 20.0), (1, "Ann Lee", 3, 7, 15.01, 7.51), (3, "", 2, 2, None, None)]
    r3 = _rows(time_sales(fact, dims["dim_dates"]),
               ["year", "quarter", "month", "orders_count", "total_quantity", "total_sales_amount", "avg_check"])
    assert r3 == [(None, None, None, 2, 2, None, None), (2021, 1, 1, 3, 7, 15.01, 7.51), (2021, 4, 12, 1, 3, 20.0, 20.0)]
    r4 = _rows(store_sales(fact, dims["dim_stores"]),
               ["store_key", "orders_count", "total_quantity", "total_sales_amount", "avg_check"])
    assert r4 == [(1, 6, 12, 35.01, 11.67)]
    r5 = _rows(supplier_sales(fact, dims["dim_suppliers"]),
               ["supplier_key", "products_count", "orders_count", "total_quantity", "total_sales_amount"])
    assert r5 == [(1, 3, 6, 12, 35.01)]
    r6 = _rows(product_quality(fact, dims["dim_products"]), ["product_key", "avg_rating"])
    assert r6 == [(2, 4.5), (1, 3.0), (3, None)]
