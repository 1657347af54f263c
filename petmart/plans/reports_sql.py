"""Reference SQL (DuckDB dialect) stating what the report jobs return.

Amounts are summed as exact decimals; a mean is rounded half away from zero with
integer arithmetic on the decimal sum, so no binary rounding enters.
"""

from __future__ import annotations

from petmart.plans.star_sql import STAR_CTES


def amount_sql(x: str) -> str:
    return f"(CASE WHEN isfinite({x}) THEN TRY_CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)) END)"


def total_sql(s: str) -> str:
    return f"CAST(round({s}, 2) AS DOUBLE)"


def mean_sql(s: str, n: str) -> str:
    units = f"CAST(replace(CAST({s} AS VARCHAR), '.', '') AS HUGEINT)"
    d = f"(CAST({n} AS HUGEINT) * 10000000000000000)"
    return (
        f"(CASE WHEN {n} > 0 THEN CAST(sign({units}) * ((2 * abs({units}) + {d}) // (2 * {d})) AS DOUBLE) / 100 END)"
    )


_AMT = amount_sql("f.sale_total_price")
_MEASURES = f"count(*) AS n, sum(f.sale_quantity) AS qty, sum({_AMT}) AS s, count({_AMT}) AS sn"


def _top(key: str, dim: str, attrs: str, names: tuple, k: int) -> str:
    orders, qty, total, mean = names
    return f"""WITH {STAR_CTES},
agg AS (SELECT f.{key}, {_MEASURES} FROM fact_sales f GROUP BY f.{key})
SELECT a.{key}, {attrs},
       CAST(a.n AS BIGINT) AS {orders}, CAST(a.qty AS BIGINT) AS {qty},
       {total_sql('a.s')} AS {total}, {mean_sql('a.s', 'a.sn')} AS {mean}
FROM agg a LEFT JOIN {dim} d USING ({key})
ORDER BY {total} DESC NULLS LAST, a.{key} ASC
LIMIT {k}"""


REPORT_PRODUCT_SALES_SQL = _top(
    "product_key", "dim_products", "d.product_name, d.product_category, d.product_brand",
    ("orders_count", "total_quantity_sold", "total_sales_amount", "avg_sale_amount"), 10,
)
REPORT_CUSTOMER_SALES_SQL = _top(
    "customer_key", "dim_customers",
    "concat_ws(' ', d.customer_first_name, d.customer_last_name) AS customer_name, d.customer_email, d.customer_country",
    ("orders_count", "total_quantity", "total_spent", "avg_check"), 10,
)
REPORT_STORE_SALES_SQL = _top(
    "store_key", "dim_stores", "d.store_name, d.store_city, d.store_country",
    ("orders_count", "total_quantity", "total_sales_amount", "avg_check"), 5,
)

REPORT_SUPPLIER_SALES_SQL = f"""WITH {STAR_CTES},
agg AS (SELECT f.supplier_key, count(DISTINCT f.product_key) AS pc, {_MEASURES} FROM fact_sales f GROUP BY f.supplier_key)
SELECT a.supplier_key, d.supplier_name, d.supplier_city, d.supplier_country,
       CAST(a.pc AS BIGINT) AS products_count, CAST(a.n AS BIGINT) AS orders_count,
       CAST(a.qty AS BIGINT) AS total_quantity, {total_sql('a.s')} AS total_sales_amount
FROM agg a LEFT JOIN dim_suppliers d USING (supplier_key)
ORDER BY total_sales_amount DESC NULLS LAST, a.supplier_key ASC
LIMIT 5"""

REPORT_TIME_SALES_SQL = f"""WITH {STAR_CTES}
SELECT dd.year, dd.quarter, dd.month,
       CAST(count(*) AS BIGINT) AS orders_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity,
       {total_sql(f'sum({_AMT})')} AS total_sales_amount, {mean_sql(f'sum({_AMT})', f'count({_AMT})')} AS avg_check
FROM fact_sales f LEFT JOIN dim_dates dd ON f.date_key = dd.date_key
GROUP BY dd.year, dd.quarter, dd.month
ORDER BY dd.year ASC NULLS FIRST, dd.quarter ASC NULLS FIRST, dd.month ASC NULLS FIRST"""

_RATING = amount_sql("d.product_rating")
_REVIEWS = amount_sql("CAST(d.product_reviews AS DOUBLE)")
REPORT_PRODUCT_QUALITY_SQL = f"""WITH {STAR_CTES}
SELECT f.product_key, d.product_name, d.product_category, d.product_brand,
       {mean_sql(f'sum({_RATING})', f'count({_RATING})')} AS avg_rating,
       {mean_sql(f'sum({_REVIEWS})', f'count({_REVIEWS})')} AS avg_reviews,
       CAST(count(*) AS BIGINT) AS orders_count, CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity_sold,
       {total_sql(f'sum({_AMT})')} AS total_sales_amount
FROM fact_sales f LEFT JOIN dim_products d USING (product_key)
GROUP BY f.product_key, d.product_name, d.product_category, d.product_brand
ORDER BY avg_rating DESC NULLS LAST, avg_reviews DESC NULLS LAST, f.product_key ASC"""


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"


REPORT_ROW_COUNT_AUDIT_SQL = "\nUNION ALL\n".join(
    _count(n, s)
    for n, s in [
        ("report_product_sales", REPORT_PRODUCT_SALES_SQL),
        ("report_customer_sales", REPORT_CUSTOMER_SALES_SQL),
        ("report_time_sales", REPORT_TIME_SALES_SQL),
        ("report_store_sales", REPORT_STORE_SALES_SQL),
        ("report_supplier_sales", REPORT_SUPPLIER_SALES_SQL),
        ("report_product_quality", REPORT_PRODUCT_QUALITY_SQL),
    ]
)
