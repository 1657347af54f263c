"""Reference SQL (DuckDB dialect) stating what the analysis jobs return."""

from __future__ import annotations

from petmart.plans.reports_sql import amount_sql, mean_sql, total_sql
from petmart.plans.staging_sql import STAGED_CTE
from petmart.plans.star_sql import FACT_SALES_SQL

_AMOUNT = amount_sql("sale_total_price")

SALES_CUBE_SQL = f"""WITH {STAGED_CTE},
sales AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, store_country, product_category, sale_quantity, {_AMOUNT} AS amount FROM staged),
agg AS (
    SELECT grouping(year) = 1 AS all_years, grouping(store_country) = 1 AS all_countries,
           grouping(product_category) = 1 AS all_categories, year, store_country, product_category,
           count(*) AS n, sum(sale_quantity) AS qty, sum(amount) AS s, count(amount) AS sn
    FROM sales GROUP BY CUBE (year, store_country, product_category)
)
SELECT all_years, all_countries, all_categories, year, store_country, product_category,
       CAST(n AS BIGINT) AS orders_count, CAST(qty AS BIGINT) AS total_quantity,
       {total_sql('s')} AS total_sales_amount, {mean_sql('s', 'sn')} AS avg_check
FROM agg"""

PRODUCT_PRICE_HISTORY_SQL = f"""WITH {STAGED_CTE},
votes AS (
    SELECT sale_product_id, sale_date, product_price, count(*) AS n FROM staged
    WHERE sale_product_id IS NOT NULL AND sale_date IS NOT NULL AND isfinite(product_price) GROUP BY ALL
),
days AS (
    SELECT * FROM votes
    QUALIFY row_number() OVER (PARTITION BY sale_product_id, sale_date ORDER BY n DESC, product_price) = 1
),
changes AS (
    SELECT * FROM days
    QUALIFY product_price IS DISTINCT FROM lag(product_price) OVER (PARTITION BY sale_product_id ORDER BY sale_date)
)
SELECT sale_product_id, sale_date AS valid_from,
       CAST(lead(sale_date) OVER (PARTITION BY sale_product_id ORDER BY sale_date) - 1 AS DATE) AS valid_to, product_price
FROM changes"""


SUPPLIER_ASSORTMENT_SQL = f"""WITH sales AS (
    SELECT DISTINCT supplier_key, product_key, make_date(date_key // 10000, date_key // 100 % 100, 1) AS month
    FROM ({FACT_SALES_SQL}) WHERE date_key IS NOT NULL
),
months AS (SELECT DISTINCT supplier_key, month FROM sales)
SELECT a.supplier_key, a.month AS from_month, b.month AS to_month, count(DISTINCT s.product_key) AS products_count
FROM months a JOIN months b ON a.supplier_key = b.supplier_key AND a.month <= b.month
JOIN sales s ON s.supplier_key = a.supplier_key AND s.month BETWEEN a.month AND b.month
GROUP BY ALL"""

SALE_DISCOUNTS_SQL = f"""WITH {STAGED_CTE},
periods AS (SELECT sale_product_id AS product, valid_from, valid_to, product_price AS list_price FROM ({PRODUCT_PRICE_HISTORY_SQL})),
sales AS (
    SELECT s.source_id, s.sale_product_id, s.sale_date, s.sale_quantity, s.sale_total_price, p.list_price,
           CAST(p.list_price AS DECIMAL(25, 15)) * CAST(s.sale_quantity AS DECIMAL(10, 0)) AS listed,
           CASE WHEN isfinite(s.sale_total_price) THEN CAST(s.sale_total_price AS DECIMAL(25, 15)) END AS charged
    FROM staged s LEFT JOIN periods p
    ON s.sale_product_id = p.product AND s.sale_date >= p.valid_from AND (p.valid_to IS NULL OR s.sale_date <= p.valid_to)
)
SELECT source_id, sale_product_id, sale_date, sale_quantity, sale_total_price, list_price,
       CAST(round(listed, 2) AS DOUBLE) AS list_amount, CAST(round(listed - charged, 2) AS DOUBLE) AS discount_amount
FROM sales"""
