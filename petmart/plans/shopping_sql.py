"""Reference SQL (DuckDB dialect) stating what the jobs on buyers over time return."""

from __future__ import annotations

from petmart.plans.reports_sql import amount_sql, total_sql
from petmart.plans.staging_sql import STAGED_CTE

CUSTOMER_RETENTION_SQL = f"""WITH {STAGED_CTE},
sales AS (
    SELECT sale_customer_id AS buyer, CAST(date_trunc('month', sale_date) AS DATE) AS month, {amount_sql('sale_total_price')} AS amount
    FROM staged WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL
),
buyers AS (SELECT buyer, min(month) AS first_month FROM sales GROUP BY buyer),
sizes AS (SELECT first_month, count(*) AS new_buyers FROM buyers GROUP BY first_month)
SELECT first_month, CAST(date_diff('month', first_month, month) AS INTEGER) AS months_since, new_buyers,
       count(DISTINCT buyer) AS active_buyers, count(*) AS orders_count, {total_sql('sum(amount)')} AS total_spent
FROM sales JOIN buyers USING (buyer) JOIN sizes USING (first_month)
GROUP BY first_month, month, new_buyers"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {STAGED_CTE},
bought AS (
    SELECT DISTINCT sale_customer_id AS buyer, sale_product_id AS product FROM staged
    WHERE sale_customer_id IS NOT NULL AND sale_product_id IS NOT NULL
),
sizes AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
shared AS (
    SELECT a.product AS a, b.product AS b, count(*) AS n FROM bought a JOIN bought b ON a.buyer = b.buyer AND a.product != b.product
    GROUP BY ALL HAVING count(*) > 1
),
pairs AS (
    SELECT a, b, s.n AS shared_buyers, s.n / (x.n + y.n - s.n) AS similarity
    FROM shared s JOIN sizes x ON x.product = a JOIN sizes y ON y.product = b
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) AS r FROM pairs)
SELECT a AS sale_product_id, CAST(r AS INTEGER) AS position, b AS other_product_id, shared_buyers, similarity FROM ranked WHERE r <= 10"""
