"""Reference SQL (DuckDB dialect) stating what the star-schema jobs return."""

from __future__ import annotations

from petmart.plans.staging_sql import STAGED_CTE

# Attributes of each entity dimension, in key order.
DIMENSION_ATTRIBUTES = {
    "customers": ["customer_first_name", "customer_last_name", "customer_age", "customer_email",
                  "customer_country", "customer_postal_code", "customer_pet_type",
                  "customer_pet_name", "customer_pet_breed"],
    "sellers": ["seller_first_name", "seller_last_name", "seller_email", "seller_country",
                "seller_postal_code"],
    "products": ["product_name", "product_category", "product_price", "product_quantity",
                 "pet_category", "product_weight", "product_color", "product_size",
                 "product_brand", "product_material", "product_description", "product_rating",
                 "product_reviews", "product_release_date", "product_expiry_date"],
    "stores": ["store_name", "store_location", "store_city", "store_state", "store_country",
               "store_phone", "store_email"],
    "suppliers": ["supplier_name", "supplier_contact", "supplier_email", "supplier_phone",
                  "supplier_address", "supplier_city", "supplier_country"],
}
KEYS = {"customers": "customer_key", "sellers": "seller_key", "products": "product_key",
        "stores": "store_key", "suppliers": "supplier_key"}


def dimension_cte(name: str) -> str:
    attrs = DIMENSION_ATTRIBUTES[name]
    order = ", ".join(f"{a} ASC NULLS LAST" for a in attrs)
    cols = ", ".join(attrs)
    return (
        f"dim_{name} AS (SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS {KEYS[name]}, "
        f"{cols} FROM (SELECT DISTINCT {cols} FROM staged))"
    )


DIM_DATES_CTE = """dim_dates AS (
  SELECT CAST(year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS INTEGER) AS date_key,
         sale_date,
         CAST(year(sale_date) AS INTEGER) AS year,
         CAST(quarter(sale_date) AS INTEGER) AS quarter,
         CAST(month(sale_date) AS INTEGER) AS month,
         CAST(day(sale_date) AS INTEGER) AS day,
         strftime(sale_date, '%a') AS day_of_week
  FROM (SELECT DISTINCT sale_date FROM staged)
)"""


def _join(name: str) -> str:
    cond = " AND ".join(f"s.{a} IS NOT DISTINCT FROM d_{name}.{a}" for a in DIMENSION_ATTRIBUTES[name])
    return f"LEFT JOIN dim_{name} d_{name} ON {cond}"


FACT_CTE = f"""fact_sales AS (
  SELECT CAST(s.rn AS INTEGER) AS sale_key, s.source_id,
         d_customers.customer_key, d_sellers.seller_key, d_products.product_key,
         d_stores.store_key, d_suppliers.supplier_key,
         CAST(year(s.sale_date) * 10000 + month(s.sale_date) * 100 + day(s.sale_date) AS INTEGER) AS date_key,
         s.sale_customer_id, s.sale_seller_id, s.sale_product_id, s.sale_quantity, s.sale_total_price
  FROM staged s
  {_join('customers')}
  {_join('sellers')}
  {_join('products')}
  {_join('stores')}
  {_join('suppliers')}
)"""

STAR_CTES = ",\n".join(
    [STAGED_CTE] + [dimension_cte(n) for n in DIMENSION_ATTRIBUTES] + [DIM_DATES_CTE, FACT_CTE]
)


def _dim_sql(name: str) -> str:
    return f"WITH {STAGED_CTE},\n{dimension_cte(name)}\nSELECT * FROM dim_{name}"


DIM_CUSTOMERS_SQL = _dim_sql("customers")
DIM_SELLERS_SQL = _dim_sql("sellers")
DIM_PRODUCTS_SQL = _dim_sql("products")
DIM_STORES_SQL = _dim_sql("stores")
DIM_SUPPLIERS_SQL = _dim_sql("suppliers")
DIM_DATES_SQL = f"WITH {STAGED_CTE},\n{DIM_DATES_CTE}\nSELECT * FROM dim_dates"

FACT_SALES_SQL = f"WITH {STAR_CTES}\nSELECT * FROM fact_sales"

_FACT_OTHER = ["source_id", "customer_key", "seller_key", "product_key", "store_key",
               "supplier_key", "date_key", "sale_customer_id", "sale_seller_id",
               "sale_product_id", "sale_quantity", "sale_total_price"]
FACT_SALES_STABLE_KEYS_SQL = (
    f"WITH {STAR_CTES}\nSELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in _FACT_OTHER)
    + ") AS INTEGER) AS sale_key, "
    + ", ".join(_FACT_OTHER)
    + " FROM fact_sales"
)


def _audit_part(name: str, key: str) -> str:
    return (
        f"SELECT 'dim_{name}' AS table_name, CAST((SELECT count(*) FROM dim_{name}) AS BIGINT) AS rows, "
        f"CAST((SELECT count(*) FROM fact_sales f WHERE f.{key} IN (SELECT {key} FROM dim_{name})) AS BIGINT) AS facts_matched, "
        f"CAST((SELECT count(*) FROM fact_sales f WHERE f.{key} IS NULL OR f.{key} NOT IN "
        f"(SELECT {key} FROM dim_{name} WHERE {key} IS NOT NULL)) AS BIGINT) AS facts_unmatched"
    )


STAR_INTEGRITY_AUDIT_SQL = (
    f"WITH {STAR_CTES}\n"
    + "\nUNION ALL\n".join(
        [_audit_part(n, k) for n, k in KEYS.items()] + [_audit_part("dates", "date_key")]
    )
    + "\nUNION ALL\nSELECT 'fact_sales', CAST(count(*) AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM fact_sales"
)

SALES_WIDE_VIEW_SQL = (
    f"WITH {STAR_CTES}\nSELECT f.sale_key, f.source_id, "
    + ", ".join(a for n in DIMENSION_ATTRIBUTES for a in DIMENSION_ATTRIBUTES[n])
    + ", dd.sale_date, dd.year, dd.quarter, dd.month, dd.day, dd.day_of_week, "
    + "f.sale_customer_id, f.sale_seller_id, f.sale_product_id, f.sale_quantity, f.sale_total_price "
    + "FROM fact_sales f "
    + " ".join(f"LEFT JOIN dim_{n} USING ({k})" for n, k in KEYS.items())
    + " LEFT JOIN dim_dates dd ON f.date_key = dd.date_key"
)

MEMBER_VERSIONS_SQL = f"""WITH {STAR_CTES},
pairs AS (
  SELECT 'customers' AS dimension, sale_customer_id AS source_id, customer_key AS key FROM fact_sales
  UNION ALL SELECT 'sellers', sale_seller_id, seller_key FROM fact_sales
  UNION ALL SELECT 'products', sale_product_id, product_key FROM fact_sales
)
SELECT dimension, source_id, CAST(count(DISTINCT key) AS BIGINT) AS members, CAST(count(*) AS BIGINT) AS facts
FROM pairs WHERE source_id IS NOT NULL GROUP BY dimension, source_id"""
