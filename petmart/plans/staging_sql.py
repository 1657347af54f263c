"""Reference SQL (DuckDB dialect) stating what the staging jobs return.

The queries read the tables ``raw_sales`` and ``raw_layout`` and restate the
conversion rules independently of the Spark code, so tests can compare the two.
"""

from __future__ import annotations

RAW_COLUMNS = [
    "id", "customer_first_name", "customer_last_name", "customer_age", "customer_email",
    "customer_country", "customer_postal_code", "customer_pet_type", "customer_pet_name",
    "customer_pet_breed", "seller_first_name", "seller_last_name", "seller_email",
    "seller_country", "seller_postal_code", "product_name", "product_category", "product_price",
    "product_quantity", "sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
    "sale_quantity", "sale_total_price", "store_name", "store_location", "store_city",
    "store_state", "store_country", "store_phone", "store_email", "pet_category",
    "product_weight", "product_color", "product_size", "product_brand", "product_material",
    "product_description", "product_rating", "product_reviews", "product_release_date",
    "product_expiry_date", "supplier_name", "supplier_contact", "supplier_email",
    "supplier_phone", "supplier_address", "supplier_city", "supplier_country",
]

# Staged type of each converted column; all other columns stay text.
STAGED_TYPES = {
    "customer_age": "int", "product_price": "double", "product_quantity": "int",
    "sale_date": "date", "sale_customer_id": "int", "sale_seller_id": "int",
    "sale_product_id": "int", "sale_quantity": "int", "sale_total_price": "double",
    "product_weight": "double", "product_rating": "double", "product_reviews": "int",
    "product_release_date": "date", "product_expiry_date": "date",
}


def int_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)\\s*') "
        f"THEN TRY_CAST(regexp_extract({c}, '^\\s*([+-]?)', 1) || '0' || "
        f"regexp_extract({c}, '^\\s*[+-]?(\\d*)', 1) AS INTEGER) END"
    )


def double_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\s*([+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?"
        f"|[+-]?(?i:inf|infinity)|(?i:nan)|[+-]NaN)\\s*') THEN TRY_CAST(regexp_replace({c}, '[+-]NaN', 'NaN') AS DOUBLE) END"
    )


def date_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
        f"THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
    )


def staged_sql(c: str) -> str:
    t = STAGED_TYPES.get(c, "string")
    if t == "int":
        return int_sql(c)
    if t == "double":
        return double_sql(c)
    if t == "date":
        return date_sql(c)
    return c


STAGED_COLUMNS_SQL = ",\n    ".join(f"{staged_sql(c)} AS {c}" for c in RAW_COLUMNS)

# The typed rows of raw_sales with source_id and the reading position rn.
STAGED_CTE = f"""staged AS (
  SELECT
    {STAGED_COLUMNS_SQL},
    {int_sql('id')} AS source_id,
    rn
  FROM (SELECT *, row_number() OVER () AS rn FROM raw_sales)
)"""

STAGE_TYPED_SALES_SQL = f"""WITH {STAGED_CTE}
SELECT {', '.join(RAW_COLUMNS)}, source_id FROM staged"""

_CONVERTED = [("id", "int")] + [(c, STAGED_TYPES[c]) for c in RAW_COLUMNS if c in STAGED_TYPES]

TYPED_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS staged_type, CAST(count({c}) AS BIGINT) AS filled, "
    f"CAST(count({({'int': int_sql, 'double': double_sql, 'date': date_sql}[t])(c)}) AS BIGINT) AS parsed, "
    f"CAST(count({c}) - count({({'int': int_sql, 'double': double_sql, 'date': date_sql}[t])(c)}) AS BIGINT) AS failed "
    f"FROM raw_sales"
    for c, t in _CONVERTED
)

UNPARSEABLE_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, CAST(count(*) AS BIGINT) AS rows FROM raw_sales "
    f"WHERE {c} IS NOT NULL AND ({({'int': int_sql, 'double': double_sql, 'date': date_sql}[t])(c)}) IS NULL "
    f"GROUP BY {c}"
    for c, t in _CONVERTED
)

_ALL = ", ".join(RAW_COLUMNS)
REPEATED_SOURCE_IDS_SQL = f"""WITH ids AS (SELECT *, {int_sql('id')} AS source_id FROM raw_sales)
SELECT source_id, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM ids i2 WHERE i2.source_id = ids.source_id)) AS BIGINT) AS distinct_rows
FROM ids WHERE source_id IS NOT NULL GROUP BY source_id HAVING count(*) > 1"""

RAW_ROW_IDS_SQL = """SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_ids,
       CAST(0 AS BIGINT) AS null_ids FROM raw_sales"""
