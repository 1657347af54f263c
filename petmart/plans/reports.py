"""The six sales reports over the star, and checks of them.

Every report starts from the fact, so members without sales never appear.
Facts are first aggregated by dimension key (partial sums per task, merged after
one shuffle of small rows); only then are the few resulting rows joined to their
members.  Amount sums and means are exact on decimal values and rounded half
away from zero to two places; a mean skips NULL amounts, so it need not equal
total / orders.  Top-k reports break ties by key, ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.functions.calendar import date_key
from petmart.functions.measures import exact_amount, full_name, round_half_up
from petmart.layout import Dimension, RawLayout
from petmart.operators.aggregate import (
    attach_members,
    mean_amount,
    merge_partial_sales,
    merged_measures,
    orders_count,
    partial_sales,
    top_k,
    total_amount,
    total_quantity,
)
from petmart.operators.keys import add_dense_key
from petmart.operators.lookup import tuple_digest
from petmart.plans.staging import stage_typed
from petmart.plans.star import Star, build_date_dimension, load_star
from petmart.runtime import run_together
from petmart.sources.inputs import read_input, read_layout

REPORTS = (
    "report_product_sales",
    "report_customer_sales",
    "report_time_sales",
    "report_store_sales",
    "report_supplier_sales",
    "report_product_quality",
)


def _in_order(df: DataFrame, *order) -> DataFrame:
    """Order a result of at most k rows on one task (k is fixed and small)."""
    return df.coalesce(1).sortWithinPartitions(*order)


def _top_members(facts, dim, key, k, names: dict, measures: dict, rank_by: str) -> DataFrame:
    partial = partial_sales(facts, [key])
    scored = partial.select(key, *[c.alias(n) for n, c in measures.items()])
    top = top_k(scored, rank_by, key, k)
    joined = attach_members(top, dim, key, list(names.values()))
    out = joined.select(
        F.col(key).cast("int").alias(key),
        *[F.col(src).alias(n) for n, src in names.items() if isinstance(src, str)],
        *list(measures),
    )
    return _in_order(out, F.col(rank_by).desc_nulls_last(), F.col(key).asc_nulls_last())


def _own_mean(column: str):
    """A member's value as the rounded mean over its sales; NaN counts as missing, infinity stays."""
    x = F.col(column).cast("double")
    return F.when(~F.isnan(x), F.coalesce(round_half_up(exact_amount(x)), x))


def product_sales(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top k products by revenue with orders, units and mean sale amount."""
    return _top_members(
        fact,
        products,
        "product_key",
        k,
        {"product_name": "product_name", "product_category": "product_category", "product_brand": "product_brand"},
        {
            "orders_count": orders_count(),
            "total_quantity_sold": total_quantity(),
            "total_sales_amount": total_amount(),
            "avg_sale_amount": mean_amount(),
        },
        "total_sales_amount",
    )


def customer_sales(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Top k customers by spend with full name, e-mail, country, orders, units and mean check."""
    named = customers.select(
        "customer_key",
        full_name("customer_first_name", "customer_last_name").alias("customer_name"),
        "customer_email",
        "customer_country",
    )
    return _top_members(
        fact,
        named,
        "customer_key",
        k,
        {"customer_name": "customer_name", "customer_email": "customer_email", "customer_country": "customer_country"},
        {
            "orders_count": orders_count(),
            "total_quantity": total_quantity(),
            "total_spent": total_amount(),
            "avg_check": mean_amount(),
        },
        "total_spent",
    )


def store_sales(fact: DataFrame, stores: DataFrame, k: int = 5) -> DataFrame:
    """Top k stores by revenue with city, country, orders, units and mean check."""
    return _top_members(
        fact,
        stores,
        "store_key",
        k,
        {"store_name": "store_name", "store_city": "store_city", "store_country": "store_country"},
        {
            "orders_count": orders_count(),
            "total_quantity": total_quantity(),
            "total_sales_amount": total_amount(),
            "avg_check": mean_amount(),
        },
        "total_sales_amount",
    )


def supplier_sales(fact: DataFrame, suppliers: DataFrame, k: int = 5) -> DataFrame:
    """Top k suppliers by revenue with distinct products sold, orders and units.

    Facts are first combined per (supplier, product); the number of those rows
    per supplier is the exact distinct product count, and their partial sums
    merge into the supplier's totals, all in one two-step aggregation.
    """
    per_pair = partial_sales(fact, ["supplier_key", "product_key"])
    per_supplier = per_pair.groupBy("supplier_key").agg(
        F.count("product_key").cast("long").alias("products_count"),
        *merged_measures(),
    )
    scored = per_supplier.select(
        "supplier_key",
        "products_count",
        orders_count().alias("orders_count"),
        total_quantity().alias("total_quantity"),
        total_amount().alias("total_sales_amount"),
    )
    top = top_k(scored, "total_sales_amount", "supplier_key", k)
    joined = attach_members(top, suppliers, "supplier_key", ["supplier_name", "supplier_city", "supplier_country"])
    out = joined.select(
        F.col("supplier_key").cast("int").alias("supplier_key"),
        "supplier_name",
        "supplier_city",
        "supplier_country",
        "products_count",
        "orders_count",
        "total_quantity",
        "total_sales_amount",
    )
    return _in_order(out, F.col("total_sales_amount").desc_nulls_last(), F.col("supplier_key").asc_nulls_last())


def time_sales(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales per calendar month that has sales, oldest first; undated sales form the first group."""
    return monthly_totals(partial_sales(fact, ["date_key"]), dates)


def monthly_totals(per_day: DataFrame, dates: DataFrame) -> DataFrame:
    """The monthly report from sales already summed by day."""
    calendar = dates.where(F.col("date_key").isNotNull()).select("date_key", "year", "quarter", "month")
    dated = per_day.join(calendar, "date_key", "left")
    per_month = merge_partial_sales(dated, ["year", "quarter", "month"])
    out = per_month.select(
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        F.col("month").cast("int").alias("month"),
        orders_count().alias("orders_count"),
        total_quantity().alias("total_quantity"),
        total_amount().alias("total_sales_amount"),
        mean_amount().alias("avg_check"),
    )
    return out.orderBy(
        F.col("year").asc_nulls_first(), F.col("quarter").asc_nulls_first(), F.col("month").asc_nulls_first()
    )


def product_quality(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Every sold product by rating, then review count, with its sales.

    Rating and review count are attributes of the member, so the mean over its
    facts is the member's own value; it is taken from the member once instead
    of being carried through every fact.
    """
    per_product = partial_sales(fact, ["product_key"])
    members = products.select(
        "product_key",
        "product_name",
        "product_category",
        "product_brand",
        _own_mean("product_rating").alias("avg_rating"),
        _own_mean("product_reviews").alias("avg_reviews"),
    )
    joined = per_product.join(members, "product_key", "left")
    out = joined.select(
        F.col("product_key").cast("int").alias("product_key"),
        "product_name",
        "product_category",
        "product_brand",
        "avg_rating",
        "avg_reviews",
        orders_count().alias("orders_count"),
        total_quantity().alias("total_quantity_sold"),
        total_amount().alias("total_sales_amount"),
    )
    return out.orderBy(
        F.col("avg_rating").desc_nulls_last(),
        F.col("avg_reviews").desc_nulls_last(),
        F.col("product_key").asc_nulls_last(),
    )


def reports_of(fact: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six reports of a fact and its dimension tables (keyed by table name)."""
    return {
        "report_product_sales": product_sales(fact, dims["dim_products"]),
        "report_customer_sales": customer_sales(fact, dims["dim_customers"]),
        "report_time_sales": time_sales(fact, dims["dim_dates"]),
        "report_store_sales": store_sales(fact, dims["dim_stores"]),
        "report_supplier_sales": supplier_sales(fact, dims["dim_suppliers"]),
        "report_product_quality": product_quality(fact, dims["dim_products"]),
    }


def all_reports(star: Star) -> dict[str, DataFrame]:
    """The six reports of one star, by report name."""
    return reports_of(star.fact(sale_key=False), star.dimensions())


def row_count_audit(reports: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per report, as a single table."""
    parts = [
        df.agg(F.lit(name).alias("report_name"), F.count(F.lit(1)).cast("long").alias("rows"))
        for name, df in reports.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(report: DataFrame, n: int = 5) -> DataFrame:
    """Any n rows of a report, for a quick look."""
    return report.limit(n)


# Reports straight from staged rows.
#
# A member's key is a one-to-one function of its attribute tuple, so grouping
# staged rows by the tuple gives the same groups as grouping facts by key.
# Aggregating first and numbering only the aggregated members (one row each)
# avoids joining every fact to a dimension that can be as large as the fact.


def member_totals(staged: DataFrame, spec: Dimension, extra=()) -> DataFrame:
    """Partial sales per member attribute tuple (plus ``extra`` grouping columns)."""
    return partial_sales(staged, list(spec.attributes) + list(extra))


def keyed_members(per_member: DataFrame, spec: Dimension) -> DataFrame:
    """Members with their measures and the dimension key they get in the star."""
    return add_dense_key(per_member, spec.key, list(spec.attributes), label=f"{spec.table}-sales")


def _top_from_members(keyed, key, k, names: dict, measures: dict, rank_by: str) -> DataFrame:
    scored = keyed.select(
        F.col(key).cast("int").alias(key),
        *[(F.col(src) if isinstance(src, str) else src).alias(n) for n, src in names.items()],
        *[c.alias(n) for n, c in measures.items()],
    )
    top = top_k(scored, rank_by, key, k)
    return _in_order(top, F.col(rank_by).desc_nulls_last(), F.col(key).asc_nulls_last())


def product_member_sales(staged: DataFrame, layout: RawLayout) -> DataFrame:
    """Keyed product members with their sales."""
    spec = layout.dimension("products")
    return keyed_members(member_totals(staged, spec), spec)


def customer_member_sales(staged: DataFrame, layout: RawLayout) -> DataFrame:
    """Keyed customer members with their sales."""
    spec = layout.dimension("customers")
    return keyed_members(member_totals(staged, spec), spec)


def store_member_sales(staged: DataFrame, layout: RawLayout) -> DataFrame:
    """Keyed store members with their sales."""
    spec = layout.dimension("stores")
    return keyed_members(member_totals(staged, spec), spec)


def supplier_member_sales(staged: DataFrame, layout: RawLayout) -> DataFrame:
    """Keyed supplier members with their sales and distinct products sold.

    Rows are combined per (supplier tuple, product tuple) first; each such row
    is one distinct product of the supplier.
    """
    spec = layout.dimension("suppliers")
    pairs = member_totals(staged, spec, extra=[tuple_digest(layout.types_of("products")).alias("product")])
    per_supplier = pairs.groupBy(*spec.attributes).agg(
        F.count(F.lit(1)).cast("long").alias("products_count"),
        *merged_measures(),
    )
    return keyed_members(per_supplier, spec)


def top_products(members: DataFrame, k: int = 10) -> DataFrame:
    """Top k keyed product members by revenue."""
    return _top_from_members(
        members, "product_key", k,
        {"product_name": "product_name", "product_category": "product_category", "product_brand": "product_brand"},
        {
            "orders_count": orders_count(),
            "total_quantity_sold": total_quantity(),
            "total_sales_amount": total_amount(),
            "avg_sale_amount": mean_amount(),
        },
        "total_sales_amount",
    )


def top_customers(members: DataFrame, k: int = 10) -> DataFrame:
    """Top k keyed customer members by spend."""
    return _top_from_members(
        members, "customer_key", k,
        {
            "customer_name": full_name("customer_first_name", "customer_last_name"),
            "customer_email": "customer_email",
            "customer_country": "customer_country",
        },
        {
            "orders_count": orders_count(),
            "total_quantity": total_quantity(),
            "total_spent": total_amount(),
            "avg_check": mean_amount(),
        },
        "total_spent",
    )


def top_stores(members: DataFrame, k: int = 5) -> DataFrame:
    """Top k keyed store members by revenue."""
    return _top_from_members(
        members, "store_key", k,
        {"store_name": "store_name", "store_city": "store_city", "store_country": "store_country"},
        {
            "orders_count": orders_count(),
            "total_quantity": total_quantity(),
            "total_sales_amount": total_amount(),
            "avg_check": mean_amount(),
        },
        "total_sales_amount",
    )


def top_suppliers(members: DataFrame, k: int = 5) -> DataFrame:
    """Top k keyed supplier members by revenue."""
    return _top_from_members(
        members, "supplier_key", k,
        {"supplier_name": "supplier_name", "supplier_city": "supplier_city", "supplier_country": "supplier_country"},
        {
            "products_count": F.col("products_count"),
            "orders_count": orders_count(),
            "total_quantity": total_quantity(),
            "total_sales_amount": total_amount(),
        },
        "total_sales_amount",
    )


def products_by_quality(members: DataFrame) -> DataFrame:
    """Every keyed product member by rating, then review count, with its sales."""
    out = members.select(
        F.col("product_key").cast("int").alias("product_key"),
        "product_name",
        "product_category",
        "product_brand",
        _own_mean("product_rating").alias("avg_rating"),
        _own_mean("product_reviews").alias("avg_reviews"),
        orders_count().alias("orders_count"),
        total_quantity().alias("total_quantity_sold"),
        total_amount().alias("total_sales_amount"),
    )
    return out.orderBy(
        F.col("avg_rating").desc_nulls_last(),
        F.col("avg_reviews").desc_nulls_last(),
        F.col("product_key").asc_nulls_last(),
    )


def supplier_estimates_from_staged(staged: DataFrame, layout: RawLayout, sketch_bits: int = 14) -> DataFrame:
    """Per supplier: exact orders and a sketch estimate of distinct products, from staged rows.

    A supplier's sketch stays as small as its number of products and never exceeds
    ``2 ** sketch_bits`` bytes; 14 bits err by less than one percent as a rule.
    """
    spec = layout.dimension("suppliers")
    product = tuple_digest(layout.types_of("products"))
    per_supplier = staged.groupBy(*spec.attributes).agg(
        F.count(F.lit(1)).cast("long").alias("orders_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(product, F.lit(sketch_bits))).alias("est"),
    )
    keyed = keyed_members(per_supplier, spec)
    return keyed.select(
        F.col(spec.key).cast("int").alias(spec.key),
        "supplier_name",
        "orders_count",
        F.greatest(F.col("est"), F.lit(1)).cast("long").alias("products_estimate"),
    )


def reports_from_staged(staged: DataFrame, layout: RawLayout) -> dict[str, DataFrame]:
    """The six reports computed from staged rows, without building the fact.

    The four keyed member tables are built at the same time.
    """
    members = run_together({
        "products": lambda: product_member_sales(staged, layout),
        "customers": lambda: customer_member_sales(staged, layout),
        "stores": lambda: store_member_sales(staged, layout),
        "suppliers": lambda: supplier_member_sales(staged, layout),
    })
    dated = staged.withColumn("date_key", date_key(layout.date_column))
    return {
        "report_product_sales": top_products(members["products"]),
        "report_customer_sales": top_customers(members["customers"]),
        "report_time_sales": time_sales(dated, build_date_dimension(staged, layout.date_column)),
        "report_store_sales": top_stores(members["stores"]),
        "report_supplier_sales": top_suppliers(members["suppliers"]),
        "report_product_quality": products_by_quality(members["products"]),
    }


def _staged(spark: SparkSession, folder: str):
    layout = read_layout(spark, folder)
    return stage_typed(read_input(spark, folder, "raw_sales"), layout), layout


# Jobs over the tables of a folder.


def report_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 products by revenue."""
    return top_products(product_member_sales(*_staged(spark, folder)))


def report_customer_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 customers by spend."""
    return top_customers(customer_member_sales(*_staged(spark, folder)))


def report_time_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per month, undated sales first."""
    star = load_star(spark, folder)
    return time_sales(star.fact([], sale_key=False), star.dim_dates)


def report_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 stores by revenue."""
    return top_stores(store_member_sales(*_staged(spark, folder)))


def report_supplier_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 suppliers by revenue."""
    return top_suppliers(supplier_member_sales(*_staged(spark, folder)))


def report_product_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every sold product by rating and review count."""
    return products_by_quality(product_member_sales(*_staged(spark, folder)))


def report_row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the six reports."""
    return row_count_audit(reports_from_staged(*_staged(spark, folder)))


def report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """A few rows of the product sales report."""
    return preview(report_product_sales(spark, folder))


def approx_supplier_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products per supplier, with exact order counts."""
    return supplier_estimates_from_staged(*_staged(spark, folder))
