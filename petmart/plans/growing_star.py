"""A star that grows with each delivery, and reports that are kept current with it.

``add_drops`` adds the drops that are not yet in the star.  A member keeps its key for good: a
new attribute tuple gets the next number after the highest one, so earlier facts stay right.
Sales already in the star are never read again.  Each dimension stores its members' digests
beside their keys; new sales find their members by these.

The reports come from stored partial sums per member and day.  A run adds the sums of its own
sales to them and derives the six reports from the result.

New members, new sales, sums, reports and the list of drops they came from are committed
together.  A run that stops halfway therefore leaves the star as it was, and the next one adds
the same drops with the same keys.  One run may add any number of drops; members and sales
are numbered as if each drop had been added alone, in order of landing.  Only one run may
write to a store at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.functions.calendar import date_key
from petmart.layout import Dimension, RawLayout
from petmart.operators.aggregate import merge_partial_sales, merged_measures, partial_sales
from petmart.operators.keys import INT_MAX, add_dense_key
from petmart.operators.lookup import tuple_digest
from petmart.plans import reports
from petmart.plans.staging import stage_typed
from petmart.plans.star import build_date_dimension, fact_measure_columns
from petmart.runtime import materialize, run_together, scratch_path, temporary_copies
from petmart.sources.inputs import read_input, read_layout
from petmart.sources.landing import check_headers, file_headers, records_by_name, split_files
from petmart.sources.tables import TableStore

DROPS = "star_drops"  # the drops in the star, in the order they were added
SUMS = {
    "sums_by_product": ["product_key"],
    "sums_by_customer": ["customer_key"],
    "sums_by_store": ["store_key"],
    "sums_by_supplier": ["supplier_key", "product_key"],
    "sums_by_day": ["date_key"],
}


def _waiting_drops(store: TableStore, files: DataFrame, layout: RawLayout) -> DataFrame:
    """(drop_id, drop_no) of accepted drops that are not in the star yet, numbered by landing."""
    landed = files.groupBy("drop_id").agg(F.max("landed_at").alias("landed_at"))
    verdicts = check_headers(file_headers(files), layout.columns)
    accepted = verdicts.groupBy("drop_id").agg(F.bool_and("accepted").alias("fine")).where("fine")
    drops = landed.join(accepted.select("drop_id"), "drop_id", "left_semi")
    if (added := store.read_all(DROPS)) is not None:
        drops = drops.join(added.select("drop_id"), "drop_id", "left_anti")
    return add_dense_key(drops, "drop_no", ["landed_at", "drop_id"], key_type="long", label="waiting-drops")


def _number_on(df: DataFrame, name: str, order: list[str], before: int, key_type: str, label: str) -> DataFrame:
    """Number the rows by ``order``, continuing after ``before`` rows."""
    numbered = add_dense_key(df, name, order, key_type="long", label=label)
    if key_type == "int" and before + numbered.count() > INT_MAX:
        raise OverflowError(f"{label}: keys no longer fit int; use key_type='long'")
    return numbered.withColumn(name, (F.col(name) + before).cast(key_type))


def _new_members(store: TableStore, staged: DataFrame, layout: RawLayout, spec: Dimension, key_type: str) -> DataFrame:
    """Members met for the first time, numbered by drop and then by attributes, with their digest."""
    attributes = list(spec.attributes)
    members = staged.groupBy(*attributes).agg(F.min("drop_no").alias("drop_no"))
    members = members.withColumn("digest", tuple_digest(layout.types_of(spec.name)))
    if (known := store.read_all(spec.table)) is not None:
        members = members.join(known.select("digest"), "digest", "left_anti")
    keyed = _number_on(members, spec.key, ["drop_no", *attributes], store.rows_of_all(spec.table), key_type, spec.table)
    return keyed.select(spec.key, *attributes, "digest")


def _with(part: DataFrame, earlier: DataFrame | None) -> DataFrame:
    return part if earlier is None else earlier.unionByName(part)


def _updated_reports(sums: dict[str, DataFrame], dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six reports from sums per member and day."""
    suppliers = sums["sums_by_supplier"].groupBy("supplier_key").agg(F.count("product_key").alias("products_count"), *merged_measures())
    products = sums["sums_by_product"].join(dims["dim_products"], "product_key")
    return {
        "report_product_sales": reports.top_products(products),
        "report_customer_sales": reports.top_customers(sums["sums_by_customer"].join(dims["dim_customers"], "customer_key")),
        "report_time_sales": reports.monthly_totals(sums["sums_by_day"], dims["dim_dates"]),
        "report_store_sales": reports.top_stores(sums["sums_by_store"].join(dims["dim_stores"], "store_key")),
        "report_supplier_sales": reports.top_suppliers(suppliers.join(dims["dim_suppliers"], "supplier_key")),
        "report_product_quality": reports.products_by_quality(products),
    }


def add_drops(store: TableStore, files: DataFrame, layout: RawLayout, key_type: str = "int") -> list[int]:
    """Add the drops of ``files`` that the star of ``store`` does not hold yet; returns their ids.

    ``files`` is a landing-zone table (drop_id, file_id, landed_at, body).  Drops with a rejected
    file are left out.
    """
    with temporary_copies(store.spark):
        drops = _waiting_drops(store, files, layout)
        added = [r["drop_id"] for r in drops.orderBy("drop_no").select("drop_id").collect()]
        if not added:
            return []
        place = ["drop_id", "drop_no", "file_id", "position"]
        rows = records_by_name(split_files(files.join(drops.select("drop_id", "drop_no"), "drop_id")), layout.columns, keep=place[:3], position="position")
        staged = materialize(stage_typed(rows, layout, keep=place), "new-sales")

        specs = {spec.table: spec for spec in layout.dimensions}
        new = run_together({t: (lambda spec=spec: materialize(_new_members(store, staged, layout, spec, key_type), spec.table)) for t, spec in specs.items()})
        dates = build_date_dimension(staged, layout.date_column)
        if (known := store.read_all("dim_dates")) is not None:
            dates = dates.join(known.select(F.col("date_key").alias("known")), F.col("date_key").eqNullSafe(F.col("known")), "left_anti")
        new["dim_dates"] = materialize(dates, "dim_dates")
        dims = {t: _with(part, store.read_all(t)) for t, part in new.items()}

        digests = {t: tuple_digest(layout.types_of(spec.name)) for t, spec in specs.items()}
        measures = fact_measure_columns(layout)
        facts = staged.select(*place, "source_id", date_key(layout.date_column).alias("date_key"), *measures, *[d.alias(t) for t, d in digests.items()])
        for table, spec in specs.items():
            facts = facts.join(dims[table].select(spec.key, F.col("digest").alias(table)), table)
        facts = _number_on(facts.drop(*specs), "sale_key", place[1:], store.rows_of_all("fact_sales"), key_type, "fact_sales")
        keys = [spec.key for spec in specs.values()]
        facts = facts.select("drop_id", "sale_key", "source_id", *keys, "date_key", *measures)

        current = store.current_counts(SUMS).count() > 0
        sums = {}
        for name, by in SUMS.items():
            own = partial_sales(facts, by)
            sums[name] = materialize(merge_partial_sales(store.read(name).unionByName(own), by) if current else own, name)
        tables = {**new, "fact_sales": facts, DROPS: drops.select("drop_id", "landed_at"), **sums, **_updated_reports(sums, dims)}
        store.write(tables, expected={"fact_sales": staged.count()})
        return added


def stored_star(store: TableStore) -> dict[str, DataFrame]:
    """The six dimensions and the fact of a store that ``add_drops`` fills."""
    names = ["dim_customers", "dim_sellers", "dim_products", "dim_stores", "dim_suppliers", "dim_dates", "fact_sales"]
    return {name: store.read_all(name).drop("digest") for name in names}


def report_figures(store: TableStore) -> DataFrame:
    """The figures of all six current reports in one table, one row per report row."""
    member = {
        "report_product_sales": ("product_key", "total_quantity_sold", "total_sales_amount"),
        "report_customer_sales": ("customer_key", "total_quantity", "total_spent"),
        "report_time_sales": (None, "total_quantity", "total_sales_amount"),
        "report_store_sales": ("store_key", "total_quantity", "total_sales_amount"),
        "report_supplier_sales": ("supplier_key", "total_quantity", "total_sales_amount"),
        "report_product_quality": ("product_key", "total_quantity_sold", "total_sales_amount"),
    }
    out = None
    for name, (key, quantity, amount) in member.items():
        report = store.read(name)

        def own(column: str | None, kind: str, report: DataFrame = report) -> Column:
            return (F.col(column) if column in report.columns else F.lit(None)).cast(kind)

        rows = report.select(
            F.lit(name).alias("report_name"),
            own(key, "int").alias("member_key"),
            own("year", "int").alias("year"),
            own("month", "int").alias("month"),
            own("products_count", "long").alias("products_count"),
            "orders_count",
            F.col(quantity).alias("total_quantity"),
            F.col(amount).alias("total_amount"),
        )
        out = rows if out is None else out.union(rows)
    return out


# Jobs over the tables of a folder.


def _filled_store(spark: SparkSession, folder: str) -> TableStore:
    store = TableStore(spark, scratch_path(spark, "growing-star"))
    add_drops(store, read_input(spark, folder, "extract_files"), read_layout(spark, folder))
    return store


def update_star(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of a star to which every delivered drop was added, with each sale's drop."""
    return stored_star(_filled_store(spark, folder))["fact_sales"]


def update_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The figures of the six reports kept current while drops were added."""
    return report_figures(_filled_store(spark, folder))
