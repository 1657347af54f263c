"""The star schema: entity dimensions, the date dimension and the sales fact.

A member of an entity dimension is a whole distinct attribute tuple of the
staged rows (NULL equal to NULL, NaN equal to NaN, text compared exactly).  Its
key numbers the members 1..N in attribute order, each ascending with NULLs
last, so one new tuple renumbers all later members and the fact must be rebuilt
with its dimensions.  The fact keeps one row per raw row and swaps attributes
for keys; ``sale_key`` follows the order of the raw table's files and rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.functions.calendar import date_key, date_parts, day_of_week
from petmart.functions.parsing import parse_date
from petmart.layout import Dimension, RawLayout
from petmart.operators.keys import add_dense_key, number_stored_rows
from petmart.operators.lookup import tuple_digest
from petmart.plans.staging import stage_typed
from petmart.runtime import materialize, run_together
from petmart.sources.inputs import read_input, read_layout

ROW_ID = "raw_row_id"


def build_dimension(staged: DataFrame, spec: Dimension, key_type: str = "int") -> DataFrame:
    """Distinct attribute tuples numbered by their attributes (dense, 1..N)."""
    attrs = list(spec.attributes)
    members = staged.select(*attrs).distinct()
    keyed = add_dense_key(members, spec.key, attrs, key_type=key_type, label=spec.table)
    return keyed.select(spec.key, *attrs)


def build_date_dimension(staged: DataFrame, date_column: str = "sale_date") -> DataFrame:
    """Calendar attributes of every distinct staged date; a NULL date gives an all-NULL row."""
    dates = staged.select(F.col(date_column).alias("sale_date")).distinct()
    return dates.select(
        date_key("sale_date").alias("date_key"),
        "sale_date",
        *date_parts("sale_date"),
        day_of_week("sale_date").alias("day_of_week"),
    )


def fact_measure_columns(layout: RawLayout) -> list[str]:
    """Raw columns carried into the fact as they are staged: ids of source entities and measures."""
    in_dims = {c for cols in layout.dim_columns.values() for c in cols}
    return [c for c in layout.columns if c not in in_dims and c != "id"]


class Star:
    """Builds the star of one staged snapshot; dimensions are built once and reused.

    With ``snapshot=True`` the staged rows (with their row ids) are stored once
    in the shared work folder, so every table of the star comes from the same
    reading of the input.  Otherwise each table reads and converts only the
    raw columns it needs.  ``key_type="long"`` allows more than 2**31 sales or members.
    """

    def __init__(self, raw: DataFrame, layout: RawLayout, *, snapshot: bool = False, key_type: str = "int"):
        self.layout, self.key_type = layout, key_type
        staged = stage_typed(number_stored_rows(raw, ROW_ID), layout, keep=[ROW_ID])
        self.staged = materialize(staged, "staged_sales") if snapshot else staged
        self._dims: dict[str, DataFrame] = {}

    def spec(self, name: str) -> Dimension:
        return self.layout.dimension(name)

    def dimension(self, name: str) -> DataFrame:
        if name not in self._dims:
            self._dims[name] = build_dimension(self.staged, self.spec(name), self.key_type)
        return self._dims[name]

    def build(self, names) -> None:
        """Build the named dimensions that are not built yet, at the same time."""
        todo = [n for n in names if n not in self._dims]
        built = run_together({n: (lambda n=n: build_dimension(self.staged, self.spec(n), self.key_type)) for n in todo})
        self._dims.update(built)

    @cached_property
    def dim_dates(self) -> DataFrame:
        return build_date_dimension(self.staged, self.layout.date_column)

    def dimensions(self) -> dict[str, DataFrame]:
        """All seven star tables but the fact, by table name."""
        self.build(_entity_names(self.layout))
        out = {self.spec(n).table: self.dimension(n) for n in _entity_names(self.layout)}
        out["dim_dates"] = self.dim_dates
        return out

    def fact(self, dims=None, *, sale_key: bool = True, keep_row_id: bool = False) -> DataFrame:
        """The sales fact.  ``dims`` limits the key lookups to the dimensions a caller needs."""
        names = _entity_names(self.layout) if dims is None else list(dims)
        self.build(names)
        digests = {n: tuple_digest(self.layout.types_of(n)) for n in names}
        facts = self.staged.select(
            ROW_ID,
            "source_id",
            date_key(self.layout.date_column).alias("date_key"),
            *fact_measure_columns(self.layout),
            *[digest.alias(f"__{n}") for n, digest in digests.items()],
        )
        for name, digest in digests.items():
            members = self.dimension(name).select(self.spec(name).key, digest.alias(f"__{name}"))
            facts = facts.join(members, f"__{name}", "left").drop(f"__{name}")
        if sale_key:
            facts = facts.withColumn("sale_key", F.col(ROW_ID).cast(self.key_type))
        cols = (["sale_key"] if sale_key else []) + ["source_id"]
        cols += [self.spec(n).key for n in names] + ["date_key"]
        cols += fact_measure_columns(self.layout)
        if keep_row_id:
            cols.append(ROW_ID)
        return facts.select(*cols)


def _entity_names(layout: RawLayout) -> list[str]:
    return [d.name for d in layout.dimensions]


def load_star(spark: SparkSession, folder: str, *, snapshot: bool = False) -> Star:
    """The star of the raw sales table stored in ``folder``."""
    return Star(read_input(spark, folder, "raw_sales"), read_layout(spark, folder), snapshot=snapshot)


def stable_fact(star: Star) -> DataFrame:
    """The fact numbered by its own columns instead of reading order.

    Rows are numbered by (source_id, the six keys, the source ids and measures),
    each ascending with NULLs last; only identical rows tie, and the row id is
    used merely to spread such ties over partitions.
    """
    facts = star.fact(sale_key=False, keep_row_id=True)
    order = [c for c in facts.columns if c != ROW_ID]
    keyed = add_dense_key(facts, "sale_key", order, tiebreak=[ROW_ID], key_type=star.key_type, label="fact_stable")
    return keyed.select("sale_key", *order)


def integrity_audit(star: Star, fact: DataFrame) -> DataFrame:
    """Members of each dimension and how many facts each dimension key resolves."""
    tables = star.dimensions()
    keys = {star.spec(n).table: star.spec(n).key for n in _entity_names(star.layout)}
    keys["dim_dates"] = "date_key"
    pairs = F.array(
        *[F.struct(F.lit(t).alias("table_name"), F.col(k).alias("key")) for t, k in keys.items()]
    )
    fact_keys = (
        fact.select(F.inline(pairs))
        .groupBy("table_name", "key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    dim_keys = None
    for t, k in keys.items():
        part = tables[t].select(F.lit(t).alias("table_name"), F.col(k).alias("key"))
        dim_keys = part if dim_keys is None else dim_keys.unionByName(part)
    members = dim_keys.groupBy("table_name").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    found = dim_keys.where(F.col("key").isNotNull()).withColumn("found", F.lit(1))
    per_table = (
        fact_keys.join(found, ["table_name", "key"], "left")
        .groupBy("table_name")
        .agg(
            F.sum(F.when(F.col("found").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("facts_matched"),
            F.sum(F.when(F.col("found").isNull(), F.col("n")).otherwise(0)).cast("long").alias("facts_unmatched"),
        )
    )
    per_table = materialize(per_table, "audit")  # one row per dimension
    audit = members.join(per_table, "table_name", "left").select(
        "table_name",
        "rows",
        F.coalesce("facts_matched", F.lit(0)).cast("long").alias("facts_matched"),
        F.coalesce("facts_unmatched", F.lit(0)).cast("long").alias("facts_unmatched"),
    )
    # Every fact has one date key, found or not.
    fact_row = per_table.where("table_name = 'dim_dates'").agg(
        F.lit("fact_sales").alias("table_name"),
        F.coalesce(F.sum(F.col("facts_matched") + F.col("facts_unmatched")), F.lit(0)).cast("long").alias("rows"),
        F.lit(None).cast("long").alias("facts_matched"),
        F.lit(None).cast("long").alias("facts_unmatched"),
    )
    return audit.unionByName(fact_row)


def wide_view(star: Star) -> DataFrame:
    """Each sale with all attributes of the members it refers to, as one flat row.

    A member's attributes are the staged values of its sales, so no table is joined.
    """
    layout = star.layout
    date = F.col(layout.date_column)
    cols = [F.col(ROW_ID).cast(star.key_type).alias("sale_key"), F.col("source_id")]
    for name in _entity_names(layout):
        cols += [F.col(c) for c in star.spec(name).attributes]
    cols += [date.alias("sale_date"), *date_parts(date), day_of_week(date).alias("day_of_week")]
    return star.staged.select(*cols, *fact_measure_columns(layout))


# Jobs over the tables of a folder.


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers dimension of the raw sales in ``folder``."""
    return load_star(spark, folder).dimension("customers")


def dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers dimension of the raw sales in ``folder``."""
    return load_star(spark, folder).dimension("sellers")


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products dimension of the raw sales in ``folder``."""
    return load_star(spark, folder).dimension("products")


def dim_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Stores dimension of the raw sales in ``folder``."""
    return load_star(spark, folder).dimension("stores")


def dim_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers dimension of the raw sales in ``folder``."""
    return load_star(spark, folder).dimension("suppliers")


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension of the raw sales in ``folder`` (needs only the sale date column)."""
    raw = read_input(spark, folder, "raw_sales")
    return build_date_dimension(raw.select(parse_date("sale_date").alias("sale_date")))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact of the raw sales in ``folder``, numbered in reading order.

    The stored input does not change while the job runs and its scan is
    deterministic, so dimensions and fact may each read it.
    """
    return load_star(spark, folder).fact()


def fact_sales_stable_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact numbered by its own columns, independent of reading order."""
    return stable_fact(load_star(spark, folder))


def star_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Member counts and resolved facts per dimension of the star."""
    star = load_star(spark, folder)
    return integrity_audit(star, star.fact(sale_key=False))


def sales_wide_view(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per sale with all member attributes."""
    return wide_view(load_star(spark, folder))


def versions_from_staged(staged: DataFrame, layout: RawLayout) -> DataFrame:
    """Members per source id, counted as distinct attribute tuples (one per member)."""
    out = None
    for name, id_col in (("customers", "sale_customer_id"), ("sellers", "sale_seller_id"), ("products", "sale_product_id")):
        member = tuple_digest(layout.types_of(name)).alias("member")
        per_member = (
            staged.where(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("source_id"), member)
            .agg(F.count(F.lit(1)).alias("n"))
        )
        part = per_member.groupBy("source_id").agg(
            F.count(F.lit(1)).cast("long").alias("members"),
            F.sum("n").cast("long").alias("facts"),
        ).select(F.lit(name).alias("dimension"), "source_id", "members", "facts")
        out = part if out is None else out.unionByName(part)
    return out


def member_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Members per source customer, seller and product id."""
    star = load_star(spark, folder)
    return versions_from_staged(star.staged, star.layout)
