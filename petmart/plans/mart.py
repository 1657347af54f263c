"""The whole mart: landing-zone drops to raw table, raw table to star, star to reports.

Each stage writes to a ``TableStore`` and the next stage reads what was
committed, so a stage starts only after the previous one succeeded and a rerun
replaces tables instead of appending.  The seven star tables are committed
together, so the fact's keys always refer to the dimensions of the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petmart.layout import RawLayout
from petmart.plans.ingest import ingest_drops, write_raw_table
from petmart.plans.publish import publish_all
from petmart.plans.reports import REPORTS, reports_of
from petmart.plans.star import Star
from petmart.runtime import scratch_path, temporary_copies
from petmart.sources.inputs import read_input, read_layout
from petmart.sources.tables import TableStore

STAR_TABLES = (
    "dim_customers",
    "dim_sellers",
    "dim_products",
    "dim_stores",
    "dim_suppliers",
    "dim_dates",
    "fact_sales",
)


def write_star(store: TableStore, raw: DataFrame, layout: RawLayout) -> dict[str, int]:
    """Build the star from one stored snapshot of ``raw`` and commit its seven tables together.

    The fact must hold exactly one row per raw row; the commit is refused otherwise.
    """
    with temporary_copies(raw.sparkSession):
        star = Star(raw, layout, snapshot=True)
        tables = dict(star.dimensions())
        tables["fact_sales"] = star.fact()
        expected = {"fact_sales": star.staged.count()}
        return store.write({t: tables[t] for t in STAR_TABLES}, expected=expected)


def stored_reports(store: TableStore) -> dict[str, DataFrame]:
    """The six reports over the star committed in ``store``."""
    dims = {t: store.read(t) for t in STAR_TABLES if t != "fact_sales"}
    return reports_of(store.read("fact_sales"), dims)


def refresh(store: TableStore, files: DataFrame, layout: RawLayout) -> DataFrame:
    """Run ingest, star build and report publishing into ``store``; (table_name, rows) read back."""
    ingested = ingest_drops(files, layout)
    write_raw_table(store, ingested, with_drop_id=False)
    write_star(store, store.read("raw_sales"), layout)
    publish_all(store, stored_reports(store))
    return store.current_counts(("raw_sales",) + STAR_TABLES + REPORTS)


# Jobs over the tables of a folder.


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven star tables of the raw sales in ``folder``; (table_name, rows) read back."""
    store = TableStore(spark, scratch_path(spark, "star"))
    write_star(store, read_input(spark, folder, "raw_sales"), read_layout(spark, folder))
    return store.current_counts(STAR_TABLES)


def refresh_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole chain from the landing zone in ``folder``; 14 (table_name, rows) rows."""
    store = TableStore(spark, scratch_path(spark, "mart"))
    return refresh(store, read_input(spark, folder, "extract_files"), read_layout(spark, folder))
