"""Publishing the six reports: verified tables, JSON rows, JSON-lines files, HTTP.

Each report is computed once and kept while it is counted and written.  A report
replaces its target only after the written copy is read back with the same row
count; a failing report leaves its old target current.  Targets carry the
declared column types, every column nullable, and NULL stays NULL.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from petmart.plans.reports import REPORTS, reports_from_staged
from petmart.plans.staging import stage_typed
from petmart.sources.inputs import read_input, read_layout
from petmart.runtime import run_together, scratch_path, temporary_copies
from petmart.sources.sinks import (
    FileTransport,
    json_rows,
    recreate_remote_table,
    send_requests,
    store_requests,
    write_json_lines,
)
from petmart.sources.tables import TableStore

log = logging.getLogger(__name__)

_TYPES = {"int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}


def _schema(columns: str) -> StructType:
    """A nullable schema from 'name type, name type, ...'."""
    pairs = [c.split() for c in columns.split(",")]
    return StructType([T.StructField(n, _TYPES[t], True) for n, t in pairs])


# Declared column types of the published reports.
REPORT_SCHEMAS = {
    name: _schema(ddl)
    for name, ddl in {
        "report_product_sales": "product_key int, product_name string, product_category string, "
        "product_brand string, orders_count long, total_quantity_sold long, "
        "total_sales_amount double, avg_sale_amount double",
        "report_customer_sales": "customer_key int, customer_name string, customer_email string, "
        "customer_country string, orders_count long, total_quantity long, total_spent double, "
        "avg_check double",
        "report_time_sales": "year int, quarter int, month int, orders_count long, "
        "total_quantity long, total_sales_amount double, avg_check double",
        "report_store_sales": "store_key int, store_name string, store_city string, "
        "store_country string, orders_count long, total_quantity long, "
        "total_sales_amount double, avg_check double",
        "report_supplier_sales": "supplier_key int, supplier_name string, supplier_city string, "
        "supplier_country string, products_count long, orders_count long, "
        "total_quantity long, total_sales_amount double",
        "report_product_quality": "product_key int, product_name string, product_category string, "
        "product_brand string, avg_rating double, avg_reviews double, orders_count long, "
        "total_quantity_sold long, total_sales_amount double",
    }.items()
}


def publish_report(store: TableStore, name: str, report: DataFrame) -> int:
    """Compute a report once, count it, write it and commit only a complete copy."""
    kept = report.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        computed = kept.count()
        written = store.write({name: kept}, expected={name: computed}, schemas=REPORT_SCHEMAS)
        return written[name]
    finally:
        kept.unpersist()


def publish_all(store: TableStore, reports: dict[str, DataFrame]) -> dict[str, int]:
    """Publish each report on its own; a failure is logged and the others go on."""
    def attempt(name: str, df: DataFrame):
        try:
            return publish_report(store, name, df)
        except Exception as exc:
            log.error("report %s not published: %s", name, exc)
            return exc

    results = run_together({n: (lambda n=n, df=df: attempt(n, df)) for n, df in reports.items()})
    failures = [(n, r) for n, r in results.items() if isinstance(r, Exception)]
    if failures:
        raise RuntimeError(f"reports not published: {[n for n, _ in failures]}") from failures[0][1]
    return dict(results)


def reports_as_json(reports: dict[str, DataFrame]) -> DataFrame:
    """Every report row as (report_name, json), NULL fields left out."""
    out = None
    for name, df in reports.items():
        part = json_rows(df).select(F.lit(name).alias("report_name"), "json")
        out = part if out is None else out.unionByName(part)
    return out


def export_json(spark: SparkSession, reports: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each report as JSON lines into ``<root>/<report>``; (report_name, rows, files)."""
    def export_one(name: str, df: DataFrame):
        path = f"{root.rstrip('/')}/{name}"
        write_json_lines(df, path)
        back = spark.read.text(path)
        return back.count(), back.select(F.input_file_name()).distinct().count()

    done = run_together({n: (lambda n=n, df=df: export_one(n, df)) for n, df in reports.items()})
    rows = [(n, done[n][0], done[n][1]) for n in reports]
    return spark.createDataFrame(rows, "report_name string, rows long, files long")


def send_reports_http(reports: dict[str, DataFrame], transport) -> None:
    """Recreate each report's remote table and bulk-insert its rows, slice by slice.

    A report is computed and its requests are stored before its old table is dropped, so a
    failing one leaves the remote table as it was.
    """
    for name, df in reports.items():
        requests = store_requests(df.to(REPORT_SCHEMAS[name]), name)
        recreate_remote_table(transport, name, REPORT_SCHEMAS[name])
        send_requests(requests, transport)


# Jobs over the tables of a folder.


def _reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six reports of the raw sales stored in ``folder`` (read-only input)."""
    layout = read_layout(spark, folder)
    staged = stage_typed(read_input(spark, folder, "raw_sales"), layout)
    return reports_from_staged(staged, layout)


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six reports to a new store; (report_name, rows) read back."""
    store = TableStore(spark, scratch_path(spark, "reports"))
    with temporary_copies(spark):
        publish_all(store, _reports(spark, folder))
    return store.current_counts(REPORTS).withColumnRenamed("table_name", "report_name")


def report_json_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row as one JSON object."""
    return reports_as_json(_reports(spark, folder))


def export_reports_json(spark: SparkSession, folder: str) -> DataFrame:
    """JSON-lines export of the six reports; counts read back from the files."""
    with temporary_copies(spark):
        return export_json(spark, _reports(spark, folder), scratch_path(spark, "export"))


def publish_reports_http_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk HTTP inserts of the six reports, captured as request files and read back.

    Returns one row per request: the target table, the statement kind and the
    number of JSON rows it carried.
    """
    capture = scratch_path(spark, "http-requests")
    with temporary_copies(spark):
        send_reports_http(_reports(spark, folder), FileTransport(capture))
    requests = spark.read.text(capture, wholetext=True)
    first_line = F.substring_index("value", "\n", 1)
    return requests.select(
        F.regexp_extract(first_line, r"(?:INTO|TABLE(?: IF EXISTS)?)\s+(\w+)", 1).alias("table_name"),
        F.regexp_extract(first_line, r"^(\w+)", 1).alias("statement"),
        F.when(
            first_line.startswith("INSERT"),
            F.size(F.split("value", "\n")) - 1,
        ).otherwise(0).cast("long").alias("rows"),
    )
