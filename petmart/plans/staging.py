"""Staging: raw text sales rows to typed rows, and checks of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.functions.parsing import parse_as, parse_int
from petmart.layout import RawLayout
from petmart.operators.keys import number_stored_rows
from petmart.operators.lookup import tuple_digest
from petmart.sources.inputs import read_input, read_layout


def stage_typed(raw: DataFrame, layout: RawLayout, keep=()) -> DataFrame:
    """Convert the columns whose staged type is int, double or date; add ``source_id``.

    One projection over the raw columns; text columns pass unchanged.  ``keep``
    names extra columns (such as a row id) to carry along.
    """
    cols = [parse_as(c, layout.staged_types[c]).alias(c) for c in layout.columns]
    cols.append(parse_int("id").alias("source_id"))
    return raw.select(*cols, *keep)


def converted_columns(layout: RawLayout) -> list[tuple[str, str]]:
    """(raw column, target type) for every converted column; ``id`` becomes an int."""
    return [("id", "int")] + [(c, layout.staged_types[c]) for c in layout.converted]


def profile_typed_columns(raw: DataFrame, layout: RawLayout) -> DataFrame:
    """Per converted column: raw values present, values converted, and failures.

    A single aggregation pass computes all counts (partial per task, one row in
    the end), then the row is turned into one row per column.
    """
    specs = converted_columns(layout)
    aggs = []
    for i, (c, t) in enumerate(specs):
        aggs.append(F.count(F.col(c)).alias(f"filled_{i}"))
        aggs.append(F.count(parse_as(c, t)).alias(f"parsed_{i}"))
    counts = raw.agg(*aggs)
    pieces = ", ".join(
        f"'{c}', '{t}', filled_{i}, parsed_{i}" for i, (c, t) in enumerate(specs)
    )
    rows = counts.selectExpr(
        f"stack({len(specs)}, {pieces}) as (column_name, staged_type, filled, parsed)"
    )
    return rows.select(
        "column_name",
        "staged_type",
        F.col("filled").cast("long").alias("filled"),
        F.col("parsed").cast("long").alias("parsed"),
        (F.col("filled") - F.col("parsed")).cast("long").alias("failed"),
    )


def count_unparseable_values(raw: DataFrame, layout: RawLayout) -> DataFrame:
    """Each (column, raw text) whose conversion fails, with the number of rows holding it.

    Only failing values are generated from each row, then counted with a
    map-side combine, so repeated junk costs little shuffle.
    """
    failures = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("raw_value"),
                (F.col(c).isNotNull() & parse_as(c, t).isNull()).alias("failed"),
            )
            for c, t in converted_columns(layout)
        ]
    )
    flagged = raw.select(F.inline(F.filter(failures, lambda s: s["failed"])))
    return flagged.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def find_repeated_source_ids(raw: DataFrame) -> DataFrame:
    """Sale ids held by more than one raw row, with how many distinct raw tuples share them.

    Ids with a single row are dropped first; only then are whole rows compared, by digest.
    """
    source_id = parse_int("id").alias("source_id")
    ids = raw.select(source_id).where(F.col("source_id").isNotNull()).groupBy("source_id").count().where("count > 1")
    rows = raw.select(source_id, tuple_digest(dict(raw.dtypes)).alias("row")).join(ids, "source_id", "left_semi")
    per_tuple = rows.groupBy("source_id", "row").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_tuple.groupBy("source_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    )
    return per_id.where(F.col("rows") > 1)


def summarize_row_ids(raw: DataFrame, name: str = "raw_row_id") -> DataFrame:
    """Row count, distinct row ids and missing row ids of the tagged raw table."""
    ids = number_stored_rows(raw, name).select(name)
    return ids.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct(name).cast("long").alias("distinct_ids"),
        F.sum(F.when(F.col(name).isNull(), 1).otherwise(0)).cast("long").alias("null_ids"),
    )


# Jobs over the tables of a folder.


def stage_typed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sales rows with typed columns and ``source_id``."""
    return stage_typed(read_input(spark, folder, "raw_sales"), read_layout(spark, folder))


def typed_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion failure counts per converted column of the raw sales table."""
    raw = read_input(spark, folder, "raw_sales")
    return profile_typed_columns(raw, read_layout(spark, folder))


def unparseable_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw texts that fail conversion, per column, with row counts."""
    raw = read_input(spark, folder, "raw_sales")
    return count_unparseable_values(raw, read_layout(spark, folder))


def repeated_source_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids used by more than one raw row: exact repeats against reused ids."""
    return find_repeated_source_ids(read_input(spark, folder, "raw_sales"))


def raw_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Summary proving the raw row ids are present and unique."""
    return summarize_row_ids(read_input(spark, folder, "raw_sales"))
