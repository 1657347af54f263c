"""Input tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petmart.layout import RawLayout


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_layout(spark: SparkSession, folder: str) -> RawLayout:
    """Read the raw column layout table of ``folder``."""
    return RawLayout.from_table(read_input(spark, folder, "raw_layout"))
