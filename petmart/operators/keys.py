"""Dense keys and row numbers without sending a table through one task.

A table is range-partitioned and sorted in parallel, or read in the order it is stored.
A row's number is its position within its part plus the rows of all earlier parts.  The
only thing gathered is one count per part (partition or file).
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petmart.runtime import materialize

_POSITION_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the partition above bit 33
INT_MAX = 2**31 - 1

_PART = "__part"
_POS = "__pos"


def _number(df: DataFrame, position: Column, name: str, key_type: str) -> DataFrame:
    """Add ``position`` within the row's part to the rows of all earlier parts, counting from 1."""
    counts = df.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).orderBy(_PART).collect()
    total = sum(r["n"] for r in counts)
    if key_type == "int" and total > INT_MAX:
        raise OverflowError(f"{total} rows do not fit int keys; use key_type='long'")
    before = accumulate((r["n"] for r in counts), initial=0)
    offsets = [(r[_PART], start) for r, start in zip(counts, before, strict=False)]
    schema = f"{_PART} {df.schema[_PART].dataType.simpleString()}, __start long"
    offsets = df.sparkSession.createDataFrame(offsets, schema)
    numbered = df.join(F.broadcast(offsets), _PART, "left")  # one row per part
    return numbered.withColumn(name, (F.col("__start") + position + 1).cast(key_type)).drop(_PART, _POS, "__start")


def add_dense_key(
    df: DataFrame, key_name: str, order_by: list, *, tiebreak: list | None = None, key_type: str = "int", label: str = "keys"
) -> DataFrame:
    """Number the rows 1..N by ``order_by`` (each ascending, NULLs last).

    The sorted rows are stored once under a new path, since the bounds of their ranges come
    from a sample.  ``tiebreak`` columns only spread equal rows over partitions; use them
    when rows that tie are interchangeable.
    """
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in [*order_by, *(tiebreak or [])]]
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn(_PART, F.spark_partition_id()).withColumn(_POS, F.monotonically_increasing_id())
    placed = materialize(placed, label)
    return _number(placed, F.col(_POS).bitwiseAND(F.lit(_POSITION_MASK)), key_name, key_type)


def number_stored_rows(df: DataFrame, name: str, key_type: str = "long") -> DataFrame:
    """Number the rows of a stored table 1..N by file path and position in the file.

    Take it directly on a Parquet scan.  Rows that come from elsewhere are stored first.
    """
    place = [F.col("_metadata.file_path").alias(_PART), F.col("_metadata.row_index").alias(_POS)]
    try:
        placed = df.select("*", *place)
    except AnalysisException:
        placed = materialize(df, "numbered").select("*", *place)
    return _number(placed, F.col(_POS), name, key_type)
