"""Dense keys and row numbers: equal to a global row_number, independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from petmart.operators.keys import add_dense_key, number_stored_rows
from petmart.plans.star import load_star
from petmart.runtime import scratch_path
from tests.conftest import tables


def test_dense_key_equals_row_number(spark):
    # Made-up rows with NULLs and NaN in the ordering columns.
    rows = [(a, b) for a in ("x", "y", None, "é", "é") for b in (1.5, None, float("nan"), -2.0)]
    df = spark.createDataFrame(rows, "a string, b double").repartition(5)
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    want = df.withColumn("k", F.row_number().over(Window.orderBy(*order)))
    got = add_dense_key(df, "k", ["a", "b"])
    norm = lambda d: sorted(repr((r.a, None if r.b is None else str(r.b), r.k)) for r in d.collect())
    assert norm(got) == norm(want)
    assert sorted(r.k for r in got.collect()) == list(range(1, len(rows) + 1))


def test_keys_survive_repartitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"))
    a, b = ({r.v: r.k for r in add_dense_key(df.repartition(n), "k", ["v"]).collect()} for n in (3, 11))
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def test_rows_are_numbered_by_file_and_position(spark):
    path = scratch_path(spark, "files")
    # Small files come first by name, although Spark reads large ones first.
    for part, (start, stop) in enumerate([(0, 10), (10, 9000), (9000, 9500)]):
        spark.range(start, stop, numPartitions=1).write.parquet(f"{path}/part={part}")
    numbered = number_stored_rows(spark.read.parquet(path), "n")
    assert numbered.count() == 9500
    assert numbered.where("n != id + 1").count() == 0


def test_int_keys_overflow_is_an_error(spark, monkeypatch):
    from petmart.operators import keys

    monkeypatch.setattr(keys, "INT_MAX", 9)
    with pytest.raises(OverflowError):
        add_dense_key(spark.range(10), "k", ["id"])
    assert add_dense_key(spark.range(10), "k", ["id"], key_type="long").count() == 10


def test_no_single_task_over_tables_and_no_sort_by_attributes(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        star = load_star(spark, tables("sf0.001"), snapshot=True)
        for df in [star.dimension("products"), star.fact()]:
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "Window" not in plan and "SinglePartition" not in plan
            assert not [x for x in plan.splitlines() if "Sort [" in x and "product_description" in x]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_replaced_table_gives_new_members(spark):
    rows = spark.read.parquet(f"{tables('sf0.001')}/raw_sales.parquet")
    layout = load_star(spark, tables("sf0.001")).layout
    from petmart.plans.star import Star

    path = scratch_path(spark, "replaced")
    for part in (rows.limit(300), rows.orderBy(F.desc("id")).limit(500)):
        part.coalesce(1).write.mode("overwrite").parquet(path)
        fact = Star(spark.read.parquet(path), layout).fact()
        assert fact.where("customer_key is null or product_key is null or store_key is null").count() == 0
