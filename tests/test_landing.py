"""CSV landing files: parsing against Python's csv module, header checks and ingest."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from petmart.functions.csv_text import fields, raw_fields, unquote

# Made-up CSV texts covering quoting, CRLF, empty fields, short and long records.
BODIES = [
    'a,b,c\n1,2,3\n"x, y","say ""hi""","line\nbreak"\n,,\n"",x,\n',
    "a,b,c\r\n1,2,3\r\n4,5\r\n6,7,8,9\r\n",
    "a,b,c\n",
    "a,b,c",
    'a,b,c\n"q",,"r"',
    ' a ,\tb\t,c\n1,2,3\n',
    'a,b,c\n5" bowl,2,x "y" z\n7" plate,"q"r,\n',
    'a,b,c\r\n"two\r\nlines","a\nb",3\r\n4,5,"6"\r\n',
    'a,b,c\n1,2,"never closed, and\nmore',
]


def _python_records(body):
    return list(csv.reader(io.StringIO(body, newline="")))


@pytest.fixture(scope="module")
def files(spark):
    rows = [(i, 1, f"f{i}.csv", dt.datetime(2024, 1, 1), b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "file_id long, drop_id long, file_name string, landed_at timestamp, body string")


def test_records_without_quotes_are_cut_as_all_others(spark):
    texts = ["", ",", "a", "a,b", ",a,,", " a ,\t", "a\rb,c", "a\r", "é,ü", "a\nb,c", "a\r\nb", 'a"b,c', '"a,b",c', None]
    rows = spark.createDataFrame([(t,) for t in texts], "record string")
    for r in rows.select("record", fields("record").alias("got"), F.transform(raw_fields("record"), unquote).alias("want")).collect():
        assert r["got"] == r["want"], r["record"]
