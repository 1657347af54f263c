"""Publishing: verified replacement, JSON rows, JSON-lines export, HTTP requests, database copy."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from petmart.plans.publish import REPORT_SCHEMAS, export_json, reports_as_json, send_reports_http
from petmart.plans.reports import all_reports
from petmart.plans.star import load_star
from petmart.sources.sinks import FileTransport, send_requests, store_requests, table_ddl
from tests.conftest import tables


@pytest.fixture(scope="module")
def reports(spark):
    return all_reports(load_star(spark, tables("sf0.001"), snapshot=True))


def test_json_rows_leave_nulls_out(spark, reports):
    rows = reports_as_json(reports).collect()
    assert len(rows) == sum(df.count() for df in reports.values())
    quality = [json.loads(r.json) for r in rows if r.report_name == "report_product_quality"]
    assert any("avg_rating" not in q for q in quality)
    assert all(v is not None for q in quality for v in q.values())


def test_export_writes_one_folder_per_report(spark, reports):
    root = tempfile.mkdtemp(prefix="export-")
    first = {r.report_name: r.rows for r in export_json(spark, reports, root).collect()}
    again = {r.report_name: r.rows for r in export_json(spark, reports, root).collect()}
    assert first == again == {n: df.count() for n, df in reports.items()}
    empty = spark.createDataFrame([], "a int").repartition(4)
    export_json(spark, {"empty": empty}, root)
    assert glob.glob(os.path.join(root, "empty", "part-*")) == []


def test_http_requests(spark, reports):
    folder = tempfile.mkdtemp(prefix="http-")
    send_reports_http(reports, FileTransport(folder))
    bodies = [open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(folder, "*"))]
    inserted = {}
    for b in bodies:
        head, _, rest = b.partition("\n")
        if head.startswith("INSERT INTO"):
            name = head.split()[2]
            inserted[name] = inserted.get(name, 0) + len(rest.split("\n"))
            assert head.endswith("FORMAT JSONEachRow")
    assert inserted == {n: df.count() for n, df in reports.items()}
    assert "Nullable(Float64)" in table_ddl("t", REPORT_SCHEMAS["report_product_sales"])


def test_a_failing_report_leaves_its_remote_table(spark):
    from petmart.plans.publish import REPORT_SCHEMAS, send_reports_http

    name = "report_time_sales"
    broken = spark.range(1).selectExpr(*[f"cast(raise_error('no report') as {f.dataType.simpleString()}) as {f.name}" for f in REPORT_SCHEMAS[name]])
    sent = []
    with pytest.raises(Exception, match="no report"):
        send_reports_http({name: broken}, sent.append)
    assert sent == []


def test_requests_sent_again_leave_every_row_once(spark):
    folder = tempfile.mkdtemp(prefix="http-")
    rows = spark.range(1_000).selectExpr("id % 10 as a").repartition(2)
    requests = store_requests(rows, "numbers", max_rows=90)
    save = FileTransport(folder)

    def fail_late(body):
        save(body)
        if len(os.listdir(folder)) > 3:
            raise RuntimeError("connection lost")

    with pytest.raises(Exception, match="connection lost"):
        send_requests(requests, fail_late)
    assert os.listdir(folder)
    send_requests(requests, save)
    sent = [open(p, encoding="utf-8").read().split("\n") for p in glob.glob(os.path.join(folder, "*"))]
    assert sum(len(lines) - 1 for lines in sent) == 1_000 and max(map(len, sent)) == 91
    assert len({lines[0] for lines in sent}) == len(sent)


def test_http_requests_carry_credentials_in_headers(monkeypatch):
    import io
    import urllib.request

    from petmart.sources.sinks import HttpTransport

    seen = []
    monkeypatch.setattr(urllib.request, "urlopen", lambda request, timeout: seen.append(request) or io.BytesIO(b"Ok"))
    # Made-up address and credentials.
    HttpTransport("http://store.invalid:8123/", user="u", password="p", database="d")(b"SELECT 1")
    assert seen[0].data == b"SELECT 1" and seen[0].full_url.endswith("?database=d") and "p" in seen[0].headers.values()
