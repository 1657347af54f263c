"""Report sinks: JSON rows, JSON-lines folders and a bulk HTTP insert.

JSON rows leave NULL fields out.  The HTTP sink sends a table as ``INSERT ... FORMAT
JSONEachRow`` requests of bounded size to a columnar database's HTTP interface, with
credentials in headers.  All requests are stored before the first one is sent, each with a
token of its own.  When a task fails, Spark runs it again and the same requests are sent
again; the database knows them by their tokens and keeps one copy.  The transport is
pluggable so the same code can write request bodies to files.
"""

from __future__ import annotations

import hashlib
import os
import sys
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petmart.runtime import materialize, run_id

# Column types of the columnar store for Spark types; every column is nullable.
_STORE_TYPES = {
    T.IntegerType: "Int32",
    T.LongType: "Int64",
    T.DoubleType: "Float64",
    T.StringType: "String",
    T.DateType: "Date",
    T.BooleanType: "Bool",
}


def json_rows(df: DataFrame) -> DataFrame:
    """One JSON object per row (column ``json``); NULL fields are left out."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("json"))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON-lines files into ``path``, replacing what was there.

    Spark creates a file only for a slice that has rows, except that a table
    with no rows at all still gets one empty file; that file, made by this
    write, is removed again.
    """
    df.write.mode("overwrite").json(path)
    if df.sparkSession.read.text(path).isEmpty():
        _remove_empty_parts(df.sparkSession, path)


def _remove_empty_parts(spark, path: str) -> None:
    """Delete the zero-length part files a write just produced in ``path``."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if name.startswith("part-") and status.getLen() == 0:
            fs.delete(status.getPath(), False)


# The database remembers the tokens of this many inserts into a table.
_ENGINE = "MergeTree ORDER BY tuple() SETTINGS non_replicated_deduplication_window = 100000"


def table_ddl(table: str, schema: T.StructType, engine: str = _ENGINE) -> str:
    """CREATE TABLE statement of the columnar store for a Spark schema, all columns nullable."""
    cols = ",\n    ".join(
        f"`{f.name}` Nullable({_STORE_TYPES[type(f.dataType)]})" for f in schema.fields
    )
    return f"CREATE TABLE {table} (\n    {cols}\n) ENGINE = {engine}"


class HttpTransport:
    """POST query bodies to a database HTTP endpoint; credentials go in headers."""

    def __init__(self, url: str, user: str | None = None, password: str | None = None,
                 database: str | None = None, timeout: float = 60.0):
        self.url = url
        self.headers = {}
        if user is not None:
            self.headers["X-ClickHouse-User"] = user
        if password is not None:
            self.headers["X-ClickHouse-Key"] = password
        if database is not None:
            self.url = f"{url}?{urllib.parse.urlencode({'database': database})}"
        self.timeout = timeout

    def __call__(self, body: bytes) -> None:
        request = urllib.request.Request(self.url, data=body, method="POST", headers=self.headers)
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            response.read()


class FileTransport:
    """Save each request body as a file in a folder instead of sending it.

    A file is named by its content, so a request that is sent again is kept once.
    """

    def __init__(self, folder: str):
        parsed = urllib.parse.urlparse(folder)
        if parsed.scheme not in ("", "file"):
            raise ValueError(f"request files need a mounted folder, not {folder}")
        self.folder = parsed.path if parsed.scheme else folder

    def __call__(self, body: bytes) -> None:
        os.makedirs(self.folder, exist_ok=True)
        name = os.path.join(self.folder, f"request-{hashlib.sha256(body).hexdigest()}.txt")
        part = f"{name}.{uuid.uuid4().hex}"
        with open(part, "wb") as out:
            out.write(body)
        os.replace(part, name)


def store_requests(df: DataFrame, table: str, *, max_rows: int = 10_000, max_bytes: int = 8 << 20) -> DataFrame:
    """The insert requests for all rows of ``df`` (column ``body``), stored in the shared work folder.

    Each holds at most ``max_rows`` rows and about ``max_bytes`` bytes, and a token that no other
    request has.
    """
    run = run_id()
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slice_no, sent = TaskContext.get().partitionId(), 0
        rows: list[str] = []
        size = 0

        def request() -> pa.RecordBatch:
            head = f"INSERT INTO {table} SETTINGS insert_deduplication_token = '{run}-{slice_no}-{sent}' FORMAT JSONEachRow"
            return pa.RecordBatch.from_arrays([pa.array(["\n".join([head, *rows]).encode()], pa.binary())], ["body"])

        for batch in batches:
            for row in batch.column("json").to_pylist():
                rows.append(row)
                size += len(row.encode()) + 1
                if len(rows) >= max_rows or size >= max_bytes:
                    yield request()
                    rows, size, sent = [], 0, sent + 1
        if rows:
            yield request()

    return materialize(json_rows(df).mapInArrow(pack, "body binary"), f"{table}-requests")


def send_requests(requests: DataFrame, transport: Callable[[bytes], None]) -> None:
    """Send every stored request; sending them again changes nothing in the database."""
    # Ship this module's code with the task, so executors need not have the library installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def send(rows):
        for row in rows:
            transport(bytes(row["body"]))

    requests.foreachPartition(send)


def recreate_remote_table(transport: Callable[[bytes], None], table: str, schema: T.StructType) -> None:
    """Drop and create the remote table from the Spark schema."""
    transport(f"DROP TABLE IF EXISTS {table}".encode())
    transport(table_ddl(table, schema).encode())
