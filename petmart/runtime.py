"""Session-level helpers: the shared work folder and lineage cuts.

Intermediate results that must be read twice identically (for example rows that
were range-partitioned from a sample) are written once as Parquet into the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder must be on
shared storage and is taken from the session; only a local session without one
gets a fresh private folder.
"""

from __future__ import annotations

import contextvars
import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK: dict[int, str] = {}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COPIES: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("copies", default=None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables of this session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    key = id(sc)
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="petmart-work-")
        sc.setCheckpointDir(_LOCAL_WORK[key])
    return sc.getCheckpointDir().rstrip("/")


def run_id() -> str:
    """A sortable, unique id for one run of a job (UTC time, then random)."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared work folder."""
    return f"{checkpoint_dir(spark)}/petmart/{label}-{run_id()}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    This cuts lineage: later actions read stored values instead of recomputing a
    plan whose result may differ between evaluations (sampled range bounds,
    arrival order of shuffle blocks), and a lost executor costs a re-read, not a
    recomputation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    copies = _COPIES.get()
    if copies is not None:
        copies.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Delete what ``materialize`` stored inside this block when the block ends.

    For jobs that write their results elsewhere before they return.  Copies that other
    jobs of the session make at the same time are left alone.  Inside the block Spark also
    deletes the shuffle files of each query as soon as the query ends.
    """
    made: list[str] = []
    token = _COPIES.set(made)
    before = spark.conf.get(_SHUFFLE_CLEANUP, "false")
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        _COPIES.reset(token)
        spark.conf.set(_SHUFFLE_CLEANUP, before)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run_together(tasks: Mapping[str, Callable[[], object]], workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions at the same time and return their results by name.

    Each task submits its own jobs; Spark schedules them side by side, so many
    small jobs (one per dimension or report) keep the cluster busy instead of
    waiting on each other.  The first failure is raised after all tasks end.
    """
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(contextvars.copy_context().run, fn) for name, fn in tasks.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return {name: f.result() for name, f in futures.items()}
