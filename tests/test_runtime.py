"""Working copies and shuffle files of jobs that write their results elsewhere."""

from __future__ import annotations

import time
from pathlib import Path

from petmart.runtime import materialize, temporary_copies


def _shuffle_files(spark) -> set[Path]:
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path for folder in blocks.localDirsString() for path in Path(folder).rglob("shuffle_*")}


def test_shuffle_files_go_when_their_query_ends(spark):
    before = _shuffle_files(spark)
    with temporary_copies(spark):
        copy = materialize(spark.range(1000).repartition(4, "id"), "spread")
        deadline = time.time() + 20
        while _shuffle_files(spark) - before and time.time() < deadline:
            time.sleep(0.2)
        assert not _shuffle_files(spark) - before
        assert copy.count() == 1000
