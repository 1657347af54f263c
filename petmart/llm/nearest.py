"""Approximate nearest neighbours over balanced posting lists.

The vectors are divided into lists around centroids.  A vector near a boundary is
copied to every list whose centroid is almost as near as its closest one, so that a
query need not look into all lists around it.  Centroids are found by a best-first
walk over an in-memory graph that links each centroid with its nearest ones.  A query
reads the lists whose centroids lie within a fixed ratio of its nearest centroid's
distance.  Lists are kept balanced: one with more than ``LIST_ROWS`` vectors is stored
as several parts, each searched by its own task.

Equal vectors are stored once with their smallest ids, as only those can be among a
query's nearest, and equal queries are searched once.  Vectors that are null, zero, or
hold null or non-finite components take no part; so do rows with a null id.  With no
usable vector the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petmart.runtime import materialize
from petmart.sources.inputs import read_input

NEIGHBOURS = 5
QUERY_EVERY = 50
SAMPLE_ROWS = 20_000  # centroids are fitted on at most about this many vectors
MAX_LISTS = 1_024
LIST_ROWS = 4_000
COPIES = 6  # lists that may hold one vector
COPY_RATIO = 1.15
PROBES = 48  # centroids looked at for a query
PROBE_RATIO = 1.35
GRAPH_LINKS = 16
_PER_LIST = 150


class CentroidGraph:
    """Unit centroids, each linked with its nearest ones, walked best-first from a few entries."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids.astype(np.float32)
        n = len(centroids)
        near = np.argsort(-(self.centroids @ self.centroids.T), axis=1, kind="stable")
        links = near[:, 1 : GRAPH_LINKS + 1] if n > 1 else np.zeros((n, 1), int)
        # A ring keeps the graph connected where groups of centroids lie far apart.
        self.links = np.concatenate([links, (np.arange(n)[:, None] + [1, n // 2 + 1]) % n], axis=1)
        self.entries = np.arange(0, n, max(1, n // 32))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids met (index, cosine) for each unit vector, nearest first."""
        n, width = len(vectors), min(width, len(self.centroids))
        scores = np.full((n, len(self.centroids)), -np.inf, np.float32)
        scores[:, self.entries] = vectors @ self.centroids[self.entries].T
        opened = np.zeros(scores.shape, bool)
        active = np.arange(n)
        while len(active):
            best = np.argpartition(-scores[active], width - 1, axis=1)[:, :width]
            value = np.take_along_axis(scores[active], best, 1)
            value[np.take_along_axis(opened[active], best, 1) | ~np.isfinite(value)] = -np.inf
            top = np.argsort(-value, axis=1, kind="stable")[:, :4]  # the best ones not opened yet
            fresh = np.isfinite(np.take_along_axis(value, top, 1))
            row, col = np.nonzero(fresh)
            node = np.take_along_axis(best, top, 1)[row, col]
            opened[active[row], node] = True
            who, to = np.repeat(active[row], self.links.shape[1]), self.links[node].ravel()
            unseen = scores[who, to] == -np.inf
            who, to = who[unseen], to[unseen]
            scores[who, to] = np.einsum("ij,ij->i", vectors[who], self.centroids[to])
            active = active[fresh.any(axis=1)]
        order = np.argsort(-scores, axis=1, kind="stable")[:, :width]
        return order, np.take_along_axis(scores, order, 1)

    def lists(self, vectors: np.ndarray, width: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) pairs: centroids no farther than ``ratio`` times the nearest one's distance."""
        found, cosine = self.search(vectors, width)
        distance = np.sqrt(np.maximum(2 - 2 * cosine, 1e-9))
        row, col = np.nonzero(distance <= ratio * distance[:, :1])
        return row, found[row, col]


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    """Spherical k-means on unit vectors; an over-full or empty cluster is re-seeded from the fullest."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        own = np.concatenate([np.argmax(part @ centroids.T, axis=1) for part in np.array_split(sample, 1 + len(sample) // 4096)])
        size = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        for empty in np.flatnonzero(size == 0):
            sums[empty] = sample[rng.choice(np.flatnonzero(own == np.argmax(size)))]
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vec) of the rows that can take part, with components as doubles."""
    vec = F.col(vector_col).cast("array<double>")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(vec, lambda x: x != 0)
    rows = rows.where(F.col(id_col).isNotNull() & finite & some)
    return rows.select(F.col(id_col).cast("long").alias("id"), F.transform(vec, lambda x: x + F.lit(0.0)).alias("vec"))


def _nearest_in_list(k: int):
    """Scores the queries of one list part against its vectors."""

    def run(key, vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": [], "vec_id": [], "score": []})]
        if len(vectors) and len(queries):
            v = np.stack(vectors["vec"].to_numpy())
            norm = np.linalg.norm(v, axis=1)
            ids = vectors["ids"].to_numpy()
            keep = min(len(v), k + 1)
            for q_id, q in zip(queries["query"], queries["vec"], strict=True):
                rough = v @ q / norm
                # Near the limit all candidates stay, so that rounding cannot break a tie.
                near = np.flatnonzero(rough >= np.partition(rough, -keep)[-keep] - 1e-12)
                exact = (v[near] * q).sum(axis=1) / (np.sqrt((v[near] ** 2).sum(axis=1)) * np.sqrt((q * q).sum()))
                shared = [len(x) for x in ids[near]]
                found.append(pd.DataFrame({"query": q_id, "vec_id": np.concatenate(ids[near]), "score": np.repeat(exact, shared)}))
        return pd.concat(found[1:] or found)

    return run


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = NEIGHBOURS
) -> DataFrame:
    """query_id, rank, vec_id, score: the k nearest rows found for each query by cosine, ties to smaller ids."""
    spark = rows.sparkSession
    usable = usable_vectors(rows, id_col, vector_col)
    by_id = Window.partitionBy("vec").orderBy("id")
    few = usable.withColumn("r", F.row_number().over(by_id)).where(F.col("r") <= k + 1)
    stored = few.groupBy("vec").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    stored = materialize(stored, "vectors")
    asked = usable_vectors(queries, id_col, vector_col)
    query = materialize(asked.groupBy("vec").agg(F.min("id").alias("query")), "queries")
    schema = "query_id long, rank int, vec_id long, score double"

    total = stored.count()
    if not total:
        return spark.createDataFrame([], schema)
    chance = min(1.0, SAMPLE_ROWS / total)
    chosen = stored.where(F.pmod(F.xxhash64("vec"), F.lit(1_000_000)) < chance * 1_000_000).select("vec").toArrow()
    if not len(chosen):
        chosen = stored.select("vec").limit(1).toArrow()
    sample = _unit(_matrix(chosen.column("vec")))
    sample = sample[np.lexsort(sample.T)]  # the same order whatever order the rows arrived in
    count = int(np.clip(total // _PER_LIST, 1, min(MAX_LISTS, len(sample))))
    graph = spark.sparkContext.broadcast(CentroidGraph(fit_centroids(sample, count)))

    def assign(width: int, ratio: float, keep: list[str]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 512):
                    part = batch.slice(start, 512)
                    row, to = graph.value.lists(_unit(_matrix(part.column("vec"))), width, ratio)
                    columns = [part.column(c).take(pa.array(row)) for c in keep]
                    yield pa.RecordBatch.from_arrays([pa.array(to.astype(np.int32)), *columns], ["list", *keep])

        return run

    posted = stored.mapInArrow(assign(COPIES, COPY_RATIO, ["ids", "vec"]), "list int, ids array<long>, vec array<double>")
    posted = materialize(posted, "posting-lists")
    probed = query.mapInArrow(assign(PROBES, PROBE_RATIO, ["query", "vec"]), "list int, query long, vec array<double>")
    parts = posted.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / LIST_ROWS).cast("int").alias("parts"))
    parts = F.broadcast(parts)  # one row per list, MAX_LISTS at most
    lists = posted.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec"), F.col("parts")).cast("int"))
    wanted = probed.join(parts, "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = (
        lists.select("list", "part", "ids", "vec").groupBy("list", "part")
        .cogroup(wanted.select("list", "part", "query", "vec").groupBy("list", "part"))
        .applyInPandas(_nearest_in_list(k), "query long, vec_id long, score double")
    )
    single = found.distinct()  # a vector in several lists is found several times
    order = [F.col("score").desc(), F.col("vec_id")]
    best = single.withColumn("r", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("r") <= k + 1)
    per_query = query.join(best, "query").select("vec", "vec_id", "score")
    answers = asked.withColumnRenamed("id", "query_id").join(per_query, "vec").where("vec_id != query_id")
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows for every stored vector whose id is divisible by 50."""
    rows = read_input(spark, folder, "embeddings")
    return nearest_neighbours(rows, rows.where(F.col("vec_id") % QUERY_EVERY == 0))
