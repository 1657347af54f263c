"""Draws documents so that their word statistics come closer to those of a target text set.

The features of a text are its words and pairs of neighbouring words, hashed into a fixed
number of buckets.  A bucket's gain is the log ratio of its share in the target and in the
corpus.  A document's weight is the mean gain of its features.  Adding Gumbel noise that
depends on the document's id alone and taking the highest sums draws without replacement, in
proportion to the exponentials of the weights (in thousandths).

Words are found by Arrow kernels: ASCII letters are lower-cased, texts are split at all ASCII
characters but letters and digits, and the words are dictionary-encoded.  Pairs are formed of
the dictionary's numbers, so each different word or pair of a batch is hashed once.

Defined results for odd input: null and empty texts have no features and weight 0; rows that
repeat an id get the same noise and are drawn each for itself; an id of null counts as empty
text.  Documents with few words get a weight but are never drawn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.llm.batches import slices
from petmart.operators.keys import add_dense_key
from petmart.runtime import materialize
from petmart.sources.inputs import read_input

BUCKETS = 10_000
LEAST_WORDS = 20  # of a document that may be drawn
SHARE = 25  # percent of those documents that are drawn
SEED = 7

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the number of the text it belongs to, and the words of each text."""
    split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN_WORDS)
    words, owner = pc.list_flatten(split), pc.list_parent_indices(split)
    filled = pc.not_equal(words, "")
    words, owner = words.filter(filled).dictionary_encode(), owner.filter(filled).to_numpy()
    index = words.indices.to_numpy().astype(np.int64)
    names = [w.encode() for w in words.dictionary.to_pylist()]
    sums = np.fromiter(map(crc32, names), np.int64, len(names))

    side_by_side = owner[1:] == owner[:-1]
    pairs = index[:-1][side_by_side] * max(len(names), 1) + index[1:][side_by_side]
    pairs = pa.array(pairs).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(names), 1))
    # The checksum of a pair continues that of its first word and the blank.
    starts = [crc32(b" ", s) for s in sums.tolist()]
    pair_sums = np.fromiter((crc32(names[b], starts[a]) for a, b in zip(first.tolist(), second.tolist(), strict=True)), np.int64, len(first))

    buckets = np.concatenate((sums[index], pair_sums[pairs.indices.to_numpy()])) % BUCKETS
    return buckets, np.concatenate((owner, owner[1:][side_by_side])), np.bincount(owner, minlength=len(texts))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Features per bucket over all rows of ``texts`` (a ``text`` column); each task sends one row per bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                counts += np.bincount(text_features(part.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "features"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target and in the corpus, rounded down."""
    in_corpus, in_target = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    ratios = [(t + 1.0) * in_corpus / ((s + 1.0) * in_target) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_features, n_words and weight (mean gain, rounded down) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                buckets, owner, words = text_features(part.column("text"))
                order = np.argsort(owner, kind="stable")
                features = np.bincount(owner, minlength=part.num_rows)
                filled = np.flatnonzero(features)
                weights = np.zeros(part.num_rows, np.int64)
                if len(filled):
                    sums = np.add.reduceat(pc.take(pa.array(gains), pa.array(buckets[order])).to_numpy(), (np.cumsum(features) - features)[filled])
                    weights[filled] = sums // features[filled]
                columns = [part.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in (features, words, weights))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "n_words", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_features long, n_words long, weight long")


def gumbel_noise(doc_id: str, seed: int = SEED) -> Column:
    """1000 times a Gumbel variate that depends on the id and the seed only, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(chance)))


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; the rank is null where it isn't drawn."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = weigh_documents(docs, gains).withColumn("score", F.col("weight") + gumbel_noise("doc_id"))
    scored = materialize(scored, "resampling-scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    able = scored.where(F.col("n_words") >= LEAST_WORDS)
    drawn = able.count() * share // 100
    ranked = add_dense_key(able.select(columns), "rank", [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], key_type="long", label="resampling-ranks")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(F.col("n_words") < LEAST_WORDS).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, "rank").union(rest)


def resample_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents, drawn towards the texts of the benchmark items."""
    return resample(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))
