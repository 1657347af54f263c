"""Cleans a document table for language-model training and turns it into token ids.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), works on all
documents the step before it kept, and returns the documents that stay with the columns
they came with; the last one returns token ids.  ``folder`` holds the other tables a step
needs.  ``run`` writes every step's result before the next one reads it, so a lost
executor costs a task and not the steps before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.llm import contamination, line_dedup, pieces, simhash_dedup, toxicity
from petmart.runtime import materialize
from petmart.sources.inputs import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents whose toxicity score reaches their language's threshold."""
    labelled = read_input(spark, folder, "documents")
    model = toxicity.fit_toxicity(labelled, read_input(spark, folder, "labels"))
    return toxicity.score_documents(docs, model, keep="clean")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every repeated line stays in one document only; ``n_chars`` follows the shorter text."""
    cut = line_dedup.drop_repeated_lines(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", F.when(F.col("lines_removed") > 0, length).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays; documents without an id all stay."""
    groups = simhash_dedup.near_duplicate_groups(docs, width=simhash_dedup.SHINGLE_WORDS, radius=simhash_dedup.RADIUS)
    kept = groups.where("id = component_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that hold a benchmark item."""
    leaks = contamination.find_items(docs, read_input(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document left."""
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over the stored documents."""
    docs = read_input(spark, folder, "documents")
    for name, step in STAGES:
        docs = materialize(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
