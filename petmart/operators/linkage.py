"""Record linkage: the same person in two tables, despite misspellings and without shared ids.

Two rows are compared when they have two of their identifying values in common, whatever
the spelling of the rest.  Where very many members hold the same two values, a third must be
equal, so that common names do not compare everybody with everybody.  Each column then agrees, nearly agrees (one letter), differs or is
missing on one side.  How much that says is learned from the tables themselves: agreement by
chance from random pairs, agreement of the same person by expectation-maximisation over all
compared pairs.  A record goes to the member with the most evidence, if it is more likely the
same person than not.

A missing value is no evidence.  Records and members with fewer than two identifying values
are never linked.  Of members with equally much evidence the one with the smallest key is taken.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petmart.runtime import materialize

COMMON = 1_000  # two values that more members hold together need a third
RANDOM_PAIRS = 500_000  # about so many pairs show how often values agree by chance
_ROUNDS = 30
_LEVELS = 3  # different, nearly equal, equal


def _plain(texts: pd.Series) -> pd.Series:
    """Lower-case letters without accents or surrounding blanks; an empty text is missing."""
    def one(text: str | None) -> str | None:
        if text is None:
            return None
        letters = unicodedata.normalize("NFKD", text).casefold()
        return "".join(c for c in letters if not unicodedata.combining(c)).strip() or None

    return texts.map(one)


def _prepared(rows: DataFrame, key: str, columns: Sequence[str], names: tuple[str, str], identifying: Sequence[str]) -> DataFrame:
    """Rows of plain values, with a hash for every two and every three identifying values."""
    plain = F.pandas_udf(_plain, T.StringType())
    rows = rows.select(F.col(key).alias("key"), *[plain(F.col(c).cast("string")).alias(c) for c in columns])
    # Both names carry the same mark, so that exchanged names have equal hashes.
    values = [F.concat(F.lit("name:" if c in names else f"{c}:"), c) for c in (*names, *identifying)]

    def hashes(n: int) -> Column:
        groups = [F.array_sort(F.array(*group)) for group in combinations(values, n)]
        return F.array_distinct(F.array_compact(F.array(*[F.when(~F.exists(g, F.isnull), F.xxhash64(g)) for g in groups])))

    return rows.withColumns({"twos": hashes(2), "threes": hashes(3)})


def _level(a: Column, b: Column) -> Column:
    """2 for equal values, 1 for one letter's difference, 0 for more, -1 where one is missing."""
    return F.when(a.isNull() | b.isNull(), -1).when(a == b, 2).when(F.levenshtein(a, b, 1) >= 0, 1).otherwise(0)


def _compared(pairs: DataFrame, columns: Sequence[str], names: tuple[str, str]) -> DataFrame:
    """(record, member, levels) for joined rows ``r`` and ``m``; exchanged names are put in order where they agree better."""
    first, last = names
    straight = F.array(*[_level(F.col(f"r.{c}"), F.col(f"m.{c}")) for c in names])
    crossed = F.array(_level(F.col(f"r.{first}"), F.col(f"m.{last}")), _level(F.col(f"r.{last}"), F.col(f"m.{first}")))
    rest = F.array(*[_level(F.col(f"r.{c}"), F.col(f"m.{c}")) for c in columns if c not in names])
    both = pairs.select(F.col("r.key").alias("record"), F.col("m.key").alias("member"), straight.alias("s"), crossed.alias("x"), rest.alias("rest"))
    better = F.expr("x[0] + x[1] > s[0] + s[1]")
    return both.select("record", "member", F.concat(F.when(better, F.col("x")).otherwise(F.col("s")), "rest").alias("levels"))


def _counts(compared: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of levels, four to the power of the columns at most, and how often each occurs."""
    found = compared.groupBy("levels").count().collect()
    return np.array([r["levels"] for r in found]), np.array([r["count"] for r in found], float)


def _shares(levels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each column is at each level, where it is not missing."""
    seen = np.stack([((levels == level) * weights[:, None]).sum(axis=0) for level in range(_LEVELS)], axis=1) + 0.5
    return seen / seen.sum(axis=1, keepdims=True)


def learn_evidence(levels: np.ndarray, counts: np.ndarray, by_chance: np.ndarray, prior: float) -> np.ndarray:
    """The evidence (log odds) of every column and level, by expectation-maximisation.

    ``prior`` is the chance that a record and any one member are the same person.
    """
    same = np.tile([0.05, 0.15, 0.8], (levels.shape[1], 1))
    column = np.arange(levels.shape[1])
    for _ in range(_ROUNDS):
        evidence = np.log(same / by_chance)
        total = np.where(levels >= 0, evidence[column, np.maximum(levels, 0)], 0).sum(axis=1) + np.log(prior)
        same = _shares(levels, counts / (1 + np.exp(-np.clip(total, -500, 500))))
    return np.log(same / by_chance)


def link_records(
    records: DataFrame,
    members: DataFrame,
    record_key: str,
    member_key: str,
    columns: Sequence[str],
    names: tuple[str, str],
    identifying: Sequence[str],
) -> DataFrame:
    """Every ``record_key`` with the ``member_key`` found to be the same person, or NULL.

    ``columns`` are compared.  ``names`` are first and last name, which may be exchanged;
    two values of ``names`` and ``identifying``, or three if the two are common, must be equal
    for a pair to be compared.
    """
    columns = [*names, *[c for c in columns if c not in names]]
    asked = materialize(_prepared(records, record_key, columns, names, identifying), "link-records")
    known = _prepared(members, member_key, columns, names, identifying)
    known = materialize(known.groupBy(*columns, "twos", "threes").agg(F.min("key").alias("key")), "link-members")
    n_asked, n_known = asked.count(), max(known.count(), 1)

    draws = max(n_asked * n_known // RANDOM_PAIRS, 1)
    r = asked.withColumn("draw", F.pmod(F.xxhash64("key", F.lit("record")), F.lit(draws))).alias("r")
    m = known.withColumn("draw", F.pmod(F.xxhash64("key", F.lit("member")), F.lit(draws))).alias("m")
    chance_levels, chance_counts = _counts(_compared(r.join(m, F.expr("r.draw = m.draw")), columns, names))

    twos = known.withColumn("meet", F.explode("twos"))
    common = twos.groupBy("meet").count().where(F.col("count") > COMMON)
    m = twos.join(common, "meet", "left_anti").unionByName(known.withColumn("meet", F.explode("threes")))
    r = asked.withColumn("meet", F.explode(F.concat("twos", "threes")))
    met = r.alias("r").join(m.alias("m"), F.expr("r.meet = m.meet"))
    compared = materialize(_compared(met, columns, names).distinct(), "link-pairs")
    levels, counts = _counts(compared)
    nobody = asked.select(F.col("key").alias(record_key), F.lit(None).cast(members.schema[member_key].dataType).alias(member_key))
    if not len(counts):
        return nobody.distinct()

    prior = 1 / (n_known + 1)
    evidence = learn_evidence(levels, counts, _shares(chance_levels, chance_counts), prior)
    weights = F.array(*[F.array(*[F.lit(float(w)) for w in (*column, 0.0)]) for column in evidence])  # the last for missing values
    total = F.aggregate(
        F.zip_with("levels", weights, lambda level, w: F.get(w, F.pmod(level, F.lit(_LEVELS + 1)))), F.lit(0.0), lambda a, b: a + b
    )
    likely = compared.select("record", "member", F.round(total + float(np.log(prior)), 6).alias("odds")).where("odds > 0")
    best = likely.groupBy("record").agg(F.min_by("member", F.struct(-F.col("odds"), F.col("member"))).alias(member_key))
    return asked.select(F.col("key").alias(record_key)).distinct().join(best.withColumnRenamed("record", record_key), record_key, "left")
