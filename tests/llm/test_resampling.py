"""Resampling towards a target, against plain loops over short texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from petmart.llm import resampling

SCHEMA = "score string, doc_id long, text string, rank int"


def _features(text):
    words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]


def _by_loops(docs, target):
    s = Counter(b for _, _, text, _ in docs for b in _features(text)[1])
    t = Counter(b for text in target for b in _features(text)[1])
    in_s, in_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    out = []
    for _, doc_id, text, _ in docs:
        words, buckets = _features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * in_s / ((s[b] + 1) * in_t))) for b in buckets]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)])
    able = sorted((r for r in out if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {id(r): rank for rank, r in enumerate(able[: 25 * len(able) // 100], 1)}
    return sorted(((*r[:4], ranks.get(id(r))) for r in out), key=repr)


def test_draw_equals_plain_loops(spark):
    rng = random.Random(4)
    words = ["Der", "the", "été", "x1", "日本", "don't", "A\x00b", "", "--", "Ünder"]
    docs = [(None, i, " ".join(rng.choice(words) for _ in range(rng.randrange(60))), i) for i in range(300)]
    docs += [("x", 900, None, None), ("x", None, "too short", 1), ("x", 901, "", 1), ("x", 902, "the été " * 100_000, 1)]
    target = ["the x1 été", "don't 日本", None, ""]
    got = resampling.resample(
        spark.createDataFrame(docs, SCHEMA).repartition(4), spark.createDataFrame([(t,) for t in target], "text string")
    )
    assert sorted((tuple(r) for r in got.collect()), key=repr) == _by_loops(docs, target)


def test_repeated_rows_and_empty_tables(spark):
    long = "same words again and again " * 6
    docs = spark.createDataFrame([(None, 5, long, None)] * 8, SCHEMA)
    none = docs.limit(0)
    assert sorted(r["rank"] or 0 for r in resampling.resample(docs, none.select("text")).collect()) == [0] * 6 + [1, 2]
    assert resampling.resample(none, docs.select("text")).collect() == []


def test_draw_moves_towards_the_target(spark):
    docs = spark.createDataFrame([(None, i, ("cat sat mat " if i % 2 else "tax law court ") * 10, 0) for i in range(400)], SCHEMA)
    target = spark.createDataFrame([("tax law court " * 4_000,)], "text string")
    drawn = [r["doc_id"] % 2 for r in resampling.resample(docs, target).where("rank is not null").collect()]
    assert len(drawn) == 100 and sum(drawn) < 25
