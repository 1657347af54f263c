"""Phrase mining against counts by plain loops, and its filters against round trips."""

import random
import re
from collections import Counter
from itertools import chain

import numpy as np
import pytest

from petmart.llm import phrases

SCHEMA = "extra int, lang string, text string, doc_id long"


def _by_loops(rows, top):
    found, total = {}, Counter()
    for _, lang, text, _ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            runs = found.setdefault(lang, Counter())
            runs.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= phrases.LEAST}
        covered = set()
        for p, longer in often.items():
            for n in range(2, len(p)):
                covered |= {p[i : i + n] for i in range(len(p) - n + 1) if 100 * longer >= 80 * f[p[i : i + n]]}
        scored = []
        for p, a in often.items():
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def _made_up_rows():
    rng = random.Random(5)
    common = ["the", "New", "york", "über", "of", "a\x01b", "naïve", "日本", "'s", "-"]
    fixed = ["New York stock exchange", "once upon a time", "ha ha ha ha ha"]
    rows = []
    for i in range(700):
        words = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(common) if rng.random() < 0.8 else f"w{rng.randrange(900)}" for _ in range(rng.randrange(30))]
        rows.append((None, rng.choice(["en", "en", "de", None]), "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", "\r\n", "!"]) for w in words), i))
    return rows + [(1, "en", None, None), (1, "fr", "", 3), (1, None, " .. ", 3), *rows[:40], (2, "en", "one two " * 5_000, 9)]


@pytest.mark.parametrize("shared", [phrases.SHARED_WORDS, 0])
def test_phrases_equal_those_counted_by_loops(spark, monkeypatch, shared):
    monkeypatch.setattr(phrases, "SHARED_WORDS", shared)
    monkeypatch.setattr(phrases, "SHARD_KEYS", 3_000)
    rows = _made_up_rows()
    words, runs = phrases.count_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3))
    scored = phrases.score_phrases(words, runs)
    for top in (5, 2_000):
        assert sorted(tuple(r) for r in phrases.best_phrases(scored, top).collect()) == _by_loops(rows, top)


def test_empty_tables_have_no_phrases(spark):
    for rows in ([], [(1, None, None, None)]):
        words, runs = phrases.count_phrases(spark.createDataFrame(rows, SCHEMA))
        assert phrases.best_phrases(phrases.score_phrases(words, runs)).collect() == []


def test_keys_and_filters_lose_nothing():
    rng = np.random.default_rng(2)
    for size, bits in ((2, 12), (3, 20), (4, 31)):
        kind = phrases.RunKeys(size, bits)
        words = [rng.integers(1, 1 << bits, 5_000) for _ in range(size)]
        left, right = kind.pack(words)
        assert all((a == b).all() for a, b in zip(words, kind.unpack(left, right), strict=True))
        left, right, counts = kind.add_up(left, right, rng.choice([1, 254, 255, 2**40], 5_000))
        rest = kind.left_bits - 7
        data = phrases.pack_filter(left, right, counts, 7, rest, kind.right_bits)
        back = phrases.unpack_filter(data, 7, rest, kind.right_bits)
        assert all((a == b).all() for a, b in zip((left, right, counts), back, strict=True))
        assert len(data) < 5_000 * (sum(-(-b // 8) for b in (rest, kind.right_bits)) + 10)


def test_long_counts_keep_scores_exact(spark):
    words = spark.createDataFrame([("en", "a", 1, 9 * 10**15), ("en", "b", 2, 9 * 10**15 + 1), ("en", None, None, 10**17)], "lang string, word string, number int, f long")
    runs = spark.createDataFrame([([1, 2], 9 * 10**15 - 1)], "words array<int>, f long")
    (row,) = phrases.score_phrases(words, runs).collect()
    assert row["score"] == 2_000_000 * row["a"] // (row["l"] + row["r"])
    assert list(chain(row))[:2] == ["en", "a b"]
