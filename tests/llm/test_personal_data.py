"""Personal data: patterns against plain regular expressions, the tagger against all paths and held-out text.

All addresses, numbers and names here are made up for the test.
"""

import itertools
import random
import re

import numpy as np
import pytest

from petmart.llm import personal_data as pd
from petmart.llm.span_tagger import SpanTagger


@pytest.fixture(scope="module")
def tagger():
    return pd.train_tagger(pd.drawn_windows())


def _luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def _plain_spans(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = [(m.start(), k, m.end()) for k, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m[0])]
    return sorted(found, key=lambda s: (s[0], list(kinds).index(s[1])))


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(3)
    pieces = ["a@b.co", "@", ".", "_x", "1.2.3.4", "0255", ".9", "4111 1111 1111 1111", "-", "+", "+1 (", ") 555", "0", "é", " ", "%", "300", "12345678"]
    for _ in range(4_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert pd.pattern_spans(text) == _plain_spans(text), text


def test_long_runs_take_linear_time():
    for run in ("a" * 10**6, "1" * 10**6, "1." * 10**6, "a@" * 10**6, "+1 " * 10**6, "+1" + "(" * 10**6):
        pd.pattern_spans(run)


def test_likelihood_and_best_labels_equal_a_search_over_all_paths():
    rng = np.random.default_rng(0)
    tagger = SpanTagger(3, 4, kind=np.float64)
    codes, labels = rng.integers(0, 130, (2, 5)), rng.integers(0, 3, (2, 5))
    scores, moves = tagger.scores(codes), tagger.weights["moves"]
    expected, best = 0.0, []
    for b in range(2):
        totals = {p: sum(scores[t, b, p[t]] for t in range(5)) + sum(moves[p[t], p[t + 1]] for t in range(4)) for p in itertools.product(range(3), repeat=5)}
        expected += np.log(sum(map(np.exp, totals.values()))) - totals[tuple(labels[b].tolist())]
        best.append(max(totals, key=totals.get))
    loss, gradient = tagger.gradient(codes, labels)
    assert abs(loss - expected) < 1e-9 and tagger.best_labels(codes)[0].tolist() == [list(p) for p in best]
    for name, weights in tagger.weights.items():
        at = (0, codes[0, 1], 3) if name == "input" else (0,) * weights.ndim
        kept = weights[at]
        around = []
        for step in (1e-5, -1e-5):
            weights[at] = kept + step
            around.append(tagger.gradient(codes, labels)[0])
        weights[at] = kept
        assert abs((around[0] - around[1]) / 2e-5 - gradient[name][at]) < 1e-6


def test_windows_cover_every_mark():
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice("aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1@") for _ in range(rng.randrange(900)))
        marked = [at for at in range(0, len(text), pd.STEP) if re.search("[0-9@]", text[at : at + pd.WIDTH])]
        assert pd.window_starts(text) == marked


def test_addresses_without_digit_or_at_sign_are_found(tagger):
    for spelt in ("anna.berg (at) example.com", "anna.berg at mail.example.org", "tom_hill [at] example.net"):
        text = "word " * 60 + f"please write to {spelt} " + "word " * 60
        ((start, kind, end),) = pd.personal_spans([text], tagger)[0]
        assert kind == "maybe_email" and 310 < start <= 316 and end == 316 + len(spelt), spelt
    assert pd.personal_spans(["We met at home. Then we looked at it. " * 9], tagger) == [[]]


def test_windows_passed_over_add_nothing(tagger, monkeypatch):
    rng = np.random.default_rng(4)
    texts = []
    for window, spans in pd.drawn_windows(80, seed=31):
        for start, kind, end in spans:
            window = window[:start] + pd._respelt(kind, window[start:end], rng) + window[end:]
        texts.append("some words that go before, " * 5 + window + " and others that come after." * 5)
    chosen = pd.personal_spans(texts, tagger)
    monkeypatch.setattr(pd, "window_starts", lambda text: list(range(0, len(text), pd.STEP)))
    assert any(chosen) and pd.personal_spans(texts, tagger) == chosen


def test_reconciled_spans_have_the_highest_total():
    rng = random.Random(2)
    for _ in range(300):
        spans = [(s := rng.randrange(40), rng.choice(pd.BASE_KINDS), s + rng.randrange(1, 12), rng.randrange(1, 9)) for _ in range(7)]
        joined = {k: {i for s, kind, e, _ in spans if kind == k for i in range(s, e)} for k in pd.BASE_KINDS}
        got = pd.reconcile(spans)
        assert all(a[2] <= b[0] for a, b in itertools.pairwise(got))
        assert all(set(range(s, e)) <= joined[k] and s - 1 not in joined[k] and e not in joined[k] for s, k, e, _ in got)
        whole = [s for k in pd.BASE_KINDS for s in pd.reconcile([x for x in spans if x[1] == k])]
        sets = (c for n in range(len(whole) + 1) for c in itertools.combinations(sorted(whole), n))
        best = max(sum(s[3] for s in c) for c in sets if all(a[2] <= b[0] for a, b in itertools.pairwise(c)))
        assert sum(s[3] for s in got) == best


def test_tagger_finds_respelt_data_in_new_text(tagger):
    rng = np.random.default_rng(9)
    found = expected = 0
    for window, spans in pd.drawn_windows(300, seed=77):
        if not spans:
            continue
        ((start, kind, end),) = spans
        new = pd._respelt(kind, window[start:end], rng)
        if pd.plausible(kind, new):
            text = "word " * 40 + window[:start] + new + window[end:]
            expected += 1
            found += any(s == 200 + start and e == 200 + start + len(new) for s, _, e in pd.personal_spans([text], tagger)[0])
    assert expected > 150 and found / expected > 0.7


def test_scan_of_odd_rows(spark, tagger):
    texts = [None, "", "é mail: jo@example.com, +1 (377) 555-0271", "x " * 300_000 + "10.0.0.255", "no data 2021-01-05 at 12:30", "no data 2021-01-05 at 12:30"]
    docs = spark.createDataFrame([(i if i < 5 else 4, "s", t) for i, t in enumerate(texts)], "doc_id long, spans string, text string")
    rows = sorted(pd.scan_documents(docs, tagger).collect())
    assert [r["spans"] for r in rows] == ["", "", "email:8:22,phone:24:41", "ip:600000:600010", "", ""]
    assert [tuple(r)[1:5] for r in rows[2:4]] == [(1, 0, 0, 1), (0, 1, 0, 0)]
    assert pd.scan_documents(docs.limit(0), tagger).count() == 0
    assert pd.sample_windows(docs.limit(0)) == []
    assert ("no data 2021-01-05 at 12:30", []) in pd.sample_windows(docs)
