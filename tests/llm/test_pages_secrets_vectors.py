"""Page text, secrets and nearest neighbours, against brute force and on odd rows."""

import random
from itertools import product

import numpy as np

from petmart.llm import nearest, page_text, secrets


def test_main_text_leaves_out_everything_else():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
    <header class="top">Site name</header><nav><ul><li><a href="/">Home</a><li><a href="/a">All</a></ul></nav>
    <div class="cookie-notice">We use cookies</div><!-- note --><div id="main"><article><header><h1>A&nbsp;title</h1></header>
    <p>First <b>par</b>agraph &amp; more,<br>next   line<p>Second.</p><form><label>Mail</label><input></form></article>
    <aside><p>Read this as well, it is long enough to look like a paragraph of text.</p></aside>
    <section class="comments"><p>Nice one, thanks for writing this long text!</p></section></div>
    <div class="ad">Buy now</div><footer>&copy; 2020</footer>"""
    assert page_text.main_text(page) == "A title First paragraph & more, next line Second."
    assert [page_text.main_text(x) for x in ("", "<p>", "<article><p>Cut o")] == ["", "", "Cut o"]


def test_minimum_cut_has_the_least_cost():
    rng = random.Random(1)
    for _ in range(40):
        n = rng.randint(1, 7)
        gains = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.6]

        def cost(labels, gains=gains, edges=edges):
            own = sum(abs(g) for g, x in zip(gains, labels, strict=True) if (g > 0) != x)
            return own + sum(w for a, b, w in edges if labels[a] != labels[b])

        best = min(map(cost, product([False, True], repeat=n)))
        assert abs(cost(page_text.minimum_cut(gains, edges)) - best) < 1e-6


def test_pages_with_nulls(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<article>é</article>"), (2, "u", "")], "page_id long, url string, html string")
    got = sorted((r["page_id"], r["text"], r["n_chars"]) for r in page_text.extract_main_text(pages).collect())
    assert got == [(1, "", 0), (2, "", 0), (2, "é", 1)]
    assert page_text.extract_main_text(pages.limit(0)).count() == 0


def test_secrets_by_pattern_and_by_model(spark):
    # All credentials here are made up for the test.
    model = secrets.RandomStrings([*secrets.drawn_strings(), *((w, False) for w in ["configuration", "getElementById", "internationalisation", "read_token_files"] * 50)])
    texts = [
        "é API_KEY = 'abcdefghijkl' and token: short",
        "id AKIAABCDEFGHIJKLMN and AKIASHORT",
        "0123456789abcdef 0123",
        "see x9Qz7LmP2vKd8RtW4bYc now and internationalisation_configuration",
        None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(secrets.scan_documents(docs, model).collect())
    assert [r["spans"] for r in rows] == ["assign:2:25", "access:3:21", "hex:0:16", "random:4:24", ""]
    assert [(r["n_assign"], r["n_access"], r["n_hex"]) for r in rows] == [(1, 0, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0)]
    assert rows[3]["base_sha256"] == rows[4]["base_sha256"]


def brute_force(vectors, query, k):
    scores = {i: float(np.dot(v, vectors[query]) / np.linalg.norm(v) / np.linalg.norm(vectors[query])) for i, v in vectors.items() if i != query}
    return sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:k]


def test_nearest_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: v for i, v in enumerate(rng.normal(size=(1_500, 16)) + 3 * rng.normal(size=(30, 16))[np.arange(1_500) % 30])}
    for i in range(0, 400, 2):
        vectors[i] = vectors[0]  # one vector that very many rows share
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in vectors.items()}
    odd = [(2_000, None), (2_001, [0.0] * 16), (2_002, [None] * 16), (2_003, [float("nan")] * 16), (2_004, [float("inf")] * 16), (None, [1.0] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(rows, rows.where("vec_id % 50 = 0")).collect()
    found = {}
    for r in sorted(got):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(found) == set(range(0, 1_500, 50)) and all(len(x) == 5 for x in found.values())
    hits = sum(len(set(x) & set(brute_force(vectors, q, 5))) for q, x in found.items())
    assert hits >= 0.95 * 5 * len(found)
    assert found[0] == [2, 4, 6, 8, 10]


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in nearest.nearest_neighbours(rows, rows.where("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert nearest.nearest_neighbours(rows.limit(0), rows).count() == 0
