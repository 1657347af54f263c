"""Operators on documents, against brute force and on odd rows."""

import random

import numpy as np
import pytest
import xxhash

from petmart.llm import contamination, line_dedup, simhash_dedup, toxicity
from petmart.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_match_brute_force(spark):
    rng = random.Random(4)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(30)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: r for n, r in reachable(nodes, [x for x in links if x[0] != x[1]]).items()}


def simhash(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "One", "one", "Two words", "É a b c"]
    for _ in range(12):
        base = prose(rng, 300).split()
        texts.append(" ".join(base))
        for _ in range(6):
            base[rng.randrange(300)] = "changed"
            texts.append(" ".join(base))
    rows = simhash_dedup.near_duplicate_groups(table(spark, texts)).collect()
    codes = [simhash(t or "") for t in texts]
    assert {r["id"]: r["fingerprint"] & (2**64 - 1) for r in rows} == dict(enumerate(codes))
    links = [(a, b) for a in range(len(texts)) for b in range(a) if (codes[a] ^ codes[b]).bit_count() <= 3]
    assert {r["id"]: r["component_id"] for r in rows} == reachable(range(len(texts)), links)


def test_large_shards_are_searched_in_several_trees(spark):
    rng = random.Random(2)
    codes = list({sum(1 << b for b in rng.sample(range(12), 4)) for _ in range(200)})
    frame = spark.createDataFrame([(c,) for c in codes], "fingerprint long")
    links = [tuple(r) for r in simhash_dedup.near_fingerprints(frame, 2, tree_size=7).collect()]
    assert all(0 < (a ^ b).bit_count() <= 2 for a, b in links)
    every = [(a, b) for a in codes for b in codes if a < b and (a ^ b).bit_count() <= 2]
    assert reachable(codes, links) == reachable(codes, every)


def test_repeated_lines_stay_once(spark):
    rng = random.Random(3)
    notice, own = prose(rng, 60), [prose(rng, 12) for _ in range(6)]
    other = notice.upper().replace(" ", ", ") + " 17!"
    texts = [f"{own[0]}\n{notice}", f"{other}\n{own[1]}\nshort\n{notice}", None, "", f"short\n{own[2]}\n{own[2]}", notice]
    docs = table(spark, texts).withColumn("lines_removed", docs_note()).withColumn("keeper", docs_note())
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [got[i]["text"] for i in range(6)] == [texts[0], f"{own[1]}\nshort", None, "", own[2], ""]
    assert [got[i]["lines_removed"] for i in range(6)] == [0, 2, 0, 0, 2, 1]


def docs_note():
    from pyspark.sql import functions as F

    return F.lit("note")


def word_hash(word):
    base, mask = 0x9E3779B97F4A7C15, 2**64 - 1
    code = sum(byte * pow(base, i, 2**64) for i, byte in enumerate(word.encode(), 1)) & mask
    for shift in (32, 29):
        code = (code ^ code >> shift) * base & mask
    return code ^ code >> 32


def test_different_lines_match_brute_force(spark):
    rng = random.Random(8)
    texts = [prose(rng, n) for n in (5, 6, 64, 65, 128, 255, 256, 700)] + ["same " * 300 + "end", "é " * 5 + "x" * 5_000]
    got = line_dedup.different_lines(table(spark, [*texts, "\n".join([texts[2]] * 5)])).collect()
    for row in got:
        first = row["first_doc"]["id"]
        signs = [word_hash(w) % 50_000 + 256 for w in texts[first].split()]
        assert row["words"] == "".join(map(chr, signs))
        assert row["sketch"] & (2**64 - 1) == sum(1 << b for b in range(64) if sum(s % 64 == b for s in signs) % 2)
        assert row["occurrences"] == (6 if first == 2 else 1)
    assert len(got) == len(texts)


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_all_lines_of_enough_edit_similarity_are_grouped(spark):
    rng = random.Random(5)
    texts = []
    for n in (5, 6, 9, 10, 14, 20, 25, 47, 60):
        base = prose(rng, n).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(n // 8, n // 4 + 1)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1)).split()
            texts.append(" ".join(copy))
    words = [t.split() for t in texts]
    near = [
        (a, b)
        for b in range(len(texts))
        for a in range(b)
        if words[a] == words[b]
        or min(len(words[a]), len(words[b])) >= 5
        and 5 * word_edits(words[a], words[b]) <= max(len(words[a]), len(words[b]))
    ]
    roots = reachable(range(len(texts)), near)
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert len(near) > 40 and {i for i, t in got.items() if t} == set(roots.values())


def test_ranks_of_word_pairs_do_not_change_which_lines_are_removed(spark, monkeypatch):
    rng = random.Random(11)
    texts = []
    for _ in range(6):
        base = prose(rng, 20).split()
        texts += [" ".join(base), " ".join([*base[:7], "other", *base[8:]]), " ".join(base[:10])]
    docs = table(spark, texts)
    got = sorted(map(tuple, line_dedup.drop_repeated_lines(docs).collect()))
    ranks = np.random.default_rng(1).integers(0, 100, 1 << 22).astype(np.uint16)
    monkeypatch.setattr(line_dedup, "_common_pairs", lambda *_: ranks)
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(docs).collect())) == got
    assert sum(not text for _, text, *_ in got) == 6


def test_pairs_of_words_are_counted_in_whole_texts(spark):
    rng, base, mask = random.Random(12), 0x9E3779B97F4A7C15, 2**64 - 1
    texts = [prose(rng, 900) + " again and" * 200 * n + "\n" + prose(rng, 3) for n in range(4)]
    expected = np.zeros(1 << 22, np.float32)
    for line in "\n".join(texts).split("\n"):
        signs = [word_hash(w) % 50_000 + 256 for w in line.split()]
        for a, b in zip(signs, signs[1:], strict=False):
            code = ((a << 16) + b) * base & mask
            expected[((code ^ code >> 32) * base & mask) >> 42] += 1
    got = line_dedup._common_pairs(table(spark, [*texts, None, ""]).repartition(3), "text")
    assert expected.max() > 1_000 and np.array_equal(got, expected.view(np.uint32) >> 16)


def test_short_lines_are_removed_when_their_words_are_equal(spark):
    texts = ["All rights reserved.\n\n1.", "all rights, reserved\n\n1.", "All rights sold", "无空格的一行", "无空格的一行"]
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "\n1.", 2: texts[2], 3: texts[3], 4: ""}


def test_rows_that_share_an_id_lose_only_their_own_repeated_lines(spark):
    rng = random.Random(9)
    again, *own = [prose(rng, 12) for _ in range(6)]
    texts = [again, f"{again}\n{own[0]}", f"{own[1]}\n{again}", f"{again}\n{own[2]}", f"{own[3]}\n{again}"]
    docs = spark.createDataFrame(list(zip([1, 2, 2, None, None], texts, strict=True)), "doc_id long, text string")
    got = sorted(r["text"] for r in line_dedup.drop_repeated_lines(docs).collect())
    assert got == sorted([again, *own[:4]])


def test_items_are_found_in_short_and_long_documents(spark):
    rng = random.Random(6)
    items = [prose(rng, n) for n in (4, 5, 9, 14, 40, 200)]
    texts = [None, "", items[1].upper(), prose(rng, 20_000) + "\n" + items[3].replace(" ", ", ") + " " + prose(rng, 9_000)]
    half = " ".join(items[5].split()[:100])
    texts += [prose(rng, 50) + " " + items[4], half, items[0], " ".join(items[5].split()[:180]), prose(rng, 3_000) + " " + items[2]]
    found = contamination.find_items(table(spark, texts), spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(2, 1), (3, 3), (4, 4), (7, 5), (8, 2)}


def test_toxicity_learns_and_keeps_every_document(spark):
    rng = random.Random(7)
    bad = ["grumble", "snarl", "hiss"]  # made-up words that stand for insults
    texts, labels = [None, ""], [(0, 0), (1, 0)]
    for i in range(2, 700):
        words = prose(rng, rng.randint(5, 90)).split()
        if i % 5 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(bad) + ".")
        texts.append(" ".join(words))
        labels.append((i, int(i % 5 == 0)))
    docs, marks = table(spark, texts), spark.createDataFrame([*labels, (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, marks)
    rows = toxicity.score_documents(docs, model).collect()
    wrong = [r["doc_id"] for r in rows if r["toxic"] != (r["doc_id"] % 5 == 0 and r["doc_id"] > 0)]
    assert len(rows) == len(texts) and len(wrong) < 15
    kept = toxicity.score_documents(docs, model, keep="clean")
    assert kept.columns == docs.columns and kept.count() == sum(not r["toxic"] for r in rows)
    long_text = "calm " * 200_000 + "snarl"
    assert model.score([long_text])[0] == pytest.approx(model.score(["calm calm calm snarl"])[0], abs=0.05)
    assert np.isfinite(model.score(["", "x"])).all()


def test_toxicity_learns_from_every_labelled_document(spark):
    # The words are made up; each of the 300 that stand for insults is in 13 or 14 of 40,000 texts.
    docs = spark.range(40_000).selectExpr("id doc_id", "concat('calm word', id % 3000) text", "'en' lang")
    model = toxicity.fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 3000 < 300) toxic"))
    words = [f"calm word{i}" for i in range(3000)]
    found = model.score(words) >= 0.5
    assert found[:300].mean() > 0.9 and found[300:].mean() < 0.02


def test_documents_without_labels_score_zero(spark):
    docs = table(spark, ["a b", None])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["score"] for r in toxicity.score_documents(docs, model).collect()] == [0.0, 0.0]


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert simhash_dedup.near_duplicate_groups(docs).count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    assert contamination.find_items(docs, items).count() == 0
