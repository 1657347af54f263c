"""Steps of the cleaning pipeline on a few made-up documents."""

import random

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(words))


def test_steps_remove_what_they_are_for_and_keep_the_rest(spark, tmp_path):
    notice, item, copied = _prose(1, 30), _prose(2, 20), _prose(3, 300)
    texts = {1: f"{_prose(4, 40)}\n{notice}", 2: f"{notice}\n{_prose(5, 40)}", 3: copied, 4: copied.upper(), 5: f"{_prose(6, 90)} {item} {_prose(7, 90)}", None: _prose(8, 50), 7: None, 8: ""}
    docs = spark.createDataFrame([(i, t, None, "s", None if t is None else len(t)) for i, t in texts.items()], SCHEMA)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    cut = pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    got = {r["doc_id"]: r for r in cut.collect()}
    assert cut.columns == docs.columns and len(got) == len(texts)
    assert got[1]["text"] == texts[1] and got[2]["text"] == _prose(5, 40) and got[2]["n_chars"] == len(got[2]["text"])

    alone = pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert alone.columns == docs.columns
    assert sorted(map(str, (r["doc_id"] for r in alone.collect()))) == sorted(map(str, [1, 2, 3, 5, None, 7]))

    clean = pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == set(texts) - {5}
