"""Token ids, token files and token counts, against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from petmart.llm import pieces, token_counts, token_store

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PARTS = ["a", "aa", "the ", " ", "  ", "\n", "é", "漢字", "\U0001f600", "ing", "12", "==", "_", "http://", "ABC", "\t", " ", "'ll", "return", "   x", "▁", "<s>"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(3_000)]
    return ["", " ", *mixed, *(" " * n + "x" for n in range(40)), *("a" * n for n in range(40))]


@pytest.fixture(scope="module")
def model():
    return os.path.join(FOLDER, pieces.MODEL_FILE)


def test_pieces_equal_the_library(texts, model):
    encoder = pieces.PieceEncoder(model)
    got = encoder.encode(texts)
    assert [x.tolist() for x in got] == sentencepiece.SentencePieceProcessor(model_file=model).encode(texts)
    assert [encoder.decode(x) for x in got] == [t.replace("▁", " ") for t in texts]


def test_overlapping_chunks_count_like_the_whole_text(texts, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    counter = token_counts.TokenCounter(model, chunk=64, overlap=4)
    huge = ["".join(texts[i : i + 40]) for i in range(0, 2_000, 40)] + ["a" * 3_000, "漢字" * 700, "x" + " " * 900 + "y", "=-" * 800]
    assert [counter.count_long(t) for t in huge] == [len(x) for x in library.encode(huge)]
    assert counter.count(texts + huge) == [len(x) for x in library.encode(texts + huge)]


def test_any_token_is_read_without_its_neighbours():
    rng = np.random.default_rng(2)
    tokens = np.concatenate([rng.integers(0, 300, 3_000), rng.integers(0, 2**32, 2_000), np.zeros(600, int)]).astype(np.uint32)
    ends = np.array([0, 10, 10, 4_000, len(tokens)])
    file = token_store.TokenFile(token_store.pack(np.arange(5), ends, tokens))
    assert [file.token(i) for i in range(len(tokens))] == tokens.tolist()
    for a, b in [(0, 0), (3, 9), (511, 513), (0, len(tokens)), (2_999, 5_000)]:
        assert file.tokens(a, b).tolist() == tokens[a:b].tolist()


def test_stored_documents_read_back(spark, texts):
    path = os.path.join(FOLDER, token_store.TOKENIZER_FILE)
    rows = [(3 * i, t) for i, t in enumerate([None, *texts[:600]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = token_store.scratch_path(spark, "tokens-test")
    got = sorted(token_store.read_token_files(token_store.write_token_files(docs, target, path)).collect())
    encoded = Tokenizer.from_file(path).encode_batch([t or "" for _, t in rows], add_special_tokens=False)
    want, start = [], 0
    for (doc_id, _), e in zip(rows, encoded, strict=True):
        ids = np.array([*e.ids, token_store.END_ID], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_odd_tables(spark, model):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "a b")], "doc_id long, text string")
    assert sorted(tuple(r) for r in token_counts.count_tokens(docs, model).collect()) == [(1, 0, 0, False)] * 2 + [(2, 0, 0, False), (3, 3, 2, False)]
    assert [r["ids"] for r in pieces.encode_pieces(docs, model).orderBy("doc_id").collect()][:3] == [[], [], []]
    none = docs.limit(0)
    assert token_counts.count_tokens(none, model).count() == pieces.encode_pieces(none, model).count() == 0
    path = os.path.join(FOLDER, token_store.TOKENIZER_FILE)
    files = token_store.write_token_files(none, token_store.scratch_path(spark, "tokens-test"), path)
    assert token_store.read_token_files(files).count() == 0
