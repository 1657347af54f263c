"""Token counts of whole texts, however long, by a SentencePiece byte-pair model.

A text of ordinary length is cut before its spaces, where no piece reaches across, and
every different word is counted once.  A huge document is encoded in overlapping chunks
instead, with the offsets of all tokens.  Two neighbouring chunks are spliced at a token
that both have at the same place with the same id.  Such a place is proven stable: an
encoding by merges is right exactly if every two neighbouring pieces are, and after the
splice each pair of neighbours comes from one of the two encodings.  If the overlap holds
no common token, it is widened, and then the chunks are, up to encoding the text at once.

Null and empty texts have no tokens; rows that repeat an id are counted row by row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.llm.batches import slices, texts_of
from petmart.sources.inputs import read_input

MODEL_FILE = "piece_bpe_32k.model"
LIMIT = 4096
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
MOST_WORDS = 400_000

_WORD = re.compile(r" +[^ ]*")


class TokenCounter:
    """Counts tokens without begin or end ids."""

    def __init__(self, path: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes_of = np.array([1 if self.model.is_byte(i) else len(p.replace("▁", " ").encode()) for i, p in enumerate(pieces)])
        self.telling = np.array([bool(p.strip("▁")) for p in pieces])
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        words = [_WORD.findall(" " + t.replace("▁", " ")) if 0 < len(t) <= self.chunk else [] for t in texts]
        new = set().union(*words) - self.known.keys()
        if len(self.known) + len(new) > MOST_WORDS:
            self.known.clear()
            new = set().union(*words)
        ordered = list(new)
        # The model puts one space before a text by itself.
        self.known.update(zip(ordered, map(len, self.model.encode([w[1:] for w in ordered], num_threads=1)), strict=True))
        self.known[" "] = 1  # a last space on its own, which leaves nothing to encode
        get = self.known.__getitem__
        return [self.count_long(t) if len(t) > self.chunk else sum(map(get, w)) for t, w in zip(texts, words, strict=True)]

    def _encode(self, text: str, first_byte: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk and the byte at which each token ends in the whole text."""
        ids = np.array(self.model.encode(text, num_threads=1), np.int64)
        return ids, first_byte - 1 + np.cumsum(self.bytes_of[ids])

    def count_long(self, text: str, chunk: int | None = None) -> int:
        """Tokens of one huge text, from overlapping chunks."""
        text, chunk = text.replace("▁", " "), chunk or self.chunk
        start, stop, start_byte = 0, min(chunk, len(text)), 0
        ids, ends = self._encode(text[:stop], 0)
        total, spliced = 0, -1  # tokens counted so far, and the byte up to which they reach
        while stop < len(text):
            overlap = min(self.overlap, chunk // 2)
            while True:
                begin = stop - overlap
                begin_byte = start_byte + len(text[start:begin].encode("utf-8", "replace"))
                next_ids, next_ends = self._encode(text[begin : begin + chunk], begin_byte)
                _, a, b = np.intersect1d(ends, next_ends, assume_unique=True, return_indices=True)
                whole = ends[a] - self.bytes_of[ids[a]] >= max(begin_byte, spliced)
                shared = np.flatnonzero((ids[a] == next_ids[b]) & self.telling[ids[a]] & whole)
                if len(shared):
                    break
                if 2 * overlap > chunk // 2:
                    return self.count_long(text, 2 * chunk)
                overlap *= 2
            splice = int(ends[a[shared[len(shared) // 2]]])
            total += int(((ends > spliced) & (ends <= splice)).sum())
            ids, ends, spliced = next_ids, next_ends, splice
            start, start_byte, stop = begin, begin_byte, min(begin + chunk, len(text))
        return total + int((ends > spliced).sum())


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter of a model file, built once per process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit per document; ``model_path`` must be readable on every executor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(model_path)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = texts_of(part, "text")
                counts = np.array(counter.count(texts), np.int64)
                sizes = pa.array([len(t.encode("utf-8")) for t in texts], pa.int64())
                columns = [part.column("doc_id"), sizes, pa.array(counts), pa.array(counts > limit)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def count_corpus_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document; ``tokenizers`` is the folder of model files (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return count_tokens(read_input(spark, folder, "documents"), path)
