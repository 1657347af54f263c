"""Token ids in binary files with random access to every token.

The ids are stored as directly addressable codes.  An id is split into chunks of eight
bits.  Level 0 of a file holds the lowest chunk of every id, level 1 the next chunk of
those ids that need one, and so on.  A bitmap per level says which ids continue, and a
rank directory counts its set bits up to every 512th, so the place of an id's next chunk
is found with one lookup and at most 512 bits counted.  No block is ever decoded to
reach a token.

A file holds the documents of one stretch of ids in ascending order.  Layout, all
numbers little-endian: the magic ``DACTOK01``, then six counts as unsigned 64-bit
integers (documents, tokens, and chunks at levels 0 to 3), then the document ids and the
documents' end positions as 64-bit integers, and per level the chunks, the bitmap and the
rank directory (unsigned 64-bit).

Defined results for odd input: null and empty texts hold the end id alone; rows that
repeat an id follow each other in the order of their texts; an empty table makes no file.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petmart.llm.batches import slices, texts_of
from petmart.llm.word_codes import WordCodes
from petmart.runtime import materialize, scratch_path
from petmart.sources.inputs import read_input

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
FILE_TOKENS = 1 << 23  # a file is closed once it holds this many

_BORDER = "<|startoftext|>"  # a special token put between words, so that many are encoded in one call
_WORD_END = "</w>"  # what the last token of each word ends with, in vocabularies that mark it
_AFTER_WORD = re.compile(r"(?<=[a-zß-öø-ɏа-яё])([,.]) ")  # letters that no normal form splits
_MAGIC = b"DACTOK01"
_LEVELS = 4
_RANK_BITS = 512


def pack(doc_ids: np.ndarray, ends: np.ndarray, tokens: np.ndarray) -> bytes:
    """The file for documents whose tokens end at ``ends``."""
    levels, rest = [], tokens.astype(np.uint32)
    for _ in range(_LEVELS):
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % (_RANK_BITS // 8)))
        counts = np.bitwise_count(bitmap.view("<u8")).reshape(-1, _RANK_BITS // 64).sum(axis=1)
        ranks = np.concatenate(([0], np.cumsum(counts))).astype("<u8")
        levels.append((rest.astype(np.uint8), bitmap, ranks))
        rest = rest[more] >> 8
    head = np.array([len(doc_ids), len(tokens), *(len(level[0]) for level in levels)], "<u8")
    parts = [_MAGIC, head, doc_ids.astype("<i8"), ends.astype("<i8"), *(x for level in levels for x in level)]
    return b"".join(p if isinstance(p, bytes) else p.tobytes() for p in parts)


class TokenFile:
    """Reads tokens of one packed file by position."""

    def __init__(self, data: bytes | memoryview):
        if bytes(data[:8]) != _MAGIC:
            raise ValueError("not a token file")
        head = np.frombuffer(data, "<u8", 2 + _LEVELS, 8).astype(int)
        at = 8 + head.nbytes

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, count, at)
            at += out.nbytes
            return out

        self.doc_ids, self.ends = take("<i8", head[0]), take("<i8", head[0])
        self.levels = []
        for size in head[2:].tolist():
            blocks = -(-size // _RANK_BITS)
            self.levels.append((take("u1", size), take("u1", blocks * _RANK_BITS // 8), take("<u8", blocks + 1)))

    def _rank(self, level: int, position: int) -> int:
        """Continuing ids before a position of a level."""
        _, bitmap, ranks = self.levels[level]
        block, bits = divmod(position, _RANK_BITS)
        start = block * _RANK_BITS // 8
        whole, rest = divmod(bits, 8)
        count = int(ranks[block]) + int(np.bitwise_count(bitmap[start : start + whole]).sum(dtype=int))
        return count + (int(bitmap[start + whole]) & ((1 << rest) - 1)).bit_count() if rest else count

    def token(self, position: int) -> int:
        """One token, by its position in the file."""
        value = 0
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            value |= int(chunks[position]) << (8 * level)
            if not bitmap[position >> 3] >> (position & 7) & 1:
                break
            position = self._rank(level, position)
        return value

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The tokens from ``start`` up to ``stop``."""
        out = np.zeros(stop - start, np.uint32)
        where = np.arange(stop - start)
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            if start >= stop:
                break
            out[where] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(bitmap[start >> 3 : (stop + 7) >> 3], bitorder="little")
            more = bits[start & 7 : (start & 7) + stop - start].astype(bool)
            where = where[more]
            start = self._rank(level, start)
            stop = start + len(where)
        return out


@lru_cache(maxsize=2)
def _word_codes(path: str) -> WordCodes:
    """Ids of single words by the tokenizer of a file; white space separates its words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    border = tokenizer.token_to_id(_BORDER)

    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(_WORD_END)]] = True

    def encode_letters(words: list[str], where: list[int], out: list[bytes]) -> list[int]:
        """Encode words of letters with blanks between them; returns those whose ends the tokens don't show."""
        runs = [where[i : i + 200] for i in range(0, len(where), 200)]
        left = []
        for run, e in zip(runs, tokenizer.encode_batch_fast([" ".join(words[i] for i in run) for run in runs], add_special_tokens=False), strict=True):
            ids = np.array(e.ids, "<u4")
            ends = (np.flatnonzero(last[ids]) + 1).tolist()
            if len(ends) != len(run) or ends[-1] != len(ids):
                left += run
                continue
            data = ids.tobytes()
            for i, start, stop in zip(run, [0, *ends], ends, strict=False):
                out[i] = data[4 * start : 4 * stop]
        return left

    def encode(words: list[str]) -> list[bytes]:
        out = [b""] * len(words)
        letters = [i for i, w in enumerate(words) if w.isalpha()]
        others = [i for i, w in enumerate(words) if not w.isalpha()] + encode_letters(words, letters, out)
        plain = [i for i in others if _BORDER not in words[i]]
        runs = [plain[i : i + 1_000] for i in range(0, len(plain), 1_000)] if border is not None else []
        done = {i for run in runs for i in run}
        runs += [[i] for i in others if i not in done]
        for run, e in zip(runs, tokenizer.encode_batch_fast([_BORDER.join(words[i] for i in run) for run in runs], add_special_tokens=False), strict=True):
            ids = np.array(e.ids, "<u4")
            cuts = np.flatnonzero(ids == border).tolist() if len(run) > 1 else []
            data = ids.tobytes()
            for i, start, stop in zip(run, [0, *(c + 1 for c in cuts)], [*cuts, len(ids)], strict=True):
                out[i] = data[4 * start : 4 * stop]
        return out

    return WordCodes(encode)


def _common_spelling(text: str) -> str:
    """The text with fewer different words but the same ids.

    The tokenizer lower-cases words and parts them from punctuation, so both may be done
    beforehand.  Texts where case could matter (special tokens, a capital sigma) stay as they are.
    """
    if "<|" in text or "Σ" in text:
        return text
    return _AFTER_WORD.sub(r" \1 ", text.replace("\n", " ").lower())


def encode_texts(texts: list[str], path: str, end_id: int = END_ID) -> list[np.ndarray]:
    """Ids of each text with the end id appended."""
    codes = _word_codes(path).join([_common_spelling(t).replace("\n", " ").split(" ") for t in texts])
    end = np.array([end_id], "<u4").tobytes()
    return [np.frombuffer(ids + end, "<u4") for ids in codes]


def _put(folder: str, data: bytes) -> str:
    """Write one file under a new name and return its address; a retried task leaves an unused file at most."""
    store, path = fs.FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}.tokens"
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(data)
    return f"{folder}/{name}"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text and write the ids in ascending order of doc_id.

    ``folder`` is an address on storage that all executors share.  Returns one row per
    file: path, and start, the number of tokens in all files before it.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, ends, tokens, total, number = [], [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = _put(folder, pack(np.array(ids, np.int64), np.array(ends, np.int64), np.concatenate(tokens)))
            columns = [pa.array([number], pa.int32()), pa.array([name]), pa.array([total], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["number", "path", "tokens"])

        for batch in batches:
            for part in slices(batch, "text"):
                for doc_id, encoded in zip(part.column("doc_id").to_pylist(), encode_texts(texts_of(part, "text"), tokenizer, end_id), strict=True):
                    total += len(encoded)
                    ids.append(doc_id)
                    ends.append(total)
                    tokens.append(encoded)
                    if total >= FILE_TOKENS:
                        yield close()
                        ids, ends, tokens, total, number = [], [], [], 0, number + 1
        if ids:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(run, "number int, path string, tokens long").withColumn("part", F.spark_partition_id())
    files = materialize(files, "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read from its file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, first in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                store, path = fs.FileSystem.from_uri(address)
                with store.open_input_file(path) as source:
                    file = TokenFile(source.read())
                starts = np.concatenate(([0], file.ends[:-1])).astype(np.int64)
                sums = [zlib.crc32(file.tokens(a, b).astype("<u4")) for a, b in zip(starts.tolist(), file.ends.tolist(), strict=True)]
                columns = [pa.array(file.doc_ids), pa.array(starts + first), pa.array(file.ends - starts), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism * 2, "path")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def store_corpus_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's ids and read them back; ``tokenizers`` is the folder of tokenizer files (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    target = scratch_path(spark, "tokens")
    return read_token_files(write_token_files(read_input(spark, folder, "documents"), target, path))
