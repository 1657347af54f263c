"""SentencePiece encoding and decoding with a batched Viterbi search in numpy.

Texts are cut before every run of spaces, where no piece can reach across, and each
different word is encoded once.  Words of equal length advance together, one character
at a time: the hashes of all substrings that end there are looked up among the sorted
hashes of the model's pieces, and a vectorised maximum stores for every word the piece
to come from.

The model's pieces come from byte-pair merges, so the best path is not the one with the
largest sum of scores but the one that the merges would have produced.  That path is
the only one whose neighbouring pieces could not have merged across their border before
they were complete.  A piece therefore scores its length if its border is sound and
nothing otherwise.  Whether a border is sound follows from the merge order: going back
from two complete pieces to ever earlier halves at the border, no pair there may form a
piece that comes earlier in the order than the half it would have prevented.

Characters without a piece become the pieces of their UTF-8 bytes.  Null and empty texts
have no ids.  Decoding gives back exactly the text that was encoded, except that the
sign the pieces use for a space (U+2581), if a text holds it, comes back as a space.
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
from petmart.llm.word_codes import WordCodes
from petmart.sources.inputs import read_input

MODEL_FILE = "piece_bpe_32k.model"

_SPACE = "▁"  # how pieces spell a space
_WORD = re.compile(r" +[^ \n]*|[^ \n]+|\n")
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_NONE = -1  # no piece
_UNKNOWN = -2  # a character that no piece spells
_CELLS = 1 << 21  # characters searched together


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(np.uint64)


class PieceEncoder:
    """Encoder and decoder for one SentencePiece byte-pair model."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "<i4")
        self.spaces = {len(pieces[i]): i for i in normal if not pieces[i].strip(_SPACE)}
        normal = [i for i in normal if i not in self.spaces.values() or len(pieces[i]) == 1]
        self.longest = max(len(pieces[i]) for i in normal)
        self.power = np.cumprod(np.concatenate(([np.uint64(1)], np.full(self.longest, _BASE))))

        hashes = np.zeros(len(normal), np.uint64)
        lengths = np.array([len(pieces[i]) for i in normal])
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            hashes[rows] = self._prefix_hashes(_codes([pieces[normal[r]] for r in rows]))[:, -1]
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(normal)[order]
        self.hash_of = np.zeros(size, np.uint64)
        self.hash_of[normal] = hashes
        self.length = np.ones(size, np.int64)
        self.length[normal] = lengths
        # When a piece is merged: single characters are there from the start.
        self.time = np.full(size, -1)
        merged = sorted((i for i in normal if len(pieces[i]) > 1), key=lambda i: -model.get_score(i))
        self.time[merged] = np.arange(len(merged))
        self.left = np.full(size, _NONE)
        self.right = np.full(size, _NONE)
        self._split(pieces, merged)

        self.text_of = [p.replace(_SPACE, " ").encode("utf-8") for p in pieces]
        for byte, i in enumerate(self.byte_ids):
            self.text_of[i] = bytes([byte])
        self.known = WordCodes(self.encode_words)

    def _prefix_hashes(self, codes: np.ndarray) -> np.ndarray:
        """Hashes of every row's prefixes, the empty one first."""
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * _BASE + codes[:, i] + np.uint64(1)
        return out

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids by hash, or none."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.ids[at], _NONE)

    def _split(self, pieces: list[str], merged: list[int]) -> None:
        """Find the last merge inside every piece, earliest pieces first and equal lengths of cut together."""
        number = {pieces[i]: i for i in self.ids.tolist()}
        cuts = ((i, pieces[i][:k], pieces[i][k:]) for i in merged for k in range(1, len(pieces[i])))
        pairs = [(i, number[a], number[b]) for i, a, b in cuts if a in number and b in number]
        whole, a, b = (np.array(x) for x in zip(*pairs, strict=True))
        # Halves are complete before the whole, so their own halves are known after as many rounds as merges nest.
        early = (self.time[a] < self.time[whole]) & (self.time[b] < self.time[whole])
        whole, a, b = whole[early], a[early], b[early]
        depth = self.length[whole]
        for n in np.unique(depth):
            rows = np.flatnonzero(depth == n)
            good = rows[self._sound(a[rows], b[rows], self.time[whole[rows]])]
            self.left[whole[good]], self.right[whole[good]] = a[good], b[good]

    def _sound(self, a: np.ndarray, b: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether pieces a and b stay apart up to the given time, going back merge by merge at their border."""
        sound = np.ones(len(a), bool)
        rows = np.flatnonzero((a >= 0) & (b >= 0))
        a, b, until = a[rows], b[rows], until[rows]
        while len(rows):
            both = self._find(self.hash_of[a] * self.power[np.minimum(self.length[b], self.longest)] + self.hash_of[b])
            crossed = (both != _NONE) & (self.length[a] + self.length[b] <= self.longest) & (self.time[both] < until)
            sound[rows[crossed]] = False
            ta, tb = self.time[a], self.time[b]
            more = ~crossed & ((ta >= 0) | (tb >= 0))
            rows, a, b, ta, tb = rows[more], a[more], b[more], ta[more], tb[more]
            # Of equal merges the left one comes first, so the right one is undone first and is prevented by an equal pair.
            undo_b = tb >= ta
            until = np.where(undo_b, tb + 1, ta)
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
            lost = (a == _NONE) | (b == _NONE)  # a piece that merges never produce
            sound[rows[lost]] = False
            rows, a, b, until = rows[~lost], a[~lost], b[~lost], until[~lost]
        return sound

    def _search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last piece and its length for every prefix of words of equal length."""
        count, width = codes.shape
        prefix = self._prefix_hashes(codes)
        last = np.full((count, width + 1), _NONE)
        step = np.zeros((count, width + 1), np.int64)
        for end in range(1, width + 1):
            most = min(end, self.longest)
            starts = np.arange(end - 1, end - most - 1, -1)
            found = self._find(prefix[:, end, None] - prefix[:, starts] * self.power[1 : most + 1])
            found[:, 0] = np.where(found[:, 0] == _NONE, _UNKNOWN, found[:, 0])
            row, size = np.nonzero(found != _NONE)
            piece = found[row, size]
            usable = (piece == _UNKNOWN) | (self.time[piece] < 0) | (self.left[piece] != _NONE)
            row, size, piece = row[usable], size[usable], piece[usable]
            before = np.where(starts[size] > 0, last[row, starts[size]], _UNKNOWN)
            sound = self._sound(before, piece, np.full(len(row), len(self.time)))
            score = np.zeros(found.shape, np.int64)
            score[row, size] = np.where(sound, size + 1, 0)
            best = score.argmax(axis=1)
            last[:, end] = found[np.arange(count), best]
            step[:, end] = best + 1
        return last, step

    @lru_cache(maxsize=4096)
    def _space_run(self, count: int) -> list[int]:
        """Ids of lone spaces: their merges all rank alike, so the leftmost possible one is next each time."""
        run: list[int] = []
        waiting = [1] * count
        waiting.reverse()
        while waiting:
            run.append(waiting.pop())
            while len(run) > 1 and run[-2] + run[-1] in self.spaces:
                size = run.pop()
                run[-1] += size
        return [self.spaces[n] for n in run]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        bare = [w.lstrip(" ") for w in words]
        extra = [max(len(w) - len(b) - 1, 0) for w, b in zip(words, bare, strict=True)]
        spelled = [(_SPACE if w.startswith(" ") else "") + b for w, b in zip(words, bare, strict=True)]
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(spelled):
            by_length.setdefault(len(word), []).append(i)
        for width, every in by_length.items():
            for start in range(0, len(every), max(1, _CELLS // (width * self.longest))):
                rows = every[start : start + max(1, _CELLS // (width * self.longest))]
                codes = _codes([spelled[i] for i in rows])
                last, step = self._search(codes)
                at = np.full(len(rows), width)
                column = [np.arange(len(rows))]
                found = []  # (row, piece, start), from the last piece back
                rows_left = column[0]
                while len(rows_left):
                    piece = last[rows_left, at[rows_left]]
                    at[rows_left] -= step[rows_left, at[rows_left]]
                    found.append((rows_left, piece, at[rows_left].copy()))
                    rows_left = rows_left[at[rows_left] > 0]
                row, piece, start_at = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.lexsort((start_at, row))
                row, piece, start_at = row[order], piece[order].astype("<i4"), start_at[order]
                bounds = np.searchsorted(row, np.arange(len(rows) + 1))
                odd = set(row[piece == _UNKNOWN].tolist())
                data = piece.tobytes()
                for r, i in enumerate(rows):
                    a, b = bounds[r], bounds[r + 1]
                    ids = data[4 * a : 4 * b]
                    if r in odd:
                        ids = b"".join(
                            self.byte_ids[np.frombuffer(spelled[i][s].encode("utf-8", "replace"), np.uint8)].tobytes() if p == _UNKNOWN else p.tobytes()
                            for p, s in zip(piece[a:b], start_at[a:b], strict=True)
                        )
                    if extra[i]:
                        alone = piece[a] == self.spaces.get(1)
                        run = self._space_run(extra[i] + int(alone))
                        ids = np.array(run, "<i4").tobytes() + ids[4 * int(alone) :]
                    out[i] = ids
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        words = [_WORD.findall(" " + t.replace(_SPACE, " ")) if t else [] for t in texts]
        return [np.frombuffer(ids, "<i4") for ids in self.known.join(words)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids."""
        text = b"".join(map(self.text_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, built once per process."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids, n_tokens and restored: whether decoding the ids gives back the text.

    ``model_path`` must be readable on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = texts_of(part, "text")
                ids = encoder.encode(texts)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                same = [encoder.decode(x) == t for x, t in zip(ids, texts, strict=True)]
                columns = [part.column("doc_id"), lists, pa.array(np.diff(ends).astype(np.int64)), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "restored"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, ids array<int>, n_tokens long, restored boolean")


def encode_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document as piece ids; ``tokenizers`` is the folder of model files (default: TOKENIZER_DIR)."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_pieces(read_input(spark, folder, "documents"), path)
