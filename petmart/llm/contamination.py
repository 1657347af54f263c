"""Finds benchmark items inside documents of any length.

An item is contained in a document when at least ``CONTAINMENT`` of its five-word
shingles occur there.  Comparing plain MinHash signatures fails when a short item sits
in a long document, so documents are partitioned by size: the signature of a document
has a number of bins in proportion to its shingles, each bin holding its smallest hash.
With several bins per shingle a contained shingle is the smallest in its bin almost
always, in a document of a hundred words as in one of a million.  Items get one
signature per size class, and one equal bin makes a candidate, which is then verified
by exact containment of the shingles themselves.  An item with fewer than
``SKETCHED_SHINGLES`` shingles is looked up by all of them, as a sketch could miss it.

Defined results for odd input: null and empty texts contain nothing; items of fewer
than five words are not searched for, since any text may hold them by chance; items or
documents that repeat an id are searched row by row and reported once, with the largest
containment.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.llm.batches import slices, texts_of
from petmart.sources.inputs import read_input

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
SKETCHED_SHINGLES = 8
BINS_PER_SHINGLE = 4
ITEMS_AT_ONCE = 50_000  # items sent to every task together; more are searched in turns

_WORD = re.compile(r"[^\W_]+")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def words_of(text: str) -> list[str]:
    """Lower-case words of letters and digits."""
    return _WORD.findall(text.lower())


def shingle_hashes(words: list[str]) -> np.ndarray:
    """One well-mixed hash per run of five words."""
    count = len(words) - SHINGLE_WORDS + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = sum(each[j : j + count] * _MIX[j] for j in range(SHINGLE_WORDS))
    mixed ^= mixed >> np.uint64(29)
    return mixed * _MIX[0]


def _size_class(shingles: int) -> int:
    """Bits that number the bins of a signature: at least ``BINS_PER_SHINGLE`` bins per shingle."""
    return max(1, (BINS_PER_SHINGLE * shingles - 1).bit_length())


def signature(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The smallest hash of each of ``2 ** bits`` bins that is not empty; the top bits name the bin."""
    ordered = np.sort(hashes)
    bins = ordered >> np.uint64(64 - bits)
    return ordered[np.concatenate(([True], bins[1:] != bins[:-1]))] if len(ordered) else ordered


class ItemIndex:
    """Signatures of the searched items for every size class met so far."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.shingles, self.hashes = [], [], []
        for item_id, text in items:
            words = words_of(text)
            if len(words) >= SHINGLE_WORDS:
                self.ids.append(item_id)
                self.shingles.append(self._texts(words))
                self.hashes.append(shingle_hashes(words))
        self._classes: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _texts(words: list[str]) -> set[str]:
        return {" ".join(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}

    def _keys(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes and their items for one size class; class 0 has the items without a sketch."""
        if bits not in self._classes:
            small = [len(h) < SKETCHED_SHINGLES for h in self.hashes]
            parts = [(h if not bits else signature(h, bits), i) for i, h in enumerate(self.hashes) if small[i] == (not bits)]
            keys = np.concatenate([p for p, _ in parts] or [np.zeros(0, np.uint64)])
            items = np.repeat([i for _, i in parts], [len(p) for p, _ in parts]).astype(int)
            order = np.argsort(keys, kind="stable")
            self._classes[bits] = keys[order], items[order]
        return self._classes[bits]

    def find(self, text: str, least: float = CONTAINMENT) -> list[tuple[int, float]]:
        """(item id, containment) of each item the text holds."""
        words = words_of(text)
        hashes = shingle_hashes(words)
        if not len(hashes):
            return []
        bits = _size_class(len(hashes))
        candidates: set[int] = set()
        for probe, (keys, items) in ((signature(hashes, bits), self._keys(bits)), (hashes, self._keys(0))):
            if len(keys):
                at = np.searchsorted(keys, probe)
                hit = probe[keys[np.minimum(at, len(keys) - 1)] == probe]
                for a, b in zip(np.searchsorted(keys, hit), np.searchsorted(keys, hit, "right"), strict=True):
                    candidates.update(items[a:b].tolist())
        if not candidates:
            return []
        held = self._texts(words)
        shares = ((i, len(self.shingles[i] & held) / len(self.shingles[i])) for i in sorted(candidates))
        return [(self.ids[i], share) for i, share in shares if share >= least]


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """doc_id, item_id, containment for every item that a document holds."""
    spark = docs.sparkSession
    usable = items.where(F.col(item_col).isNotNull() & F.col("text").isNotNull())
    usable = usable.select(F.col(item_col).cast("long").alias("item"), "text")
    turns = max(1, -(-usable.count() // ITEMS_AT_ONCE))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = None
    for turn in range(turns):
        block = usable.where(F.pmod(F.xxhash64("item", "text"), F.lit(turns)) == turn).collect()
        shared = spark.sparkContext.broadcast([(r["item"], r["text"]) for r in block])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in batches:
                for part in slices(batch, "text"):
                    hits = [(d, *hit) for d, t in zip(part.column("id").to_pylist(), texts_of(part, "text"), strict=True) for hit in index.find(t)]
                    columns = [pa.array([h[i] for h in hits], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.float64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "containment"])

        pairs = rows.mapInArrow(run, "doc_id long, item_id long, containment double")
        found = pairs if found is None else found.union(pairs)
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document holds the item."""
    return find_items(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))
