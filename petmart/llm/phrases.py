"""Phrases of two to four words that occur together far more often than apart.

Texts are cut at punctuation and line ends into pieces and those at blanks into words;
ASCII capitals count as small letters.  Everything is counted per language.  A phrase that
occurs at least ``LEAST`` times is cut in two at each place; its score is the share its
occurrences have in those of both parts, at the cut where that share is lowest.  A phrase
is left out where a longer one holds it in most of its occurrences.

Only words that occur ``LEAST`` times can be part of such a phrase, so only these get
numbers.  Runs of numbers are counted in counting quotient filters (``pack_filter``).  Each
task fills filters for its texts and sends one per shard of the key space; the filters of a
shard are sorted alike, so they merge into one.  Nothing is estimated.

Pairs are counted first.  Longer runs are counted only where all their pairs may be common
enough, by a bitmap of fixed size; a false hit costs a counter, never a result.

Defined results for odd input: null and empty texts hold no words; a null language counts as
``und``; repeated rows count each time; an empty table gives no phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petmart.llm.batches import slices, texts_of
from petmart.llm.bitmaps import is_set, shared_bitmap
from petmart.operators.keys import add_dense_key
from petmart.runtime import materialize
from petmart.sources.inputs import read_input

LEAST = 30
MOST_WORDS = 4
TOP = 2_000
COVERED = 80  # percent of a phrase's occurrences that lie inside one longer phrase
SHARED_WORDS = 1_000_000  # a longer list of words is joined to the texts instead of broadcast
SHARD_KEYS = 2_000_000  # runs of words that one shard counts, about
HELD_KEYS = 4_000_000  # different runs a task holds before it sends them on

_SLOT_BITS = 14
_SLICE_BYTES = 8 << 20
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_MIX = np.uint64(0x9E3779B97F4A7C15)

Keys = tuple[np.ndarray, np.ndarray]


def split_words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts in order, and the number of the piece each lies in."""
    data = np.frombuffer("\n".join(texts).encode().translate(_PLAIN), np.uint8)
    inside = (data != ord(" ")) & (data != ord("\n"))
    edges = np.diff(np.concatenate(([False], inside, [False])).view(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    return words.dictionary_encode(), np.cumsum(data == ord("\n"), dtype=np.int32)[starts]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Slices of bounded size, each of one language."""
    for batch in batches:
        for language in pc.unique(batch.column("lang")).to_pylist():
            for part in slices(batch.filter(pc.equal(batch.column("lang"), language)), "text", _SLICE_BYTES):
                yield language, part


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, part in _by_language(batches):
        words, _ = split_words(texts_of(part, "text"))
        counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
        # The row without a word holds the number of all words.
        found = pa.concat_arrays([words.dictionary.cast(pa.string()), pa.nulls(1, pa.string())])
        columns = [pa.repeat(pa.scalar(language), len(found)), found, pa.array(np.append(counts, counts.sum()))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "f"])


class RunKeys:
    """Packs ``size`` word numbers of ``bits`` bits into two halves and mixes them reversibly.

    Each half is changed by a hash of the other one (a Feistel network), so the keys spread
    evenly and still give back the words.
    """

    def __init__(self, size: int, bits: int):
        self.size, self.bits = size, bits
        self.right_words = size // 2
        self.left_bits, self.right_bits = (size - self.right_words) * bits, self.right_words * bits

    def _hash(self, half: np.ndarray, bits: int, turn: int) -> np.ndarray:
        mixed = (half + np.uint64(turn)) * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX
        return mixed >> np.uint64(64 - bits)

    def pack(self, words: list[np.ndarray]) -> Keys:
        halves = []
        for part in (words[: self.size - self.right_words], words[self.size - self.right_words :]):
            half = np.zeros(len(words[0]), np.uint64)
            for word in part:
                half = (half << np.uint64(self.bits)) | word.astype(np.uint64)
            halves.append(half)
        left, right = halves
        for turn in (1, 2):
            right = right ^ self._hash(left, self.right_bits, turn)
            left = left ^ self._hash(right, self.left_bits, turn)
        return left, right

    def unpack(self, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
        for turn in (2, 1):
            left = left ^ self._hash(right, self.left_bits, turn)
            right = right ^ self._hash(left, self.right_bits, turn)
        mask = np.uint64((1 << self.bits) - 1)
        words = []
        for half, count in ((left, self.size - self.right_words), (right, self.right_words)):
            words += [((half >> np.uint64(self.bits * i)) & mask).astype(np.int64) for i in reversed(range(count))]
        return words

    def add_up(self, left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each different key once, in order, with the sum of its counts."""
        if not len(left):
            return left, right, counts
        if self.left_bits + self.right_bits <= 64:
            order = np.argsort((left << np.uint64(self.right_bits)) | right)
        else:
            order = np.lexsort((right, left))
        left, right = left[order], right[order]
        first = np.flatnonzero(np.concatenate(([True], (left[1:] != left[:-1]) | (right[1:] != right[:-1]))))
        return left[first], right[first], np.add.reduceat(counts[order], first)


def _narrow(values: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of each value in as few whole bytes as hold them."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)].tobytes()


def _widen(data: bytes, at: int, count: int, bits: int) -> tuple[np.ndarray, int]:
    width = -(-bits // 8)
    out = np.zeros((count, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8, count * width, at).reshape(count, width)
    return out.view("<u8").ravel(), at + count * width


def pack_filter(left: np.ndarray, right: np.ndarray, counts: np.ndarray, slot_bits: int, rest_bits: int, right_bits: int) -> bytes:
    """A counting quotient filter of sorted keys.

    The highest ``slot_bits`` of ``left`` are the quotient.  It is not stored with the key: one
    bitmap marks the quotients in use, another the last key of each.  What remains of the key
    follows in full, then the counts, one byte each; those of 255 and more come at the end.
    """
    slots = (left >> np.uint64(rest_bits)).astype(np.int64)
    used = np.zeros(1 << slot_bits, bool)
    used[slots] = True
    last = np.append(slots[1:] != slots[:-1], True)[: len(slots)]
    large = counts >= 255
    return b"".join(
        (
            np.array([len(left)], "<u8").tobytes(),
            np.packbits(used).tobytes(),
            np.packbits(last).tobytes(),
            _narrow(left & np.uint64((1 << rest_bits) - 1), rest_bits),
            _narrow(right, right_bits),
            np.minimum(counts, 255).astype(np.uint8).tobytes(),
            counts[large].astype("<i8").tobytes(),
        )
    )


def unpack_filter(data: bytes, slot_bits: int, rest_bits: int, right_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys and counts of a filter made by ``pack_filter``."""
    size = int(np.frombuffer(data, "<u8", 1)[0])
    at, wide = 8, -(-(1 << slot_bits) // 8)
    used = np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8, wide, at), count=1 << slot_bits))
    at += wide
    last = np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size)
    at += -(-size // 8)
    slots = used[np.cumsum(last) - last].astype(np.uint64)
    rest, at = _widen(data, at, size, rest_bits)
    right, at = _widen(data, at, size, right_bits)
    counts = np.frombuffer(data, np.uint8, size, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", int((counts == 255).sum()), at + size)
    return (slots << np.uint64(rest_bits)) | rest, right, counts


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of word numbers."""
    mixed = ((first.astype(np.uint64) << np.uint64(32)) ^ second.astype(np.uint64)) * _MIX
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def _count_runs(texts: DataFrame, numbers, sizes: tuple[int, ...], bits: int, shard_bits: int, pairs=None) -> DataFrame:
    """(words, f) of every run of ``sizes`` numbered words that occurs ``LEAST`` times."""
    kinds = {size: RunKeys(size, bits) for size in sizes}
    cuts = {size: min(_SLOT_BITS, kind.left_bits - shard_bits) for size, kind in kinds.items()}

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {size: [] for size in sizes}

        def send() -> Iterator[pa.RecordBatch]:
            for size, kind in kinds.items():
                if not held[size]:
                    continue
                left, right, counts = kind.add_up(*map(np.concatenate, zip(*held[size], strict=True)))
                held[size] = []
                rest = kind.left_bits - shard_bits
                ends = np.searchsorted(left >> np.uint64(rest), np.arange((1 << shard_bits) + 1))
                for shard in np.flatnonzero(np.diff(ends)).tolist():
                    part = slice(ends[shard], ends[shard + 1])
                    own = left[part] & np.uint64((1 << rest) - 1)
                    data = pack_filter(own, right[part], counts[part], cuts[size], rest - cuts[size], kind.right_bits)
                    columns = [pa.array([size], pa.int32()), pa.array([shard], pa.int32()), pa.array([data], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["size", "shard", "filter"])

        for language, part in _by_language(batches):
            words, piece = split_words(texts_of(part, "text"))
            own = numbers(language, part)
            known = np.array([own.get(w, 0) for w in words.dictionary.to_pylist()], np.int64)
            ids = known[words.indices.to_numpy()] if len(known) else np.zeros(0, np.int64)
            # together[i]: word i and the next one are numbered, side by side and maybe a common pair
            together = (ids[:-1] > 0) & (ids[1:] > 0) & (piece[:-1] == piece[1:])
            if pairs is not None:
                at = np.flatnonzero(together)
                together[at] = is_set(pairs.value, _pair_hash(ids[at], ids[at + 1]))
            for size, kind in kinds.items():
                if len(ids) < size:
                    continue
                whole = together[: len(ids) - size + 1].copy()
                for i in range(1, size - 1):
                    whole &= together[i : len(ids) - size + 1 + i]
                at = np.flatnonzero(whole)
                if len(at):
                    left, right = kind.pack([ids[at + i] for i in range(size)])
                    held[size].append(kind.add_up(left, right, np.ones(len(at), np.int64)))
            if sum(len(keys[0]) for runs in held.values() for keys in runs) >= HELD_KEYS:
                yield from send()
        yield from send()

    def merge(table: pa.Table) -> pa.Table:
        size, shard = table.column("size")[0].as_py(), table.column("shard")[0].as_py()
        kind = kinds[size]
        rest = kind.left_bits - shard_bits
        keys = [unpack_filter(data.as_py(), cuts[size], rest - cuts[size], kind.right_bits) for data in table.column("filter")]
        left, right, counts = kind.add_up(*map(np.concatenate, zip(*keys, strict=True)))
        often = counts >= LEAST
        words = kind.unpack(left[often] | np.uint64(shard << rest), right[often])
        runs = np.stack(words, axis=1).astype(np.int32).ravel()
        runs = pa.ListArray.from_arrays(pa.array(np.arange(0, len(runs) + 1, size, dtype=np.int32)), pa.array(runs))
        return pa.table({"words": runs, "f": pa.array(counts[often])})

    filters = texts.mapInArrow(fill, "size int, shard int, filter binary")
    return filters.groupBy("size", "shard").applyInArrow(merge, "words array<int>, f long")


def _attach_words(texts: DataFrame, numbered: DataFrame) -> DataFrame:
    """``texts`` with the numbers of the words each holds, joined by a digest of the text."""

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, part in _by_language(batches):
            for digest, text in zip(part.column("digest").to_pylist(), texts_of(part, "text"), strict=True):
                words = split_words([text])[0].dictionary.cast(pa.string())
                columns = [pa.repeat(pa.scalar(language), len(words)), pa.repeat(pa.scalar(digest), len(words)), words]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "digest", "word"])

    texts = texts.withColumn("digest", F.sha2("text", 256))
    words = texts.mapInArrow(words_of, "lang string, digest string, word string").distinct()
    words = words.join(numbered.select("lang", "word", "number"), ["lang", "word"])
    words = words.groupBy("lang", "digest").agg(F.collect_list(F.struct("word", "number")).alias("known"))
    return materialize(texts.join(words, ["lang", "digest"]).select("lang", "text", "known"), "phrase-texts")


def _numbering(texts: DataFrame, numbered: DataFrame, count: int) -> tuple[DataFrame, Callable]:
    """The texts to read, and a function that gives the word numbers of one slice of them."""
    if count > SHARED_WORDS:

        def joined(language: str, part: pa.RecordBatch) -> dict[str, int]:
            known = part.column("known").flatten()
            return dict(zip(known.field("word").to_pylist(), known.field("number").to_pylist(), strict=True))

        return _attach_words(texts, numbered), joined
    table: dict[str, dict[str, int]] = {}
    for row in numbered.select("lang", "word", "number").toLocalIterator():
        table.setdefault(row["lang"], {})[row["word"]] = row["number"]
    shared = texts.sparkSession.sparkContext.broadcast(table)
    return texts, lambda language, part: shared.value.get(language, {})


def _common_pairs(pairs: DataFrame):
    """A broadcast bitmap that has the bit of every counted pair set."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words").flatten().to_numpy().reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(_pair_hash(words[:, 0], words[:, 1]).view(np.int64))], ["hash"])

    return shared_bitmap(pairs.select("words").mapInArrow(hashes, "hash long"), F.col("hash"))


def count_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Frequent words (lang, word, number, f; number null: all words of the language) and frequent runs of them (words, f)."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, word string, f long").groupBy("lang", "word").agg(F.sum("f").alias("f"))
    words = materialize(words.where((F.col("f") >= LEAST) | F.col("word").isNull()), "phrase-words")
    totals = words.where("word is null").withColumn("number", F.lit(None).cast("int"))
    numbered = add_dense_key(words.where("word is not null"), "number", ["lang", "word"], label="phrase-numbers")
    count = numbered.count()
    bits = max(int(count).bit_length(), 12)
    read = totals.agg(F.coalesce(F.sum("f"), F.lit(0))).first()[0]
    shard_bits = min(max(int(read // SHARD_KEYS).bit_length(), 4), bits)

    texts, numbers = _numbering(texts, numbered, count)
    pairs = materialize(_count_runs(texts, numbers, (2,), bits, shard_bits), "phrase-pairs")
    longer = _count_runs(texts, numbers, tuple(range(3, MOST_WORDS + 1)), bits, shard_bits, _common_pairs(pairs))
    runs = pairs.union(materialize(longer, "phrase-runs"))
    return numbered.select("lang", "word", "number", "f").union(totals.select("lang", "word", "number", "f")), runs


def score_phrases(words: DataFrame, runs: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r, n and score of every phrase that no longer one covers."""
    single = words.where("number is not null").select(F.array("number").alias("words"), "f")
    parts = single.union(runs)
    size = F.size("words")
    cut = runs.select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cut = cut.select("words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("rest"))
    cut = cut.join(parts.select(F.col("words").alias("first"), F.col("f").alias("l")), "first")
    cut = cut.join(parts.select(F.col("words").alias("rest"), F.col("f").alias("r")), "rest")
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div cast(l + r as decimal(19, 0))")
    lowest = cut.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.expr("flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))))")
    inner = runs.where(size > 2).select(F.explode(spans).alias("words"), "f").groupBy("words").agg(F.max("f").alias("longer"))
    left = lowest.join(inner, "words", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("a")))

    left = left.select("words", "a", "cut.*")
    names = words.where("number is not null").select("number", "lang", "word")
    spelt = left.select("*", F.posexplode("words").alias("at", "number")).join(names, "number")
    spelt = spelt.groupBy("words", "a", "l", "r", "score", "lang").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
    phrase = F.array_join(F.transform("spelt", lambda s: s["word"]), " ")
    totals = words.where("number is null").select("lang", F.col("f").alias("n"))
    return spelt.join(totals, "lang").select("lang", phrase.alias("phrase"), "a", "l", "r", "n", "score")


def best_phrases(scored: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of each language with their rank.

    Each language is first cut down in many parts, so none of them is sorted as a whole.
    """
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    some = some.where(F.col("rank") <= top).drop("part")
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of every language in the stored documents."""
    words, runs = count_phrases(read_input(spark, folder, "documents"))
    return best_phrases(score_phrases(words, runs))
