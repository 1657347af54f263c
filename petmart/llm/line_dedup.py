"""Fuzzy removal of repeated lines.

A line is compared by its words: lower-case, without ASCII digits and punctuation, split at
white space and control characters.  Lines of equal words are always linked.  Two lines of at
least ``MIN_WORDS`` words are also linked when their edit similarity (1 - changed words /
words of the longer) is at least ``SIMILARITY``.  Of each connected group one occurrence
stays: the first in the document with the smallest id.  All others are removed.

No similar pair is missed by the search.  A changed word touches at most two of a line's
pairs of neighbouring words, so two similar lines have one of their rarest pairs in common
(see ``_needed``), and only lines that share such a pair are compared.  Most rare pairs occur
in one line only.  They are therefore packed tightly, sent to one task per part of the hash
space, and dropped there; only lines that meet another of fitting length and sketch go on.

Words are hashed in numpy, batch by batch, each time they are needed, so that the lines
themselves are never shuffled: only those that may have a similar one are spelt out.  Joins,
grouping and the edit distance are Spark's.

Defined results for odd input: a null text stays null; an empty text stays empty; lines
without any word (blank lines, numbers, rules) are never removed.  Rows are told apart by id
and text: rows that share an id but not the text are documents of their own, rows alike in
both count as one.  A document without an id comes after all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import digits, punctuation

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petmart.llm.batches import slices
from petmart.llm.bitmaps import is_set, shared_bitmap
from petmart.operators.components import connected_components
from petmart.runtime import materialize, scratch_path, temporary_copies
from petmart.sources.inputs import read_input

SIMILARITY = 0.8
MIN_WORDS = 5
SMALL_GROUP = 16  # lines with a rare pair in common that are all compared with each other
PART_BYTES = 8 << 20  # text whose rare pairs one task groups, about
_PAIR_BITS = 22
_COUNT_PARTS = 1024  # parts in which the counts of pairs are added up
_MARKS = (digits + punctuation).encode()
_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 20  # small enough for the arrays of a slice to stay in a processor's cache
_HELD_KEYS = 500_000  # rare pairs a task holds before it sends them on
_SEEN_LINES = 100_000  # lines a task remembers, so that it sends their pairs once
_KEY = np.dtype([("key", "<u4"), ("line", "<i8"), ("sketch", "<u8"), ("n", "<u2")])


def _word_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts in a row, and the number of words in each line.

    The hash is the sum of byte i times ``_BASE`` to the power i + 1, with its bits mixed.
    """
    letters = np.frombuffer("\n".join(texts).lower().encode().translate(None, _MARKS), np.uint8)
    line_ends = letters == ord("\n")
    at = np.flatnonzero(letters > ord(" "))
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(int(line_ends.sum()) + 1, np.int64)
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    lengths = np.diff(starts, append=len(at))
    powers = np.cumprod(np.full(lengths.max(), _BASE, np.uint64))
    codes = np.add.reduceat(letters[at] * powers[np.arange(len(at)) - np.repeat(starts, lengths)], starts)
    for shift in (32, 29):
        codes = (codes ^ (codes >> np.uint64(shift))) * np.uint64(_BASE)
    codes ^= codes >> np.uint64(32)
    return codes, np.bincount(np.cumsum(line_ends)[at[starts]], minlength=int(line_ends.sum()) + 1)


def _signs(codes: np.ndarray) -> np.ndarray:
    """The character code that stands for each word."""
    return codes % np.uint64(50_000) + np.uint64(256)


@dataclass
class _Lines:
    """The lines with words of some texts."""

    text: np.ndarray  # the number of the text each line is in
    pos: np.ndarray
    line: np.ndarray  # a 64-bit hash of its words
    sketch: np.ndarray
    signs: np.ndarray  # the words of all lines in a row, as character codes
    ends: np.ndarray
    lengths: np.ndarray

    def words(self, lines: np.ndarray) -> list[str | None]:
        """One character per word, so that an edit distance between lines counts words; None for other lines."""
        spelt = self.signs.astype("<u4").tobytes().decode("utf-32-le")
        return [spelt[e - n : e] if here else None for e, n, here in zip(self.ends.tolist(), self.lengths.tolist(), lines.tolist(), strict=True)]


def _parse(texts: list[str]) -> _Lines | None:
    """A bit of a line's sketch tells whether an odd number of words fall on it, so one changed word changes two bits at most."""
    codes, lengths = _word_codes(texts)
    if not len(codes):
        return None
    per_text = np.array([text.count("\n") + 1 for text in texts])
    owner = np.repeat(np.arange(len(texts)), per_text)
    pos = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    filled = lengths > 0
    lengths = lengths[filled]
    ends = np.cumsum(lengths)
    raw = codes.tobytes()
    signs = _signs(codes)
    sketches = np.bitwise_xor.reduceat(np.uint64(1) << (signs % np.uint64(64)), ends - lengths)
    hashes = [xxhash.xxh64_intdigest(raw[8 * (e - n) : 8 * e], 42) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
    return _Lines(owner[filled], pos[filled], np.array(hashes, np.uint64).view(np.int64), sketches, signs, ends, lengths)


def _lines(docs: DataFrame, id_col: str, text_col: str, *, spelt: Broadcast | None = None, only: Broadcast | None = None) -> DataFrame:
    """(line, sketch, words, pos, doc) of every line with words.

    ``spelt`` is a bitmap of the lines whose sketch and words are given, ``only`` one of the
    lines that are returned at all; both default to all lines.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(batch.column("text").is_valid()), "text", _SLICE_BYTES):
                found = _parse(part.column("text").to_pylist())
                if found is None:
                    continue
                given = np.ones(len(found.line), bool) if spelt is None else is_set(spelt.value, found.line)
                columns = [
                    part.column("id").take(pa.array(found.text)),
                    part.column("text_hash").take(pa.array(found.text)),
                    pa.array(found.pos.astype(np.int32)),
                    pa.array(found.line),
                    pa.array(found.sketch.view(np.int64), mask=~given),
                    pa.array(found.words(given) if given.any() else [None] * len(given), pa.string()),
                ]
                out = pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "pos", "line", "sketch", "words"])
                yield out if only is None else out.filter(pa.array(is_set(only.value, found.line)))

    schema = T.StructType([T.StructField("id", texts.schema["id"].dataType)]).add("text_hash", "long")
    schema = schema.add("pos", "integer").add("line", "long").add("sketch", "long").add("words", "string")
    lines = texts.mapInArrow(read, schema)
    return lines.withColumn("doc", F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).drop("id", "text_hash")


def different_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", spelt: Broadcast | None = None) -> DataFrame:
    """(line, sketch, words, first_doc, occurrences) of every different line of ``docs``.

    Each task sends a line once, however often it holds it, so a line that fills a third
    of the corpus is no burden.
    """
    return _lines(docs, id_col, text_col, spelt=spelt).groupBy("line").agg(
        F.min("sketch").alias("sketch"),
        F.min("words").alias("words"),
        F.min("doc").alias("first_doc"),
        F.count(F.lit(1)).alias("occurrences"),
    )


def _pair_hashes(signs: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every pair of neighbouring words, and the number of the line it is in."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    hashes = ((signs[:-1] << np.uint64(16)) + signs[1:]) * np.uint64(_BASE)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_BASE)
    inside = owner[:-1] == owner[1:]
    return hashes[inside], owner[:-1][inside]


def _common_pairs(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often pairs of neighbouring words occur in all documents, by the first bits of their hash.

    Each task counts its texts and the counts are added up part by part.  They are returned as the upper
    half of a 32-bit float, which keeps their order.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _PAIR_BITS, np.uint32)
        for batch in batches:
            for part in slices(batch.filter(batch.column("text").is_valid()), "text", _SLICE_BYTES):
                codes, lengths = _word_codes(part.column("text").to_pylist())
                if len(codes):
                    hashes, _ = _pair_hashes(_signs(codes), lengths)
                    np.add.at(counts, (hashes >> np.uint64(64 - _PAIR_BITS)).astype(np.int64), np.uint32(1))
        # Bytes of equal weight lie together, since most of the upper ones are zero and take no room when compressed.
        parts = counts.view(np.uint8).reshape(_COUNT_PARTS, -1, 4).transpose(0, 2, 1)
        filled = np.flatnonzero(parts.any(axis=(1, 2))).tolist()
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array([parts[n].tobytes() for n in filled], pa.binary())], ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << _PAIR_BITS) // _COUNT_PARTS, np.uint64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.uint8).reshape(4, -1).T.copy().view(np.uint32)[:, 0]
        halves = (total.astype(np.float32).view(np.uint32) >> np.uint32(16)).astype(np.uint16)
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([halves.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema)
    common = np.zeros((_COUNT_PARTS, (1 << _PAIR_BITS) // _COUNT_PARTS), np.uint16)
    for row in counted.collect():  # all of them are one table of fixed size
        common[row["part"]] = np.frombuffer(row["counts"], np.uint16)
    return common.ravel()


def _needed(keys: np.ndarray, owner: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Marks the smallest keys of each line that no ``changes`` changed words can all touch.

    A changed word touches two neighbouring pairs at most, so a run of r marked pairs takes
    r / 2 words, rounded up.
    """
    order = np.lexsort((keys, owner))
    starts = np.searchsorted(owner, np.arange(len(changes)))
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.arange(len(keys)) - starts[owner]
    at = np.arange(len(keys))
    low, high = changes + 1, 2 * changes + 1
    while (low < high).any():
        middle = (low + high) // 2
        marked = rank < middle[owner]
        begins = marked & ~np.concatenate(([False], marked[:-1]))
        begins[starts] = marked[starts]
        place = at - np.maximum.accumulate(np.where(begins, at, 0))
        enough = np.add.reduceat((marked & (place % 2 == 0)).astype(np.int64), starts) > changes
        low, high = np.where(enough, low, middle + 1), np.where(enough, middle, high)
        low = np.minimum(low, high)
    return rank < high[owner]


def _tell_repeats_apart(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gives the second and later occurrences of a pair in a line hashes of their own, so that each counts."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    at = np.arange(len(hashes))
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    return hashes + nth.astype(np.uint64) * np.uint64(_BASE), owner


def _rare_pairs(docs: DataFrame, text_col: str, part_bits: int) -> DataFrame:
    """(part, keys): the rarest pairs of neighbouring words of each line, as many as similar lines need to meet.

    A line of n words is similar only to lines that differ in at most n / 4 words.  All lines
    rank pairs alike, so if two lines share none of their first pairs, one of them has had all
    of its first pairs changed.  With more of them than n / 4 changes can touch, that cannot
    be.  With one change more to spare, they even share two.  Ranks come from the counts of all
    pairs; they decide how many lines meet by chance, not which similar ones do.
    """
    common = docs.sparkSession.sparkContext.broadcast(_common_pairs(docs, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = [], set()

        def send() -> pa.RecordBatch:
            parts, keys = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(parts, kind="stable")
            cuts = np.searchsorted(parts[order], np.arange((1 << part_bits) + 1))
            filled = np.flatnonzero(np.diff(cuts)).tolist()
            data = [keys[order[cuts[p] : cuts[p + 1]]].tobytes() for p in filled]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array(data, pa.binary())], ["part", "keys"])

        for batch in batches:
            for part in slices(batch.filter(batch.column("text").is_valid()), "text", _SLICE_BYTES):
                found = _parse(part.column("text").to_pylist())
                if found is None:
                    continue
                new = [n >= MIN_WORDS and line not in seen and not seen.add(line) for line, n in zip(found.line.tolist(), found.lengths.tolist(), strict=True)]
                new = np.array(new, bool)
                if len(seen) >= _SEEN_LINES:
                    seen.clear()
                if not new.any():
                    continue
                lengths = found.lengths[new]
                hashes, owner = _pair_hashes(found.signs[np.repeat(new, found.lengths)], lengths)
                often = common.value[(hashes >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)].astype(np.uint64)
                first = _needed((often << np.uint64(48)) | (hashes >> np.uint64(16)), owner, lengths // 4 + 1)
                hashes, owner = _tell_repeats_apart(hashes[first], owner[first])
                keys = np.empty(len(hashes), _KEY)
                keys["key"] = hashes >> np.uint64(32 - part_bits) & np.uint64(0xFFFFFFFF)
                keys["line"], keys["sketch"] = found.line[new][owner], found.sketch[new][owner]
                keys["n"] = np.minimum(lengths, 65_535)[owner]
                held.append(((hashes >> np.uint64(64 - part_bits)).astype(np.int64), keys))
                if sum(len(k) for _, k in held) >= _HELD_KEYS:
                    yield send()
        if held:
            yield send()

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, "part int, keys binary")


def _fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """False only where the lengths or sketches of two lines are too far apart."""
    n, m = a["n"].astype(np.int64), b["n"].astype(np.int64)
    allowed = np.floor((1 - SIMILARITY + 1e-9) * np.maximum(n, m)).astype(np.int64)
    return (np.abs(n - m) <= allowed) & (np.bitwise_count(a["sketch"] ^ b["sketch"]) <= 2 * allowed) & (a["line"] != b["line"])


def _meetings(table: pa.Table) -> pa.Table:
    """Lines that share a rare pair: (a, b, shared) of those that fit, and (key, a, sketch, n) of all lines in large groups."""
    part = table.column("part")[0].as_py()
    keys = np.concatenate([np.frombuffer(data.as_py(), _KEY) for data in table.column("keys")])
    keys = keys[np.lexsort((keys["line"], keys["key"]))]
    same = keys["key"][1:] == keys["key"][:-1]
    again = same & (keys["line"][1:] == keys["line"][:-1])
    keys = keys[np.concatenate(([True], ~again))]
    starts = np.flatnonzero(np.concatenate(([True], keys["key"][1:] != keys["key"][:-1])))
    sizes = np.diff(starts, append=len(keys))
    size, start = np.repeat(sizes, sizes), np.repeat(starts, sizes)

    pairs = []
    at = np.flatnonzero((size > 1) & (size <= SMALL_GROUP))
    for step in range(1, SMALL_GROUP):
        at = at[at + step < start[at] + size[at]]
        if not len(at):
            break
        fit = at[_fit(keys[at], keys[at + step])]
        pairs.append(np.stack((keys["line"][fit], keys["line"][fit + step])))
    large = np.flatnonzero(size > SMALL_GROUP)
    fit = large[_fit(keys[large], keys[start[large]])]
    pairs.append(np.stack((keys["line"][start[fit]], keys["line"][fit])))
    (a, b), shared = np.unique(np.concatenate(pairs, axis=1), axis=1, return_counts=True)

    rest = keys[large]
    none = [pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.int32())]
    return pa.table({
        "key": pa.chunked_array([none[0], pa.array((part << 32) + rest["key"].astype(np.int64))]),
        "a": pa.chunked_array([pa.array(a), pa.array(rest["line"].astype(np.int64))]),
        "b": pa.chunked_array([pa.array(b), pa.nulls(len(rest), pa.int64())]),
        "shared": pa.chunked_array([pa.array(shared), pa.nulls(len(rest), pa.int64())]),
        "sketch": pa.chunked_array([none[0], pa.array(rest["sketch"].view(np.int64))]),
        "n": pa.chunked_array([none[1], pa.array(rest["n"].astype(np.int32))]),
    })


def _may_be_similar(a: str, b: str) -> Column:
    """``_fit`` in SQL, for the lines in ``a`` and ``b`` (column prefixes)."""
    allowed = f"floor({1 - SIMILARITY:.6f} * greatest({a}n, {b}n))"
    return F.expr(f"abs({a}n - {b}n) <= {allowed} and bit_count({a}sketch ^ {b}sketch) <= 2 * {allowed}")


def _similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The pairs (a, b) whose edit similarity is high enough."""
    allowed = f"cast(floor({1 - SIMILARITY:.6f} * greatest(length(ta), length(tb))) as int)"
    both = pairs.join(lines.select(F.col("line").alias("a"), F.col("words").alias("ta")), "a")
    both = both.join(lines.select(F.col("line").alias("b"), F.col("words").alias("tb")), "b")
    return both.where(F.expr(f"levenshtein(ta, tb, {allowed}) >= 0")).select("a", "b")


def _link_lines(meetings: DataFrame, large: DataFrame, lines: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar lines, directly or over others.

    Similar lines share two rare pairs at least, so lines that meet once only are not compared.
    In a large group each line first meets the group's smallest one only.  That joins large groups
    of near copies in few comparisons.  Then the other lines of such a group meet each other where
    they are not joined yet.
    """
    first = meetings.where("shared > 1")
    joined = materialize(connected_components(_similar(first, lines)), "line-stars")

    key = Window.partitionBy("key")
    rest = large.join(joined.withColumnRenamed("node", "a"), "a", "left").withColumn("root", F.coalesce("root", "a"))
    apart = rest.withColumn("apart", F.min("root").over(key) < F.max("root").over(key)).where("apart")
    apart = materialize(apart.select("key", "a", "sketch", "n", "root"), "line-apart")
    x, y = apart.alias("x"), apart.alias("y")
    near = x.join(y, F.expr("x.key = y.key and x.root < y.root") & _may_be_similar("x.", "y."))
    near = near.select(F.least("x.a", "y.a").alias("a"), F.greatest("x.a", "y.a").alias("b"), F.lit(1).cast("long").alias("shared"))
    pairs = near.union(meetings.where("shared = 1")).groupBy("a", "b").agg(F.sum("shared").alias("shared")).where("shared > 1")
    pairs = materialize(pairs.select("a", "b"), "line-candidates")
    return joined.select(F.col("node").alias("a"), F.col("root").alias("b")).union(_similar(pairs, lines))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(line, group, keeper) of every line that occurs again, itself or nearly."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    part_bits = min(max(int(size // PART_BYTES).bit_length(), 4), 24)
    met = _rare_pairs(docs, text_col, part_bits).groupBy("part").applyInArrow(_meetings, "key long, a long, b long, shared long, sketch long, n int")
    met = materialize(met, "line-meetings")
    large = met.where("key is not null").select("key", "a", "sketch", "n")
    meetings = met.where("b is not null").groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    meetings = materialize(meetings, "line-pairs")
    compared = meetings.where("shared > 1").select(F.explode(F.array("a", "b")).alias("line")).union(large.select("a"))
    spelt = shared_bitmap(compared, F.col("line"))

    different = different_lines(docs, id_col, text_col, spelt).where("occurrences > 1 or words is not null")
    different = materialize(different, "lines-different")
    groups = connected_components(_link_lines(meetings, large, different.where("words is not null").select("line", "words")))
    joined = different.join(groups.withColumnRenamed("node", "line"), "line", "left")
    member = joined.select("line", F.coalesce("root", "line").alias("group"), "first_doc", "occurrences")
    member = member.where((F.col("occurrences") > 1) | F.col("root").isNotNull())
    keeper = member.groupBy("group").agg(F.min("first_doc").alias("keeper"))
    return member.select("line", "group").join(keeper, "group")


def _lines_to_cut(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(__id, __text_hash, __cut): the positions of the lines that each document loses."""
    repeated = materialize(repeated_lines(docs, id_col, text_col), "lines-repeated")
    known = shared_bitmap(repeated, F.col("line"))
    seen = _lines(docs, id_col, text_col, only=known).select("doc", "pos", "line").join(repeated, "line")
    per_group = seen.groupBy("doc", "group", "keeper").agg(F.collect_set("pos").alias("at"))
    kept_here = F.col("keeper") == F.col("doc")
    cut = F.when(kept_here, F.array_except("at", F.array(F.array_min("at")))).otherwise(F.col("at"))
    removed = per_group.select("doc", cut.alias("at")).groupBy("doc").agg(F.flatten(F.collect_list("at")).alias("__cut"))
    removed = removed.where(F.size("__cut") > 0)
    return removed.select(F.col("doc.id").alias("__id"), F.col("doc.text_hash").alias("__text_hash"), "__cut")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut out of the text column, plus ``lines_before`` and ``lines_removed``.

    If ``docs`` already has columns of those two names, they are replaced.
    """
    spark = docs.sparkSession
    target = scratch_path(spark, "lines-removed")
    with temporary_copies(spark):
        _lines_to_cut(docs, id_col, text_col).write.parquet(target)
    removed = spark.read.parquet(target)
    columns = [c for c in docs.columns if c not in ("lines_before", "lines_removed")]
    same_row = docs[id_col].eqNullSafe(removed["__id"]) & (F.xxhash64(docs[text_col]) == removed["__text_hash"])
    joined = docs.select(columns).join(removed, same_row, "left")
    parts = F.split(text_col, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("__cut"))
    rest = F.array_join(F.transform(stay, lambda i: F.get(parts, i)), "\n")
    text = F.when(F.col("__cut").isNull(), F.col(text_col)).otherwise(rest)
    return joined.select(
        *[text.alias(c) if c == text_col else F.col(c) for c in columns],
        F.greatest(F.size(parts), F.lit(0)).alias("lines_before"),
        F.greatest(F.size("__cut"), F.lit(0)).alias("lines_removed"),
    )


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated lines removed: doc_id, text, lines_before, lines_removed."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
