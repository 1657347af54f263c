"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

A fingerprint bit is set when more than half of a document's word shingles have it
in their hash.  Documents whose fingerprints differ in at most ``radius`` bits are
linked, and a component is everything reachable over links.

Comparing every fingerprint with every other is avoided by shards: a fingerprint is
cut into ``radius + 2`` blocks, and two that are within the radius agree on at least
two blocks, so they meet in the shard of those two.  Each shard's fingerprints form a
BK-tree: a child hangs under its parent by their integer Hamming distance, and a
search only follows edges whose distance can still lie within the radius.  A shard
with more fingerprints than ``TREE_SIZE`` is built as several trees, and each of its
fingerprints searches all of them in separate groups.

Defined results for odd input: null and empty texts get fingerprint zero and are
linked like any other; rows repeating an id are fingerprinted row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petmart.llm.batches import slices
from petmart.operators.components import connected_components
from petmart.runtime import materialize
from petmart.sources.inputs import read_input

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TREE_SIZE = 20_000

_LANES = np.uint64(0x0101010101010101)
_WORDS_AT_ONCE = 1 << 20


def _shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """Hashes of a text's shingles, in arrays of bounded length."""
    words = text.lower().split()  # bytes: only A-Z change case, only ASCII white space separates
    if not words:
        return
    last = max(len(words) - width, 0)
    for first in range(0, last + 1, _WORDS_AT_ONCE):
        part = words[first : min(first + _WORDS_AT_ONCE, last + 1) + width - 1]
        joined = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        count = max(len(part) - width + 1, 1)
        hashed = xxhash.xxh64_intdigest
        spans = zip(starts[:count].tolist(), ends[-count:].tolist(), strict=True)
        yield np.fromiter((hashed(joined[s:e], SEED) for s, e in spans), np.uint64, count)


def fingerprints(texts: list[bytes], width: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text as int64."""
    parts, owners = [], []
    for i, text in enumerate(texts):
        for hashes in _shingle_hashes(text, width):
            parts.append(hashes)
            owners.append((i, len(hashes)))
    ones = np.zeros((len(texts), 64), np.int64)
    total = np.zeros(len(texts), np.int64)
    if parts:
        hashes = np.concatenate(parts)
        # Runs of at most 255 hashes, so that counts fit the eight one-byte lanes of a word.
        starts, rows, at = [], [], 0
        for i, n in owners:
            starts += range(at, at + n, 255)
            rows += [i] * -(-n // 255)
            total[i] += n
            at += n
        for bit in range(8):
            lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
            counts = lanes.astype("<u8").view(np.uint8).reshape(-1, 8)
            np.add.at(ones[:, bit::8], rows, counts)
    bits = (2 * ones > total[:, None]).astype(np.uint8)
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64).view(np.int64)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint as a signed long) per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(fingerprints(texts, width))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


class BKTree:
    """Integers under Hamming distance; each node keeps its children by distance to itself."""

    def __init__(self) -> None:
        self.codes: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, code: int) -> int:
        """Put a code into the tree and return its node number."""
        new, node = len(self.codes), 0
        self.codes.append(code)
        self.children.append({})
        while new:
            distance = (code ^ self.codes[node]).bit_count()
            if distance not in self.children[node]:
                self.children[node][distance] = new
                break
            node = self.children[node][distance]
        return new

    def near(self, code: int, radius: int) -> Iterator[int]:
        """Numbers of the nodes within ``radius`` of a code."""
        stack = [0] if self.codes else []
        while stack:
            node = stack.pop()
            distance = (code ^ self.codes[node]).bit_count()
            if distance <= radius:
                yield node
            stack += [c for d, c in self.children[node].items() if abs(d - distance) <= radius]


def _search_shard(members: list[int], probes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the near codes of one tree, and each probe to the joined groups it is near to.

    A link between codes that are already joined adds nothing to a component and is left out.
    """
    tree, group, links = BKTree(), {}, []

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    for code in members:
        group[code] = code
        for node in tree.near(code, radius):
            a, b = root(tree.codes[node]), root(code)
            if a != b:
                group[b] = a
                links.append((tree.codes[node], code))
        tree.add(code)
    for code in probes:
        reached = {}
        for node in tree.near(code, radius):
            reached.setdefault(root(tree.codes[node]), tree.codes[node])
        links += [(member, code) for member in reached.values()]
    return links


def _block_keys(radius: int) -> list[Column]:
    """One long per pair of blocks: which pair, and the two blocks' bits."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]

    def block(k: int) -> Column:
        bits = cuts[k + 1] - cuts[k]
        return F.shiftrightunsigned("fingerprint", cuts[k]).bitwiseAND(F.lit((1 << bits) - 1))

    pairs = combinations(range(radius + 2), 2)
    return [F.xxhash64(F.lit(i), block(p), block(q)) for i, (p, q) in enumerate(pairs)]


def near_fingerprints(codes: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) between different fingerprints that give the same components as all pairs within ``radius``."""
    keyed = codes.select("fingerprint", F.explode(F.array(*_block_keys(radius))).alias("shard"))
    shard = Window.partitionBy("shard")
    shared = keyed.withColumn("n", F.count(F.lit(1)).over(shard)).where("n > 1")
    trees = F.ceil(F.col("n") / tree_size).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), trees).cast("int")
    placed = shared.select("shard", "fingerprint", own.alias("own"), F.explode(F.sequence(own, trees - 1)).alias("tree"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask, key, members, probes = (1 << 64) - 1, None, [], []
        signed = lambda code: code - (1 << 64) if code >> 63 else code
        links: list[tuple[int, int]] = []
        for batch in batches:
            for shard_key, tree, own_tree, code in zip(*(batch.column(c).to_pylist() for c in ("shard", "tree", "own", "fingerprint")), strict=True):
                if (shard_key, tree) != key:
                    links += _search_shard(members, probes, radius)
                    key, members, probes = (shard_key, tree), [], []
                (members if tree == own_tree else probes).append(code & mask)
            if len(links) > 10_000:
                yield _links_batch(links, signed)
                links = []
        links += _search_shard(members, probes, radius)
        yield _links_batch(links, signed)

    grouped = placed.repartition("shard", "tree").sortWithinPartitions("shard", "tree")
    return grouped.mapInArrow(run, "a long, b long").distinct()


def _links_batch(links, signed) -> pa.RecordBatch:
    columns = [pa.array([signed(pair[i]) for pair in links], pa.int64()) for i in (0, 1)]
    return pa.RecordBatch.from_arrays(columns, ["a", "b"])


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Per document: id, fingerprint (signed long) and component_id, the smallest id in its component.

    Equal fingerprints are merged before any search, so a text copied to a third of
    the corpus is one node.
    """
    marked = materialize(fingerprint_documents(docs, id_col, text_col, width), "fingerprints")
    codes = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(near_fingerprints(codes, radius)).withColumnRenamed("node", "fingerprint")
    member = codes.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    first = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = member.join(first, "root").select("fingerprint", "component_id")
    return marked.join(component, "fingerprint").select("id", "fingerprint", "component_id")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and component."""
    groups = near_duplicate_groups(read_input(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
