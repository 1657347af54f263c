"""Secrets in texts: fixed patterns, and random-looking strings found by Markov models.

The patterns find assigned values (``password: ...``), access keys and long hex
strings.  For secrets without a telling form, two character-level Markov models, one of
random strings and one of ordinary identifiers, are trained from labelled samples.  A
long word that is much likelier under the first, by log-likelihood ratio per character,
is reported as ``random`` unless a pattern already covers it.

Labelled samples come from the corpus, where values that the patterns caught are random
and other long words ordinary, and from seeded draws of random strings.  Null and empty
texts hold no secrets; rows repeating an id are scanned row by row.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.llm.batches import slices, texts_of
from petmart.sources.inputs import read_input

KINDS = ("assign", "access", "hex", "random")
SAMPLE_DOCS = 5_000  # documents that training samples are taken from, about
SAMPLE_WORDS = 50  # words taken from one document at most
RATIO = 1.0  # least log-likelihood ratio per character, in nats
LEAST_CHARS = 16
BACK_OFF = 10  # observed pairs that weigh as much as the single characters' frequencies

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % LEAST_CHARS)
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODES = np.full(128, len(_ALPHABET), np.int64)
_CODES[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every match of the fixed patterns."""
    spans = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    return spans + [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]


def _transitions(word: str) -> np.ndarray:
    codes = _CODES[np.frombuffer(word.encode("ascii", "replace"), np.uint8) & 127]
    size = len(_ALPHABET) + 1
    return codes[:-1] * size + codes[1:]


class RandomStrings:
    """Log-likelihood ratio of each character pair, random strings against ordinary words."""

    def __init__(self, samples: Iterable[tuple[str, bool]]):
        size = len(_ALPHABET) + 1
        counts = np.zeros((2, size * size))
        for word, random in samples:
            np.add.at(counts[int(random)], _transitions(word), 1)
        counts = counts.reshape(2, size, size)
        # After a rare character the model falls back on how often each character occurs at all.
        alone = counts.sum(axis=1, keepdims=True) + 0.5
        alone /= alone.sum(axis=2, keepdims=True)
        chances = np.log((counts + BACK_OFF * alone) / (counts.sum(axis=2, keepdims=True) + BACK_OFF))
        self.ratio = (chances[1] - chances[0]).ravel()

    def score(self, word: str) -> float:
        """Mean log-likelihood ratio per character pair; above zero speaks for a random string."""
        pairs = _transitions(word)
        return float(self.ratio[pairs].mean()) if len(pairs) else 0.0


def secret_spans(text: str, model: RandomStrings) -> list[tuple[int, str, int]]:
    """Pattern spans and added random strings, by start and then by kind."""
    spans = pattern_spans(text)
    if any(len(word) >= LEAST_CHARS for word in text.split()):
        taken = sorted((s, e) for s, _, e in spans)
        at = reach = 0
        for match in _LONG.finditer(text):
            while at < len(taken) and taken[at][0] < match.end():
                reach = max(reach, taken[at][1])
                at += 1
            if reach <= match.start() and model.score(match[0]) >= RATIO:
                spans.append((match.start(), "random", match.end()))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def training_samples(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> list[tuple[str, bool]]:
    """(word, is random) from a bounded share of the documents, in a fixed order."""
    share = int(1_000_000 * min(1.0, sample_docs / max(docs.count(), 1)))
    rows = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found: set[tuple[str, bool]] = set()
                for text in texts_of(part, "text"):
                    secret = [text[s:e] for s, _, e in pattern_spans(text)][:SAMPLE_WORDS]
                    secret = [re.split(r"[^A-Za-z0-9+/_=.-]+", s)[-1] or s for s in secret]
                    covered = " ".join(secret)
                    words = re.findall(r"[A-Za-z0-9+/_=-]{6,}", text)
                    found.update((s[:200], True) for s in secret)
                    found.update((w[:200], False) for w in words[:SAMPLE_WORDS] if w not in covered)
                columns = [pa.array([w for w, _ in found], pa.string()), pa.array([r for _, r in found], pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "random"])

    return sorted((r["word"], r["random"]) for r in rows.mapInArrow(run, "word string, random boolean").distinct().collect())


def drawn_strings(count: int = 2_000, length: int = 40, seed: int = 3) -> list[tuple[str, bool]]:
    """Random strings over letters and digits, labelled as such."""
    letters = np.array(list(_ALPHABET[:62]))
    return [("".join(row), True) for row in np.random.default_rng(seed).choice(letters, (count, length))]


def _digest(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def scan_documents(docs: DataFrame, model: RandomStrings) -> DataFrame:
    """Per document: matches of each pattern, a checksum of their places, and all spans."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [secret_spans(text, shared.value) for text in texts_of(part, "text")]
                base = [[s for s in spans if s[1] != "random"] for spans in found]
                counts = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in KINDS[:3]]
                sums = pa.array([hashlib.sha256(_digest(spans).encode()).hexdigest() for spans in base], pa.string())
                columns = [part.column("doc_id"), *counts, sums, pa.array([_digest(spans) for spans in found], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document."""
    docs = read_input(spark, folder, "documents")
    return scan_documents(docs, RandomStrings(training_samples(docs) + drawn_strings()))
