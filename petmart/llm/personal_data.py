"""Personal data in texts: fixed patterns, and further spellings found by a trained tagger.

The patterns find e-mail addresses, IPv4 addresses, payment card numbers (by their check
digit) and international phone numbers.  A character-level LSTM with CRF transitions finds the
same four in spellings the patterns miss, such as ``jo (at) example.com`` or a phone number
without its ``+``.  It learns from labelled spans: those that the patterns mark in a sample of
the corpus, respelt copies of them, and drawn examples.

Texts of any length are tagged in overlapping windows.  The spans of all windows of a text are
then reconciled: parts of one span that windows cut are joined, and of spans that overlap, the
set with the highest total score stays.  What the tagger adds must also be plausible for its
kind (``plausible``), and so holds a digit, an ``@`` or the word "at" before a host name.  Every
window with one of these is tagged; no other can add anything.

Defined results for odd input: null and empty texts hold nothing; rows that repeat an id are
scanned each for itself.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.llm.batches import slices, texts_of
from petmart.llm.span_tagger import SpanTagger, character_codes
from petmart.sources.inputs import read_input

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + tuple(f"maybe_{kind}" for kind in BASE_KINDS)
SAMPLE_WINDOWS = 400  # labelled windows taken from the corpus
DRAWN_WINDOWS = 600  # labelled windows made up from random words and numbers
ROUNDS = 10
WIDTH = 96
STEP = 48

Span = tuple[int, str, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOT = r"\s?(?:\.|\bdot\b|[\[(]dot[\])])\s?"
_ADDRESS_END = re.compile(rf"(?i)(?:@|\bat\b)\W*([a-z0-9-]+(?:{_DOT}[a-z0-9-]+)+)\W*$")
# "at" before a host name.  A full stop between blanks ends a sentence, as in "at home. Then".
_AT_HOST = r"\bat\b[^\w@]*+[a-z0-9-]++(?:(?:\.|\s?\bdot\b\s?|\s?[\[(]dot[\])]\s?)[a-z0-9-]++)++"
_SPELT_AT = re.compile(f"(?i){_AT_HOST}")
_MARKS = re.compile(f"(?i)[0-9@]++|{_AT_HOST}")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[Span]:
    """Addresses are read outwards from each ``@``, so long runs of letters are passed once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        if domain:
            while start > end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, "email", end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _is_card(number: str) -> bool:
    digits = _NOT_DIGITS.sub("", number)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ip(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of every match of the fixed patterns, by start and then by kind."""
    spans = list(_emails(text))
    spans += [(m.start(), "ip", m.end()) for m in _IP.finditer(text) if _is_ip(m[0].split("."))]
    spans += [(m.start(), "card", m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 12 and _is_card(m[0])]
    if "+" in text:
        spans += [(m.start(), "phone", m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return _sorted(spans)


def _sorted(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def plausible(kind: str, found: str) -> bool:
    """Whether text the tagger took for ``kind`` can be one at all."""
    digits = _NOT_DIGITS.sub(" ", found).split()
    if kind == "email":
        host = _ADDRESS_END.search(found)
        return host is not None and host.start() > 0 and ("@" in found or bool(digits) or _SPELT_AT.search(found) is not None)
    if re.search(r"[^0-9 ().\[\]/+-]", found):
        return False
    if kind == "ip":
        return len(digits) == 4 and _is_ip(digits)
    joined = "".join(digits)
    return _is_card(joined) if kind == "card" else 9 <= len(joined) <= 15 and len(digits) > 1


def window_starts(text: str) -> list[int]:
    """Where the windows begin that may hold personal data: a digit, an ``@`` or "at" before a host name."""
    starts: list[int] = []
    for mark in _MARKS.finditer(text):
        first = max((mark.start() - WIDTH) // STEP + 1, 0, starts[-1] // STEP + 1 if starts else 0)
        starts += [n * STEP for n in range(first, (mark.end() - 1) // STEP + 1)]
    return starts


def reconcile(spans: list[tuple[int, str, int, float]]) -> list[tuple[int, str, int, float]]:
    """One set of disjoint spans (start, kind, end, score) from those of overlapping windows.

    Spans of one kind that overlap or touch are parts of one.  Of those that then still
    overlap, the set with the highest total score stays.
    """
    joined: list[tuple[int, str, int, float]] = []
    for start, kind, end, score in sorted(spans, key=lambda s: (s[1], s[0], s[2])):
        if joined and joined[-1][1] == kind and start <= joined[-1][2]:
            before = joined.pop()
            start, end, score = before[0], max(before[2], end), max(before[3], score)
        joined.append((start, kind, end, score))
    joined.sort(key=lambda s: s[2])
    ends = [s[2] for s in joined]
    best: list[tuple[float, int]] = [(0.0, -1)]  # total of the best set among the first spans, and its last member
    for i, (start, _, _, score) in enumerate(joined):
        taken = best[bisect_right(ends, start, hi=i)][0] + score
        best.append((taken, i) if taken > best[-1][0] else best[-1])
    chosen, i = [], len(joined)
    while i and best[i][1] >= 0:
        chosen.append(joined[best[i][1]])
        i = bisect_right(ends, chosen[-1][0], hi=best[i][1])
    return chosen[::-1]


def _respelt(kind: str, found: str, rng: np.random.Generator) -> str:
    """The same piece of personal data in a spelling that the patterns miss."""
    if kind == "email":
        return found.replace("@", str(rng.choice([" @ ", "(at)", " (at) ", "[at]", " at "])))
    if kind == "ip":
        return found.replace(".", str(rng.choice(["[.]", " . ", "(.)"])))
    if kind == "card":
        digits = _NOT_DIGITS.sub("", found)
        return str(rng.choice([".", "/", "  "])).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return str(rng.choice(["", "", "00"])) + found[1:]


def _drawn_span(kind: str, rng: np.random.Generator) -> str:
    """A made-up example of a kind, or of a number that is no personal data."""

    def digits(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    if kind == "email":
        name, host = (_drawn_word(rng) for _ in range(2))
        return f"{name}{rng.choice(['', '.', '_'])}{rng.choice([digits(2), _drawn_word(rng)])}@{rng.choice(['', 'mail.', 'mx' + digits(1) + '.'])}{host}.{rng.choice(['com', 'org', 'de', 'net', 'fr'])}"
    if kind == "ip":
        return ".".join(str(n) for n in rng.integers(0, 256, 4))
    if kind == "card":
        start = digits(15)
        number = next(start + d for d in "0123456789" if passes_luhn(start + d))
        return str(rng.choice(["", " ", "-"])).join(number[i : i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        return f"+{rng.integers(1, 99)} " + str(rng.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)} {digits(7)}", f"{digits(2)}-{digits(4)}-{digits(4)}"]))
    year, number = rng.integers(1900, 2100), rng.integers(1, 10**7)
    return str(rng.choice([f"{year}-{digits(2)}-{digits(2)} {digits(2)}:{digits(2)}", f"{number:,}", f"{year}", f"v{digits(1)}.{digits(2)}.{digits(1)}", digits(11), f"0.{digits(9)}", f"{digits(3)}-{digits(1)}-{digits(4)}", rng.bytes(12).hex(), f"{number} / {digits(3)}"]))


def _drawn_word(rng: np.random.Generator) -> str:
    return "".join(rng.choice(list("aabcdeeefghiiklmnnoopqrrssttuuvwxyz"), rng.integers(2, 9)))


def drawn_windows(count: int = DRAWN_WINDOWS, seed: int = 3) -> list[tuple[str, list[Span]]]:
    """Made-up windows of random words, most with one piece of personal data and its span."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(count):
        kind = (*BASE_KINDS, "none")[i % 5]
        before = " ".join(_drawn_word(rng) for _ in range(rng.integers(0, 9)))[:60]
        start = before + str(rng.choice([" ", ": ", " (", ", ", "\n"])) if before else ""
        found = _drawn_span(kind, rng)
        after = str(rng.choice([" ", ", ", ". ", ") ", "\n"])) + " ".join(_drawn_word(rng) for _ in range(12))
        out.append(((start + found + after)[:WIDTH], [(len(start), kind, min(len(start) + len(found), WIDTH))] if kind != "none" else []))
    return out


def sample_windows(docs: DataFrame, most: int = SAMPLE_WINDOWS) -> list[tuple[str, list[Span]]]:
    """At most ``most`` different windows of the corpus, drawn by hash, with the spans the patterns mark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = set()
                for text in texts_of(part, "text"):
                    spans = pattern_spans(text)
                    ends = [end for _, _, end in spans]
                    for at in window_starts(text):
                        near = [s for s in spans[_first_after(ends, at) :] if s[0] < at + WIDTH] if spans else []
                        inside = [(max(s - at, 0), kind, min(e - at, WIDTH)) for s, kind, e in near if e > at]
                        found.add((text[at : at + WIDTH], _digest(inside)))
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)], ["window", "spans"])

    rows = docs.select("text").mapInArrow(run, "window string, spans string").distinct()
    rows = rows.orderBy(F.xxhash64("window"), "window", "spans").limit(most).collect()
    return [(r["window"], [(int(s), k, int(e)) for k, s, e in (x.split(":") for x in r["spans"].split(",") if x)]) for r in rows]


def _first_after(ends: list[int], at: int) -> int:
    """The first span that may reach past ``at``; spans of other kinds may overlap, so a few before it count too."""
    return max(bisect_right(ends, at) - len(BASE_KINDS), 0)


def _labelled(window: str, spans: list[Span]) -> np.ndarray:
    labels = np.zeros(WIDTH, np.int64)
    for start, kind, end in spans:
        labels[start : min(end, len(window))] = BASE_KINDS.index(kind) + 1
    return labels


def train_tagger(samples: list[tuple[str, list[Span]]], rounds: int = ROUNDS, seed: int = 5) -> SpanTagger:
    """A tagger fitted to labelled windows and to copies of them with their spans respelt."""
    rng = np.random.default_rng(seed)
    rows = []
    for window, spans in samples:
        rows.append((window, spans))
        if len(spans) == 1:
            ((start, kind, end),) = spans
            new = _respelt(kind, window[start:end], rng)
            rows.append(((window[:start] + new + window[end:])[:WIDTH], [(start, kind, min(start + len(new), WIDTH))]))
    codes = np.array([character_codes(window, WIDTH) for window, _ in rows])
    labels = np.array([_labelled(window, spans) for window, spans in rows])
    return SpanTagger(len(BASE_KINDS) + 1).fit(codes, labels, rounds)


def _tagged(texts: list[str], tagger: SpanTagger, batch: int = 512) -> list[list[tuple[int, str, int, float]]]:
    """The reconciled spans that the tagger finds in each text."""
    places = [(i, at) for i, text in enumerate(texts) for at in window_starts(text)]
    found: list[list] = [[] for _ in texts]
    for begin in range(0, len(places), batch):
        some = places[begin : begin + batch]
        codes = np.array([character_codes(texts[i][at : at + WIDTH], WIDTH) for i, at in some])
        labels, scores = tagger.best_labels(codes)
        edges = np.diff(labels, axis=1, prepend=0, append=0) != 0
        for n, (i, at) in enumerate(some):
            cuts = np.flatnonzero(edges[n]).tolist()
            for start, end in zip(cuts, cuts[1:], strict=False):
                if label := labels[n, start]:
                    gain = float((scores[start:end, n, label] - scores[start:end, n, 0]).sum())
                    found[i].append((at + start, BASE_KINDS[label - 1], min(at + end, len(texts[i])), max(gain, 0.01)))
    return [reconcile(spans) for spans in found]


def _whole_words(text: str, kind: str, start: int, end: int) -> tuple[int, int]:
    """The span widened to whole words, or whole addresses, without blanks and punctuation around it."""
    more = "._%+-" if kind == "email" else ""
    while start > 0 and (text[start - 1].isalnum() or text[start - 1] in more) and not text[start].isspace():
        start -= 1
    while end < len(text) and (text[end].isalnum() or text[end] in more) and not text[end - 1].isspace():
        end += 1
    piece = text[start:end]
    return start + len(piece) - len(piece.lstrip(" \t\r\n.,:;")), end - len(piece) + len(piece.rstrip(" \t\r\n.,:;)(["))


def personal_spans(texts: list[str], tagger: SpanTagger) -> list[list[Span]]:
    """Pattern spans of each text, and those the tagger adds where no pattern matched."""
    out = []
    for text, tagged in zip(texts, _tagged(texts, tagger), strict=True):
        spans = pattern_spans(text)
        taken = sorted((start, end) for start, _, end in spans)
        at = reach = 0
        for start, kind, end, _ in tagged:
            start, end = _whole_words(text, kind, start, end)
            while at < len(taken) and taken[at][0] < end:
                reach = max(reach, taken[at][1])
                at += 1
            if reach <= start < end and plausible(kind, text[start:end]):
                spans.append((start, f"maybe_{kind}", end))
                reach = end
        out.append(_sorted(spans))
    return out


def _digest(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def scan_documents(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Per document: matches of each pattern, a checksum of their places, and all spans."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = personal_spans(texts_of(part, "text"), shared.value)
                base = [[s for s in spans if s[1] in BASE_KINDS] for spans in found]
                counts = [pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64()) for kind in BASE_KINDS]
                sums = pa.array([hashlib.sha256(_digest(spans).encode()).hexdigest() for spans in base], pa.string())
                columns = [part.column("doc_id"), *counts, sums, pa.array([_digest(spans) for spans in found], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"])

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, {counts}, base_sha256 string, spans string")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every stored document."""
    docs = read_input(spark, folder, "documents")
    return scan_documents(docs, train_tagger(sample_windows(docs) + drawn_windows()))
