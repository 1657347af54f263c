"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings; filters over one, two and three neighbouring words
run over the whole text, each filter keeps its largest response, and a logistic layer
turns these into a score between 0 and 1.  The network learns from all labelled documents:
in each round every task trains a copy on its share of them, and the copies are averaged.
A score depends on the text alone.  A threshold per language, chosen on labelled documents
that took no part in training, turns scores into decisions.

Defined results for odd input: null and empty texts are scored as a text of one
unknown word; an unknown language uses the threshold 0.5; labels that repeat a document
count once, as toxic if any says so.  Without labels of both kinds every score is 0.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petmart.llm.batches import slices, texts_of
from petmart.llm.bitmaps import is_set, shared_bitmap
from petmart.runtime import materialize, temporary_copies
from petmart.sources.inputs import read_input

HASH_BITS = 22
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 6  # per width
MIN_DOCS = 4  # a word has an embedding if so many labelled documents use it
EPOCHS = 5
BATCH = 32
SHARE_BYTES = 16 << 20  # hashed words that one copy of the network learns from in a round, about
MIN_LANGUAGE_LABELS = 40
FOLDS = 5  # one of these folds of documents is held out from all learning

_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_BLOCK = 1 << 16
_TAPS = [(w, j) for w in WIDTHS for j in range(w)]
_PAD = max(WIDTHS) - 1
_SMALL = ("taps", "bias", "out", "shift")
_UNIT = 1 << 30
_BINS = 64  # bins of margins per unit


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's lower-case words."""
    words = _WORD.findall(text.lower().encode("utf-8", "replace"))
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) & np.uint32((1 << HASH_BITS) - 1)


def fold(id_col: str) -> Column:
    """The fold of a document, from its id; fold 0 is held out."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS


def _joined(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All word numbers, padded after each text, and the bounds start0, end0, start1, end1, ..."""
    pieces, bounds, at = [], [], 0
    for words in documents:
        words = words if len(words) else np.zeros(1, np.int64)
        pieces += [words, np.zeros(_PAD, words.dtype)]
        bounds += [at, at + len(words)]
        at += len(words) + _PAD
    return np.concatenate(pieces), np.array(bounds)


def _responses(taps: np.ndarray) -> np.ndarray:
    """Filter responses at each position that has ``_PAD`` more behind it, from each word's part in each tap."""
    n, out, at = len(taps) - _PAD, [], 0
    for width in WIDTHS:
        total = taps[:n, at : at + FILTERS].copy()
        for j in range(1, width):
            total += taps[j : n + j, at + j * FILTERS : at + (j + 1) * FILTERS]
        out.append(total)
        at += width * FILTERS
    return np.concatenate(out, axis=1)


@dataclass
class ToxicityModel:
    """Word numbers by hash, the words' embeddings, the filters, the output layer and thresholds."""

    numbers: np.ndarray
    emb: np.ndarray
    taps: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    shift: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, texts: list[str]) -> np.ndarray:
        """A score from 0 to 1 for each text, whatever its length."""
        return _logistic(self.margins([word_hashes(t) for t in texts]))

    def margins(self, documents: list[np.ndarray]) -> np.ndarray:
        """Scores of texts given as word hashes, before the logistic function."""
        words, bounds = _joined([self.numbers[d] for d in documents])
        best = np.full((len(documents), len(self.bias)), -np.inf, np.float32)
        for start in range(0, len(words) - _PAD, _BLOCK):
            part = _responses(self.emb[words[start : start + _BLOCK + _PAD]] @ self.taps)
            first = np.searchsorted(bounds, start, "right") - 1
            last = np.searchsorted(bounds, start + len(part), "left")
            cuts = np.maximum(bounds[first:last] - start, 0)
            found = np.maximum.reduceat(part, cuts, axis=0)
            segment = np.arange(first, last)
            real = segment % 2 == 0
            np.maximum.at(best, segment[real] // 2, found[real])
        return np.clip(np.maximum(best + self.bias, 0) @ self.out + self.shift, -30, 30)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _first_weights(df: np.ndarray, df_toxic: np.ndarray, docs: int, toxic: int, seed: int = 7) -> dict[str, np.ndarray]:
    """The network before training.  An embedding starts from how much more often toxic texts use the word."""
    rng = np.random.default_rng(seed)
    odds = np.log((df_toxic + 0.5) / (toxic + 1)) - np.log((df - df_toxic + 0.5) / (docs - toxic + 1))
    emb = rng.normal(0, 0.05, (len(df) + 1, DIMENSIONS))
    emb[1:, 0] += np.clip(odds - 1, 0, 3) / 3
    emb[0] = 0
    taps = rng.normal(0, 0.1, (DIMENSIONS, len(_TAPS), FILTERS))
    taps[0] += 0.5
    columns = len(WIDTHS) * FILTERS
    shift = np.full(1, np.log((toxic + 1) / (docs - toxic + 1)))
    return {"emb": emb, "taps": taps, "bias": np.zeros(columns), "out": np.full(columns, 0.3), "shift": shift}


def _learn(params: dict, memory: dict, documents: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """One pass of Adagrad over texts given as word numbers; returns how often each embedding changed."""
    columns = len(WIDTHS) * FILTERS
    first_tap = np.repeat(np.cumsum([0, *WIDTHS[:-1]]), FILTERS)
    width_of = np.repeat(WIDTHS, FILTERS)
    filter_of = np.tile(np.arange(FILTERS), len(WIDTHS))
    changed = np.zeros(len(params["emb"]), np.int64)
    order = rng.permutation(len(documents))
    for start in range(0, len(order), BATCH):
        chosen = order[start : start + BATCH]
        words, bounds = _joined([documents[i] for i in chosen])
        response = _responses(params["emb"][words] @ params["taps"].reshape(DIMENSIONS, -1))
        at = np.stack([b + response[b:e].argmax(axis=0) for b, e in bounds.reshape(-1, 2)])
        top = np.maximum(response[at, np.arange(columns)] + params["bias"], 0)
        error = (_logistic(top @ params["out"] + params["shift"]) - toxic[chosen]) / len(chosen)
        back = error[:, None] * params["out"] * (top > 0)
        grads = {k: np.zeros_like(v) for k, v in params.items() if k != "emb"}
        grads["out"], grads["shift"][0], grads["bias"] = error @ top + 1e-4 * params["out"], error.sum(), back.sum(axis=0)
        touched, slopes = [], []
        for j in range(max(WIDTHS)):
            has = width_of > j
            tap, f = first_tap[has] + j, filter_of[has]
            word = words[at[:, has] + j]
            np.add.at(grads["taps"].transpose(1, 2, 0), (tap, f), np.einsum("bc,bcd->cd", back[:, has], params["emb"][word]))
            touched.append(word.ravel())
            slopes.append((back[:, has, None] * params["taps"][:, tap, f].T).reshape(-1, DIMENSIONS))
        rows, where = np.unique(np.concatenate(touched), return_inverse=True)
        slope = np.zeros((len(rows), DIMENSIONS))
        np.add.at(slope, where, np.concatenate(slopes))
        slope[rows == 0] = 0
        memory["emb"][rows] += slope**2
        params["emb"][rows] -= 0.05 * slope / np.sqrt(memory["emb"][rows])
        changed[rows] += 1
        for k, g in grads.items():
            memory[k] += g**2
            params[k] -= 0.05 * g / np.sqrt(memory[k])
    return changed


def _packed(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All weights but the embeddings, in rows as long as an embedding."""
    flat = np.concatenate([weights[k].ravel() for k in _SMALL])
    return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)


def _unpack(rows: np.ndarray, weights: dict[str, np.ndarray]) -> None:
    flat, at = rows.ravel(), 0
    for k in _SMALL:
        weights[k] = flat[at : at + weights[k].size].reshape(weights[k].shape).copy()
        at += weights[k].size


def _word_lists(part: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(data, np.uint32) for data in part.column("words").to_pylist()]


def _labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, lang, toxic, checked, words) of every labelled document outside the held-out fold.

    A quarter of them, the checked ones, takes no part in training.  A bitmap of the labelled
    ids spares other texts, and what is joined are hashed words, so no text is shuffled.
    """
    marks = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & (fold("doc_id") != 0))
    marks = marks.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    place = F.xxhash64(F.col("doc_id").cast("string"))
    labelled = shared_bitmap(marks, place)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(pa.array(is_set(labelled.value, batch.column("place").to_numpy()))), "text"):
                words = pa.array([word_hashes(t).tobytes() for t in texts_of(part, "text")], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), words], ["doc_id", "lang", "words"])

    rows = docs.where(fold("doc_id") != 0).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), place.alias("place"), "text")
    words = rows.mapInArrow(run, "doc_id long, lang string, words binary").join(marks, "doc_id")
    return words.select("doc_id", "lang", "toxic", (F.pmod(place, F.lit(4)) == 0).alias("checked"), "words")


def _word_counts(words: DataFrame) -> pa.Table:
    """(word, df, df_toxic): how many documents, and toxic ones, use each word that has an embedding."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "words"):
                sets = [np.unique(d) for d in _word_lists(part)]
                used, number = np.unique(np.concatenate(sets), return_inverse=True)
                toxic = np.repeat(part.column("toxic").to_numpy(), [len(s) for s in sets])
                counts = np.bincount(number, minlength=len(used)), np.bincount(number, weights=toxic, minlength=len(used)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *map(pa.array, counts)], ["word", "df", "df_toxic"])

    counts = words.mapInArrow(run, "word int, df long, df_toxic long").groupBy("word")
    counts = counts.agg(F.sum("df").alias("df"), F.sum("df_toxic").alias("df_toxic"))
    return counts.where(F.col("df") >= MIN_DOCS).toArrow().sort_by("word")  # 2 to the power HASH_BITS rows at most


def _train_round(words: DataFrame, numbers: Broadcast, params: dict, memory: dict, epoch: int) -> None:
    """One pass over all texts.  Each share of them trains a copy of the network; the copies are then averaged.

    An embedding is averaged over the copies that changed it, by how often they did.
    """
    sc = words.sparkSession.sparkContext
    shared = sc.broadcast((params, memory))
    names = [f"{kind}{i}" for kind in "vm" for i in range(DIMENSIONS)]

    def run(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.lexsort((table.column("size").to_numpy(), table.column("doc_id").to_numpy()))))
        documents = [numbers.value[d].astype(np.int64) for d in _word_lists(table)]
        own, past = ({k: v.copy() for k, v in part.items()} for part in shared.value)
        changed = _learn(own, past, documents, table.column("toxic").to_numpy().astype(np.float64), np.random.default_rng(epoch))
        rows, small = np.flatnonzero(changed), _packed(own)
        weight = np.concatenate((changed[rows], np.full(len(small), -(-len(documents) // BATCH))))
        values = np.hstack([np.vstack((w["emb"][rows], _packed(w))) for w in (own, past)])
        # Whole numbers, so that a sum does not depend on the order of its parts.
        values = np.rint(values * weight[:, None] * _UNIT).astype(np.int64)
        ids = np.concatenate((rows, -1 - np.arange(len(small))))
        return pa.table([pa.array(ids), pa.array(weight), *map(pa.array, values.T)], ["row", "weight", *names])

    copies = words.groupBy("share").applyInArrow(run, "row long, weight long, " + ", ".join(f"{n} long" for n in names))
    means = copies.groupBy("row").agg(F.sum("weight").alias("weight"), *[F.sum(n).alias(n) for n in names]).toArrow()
    shared.destroy()
    rows, weight = means.column("row").to_numpy(), means.column("weight").to_numpy()
    values = np.stack([means.column(n).to_numpy() for n in names], axis=1) / weight[:, None] / _UNIT
    for weights, part in ((params, values[:, :DIMENSIONS]), (memory, values[:, DIMENSIONS:])):
        weights["emb"][rows[rows >= 0]] = part[rows >= 0]
        _unpack(part[rows < 0][np.argsort(-rows[rows < 0])], weights)


def train(words: DataFrame, docs: int, toxic: int, epochs: int = EPOCHS) -> ToxicityModel:
    """Fit the network to all rows of ``words`` (doc_id, toxic, words), of which ``toxic`` are toxic."""
    counts = _word_counts(words)
    numbers = np.zeros(1 << HASH_BITS, np.uint32)
    numbers[counts.column("word").to_numpy()] = np.arange(1, len(counts) + 1)
    params = _first_weights(counts.column("df").to_numpy(), counts.column("df_toxic").to_numpy(), docs, toxic)
    memory = {k: np.full_like(v, 1e-3) for k, v in params.items()}
    size = F.octet_length("words")
    shares = int(words.agg(F.sum(size)).first()[0]) // SHARE_BYTES + 1
    dealt = words.select("doc_id", "toxic", "words", size.alias("size"), F.pmod(F.xxhash64("doc_id"), F.lit(shares)).alias("share"))
    shared = words.sparkSession.sparkContext.broadcast(numbers)
    for epoch in range(epochs):
        _train_round(dealt, shared, params, memory, epoch)
    shared.destroy()
    small = {k: v.astype(np.float32) for k, v in params.items()}
    return ToxicityModel(numbers, small["emb"], small["taps"].reshape(DIMENSIONS, -1), small["bias"], small["out"], float(params["shift"][0]))


def best_cut(bins: np.ndarray, docs: np.ndarray, toxic: np.ndarray) -> float:
    """The margin with the highest F1 score, halfway between two bins; ``docs`` and ``toxic`` count each bin's documents."""
    order = np.argsort(-bins)
    hits, taken, ranked = np.cumsum(toxic[order]), np.cumsum(docs[order]), bins[order]
    at = int(np.argmax(2 * hits / (taken + toxic.sum())))
    below = ranked[at + 1] if at + 1 < len(ranked) else ranked[at] - 1
    return float(ranked[at] + below) / 2 / _BINS


def _margins(words: DataFrame, model: ToxicityModel) -> DataFrame:
    """(lang, bin, docs, toxic): documents by language and rounded margin."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "words"):
                bins = np.rint(shared.value.margins(_word_lists(part)) * _BINS).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(bins), part.column("toxic")], ["lang", "bin", "toxic"])

    rows = words.select("lang", "toxic", "words").mapInArrow(run, "lang string, bin int, toxic int")
    return rows.groupBy("lang", "bin").agg(F.count(F.lit(1)).alias("docs"), F.sum("toxic").alias("toxic"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on all labelled documents outside the held-out fold; None unless labels of both kinds exist."""
    with temporary_copies(docs.sparkSession):
        words = materialize(_labelled_words(docs, labels), "labelled-words")
        kinds = {r["checked"]: (r["docs"], r["toxic"]) for r in words.groupBy("checked").agg(F.count(F.lit(1)).alias("docs"), F.sum("toxic").alias("toxic")).collect()}
        total, toxic = (sum(x) for x in zip((0, 0), *kinds.values(), strict=True))
        if not 0 < toxic < total:
            return None
        learnt = checked = words
        if len(kinds) == 2 and all(0 < bad < n for n, bad in kinds.values()):
            learnt, checked = words.where("not checked"), words.where("checked")
            total, toxic = kinds[False]
        model = train(learnt, total, toxic)

        margins = materialize(_margins(checked, model), "toxicity-margins")
        sums = [F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")]

        def cut_of(rows: pa.Table) -> float:
            return best_cut(*(rows.column(c).to_numpy() for c in ("bin", "docs", "toxic")))

        middle = cut_of(margins.groupBy("bin").agg(*sums).toArrow())
        model.shift -= middle  # moves the best common threshold to 0.5
        known = margins.where("lang is not null").groupBy("lang").agg(*sums)
        known = known.where((F.col("docs") >= MIN_LANGUAGE_LABELS) & (F.col("toxic") >= MIN_LANGUAGE_LABELS // 4)).select("lang")
        own = margins.join(known, "lang").toArrow()  # a row for each bin of a language
        for lang in own.column("lang").unique().to_pylist():
            model.thresholds[lang] = float(_logistic(cut_of(own.filter(pc.equal(own.column("lang"), lang))) - middle))
        return model


def score_documents(docs: DataFrame, model: ToxicityModel | None, keep: str = "scores") -> DataFrame:
    """Score the texts of ``docs`` (doc_id, text, lang).

    ``keep="scores"`` returns doc_id, score, threshold and toxic (score at or above the
    language's threshold).  ``keep="clean"`` returns the rows of ``docs`` that are not toxic.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                texts = texts_of(part, "text")
                scores = net.score(texts).astype(np.float64) if net else np.zeros(len(texts))
                known = net.thresholds if net else {}
                limits = np.array([known.get(x, 0.5) for x in part.column("lang").to_pylist()])
                if keep == "clean":
                    yield part.filter(pa.array(scores < limits))
                else:
                    columns = [part.column("doc_id"), pa.array(scores), pa.array(limits), pa.array(scores >= limits)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "threshold", "toxic"])

    if keep == "clean":
        return docs.mapInArrow(run, docs.schema)
    return docs.select("doc_id", "text", "lang").mapInArrow(run, "doc_id long, score double, threshold double, toxic boolean")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score, whether it was held out from learning, and the decisions."""
    docs = read_input(spark, folder, "documents")
    scored = score_documents(docs, fit_toxicity(docs, read_input(spark, folder, "labels")))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", (fold("doc_id") == 0).alias("held_out"), "score", predicted.alias("predicted"), "threshold", "toxic")
