"""A text quality classifier: naive Bayes support vectors over n-gram indicators.

Every n-gram's log-count ratio between good and bad texts, counted over all labelled texts, scales its indicator. A linear
hinge-loss model is then fitted on the scaled indicators by dual coordinate descent, and a logistic curve turns its
margins into scores from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlane.llm.rows import BROADCAST_BYTES
from voltlane.llm.words import free_unused_memory, hash_words, mix, small_batches

#: Indicators; n-grams share them by hash.
FEATURES = 1 << 16
#: Bytes in an n-gram.
ORDERS = (1, 2, 3)
#: About so many labelled texts, chosen by a hash of their id, fit the model. Counts cover all labelled texts.
FIT_ROWS = 6000
#: Passes over the texts that fit the model, and the bound of each one's weight.
PASSES, BOUND = 12, 1.0
#: Least score of texts that are good enough.
GOOD = 0.3
#: Bytes of text that a task reads at a time.
BATCH_BYTES = 1 << 20


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of every text, one text after another, and where each text's begin (one more at the end).

    N-grams are those of bytes, and runs of one word repeated two or more times, whatever the word.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    count = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + count + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64) if raw is not None and count else np.empty(0, np.uint64)
    text = np.repeat(np.arange(count, dtype=np.uint64), np.diff(offsets))
    found = []
    for order in ORDERS:
        gram = np.full(max(0, len(data) - order + 1), order, np.uint64)
        for k in range(order):
            gram = gram << np.uint64(8) | data[k : k + len(gram)]
        same = text[: len(gram)] == text[order - 1 :]
        found.append(text[: len(gram)][same] * np.uint64(FEATURES) + (mix(gram[same]) & np.uint64(FEATURES - 1)))
    words = hash_words(texts)
    again = words.hashes[1:] == words.hashes[:-1]
    for run in (2, 3, 4):
        at = np.flatnonzero(again)
        owner = np.searchsorted(words.firsts, at, "right") - 1
        own = at + run <= words.firsts[owner + 1]
        found.append(owner[own].astype(np.uint64) * np.uint64(FEATURES) + np.uint64(run))
        again = again[:-1] & again[1:]
        again = again if run == 2 else again
    keys = np.unique(np.concatenate(found))
    return (keys & np.uint64(FEATURES - 1)).astype(np.int32), np.searchsorted(keys, np.arange(count + 1, dtype=np.uint64) * np.uint64(FEATURES))


@dataclass(frozen=True)
class Model:
    """Each indicator's log-count ratio and weight, the margin's offset, and the curve from margins to scores."""

    ratios: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float
    middle: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        found, firsts = indicators(texts)
        ratios = self.ratios[found]
        sums = [np.diff(np.append(0.0, np.cumsum(v))[firsts]) for v in (ratios * self.weights[found], ratios * ratios)]
        margins = sums[0] / np.sqrt(sums[1] + 1) + self.offset
        return 1 / (1 + np.exp(np.clip(-self.slope * margins - self.middle, -30, 30)))


def _count_indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in small_batches(batches, "text", BATCH_BYTES):
        found, firsts = indicators(batch.column("text"))
        good = np.repeat(batch.column("label").to_numpy(), np.diff(firsts)) == 1
        counts[1] += np.bincount(found[good], minlength=FEATURES)
        counts[0] += np.bincount(found[~good], minlength=FEATURES)
    used = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], names=["feature", "bad", "good"])
    free_unused_memory()


def _list_indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text", BATCH_BYTES):
        found, firsts = indicators(batch.column("text"))
        lists = [found[a:b].tobytes() for a, b in zip(firsts, firsts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(lists, pa.binary())], names=["label", "found"])
    free_unused_memory()


def _descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the linear hinge loss: improve one text's dual weight at a time."""
    scaled = [ratios[row] / np.sqrt(np.square(ratios[row]).sum() + 1) for row in rows]
    norms = [np.square(x).sum() + 1 for x in scaled]
    weights, offset, duals, rng = np.zeros(FEATURES), 0.0, np.zeros(len(rows)), np.random.default_rng(0)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            gap = 1 - signs[i] * (weights[rows[i]] @ scaled[i] + offset)
            step = np.clip(duals[i] + gap / norms[i], 0, BOUND) - duals[i]
            if step:
                duals[i] += step
                weights[rows[i]] += step * signs[i] * scaled[i]
                offset += step * signs[i]
    return weights, offset


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve that fits held-back margins, with smoothed targets."""
    targets = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    slope, middle = 1.0, 0.0
    inputs = np.stack([margins, np.ones(len(margins))])
    for _ in range(50):
        scores = 1 / (1 + np.exp(np.clip(-slope * margins - middle, -30, 30)))
        spread = (inputs * (scores * (1 - scores))) @ inputs.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(spread, inputs @ (scores - targets) + 1e-3 * np.array([slope - 1, middle]))
        slope, middle = slope - np.clip(step[0], -1, 1), middle - np.clip(step[1], -1, 1)
    return float(slope), float(middle)


def fit_quality(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Fit the classifier on ``labelled`` (``doc_id``, ``text``, ``label`` 1 or 0).

    Log-count ratios come from all rows. About ``fit_rows`` rows, whatever the size of the input, reach the driver as
    lists of indicators: three quarters fit the weights, the others the curve. Without texts of both labels, every text
    scores the share of good ones (0.5 without any text).
    """
    rows = labelled.select("doc_id", "text", F.col("label").cast("int").alias("label"))
    totals = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    good, bad = totals.get(1, 0), totals.get(0, 0)
    if not good or not bad:
        share = (good + 1) / (good + bad + 2)
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    counts = rows.select("text", "label").mapInArrow(_count_indicators, "feature long, bad long, good long").groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    ratios = np.full(FEATURES, np.log((bad + 2) / (good + 2)))
    ratios[counts["feature"].to_numpy()] += np.log((counts["good"].to_numpy() + 1) / (counts["bad"].to_numpy() + 1))
    parts = 1 << 30
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < int(parts * min(1.0, fit_rows / (good + bad))))
    sample = chosen.select("text", "label").mapInArrow(_list_indicators, "label int, found binary").toArrow()
    found = [np.frombuffer(row, np.int32) for row in sample["found"].to_pylist()]
    signs = sample["label"].to_numpy() * 2.0 - 1
    held = np.zeros(len(found), bool)
    held[np.argsort([len(row) for row in found], kind="stable")[::4]] = True
    fitted = np.flatnonzero(~held)
    weights, offset = _descend([found[i] for i in fitted], signs[fitted], ratios)
    margins = np.array([weights[f] @ ratios[f] / np.sqrt(np.square(ratios[f]).sum() + 1) + offset for f in found])
    return Model(ratios, weights, float(offset), *_curve(margins[held], signs[held] > 0))


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for each row of ``docs``, by its whole text alone; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text")))], names=["doc_id", "score"])
        free_unused_memory()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: Model, least: float = GOOD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col, BATCH_BYTES):
            yield batch.filter(pa.array(shared.value.scores(batch.column(text_col)) >= least))
        free_unused_memory()

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning, to measure the result: one in five by its id, and those without id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def learn_quality(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on the documents that ``labels`` (``doc_id``, ``quality``) marks, but for the held-out ones."""
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    if (marks.count() + 1) * 16 < BROADCAST_BYTES:
        marks = F.broadcast(marks)
    return fit_quality(docs.select("doc_id", "text").where(~held_out()).join(marks, "doc_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document and decide whether it is good enough."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_texts(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
