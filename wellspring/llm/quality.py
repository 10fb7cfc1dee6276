"""The quality of documents, from two classifiers that teach each other.

One classifier sees what a text looks like, the other only what is known
about the page: its source, language and length. Both start from the labelled
documents. In each round, both rate every unlabelled document, and each teaches
the other those that it is surest of, from every source and language. At the
end each is calibrated on labelled documents that neither has learnt from, and
their evidence is added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.toxicity import sigmoid
from wellspring.llm.words import NOT_BLANK, Texts, blocks, byte_class, lists
from wellspring.sources.scratch import written

#: Labelled documents to learn from at most.
SAMPLE = 10_000
ROUNDS = 2
#: The surest documents of each source, language and class that one view teaches
#: the other in the first round; each round adds as many.
TAUGHT = 100
#: A margin from which a view is sure.
SURE = 3.0
PAGE_FEATURES = 64
_CLASSES = np.array([
    byte_class((0x41, 0x5A)), byte_class((0x61, 0x7A), (0x80, 0xFF)), byte_class((0x30, 0x39)), byte_class((0x0A, 0x0A)),
    byte_class((0x2C, 0x2C), (0x2E, 0x2E)), byte_class((0x21, 0x2B), (0x2D, 0x2D), (0x2F, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)),
])


def content_features(texts: Texts) -> np.ndarray:
    """What each text looks like: shares of capitals, letters, digits, line
    ends, stops and symbols, word lengths, and how often words repeat."""
    words = texts.words(NOT_BLANK)
    hashes, size = words.hashes(), np.maximum(np.diff(texts.offsets), 1)
    columns = []
    for members in _CLASSES:
        total = np.concatenate([[0], np.cumsum(members[texts.data])])
        columns.append(np.diff(total[texts.offsets]) / size)
    many = np.maximum(words.counts, 1)
    length = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    again = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])[:len(hashes) + 1]
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])])
    columns += [np.diff(length[words.bounds]) / many / 10, np.diff(again[words.bounds]) / many, distinct / many, np.log1p(many) / 10]
    plain = np.column_stack(columns).astype(np.float32)
    return np.hstack([plain, np.sqrt(plain)])


def page_features(batch: pa.RecordBatch) -> np.ndarray:
    """The page's source and language as hashed switches, and its length."""
    rows = np.zeros((len(batch), PAGE_FEATURES + 2), np.float32)
    for name in ("source_key", "lang_key"):
        rows[np.arange(len(batch)), batch.column(name).to_numpy() % PAGE_FEATURES] = 1
    length = np.log1p(np.maximum(pc.fill_null(batch.column("n_chars"), 0).to_numpy(), 0)) / 10
    rows[:, -2], rows[:, -1] = length, length**2
    return rows


@dataclass
class Logistic:
    """A logistic regression on standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray, decay: float = 1e-3, steps: int = 300) -> Logistic:
        """Both classes weigh the same, however rare one is."""
        centre, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        x = (rows - centre) / scale
        share = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
        w, bias, ahead, ahead_bias = np.zeros(x.shape[1]), 0.0, np.zeros(x.shape[1]), 0.0
        rate = 4 / (1 + (share[:, None] * x**2).sum())
        for step in range(steps):
            miss = share * (sigmoid(x @ ahead + ahead_bias) - good)
            new, new_bias = ahead - rate * (x.T @ miss + decay * ahead), ahead_bias - rate * miss.sum()
            push = step / (step + 3)
            ahead, ahead_bias, w, bias = new + push * (new - w), new_bias + push * (new_bias - bias), new, new_bias
        return cls(centre, scale, w, bias)

    def margin(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.centre) / self.scale) @ self.weights + self.bias


@dataclass
class QualityModel:
    """Two views, each with the line that turns its margins into evidence."""

    views: list[Logistic]
    lines: list[Logistic]
    prior: float

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        evidence = [line.margin(view.margin(x)[:, None]) for view, line, x in zip(self.views, self.lines, views)]
        return sigmoid(sum(evidence) + self.prior)


def _described(docs: DataFrame, *more: str) -> DataFrame:
    keys = [F.pmod(F.xxhash64(F.lit(name), F.col(name)), F.lit(PAGE_FEATURES)).cast("int").alias(f"{name}_key") for name in ("source", "lang")]
    return docs.select("doc_id", "text", F.col("n_chars").cast("bigint").alias("n_chars"), *keys, *more)


def _measured(docs: DataFrame) -> DataFrame:
    """What both views know of each document, without its text."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            x = content_features(texts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("doc_id", "n_chars", "source_key", "lang_key")), lists(x.ravel(), np.full(len(x), x.shape[1]))],
                ["doc_id", "n_chars", "source_key", "lang_key", "content"])

    rows = _described(docs)
    return rows.mapInArrow(measure, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_chars bigint, source_key int, lang_key int, content array<float>")


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The features of both views, content first."""
    return [batch.column("content").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1), page_features(batch)]


def _collected(rows: DataFrame) -> pa.RecordBatch | None:
    """A bounded table on the driver, in an order that partitioning can't change."""
    table = rows.toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names if name != "content"]).combine_chunks()
    return table.to_batches()[0] if len(table) else None


def _lessons(documents: DataFrame, models: list[Logistic], taught: int) -> DataFrame:
    """The documents that each view is surest of, ``taught`` for each source,
    language and class. Tasks choose among their own first, so few rows move."""
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("source_key").to_numpy().astype(np.int64) * PAGE_FEATURES + batch.column("lang_key").to_numpy()
            for view, (model, x) in enumerate(zip(shared.value, _views(batch))):
                margin = model.margin(x).round(6)
                key = 2 * group + (margin > 0)
                order = np.lexsort((-np.abs(margin), key))
                first = np.searchsorted(key[order], key[order])
                order = order[(np.arange(len(order)) - first < taught) & (np.abs(margin[order]) > SURE)]
                some = batch.take(pa.array(order))
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(np.full(len(order), view, np.int32)), pa.array(margin[order])], [*some.schema.names, "view", "margin"])

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in documents.schema)
    surest = Window.partitionBy("view", "source_key", "lang_key", F.col("margin") > 0).orderBy(F.desc(F.abs("margin")), "doc_id")
    return documents.mapInArrow(choose, f"{fields}, view int, margin double").withColumn("place", F.row_number().over(surest)).filter(F.col("place") <= taught)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Co-train both views on at most ``sample`` labelled documents, picked by a
    hash of their id, and on what they teach each other about all unlabelled
    ones. Every third labelled document is kept for calibration. Without a good
    and a bad document to learn from and to check with there is no model."""
    marked = labels.filter("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    measured = written(_measured(docs), "measured")
    known = _collected(measured.join(F.broadcast(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)), "doc_id"))
    if known is None:
        return None
    views, good = _views(known), known.column("quality").to_numpy() > 0
    check = np.arange(len(good)) % 3 == 0
    if any(part.all() or not part.any() for part in (good[check], good[~check])):
        return None
    unlabelled = written(measured.join(marked, "doc_id", "left_anti"), "unlabelled")
    learnt = [(x[~check], good[~check]) for x in views]
    models, seen = [Logistic.fit(*rows) for rows in learnt], set()
    for turn in range(ROUNDS):
        lessons = _collected(_lessons(unlabelled, models, TAUGHT * (turn + 1)))
        if lessons is None:
            break
        # What was taught once stays as it was taught.
        named = list(zip(lessons.column("view").to_pylist(), lessons.column("doc_id").to_pylist()))
        lessons = lessons.filter(pa.array([name not in seen for name in named]))
        seen.update(named)
        teacher, taught = lessons.column("view").to_numpy(), lessons.column("margin").to_numpy() > 0
        learnt = [
            (np.concatenate([x, new[teacher != view]]), np.concatenate([known_good, taught[teacher != view]]))
            for view, ((x, known_good), new) in enumerate(zip(learnt, _views(lessons)))]
        models = [Logistic.fit(*rows) for rows in learnt]
    lines = [Logistic.fit(model.margin(x[check])[:, None], good[check], decay=1e-2) for model, x in zip(models, views)]
    share = np.clip(good.mean(), 0.01, 0.99)
    return QualityModel(models, lines, float(np.log(share / (1 - share))))


def quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The quality of every whole document.

    ``docs`` has ``doc_id``, ``text``, ``source``, ``lang`` and ``n_chars``.
    Returns ``doc_id``, ``score`` (0 to 1) and ``good`` (whether that is at
    least a half), one row for each input row. Blank texts, null ones
    included, score 0. Without a model every other text scores a half.
    """
    rows, shared = _described(docs), docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            score = shared.value.score([content_features(texts), page_features(batch)]) if shared.value else np.full(len(texts), 0.5)
            score[texts.words(NOT_BLANK).counts == 0] = 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(score >= 0.5)], ["doc_id", "score", "good"])

    return rows.mapInArrow(rate, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, good boolean")
