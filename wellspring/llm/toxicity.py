"""How toxic documents are, in grades.

Labels only say whether a document is toxic. Toxic documents are graded by how
many telling words they hold: words that toxic documents have far more often
than others. One linear score over the words of a text then explains all
grades, and ordered thresholds cut it into grades (a cumulative-link model).
The result is the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.words import ALPHANUMERIC, Lookup, Texts, blocks, lists

SAMPLE = 10_000
#: A word counts if so many sampled documents hold it, and if its share of
#: toxic ones lies so many standard deviations from that of all documents.
LEAST_DOCUMENTS, LEAST_DEVIATION = 5, 4
TELLING = np.log(8.0)


def distinct_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word hashes of each text, end to end, and their counts."""
    words = texts.words(ALPHANUMERIC)
    hashes = words.hashes()
    found = [np.unique(hashes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    return np.concatenate(found), np.array([len(x) for x in found])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """``P(grade <= k) = sigmoid(thresholds[k] - sum of the words' weights)``."""

    words: Lookup
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, texts: Texts) -> np.ndarray:
        """For each text, the probability of each grade from 1 on, or more."""
        hashes, counts = distinct_words(texts)
        at, which = self.words.find(hashes)
        score = np.bincount(np.repeat(np.arange(len(texts)), counts)[at], self.weights[which], len(texts))
        return sigmoid(score[:, None] - self.thresholds)


def grades(toxic: np.ndarray, row: np.ndarray, word: np.ndarray, size: int) -> np.ndarray:
    """0 for documents that aren't toxic; toxic ones have grade 2 if they hold
    more telling words than the median toxic document, else 1."""
    with_word = [np.bincount(word[toxic[row] == side], minlength=size) + 0.5 for side in (True, False)]
    odds = np.log(with_word[0] / (toxic.sum() + 1)) - np.log(with_word[1] / ((~toxic).sum() + 1))
    telling = np.bincount(row, odds[word] > TELLING, len(toxic))
    return np.where(toxic, 1 + (telling > np.median(telling[toxic])), 0)


def fit_ordinal(row: np.ndarray, word: np.ndarray, grade: np.ndarray, size: int, steps: int = 300, decay: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the cumulative-link model, by
    gradient steps scaled to each weight (Adam). Toxic and harmless documents
    weigh the same, however rare one kind is."""
    top = int(grade.max())
    weight = np.where(grade > 0, 0.5 / (grade > 0).sum(), 0.5 / (grade == 0).sum())
    share = np.array([weight[grade > k].sum() for k in range(top)])
    first = np.log((1 - share) / share)
    values = np.concatenate([np.zeros(size), first[:1], np.log(np.maximum(np.diff(first), 0.1))])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        thresholds = values[size] + np.concatenate([[0], np.cumsum(np.exp(values[size + 1:]))])
        score = np.bincount(row, values[word], len(grade))
        below = np.hstack([np.zeros((len(grade), 1)), sigmoid(thresholds - score[:, None]), np.ones((len(grade), 1))])
        low, high = below[rows, grade], below[rows, grade + 1]
        chance = np.maximum(high - low, 1e-9)
        by_threshold = np.zeros((len(grade), top + 2))
        by_threshold[rows, grade + 1] -= high * (1 - high) / chance
        by_threshold[rows, grade] += low * (1 - low) / chance
        by_threshold = weight @ by_threshold[:, 1:-1]
        slope = np.concatenate([
            np.bincount(word, (weight * (1 - low - high))[row], size) + decay * values[:size],
            [by_threshold.sum()], by_threshold[::-1].cumsum()[::-1][1:] * np.exp(values[size + 1:]),
        ])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return values[:size], values[size] + np.concatenate([[0], np.cumsum(np.exp(values[size + 1:]))])


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel | None:
    """Fit on at most ``sample`` labelled documents, picked by a hash of their
    id. Labels that are null don't count. Without a toxic and a harmless
    document among them there is no model."""
    drawn = labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            hashes, counts = distinct_words(texts)
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), lists(hashes.view(np.int64), counts)], ["toxic", "words"])

    table = rows.mapInArrow(describe, "toxic int, words array<bigint>").toArrow().combine_chunks()
    toxic = table["toxic"].to_numpy() > 0
    if not toxic.any() or toxic.all():
        return None
    words = table["words"].combine_chunks()
    row, hashes = np.repeat(np.arange(len(toxic)), words.value_lengths().to_numpy()), words.flatten().to_numpy().view(np.uint64)
    distinct, word, often = np.unique(hashes, return_inverse=True, return_counts=True)
    expected, spread = often * toxic.mean(), np.sqrt(often * toxic.mean() * (1 - toxic.mean()))
    strong = np.abs(np.bincount(word, toxic[row], len(distinct)) - expected) >= LEAST_DEVIATION * spread
    known = Lookup(distinct[strong & (often >= LEAST_DOCUMENTS)])
    at, word = known.find(hashes)
    weights, thresholds = fit_ordinal(row[at], word, grades(toxic, row[at], word, len(known.values)), len(known.values))
    return SeverityModel(known, weights, thresholds)


def toxicity(docs: DataFrame, model: SeverityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The expected severity of every whole text.

    Returns ``id_col``, ``severity`` (the expected grade, from 0), ``score``
    (the probability of grade 1 or more) and ``toxic`` (whether that is at
    least a half), one row for each input row. Texts without words, null ones
    included, are harmless, and so is every text if there is no model.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            chance = shared.value.at_least(texts) if shared.value else np.zeros((len(texts), 1))
            chance[texts.words(ALPHANUMERIC).counts == 0] = 0
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(chance.sum(axis=1)), pa.array(chance[:, 0]), pa.array(chance[:, 0] >= 0.5)], ["id", "severity", "score", "toxic"])

    return rows.mapInArrow(rate, f"id {rows.schema['id'].dataType.simpleString()}, severity double, score double, toxic boolean").withColumnRenamed("id", id_col)
