"""The language of documents, decided from the family down.

Support vector machines on counts of short byte sequences first tell language
families apart, then the languages inside the chosen family, each time one
against one. They are fitted on a bounded sample of labelled documents and
applied to every whole text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.words import LOWER, Texts, blocks, byte_class, lists

#: Families of common languages by ISO 639-1 code; any other language is its own family.
FAMILIES = {
    "germanic": "en de nl af sv da no is",
    "romance": "fr es it pt ro ca gl",
    "slavic": "ru uk be pl cs sk bg sr hr sl mk",
    "turkic": "tr az kk uz",
    "uralic": "fi et hu",
    "indic": "hi mr ne bn pa gu",
    "semitic": "ar he",
    "malay": "id ms",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"
FEATURES, ORDERS = 1 << 12, (1, 2, 3)
PER_LANGUAGE = 400
#: The sample of a language is first picked within so many shares of it.
SHARES = 64
#: Texts of fewer bytes are too short to tell an unknown language from a known one.
SHORT_TEXT = 200
_ASCII_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
#: Lower-case letters and non-ASCII bytes stand for themselves, all else for a blank.
_NORMAL = np.where(_ASCII_LETTER | byte_class((0x80, 0xFF)), LOWER, 0x20).astype(np.uint32)


def profiles(texts: Texts) -> np.ndarray:
    """For each text, the square roots of its counts of hashed one to three
    byte sequences, scaled to length 1."""
    letters = _NORMAL[texts.data]
    codes = []
    for order in ORDERS:
        code = np.full(max(0, len(letters) - order + 1), order, np.uint32)
        for i in range(order):
            code = (code ^ letters[i:len(letters) - order + 1 + i]) * np.uint32(0x9E3779B1)
        codes.append((code >> np.uint32(20)).astype(np.int64))
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for row, low, high in zip(rows, texts.offsets[:-1], texts.offsets[1:]):
        for order, code in zip(ORDERS, codes):
            if high - low >= order:
                row += np.bincount(code[low:high - order + 1], minlength=FEATURES)
    np.sqrt(rows, out=rows)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    total = np.concatenate([[0], np.cumsum(_ASCII_LETTER[texts.data])])
    found = np.diff(total[texts.offsets]) > 0
    for i in np.flatnonzero(~found):
        text = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(map(str.isalpha, text))
    return found


def fit_machine(rows: np.ndarray, positive: np.ndarray, weight: float = 30.0, steps: int = 150) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by accelerated
    gradient steps; the last weight is the bias. Both classes weigh the same."""
    x = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    y = np.where(positive, 1, -1).astype(np.float32)
    share = weight * np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    rate = 1 / (1 + 4 * weight)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - 2 * x.T @ (share * y * short))
        ahead, w = new + step / (step + 3) * (new - w), new
    return w


@dataclass
class Choice:
    """One-against-one machines over some classes."""

    classes: list[str]
    machines: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Choice:
        classes = sorted(set(labels.tolist()))
        pairs = [(labels == a) | (labels == b) for a, b in combinations(classes, 2)]
        machines = [fit_machine(rows[of], labels[of] == a) for of, (a, _) in zip(pairs, combinations(classes, 2))]
        return cls(classes, np.array(machines, np.float32).reshape(len(machines), rows.shape[1] + 1))

    def pick(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most won duels for each row (ties: the larger sum of
        margins), and how sure its closest duel was, from 0 to 1."""
        margins = rows @ self.machines[:, :-1].T + self.machines[:, -1]
        duels = np.full((len(rows), len(self.classes), len(self.classes)), np.inf, np.float32)
        for m, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            duels[:, a, b], duels[:, b, a] = margins[:, m], -margins[:, m]
        wins = (duels > 0).sum(axis=2) + 0.01 * np.tanh(np.where(np.isinf(duels), 0, duels).sum(axis=2))
        best = wins.argmax(axis=1)
        closest = duels[np.arange(len(rows)), best].min(axis=1)
        return best, 1 / (1 + np.exp(-4 * np.minimum(closest, 20.0)))


@dataclass
class Model:
    family: Choice
    languages: dict[str, Choice]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self.family.pick(rows)
        language = np.empty(len(rows), object)
        for i, name in enumerate(self.family.classes):
            of = np.flatnonzero(family == i)
            if len(of):
                best, inside = self.languages[name].pick(rows[of])
                language[of] = np.array(self.languages[name].classes, object)[best]
                sure[of] *= inside
        return language, sure


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = PER_LANGUAGE) -> Model | None:
    """Fit the machines on at most ``per_language`` documents of each language,
    picked by a hash of their id. Rows without text or language don't count;
    without any row there is no model. The order of rows makes no difference."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("draw")).filter("lang is not null")
    drawn = rows.select("lang", "draw")
    # The first of each share hold the first of all, so no task sees a whole language.
    for group in (["lang", F.pmod("draw", F.lit(SHARES))], ["lang"]):
        drawn = drawn.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("draw"))).filter(F.col("place") <= per_language)
    sample = rows.join(F.broadcast(drawn.select("lang", "draw").distinct()), ["lang", "draw"], "left_semi")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            keep = has_letter(texts)
            rows = profiles(texts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).filter(pa.array(keep)) for c in ("lang", "draw", "text_hash")), lists(rows[keep].ravel(), np.full(keep.sum(), FEATURES))],
                ["lang", "draw", "text_hash", "profile"],
            )

    sample = sample.withColumn("text_hash", F.xxhash64("text"))
    table = sample.mapInArrow(describe, "lang string, draw bigint, text_hash bigint, profile array<float>").toArrow()
    table = table.sort_by([(c, "ascending") for c in ("draw", "text_hash", "lang")])
    if not len(table):
        return None
    languages = np.array(table["lang"].to_pylist(), object)
    profile = np.concatenate([np.asarray(chunk.flatten()) for chunk in table["profile"].chunks]).reshape(-1, FEATURES)
    families = np.array([FAMILY_OF.get(code.lower()[:2], code) for code in languages], object)
    return Model(Choice.fit(profile, families), {name: Choice.fit(profile[families == name], languages[families == name]) for name in set(families)})


def _predicted(model: Model | None, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    language, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if model:
        known = has_letter(texts)
        found, sure = model.predict(profiles(texts))
        language[known], score[known] = found[known], np.round(sure[known], 6)
    return language, score


def identify_language(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns ``id_col``, ``lang_pred`` and ``score`` (0 to 1), one row for each
    input row. Texts without any letter, null ones included, are ``und`` with
    score 0, and so is every text if there is no model. Nothing but the text
    decides.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            language, score = _predicted(shared.value, texts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(language, pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    return rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)


def least_clean_score(held_out: DataFrame, model: Model | None, text_col: str = "text", lang_col: str = "lang", lost: float = 0.001, slack: float = 0.75) -> float:
    """A score that clean texts reach, from labelled documents that the model
    hasn't seen: ``slack`` times the score that all but a share ``lost`` of
    those recognised have. It is 0 if there are none."""
    long = held_out.filter((F.octet_length(text_col) >= SHORT_TEXT) & F.col(lang_col).isNotNull())
    scores = identify_language(long, model, lang_col, text_col).filter(F.col("lang_pred") == F.col(lang_col))
    return slack * (scores.agg(F.percentile_approx("score", lost)).first()[0] or 0.0)


def in_known_language(docs: DataFrame, model: Model | None, text_col: str = "text", least_score: float = 0.0) -> DataFrame:
    """The documents in a recognised language, with all their columns.

    Rows whose text has no letter go, null texts included, and those whose
    language is less sure than ``least_score``, unless they are too short to
    tell. Without a model, all texts with a letter stay. A model of a single
    language is always sure.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, text_col):
            if shared.value is None:
                keep = has_letter(texts)
            else:
                language, score = _predicted(shared.value, texts)
                keep = (language != UNKNOWN) & ((score >= least_score) | (np.diff(texts.offsets) < SHORT_TEXT))
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(select, docs.schema)
