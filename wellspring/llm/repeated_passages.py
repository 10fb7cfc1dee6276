"""Passages that stand in more than one place, removed but for the first.

Texts are cut into units: sentences, or whole lines where a line has no
sentence end. A unit too short to count alone is compared together with its
neighbours, so a long passage of short lines goes whole while a lone short
sentence stays. Runs of units are compared by a digest of their words, so
case, ASCII punctuation and spacing don't matter. All runs of all documents
are grouped by digest; the first place, by document id and position, stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.words import ALPHANUMERIC, Texts, blocks, byte_class, lists, run_hashes

#: Runs with fewer words are too common to count as repeated.
MIN_WORDS = 5
#: In scripts without blanks between words, so many characters count as one more word.
WORD_CHARS = 3
#: Sentence ends that need no blank after them.
FULL_STOPS = [np.frombuffer(mark.encode(), np.uint8) for mark in "。！？｡।។။؟۔"]
_STOP, _BLANK = byte_class((0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F)), byte_class((0x20, 0x20), (0x09, 0x0D))


def unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without blanks between words begin:
    Chinese, Japanese, Thai, Lao, Burmese and Khmer."""
    found = (data >= 0xE3) & (data <= 0xE9)
    lead = np.flatnonzero((data[:-1] == 0xE0) | (data[:-1] == 0xE1))
    pair = data[lead].astype(np.int32) << 8 | data[lead + 1]
    for low, high in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F)):
        found[lead[(pair >= low) & (pair <= high)]] = True
    return found


def unit_starts(texts: Texts) -> np.ndarray:
    """Where units begin: at each text, after a line end, after the blank that
    follows a full stop, question mark or exclamation mark, after such a mark
    of other scripts, and after a blank in a script that has none between words."""
    data = texts.data
    begins = np.zeros(len(data) + 1, bool)
    begins[1:] = data == 0x0A
    begins[2:] |= _STOP[data[:-1]] & _BLANK[data[1:]]
    wide = np.flatnonzero(data >= 0xD8)
    for mark in FULL_STOPS:
        at = wide[wide <= len(data) - len(mark)]
        for i, byte in enumerate(mark):
            at = at[data[at + i] == byte]
        begins[at + len(mark)] = True
    at = np.flatnonzero(unspaced(data)[:-3])
    begins[at[_BLANK[data[at + 3]]] + 4] = True
    begins[texts.offsets] = True
    return np.flatnonzero(begins[:-1])


def least_runs(sizes: np.ndarray, text: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last unit of the shortest runs of size ``least`` or more that
    begin or end at each unit, within one text. Those that lie inside a longer
    run cover all of it. ``sizes`` are positive."""
    total, unit = np.concatenate([[0], np.cumsum(sizes)]), np.arange(len(sizes))
    last = np.searchsorted(total, total[:-1] + least) - 1
    first = np.searchsorted(total, total[1:] - least, "right") - 1
    other = (first >= 0) & (last[first] != unit)
    first, last = np.append(unit, first[other]), np.append(last, unit[other])
    inside = last < len(sizes)
    first, last = first[inside], last[inside]
    same = text[first] == text[last]
    return first[same], last[same]


def _runs(min_words: int):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            edges = np.append(unit_starts(texts), len(texts.data))
            words = Texts(texts.data, edges).words(ALPHANUMERIC)  # no word crosses two units
            worded = np.flatnonzero(words.counts)
            starts, stops = edges[worded], edges[worded + 1]
            wide = np.concatenate([[0], np.cumsum(unspaced(texts.data))])
            doc = np.searchsorted(texts.offsets, starts, "right") - 1
            first, last = least_runs(WORD_CHARS * words.counts[worded] + wide[stops] - wide[starts], doc, WORD_CHARS * min_words)
            begin, end = words.bounds[worded[first]], words.bounds[worded[last] + 1]
            digests = [run_hashes(words.hashes(seed), begin, end, seed).view(np.int64) for seed in (0, 1)]
            doc = doc[first]
            places = [(x - texts.offsets[doc]).astype(np.int32) for x in (starts[first], stops[last])]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, digests), batch.column("id").take(pa.array(doc)), batch.column("text_key").take(pa.array(doc)), *map(pa.array, places)],
                ["high", "low", "id", "text_key", "start", "stop"],
            )

    return cut


def _cut_out(text_col: str):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, text_col):
            kind, out, spans = batch.column(text_col).type, batch.column(text_col).to_pylist(), []
            binary = pa.types.is_binary(kind)
            for i, found in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                merged: list[list[int]] = []
                for start, stop in sorted({(s["start"], s["stop"]) for s in found or ()}):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], stop)
                    else:
                        merged.append([start, stop])
                if merged:
                    text = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes()
                    edges = [0, *(x for span in merged for x in span), len(text)]
                    left = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    out[i] = left if binary else left.decode("utf-8", "replace")
                spans.append(merged)
            flat = [span for one in spans for span in one]
            removed = pa.StructArray.from_arrays([pa.array([s[k] for s in flat], pa.int32()) for k in (0, 1)], ["start", "stop"])
            columns = dict(zip(batch.schema.names, batch.columns)) | {text_col: pa.array(out, kind)}
            yield pa.RecordBatch.from_arrays([*list(columns.values())[:-1], lists(removed, [len(s) for s in spans])], batch.schema.names)

    return cut


def cut_spans(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Cut byte ranges out of texts. ``spans`` has one row for each text that
    loses any: ``id``, ``text_key`` (the text's 64-bit hash) and ``removed``."""
    same = docs[id_col].eqNullSafe(spans["id"]) & (F.xxhash64(docs[text_col]) == spans["text_key"])
    found = docs.join(spans, same, "left").select(*(docs[c] for c in docs.columns), spans["removed"])
    return found.mapInArrow(_cut_out(text_col), found.schema)


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the units that stand in an earlier place.

    Returns each input row with what is left in ``text_col``, its other
    columns unchanged, and as last column ``removed``: merged byte ranges of
    the original text in UTF-8 (a column of that name is replaced). A unit, or
    a run of adjacent units, counts from ``min_words`` words on. Earlier means
    a smaller id, then a smaller position without overlap; null ids come last.
    Rows that share an id are copies of one document and don't repeat each
    other. A null text stays null.
    """
    docs = docs.drop("removed")
    keys = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    kind = keys.schema["id"].dataType.simpleString()
    runs = keys.mapInArrow(_runs(min_words), f"high bigint, low bigint, id {kind}, text_key bigint, start int, stop int")
    place = F.struct(F.isnull("id").alias("no_id"), "id", "start", "stop")
    first = runs.groupBy("high", "low").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last").drop("last")
    repeats = runs.join(first, ["high", "low"]).filter("not id <=> first.id or start >= first.stop")
    spans = repeats.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("removed"))
    return cut_spans(docs, spans, id_col, text_col)
