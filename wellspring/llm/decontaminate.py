"""Benchmark passages inside training documents.

Every benchmark item is cut into windows of consecutive words. A document
holds a window only if it holds the window's rarest word, so that one word is
the window's join key: shingles are ordered by how often their words occur in
all documents, and only occurrences of key words are looked at. The key's
place in the window fixes where the window would start; it must fit into the
document there, and then all its words are compared.

The benchmark is the smaller side by far, and it is sent to the tasks in
blocks of at most ``block_words`` words. One block usually holds all of it;
a larger benchmark takes one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.words import ALPHANUMERIC, Lookup, blocks, lists, ranges, texts_of

WINDOW = 10
BLOCK_WORDS = 500_000
#: Candidate positions compared at once, to bound a task's memory.
CANDIDATES = 1 << 18
RUNS = "array<struct<start:int,stop:int>>"


@dataclass
class Windows:
    """Distinct windows of a block of items. Window ``w`` has the word hashes
    ``words[w, :length[w]]`` and belongs to ``items[w]``; ``key[w]`` is the
    place of its rarest word."""

    words: np.ndarray
    length: np.ndarray
    items: list[list]
    key: np.ndarray | None = None

    def choose_keys(self, vocabulary: np.ndarray, counts: np.ndarray) -> None:
        often = counts[np.searchsorted(vocabulary, self.words)]
        often[np.arange(self.words.shape[1]) >= self.length[:, None]] = np.iinfo(np.int64).max
        self.key = often.argmin(axis=1)
        self.lookup = Lookup(self.words[np.arange(len(self.key)), self.key])
        self.order = np.argsort(self.words[np.arange(len(self.key)), self.key], kind="stable")
        ends = np.searchsorted(self.words[self.order, self.key[self.order]], self.lookup.values, "right")
        self.first, self.many = np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0)

    def occurrences(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Start positions in ``words`` and windows, for all that occur inside
        one document each."""
        at, which = self.lookup.find(words)
        steps = np.searchsorted(np.cumsum(self.many[which]), np.arange(0, self.many[which].sum(), CANDIDATES), "left")
        for low, high in zip(steps, [*steps[1:], len(at)]):
            a, k = at[low:high], which[low:high]
            window = self.order[ranges(self.first[k], self.many[k])]
            place = np.repeat(a, self.many[k])
            start = place - self.key[window]
            doc = np.searchsorted(bounds, place, "right") - 1
            fits = (start >= bounds[doc]) & (start + self.length[window] <= bounds[doc + 1])
            start, window = start[fits], window[fits]
            for i in range(self.words.shape[1]):
                inside = i < self.length[window]
                same = ~inside | (words[np.minimum(start + i, len(words) - 1)] == self.words[window, i])
                start, window = start[same], window[same]
            yield start, window


def cut_windows(rows: list[tuple], size: int) -> Windows:
    """The distinct windows of ``(item, text)`` rows. An item with fewer words
    than ``size`` is one window; one without words has none."""
    items = [item for item, _ in rows]
    words = texts_of(pa.array([text for _, text in rows], pa.string())).words(ALPHANUMERIC)
    hashes = np.append(words.hashes(), np.zeros(size, np.uint64))
    many = np.where(words.counts > 0, np.maximum(words.counts - size + 1, 1), 0)
    starts, length = ranges(words.bounds[:-1], many), np.repeat(np.minimum(words.counts, size), many)
    table = hashes[starts[:, None] + np.arange(size)]
    # Places after a short window's end repeat its first word: a value that the vocabulary holds.
    table = np.where(np.arange(size) < length[:, None], table, table[:, :1])
    owner = np.repeat(np.arange(len(items)), many)
    _, first, group = np.unique(np.column_stack([table, length.astype(np.uint64)]), axis=0, return_index=True, return_inverse=True)
    holders: list[set] = [set() for _ in first]
    for g, o in zip(group.ravel().tolist(), owner.tolist()):
        if items[o] is not None:
            holders[g].add(items[o])
    return Windows(table[first], length[first], [sorted(h) for h in holders])


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[list[tuple]]:
    """The items, partition by partition, in blocks of bounded size."""
    block, words = [], 0
    for item, text in benchmark.select(id_col, text_col).toLocalIterator():
        text = text or ""
        if block and words + len(text) // 2 > block_words:
            yield block
            block, words = [], 0
        block.append((item, text))
        words += len(text) // 2 + 1
    yield block


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of ``vocabulary`` occurs in all documents."""
    if not len(vocabulary):
        return np.zeros(0, np.int64)
    known = docs.sparkSession.sparkContext.broadcast(Lookup(vocabulary))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value.values), np.int64)
        for _, texts in blocks(batches, "text"):
            total += np.bincount(known.value.find(texts.words(ALPHANUMERIC).hashes())[1], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    for word, n in docs.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts


def joined_runs(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or touching ranges, given in order of their starts."""
    if not len(starts):
        return starts, stops
    reach = np.maximum.accumulate(stops)
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[new], reach[np.append(new[1:], len(starts)) - 1]


def _matcher(windows: Broadcast, kind: pa.DataType):
    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: Windows = windows.value
        for batch, texts in blocks(batches, "text"):
            words = texts.words(ALPHANUMERIC)
            found = [(s, w) for s, w in block.occurrences(words.hashes(), words.bounds)] if len(words) else []
            start = np.concatenate([s for s, _ in found] or [np.zeros(0, np.int64)])
            window = np.concatenate([w for _, w in found] or [np.zeros(0, np.int64)])
            order = np.argsort(start, kind="stable")
            start, window = start[order], window[order]
            doc = np.searchsorted(words.bounds, start, "right") - 1
            items: list[list] = [[] for _ in range(len(texts))]
            for d, w in np.unique(np.column_stack([doc, window]), axis=0).tolist():
                items[d] += block.items[w]
            # A gap after each document keeps runs of neighbours apart.
            low, high = joined_runs(start + doc, start + doc + block.length[window])
            doc = np.searchsorted(words.bounds + np.arange(len(words.bounds)), low, "right") - 1
            shift = words.bounds[doc] + doc
            runs = pa.StructArray.from_arrays([pa.array((low - shift).astype(np.int32)), pa.array((high - shift).astype(np.int32))], ["start", "stop"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(words.counts), lists(runs, np.bincount(doc, minlength=len(texts))), pa.array([sorted(set(x)) for x in items], pa.list_(kind))],
                ["id", "text_key", "n_words", "runs", "items"],
            )

    return match


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS,
                      id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The benchmark passages in every document.

    Words are runs of letters, digits and non-ASCII characters, compared with
    A-Z in lower case. Returns ``id_col``, ``n_words``, ``runs`` (merged
    ranges of words, from 0, that lie in an occurring window) and ``items``
    (the distinct items with such a window, in order), one row for each input
    row, repeated ones included. A null or empty text has no words. A null
    item id is not listed, but its words count. Without any item, nothing is
    found.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    item_kind = "string" if benchmark.schema[item_col].dataType.simpleString() == "string" else "bigint"
    benchmark = benchmark.select(F.col(item_col).cast(item_kind).alias("item"), F.col(item_text_col).alias("text"))
    schema = f"id {docs.schema['id'].dataType.simpleString()}, text_key bigint, n_words bigint, runs {RUNS}, items array<{item_kind}>"
    parts = []
    for rows in item_blocks(benchmark, "item", "text", block_words):
        windows = cut_windows(rows, window)
        vocabulary = np.unique(windows.words)
        windows.choose_keys(vocabulary, word_counts(docs.select("text"), vocabulary))
        match = _matcher(docs.sparkSession.sparkContext.broadcast(windows), pa.string() if item_kind == "string" else pa.int64())
        parts.append(docs.mapInArrow(match, schema))
    found = parts[0] if len(parts) == 1 else _merged(parts)
    return found.drop("text_key").withColumnRenamed("id", id_col)


def _merged(parts: list[DataFrame]) -> DataFrame:
    """One row for each document from one row for each document and block."""
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    found = every.groupBy("id", "text_key", "n_words").agg(
        F.sort_array(F.flatten(F.collect_list("runs"))).alias("all_runs"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / len(parts)).cast("int").alias("copies"),
    )
    runs = F.expr(f"""aggregate(all_runs, cast(array() as {RUNS}), (done, run) ->
        case when size(done) > 0 and run.start <= element_at(done, -1).stop
             then concat(slice(done, 1, size(done) - 1),
                         array(named_struct('start', element_at(done, -1).start, 'stop', greatest(element_at(done, -1).stop, run.stop))))
             else concat(done, array(run)) end)""")
    found = found.select("id", "text_key", "n_words", runs.alias("runs"), "items", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
    return found.drop("copy")
