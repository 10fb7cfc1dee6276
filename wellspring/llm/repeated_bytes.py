"""Long byte strings that documents share, found with merged Burrows-Wheeler
transforms.

A document loses every byte that lies in a string of ``length`` bytes which an
earlier document holds too. The work is split so that equal strings always
meet and nothing else has to:

1. Each string is filed under its anchor, the one of its short substrings
   with the least hash. Neighbouring strings mostly share theirs, so a text
   becomes a few overlapping segments. An anchor that only one document has
   cannot lead to a shared string, and its segments go no further.
2. Equal segments are counted as one, held by its earliest document. If an
   anchor has but one segment, all its later holders lose it whole.
3. Different segments of an anchor overlap in part. They are dealt out by
   anchor. Each task sorts small shards of them and
   merges the shards' transforms by refining how they interleave: in round
   ``h`` the suffixes are in order by their first ``h`` bytes, the order of the
   next round follows from the transform alone, and a border between two
   suffixes appears in the round that tells their common prefix. After
   ``length`` rounds the runs without a border are the repeated strings, and
   each gets the earliest document that holds it.
4. What each segment learnt goes back to all documents that hold it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.repeated_passages import cut_spans
from wellspring.llm.words import Texts, blocks, lists, mix, ranges, run_hashes, texts_of, window_hashes
from wellspring.sources.scratch import written

LENGTH, ANCHOR = 50, 20
#: Bytes of text whose anchors are grouped in one task, and the fewest groups,
#: so that small inputs also keep a cluster busy.
GROUPED_BYTES, LEAST_GROUPS = 1 << 25, 64
#: Bytes of segments merged at a time, and the bytes of each shard.
MERGED_BYTES, SHARD_BYTES = 1 << 19, 1 << 16
NO_DOCUMENT = np.iinfo(np.int64).max


def segments(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchor, first byte and end byte of each segment, and its text's
    number. A segment holds all strings of ``length`` bytes that begin between
    its first byte and its end less ``length``, and all have its anchor."""
    data, span = texts.data, length - ANCHOR + 1
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    least = window_hashes(data, ANCHOR)
    hashes, reach = least, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    starts = np.arange(len(least))
    doc = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[:len(least)]
    inside = starts + length <= texts.offsets[doc + 1]
    new = np.append(True, (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | ~inside[:-1]) & inside
    first = np.flatnonzero(new)
    ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True))
    return least[first].view(np.int64), first, ends + length, doc[first]


def sort_shard(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The suffixes of a shard's strings in order. A string's end comes before
    every byte, and earlier strings' ends before later ones'. The first symbols
    are sorted as one number, then each pass doubles how many count."""
    n, codes = len(data), np.cumsum(np.bincount(data, minlength=256) > 0)
    symbols, bits = codes[data], int(codes[-1]).bit_length()
    symbols[ends] = 0
    left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)  # symbols before the end
    key, step = symbols, 1
    while 2 * step * bits < 63:
        after = np.zeros(n, np.int64)
        after[:-step] = key[step:]
        key, step = key << (step * bits) | np.where(left >= step, after, 0), 2 * step
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(1, ranked[1:] != ranked[:-1]))
        if step > left.max():
            return np.argsort(rank, kind="stable")
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:]
        key, step = rank * (n + 1) + np.where(left >= step, after, 0), 2 * step


def merge_transforms(shards: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the transforms of some shards.

    A shard's transform has, for each suffix in order, the symbol before it, or
    0 at a string's start. Returns the merged order, as places in the shards'
    transforms put end to end, and each suffix's block: suffixes share a block
    if their first ``rounds`` symbols are equal. The suffixes themselves are
    never compared. Rounds are taken several at a time, on runs of symbols:
    as many as 16 bits can number the runs that occur.
    """
    symbols, earlier, base = np.concatenate(shards).astype(np.int64), [], 0
    for shard in shards:
        # The suffix that is one symbol longer stands where sorting by symbol puts it.
        longer = np.empty(len(shard), np.int32)
        longer[np.argsort(shard, kind="stable")] = np.arange(base, base + len(shard))
        earlier.append(longer)
        base += len(shard)
    one, radix = np.concatenate(earlier), int(symbols.max()) + 1
    steps = [(symbols.astype(np.uint16), one, np.arange(radix) == 0)]
    while len(steps) < rounds and len(steps[-1][2]) * radix <= 2 * base:
        code, longer, is_end = steps[-1]
        run = code[one].astype(np.int64) * radix + symbols
        occurs = np.bincount(run, minlength=len(is_end) * radix) > 0
        if np.count_nonzero(occurs) > 1 << 16:
            break
        runs = np.flatnonzero(occurs)
        steps.append(((np.cumsum(occurs) - 1)[run].astype(np.uint16), longer[one], is_end[runs // radix] | (runs % radix == 0)))
    merged, block = np.arange(base, dtype=np.int32), np.zeros(base, np.int32)
    rest = rounds % len(steps)
    for code, longer, is_end in [steps[-1]] * (rounds // len(steps)) + steps[rest - 1:rest]:
        key = code[merged]
        order = np.argsort(key, kind="stable")
        merged, key, before = merged[order], key[order], block[order]
        border = np.ones(base, bool)
        border[1:] = (key[1:] != key[:-1]) | (before[1:] != before[:-1]) | is_end[key[1:]]
        merged, block = longer[merged], np.cumsum(border, dtype=np.int32)
    return merged, block


def earliest_holders(texts: Texts, holders: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the texts, the earliest holder of the string of
    ``length`` bytes that begins there, over all texts (``NO_DOCUMENT`` where
    fewer bytes follow)."""
    data = np.zeros(len(texts.data) + len(texts), np.uint8)
    place = np.arange(len(texts.data)) + np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    data[place] = texts.data
    ends = texts.offsets[1:] + np.arange(len(texts))
    cuts = np.unique(np.searchsorted(ends, np.arange(0, len(data), SHARD_BYTES)))
    codes = np.cumsum(np.bincount(texts.data, minlength=256) > 0).astype(np.int16)  # bytes that occur, from 1
    transforms, suffixes = [], []
    for low, high in zip(cuts, [*cuts[1:], len(ends)]):
        if low == high:
            continue
        begin = ends[low - 1] + 1 if low else 0
        part, own = data[begin:ends[high - 1] + 1], ends[low:high] - begin
        order = sort_shard(part, own)
        before = codes[part[order - 1]]
        before[np.isin(order, np.append(0, own[:-1] + 1))] = 0
        transforms.append(before)
        suffixes.append(order + begin)
    merged, block = merge_transforms(transforms, length)
    suffix = np.concatenate(suffixes)[merged]
    owner = np.searchsorted(ends, suffix)
    holder = np.where(suffix + length <= ends[owner], holders[owner], NO_DOCUMENT)
    first = np.minimum.reduceat(holder, np.flatnonzero(np.append(True, block[1:] != block[:-1])))
    found = np.empty(len(data), np.int64)
    found[suffix] = np.where(holder == NO_DOCUMENT, NO_DOCUMENT, first[block - block[0]])
    return found[place]


def _request(buckets: int, length: int):
    """Send the anchors and digests of all segments to their buckets, packed
    into one row for each bucket and block of texts."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            anchor, first, end, doc = segments(texts, length)
            digest = run_hashes(texts.data, first, end, 1)
            bucket = (anchor.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            ids = batch.column("id").to_numpy()[doc[order]]
            used, counts = np.unique(bucket, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), lists(anchor[order], counts), lists(digest[order].view(np.int64), counts), lists(ids, counts)], ["bucket", "anchors", "digests", "ids"])

    return pack


def _decide(table: pa.Table) -> pa.Table:
    """For each document, the segments that an earlier one holds (``gone``)
    and those whose anchor has other segments in other documents (``mixed``)."""
    anchor, digest, ids = (table[c].combine_chunks().flatten().to_numpy() for c in ("anchors", "digests", "ids"))
    order = np.lexsort((digest, anchor))
    anchor, digest, ids = anchor[order], digest[order], ids[order]
    new = np.append(True, anchor[1:] != anchor[:-1])
    group, heads = np.cumsum(new) - 1, np.flatnonzero(new)
    least, most = np.minimum.reduceat(ids, heads), np.maximum.reduceat(ids, heads)
    texts = np.add.reduceat(np.append(True, digest[1:] != digest[:-1]) | new, heads)
    mixed = (texts > 1) & (least < most)
    keep = np.flatnonzero(mixed[group] | (ids > least[group]) & (texts == 1)[group])
    keep = keep[np.argsort(ids[keep], kind="stable")]
    ids, digest, mixed = ids[keep], digest[keep], mixed[group[keep]]
    docs, doc = np.unique(ids, return_inverse=True)
    split = lambda rows: lists(digest[rows], np.bincount(doc[rows], minlength=len(docs)))
    return pa.table({"id": docs, "gone": split(~mixed), "mixed": split(mixed)})


def _apply(length: int):
    """Spans of the segments that are gone, and the text of the mixed ones."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            anchor, first, end, doc = segments(texts, length)
            digest = run_hashes(texts.data, first, end, 1)
            own = mix(digest + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            told = []
            for name in ("gone", "mixed"):
                column = batch.column(name)
                row = np.repeat(np.arange(len(batch)), column.value_lengths().to_numpy())
                told.append(np.isin(own, mix(column.flatten().to_numpy().view(np.uint64) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))))
            keep = np.flatnonzero(told[0] | told[1])
            mixed, low = told[1][keep], first[keep]
            data = texts.data.tobytes()
            segment = [data[a:b] if m else None for a, b, m in zip(low.tolist(), end[keep].tolist(), mixed.tolist())]
            start = low - texts.offsets[doc[keep]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(doc[keep])), batch.column("text_key").take(pa.array(doc[keep])), pa.array(start),
                 pa.array(start + end[keep] - low), pa.array(anchor[keep]), pa.array(segment, pa.binary())],
                ["id", "text_key", "start", "stop", "anchor", "segment"])

    return find


def _merge(length: int):
    """Spans of the mixed segments of some anchors that earlier documents hold."""
    def merge(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("anchor")
        anchor, ids, starts = (table[c].to_numpy() for c in ("anchor", "id", "start"))
        size = np.cumsum(pc.binary_length(table["segment"]).to_numpy())
        heads = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        cuts = heads[np.unique(np.searchsorted(size[heads], np.arange(0, size[-1], MERGED_BYTES)).clip(max=len(heads) - 1))]
        row, low, high = [], [], []
        for begin, stop in zip(np.append(0, cuts[1:]), np.append(cuts[1:], len(ids))):
            distinct = table["segment"].slice(begin, stop - begin).combine_chunks().dictionary_encode()
            code, own = distinct.indices.to_numpy(), ids[begin:stop]
            holders = np.full(len(distinct.dictionary), NO_DOCUMENT)
            np.minimum.at(holders, code, own)
            texts = texts_of(distinct.dictionary)
            earliest = earliest_holders(texts, holders, length)
            size_of = np.diff(texts.offsets)[code]
            place = ranges(np.zeros(len(code), np.int64), size_of)
            held = earliest[ranges(texts.offsets[code], size_of)] < np.repeat(own, size_of)
            opens, closes = held & (place == 0), held.copy()
            opens[1:] |= held[1:] & ~held[:-1]
            closes[:-1] &= ~held[1:] | (place[1:] == 0)
            row.append(begin + np.repeat(np.arange(len(code)), size_of)[opens])
            low.append(place[opens])
            high.append(place[closes] + length)
        row, low, high = map(np.concatenate, (row, low, high))
        return pa.table({"id": ids[row], "text_key": table["text_key"].to_numpy()[row], "start": starts[row] + low, "stop": starts[row] + high})

    return merge


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes that lie in a string of ``length`` bytes
    which also begins in a document with a smaller id.

    Texts are compared as UTF-8 bytes and as they are given, not as they are
    left. Returns each input row with what is left in ``text_col`` as binary,
    and as last column ``removed``: merged byte ranges of the original text (a
    column of that name is replaced). Ids are whole numbers; a null id counts
    as larger than all. Rows that share an id are one document. Null and short
    texts lose nothing.
    """
    last = F.lit(int(NO_DOCUMENT) - 1)
    docs = docs.drop("removed").withColumn(text_col, F.col(text_col).cast("binary"))
    keys = docs.select(F.coalesce(F.col(id_col).cast("bigint"), last).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    size = keys.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_GROUPS, -(-size // GROUPED_BYTES))
    requests = keys.select("id", "text").mapInArrow(_request(buckets, length), "bucket bigint, anchors array<bigint>, digests array<bigint>, ids array<bigint>")
    told = requests.groupBy("bucket").applyInArrow(_decide, "id bigint, gone array<bigint>, mixed array<bigint>")
    told = told.groupBy("id").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("gone", "mixed")))
    places = keys.join(told, "id").mapInArrow(_apply(length), "id bigint, text_key bigint, start bigint, stop bigint, anchor bigint, segment binary")
    places = written(places, "places")
    mixed = places.filter("segment is not null").groupBy(F.pmod("anchor", F.lit(buckets))).applyInArrow(_merge(length), "id bigint, text_key bigint, start bigint, stop bigint")
    spans = places.filter("segment is null").select(mixed.columns).unionByName(mixed)
    spans = spans.groupBy("id", "text_key").agg(F.collect_list(F.struct(F.col("start").cast("int").alias("start"), F.col("stop").cast("int").alias("stop"))).alias("removed"))
    return cut_spans(docs, spans.withColumn("id", F.when(F.col("id") != last, F.col("id"))), id_col, text_col)
