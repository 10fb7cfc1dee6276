"""Near-duplicate documents by MinHash over word shingles.

Each document's set of shingles is hashed once into ``BANDS * ROWS`` bins,
and the least value of each bin is kept (one-permutation hashing). An empty
bin borrows from a full one, chosen by a fixed random order that is the same
for all documents, so that two documents still agree in a bin as often as
their sets overlap. Documents that agree on all rows of a band share a
bucket.

Buckets never turn into all pairs of their members. Documents with equal sets
count as one from the start. Then each member is compared with one document
of its bucket alone, the hub, on full sets. What that star misses can only be
a link between two members that it left in different components: those are
looked for next, among members that share enough of the hub or a shingle that
the hub lacks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.words import NOT_BLANK, Texts, blocks, lists, mix, run_hashes
from wellspring.operators.components import connected_components
from wellspring.sources.scratch import written

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
#: For each bin, all bins in the order in which it borrows from them.
BORROW = np.argsort(mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
BORROW_RANK = np.argsort(BORROW, axis=1)
SIMILARITY = 0.8


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text with fewer
    words than ``size`` has its whole word sequence as its only shingle."""
    words = texts.words(NOT_BLANK)
    hashes = words.hashes()
    starts = np.arange(max(0, len(words) - size + 1))
    shingles = run_hashes(hashes, starts, starts + size)
    for low, high in zip(words.bounds[:-1], words.bounds[1:]):
        if high - low >= size:
            yield np.unique(shingles[low:high - size + 1])
        else:
            yield run_hashes(hashes[low:high], np.zeros(1, np.int64), np.full(1, high - low)) if high > low else np.zeros(0, np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bucket of a set of sorted shingle hashes in each band."""
    values = np.sort(mix(shingles))[::-1]
    least, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    bins = (values % np.uint64(BINS)).astype(np.int64)
    least[bins] = values  # in falling order, so each bin keeps its least value
    full[bins] = True
    if not full.all():
        lenders = np.flatnonzero(full)
        empty = np.flatnonzero(~full)
        least[empty] = least[lenders[BORROW_RANK[empty][:, lenders].argmin(axis=1)]]
    starts = np.arange(0, BINS, ROWS)
    return mix(run_hashes(least, starts, starts + ROWS) + np.arange(BANDS, dtype=np.uint64))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """For each row of ``docs(id, text)``: ``n_shingles``, a digest of its set
    and its buckets."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            sets = list(shingle_sets(texts, size))
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            keys = [_signed(band_keys(s)) if len(s) else np.zeros(0, np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests), lists(np.concatenate(keys), [len(k) for k in keys])],
                ["id", "n_shingles", "digest", "buckets"],
            )

    return docs.mapInArrow(describe, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles bigint, digest binary, buckets array<bigint>")


def full_sets(docs: DataFrame, size: int) -> DataFrame:
    """For each row of ``docs(id, text)``, its whole set of shingles."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches, "text"):
            sets = [_signed(s) for s in shingle_sets(texts, size)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists(np.concatenate(sets), [len(s) for s in sets])], ["id", "shingles"])

    return docs.mapInArrow(describe, f"id {docs.schema['id'].dataType.simpleString()}, shingles array<bigint>")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs(a, b)`` with the sizes of their sets' intersection and union."""
    found = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return found.select("a", "b", both.alias("common"), (F.size("of_a") + F.size("of_b") - both).alias("union"))


def alike(similarity: float) -> Column:
    """Whether two compared sets are similar enough, in whole numbers."""
    return F.lit(100) * F.col("common") >= F.lit(round(100 * similarity)) * F.col("union")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose sets of word shingles overlap enough.

    Words are runs of non-blank characters, with A-Z in lower case. Returns
    one row for each input row: ``id_col``, ``n_shingles``, ``component_id``
    (the smallest id that is reachable over links) and ``kept`` (whether that
    is its own id). A document without words, a null text included, is linked
    with nothing. Rows that share an id count as linked; a null id stays alone
    and is kept. Two documents with a similarity of 0.8 miss each other with
    a probability below one in 100,000.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = written(signatures(docs, shingle_words), "signatures")
    classes = rows.filter("n_shingles > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("node"))
    members = rows.join(classes, (rows["id"] == classes["node"]) & (rows["digest"] == classes["digest"]), "left_semi").dropDuplicates(["id", "digest"])
    stars = written(_stars(members), "stars")
    sets = written(full_sets(docs.join(stars.select("id").distinct(), "id", "left_semi"), shingle_words).dropDuplicates(["id"]), "shingle-sets")
    spokes = stars.filter("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    spokes = written(compared(spokes, sets), "spokes")
    links = spokes.filter(alike(similarity)).select("a", "b")
    links = links.unionByName(_missed(stars, spokes, links, sets, similarity))
    twins = rows.filter("n_shingles > 0").join(classes, "digest").filter("id > node").select(F.col("id").alias("a"), F.col("node").alias("b"))
    components = connected_components(links.unionByName(twins))
    found = rows.join(components.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def _stars(members: DataFrame) -> DataFrame:
    """Each member of a bucket of two or more, with the bucket's hub: the
    member that shares most buckets with others. In a family of copies that is
    the text they all come from, so one star usually reaches them all."""
    buckets = members.select("id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = written(buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "bucket"), "shared-buckets")
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    first = F.min(F.struct((-F.col("company")).alias("order"), F.col("id").alias("hub")))
    hubs = shared.join(company, "id").groupBy("bucket").agg(first.alias("first")).select("bucket", "first.hub")
    return shared.drop("n").join(hubs, "bucket")


def _missed(stars: DataFrame, spokes: DataFrame, links: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between members of a bucket that are in different components
    when only links to hubs count.

    What two members share is at most the smaller of their shares of the hub,
    plus the shingles that both have and the hub lacks. So either their shares
    of the hub suffice, or they meet in such a shingle.
    """
    components = connected_components(links)
    placed = stars.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("bucket")
    shares = spokes.select(F.col("a").alias("id"), F.col("b").alias("hub"), "common")
    placed = written(placed.join(mixed, "bucket", "left_semi").join(shares, ["id", "hub"]), "mixed-buckets")
    needed = (similarity / (1 + similarity) - 1e-9) * (F.col("one.n_shingles") + F.col("two.n_shingles"))
    apart = (
        (F.col("one.id") > F.col("two.id")) & (F.col("one.component") != F.col("two.component"))
        & (F.least("one.n_shingles", "two.n_shingles") >= needed)
    )
    pair = [F.col("one.id").alias("a"), F.col("two.id").alias("b")]
    by_hub = placed.alias("one").join(placed.alias("two"), (F.col("one.bucket") == F.col("two.bucket")) & apart & (F.least("one.common", "two.common") >= needed)).select(pair)
    own = _beyond_hub(placed.select("id", "hub", "n_shingles", "common", "component").distinct(), sets, similarity)
    by_shingle = own.alias("one").join(own.alias("two"), (F.col("one.hub") == F.col("two.hub")) & (F.col("one.shingle") == F.col("two.shingle")) & apart).select(pair)
    pairs = by_hub.unionByName(by_shingle).distinct()
    return compared(pairs, sets).filter(alike(similarity)).select("a", "b")


def _beyond_hub(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Shingles of members that their hub lacks, the rarest first, as many as
    it takes: a member needs ``similarity`` of its set in common with another,
    so if the hub gives less, the last few of the rest can't be all they share."""
    hubs = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("of_hub"))
    own = members.join(sets, "id").join(hubs, "hub").withColumn("own", F.array_except("shingles", "of_hub")).drop("shingles", "of_hub")
    spare = F.greatest(F.lit(1), F.ceil((similarity - 1e-9) * F.col("n_shingles") - F.col("common")))
    own = written(own.withColumn("enough", F.size("own") - spare + 1).filter("enough > 0").withColumn("shingle", F.explode("own")).drop("own"), "beyond-hubs")
    known = own.groupBy("hub", "shingle").agg(F.count("*").alias("known"))
    rarest = Window.partitionBy("id", "hub").orderBy("known", "shingle")
    return own.join(known, ["hub", "shingle"]).withColumn("place", F.row_number().over(rarest)).filter("place <= enough and known > 1")
