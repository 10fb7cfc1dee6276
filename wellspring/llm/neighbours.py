"""Nearest vectors by inner product, from small-world graphs.

All vectors are dealt into shards of bounded size. Each shard has a graph of
several layers: every layer holds a sixteenth of the nodes below it, and each
node is linked to near nodes that aren't near each other. A search goes down
from the top layer and follows links towards the query. The graphs are stored
as flat arrays of node numbers, searched for many queries at once, and the
shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.sources.scratch import written

SHARD_ROWS, QUERY_ROWS = 8192, 50_000
LINKS, LAYER_SHARE = 16, 16
WIDTH, STEP = 128, 4
BLOCK = 512


def link_nodes(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of each node as a flat array, -1 where there are fewer. A
    near node is linked unless a nearer one is closer to it than the node
    itself; links go both ways."""
    n = len(vectors)
    square, pool = (vectors**2).sum(axis=1), min(n - 1, 3 * links)
    chosen = np.full((n, links), -1, np.int32)
    for low in range(0, n if pool else 0, BLOCK):
        own = np.arange(low, min(n, low + BLOCK))
        far = square[own, None] + square - 2 * vectors[own] @ vectors.T
        far[np.arange(len(own)), own] = np.inf
        near = np.argpartition(far, pool - 1, axis=1)[:, :pool]
        far = np.take_along_axis(far, near, 1)
        order = np.argsort(far, axis=1)
        near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
        some = vectors[near]
        between = square[near][:, :, None] + square[near][:, None, :] - 2 * some @ some.transpose(0, 2, 1)
        taken, count = np.zeros(near.shape, bool), np.zeros(len(own), int)
        for k in range(pool):
            free = (count < links) & ~(taken & (between[:, k] < far[:, k, None])).any(axis=1)
            chosen[own[free], count[free]] = near[free, k]
            taken[free, k] = True
            count += free
    node, slot = np.nonzero(chosen >= 0)
    back = np.full((n, links), -1, np.int32)
    to, source = chosen[node, slot], node
    order = np.lexsort((slot, to))
    to, source = to[order], source[order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    fits = place < links
    back[to[fits], place[fits]] = source[fits]
    return np.hstack([chosen, back])


@dataclass
class Graph:
    """Layers from the widest up; layer ``l`` has the first ``len(layers[l])`` nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """``vectors`` are in random order, so a layer is just a first part.
        One more dimension makes all equally long: then the nearest by
        distance are the nearest by inner product."""
        square = (vectors.astype(np.float64)**2).sum(axis=1)
        level = np.hstack([vectors, np.sqrt(np.maximum(square.max() - square, 0))[:, None]]).astype(np.float32)
        layers, size = [], len(vectors)
        while True:
            layers.append(link_nodes(level[:size], LINKS))
            if size <= 4 * LAYER_SHARE:
                return cls(vectors, layers)
            size = -(-size // LAYER_SHARE)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The best nodes found for each query, best first, and their products."""
        best = np.tile(np.arange(min(len(self.layers[-1]), width)), (len(queries), 1))
        for layer in reversed(self.layers):
            best, product = self._walk(queries, layer, best, width)
        return best, product

    def _walk(self, queries: np.ndarray, layer: np.ndarray, start: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(layer) + 1), bool)  # the last column stands for "no link"
        seen[:, -1] = True
        seen[rows, start] = True
        best = start
        product = np.where(best >= 0, np.einsum("qd,qnd->qn", queries, self.vectors[best]), -np.inf)
        fresh = best >= 0
        while fresh.any():
            turn = np.argsort(np.where(fresh, -product, np.inf), axis=1)[:, :STEP]
            ahead = np.where(fresh[rows, turn], best[rows, turn], -1)
            fresh[rows, turn] = False
            found = np.where(ahead[:, :, None] >= 0, layer[ahead], -1).reshape(len(queries), -1)
            found = np.sort(found, axis=1)
            found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
            new = ~seen[rows, found]
            seen[rows, found] = True
            q, slot = np.nonzero(new)
            value = np.full(found.shape, -np.inf, np.float32)
            value[q, slot] = np.einsum("nd,nd->n", queries[q], self.vectors[found[q, slot]])
            best, product, fresh = np.hstack([best, found]), np.hstack([product, value]), np.hstack([fresh, new])
            keep = np.argsort(-product, axis=1, kind="stable")[:, :width]
            best, product, fresh = best[rows, keep], product[rows, keep], fresh[rows, keep]
            fresh &= np.isfinite(product)
        return np.where(np.isfinite(product), best, -1), product


def usable(vector: str) -> str:
    """The condition that a vector has a direction and finite components."""
    return f"{vector} is not null and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists({vector}, x -> x != 0)"


def shard_of(draw: str, shards: int) -> Column:
    """An even deal of 64-bit draws. They are hashed again, since the order of
    draws decides the layers inside a shard."""
    return F.pmod(F.xxhash64(draw), F.lit(shards)).cast("int")


def _build_shard(table: pa.Table) -> pa.Table:
    """One row with the shard's graph. Equal vectors are one node."""
    dims = len(table["vector"][0])
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dims)
    ids = table["vec_id"].to_numpy()
    order = np.lexsort((ids, table["draw"].to_numpy()))
    vectors, ids = vectors[order], ids[order]
    first = np.flatnonzero(np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1)))
    graph = Graph.build(vectors[first].astype(np.float32))
    return pa.table({
        "dims": pa.array([dims], pa.int32()), "vectors": [vectors[first].tobytes()], "ids": [ids.tobytes()],
        "first": [np.append(first, len(ids)).astype(np.int64).tobytes()], "layers": pa.array([[x.tobytes() for x in graph.layers]], pa.list_(pa.binary())),
    })


def _search_shards(queries, neighbours: int, width: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                dims = shard["dims"]
                asked, wanted = queries.value.get(dims, (np.zeros(0, np.int64), np.zeros((0, dims))))
                vectors = np.frombuffer(shard["vectors"], np.float64).reshape(-1, dims)
                ids, first = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["first"], np.int64)
                graph = Graph(vectors.astype(np.float32), [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS) for x in shard["layers"]])
                for low in range(0, len(asked), BLOCK):
                    part = wanted[low:low + BLOCK]
                    nodes, _ = graph.search(part.astype(np.float32), width)
                    query, slot = np.nonzero(nodes >= 0)
                    node = nodes[query, slot]
                    score = np.einsum("nd,nd->n", part[query], vectors[node])
                    copies = first[node + 1] - first[node]
                    at = np.repeat(first[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
                    query, score, found = np.repeat(query, copies), np.repeat(score, copies), ids[at]
                    other = asked[low + query] != found
                    query, score, found = query[other], score[other], found[other]
                    order = np.lexsort((found, -score, query))
                    query, score, found = query[order], score[order], found[order]
                    keep = np.arange(len(query)) - np.searchsorted(query, query) < neighbours
                    yield pa.RecordBatch.from_arrays([pa.array(asked[low + query[keep]]), pa.array(found[keep]), pa.array(score[keep])], ["query_id", "vec_id", "score"])

    return search


def _query_blocks(queries: DataFrame) -> Iterator[dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The queries in blocks of bounded size, by number of dimensions."""
    block: dict[int, list] = {}
    for i, row in enumerate(queries.select("vec_id", "vector").toLocalIterator(), 1):
        block.setdefault(len(row[1]), []).append(row)
        if i % QUERY_ROWS == 0:
            yield {d: (np.array([r[0] for r in rows]), np.array([r[1] for r in rows])) for d, rows in block.items()}
            block = {}
    yield {d: (np.array([r[0] for r in rows]), np.array([r[1] for r in rows])) for d, rows in block.items()}


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, width: int = WIDTH, shard_rows: int = SHARD_ROWS,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The nearest other rows of ``vectors`` for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller id. Vectors that
    are null, zero or hold a null or non-finite component take no part, and
    only vectors with as many dimensions are compared. Rows that repeat an id
    and vector count once. ``width`` is how many nodes a search keeps in view:
    more find more of the true neighbours.
    """
    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.filter(usable("vector")).filter("vec_id is not null").withColumn("draw", F.xxhash64("vector"))

    rows = clean(vectors).dropDuplicates(["vec_id", "draw"])
    # Of equal vectors, only those with the smallest ids can be among the nearest.
    copy = F.row_number().over(Window.partitionBy("draw", "vector").orderBy("vec_id"))
    rows = written(rows.withColumn("copy", copy).filter(F.col("copy") <= neighbours + 1).drop("copy"), "vectors")
    shards = max(1, -(-rows.count() // shard_rows))
    graphs = rows.withColumn("shard", shard_of("draw", shards)).withColumn("dims", F.size("vector"))
    schema = "dims int, vectors binary, ids binary, first binary, layers array<binary>"
    graphs = written(graphs.repartition(shards, "shard", "dims").groupBy("shard", "dims").applyInArrow(_build_shard, schema), "graphs")
    found = None
    for block in _query_blocks(clean(queries)):
        part = graphs.repartition(shards).mapInArrow(_search_shards(vectors.sparkSession.sparkContext.broadcast(block), neighbours, width), "query_id bigint, vec_id bigint, score double")
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
