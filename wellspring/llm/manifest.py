"""A Merkle tree over a table: one digest that vouches for every row.

Rows are leaves, in order of their id, in one tree for each language; the
languages' roots are the leaves of the top tree. Two neighbours, or the last
node alone, make the node above. The store keeps records by content: a node's
digest with the nodes below it, up to eight levels of them. To prove leaves,
requests descend from the root: a record is found by the digest that was
reached, the next digits of a leaf's rank pick the child, and the children not
picked are collected. Read backwards, they prove the leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.sources.scratch import written

#: Levels that one record spans, so it holds at most 256 leaves.
LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """The lowercase hex SHA-256 of strings end to end."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """The leaf of a row: each field as its length in bytes and its value, so
    no two rows read alike; null is a dash."""

    def encoded(field: str | Column) -> Column:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(encoded, fields))


def _text(node: Column) -> Column:
    return F.coalesce(F.lower(F.hex(node)), F.lit(""))


def _above(nodes: Column) -> Column:
    """The level above a level of binary digests."""
    pairs = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2))
    return F.transform(pairs, lambda i: F.unhex(digest(_text(F.get(nodes, i)), _text(F.get(nodes, i + 1)))))


def _placed(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Rows with ``tree``, stored with their ``place`` in it by ``order``. The
    whole table is sorted over many tasks, so a tree may be of any size."""
    keys = ["tree", *order]
    table = written(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), name)
    task = F.shiftright("_at", 33)
    runs = table.groupBy("tree", task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = Window.partitionBy("tree").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("tree", "_task", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return table.withColumn("_task", task).join(runs, ["tree", "_task"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_task", "_at", "_shift")


@dataclass
class Manifest:
    """``leaves``: the rows with ``tree``, ``place``, ``leaf`` and ``subroot``.
    ``trees``: the place of each tree's root in the top tree. ``records`` and
    ``top``: the records of all trees and of the top tree, from the root down,
    each table with ``tree``, ``digest`` and ``levels``, the lowest first."""

    leaves: DataFrame
    trees: DataFrame
    records: list[DataFrame]
    top: list[DataFrame]
    root: str


def _grown(nodes: DataFrame, name: str) -> tuple[list[DataFrame], DataFrame]:
    """Build trees over ``nodes(tree, place, node)``: their records, from the
    root down, and each tree's root."""
    tables = []
    nodes = nodes.join(nodes.groupBy("tree").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("height")), "tree")
    span = F.least("height", F.lit(LEVELS))
    while True:
        packed = nodes.groupBy("tree", "height", F.shiftright("place", LEVELS).alias("place")).agg(F.array_sort(F.collect_list(F.struct("place", "node"))).alias("below"))
        levels = F.aggregate(
            F.filter(F.sequence(F.lit(0), span), lambda level: level > 0), F.array(F.col("below.node")),
            lambda levels, _: F.concat(levels, F.array(_above(F.element_at(levels, -1)))))
        grown = packed.select("tree", "height", "place", levels.alias("levels"))
        tables.insert(0, written(grown.withColumn("digest", F.get(F.element_at("levels", -1), F.lit(0))), f"{name}-{len(tables)}"))
        nodes = tables[0].select("tree", "place", F.col("digest").alias("node"), (F.col("height") - span).alias("height"))
        if not nodes.agg(F.max("height")).first()[0]:
            return tables, nodes.select("tree", "node")


def build_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", tree_col: str = "lang", keep: Sequence[str] = ()) -> Manifest:
    """Store the trees over all rows of ``docs``.

    A leaf covers ``fields``. There is one tree for each value of ``tree_col``,
    in bytewise order, null first. Rows that share an id are ordered by their
    leaf. ``leaves`` carries the id and the columns ``keep`` in ``kept``. The root of
    an empty table is the digest of an empty string.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.struct(id_col, *keep).alias("kept"), tree.alias("tree"), F.unhex(row_digest(fields)).alias("leaf"))
    leaves = _placed(rows, ["id", "leaf"], "leaves")
    records, subroots = _grown(leaves.select("tree", "place", F.col("leaf").alias("node")), "records")
    trees = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"], "trees")
    top, roots = _grown(trees.select("tree", "place", "node"), "top-records")
    root = roots.select(_text(F.col("node"))).first()
    leaves = leaves.join(trees.select(F.col("name").alias("tree"), F.col("node").alias("subroot")), "tree")
    return Manifest(leaves, trees.select("place", "name"), records, top, root[0] if root else hashlib.sha256().hexdigest())


def _descended(reached: DataFrame, wanted: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Go down from roots ``reached(tree, place, digest, path)`` to the leaves
    ``wanted(tree, place)``, adding to each path the children not taken."""
    for tier, table in reversed(list(enumerate(reversed(tables)))):
        nodes = wanted.select("tree", F.shiftright("place", LEVELS * tier).alias("node"))
        digits = nodes.groupBy("tree", F.shiftright("node", LEVELS).alias("place")).agg(F.collect_set(F.col("node").bitwiseAND((1 << LEVELS) - 1).cast("int")).alias("digits"))
        records = table.select("tree", "digest", "levels").dropDuplicates(["tree", "digest"])

        def turn(digit: Column, level: int) -> Column:
            at = F.shiftright(digit, level)
            other = F.get(F.get("levels", F.lit(level)), at.bitwiseXOR(F.lit(1)))
            return F.when(F.size("levels") > level + 1, F.struct((at.bitwiseAND(1) == 1).alias("left"), other.alias("node")))

        def child(digit: Column) -> Column:
            turns = F.filter(F.array(*[turn(digit, level) for level in reversed(range(LEVELS))]), lambda one: one.isNotNull())
            return F.struct((F.shiftleft("place", LEVELS) + digit).alias("place"), F.get(F.get("levels", F.lit(0)), digit).alias("digest"), F.concat("path", turns).alias("path"))

        found = reached.join(digits, ["tree", "place"]).join(records, ["tree", "digest"])
        reached = found.select("tree", F.explode(F.transform("digits", child)).alias("child")).select("tree", "child.*")
    return reached


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The leaves asked for, some rows of ``manifest.leaves`` or else all, with
    ``siblings``: for each level, from the leaf to the root, the other child
    (null where a node went up alone) and whether that is the left one."""
    leaves = manifest.leaves if requests is None else requests
    # The root's record is the only one of its table.
    start = manifest.top[0].select("tree", "place", "digest", F.array().cast("array<struct<left: boolean, node: binary>>").alias("path"))
    wanted = leaves.select(F.col("tree").alias("name")).distinct().join(manifest.trees, "name")
    roots = _descended(start, wanted.select(F.lit("").alias("tree"), "place"), manifest.top)
    roots = roots.join(manifest.trees, "place").select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "digest", "path")
    paths = _descended(roots, leaves.select("tree", "place"), manifest.records)
    return leaves.join(paths.select("tree", "place", F.reverse("path").alias("siblings")), ["tree", "place"])


def folded(leaf: Column, siblings: str | Column = "siblings") -> Column:
    """The root, in hex, that a binary leaf and its siblings lead to."""
    return F.aggregate(siblings, _text(leaf), lambda node, other: F.when(
        other["left"], digest(_text(other["node"]), node)).otherwise(digest(node, _text(other["node"]))))


def proof_digest(siblings: str | Column = "siblings") -> Column:
    """The digest of a proof: its siblings from the leaf to the root, end to end."""
    return digest(F.array_join(F.transform(siblings, lambda other: _text(other["node"])), ""))
