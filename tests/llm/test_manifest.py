"""Stored trees and proofs against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import documents, odd_rows
from wellspring.llm.manifest import FIELDS, build_manifest, folded, proof_digest, prove


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree, at):
    return "".join((level + [""])[at >> k ^ 1] if (at >> k ^ 1) <= len(level) else "" for k, level in enumerate(tree[:-1]))


def expected(rows):
    """(id, leaf, subroot, root, digest of the proof) of every row."""
    names = sorted({r["lang"] for r in rows}, key=lambda name: (name is not None, (name or "").encode()))
    of = {name: sorted(((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)) for r in rows if r["lang"] == name)) for name in names}
    trees = [levels([node for *_, node in of[name]]) for name in names]
    top = levels([tree[-1][0] for tree in trees])
    return sorted(
        (known, doc_id, node, tree[-1][0], top[-1][0], digest(siblings(tree, i) + siblings(top, k)))
        for k, (name, tree) in enumerate(zip(names, trees)) for i, (known, doc_id, node) in enumerate(of[name]))


@pytest.mark.parametrize("case", ["odd", "one", "many"])
def test_proofs_match_plain_trees(spark, case):
    many = [f"text {i}" for i in range(1100)]
    docs = {"odd": odd_rows, "one": lambda spark: documents(spark, ["alone"]),
            "many": lambda spark: documents(spark, many, lang=[["en", "é", None, "z"][(i % 7) % 4] if i else "only" for i in range(1100)])}[case](spark)
    manifest = build_manifest(docs, keep=["text"])
    rows = prove(manifest).select("id", "leaf", "subroot", proof_digest().alias("proof"), folded("leaf").alias("folded")).collect()
    assert {row["folded"] for row in rows} == {manifest.root}
    found = sorted((r["id"] is not None, r["id"] or 0, r["leaf"].hex(), r["subroot"].hex(), manifest.root, r["proof"]) for r in rows)
    assert found == expected(docs.collect())


def test_some_leaves_of_a_manifest(spark):
    manifest = build_manifest(documents(spark, [f"text {i}" for i in range(600)]))
    rows = prove(manifest, manifest.leaves.filter("id in (3, 599)")).select("id", folded("leaf").alias("root")).collect()
    assert sorted(rows) == [(3, manifest.root), (599, manifest.root)]


def test_a_changed_row_does_not_lead_to_the_root(spark):
    docs = documents(spark, ["one", "two", "three"])
    manifest = build_manifest(docs)
    other = build_manifest(documents(spark, ["one", "two", "changed"])).leaves.select("id", "leaf").collect()
    shown = {row["id"]: row["leaf"] for row in other}
    found = {r["id"]: spark.range(1).select(folded(F.lit(bytes(shown[r["id"]])), _siblings(r["siblings"]))).first()[0] for r in prove(manifest).collect()}
    assert [found[i] == manifest.root for i in range(3)] == [True, True, False]
    assert build_manifest(documents(spark, [])).root == digest()


def _siblings(found):
    return F.array(*[F.struct(F.lit(s["left"]).alias("left"), F.lit(s["node"] and bytes(s["node"])).cast("binary").alias("node")) for s in found])
