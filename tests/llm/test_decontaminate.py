"""Benchmark overlap against a plain search for every window."""

import random
import re

from tests.llm.made_up import assert_keeps_rows, documents, odd_rows, prose
from wellspring.llm.decontaminate import benchmark_overlap


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, size=10):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        seq = words(passage)
        for i in range(max(1, len(seq) - size + 1) if seq else 0):
            window = seq[i:i + size]
            for j in range(len(doc) - len(window) + 1):
                if doc[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    if item is not None:
                        found.add(item)
    return len(doc), hit, sorted(found)


def compare(spark, texts, items, **options):
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(spark, texts)
    for row in benchmark_overlap(docs, bench, **options).collect():
        n, hit, found = expected(texts[row["doc_id"]], items)
        runs = [range(r["start"], r["stop"]) for r in row["runs"]]
        assert row["n_words"] == n and row["items"] == found
        assert {w for run in runs for w in run} == hit and sum(map(len, runs)) == len(hit)
        assert all(a.stop < b.start for a, b in zip(runs, runs[1:]))


def test_matches_plain_search(spark):
    rng = random.Random(3)
    items = [(i, prose(rng, rng.choice([1, 2, 9, 10, 11, 30]), 8 if i % 3 else 400)) for i in range(30)]
    items += [(5, items[7][1]), (None, items[8][1]), (40, None), (41, ""), (42, "...")]
    texts = [prose(rng, rng.randint(0, 60), 8 if i % 2 else 400) for i in range(60)]
    texts += [f"{prose(rng, 20)} {items[i][1].upper()}, {prose(rng, 5)}" for i in range(30)] + [None, "", items[5][1][:-1]]
    compare(spark, texts, items)
    compare(spark, texts, items, block_words=60)


def test_odd_tables(spark):
    bench = spark.createDataFrame([(1, "same text here as there"), (2, "one")], "item_id bigint, text string")
    docs = odd_rows(spark)
    for options in ({}, {"block_words": 1}):
        got = benchmark_overlap(docs, bench, **options)
        assert_keeps_rows(got, docs)
        assert {r["doc_id"] for r in got.filter("size(items) > 0").collect()} == {3, 4, 6, 7, None}
    assert benchmark_overlap(docs, bench.limit(0)).filter("size(runs) > 0").count() == 0
    assert benchmark_overlap(documents(spark, []), bench).count() == 0
