"""Shards against an exhaustive search and on odd tables."""

import itertools
import random

from pyspark.sql import functions as F

from tests.llm.made_up import documents, odd_rows
from wellspring.llm.shards import assign_shards, cuts, row_bytes


def test_cuts_reach_the_least_capacity():
    rng = random.Random(3)
    for _ in range(300):
        sizes = [rng.choice([0, 1, 2, 5, 40]) for _ in range(rng.randint(1, 8))]
        shards = rng.randint(1, 5)
        largest = lambda ends: max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *ends, len(sizes)]))
        best = min(largest(ends) for ends in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1))
        found = cuts(sizes, shards)
        assert len(found) == shards - 1 and found == sorted(found) and largest(found) == best


def test_a_large_group_leaves_no_other_shard_empty():
    ends = [0, *cuts([1] * 50 + [1000] + [1] * 50, 10), 101]
    assert all(a < b for a, b in itertools.pairwise(ends))


def test_rows_are_dealt_once_with_copies_together(spark):
    rng = random.Random(4)
    texts = ["copy " * 50] * 300 + ["x" * rng.randint(0, 900) for _ in range(2000)]
    for docs in (documents(spark, texts), odd_rows(spark), documents(spark, [])):
        rows = assign_shards(docs, 7).withColumn("size", row_bytes()).collect()
        assert len(rows) == docs.count()
        slots, homes = {}, {}
        for row in rows:
            slots.setdefault(row["shard"], []).append(row["slot"])
            homes.setdefault(row["text"], set()).add(row["shard"])
        assert all(sorted(found) == list(range(len(found))) for found in slots.values())
        assert all(len(found) == 1 for found in homes.values()) and set(slots) <= set(range(7))
    sizes = assign_shards(documents(spark, texts), 7).groupBy("shard").agg(F.sum(row_bytes()).alias("size")).collect()
    assert max(r["size"] for r in sizes) < 1.05 * min(r["size"] for r in sizes)
