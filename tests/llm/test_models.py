"""Toxicity, quality and vector search, on made-up data with a known answer."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.made_up import assert_keeps_rows, documents, odd_rows, prose
from wellspring.llm.neighbours import nearest, shard_of
from wellspring.llm.quality import fit_quality, quality
from wellspring.llm.toxicity import fit_severity, toxicity


def labels(spark, name, values):
    return spark.createDataFrame(list(enumerate(values)), f"doc_id bigint, {name} int")


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)
    # Insults made up for the test.
    insults = ["blorf", "grumpet", "snazzle", "wumbo"]

    def text(bad):
        words = prose(rng, rng.randint(5, 80)).split()
        for _ in range(bad):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return " ".join(words)

    bad = [rng.choice([0, 0, 0, 1, 2, 6]) for _ in range(900)]
    docs = documents(spark, [text(n) for n in bad])
    model = fit_severity(docs, labels(spark, "toxic", [int(n > 0) if i < 600 else None for i, n in enumerate(bad)]))
    got = {r["doc_id"]: r for r in toxicity(docs, model).filter("doc_id >= 600").collect()}
    assert np.mean([got[i]["toxic"] == (bad[i] > 0) for i in got]) > 0.97
    mean = [np.mean([got[i]["severity"] for i in got if bad[i] == n]) for n in (0, 1, 6)]
    assert mean[0] < 0.2 < mean[1] < mean[2] <= 2 and (np.diff(model.thresholds) > 0).all()
    odd = odd_rows(spark)
    assert_keeps_rows(toxicity(odd, model), odd)
    assert toxicity(odd, model).filter("toxic").count() == 0
    assert fit_severity(docs, labels(spark, "toxic", [])) is None and toxicity(odd, None).filter("severity > 0").count() == 0


def test_quality_of_held_out_texts(spark):
    rng = random.Random(8)

    def junk():
        kind = rng.randrange(3)
        words = prose(rng, 50).split()
        return ["!! ".join(words).upper(), "buy " * 50, "%%% ".join(words)][kind]

    good = [rng.random() < 0.7 for _ in range(600)]
    docs = documents(spark, [prose(rng, 50).capitalize() + "." if g else junk() for g in good])
    model = fit_quality(docs, labels(spark, "quality", [int(g) for g in good[:200]]))
    got = {r["doc_id"]: r for r in quality(docs, model).filter("doc_id >= 200").collect()}
    assert np.mean([got[i]["good"] == good[i] for i in got]) > 0.97
    odd = odd_rows(spark)
    assert_keeps_rows(quality(odd, model), odd)
    assert {r["doc_id"] for r in quality(odd, None).filter("score = 0").collect()} == {0, 1, 2}
    assert fit_quality(docs, labels(spark, "quality", [1, 1])) is None


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24)) * 2
    vectors = centres[rng.integers(12, size=1500)] + rng.normal(size=(1500, 24))
    vectors[100:400] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # Vectors that take no part, and one with fewer dimensions.
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] + [1.0] * 23), (2004, []), (2005, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    table = table.unionByName(table.filter("vec_id = 7"))
    got: dict[int, list] = {}
    for r in nearest(table, table.filter("vec_id % 20 = 0 or vec_id = 2005"), shard_rows=400).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 1500, 20))
    found = 0
    for query, rows in got.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        want = np.lexsort((np.arange(1500), -scores.round(9)))[:20]
        assert [r[0] for r in rows] == list(range(1, 21))
        assert np.allclose([r[2] for r in rows], scores[[r[1] for r in rows]], atol=1e-12)
        found += len(set(want.tolist()) & {r[1] for r in rows})
    assert found / (20 * len(got)) > 0.95
    assert nearest(table.limit(0), table).count() == 0
    assert nearest(table.filter("vec_id < 5"), table.filter("vec_id = 0")).count() == 4


def test_shards_are_even(spark):
    draws = spark.range(64_000).select(F.xxhash64("id").alias("draw")).cache()
    for shards in (2, 64, 128):
        sizes = [r["count"] for r in draws.groupBy(shard_of("draw", shards).alias("shard")).count().collect()]
        assert len(sizes) == shards and max(sizes) < 1.3 * 64_000 / shards
    draws.unpersist()
