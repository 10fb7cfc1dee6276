"""Near-duplicate groups against all pairs compared by brute force."""

import random
import re

from tests.llm.made_up import assert_keeps_rows, documents, odd_rows, prose
from wellspring.operators.components import connected_components
from wellspring.llm.near_duplicates import near_duplicates


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(texts, size):
    """The smallest reachable document of each, by comparing all pairs."""
    sets, top = [shingles(t, size) for t in texts], list(range(len(texts)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                top[b] = a
    return [find(i) for i in range(len(texts))]


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_matches_all_pairs(spark):
    rng, texts = random.Random(11), []
    for _ in range(40):
        base = prose(rng, rng.choice([3, 12, 40, 150, 400]))
        texts += [base, base.upper(), *(edited(rng, base, rng.randint(0, max(1, len(base.split()) // 9))) for _ in range(rng.randint(0, 6)))]
    chain = [prose(rng, 200)]
    for _ in range(15):
        chain.append(edited(rng, chain[-1], 8))
    texts += chain + [prose(rng, rng.randint(1, 60)) for _ in range(60)] + ["", None, "a", "a", "b"]
    rng.shuffle(texts)
    for size in (2, 5):
        got = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts), size).collect()}
        want = groups(texts, size)
        assert [got[i]["component_id"] for i in range(len(texts))] == want
        assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(t, size)) for t in texts]
        assert all(got[i]["kept"] == (want[i] == i) for i in got)


def test_links_between_far_copies_of_one_text(spark):
    """Copies that are too far from the common text still link to each other:
    some lack the same words, some share words of their own."""
    rng = random.Random(5)
    base, texts = prose(rng, 80).split(), []
    for _ in range(120):
        words = list(base)
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(words)) // 8 * 8
            words[at:at + 1] = rng.choice([[], ["red"], ["blue"]])
        texts.append(" ".join(words))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents(spark, texts), 2).collect()}
    assert [got[i] for i in range(len(texts))] == groups(texts, 2)


def test_odd_tables(spark):
    docs = odd_rows(spark)
    got = near_duplicates(docs)
    assert_keeps_rows(got, docs)
    rows = {r["doc_id"]: r["component_id"] for r in got.collect()}
    assert rows[4] == 3 and rows[7] == 6 and rows[None] is None and all(rows[i] == i for i in (0, 1, 2, 5, 8))
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    order = list(range(300))
    rng.shuffle(order)
    links = [*zip(order[:100], order[1:100]), *((order[100], x) for x in order[101:200]), (order[250], order[251]), (5, 5), (None, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = {x: min(part) for part in (order[:100], order[100:200], order[250:252]) for x in part}
    assert got == want
