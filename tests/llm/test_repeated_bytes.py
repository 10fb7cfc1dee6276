"""Removal of repeated byte strings against a table of all strings."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import assert_keeps_rows, documents, odd_rows, prose
from wellspring.llm import repeated_bytes
from wellspring.llm.repeated_bytes import NO_DOCUMENT, earliest_holders, remove_repeated_bytes
from wellspring.llm.words import run_hashes, texts_of, window_hashes


@pytest.mark.parametrize("shard", [7, 60, 1 << 18])
def test_merged_transforms_find_earliest_holders(monkeypatch, shard):
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", shard)
    rng = random.Random(shard)
    for trial in range(15):
        size = rng.choice([1, 2, 3, 5, 8])
        texts = ["".join(rng.choice("ab" if trial % 2 else "abcdefgh") for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 25))]
        holders, first = [rng.randrange(100) for _ in texts], {}
        for text, holder in zip(texts, holders):
            for i in range(len(text) - size + 1):
                first[text[i:i + size]] = min(first.get(text[i:i + size], 100), holder)
        want = [first[t[i:i + size]] if i + size <= len(t) else NO_DOCUMENT for t in texts for i in range(len(t))]
        assert earliest_holders(texts_of(pa.array(texts)), np.array(holders), size).tolist() == want


def test_merged_transforms_take_any_byte_and_long_runs(monkeypatch):
    monkeypatch.setattr(repeated_bytes, "SHARD_BYTES", 2000)
    rng = random.Random(4)
    pool = [rng.randbytes(300), bytes(range(256)), b"\0" * 300, b"ab" * 150]
    texts = [b"".join(source[(low := rng.randrange(200)):low + rng.choice([49, 50, 90])] for source in rng.sample(pool, 2)) for _ in range(80)]
    first = {}
    for holder, text in enumerate(texts):
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], holder)
    want = [first[t[i:i + 50]] if i + 50 <= len(t) else NO_DOCUMENT for t in texts for i in range(len(t))]
    assert earliest_holders(texts_of(pa.array(texts)), np.arange(len(texts)), 50).tolist() == want


def test_window_hashes_equal_run_hashes():
    data = np.frombuffer(random.Random(1).randbytes(500), np.uint8)
    starts = np.arange(len(data) - 19)
    assert (window_hashes(data, 20) == run_hashes(data, starts, starts + 20)).all()


def expected(texts, size=50):
    """The kept bytes of each text, from the first document of every string."""
    raw, first = [(t or "").encode() for t in texts], {}
    for doc, text in enumerate(raw):
        for i in range(len(text) - size + 1):
            first.setdefault(text[i:i + size], doc)
    kept = []
    for doc, text in enumerate(raw):
        gone = set()
        for i in range(len(text) - size + 1):
            if first[text[i:i + size]] < doc:
                gone.update(range(i, i + size))
        kept.append(bytes(b for i, b in enumerate(text) if i not in gone))
    return kept


def test_matches_table_of_strings(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "LEAST_GROUPS", 3)
    rng = random.Random(9)
    pool, texts = [prose(rng, 60) for _ in range(12)], []
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(0, 4)):
            source = rng.choice(pool)
            low = rng.randrange(len(source))
            parts.append(source[low:low + rng.choice([49, 50, 51, 80, 300])] if rng.random() < 0.7 else prose(rng, rng.randint(1, 30)))
        texts.append(rng.choice(["", " ", "é"]).join(parts))
    texts += [None, "a" * 49, "a" * 50, "a" * 120, "a" * 70, "漢字" * 40, "字漢" * 40]
    got = {r["doc_id"]: r for r in remove_repeated_bytes(documents(spark, texts)).collect()}
    assert [bytes(got[i]["text"] or b"") for i in range(len(texts))] == expected(texts)
    for i, text in enumerate(texts):
        assert sum(s["stop"] - s["start"] for s in got[i]["removed"]) == len((text or "").encode()) - len(got[i]["text"] or b"")


def test_odd_tables(spark):
    docs = odd_rows(spark)
    assert_keeps_rows(remove_repeated_bytes(docs), docs)
    assert remove_repeated_bytes(docs).filter("size(removed) > 0").count() == 0
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
