"""Token ids against the tokenizers library, and exact round trips."""

import os
import random
import string

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import assert_keeps_rows, documents, odd_rows
from wellspring.llm.bpe import Encoder, tokenize

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["a", "aa", "th", "é", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "1", "½", "!", "...", "'s", "'ll", "<|endoftext|>", "<|end",
          "漢字", "😀", "​", "E", "ing", "tion", "I", "-", "_", "٣", "\x00", "﻿"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def test_ids_match_the_library(library):
    rng, own = random.Random(7), Encoder(open(FILE, encoding="utf-8").read())
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 30))) for _ in range(4000)]
    texts += ["".join(rng.choice(string.ascii_letters if i % 2 else "aehinorst") for _ in range(rng.randint(1, 40))) for i in range(8000)]
    for text in [*texts, "a" * 3000]:
        want = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == want, repr(text)
        assert own.decode(np.array(want, np.int32)) == library.decode(want, skip_special_tokens=False)


def test_tables_round_trip(spark, library):
    docs = odd_rows(spark)
    got = tokenize(docs, FILE)
    assert_keeps_rows(got, docs)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.filter("doc_id not in (3, 4)").collect()}
    for row in got.filter("doc_id not in (3, 4)").collect():
        assert row["decoded"] == texts[row["doc_id"]]
        assert row["token_ids"] == library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
    assert tokenize(documents(spark, []), FILE).count() == 0


def test_texts_decoded_together_equal_those_decoded_alone():
    own, rng = Encoder(open(FILE, encoding="utf-8").read()), random.Random(3)
    whole = [own.encode(text) for text in ("", "two words", "漢字 <|endoftext|>", "")]
    cut = [np.array([rng.randrange(len(own.text_of)) for _ in range(n)], np.int32) for n in (0, 1, 40)]
    for rows in (whole, cut, whole + cut):
        assert own.decode_all(rows).to_pylist() == [own.decode(ids) for ids in rows]
