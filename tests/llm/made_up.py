"""Small made-up tables with the odd rows that every operator must take."""

import random


LONG = "word " * 30_000
#: Columns whose names the operators use themselves.
CLASHING = "id bigint, spans string, bucket string, n_words string, component string, runs string"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """Invented text of ``n`` words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, first_id=0, lang=None):
    """A documents table of the given texts, with clashing extra columns."""
    rows = [(first_id + i, text, lang and lang[i], "src", len(text or ""), None, "x", "x", "x", "x", "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, n_chars bigint, {CLASHING}")


def odd_rows(spark):
    """Nulls, empty and blank texts, a long text, repeated rows and ids."""
    texts = [None, "", " \n\t ", "one", "one", "Éé 漢字 😀 ١٢", "same text here as there", "same text here as there", LONG, "!!! ... ???"]
    docs = documents(spark, texts)
    other = documents(spark, ["another text with the id of an earlier row"], first_id=4)
    return docs.unionByName(docs.filter("doc_id in (0, 6)")).unionByName(other).unionByName(docs.filter("doc_id = 3").selectExpr("cast(null as bigint) doc_id", *docs.columns[1:]))


def assert_keeps_rows(got, docs, id_col="doc_id"):
    """One row for each input row."""
    count = lambda df: {r[0]: r[1] for r in df.groupBy(id_col).count().collect()}
    assert count(got) == count(docs)
