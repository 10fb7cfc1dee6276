"""Jobs over a folder of document, benchmark, label and embedding tables.

Each takes ``(spark, folder)``, where the folder holds the tables as
``<name>.parquet``, applies one operator of this package to a whole table and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.bpe import tokenize
from wellspring.llm.decontaminate import benchmark_overlap
from wellspring.llm.language import fit_language_model, identify_language
from wellspring.llm.licenses import PHRASE_SCORE, license_scan
from wellspring.llm.near_duplicates import near_duplicates
from wellspring.llm.neighbours import nearest
from wellspring.llm.quality import fit_quality, quality
from wellspring.llm.repeated_bytes import remove_repeated_bytes
from wellspring.llm.repeated_passages import remove_repeated_passages
from wellspring.llm.shards import assign_shards, row_bytes
from wellspring.llm.toxicity import fit_severity, toxicity
from wellspring.sources.tables import read_table


def held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents that no language model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def span_length(spans: str) -> Column:
    """The total length of ranges."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, span: total + span["stop"] - span["start"])


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them,
    to compare tokenised corpora without storing them."""
    tokens = tokenize(read_table(spark, folder, "documents"))
    return tokens.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    overlap = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    hit = span_length("runs")
    return overlap.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names, and how sure that is."""
    found = license_scan(read_table(spark, folder, "documents"))
    base = F.array_sort(F.array_distinct("phrases.label"))
    scores = F.when(F.size("phrases") > 0, F.lit(PHRASE_SCORE)).otherwise(F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join(F.array_sort(F.array_union(base, F.col("signatures.label"))), ",").alias("labels"),
        F.greatest(scores, F.array_max("signatures.score")).alias("score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, from a model that has not seen the
    held-out third."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.filter(~held_out()))
    return identify_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, on pairs of words."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def _cut_report(docs: DataFrame) -> DataFrame:
    """What documents lost, and a digest of what is left."""
    left, removed = F.coalesce("text", F.lit("").cast(docs.schema["text"].dataType)), span_length("removed")
    return docs.select(
        "doc_id", (F.octet_length(left) + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2(left, 256).alias("kept_sha256"), "removed", "text",
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without passages that stand in an earlier one, with the
    byte ranges that went."""
    return _cut_report(remove_repeated_passages(read_table(spark, folder, "documents")))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without strings of 50 bytes that an earlier one holds."""
    return _cut_report(remove_repeated_bytes(read_table(spark, folder, "documents"))).drop("removed", "text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document."""
    docs = read_table(spark, folder, "documents")
    return quality(docs, fit_quality(docs, read_table(spark, folder, "labels")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected toxicity grade of each document."""
    docs = read_table(spark, folder, "documents")
    return toxicity(docs, fit_severity(docs, read_table(spark, folder, "labels")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"), neighbours=20)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes when the corpus is dealt out to 40 shards of
    nearly equal size."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", row_bytes().alias("size"))
    return assign_shards(docs.withColumn("text_crc32", F.crc32(F.col("text").cast("binary"))), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
