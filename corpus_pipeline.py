"""Turns a table of raw documents into token ids for training.

The stages run in order. Each takes ``(spark, docs, folder)``, where
``folder`` holds the tables that go with the documents, works on everything
that its predecessor kept, and returns documents again; the last one returns
token ids. Every stage's result is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm.bpe import tokenize
from wellspring.llm.decontaminate import benchmark_overlap
from wellspring.llm.language import fit_language_model, in_known_language, least_clean_score
from wellspring.llm.near_duplicates import near_duplicates
from wellspring.llm.queries import held_out
from wellspring.llm.repeated_passages import remove_repeated_passages
from wellspring.sources.scratch import written
from wellspring.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the model recognises; those without any
    letter go. How sure it must be comes from documents held out of a first model."""
    least = least_clean_score(docs.filter(held_out()), fit_language_model(docs.filter(~held_out())))
    return in_known_language(docs, fit_language_model(docs), least_score=least)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    copies = near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that stand in an earlier place."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    leaks = benchmark_overlap(docs, read_table(spark, folder, "benchmark")).filter(F.size("runs") > 0).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, with the text that they decode to."""
    return tokenize(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
