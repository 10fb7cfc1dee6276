"""Reading the raw input tables.

Each raw table is one Parquet dataset named ``<root>/<name>.parquet``. Reads
are lazy; callers select the columns they need so the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread_if_coarse(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer
    partitions than there are task slots.

    Raw text tables can arrive as a few large unsplittable files; spreading
    them before per-line parsing keeps every core busy. Inputs that already
    have enough partitions pass through untouched, with no extra shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
