"""Intermediate tables in the shared folder, to cut lineage and to measure."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellspring.session import run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the folder that all executors share.

    Lost executors don't lose it, and it is computed once. Spark deletes the
    table when the session ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(location)
    return spark.read.schema(df.schema).parquet(path)
