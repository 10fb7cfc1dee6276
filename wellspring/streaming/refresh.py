"""Continuous jobs that revise earlier results when late rows arrive.

Each stream reads newly landed rows with Spark's file source and handles
every micro-batch in two idempotent steps:

1. append the batch's rows to a raw table partitioned by a key bucket (or
   day) and by batch id, overwriting that batch's own partitions, so a
   replayed batch rewrites the same files instead of adding copies;
2. recompute the result for the buckets the batch touched, from every
   stored row of those buckets, and overwrite exactly those partitions of
   the result.

Progress lives in the query's checkpoint, so a stopped job resumes where it
left off; because both steps are idempotent, a batch cut short and replayed
leaves no loss and no duplicate. Late rows simply land in their bucket and
the next recompute takes them in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"

# Buckets that device-keyed state is spread over.
DEVICE_BUCKETS = 64


def device_bucket(*cols: str, buckets: int = DEVICE_BUCKETS):
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def file_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of one raw table as a stream. Tables land as
    ``<folder>/<table>*.parquet``, each a file or a folder of files; other
    tables in the folder are ignored."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _together(df: DataFrame, part_col: str) -> DataFrame:
    """``df`` dealt out by partition, in tasks of bounded size. Otherwise each
    task sorts all it has read by partition, which spills when its input is
    large, and writes a small file to every partition."""
    return df.hint("rebalance", part_col)


def run_partition_refresh(
    stream: DataFrame,
    part_col: str,
    raw_path: str,
    out_path: str,
    checkpoint: str,
    compute: Callable[[DataFrame], DataFrame],
    raw_schema: T.StructType,
    available_now: bool = True,
) -> None:
    """Run ``stream`` through the append-then-recompute cycle described in
    the module docstring. ``compute`` maps all stored rows of some
    partitions to their result rows, which must carry ``part_col``.

    With ``available_now`` the query processes everything that has landed
    and stops; otherwise it keeps running and the caller manages it.
    """
    spark = stream.sparkSession
    stored_schema = T.StructType(raw_schema.fields + [T.StructField(BATCH_COL, T.LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _together(batch, part_col).withColumn(BATCH_COL, F.lit(batch_id))
        _overwrite_partitions(rows, raw_path, part_col, BATCH_COL)
        stored = spark.read.schema(stored_schema).parquet(raw_path)
        # Read from the names of the folders just written, so the batch is neither computed again nor cached.
        touched = [r[0] for r in stored.where(F.col(BATCH_COL) == batch_id).select(part_col).distinct().collect()]
        if not touched:
            return
        result = compute(stored.where(F.col(part_col).isin(touched)).drop(BATCH_COL)).persist()
        try:
            _overwrite_partitions(_together(result, part_col), out_path, part_col)
            filled = {r[0] for r in result.select(part_col).distinct().collect()}
        finally:
            result.unpersist()
        # Late rows can take the last result of a partition away.
        for value in set(touched) - filled:
            result.limit(0).drop(part_col).write.mode("overwrite").parquet(f"{out_path}/{part_col}={value}")

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()


def run_append(stream: DataFrame, out_path: str, checkpoint: str, partition_col: str,
               available_now: bool = True) -> None:
    """Append a stream into a partitioned Parquet table with Spark's file
    sink, whose commit log makes each row land exactly once."""
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(partition_col)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start(out_path)
    if available_now:
        query.awaitTermination()
