"""Streaming versions of the location and wearable jobs.

Each function consumes what has landed in ``root`` (run with
``available_now`` so it stops when caught up), keeps its checkpoint and
tables under ``store_root`` and returns the stored result. Running it again
with the same ``store_root`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.time import day_of
from wellspring.operators import geofence as geo
from wellspring.operators import sleep as sleep_ops
from wellspring.operators import visits as visit_ops
from wellspring.operators import vitals as vital_ops
from wellspring.schemas import sample_schema
from wellspring.session import run_dir
from wellspring.sources import location as loc
from wellspring.sources import places
from wellspring.sources.tables import read_table
from wellspring.sources.wearable import bronze_table
from wellspring.streaming.refresh import device_bucket, file_stream, run_append, run_partition_refresh

LINES_SCHEMA = "path string, line string"


def _lines_stream(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql.types import _parse_datatype_string

    return file_stream(spark, root, "location_log_lines", _parse_datatype_string(LINES_SCHEMA))


def location_records_stream(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Typed pings appended by file month as log lines land, plus running
    per-file kept and dropped counts."""
    out = store_root or run_dir(spark, "location-stream")
    classified = loc.classify_lines(_lines_stream(spark, root))
    records = classified.filter(F.col("status") == "kept").select(*loc.LOCATION_COLUMNS)
    run_append(records, f"{out}/location_records", f"{out}/_checkpoints/location_records", "year_month")
    counts = classified.filter((F.col("user") != "") & (F.col("device") != "")).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "kept").alias("kept"),
        F.count_if(F.col("status") == "dropped").alias("dropped"),
    )

    def save_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/ingest_counts")

    (
        counts.writeStream.outputMode("complete").foreachBatch(save_counts)
        .option("checkpointLocation", f"{out}/_checkpoints/ingest_counts")
        .trigger(availableNow=True).start().awaitTermination()
    )
    return spark.read.schema(loc.LOCATION_SCHEMA).parquet(f"{out}/location_records").select(*loc.LOCATION_COLUMNS)


def per_minute_health_metrics_stream(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Per-minute metrics maintained as samples land; a late metric sample
    re-computes its UTC day, so earlier minutes are revised."""
    out = store_root or run_dir(spark, "minute-stream")

    def bronze_stream(table: str) -> DataFrame:
        return bronze_table(file_stream(spark, root, table, sample_schema(table)), table)

    metrics = {c: bronze_stream(vital_ops.METRICS[m][0]) for c, m in vital_ops.MINUTE_COLUMNS.items()}
    rows = vital_ops.minute_rows(bronze_stream("activity_samples"), metrics, bronze_stream("battery_samples"))
    rows = rows.withColumn("day", day_of("MINUTE"))
    run_partition_refresh(
        rows, "day", f"{out}/minute_rows", f"{out}/per_minute_health_metrics", f"{out}/_checkpoints/minutes",
        lambda stored: vital_ops.enrich_minute_rows(stored).withColumn("day", day_of("MINUTE")),
        rows.schema,
    )
    return spark.read.parquet(f"{out}/per_minute_health_metrics").drop("day")


def sleep_periods_stream(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Sleep periods maintained per device as activity lands; samples that
    arrive out of order are placed by time when their device is recomputed."""
    out = store_root or run_dir(spark, "sleep-stream")
    activity = bronze_table(file_stream(spark, root, "activity_samples", sample_schema("activity_samples")), "activity_samples")
    rows = activity.select("USER_ID", "DEVICE_ID", "TIMESTAMP", "RAW_KIND", device_bucket("USER_ID", "DEVICE_ID").alias("bucket"))
    run_partition_refresh(
        rows, "bucket", f"{out}/activity_kinds", f"{out}/sleep_periods", f"{out}/_checkpoints/sleep",
        lambda stored: sleep_ops.sleep_periods(stored).withColumn("bucket", device_bucket("USER_ID", "DEVICE_ID")),
        rows.schema,
    )
    return spark.read.parquet(f"{out}/sleep_periods").drop("bucket")


def poi_visit_spans_stream(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Visits maintained as log lines land: lines are parsed and annotated
    with the current fences, and each touched device's visits are rebuilt,
    so late pings split, join or extend earlier visits."""
    out = store_root or run_dir(spark, "visit-stream")
    fences = places.points_of_interest(read_table(spark, root, "place_files"))
    columns = ["user", "device", "timestamp", "lat", "lon"]
    pings = loc.classify_lines(_lines_stream(spark, root), columns).filter(F.col("status") == "kept").select(*columns)
    annotated = geo.annotate_pings(pings, fences).select(
        "user", "device", "timestamp", "point_of_interest", device_bucket("user", "device").alias("bucket")
    )
    run_partition_refresh(
        annotated, "bucket", f"{out}/annotated_pings", f"{out}/poi_visit_spans", f"{out}/_checkpoints/visits",
        lambda stored: visit_ops.poi_visit_spans(stored).withColumn("bucket", device_bucket("user", "device")),
        annotated.schema,
    )
    return spark.read.parquet(f"{out}/poi_visit_spans").drop("bucket")
