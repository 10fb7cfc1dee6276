"""Wearable sample tables: bronze conversion and landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.functions.time import epoch_to_instant
from wellspring.schemas import EPOCH_UNIT


def bronze_samples(raw: DataFrame, epoch_unit: str) -> DataFrame:
    """Replace the epoch ``TIMESTAMP`` with a UTC instant, keeping every other
    column, its position and every row."""
    cols = [
        epoch_to_instant("TIMESTAMP", epoch_unit).alias("TIMESTAMP") if c == "TIMESTAMP" else F.col(c)
        for c in raw.columns
    ]
    return raw.select(*cols)


def bronze_table(raw: DataFrame, table: str) -> DataFrame:
    """Bronze form of a sample table by its name."""
    return bronze_samples(raw, EPOCH_UNIT[table])


def arrival_report(raw: DataFrame, table: str) -> DataFrame:
    """Per device: rows landed and their raw time range, no conversion.

    Tables read from phone exports carry ``source_path``; device ids are only
    unique within one export, so those reports are per export and device."""
    keys = ["source_path", "DEVICE_ID"] if "source_path" in raw.columns else ["DEVICE_ID"]
    return raw.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("TIMESTAMP").alias("min_raw_ts"),
        F.max("TIMESTAMP").alias("max_raw_ts"),
    ).select(F.lit(table).alias("table_name"), *keys, "rows", "min_raw_ts", "max_raw_ts")
