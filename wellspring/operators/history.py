"""Samples of all wearable tables: one timeline, row faults and merged exports."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.operators.quality import RANGE_RULES, TIMESTAMP_FLOOR
from wellspring.schemas import EPOCH_UNIT, SAMPLE_TABLES

#: The measured column of each sample table; session blobs have none.
VALUE_COLUMN = {rule[0]: rule[1] for rule in RANGE_RULES}
#: What tells two samples of a table apart.
SAMPLE_KEYS = {t: ("USER_ID", "DEVICE_ID", "TIMESTAMP") for t in SAMPLE_TABLES} | {"battery_samples": ("DEVICE_ID", "TIMESTAMP", "BATTERY_INDEX")}


def uniform_samples(samples: DataFrame, table: str, *more: str) -> DataFrame:
    """Samples of any table in the same five columns and ``more``, one row for
    each row."""
    user = F.col("USER_ID") if "USER_ID" in samples.columns else F.lit(None)
    value = F.col(VALUE_COLUMN[table]) if table in VALUE_COLUMN else F.lit(None)
    return samples.select(F.lit(table).alias("table_name"), "TIMESTAMP", "DEVICE_ID", user.cast("bigint").alias("USER_ID"), value.cast("double").alias("value"), *more)


def sample_fault(table: str, floor: dt.datetime = TIMESTAMP_FLOOR) -> Column:
    """Why a raw sample is implausible: ``time`` if it is older than ``floor``,
    else ``range`` if its value is out of range; null if it is fine. A missing
    value is no fault."""
    earliest = math.ceil(floor.timestamp() * (1 if EPOCH_UNIT[table] == "s" else 1000))
    fault = F.when(F.col("TIMESTAMP") < earliest, F.lit("time"))
    for name, column, low, low_incl, high, high_incl in RANGE_RULES:
        if name == table:
            value = F.col(column)
            inside = ((value >= low) if low_incl else (value > low)) & ((value <= high) if high_incl else (value < high))
            fault = fault.when(~inside, F.lit("range"))
    return fault


def merged_samples(stored: DataFrame, export: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of two sample tables, one for each key.

    The export's row wins over the stored one, whole. Among rows of one side with
    the same key, that with the most values stays, then the one with the greatest
    values in column order, so the result never depends on the order of rows.
    """
    rest = [c for c in stored.columns if c not in keys]
    filled = sum((F.col(c).isNotNull().cast("int") for c in rest), F.lit(0))
    side = lambda df, rank: df.select(*keys, F.struct(F.lit(rank).alias("_side"), filled.alias("_filled"), *rest).alias("_row"))
    best = side(stored, 0).unionByName(side(export, 1)).groupBy(*keys).agg(F.max("_row").alias("_row"))
    return best.select(*(F.col(c) if c in keys else F.col(f"_row.{c}") for c in stored.columns))
