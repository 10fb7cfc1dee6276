"""Jobs that keep the history of all wearable samples."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.time import day_of, epoch_to_instant
from wellspring.operators import history
from wellspring.operators import quality as q
from wellspring.schemas import EPOCH_UNIT, SAMPLE_TABLES, sample_schema
from wellspring.session import run_dir
from wellspring.sources import store
from wellspring.sources.tables import read_table
from wellspring.sources.wearable import bronze_table


def sample_timeline(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish the bronze form of every sample table and read all samples back
    as one timeline: table, instant, device, user and value."""
    out = store_root or run_dir(spark, "timeline")
    parts = []
    for t in SAMPLE_TABLES:
        path = store.table_path(out, "wearable", "bronze", t)
        store.publish(spark, bronze_table(read_table(spark, root, t), t), path)
        parts.append(history.uniform_samples(store.read(spark, path), t))
    return reduce(DataFrame.unionByName, parts)


def wearable_quarantine_load(spark: SparkSession, root: str, floor: dt.datetime = q.TIMESTAMP_FLOOR, store_root: str | None = None) -> DataFrame:
    """Load the sample tables without their implausible rows.

    Those rows are published as ``<store>/wearable/quarantine/samples``, with
    raw time and reason, and returned; all others go to
    ``<store>/wearable/bronze/<table>``. The remaining rows are checked before a
    table is published; one without rows or values passes. Each load replaces
    the last one. A table whose columns have drifted can't be judged: it keeps
    its last version, and the job fails after the other tables are published.
    """
    out = store_root or run_dir(spark, "quarantine")
    ranges = {rule[0]: rule[1:] for rule in q.RANGE_RULES}
    faults, checks, staged, drifted = [], [], {}, []
    for t in SAMPLE_TABLES:
        raw = read_table(spark, root, t)
        if q.schema_drift(t, raw.schema):
            drifted.append(t)
            continue
        reason = history.sample_fault(t, floor)
        faulty = raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
        faults.append(history.uniform_samples(faulty, t, "reason"))
        path = store.table_path(out, "wearable", "bronze", t)
        staged[t] = path, store.stage(bronze_table(raw.where(reason.isNull()), t), path)
        kept = spark.read.parquet("/".join(staged[t]))
        checks.append(q.timestamp_check(kept, t, floor).select("table_name", (F.col("passed") | (F.col("rows") == 0)).alias("passed")))
        if t in ranges:
            checks.append(q.range_check(kept, t, *ranges[t]).select("table_name", (F.col("passed") | (F.col("non_null") == 0)).alias("passed")))
    quarantine = store.table_path(out, "wearable", "quarantine", "samples")
    if staged:
        store.publish(spark, reduce(DataFrame.unionByName, faults), quarantine)
        failed = {r.table_name for r in reduce(DataFrame.unionByName, checks).collect() if not r.passed}
        for t, (path, version) in staged.items():
            if t not in failed:
                store.commit(spark, path, version)
        drifted += sorted(failed)
    if drifted:
        raise RuntimeError(f"not published, because of their columns or checks: {', '.join(drifted)}")
    return store.read(spark, quarantine)


def _history_path(store_root: str, table: str) -> str:
    return store.table_path(store_root, "wearable", "raw", f"{table}_history")


def merge_export(spark: SparkSession, export: Mapping[str, DataFrame], store_root: str) -> None:
    """Merge the sample tables of a phone export into the stored history.

    The history is kept by month, and only months in which the export has
    samples are read and written again. New samples are added, changed ones
    updated, and those that the phone no longer holds stay. Merging an export
    twice changes nothing, so a run that stopped can be repeated.
    """
    for t, samples in export.items():
        path = _history_path(store_root, t)
        month = F.trunc(day_of(epoch_to_instant("TIMESTAMP", EPOCH_UNIT[t])), "month")
        months = [str(r[0]) for r in samples.select(month).distinct().collect()]
        stored = store.read_parts(spark, path, sample_schema(t), months)
        merged = history.merged_samples(stored, samples.select(stored.columns), history.SAMPLE_KEYS[t])
        if months:
            store.write_parts(merged.withColumn("_month", month), path, "_month")


def sample_history(spark: SparkSession, table: str, store_root: str) -> DataFrame:
    """The stored history of one sample table."""
    return store.read_parts(spark, _history_path(store_root, table), sample_schema(table))


# Reference SQL (DuckDB): all samples in the same columns, and the faulty ones.

_VALUES = {t: history.VALUE_COLUMN.get(t, "NULL") for t in SAMPLE_TABLES}
_ALL_SAMPLES = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, TIMESTAMP, {'make_timestamp(TIMESTAMP * 1000000)' if EPOCH_UNIT[t] == 's' else 'make_timestamp(TIMESTAMP * 1000)'} AS instant,
       DEVICE_ID, {'NULL' if t == 'battery_samples' else 'USER_ID'} AS USER_ID, CAST({value} AS DOUBLE) AS value FROM {t}"""
    for t, value in _VALUES.items())

SAMPLE_TIMELINE_SQL = f"SELECT table_name, instant AS \"TIMESTAMP\", DEVICE_ID, USER_ID, value FROM ({_ALL_SAMPLES})"

WEARABLE_QUARANTINE_SQL = f"""
WITH samples AS ({_ALL_SAMPLES}),
judged AS (
  SELECT *, CASE WHEN instant < TIMESTAMP '2026-01-01' THEN 'time'
                 WHEN table_name = 'activity_samples' AND NOT (value > 0 AND value <= 255)
                   OR table_name = 'battery_samples' AND NOT value BETWEEN 0 AND 100
                   OR table_name = 'spo2_samples' AND NOT value BETWEEN 70 AND 100
                   OR table_name = 'temperature_samples' AND NOT value BETWEEN 15 AND 42
                   OR table_name = 'stress_samples' AND NOT value BETWEEN 1 AND 100
                   OR table_name = 'hrv_samples' AND NOT (value > 0 AND value <= 300)
                   OR table_name = 'respiration_samples' AND NOT value BETWEEN 4 AND 60 THEN 'range' END AS reason
  FROM samples)
SELECT table_name, TIMESTAMP, DEVICE_ID, USER_ID, value, reason FROM judged WHERE reason IS NOT NULL
"""

#: One row for each key of the activity samples, as any merge of parts of them leaves it.
MERGED_ACTIVITY_SQL = """
SELECT * EXCLUDE (place) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY USER_ID, DEVICE_ID, TIMESTAMP
    ORDER BY (RAW_INTENSITY IS NOT NULL)::INT + (STEPS IS NOT NULL)::INT + (RAW_KIND IS NOT NULL)::INT + (HEART_RATE IS NOT NULL)::INT
             + (UNKNOWN1 IS NOT NULL)::INT + (SLEEP IS NOT NULL)::INT + (DEEP_SLEEP IS NOT NULL)::INT + (REM_SLEEP IS NOT NULL)::INT DESC,
             RAW_INTENSITY DESC NULLS LAST, STEPS DESC NULLS LAST, RAW_KIND DESC NULLS LAST, HEART_RATE DESC NULLS LAST,
             UNKNOWN1 DESC NULLS LAST, SLEEP DESC NULLS LAST, DEEP_SLEEP DESC NULLS LAST, REM_SLEEP DESC NULLS LAST) AS place
  FROM activity_samples)
WHERE place = 1
"""
