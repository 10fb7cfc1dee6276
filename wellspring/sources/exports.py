"""Wearable sample tables read straight from phone database exports.

An export is one SQLite database file per phone. Files are listed with
Spark's ``binaryFile`` source, so the work is spread across exports (a
database cannot be split, and each must fit in one task's memory, under the
source's 2 GB limit). Inside a task the standard ``sqlite3`` module opens
the bytes in memory and the documented columns are streamed out as Arrow
batches, cast in SQL to the documented types. A column missing from an
export comes out null and a missing table gives no rows; the schema drift
check reports both. ``source_path`` names the export, because device and
user ids are only unique within one.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wellspring.operators.quality import DRIFT_SCHEMA, schema_drift
from wellspring.schemas import SAMPLE_COLUMNS, sample_schema

# Table name inside an export database for each sample table.
EXPORT_TABLE_NAMES = {
    "activity_samples": "HUAMI_EXTENDED_ACTIVITY_SAMPLE",
    "temperature_samples": "GENERIC_TEMPERATURE_SAMPLE",
    "respiration_samples": "HUAMI_SLEEP_RESPIRATORY_RATE_SAMPLE",
    "hrv_samples": "GENERIC_HRV_VALUE_SAMPLE",
    "stress_samples": "HUAMI_STRESS_SAMPLE",
    "spo2_samples": "HUAMI_SPO2_SAMPLE",
    "battery_samples": "BATTERY_LEVEL",
    "sleep_session_blobs": "HUAMI_SLEEP_SESSION_SAMPLE",
}

# Rows per Arrow batch handed back to Spark.
BATCH_ROWS = 65_536

_SQL_CAST = {T.LongType(): "INTEGER", T.DoubleType(): "REAL", T.BinaryType(): "BLOB"}
_ARROW_TYPE = {T.LongType(): pa.int64(), T.DoubleType(): pa.float64(), T.BinaryType(): pa.binary()}


def _export_query(con: sqlite3.Connection, table: str) -> str | None:
    """SELECT of the documented columns of ``table``, or None when the export
    lacks the table."""
    name = EXPORT_TABLE_NAMES[table]
    present = {row[1].upper() for row in con.execute(f'PRAGMA table_info("{name}")')}
    if not present:
        return None
    cols = []
    for col, dtype in SAMPLE_COLUMNS[table]:
        value = f'CAST("{col}" AS {_SQL_CAST[dtype]})' if col.upper() in present else "NULL"
        cols.append(f'{value} AS "{col}"')
    return f'SELECT {", ".join(cols)} FROM "{name}"'


def read_export_table(spark: SparkSession, exports: str, table: str) -> DataFrame:
    """One sample table from every SQLite export under ``exports`` (a path or
    glob), with the documented columns plus ``source_path``."""
    fields = SAMPLE_COLUMNS[table]
    out_schema = T.StructType(sample_schema(table).fields + [T.StructField("source_path", T.StringType())])
    arrow_schema = pa.schema(
        [pa.field(c, _ARROW_TYPE[t]) for c, t in fields] + [pa.field("source_path", pa.string())]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                con = sqlite3.connect(":memory:")
                try:
                    con.deserialize(content)
                    query = _export_query(con, table)
                    if query is None:
                        continue
                    cur = con.execute(query)
                    while chunk := cur.fetchmany(BATCH_ROWS):
                        columns = list(zip(*chunk))
                        arrays = [pa.array(columns[i], type=_ARROW_TYPE[t]) for i, (_, t) in enumerate(fields)]
                        arrays.append(pa.array([path] * len(chunk), type=pa.string()))
                        yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
                finally:
                    con.close()

    files = spark.read.format("binaryFile").load(exports).select("path", "content")
    return files.mapInArrow(rows, out_schema)


def read_exports(spark: SparkSession, exports: str) -> dict[str, DataFrame]:
    """Every sample table from the exports under ``exports``, by table name."""
    return {table: read_export_table(spark, exports, table) for table in EXPORT_TABLE_NAMES}


def _affinity_type(declared: str | None) -> T.DataType:
    """Spark type for a SQLite declared column type, by SQLite's affinity
    rules (INT, then CHAR/CLOB/TEXT, then BLOB or none, then REAL/FLOA/DOUB)."""
    d = (declared or "").upper()
    if "INT" in d:
        return T.LongType()
    if "CHAR" in d or "CLOB" in d or "TEXT" in d:
        return T.StringType()
    if d == "" or "BLOB" in d:
        return T.BinaryType()
    return T.DoubleType()


DRIFT_COLUMNS = ("source_path", "table_name", "column", "problem", "position", "expected_type", "actual_type")


def export_schema_drift(spark: SparkSession, exports: str) -> DataFrame:
    """Schema problems of every sample table in every export under
    ``exports``: the rows of the schema drift check, per export.

    Each task reads only the column lists of its exports and compares them
    with the documented schemas; a table absent from an export reports
    every documented column as missing.
    """
    out_schema = T.StructType([T.StructField("source_path", T.StringType())] + DRIFT_SCHEMA.fields)
    arrow_schema = pa.schema([
        pa.field("source_path", pa.string()), pa.field("table_name", pa.string()), pa.field("column", pa.string()),
        pa.field("problem", pa.string()), pa.field("position", pa.int32()),
        pa.field("expected_type", pa.string()), pa.field("actual_type", pa.string()),
    ])

    def drift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                con = sqlite3.connect(":memory:")
                try:
                    con.deserialize(content)
                    for table, name in EXPORT_TABLE_NAMES.items():
                        info = con.execute(f'PRAGMA table_info("{name}")').fetchall()
                        actual = T.StructType([T.StructField(r[1], _affinity_type(r[2])) for r in info])
                        rows.extend((path, *problem) for problem in schema_drift(table, actual))
                finally:
                    con.close()
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(col), type=f.type) for col, f in zip(zip(*rows), arrow_schema)], schema=arrow_schema
                )

    files = spark.read.format("binaryFile").load(exports).select("path", "content")
    return files.mapInArrow(drift, out_schema)
