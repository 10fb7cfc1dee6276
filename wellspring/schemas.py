"""Documented schemas of the wearable sample tables.

Column names are upper case, as exported by the phone app. ``TIMESTAMP`` is
epoch seconds in activity and battery and epoch milliseconds elsewhere.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
D = T.DoubleType()
B = T.BinaryType()

# Expected (column, type) lists per sample table, in export order.
SAMPLE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "activity_samples": [
        ("TIMESTAMP", L), ("DEVICE_ID", L), ("USER_ID", L), ("RAW_INTENSITY", L), ("STEPS", L),
        ("RAW_KIND", L), ("HEART_RATE", L), ("UNKNOWN1", L), ("SLEEP", L), ("DEEP_SLEEP", L),
        ("REM_SLEEP", L),
    ],
    "temperature_samples": [
        ("TIMESTAMP", L), ("DEVICE_ID", L), ("USER_ID", L), ("TEMPERATURE", D),
        ("TEMPERATURE_TYPE", L), ("TEMPERATURE_LOCATION", L),
    ],
    "respiration_samples": [("TIMESTAMP", L), ("DEVICE_ID", L), ("USER_ID", L), ("UTC_OFFSET", L), ("RATE", L)],
    "hrv_samples": [("TIMESTAMP", L), ("DEVICE_ID", L), ("USER_ID", L), ("VALUE", L)],
    "stress_samples": [("TIMESTAMP", L), ("DEVICE_ID", L), ("USER_ID", L), ("TYPE_NUM", L), ("STRESS", L)],
    "spo2_samples": [("TIMESTAMP", L), ("DEVICE_ID", L), ("USER_ID", L), ("TYPE_NUM", L), ("SPO2", L)],
    "battery_samples": [("TIMESTAMP", L), ("DEVICE_ID", L), ("LEVEL", L), ("BATTERY_INDEX", L)],
    "sleep_session_blobs": [("TIMESTAMP", L), ("DEVICE_ID", L), ("USER_ID", L), ("DATA", B)],
}

SAMPLE_TABLES = tuple(SAMPLE_COLUMNS)

# Epoch unit of TIMESTAMP per table: seconds for activity and battery.
EPOCH_UNIT = {name: ("s" if name in ("activity_samples", "battery_samples") else "ms") for name in SAMPLE_TABLES}


def sample_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in SAMPLE_COLUMNS[table]])


def type_name(t: T.DataType) -> str:
    return t.simpleString()
