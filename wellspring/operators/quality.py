"""Data-quality checks.

Table-level checks return a small summary frame with a ``passed`` column.
Row rules return a violations frame ``(table_name, row_key, column, check,
value)`` with one row per broken rule per row; it is never collected, and a
check passes when it is empty.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.schemas import SAMPLE_COLUMNS, type_name
from wellspring.sources.places import FENCE_KINDS

# Earliest plausible sample instant.
TIMESTAMP_FLOOR = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

# Plausible value ranges: (table, column, low, low inclusive, high, high inclusive).
RANGE_RULES = (
    ("activity_samples", "HEART_RATE", 0, False, 255, True),
    ("battery_samples", "LEVEL", 0, True, 100, True),
    ("spo2_samples", "SPO2", 70, True, 100, True),
    ("temperature_samples", "TEMPERATURE", 15, True, 42, True),
    ("stress_samples", "STRESS", 1, True, 100, True),
    ("hrv_samples", "VALUE", 0, False, 300, True),
    ("respiration_samples", "RATE", 4, True, 60, True),
)


def schema_drift(table: str, actual: T.StructType) -> list[tuple]:
    """Differences between a table's schema and its documented one.

    Returns ``(table_name, column, problem, position, expected_type,
    actual_type)`` tuples: ``missing``, ``type``, ``unexpected`` or
    ``position``. Schemas are metadata, so this runs on the driver without
    touching data.
    """
    expected = {n: (i + 1, type_name(t)) for i, (n, t) in enumerate(SAMPLE_COLUMNS[table])}
    actual_cols = {f.name: (i + 1, type_name(f.dataType)) for i, f in enumerate(actual.fields)}
    out = []
    for name, (pos, etype) in expected.items():
        if name not in actual_cols:
            out.append((table, name, "missing", pos, etype, None))
            continue
        apos, atype = actual_cols[name]
        if atype != etype:
            out.append((table, name, "type", pos, etype, atype))
        elif apos != pos:
            out.append((table, name, "position", pos, etype, atype))
    for name, (apos, atype) in actual_cols.items():
        if name not in expected:
            out.append((table, name, "unexpected", apos, None, atype))
    return out


DRIFT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("column", T.StringType()),
    T.StructField("problem", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("expected_type", T.StringType()), T.StructField("actual_type", T.StringType()),
])


def timestamp_check(bronze: DataFrame, table: str, floor: dt.datetime = TIMESTAMP_FLOOR) -> DataFrame:
    """One row: rows, null timestamps, earliest instant and the verdict (a
    missing column or an empty table fails)."""
    if "TIMESTAMP" not in bronze.columns:
        return bronze.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), "rows", F.col("rows").alias("null_count"),
            F.lit(None).cast("timestamp").alias("min_ts"), F.lit(False).alias("passed"),
        )
    floor_lit = F.lit(floor).cast("timestamp")
    return bronze.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("TIMESTAMP").isNull()).alias("null_count"),
        F.min("TIMESTAMP").alias("min_ts"),
    ).select(
        F.lit(table).alias("table_name"), "rows", "null_count", "min_ts",
        F.coalesce((F.col("rows") > 0) & (F.col("null_count") == 0) & (F.col("min_ts") >= floor_lit), F.lit(False))
        .alias("passed"),
    )


def range_check(df: DataFrame, table: str, column: str, low, low_incl: bool, high, high_incl: bool) -> DataFrame:
    """One row: rows, non-null values, extremes and whether both extremes lie
    in the range (all-null or empty fails)."""
    lo_ok = (F.col("min_value") >= low) if low_incl else (F.col("min_value") > low)
    hi_ok = (F.col("max_value") <= high) if high_incl else (F.col("max_value") < high)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(column).alias("non_null"),
        F.min(column).cast("double").alias("min_value"),
        F.max(column).cast("double").alias("max_value"),
    ).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column"),
        "rows", "non_null", "min_value", "max_value",
        F.coalesce((F.col("non_null") > 0) & lo_ok & hi_ok, F.lit(False)).alias("passed"),
    )


@dataclass(frozen=True)
class RowRule:
    """A named rule over one column (or none, for cross-column rules)."""

    column: str | None
    check: str
    ok: Column
    value: Column | None = None


def row_violations(df: DataFrame, table: str, row_key: Column, rules: Sequence[RowRule]) -> DataFrame:
    """One row per rule a row breaks; a null rule outcome counts as broken
    only for ``not_nullable`` rules (others treat null as not applicable)."""
    items = []
    for r in rules:
        failed = F.coalesce(~r.ok, F.lit(r.check == "not_nullable"))
        items.append(F.when(failed, F.struct(
            F.lit(r.column).cast("string").alias("column"),
            F.lit(r.check).alias("check"),
            (r.value.cast("string") if r.value is not None else F.lit(None).cast("string")).alias("value"),
        )))
    broken = F.filter(F.array(*items), lambda x: x.isNotNull())
    return df.select(row_key.alias("row_key"), F.explode(broken).alias("v")).select(
        F.lit(table).alias("table_name"), "row_key",
        F.col("v.column").alias("column"), F.col("v.check").alias("check"), F.col("v.value").alias("value"),
    )


def _bounds(col: str, low=None, high=None, low_strict=False) -> list[RowRule]:
    c = F.col(col)
    rules = []
    if low is not None:
        name = f"greater_than({low})" if low_strict else f"greater_than_or_equal_to({low})"
        rules.append(RowRule(col, name, (c > low) if low_strict else (c >= low), c))
    if high is not None:
        rules.append(RowRule(col, f"less_than_or_equal_to({high})", c <= high, c))
    return rules


def _not_null(cols: Sequence[str]) -> list[RowRule]:
    return [RowRule(c, "not_nullable", F.col(c).isNotNull(), F.col(c)) for c in cols]


def _key(*parts: Column) -> Column:
    return F.concat_ws("|", *[p.cast("string") for p in parts])


def sleep_duration_violations(duration: DataFrame) -> DataFrame:
    cols = ["USER_ID", "reporting_date", "sleep_start", "wake_time", "total_sleep_minutes"]
    rules = [
        *_bounds("total_sleep_minutes", low=0, high=1440),
        RowRule(None, "sleep_start_before_wake_time", F.col("sleep_start") < F.col("wake_time")),
        *_not_null(cols),
    ]
    key = _key(F.col("USER_ID"), F.date_format("reporting_date", "yyyy-MM-dd"))
    return row_violations(duration, "daily_sleep_duration", key, rules)


def sleep_session_violations(sessions: DataFrame) -> DataFrame:
    cols = ["USER_ID", "DEVICE_ID", "index", "rec", "start", "end", "stage_count", "score", "sstart", "send",
            "length_minutes"]
    rules = [
        *_bounds("start", low=0, low_strict=True),
        *_bounds("length_minutes", low=0, high=1440),
        *_bounds("score", low=0, high=100),
        *_bounds("stage_count", low=0, low_strict=True),
        RowRule(None, "sstart_before_send", F.col("sstart") < F.col("send")),
        *_not_null(cols),
    ]
    return row_violations(sessions, "sleep_sessions", _key(F.col("DEVICE_ID"), F.col("index")), rules)


def sleep_score_violations(stats: DataFrame) -> DataFrame:
    rules = [
        *_bounds("mean_score", low=0, high=100),
        *_bounds("max_score", low=0, high=100),
        *_bounds("score_7d_ma", low=0, high=100),
        *_bounds("session_count", low=0, low_strict=True),
        RowRule(None, "mean_score_le_max_score", F.col("mean_score") <= F.col("max_score")),
        *_not_null(["USER_ID", "date", "mean_score", "max_score", "session_count", "is_weekend"]),
    ]
    key = _key(F.col("USER_ID"), F.date_format("date", "yyyy-MM-dd"))
    return row_violations(stats, "sleep_score_stats", key, rules)


def duplicate_fence_names(fences: DataFrame) -> DataFrame:
    """Names used by more than one accepted fence, across kinds."""
    return fences.groupBy("name").agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)


def invalid_fence_kinds(fences: DataFrame, kinds: Sequence[str] = FENCE_KINDS) -> DataFrame:
    """Fences whose kind is null or not one of the accepted kinds (exact)."""
    return fences.filter(F.col("kind").isNull() | ~F.col("kind").isin(list(kinds))).select(
        "name", "kind", "geometry_type"
    )


def invalid_circle_radius(fences: DataFrame) -> DataFrame:
    """Circles with a missing, zero or negative radius."""
    return fences.filter(
        (F.col("geometry_type") == "circle") & (F.col("radius_m").isNull() | (F.col("radius_m") <= 0))
    ).select("name", "radius_m")


def invalid_rectangle_bounds(fences: DataFrame) -> DataFrame:
    """Rectangles missing a bound or with a minimum not below its maximum."""
    b = [F.col(c) for c in ("lon_min", "lon_max", "lat_min", "lat_max")]
    bad = b[0].isNull() | b[1].isNull() | b[2].isNull() | b[3].isNull() | (b[0] >= b[1]) | (b[2] >= b[3])
    return fences.filter((F.col("geometry_type") == "rectangle") & bad).select(
        "name", "lon_min", "lon_max", "lat_min", "lat_max"
    )
