"""Quality checks as jobs over a folder of raw tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wellspring.operators import geofence as geo
from wellspring.operators import quality as q
from wellspring.plans import location as loc_plans
from wellspring.plans import wearable as wear
from wellspring.schemas import SAMPLE_COLUMNS, SAMPLE_TABLES, type_name
from wellspring.sources.tables import read_table


def check_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Missing, mistyped, unexpected and moved columns of every sample table."""
    rows = []
    for t in SAMPLE_TABLES:
        rows.extend(q.schema_drift(t, read_table(spark, root, t).schema))
    return spark.createDataFrame(rows, q.DRIFT_SCHEMA)


def check_timestamps(spark: SparkSession, root: str, floor: dt.datetime = q.TIMESTAMP_FLOOR) -> DataFrame:
    """Per sample table: timestamp nulls, earliest instant and whether it passes."""
    parts = [q.timestamp_check(wear.bronze(spark, root, t), t, floor) for t in SAMPLE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per metric: observed extremes and whether they lie in the plausible range."""
    parts = [q.range_check(read_table(spark, root, t), t, c, lo, li, hi, hin) for t, c, lo, li, hi, hin in q.RANGE_RULES]
    return reduce(DataFrame.unionByName, parts)


def check_sleep_duration(spark: SparkSession, root: str) -> DataFrame:
    """Every row rule the nightly sleep table breaks."""
    return q.sleep_duration_violations(wear.daily_sleep_duration(spark, root))


def check_sleep_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every row rule the decoded sleep sessions break."""
    return q.sleep_session_violations(wear.sleep_sessions(spark, root))


def check_sleep_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every row rule the daily sleep score table breaks."""
    return q.sleep_score_violations(wear.sleep_score_stats(spark, root))


def check_fence_names(spark: SparkSession, root: str) -> DataFrame:
    """Geofence names used by more than one accepted fence."""
    return q.duplicate_fence_names(loc_plans.fences(spark, root))


def check_fence_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Accepted geofences whose kind is null or not a known kind."""
    return q.invalid_fence_kinds(loc_plans.fences(spark, root))


def check_circle_radius(spark: SparkSession, root: str) -> DataFrame:
    """Circular geofences with a missing, zero or negative radius."""
    return q.invalid_circle_radius(loc_plans.fences(spark, root))


def check_rectangle_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Rectangular geofences missing a bound or with a minimum not below its maximum."""
    return q.invalid_rectangle_bounds(loc_plans.fences(spark, root))


def geofence_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of same-kind rectangles whose interiors overlap."""
    return geo.rectangle_overlaps(loc_plans.fences_with_id(spark, root), id_col="fence_id")


# Reference SQL (DuckDB) for the range checks, over the raw sample tables.

CHECK_RANGES_SQL = """
WITH r AS (
  SELECT 'activity_samples' AS table_name, 'HEART_RATE' AS "column", count(*) AS "rows", count(HEART_RATE) AS non_null,
         CAST(min(HEART_RATE) AS DOUBLE) AS lo, CAST(max(HEART_RATE) AS DOUBLE) AS hi, 0 AS a, false AS ai, 255 AS b, true AS bi FROM activity_samples
  UNION ALL SELECT 'battery_samples', 'LEVEL', count(*), count(LEVEL), min(LEVEL), max(LEVEL), 0, true, 100, true FROM battery_samples
  UNION ALL SELECT 'spo2_samples', 'SPO2', count(*), count(SPO2), min(SPO2), max(SPO2), 70, true, 100, true FROM spo2_samples
  UNION ALL SELECT 'temperature_samples', 'TEMPERATURE', count(*), count(TEMPERATURE), min(TEMPERATURE), max(TEMPERATURE), 15, true, 42, true FROM temperature_samples
  UNION ALL SELECT 'stress_samples', 'STRESS', count(*), count(STRESS), min(STRESS), max(STRESS), 1, true, 100, true FROM stress_samples
  UNION ALL SELECT 'hrv_samples', 'VALUE', count(*), count(VALUE), min(VALUE), max(VALUE), 0, false, 300, true FROM hrv_samples
  UNION ALL SELECT 'respiration_samples', 'RATE', count(*), count(RATE), min(RATE), max(RATE), 4, true, 60, true FROM respiration_samples)
SELECT table_name, "column", "rows", non_null, lo AS min_value, hi AS max_value,
       coalesce(non_null > 0 AND (CASE WHEN ai THEN lo >= a ELSE lo > a END) AND (CASE WHEN bi THEN hi <= b ELSE hi < b END), false) AS passed
FROM r
"""

CHECK_TIMESTAMPS_SQL = """
WITH t AS (
  SELECT 'activity_samples' AS table_name, count(*) AS "rows", count(*) - count(TIMESTAMP) AS null_count,
         make_timestamp(min(TIMESTAMP) * 1000000) AS min_ts FROM activity_samples
  UNION ALL SELECT 'temperature_samples', count(*), count(*) - count(TIMESTAMP), make_timestamp(min(TIMESTAMP) * 1000) FROM temperature_samples
  UNION ALL SELECT 'respiration_samples', count(*), count(*) - count(TIMESTAMP), make_timestamp(min(TIMESTAMP) * 1000) FROM respiration_samples
  UNION ALL SELECT 'hrv_samples', count(*), count(*) - count(TIMESTAMP), make_timestamp(min(TIMESTAMP) * 1000) FROM hrv_samples
  UNION ALL SELECT 'stress_samples', count(*), count(*) - count(TIMESTAMP), make_timestamp(min(TIMESTAMP) * 1000) FROM stress_samples
  UNION ALL SELECT 'spo2_samples', count(*), count(*) - count(TIMESTAMP), make_timestamp(min(TIMESTAMP) * 1000) FROM spo2_samples
  UNION ALL SELECT 'battery_samples', count(*), count(*) - count(TIMESTAMP), make_timestamp(min(TIMESTAMP) * 1000000) FROM battery_samples
  UNION ALL SELECT 'sleep_session_blobs', count(*), count(*) - count(TIMESTAMP), make_timestamp(min(TIMESTAMP) * 1000) FROM sleep_session_blobs)
SELECT table_name, "rows", null_count, min_ts,
       coalesce("rows" > 0 AND null_count = 0 AND min_ts >= TIMESTAMP '2026-01-01 00:00:00', false) AS passed
FROM t
"""


# Reference SQL (DuckDB) for the geofence catalogue checks.

CHECK_FENCE_NAMES_SQL = "WITH " + loc_plans.FENCES_CTE + """
SELECT name, count(*) AS occurrences FROM fences GROUP BY name HAVING count(*) > 1
"""

CHECK_FENCE_KINDS_SQL = "WITH " + loc_plans.FENCES_CTE + """
SELECT name, kind, geometry_type FROM fences
WHERE kind IS NULL OR kind NOT IN ('point-of-interest', 'area', 'region', 'territory')
"""

CHECK_CIRCLE_RADIUS_SQL = "WITH " + loc_plans.FENCES_CTE + """
SELECT name, radius_m FROM fences WHERE geometry_type = 'circle' AND (radius_m IS NULL OR radius_m <= 0)
"""

CHECK_RECTANGLE_BOUNDS_SQL = "WITH " + loc_plans.FENCES_CTE + """
SELECT name, lon_min, lon_max, lat_min, lat_max FROM fences
WHERE geometry_type = 'rectangle'
  AND (lon_min IS NULL OR lon_max IS NULL OR lat_min IS NULL OR lat_max IS NULL
       OR lon_min >= lon_max OR lat_min >= lat_max)
"""

GEOFENCE_OVERLAPS_SQL = "WITH " + loc_plans.FENCES_CTE + """,
rects AS (SELECT *, row_number() OVER () AS rid FROM fences WHERE geometry_type = 'rectangle')
SELECT a.kind, least(a.name, b.name) AS name_a, greatest(a.name, b.name) AS name_b
FROM rects a JOIN rects b
  ON a.rid < b.rid AND a.kind IS NOT DISTINCT FROM b.kind
 AND a.lon_min < b.lon_max AND b.lon_min < a.lon_max AND a.lat_min < b.lat_max AND b.lat_min < a.lat_max
"""


# Reference SQL (DuckDB) for the sleep row rules. Each rule is one SELECT of
# the rows that break it; a null outcome breaks only a not-null rule.

def _row_rules_sql(source: str, table: str, key: str, rules: list[tuple[str | None, str, str | None]],
                   not_null: list[str]) -> str:
    """UNION ALL of the violations of ``rules`` (column, check name, SQL
    condition that must hold) and of ``not_null`` over the CTE ``rows``."""
    parts = []
    for column, check, condition in rules:
        value = f'CAST("{column}" AS VARCHAR)' if column else "NULL"
        col = f"'{column}'" if column else "CAST(NULL AS VARCHAR)"
        parts.append(f"SELECT '{table}' AS table_name, {key} AS row_key, {col} AS \"column\", '{check}' AS \"check\", "
                     f"{value} AS value FROM rows WHERE NOT ({condition})")
    for column in not_null:
        parts.append(f"SELECT '{table}', {key}, '{column}', 'not_nullable', CAST(\"{column}\" AS VARCHAR) "
                     f"FROM rows WHERE \"{column}\" IS NULL")
    return "WITH rows AS (" + source + ")\n" + "\nUNION ALL\n".join(parts)


CHECK_SLEEP_DURATION_SQL = _row_rules_sql(
    wear.DAILY_SLEEP_DURATION_SQL, "daily_sleep_duration",
    "concat_ws('|', CAST(USER_ID AS VARCHAR), strftime(reporting_date, '%Y-%m-%d'))",
    [("total_sleep_minutes", "greater_than_or_equal_to(0)", "total_sleep_minutes >= 0"),
     ("total_sleep_minutes", "less_than_or_equal_to(1440)", "total_sleep_minutes <= 1440"),
     (None, "sleep_start_before_wake_time", "sleep_start < wake_time")],
    ["USER_ID", "reporting_date", "sleep_start", "wake_time", "total_sleep_minutes"],
)

CHECK_SLEEP_SESSIONS_SQL = _row_rules_sql(
    wear.SLEEP_SESSIONS_SQL, "sleep_sessions",
    "concat_ws('|', CAST(DEVICE_ID AS VARCHAR), CAST(\"index\" AS VARCHAR))",
    [("start", "greater_than(0)", '"start" > 0'),
     ("length_minutes", "greater_than_or_equal_to(0)", "length_minutes >= 0"),
     ("length_minutes", "less_than_or_equal_to(1440)", "length_minutes <= 1440"),
     ("score", "greater_than_or_equal_to(0)", "score >= 0"),
     ("score", "less_than_or_equal_to(100)", "score <= 100"),
     ("stage_count", "greater_than(0)", "stage_count > 0"),
     (None, "sstart_before_send", "sstart < send")],
    ["USER_ID", "DEVICE_ID", "index", "rec", "start", "end", "stage_count", "score", "sstart", "send",
     "length_minutes"],
)

CHECK_SLEEP_SCORES_SQL = _row_rules_sql(
    wear.SLEEP_SCORE_STATS_SQL, "sleep_score_stats",
    "concat_ws('|', CAST(USER_ID AS VARCHAR), strftime(date, '%Y-%m-%d'))",
    [("mean_score", "greater_than_or_equal_to(0)", "mean_score >= 0"),
     ("mean_score", "less_than_or_equal_to(100)", "mean_score <= 100"),
     ("max_score", "greater_than_or_equal_to(0)", "max_score >= 0"),
     ("max_score", "less_than_or_equal_to(100)", "max_score <= 100"),
     ("score_7d_ma", "greater_than_or_equal_to(0)", "score_7d_ma >= 0"),
     ("score_7d_ma", "less_than_or_equal_to(100)", "score_7d_ma <= 100"),
     ("session_count", "greater_than(0)", "session_count > 0"),
     (None, "mean_score_le_max_score", "mean_score <= max_score")],
    ["USER_ID", "date", "mean_score", "max_score", "session_count", "is_weekend"],
)


def _expected_columns_values() -> str:
    rows = [
        f"('{t}', '{c}', {i + 1}, '{type_name(dt)}')"
        for t, cols in SAMPLE_COLUMNS.items() for i, (c, dt) in enumerate(cols)
    ]
    return ",\n  ".join(rows)


# DuckDB column types as Spark type names.
_DUCK_TYPE_NAMES = "CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'BLOB' THEN 'binary' " \
                   "WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END"

CHECK_SCHEMA_DRIFT_SQL = f"""
WITH expected(table_name, "column", position, expected_type) AS (VALUES
  {_expected_columns_values()}),
actual AS (
  SELECT table_name, column_name AS "column", ordinal_position AS position, {_DUCK_TYPE_NAMES} AS actual_type
  FROM information_schema.columns
  WHERE table_name IN (SELECT DISTINCT table_name FROM expected)),
paired AS (
  SELECT coalesce(e.table_name, a.table_name) AS table_name, coalesce(e."column", a."column") AS "column",
         e.position AS expected_position, a.position AS actual_position, e.expected_type, a.actual_type
  FROM expected e FULL OUTER JOIN actual a ON e.table_name = a.table_name AND e."column" = a."column")
SELECT table_name, "column",
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'unexpected'
            WHEN actual_type <> expected_type THEN 'type' ELSE 'position' END AS problem,
       CAST(coalesce(expected_position, actual_position) AS INTEGER) AS position, expected_type, actual_type
FROM paired
WHERE actual_type IS NULL OR expected_type IS NULL OR actual_type <> expected_type
   OR actual_position <> expected_position
"""

# The catalogue's publish report: each check's violations, and whether all pass.
VALIDATED_PUBLISH_SQL = f"""
WITH counts AS (
  SELECT 'check_fence_names' AS check_name, (SELECT count(*) FROM ({CHECK_FENCE_NAMES_SQL})) AS violations
  UNION ALL SELECT 'check_fence_kinds', (SELECT count(*) FROM ({CHECK_FENCE_KINDS_SQL}))
  UNION ALL SELECT 'check_circle_radius', (SELECT count(*) FROM ({CHECK_CIRCLE_RADIUS_SQL}))
  UNION ALL SELECT 'check_rectangle_bounds', (SELECT count(*) FROM ({CHECK_RECTANGLE_BOUNDS_SQL}))
  UNION ALL SELECT 'geofence_overlaps', (SELECT count(*) FROM ({GEOFENCE_OVERLAPS_SQL})))
SELECT check_name, violations = 0 AS passed, CAST(violations AS BIGINT) AS violations,
       bool_and(violations = 0) OVER () AS published
FROM counts
"""
