"""Medication jobs over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wellspring.operators import medication as med
from wellspring.operators import vitals as vital_ops
from wellspring.plans.wearable import bronze
from wellspring.sources import medicine as src
from wellspring.sources.tables import read_table

# The fixed "today" used when a job is asked to reproduce a known day.
DEFAULT_AS_OF = dt.date(2026, 3, 31)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "medicine_files")


def prescription_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed prescriptions from every user's prescriptions file."""
    return src.prescriptions(_lines(spark, root))


def skips(spark: SparkSession, root: str) -> DataFrame:
    """Typed skipped days from every user's skips file."""
    return src.skips(_lines(spark, root))


def medicine_log(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per prescribed medicine and day up to ``as_of``, with taken flag and dose."""
    lines = _lines(spark, root)
    return med.medicine_log(src.prescriptions(lines), src.skips(lines), as_of)


def medication_state_by_date(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per user and day, the sorted names of the medicines taken, joined."""
    return med.medication_state_by_date(medicine_log(spark, root, as_of))


def medication_adherence_weekly(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per user, medicine and ISO week: days prescribed and taken, and their ratio."""
    return med.weekly_adherence(medicine_log(spark, root, as_of))


def heart_rate_by_medication(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Heart-rate histogram per user, medication state and weekend flag, with shares."""
    dist = vital_ops.daily_heart_rate_distribution(bronze(spark, root, "activity_samples"))
    return med.heart_rate_by_medication(dist, medication_state_by_date(spark, root, as_of))


def orphaned_skips(spark: SparkSession, root: str) -> DataFrame:
    """Skip dates that no prescription of the same user covers."""
    lines = _lines(spark, root)
    return med.orphaned_skips(src.prescriptions(lines), src.skips(lines))


def check_future_skips(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Skip dates later than ``as_of`` (today in local time by default)."""
    return med.future_skips(src.skips(_lines(spark, root)), as_of or med.local_today())


def check_dosage_positive(spark: SparkSession, root: str) -> DataFrame:
    """One row: prescriptions, smallest dosage and whether every dosage is positive."""
    return med.dosage_summary(src.prescriptions(_lines(spark, root)))


# Reference SQL (DuckDB) for the medicine jobs over the raw file lines, with
# as_of 2026-03-31. Fields are taken by header name; an empty field is null.

_PARSED_MEDICINE_CTE = """
WITH files AS (
  SELECT path, line_no, line,
         regexp_extract(path, '(?:^|/)u(\\d+)/(prescriptions|skips)\\.csv$', 1) AS uid,
         regexp_extract(path, '(?:^|/)u(\\d+)/(prescriptions|skips)\\.csv$', 2) AS kind
  FROM medicine_files),
hdr AS (SELECT path, string_split(line, ',') AS names FROM files WHERE uid <> '' AND line_no = 1),
body AS (
  SELECT f.kind, CAST(f.uid AS BIGINT) AS user_id, string_split(f.line, ',') AS v, h.names
  FROM files f JOIN hdr h USING (path)
  WHERE f.uid <> '' AND f.line_no > 1 AND trim(f.line) <> ''),
rx AS (
  SELECT user_id,
         try_strptime(trim(nullif(v[list_position(names, 'start_date')], '')), '%Y-%m-%d')::DATE AS start_date,
         try_strptime(trim(nullif(v[list_position(names, 'end_date')], '')), '%Y-%m-%d')::DATE AS end_date,
         nullif(v[list_position(names, 'medicine')], '') AS medicine,
         TRY_CAST(nullif(v[list_position(names, 'dosage_mg')], '') AS DOUBLE) AS dosage_mg
  FROM body WHERE kind = 'prescriptions'),
sk AS (
  SELECT user_id, try_strptime(trim(nullif(v[list_position(names, 'date')], '')), '%Y-%m-%d')::DATE AS date
  FROM body WHERE kind = 'skips')
"""

PRESCRIPTIONS_SQL = _PARSED_MEDICINE_CTE + "SELECT user_id, start_date, end_date, medicine, dosage_mg FROM rx"

_LOG_CTE = _PARSED_MEDICINE_CTE + """,
days AS (
  SELECT user_id, CAST(unnest(generate_series(start_date, least(coalesce(end_date, DATE '2026-03-31'), DATE '2026-03-31'),
                                              INTERVAL 1 DAY)) AS DATE) AS date, medicine, dosage_mg
  FROM rx WHERE start_date IS NOT NULL AND start_date <= least(coalesce(end_date, DATE '2026-03-31'), DATE '2026-03-31')),
log AS (
  SELECT d.user_id, d.date, medicine, dosage_mg,
         NOT EXISTS (SELECT 1 FROM sk WHERE sk.user_id = d.user_id AND sk.date = d.date) AS taken
  FROM days d)
"""

MEDICINE_LOG_SQL = _LOG_CTE + """
SELECT user_id, date, medicine, dosage_mg, taken, CASE WHEN taken THEN dosage_mg ELSE 0.0 END AS effective_dosage FROM log
"""

MEDICATION_STATE_SQL = _LOG_CTE + """
SELECT user_id, date, string_agg(medicine, ' + ' ORDER BY medicine COLLATE "binary") AS medication_state
FROM log WHERE taken GROUP BY user_id, date
"""

ORPHANED_SKIPS_SQL = _PARSED_MEDICINE_CTE + """
SELECT DISTINCT user_id, date FROM sk
WHERE date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM rx WHERE rx.user_id = sk.user_id AND rx.start_date <= sk.date
    AND (rx.end_date IS NULL OR (sk.date <= rx.end_date AND rx.start_date <= rx.end_date)))
"""

FUTURE_SKIPS_SQL = _PARSED_MEDICINE_CTE + "SELECT DISTINCT user_id, date FROM sk WHERE date > DATE '2026-03-31'"

DOSAGE_CHECK_SQL = _PARSED_MEDICINE_CTE + """
SELECT count(*) AS "rows", min(dosage_mg) AS min_dosage, coalesce(min(dosage_mg) > 0, false) AS passed FROM rx
"""

HEART_RATE_BY_MEDICATION_SQL = _LOG_CTE + """,
state AS (SELECT user_id, date, string_agg(medicine, ' + ' ORDER BY medicine COLLATE "binary") AS medication_state
          FROM log WHERE taken GROUP BY user_id, date),
dist AS (SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000000) AS DATE) AS date,
                CAST(floor(HEART_RATE / 5.0) * 5 AS BIGINT) AS heart_rate, count(*) AS n
         FROM activity_samples WHERE HEART_RATE IS NOT NULL AND HEART_RATE <> 255 GROUP BY 1, 2, 3),
g AS (SELECT d.USER_ID, heart_rate, coalesce(s.medication_state, 'sober') AS medication_state,
             isodow(d.date) >= 6 AS is_weekend, CAST(sum(n) AS BIGINT) AS sample_count
      FROM dist d LEFT JOIN state s ON s.user_id = d.USER_ID AND s.date = d.date GROUP BY 1, 2, 3, 4)
SELECT USER_ID, heart_rate, medication_state, is_weekend, sample_count,
       sample_count / sum(sample_count) OVER (PARTITION BY USER_ID, medication_state, is_weekend) AS proportion
FROM g
"""

MEDICATION_ADHERENCE_WEEKLY_SQL = _LOG_CTE + """
SELECT user_id, medicine, CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE) AS week_start,
       count(DISTINCT date) AS days_prescribed, count(DISTINCT date) FILTER (WHERE taken) AS days_taken,
       sum(CASE WHEN taken THEN dosage_mg ELSE 0.0 END) AS dose_taken_mg,
       count(DISTINCT date) FILTER (WHERE taken) / count(DISTINCT date) AS adherence
FROM log GROUP BY ALL
"""
