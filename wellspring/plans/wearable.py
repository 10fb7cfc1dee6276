"""Wearable jobs over a folder of raw sample tables.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame; nothing here triggers an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators import coverage
from wellspring.operators import sleep as sleep_ops
from wellspring.operators import vitals as vital_ops
from wellspring.schemas import SAMPLE_TABLES
from wellspring.sources.tables import read_table
from wellspring.sources.wearable import arrival_report, bronze_table


def bronze(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Bronze form of one raw sample table."""
    return bronze_table(read_table(spark, root, table), table)


def wearable_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed per table and device, with their raw time range."""
    frames = [arrival_report(read_table(spark, root, t), t) for t in SAMPLE_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _metric_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {m: bronze(spark, root, table) for m, (table, _) in vital_ops.METRICS.items()}


def resample_mean(spark: SparkSession, root: str, unit: str = "minute") -> DataFrame:
    """Mean and count of each metric per user, device and minute (or UTC day with ``unit="day"``)."""
    return vital_ops.resample_mean(_metric_tables(spark, root), unit=unit)


def steps_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Steps per user and UTC day with ISO weekday and weekend flag."""
    return vital_ops.steps_per_day(bronze(spark, root, "activity_samples"))


def daily_heart_rate_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Heart-rate samples per user, UTC day and 5 bpm bin."""
    return vital_ops.daily_heart_rate_distribution(bronze(spark, root, "activity_samples"))


def daily_heart_rate_quantiles(spark: SparkSession, root: str, drop_sentinel: bool = False) -> DataFrame:
    """Daily heart-rate extremes and exact nearest-rank median, 10th and 90th percentile."""
    return vital_ops.daily_heart_rate_quantiles(bronze(spark, root, "activity_samples"), drop_sentinel=drop_sentinel)


def daily_heart_rate_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Daily heart-rate extremes and sketch-based quantiles with bounded rank error."""
    return vital_ops.daily_heart_rate_quantiles_approx(bronze(spark, root, "activity_samples"))


def per_minute_health_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Every activity sample with its minute's metric means and battery level."""
    metrics = {
        out: bronze(spark, root, vital_ops.METRICS[m][0]) for out, m in vital_ops.MINUTE_COLUMNS.items()
    }
    return vital_ops.per_minute_health_metrics(
        bronze(spark, root, "activity_samples"), metrics, bronze(spark, root, "battery_samples")
    )


def daily_health_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Daily metric means beside the heart-rate extremes and quantiles."""
    return vital_ops.daily_health_snapshot(
        bronze(spark, root, "activity_samples"),
        bronze(spark, root, "hrv_samples"),
        bronze(spark, root, "spo2_samples"),
        bronze(spark, root, "stress_samples"),
        bronze(spark, root, "temperature_samples"),
    )


def steps_vs_stress(spark: SparkSession, root: str) -> DataFrame:
    """Days with both steps and stress: total steps, mean and median stress."""
    return vital_ops.steps_vs_stress(bronze(spark, root, "activity_samples"), bronze(spark, root, "stress_samples"))


def sleep_periods(spark: SparkSession, root: str) -> DataFrame:
    """Runs of the asleep activity kind as periods, each assigned to a local night."""
    return sleep_ops.sleep_periods(bronze(spark, root, "activity_samples"))


def daily_sleep_duration(spark: SparkSession, root: str) -> DataFrame:
    """Per user and night: first bedtime, last wake time and minutes asleep."""
    return sleep_ops.daily_sleep_duration(sleep_periods(spark, root))


def daily_sleep_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Bedtimes and wake times folded onto one overnight clock, with weekend flag."""
    return sleep_ops.daily_sleep_schedule(sleep_periods(spark, root))


def weekday_sleep_pattern(spark: SparkSession, root: str, weeks: int | None = None) -> DataFrame:
    """Mean bedtime, wake time and minutes asleep per user and weekday."""
    return sleep_ops.weekday_sleep_pattern(daily_sleep_duration(spark, root), weeks)


def daily_wear_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per user and day: minutes worn and measured, the longest gap and missing days."""
    tables = {"hrv": "hrv", "stress": "stress", "spo2": "spo2", "temperature": "temperature", "respiration": "respiratory_rate"}
    metrics = {name: (bronze(spark, root, vital_ops.METRICS[m][0]), vital_ops.METRICS[m][1]) for name, m in tables.items()}
    return coverage.daily_wear_coverage(bronze(spark, root, "activity_samples"), metrics)


def sleep_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Decoded session headers, garbage dropped, numbered per device."""
    return sleep_ops.sleep_sessions(read_table(spark, root, "sleep_session_blobs"))


def sleep_session_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Decoded sessions that repeat or overlap an earlier session of their device."""
    return sleep_ops.sleep_session_overlaps(_unnumbered_sessions(spark, root))


def sleep_session_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Session blobs the decoder drops or whose stages are damaged, with why."""
    return sleep_ops.sleep_session_rejects(read_table(spark, root, "sleep_session_blobs"))


def sleep_night_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per user and night: minutes of sleep by activity periods, by decoded sessions and by both."""
    return sleep_ops.sleep_night_coverage(sleep_periods(spark, root), _unnumbered_sessions(spark, root))


def nightly_resting_heart_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per user and night: the lowest 10-minute mean heart rate while asleep."""
    return vital_ops.nightly_resting_heart_rate(bronze(spark, root, "activity_samples"), sleep_periods(spark, root))


def sleep_stages(spark: SparkSession, root: str) -> DataFrame:
    """One row per sleep stage stored in a session blob."""
    return sleep_ops.sleep_stages(read_table(spark, root, "sleep_session_blobs"))


def sleep_stage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per session blob: stored stages and their total minutes."""
    return sleep_ops.sleep_stage_totals(read_table(spark, root, "sleep_session_blobs"))


def sleep_session_stage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per decoded session: header length against stage totals and minutes per kind."""
    return sleep_ops.sleep_session_stage_report(read_table(spark, root, "sleep_session_blobs"))


def _unnumbered_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sleep_ops.sleep_sessions(read_table(spark, root, "sleep_session_blobs"), with_index=False)


def sleep_score_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean, maximum and count of session scores with a 7-day moving average."""
    return sleep_ops.sleep_score_stats(_unnumbered_sessions(spark, root))


def sleep_consistency(spark: SparkSession, root: str) -> DataFrame:
    """14-day rolling deviation of bedtime, wake time and daily mean score."""
    return sleep_ops.sleep_consistency(daily_sleep_duration(spark, root), sleep_score_stats(spark, root))


# Reference SQL (DuckDB) stating what several wearable jobs return, written
# the naive way so it checks the Spark plans independently. Tables are read
# as views named like the raw tables; instants are naive UTC timestamps.

BRONZE_ACTIVITY_SQL = """
SELECT make_timestamp(TIMESTAMP * 1000000) AS "TIMESTAMP", DEVICE_ID, USER_ID, RAW_INTENSITY, STEPS, RAW_KIND,
       HEART_RATE, UNKNOWN1, SLEEP, DEEP_SLEEP, REM_SLEEP
FROM activity_samples
"""

EXPORT_ARRIVALS_SQL = """
SELECT table_name, DEVICE_ID, count(*) AS "rows", min(TIMESTAMP) AS min_raw_ts, max(TIMESTAMP) AS max_raw_ts FROM (
  SELECT 'activity_samples' AS table_name, DEVICE_ID, TIMESTAMP FROM activity_samples
  UNION ALL SELECT 'temperature_samples', DEVICE_ID, TIMESTAMP FROM temperature_samples
  UNION ALL SELECT 'respiration_samples', DEVICE_ID, TIMESTAMP FROM respiration_samples
  UNION ALL SELECT 'hrv_samples', DEVICE_ID, TIMESTAMP FROM hrv_samples
  UNION ALL SELECT 'stress_samples', DEVICE_ID, TIMESTAMP FROM stress_samples
  UNION ALL SELECT 'spo2_samples', DEVICE_ID, TIMESTAMP FROM spo2_samples
  UNION ALL SELECT 'battery_samples', DEVICE_ID, TIMESTAMP FROM battery_samples
  UNION ALL SELECT 'sleep_session_blobs', DEVICE_ID, TIMESTAMP FROM sleep_session_blobs
) GROUP BY table_name, DEVICE_ID
"""

STEPS_PER_DAY_SQL = """
WITH d AS (SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000000) AS DATE) AS date, STEPS FROM activity_samples)
SELECT USER_ID, date, CAST(coalesce(sum(STEPS), 0) AS BIGINT) AS STEPS, CAST(isodow(date) AS INTEGER) AS weekday,
       isodow(date) >= 6 AS is_weekend
FROM d GROUP BY USER_ID, date
"""

HEART_RATE_DISTRIBUTION_SQL = """
SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000000) AS DATE) AS date,
       CAST(floor(HEART_RATE / 5.0) * 5 AS BIGINT) AS heart_rate, count(*) AS sample_count
FROM activity_samples WHERE HEART_RATE IS NOT NULL AND HEART_RATE <> 255
GROUP BY 1, 2, 3
"""

HEART_RATE_QUANTILES_SQL = """
WITH v AS (
  SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000000) AS DATE) AS date,
         list(HEART_RATE ORDER BY HEART_RATE) AS l, count(*) AS n
  FROM activity_samples WHERE HEART_RATE IS NOT NULL GROUP BY 1, 2)
SELECT USER_ID, date, l[1] AS heart_rate_min, l[n] AS heart_rate_max,
       CAST(l[CAST(floor((n - 1) * 0.5 + 0.5) AS BIGINT) + 1] AS DOUBLE) AS heart_rate_median,
       CAST(l[CAST(floor((n - 1) * 0.1 + 0.5) AS BIGINT) + 1] AS DOUBLE) AS heart_rate_p10,
       CAST(l[CAST(floor((n - 1) * 0.9 + 0.5) AS BIGINT) + 1] AS DOUBLE) AS heart_rate_p90
FROM v
"""

RESAMPLE_MEAN_SQL = """
WITH u AS (
  SELECT 'temperature' AS metric, USER_ID, DEVICE_ID, TIMESTAMP, CAST(TEMPERATURE AS DOUBLE) AS v FROM temperature_samples
  UNION ALL SELECT 'hrv', USER_ID, DEVICE_ID, TIMESTAMP, VALUE FROM hrv_samples
  UNION ALL SELECT 'stress', USER_ID, DEVICE_ID, TIMESTAMP, STRESS FROM stress_samples
  UNION ALL SELECT 'spo2', USER_ID, DEVICE_ID, TIMESTAMP, SPO2 FROM spo2_samples
  UNION ALL SELECT 'respiratory_rate', USER_ID, DEVICE_ID, TIMESTAMP, RATE FROM respiration_samples)
SELECT metric, USER_ID, DEVICE_ID, make_timestamp((TIMESTAMP // 60000) * 60000000) AS bucket,
       avg(v) AS mean, count(*) AS samples
FROM u GROUP BY 1, 2, 3, 4
"""

STEPS_VS_STRESS_SQL = """
WITH s AS (SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000000) AS DATE) AS date,
                  CAST(coalesce(sum(STEPS), 0) AS BIGINT) AS total_steps FROM activity_samples GROUP BY 1, 2),
     t AS (SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000) AS DATE) AS date, avg(STRESS) AS avg_stress,
                  CAST(quantile_cont(STRESS, 0.5) AS DOUBLE) AS median_stress FROM stress_samples GROUP BY 1, 2)
SELECT s.USER_ID, s.date, total_steps, avg_stress, median_stress, CAST(isodow(s.date) AS INTEGER) AS weekday,
       isodow(s.date) >= 6 AS is_weekend
FROM s JOIN t ON s.USER_ID = t.USER_ID AND s.date = t.date
"""

DAILY_HEALTH_SNAPSHOT_SQL = """
WITH a AS (SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000000) AS DATE) AS date FROM activity_samples),
  h AS (SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000) AS DATE) AS date, avg(VALUE) AS avg_hrv FROM hrv_samples GROUP BY 1, 2),
  o AS (SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000) AS DATE) AS date, avg(SPO2) AS avg_spo2 FROM spo2_samples GROUP BY 1, 2),
  s AS (SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000) AS DATE) AS date, avg(STRESS) AS avg_stress FROM stress_samples GROUP BY 1, 2),
  t AS (SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000) AS DATE) AS date, avg(TEMPERATURE) AS avg_temperature_c FROM temperature_samples GROUP BY 1, 2),
  k AS (SELECT USER_ID, date FROM a UNION SELECT USER_ID, date FROM h UNION SELECT USER_ID, date FROM o
        UNION SELECT USER_ID, date FROM s UNION SELECT USER_ID, date FROM t),
  v AS (SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000000) AS DATE) AS date,
               list(HEART_RATE ORDER BY HEART_RATE) AS l, count(*) AS n
        FROM activity_samples WHERE HEART_RATE IS NOT NULL GROUP BY 1, 2)
SELECT k.USER_ID, k.date, avg_hrv, avg_spo2, avg_stress, avg_temperature_c,
       l[1] AS heart_rate_min, l[n] AS heart_rate_max,
       CAST(l[CAST(floor((n - 1) * 0.5 + 0.5) AS BIGINT) + 1] AS DOUBLE) AS heart_rate_median,
       CAST(l[CAST(floor((n - 1) * 0.1 + 0.5) AS BIGINT) + 1] AS DOUBLE) AS heart_rate_p10,
       CAST(l[CAST(floor((n - 1) * 0.9 + 0.5) AS BIGINT) + 1] AS DOUBLE) AS heart_rate_p90
FROM k LEFT JOIN h USING (USER_ID, date) LEFT JOIN o USING (USER_ID, date) LEFT JOIN s USING (USER_ID, date)
     LEFT JOIN t USING (USER_ID, date) LEFT JOIN v USING (USER_ID, date)
"""

PER_MINUTE_HEALTH_METRICS_SQL = """
WITH
  t AS (SELECT make_timestamp((TIMESTAMP // 60000) * 60000000) AS m, DEVICE_ID, USER_ID, avg(TEMPERATURE) AS x FROM temperature_samples GROUP BY 1, 2, 3),
  h AS (SELECT make_timestamp((TIMESTAMP // 60000) * 60000000) AS m, DEVICE_ID, USER_ID, avg(VALUE) AS x FROM hrv_samples GROUP BY 1, 2, 3),
  s AS (SELECT make_timestamp((TIMESTAMP // 60000) * 60000000) AS m, DEVICE_ID, USER_ID, avg(STRESS) AS x FROM stress_samples GROUP BY 1, 2, 3),
  o AS (SELECT make_timestamp((TIMESTAMP // 60000) * 60000000) AS m, DEVICE_ID, USER_ID, avg(SPO2) AS x FROM spo2_samples GROUP BY 1, 2, 3),
  r AS (SELECT make_timestamp((TIMESTAMP // 60000) * 60000000) AS m, DEVICE_ID, USER_ID, avg(RATE) AS x FROM respiration_samples GROUP BY 1, 2, 3),
  b AS (SELECT make_timestamp((TIMESTAMP // 60) * 60000000) AS m, DEVICE_ID, avg(LEVEL) AS x FROM battery_samples GROUP BY 1, 2),
  a AS (SELECT make_timestamp((TIMESTAMP // 60) * 60000000) AS m, * FROM activity_samples)
SELECT a.m AS "MINUTE", a.DEVICE_ID, a.USER_ID, RAW_INTENSITY, STEPS, RAW_KIND,
       CASE WHEN HEART_RATE = 255 THEN NULL ELSE HEART_RATE END AS HEART_RATE, SLEEP, DEEP_SLEEP, REM_SLEEP,
       t.x AS TEMPERATURE, h.x AS HRV, s.x AS STRESS, o.x AS SPO2, r.x AS RESPIRATORY_RATE, b.x AS BATTERY_LEVEL
FROM a
LEFT JOIN t ON t.m = a.m AND t.DEVICE_ID = a.DEVICE_ID AND t.USER_ID = a.USER_ID
LEFT JOIN h ON h.m = a.m AND h.DEVICE_ID = a.DEVICE_ID AND h.USER_ID = a.USER_ID
LEFT JOIN s ON s.m = a.m AND s.DEVICE_ID = a.DEVICE_ID AND s.USER_ID = a.USER_ID
LEFT JOIN o ON o.m = a.m AND o.DEVICE_ID = a.DEVICE_ID AND o.USER_ID = a.USER_ID
LEFT JOIN r ON r.m = a.m AND r.DEVICE_ID = a.DEVICE_ID AND r.USER_ID = a.USER_ID
LEFT JOIN b ON b.m = a.m AND b.DEVICE_ID = a.DEVICE_ID
"""

_SLEEP_PERIODS_CTE = """
WITH ordered AS (
  SELECT USER_ID, DEVICE_ID, TIMESTAMP, RAW_KIND,
         lag(RAW_KIND) OVER (PARTITION BY USER_ID, DEVICE_ID ORDER BY TIMESTAMP, RAW_KIND NULLS FIRST) AS prev
  FROM activity_samples),
changes AS (
  SELECT USER_ID, DEVICE_ID, TIMESTAMP, RAW_KIND,
         lead(TIMESTAMP) OVER (PARTITION BY USER_ID, DEVICE_ID ORDER BY TIMESTAMP, RAW_KIND NULLS FIRST) AS nxt
  FROM ordered WHERE RAW_KIND <> prev),
periods AS (
  SELECT USER_ID, DEVICE_ID, make_timestamp(TIMESTAMP * 1000000) AS "start", make_timestamp(nxt * 1000000) AS "end",
         make_timestamp((TIMESTAMP + 25200) * 1000000) AS local_start
  FROM changes WHERE RAW_KIND = 120 AND nxt IS NOT NULL)
"""

SLEEP_PERIODS_SQL = _SLEEP_PERIODS_CTE + """
SELECT USER_ID, DEVICE_ID, CAST(local_start AS DATE) AS date,
       CAST(CASE WHEN local_start - date_trunc('day', local_start) > INTERVAL 18 HOUR
            THEN CAST(local_start AS DATE) + 1 ELSE CAST(local_start AS DATE) END AS DATE) AS reporting_date,
       "start", "end"
FROM periods
"""

DAILY_SLEEP_DURATION_SQL = _SLEEP_PERIODS_CTE + """,
p AS (SELECT USER_ID, CAST(CASE WHEN local_start - date_trunc('day', local_start) > INTERVAL 18 HOUR
            THEN CAST(local_start AS DATE) + 1 ELSE CAST(local_start AS DATE) END AS DATE) AS reporting_date,
             "start", "end" FROM periods)
SELECT USER_ID, reporting_date, min("start") AS sleep_start, max("end") AS wake_time,
       CAST(sum((epoch_us("end") - epoch_us("start")) // 60000000) AS BIGINT) AS total_sleep_minutes
FROM p GROUP BY USER_ID, reporting_date
"""

DAILY_SLEEP_SCHEDULE_SQL = _SLEEP_PERIODS_CTE + """,
p AS (SELECT USER_ID, DEVICE_ID, local_start, "end" + INTERVAL 7 HOUR AS local_end,
             CAST(CASE WHEN local_start - date_trunc('day', local_start) > INTERVAL 18 HOUR
                  THEN CAST(local_start AS DATE) + 1 ELSE CAST(local_start AS DATE) END AS DATE) AS rd FROM periods)
SELECT USER_ID, DEVICE_ID, strftime(rd, '%Y-%m-%d') AS reporting_date,
       TIMESTAMP '1900-01-01' + (local_start - date_trunc('day', local_start))
         - CASE WHEN local_start - date_trunc('day', local_start) > INTERVAL 15 HOUR THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS "start",
       TIMESTAMP '1900-01-01' + (local_end - date_trunc('day', local_end))
         - CASE WHEN local_end - date_trunc('day', local_end) > INTERVAL 15 HOUR THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS "end",
       isodow(rd) >= 6 AS is_weekend
FROM p
"""

_BLOB_BYTES = """
WITH b AS (
  SELECT USER_ID, DEVICE_ID, TIMESTAMP, DATA, hex(DATA) AS hx, octet_length(DATA) AS len,
         row_number() OVER (PARTITION BY DEVICE_ID ORDER BY TIMESTAMP, DATA) - 1 AS idx
  FROM sleep_session_blobs),
f AS (
  SELECT *,
    CASE WHEN len >= 8 THEN CAST(('0x' || substr(hx, 15, 2) || substr(hx, 13, 2) || substr(hx, 11, 2) || substr(hx, 9, 2)) AS BIGINT) END AS midnight,
    CASE WHEN len >= 12 THEN CAST(('0x' || substr(hx, 23, 2) || substr(hx, 21, 2)) AS BIGINT) END AS s_min,
    CASE WHEN len >= 14 THEN CAST(('0x' || substr(hx, 27, 2) || substr(hx, 25, 2)) AS BIGINT) END AS e_min,
    CASE WHEN len >= 23 THEN CAST(('0x' || substr(hx, 45, 2)) AS BIGINT) END AS score,
    CASE WHEN len >= 85 THEN CAST(('0x' || substr(hx, 169, 2)) AS BIGINT) END AS stage_count
  FROM b)
"""

SLEEP_SESSIONS_SQL = _BLOB_BYTES + """
SELECT USER_ID, DEVICE_ID, idx AS "index", make_timestamp(TIMESTAMP * 1000) AS rec, s_min AS "start", e_min AS "end",
       stage_count, score, make_timestamp((midnight - 86400 + 60 * s_min) * 1000000) AS sstart,
       make_timestamp((midnight - 86400 + 60 * e_min) * 1000000) AS send, e_min - s_min AS length_minutes
FROM f WHERE s_min <> 0 AND stage_count <> 0 AND midnight IS NOT NULL AND e_min IS NOT NULL AND score IS NOT NULL
"""

SLEEP_STAGE_TOTALS_SQL = _BLOB_BYTES + """,
n AS (SELECT *, CAST(greatest(0, least(coalesce(stage_count, 0), floor((len - 86) / 5))) AS INTEGER) AS k FROM f)
SELECT USER_ID, DEVICE_ID, make_timestamp(TIMESTAMP * 1000) AS rec, k AS stage_rows,
       CAST(coalesce(list_sum([
         CAST(('0x' || substr(hx, 2 * (88 + 5 * i) + 3, 2) || substr(hx, 2 * (88 + 5 * i) + 1, 2)) AS BIGINT)
         - CAST(('0x' || substr(hx, 2 * (86 + 5 * i) + 3, 2) || substr(hx, 2 * (86 + 5 * i) + 1, 2)) AS BIGINT)
         FOR i IN range(k)]), 0) AS BIGINT) AS total_minutes
FROM n
"""

SLEEP_SCORE_STATS_SQL = _BLOB_BYTES + """,
s AS (SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000) AS DATE) AS date, score FROM f
      WHERE s_min <> 0 AND stage_count <> 0 AND midnight IS NOT NULL AND e_min IS NOT NULL AND score IS NOT NULL),
d AS (SELECT USER_ID, date, round_even(avg(score), 1) AS mean_score, max(score) AS max_score, count(*) AS session_count
      FROM s GROUP BY 1, 2)
SELECT USER_ID, date, mean_score, max_score, session_count, isodow(date) >= 6 AS is_weekend,
       CASE WHEN count(*) OVER w = 7 THEN round_even(avg(mean_score) OVER w, 1) END AS score_7d_ma
FROM d WINDOW w AS (PARTITION BY USER_ID ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

SLEEP_STAGES_SQL = _BLOB_BYTES + """,
n AS (SELECT *, CAST(greatest(0, least(coalesce(stage_count, 0), floor((len - 86) / 5))) AS INTEGER) AS k FROM f),
s AS (SELECT USER_ID, DEVICE_ID, TIMESTAMP, hx, midnight, unnest(range(k)) AS i FROM n WHERE k > 0),
v AS (SELECT *,
        CAST(('0x' || substr(hx, 2 * (86 + 5 * i) + 3, 2) || substr(hx, 2 * (86 + 5 * i) + 1, 2)) AS BIGINT) AS s_min,
        CAST(('0x' || substr(hx, 2 * (88 + 5 * i) + 3, 2) || substr(hx, 2 * (88 + 5 * i) + 1, 2)) AS BIGINT) AS e_min,
        CAST(('0x' || substr(hx, 2 * (90 + 5 * i) + 1, 2)) AS BIGINT) AS kind
      FROM s)
SELECT USER_ID, DEVICE_ID, make_timestamp(TIMESTAMP * 1000) AS rec, CAST(i AS INTEGER) AS stage_no,
       make_timestamp((midnight - 86400 + 60 * s_min) * 1000000) AS stage_start, e_min - s_min AS duration_minutes, kind,
       CASE kind WHEN 4 THEN 'LIGHT' WHEN 5 THEN 'DEEP' WHEN 7 THEN 'AWAKE' WHEN 8 THEN 'REM' END AS kind_name
FROM v
"""

SLEEP_SESSION_OVERLAPS_SQL = "WITH sessions AS (" + SLEEP_SESSIONS_SQL + """),
intervals AS (
  SELECT DEVICE_ID, USER_ID, sstart, send, count(*) AS copies FROM sessions GROUP BY ALL),
swept AS (
  SELECT *, max(send) OVER (PARTITION BY DEVICE_ID ORDER BY sstart, send, USER_ID
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
  FROM intervals)
SELECT USER_ID, DEVICE_ID, sstart, send, copies, covered_until,
       CASE WHEN covered_until > sstart
            THEN CAST(floor((epoch_us(least(send, covered_until)) - epoch_us(sstart)) / 60000000) AS BIGINT)
            ELSE 0 END AS overlap_minutes
FROM swept WHERE copies > 1 OR coalesce(covered_until > sstart, false)
"""

SLEEP_SESSION_REJECTS_SQL = _BLOB_BYTES + """,
n AS (SELECT *, CAST(greatest(0, least(coalesce(stage_count, 0), floor((len - 86) / 5))) AS INTEGER) AS k FROM f),
r AS (
  SELECT *,
    [CASE WHEN len < 85 THEN 'short_header' END,
     CASE WHEN s_min = 0 THEN 'zero_start' END,
     CASE WHEN stage_count = 0 THEN 'no_stages' END,
     CASE WHEN stage_count > k THEN 'truncated_stages' END,
     CASE WHEN coalesce(list_bool_or([
       CAST(('0x' || substr(hx, 2 * (90 + 5 * i) + 1, 2)) AS BIGINT) NOT IN (4, 5, 7, 8) FOR i IN range(k)]), false)
          THEN 'unknown_stage_kind' END] AS reasons
  FROM n)
SELECT USER_ID, DEVICE_ID, idx AS "index", make_timestamp(TIMESTAMP * 1000) AS rec, CAST(len AS BIGINT) AS length_bytes,
       NOT (len < 85 OR coalesce(s_min = 0, false) OR coalesce(stage_count = 0, false)) AS kept,
       unnest(list_filter(reasons, lambda x: x IS NOT NULL)) AS reason
FROM r
"""

# Local (UTC+7) clock time of an instant on one overnight axis, in minutes:
# times of day after 15:00 belong to the evening before.
_FOLDED_MINUTES = """(CASE WHEN ((epoch_us({ts}) + 25200000000) % 86400000000 + 86400000000) % 86400000000 > 54000000000
      THEN ((epoch_us({ts}) + 25200000000) % 86400000000 + 86400000000) % 86400000000 - 86400000000
      ELSE ((epoch_us({ts}) + 25200000000) % 86400000000 + 86400000000) % 86400000000 END) / 60000000.0"""

SLEEP_CONSISTENCY_SQL = "WITH duration AS (" + DAILY_SLEEP_DURATION_SQL + "), stats AS (" + SLEEP_SCORE_STATS_SQL + f"""),
folded AS (
  SELECT USER_ID, reporting_date AS date, {_FOLDED_MINUTES.format(ts="sleep_start")} AS bed,
         {_FOLDED_MINUTES.format(ts="wake_time")} AS wake
  FROM duration),
sleep AS (
  SELECT USER_ID, date,
         CASE WHEN count(*) OVER w = 14 THEN stddev_samp(bed) OVER w END AS sleep_start_stddev_minutes,
         CASE WHEN count(*) OVER w = 14 THEN stddev_samp(wake) OVER w END AS wake_time_stddev_minutes
  FROM folded WINDOW w AS (PARTITION BY USER_ID ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
score AS (
  SELECT USER_ID, date, CASE WHEN count(*) OVER w = 14 THEN stddev_samp(mean_score) OVER w END AS score_stddev
  FROM stats WINDOW w AS (PARTITION BY USER_ID ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT coalesce(sleep.USER_ID, score.USER_ID) AS USER_ID, coalesce(sleep.date, score.date) AS date,
       sleep.sleep_start_stddev_minutes, sleep.wake_time_stddev_minutes, score.score_stddev
FROM sleep FULL OUTER JOIN score ON sleep.USER_ID = score.USER_ID AND sleep.date = score.date
"""


def _stage_sum(kinds: str | None) -> str:
    """DuckDB sum of stored stage minutes of a blob, optionally of some kinds."""
    start = "CAST(('0x' || substr(hx, 2 * (86 + 5 * i) + 3, 2) || substr(hx, 2 * (86 + 5 * i) + 1, 2)) AS BIGINT)"
    end = "CAST(('0x' || substr(hx, 2 * (88 + 5 * i) + 3, 2) || substr(hx, 2 * (88 + 5 * i) + 1, 2)) AS BIGINT)"
    kind = "CAST(('0x' || substr(hx, 2 * (90 + 5 * i) + 1, 2)) AS BIGINT)"
    term = f"{end} - {start}" if kinds is None else f"CASE WHEN {kind} IN ({kinds}) THEN {end} - {start} ELSE 0 END"
    return f"CAST(coalesce(list_sum([{term} FOR i IN range(k)]), 0) AS BIGINT)"


SLEEP_SESSION_STAGE_REPORT_SQL = _BLOB_BYTES + f""",
n AS (SELECT *, CAST(greatest(0, least(coalesce(stage_count, 0), floor((len - 86) / 5))) AS INTEGER) AS k FROM f)
SELECT USER_ID, DEVICE_ID, idx AS "index", make_timestamp((midnight - 86400 + 60 * s_min) * 1000000) AS sstart,
       e_min - s_min AS length_minutes, score,
       {_stage_sum(None)} AS stage_minutes, {_stage_sum("4")} AS light_minutes, {_stage_sum("5")} AS deep_minutes,
       {_stage_sum("8")} AS rem_minutes, {_stage_sum("7")} AS awake_minutes
FROM n WHERE s_min <> 0 AND stage_count <> 0 AND midnight IS NOT NULL AND e_min IS NOT NULL AND score IS NOT NULL
"""

SLEEP_NIGHT_COVERAGE_SQL = "WITH periods AS (" + SLEEP_PERIODS_SQL + "), sessions AS (" + SLEEP_SESSIONS_SQL + """),
spans AS (
  SELECT USER_ID, reporting_date AS night, "start" AS s, "end" AS e, 'p' AS src FROM periods WHERE "end" > "start"
  UNION ALL
  SELECT USER_ID,
         CAST(CASE WHEN (sstart + INTERVAL 7 HOUR) - date_trunc('day', sstart + INTERVAL 7 HOUR) > INTERVAL 18 HOUR
              THEN CAST(sstart + INTERVAL 7 HOUR AS DATE) + 1 ELSE CAST(sstart + INTERVAL 7 HOUR AS DATE) END AS DATE),
         sstart, send, 's' FROM sessions WHERE send > sstart),
events AS (
  SELECT USER_ID, night, s AS t, CASE WHEN src = 'p' THEN 1 ELSE 0 END AS dp, CASE WHEN src = 's' THEN 1 ELSE 0 END AS ds FROM spans
  UNION ALL
  SELECT USER_ID, night, e, CASE WHEN src = 'p' THEN -1 ELSE 0 END, CASE WHEN src = 's' THEN -1 ELSE 0 END FROM spans),
per_instant AS (SELECT USER_ID, night, t, sum(dp) AS dp, sum(ds) AS ds FROM events GROUP BY ALL),
swept AS (
  SELECT USER_ID, night,
         sum(dp) OVER (PARTITION BY USER_ID, night ORDER BY t ROWS UNBOUNDED PRECEDING) AS p,
         sum(ds) OVER (PARTITION BY USER_ID, night ORDER BY t ROWS UNBOUNDED PRECEDING) AS s,
         epoch_us(lead(t) OVER (PARTITION BY USER_ID, night ORDER BY t)) - epoch_us(t) AS us
  FROM per_instant)
SELECT USER_ID, night,
       coalesce(sum(us) FILTER (WHERE p > 0), 0) / 60000000.0 AS period_minutes,
       coalesce(sum(us) FILTER (WHERE s > 0), 0) / 60000000.0 AS session_minutes,
       coalesce(sum(us) FILTER (WHERE p > 0 AND s > 0), 0) / 60000000.0 AS both_minutes
FROM swept GROUP BY USER_ID, night
"""

NIGHTLY_RESTING_HEART_RATE_SQL = "WITH periods AS (" + SLEEP_PERIODS_SQL + """),
minutes AS (
  SELECT USER_ID, DEVICE_ID, date_trunc('minute', make_timestamp(TIMESTAMP * 1000000)) AS minute,
         avg(HEART_RATE) AS hr
  FROM activity_samples WHERE HEART_RATE IS NOT NULL AND HEART_RATE <> 255 GROUP BY ALL),
in_sleep AS (
  SELECT m.USER_ID, m.DEVICE_ID, p.reporting_date AS night, m.minute, m.hr
  FROM minutes m JOIN periods p
    ON m.USER_ID = p.USER_ID AND m.DEVICE_ID = p.DEVICE_ID AND p."start" <= m.minute AND m.minute < p."end"),
rolled AS (
  SELECT USER_ID, night,
         CASE WHEN count(hr) OVER w = 10 THEN avg(hr) OVER w END AS mean_hr
  FROM in_sleep
  WINDOW w AS (PARTITION BY USER_ID, DEVICE_ID, night ORDER BY minute
               RANGE BETWEEN INTERVAL 9 MINUTE PRECEDING AND CURRENT ROW))
SELECT USER_ID, night, count(*) AS minutes_with_heart_rate, min(mean_hr) AS resting_heart_rate
FROM rolled GROUP BY USER_ID, night
"""

WEEKDAY_SLEEP_PATTERN_SQL = "WITH nights AS (" + DAILY_SLEEP_DURATION_SQL + """),
clock AS (
  SELECT USER_ID, CAST(isodow(reporting_date) AS INTEGER) AS weekday, total_sleep_minutes,
         epoch_us(sleep_start + INTERVAL 7 HOUR) % 86400000000 / 60000000 AS bed, epoch_us(wake_time + INTERVAL 7 HOUR) % 86400000000 / 60000000 AS wake
  FROM nights)
SELECT USER_ID, weekday, count(*) AS nights, avg(CASE WHEN bed > 900 THEN bed - 1440 ELSE bed END) AS mean_bedtime_minutes,
       avg(CASE WHEN wake > 900 THEN wake - 1440 ELSE wake END) AS mean_wake_minutes, avg(total_sleep_minutes) AS mean_sleep_minutes
FROM clock GROUP BY USER_ID, weekday
"""

DAILY_WEAR_COVERAGE_SQL = """
WITH samples AS (
  SELECT USER_ID, make_timestamp(TIMESTAMP * 1000000) AS instant, 'worn' AS kind FROM activity_samples
  UNION ALL SELECT USER_ID, make_timestamp(TIMESTAMP * 1000000), 'heart_rate' FROM activity_samples WHERE HEART_RATE <> 255
  UNION ALL SELECT USER_ID, make_timestamp(TIMESTAMP * 1000), CASE WHEN VALUE IS NOT NULL THEN 'hrv' END FROM hrv_samples
  UNION ALL SELECT USER_ID, make_timestamp(TIMESTAMP * 1000), CASE WHEN STRESS IS NOT NULL THEN 'stress' END FROM stress_samples
  UNION ALL SELECT USER_ID, make_timestamp(TIMESTAMP * 1000), CASE WHEN SPO2 IS NOT NULL THEN 'spo2' END FROM spo2_samples
  UNION ALL SELECT USER_ID, make_timestamp(TIMESTAMP * 1000), CASE WHEN TEMPERATURE IS NOT NULL THEN 'temperature' END FROM temperature_samples
  UNION ALL SELECT USER_ID, make_timestamp(TIMESTAMP * 1000), CASE WHEN RATE IS NOT NULL THEN 'respiration' END FROM respiration_samples),
minutes AS (
  SELECT DISTINCT USER_ID, CAST(instant AS DATE) AS date, kind, date_diff('minute', date_trunc('day', instant), date_trunc('minute', instant)) AS minute
  FROM samples WHERE instant >= TIMESTAMP '2026-01-01'),
edges AS (
  SELECT USER_ID, date, minute FROM minutes WHERE kind = 'worn'
  UNION ALL SELECT DISTINCT USER_ID, date, unnest([-1, 1440]) FROM minutes),
gaps AS (
  SELECT USER_ID, date, max(gap) AS longest_gap_minutes
  FROM (SELECT USER_ID, date, minute - lag(minute) OVER (PARTITION BY USER_ID, date ORDER BY minute) - 1 AS gap FROM edges) GROUP BY ALL),
days AS (
  SELECT USER_ID, date, count(*) FILTER (WHERE kind = 'worn') AS worn_minutes, count(*) FILTER (WHERE kind = 'heart_rate') AS heart_rate_minutes,
         count(*) FILTER (WHERE kind = 'hrv') AS hrv_minutes, count(*) FILTER (WHERE kind = 'stress') AS stress_minutes,
         count(*) FILTER (WHERE kind = 'spo2') AS spo2_minutes, count(*) FILTER (WHERE kind = 'temperature') AS temperature_minutes,
         count(*) FILTER (WHERE kind = 'respiration') AS respiration_minutes
  FROM minutes GROUP BY ALL)
SELECT days.*, longest_gap_minutes, coalesce(date - lag(date) OVER (PARTITION BY USER_ID ORDER BY date) - 1, 0) AS missing_days
FROM days JOIN gaps USING (USER_ID, date)
"""
