"""Jobs that bring a person's wearable, medication and location data together."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.time import day_of
from wellspring.operators import insights
from wellspring.operators import new_places
from wellspring.operators import visits as visit_ops
from wellspring.plans import location, medicine, wearable
from wellspring.plans.medicine import DEFAULT_AS_OF


def user_number(user: str | Column = "user") -> Column:
    """The number in a folder name such as ``u12``; null for other names."""
    return F.regexp_extract(user, r"^u(\d+)$", 1).try_cast("bigint")


def _visits_by_number(spark: SparkSession, root: str) -> DataFrame:
    visits = location.poi_visit_spans(spark, root).withColumn("USER_ID", user_number())
    return visits.where(F.col("USER_ID").isNotNull())


def vitals_by_place(spark: SparkSession, root: str) -> DataFrame:
    """Visits, heart rate, steps and stress of each user at each point of interest."""
    return visit_ops.vitals_by_place(
        _visits_by_number(spark, root), wearable.bronze(spark, root, "activity_samples"), wearable.bronze(spark, root, "stress_samples"))


def place_to_place_trips(spark: SparkSession, root: str) -> DataFrame:
    """How often and how long each user travels between points of interest."""
    return visit_ops.place_to_place_trips(location.poi_visit_spans(spark, root))


def new_place_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Spots that users keep returning to and no point of interest covers."""
    return new_places.new_place_candidates(location.location_records_with_poi(spark, root))


def personal_baseline_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Days on which vitals depart from the user's own last 14 days."""
    return insights.personal_baseline_alerts(wearable.daily_health_snapshot(spark, root))


def medication_effect(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Vitals and sleep on days with and without each medicine."""
    return insights.medication_effect(
        medicine.medicine_log(spark, root, as_of), wearable.daily_health_snapshot(spark, root), wearable.daily_sleep_duration(spark, root))


def sleep_score_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How the previous day's steps and stress go with the night's sleep score."""
    sessions = wearable.sleep_sessions(spark, root).select("USER_ID", day_of("rec").alias("date"), "score")
    return insights.sleep_score_drivers(sessions, wearable.steps_vs_stress(spark, root))


def metric_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each pair of a user's daily metrics moves together, on one
    day and from one day to the next."""
    scores = wearable.sleep_sessions(spark, root).groupBy("USER_ID", day_of("rec").alias("date")).agg(F.avg("score").alias("sleep_score"))
    parts = [
        wearable.steps_per_day(spark, root).select("USER_ID", "date", "STEPS"), scores,
        wearable.daily_health_snapshot(spark, root).select("USER_ID", "date", "avg_hrv", "avg_spo2", "avg_stress", "avg_temperature_c", "heart_rate_median"),
        wearable.daily_sleep_duration(spark, root).select("USER_ID", F.col("reporting_date").alias("date"), "total_sleep_minutes")]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    metrics = [c for c in stacked.columns if c not in ("USER_ID", "date")]
    return insights.metric_correlations(stacked.groupBy("USER_ID", "date").agg(*(F.max(c).alias(c) for c in metrics)))


def daily_life_record(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Everything known about a user's day in one row."""
    return insights.daily_life_record(
        wearable.daily_health_snapshot(spark, root), wearable.steps_per_day(spark, root), wearable.daily_sleep_duration(spark, root),
        wearable.sleep_score_stats(spark, root), medicine.medication_state_by_date(spark, root, as_of),
        _visits_by_number(spark, root).withColumn("date", day_of("start")))


# Reference SQL (DuckDB), over the tables that the jobs start from.

PLACE_TO_PLACE_TRIPS_SQL = "WITH v AS (" + location.POI_VISIT_SPANS_SQL + """),
b AS (SELECT *, max("end") OVER (PARTITION BY "user", device ORDER BY epoch_us(start)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS "left" FROM v),
pairs AS (
  SELECT a."user", a.point_of_interest AS from_place, b.point_of_interest AS to_place,
         (epoch_us(b.start) - epoch_us(b."left")) / 60000000 AS minutes
  FROM v a JOIN b ON a."user" = b."user" AND a.device = b.device AND a."end" = b."left"
  WHERE b."left" < b.start AND a.point_of_interest <> b.point_of_interest)
SELECT "user", from_place, to_place, count(*) AS trips, median(minutes) AS median_minutes FROM pairs GROUP BY ALL
"""

VITALS_BY_PLACE_SQL = "WITH spans AS (" + location.POI_VISIT_SPANS_SQL + r"""),
v AS (SELECT TRY_CAST(regexp_extract("user", '^u(\d+)$', 1) AS BIGINT) AS USER_ID, * FROM spans),
places AS (SELECT USER_ID, point_of_interest, count(*) AS visits FROM v WHERE USER_ID IS NOT NULL GROUP BY ALL),
activity AS (SELECT *, row_number() OVER () AS sample, make_timestamp(TIMESTAMP * 1000000) AS at FROM activity_samples),
stress AS (SELECT *, row_number() OVER () AS sample, make_timestamp(TIMESTAMP * 1000) AS at FROM stress_samples),
heart AS (
  SELECT USER_ID, point_of_interest, count(HEART_RATE) FILTER (WHERE HEART_RATE <> 255) AS n,
         avg(HEART_RATE) FILTER (WHERE HEART_RATE <> 255) AS mean, sum(STEPS) AS steps
  FROM (SELECT DISTINCT a.USER_ID, v.point_of_interest, sample, HEART_RATE, STEPS
        FROM v JOIN activity a ON a.USER_ID = v.USER_ID AND a.at BETWEEN v.start AND v."end") GROUP BY ALL),
calm AS (
  SELECT USER_ID, point_of_interest, avg(STRESS) AS mean
  FROM (SELECT DISTINCT a.USER_ID, v.point_of_interest, sample, STRESS
        FROM v JOIN stress a ON a.USER_ID = v.USER_ID AND a.at BETWEEN v.start AND v."end") GROUP BY ALL)
SELECT USER_ID, point_of_interest, visits, coalesce(heart.n, 0) AS heart_rate_samples, heart.mean AS avg_heart_rate,
       coalesce(heart.steps, 0) AS steps, calm.mean AS avg_stress
FROM places LEFT JOIN heart USING (USER_ID, point_of_interest) LEFT JOIN calm USING (USER_ID, point_of_interest)
"""

PERSONAL_BASELINE_ALERTS_SQL = "WITH s AS (" + wearable.DAILY_HEALTH_SNAPSHOT_SQL + """),
m AS (
  SELECT USER_ID, date, unnest(['avg_hrv', 'avg_stress', 'avg_temperature_c', 'heart_rate_median']) AS metric,
         unnest([avg_hrv, avg_stress, avg_temperature_c, heart_rate_median]) AS value FROM s),
b AS (
  SELECT *, list(value) OVER (PARTITION BY USER_ID, metric ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS past
  FROM m WHERE value IS NOT NULL),
c AS (
  SELECT USER_ID, date, metric, value,
         CASE WHEN list_unique(past) = 1 THEN past[1] ELSE list_avg(past) END AS baseline_mean,
         CASE WHEN list_unique(past) = 1 THEN 0 ELSE list_stddev_samp(past) END AS baseline_stddev FROM b WHERE len(past) = 14)
SELECT *, abs(value - baseline_mean) > 2 * baseline_stddev AS is_unusual FROM c
"""

MEDICATION_EFFECT_SQL = "WITH log AS (" + medicine.MEDICINE_LOG_SQL + "), s AS (" + wearable.DAILY_HEALTH_SNAPSHOT_SQL + "), n AS (" + wearable.DAILY_SLEEP_DURATION_SQL + """),
days AS (
  SELECT m.USER_ID, m.medicine, s.avg_hrv, s.avg_stress, s.heart_rate_median, n.total_sleep_minutes,
         CASE WHEN EXISTS (SELECT 1 FROM log WHERE log.user_id = m.USER_ID AND log.medicine = m.medicine
                           AND log.date = s.date AND taken) THEN 'taken' ELSE 'not_taken' END AS day_group
  FROM (SELECT DISTINCT user_id AS USER_ID, medicine FROM log) m JOIN s ON s.USER_ID = m.USER_ID
  LEFT JOIN n ON n.USER_ID = s.USER_ID AND n.reporting_date = s.date)
SELECT USER_ID, medicine, day_group, count(*) AS days, avg(avg_hrv) AS avg_hrv, avg(avg_stress) AS avg_stress,
       avg(heart_rate_median) AS heart_rate_median, avg(total_sleep_minutes) AS total_sleep_minutes
FROM days GROUP BY USER_ID, medicine, day_group
"""

DAILY_LIFE_RECORD_SQL = (
    "WITH s AS (" + wearable.DAILY_HEALTH_SNAPSHOT_SQL + "), p AS (" + wearable.STEPS_PER_DAY_SQL + "), n AS (" + wearable.DAILY_SLEEP_DURATION_SQL
    + "), q AS (" + wearable.SLEEP_SCORE_STATS_SQL + "), m AS (" + medicine.MEDICATION_STATE_SQL + "), v AS (" + location.POI_VISIT_SPANS_SQL + r"""),
w AS (SELECT TRY_CAST(regexp_extract("user", '^u(\d+)$', 1) AS BIGINT) AS USER_ID, CAST(start AS DATE) AS date,
             list_sort(list(DISTINCT point_of_interest)) AS places FROM v GROUP BY ALL),
r AS (SELECT USER_ID, reporting_date AS date, total_sleep_minutes,
             CASE WHEN count(*) OVER k = 7 THEN avg(total_sleep_minutes) OVER k END AS sleep_7d_ma
      FROM n WINDOW k AS (PARTITION BY USER_ID ORDER BY reporting_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
d AS (SELECT USER_ID, date FROM s UNION SELECT USER_ID, date FROM p UNION SELECT USER_ID, date FROM r
      UNION SELECT USER_ID, date FROM q UNION SELECT user_id, date FROM m UNION SELECT USER_ID, date FROM w WHERE USER_ID IS NOT NULL)
SELECT d.USER_ID, d.date, STEPS, avg_hrv, avg_spo2, avg_stress, avg_temperature_c, heart_rate_median, total_sleep_minutes, sleep_7d_ma,
       mean_score, coalesce(medication_state, 'sober') AS medication_state, coalesce(places, CAST([] AS VARCHAR[])) AS places
FROM d LEFT JOIN s USING (USER_ID, date) LEFT JOIN p USING (USER_ID, date) LEFT JOIN r USING (USER_ID, date)
LEFT JOIN q USING (USER_ID, date) LEFT JOIN m ON m.user_id = d.USER_ID AND m.date = d.date LEFT JOIN w ON w.USER_ID = d.USER_ID AND w.date = d.date
""")

_DRIVERS_CTE = "WITH sessions AS (" + wearable.SLEEP_SESSIONS_SQL + "), days AS (" + wearable.STEPS_VS_STRESS_SQL + """),
o AS (SELECT y, total_steps / 1000 AS a, avg_stress AS b
      FROM (SELECT USER_ID, CAST(rec AS DATE) AS date, avg(score) AS y FROM sessions GROUP BY ALL) s
      JOIN days ON days.USER_ID = s.USER_ID AND days.date + 1 = s.date WHERE avg_stress IS NOT NULL)"""
#: The observations behind ``sleep_score_drivers``, for any other solver.
SLEEP_SCORE_OBSERVATIONS_SQL = _DRIVERS_CTE + " SELECT y, a, b FROM o"

METRIC_CORRELATIONS_SQL = (
    "WITH s AS (" + wearable.DAILY_HEALTH_SNAPSHOT_SQL + "), p AS (" + wearable.STEPS_PER_DAY_SQL + "), n AS (" + wearable.DAILY_SLEEP_DURATION_SQL
    + "), sessions AS (" + wearable.SLEEP_SESSIONS_SQL + """),
m AS (
  SELECT USER_ID, date, 'STEPS' AS metric, CAST(STEPS AS DOUBLE) AS value FROM p
  UNION ALL SELECT USER_ID, date, unnest(['avg_hrv', 'avg_spo2', 'avg_stress', 'avg_temperature_c', 'heart_rate_median']),
                   unnest([avg_hrv, avg_spo2, avg_stress, avg_temperature_c, heart_rate_median]) FROM s
  UNION ALL SELECT USER_ID, reporting_date, 'total_sleep_minutes', total_sleep_minutes FROM n
  UNION ALL SELECT USER_ID, CAST(rec AS DATE), 'sleep_score', avg(score) FROM sessions GROUP BY ALL),
v AS (SELECT * FROM m WHERE isfinite(value))
SELECT a.USER_ID, a.metric AS metric_a, b.metric AS metric_b, CAST(b.date - a.date AS INTEGER) AS lag_days, count(*) AS days, corr(a.value, b.value) AS correlation
FROM v a JOIN v b ON a.USER_ID = b.USER_ID AND (a.date = b.date AND a.metric < b.metric OR b.date = a.date + 1)
GROUP BY ALL HAVING count(*) >= 3 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
""")
