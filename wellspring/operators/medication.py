"""Medication adherence: the daily log, the daily medication state, heart
rate by medication state and the prescription checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions.time import is_weekend

# Medication state of a day with nothing taken.
NO_MEDICATION = "sober"


def _as_of(as_of: dt.date | str):
    return F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")


def medicine_log(prescriptions: DataFrame, skips: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per prescription and day from start to ``min(end, as_of)``.

    Open or future ends stop at ``as_of``; a start after the end gives no rows.
    A skip cancels every medicine of its user that day; ``effective_dosage``
    is the dose when taken, else 0.
    """
    today = _as_of(as_of)
    last = F.least(F.coalesce(F.col("end_date"), today), today)
    days = prescriptions.filter(F.col("start_date").isNotNull() & (F.col("start_date") <= last)).select(
        "user_id",
        F.explode(F.sequence(F.col("start_date"), last)).alias("date"),
        "medicine",
        "dosage_mg",
    )
    skipped = skips.filter(F.col("date").isNotNull()).select("user_id", "date").distinct().withColumn(
        "_skipped", F.lit(True)
    )
    taken = F.col("_skipped").isNull()
    return days.join(skipped, ["user_id", "date"], "left").select(
        "user_id", "date", "medicine", "dosage_mg",
        taken.alias("taken"),
        F.when(taken, F.col("dosage_mg")).otherwise(F.lit(0.0)).alias("effective_dosage"),
    )


def medication_state_by_date(log: DataFrame, separator: str = " + ") -> DataFrame:
    """Per user and day with something taken: the taken medicine names sorted
    by code point and joined; overlapping prescriptions repeat a name.

    Names are counted per day first, so a day's group holds one entry per
    distinct medicine however often a prescription line is repeated."""
    counted = log.filter(F.col("taken")).groupBy("user_id", "date", "medicine").agg(F.count(F.lit(1)).alias("_n"))
    names = F.sort_array(F.collect_list(F.struct("medicine", "_n")))
    return counted.groupBy("user_id", "date").agg(
        F.array_join(F.flatten(F.transform(names, lambda m: F.array_repeat(m["medicine"], m["_n"].cast("int")))), separator)
        .alias("medication_state")
    )


def heart_rate_by_medication(distribution: DataFrame, state: DataFrame) -> DataFrame:
    """Heart-rate histogram per user, medication state and weekend flag, with
    each bin's share of its (user, state, weekend) group."""
    st = state.select(F.col("user_id").alias("USER_ID"), "date", "medication_state")
    joined = distribution.join(st, ["USER_ID", "date"], "left").select(
        "USER_ID", "heart_rate", "sample_count",
        F.coalesce(F.col("medication_state"), F.lit(NO_MEDICATION)).alias("medication_state"),
        is_weekend("date").alias("is_weekend"),
    )
    grouped = joined.groupBy("USER_ID", "heart_rate", "medication_state", "is_weekend").agg(
        F.sum("sample_count").cast("long").alias("sample_count")
    )
    group = Window.partitionBy("USER_ID", "medication_state", "is_weekend")
    return grouped.withColumn("proportion", F.col("sample_count") / F.sum("sample_count").over(group))


def orphaned_skips(prescriptions: DataFrame, skips: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Distinct skip dates covered by none of the user's prescriptions.

    Coverage is a sweep rather than a range join: each prescription adds +1
    on its start and -1 on the day after its end (open ends never close), and
    a skip is covered when the running total at its date is positive. Each
    user's events are sorted once; no skip is compared with every
    prescription. Ends are not capped at any date.
    """
    keys = list(keys)
    valid = prescriptions.filter(
        F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("start_date") <= F.col("end_date")))
    )
    opens = valid.select(*keys, F.col("start_date").alias("date"), F.lit(1).alias("_delta"), F.lit(0).alias("_order"))
    closes = valid.filter(F.col("end_date").isNotNull()).select(
        *keys, F.date_add("end_date", 1).alias("date"), F.lit(-1).alias("_delta"), F.lit(0).alias("_order")
    )
    wanted = skips.filter(F.col("date").isNotNull()).select(*keys, "date").distinct().select(
        *keys, "date", F.lit(0).alias("_delta"), F.lit(1).alias("_order")
    )
    # One event row per user, date and kind: repeated prescriptions add up
    # before the sweep, so each user's window spans at most two rows per day.
    events = opens.unionByName(closes).unionByName(wanted).groupBy(*keys, "date", "_order").agg(
        F.sum("_delta").alias("_delta")
    )
    w = Window.partitionBy(*keys).orderBy("date", "_order").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("_open", F.sum("_delta").over(w))
    return swept.filter((F.col("_order") == 1) & (F.col("_open") <= 0)).select(*keys, "date")


def future_skips(skips: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Distinct skip dates later than ``as_of``."""
    return skips.filter(F.col("date") > _as_of(as_of)).select("user_id", "date").distinct()


def dosage_summary(prescriptions: DataFrame) -> DataFrame:
    """One row: prescriptions, smallest dosage and whether every dosage is
    strictly positive (an empty or all-null table fails)."""
    return prescriptions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("dosage_mg").alias("min_dosage"),
    ).select("rows", "min_dosage", F.coalesce(F.col("min_dosage") > 0, F.lit(False)).alias("passed"))


def local_today(tz: str = "Asia/Bangkok") -> dt.date:
    """Today's date on the local wall clock of ``tz``."""
    from zoneinfo import ZoneInfo

    return dt.datetime.now(ZoneInfo(tz)).date()


def weekly_adherence(log: DataFrame) -> DataFrame:
    """Per user, medicine and ISO week (``week_start`` is its Monday): days
    prescribed, days taken, their ratio and the milligrams taken.

    A day on which overlapping prescriptions of one medicine run counts once;
    their doses add up.
    """
    week_start = F.date_sub(F.col("date"), F.weekday("date"))
    return log.groupBy("user_id", "medicine", week_start.alias("week_start")).agg(
        F.count_distinct("date").alias("days_prescribed"),
        F.count_distinct(F.when(F.col("taken"), F.col("date"))).alias("days_taken"),
        F.sum("effective_dosage").alias("dose_taken_mg"),
    ).withColumn("adherence", F.col("days_taken") / F.col("days_prescribed"))
