"""Vitals: per-minute and daily resampling, steps, heart-rate histograms and
quantiles, the per-minute metric table and the daily health snapshot.

Inputs are bronze sample tables (``TIMESTAMP`` already a UTC instant). Days
are UTC days.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions.time import day_of, is_weekend, iso_weekday, truncate_day, truncate_minute

# HEART_RATE value meaning "no reading".
HR_SENTINEL = 255

# Width of a heart-rate histogram bin, in bpm.
HR_BIN_WIDTH = 5

# Metric name -> (bronze table, value column) for resampling.
METRICS = {
    "temperature": ("temperature_samples", "TEMPERATURE"),
    "hrv": ("hrv_samples", "VALUE"),
    "stress": ("stress_samples", "STRESS"),
    "spo2": ("spo2_samples", "SPO2"),
    "respiratory_rate": ("respiration_samples", "RATE"),
}

# Output column of the per-minute table -> metric name.
MINUTE_COLUMNS = {
    "TEMPERATURE": "temperature",
    "HRV": "hrv",
    "STRESS": "stress",
    "SPO2": "spo2",
    "RESPIRATORY_RATE": "respiratory_rate",
}


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def resample_mean(
    tables: dict[str, DataFrame], unit: str = "minute", keys: Sequence[str] = ("USER_ID", "DEVICE_ID")
) -> DataFrame:
    """Mean and row count of each metric per key and UTC minute (or day).

    ``tables`` maps a metric name of :data:`METRICS` to its bronze table. The
    tables are unioned first, so every metric shares one aggregation and one
    shuffle. Empty buckets are not produced.
    """
    bucket = {"minute": truncate_minute, "day": truncate_day}[unit]
    keys = list(keys)
    parts = [
        df.select(
            F.lit(metric).alias("metric"), *keys, bucket("TIMESTAMP").alias("bucket"),
            F.col(METRICS[metric][1]).cast("double").alias("value"),
        )
        for metric, df in tables.items()
    ]
    return _union_all(parts).groupBy("metric", *keys, "bucket").agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("samples")
    )


def steps_per_day(activity: DataFrame, keys: Sequence[str] = ("USER_ID",)) -> DataFrame:
    """Step total per key and UTC day (0 when every value is null)."""
    keys = list(keys)
    return (
        activity.groupBy(*keys, day_of("TIMESTAMP").alias("date"))
        .agg(F.coalesce(F.sum("STEPS"), F.lit(0)).cast("long").alias("STEPS"))
        .select(*keys, "date", "STEPS", iso_weekday("date").alias("weekday"), is_weekend("date").alias("is_weekend"))
    )


def daily_heart_rate_distribution(
    activity: DataFrame, keys: Sequence[str] = ("USER_ID",), bin_width: int = HR_BIN_WIDTH
) -> DataFrame:
    """Samples per key, UTC day and heart-rate bin; null and sentinel readings
    are left out."""
    keys = list(keys)
    hr = F.col("HEART_RATE")
    return (
        activity.filter(hr.isNotNull() & (hr != HR_SENTINEL))
        .groupBy(*keys, day_of("TIMESTAMP").alias("date"), (F.floor(hr / bin_width) * bin_width).cast("long").alias("heart_rate"))
        .agg(F.count(F.lit(1)).alias("sample_count"))
    )


def nearest_rank_quantiles(
    values: DataFrame, group: Sequence[str], value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank quantiles per group: ``v[floor((n - 1) q + 0.5)]``.

    Values are first counted per distinct value, which Spark combines on the
    map side, so the window that follows runs over one row per distinct value
    rather than one per sample. The extremes come out of the same pass.
    """
    group = list(group)
    counts = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    ranked = counts.select(
        *group, value,
        F.sum("_n").over(ordered).alias("_cum"),
        F.sum("_n").over(whole).alias("_total"),
    )
    aggs = [F.min(value).alias("_min"), F.max(value).alias("_max")]
    for name, q in quantiles.items():
        index = F.floor((F.col("_total") - 1) * F.lit(q) + F.lit(0.5))
        aggs.append(F.min(F.when(F.col("_cum") > index, F.col(value))).cast("double").alias(name))
    return ranked.groupBy(*group).agg(*aggs)


HR_QUANTILES = {"heart_rate_median": 0.5, "heart_rate_p10": 0.1, "heart_rate_p90": 0.9}


def daily_heart_rate_quantiles(
    activity: DataFrame, keys: Sequence[str] = ("USER_ID",), drop_sentinel: bool = False
) -> DataFrame:
    """Per key and UTC day: min, max and exact nearest-rank median, p10 and p90
    of non-null heart rate. The 255 sentinel is kept unless ``drop_sentinel``."""
    keys = list(keys)
    hr = F.col("HEART_RATE")
    cond = hr.isNotNull() & (hr != HR_SENTINEL) if drop_sentinel else hr.isNotNull()
    values = activity.filter(cond).select(*keys, day_of("TIMESTAMP").alias("date"), "HEART_RATE")
    q = nearest_rank_quantiles(values, [*keys, "date"], "HEART_RATE", HR_QUANTILES)
    return q.select(
        *keys, "date",
        F.col("_min").alias("heart_rate_min"), F.col("_max").alias("heart_rate_max"),
        *HR_QUANTILES,
    )


def daily_heart_rate_quantiles_approx(
    activity: DataFrame, keys: Sequence[str] = ("USER_ID",), drop_sentinel: bool = False
) -> DataFrame:
    """As :func:`daily_heart_rate_quantiles`, for very long histories.

    Heart rates are whole numbers in a small range, so a day's readings shrink
    to one count per distinct value before anything is sorted. That is as
    small as a sketch and exact, for days of any size.
    """
    return daily_heart_rate_quantiles(activity, keys, drop_sentinel)


_ACTIVITY_MINUTE_COLUMNS = ["RAW_INTENSITY", "STEPS", "RAW_KIND", "HEART_RATE", "SLEEP", "DEEP_SLEEP", "REM_SLEEP"]


def minute_rows(activity: DataFrame, metrics: dict[str, DataFrame], battery: DataFrame) -> DataFrame:
    """Activity, metric and battery rows in one shape, keyed by ``MINUTE``
    and ``DEVICE_ID``: the input of :func:`enrich_minute_rows`."""
    metric_cols = list(MINUTE_COLUMNS)
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("long")

    def shaped(df: DataFrame, user: Column, is_activity: bool, values: dict[str, Column]) -> DataFrame:
        return df.select(
            truncate_minute("TIMESTAMP").alias("MINUTE"),
            F.col("DEVICE_ID"),
            user.alias("USER_ID"),
            *[(F.col(c) if is_activity else null_l).alias(c) for c in _ACTIVITY_MINUTE_COLUMNS],
            *[values.get(c, null_d).alias(c) for c in metric_cols],
            values.get("_battery", null_d).alias("_battery"),
            F.lit(is_activity).alias("_activity"),
        )

    parts = [shaped(activity, F.col("USER_ID"), True, {})]
    for out_col, df in metrics.items():
        value_col = METRICS[MINUTE_COLUMNS[out_col]][1]
        parts.append(shaped(df, F.col("USER_ID"), False, {out_col: F.col(value_col).cast("double")}))
    parts.append(shaped(battery, null_l, False, {"_battery": F.col("LEVEL").cast("double")}))
    return _union_all(parts)


def enrich_minute_rows(rows: DataFrame) -> DataFrame:
    """Activity rows of :func:`minute_rows` with their minute's means: the
    metrics per device and user, the battery level per device.

    The metric and battery readings are averaged per minute, device and user
    (combined map-side, so repeated readings cost nothing downstream), then
    folded into one row per minute and device holding the battery mean and
    a short array of per-user means. Each activity row finds its minute with
    one left join on ``(MINUTE, DEVICE_ID)`` and picks its user's entry; a
    minute with very many activity rows is a skewed join partition that
    adaptive execution splits, which a window over the minute could not.
    """
    metric_cols = list(MINUTE_COLUMNS)
    per_user = rows.where(~F.col("_activity")).groupBy("MINUTE", "DEVICE_ID", "USER_ID").agg(
        *[F.avg(c).alias(c) for c in metric_cols], F.avg("_battery").alias("_battery")
    )
    per_minute = per_user.groupBy("MINUTE", "DEVICE_ID").agg(
        F.collect_list(F.when(F.col("USER_ID").isNotNull(), F.struct("USER_ID", *metric_cols))).alias("_users"),
        F.max("_battery").alias("BATTERY_LEVEL"),
    )
    activity = rows.where(F.col("_activity"))
    # The user's entry is picked once per row, then its fields are read.
    mine = F.get(F.filter(F.col("_users"), lambda u: u["USER_ID"] == F.col("USER_ID")), 0)
    joined = activity.join(per_minute, ["MINUTE", "DEVICE_ID"], "left").select("*", mine.alias("_mine"))
    hr = F.col("HEART_RATE")
    return joined.select(
        "MINUTE", "DEVICE_ID", "USER_ID", "RAW_INTENSITY", "STEPS", "RAW_KIND",
        F.when(hr != HR_SENTINEL, hr).alias("HEART_RATE"),
        "SLEEP", "DEEP_SLEEP", "REM_SLEEP",
        *[F.col(f"_mine.{c}").alias(c) for c in metric_cols],
        "BATTERY_LEVEL",
    )


def per_minute_health_metrics(
    activity: DataFrame,
    metrics: dict[str, DataFrame],
    battery: DataFrame,
) -> DataFrame:
    """Every activity row with the same minute's metric means of its device.

    ``metrics`` maps an output column of :data:`MINUTE_COLUMNS` to its bronze
    table. Instead of one join per metric, the activity, metric and battery
    rows are taken in one shape; the readings are reduced to one row per
    minute and device, which each activity row joins once (see
    :func:`enrich_minute_rows`). Heart rate 255 becomes null; nothing is
    carried across minutes.
    """
    return enrich_minute_rows(minute_rows(activity, metrics, battery))


def daily_health_snapshot(
    activity: DataFrame,
    hrv: DataFrame,
    spo2: DataFrame,
    stress: DataFrame,
    temperature: DataFrame,
    keys: Sequence[str] = ("USER_ID",),
) -> DataFrame:
    """Per key and UTC day present in any input: daily means of HRV, SpO2,
    stress and temperature, and heart-rate extremes and quantiles.

    The five tables are unioned into one aggregation (no chain of full outer
    joins); the quantiles, aggregated on the same keys, are joined once.
    """
    keys = list(keys)
    cols = {"avg_hrv": (hrv, "VALUE"), "avg_spo2": (spo2, "SPO2"), "avg_stress": (stress, "STRESS"),
            "avg_temperature_c": (temperature, "TEMPERATURE")}
    null_d = F.lit(None).cast("double")
    parts = [activity.select(*keys, day_of("TIMESTAMP").alias("date"), *[null_d.alias(c) for c in cols])]
    for name, (df, value) in cols.items():
        parts.append(df.select(
            *keys, day_of("TIMESTAMP").alias("date"),
            *[(F.col(value).cast("double") if c == name else null_d).alias(c) for c in cols],
        ))
    means = _union_all(parts).groupBy(*keys, "date").agg(*[F.avg(c).alias(c) for c in cols])
    hr = daily_heart_rate_quantiles(activity, keys)
    return means.join(hr, [*keys, "date"], "left").select(
        *keys, "date", *cols, "heart_rate_min", "heart_rate_max", *HR_QUANTILES
    )


def steps_vs_stress(activity: DataFrame, stress: DataFrame, keys: Sequence[str] = ("USER_ID",)) -> DataFrame:
    """Days with both activity and stress rows: step total, mean stress and
    interpolated median stress."""
    keys = list(keys)
    steps = activity.groupBy(*keys, day_of("TIMESTAMP").alias("date")).agg(
        F.coalesce(F.sum("STEPS"), F.lit(0)).cast("long").alias("total_steps")
    )
    daily_stress = stress.groupBy(*keys, day_of("TIMESTAMP").alias("date")).agg(
        F.avg("STRESS").alias("avg_stress"), F.median("STRESS").cast("double").alias("median_stress")
    )
    return steps.join(daily_stress, [*keys, "date"], "inner").select(
        *keys, "date", "total_steps", "avg_stress", "median_stress",
        iso_weekday("date").alias("weekday"), is_weekend("date").alias("is_weekend"),
    )


def nightly_resting_heart_rate(
    activity: DataFrame, periods: DataFrame, window_minutes: int = 10, keys: Sequence[str] = ("USER_ID", "DEVICE_ID")
) -> DataFrame:
    """Per user and night: heart-rate minutes inside the night's sleep periods
    and the lowest mean over ``window_minutes`` consecutive such minutes.

    Heart rate (without null and sentinel readings) is averaged per device
    and minute. A minute lies in a period of its device when
    ``start <= minute < end``; periods are split into the UTC days they span
    and joined on device and day, so the range predicate only meets the few
    periods of that day. The trailing window covers the minutes
    ``[t - (window_minutes - 1), t]`` of one device and night and counts only
    when every one of them has a reading; ``resting_heart_rate`` is the
    smallest such mean over the user's devices (null without a full window).
    """
    keys = list(keys)
    user = keys[0]
    hr = F.col("HEART_RATE")
    minutes = activity.where(hr.isNotNull() & (hr != HR_SENTINEL)).groupBy(
        *keys, truncate_minute("TIMESTAMP").alias("minute")
    ).agg(F.avg("HEART_RATE").alias("_hr"))
    day_us = F.lit(86_400_000_000)
    spans = periods.where(F.col("end") > F.col("start")).select(
        *keys, F.col("reporting_date").alias("night"), "start", "end",
        F.explode(F.sequence(
            F.floor(F.unix_micros("start") / day_us), F.floor((F.unix_micros("end") - F.lit(1)) / day_us)
        )).alias("_day"),
    )
    in_sleep = minutes.withColumn("_day", F.floor(F.unix_micros("minute") / day_us)).join(
        spans, [*keys, "_day"]
    ).where((F.col("start") <= F.col("minute")) & (F.col("minute") < F.col("end")))
    trailing = (
        Window.partitionBy(*keys, "night").orderBy(F.unix_seconds("minute"))
        .rangeBetween(-60 * (window_minutes - 1), 0)
    )
    rolled = in_sleep.select(
        *keys, "night",
        F.when(F.count("_hr").over(trailing) == window_minutes, F.avg("_hr").over(trailing)).alias("_mean"),
    )
    return rolled.groupBy(user, "night").agg(
        F.count(F.lit(1)).alias("minutes_with_heart_rate"),
        F.min("_mean").alias("resting_heart_rate"),
    )
