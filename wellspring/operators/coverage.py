"""How much of each day a wearable was worn and each metric measured."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions.time import MICROS_PER_MINUTE
from wellspring.operators.quality import TIMESTAMP_FLOOR
from wellspring.operators.vitals import HR_SENTINEL

MINUTES_PER_DAY = 1440


def daily_wear_coverage(activity: DataFrame, metrics: Mapping[str, tuple[DataFrame, str]], since: dt.datetime = TIMESTAMP_FLOOR) -> DataFrame:
    """One row for each user and UTC date with any sample from ``since`` on.

    ``metrics`` names further tables and their value columns; each gives a
    column ``<name>_minutes``. Minutes are counted once, whatever the number of
    samples and devices. ``longest_gap_minutes`` is the longest run of minutes
    of the day without activity samples, ``missing_days`` the number of dates
    without a row since the user's previous one.
    """
    heart_rate = F.col("HEART_RATE")
    present = {"worn": (activity, F.lit(True)), "heart_rate": (activity, heart_rate.isNotNull() & (heart_rate != HR_SENTINEL))}
    present |= {name: (df, F.col(column).isNotNull()) for name, (df, column) in metrics.items()}
    sources = [(activity, ["worn", "heart_rate"]), *((df, [name]) for name, (df, _) in metrics.items())]
    minute = F.floor(F.unix_micros("TIMESTAMP") / F.lit(MICROS_PER_MINUTE))
    samples = reduce(DataFrame.unionByName, [
        df.where(F.col("TIMESTAMP") >= F.lit(since)).select(
            "USER_ID", minute.alias("minute"), *((F.coalesce(present[n][1], F.lit(False)) if n in names else F.lit(False)).alias(n) for n in present))
        for df, names in sources])
    minutes = samples.groupBy("USER_ID", "minute").agg(*(F.bool_or(n).alias(n) for n in present))
    of_day = F.pmod("minute", F.lit(MINUTES_PER_DAY)).cast("int")
    days = minutes.groupBy("USER_ID", F.date_from_unix_date(F.floor(F.col("minute") / MINUTES_PER_DAY).cast("int")).alias("date")).agg(
        *(F.count_if(n).alias(f"{n}_minutes") for n in present), F.array_sort(F.collect_list(F.when(F.col("worn"), of_day))).alias("_worn"))
    # A day holds at most 1440 worn minutes, so its gaps are found within the row.
    gaps = F.transform(F.array_append("_worn", F.lit(MINUTES_PER_DAY)), lambda m, i: m - F.coalesce(F.get("_worn", i - 1), F.lit(-1)) - 1)
    before = F.lag("date").over(Window.partitionBy("USER_ID").orderBy("date"))
    return days.select(
        "USER_ID", "date", *(f"{n}_minutes" for n in present), F.array_max(gaps).cast("bigint").alias("longest_gap_minutes"),
        F.coalesce(F.date_diff("date", before) - 1, F.lit(0)).cast("bigint").alias("missing_days"))
