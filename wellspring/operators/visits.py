"""Place visits: runs of consecutive pings inside one place."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.functions.time import day_of, whole_minutes_between
from wellspring.operators.series import day_bucket, with_neighbours, with_running_max_before
from wellspring.sources.scratch import written

# Longest gap, in minutes, between two inside pings of one visit.
GAP_MINUTES = 30


def poi_visit_spans(
    pings: DataFrame,
    gap_minutes: int = GAP_MINUTES,
    keys: Sequence[str] = ("user", "device"),
    places: str = "point_of_interest",
) -> DataFrame:
    """Visits per device and place from annotated pings.

    In each device's pings in time order, a ping inside a place starts a visit
    to it unless the previous ping was inside the same place and at most
    ``gap_minutes`` earlier; it ends the visit unless the next ping continues
    it by the same rule. ``end`` is the last inside ping, so a single ping is
    a zero-minute visit. Pings without a timestamp are left out, and exact
    repeats of (time, places) are collapsed first; they never start or end a
    visit.

    Only the device's previous and next ping are needed to mark starts and
    ends, and the start and end rows of one place alternate, so a visit's end
    is the next boundary row of its place. Both lookups are
    ``series.with_neighbours`` over UTC days, so neither a long device history
    nor a busy place is sorted in one task.
    """
    keys = list(keys)
    gap = F.lit(gap_minutes * 60_000_000)
    order = ["timestamp", places]
    distinct_pings = pings.where(F.col("timestamp").isNotNull()).select(
        *keys, "timestamp", F.array_sort(F.array_distinct(F.coalesce(places, F.array().cast("array<string>")))).alias(places)
    ).distinct()
    linked = with_neighbours(
        distinct_pings, keys, order, day_bucket("timestamp"), prev=order, next=order
    )
    micros = F.unix_micros("timestamp")

    def continues(other_time: str, other_places: str, later: bool) -> Column:
        step = F.unix_micros(other_time) - micros if later else micros - F.unix_micros(other_time)
        return F.coalesce(F.array_contains(other_places, F.col("place")) & (step <= gap), F.lit(False))

    per_place = linked.select(
        *keys, "timestamp", places, F.explode(F.col(places)).alias("place"),
        "prev_timestamp", f"prev_{places}", "next_timestamp", f"next_{places}",
    ).select(
        *keys, "timestamp", places, "place",
        (~continues("prev_timestamp", f"prev_{places}", later=False)).alias("_starts"),
        (~continues("next_timestamp", f"next_{places}", later=True)).alias("_ends"),
    )
    boundaries = per_place.where(F.col("_starts") | F.col("_ends"))
    paired = with_neighbours(
        boundaries, [*keys, "place"], order, day_bucket("timestamp"), next=["timestamp"]
    )
    return paired.where(F.col("_starts")).select(
        *keys,
        F.col("place").alias(places),
        F.col("timestamp").alias("start"),
        F.when(F.col("_ends"), F.col("timestamp")).otherwise(F.col("next_timestamp")).alias("end"),
    ).select(*keys, places, "start", "end", whole_minutes_between("start", "end").alias("duration_minutes"))


def visit_order_check(visits: DataFrame) -> DataFrame:
    """One row: visits, visits ending before they start, and the verdict."""
    return visits.agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("start") > F.col("end")).alias("violations"),
    ).select("visits", "violations", (F.col("violations") == 0).alias("passed"))


def ping_gap_report(
    pings: DataFrame, gap_minutes: int = GAP_MINUTES, keys: Sequence[str] = ("user", "device")
) -> DataFrame:
    """Per device and UTC day of its pings: how many pings, and the gaps that
    end on that day.

    A gap runs from the device's previous distinct ping time (possibly on an
    earlier day) to a ping of the day. ``longest_gap_minutes`` is the whole
    minutes of the longest one and ``longest_gap_start`` its earlier end
    (the earliest on a tie), both null on a device's first day of pings when
    that day has a single time. ``long_gaps`` counts gaps over
    ``gap_minutes``, the gaps that end a visit. Reading it beside the visits
    tells a long stay (many pings, short gaps) from missing data (a long gap).
    Pings without a timestamp are left out; repeated times count as pings but
    not as gaps.
    """
    keys = list(keys)
    times = pings.where(F.col("timestamp").isNotNull()).groupBy(*keys, "timestamp").agg(
        F.count(F.lit(1)).alias("_pings")
    )
    linked = with_neighbours(times, keys, ["timestamp"], day_bucket("timestamp"), prev=["timestamp"])
    gap_us = F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")
    longest = F.max_by(F.col("prev_timestamp"), F.struct(gap_us, -F.unix_micros("prev_timestamp")))
    return linked.groupBy(*keys, day_of("timestamp").alias("date")).agg(
        F.sum("_pings").alias("pings"),
        F.max(gap_us).alias("_longest_us"),
        longest.alias("longest_gap_start"),
        F.count_if(gap_us > F.lit(gap_minutes * 60_000_000)).alias("long_gaps"),
    ).select(
        *keys, "date", "pings",
        F.floor(F.col("_longest_us") / F.lit(60_000_000)).alias("longest_gap_minutes"),
        "longest_gap_start", "long_gaps",
    )


def daily_place_time(
    visits: DataFrame, keys: Sequence[str] = ("user", "device"), places: str = "point_of_interest"
) -> DataFrame:
    """Per device, UTC day and place: the visits that touch the day and the
    whole seconds spent inside it.

    Each visit is split at UTC midnights (one row per day it spans, so the
    expansion is bounded by the visit's length in days, not by any group);
    a day's share is ``[max(start, day), min(end, next day))`` and is
    truncated to whole seconds before summing. A single-ping visit counts on
    its day with zero seconds.
    """
    keys = list(keys)
    day_us = F.lit(86_400_000_000)
    first_day = F.floor(F.unix_micros("start") / day_us).cast("int")
    last_day = F.floor(F.unix_micros("end") / day_us).cast("int")
    per_day = visits.where(F.col("start").isNotNull() & F.col("end").isNotNull()).select(
        *keys, places, "start", "end", F.explode(F.sequence(first_day, last_day)).alias("_day")
    )
    day_start = F.col("_day").cast("long") * day_us
    inside_us = F.least(F.unix_micros("end"), day_start + day_us) - F.greatest(F.unix_micros("start"), day_start)
    return per_day.groupBy(*keys, F.date_from_unix_date("_day").alias("date"), places).agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum(F.floor(inside_us / F.lit(1_000_000))).cast("long").alias("seconds_inside"),
    )


def covered_stretches(visits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The disjoint stretches of time that the visits of the same ``keys``
    cover together, ``start`` and ``end`` included.

    A stretch begins where a visit starts after every earlier one has ended,
    and ends at the latest end before the next stretch. The running maximum is
    taken per day and carried over, so a long history is not sorted in one task.
    """
    keys = list(keys)
    once = visits.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    reached = with_running_max_before(once, keys, ["start"], day_bucket("start"), "end", "_reached")
    begins = reached.where(F.col("_reached").isNull() | (F.col("start") > F.col("_reached"))).select(*keys, "start", "_reached")
    linked = with_neighbours(begins, keys, ["start"], day_bucket("start"), next=["_reached"])
    latest = once.groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(F.max("end").alias("_latest"))
    same = reduce(and_, (linked[k].eqNullSafe(latest[f"_{k}"]) for k in keys))
    return linked.join(latest, same).select(*keys, "start", F.coalesce("next__reached", "_latest").alias("end"))


def place_to_place_trips(
    visits: DataFrame, device: Sequence[str] = ("user", "device"), owner: str = "user", places: str = "point_of_interest"
) -> DataFrame:
    """How often, and for how long, each user travels from one place to another.

    A trip joins the visits that end at the last instant before a time without
    any visit of the device with those that start at the first instant after
    it, unless both are to the same place. Trips of all devices of a user count
    together. Returns ``owner``, ``from_place``, ``to_place``, ``trips`` and
    ``median_minutes``.

    The visits are read several times, so they are stored first.
    """
    device = list(device)
    visits = written(visits.select(*dict.fromkeys([*device, owner, places, "start", "end"])), "visits")
    stretches = covered_stretches(visits, device)
    gaps = with_neighbours(stretches, device, ["start"], day_bucket("start"), next=["start"]).where(F.col("next_start").isNotNull())
    gaps = gaps.select(*device, F.col("end").alias("left"), F.col("next_start").alias("arrived"))
    leaving = visits.select(*device, F.col("end").alias("left"), F.col(places).alias("from_place"))
    arriving = visits.select(*device, F.col("start").alias("arrived"), F.col(places).alias("to_place"))
    trips = gaps.join(leaving, [*device, "left"]).join(arriving, [*device, "arrived"]).where("from_place != to_place")
    minutes = (F.unix_micros("arrived") - F.unix_micros("left")) / F.lit(60_000_000)
    return trips.groupBy(owner, "from_place", "to_place").agg(F.count(F.lit(1)).alias("trips"), F.median(minutes).alias("median_minutes"))


def vitals_by_place(visits: DataFrame, activity: DataFrame, stress: DataFrame, places: str = "point_of_interest") -> DataFrame:
    """Heart rate, steps and stress of each user at each place visited.

    ``visits`` has ``USER_ID``, the place, ``start`` and ``end``. A sample is at
    a place if its instant lies in a visit of its user to it, ends included, and
    counts once there, however many devices report the visit. Heart rates of
    255 are no readings.

    Visits to a place are merged into stretches and cut by hour, so samples meet
    them on user and hour alone, a key that adaptive execution can split. Samples
    are moved once, for that join. The visits are read several times, so they are
    stored first.
    """
    visits = written(visits.select("USER_ID", places, "start", "end"), "visits")
    heart = F.when(F.col("HEART_RATE") != 255, F.col("HEART_RATE"))
    none = F.lit(None).cast("bigint")
    samples = activity.select("USER_ID", "TIMESTAMP", heart.alias("heart"), F.col("STEPS").alias("steps"), none.alias("stress")).unionByName(
        stress.select("USER_ID", "TIMESTAMP", none.alias("heart"), none.alias("steps"), F.col("STRESS").alias("stress")))
    sums = {"steps": F.sum("steps")} | {f"{name}_{kind}": total(name) for name in ("heart", "stress") for kind, total in (("n", F.count), ("sum", F.sum))}
    hour = lambda at: F.floor(F.unix_micros(at) / F.lit(3_600_000_000))
    stretches = covered_stretches(visits, ["USER_ID", places]).withColumn("_hour", F.explode(F.sequence(hour("start"), hour("end"))))
    # Stretches stand on the right, the side whose rows of one hour a task holds.
    there = samples.withColumn("_hour", hour("TIMESTAMP")).join(stretches, ["USER_ID", "_hour"]).where(F.col("TIMESTAMP").between(F.col("start"), F.col("end")))
    added = there.groupBy("USER_ID", places).agg(*(total.alias(name) for name, total in sums.items()))
    return visits.groupBy("USER_ID", places).agg(F.count(F.lit(1)).alias("visits")).join(added, ["USER_ID", places], "left").select(
        "USER_ID", places, "visits", F.coalesce("heart_n", F.lit(0)).cast("bigint").alias("heart_rate_samples"),
        F.try_divide("heart_sum", "heart_n").alias("avg_heart_rate"), F.coalesce("steps", F.lit(0)).cast("bigint").alias("steps"),
        F.try_divide("stress_sum", "stress_n").alias("avg_stress"))
