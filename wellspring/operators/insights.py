"""Comparisons of people's days: against their own past, with and without a
medicine, and across metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_METRICS = ("avg_hrv", "avg_stress", "avg_temperature_c", "heart_rate_median")
BASELINE_ROWS = 14
EFFECT_METRICS = ("avg_hrv", "avg_stress", "heart_rate_median", "total_sleep_minutes")


def personal_baseline_alerts(
    snapshot: DataFrame, deviations: float = 2.0, rows: int = BASELINE_ROWS, metrics: Sequence[str] = BASELINE_METRICS
) -> DataFrame:
    """Days on which a metric departs from the user's own last ``rows`` days
    that have it, the day itself left out.

    There is one row for each day and metric with a full baseline;
    ``is_unusual`` says whether it differs by more than ``deviations`` standard
    deviations. If all values of the baseline are equal the deviation is exactly
    0, so any other value is unusual.
    """
    stacked = snapshot.select("USER_ID", "date", F.explode(F.array(*(
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics))).alias("m")).select("USER_ID", "date", "m.*")
    before = Window.partitionBy("USER_ID", "metric").orderBy("date").rowsBetween(-rows, -1)
    past = {"_n": F.count("value"), "_least": F.min("value"), "_most": F.max("value"), "_mean": F.avg("value"), "_deviation": F.stddev_samp("value")}
    found = stacked.where(F.col("value").isNotNull()).withColumns({name: total.over(before) for name, total in past.items()}).where(F.col("_n") == rows)
    steady = F.col("_least") == F.col("_most")
    return found.select(
        "USER_ID", "date", "metric", "value", F.when(steady, F.col("_least")).otherwise(F.col("_mean")).alias("baseline_mean"),
        F.when(steady, F.lit(0.0)).otherwise(F.col("_deviation")).alias("baseline_stddev"),
    ).withColumn("is_unusual", F.abs(F.col("value") - F.col("baseline_mean")) > F.lit(float(deviations)) * F.col("baseline_stddev"))


def medication_effect(log: DataFrame, snapshot: DataFrame, sleep: DataFrame, metrics: Sequence[str] = EFFECT_METRICS) -> DataFrame:
    """Each user's mean day with a medicine and without it.

    The days are those of ``snapshot``, with the sleep of the same date. A day
    counts as ``taken`` if the log has a taken dose of the medicine, else as
    ``not_taken``; a group without days has no row. Days without it are the
    user's totals less the days with it, so medicines never multiply days.
    """
    nights = sleep.select("USER_ID", F.col("reporting_date").alias("date"), "total_sleep_minutes")
    days = snapshot.join(nights, ["USER_ID", "date"], "left").select("USER_ID", "date", *(F.col(m).cast("double").alias(m) for m in metrics))
    sums = [F.count(F.lit(1)).alias("days"), *(F.sum(m).alias(f"{m}_sum") for m in metrics), *(F.count(m).alias(f"{m}_n") for m in metrics)]
    names = ["days", *(f"{m}_{part}" for part in ("sum", "n") for m in metrics)]
    log = log.withColumnRenamed("user_id", "USER_ID")
    taken = log.where("taken").select("USER_ID", "medicine", "date").distinct().join(days, ["USER_ID", "date"]).groupBy("USER_ID", "medicine").agg(*sums)
    both = log.select("USER_ID", "medicine").distinct().join(days.groupBy("USER_ID").agg(*sums), "USER_ID").join(
        taken.select("USER_ID", "medicine", *(F.col(n).alias(f"with_{n}") for n in names)), ["USER_ID", "medicine"], "left")
    with_it = {n: F.coalesce(f"with_{n}", F.lit(0)) for n in names}
    groups = F.array(
        F.struct(F.lit("taken").alias("day_group"), *(with_it[n].alias(n) for n in names)),
        F.struct(F.lit("not_taken").alias("day_group"), *((F.coalesce(n, F.lit(0)) - with_it[n]).alias(n) for n in names)))
    return both.select("USER_ID", "medicine", F.explode(groups).alias("g")).select("USER_ID", "medicine", "g.*").where("days > 0").select(
        "USER_ID", "medicine", "day_group", "days", *(F.try_divide(f"{m}_sum", f"{m}_n").alias(m) for m in metrics))


def sleep_score_drivers(sessions: DataFrame, days: DataFrame) -> DataFrame:
    """A least-squares line over all users: a night's mean sleep score by the
    previous day's steps, in thousands, and mean stress.

    ``sessions`` has ``USER_ID``, ``date`` and ``score``; ``days`` has
    ``USER_ID``, ``date``, ``total_steps`` and ``avg_stress``. One aggregation
    gives the means and centred products that the solution needs. With fewer
    than four observations, or if steps and stress leave no single best line,
    there are no rows.
    """
    scores = sessions.groupBy("USER_ID", "date").agg(F.avg("score").alias("y"))
    before = days.select("USER_ID", F.date_add("date", 1).alias("date"), (F.col("total_steps") / 1000).alias("a"), F.col("avg_stress").alias("b"))
    seen = scores.join(before.dropna(subset=["a", "b"]), ["USER_ID", "date"]).where(F.col("y").isNotNull())
    product = lambda p, q: (F.covar_pop(p, q) * F.count(F.lit(1))).alias(p + q)
    total = seen.agg(F.count(F.lit(1)).cast("bigint").alias("n"), *(F.avg(c).alias(c) for c in "aby"), *(product(p, q) for p, q in ("aa", "bb", "ab", "ay", "by", "yy")))
    c = F.col
    fitted = total.withColumn("det", c("aa") * c("bb") - c("ab") * c("ab")).where((c("n") >= 4) & (c("det") > 1e-12 * c("aa") * c("bb"))).withColumns({
        "on_a": (c("bb") * c("ay") - c("ab") * c("by")) / c("det"), "on_b": (c("aa") * c("by") - c("ab") * c("ay")) / c("det")})
    noise = F.greatest(F.lit(0.0), c("yy") - c("on_a") * c("ay") - c("on_b") * c("by")) / (c("n") - 3)
    at_zero = 1 / c("n") + (c("a") * c("a") * c("bb") - 2 * c("a") * c("b") * c("ab") + c("b") * c("b") * c("aa")) / c("det")
    term = lambda name, value, spread: F.struct(F.lit(name).alias("term"), value.alias("coefficient"), F.sqrt(noise * spread).alias("std_error"), c("n").alias("observations"))
    return fitted.select(F.inline(F.array(
        term("intercept", c("y") - c("on_a") * c("a") - c("on_b") * c("b"), at_zero),
        term("steps_thousands", c("on_a"), c("bb") / c("det")), term("avg_stress", c("on_b"), c("aa") / c("det")))))


def daily_life_record(
    snapshot: DataFrame, steps: DataFrame, sleep: DataFrame, scores: DataFrame, medication: DataFrame, visits: DataFrame
) -> DataFrame:
    """One row for each user and date found in any input: vitals, steps, sleep
    with its mean over the last seven nights, score, medicines and places.

    All inputs are stacked and grouped once instead of joined in a chain.
    ``visits`` has ``USER_ID``, ``date`` and ``point_of_interest``.
    """
    week = Window.partitionBy("USER_ID").orderBy("reporting_date").rowsBetween(-6, 0)
    nights = sleep.select(
        "USER_ID", F.col("reporting_date").alias("date"), "total_sleep_minutes",
        F.when(F.count("*").over(week) == 7, F.avg("total_sleep_minutes").over(week)).alias("sleep_7d_ma"))
    vitals = ["avg_hrv", "avg_spo2", "avg_stress", "avg_temperature_c", "heart_rate_median"]
    places = visits.groupBy("USER_ID", "date").agg(F.array_sort(F.collect_set("point_of_interest")).alias("places"))
    parts = [
        steps.select("USER_ID", "date", "STEPS"), snapshot.select("USER_ID", "date", *vitals), nights, scores.select("USER_ID", "date", "mean_score"),
        medication.select(F.col("user_id").alias("USER_ID"), "date", "medication_state"), places]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    columns = ["STEPS", *vitals, "total_sleep_minutes", "sleep_7d_ma", "mean_score", "medication_state", "places"]
    found = stacked.groupBy("USER_ID", "date").agg(*(F.max(c).alias(c) for c in columns))
    return found.withColumns({"medication_state": F.coalesce("medication_state", F.lit("sober")), "places": F.coalesce("places", F.array().cast("array<string>"))})


def metric_correlations(days: DataFrame, least_days: int = 3) -> DataFrame:
    """How strongly each user's daily metrics move together.

    ``days`` has one row for each ``USER_ID`` and ``date``; all other columns
    are metrics. With ``lag_days`` 0 both values are of one date, with 1 the
    second is of the day after. Absent and non-finite values don't count. A pair
    of metrics with fewer than ``least_days`` days, or of which one never
    changes, has no row.
    """
    names = sorted(c for c in days.columns if c not in ("USER_ID", "date"))
    finite = lambda c: F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double"))
    values = F.struct(*(finite(c).alias(c) for c in names))
    none = F.lit(None)
    # Each day stands once as itself and once as the day after the one before.
    sides = F.array(
        F.struct(F.col("date").alias("date"), values.alias("a"), none.alias("b")),
        F.struct(F.date_sub("date", 1).alias("date"), none.alias("a"), values.alias("b")))
    linked = days.select("USER_ID", F.inline(sides)).groupBy("USER_ID", "date").agg(F.first("a", True).alias("a"), F.first("b", True).alias("b"))
    pair = lambda p, q, lag: F.struct(
        F.lit(p).alias("metric_a"), F.lit(q).alias("metric_b"), F.lit(lag).alias("lag_days"), F.col(f"a.{p}").alias("x"), F.col(f"{'b' if lag else 'a'}.{q}").alias("y"))
    pairs = [pair(p, q, lag) for lag in (0, 1) for p in names for q in names if lag or p < q]
    seen = linked.select("USER_ID", F.inline(F.array(*pairs))).where("x IS NOT NULL AND y IS NOT NULL")
    changes = lambda c: (F.min(c) < F.max(c)).alias(f"{c}_changes")
    return seen.groupBy("USER_ID", "metric_a", "metric_b", "lag_days").agg(
        F.count(F.lit(1)).alias("days"), F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("correlation"), changes("x"), changes("y"),
    ).where((F.col("days") >= least_days) & F.col("x_changes") & F.col("y_changes")).drop("x_changes", "y_changes")
