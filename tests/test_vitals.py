import datetime as dt
import math

import pytest

from wellspring.operators import vitals as V

T0 = dt.datetime(2026, 1, 5, 8, 0, 10)


def act(spark, rows):
    """rows: (timestamp, steps, heart rate)."""
    return spark.createDataFrame(
        [(t, 10, 1, 0, s, 1, hr, None, 0, 0, 0) for t, s, hr in rows],
        "TIMESTAMP timestamp, DEVICE_ID long, USER_ID long, RAW_INTENSITY long, STEPS long, RAW_KIND long, "
        "HEART_RATE long, UNKNOWN1 long, SLEEP long, DEEP_SLEEP long, REM_SLEEP long",
    )


def metric(spark, rows, col):
    return spark.createDataFrame([(t, 10, 1, v) for t, v in rows], f"TIMESTAMP timestamp, DEVICE_ID long, USER_ID long, {col} long")


def test_nearest_rank_keeps_upper_middle(spark):
    out = V.daily_heart_rate_quantiles(act(spark, [(T0, 1, 40), (T0, 1, 60)])).first()
    assert out.heart_rate_median == 60.0 and out.heart_rate_min == 40 and out.heart_rate_max == 60


def test_sentinel_kept_unless_dropped(spark):
    rows = [(T0, 1, 50), (T0, 1, 255), (T0, 1, 255)]
    assert V.daily_heart_rate_quantiles(act(spark, rows)).first().heart_rate_median == 255.0
    assert V.daily_heart_rate_quantiles(act(spark, rows), drop_sentinel=True).first().heart_rate_median == 50.0


def test_distribution_skips_sentinel_and_null_but_keeps_zero(spark):
    rows = [(T0, 1, 0), (T0, 1, 255), (T0, 1, None), (T0, 1, 62), (T0, 1, 64)]
    got = {(r.heart_rate, r.sample_count) for r in V.daily_heart_rate_distribution(act(spark, rows)).collect()}
    assert got == {(0, 1), (60, 2)}


def test_steps_all_null_day_is_zero(spark):
    out = V.steps_per_day(act(spark, [(T0, None, 60)])).first()
    assert out.STEPS == 0 and out.weekday == 1 and out.is_weekend is False


def test_steps_vs_stress_interpolated_median(spark):
    a = act(spark, [(T0, 100, 60), (T0, 200, 60)])
    s = metric(spark, [(T0, 20), (T0, 40)], "STRESS")
    r = V.steps_vs_stress(a, s).first()
    assert (r.total_steps, r.avg_stress, r.median_stress) == (300, 30.0, 30.0)


def test_per_minute_means_and_sentinel(spark):
    a = act(spark, [(T0, 1, 255), (T0 + dt.timedelta(seconds=20), 2, 70), (T0 + dt.timedelta(minutes=1), 3, 70)])
    hrv = metric(spark, [(T0, 30), (T0 + dt.timedelta(seconds=5), 50)], "VALUE")
    battery = spark.createDataFrame(
        [(T0, 10, 80, 0), (T0, 10, 60, 1)], "TIMESTAMP timestamp, DEVICE_ID long, LEVEL long, BATTERY_INDEX long"
    )
    rows = V.per_minute_health_metrics(a, {"HRV": hrv}, battery).orderBy("STEPS").collect()
    assert len(rows) == 3
    assert rows[0].HEART_RATE is None and rows[0].HRV == 40.0 and rows[0].BATTERY_LEVEL == 70.0
    assert rows[1].HRV == 40.0
    assert rows[2].HRV is None and rows[2].BATTERY_LEVEL is None


def test_snapshot_covers_days_of_any_table(spark):
    a = act(spark, [(T0, 1, 60)])
    other_day = T0 + dt.timedelta(days=1)
    hrv = metric(spark, [(other_day, 40)], "VALUE")
    def empty(c):
        return metric(spark, [], c)

    rows = V.daily_health_snapshot(a, hrv, empty("SPO2"), empty("STRESS"),
                                   spark.createDataFrame([], "TIMESTAMP timestamp, DEVICE_ID long, USER_ID long, TEMPERATURE double"))
    got = {r.date: (r.avg_hrv, r.heart_rate_median) for r in rows.collect()}
    assert got == {T0.date(): (None, 60.0), other_day.date(): (40.0, None)}


def test_approx_quantiles_stay_within_rank_tolerance(spark):
    values = [(T0, 1, v % 97 + 40) for v in range(3000)] + [(T0 + dt.timedelta(days=1), 1, 40), (T0 + dt.timedelta(days=1), 1, 60)]
    a = act(spark, values)
    approx = {r.date: r for r in V.daily_heart_rate_quantiles_approx(a).collect()}
    assert approx[(T0 + dt.timedelta(days=1)).date()].heart_rate_median == 60.0
    big = sorted(v for _, _, v in values[:3000])
    n = len(big)
    r = approx[T0.date()]
    for q, got in ((0.5, r.heart_rate_median), (0.1, r.heart_rate_p10), (0.9, r.heart_rate_p90)):
        want_index = int((n - 1) * q + 0.5)
        ranks = [i for i, v in enumerate(big) if v == got]
        assert min(abs(i - want_index) for i in ranks) <= 0.01 * n


def test_per_minute_users_sharing_a_device_and_repeated_rows(spark):
    a = spark.createDataFrame(
        [(T0, 10, 1, 5, 60)] * 3 + [(T0, 10, 2, 6, 61)],
        "TIMESTAMP timestamp, DEVICE_ID long, USER_ID long, STEPS long, HEART_RATE long",
    ).selectExpr("*", "0L AS RAW_INTENSITY", "1L AS RAW_KIND", "0L AS SLEEP", "0L AS DEEP_SLEEP", "0L AS REM_SLEEP")
    hrv = spark.createDataFrame(
        [(T0, 10, 1, 20), (T0, 10, 1, 20), (T0, 10, 1, 50), (T0, 10, 2, 90)],
        "TIMESTAMP timestamp, DEVICE_ID long, USER_ID long, VALUE long",
    )
    battery = spark.createDataFrame([(T0, 10, 40, 0)], "TIMESTAMP timestamp, DEVICE_ID long, LEVEL long, BATTERY_INDEX long")
    rows = V.per_minute_health_metrics(a, {"HRV": hrv}, battery).collect()
    assert sorted((r.USER_ID, r.HRV, r.BATTERY_LEVEL) for r in rows) == [(1, 30.0, 40.0)] * 3 + [(2, 90.0, 40.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_rule_on_tables(spark, scale):
    from tests.conftest import data_dir, duck
    from wellspring.plans import wearable as W

    folder = data_dir(scale)
    sorted_days = {
        (u, d): values for u, d, values in duck(folder).execute(
            "SELECT USER_ID, CAST(make_timestamp(TIMESTAMP * 1000000) AS DATE), list(HEART_RATE ORDER BY HEART_RATE) "
            "FROM activity_samples WHERE HEART_RATE IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    got = W.daily_heart_rate_quantiles_approx(spark, folder).collect()
    assert len(got) == len(sorted_days)
    for r in got:
        values = sorted_days[(r.USER_ID, r.date)]
        n = len(values)
        assert (r.heart_rate_min, r.heart_rate_max) == (values[0], values[-1])
        for q, v in ((0.5, r.heart_rate_median), (0.1, r.heart_rate_p10), (0.9, r.heart_rate_p90)):
            target = math.floor((n - 1) * q + 0.5)
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n


def test_resting_heart_rate_needs_full_windows_across_midnight(spark):
    start = dt.datetime(2026, 3, 1, 23, 55)
    readings = [(start + dt.timedelta(minutes=m), 60 + m) for m in range(12)]          # 23:55 to 00:06
    readings += [(start + dt.timedelta(minutes=m), 40) for m in (13, 14)]             # after a missing minute
    readings += [(start + dt.timedelta(minutes=30), 30)]                              # outside the period
    a = spark.createDataFrame(
        [(t, 10, 1, v) for t, v in readings], "TIMESTAMP timestamp, DEVICE_ID long, USER_ID long, HEART_RATE long"
    )
    periods = spark.createDataFrame(
        [(1, 10, dt.date(2026, 3, 2), start, start + dt.timedelta(minutes=15))],
        "USER_ID long, DEVICE_ID long, reporting_date date, start timestamp, end timestamp",
    )
    r = V.nightly_resting_heart_rate(a, periods).first()
    assert (r.night, r.minutes_with_heart_rate) == (dt.date(2026, 3, 2), 14)
    assert r.resting_heart_rate == pytest.approx(sum(range(60, 70)) / 10)
