import datetime as dt
import statistics
import struct

import pytest
from pyspark.sql import functions as F

from wellspring.operators import sleep as S

UTC = dt.timezone.utc


def epoch(y, m, d, hh=0, mm=0):
    return int(dt.datetime(y, m, d, hh, mm, tzinfo=UTC).timestamp())


def activity(spark, rows):
    """rows: (epoch seconds, kind), one device."""
    data = [(1, 10, dt.datetime.fromtimestamp(t, UTC), k) for t, k in rows]
    return spark.createDataFrame(data, "USER_ID long, DEVICE_ID long, TIMESTAMP timestamp, RAW_KIND long")


def test_night_reported_on_next_day(spark):
    rows = [(epoch(2026, 1, 14, 14), 1), (epoch(2026, 1, 14, 15), 120), (epoch(2026, 1, 15, 1), 1)]
    out = S.sleep_periods(activity(spark, rows)).collect()
    assert len(out) == 1
    assert out[0].reporting_date == dt.date(2026, 1, 15)
    assert out[0].date == dt.date(2026, 1, 14)
    assert out[0].end == dt.datetime(2026, 1, 15, 1)


def test_unfinished_run_and_leading_sleep_are_dropped(spark):
    starts_asleep = [(epoch(2026, 1, 1, 0), 120), (epoch(2026, 1, 1, 1), 1)]
    assert S.sleep_periods(activity(spark, starts_asleep)).count() == 0
    never_wakes = [(epoch(2026, 1, 1, 0), 1), (epoch(2026, 1, 1, 1), 120), (epoch(2026, 1, 1, 2), 120)]
    assert S.sleep_periods(activity(spark, never_wakes)).count() == 0


def test_null_kind_hides_itself_and_next_row(spark):
    rows = [(epoch(2026, 1, 1, 0), 1), (epoch(2026, 1, 1, 1), None), (epoch(2026, 1, 1, 2), 120),
            (epoch(2026, 1, 1, 3), 1)]
    assert S.sleep_periods(activity(spark, rows)).count() == 0


def test_repeated_rows_change_nothing(spark):
    rows = [(epoch(2026, 1, 1, 0), 1), (epoch(2026, 1, 1, 1), 120), (epoch(2026, 1, 1, 2), 1)]
    once = S.sleep_periods(activity(spark, rows)).collect()
    twice = S.sleep_periods(activity(spark, rows + rows)).collect()
    assert once == twice


def test_evening_boundary_is_strict(spark):
    # 18:00 local is 11:00 UTC: exactly 18:00 stays on its own date.
    at_six = [(epoch(2026, 1, 1, 10), 1), (epoch(2026, 1, 1, 11), 120), (epoch(2026, 1, 1, 12), 1)]
    after = [(epoch(2026, 1, 1, 10), 1), (epoch(2026, 1, 1, 11, 1), 120), (epoch(2026, 1, 1, 12), 1)]
    assert S.sleep_periods(activity(spark, at_six)).first().reporting_date == dt.date(2026, 1, 1)
    assert S.sleep_periods(activity(spark, after)).first().reporting_date == dt.date(2026, 1, 2)


def test_interrupted_night_sums_periods(spark):
    periods = spark.createDataFrame(
        [(1, dt.date(2026, 1, 2), dt.datetime(2026, 1, 1, 23), dt.datetime(2026, 1, 2, 1)),
         (1, dt.date(2026, 1, 2), dt.datetime(2026, 1, 2, 1, 30), dt.datetime(2026, 1, 2, 7))],
        "USER_ID long, reporting_date date, start timestamp, end timestamp",
    )
    row = S.daily_sleep_duration(periods).first()
    assert row.total_sleep_minutes == 450
    assert row.sleep_start == dt.datetime(2026, 1, 1, 23)
    assert row.wake_time == dt.datetime(2026, 1, 2, 7)


def test_schedule_folds_around_fifteen(spark):
    # Local 23:00 is 16:00 UTC; local 07:00 is 00:00 UTC; local 15:00 is 08:00 UTC.
    periods = spark.createDataFrame(
        [(1, 10, dt.date(2026, 1, 3), dt.datetime(2026, 1, 2, 16), dt.datetime(2026, 1, 3, 0)),
         (1, 10, dt.date(2026, 1, 4), dt.datetime(2026, 1, 3, 8), dt.datetime(2026, 1, 3, 8, 1))],
        "USER_ID long, DEVICE_ID long, reporting_date date, start timestamp, end timestamp",
    )
    rows = sorted(S.daily_sleep_schedule(periods).collect(), key=lambda r: r.reporting_date)
    assert rows[0].start == dt.datetime(1899, 12, 31, 23)
    assert rows[0].end == dt.datetime(1900, 1, 1, 7)
    assert rows[0].is_weekend is True
    assert rows[1].start == dt.datetime(1900, 1, 1, 15)
    assert rows[1].end == dt.datetime(1899, 12, 31, 15, 1)


def blob(midnight, start, end, score, stages, announced=None, tail=b""):
    head = bytearray(86)
    struct.pack_into("<I", head, 0, 7)
    struct.pack_into("<I", head, 4, midnight)
    struct.pack_into("<H", head, 10, start)
    struct.pack_into("<H", head, 12, end)
    head[22] = score
    head[84] = len(stages) if announced is None else announced
    body = b"".join(struct.pack("<HHB", s, e, k) for s, e, k in stages)
    return bytes(head) + body + tail


def blobs(spark, items):
    data = [(1000 + i, 10, 1, b) for i, b in enumerate(items)]
    return spark.createDataFrame(data, "TIMESTAMP long, DEVICE_ID long, USER_ID long, DATA binary")


MIDNIGHT = epoch(2026, 1, 2)


def test_session_header_and_garbage(spark):
    good = blob(MIDNIGHT, 30, 480, 80, [(30, 90, 4)])
    no_start = blob(MIDNIGHT, 0, 480, 80, [(30, 90, 4)])
    no_stages = blob(MIDNIGHT, 30, 480, 80, [])
    short = b"\x01\x02\x03"
    out = S.sleep_sessions(blobs(spark, [good, no_start, no_stages, short])).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["index"], r.start, r.end, r.length_minutes, r.score, r.stage_count) == (0, 30, 480, 450, 80, 1)
    assert r.sstart == dt.datetime(2026, 1, 1, 0, 30)


def test_high_bytes_decode_unsigned(spark):
    b = blob(4_000_000_000, 65_000, 65_500, 200, [(60_000, 60_300, 8)])
    r = S.sleep_sessions(blobs(spark, [b])).first()
    assert (r.start, r.end, r.score) == (65_000, 65_500, 200)
    st = S.sleep_stages(blobs(spark, [b])).first()
    assert st.duration_minutes == 300 and st.kind == 8 and st.kind_name == "REM"


def test_stage_totals_and_missing_stages(spark):
    full = blob(MIDNIGHT, 30, 500, 70, [(0, 60, 4), (60, 75, 7), (75, 200, 5)])
    announced_more = blob(MIDNIGHT, 30, 500, 70, [(0, 60, 4)], announced=5, tail=b"\x01\x02")
    none = blob(MIDNIGHT, 30, 500, 70, [])
    totals = S.sleep_stage_totals(blobs(spark, [full, announced_more, none])).orderBy("rec").collect()
    assert [(t.stage_rows, t.total_minutes) for t in totals] == [(3, 200), (1, 60), (0, 0)]
    stages = S.sleep_stages(blobs(spark, [full])).orderBy("stage_no").collect()
    assert [s.kind_name for s in stages] == ["LIGHT", "AWAKE", "DEEP"]
    assert stages[1].stage_start == dt.datetime(2026, 1, 1, 1, 0)
    report = S.sleep_session_stage_report(blobs(spark, [full])).first()
    assert (report.stage_minutes, report.light_minutes, report.awake_minutes, report.deep_minutes) == (200, 60, 15, 125)


def sessions(spark, rows):
    return spark.createDataFrame(
        [(1, dt.datetime(2026, 1, d, 3), s) for d, s in rows], "USER_ID long, rec timestamp, score long"
    )


def test_score_average_needs_seven_rows(spark):
    six = S.sleep_score_stats(sessions(spark, [(d, 70) for d in range(1, 7)])).collect()
    assert all(r.score_7d_ma is None for r in six)
    eight = S.sleep_score_stats(sessions(spark, [(d, 70) for d in range(1, 9)])).orderBy("date").collect()
    assert eight[-1].score_7d_ma == 70.0 and eight[5].score_7d_ma is None and eight[6].score_7d_ma == 70.0


def test_consistency_matches_sample_stdev(spark):
    wakes = [dt.datetime(2026, 1, d, 0, 0 if d % 2 else 10) for d in range(1, 15)]
    duration = spark.createDataFrame(
        [(1, dt.date(2026, 1, d), dt.datetime(2026, 1, d - 1 if d > 1 else 1, 16), w) for d, w in zip(range(1, 15), wakes)],
        "USER_ID long, reporting_date date, sleep_start timestamp, wake_time timestamp",
    )
    stats = spark.createDataFrame([], "USER_ID long, date date, mean_score double")
    rows = S.sleep_consistency(duration, stats).orderBy("date").collect()
    expected = statistics.stdev([0 if d % 2 else 10 for d in range(1, 15)])
    assert rows[-1].wake_time_stddev_minutes == pytest.approx(expected)
    assert rows[-2].wake_time_stddev_minutes is None
    assert expected == pytest.approx(5.188745, rel=1e-6)


def test_run_spanning_utc_days_ends_at_next_change(spark):
    # Asleep for three days with no kind change in between: one period.
    rows = [(epoch(2026, 2, 1, 22), 1), (epoch(2026, 2, 1, 23), 120)]
    rows += [(epoch(2026, 2, d, h), 120) for d in (2, 3, 4) for h in (0, 12)]
    rows += [(epoch(2026, 2, 5, 6), 1), (epoch(2026, 2, 9, 6), 120), (epoch(2026, 2, 9, 7), 1)]
    out = sorted((r.start, r.end) for r in S.sleep_periods(activity(spark, rows)).collect())
    assert out == [(dt.datetime(2026, 2, 1, 23), dt.datetime(2026, 2, 5, 6)), (dt.datetime(2026, 2, 9, 6), dt.datetime(2026, 2, 9, 7))]


def _hour(hh):
    return dt.datetime(2026, 3, 1, 20) + dt.timedelta(hours=hh)


def test_session_overlaps_sweep(spark):
    h = _hour
    rows = [
        (1, 7, h(0), h(8)),     # first: nothing earlier
        (1, 7, h(2), h(3)),     # inside the first
        (1, 7, h(8), h(9)),     # starts exactly when the first ends
        (1, 7, h(30), h(31)),   # repeated twice, next night
        (1, 7, h(30), h(31)),
        (1, 8, h(1), h(2)),     # another device
    ]
    sessions = spark.createDataFrame(rows, "USER_ID long, DEVICE_ID long, sstart timestamp, send timestamp")
    got = sorted(tuple(r) for r in S.sleep_session_overlaps(sessions).collect())
    assert got == [
        (1, 7, h(2), h(3), 1, h(8), 60),
        (1, 7, h(30), h(31), 2, h(9), 0),
    ]


def test_session_rejects_give_every_reason(spark):
    items = [
        blob(MIDNIGHT, 30, 480, 80, [(30, 90, 4)]),                                # clean: no row
        blob(MIDNIGHT, 0, 480, 80, [(30, 90, 4)]),                                 # zero start
        blob(MIDNIGHT, 30, 480, 80, []),                                           # no stages
        b"\x01\x02\x03",                                                           # short header
        blob(MIDNIGHT, 30, 480, 80, [(30, 90, 4)], announced=3),                   # truncated, kept
        blob(MIDNIGHT, 30, 480, 80, [(30, 90, 9)]),                                # unknown kind, kept
    ]
    got = sorted((r["index"], r.reason, r.kept) for r in S.sleep_session_rejects(blobs(spark, items)).collect())
    assert got == [
        (1, "zero_start", False), (2, "no_stages", False), (3, "short_header", False),
        (4, "truncated_stages", True), (5, "unknown_stage_kind", True),
    ]


def test_night_coverage_counts_overlaps_once(spark):
    night = dt.date(2026, 3, 2)
    periods = spark.createDataFrame(
        [(1, 10, night, _hour(0), _hour(6)),     # 20:00 to 02:00 UTC, device 10
         (1, 11, night, _hour(4), _hour(8))],    # overlaps on another device
        "USER_ID long, DEVICE_ID long, reporting_date date, start timestamp, end timestamp",
    )
    sessions = spark.createDataFrame(
        [(1, 10, _hour(5), _hour(10))] * 2,      # repeated session, same night (03:00 local)
        "USER_ID long, DEVICE_ID long, sstart timestamp, send timestamp",
    )
    got = [tuple(r) for r in S.sleep_night_coverage(periods, sessions).collect()]
    assert got == [(1, night, 480.0, 300.0, 180.0)]
