"""Coverage, correlations, quarantine and merged exports on small made-up samples."""

import datetime as dt
import json
import random

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from wellspring.operators import coverage, insights, sleep
from wellspring.plans import history as jobs
from wellspring.schemas import SAMPLE_COLUMNS, SAMPLE_TABLES, sample_schema
from wellspring.sources import places, store
from wellspring.sources.tables import read_table

UTC = dt.timezone.utc


def test_wear_coverage_counts_minutes_gaps_and_missing_days(spark):
    at = lambda day, hour, minute, second=0: dt.datetime(2026, 1, day, hour, minute, second, tzinfo=UTC)
    worn = [(1, at(5, 8, m), 60) for m in range(10)] + [(1, at(5, 20, 0), 255), (1, at(5, 20, 0, 30), None), (1, dt.datetime(2025, 12, 31, tzinfo=UTC), 60)]
    activity = spark.createDataFrame(worn, "USER_ID bigint, TIMESTAMP timestamp, HEART_RATE bigint")
    hrv = spark.createDataFrame([(1, at(9, 0, 0), None), (1, at(5, 1, 0), 40)], "USER_ID bigint, TIMESTAMP timestamp, VALUE bigint")
    got = coverage.daily_wear_coverage(activity, {"hrv": (hrv, "VALUE")}).orderBy("date").collect()
    assert [tuple(r)[2:] for r in got] == [(11, 10, 1, 710, 0), (0, 0, 0, 1440, 3)]
    every = spark.createDataFrame([(1, at(5, m // 60, m % 60), 1) for m in range(1440)], activity.schema)
    assert coverage.daily_wear_coverage(every, {}).first().longest_gap_minutes == 0


def test_correlations_of_one_day_and_the_next(spark):
    days = [(1, dt.date(2026, 1, d), float(d), float(-d), 5.0) for d in (1, 2, 3, 4)] + [(1, dt.date(2026, 1, 9), float("nan"), 1.0, 5.0), (2, dt.date(2026, 1, 1), 1.0, 2.0, 3.0)]
    got = insights.metric_correlations(spark.createDataFrame(days, "USER_ID bigint, date date, a double, b double, same double"))
    found = {(r.metric_a, r.metric_b, r.lag_days): (r.days, round(r.correlation, 9)) for r in got.collect()}
    assert found == {("a", "b", 0): (4, -1.0), ("a", "a", 1): (3, 1.0), ("a", "b", 1): (3, -1.0), ("b", "a", 1): (3, -1.0), ("b", "b", 1): (3, 1.0)}


def test_weekday_pattern_of_the_last_weeks(spark):
    """Mondays from 23:00 and from 01:00 local time, and one Monday long ago."""
    utc = lambda day, hour: dt.datetime(2026, 1, day, hour, tzinfo=UTC)
    nights = [(1, dt.date(2026, 1, 12), utc(11, 16), utc(12, 0), 420), (1, dt.date(2026, 1, 19), utc(18, 18), utc(19, 8), 400), (1, dt.date(2026, 1, 5), utc(4, 20), utc(5, 1), 60)]
    df = spark.createDataFrame(nights, "USER_ID bigint, reporting_date date, sleep_start timestamp, wake_time timestamp, total_sleep_minutes bigint")
    assert [tuple(r) for r in sleep.weekday_sleep_pattern(df, weeks=2).collect()] == [(1, 1, 2, 0.0, 660.0, 410.0)]
    assert sleep.weekday_sleep_pattern(df).first().nights == 3


def test_rejected_fences_say_why(spark):
    """The files are made up; some are deliberately damaged."""
    home = {"properties": {"name": "home"}, "geometry": {"type": "Point", "coordinates": [1.0, 2.0]}}
    line = {"properties": {"name": " "}, "geometry": {"type": "LineString", "coordinates": [[1, 2], [3, 4]]}}
    text = json.dumps({"features": [home, line, {}, None, 5, {"properties": {"name": ""}}]})
    files = {
        "good": text, "cut": text[:-9], "more": text + "]", "two": text + text, "list": "[]", "empty": "", "null": None, "number": '{"features": 1}',
        "text": '{"features": "[1]"}', "nothing": '{"features": null}', "none": "{}", "other": '{"type": "FeatureCollection"}'}
    df = spark.createDataFrame(list(files.items()), "path string, content string")
    got = {(r.path, r.feature_no, r.name, r.reason) for r in places.rejected_fences(df).collect()}
    unreadable = {(p, None, None, "file") for p in ("cut", "more", "two", "list", "empty", "null", "number", "text", "nothing")}
    assert got == unreadable | {("good", 1, " ", "geometry")} | {("good", n, "<unnamed>", "name") for n in (2, 3, 4, 5)}
    assert [r.name for r in places.points_of_interest(df).collect()] == ["home"]


def test_quarantined_and_published_rows_add_up(spark, tmp_path):
    root, out = data_dir("odd"), str(tmp_path)
    first = jobs.wearable_quarantine_load(spark, root, store_root=out).groupBy("table_name").count().collect()
    again = jobs.wearable_quarantine_load(spark, root, store_root=out).groupBy("table_name").count().collect()
    faulty = dict(map(tuple, first))
    assert dict(map(tuple, again)) == faulty
    for t in SAMPLE_TABLES:
        kept = store.read(spark, store.table_path(out, "wearable", "bronze", t))
        assert kept.columns == [c for c, _ in SAMPLE_COLUMNS[t]]
        assert kept.count() + faulty.get(t, 0) == read_table(spark, root, t).count()


def test_drifted_table_keeps_its_version_and_fails_the_load(spark, tmp_path):
    for t in SAMPLE_TABLES:
        samples = read_table(spark, data_dir("sf0.001"), t)
        (samples.drop("SPO2") if t == "spo2_samples" else samples).write.parquet(f"{tmp_path}/in/{t}.parquet")
    with pytest.raises(RuntimeError, match="spo2_samples"):
        jobs.wearable_quarantine_load(spark, f"{tmp_path}/in", store_root=f"{tmp_path}/out")
    assert store.current_version(spark, f"{tmp_path}/out/wearable/bronze/spo2_samples") is None
    assert store.current_version(spark, f"{tmp_path}/out/wearable/bronze/hrv_samples")


def test_merged_history_against_a_plain_dictionary(spark, tmp_path):
    """Random samples over three months, with repeated keys and missing values."""
    rng = random.Random(5)
    schema = sample_schema("stress_samples")
    month = 31 * 86_400_000
    rows = lambda n, first: [(1_767_225_600_000 + rng.randrange(first, 3) * month + rng.randrange(4), 1, rng.choice([1, 2]), rng.choice([None, 1, 2]), rng.choice([None, 3, 4])) for _ in range(n)]
    stored, export = rows(60, 0), rows(20, 2)

    def best(side):
        found = {}
        for row in side:
            rank = (sum(v is not None for v in row[3:]), *((v is not None, v or 0) for v in row[3:]))
            if row[:3] not in found or rank > found[row[:3]][0]:
                found[row[:3]] = rank, row
        return {key: row for key, (_, row) in found.items()}

    out = str(tmp_path)
    want = sorted((best(stored) | best(export)).values(), key=str)
    got = lambda: sorted(map(tuple, jobs.sample_history(spark, "stress_samples", out).collect()), key=str)
    jobs.merge_export(spark, {"stress_samples": spark.createDataFrame(stored, schema)}, out)
    before = store._parts(spark, f"{out}/wearable/raw/stress_samples_history")
    for _ in range(2):
        jobs.merge_export(spark, {"stress_samples": spark.createDataFrame(export, schema)}, out)
        assert got() == want
    after = store._parts(spark, f"{out}/wearable/raw/stress_samples_history")
    assert {month for month in before if before[month] == after[month]} == set(sorted(before)[:2])
    jobs.merge_export(spark, {"stress_samples": spark.createDataFrame([], schema)}, out)
    assert got() == want


def test_merging_parts_of_a_table_leaves_one_row_for_each_key(spark, tmp_path):
    activity = read_table(spark, data_dir("odd"), "activity_samples")
    jobs.merge_export(spark, {"activity_samples": activity}, str(tmp_path))
    assert_same_rows(jobs.sample_history(spark, "activity_samples", str(tmp_path)), duck(data_dir("odd")).execute(jobs.MERGED_ACTIVITY_SQL).fetchall(), activity.columns)
