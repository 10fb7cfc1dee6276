import datetime as dt

from pyspark.sql import types as T

from wellspring.operators import quality as Q


def test_schema_drift_kinds():
    actual = T.StructType([
        T.StructField("DEVICE_ID", T.LongType()), T.StructField("TIMESTAMP", T.LongType()),
        T.StructField("USER_ID", T.StringType()), T.StructField("EXTRA", T.LongType()),
    ])
    got = {(c, p) for _, c, p, *_ in Q.schema_drift("hrv_samples", actual)}
    assert got == {("VALUE", "missing"), ("USER_ID", "type"), ("EXTRA", "unexpected"),
                   ("TIMESTAMP", "position"), ("DEVICE_ID", "position")}


def test_timestamp_and_range_checks(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 2), 1, 1, 255)], "TIMESTAMP timestamp, DEVICE_ID long, USER_ID long, HEART_RATE long")
    assert Q.timestamp_check(df, "t").first().passed is True
    assert Q.timestamp_check(df.limit(0), "t").first().passed is False
    r = Q.range_check(df, "t", "HEART_RATE", 0, False, 255, True).first()
    assert r.passed is True and r.max_value == 255.0
    nulls = spark.createDataFrame([(None,)], "HEART_RATE long")
    assert Q.range_check(nulls, "t", "HEART_RATE", 0, False, 255, True).first().passed is False


def test_row_rules_report_every_violation(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2026, 1, 1), dt.datetime(2026, 1, 1, 8), dt.datetime(2026, 1, 1, 7), 1500),
         (2, dt.date(2026, 1, 2), None, dt.datetime(2026, 1, 2, 7), 10)],
        "USER_ID long, reporting_date date, sleep_start timestamp, wake_time timestamp, total_sleep_minutes long",
    )
    got = {(r.row_key, r.column, r.check, r.value) for r in Q.sleep_duration_violations(df).collect()}
    assert got == {
        ("1|2026-01-01", "total_sleep_minutes", "less_than_or_equal_to(1440)", "1500"),
        ("1|2026-01-01", None, "sleep_start_before_wake_time", None),
        ("2|2026-01-02", "sleep_start", "not_nullable", None),
    }


def test_fence_checks(spark):
    fences = spark.createDataFrame(
        [("a", "area", "circle", 0.0), ("a", " area", "rectangle", None), ("b", None, "circle", -1.0)],
        "name string, kind string, geometry_type string, radius_m double",
    )
    assert [(r.name, r.occurrences) for r in Q.duplicate_fence_names(fences).collect()] == [("a", 2)]
    assert sorted(r.name for r in Q.invalid_fence_kinds(fences).collect()) == ["a", "b"]
    assert sorted(r.name for r in Q.invalid_circle_radius(fences).collect()) == ["a", "b"]
