import datetime as dt

from pyspark.sql import functions as F

from wellspring.sources import location as L

P = "loc/u1/d2/2026-02.rec"
# Location lines below are made up for the test.
GOOD = '2026-02-03T04:05:06Z\t*\t{"_type":"location","_id":"x","tst":1770091506,"lat":13.7,"lon":100.5,"SSID":"n"}'


def lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line string")


def test_line_rules(spark):
    df = lines(spark, [
        (P, GOOD),
        (P, "   "),
        (P, "2026-02-03T04:05:06Z {\"_type\":\"location\"}"),
        (P, "2026-02-03T04:05:06Z\t*\t{\"_type\":\"loc"),
        (P, "2026-02-03T04:05:06Z\t*\t{\"_type\":\"waypoint\",\"tst\":1}"),
        (P, "2026-02-03T04:05:06Z\t*\t{}"),
        (P, "\x00\x002026-02-03T04:05:06Z\x00\t*\t{\"_type\":\"location\",\"tst\":5}"),
        (P, "not-a-date\t*\t{\"_type\":\"location\"}"),
        (P, "1700000000\t*\t{\"_type\":\"location\"}"),
        (P, "  " + GOOD + "  \r"),
        (P, GOOD),
        ("loc/u1-0.rec", GOOD),
    ])
    classified = L.classify_lines(df)
    statuses = [r.status for r in classified.collect()]
    assert statuses.count("kept") == 4
    assert statuses.count("dropped") == 2
    recs = L.location_records(df).collect()
    assert {r.year_month for r in recs} == {dt.date(2026, 2, 1)}
    good = [r for r in recs if r.id == "x"]
    assert len(good) == 3
    g = good[0]
    assert (g.user, g.device, g.ssid, g.lat, g.lon) == ("u1", "d2", "n", 13.7, 100.5)
    assert g.arrived_at == dt.datetime(2026, 2, 3, 4, 5, 6)
    assert g.timestamp == dt.datetime(2026, 2, 3, 4, 5, 6)
    audit = {r.path: (r.lines, r.kept, r.dropped) for r in L.ingest_audit(classified).collect()}
    assert audit[P] == (11, 4, 2)
    assert audit[None] == (11, 4, 2)
    assert "loc/u1-0.rec" not in audit
    assert sorted(r.raw_arrival for r in L.dropped_arrivals(classified).collect()) == ["1700000000", "not-a-date"]


def test_offsets_and_missing_fields(spark):
    df = lines(spark, [(P, '2026-02-03T11:05:06+07:00\t*\t{"_type":"location","lat":null}')])
    r = L.location_records(df).first()
    assert r.arrived_at == dt.datetime(2026, 2, 3, 4, 5, 6)
    assert r.lat is None and r.timestamp is None and r.id is None


def test_empty_input_gives_typed_empty_table(spark):
    df = lines(spark, [])
    out = L.location_records(df)
    assert out.count() == 0
    assert [f.name for f in out.schema.fields] == list(L.LOCATION_COLUMNS)
    assert out.schema["year_month"].dataType.simpleString() == "date"
    assert out.filter(F.col("lat").isNull()).count() == 0


def test_payloads_stamps_and_instants(spark):
    """One object and nothing else; basic stamps; instants too far away."""
    two = '{"_type":"location","_id":"two"}'
    df = lines(spark, [
        (P, f"2026-02-03T04:05:06Z\t*\t{two}{two}"),
        (P, f"2026-02-03T04:05:06Z\t*\t{two} {{}}"),
        (P, f"2026-02-03T04:05:06Z\t*\t{two},{two}"),
        (P, '20260203T040506Z\t*\t{"_type":"location","_id":"basic","tst":9223372036854775807,"created_at":5}'),
    ])
    assert sorted(r.status for r in L.classify_lines(df).collect()) == ["kept", "skipped", "skipped", "skipped"]
    [row] = L.location_records(df).withColumn("arrived", F.unix_seconds("arrived_at")).withColumn("created", F.unix_seconds("created_at")).collect()
    assert (row.id, row.arrived, row.timestamp, row.created) == ("basic", 1770091506, None, 5)


def test_each_line_is_parsed_once(spark):
    plan = L.location_records(lines(spark, [(P, GOOD)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    assert plan.count("from_json(") + plan.count("jsontostructs(") == 1
