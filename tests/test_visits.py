import datetime as dt
import random

from wellspring.operators import visits as V

T0 = dt.datetime(2026, 1, 31, 23, 50)
SCHEMA = "user string, device string, timestamp timestamp, point_of_interest array<string>"


def pings(spark, rows):
    return spark.createDataFrame([("u", "d", T0 + dt.timedelta(minutes=m), p) for m, p in rows], SCHEMA)


def spans(spark, rows):
    return sorted((r.point_of_interest, r.start, r.end, r.duration_minutes) for r in V.poi_visit_spans(pings(spark, rows)).collect())


def test_outside_ping_splits(spark):
    got = spans(spark, [(0, ["A"]), (10, []), (20, ["A"])])
    assert [(d, s == e) for _, s, e, d in got] == [(0, True), (0, True)]


def test_gap_threshold_inclusive(spark):
    assert len(spans(spark, [(0, ["A"]), (90, ["A"])])) == 2
    assert spans(spark, [(0, ["A"]), (30, ["A"])]) == [("A", T0, T0 + dt.timedelta(minutes=30), 30)]
    assert len(spans(spark, [(0, ["A"]), (30, ["A"]), (61, ["A"])])) == 2


def test_places_tracked_independently_across_months(spark):
    got = spans(spark, [(0, ["A", "B"]), (5, ["B"]), (12, ["A", "B"])])
    assert got == [
        ("A", T0, T0, 0), ("A", T0 + dt.timedelta(minutes=12), T0 + dt.timedelta(minutes=12), 0),
        ("B", T0, T0 + dt.timedelta(minutes=12), 12),
    ]


def test_end_is_last_inside_ping_and_null_times_ignored(spark):
    rows = spark.createDataFrame(
        [("u", "d", T0, ["A"]), ("u", "d", T0 + dt.timedelta(minutes=7), ["A"]), ("u", "d", None, ["A"]),
         ("u", "d", T0 + dt.timedelta(minutes=9), [])], SCHEMA)
    got = [(r.start, r.end, r.duration_minutes) for r in V.poi_visit_spans(rows).collect()]
    assert got == [(T0, T0 + dt.timedelta(minutes=7), 7)]
    assert V.visit_order_check(V.poi_visit_spans(rows)).first().passed is True


def test_equals_state_machine(spark):
    rnd = random.Random(5)
    rows, t = [], T0
    for _ in range(400):
        t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 45]))
        rows.append(("u", rnd.choice(["d1", "d2"]), t, [p for p in ["A", "B", "C"] if rnd.random() < 0.4]))
    want = []
    for dev in ("d1", "d2"):
        seq = sorted((r for r in rows if r[1] == dev), key=lambda r: r[2])
        for place in "ABC":
            cur, prev = None, None
            for r in seq:
                inside = place in r[3]
                if inside and cur and prev is not None and prev[0] and (r[2] - prev[1]) <= dt.timedelta(minutes=30):
                    cur[1] = r[2]
                elif inside:
                    if cur:
                        want.append((dev, place, cur[0], cur[1]))
                    cur = [r[2], r[2]]
                elif cur:
                    want.append((dev, place, cur[0], cur[1]))
                    cur = None
                prev = (inside, r[2])
            if cur:
                want.append((dev, place, cur[0], cur[1]))
    got = sorted((r.device, r.point_of_interest, r.start, r.end) for r in V.poi_visit_spans(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == sorted(want)


def test_visit_spanning_days_without_boundaries(spark):
    # Pings every 20 minutes for three days: whole days hold no start or end.
    got = spans(spark, [(m, ["A"]) for m in range(0, 3 * 1440, 20)])
    assert got == [("A", T0, T0 + dt.timedelta(minutes=3 * 1440 - 20), 3 * 1440 - 20)]


def test_repeated_pings_change_nothing(spark):
    rows = [(0, ["A"]), (10, ["A", "B"]), (40, ["A"]), (100, ["B"]), (110, [])]
    assert spans(spark, rows) == spans(spark, rows + rows[1:3])


def test_gap_report_counts_long_gaps_across_midnight(spark):
    rows = [(0, ["A"]), (0, ["A"]), (5, []), (50, ["A"]), (60, []), (61, [])]
    got = [tuple(r) for r in V.ping_gap_report(pings(spark, rows)).orderBy("date").collect()]
    # T0 is 23:50: the first two times fall on one day, the rest on the next.
    assert got == [
        ("u", "d", T0.date(), 3, 5, T0, 0),
        ("u", "d", (T0 + dt.timedelta(days=1)).date(), 3, 45, T0 + dt.timedelta(minutes=5), 1),
    ]


def test_place_time_splits_visits_at_midnight(spark):
    visits = spark.createDataFrame(
        [("u", "d", "A", T0, T0 + dt.timedelta(minutes=25), 25),          # 23:50 to 00:15 next day
         ("u", "d", "A", T0 + dt.timedelta(minutes=60), T0 + dt.timedelta(minutes=60), 0)],
        "user string, device string, point_of_interest string, start timestamp, end timestamp, duration_minutes long",
    )
    got = sorted(tuple(r) for r in V.daily_place_time(visits).collect())
    nxt = (T0 + dt.timedelta(days=1)).date()
    assert got == [("u", "d", T0.date(), "A", 1, 600), ("u", "d", nxt, "A", 2, 900)]
