"""Jobs that join visits, pings and vitals, against plain versions over made-up rows."""

import datetime as dt
import math
import random
import re
import statistics
from itertools import product

import numpy as np
import pytest

from tests.conftest import data_dir, duck
from wellspring.operators.insights import sleep_score_drivers
from wellspring.operators.new_places import new_place_candidates
from wellspring.operators.visits import covered_stretches, place_to_place_trips, vitals_by_place
from wellspring.plans import people

T0 = dt.datetime(2026, 1, 31, 12)
VISITS = "user string, device string, point_of_interest string, start timestamp, end timestamp"


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def some_visits(rng, n):
    rows = set()
    for _ in range(n):
        start = rng.randrange(6000)
        rows.add((rng.choice("uv"), rng.choice("de"), rng.choice("ABC"), at(start), at(start + rng.choice([0, 0, 1, 5, 300, 2000]))))
    return sorted(rows)


def test_trips_have_no_visit_between(spark):
    rng = random.Random(2)
    for n in (3, 12, 60):
        rows, lengths = some_visits(rng, n), {}
        for a, b in product(rows, rows):
            if a[:2] == b[:2] and a[2] != b[2] and a[4] < b[3]:
                if not any(c[:2] == a[:2] and c[3] < b[3] and c[4] > a[4] for c in rows):
                    lengths.setdefault((a[0], a[2], b[2]), []).append((b[3] - a[4]).total_seconds() / 60)
        got = {tuple(r)[:3]: tuple(r)[3:] for r in place_to_place_trips(spark.createDataFrame(rows, VISITS)).collect()}
        assert got == {key: (len(x), statistics.median(x)) for key, x in lengths.items()}
    assert place_to_place_trips(spark.createDataFrame([], VISITS)).count() == 0


def test_trips_compute_the_visits_once(spark):
    rows, seen = some_visits(random.Random(5), 20), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    assert place_to_place_trips(spark.createDataFrame(rows, VISITS).mapInArrow(count, VISITS)).count() > 0
    assert seen.value == len(rows)


def test_stretches_cover_the_same_minutes(spark):
    rows = some_visits(random.Random(3), 50)
    got = sorted(tuple(r) for r in covered_stretches(spark.createDataFrame(rows, VISITS), ["user"]).collect())
    for user in "uv":
        mine = [(s, e) for u, s, e in got if u == user]
        assert all(a[1] < b[0] for a, b in zip(mine, mine[1:]))
        minutes = lambda spans: {m for m in range(9000) if any(s <= at(m) <= e for s, e in spans)}
        assert minutes(mine) == minutes([r[3:] for r in rows if r[0] == user])


def test_vitals_count_once_for_each_place(spark):
    rng = random.Random(4)
    visits = [(ord(u), *rest) for u, _, *rest in some_visits(rng, 40)] + [(7, "A", at(0), at(9))]
    activity = [(rng.choice([117, 118, 9]), at(rng.randrange(7000)), rng.choice([None, 0, 60, 255]), rng.choice([None, 0, 11])) for _ in range(900)]
    stress = [(rng.choice([117, 118]), at(rng.randrange(7000)), rng.choice([None, 30, 70])) for _ in range(300)]
    got = vitals_by_place(
        spark.createDataFrame(visits, "USER_ID bigint, point_of_interest string, start timestamp, end timestamp"),
        spark.createDataFrame(activity + activity[:50], "USER_ID bigint, TIMESTAMP timestamp, HEART_RATE bigint, STEPS bigint"),
        spark.createDataFrame(stress, "USER_ID bigint, TIMESTAMP timestamp, STRESS bigint"))
    mean = lambda values: statistics.fmean(values) if values else None
    want = {}
    for user, place in {v[:2] for v in visits}:
        spans = [v[2:] for v in visits if v[:2] == (user, place)]
        there = lambda rows: [r for r in rows if r[0] == user and any(s <= r[1] <= e for s, e in spans)]
        mine, calm = there(activity + activity[:50]), [r[2] for r in there(stress) if r[2] is not None]
        heart = [r[2] for r in mine if r[2] not in (None, 255)]
        want[user, place] = (len(spans), len(heart), mean(heart), sum(r[3] or 0 for r in mine), mean(calm))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()}
    assert found.keys() == want.keys() and want[7, "A"] == (1, 0, None, 0, None)
    for key, row in want.items():
        assert all(a == b or math.isclose(a, b) for a, b in zip(found[key], row)), key


def test_vitals_read_the_visits_once_and_move_each_sample_once(spark, tmp_path):
    rows = [(1, "A", at(0), at(9)), (1, "A", at(5), at(70)), (None, "A", at(0), at(9)), (2, None, at(0), at(9))]
    spark.createDataFrame(rows, "USER_ID bigint, point_of_interest string, start timestamp, end timestamp").write.parquet(f"{tmp_path}/visits")
    activity = [(user, at(n), 60 + n, 1) for user in (1, 2, None) for n in (6, 6, 61, 71)]
    got = vitals_by_place(
        spark.read.parquet(f"{tmp_path}/visits"), spark.createDataFrame(activity, "USER_ID bigint, TIMESTAMP timestamp, HEART_RATE bigint, STEPS bigint"),
        spark.createDataFrame([(1, at(7), 40)], "USER_ID bigint, TIMESTAMP timestamp, STRESS bigint"))
    assert {tuple(r) for r in got.collect()} == {(1, "A", 2, 3, (66 + 66 + 121) / 3, 3, 40.0), (None, "A", 1, 0, None, 0, None), (2, None, 1, 0, None, 0, None)}
    assert not any(f"{tmp_path}/visits" in path for path in got.inputFiles())
    assert not re.search(r"hashpartitioning\(USER_ID#\d+L?, TIMESTAMP#", got._jdf.queryExecution().executedPlan().toString())


def test_candidates_join_touching_cells(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    inside = lambda y, x, **more: {"user": "u", "lat": (y + 0.5) / 1000, "lon": (x + 0.5) / 1000, "point_of_interest": [], **more}
    rows = [inside(i, -i, timestamp=day(d)) for i in range(40) for d in (i, i + 1, i + 2)]  # a long diagonal chain
    rows += [inside(100, 100, timestamp=day(d)) for d in (0, 0, 1, 2)]  # alone
    rows += [inside(101, 101, timestamp=day(d)) for d in (0, 0, 0, 1)]  # two days are not enough
    rows += [inside(100, 101, timestamp=day(d), user="v") for d in (3, 4, 5)]  # someone else
    rows += [inside(200, 200, timestamp=day(d), point_of_interest=["home"]) for d in (3, 4, 5)] + [inside(1, 1, timestamp=None), inside(1, 1, timestamp=day(1), lat=None)]
    schema = "user string, lat double, lon double, point_of_interest array<string>, timestamp timestamp"
    names = [c.split()[0] for c in schema.split(", ")]
    got = new_place_candidates(spark.createDataFrame([tuple(r[c] for c in names) for r in rows], schema)).collect()
    assert sorted(map(tuple, got)) == [
        ("u", 0.0, 0.04, -0.039, 0.001, 40, 120, 42), ("u", 0.1, 0.101, 0.1, 0.101, 1, 4, 3), ("v", 0.1, 0.101, 0.101, 0.102, 1, 3, 3)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sleep_score_line_matches_a_plain_solver(spark, scale):
    seen = np.array(duck(data_dir(scale)).execute(people.SLEEP_SCORE_OBSERVATIONS_SQL).fetchall())
    y, x = seen[:, 0], np.column_stack([np.ones(len(seen)), seen[:, 1:]])
    best = np.linalg.lstsq(x, y)[0]
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * ((y - x @ best) ** 2).sum() / (len(y) - 3))
    got = {r.term: (r.coefficient, r.std_error, r.observations) for r in people.sleep_score_drivers(spark, data_dir(scale)).collect()}
    for term, value, error in zip(("intercept", "steps_thousands", "avg_stress"), best, errors):
        assert got[term] == (pytest.approx(value, rel=1e-7), pytest.approx(error, rel=1e-7), len(y))


@pytest.mark.parametrize("stress", [(5.0, 5.0, 5.0, 5.0, 5.0), (1.0, 2.0, 3.0, 4.0, 5.0), (1.0, 7.0, 2.0, None, None)])
def test_no_single_best_line_gives_no_rows(spark, stress):
    day = dt.date(2026, 2, 1)
    days = spark.createDataFrame([(1, day + dt.timedelta(i), 1000 * (i + 1), s) for i, s in enumerate(stress)], "USER_ID bigint, date date, total_steps bigint, avg_stress double")
    sessions = spark.createDataFrame([(1, day + dt.timedelta(i + 1), 50 + i * i) for i in range(5)], "USER_ID bigint, date date, score bigint")
    assert sleep_score_drivers(sessions, days).count() == 0
