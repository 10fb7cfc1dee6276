import datetime as dt

from wellspring.operators import medication as M
from wellspring.sources import medicine as src

D = dt.date


def rx(spark, rows):
    return spark.createDataFrame(rows, "user_id long, start_date date, end_date date, medicine string, dosage_mg double")


def sk(spark, rows):
    return spark.createDataFrame(rows, "user_id long, date date")


def test_open_prescription_runs_to_today(spark):
    log = M.medicine_log(rx(spark, [(1, D(2026, 7, 4), None, "a", 5.0)]), sk(spark, []), D(2026, 7, 6))
    assert sorted(r.date for r in log.collect()) == [D(2026, 7, 4), D(2026, 7, 5), D(2026, 7, 6)]


def test_future_end_capped_and_inverted_range_empty(spark):
    log = M.medicine_log(
        rx(spark, [(1, D(2026, 7, 5), D(2026, 8, 1), "a", 5.0), (1, D(2026, 7, 9), D(2026, 7, 8), "b", 5.0)]),
        sk(spark, []), D(2026, 7, 6),
    )
    assert sorted((r.medicine, r.date) for r in log.collect()) == [("a", D(2026, 7, 5)), ("a", D(2026, 7, 6))]


def test_skip_cancels_every_medicine_once(spark):
    log = M.medicine_log(
        rx(spark, [(1, D(2026, 1, 1), D(2026, 1, 2), "a", 5.0), (1, D(2026, 1, 1), D(2026, 1, 1), "b", 2.0)]),
        sk(spark, [(1, D(2026, 1, 1)), (1, D(2026, 1, 1)), (2, D(2026, 1, 2))]), D(2026, 3, 31),
    )
    got = sorted((r.medicine, r.date, r.taken, r.effective_dosage) for r in log.collect())
    assert got == [("a", D(2026, 1, 1), False, 0.0), ("a", D(2026, 1, 2), True, 5.0), ("b", D(2026, 1, 1), False, 0.0)]


def test_overlapping_prescriptions_repeat_names(spark):
    log = M.medicine_log(
        rx(spark, [(1, D(2026, 1, 1), D(2026, 1, 1), "a", 5.0), (1, D(2026, 1, 1), D(2026, 1, 1), "a", 5.0),
                   (1, D(2026, 1, 1), D(2026, 1, 1), "B", 1.0)]),
        sk(spark, []), D(2026, 3, 31),
    )
    assert M.medication_state_by_date(log).first().medication_state == "B + a + a"


def test_orphaned_skips_sweep(spark):
    p = rx(spark, [(1, D(2026, 1, 5), D(2026, 1, 7), "a", 1.0), (1, D(2026, 3, 1), None, "b", 1.0),
                   (1, D(2026, 2, 10), D(2026, 2, 1), "c", 1.0)])
    s = sk(spark, [(1, D(2026, 2, 1)), (1, D(2026, 2, 1)), (1, D(2026, 1, 7)), (1, D(2026, 1, 5)),
                   (1, D(2026, 1, 8)), (1, D(2027, 1, 1)), (2, D(2026, 1, 6))])
    got = sorted((r.user_id, r.date) for r in M.orphaned_skips(p, s).collect())
    assert got == [(1, D(2026, 1, 8)), (1, D(2026, 2, 1)), (2, D(2026, 1, 6))]


def test_orphaned_skips_equals_brute_force(spark):
    import random

    rnd = random.Random(7)
    prescriptions = []
    for u in range(3):
        for _ in range(6):
            start = D(2026, 1, 1) + dt.timedelta(days=rnd.randint(0, 60))
            end = None if rnd.random() < 0.2 else start + dt.timedelta(days=rnd.randint(-3, 10))
            prescriptions.append((u, start, end, "m", 1.0))
    skips = [(rnd.randint(0, 3), D(2026, 1, 1) + dt.timedelta(days=rnd.randint(0, 80))) for _ in range(80)]
    want = {
        (u, d) for u, d in skips
        if not any(pu == u and s <= d and (e is None or d <= e) and (e is None or s <= e) for pu, s, e, _, _ in prescriptions)
    }
    got = {(r.user_id, r.date) for r in M.orphaned_skips(rx(spark, prescriptions), sk(spark, skips)).collect()}
    assert got == want


def test_heart_rate_shares(spark):
    dist = spark.createDataFrame(
        [(1, D(2026, 1, 5), 60, 30), (1, D(2026, 1, 5), 70, 10)],
        "USER_ID long, date date, heart_rate long, sample_count long",
    )
    state = spark.createDataFrame([], "user_id long, date date, medication_state string")
    rows = {r.heart_rate: r for r in M.heart_rate_by_medication(dist, state).collect()}
    assert rows[60].proportion == 0.75 and rows[70].proportion == 0.25
    assert rows[60].medication_state == "sober"


def test_checks(spark):
    p = rx(spark, [(1, D(2026, 1, 1), None, "a", 0.0)])
    assert M.dosage_summary(p).first().passed is False
    assert M.dosage_summary(rx(spark, [])).first().passed is False
    s = sk(spark, [(1, D(2026, 4, 1)), (1, D(2026, 4, 1)), (1, D(2026, 3, 31))])
    assert [(r.user_id, r.date) for r in M.future_skips(s, D(2026, 3, 31)).collect()] == [(1, D(2026, 4, 1))]


def test_csv_by_header_name_and_blanks(spark):
    lines = spark.createDataFrame(
        [("med/u7/prescriptions.csv", 1, "medicine,dosage_mg,start_date,end_date"),
         ("med/u7/prescriptions.csv", 2, " Fenobrix ,12.5,2026-01-02,"),
         ("med/u7/prescriptions.csv", 3, '"a, b",-1,2026-01-03,2026-01-01'),
         ("med/u7/prescriptions.csv", 4, "   "),
         ("med/u7/skips.csv", 1, "date"),
         ("med/u7/skips.csv", 2, "2026-01-02"),
         ("med/u7/skips.csv", 3, "2026-01-02"),
         ("med/u7/skips.csv", 4, "")],
        "path string, line_no long, line string",
    )
    got = sorted(tuple(r) for r in src.prescriptions(lines).collect())
    assert got == [(7, D(2026, 1, 2), None, " Fenobrix ", 12.5), (7, D(2026, 1, 3), D(2026, 1, 1), "a, b", -1.0)]
    assert src.skips(lines).count() == 2


def test_weekly_adherence_by_iso_week(spark):
    # 2026-03-01 is a Sunday: its week starts on Monday 2026-02-23.
    log = M.medicine_log(rx(spark, [(1, D(2026, 3, 1), D(2026, 3, 4), "a", 10.0)]), sk(spark, [(1, D(2026, 3, 3))]), D(2026, 3, 31))
    got = sorted(tuple(r) for r in M.weekly_adherence(log).collect())
    assert got == [(1, "a", D(2026, 2, 23), 1, 1, 10.0, 1.0), (1, "a", D(2026, 3, 2), 3, 2, 20.0, 2 / 3)]


def test_csv_of_many_columns_in_any_order(spark):
    from wellspring.sources import medicine as S

    path, extra = "med/u7/prescriptions.csv", ",".join(f"x{i}" for i in range(8))
    rows = [(path, 1, f"{extra},medicine,dosage_mg,end_date,start_date"), (path, 2, "a,b,c,d,e,f,g,h,iron,5,,2026-01-02"), (path, 3, " \t ")]
    [row] = S.prescriptions(spark.createDataFrame(rows, "path string, line_no long, line string")).collect()
    assert (row.user_id, row.medicine, row.dosage_mg, row.end_date) == (7, "iron", 5.0, None)


def test_weekly_adherence_counts_a_day_once(spark):
    day = D(2026, 1, 5)
    log = spark.createDataFrame([(1, "iron", day, True, 5.0), (1, "iron", day, False, 0.0), (1, "iron", D(2026, 1, 6), False, 0.0)],
                                "user_id long, medicine string, date date, taken boolean, effective_dosage double")
    [row] = M.weekly_adherence(log).collect()
    assert (row.days_prescribed, row.days_taken, row.dose_taken_mg, row.adherence) == (2, 1, 5.0, 0.5)
