import sqlite3

from wellspring.sources import exports as X


def _export(path, with_rate_column=True, with_battery=True):
    # A small phone database made up for the test.
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE HUAMI_EXTENDED_ACTIVITY_SAMPLE (TIMESTAMP INTEGER, DEVICE_ID INTEGER, USER_ID INTEGER, "
                "RAW_INTENSITY INTEGER, STEPS INTEGER, RAW_KIND INTEGER, HEART_RATE INTEGER, UNKNOWN1 INTEGER, "
                "SLEEP INTEGER, DEEP_SLEEP INTEGER, REM_SLEEP INTEGER, EXTRA TEXT)")
    con.executemany("INSERT INTO HUAMI_EXTENDED_ACTIVITY_SAMPLE VALUES (?,?,?,?,?,?,?,?,?,?,?,?)", [
        (1_767_225_600, 1, 1, 10, 5, 1, 70, 0, 0, 0, 0, "x"),
        (1_767_225_660, 1, 1, None, None, 120, 255, None, 1, 0, 0, None),
        (1_767_225_660, 1, 1, None, None, 120, 255, None, 1, 0, 0, None),
    ])
    cols = "TIMESTAMP INTEGER, DEVICE_ID INTEGER, USER_ID INTEGER, UTC_OFFSET INTEGER" + (", RATE INTEGER" if with_rate_column else "")
    con.execute(f"CREATE TABLE HUAMI_SLEEP_RESPIRATORY_RATE_SAMPLE ({cols})")
    con.execute("INSERT INTO HUAMI_SLEEP_RESPIRATORY_RATE_SAMPLE (TIMESTAMP, DEVICE_ID, USER_ID, UTC_OFFSET) VALUES (1000, 1, 1, 0)")
    con.execute("CREATE TABLE HUAMI_SLEEP_SESSION_SAMPLE (TIMESTAMP INTEGER, DEVICE_ID INTEGER, USER_ID INTEGER, DATA BLOB)")
    con.execute("INSERT INTO HUAMI_SLEEP_SESSION_SAMPLE VALUES (2000, 1, 1, ?)", (bytes([0, 255, 7]),))
    if with_battery:
        con.execute("CREATE TABLE BATTERY_LEVEL (TIMESTAMP INTEGER, DEVICE_ID INTEGER, LEVEL INTEGER, BATTERY_INDEX INTEGER)")
        con.execute("INSERT INTO BATTERY_LEVEL VALUES (1767225600, 1, 80, 0)")
    con.commit()
    con.close()


def test_reads_every_export_with_repeats_missing_columns_and_tables(spark, tmp_path):
    _export(tmp_path / "phone-a.db")
    _export(tmp_path / "phone-b.db", with_rate_column=False, with_battery=False)
    glob = str(tmp_path / "*.db")
    activity = X.read_export_table(spark, glob, "activity_samples")
    assert activity.columns[-1] == "source_path" and "EXTRA" not in activity.columns
    rows = activity.collect()
    assert len(rows) == 6
    assert sorted({r.source_path.rsplit("/", 1)[-1] for r in rows}) == ["phone-a.db", "phone-b.db"]
    assert sorted((r.RAW_KIND, r.STEPS) for r in rows if r.source_path.endswith("phone-a.db")) == [(1, 5), (120, None), (120, None)]
    rates = {r.source_path.rsplit("/", 1)[-1]: r.RATE for r in X.read_export_table(spark, glob, "respiration_samples").collect()}
    assert rates == {"phone-a.db": None, "phone-b.db": None}
    battery = X.read_export_table(spark, glob, "battery_samples").collect()
    assert [(r.LEVEL, r.source_path.rsplit("/", 1)[-1]) for r in battery] == [(80, "phone-a.db")]
    blobs = X.read_export_table(spark, glob, "sleep_session_blobs").collect()
    assert [bytes(r.DATA) for r in blobs] == [bytes([0, 255, 7])] * 2
    assert X.read_export_table(spark, glob, "hrv_samples").count() == 0


def test_export_tables_feed_the_bronze_jobs(spark, tmp_path):
    from wellspring.operators import sleep as S
    from wellspring.sources.wearable import bronze_table

    _export(tmp_path / "phone.db")
    activity = bronze_table(X.read_export_table(spark, str(tmp_path / "*.db"), "activity_samples"), "activity_samples")
    assert S.sleep_periods(activity).count() == 0
    assert activity.where("HEART_RATE = 255").count() == 2


def test_export_ingest_job_lands_tables_from_exports(spark, tmp_path):
    from wellspring.plans import jobs

    _export(tmp_path / "phone.db")
    _export(tmp_path / "other.db", with_battery=False)
    report = jobs.wearable_export_ingest(
        spark, str(tmp_path / "unused"), store_root=str(tmp_path / "store"), exports=str(tmp_path / "*.db")
    )
    counts = {(r["table_name"], r["source_path"].rsplit("/", 1)[-1]): r["rows"] for r in report.collect()}
    assert counts[("activity_samples", "phone.db")] == 3 and counts[("activity_samples", "other.db")] == 3
    assert counts[("battery_samples", "phone.db")] == 1 and ("battery_samples", "other.db") not in counts
    assert not any(t == "hrv_samples" for t, _ in counts)


def test_export_schema_drift_per_export(spark, tmp_path):
    _export(tmp_path / "phone-a.db")
    _export(tmp_path / "phone-b.db", with_rate_column=False, with_battery=False)
    drift = X.export_schema_drift(spark, str(tmp_path / "*.db"))
    assert drift.columns == list(X.DRIFT_COLUMNS)
    got = {(r.source_path.rsplit("/", 1)[-1], r.table_name, r.column, r.problem) for r in drift.collect()}
    assert ("phone-a.db", "activity_samples", "EXTRA", "unexpected") in got
    assert ("phone-b.db", "respiration_samples", "RATE", "missing") in got
    assert ("phone-a.db", "respiration_samples", "RATE", "missing") not in got
    assert ("phone-b.db", "battery_samples", "LEVEL", "missing") in got
    assert ("phone-a.db", "battery_samples", "LEVEL", "missing") not in got
    assert not any(p == "type" for _, t, _, p in got if t == "activity_samples")
