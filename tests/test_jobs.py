"""What jobs leave in their store besides the rows they return."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wellspring.plans import jobs, watch
from wellspring.schemas import SAMPLE_TABLES
from wellspring.sources import request_log, store

T0 = dt.datetime(2026, 3, 1)


def test_bronze_samples_publishes_every_table(spark, tmp_path):
    root = data_dir("sf0.001")
    jobs.bronze_samples(spark, root, str(tmp_path))
    for table in SAMPLE_TABLES:
        bronze = store.read(spark, f"{tmp_path}/wearable/bronze/{table}")
        assert dict(bronze.dtypes)["TIMESTAMP"] == "timestamp"
        assert bronze.count() == spark.read.parquet(f"{root}/{table}.parquet").count()


def test_change_watch_continues_from_its_cursor(spark, tmp_path):
    root = data_dir("sf0.001")
    assert jobs.source_change_watch(spark, root, store_root=str(tmp_path)).count() > 0
    assert jobs.source_change_watch(spark, root, store_root=str(tmp_path)).count() == 0


def test_ingest_audit_lists_dropped_stamps(spark, tmp_path):
    audit = jobs.location_ingest_audit(spark, data_dir("sf0.01"), str(tmp_path))
    stamps = store.read(spark, f"{tmp_path}/location/audit/dropped_arrivals")
    assert stamps.count() == audit.filter("path is null").first().dropped > 0


def test_readers_keep_the_last_good_fences(spark, tmp_path):
    """The files are made up; the second set holds a damaged one."""
    home = {"type": "Feature", "properties": {"name": "home", "kind": "area", "radius_m": 50}, "geometry": {"type": "Point", "coordinates": [1.0, 2.0]}}
    work = home | {"properties": home["properties"] | {"name": "work"}}

    def files(*rows):
        return spark.createDataFrame(rows, "path string, content string")

    def text(*features):
        return json.dumps({"type": "FeatureCollection", "features": features})

    def names():
        return [r["name"] for r in store.read(spark, f"{tmp_path}/places/bronze/points_of_interest").collect()]

    _, report = jobs.publish_fences(spark, files(("a", text(home)), ("b", text())), str(tmp_path))
    assert all(published for *_, published in report) and names() == ["home"]
    _, report = jobs.publish_fences(spark, files(("a", text(work)), ("b", text(home)[:-9])), str(tmp_path))
    assert not any(published for *_, published in report) and names() == ["home"]
    assert [r.path for r in store.read(spark, f"{tmp_path}/places/bronze/unreadable_files").collect()] == ["b"]
    jobs.publish_fences(spark, files(("a", text(work))), str(tmp_path))
    assert names() == ["work"]


def test_catch_up_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    root, whole = data_dir("sf0.001"), str(tmp_path / "whole")
    rows = lambda df: sorted(map(tuple, df.collect()))
    want = rows(jobs.source_watch_catch_up(spark, root, whole))
    numbers = sorted({row[0] for row in want})
    for before, number in zip([None, *numbers], numbers):
        pair = rows(watch.source_change_watch(spark, root, before, number))
        assert [row[1:] for row in want if row[0] == number] == pair
    assert rows(jobs.source_watch_catch_up(spark, root, whole)) == want

    store_requests, calls = request_log.store_requests, []

    def stop_in_third(spark, requests, path, number):
        calls.append(number)
        if len(calls) == 3:  # stopped after the requests were written, before the cursor moved
            requests.selectExpr(f"{number}L listing_no", "*", "'lost' attempt").write.mode("append").parquet(f"{path}/requests")
            raise KeyboardInterrupt
        store_requests(spark, requests, path, number)

    monkeypatch.setattr(request_log, "store_requests", stop_in_third)
    with pytest.raises(KeyboardInterrupt):
        jobs.source_watch_catch_up(spark, root, str(tmp_path / "stopped"))
    monkeypatch.undo()
    assert rows(jobs.source_watch_catch_up(spark, root, str(tmp_path / "stopped"))) == want


def test_erasure_leaves_exactly_the_other_rows(spark, tmp_path):
    root, user = data_dir("sf0.001"), 900000000001
    report = {r.table_name: (r.removed, r.kept) for r in jobs.user_data_erasure(spark, root, user, str(tmp_path)).collect()}
    assert len(report) == 11 and report["activity_samples"][0] > 0
    owners = {}
    for table in SAMPLE_TABLES:
        if table != "battery_samples":
            for row in spark.read.parquet(f"{root}/{table}.parquet").select("DEVICE_ID", "USER_ID").distinct().collect():
                owners.setdefault(row.DEVICE_ID, set()).add(row.USER_ID)
    for table, (removed, kept) in report.items():
        before = spark.read.parquet(f"{root}/{table}.parquet")
        column = next(c for c in ("USER_ID", "DEVICE_ID", "path", "key") if c in before.columns)
        mine = {"USER_ID": lambda v: v == user, "DEVICE_ID": lambda v: owners.get(v) == {user}}.get(column, lambda v: v.split("/")[1:2] == [f"u{user}"])
        want = Counter(str(row) for row in before.collect() if not mine(row[column]))
        assert Counter(map(str, store.read(spark, f"{tmp_path}/erased/source/{table}").collect())) == want
        assert (removed, kept) == (before.count() - want.total(), want.total())


def test_incremental_refresh_from_an_older_store(spark, tmp_path):
    """Made-up files: January is edited, February vanishes, March stays."""
    line = lambda day, lat: f'2026-{day}T10:00:00Z\t*\t{{"_type": "location", "tst": 1768000000, "lat": {lat}, "lon": 2.0}}'
    table = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tmp_path}/data/{name}.parquet")
    path, out = "loc/u1/d1/2026-{}.rec".format, str(tmp_path / "store")
    lines = [(path("01"), line("01-05", 1.0)), (path("02"), line("02-05", 1.0)), (path("03"), line("03-05", 1.0))]
    table("location_log_lines", lines, "path string, line string")
    table("place_files", [("a", "{}")], "path string, content string")
    keys = [(3, path("01"), "old"), (3, path("02"), "same"), (3, path("03"), "same"), (4, path("01"), "new"), (4, path("03"), "same")]
    table("object_listings", [(*k, 1, T0) for k in keys], "listing_no bigint, key string, etag string, size bigint, last_modified timestamp")
    jobs.location_full_backfill(spark, f"{tmp_path}/data", out)
    table("location_log_lines", [(path("01"), line("01-05", 5.0)), lines[1], (path("03"), line("03-05", 9.0))], "path string, line string")
    for _ in range(2):
        jobs.incremental_location_refresh(spark, f"{tmp_path}/data", 3, 4, out)
        for stored, schema in zip(jobs._location_paths(out), (jobs.loc.LOCATION_SCHEMA, jobs.ANNOTATED_SCHEMA)):
            found = store.read_months(spark, stored, schema).select(F.month("year_month"), "lat").collect()
            assert sorted(map(tuple, found)) == [(1, 5.0), (3, 1.0)] and set(store._parts(spark, stored)) == {"2026-01-01", "2026-03-01"}
