import hashlib
import json

from wellspring.operators import changes as C
from wellspring.sources import listings

M = "key string, etag string"


def digest(pairs):
    return hashlib.md5(json.dumps(sorted(pairs)).encode()).hexdigest()


def test_changed_and_vanished_months(spark):
    prev = spark.createDataFrame([("loc/u1/d1/2026-01.rec", '"a"'), ("loc/u1/d1/2026-02.rec", '"b"'),
                                  ("loc/u1/d1/2026-03.rec", '"c"'), ("loc/u1-0.rec", '"z"')], M)
    cur = spark.createDataFrame([("loc/u1/d1/2026-01.rec", '"a"'), ("loc/u1/d1/2026-02.rec", '"B"'),
                                 ("loc/u2/d2/2026-02.rec", '"x"'), ("loc/u1-0.rec", '"y"')], M)
    got = {r.partition: r.run_key for r in C.changed_partitions(prev, cur).collect()}
    feb = [("loc/u1/d1/2026-02.rec", '"B"'), ("loc/u2/d2/2026-02.rec", '"x"')]
    assert got == {
        "2026-02-01": "2026-02-01::" + digest(feb),
        "2026-03-01": "2026-03-01::" + hashlib.md5(b"[]").hexdigest(),
    }


def test_set_key_joins_etags_in_member_order(spark):
    from pyspark.sql import functions as F

    diff = C.diff_manifests(spark.createDataFrame([], M), spark.createDataFrame([("skips", "b"), ("prescriptions", "a")], M))
    out = C.changed_sets(diff, {"set_kind": F.lit("medicine")}, F.col("key")).first()
    assert out.run_key == "a-b" and out.changed is True


def test_manifest_filters_exactly(spark):
    import datetime as dt

    rows = [(4, "loc/a.rec", '"1"', 5, dt.datetime(2026, 1, 1)), (4, "loc/a.REC", '"2"', 5, dt.datetime(2026, 1, 1)),
            (3, "loc/b.rec", '"3"', 5, dt.datetime(2026, 1, 1)), (4, "med/x.rec", '"4"', 5, dt.datetime(2026, 1, 1))]
    df = spark.createDataFrame(rows, "listing_no long, key string, etag string, size long, last_modified timestamp")
    assert [r.key for r in listings.file_manifest(df, 4).collect()] == ["loc/a.rec"]
