import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wellspring.operators.series import day_bucket, with_neighbours

T0 = dt.datetime(2026, 3, 1, 0, 0)
SCHEMA = "k string, ts timestamp, v long"


def random_series(rnd):
    rows, seen = [], set()
    for key in ("a", "b", "c"):
        t = T0
        for _ in range(300):
            # Mostly short steps, sometimes whole empty days in between.
            t += dt.timedelta(minutes=rnd.choice([1, 7, 59, 600, 1440, 4000]))
            v = rnd.choice([None, 1, 2, 3])
            if (key, t, v) not in seen:
                seen.add((key, t, v))
                rows.append((key, t, v))
    return rows


def test_matches_plain_lag_and_lead(spark):
    rows = random_series(random.Random(11))
    df = spark.createDataFrame(rows, SCHEMA)
    got = with_neighbours(df, ["k"], ["ts", "v"], day_bucket("ts"), prev=["v", "ts"], next=["ts"])
    w = Window.partitionBy("k").orderBy("ts", "v")
    want = df.select(
        "*", F.lag("v").over(w).alias("prev_v"), F.lag("ts").over(w).alias("prev_ts"),
        F.lead("ts").over(w).alias("next_ts"),
    )
    cols = ["k", "ts", "v", "prev_v", "prev_ts", "next_ts"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_single_row_and_ends_of_series(spark):
    df = spark.createDataFrame([("a", T0, 1), ("b", T0, 1), ("b", T0 + dt.timedelta(days=9), 2)], SCHEMA)
    out = {(r.k, r.v): (r.prev_v, r.next_v) for r in with_neighbours(df, ["k"], ["ts"], day_bucket("ts"), prev=["v"], next=["v"]).collect()}
    assert out == {("a", 1): (None, None), ("b", 1): (None, 2), ("b", 2): (1, None)}


def test_no_neighbours_requested_keeps_rows(spark):
    df = spark.createDataFrame([("a", T0, 1), ("a", T0 + dt.timedelta(days=1), None)], SCHEMA)
    assert sorted(map(tuple, with_neighbours(df, ["k"], ["ts"], day_bucket("ts")).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_row_index_counts_copies_across_days(spark):
    from wellspring.operators.series import with_row_index

    rows = random_series(random.Random(3))
    rows = rows + rows[:40] + rows[:5]
    df = spark.createDataFrame(rows, SCHEMA)
    got = with_row_index(df, ["k"], ["ts", "v"], day_bucket("ts"))
    want = df.select("*", (F.row_number().over(Window.partitionBy("k").orderBy("ts", "v")) - 1).alias("index"))
    cols = ["k", "ts", "v", "index"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(map(tuple, want.select(*cols).collect()), key=str)


def test_operators_on_empty_input(spark):
    from wellspring.operators import sleep as S
    from wellspring.operators import visits as V
    from wellspring.operators.series import with_row_index

    empty = spark.createDataFrame([], SCHEMA)
    assert with_neighbours(empty, ["k"], ["ts"], day_bucket("ts"), prev=["v"], next=["v"]).count() == 0
    assert with_row_index(empty, ["k"], ["ts"], day_bucket("ts")).count() == 0
    activity = spark.createDataFrame([], "USER_ID long, DEVICE_ID long, TIMESTAMP timestamp, RAW_KIND long")
    assert S.sleep_periods(activity).count() == 0
    pings = spark.createDataFrame([], "user string, device string, timestamp timestamp, point_of_interest array<string>")
    assert V.poi_visit_spans(pings).count() == 0
    assert V.ping_gap_report(pings).count() == 0
    blobs = spark.createDataFrame([], "TIMESTAMP long, DEVICE_ID long, USER_ID long, DATA binary")
    assert S.sleep_sessions(blobs).count() == 0 and S.sleep_session_rejects(blobs).count() == 0
    sessions = spark.createDataFrame([], "USER_ID long, DEVICE_ID long, sstart timestamp, send timestamp")
    assert S.sleep_session_overlaps(sessions).count() == 0


def test_inner_and_edge_rows_share_one_shuffle(spark):
    df = spark.range(500).select(F.col("id").alias("id"), F.timestamp_seconds(F.col("id") * 7000).alias("ts")).distinct()
    linked = with_neighbours(df.withColumn("k", F.col("id") % 3), ["k"], ["ts", "id"], day_bucket("ts"), prev=["id"])
    assert {r.id - r.prev_id for r in linked.where("prev_id IS NOT NULL").collect()} == {3}
    linked.collect()
    assert "ReusedExchange" in linked._jdf.queryExecution().executedPlan().toString()
