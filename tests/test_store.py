import datetime as dt
import tempfile

from wellspring.sources import store


def test_publish_replaces_and_failed_stage_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="store-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    path = store.table_path(root, "d", "l", "t")
    store.publish(spark, spark.createDataFrame([(1,), (1,)], "x long"), path)
    store.publish(spark, spark.createDataFrame([(2,), (2,)], "x long"), path)
    assert sorted(r.x for r in store.read(spark, path).collect()) == [2, 2]
    store.stage(spark.createDataFrame([(3,)], "x long"), path)
    assert sorted(r.x for r in store.read(spark, path).collect()) == [2, 2]


def test_months_replace_and_clear(spark):
    import datetime as dt

    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("v", T.LongType()), T.StructField("year_month", T.DateType())])
    root = tempfile.mkdtemp(prefix="months-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    jan, feb = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    store.write_months(spark.createDataFrame([(1, jan), (2, feb)], schema), root)
    store.write_months(spark.createDataFrame([(3, feb)], schema), root)
    assert sorted((r.v, r.year_month) for r in store.read_months(spark, root, schema).collect()) == [(1, jan), (3, feb)]
    store.write_months(spark.createDataFrame([], schema), root, ["2026-02-01"])
    assert [r.v for r in store.read_months(spark, root, schema).collect()] == [1]
    assert set(store._parts(spark, root)) == {"2026-01-01"}
    assert store.read_months(spark, root, schema, ["2026-01-01"]).count() == 1


def test_writing_a_whole_table_drops_other_months(spark, tmp_path):
    jan, feb = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    table = spark.createDataFrame([(1, jan), (2, feb)], "v long, year_month date")
    store.write_months(table, str(tmp_path / "t"))
    store.write_months(table.filter("v = 2"), str(tmp_path / "t"), whole=True)
    assert set(store._parts(spark, str(tmp_path / "t"))) == {"2026-02-01"}
    store.write_months(table.limit(0), str(tmp_path / "t"), whole=True)
    assert store.read_months(spark, str(tmp_path / "t"), table.schema).count() == 0
