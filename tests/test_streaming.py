import os
import tempfile

from wellspring.plans import wearable
from wellspring.streaming import jobs


def test_sleep_stream_restart_adds_nothing(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="stream-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    first = jobs.sleep_periods_stream(spark, folder, store_root=out)
    n = first.count()
    again = jobs.sleep_periods_stream(spark, folder, store_root=out)
    batch = wearable.sleep_periods(spark, folder)
    assert again.count() == n == batch.count()
    assert again.select(*batch.columns).exceptAll(batch).count() == 0


def test_location_stream_equals_batch(spark):
    from wellspring.plans import location

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="stream-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    streamed = jobs.location_records_stream(spark, folder, store_root=out)
    streamed = jobs.location_records_stream(spark, folder, store_root=out)
    batch = location.location_records(spark, folder)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_location_stream_reads_a_folder_of_files(spark, tmp_path):
    from wellspring.plans import location

    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "location_log_lines.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(str(tmp_path / "in" / "location_log_lines.parquet"))
    streamed = jobs.location_records_stream(spark, str(tmp_path / "in"), store_root=str(tmp_path / "out"))
    assert streamed.count() == location.location_records(spark, str(tmp_path / "in")).count() > 0


def test_late_pings_revise_visits_and_each_bucket_keeps_one_file(spark, tmp_path):
    from pyspark.sql import functions as F

    from wellspring.plans import location
    from wellspring.streaming.refresh import DEVICE_BUCKETS

    # Fence and pings are made up for this test: 200 devices, each at home at
    # minutes 0 and 40; the ping of minute 20 arrives later and joins the two visits.
    root, out = str(tmp_path / "in"), tmp_path / "out"
    home = ('{"type": "FeatureCollection", "features": [{"type": "Feature", "properties": {"name": "home", "kind": '
            '"point-of-interest", "radius_m": 100}, "geometry": {"type": "Point", "coordinates": [10.0, 50.0]}}]}')
    spark.createDataFrame([("places/a.geojson", home)], "path string, content string").write.parquet(f"{root}/place_files.parquet")

    def land(*minutes):
        ping = F.format_string('2026-01-05T00:00:00Z\t*\t{"_type":"location","tst":%d,"lat":50.0,"lon":10.0}', F.col("minute") * 60 + 1767571200)
        pings = spark.range(200).withColumn("minute", F.explode(F.array(*map(F.lit, minutes))))
        lines = pings.select(F.format_string("loc/u%d/d1/2026-01.rec", "id").alias("path"), ping.alias("line"))
        lines.write.mode("append").parquet(f"{root}/location_log_lines.parquet")
        return jobs.poi_visit_spans_stream(spark, root, store_root=str(out))

    assert land(0, 40).count() == 400
    revised = land(20)
    assert {(r.duration_minutes, r.point_of_interest) for r in revised.collect()} == {(40, "home")}
    assert revised.count() == 200
    assert revised.exceptAll(location.poi_visit_spans(spark, root)).count() == 0
    assert len(list(out.glob("poi_visit_spans/bucket=*/*.parquet"))) <= DEVICE_BUCKETS


def test_late_readings_revise_minutes_and_each_day_is_stored_in_one_file(spark, tmp_path):
    from pyspark.sql import functions as F

    from wellspring.plans import wearable
    from wellspring.schemas import SAMPLE_TABLES, sample_schema

    # Samples are made up for this test: eight exports, each with ten days of
    # five devices; some values are null and some rows come twice.
    root, out = str(tmp_path / "in"), tmp_path / "out"
    minutes = spark.range(0, 10 * 1440, 97).select((F.col("id") * 60 + 1767571200).alias("at"))
    samples = minutes.crossJoin(spark.range(5).withColumnRenamed("id", "who"))
    known = {"DEVICE_ID": F.col("who"), "USER_ID": F.col("who") % 2, "HEART_RATE": F.when(F.col("who") != 3, F.lit(255) - F.col("who"))}

    def land(table, rows, unit=1000, files=1):
        schema = sample_schema(table)
        value = {"TIMESTAMP": F.col("at") * unit} | known
        columns = [value.get(c.name, F.col("who") + 1).cast(c.dataType).alias(c.name) for c in schema]
        rows.select(*columns).repartition(files).write.mode("append").parquet(f"{root}/{table}.parquet")

    def minute_rows():
        streamed = jobs.per_minute_health_metrics_stream(spark, root, store_root=str(out))
        batch = wearable.per_minute_health_metrics(spark, root)
        assert streamed.count() == batch.count() > 0
        assert streamed.select(*batch.columns).exceptAll(batch).count() == 0
        return streamed

    for table in SAMPLE_TABLES:
        if table not in ("activity_samples", "sleep_session_blobs"):
            land(table, samples.limit(0))
    land("activity_samples", samples.union(samples.limit(20)), unit=1, files=8)
    assert minute_rows().where("HRV IS NOT NULL").count() == 0
    assert len(list(out.glob("minute_rows/day=*/batch_id=*/*.parquet"))) == 10

    land("hrv_samples", samples.where("at < 1767571200 + 86400"))
    assert minute_rows().where("HRV IS NOT NULL").select(F.to_date("MINUTE")).distinct().count() == 1
    land("hrv_samples", samples.limit(0))
    minute_rows()
