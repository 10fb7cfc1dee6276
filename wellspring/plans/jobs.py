"""End-to-end refresh jobs: load, audit and publish whole layers.

Every job writes under a storage root (by default a fresh folder in the
session's shared folder, see :func:`wellspring.session.run_dir`) and
returns a small report or the published rows read back. Checks run on the
staged data; a table whose blocking check fails is staged but never
committed, so readers keep the previous version.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellspring.operators import geofence as geo
from wellspring.operators import medication as med
from wellspring.operators import quality as q
from wellspring.operators import sleep as sleep_ops
from wellspring.operators import visits as visit_ops
from wellspring.operators import vitals as vital_ops
from wellspring.operators.changes import LOCATION_MONTH, changed_partitions, diff_manifests
from wellspring.plans import medicine as medicine_sql
from wellspring.plans import people
from wellspring.plans import quality as quality_sql
from wellspring.plans import watch
from wellspring.plans import wearable as wearable_sql
from wellspring.plans.medicine import DEFAULT_AS_OF
from wellspring.plans.watch import CURRENT_LISTING, PREVIOUS_LISTING
from wellspring.schemas import SAMPLE_TABLES
from wellspring.session import run_dir
from wellspring.sources import location as loc
from wellspring.sources import medicine as med_src
from wellspring.sources import places
from wellspring.sources import request_log
from wellspring.sources import store
from wellspring.sources.exports import read_export_table
from wellspring.sources.listings import file_manifest
from wellspring.sources.scratch import written
from wellspring.sources.tables import read_table, spread_if_coarse
from wellspring.sources.wearable import arrival_report, bronze_table

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("check_passed", T.BooleanType()),
])


def _root(spark: SparkSession, store_root: str | None, name: str) -> str:
    return store_root or run_dir(spark, name)


def _stage_and_count(spark: SparkSession, df: DataFrame, path: str) -> tuple[str, DataFrame, int]:
    version = store.stage(df, path)
    staged = spark.read.parquet(f"{path}/{version}")
    return version, staged, staged.count()


# ---------------------------------------------------------------- wearable


def table_snapshot_write(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish bronze activity at ``<store>/wearable/bronze/activity``,
    replacing any earlier version, and read it back."""
    out = _root(spark, store_root, "snapshot")
    path = store.table_path(out, "wearable", "bronze", "activity")
    store.publish(spark, bronze_table(read_table(spark, root, "activity_samples"), "activity_samples"), path)
    return store.read(spark, path)


def bronze_samples(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish the bronze form of all sample tables at
    ``<store>/wearable/bronze/<table>``; returns the activity samples."""
    out = _root(spark, store_root, "bronze-samples")
    for t in SAMPLE_TABLES:
        store.publish(spark, bronze_table(read_table(spark, root, t), t), store.table_path(out, "wearable", "bronze", t))
    return store.read(spark, store.table_path(out, "wearable", "bronze", "activity_samples"))


def wearable_export_ingest(
    spark: SparkSession, root: str, store_root: str | None = None, exports: str | None = None
) -> DataFrame:
    """Land every raw sample table unchanged as a Parquet copy under
    ``<store>/wearable/raw/<table>`` and report, from the landed copies,
    rows and raw time range per table and device.

    The tables come from ``root``, or, with ``exports`` (a path or glob of
    SQLite phone databases), straight out of the exports; those copies carry
    ``source_path`` as well."""
    out = _root(spark, store_root, "landing")
    reports = []
    for t in SAMPLE_TABLES:
        path = store.table_path(out, "wearable", "raw", t)
        raw = read_export_table(spark, exports, t) if exports else read_table(spark, root, t)
        store.publish(spark, raw, path)
        reports.append(arrival_report(store.read(spark, path), t))
    return reduce(DataFrame.unionByName, reports)


def wearable_bronze_load(
    spark: SparkSession, root: str, floor: dt.datetime = q.TIMESTAMP_FLOOR, store_root: str | None = None
) -> DataFrame:
    """Bronze tables with schema, timestamp and range checks; a table is
    published only when all its checks pass."""
    out = _root(spark, store_root, "bronze")
    ranges = {t: (c, lo, li, hi, hin) for t, c, lo, li, hi, hin in q.RANGE_RULES}
    checks = []
    staged = {}
    for t in SAMPLE_TABLES:
        raw = read_table(spark, root, t)
        path = store.table_path(out, "wearable", "bronze", t)
        version = store.stage(bronze_table(raw, t), path)
        staged[t] = (path, version)
        bronze = spark.read.parquet(f"{path}/{version}")
        ts = q.timestamp_check(bronze, t, floor).select(
            F.lit(t).alias("table_name"), F.lit("timestamps").alias("check_name"), "rows", "passed"
        )
        drift_ok = not q.schema_drift(t, raw.schema)
        checks.append(ts.select("table_name", F.lit("schema").alias("check_name"), "rows", F.lit(drift_ok).alias("passed")))
        checks.append(ts)
        if t in ranges:
            c, lo, li, hi, hin = ranges[t]
            if c in bronze.columns:
                rc = q.range_check(bronze, t, c, lo, li, hi, hin)
            else:
                rc = ts.withColumn("passed", F.lit(False))
            checks.append(rc.select("table_name", F.lit("range").alias("check_name"), "rows", "passed"))
    report = reduce(DataFrame.unionByName, checks).collect()
    failed = {r.table_name for r in report if not r.passed}
    for t, (path, version) in staged.items():
        if t not in failed:
            store.commit(spark, path, version)
    return spark.createDataFrame(report, "table_name string, check_name string, rows bigint, passed boolean")


def wearable_silver_refresh(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the five silver tables from bronze samples; the nightly sleep
    and session tables publish only when their row checks pass."""
    out = _root(spark, store_root, "silver")

    def bronze(t: str) -> DataFrame:
        return bronze_table(read_table(spark, root, t), t)

    def path(name: str) -> str:
        return store.table_path(out, "wearable", "silver", name)

    report = []
    metrics = {c: bronze(vital_ops.METRICS[m][0]) for c, m in vital_ops.MINUTE_COLUMNS.items()}
    per_minute = vital_ops.per_minute_health_metrics(bronze("activity_samples"), metrics, bronze("battery_samples"))
    v, _, n = _stage_and_count(spark, per_minute, path("per_minute_health_metrics"))
    store.commit(spark, path("per_minute_health_metrics"), v)
    report.append(("per_minute_health_metrics", n, None))

    v, periods, n = _stage_and_count(spark, sleep_ops.sleep_periods(bronze("activity_samples")), path("sleep_periods"))
    store.commit(spark, path("sleep_periods"), v)
    report.append(("sleep_periods", n, None))

    v, duration, n = _stage_and_count(spark, sleep_ops.daily_sleep_duration(periods), path("daily_sleep_duration"))
    ok = q.sleep_duration_violations(duration).isEmpty()
    if ok:
        store.commit(spark, path("daily_sleep_duration"), v)
    report.append(("daily_sleep_duration", n, ok))

    dist = vital_ops.daily_heart_rate_distribution(bronze("activity_samples"))
    v, _, n = _stage_and_count(spark, dist, path("daily_heart_rate_distribution"))
    store.commit(spark, path("daily_heart_rate_distribution"), v)
    report.append(("daily_heart_rate_distribution", n, None))

    sessions = sleep_ops.sleep_sessions(read_table(spark, root, "sleep_session_blobs"))
    v, staged, n = _stage_and_count(spark, sessions, path("sleep_sessions"))
    ok = q.sleep_session_violations(staged).isEmpty()
    if ok:
        store.commit(spark, path("sleep_sessions"), v)
    report.append(("sleep_sessions", n, ok))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def wearable_gold_refresh(
    spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, store_root: str | None = None
) -> DataFrame:
    """Write the seven gold tables; sleep score statistics publish only when
    their row check passes. Silver inputs are staged once and reused."""
    out = _root(spark, store_root, "gold")

    def bronze(t: str) -> DataFrame:
        return bronze_table(read_table(spark, root, t), t)

    def path(name: str) -> str:
        return store.table_path(out, "wearable", "gold", name)

    activity = bronze("activity_samples")
    lines = read_table(spark, root, "medicine_files")
    _, periods, _ = _stage_and_count(spark, sleep_ops.sleep_periods(activity), store.table_path(out, "wearable", "silver", "sleep_periods"))
    _, sessions, _ = _stage_and_count(
        spark, sleep_ops.sleep_sessions(read_table(spark, root, "sleep_session_blobs")),
        store.table_path(out, "wearable", "silver", "sleep_sessions"),
    )
    log = med.medicine_log(med_src.prescriptions(lines), med_src.skips(lines), as_of)
    tables = {
        "steps_per_day": vital_ops.steps_per_day(activity),
        "daily_health_snapshot": vital_ops.daily_health_snapshot(
            activity, bronze("hrv_samples"), bronze("spo2_samples"), bronze("stress_samples"), bronze("temperature_samples")
        ),
        "steps_vs_stress": vital_ops.steps_vs_stress(activity, bronze("stress_samples")),
        "heart_rate_by_medication": med.heart_rate_by_medication(
            vital_ops.daily_heart_rate_distribution(activity), med.medication_state_by_date(log)
        ),
        "daily_sleep_schedule": sleep_ops.daily_sleep_schedule(periods),
    }
    report = []
    for name, df in tables.items():
        v, _, n = _stage_and_count(spark, df, path(name))
        store.commit(spark, path(name), v)
        report.append((name, n, None))
    v, stats, n = _stage_and_count(spark, sleep_ops.sleep_score_stats(sessions), path("sleep_score_stats"))
    ok = q.sleep_score_violations(stats).isEmpty()
    if ok:
        store.commit(spark, path("sleep_score_stats"), v)
    report.append(("sleep_score_stats", n, ok))
    duration = sleep_ops.daily_sleep_duration(periods)
    v, _, n = _stage_and_count(spark, sleep_ops.sleep_consistency(duration, stats), path("sleep_consistency"))
    store.commit(spark, path("sleep_consistency"), v)
    report.append(("sleep_consistency", n, None))
    return spark.createDataFrame(report, REPORT_SCHEMA)


SNAPSHOT_TABLES = ("activity_samples", "hrv_samples", "spo2_samples", "stress_samples", "temperature_samples")
#: Users are stored in so many parts; only those of changed users are rewritten.
USER_PARTS = 256


def store_snapshot(snapshot: DataFrame, path: str, replaced: list[str] = (), whole: bool = False) -> None:
    """Store daily health snapshots in parts by user."""
    part = F.pmod(F.xxhash64("USER_ID"), F.lit(USER_PARTS)).cast("int")
    store.write_parts(snapshot.withColumn("user_part", part), path, "user_part", replaced, whole)


def incremental_wearable_refresh(
    spark: SparkSession, root: str, previous: int = PREVIOUS_LISTING, current: int = CURRENT_LISTING, store_root: str | None = None
) -> DataFrame:
    """Bring the stored daily health snapshot up to date for the users whose
    phone export is new or changed between two listings.

    Their days are computed again from all their samples; other users' stored
    rows stay as they are. The list of exports is saved last, so a run that stops
    redoes the same users. Without a stored snapshot, one of all users is built.
    Returns the whole stored table.
    """
    out = _root(spark, store_root, "snapshot")
    path = store.table_path(out, "wearable", "gold", "daily_health_snapshot_by_user")
    samples = {t: bronze_table(read_table(spark, root, t), t) for t in SNAPSHOT_TABLES}
    schema = vital_ops.daily_health_snapshot(*samples.values()).schema
    if not store.has_parts(spark, path):
        store_snapshot(vital_ops.daily_health_snapshot(*samples.values()), path, whole=True)
    else:
        prev, cur = (read_table(spark, root, "object_listings").filter(F.col("listing_no") == n).select("key", "etag") for n in (previous, current))
        number = F.regexp_extract("key", r"^exports/u(\d+)/", 1).try_cast("bigint")
        users = written(diff_manifests(prev, cur).filter("changed and etag is not null").select(number.alias("USER_ID")).dropna().distinct(), "changed-users")
        parts = [str(r[0]) for r in users.select(F.pmod(F.xxhash64("USER_ID"), F.lit(USER_PARTS))).distinct().collect()]
        if parts:
            mine = [df.join(users, "USER_ID", "left_semi") for df in samples.values()]
            kept = store.read_parts(spark, path, schema, parts).join(users, "USER_ID", "left_anti")
            store_snapshot(kept.unionByName(vital_ops.daily_health_snapshot(*mine)), path, parts)
    store.publish(spark, file_manifest(read_table(spark, root, "object_listings"), current, "exports/", ""), store.table_path(out, "wearable", "raw", "manifest"))
    return store.read_parts(spark, path, schema)


def user_data_erasure(spark: SparkSession, root: str, user: int = 900000000001, store_root: str | None = None) -> DataFrame:
    """Write every source table without one person's rows and report what went.

    Battery rows carry no user: they go if their device appears in the other
    sample tables with this user and no other, which is decided before anything
    is removed. Files belong to the user whose folder they are in. The written
    tables are read again, and a row that should have gone is an error. Returns
    ``table_name``, ``removed`` and ``kept``; the tables are at
    ``<store>/erased/source/<table>``.
    """
    out = _root(spark, store_root, "erasure")
    with_user = [t for t in SAMPLE_TABLES if t != "battery_samples"]
    owners = reduce(DataFrame.unionByName, [
        read_table(spark, root, t).groupBy("DEVICE_ID").agg(F.min("USER_ID").alias("least"), F.max("USER_ID").alias("most")) for t in with_user])
    own = written(owners.groupBy("DEVICE_ID").agg(F.min("least").alias("least"), F.max("most").alias("most")).filter(
        (F.col("least") == user) & (F.col("most") == user)).select("DEVICE_ID", F.lit(True).alias("_mine")), "own-devices")
    folder = lambda column: F.get(F.split(column, "/"), F.lit(1)) == f"u{user}"
    rules = {t: F.col("USER_ID") == user for t in with_user} | {
        "battery_samples": F.col("_mine"), "location_log_lines": folder("path"), "medicine_files": folder("path"), "object_listings": folder("key")}

    def marked(df: DataFrame, table: str) -> DataFrame:
        if table == "battery_samples":
            df = df.join(own, "DEVICE_ID", "left").select(*df.columns, "_mine")
        return df.withColumn("_gone", F.coalesce(rules[table], F.lit(False))).drop("_mine")

    report = []
    for table in rules:
        source, path = read_table(spark, root, table), store.table_path(out, "erased", "source", table)
        store.publish(spark, marked(source, table).filter("not _gone").select(source.columns), path)
        left = marked(store.read(spark, path), table).agg(F.count(F.lit(1)), F.count_if("_gone")).first()
        if left[1]:
            raise RuntimeError(f"{left[1]} rows of user {user} are still in {table}")
        report.append((table, source.count() - left[0], left[0]))
    return spark.createDataFrame(report, "table_name string, removed bigint, kept bigint")


def daily_life_record(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF, store_root: str | None = None) -> DataFrame:
    """Publish one row for each user and day with all that is known about it,
    in place of the previous version, and read it back."""
    path = store.table_path(_root(spark, store_root, "people"), "people", "gold", "daily_life_record")
    store.publish(spark, people.daily_life_record(spark, root, as_of), path)
    return store.read(spark, path)


# ---------------------------------------------------------------- bucket listings


def source_change_watch(
    spark: SparkSession, root: str, previous: int = PREVIOUS_LISTING, current: int = CURRENT_LISTING, store_root: str | None = None
) -> DataFrame:
    """Store one run request per file set that changed since the last listing
    looked at, and only then move the cursor to ``current``, so a run that fails
    is repeated. Without a cursor the comparison starts at ``previous``. Returns
    the new requests; earlier ones stay in the log."""
    log = store.table_path(_root(spark, store_root, "watch"), "listings", "watch", "run_requests")
    seen = request_log.last_listing(spark, log)
    if seen != current:
        request_log.store_requests(spark, watch.source_change_watch(spark, root, seen or previous, current), log, current)
    return request_log.read_requests(spark, log).filter(F.col("listing_no") > (seen or previous)).drop("listing_no")


def source_watch_catch_up(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Work through every listing after the cursor, in order, each compared with
    the one before it and the first with an empty one. A listing's requests are
    stored before the cursor moves to it, so a run may stop anywhere and go on
    later without losing or repeating any. Returns the whole log."""
    log = store.table_path(_root(spark, store_root, "watch"), "listings", "watch", "run_requests")
    seen = request_log.last_listing(spark, log)
    numbers = read_table(spark, root, "object_listings").select("listing_no").distinct()
    if seen is not None:
        numbers = numbers.filter(F.col("listing_no") > seen)
    for (number,) in numbers.orderBy("listing_no").collect():
        request_log.store_requests(spark, watch.source_change_watch(spark, root, seen, number), log, number)
        seen = number
    return request_log.read_requests(spark, log).select("listing_no", "set_kind", "owner", "partition", "run_key")


# ---------------------------------------------------------------- geofences

FENCE_CHECKS = ("check_fence_names", "check_fence_kinds", "check_circle_radius", "check_rectangle_bounds",
                "geofence_overlaps")


def _fence_check_frames(fences_with_id: DataFrame) -> dict[str, DataFrame]:
    fences = fences_with_id.drop("fence_id")
    return {
        "check_fence_names": q.duplicate_fence_names(fences),
        "check_fence_kinds": q.invalid_fence_kinds(fences),
        "check_circle_radius": q.invalid_circle_radius(fences),
        "check_rectangle_bounds": q.invalid_rectangle_bounds(fences),
        "geofence_overlaps": geo.rectangle_overlaps(fences_with_id, id_col="fence_id"),
    }


def publish_fences(spark: SparkSession, files: DataFrame, out: str) -> tuple[DataFrame, list[tuple]]:
    """Stage the fence catalogue, publish what was rejected and why, run the five
    catalogue checks on the staged rows and commit only if all pass and every
    file could be read; the paths of unreadable ones are published as a table.
    Returns the staged fences and ``(check_name, passed, violations, published)``."""
    path = store.table_path(out, "places", "bronze", "points_of_interest")
    # Ids tell equal fences apart in the overlap check; they aren't published.
    audit_path = store.table_path(out, "places", "audit", "points_of_interest")
    with_id = spark.read.parquet(f"{audit_path}/{store.stage(places.points_of_interest(files, with_id=True), audit_path)}")
    version = store.stage(with_id.drop("fence_id"), path)
    staged = spark.read.parquet(f"{path}/{version}")
    store.publish(spark, places.rejected_fences(files), store.table_path(out, "places", "bronze", "rejected_fences"))
    unreadable_path = store.table_path(out, "places", "bronze", "unreadable_files")
    store.publish(spark, places.unreadable_files(files), unreadable_path)
    frames = _fence_check_frames(with_id)
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(n).alias("check_name"), "violations")
         for n, df in frames.items()],
    ).collect()
    passed = all(r.violations == 0 for r in counts) and store.read(spark, unreadable_path).isEmpty()
    if passed:
        store.commit(spark, path, version)
    return staged, [(r.check_name, r.violations == 0, r.violations, passed) for r in counts]


def fence_catalog_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Accepted fences of every file, published only if the checks pass."""
    staged, _ = publish_fences(spark, read_table(spark, root, "place_files"), _root(spark, store_root, "fences"))
    return staged


def validated_publish(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The catalogue's check report and whether it was published."""
    _, results = publish_fences(spark, read_table(spark, root, "place_files"), _root(spark, store_root, "fences"))
    return spark.createDataFrame(results, "check_name string, passed boolean, violations bigint, published boolean")


# ---------------------------------------------------------------- medicine


def medicine_daily_refresh(
    spark: SparkSession, root: str, as_of: dt.date | None = None, store_root: str | None = None
) -> DataFrame:
    """Parse, check and publish prescriptions and skips, then replace the
    adherence log up to ``as_of`` (today in local time by default)."""
    as_of = as_of or med.local_today()
    out = _root(spark, store_root, "medicine")
    lines = read_table(spark, root, "medicine_files")
    rx_path = store.table_path(out, "medicine", "bronze", "prescriptions")
    sk_path = store.table_path(out, "medicine", "bronze", "skips")
    store.publish(spark, med_src.prescriptions(lines), rx_path)
    store.publish(spark, med_src.skips(lines), sk_path)
    rx, sk = store.read(spark, rx_path), store.read(spark, sk_path)
    checks = {
        "orphaned_skips": med.orphaned_skips(rx, sk).isEmpty(),
        "check_future_skips": med.future_skips(sk, as_of).isEmpty(),
        "check_dosage_positive": bool(med.dosage_summary(rx).first()["passed"]),
    }
    store.publish(
        spark,
        spark.createDataFrame(list(checks.items()), "check_name string, passed boolean"),
        store.table_path(out, "medicine", "bronze", "checks"),
    )
    log_path = store.table_path(out, "medicine", "silver", "medicine_log")
    store.publish(spark, med.medicine_log(rx, sk, as_of), log_path)
    return store.read(spark, log_path)


# ---------------------------------------------------------------- location


def _month_of_path(path_col):
    return F.regexp_extract(path_col, loc.PATH_PATTERN, 3)


def ingest_months(spark: SparkSession, lines: DataFrame, path: str, months: list[str] | None) -> DataFrame:
    """Parse the lines of the given file months (all when None) and replace
    exactly those month partitions; a month left without rows has none.
    Returns the per-file audit."""
    selected = lines if months is None else lines.filter(_month_of_path(F.col("path")).isin(months))
    classified = loc.classify_lines(selected)
    records = classified.filter(F.col("status") == "kept").select(*loc.LOCATION_COLUMNS)
    store.write_months(records, path, [f"{m}-01" for m in months or ()], whole=months is None)
    return loc.ingest_audit(classified)


def location_ingest_audit(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Lines, kept lines and dropped lines per log file, plus a total row. The
    raw arrival stamps of the dropped lines are published beside the audit, at
    ``<store>/location/audit/dropped_arrivals``."""
    out = _root(spark, store_root, "location-audit")
    path, lines_path = (store.table_path(out, "location", "audit", name) for name in ("files", "lines"))
    classified = loc.classify_lines(spread_if_coarse(read_table(spark, root, "location_log_lines")))
    version = store.stage(classified.select("path", "user", "device", "status", F.when(F.col("status") == "dropped", F.col("raw_arrival")).alias("raw_arrival")), lines_path)
    lines = spark.read.parquet(f"{lines_path}/{version}")
    store.publish(spark, loc.dropped_arrivals(lines), store.table_path(out, "location", "audit", "dropped_arrivals"))
    store.publish(spark, loc.ingest_audit(lines), path)
    return store.read(spark, path)


def location_month_ingest(spark: SparkSession, root: str, month: str = "2026-02", store_root: str | None = None) -> DataFrame:
    """Parse one file month of every user and device into its partition."""
    out = _root(spark, store_root, "location")
    path = store.table_path(out, "location", "bronze", "location_records")
    audit = ingest_months(spark, spread_if_coarse(read_table(spark, root, "location_log_lines")), path, [month])
    store.publish(spark, audit, store.table_path(out, "location", "bronze", f"ingest_audit_{month}"))
    return store.read_months(spark, path, loc.LOCATION_SCHEMA, [f"{month}-01"])


ANNOTATED_SCHEMA = T.StructType(
    [f for f in loc.LOCATION_SCHEMA.fields if f.name not in geo.DEVICE_COLUMNS]
    + [T.StructField("point_of_interest", T.ArrayType(T.StringType())), T.StructField("area", T.StringType()),
       T.StructField("region", T.StringType()), T.StructField("territory", T.StringType())]
)


def annotate_months(spark: SparkSession, records_path: str, annotated_path: str, fences: DataFrame,
                    months: list[str] | None) -> None:
    """Re-annotate stored months (all when None) with the given fences."""
    records = store.read_months(spark, records_path, loc.LOCATION_SCHEMA, months)
    annotated = geo.annotate_pings(records, fences).select(*[f.name for f in ANNOTATED_SCHEMA.fields])
    store.write_months(annotated, annotated_path, months or (), whole=months is None)


def rebuild_visits(spark: SparkSession, annotated_path: str, visits_path: str) -> DataFrame:
    """Visits over every stored month, published only when no visit ends
    before it starts."""
    annotated = store.read_months(spark, annotated_path, ANNOTATED_SCHEMA)
    version = store.stage(visit_ops.poi_visit_spans(annotated), visits_path)
    staged = spark.read.parquet(f"{visits_path}/{version}")
    if visit_ops.visit_order_check(staged).first()["passed"]:
        store.commit(spark, visits_path, version)
    return staged


def _location_paths(out: str) -> tuple[str, str, str]:
    return (
        store.table_path(out, "location", "bronze", "location_records"),
        store.table_path(out, "location", "silver", "location_records_with_poi"),
        store.table_path(out, "location", "silver", "poi_visit_spans"),
    )


def location_full_backfill(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Rebuild typed pings, annotated pings and visits from every log file."""
    out = _root(spark, store_root, "location")
    records_path, annotated_path, visits_path = _location_paths(out)
    ingest_months(spark, spread_if_coarse(read_table(spark, root, "location_log_lines")), records_path, None)
    fences = places.points_of_interest(read_table(spark, root, "place_files"))
    annotate_months(spark, records_path, annotated_path, fences, None)
    return rebuild_visits(spark, annotated_path, visits_path)


def location_annotation_refresh(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Re-annotate every stored month with the current fence catalogue."""
    out = _root(spark, store_root, "location")
    records_path, annotated_path, _ = _location_paths(out)
    if store_root is None:
        ingest_months(spark, spread_if_coarse(read_table(spark, root, "location_log_lines")), records_path, None)
    fences = places.points_of_interest(read_table(spark, root, "place_files"))
    annotate_months(spark, records_path, annotated_path, fences, None)
    return store.read_months(spark, annotated_path, ANNOTATED_SCHEMA)


def incremental_location_refresh(
    spark: SparkSession,
    root: str,
    previous: int = PREVIOUS_LISTING,
    current: int = CURRENT_LISTING,
    store_root: str | None = None,
) -> DataFrame:
    """Re-ingest and re-annotate only the months whose files changed between
    two listings, drop vanished months, rebuild all visits, and save the
    current manifest last so a stopped run redoes the same months.

    Without ``store_root`` the store is first built in full from the same
    files, standing in for the state the previous listing produced.
    """
    out = _root(spark, store_root, "location")
    records_path, annotated_path, visits_path = _location_paths(out)
    lines = spread_if_coarse(read_table(spark, root, "location_log_lines"))
    fences = places.points_of_interest(read_table(spark, root, "place_files"))
    if store_root is None:
        ingest_months(spark, lines, records_path, None)
        annotate_months(spark, records_path, annotated_path, fences, None)
    listings = read_table(spark, root, "object_listings")
    prev = listings.filter(F.col("listing_no") == previous).select("key", "etag")
    cur = listings.filter(F.col("listing_no") == current).select("key", "etag")
    months = [r.partition[:7] for r in changed_partitions(prev, cur).select("partition").collect()]
    if months:
        # A month without a current file vanishes, even if its lines are still there.
        live = cur.select(F.regexp_extract("key", LOCATION_MONTH, 1).alias("month")).filter("month != ''").distinct()
        current_lines = lines.join(F.broadcast(live), _month_of_path(F.col("path")) == F.col("month"), "left_semi")
        ingest_months(spark, current_lines, records_path, months)
        annotate_months(spark, records_path, annotated_path, fences, [f"{m}-01" for m in months])
    visits = rebuild_visits(spark, annotated_path, visits_path)
    manifest = file_manifest(listings, current, "loc/", ".rec")
    store.publish(spark, manifest, store.table_path(out, "location", "bronze", "manifest"))
    return visits


def replace_month(spark: SparkSession, month_lines: DataFrame, path: str, month: str) -> DataFrame:
    """Rebuild one file month of the stored location table from the given
    lines, leave every other month as stored, and read the whole store back.
    A month left without kept lines has no partition."""
    ingest_months(spark, month_lines, path, [month])
    return store.read_months(spark, path, loc.LOCATION_SCHEMA)


def build_location_store(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Parse every log line into the month-partitioned location table."""
    ingest_months(spark, lines, path, None)


# Reference SQL (DuckDB) for the silver refresh report: each silver table's
# row count and, for the two checked tables, whether their row rules pass.
WEARABLE_SILVER_REFRESH_SQL = f"""
SELECT 'per_minute_health_metrics' AS table_name,
       (SELECT count(*) FROM ({wearable_sql.PER_MINUTE_HEALTH_METRICS_SQL})) AS row_count,
       CAST(NULL AS BOOLEAN) AS check_passed
UNION ALL SELECT 'sleep_periods', (SELECT count(*) FROM ({wearable_sql.SLEEP_PERIODS_SQL})), NULL
UNION ALL SELECT 'daily_sleep_duration', (SELECT count(*) FROM ({wearable_sql.DAILY_SLEEP_DURATION_SQL})),
                 (SELECT count(*) FROM ({quality_sql.CHECK_SLEEP_DURATION_SQL})) = 0
UNION ALL SELECT 'daily_heart_rate_distribution', (SELECT count(*) FROM ({wearable_sql.HEART_RATE_DISTRIBUTION_SQL})), NULL
UNION ALL SELECT 'sleep_sessions', (SELECT count(*) FROM ({wearable_sql.SLEEP_SESSIONS_SQL})),
                 (SELECT count(*) FROM ({quality_sql.CHECK_SLEEP_SESSIONS_SQL})) = 0
"""

# Reference SQL (DuckDB) for the gold refresh report (as of 2026-03-31).
WEARABLE_GOLD_REFRESH_SQL = f"""
SELECT 'steps_per_day' AS table_name, (SELECT count(*) FROM ({wearable_sql.STEPS_PER_DAY_SQL})) AS row_count,
       CAST(NULL AS BOOLEAN) AS check_passed
UNION ALL SELECT 'daily_health_snapshot', (SELECT count(*) FROM ({wearable_sql.DAILY_HEALTH_SNAPSHOT_SQL})), NULL
UNION ALL SELECT 'steps_vs_stress', (SELECT count(*) FROM ({wearable_sql.STEPS_VS_STRESS_SQL})), NULL
UNION ALL SELECT 'heart_rate_by_medication', (SELECT count(*) FROM ({medicine_sql.HEART_RATE_BY_MEDICATION_SQL})), NULL
UNION ALL SELECT 'daily_sleep_schedule', (SELECT count(*) FROM ({wearable_sql.DAILY_SLEEP_SCHEDULE_SQL})), NULL
UNION ALL SELECT 'sleep_score_stats', (SELECT count(*) FROM ({wearable_sql.SLEEP_SCORE_STATS_SQL})),
                 (SELECT count(*) FROM ({quality_sql.CHECK_SLEEP_SCORES_SQL})) = 0
UNION ALL SELECT 'sleep_consistency', (SELECT count(*) FROM ({wearable_sql.SLEEP_CONSISTENCY_SQL})), NULL
"""

# Reference SQL (DuckDB) for the bronze load report: per table the schema and
# timestamp verdicts, and per checked metric its range verdict.
WEARABLE_BRONZE_LOAD_SQL = f"""
WITH ts AS ({quality_sql.CHECK_TIMESTAMPS_SQL}),
rg AS ({quality_sql.CHECK_RANGES_SQL}),
drift AS ({quality_sql.CHECK_SCHEMA_DRIFT_SQL})
SELECT table_name, 'schema' AS check_name, "rows",
       NOT EXISTS (SELECT 1 FROM drift WHERE drift.table_name = ts.table_name) AS passed
FROM ts
UNION ALL SELECT table_name, 'timestamps', "rows", passed FROM ts
UNION ALL SELECT table_name, 'range', "rows", passed FROM rg
"""
