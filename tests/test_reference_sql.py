"""Each job compared with its DuckDB reference SQL on the sf0.01 tables."""

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from wellspring.plans import history, jobs, location, medicine, people, quality, watch, wearable


def future_skips_at_data_end(spark, folder):
    return medicine.check_future_skips(spark, folder, dt.date(2026, 3, 31))


CASES = [
    (jobs.bronze_samples, wearable.BRONZE_ACTIVITY_SQL),
    (jobs.wearable_export_ingest, wearable.EXPORT_ARRIVALS_SQL),
    (wearable.steps_per_day, wearable.STEPS_PER_DAY_SQL),
    (wearable.daily_heart_rate_distribution, wearable.HEART_RATE_DISTRIBUTION_SQL),
    (wearable.daily_heart_rate_quantiles, wearable.HEART_RATE_QUANTILES_SQL),
    (wearable.resample_mean, wearable.RESAMPLE_MEAN_SQL),
    (wearable.steps_vs_stress, wearable.STEPS_VS_STRESS_SQL),
    (wearable.daily_health_snapshot, wearable.DAILY_HEALTH_SNAPSHOT_SQL),
    (wearable.per_minute_health_metrics, wearable.PER_MINUTE_HEALTH_METRICS_SQL),
    (wearable.sleep_periods, wearable.SLEEP_PERIODS_SQL),
    (wearable.daily_sleep_duration, wearable.DAILY_SLEEP_DURATION_SQL),
    (wearable.daily_sleep_schedule, wearable.DAILY_SLEEP_SCHEDULE_SQL),
    (wearable.sleep_sessions, wearable.SLEEP_SESSIONS_SQL),
    (wearable.sleep_stage_totals, wearable.SLEEP_STAGE_TOTALS_SQL),
    (wearable.sleep_score_stats, wearable.SLEEP_SCORE_STATS_SQL),
    (wearable.sleep_consistency, wearable.SLEEP_CONSISTENCY_SQL),
    (wearable.sleep_session_stage_report, wearable.SLEEP_SESSION_STAGE_REPORT_SQL),
    (watch.changed_sources, watch.CHANGED_SOURCES_SQL),
    (jobs.source_change_watch, watch.SOURCE_CHANGE_WATCH_SQL),
    (jobs.location_full_backfill, location.POI_VISIT_SPANS_SQL),
    (jobs.incremental_location_refresh, location.POI_VISIT_SPANS_SQL),
    (jobs.location_annotation_refresh, location.LOCATION_RECORDS_WITH_POI_SQL),
    (jobs.table_snapshot_write, wearable.BRONZE_ACTIVITY_SQL),
    (jobs.fence_catalog_load, location.POINTS_OF_INTEREST_SQL),
    (jobs.location_month_ingest, location.LOCATION_MONTH_INGEST_SQL),
    (jobs.wearable_silver_refresh, jobs.WEARABLE_SILVER_REFRESH_SQL),
    (jobs.wearable_gold_refresh, jobs.WEARABLE_GOLD_REFRESH_SQL),
    (jobs.wearable_bronze_load, jobs.WEARABLE_BRONZE_LOAD_SQL),
    (jobs.validated_publish, quality.VALIDATED_PUBLISH_SQL),
    (quality.check_ranges, quality.CHECK_RANGES_SQL),
    (quality.check_schema_drift, quality.CHECK_SCHEMA_DRIFT_SQL),
    (quality.check_sleep_duration, quality.CHECK_SLEEP_DURATION_SQL),
    (quality.check_sleep_sessions, quality.CHECK_SLEEP_SESSIONS_SQL),
    (quality.check_sleep_scores, quality.CHECK_SLEEP_SCORES_SQL),
    (watch.file_manifest, watch.FILE_MANIFEST_SQL),
    (medicine.prescription_csv_ingest, medicine.PRESCRIPTIONS_SQL),
    (medicine.medicine_log, medicine.MEDICINE_LOG_SQL),
    (medicine.medication_state_by_date, medicine.MEDICATION_STATE_SQL),
    (medicine.orphaned_skips, medicine.ORPHANED_SKIPS_SQL),
    (future_skips_at_data_end, medicine.FUTURE_SKIPS_SQL),
    (medicine.check_dosage_positive, medicine.DOSAGE_CHECK_SQL),
    (medicine.heart_rate_by_medication, medicine.HEART_RATE_BY_MEDICATION_SQL),
    (medicine.medication_adherence_weekly, medicine.MEDICATION_ADHERENCE_WEEKLY_SQL),
    (wearable.sleep_stages, wearable.SLEEP_STAGES_SQL),
    (wearable.sleep_session_overlaps, wearable.SLEEP_SESSION_OVERLAPS_SQL),
    (wearable.sleep_session_rejects, wearable.SLEEP_SESSION_REJECTS_SQL),
    (wearable.sleep_night_coverage, wearable.SLEEP_NIGHT_COVERAGE_SQL),
    (wearable.nightly_resting_heart_rate, wearable.NIGHTLY_RESTING_HEART_RATE_SQL),
    (quality.check_timestamps, quality.CHECK_TIMESTAMPS_SQL),
    (location.location_records, location.LOCATION_RECORDS_SQL),
    (jobs.location_ingest_audit, location.LOCATION_INGEST_AUDIT_SQL),
    (location.location_gap_report, location.LOCATION_GAP_REPORT_SQL),
    (watch.changed_partitions, watch.CHANGED_PARTITIONS_SQL),
    (location.fences, location.POINTS_OF_INTEREST_SQL),
    (location.geofence_circle_join, location.GEOFENCE_CIRCLE_JOIN_SQL),
    (location.geofence_rectangle_join, location.GEOFENCE_RECTANGLE_JOIN_SQL),
    (location.location_records_with_poi, location.LOCATION_RECORDS_WITH_POI_SQL),
    (location.poi_visit_spans, location.POI_VISIT_SPANS_SQL),
    (location.check_visit_order, location.CHECK_VISIT_ORDER_SQL),
    (location.daily_place_time, location.DAILY_PLACE_TIME_SQL),
    (quality.check_fence_names, quality.CHECK_FENCE_NAMES_SQL),
    (quality.check_fence_kinds, quality.CHECK_FENCE_KINDS_SQL),
    (quality.check_circle_radius, quality.CHECK_CIRCLE_RADIUS_SQL),
    (quality.check_rectangle_bounds, quality.CHECK_RECTANGLE_BOUNDS_SQL),
    (quality.geofence_overlaps, quality.GEOFENCE_OVERLAPS_SQL),
    (people.vitals_by_place, people.VITALS_BY_PLACE_SQL),
    (people.place_to_place_trips, people.PLACE_TO_PLACE_TRIPS_SQL),
    (people.personal_baseline_alerts, people.PERSONAL_BASELINE_ALERTS_SQL),
    (people.medication_effect, people.MEDICATION_EFFECT_SQL),
    (jobs.daily_life_record, people.DAILY_LIFE_RECORD_SQL),
    (people.metric_correlations, people.METRIC_CORRELATIONS_SQL),
    (wearable.weekday_sleep_pattern, wearable.WEEKDAY_SLEEP_PATTERN_SQL),
    (wearable.daily_wear_coverage, wearable.DAILY_WEAR_COVERAGE_SQL),
    (location.rejected_fences, location.REJECTED_FENCES_SQL),
    (location.location_dropped_arrivals, location.LOCATION_DROPPED_ARRIVALS_SQL),
    (history.sample_timeline, history.SAMPLE_TIMELINE_SQL),
    (history.wearable_quarantine_load, history.WEARABLE_QUARANTINE_SQL),
]

# Jobs that read only the small geofence files, compared at the largest scale too.
FENCE_CASES = [
    (location.rejected_fences, location.REJECTED_FENCES_SQL),
    (location.fences, location.POINTS_OF_INTEREST_SQL),
    (quality.check_fence_names, quality.CHECK_FENCE_NAMES_SQL),
    (quality.check_fence_kinds, quality.CHECK_FENCE_KINDS_SQL),
    (quality.check_circle_radius, quality.CHECK_CIRCLE_RADIUS_SQL),
    (quality.check_rectangle_bounds, quality.CHECK_RECTANGLE_BOUNDS_SQL),
    (quality.geofence_overlaps, quality.GEOFENCE_OVERLAPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    df = job(spark, folder)
    con = duck(folder)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    assert cols == df.columns
    assert_same_rows(df, rel.fetchall(), cols)


@pytest.mark.parametrize("job,sql", FENCE_CASES, ids=[c[0].__name__ for c in FENCE_CASES])
def test_fence_jobs_match_reference_sql_at_sf01(spark, job, sql):
    folder = data_dir("sf0.1")
    df = job(spark, folder)
    rel = duck(folder).execute(sql)
    cols = [d[0] for d in rel.description]
    assert cols == df.columns
    assert_same_rows(df, rel.fetchall(), cols)


SHUFFLED_FENCE_CASES = [
    (location.geofence_circle_join, location.GEOFENCE_CIRCLE_JOIN_SQL),
    (location.location_records_with_poi, location.LOCATION_RECORDS_WITH_POI_SQL),
]


@pytest.mark.parametrize("job,sql", SHUFFLED_FENCE_CASES, ids=[c[0].__name__ for c in SHUFFLED_FENCE_CASES])
def test_fence_joins_without_broadcast_match_reference_sql(spark, monkeypatch, job, sql):
    from wellspring.operators import geofence

    monkeypatch.setattr(geofence, "BROADCAST_MAX_BYTES", 0)
    folder = data_dir("odd")
    df = job(spark, folder)
    rel = duck(folder).execute(sql)
    cols = [d[0] for d in rel.description]
    assert_same_rows(df, rel.fetchall(), cols)


# Row-rule checks whose violations only occur in the largest tables.
SLEEP_RULE_CASES = [
    (quality.check_sleep_duration, quality.CHECK_SLEEP_DURATION_SQL),
    (quality.check_sleep_sessions, quality.CHECK_SLEEP_SESSIONS_SQL),
    (quality.check_sleep_scores, quality.CHECK_SLEEP_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", SLEEP_RULE_CASES, ids=[c[0].__name__ for c in SLEEP_RULE_CASES])
def test_sleep_rules_match_reference_sql_at_sf01(spark, job, sql):
    folder = data_dir("sf0.1")
    df = job(spark, folder)
    rel = duck(folder).execute(sql)
    cols = [d[0] for d in rel.description]
    assert cols == df.columns
    assert_same_rows(df, rel.fetchall(), cols)


def test_schema_drift_matches_reference_sql_on_drifted_tables(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    source = data_dir("sf0.001")
    for name in ("activity_samples", "temperature_samples", "respiration_samples", "hrv_samples", "stress_samples",
                 "spo2_samples", "battery_samples", "sleep_session_blobs"):
        table = pq.read_table(f"{source}/{name}.parquet")
        if name == "activity_samples":
            # Drift made up for the test: a dropped, an added, a retyped and two swapped columns.
            table = table.drop(["UNKNOWN1"]).append_column("EXTRA", pa.array(["x"] * table.num_rows))
            table = table.set_column(table.schema.get_field_index("STEPS"), "STEPS",
                                     table.column("STEPS").cast(pa.float64()))
            order = table.column_names
            i, j = order.index("DEVICE_ID"), order.index("USER_ID")
            order[i], order[j] = order[j], order[i]
            table = table.select(order)
        pq.write_table(table, tmp_path / f"{name}.parquet")
    df = quality.check_schema_drift(spark, str(tmp_path))
    rel = duck(str(tmp_path)).execute(quality.CHECK_SCHEMA_DRIFT_SQL)
    cols = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert cols == df.columns and len(want) >= 5
    assert_same_rows(df, want, cols)
