"""Quality, metering, fault and planning jobs against their reference SQL."""

from __future__ import annotations

import pytest

from aqualake.jobs import checks as cj
from aqualake.jobs import reference_sql as ref
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "schema_violations": (cj.schema_violations, ref.SCHEMA_VIOLATIONS_SQL),
    "null_violations": (cj.null_violations, ref.NULL_VIOLATIONS_SQL),
    "duplicate_keys": (cj.duplicate_keys, ref.DUPLICATE_KEYS_SQL),
    "orphan_keys": (cj.orphan_keys, ref.ORPHAN_KEYS_SQL),
    "dedup_readings": (cj.dedup_readings, ref.DEDUP_READINGS_SQL),
    "register_consistency": (cj.register_consistency, ref.REGISTER_CONSISTENCY_SQL),
    "register_delta": (cj.register_delta, ref.REGISTER_DELTA_SQL),
    "register_drops": (cj.register_drops, ref.REGISTER_DROPS_SQL),
    "running_register": (cj.running_register, ref.RUNNING_REGISTER_SQL),
    "reading_gaps": (cj.reading_gaps, ref.READING_GAPS_SQL),
    "late_entries": (cj.late_entries, ref.LATE_ENTRIES_SQL),
    "readings_before_installation": (cj.readings_before_installation, ref.READINGS_BEFORE_INSTALLATION_SQL),
    "fault_status_conflicts": (cj.fault_status_conflicts, ref.FAULT_STATUS_CONFLICTS_SQL),
    "data_quality_summary": (cj.data_quality_summary, ref.DATA_QUALITY_SUMMARY_SQL),
    "tariff_spelling_variants": (cj.tariff_spelling_variants, ref.TARIFF_SPELLING_VARIANTS_SQL),
    "subscribers_without_readings": (cj.subscribers_without_readings, ref.SUBSCRIBERS_WITHOUT_READINGS_SQL),
    "meters_per_subscriber": (cj.meters_per_subscriber, ref.METERS_PER_SUBSCRIBER_SQL),
    "stale_meters": (cj.stale_meters, ref.STALE_METERS_SQL),
    "same_day_readings": (cj.same_day_readings, ref.SAME_DAY_READINGS_SQL),
    "assign_reading_keys": (cj.assign_reading_keys, ref.ASSIGN_READING_KEYS_SQL),
    "reading_schedule": (cj.reading_schedule, ref.READING_SCHEDULE_SQL),
    "seasonal_expected_consumption": (cj.seasonal_expected_consumption, ref.SEASONAL_EXPECTED_CONSUMPTION_SQL),
    "fault_close_time": (cj.fault_close_time, ref.FAULT_CLOSE_TIME_SQL),
    "fault_duration_by_type": (cj.fault_duration_by_type, ref.FAULT_DURATION_BY_TYPE_SQL),
    "district_monthly_faults": (cj.district_monthly_faults, ref.DISTRICT_MONTHLY_FAULTS_SQL),
    "open_fault_backlog": (cj.open_fault_backlog, ref.OPEN_FAULT_BACKLOG_SQL),
    "concurrent_faults_peak": (cj.concurrent_faults_peak, ref.CONCURRENT_FAULTS_PEAK_SQL),
    "consumption_during_faults": (cj.consumption_during_faults, ref.CONSUMPTION_DURING_FAULTS_SQL),
    "district_fault_rate": (cj.district_fault_rate, ref.DISTRICT_FAULT_RATE_SQL),
    "meter_replacements": (cj.meter_replacements, ref.METER_REPLACEMENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, root).collect(), duck(root, sql), rel=1e-9)


def test_weighted_assign_is_stable_and_proportional(spark, sf001):
    a = {r["subscriber_id"]: r["group_label"] for r in cj.weighted_assign(spark, sf001).collect()}
    b = {r["subscriber_id"]: r["group_label"]
         for r in cj.weighted_assign(spark, sf001).repartition(3).collect()}
    assert a == b
    n_subs = duck(sf001, "SELECT count(DISTINCT subscriber_id) FROM subscribers")[0][0]
    assert len(a) == n_subs
    assert set(a.values()) <= {"A", "B", "C"}
