"""Physical plans stay JVM-side, prune columns at the scan and shuffle readings once."""

from __future__ import annotations

import pytest

from aqualake.jobs import analytics, anomalies, checks, reports, warehouse

PYTHON_EXEC = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = {
    "consumption_by_neighborhood": reports.consumption_by_neighborhood,
    "consumption_by_tariff": reports.consumption_by_tariff,
    "fact_consumption": warehouse.fact_consumption,
    "reading_zscores": anomalies.reading_zscores,
    "top_anomalies": anomalies.top_anomalies,
    "rolling_consumption_average": analytics.rolling_consumption_average,
    "median_consumption_by_tariff": analytics.median_consumption_by_tariff,
    "running_register": checks.running_register,
    "concurrent_faults_peak": checks.concurrent_faults_peak,
    "consumption_during_faults": checks.consumption_during_faults,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_the_plan(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert not any(op in plan for op in PYTHON_EXEC), plan


def test_reports_read_only_the_columns_they_need(spark, sf0001):
    plan = _plan(reports.monthly_consumption(spark, sf0001))
    readings_scans = [line for line in plan.splitlines() if "readings.parquet" in line]
    assert readings_scans
    for line in readings_scans:
        assert "register_value" not in line
    assert "PushedFilters: [IsNotNull(consumption)" in plan


def test_fact_build_shuffles_readings_once(spark, sf0001):
    plan = _plan(reports.monthly_consumption(spark, sf0001))
    # Exactly one exchange of reading rows (the repeat removal); the owner table is broadcast.
    assert plan.count("Exchange hashpartitioning(reading_id") == 1
    assert "BroadcastHashJoin" in plan
