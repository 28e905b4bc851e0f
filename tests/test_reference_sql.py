"""Each job matches its independently written reference SQL on the sample extracts."""

from __future__ import annotations

import pytest

from aqualake.jobs import anomalies, reports, warehouse
from aqualake.jobs import reference_sql as ref
from tests.conftest import assert_same_rows, duck

CASES = {
    "consumption_by_neighborhood": (reports.consumption_by_neighborhood, ref.CONSUMPTION_BY_NEIGHBORHOOD_SQL),
    "monthly_consumption": (reports.monthly_consumption, ref.MONTHLY_CONSUMPTION_SQL),
    "faults_by_district": (reports.faults_by_district, ref.FAULTS_BY_DISTRICT_SQL),
    "consumption_by_tariff": (reports.consumption_by_tariff, ref.CONSUMPTION_BY_TARIFF_SQL),
    "consumption_by_season": (reports.consumption_by_season, ref.CONSUMPTION_BY_SEASON_SQL),
    "dim_neighborhood": (warehouse.dim_neighborhood, ref.DIM_NEIGHBORHOOD_SQL),
    "dim_subscriber": (warehouse.dim_subscriber, ref.DIM_SUBSCRIBER_SQL),
    "dim_date": (warehouse.dim_date, ref.DIM_DATE_SQL),
    "fact_consumption": (warehouse.fact_consumption, ref.FACT_CONSUMPTION_SQL),
    "fact_fault": (warehouse.fact_fault, ref.FACT_FAULT_SQL),
    "subscriber_baseline": (anomalies.subscriber_baseline, ref.SUBSCRIBER_BASELINE_SQL),
    "reading_zscores": (anomalies.reading_zscores, ref.READING_ZSCORES_SQL),
    "detect_anomalies": (anomalies.detect_anomalies, ref.DETECT_ANOMALIES_SQL),
    "top_anomalies": (anomalies.top_anomalies, ref.TOP_ANOMALIES_SQL),
    "anomaly_report": (anomalies.anomaly_report, ref.ANOMALY_REPORT_SQL),
    "anomalies_by_neighborhood": (anomalies.anomalies_by_neighborhood, ref.ANOMALIES_BY_NEIGHBORHOOD_SQL),
}

DROP = {"detect_anomalies": ["detected_at"]}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_dir

    root = data_dir(folder)
    fn, sql = CASES[name]
    df = fn(spark, root)
    df = df.drop(*DROP.get(name, []))
    assert_same_rows(df.collect(), duck(root, sql), rel=1e-6)
