"""A hand-worked utility where every expected result is known in advance.

All names, readings and faults below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from aqualake.jobs import Extract
from aqualake.jobs import anomalies as aj
from aqualake.jobs import reports as rj
from aqualake.jobs import warehouse as wj
from aqualake.plans import planning as pl
from aqualake.plans import quality as q
from aqualake.schemas import OPERATIONAL_RULES

DAYS = [dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 3, 1), dt.date(2025, 6, 1), dt.date(2025, 7, 1),
        dt.date(2025, 9, 1)]
SUBSCRIBERS = {  # id: (neighborhood, tariff, consumptions by day)
    1: (1, "Konut", ["10", "10", "10", "10", "10", "40"]),
    2: (2, "Ticari", ["20", "20", "20", "20", "20", "2"]),
    3: (3, "Konut", ["9", "9", "9", "9", "10", "14"]),
    4: (3, "Resmi", ["7.25"]),
    5: (2, "Konut", ["5", "5", "5"]),
}


def _rows(order=None):
    readings, registers = [], {}
    for sid, (_, _, values) in SUBSCRIBERS.items():
        values = list(values) if order is None or sid != 3 else [values[i] for i in order]
        for pos, value in enumerate(values, start=1):
            meter = 31 if sid == 3 and pos >= 4 else 10 * sid
            registers[meter] = registers.get(meter, D("100.00")) + D(value)
            readings.append((100 * sid + pos, meter, DAYS[pos - 1], registers[meter], D(value)))
    return readings


def write_utility(spark, readings=None, subscribers=None):
    root = tempfile.mkdtemp(prefix="golden-", dir=spark.conf.get("spark.checkpoint.dir"))
    ts = dt.datetime
    tables = {
        "neighborhoods": [(1, "Merkez", "Kuzey"), (2, "Sahil", "Kuzey"), (3, "Merkez", "Güney"), (4, "Tepe", "Güney")],
        "subscribers": [(sid, f"Subscriber {sid}", None, nb, tariff, dt.date(2020, 1, 1), None)
                        for sid, (nb, tariff, _) in SUBSCRIBERS.items() if subscribers is None or sid in subscribers],
        "meters": [(10 * sid, sid, None, dt.date(2020, 1, 1)) for sid in SUBSCRIBERS] + [(31, 3, None, dt.date(2020, 1, 1))],
        "readings": readings if readings is not None else _rows(),
        "faults": [
            (1, 1, None, ts(2025, 1, 1, 8), ts(2025, 1, 1, 9, 30), "Kapalı", None),
            (2, 2, None, ts(2025, 2, 10, 23), ts(2025, 2, 12, 1), "Kapalı", None),
            (3, 1, None, ts(2025, 2, 10, 10), None, "Devam Ediyor", None),
            (4, 3, None, ts(2025, 6, 15, 12), None, "Açık", None),
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, OPERATIONAL_RULES[name].schema).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def golden(spark):
    return write_utility(spark)


def _tuples(df):
    return [tuple(r) for r in df.collect()]


def test_calendar_ids_ascend_with_date(spark, golden):
    got = [(r["date_id"], r["date"]) for r in wj.dim_date(spark, golden).orderBy("date_id").collect()]
    expected = [dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 10), dt.date(2025, 3, 1),
                dt.date(2025, 6, 1), dt.date(2025, 6, 15), dt.date(2025, 7, 1), dt.date(2025, 9, 1)]
    assert got == list(enumerate(expected, start=1))


def test_consumption_fact(spark, golden):
    fact = wj.fact_consumption(spark, golden)
    assert fact.count() == 22
    assert fact.agg(F.sum("consumption")).first()[0] == D("274.25")
    assert sorted(r["fact_id"] for r in fact.collect()) == list(range(1, 23))


def test_fault_fact(spark, golden):
    got = sorted(_tuples(wj.fact_fault(spark, golden).select("date_id", "duration_hours")),
                 key=lambda r: (r[0], r[1] is None, r[1]))
    assert got == [(2, D("1.50")), (3, D("26.00")), (3, None), (6, None)]


def test_detector_flags_exactly_two_deviations(spark, golden):
    got = _tuples(aj.detect_anomalies(spark, golden).orderBy("reading_id").select(
        "anomaly_id", "reading_id", "subscriber_mean", "subscriber_std", "z_score", "anomaly_type"))
    assert got == [(1, 106, D("15.00"), D("12.25"), D("2.04"), "Yüksek Tüketim"),
                   (2, 206, D("17.00"), D("7.35"), D("-2.04"), "Düşük Tüketim"),
                   (3, 306, D("10.00"), D("2.00"), D("2.00"), "Yüksek Tüketim")]
    assert [r["reading_id"] for r in aj.top_anomalies(spark, golden).collect()] == [106, 206, 306]


def test_dashboard_reports(spark, golden):
    assert _tuples(rj.consumption_by_neighborhood(spark, golden)) == [
        ("Sahil", "Kuzey", D("117.00")), ("Merkez", "Kuzey", D("90.00")), ("Merkez", "Güney", D("67.25"))]
    assert _tuples(rj.monthly_consumption(spark, golden)) == [
        ("2024-12", D("51.25")), ("2025-01", D("44.00")), ("2025-03", D("44.00")), ("2025-06", D("39.00")),
        ("2025-07", D("40.00")), ("2025-09", D("56.00"))]
    assert _tuples(rj.faults_by_district(spark, golden)) == [("Kuzey", 3, D("13.75")), ("Güney", 1, None)]
    assert _tuples(rj.consumption_by_tariff(spark, golden)) == [
        ("Ticari", D("17.00"), 6), ("Konut", D("11.00"), 15), ("Resmi", D("7.25"), 1)]
    assert _tuples(rj.consumption_by_season(spark, golden)) == [
        ("Sonbahar", D("18.67")), ("Yaz", D("13.17")), ("İlkbahar", D("11.00")), ("Kış", D("10.58"))]


def test_anomaly_reports(spark, golden):
    assert [r["anomaly_id"] for r in aj.anomaly_report(spark, golden).collect()] == [1, 3, 2]
    assert _tuples(aj.anomalies_by_neighborhood(spark, golden)) == [("Merkez", 2), ("Sahil", 1)]


def test_no_flag_leaves_an_empty_table_with_its_schema(spark):
    root = write_utility(spark, readings=[r for r in _rows() if r[0] // 100 in (4, 5)])
    from aqualake.jobs import pipelines as pj
    out = pj.detect_anomalies(spark, root)
    assert out.count() == 0
    assert out.columns == ["anomaly_id", "reading_id", "subscriber_id", "neighborhood_id", "date_id", "consumption",
                           "subscriber_mean", "subscriber_std", "z_score", "anomaly_type", "detected_at"]


def test_defaults_fill_only_omitted_columns(spark, golden):
    faults = Extract(spark, golden).faults
    filled = q.apply_defaults(faults.drop("status"), "faults")
    assert {r["status"] for r in filled.collect()} == {"Açık"}
    explicit = faults.withColumn("status", F.lit(None).cast("string"))
    assert {r["status"] for r in q.apply_defaults(explicit, "faults").collect()} == {None}


def test_schedule_steps_thirty_days(spark, golden):
    meters = Extract(spark, golden).meters.where("meter_id = 10")
    days = [r["scheduled_on"] for r in pl.reading_schedule(meters, as_of="2025-03-15").orderBy("period").collect()]
    assert days[0] == dt.date(2024, 3, 6) and days[-1] == dt.date(2025, 1, 30)
    assert dt.date(2024, 12, 1) in days and dt.date(2024, 12, 31) in days
    assert not any(d.month == 2 for d in days)
