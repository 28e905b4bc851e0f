"""Warehouse builds, resumption, refresh, ingestion and increments."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aqualake.jobs import anomalies as aj
from aqualake.jobs import warehouse as wj
from aqualake.jobs import reference_sql as ref
from aqualake.pipelines import dashboard as dash
from aqualake.pipelines import ingest as ing
from aqualake.pipelines import warehouse as wp
from aqualake.plans import warehouse as wh
from aqualake.jobs import Extract
from aqualake.sources import tables as tb
from tests.conftest import assert_same_rows, duck


def _fresh(spark, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=spark.conf.get("spark.checkpoint.dir"))


def _table(spark, target, name):
    return tb.read_current(spark, target, name).collect()


def test_build_writes_each_table_as_its_query_defines_it(spark, sf0001):
    target = _fresh(spark, "build")
    audit = {r["table_name"]: r["row_count"] for r in wp.build_warehouse(spark, sf0001, target).collect()}
    assert set(audit) == set(wp.WAREHOUSE_ORDER)
    for name, job in (("dim_neighborhood", wj.dim_neighborhood), ("dim_subscriber", wj.dim_subscriber),
                      ("dim_date", wj.dim_date), ("fact_consumption", wj.fact_consumption),
                      ("fact_fault", wj.fact_fault)):
        stored = _table(spark, target, name)
        assert len(stored) == audit[name]
        assert_same_rows(stored, job(spark, sf0001).collect())


def test_rebuild_leaves_the_warehouse_unchanged(spark, sf0001):
    target = _fresh(spark, "rebuild")
    first = sorted(wp.build_warehouse(spark, sf0001, target).collect())
    before = {t: _table(spark, target, t) for t in wp.WAREHOUSE_ORDER}
    second = sorted(wp.build_warehouse(spark, sf0001, target).collect())
    assert first == second
    for t in wp.WAREHOUSE_ORDER:
        assert_same_rows(_table(spark, target, t), before[t])


@pytest.mark.parametrize("complete", [0, 3, 6])
def test_resume_equals_an_uninterrupted_build(spark, sf0001, complete):
    full = _fresh(spark, "full")
    expected = sorted(wp.build_warehouse(spark, sf0001, full).collect())
    target = _fresh(spark, "stopped")
    stopped = wp.Build(spark, sf0001, target)
    for name in wp.WAREHOUSE_ORDER[:complete]:
        stopped.write(name)
    if complete < len(wp.WAREHOUSE_ORDER):
        partial = wp.WAREHOUSE_ORDER[complete]
        stopped.plans[partial]().limit(3).write.parquet(f"{target}/{partial}/stopped-write")
    got = sorted(wp.resume_build(spark, sf0001, target).collect())
    assert got == expected
    for t in wp.WAREHOUSE_ORDER:
        assert_same_rows(_table(spark, target, t), _table(spark, full, t))
    assert sorted(wp.resume_build(spark, sf0001, target).collect()) == expected


def test_quarantine_holds_every_excluded_reading(spark, odd):
    target = _fresh(spark, "quarantine")
    audit = {r["table_name"]: r["row_count"] for r in wp.build_warehouse(spark, odd, target).collect()}
    q = tb.read_current(spark, target, "quarantine")
    distinct_readings = duck(odd, "SELECT count(*) FROM (SELECT DISTINCT * FROM readings)")[0][0]
    quarantined = q.where(F.col("table_name") == "readings").count()
    assert quarantined + audit["fact_consumption"] == distinct_readings
    reasons = {r["reason"] for r in q.select("reason").distinct().collect()}
    assert "null_consumption" in reasons and "unknown_meter" in reasons


def test_nightly_refresh_reports_every_stage(spark, sf0001):
    target = _fresh(spark, "nightly")
    audit = {r["table_name"]: r["row_count"] for r in wp.nightly_refresh(spark, sf0001, target).collect()}
    assert audit["anomalies"] == aj.detect_anomalies(spark, sf0001).count()
    again = {r["table_name"]: r["row_count"] for r in wp.nightly_refresh(spark, sf0001, target).collect()}
    assert audit == again


def _copy_with(spark, src, dst, table, df):
    """A copy of the sample extract where one table is replaced by ``df``."""
    os.makedirs(dst, exist_ok=True)
    for t in ("neighborhoods", "subscribers", "meters", "readings", "faults"):
        if t == table:
            df.write.parquet(f"{dst}/{t}.parquet")
        else:
            pq.write_table(pq.read_table(f"{src}/{t}.parquet"), f"{dst}/{t}.parquet")


def test_ingest_splits_every_distinct_row(spark, odd):
    target = _fresh(spark, "ingest")
    counts = {}
    for r in ing.ingest(spark, odd, target).collect():
        counts.setdefault(r["table_name"], 0)
        counts[r["table_name"]] += r["row_count"]
    for t, n in counts.items():
        assert n == duck(odd, f"SELECT count(*) FROM (SELECT DISTINCT * FROM {t})")[0][0]
    q = tb.read_current(spark, target, "quarantine")
    assert set(q.columns) >= {"table_name", "row_key", "reason", "row"}


def test_append_keeps_ids_skips_loaded_rows_and_adds_new_days(spark, sf0001):
    target = _fresh(spark, "append")
    ex = Extract(spark, sf0001)
    early = ex.facts.where(F.col("read_on") < F.lit("2024-07-01").cast("date"))
    late = ex.facts.where(F.col("read_on") >= F.lit("2024-07-01").cast("date"))
    calendar = ex.calendar.where(F.col("date") < F.lit("2024-07-01").cast("date"))
    wp.write_warehouse_table(spark, target, "dim_date", calendar)
    wp.write_warehouse_table(spark, target, "fact_consumption", wh.fact_consumption(early, calendar))
    before = {r["reading_id"]: r["fact_id"] for r in _table(spark, target, "fact_consumption")}
    added = wp.append_facts(spark, target, late)
    assert wp.append_facts(spark, target, late) == 0
    after = {r["reading_id"]: r["fact_id"] for r in _table(spark, target, "fact_consumption")}
    assert all(after[k] == v for k, v in before.items())
    new_ids = sorted(after[k] for k in after if k not in before)
    m = len(before)
    assert new_ids == list(range(m + 1, m + added + 1))
    assert len(after) == ex.facts.count()
    days = tb.read_current(spark, target, "dim_date")
    assert days.count() == days.select("date_id").distinct().count() == days.select("date").distinct().count()
    monthly = (tb.read_current(spark, target, "fact_consumption").join(days, "date_id")
               .groupBy(F.trunc("date", "month").alias("month")).agg(F.sum("consumption").alias("total")))
    expected = ex.facts.groupBy(F.trunc("read_on", "month").alias("month")).agg(F.sum("consumption").alias("total"))
    assert_same_rows(monthly.collect(), expected.collect())


def test_upsert_is_idempotent(spark, sf0001):
    target = _fresh(spark, "upsert")
    dim = Extract(spark, sf0001).dim_subscriber
    wp.write_warehouse_table(spark, target, "dim_subscriber", dim.where("subscriber_id % 3 != 0"))
    changes = dim.where("subscriber_id % 2 = 0").withColumn("tariff", F.lit("Ticari"))
    wp.upsert_dimension(spark, target, "dim_subscriber", changes, "subscriber_id")
    once = _table(spark, target, "dim_subscriber")
    wp.upsert_dimension(spark, target, "dim_subscriber", changes, "subscriber_id")
    assert_same_rows(_table(spark, target, "dim_subscriber"), once)
    ids = [r["subscriber_id"] for r in once]
    assert len(ids) == len(set(ids))
    assert all(r["tariff"] == "Ticari" for r in once if r["subscriber_id"] % 2 == 0)


def test_detector_job_stores_what_it_returns(spark, sf001):
    from aqualake.jobs import pipelines as pj
    got = pj.detect_anomalies(spark, sf001).drop("detected_at")
    assert_same_rows(got.collect(), duck(sf001, ref.DETECT_ANOMALIES_SQL), rel=1e-6)


def test_build_audit_matches_reference_sql(spark, odd):
    target = _fresh(spark, "audit")
    assert_same_rows(wp.build_warehouse(spark, odd, target).collect(), duck(odd, ref.BUILD_WAREHOUSE_SQL))


def test_ingest_audit_matches_reference_sql(spark, odd):
    target = _fresh(spark, "ingest-audit")
    assert_same_rows(ing.ingest(spark, odd, target).collect(), duck(odd, ref.INGEST_OPERATIONAL_TABLES_SQL))


def _fewer_readings(spark, sf0001):
    root = _fresh(spark, "input") + "/extract"
    _copy_with(spark, sf0001, root, "readings", spark.read.parquet(f"{sf0001}/readings.parquet").where("reading_id % 2 = 0"))
    return root


def test_resuming_on_new_input_equals_a_fresh_build(spark, sf0001):
    target, fresh, smaller = _fresh(spark, "stale"), _fresh(spark, "fresh"), _fewer_readings(spark, sf0001)
    wp.build_warehouse(spark, smaller, target)
    got = sorted(wp.resume_build(spark, sf0001, target).collect())
    assert got == sorted(wp.build_warehouse(spark, sf0001, fresh).collect())
    for t in wp.WAREHOUSE_ORDER:
        assert_same_rows(_table(spark, target, t), _table(spark, fresh, t))


def test_a_stopped_build_leaves_the_earlier_warehouse_whole(spark, sf0001, monkeypatch):
    target, smaller = _fresh(spark, "failing"), _fewer_readings(spark, sf0001)
    wp.build_warehouse(spark, smaller, target)
    before = {t: _table(spark, target, t) for t in wp.WAREHOUSE_ORDER}
    write = wp.Build.write

    def fail_late(build, table):
        if table == "fact_fault":
            raise RuntimeError("stopped for the test")
        write(build, table)

    monkeypatch.setattr(wp.Build, "write", fail_late)
    with pytest.raises(RuntimeError):
        wp.build_warehouse(spark, sf0001, target)
    for t in wp.WAREHOUSE_ORDER:
        assert_same_rows(_table(spark, target, t), before[t])
    monkeypatch.undo()
    full = {r["table_name"]: r["row_count"] for r in wp.resume_build(spark, sf0001, target).collect()}
    assert full["fact_consumption"] == len(_table(spark, target, "fact_consumption")) > len(before["fact_consumption"])


def test_half_written_notes_are_passed_over(spark):
    root = _fresh(spark, "notes")
    tb.write_version(spark, root, "numbers", spark.range(3))
    with open(f"{root.removeprefix('file:')}/_manifests/000000000009-cut.json", "w") as out:
        out.write('{"numbers": {"pa')
    assert tb.read_current(spark, root, "numbers").count() == 3
    tb.write_version(spark, root, "numbers", spark.range(5))
    assert tb.read_current(spark, root, "numbers").count() == 5


def test_detector_replaces_its_table_and_counts_what_it_read(spark, sf0001):
    from aqualake.jobs import pipelines as pj
    from aqualake.session import lasting_dir
    first, second = pj.detect_anomalies(spark, sf0001), pj.detect_anomalies(spark, sf0001)
    version = tb.published(spark, lasting_dir(spark, "anomalies", sf0001), "anomalies")
    assert first.inputFiles() != second.inputFiles()
    assert version["rows"] == second.count() == first.count()
    assert version["rows_read"] == Extract(spark, sf0001).facts.count()


def test_a_loaded_batch_equals_a_full_build(spark, odd):
    target, full = _fresh(spark, "batch"), _fresh(spark, "full")
    ex, build = Extract(spark, odd), wp.Build(spark, odd, target)
    late, started = F.col("read_on") >= "2024-03-01", F.to_date("started_at") >= "2024-03-01"
    build.extract.readings, build.extract.faults = ex.readings.where(~late), ex.faults.where(~started)
    build.finish()
    before = {t: _table(spark, target, t) for t in wp.WAREHOUSE_ORDER}
    added = {r["table_name"]: r["row_count"] for r in
             wp.load_batch(ex, target, ex.readings.where(late), ex.faults.where(started)).collect()}
    after = {t: _table(spark, target, t) for t in wp.WAREHOUSE_ORDER}
    assert all(added.values()) and all(len(after[t]) == len(before[t]) + added.get(t, 0) for t in wp.WAREHOUSE_ORDER)
    for table in ("dim_date", "fact_consumption", "fact_fault"):
        assert set(before[table]) <= set(after[table])
        assert sorted(row[0] for row in after[table]) == list(range(1, len(after[table]) + 1))
    wp.build_warehouse(spark, odd, full)
    for table in ("fact_consumption", "fact_fault"):
        both = [tb.read_current(spark, place, table).join(tb.read_current(spark, place, "dim_date").select("date_id", "date"),
                                                          "date_id").drop("fact_id", "date_id").collect() for place in (target, full)]
        assert_same_rows(*both)
    assert sorted(map(str, after["quarantine"])) == sorted(map(str, _table(spark, full, "quarantine")))
    again = wp.load_batch(ex, target, ex.readings.where(late), ex.faults.where(started)).collect()
    assert not any(r["row_count"] for r in again)
    assert all(_table(spark, target, t) == after[t] for t in wp.WAREHOUSE_ORDER)


def test_dashboard_follows_its_input(spark, sf0001):
    target, smaller = _fresh(spark, "dashboard"), _fewer_readings(spark, sf0001)
    for root in (smaller, sf0001, sf0001):
        found = dash.refresh_dashboard(spark, root, target).collect()
    assert_same_rows(found, duck(sf0001, dash.REFRESH_DASHBOARD_SQL))
    totals = {report: sum(row.value for row in found if row.report == report)
              for report in ("consumption_by_neighborhood", "monthly_consumption")}
    assert totals["consumption_by_neighborhood"] == totals["monthly_consumption"]
    report = tb.read_current(spark, target, "report_anomaly_report")
    assert report.count() == tb.read_current(spark, target, "anomalies").count() > 0
