"""Streaming jobs end equal to their batch counterparts, across batches and restarts."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from aqualake.jobs import anomalies as aj
from aqualake.jobs import reports as rj
from aqualake.sources.operational import read_table
from aqualake.streaming import jobs as sj
from tests.conftest import assert_same_rows, duck


def _dirs(spark, name):
    base = tempfile.mkdtemp(prefix=f"{name}-", dir=spark.conf.get("spark.checkpoint.dir"))
    return f"{base}/source", f"{base}/out", f"{base}/checkpoint"


def _split(spark, root, table, batches):
    """The table's rows dealt round-robin by position into ``batches`` groups."""
    df = read_table(spark, root, table).withColumn("_b", F.pmod(F.monotonically_increasing_id(), F.lit(batches)))
    df = df.checkpoint()
    return [df.where(F.col("_b") == b).drop("_b") for b in range(batches)]


def _arrive(parts, folder):
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(folder)


def test_readings_to_fact_equals_batch_fact(spark, sf0001):
    source, out, ckpt = _dirs(spark, "fact")
    _arrive(_split(spark, sf0001, "readings", 3), source)
    got = sj.readings_to_fact(spark, sf0001, source, out, ckpt)
    from aqualake.jobs import Extract
    assert_same_rows(got.collect(), Extract(spark, sf0001).facts.collect())
    q = sj.EpochSink(spark, f"{out}/quarantine").read("table_name string, row_key bigint, reason string, row string")
    assert q.count() > 0
    assert {r["reason"] for r in q.select("reason").distinct().collect()} <= {
        "null_consumption", "unknown_meter", "unknown_subscriber", "unknown_neighborhood"}


def test_batches_do_not_put_the_owners_together_again(spark, sf0001):
    static = sj.StaticOwners(spark, sf0001)
    readings = read_table(spark, sf0001, "readings")
    for rows in (static.facts(readings), static.resolved(readings)):
        assert {path.split(".parquet")[0].rsplit("/", 1)[1] for path in rows.inputFiles()} == {"readings"}


def test_monthly_totals_survive_a_restart(spark, sf0001):
    source, out, ckpt = _dirs(spark, "monthly")
    parts = _split(spark, sf0001, "readings", 4)
    _arrive(parts[:2], source)
    sj.monthly_consumption(spark, sf0001, source, out, ckpt)
    _arrive(parts[2:], source)
    got = sj.monthly_consumption(spark, sf0001, source, out, ckpt)
    assert_same_rows(got.collect(), rj.monthly_consumption(spark, sf0001).collect())


def test_meter_state_keeps_the_latest_reading(spark, sf0001):
    source, out, ckpt = _dirs(spark, "meter")
    parts = _split(spark, sf0001, "readings", 3)
    _arrive(parts[:1], source)
    sj.meter_last_state(spark, source, out, ckpt)
    _arrive(parts[1:], source)
    got = sj.meter_last_state(spark, source, out, ckpt)
    expected = duck(sf0001, """
        SELECT meter_id, arg_max(reading_id, (read_on, reading_id)), max(read_on),
               arg_max(register_value, (read_on, reading_id)) FROM readings GROUP BY 1""")
    assert_same_rows(got.collect(), expected)


def test_daily_fault_counts_count_each_fault_once(spark, sf0001):
    source, out, ckpt = _dirs(spark, "faults")
    parts = _split(spark, sf0001, "faults", 2)
    _arrive(parts + parts[:1], source)
    got = sj.daily_fault_counts(spark, sf0001, source, out, ckpt)
    expected = duck(sf0001, """
        SELECT n.district, CAST(f.started_at AS DATE), count(DISTINCT f.fault_id)
        FROM faults f JOIN neighborhoods n USING (neighborhood_id) GROUP BY 1, 2""")
    assert_same_rows(got.collect(), expected)


def test_stream_anomalies_end_as_batch_detection(spark, sf0001):
    source, out, ckpt = _dirs(spark, "anomalies")
    parts = _split(spark, sf0001, "readings", 3)
    _arrive(parts[:1], source)
    early = sj.anomaly_detection(spark, sf0001, source, out, ckpt).count()
    _arrive(parts[1:], source)
    got = sj.anomaly_detection(spark, sf0001, source, out, ckpt)
    batch = aj.detect_anomalies(spark, sf0001).select(
        "reading_id", "subscriber_id", "consumption", "subscriber_mean", "subscriber_std", "z_score", "anomaly_type")
    assert_same_rows(got.collect(), batch.collect())
    assert early >= 0


def test_monthly_totals_with_more_meters_than_a_broadcast_holds(spark, sf0001, monkeypatch):
    monkeypatch.setattr(sj, "MAX_BROADCAST_ROWS", 10)
    source, out, ckpt = _dirs(spark, "monthly-large")
    _arrive(_split(spark, sf0001, "readings", 3), source)
    got = sj.monthly_consumption(spark, sf0001, source, out, ckpt)
    assert_same_rows(got.collect(), rj.monthly_consumption(spark, sf0001).collect())


def test_a_replayed_batch_counts_once(spark):
    sink = sj.EpochSink(spark, _dirs(spark, "replay")[1])
    rows = spark.range(3)
    for epoch in (0, 1, 1, 2, 2):
        sink.write(rows, epoch)
    read = sink.read("id long", with_epoch=True).groupBy("epoch").count().collect()
    assert {r["epoch"]: r["count"] for r in read} == {0: 3, 1: 3, 2: 3}
    assert sink.read("id long", up_to=1).count() == 6


def test_facts_and_fault_counts_survive_a_restart(spark, sf0001):
    from aqualake.jobs import Extract
    source, out, ckpt = _dirs(spark, "fact-restart")
    parts = _split(spark, sf0001, "readings", 3)
    _arrive(parts[:1], source)
    sj.readings_to_fact(spark, sf0001, source, out, ckpt)
    _arrive(parts[1:] + parts[:1], source)
    assert_same_rows(sj.readings_to_fact(spark, sf0001, source, out, ckpt).collect(), Extract(spark, sf0001).facts.collect())
    source, out, ckpt = _dirs(spark, "fault-restart")
    parts = _split(spark, sf0001, "faults", 2)
    _arrive(parts[:1], source)
    sj.daily_fault_counts(spark, sf0001, source, out, ckpt)
    _arrive(parts, source)
    got = sj.daily_fault_counts(spark, sf0001, source, out, ckpt).agg(F.sum("fault_count")).first()[0]
    assert got == read_table(spark, sf0001, "faults").join(
        read_table(spark, sf0001, "neighborhoods").select("neighborhood_id").distinct(), "neighborhood_id") \
        .select("fault_id").distinct().count()


def test_a_batch_is_computed_once_however_often_it_is_used(spark, tmp_path):
    made = spark.range(300).selectExpr("id AS reading_id", "id % 9 AS meter_id", "DATE'2024-01-01' AS read_on",
                                       "CAST(id AS DECIMAL(10,2)) AS register_value", "CAST(1 AS DECIMAL(10,2)) AS consumption")
    made.write.parquet(f"{tmp_path}/in")
    computed, seen = spark.sparkContext.accumulator(0), []

    def counted(number):
        computed.add(1)
        return number

    stream = sj.reading_stream(spark, f"{tmp_path}/in", 100).withColumn("reading_id", F.udf(counted, "long")("reading_id"))
    sj._run(stream, f"{tmp_path}/checkpoint", batch=lambda rows, epoch: seen.extend([len(rows.collect()), len(rows.collect())]))
    assert seen == [300, 300] and computed.value == 300


def test_a_batch_writes_one_file_for_each_band(spark, tmp_path):
    made = spark.range(400).selectExpr("id AS reading_id", "id % 9 AS meter_id", "DATE'2024-01-01' AS read_on",
                                       "CAST(id AS DECIMAL(10,2)) AS register_value", "CAST(id % 50 AS DECIMAL(10,2)) AS consumption")
    made.write.parquet(f"{tmp_path}/in")
    sink = sj.BandedFacts(spark, f"{tmp_path}/facts")
    owned = {"subscriber_id": F.col("meter_id"), "neighborhood_id": F.lit(1).cast("long")}
    sj._run(sj.reading_stream(spark, f"{tmp_path}/in", 100), f"{tmp_path}/checkpoint",
            batch=lambda rows, epoch: sink.write(rows.withColumns(owned), epoch))
    files = [name.rsplit("/", 2)[1] for name in sink.read(sink.SCHEMA).inputFiles()]
    assert len(files) == len(set(files)) > 5


def test_moved_ranges_are_planned_without_repeating_the_statistics(spark):
    moments = spark.range(3).selectExpr(
        "id AS subscriber_id", "10L AS _n", "CAST(100 AS DECIMAL(38,0)) AS _s", "CAST(2000 AS DECIMAL(38,0)) AS _q",
        "2L AS b_n", "CAST(20 AS DECIMAL(38,0)) AS b_s", "CAST(500 AS DECIMAL(38,0)) AS b_q")
    moved = sj.moved_bands(moments)
    assert moved._jdf.queryExecution().optimizedPlan().toString().lower().count("sqrt") <= 4
    assert all(row.low < row.high for row in moved.collect())
