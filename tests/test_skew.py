"""The skew-safe operators give the same answers as their plain forms when hot keys are split."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aqualake.operators import skew
from aqualake.operators.keys import assign_consecutive_ids, with_key_ranges
from aqualake.operators.sequence import ordered_lags, running_aggregate, with_ranges
from aqualake.operators.skew import hot_keys, salted_join
from aqualake.plans import warehouse as wh
from aqualake.jobs import Extract
from tests.conftest import assert_same_rows


def _skewed(spark, n=6000):
    """Rows where key 1 holds half of everything and other keys a few rows each."""
    return spark.range(n).select(
        F.col("id").alias("row_id"),
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 97 + 2).alias("k"),
        (F.col("id") * 7 % 1000).alias("t"),
        (F.col("id") % 13).cast("decimal(10,2)").alias("v"),
    )


def test_hot_keys_finds_the_hot_key_and_salts_it(spark):
    df = _skewed(spark)
    hot = hot_keys(df, ["k"], min_share=0.1, partitions=64).collect()
    assert [r["k"] for r in hot] == [1]
    assert hot[0]["_salts"] == 32


def test_salted_join_equals_plain_join(spark):
    df = _skewed(spark)
    right = spark.range(1, 80).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = salted_join(df, right, ["k"], how, row_id=["row_id"], min_share=0.1, partitions=64)
        exp = df.join(right, ["k"], how)
        assert_same_rows(got.select(*exp.columns).collect(), exp.collect())


def test_salted_join_spreads_the_hot_key(spark):
    df = _skewed(spark)
    right = spark.range(1, 80).select(F.col("id").alias("k"), F.lit(1).alias("w"))
    hot = hot_keys(df, ["k"], min_share=0.1, partitions=16)
    from aqualake.operators.skew import salt_rows
    salts = salt_rows(df, hot, ["k"], ["row_id"]).where("k = 1").select("_salt").distinct().count()
    assert salts == 8


def test_range_split_lags_equal_a_plain_window(spark):
    df = _skewed(spark)
    ranged = with_ranges(df, ["k"], "t", min_share=0.1, partitions=64)
    assert ranged.where("k = 1").select("_rg").distinct().count() > 1
    got = ordered_lags(df, ["k"], ["t", "row_id"], ["v", "t"], k=2, min_share=0.1, partitions=64)
    w = Window.partitionBy("k").orderBy("t", "row_id")
    exp = df.select("*", *[F.lag(c, j).over(w).alias(f"prev{j}_{c}") for j in (1, 2) for c in ("v", "t")])
    assert_same_rows(got.select(*exp.columns).collect(), exp.collect())


def test_range_split_running_aggregates_equal_a_plain_window(spark):
    df = _skewed(spark)
    for agg, fn in (("sum", F.sum), ("max", F.max)):
        for inclusive in (True, False):
            got = running_aggregate(df, ["k"], ["t", "row_id"], "v", "run", agg=agg, inclusive=inclusive,
                                    min_share=0.1, partitions=64)
            end = 0 if inclusive else -1
            w = Window.partitionBy("k").orderBy("t", "row_id").rowsBetween(Window.unboundedPreceding, end)
            exp = df.withColumn("run", fn("v").over(w))
            assert_same_rows(got.select(*exp.columns).collect(), exp.collect())


def test_one_busy_day_of_a_hot_key_is_split(spark):
    df = _skewed(spark).withColumn("t", F.when(F.col("row_id") % 50 == 0, F.col("t")).otherwise(F.lit(500)))
    ranged = with_ranges(df, ["k"], "t", "row_id", min_share=0.1, partitions=64).where("k = 1")
    sizes = [r["count"] for r in ranged.groupBy("_rg").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 2 * 6000 / 64
    w = Window.partitionBy("k").orderBy("t", "row_id")
    lags = ordered_lags(df, ["k"], ["t", "row_id"], ["v"], k=2, min_share=0.1, partitions=64)
    exp = df.select("*", F.lag("v", 1).over(w).alias("prev1_v"), F.lag("v", 2).over(w).alias("prev2_v"))
    assert_same_rows(lags.select(*exp.columns).collect(), exp.collect())
    run = running_aggregate(df, ["k"], ["t", "row_id"], "v", "run", min_share=0.1, partitions=64)
    exp = df.withColumn("run", F.sum("v").over(w))
    assert_same_rows(run.select(*exp.columns).collect(), exp.collect())


def test_consecutive_ids_follow_the_order(spark):
    df = spark.range(0, 50000, 7).select((F.col("id") * 3 + 5).alias("x"))
    for materialize in (True, False):
        got = assign_consecutive_ids(df, "x", "seq", rows_per_range=1000, materialize=materialize)
        rows = sorted((r["x"], r["seq"]) for r in got.collect())
        assert [s for _, s in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("spread", ["one far off", "dense and sparse", "negative"])
def test_key_ranges_are_even_at_any_spread_of_ids(spark, spread):
    ids = {"one far off": list(range(100_000)) + [10**12],
           "dense and sparse": list(range(90_000)) + [10**6 + at**3 for at in range(20_000)],
           "negative": [-(at**2) for at in range(50_000)]}[spread]
    df = spark.createDataFrame(pd.DataFrame({"x": ids}))
    sizes = [row["count"] for row in with_key_ranges(df, "x", rows_per_range=2000).groupBy("_range").count().collect()]
    assert len(sizes) >= len(ids) / 2000 - 1 and max(sizes) <= 2 * len(ids) / len(sizes)
    rows = assign_consecutive_ids(df, "x", "seq", rows_per_range=2000).orderBy("seq").collect()
    assert [(row.x, row.seq) for row in rows] == list(zip(sorted(ids), range(1, len(ids) + 1)))
    assert assign_consecutive_ids(df.limit(0), "x", "seq").collect() == []


def test_fact_rows_through_the_salted_path_equal_the_broadcast_path(spark, sf0001):
    ex = Extract(spark, sf0001)
    broadcast = wh.fact_rows(ex.readings, ex.meters, ex.subscribers, ex.neighborhoods, meters_small=True)
    salted = wh.fact_rows(ex.readings, ex.meters, ex.subscribers, ex.neighborhoods, meters_small=False,
                          subscribers_small=False, min_share=0.01, partitions=64)
    assert_same_rows(salted.collect(), broadcast.collect())


def test_sequence_jobs_split_the_bulk_meter_and_still_match(spark, sf0001):
    from aqualake.jobs import checks
    from aqualake.jobs import analytics
    from aqualake.jobs import reference_sql as ref
    from tests.conftest import duck
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        for job, sql in ((checks.running_register, ref.RUNNING_REGISTER_SQL),
                         (checks.register_delta, ref.REGISTER_DELTA_SQL),
                         (checks.late_entries, ref.LATE_ENTRIES_SQL),
                         (analytics.rolling_consumption_average, ref.ROLLING_CONSUMPTION_AVERAGE_SQL)):
            assert_same_rows(job(spark, sf0001).collect(), duck(sf0001, sql), rel=1e-9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


@pytest.mark.parametrize("meters_small", [True, False])
def test_fact_build_groups_few_readings_in_a_task(spark, tmp_path, monkeypatch, meters_small):
    monkeypatch.setattr(skew, "PART_BYTES", 2000)
    made = spark.range(20_000).selectExpr("id % 15000 AS reading_id", "id % 15000 % 700 AS meter_id", "DATE'2024-01-01' AS read_on",
                                          "CAST(id % 15000 % 90 AS DECIMAL(10,2)) AS consumption")
    made.write.parquet(f"{tmp_path}/readings")
    readings = spark.read.parquet(f"{tmp_path}/readings")
    meters = spark.range(700).selectExpr("id AS meter_id", "id % 50 AS subscriber_id")
    subscribers = spark.range(50).selectExpr("id AS subscriber_id", "id % 3 AS neighborhood_id")
    neighborhoods = spark.range(3).withColumnRenamed("id", "neighborhood_id")
    facts = wh.fact_rows(readings, meters, subscribers, neighborhoods, meters_small=meters_small)
    # The test's few readings would be broadcast otherwise.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        tasks = [row["count"] for row in facts.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(tasks) == 15_000 and max(tasks) < 2_000
    assert facts.select("reading_id").distinct().count() == 15_000
