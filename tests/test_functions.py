"""Rounding, duration, calendar and text helpers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from aqualake.functions import calendar as cal
from aqualake.functions import numeric as num
from aqualake.functions import text as txt


def test_half_even_rounding_of_scaled_doubles(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (8.345,)], "x double")
    assert [r[0] for r in df.select(num.round_half_even_2(F.col("x"))).collect()] == [0.12, 1.01, 8.35]


def test_exact_mean_rounds_once(spark):
    df = spark.createDataFrame([(D("0.01"),)] * 10000 + [(D("0.00"),)] * 10001, "c decimal(10,2)")
    assert df.agg(num.mean_of_decimal(F.col("c"))).first()[0] == D("0.00")
    neg = spark.createDataFrame([(-5, 2), (5, 2), (0, 0)], "s long, n long")
    assert [r[0] for r in neg.select(num.mean_half_up(F.col("s"), F.col("n"))).collect()] == [
        D("-0.03"), D("0.03"), None]


def test_durations_round_half_away_from_zero(spark):
    t = dt.datetime(2025, 1, 1, 8)
    df = spark.createDataFrame([(t, t + dt.timedelta(seconds=90)), (t, t - dt.timedelta(hours=1)),
                                (t, t + dt.timedelta(seconds=18)), (t, None)],
                               "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(num.duration_hours(F.col("s"), F.col("e"))).collect()]
    assert got == [D("0.03"), D("-1.00"), D("0.01"), None]


def test_calendar_labels(spark):
    df = spark.range(1, 13).select(F.col("id").cast("int").alias("m"))
    rows = df.select(cal.month_name(F.col("m")), cal.season(F.col("m"))).collect()
    assert rows[0][0] == "Ocak" and rows[11][0] == "Aralık"
    assert [r[1] for r in rows] == ["Kış", "Kış", "İlkbahar", "İlkbahar", "İlkbahar", "Yaz", "Yaz", "Yaz",
                                    "Sonbahar", "Sonbahar", "Sonbahar", "Kış"]


def test_turkish_case_rules(spark):
    df = spark.createDataFrame([("TİCARİ",), (" Konut ",), ("TICARI",), ("Ko nut",), ("resmi\t",)], "t string")
    assert [r[0] for r in df.select(txt.canonical_label(F.col("t"))).collect()] == [
        "Ticari", "Konut", None, None, "Resmi"]


def test_conform_schema_lists_overflow_and_long_text(spark):
    from aqualake.plans.quality import conform_schema
    from aqualake.schemas import OPERATIONAL_RULES
    rule = OPERATIONAL_RULES["subscribers"]
    # Made-up rows for the test: one over-long tariff, one unparseable date.
    df = spark.createDataFrame(
        [(1, "Ada", None, 1, "K" * 51, "2020-01-01", None), (2, "Bora", None, 1, "Konut", "not a date", None)],
        "subscriber_id long, full_name string, address string, neighborhood_id long, tariff string, "
        "subscribed_on string, phone string")
    rows, offenders = conform_schema(df, rule.schema, rule.max_length, key="subscriber_id")
    assert rows.schema == rule.schema
    got = sorted((r["row_key"], r["column_name"]) for r in offenders.collect())
    assert got == [(1, "tariff"), (2, "subscribed_on")]
    amounts = spark.createDataFrame([("123456789",), ("12.345",)], "c string")
    from pyspark.sql import types as T
    conformed, bad = conform_schema(amounts, T.StructType([T.StructField("c", T.DecimalType(10, 2))]))
    assert [r["c"] for r in conformed.collect()] == [None, D("12.35")]
    assert bad.count() == 1


def test_to_temporal(spark):
    df = spark.createDataFrame([("2025-01-31", "2025-01-31 08:30:00"), (None, None)], "d string, t string")
    rows = df.select(cal.to_temporal(F.col("d")), cal.to_temporal(F.col("t"), "timestamp")).collect()
    assert rows[0][0] == dt.date(2025, 1, 31) and rows[0][1] == dt.datetime(2025, 1, 31, 8, 30)
    assert rows[1][0] is None and rows[1][1] is None
