"""Approximate summaries that stay cheap on very large facts.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``) and
distinct counts use HyperLogLog++ (``approx_count_distinct``); both are
partial aggregates, so each task ships one small sketch per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.functions.calendar import year_month
from aqualake.operators.skew import lookup_join

QUANTILE_ACCURACY = 10_000   # rank error at most n / 10,000
DISTINCT_RSD = 0.005         # relative standard deviation of the distinct count


def quantiles_by_tariff(facts: DataFrame, subscribers: DataFrame, *, subscribers_small: bool | None = None,
                        accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p50, p90 and p99 of consumption per reading for each tariff as stored, with the exact count."""
    tagged = lookup_join(facts.select("reading_id", "subscriber_id", "consumption"),
                         subscribers.select("subscriber_id", "tariff"), ["subscriber_id"],
                         row_id=["reading_id"], right_small=subscribers_small)
    q = F.percentile_approx("consumption", [0.5, 0.9, 0.99], accuracy)
    agg = tagged.groupBy("tariff").agg(q.alias("_q"), F.count(F.lit(1)).alias("reading_count"))
    return agg.select("tariff", *[F.col("_q")[i].cast("decimal(10,2)").alias(name)
                                  for i, name in enumerate(("p50", "p90", "p99"))], "reading_count")


def active_meters_by_month(facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct meters with facts in each 'YYYY-MM'."""
    return facts.groupBy(year_month(F.col("read_on")).alias("year_month")).agg(
        F.approx_count_distinct("meter_id", rsd).cast("long").alias("active_meters"))


def heavy_consumers(facts: DataFrame, share: float = 0.001) -> DataFrame:
    """Subscribers holding at least ``share`` of all positive consumption, with their totals.

    Negative corrections are left out. Per-subscriber totals are a partial
    aggregate (one row per subscriber and task), which is already as cheap as
    a frequency sketch and exact; the share test uses the exact grand total.
    """
    pos = facts.where(F.col("consumption") > 0)
    totals = pos.groupBy("subscriber_id").agg(F.sum("consumption").alias("_t"))
    grand = totals.agg(F.sum("_t")).scalar()
    return totals.where(F.col("_t") >= grand * F.lit(share)).select(
        "subscriber_id", F.col("_t").cast("decimal(20,2)").alias("est_consumption"))
