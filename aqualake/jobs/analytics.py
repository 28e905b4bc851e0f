"""Consumption analytics jobs computed from the operational extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.jobs import Extract
from aqualake.plans import analytics as an
from aqualake.plans import anomaly as det
from aqualake.plans import sketches as sk
from aqualake.functions.calendar import year_month
from aqualake.operators.skew import broadcast_if_small, lookup_join


def monthly_consumption_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Total consumption per neighborhood and month."""
    return an.monthly_by_neighborhood(Extract(spark, root).facts)


def monthly_consumption_by_tariff(spark: SparkSession, root: str) -> DataFrame:
    """Total consumption and readings per stored tariff and month."""
    ex = Extract(spark, root)
    return an.monthly_by_tariff(ex.facts, ex.dim_subscriber, subscribers_small=ex.small_subscribers)


def consumption_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Total consumption, readings and subscribers per district."""
    ex = Extract(spark, root)
    return an.by_district(ex.facts, ex.dim_neighborhood, neighborhoods_small=ex.small_neighborhoods)


def consumption_by_meter_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean consumption per reading and readings per meter type."""
    ex = Extract(spark, root)
    return an.by_meter_type(ex.facts, ex.meters, meters_small=ex.small_meters)


def top_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """The 100 subscribers with the largest total consumption, ranked."""
    ex = Extract(spark, root)
    return an.top_subscribers(ex.facts, ex.dim_subscriber)


def annual_consumption_per_subscriber(spark: SparkSession, root: str) -> DataFrame:
    """Total consumption and readings per subscriber and year."""
    return an.annual_per_subscriber(Extract(spark, root).facts)


def year_over_year_monthly_change(spark: SparkSession, root: str) -> DataFrame:
    """Each neighborhood's monthly total beside the same month a year earlier."""
    return an.year_over_year(Extract(spark, root).facts)


def rolling_consumption_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each fact and its subscriber's two preceding facts."""
    return an.rolling_average(Extract(spark, root).facts)


def tariff_season_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Mean consumption per reading for every tariff and season pair."""
    ex = Extract(spark, root)
    return an.tariff_season(ex.facts, ex.dim_subscriber, subscribers_small=ex.small_subscribers)


def median_consumption_by_tariff(spark: SparkSession, root: str) -> DataFrame:
    """Exact median consumption per reading for each tariff."""
    ex = Extract(spark, root)
    return an.median_by_tariff(ex.facts, ex.dim_subscriber, subscribers_small=ex.small_subscribers)


def consumption_per_subscriber_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers with readings, total and total per subscriber, per neighborhood."""
    return an.per_subscriber_by_neighborhood(Extract(spark, root).facts)


def consumption_by_subscription_year(spark: SparkSession, root: str) -> DataFrame:
    """Mean consumption per reading, readings and subscribers by sign-up year."""
    ex = Extract(spark, root)
    return an.by_subscription_year(ex.facts, ex.dim_subscriber, subscribers_small=ex.small_subscribers)


def seasonal_factor_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal factor of each calendar month estimated from observed consumption."""
    return an.seasonal_factors(Extract(spark, root).facts)


def consumption_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-period consumption forecast per subscriber from its deseasonalised history."""
    return an.consumption_forecast(Extract(spark, root).facts)


def _flagged(ex: Extract) -> DataFrame:
    return det.flagged_readings(ex.facts, groups_small=ex.small_subscribers)


def _split_counts(df: DataFrame, *keys) -> DataFrame:
    high = F.col("anomaly_type") == F.lit(det.HIGH_CONSUMPTION)
    low = F.col("anomaly_type") == F.lit(det.LOW_CONSUMPTION)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        F.count(F.when(high, 1)).alias("high_count"),
        F.count(F.when(low, 1)).alias("low_count"))


def anomalies_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Flagged readings per district, high and low separately."""
    ex = Extract(spark, root)
    per = _split_counts(_flagged(ex), "neighborhood_id")
    nb = broadcast_if_small(ex.dim_neighborhood.select("neighborhood_id", "district"), small=ex.small_neighborhoods)
    return per.join(nb, "neighborhood_id").groupBy("district").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("anomaly_count", "high_count", "low_count")])


def anomalies_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Flagged readings per month of the reading, high and low separately."""
    ex = Extract(spark, root)
    return _split_counts(_flagged(ex).withColumn("year_month", year_month(F.col("read_on"))), "year_month")


def anomaly_rate_by_tariff(spark: SparkSession, root: str) -> DataFrame:
    """Share of consumption facts flagged, per stored tariff."""
    ex = Extract(spark, root)
    scored = det.scored_facts(ex.facts, groups_small=ex.small_subscribers)
    per = scored.groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("_n"),
                                              F.count(F.when(F.col("_flag"), 1)).alias("_a"))
    j = lookup_join(per, ex.dim_subscriber.select("subscriber_id", "tariff"), ["subscriber_id"],
                    row_id=["subscriber_id"], right_small=ex.small_subscribers, skewed=False)
    agg = j.groupBy("tariff").agg(F.sum("_n").cast("long").alias("reading_count"),
                                  F.sum("_a").cast("long").alias("anomaly_count"))
    return agg.withColumn("anomaly_rate", F.col("anomaly_count").cast("double") / F.col("reading_count"))


def iterative_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    """The detector repeated without already flagged readings until nothing new is flagged."""
    return det.iterative_detection(Extract(spark, root).facts)


def approx_consumption_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th consumption percentiles per tariff."""
    ex = Extract(spark, root)
    return sk.quantiles_by_tariff(ex.facts, ex.dim_subscriber, subscribers_small=ex.small_subscribers)


def approx_active_meters_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct meters with facts per month."""
    return sk.active_meters_by_month(Extract(spark, root).facts)


def approx_top_consumers(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers holding at least 0.1% of all positive consumption."""
    return sk.heavy_consumers(Extract(spark, root).facts)
