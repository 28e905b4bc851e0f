"""Dashboard reports computed from the operational extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqualake.jobs import Extract
from aqualake.plans import reports as rp


def consumption_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Total consumption per neighborhood name and district, largest first."""
    ex = Extract(spark, root)
    return rp.consumption_by_neighborhood(ex.facts, ex.dim_neighborhood,
                                          neighborhoods_small=ex.small_neighborhoods)


def monthly_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Total consumption per calendar month, oldest first; months without readings left out."""
    return rp.monthly_consumption(Extract(spark, root).facts)


def faults_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Faults and mean rounded fault duration per district, most faults first."""
    ex = Extract(spark, root)
    return rp.faults_by_district(ex.fault_facts, ex.dim_neighborhood, neighborhoods_small=ex.small_neighborhoods)


def consumption_by_tariff(spark: SparkSession, root: str) -> DataFrame:
    """Mean consumption per reading and readings per stored tariff, highest mean first."""
    ex = Extract(spark, root)
    return rp.consumption_by_tariff(ex.facts, ex.dim_subscriber, subscribers_small=ex.small_subscribers)


def consumption_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Mean consumption per reading per meteorological season, years pooled, highest first."""
    return rp.consumption_by_season(Extract(spark, root).facts)
