"""Anomaly detection jobs and the reports over flagged readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqualake.jobs import Extract
from aqualake.plans import anomaly as an
from aqualake.plans import reports as rp


def _anomalies(ex: Extract) -> DataFrame:
    return an.detect_anomalies(ex.dated_facts, groups_small=ex.small_subscribers)


def _flagged(ex: Extract) -> DataFrame:
    return an.flagged_readings(ex.facts, groups_small=ex.small_subscribers)


def subscriber_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per-subscriber reading count, mean and sample deviation of consumption."""
    return an.subscriber_baseline(Extract(spark, root).facts)


def reading_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Every consumption fact with its unrounded whole-history z-score."""
    ex = Extract(spark, root)
    return an.reading_zscores(ex.facts, groups_small=ex.small_subscribers)


def detect_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Flag readings two or more sample deviations from their subscriber's mean; stored and returned."""
    return _anomalies(Extract(spark, root))


def top_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The five flagged readings with the largest absolute rounded z-score."""
    ex = Extract(spark, root)
    return an.top_anomalies(an.flagged_readings(ex.dated_facts, groups_small=ex.small_subscribers))


def anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    """Every flagged reading with neighborhood, district, day and subscriber name."""
    ex = Extract(spark, root)
    return rp.anomaly_report(_anomalies(ex), ex.dim_neighborhood, ex.calendar, ex.dim_subscriber,
                             neighborhoods_small=ex.small_neighborhoods, subscribers_small=ex.small_subscribers)


def anomalies_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Flagged readings per neighborhood name, namesakes merged, most first."""
    ex = Extract(spark, root)
    return rp.anomalies_by_neighborhood(_flagged(ex), ex.dim_neighborhood,
                                        neighborhoods_small=ex.small_neighborhoods)
