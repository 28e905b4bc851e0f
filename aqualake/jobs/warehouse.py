"""Warehouse dimension and fact jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqualake.jobs import Extract
from aqualake.plans import warehouse as wh


def dim_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Neighborhood dimension with source keys, names and districts."""
    return Extract(spark, root).dim_neighborhood


def dim_subscriber(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber dimension: subscribers with a known neighborhood and their sign-up year."""
    return Extract(spark, root).dim_subscriber


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Sparse calendar of every reading day and fault start day, ids ascending with the date."""
    return Extract(spark, root).calendar


def fact_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Consumption fact: loadable readings with subscriber, neighborhood and calendar key."""
    ex = Extract(spark, root)
    return wh.fact_consumption(ex.facts, ex.calendar)


def fact_fault(spark: SparkSession, root: str) -> DataFrame:
    """Fault fact: faults in a known neighborhood, dated by start day, with duration in hours."""
    ex = Extract(spark, root)
    return wh.fact_fault(ex.fault_facts, ex.calendar)
