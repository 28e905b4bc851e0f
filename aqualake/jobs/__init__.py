"""Runnable jobs: each takes a SparkSession and the folder of the operational extract.

A job reads the five operational tables (``<root>/<table>.parquet``) with
their declared schemas and returns a lazy DataFrame, or writes its tables and
returns an audit DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.operators.skew import MAX_BROADCAST_ROWS, capped_counts
from aqualake.plans import warehouse as wh
from aqualake.sources.operational import read_table


class Extract:
    """The operational tables under ``root`` and the warehouse frames derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def neighborhoods(self) -> DataFrame:
        return read_table(self.spark, self.root, "neighborhoods")

    @cached_property
    def subscribers(self) -> DataFrame:
        return read_table(self.spark, self.root, "subscribers")

    @cached_property
    def meters(self) -> DataFrame:
        return read_table(self.spark, self.root, "meters")

    @cached_property
    def readings(self) -> DataFrame:
        return read_table(self.spark, self.root, "readings")

    @cached_property
    def faults(self) -> DataFrame:
        return read_table(self.spark, self.root, "faults")

    @cached_property
    def _sizes(self) -> dict[str, int]:
        """Capped row counts of the dimension-like tables, checked in one job."""
        return capped_counts({"neighborhoods": self.neighborhoods, "subscribers": self.subscribers,
                              "meters": self.meters})

    @property
    def small_neighborhoods(self) -> bool:
        """Whether the neighborhood table passed the broadcast size check."""
        return self._sizes["neighborhoods"] <= MAX_BROADCAST_ROWS

    @property
    def small_subscribers(self) -> bool:
        return self._sizes["subscribers"] <= MAX_BROADCAST_ROWS

    @property
    def small_meters(self) -> bool:
        return self._sizes["meters"] <= MAX_BROADCAST_ROWS

    @cached_property
    def dim_neighborhood(self) -> DataFrame:
        return wh.dim_neighborhood(self.neighborhoods)

    @cached_property
    def dim_subscriber(self) -> DataFrame:
        return wh.dim_subscriber(self.subscribers, self.neighborhoods,
                                 neighborhoods_small=self.small_neighborhoods)

    @cached_property
    def calendar(self) -> DataFrame:
        return wh.dim_date(self.readings, self.faults)

    @cached_property
    def facts(self) -> DataFrame:
        """Unnumbered consumption facts with meter_id and read_on."""
        return wh.fact_rows(self.readings, self.meters, self.subscribers, self.neighborhoods,
                            neighborhoods_small=self.small_neighborhoods,
                            subscribers_small=self.small_subscribers, meters_small=self.small_meters)

    @cached_property
    def dated_facts(self) -> DataFrame:
        return wh.with_date_id(self.facts, self.calendar, "read_on")

    @cached_property
    def fault_facts(self) -> DataFrame:
        """Unnumbered fault facts with start, end and rounded duration."""
        return wh.fault_fact_rows(self.faults, self.neighborhoods, neighborhoods_small=self.small_neighborhoods)

    @cached_property
    def distinct_readings(self) -> DataFrame:
        return wh.distinct_readings(self.readings)


class BuiltWarehouse:
    """A written warehouse read back with the same frames as :class:`Extract`.

    Reports and the detector run on it without deriving facts from raw
    readings again. ``facts`` carries ``read_on`` from the calendar (a
    broadcast join: one row per day), but no ``meter_id``, which the
    consumption fact does not store.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target

    def _table(self, name: str) -> DataFrame:
        from aqualake.sources.tables import read_current
        return read_current(self.spark, self.target, name)

    @cached_property
    def _sizes(self) -> dict[str, int]:
        return capped_counts({"neighborhoods": self.dim_neighborhood, "subscribers": self.dim_subscriber})

    @property
    def small_neighborhoods(self) -> bool:
        return self._sizes["neighborhoods"] <= MAX_BROADCAST_ROWS

    @property
    def small_subscribers(self) -> bool:
        return self._sizes["subscribers"] <= MAX_BROADCAST_ROWS

    @cached_property
    def dim_neighborhood(self) -> DataFrame:
        return self._table("dim_neighborhood")

    @cached_property
    def dim_subscriber(self) -> DataFrame:
        return self._table("dim_subscriber")

    @cached_property
    def calendar(self) -> DataFrame:
        return self._table("dim_date")

    @cached_property
    def dated_facts(self) -> DataFrame:
        cal = self.calendar.select("date_id", F.col("date").alias("read_on"))
        return self._table("fact_consumption").join(F.broadcast(cal), "date_id")

    @property
    def facts(self) -> DataFrame:
        return self.dated_facts

    @cached_property
    def fault_facts(self) -> DataFrame:
        return self._table("fact_fault")

    @cached_property
    def anomalies(self) -> DataFrame:
        return self._table("anomalies")
