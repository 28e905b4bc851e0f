"""Dashboard and analysis reports over the consumption and fault facts.

Every report first aggregates the fact by its own foreign key (a partial,
map-side aggregate, so a hot subscriber or neighborhood collapses to one row
per task) and only then joins the small aggregate to a dimension. Means are
exact: sums are kept in hundredths and rounded once, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.functions.calendar import season, year_month
from aqualake.functions.numeric import hundredths, mean_half_up
from aqualake.operators.skew import broadcast_if_small, lookup_join


def _sum_h(col: str = "consumption") -> F.Column:
    return F.sum(hundredths(F.col(col))).alias("_sum_h")


def consumption_by_neighborhood(facts: DataFrame, neighborhoods: DataFrame, *,
                                neighborhoods_small: bool | None = None) -> DataFrame:
    """Total consumption per neighborhood name and district as stored, largest first."""
    per_id = facts.groupBy("neighborhood_id").agg(F.sum("consumption").alias("_t"))
    dims = broadcast_if_small(neighborhoods.select("neighborhood_id", "neighborhood_name", "district"),
                              small=neighborhoods_small)
    return (
        per_id.join(dims, "neighborhood_id")
        .groupBy("neighborhood_name", "district")
        .agg(F.sum("_t").cast("decimal(20,2)").alias("total_consumption"))
        .orderBy(F.desc("total_consumption"), "neighborhood_name", "district")
    )


def monthly_consumption(facts: DataFrame) -> DataFrame:
    """Total consumption per calendar month, oldest first; months without readings absent."""
    return (
        facts.groupBy(year_month(F.col("read_on")).alias("year_month"))
        .agg(F.sum("consumption").cast("decimal(20,2)").alias("total_consumption"))
        .orderBy("year_month")
    )


def faults_by_district(fault_facts: DataFrame, neighborhoods: DataFrame, *,
                       neighborhoods_small: bool | None = None) -> DataFrame:
    """Faults per district and the mean of their rounded durations, most faults first."""
    per_id = fault_facts.groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum(hundredths(F.col("duration_hours"))).alias("_dh"),
        F.count("duration_hours").alias("_dn"),
    )
    dims = broadcast_if_small(neighborhoods.select("neighborhood_id", "district"), small=neighborhoods_small)
    return (
        per_id.join(dims, "neighborhood_id")
        .groupBy("district")
        .agg(F.sum("_c").alias("fault_count"), F.sum("_dh").alias("_dh"), F.sum("_dn").alias("_dn"))
        .select("district", F.col("fault_count").cast("long"),
                mean_half_up(F.col("_dh"), F.col("_dn")).alias("avg_duration_hours"))
        .orderBy(F.desc("fault_count"), "district")
    )


def per_subscriber(facts: DataFrame) -> DataFrame:
    """Per subscriber: exact sum in hundredths and the number of fact rows."""
    return facts.groupBy("subscriber_id").agg(_sum_h(), F.count(F.lit(1)).alias("_n"))


def by_subscriber_attribute(facts: DataFrame, subscribers: DataFrame, attribute: str, *,
                            subscribers_small: bool | None = None) -> DataFrame:
    """Sum in hundredths, rows and subscribers per value of a subscriber attribute."""
    per_sub = per_subscriber(facts)
    attrs = subscribers.select("subscriber_id", attribute)
    return (
        lookup_join(per_sub, attrs, ["subscriber_id"], row_id=["subscriber_id"], right_small=subscribers_small, skewed=False)
        .groupBy(attribute)
        .agg(F.sum("_sum_h").alias("_sum_h"), F.sum("_n").alias("_n"),
             F.count(F.lit(1)).alias("_subs"))
    )


def consumption_by_tariff(facts: DataFrame, subscribers: DataFrame, *,
                          subscribers_small: bool | None = None) -> DataFrame:
    """Mean consumption per reading and readings per tariff as stored, highest mean first."""
    return (
        by_subscriber_attribute(facts, subscribers, "tariff", subscribers_small=subscribers_small)
        .select("tariff", mean_half_up(F.col("_sum_h"), F.col("_n")).alias("avg_consumption"),
                F.col("_n").cast("long").alias("reading_count"))
        .orderBy(F.desc("avg_consumption"), "tariff")
    )


def consumption_by_season(facts: DataFrame) -> DataFrame:
    """Mean consumption per reading per meteorological season, all years pooled, highest first."""
    return (
        facts.groupBy(season(F.month("read_on")).alias("season"))
        .agg(_sum_h(), F.count(F.lit(1)).alias("_n"))
        .select("season", mean_half_up(F.col("_sum_h"), F.col("_n")).alias("avg_consumption"))
        .orderBy(F.desc("avg_consumption"), "season")
    )


def anomaly_report(anomalies: DataFrame, neighborhoods: DataFrame, calendar: DataFrame,
                   subscribers: DataFrame, *, neighborhoods_small: bool | None = None,
                   subscribers_small: bool | None = None) -> DataFrame:
    """Every flagged reading with neighborhood, district, day and subscriber name; highest z first."""
    nb = broadcast_if_small(neighborhoods.select("neighborhood_id", "neighborhood_name", "district"),
                            small=neighborhoods_small)
    cal = F.broadcast(calendar.select("date_id", F.col("date").alias("read_on")))
    names = subscribers.select("subscriber_id", "full_name")
    return (
        lookup_join(anomalies, names, ["subscriber_id"], row_id=["reading_id"], right_small=subscribers_small)
        .join(nb, "neighborhood_id")
        .join(cal, "date_id")
        .select("anomaly_id", "reading_id", "neighborhood_name", "district", "read_on", "full_name",
                "consumption", "subscriber_mean", "z_score", "anomaly_type")
        .orderBy(F.desc("z_score"), "reading_id")
    )


def anomalies_by_neighborhood(anomalies: DataFrame, neighborhoods: DataFrame, *,
                              neighborhoods_small: bool | None = None) -> DataFrame:
    """Flagged readings per neighborhood name only (namesakes merge), most first."""
    per_id = anomalies.groupBy("neighborhood_id").agg(F.count(F.lit(1)).alias("_c"))
    nb = broadcast_if_small(neighborhoods.select("neighborhood_id", "neighborhood_name"), small=neighborhoods_small)
    return (
        per_id.join(nb, "neighborhood_id")
        .groupBy("neighborhood_name")
        .agg(F.sum("_c").cast("long").alias("anomaly_count"))
        .orderBy(F.desc("anomaly_count"), "neighborhood_name")
    )


def daily_activity(calendar: DataFrame, facts: DataFrame, fault_facts: DataFrame) -> DataFrame:
    """Readings, their consumption and faults of every calendar day; 0 where there are none."""
    readings = facts.groupBy("date_id").agg(F.count(F.lit(1)).alias("reading_count"),
                                            F.sum("consumption").cast("decimal(20,2)").alias("total_consumption"))
    faults = fault_facts.groupBy("date_id").agg(F.count(F.lit(1)).alias("fault_count"))
    return (calendar.select("date_id", "date").join(readings, "date_id", "left").join(faults, "date_id", "left")
            .fillna(0, ["reading_count", "fault_count"])
            .select("date_id", "date", "reading_count",
                    F.coalesce("total_consumption", F.lit(0).cast("decimal(20,2)")).alias("total_consumption"), "fault_count"))
