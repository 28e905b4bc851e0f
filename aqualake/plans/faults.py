"""Fault analytics: durations by type, monthly counts, backlog, concurrency and affected readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.functions.calendar import year_month
from aqualake.functions.numeric import hundredths, mean_half_up
from aqualake.operators.sequence import running_aggregate
from aqualake.operators.skew import broadcast_if_small, fits_broadcast, lookup_join

OPEN_UNTIL = "2025-01-01 00:00:00"


def duration_by_type(fault_facts: DataFrame) -> DataFrame:
    """Per fault type as stored: faults, ended faults, mean and longest rounded duration."""
    return fault_facts.groupBy("fault_type").agg(
        F.count(F.lit(1)).alias("fault_count"),
        F.count("duration_hours").alias("ended_count"),
        F.sum(hundredths(F.col("duration_hours"))).alias("_h"),
        F.max("duration_hours").alias("max_duration_hours"),
    ).select("fault_type", "fault_count", "ended_count",
             mean_half_up(F.col("_h"), F.col("ended_count")).alias("avg_duration_hours"), "max_duration_hours")


def _with_district(faults: DataFrame, neighborhoods: DataFrame, small: bool | None) -> DataFrame:
    nb = broadcast_if_small(neighborhoods.select("neighborhood_id", "district").distinct(), small=small)
    return faults.join(nb, "neighborhood_id")


def district_monthly(faults: DataFrame, neighborhoods: DataFrame, *, neighborhoods_small: bool | None = None) -> DataFrame:
    """Faults starting per district and 'YYYY-MM'."""
    rows = faults.select("fault_id", "neighborhood_id", "started_at").distinct()
    return (_with_district(rows, neighborhoods, neighborhoods_small)
            .groupBy("district", year_month(F.col("started_at")).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("fault_count")))


def open_backlog(faults: DataFrame, neighborhoods: DataFrame, *, neighborhoods_small: bool | None = None) -> DataFrame:
    """Faults without an end per district: how many and the oldest start."""
    rows = faults.where(F.col("ended_at").isNull()).select("fault_id", "neighborhood_id", "started_at").distinct()
    return (_with_district(rows, neighborhoods, neighborhoods_small).groupBy("district")
            .agg(F.count(F.lit(1)).alias("open_count"), F.min("started_at").alias("oldest_started_at")))


def concurrency_peak(faults: DataFrame, neighborhoods: DataFrame, *, open_until: str = OPEN_UNTIL,
                     neighborhoods_small: bool | None = None) -> DataFrame:
    """Per district, the most faults open at one instant and the first instant it happens.

    A sweep over start (+1) and end (-1) events. Intervals are half-open, so
    the events of one instant count together; they are summed first, and the
    many faults still open end in one event. The running sum per district is
    range-split for busy districts, so no district is one task.
    """
    rows = faults.select("fault_id", "neighborhood_id", "started_at", "ended_at").distinct()
    end = F.coalesce(F.col("ended_at"), F.lit(open_until).cast("timestamp_ntz"))
    live = _with_district(rows, neighborhoods, neighborhoods_small).withColumn("_end", end) \
        .where(F.col("_end") > F.col("started_at"))
    events = live.select("district", F.explode(F.array(
        F.struct(F.col("started_at").alias("t"), F.lit(1).alias("delta")),
        F.struct(F.col("_end").alias("t"), F.lit(-1).alias("delta")))).alias("e")) \
        .groupBy("district", "e.t").agg(F.sum("e.delta").alias("delta"))
    run = running_aggregate(events, ["district"], ["t"], "delta", "open_now", agg="sum")
    return (run.groupBy("district", F.col("open_now").cast("long").alias("open_now")).agg(F.min("t").alias("t"))
            .groupBy("district").agg(F.max("open_now").alias("peak_open"), F.max_by("t", "open_now").alias("peak_at")))


def fault_day_coverage(faults: DataFrame) -> DataFrame:
    """(neighborhood_id, day, faults): calendar days each fault covers, start day through end day.

    A fault without an end, or ending before it starts, covers its start day.
    The result has at most one row per neighborhood and day.
    """
    rows = faults.select("fault_id", "neighborhood_id", "started_at", "ended_at").distinct()
    start = F.to_date("started_at")
    stop = F.when(F.col("ended_at").isNotNull() & (F.col("ended_at") >= F.col("started_at")),
                  F.to_date("ended_at")).otherwise(start)
    return (rows.select("neighborhood_id", F.explode(F.sequence(start, stop)).alias("read_on"))
            .groupBy("neighborhood_id", "read_on").agg(F.count(F.lit(1)).alias("fault_count")))


def consumption_during_faults(facts: DataFrame, faults: DataFrame) -> DataFrame:
    """Facts read on a day a fault covered their neighborhood, with the number of covering faults."""
    cover = fault_day_coverage(faults)
    # At most one row per neighborhood and day; computing it reads only the faults.
    return lookup_join(facts, cover, ["neighborhood_id", "read_on"], row_id=["reading_id"],
                       right_small=fits_broadcast(cover, screen=False)).select(
        "reading_id", "neighborhood_id", "read_on", "consumption", F.col("fault_count").cast("long"))


def planned_close(faults: DataFrame, closed: str = "Kapalı", hours_mod: int = 48) -> DataFrame:
    """Closed faults get a planned end of start plus 1 + (fault_id mod 48) hours; others none."""
    hours = (F.pmod(F.col("fault_id"), F.lit(hours_mod)) + 1).cast("int")
    end = F.when(F.col("status") == closed, F.timestamp_add("HOUR", hours, F.col("started_at")))
    return faults.select("fault_id", "status", "started_at").distinct().withColumn("planned_end", end)


def district_fault_rate(faults: DataFrame, subscribers: DataFrame, neighborhoods: DataFrame, *,
                        neighborhoods_small: bool | None = None) -> DataFrame:
    """Faults per 1,000 subscribers for each district and calendar year of the fault start.

    Both counts are aggregated by neighborhood first (a partial aggregate) and
    only then joined to the neighborhood table, so neither side is skewed by a
    busy neighborhood. Subscribers are counted as of the extract.
    """
    nb = broadcast_if_small(neighborhoods.select("neighborhood_id", "district").distinct(), small=neighborhoods_small)
    per_nb = (faults.select("fault_id", "neighborhood_id", "started_at").distinct()
              .groupBy("neighborhood_id", F.year("started_at").alias("year")).agg(F.count(F.lit(1)).alias("_f")))
    subs_nb = (subscribers.select("subscriber_id", "neighborhood_id").distinct()
               .groupBy("neighborhood_id").agg(F.count(F.lit(1)).alias("_s")))
    faults_d = per_nb.join(nb, "neighborhood_id").groupBy("district", "year").agg(F.sum("_f").alias("fault_count"))
    subs_d = subs_nb.join(nb, "neighborhood_id").groupBy("district").agg(F.sum("_s").alias("subscriber_count"))
    out = faults_d.join(subs_d, "district", "left")
    rate = F.when(F.col("subscriber_count") > 0,
                  F.col("fault_count").cast("double") * 1000.0 / F.col("subscriber_count"))
    return out.select("district", F.col("year").cast("int"), F.col("fault_count").cast("long"),
                      F.coalesce(F.col("subscriber_count"), F.lit(0)).cast("long").alias("subscriber_count"),
                      rate.alias("faults_per_1000_subscribers"))
