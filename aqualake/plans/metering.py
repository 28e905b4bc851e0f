"""Per-meter reading sequences: registers, deltas, drops, gaps and late entries.

All of them order a meter's distinct readings by day and then reading id (or
by reading id alone for entry order). The ordered steps use the range-split
windows of :mod:`aqualake.operators.sequence`, so the bulk-supply meter's
history is cut into day ranges instead of landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqualake.operators.sequence import ordered_lags, running_aggregate, split_keys
from aqualake.operators.skew import lookup_join
from aqualake.plans.warehouse import distinct_readings

ORDER = ("read_on", "reading_id")


def _distinct(readings: DataFrame) -> DataFrame:
    return distinct_readings(readings.select("reading_id", "meter_id", "read_on", "register_value", "consumption"))


def with_previous_register(readings: DataFrame) -> DataFrame:
    """Distinct readings with ``prev1_register_value``, the meter's previous register."""
    return ordered_lags(_distinct(readings), ["meter_id"], ORDER, ["register_value"], k=1, source=readings)


def register_delta(readings: DataFrame) -> DataFrame:
    """Consumption derived as the rise of the register since the meter's previous reading."""
    d = with_previous_register(readings)
    delta = (F.col("register_value") - F.col("prev1_register_value")).cast("decimal(11,2)")
    return d.select("reading_id", "meter_id", "read_on", delta.alias("derived_consumption"))


def register_drops(readings: DataFrame) -> DataFrame:
    """Readings whose register is below the meter's previous register."""
    d = with_previous_register(readings)
    return d.where(F.col("register_value") < F.col("prev1_register_value")).select(
        "reading_id", "meter_id", "read_on", F.col("prev1_register_value").alias("previous_register"),
        "register_value")


def register_consistency(readings: DataFrame) -> DataFrame:
    """Readings whose stated consumption differs from the register's rise."""
    d = with_previous_register(readings)
    delta = (F.col("register_value") - F.col("prev1_register_value")).cast("decimal(11,2)")
    return (d.withColumn("register_delta", delta)
            .where(F.col("prev1_register_value").isNotNull() & F.col("consumption").isNotNull()
                   & (F.col("consumption") != F.col("register_delta")))
            .select("reading_id", "meter_id", "read_on", "consumption", "register_delta"))


def running_register(readings: DataFrame, *, meters_small: bool | None = None) -> DataFrame:
    """Each meter's register rebuilt as its opening value plus the running total of consumption.

    The opening value is the first reading's register minus its consumption
    (NULL counting as 0). The first reading per meter comes from a partial
    ``min_by`` aggregate, so no meter is gathered into one task.
    """
    rd = _distinct(readings).withColumn("_c", F.coalesce(F.col("consumption"), F.lit(0).cast("decimal(10,2)")))
    split = split_keys(readings, ["meter_id"], *ORDER)
    if split is None:
        # No meter needs splitting: opening and running total come from one window per meter.
        w = Window.partitionBy("meter_id").orderBy(*ORDER)
        opening = F.first(F.col("register_value") - F.col("_c")).over(
            w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        run = F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))
        return rd.select("reading_id", "meter_id", "read_on",
                         (opening + run).cast("decimal(20,2)").alias("running_register"))
    first = rd.groupBy("meter_id").agg(
        F.min_by(F.col("register_value") - F.col("_c"), F.struct(*[F.col(c) for c in ORDER])).alias("_opening"))
    run = running_aggregate(rd, ["meter_id"], ORDER, "_c", "_run", agg="sum", split=split)
    j = lookup_join(run, first, ["meter_id"], row_id=["reading_id"], right_small=meters_small)
    return j.select("reading_id", "meter_id", "read_on",
                    (F.col("_opening") + F.col("_run")).cast("decimal(20,2)").alias("running_register"))


def reading_gaps(readings: DataFrame, max_days: int = 45) -> DataFrame:
    """Intervals longer than ``max_days`` between consecutive reading days of a meter."""
    days = readings.select("meter_id", "read_on").distinct()
    d = ordered_lags(days, ["meter_id"], ["read_on"], ["read_on"], k=1)
    gap = F.datediff(F.col("read_on"), F.col("prev1_read_on"))
    return d.where(gap > max_days).select("meter_id", F.col("prev1_read_on").alias("gap_start"),
                                          F.col("read_on").alias("gap_end"), gap.cast("int").alias("gap_days"))


def late_entries(readings: DataFrame) -> DataFrame:
    """Readings entered after a later-dated reading of the same meter had been entered."""
    rd = distinct_readings(readings.select("reading_id", "meter_id", "read_on"))
    d = running_aggregate(rd, ["meter_id"], ["reading_id"], "read_on", "latest_entered_on", agg="max",
                          inclusive=False)
    return d.where(F.col("latest_entered_on") > F.col("read_on")).select(
        "reading_id", "meter_id", "read_on", "latest_entered_on")


def meter_replacements(readings: DataFrame) -> DataFrame:
    """Readings where a meter's register restarts from zero: a new meter or a register rollover.

    After a restart the register holds only what was used since, so it is no
    larger than the reading's own consumption. Other drops, and drops with an
    unknown consumption, are corrections; :func:`register_drops` lists them.
    """
    d = with_previous_register(readings)
    prev = F.col("prev1_register_value")
    restart = (F.col("register_value") < prev) & (F.col("register_value") <= F.col("consumption"))
    return d.where(restart).select("reading_id", "meter_id", "read_on", prev.alias("previous_register"),
                                   "register_value")
