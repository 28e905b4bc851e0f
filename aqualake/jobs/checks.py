"""Data-quality, metering, fault and planning jobs on the operational extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqualake.jobs import Extract
from aqualake.labels import STATUS_CLOSED
from aqualake.operators.keys import assign_consecutive_ids
from aqualake.plans import faults as fl
from aqualake.plans import metering as mt
from aqualake.plans import planning as pl
from aqualake.plans import quality as q

SCHEDULE_AS_OF = "2025-01-15"
STALE_AS_OF = "2024-12-31"
AUDIT_SEED = 42
AUDIT_GROUPS = (("A", 0.75), ("B", 0.20), ("C", 0.05))


def _tables(ex: Extract, *names: str) -> dict[str, DataFrame]:
    return {n: getattr(ex, n) for n in names}


ALL = ("neighborhoods", "subscribers", "meters", "readings", "faults")


def schema_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored text values longer than their declared limit."""
    return q.schema_violations(_tables(Extract(spark, root), "neighborhoods", "subscribers", "meters", "faults"))


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts for every column the warehouse requires."""
    return q.null_violations(_tables(Extract(spark, root), *ALL))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys stored in more than one row, exact repeats told from conflicts."""
    ex = Extract(spark, root)
    parts = [q.duplicate_keys(getattr(ex, t), t) for t in ALL]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose reference matches no stored parent row."""
    return q.orphan_keys(_tables(Extract(spark, root), *ALL))


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """The reading extract with exact repeats kept once."""
    return Extract(spark, root).distinct_readings


def register_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose consumption differs from the register's rise."""
    return mt.register_consistency(Extract(spark, root).readings)


def readings_before_installation(spark: SparkSession, root: str) -> DataFrame:
    """Readings dated before their meter was installed."""
    ex = Extract(spark, root)
    return q.readings_before_installation(ex.readings, ex.meters, meters_small=ex.small_meters)


def fault_status_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Faults whose status, end and start contradict each other."""
    return q.status_conflicts(Extract(spark, root).faults)


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, distinct keys and dangling rows per table."""
    return q.quality_summary(_tables(Extract(spark, root), *ALL))


def tariff_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every stored tariff spelling with the tariff it stands for."""
    return q.tariff_variants(Extract(spark, root).subscribers)


def subscribers_without_readings(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers none of whose meters has a reading."""
    ex = Extract(spark, root)
    return q.subscribers_without_readings(ex.subscribers, ex.meters, ex.readings)


def meters_per_subscriber(spark: SparkSession, root: str) -> DataFrame:
    """How many subscribers own 0, 1, 2, ... meters."""
    ex = Extract(spark, root)
    return q.meters_per_subscriber(ex.subscribers, ex.meters)


def stale_meters(spark: SparkSession, root: str) -> DataFrame:
    """Meters not read in the 90 days before 2024-12-31, never-read meters included."""
    ex = Extract(spark, root)
    return q.stale_meters(ex.meters, ex.readings, as_of=STALE_AS_OF, days=90)


def same_day_readings(spark: SparkSession, root: str) -> DataFrame:
    """Meters read more than once on one day."""
    return q.same_day_readings(Extract(spark, root).readings)


def late_entries(spark: SparkSession, root: str) -> DataFrame:
    """Readings entered after a later-dated reading of the same meter."""
    return mt.late_entries(Extract(spark, root).readings)


def running_register(spark: SparkSession, root: str) -> DataFrame:
    """Each meter's register rebuilt from its opening value and running consumption."""
    ex = Extract(spark, root)
    return mt.running_register(ex.readings, meters_small=ex.small_meters)


def register_delta(spark: SparkSession, root: str) -> DataFrame:
    """Consumption derived as the rise of the register since the previous reading."""
    return mt.register_delta(Extract(spark, root).readings)


def register_drops(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose register falls below the previous one."""
    return mt.register_drops(Extract(spark, root).readings)


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of more than 45 days between a meter's reading days."""
    return mt.reading_gaps(Extract(spark, root).readings)


def assign_reading_keys(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive surrogate numbers for distinct readings in reading_id order."""
    ids = Extract(spark, root).readings.select("reading_id").distinct()
    return assign_consecutive_ids(ids, "reading_id", "seq")


def reading_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Twelve planned reading dates per meter, 30 days apart."""
    return pl.reading_schedule(Extract(spark, root).meters, as_of=SCHEDULE_AS_OF)


def seasonal_expected_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Expected consumption of each planned reading from the meter's mean and season."""
    ex = Extract(spark, root)
    return pl.seasonal_expected(pl.reading_schedule(ex.meters, as_of=SCHEDULE_AS_OF), pl.meter_means(ex.readings))


def weighted_assign(spark: SparkSession, root: str) -> DataFrame:
    """A deterministic audit group per subscriber in fixed proportions."""
    labels, weights = zip(*AUDIT_GROUPS)
    return pl.weighted_assign(Extract(spark, root).subscribers, "subscriber_id", labels, weights, seed=AUDIT_SEED)


def fault_close_time(spark: SparkSession, root: str) -> DataFrame:
    """Planned end of closed faults: start plus a repair time."""
    return fl.planned_close(Extract(spark, root).faults, closed=STATUS_CLOSED)


def fault_duration_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Faults, ended faults, mean and longest duration per fault type."""
    return fl.duration_by_type(Extract(spark, root).fault_facts)


def district_monthly_faults(spark: SparkSession, root: str) -> DataFrame:
    """Faults starting per district and month."""
    ex = Extract(spark, root)
    return fl.district_monthly(ex.faults, ex.neighborhoods, neighborhoods_small=ex.small_neighborhoods)


def open_fault_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Faults without an end per district, with the oldest start."""
    ex = Extract(spark, root)
    return fl.open_backlog(ex.faults, ex.neighborhoods, neighborhoods_small=ex.small_neighborhoods)


def concurrent_faults_peak(spark: SparkSession, root: str) -> DataFrame:
    """Most faults open at one instant per district and when it first happened."""
    ex = Extract(spark, root)
    return fl.concurrency_peak(ex.faults, ex.neighborhoods, neighborhoods_small=ex.small_neighborhoods)


def consumption_during_faults(spark: SparkSession, root: str) -> DataFrame:
    """Consumption facts read on a day a fault covered their neighborhood."""
    ex = Extract(spark, root)
    return fl.consumption_during_faults(ex.facts, ex.faults)


def district_fault_rate(spark: SparkSession, root: str) -> DataFrame:
    """Faults per 1,000 subscribers per district and year."""
    ex = Extract(spark, root)
    return fl.district_fault_rate(ex.faults, ex.subscribers, ex.neighborhoods,
                                  neighborhoods_small=ex.small_neighborhoods)


def meter_replacements(spark: SparkSession, root: str) -> DataFrame:
    """Readings where a meter register restarts near zero."""
    return mt.meter_replacements(Extract(spark, root).readings)
