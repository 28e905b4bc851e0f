"""Star schema: three dimensions and two facts built from the operational extract.

Keys of the source are reused for neighborhoods and subscribers. The calendar
is sparse: it holds only days on which something was read or a fault started.
Consumption facts keep the reading id for lineage and are attributed to the
meter's subscriber and that subscriber's current neighborhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqualake.functions.calendar import calendar_columns
from aqualake.functions.numeric import duration_hours
from aqualake.operators.keys import continue_ids
from aqualake.operators.skew import (
    HOT_SHARE, MAX_BROADCAST_ROWS, broadcast_if_small, fits_broadcast, hot_keys, lookup_join,
    part_count, replicate_rows, salt_rows, shuffled,
)

FACT_COLUMNS = ("reading_id", "meter_id", "read_on", "subscriber_id", "neighborhood_id", "consumption")


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Readings with exact repeats kept once.

    The extract guarantees that rows sharing a reading_id are exact copies, so
    repeats are removed by reading_id alone: the shuffle hashes one long
    instead of every column. A large table is shuffled first, as few repeats
    meet in a task before that and looking for them takes memory.
    """
    parts = part_count(readings)
    rows = shuffled(readings, ["reading_id"], parts) if parts else readings
    return rows.dropDuplicates(["reading_id"])


def dim_neighborhood(neighborhoods: DataFrame) -> DataFrame:
    """Neighborhoods with their own keys, names and districts, unchanged; repeats once."""
    return neighborhoods.select("neighborhood_id", "neighborhood_name", "district").distinct()


def known_neighborhoods(neighborhoods: DataFrame, small: bool | None = None) -> DataFrame:
    """Neighborhood ids, marked for broadcast when small (checked unless ``small`` is given)."""
    return broadcast_if_small(neighborhoods.select("neighborhood_id").distinct(), small=small)


def dim_subscriber(subscribers: DataFrame, neighborhoods: DataFrame, *,
                   neighborhoods_small: bool | None = None) -> DataFrame:
    """Subscribers with a known neighborhood; address and phone dropped, sign-up reduced to a year."""
    return (
        subscribers.select("subscriber_id", "full_name", "tariff", "neighborhood_id", "subscribed_on")
        .join(known_neighborhoods(neighborhoods, neighborhoods_small), "neighborhood_id", "left_semi")
        .select("subscriber_id", "full_name", "tariff", "neighborhood_id",
                F.year("subscribed_on").alias("subscription_year"))
        .distinct()
    )


def observed_days(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Every reading day and every fault start day, once each."""
    return (
        readings.select(F.col("read_on").alias("date"))
        .union(faults.select(F.to_date("started_at").alias("date")))
        .where(F.col("date").isNotNull())
        .distinct()
    )


def dim_date(readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Sparse calendar; ``date_id`` is the day's rank in date order, from 1.

    The calendar has at most one row per day in the span of the data, so a
    single ordered window over it is cheap and the result is broadcastable.
    """
    days = observed_days(readings, faults)
    cal = calendar_columns(F.col("date"))
    return days.select(
        F.row_number().over(Window.orderBy("date")).cast("long").alias("date_id"),
        "date",
        *[c.alias(name) for name, c in cal.items()],
    )


def unseen_days(days: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar rows for the ``date`` values that ``calendar`` lacks, numbered after its largest id in date order."""
    known = F.broadcast(calendar.select("date"))
    new = days.where(F.col("date").isNotNull()).distinct().join(known, "date", "left_anti")
    top = calendar.agg(F.coalesce(F.max("date_id"), F.lit(0))).first()[0]
    return new.select(
        (F.row_number().over(Window.orderBy("date")) + top).cast("long").alias("date_id"),
        "date",
        *[c.alias(name) for name, c in calendar_columns(F.col("date")).items()],
    )


def meter_owners(meters: DataFrame, subscribers: DataFrame, neighborhoods: DataFrame, *,
                 neighborhoods_small: bool | None = None, subscribers_small: bool | None = None,
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """meter_id -> subscriber_id, neighborhood_id, for meters whose chain of owners resolves."""
    subs = (subscribers.select("subscriber_id", "neighborhood_id")
            .join(known_neighborhoods(neighborhoods, neighborhoods_small), "neighborhood_id", "left_semi"))
    if subscribers_small is None:
        subscribers_small = fits_broadcast(subscribers, max_broadcast_rows)
    return lookup_join(meters.select("meter_id", "subscriber_id"), subs, ["subscriber_id"],
                       row_id=["meter_id"], right_small=subscribers_small)


def fact_rows(
    readings: DataFrame,
    meters: DataFrame,
    subscribers: DataFrame,
    neighborhoods: DataFrame,
    *,
    neighborhoods_small: bool | None = None,
    subscribers_small: bool | None = None,
    meters_small: bool | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    min_share: float = HOT_SHARE,
    partitions: int | None = None,
) -> DataFrame:
    """Loadable readings, once each, with their subscriber and neighborhood (no ids yet).

    A fact row is a distinct reading with a consumption whose meter, subscriber
    and neighborhood all resolve. When the owner table is small it is
    broadcast. Otherwise readings are shuffled once on (meter, salt): hot
    meters are spread over several salts, the distinct runs inside that
    partitioning, and the owner table is replicated per salt to join there.
    """
    owners = meter_owners(meters, subscribers, neighborhoods, neighborhoods_small=neighborhoods_small,
                          subscribers_small=subscribers_small, max_broadcast_rows=max_broadcast_rows)
    rd = (readings.where(F.col("consumption").isNotNull())
          .select("reading_id", "meter_id", "read_on", "consumption"))
    if meters_small is None:
        meters_small = fits_broadcast(meters, max_broadcast_rows)
    if meters_small:
        joined = distinct_readings(rd).join(F.broadcast(owners), "meter_id")
    else:
        parts = part_count(rd)
        hot = hot_keys(rd, ["meter_id"], min_share=min_share, partitions=partitions or parts)
        salted = shuffled(salt_rows(rd, hot, ["meter_id"], ["reading_id"]), ["meter_id", "_salt"], parts).distinct()
        joined = salted.join(replicate_rows(owners, hot, ["meter_id"]), ["meter_id", "_salt"]).drop("_salt")
    return joined.select(*FACT_COLUMNS)


def meter_status(meters: DataFrame, subscribers: DataFrame, neighborhoods: DataFrame, *,
                 neighborhoods_small: bool | None = None, subscribers_small: bool | None = None) -> DataFrame:
    """Every meter with its subscriber and neighborhood, and whether each of them exists.

    One row per meter: ``_sub_ok`` (its subscriber exists) and ``_nb_ok``
    (that subscriber's neighborhood exists).
    """
    nb = broadcast_if_small(neighborhoods.select("neighborhood_id").distinct().withColumn("_nb_ok", F.lit(True)),
                            small=neighborhoods_small)
    subs = (subscribers.select("subscriber_id", "neighborhood_id").join(nb, "neighborhood_id", "left")
            .withColumn("_sub_ok", F.lit(True)))
    if subscribers_small is None:
        subscribers_small = fits_broadcast(subscribers)
    owned = lookup_join(meters.select("meter_id", "subscriber_id"), subs, ["subscriber_id"], "left",
                        row_id=["meter_id"], right_small=subscribers_small)
    return owned.select("meter_id", "subscriber_id", "neighborhood_id",
                        F.coalesce(F.col("_sub_ok"), F.lit(False)).alias("_sub_ok"),
                        F.coalesce(F.col("_nb_ok"), F.lit(False)).alias("_nb_ok"))


def resolve_readings(readings: DataFrame, meters: DataFrame, subscribers: DataFrame, neighborhoods: DataFrame, *,
                     neighborhoods_small: bool | None = None, subscribers_small: bool | None = None,
                     meters_small: bool | None = None) -> DataFrame:
    """Distinct readings with subscriber_id, neighborhood_id and ``_reason``, why the row cannot load.

    ``_reason`` is NULL for a fact row, else the first broken rule:
    null_consumption, unknown_meter, unknown_subscriber or unknown_neighborhood.
    Facts and rejects of a warehouse build both come from this one plan.
    """
    status = meter_status(meters, subscribers, neighborhoods, neighborhoods_small=neighborhoods_small,
                          subscribers_small=subscribers_small)
    if meters_small is None:
        meters_small = fits_broadcast(meters)
    return resolve_by_status(distinct_readings(readings), status, meters_small=meters_small)


def resolve_by_status(readings: DataFrame, status: DataFrame, *, meters_small: bool | None = None) -> DataFrame:
    """Readings, none of them repeated, with their owners and ``_reason``; ``status`` comes from :func:`meter_status`."""
    rows = lookup_join(readings, status, ["meter_id"], "left", row_id=["reading_id"], right_small=meters_small)
    reason = (F.when(F.col("consumption").isNull(), F.lit("null_consumption"))
              .when(F.col("_sub_ok").isNull(), F.lit("unknown_meter"))
              .when(~F.col("_sub_ok"), F.lit("unknown_subscriber"))
              .when(~F.col("_nb_ok"), F.lit("unknown_neighborhood")))
    return rows.withColumn("_reason", reason).drop("_sub_ok", "_nb_ok")


def with_date_id(df: DataFrame, calendar: DataFrame, day_col: str) -> DataFrame:
    """Add ``date_id`` of ``day_col`` from the (broadcast) calendar."""
    cal = F.broadcast(calendar.select(F.col("date").alias("_day"), "date_id"))
    return df.join(cal, F.col(day_col) == F.col("_day"), "left").drop("_day")


def fact_consumption(facts: DataFrame, calendar: DataFrame, *, existing: DataFrame | None = None,
                     materialize: bool = True) -> DataFrame:
    """Numbered consumption facts: fact_id in reading order, from 1 or after the ``existing`` facts, keyed to the calendar.

    ``materialize=False`` when ``facts`` already reads from a checkpoint or table.
    """
    dated = with_date_id(facts, calendar, "read_on")
    numbered = continue_ids(dated, "reading_id", "fact_id", existing, materialize=materialize)
    return numbered.select("fact_id", "reading_id", "date_id", "subscriber_id", "neighborhood_id", "consumption")


def fault_rows(faults: DataFrame, neighborhoods: DataFrame, small: bool | None = None) -> DataFrame:
    """Faults in a known neighborhood."""
    return faults.join(known_neighborhoods(neighborhoods, small), "neighborhood_id", "left_semi")


def fault_fact_rows(faults: DataFrame, neighborhoods: DataFrame, *,
                    neighborhoods_small: bool | None = None) -> DataFrame:
    """Distinct faults in a known neighborhood with their rounded duration (no ids yet)."""
    return (fault_rows(faults, neighborhoods, neighborhoods_small)
            .select("fault_id", "neighborhood_id", "fault_type", "started_at", "ended_at")
            .distinct()
            .withColumn("duration_hours", duration_hours(F.col("started_at"), F.col("ended_at"))))


def fact_fault(fault_facts: DataFrame, calendar: DataFrame, *, existing: DataFrame | None = None) -> DataFrame:
    """Fault facts dated by start day, with the duration in hours (NULL without an end), numbered like readings."""
    dated = with_date_id(fault_facts.withColumn("_start_day", F.to_date("started_at")), calendar, "_start_day")
    numbered = continue_ids(dated, "fault_id", "fact_id", existing)
    return numbered.select("fact_id", "fault_id", "date_id", "neighborhood_id", "fault_type", "duration_hours")
