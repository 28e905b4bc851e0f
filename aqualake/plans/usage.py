"""When and where water was used: demand by day, lasting leaks, and the effect of outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqualake.functions.numeric import duration_micros, hundredths
from aqualake.operators.sequence import running_aggregate
from aqualake.operators.skew import fits_broadcast, lookup_join
from aqualake.plans.warehouse import distinct_readings, fault_rows

# Days that a meter's first reading is taken to cover, and days of a reading round.
ROUND_DAYS = 30

# A leak begins after this many rounds of history and lasts this many rounds.
LEAK_HISTORY = 12
LEAK_ROUNDS = 3

LONG_OUTAGE_HOURS = 24
MICROS_PER_HOUR = 3_600_000_000


def daily_demand(readings: DataFrame, owners: DataFrame, *, owners_small: bool | None = None) -> DataFrame:
    """Consumption per neighborhood and day of use: each volume spread evenly since the meter's previous reading day.

    ``owners`` gives the neighborhood of each loadable meter. A volume changes
    its neighborhood's demand twice, when its period begins and after it ends,
    so a running sum over at most one change per day gives the demand of every
    day. Shares are exact decimals: what a period adds, its end takes away.
    """
    rounds = (distinct_readings(readings).groupBy("meter_id", "read_on")
              .agg(F.sum("consumption").alias("volume")))
    before = F.lag("read_on").over(Window.partitionBy("meter_id").orderBy("read_on"))
    used = (lookup_join(rounds.withColumn("since", F.coalesce(before, F.date_sub("read_on", ROUND_DAYS)))
                        .where(F.col("volume").isNotNull()), owners.select("meter_id", "neighborhood_id"), ["meter_id"],
                        right_small=owners_small, skewed=False))
    days = F.date_diff("read_on", "since").cast("decimal(7,0)")
    share = F.col("volume").cast("decimal(28,8)") / days
    begins = F.struct(F.date_add("since", 1).alias("day"), share.alias("rate"), F.lit(1).alias("open"))
    ends = F.struct(F.date_add("read_on", 1).alias("day"), (-share).alias("rate"), F.lit(-1).alias("open"))
    changes = (used.select("neighborhood_id", F.inline(F.array(begins, ends)))
               .groupBy("neighborhood_id", "day").agg(F.sum("rate").alias("rate"), F.sum("open").alias("open")))
    order = Window.partitionBy("neighborhood_id").orderBy("day")
    levels = changes.select("neighborhood_id", "day", F.sum("rate").over(order).alias("demand"),
                            F.sum("open").over(order).alias("open"), F.lead("day").over(order).alias("next"))
    return (levels.where(F.col("open") > 0)
            .select("neighborhood_id", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"),
                    F.col("demand").cast("double").alias("demand")))


def leak_suspects(facts: DataFrame) -> DataFrame:
    """Meters that used more than the 99th percentile of all their earlier rounds, three rounds in a row.

    A round is a day on which a meter was read. Of n earlier volumes the 99th
    percentile is the one with n // 100 larger or equal ones before it in
    descending order, so a meter's rounds are gone through once, in order, with
    only the largest hundredth of its volumes at hand.
    """
    rounds = facts.groupBy("subscriber_id", "meter_id", "read_on").agg(F.sum(hundredths(F.col("consumption"))).alias("v"))
    # A meter has one round a day at most, so its history is short however often it is read.
    meters = (rounds.groupBy("subscriber_id", "meter_id")
              .agg(F.array_sort(F.collect_list(F.struct("read_on", F.col("v").cast("long").alias("v")))).alias("rounds"))
              .where(F.size("rounds") >= LEAK_HISTORY + LEAK_ROUNDS)
              .withColumn("kept", F.floor(F.size("rounds") / 100).cast("int") + 1))

    def volume(at: Column) -> Column:
        return F.get("rounds", at)["v"]

    def follow(state: Column, at: Column) -> Column:
        least = F.least(*[volume(at + later) for later in range(LEAK_ROUNDS)])
        starts = (at >= LEAK_HISTORY) & (least > F.get(state["top"], F.floor(at / 100).cast("int")))
        top = F.slice(F.sort_array(F.array_append(state["top"], volume(at)), False), F.lit(1), F.col("kept"))
        return F.struct(top.alias("top"), F.when(starts & state["first"].isNull(), at).otherwise(state["first"]).alias("first"),
                        F.when(starts, at).otherwise(state["last"]).alias("last"))

    nothing = F.struct(F.array().cast("array<bigint>").alias("top"), F.lit(None).cast("int").alias("first"),
                       F.lit(None).cast("int").alias("last"))
    found = F.reduce(F.sequence(F.lit(0), F.size("rounds") - LEAK_ROUNDS), nothing, follow)
    return (meters.withColumn("found", found).where(F.col("found.first").isNotNull())
            .select("subscriber_id", "meter_id", F.get("rounds", F.col("found.first"))["read_on"].alias("first_start"),
                    F.get("rounds", F.col("found.last"))["read_on"].alias("last_start")))


def outage_impact(facts: DataFrame, faults: DataFrame, neighborhoods: DataFrame, *,
                  neighborhoods_small: bool | None = None) -> DataFrame:
    """Mean consumption per reading in the round before, during and after every long outage, and their ratios.

    Readings are summed up per neighborhood and day once. The sum over any
    range of days is then the difference of two running totals, which are
    looked up at the edges of an outage's rounds.
    """
    outages = (fault_rows(faults.select("neighborhood_id", "fault_id", "started_at", "ended_at"), neighborhoods,
                          neighborhoods_small).distinct()
               .where(duration_micros(F.col("started_at"), F.col("ended_at")) >= LONG_OUTAGE_HOURS * MICROS_PER_HOUR)
               .drop("ended_at"))
    started = F.to_date("started_at")
    edges = {f"edge{at}": F.date_add(started, ROUND_DAYS * at - 1 - ROUND_DAYS) for at in range(4)}
    outages = outages.withColumns(edges)
    points = (outages.select("neighborhood_id", F.explode(F.array(*edges)).alias("day")).distinct()
              .select("neighborhood_id", "day", F.lit(0).cast("decimal(38,0)").alias("s"), F.lit(0).cast("long").alias("n")))
    sums = (facts.groupBy("neighborhood_id", F.col("read_on").alias("day"))
            .agg(F.sum(hundredths(F.col("consumption"))).cast("decimal(38,0)").alias("s"), F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("neighborhood_id").orderBy("day")
    totals = (sums.unionByName(points).groupBy("neighborhood_id", "day").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
              .select("neighborhood_id", "day", F.struct(F.sum("s").over(order).alias("s"), F.sum("n").over(order).alias("n"))
                      .alias("total")).join(points.select("neighborhood_id", "day"), ["neighborhood_id", "day"], "left_semi"))
    small = fits_broadcast(points, screen=False)
    for edge in edges:
        outages = lookup_join(outages, totals.select("neighborhood_id", F.col("day").alias(edge),
                                                     F.col("total").alias(f"{edge}_total")),
                              ["neighborhood_id", edge], right_small=small, row_id=["fault_id"])

    def mean(at: int) -> Column:
        first, last = F.col(f"edge{at}_total"), F.col(f"edge{at + 1}_total")
        return F.try_divide((last["s"] - first["s"]).cast("double"), (last["n"] - first["n"]) * F.lit(100.0))

    averages = outages.select("neighborhood_id", "fault_id", "started_at", mean(0).alias("before_avg"),
                              mean(1).alias("during_avg"), mean(2).alias("after_avg"))
    usual = F.when(F.col("before_avg") > 0, F.col("before_avg"))
    return averages.select("*", (F.col("during_avg") / usual).alias("during_ratio"),
                           (F.col("after_avg") / usual).alias("after_ratio"))


def interruption_hours(faults: DataFrame, neighborhoods: DataFrame, subscribers: DataFrame, *,
                       neighborhoods_small: bool | None = None) -> DataFrame:
    """Hours without full supply per subscriber, for every district and month with a fault.

    ``subscribers`` is the subscriber dimension. Faults are cut at the first of
    each month. In order of their start, each adds the time after the latest
    end so far, so overlapping faults of a neighborhood count once.
    """
    valid = (fault_rows(faults.select("neighborhood_id", "fault_id", "started_at", "ended_at"), neighborhoods,
                        neighborhoods_small).distinct().where(F.col("ended_at") > F.col("started_at")))
    month = F.explode(F.sequence(F.trunc("started_at", "month"), F.trunc("ended_at", "month"), F.expr("INTERVAL 1 MONTH")))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    parts = valid.withColumn("month", month)
    begin = F.greatest("started_at", F.col("month").cast("timestamp_ntz"))
    end = F.least("ended_at", F.add_months("month", 1).cast("timestamp_ntz"))
    parts = parts.select("neighborhood_id", "month", "fault_id", duration_micros(epoch, begin).alias("begin"),
                         duration_micros(epoch, end).alias("end")).where(F.col("end") > F.col("begin"))
    swept = running_aggregate(parts, ["neighborhood_id", "month"], ["begin", "fault_id"], "end", "until", agg="max",
                              inclusive=False)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest(F.col("begin"), F.coalesce("until", F.col("begin"))))
    hours = swept.groupBy("neighborhood_id", "month").agg(F.sum(new).cast("decimal(20,0)").alias("micros"))
    members = subscribers.groupBy("neighborhood_id").agg(F.count(F.lit(1)).alias("members"))
    places = (neighborhoods.select("neighborhood_id", "district").distinct().join(members, "neighborhood_id", "left")
              .fillna(0, ["members"]))
    per_district = places.groupBy("district").agg(F.sum("members").alias("subscriber_count")).where("subscriber_count > 0")
    touched = (hours.join(places, "neighborhood_id").groupBy("district", "month")
               .agg(F.sum(F.col("micros") * F.col("members").cast("decimal(12,0)")).alias("micros")))
    total = F.col("micros").cast("double") / float(MICROS_PER_HOUR)
    return (touched.join(per_district, "district")
            .select("district", F.date_format("month", "yyyy-MM").alias("year_month"), total.alias("subscriber_hours"),
                    "subscriber_count", (total / F.col("subscriber_count")).alias("hours_per_subscriber")))
