"""Consumption analytics beyond the dashboard: trends, rankings, distributions and forecasts.

The pattern throughout is aggregate-then-join: facts are first reduced by the
key they carry (subscriber, meter or neighborhood) with a partial aggregate,
and only the reduced table meets a dimension. Exact sums stay in hundredths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqualake.functions.calendar import season, year_month
from aqualake.functions.numeric import divide_half_up, hundredths, mean_half_up
from aqualake.operators.sequence import ordered_lags
from aqualake.operators.skew import broadcast_if_small, fits_broadcast, lookup_join

D38 = "decimal(38,0)"


def _total_from_h(col: str = "_sum_h", dtype: str = "decimal(20,2)") -> F.Column:
    return (F.col(col).cast(D38) / 100).cast(dtype)


def monthly_by_neighborhood(facts: DataFrame) -> DataFrame:
    """Total per neighborhood_id and 'YYYY-MM'."""
    return facts.groupBy("neighborhood_id", year_month(F.col("read_on")).alias("year_month")).agg(
        F.sum("consumption").cast("decimal(20,2)").alias("total_consumption"))


def monthly_by_tariff(facts: DataFrame, subscribers: DataFrame, *, subscribers_small: bool | None = None) -> DataFrame:
    """Total and readings per tariff as stored and 'YYYY-MM'."""
    per = facts.groupBy("subscriber_id", year_month(F.col("read_on")).alias("year_month")).agg(
        F.sum(hundredths(F.col("consumption"))).alias("_sum_h"), F.count(F.lit(1)).alias("_n"))
    return (lookup_join(per, subscribers.select("subscriber_id", "tariff"), ["subscriber_id"],
                        row_id=["subscriber_id", "year_month"], right_small=subscribers_small, skewed=False)
            .groupBy("tariff", "year_month")
            .agg(F.sum("_sum_h").alias("_sum_h"), F.sum("_n").cast("long").alias("reading_count"))
            .select("tariff", "year_month", _total_from_h().alias("total_consumption"), "reading_count"))


def by_district(facts: DataFrame, neighborhoods: DataFrame, *, neighborhoods_small: bool | None = None) -> DataFrame:
    """Total, readings and distinct subscribers per district as stored."""
    per = facts.groupBy("neighborhood_id", "subscriber_id").agg(
        F.sum("consumption").alias("_t"), F.count(F.lit(1)).alias("_n"))
    nb = broadcast_if_small(neighborhoods.select("neighborhood_id", "district"), small=neighborhoods_small)
    return (per.join(nb, "neighborhood_id").groupBy("district")
            .agg(F.sum("_t").cast("decimal(20,2)").alias("total_consumption"),
                 F.sum("_n").cast("long").alias("reading_count"),
                 F.countDistinct("subscriber_id").alias("subscriber_count")))


def by_meter_type(facts: DataFrame, meters: DataFrame, *, meters_small: bool | None = None) -> DataFrame:
    """Exact mean per reading (half away from zero) and readings per meter type; NULL is a group."""
    per = facts.groupBy("meter_id").agg(F.sum(hundredths(F.col("consumption"))).alias("_sum_h"),
                                        F.count(F.lit(1)).alias("_n"))
    return (lookup_join(per, meters.select("meter_id", "meter_type"), ["meter_id"], row_id=["meter_id"],
                        right_small=meters_small, skewed=False)
            .groupBy("meter_type").agg(F.sum("_sum_h").alias("_sum_h"), F.sum("_n").alias("_n"))
            .select("meter_type", mean_half_up(F.col("_sum_h"), F.col("_n")).alias("avg_consumption"),
                    F.col("_n").cast("long").alias("reading_count")))


def top_subscribers(facts: DataFrame, subscribers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` subscribers with the largest total, ties to the smaller id, with rank and name."""
    totals = facts.groupBy("subscriber_id").agg(F.sum("consumption").cast("decimal(20,2)").alias("total_consumption"))
    order = [F.desc("total_consumption"), F.asc("subscriber_id")]
    top = totals.orderBy(*order).limit(k)
    # The top table has at most k rows, so it is the broadcast side of the name lookup.
    named = subscribers.select("subscriber_id", "full_name").join(F.broadcast(top), "subscriber_id")
    return named.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                        "subscriber_id", "full_name", "total_consumption")


def annual_per_subscriber(facts: DataFrame) -> DataFrame:
    """Total and readings per subscriber and calendar year."""
    return facts.groupBy("subscriber_id", F.year("read_on").alias("year")).agg(
        F.sum("consumption").cast("decimal(20,2)").alias("total_consumption"),
        F.count(F.lit(1)).alias("reading_count"))


def year_over_year(facts: DataFrame) -> DataFrame:
    """Each neighborhood's monthly total beside the same month a year earlier, with % change."""
    cur = facts.groupBy("neighborhood_id", F.year("read_on").alias("year"), F.month("read_on").alias("month")).agg(
        F.sum("consumption").cast("decimal(20,2)").alias("total_consumption"))
    prev = cur.select("neighborhood_id", (F.col("year") + 1).alias("year"), "month",
                      F.col("total_consumption").alias("previous_total"))
    out = cur.join(prev, ["neighborhood_id", "year", "month"], "left")
    pct = F.when(F.col("previous_total").isNull() | (F.col("previous_total") == 0), F.lit(None).cast("double")) \
        .otherwise((F.col("total_consumption") - F.col("previous_total")).cast("double")
                   / F.col("previous_total").cast("double") * 100.0)
    return out.select("neighborhood_id", "year", "month", "total_consumption", "previous_total",
                      pct.alias("change_pct"))


def rolling_average(facts: DataFrame, *, min_share: float | None = None) -> DataFrame:
    """Mean of each fact and its subscriber's two preceding facts (by day, then reading id)."""
    kw = {} if min_share is None else {"min_share": min_share}
    lagged = ordered_lags(facts.select("reading_id", "subscriber_id", "read_on", "consumption"),
                          ["subscriber_id"], ["read_on", "reading_id"], ["consumption"], k=2, **kw)
    c, p1, p2 = F.col("consumption"), F.col("prev1_consumption"), F.col("prev2_consumption")
    total = c + F.coalesce(p1, F.lit(0)) + F.coalesce(p2, F.lit(0))
    n = 1 + F.when(p1.isNotNull(), 1).otherwise(0) + F.when(p2.isNotNull(), 1).otherwise(0)
    return lagged.select("reading_id", "subscriber_id", "read_on",
                         (total.cast("double") / n).alias("rolling_avg"))


def tariff_season(facts: DataFrame, subscribers: DataFrame, *, subscribers_small: bool | None = None) -> DataFrame:
    """Exact mean per reading and readings for each tariff and season."""
    per = facts.groupBy("subscriber_id", season(F.month("read_on")).alias("season")).agg(
        F.sum(hundredths(F.col("consumption"))).alias("_sum_h"), F.count(F.lit(1)).alias("_n"))
    return (lookup_join(per, subscribers.select("subscriber_id", "tariff"), ["subscriber_id"],
                        row_id=["subscriber_id", "season"], right_small=subscribers_small, skewed=False)
            .groupBy("tariff", "season").agg(F.sum("_sum_h").alias("_sum_h"), F.sum("_n").alias("_n"))
            .select("tariff", "season", mean_half_up(F.col("_sum_h"), F.col("_n")).alias("avg_consumption"),
                    F.col("_n").cast("long").alias("reading_count")))


def median_by_tariff(facts: DataFrame, subscribers: DataFrame, *, subscribers_small: bool | None = None,
                     ranges: int = 100) -> DataFrame:
    """Exact median consumption per tariff.

    Values are counted per (tariff, value) first. Approximate quantiles cut
    each tariff's values into about ``ranges`` ranges; the per-range counts
    locate the range holding each middle rank, and only the values of that
    range are ordered. No tariff's values are ordered in a single task.
    """
    per = facts.groupBy("subscriber_id", "consumption").agg(F.count(F.lit(1)).alias("_c"))
    vals = (lookup_join(per, subscribers.select("subscriber_id", "tariff"), ["subscriber_id"],
                        row_id=["subscriber_id", "consumption"], right_small=subscribers_small)
            .groupBy("tariff", "consumption").agg(F.sum("_c").alias("_c")))
    return exact_median(vals, "tariff", "consumption", "_c", ranges=ranges,
                        groups_small=fits_broadcast(subscribers.select("tariff").distinct(), 10_000, screen=False)).select(
        "tariff", F.col("_median").cast("decimal(12,3)").alias("median_consumption"),
        F.col("_n").cast("long").alias("reading_count"))


def exact_median(counts: DataFrame, group: str, value: str, weight: str, *, ranges: int = 100,
                 groups_small: bool = False) -> DataFrame:
    """Exact median per ``group`` of values with multiplicities: (group, _median, _n).

    ``counts`` has one row per (group, value) with its count ``weight``. The
    median is the middle value, or the mean of the two middle values.
    ``groups_small`` says that there are few groups, so their cut points may be
    broadcast.
    """
    probs = [i / ranges for i in range(1, ranges)]
    # One row per group with its quantile cut points (a small array) and its total count.
    cuts = counts.groupBy(group).agg(
        F.percentile_approx(value, probs, 10 * ranges).alias("_cuts"), F.sum(weight).alias("_n"))
    if groups_small:
        cuts = F.broadcast(cuts)
    tagged = counts.join(cuts, group).withColumn(
        "_r", F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(value))))
    per_range = tagged.groupBy(group, "_r").agg(F.sum(weight).alias("_rc"), F.first("_n").alias("_n"))
    w = Window.partitionBy(group).orderBy("_r")
    bounds = per_range.withColumn("_hi", F.sum("_rc").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_lo", F.col("_hi") - F.col("_rc") + 1)
    k1, k2 = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    wanted = bounds.where(((F.col("_lo") <= k1) & (k1 <= F.col("_hi"))) | ((F.col("_lo") <= k2) & (k2 <= F.col("_hi"))))
    inside = tagged.join(wanted.select(group, "_r", "_lo"), [group, "_r"])
    wi = Window.partitionBy(group, "_r").orderBy(value)
    ranked = inside.withColumn("_vhi", F.col("_lo") - 1 + F.sum(weight).over(wi.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_vlo", F.col("_vhi") - F.col(weight) + 1)
    picked = ranked.select(
        group, "_n",
        F.when((F.col("_vlo") <= k1) & (k1 <= F.col("_vhi")), F.col(value)).alias("_m1"),
        F.when((F.col("_vlo") <= k2) & (k2 <= F.col("_vhi")), F.col(value)).alias("_m2"))
    return picked.groupBy(group).agg(((F.max("_m1") + F.max("_m2")) / 2).alias("_median"), F.first("_n").alias("_n"))


def per_subscriber_by_neighborhood(facts: DataFrame) -> DataFrame:
    """Subscribers with readings, total and total per such subscriber, per neighborhood_id."""
    per = facts.groupBy("neighborhood_id", "subscriber_id").agg(F.sum(hundredths(F.col("consumption"))).alias("_h"))
    agg = per.groupBy("neighborhood_id").agg(F.count(F.lit(1)).alias("subscriber_count"), F.sum("_h").alias("_sum_h"))
    return agg.select("neighborhood_id", F.col("subscriber_count").cast("long"),
                      _total_from_h().alias("total_consumption"),
                      divide_half_up(F.col("_sum_h"), F.col("subscriber_count")).alias("per_subscriber"))


def by_subscription_year(facts: DataFrame, dim_subscriber: DataFrame, *,
                         subscribers_small: bool | None = None) -> DataFrame:
    """Exact mean per reading, readings and subscribers by sign-up year."""
    per = facts.groupBy("subscriber_id").agg(F.sum(hundredths(F.col("consumption"))).alias("_sum_h"),
                                             F.count(F.lit(1)).alias("_n"))
    return (lookup_join(per, dim_subscriber.select("subscriber_id", "subscription_year"), ["subscriber_id"],
                        row_id=["subscriber_id"], right_small=subscribers_small, skewed=False)
            .groupBy("subscription_year")
            .agg(F.sum("_sum_h").alias("_sum_h"), F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_s"))
            .select("subscription_year", mean_half_up(F.col("_sum_h"), F.col("_n")).alias("avg_consumption"),
                    F.col("_n").cast("long").alias("reading_count"), F.col("_s").cast("long").alias("subscriber_count")))


def seasonal_factors(facts: DataFrame) -> DataFrame:
    """Per calendar month: mean of the month's facts over the mean of all facts, and readings."""
    per = facts.groupBy(F.month("read_on").alias("month")).agg(
        F.sum(hundredths(F.col("consumption"))).alias("_s"), F.count(F.lit(1)).alias("reading_count"))
    overall = per.agg(F.struct(F.sum("_s").alias("s"), F.sum("reading_count").alias("n"))).scalar()
    factor = (F.col("_s").cast("double") / F.col("reading_count")) / \
        (overall.getField("s").cast("double") / overall.getField("n"))
    return per.select("month", factor.alias("factor"), F.col("reading_count").cast("long"))


def consumption_forecast(facts: DataFrame, *, step_days: int = 30) -> DataFrame:
    """Next-period forecast per subscriber from its deseasonalised history.

    Seasonal factors are estimated from all facts. A subscriber's base level
    is the mean of its consumptions divided by their month's factor; the
    forecast is that base times the factor of the month ``step_days`` after
    its last reading, or times 1 when no reading ever fell in that month.
    """
    factors = F.broadcast(seasonal_factors(facts).select("month", "factor"))  # at most 12 rows
    base = (facts.withColumn("month", F.month("read_on")).join(factors, "month")
            .groupBy("subscriber_id")
            .agg(F.avg(F.col("consumption").cast("double") / F.col("factor")).alias("base_level"),
                 F.max("read_on").alias("last_read_on"), F.count(F.lit(1)).alias("history_readings")))
    nxt = base.withColumn("next_read_on", F.date_add("last_read_on", step_days)) \
        .withColumn("month", F.month("next_read_on")).join(factors, "month", "left")
    return nxt.select("subscriber_id", "last_read_on", "next_read_on", "history_readings",
                      F.round(F.col("base_level") * F.coalesce("factor", F.lit(1.0)), 2).cast("decimal(14,2)")
                      .alias("forecast_consumption"))
