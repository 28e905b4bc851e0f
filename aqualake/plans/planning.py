"""Planning transforms: reading schedules, expected volumes and deterministic group assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.functions.numeric import hundredths, mean_half_up
from aqualake.labels import SEASONAL_FACTORS


def reading_schedule(meters: DataFrame, as_of: str = "2025-01-15", periods: int = 12, step_days: int = 30) -> DataFrame:
    """For each meter, ``periods`` dates ``step_days`` apart counting back from the first of ``as_of``'s month.

    Period p (1..periods) is dated month start minus step_days * (periods + 1 - p).
    Steps are days, not calendar months.
    """
    start = F.trunc(F.lit(as_of).cast("date"), "month")
    k = F.explode(F.sequence(F.lit(periods), F.lit(1), F.lit(-1)))
    return (meters.select("meter_id").distinct().select("meter_id", k.alias("_k"))
            .select("meter_id", (F.lit(periods + 1) - F.col("_k")).cast("int").alias("period"),
                    F.date_sub(start, F.col("_k") * step_days).alias("scheduled_on")))


def meter_means(readings: DataFrame) -> DataFrame:
    """Per meter: exact sum in hundredths and count of non-NULL consumption over distinct readings."""
    rd = readings.select("reading_id", "meter_id", "read_on", "register_value", "consumption").distinct()
    return rd.groupBy("meter_id").agg(F.sum(hundredths(F.col("consumption"))).alias("_sum_h"),
                                      F.count("consumption").alias("_n"))


def seasonal_expected(schedule: DataFrame, means: DataFrame, factors: Sequence[float] = SEASONAL_FACTORS) -> DataFrame:
    """Scheduled readings with the meter's mean times the month's factor, rounded half away from zero.

    With the mean S/n in hundredths and the factor f/100, the expected volume
    in hundredths is S*f / (100*n), rounded once from that exact fraction.
    """
    f100 = F.element_at(F.array(*[F.lit(int(round(f * 100))) for f in factors]), F.month("scheduled_on"))
    j = schedule.join(means, "meter_id", "left")
    expected = mean_half_up(F.col("_sum_h") * f100, F.col("_n") * 100)
    return j.select("meter_id", "period", "scheduled_on", expected.alias("expected_consumption"))


def weighted_assign(df: DataFrame, key: str, labels: Sequence[str], weights: Sequence[float], seed: int = 42,
                    out: str = "group_label") -> DataFrame:
    """Assign each distinct ``key`` a label with the given proportions, from a hash of key and seed.

    The uniform draw is a 64-bit hash of (key, seed) reduced to [0, 1), so the
    label depends only on the key and the seed.
    """
    total = float(sum(weights))
    u = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 52)).cast("double") / float(1 << 52)
    expr = F.lit(labels[-1])
    cum = 0.0
    bounds = []
    for lab, w in zip(labels, weights):
        cum += w / total
        bounds.append((lab, cum))
    for lab, b in reversed(bounds[:-1]):
        expr = F.when(u < F.lit(b), F.lit(lab)).otherwise(expr)
    return df.select(key).distinct().select(key, expr.alias(out))
