"""Analytics jobs against their reference SQL, and the approximate jobs against exact answers."""

from __future__ import annotations

import pytest

from aqualake.jobs import analytics as aj
from aqualake.jobs import reference_sql as ref
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "monthly_consumption_by_neighborhood": (aj.monthly_consumption_by_neighborhood,
                                            ref.MONTHLY_CONSUMPTION_BY_NEIGHBORHOOD_SQL),
    "monthly_consumption_by_tariff": (aj.monthly_consumption_by_tariff, ref.MONTHLY_CONSUMPTION_BY_TARIFF_SQL),
    "consumption_by_district": (aj.consumption_by_district, ref.CONSUMPTION_BY_DISTRICT_SQL),
    "consumption_by_meter_type": (aj.consumption_by_meter_type, ref.CONSUMPTION_BY_METER_TYPE_SQL),
    "top_subscribers": (aj.top_subscribers, ref.TOP_SUBSCRIBERS_SQL),
    "annual_consumption_per_subscriber": (aj.annual_consumption_per_subscriber,
                                          ref.ANNUAL_CONSUMPTION_PER_SUBSCRIBER_SQL),
    "year_over_year_monthly_change": (aj.year_over_year_monthly_change, ref.YEAR_OVER_YEAR_MONTHLY_CHANGE_SQL),
    "rolling_consumption_average": (aj.rolling_consumption_average, ref.ROLLING_CONSUMPTION_AVERAGE_SQL),
    "tariff_season_matrix": (aj.tariff_season_matrix, ref.TARIFF_SEASON_MATRIX_SQL),
    "median_consumption_by_tariff": (aj.median_consumption_by_tariff, ref.MEDIAN_CONSUMPTION_BY_TARIFF_SQL),
    "consumption_per_subscriber_by_neighborhood": (aj.consumption_per_subscriber_by_neighborhood,
                                                   ref.CONSUMPTION_PER_SUBSCRIBER_BY_NEIGHBORHOOD_SQL),
    "consumption_by_subscription_year": (aj.consumption_by_subscription_year,
                                         ref.CONSUMPTION_BY_SUBSCRIPTION_YEAR_SQL),
    "seasonal_factor_estimate": (aj.seasonal_factor_estimate, ref.SEASONAL_FACTOR_ESTIMATE_SQL),
    "anomalies_by_district": (aj.anomalies_by_district, ref.ANOMALIES_BY_DISTRICT_SQL),
    "anomalies_by_month": (aj.anomalies_by_month, ref.ANOMALIES_BY_MONTH_SQL),
    "anomaly_rate_by_tariff": (aj.anomaly_rate_by_tariff, ref.ANOMALY_RATE_BY_TARIFF_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, root).collect(), duck(root, sql), rel=1e-6)


def _exact(root, sql):
    return duck(root, ref.FACT_CTE + sql)


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["tariff"]: r for r in aj.approx_consumption_quantiles(spark, sf001).collect()}
    values = _exact(sf001, """SELECT s.tariff, list(consumption ORDER BY consumption)
        FROM fact f JOIN subscribers s USING (subscriber_id) GROUP BY 1""")
    assert set(got) == {t for t, _ in values}
    for tariff, vals in values:
        n = len(vals)
        row = got[tariff]
        assert row["reading_count"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (tariff, name, v)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_active_meters_within_five_percent(spark, sf001):
    got = {r["year_month"]: r["active_meters"] for r in aj.approx_active_meters_by_month(spark, sf001).collect()}
    exact = dict(_exact(sf001, "SELECT strftime(read_on, '%Y-%m'), count(DISTINCT meter_id) FROM fact GROUP BY 1"))
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_heavy_consumers_cover_every_large_share(spark, sf001):
    got = {r["subscriber_id"]: float(r["est_consumption"]) for r in aj.approx_top_consumers(spark, sf001).collect()}
    rows = _exact(sf001, "SELECT subscriber_id, sum(consumption) FROM fact WHERE consumption > 0 GROUP BY 1")
    total = float(sum(t for _, t in rows))
    for sid, t in rows:
        t = float(t)
        if t >= 0.001 * total:
            assert sid in got and abs(got[sid] - t) <= 0.0005 * total
        if t < 0.0005 * total:
            assert sid not in got


def test_forecast_covers_every_subscriber_with_facts(spark, sf001):
    df = aj.consumption_forecast(spark, sf001)
    n = duck(sf001, ref.FACT_CTE + "SELECT count(DISTINCT subscriber_id) FROM fact")[0][0]
    rows = df.collect()
    assert len(rows) == n
    assert all(r["next_read_on"] > r["last_read_on"] for r in rows)


def test_exact_median_against_brute_force(spark):
    import random
    from decimal import Decimal
    from statistics import median
    from aqualake.plans.analytics import exact_median
    rng = random.Random(7)
    rows, expected = [], {}
    for g in range(6):
        size = [1, 2, 3, 10, 301, 1000][g]
        values = [Decimal(rng.choice([rng.randint(0, 50), rng.randint(0, 5000)])) / 100 for _ in range(size)]
        expected[g] = Decimal(median(values))
        counts = {}
        for v in values:
            counts[v] = counts.get(v, 0) + 1
        rows += [(g, v, c) for v, c in counts.items()]
    df = spark.createDataFrame(rows, "g int, v decimal(10,2), c long")
    got = {r["g"]: r["_median"] for r in exact_median(df, "g", "v", "c", ranges=7).collect()}
    assert {g: Decimal(str(v)).quantize(Decimal("0.001")) for g, v in got.items()} == {
        g: v.quantize(Decimal("0.001")) for g, v in expected.items()}


def test_forecast_beats_the_overall_mean_on_held_out_readings(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from aqualake.jobs import Extract
    from aqualake.plans.analytics import consumption_forecast
    facts = Extract(spark, sf001).facts
    last = Window.partitionBy("subscriber_id").orderBy(F.desc("read_on"), F.desc("reading_id"))
    ranked = facts.withColumn("_r", F.row_number().over(last))
    train, held = ranked.where("_r > 1").drop("_r"), ranked.where("_r = 1").drop("_r")
    forecast = consumption_forecast(train)
    mean = train.agg(F.avg(F.col("consumption").cast("double"))).first()[0]
    scored = held.join(forecast, "subscriber_id").select(
        F.abs(F.col("consumption") - F.col("forecast_consumption")).cast("double").alias("e_model"),
        F.abs(F.col("consumption").cast("double") - F.lit(mean)).alias("e_mean"))
    e_model, e_mean = scored.agg(F.avg("e_model"), F.avg("e_mean")).first()
    assert e_model < e_mean


def test_weighted_assign_shares(spark):
    from tests.conftest import data_dir
    from aqualake.jobs import checks
    rows = checks.weighted_assign(spark, data_dir("sf0.1")).groupBy("group_label").count().collect()
    total = sum(r["count"] for r in rows)
    assert total >= 10000
    shares = {r["group_label"]: r["count"] / total for r in rows}
    for label, weight in (("A", 0.75), ("B", 0.20), ("C", 0.05)):
        assert abs(shares[label] - weight) <= 0.01, shares
