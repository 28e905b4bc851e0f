"""Jobs on water use over time, each with reference SQL that states its result plainly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqualake.jobs import Extract
from aqualake.jobs.reference_sql import FACT_CTE
from aqualake.plans import usage
from aqualake.plans import warehouse as wh


def daily_water_demand(spark: SparkSession, root: str) -> DataFrame:
    """Water use per neighborhood and day, with every metered volume spread over the days it was used."""
    ex = Extract(spark, root)
    owners = wh.meter_owners(ex.meters, ex.subscribers, ex.neighborhoods, neighborhoods_small=ex.small_neighborhoods,
                             subscribers_small=ex.small_subscribers)
    return usage.daily_demand(ex.readings, owners, owners_small=ex.small_meters)


def leak_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Meters whose consumption stayed above their own 99th percentile for three reading rounds."""
    return usage.leak_suspects(Extract(spark, root).facts)


def fault_impact_by_neighborhood(spark: SparkSession, root: str) -> DataFrame:
    """Consumption in the reading rounds before, during and after every long outage."""
    ex = Extract(spark, root)
    return usage.outage_impact(ex.facts, ex.faults, ex.neighborhoods, neighborhoods_small=ex.small_neighborhoods)


def interruption_hours_per_subscriber(spark: SparkSession, root: str) -> DataFrame:
    """Average hours per subscriber affected by faults, for each district and month."""
    ex = Extract(spark, root)
    return usage.interruption_hours(ex.faults, ex.neighborhoods, ex.dim_subscriber,
                                    neighborhoods_small=ex.small_neighborhoods)


DAILY_WATER_DEMAND_SQL = FACT_CTE + """
, days AS (
  SELECT meter_id, read_on, lag(read_on) OVER (PARTITION BY meter_id ORDER BY read_on) AS before
  FROM (SELECT DISTINCT meter_id, read_on FROM readings)
), spread AS (
  SELECT f.neighborhood_id, f.consumption, f.read_on, coalesce(d.before, f.read_on - 30) AS since
  FROM fact f JOIN days d ON d.meter_id = f.meter_id AND d.read_on = f.read_on
)
SELECT neighborhood_id, CAST(day AS DATE) AS day, sum(CAST(consumption AS DOUBLE) / (read_on - since)) AS demand
FROM (SELECT *, unnest(generate_series(since + 1, read_on, INTERVAL 1 DAY)) AS day FROM spread)
GROUP BY 1, 2
"""

# The history of a round is compared in full: at least 99 % of it lies at or below the percentile.
LEAK_SUSPECTS_SQL = FACT_CTE + """
, rounds AS (
  SELECT subscriber_id, meter_id, read_on, sum(consumption) AS v,
    row_number() OVER (PARTITION BY meter_id ORDER BY read_on) - 1 AS n
  FROM fact GROUP BY 1, 2, 3
), three AS (
  SELECT *, least(v, lead(v) OVER w, lead(v, 2) OVER w) AS lowest, lead(v, 2) OVER w AS third
  FROM rounds WINDOW w AS (PARTITION BY meter_id ORDER BY read_on)
), starts AS (
  SELECT t.subscriber_id, t.meter_id, t.read_on,
    quantile_disc(e.v, 0.99) AS p99, any_value(t.lowest) AS lowest
  FROM three t JOIN rounds e ON e.meter_id = t.meter_id AND e.n < t.n
  WHERE t.n >= 12 AND t.third IS NOT NULL GROUP BY 1, 2, 3
)
SELECT subscriber_id, meter_id, min(read_on) AS first_start, max(read_on) AS last_start
FROM starts WHERE lowest > p99 GROUP BY 1, 2
"""

FAULT_IMPACT_BY_NEIGHBORHOOD_SQL = FACT_CTE + """
, outages AS (
  SELECT DISTINCT neighborhood_id, fault_id, started_at FROM faults
  WHERE ended_at >= started_at + INTERVAL 24 HOUR AND neighborhood_id IN (SELECT neighborhood_id FROM neighborhoods)
), near AS (
  SELECT o.*, f.consumption, f.read_on - CAST(o.started_at AS DATE) AS day
  FROM outages o LEFT JOIN fact f ON f.neighborhood_id = o.neighborhood_id
), means AS (
  SELECT neighborhood_id, fault_id, started_at,
    avg(CAST(consumption AS DOUBLE)) FILTER (day BETWEEN -30 AND -1) AS before_avg,
    avg(CAST(consumption AS DOUBLE)) FILTER (day BETWEEN 0 AND 29) AS during_avg,
    avg(CAST(consumption AS DOUBLE)) FILTER (day BETWEEN 30 AND 59) AS after_avg
  FROM near GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN before_avg > 0 THEN during_avg / before_avg END AS during_ratio,
  CASE WHEN before_avg > 0 THEN after_avg / before_avg END AS after_ratio
FROM means
"""

# Interrupted time is added up between neighbouring starts, ends and month borders.
INTERRUPTION_HOURS_PER_SUBSCRIBER_SQL = """
WITH valid AS (
  SELECT DISTINCT neighborhood_id, fault_id, started_at, ended_at FROM faults
  WHERE ended_at > started_at AND neighborhood_id IN (SELECT neighborhood_id FROM neighborhoods)
), marks AS (
  SELECT neighborhood_id, started_at AS moment, 1 AS step FROM valid
  UNION ALL SELECT neighborhood_id, ended_at, -1 FROM valid
  UNION ALL SELECT neighborhood_id, CAST(month AS TIMESTAMP), 0 FROM (SELECT DISTINCT neighborhood_id,
    unnest(generate_series(date_trunc('month', started_at), ended_at, INTERVAL 1 MONTH)) AS month FROM valid)
), levels AS (
  SELECT neighborhood_id, moment, sum(sum(step)) OVER w AS open, lead(moment) OVER w AS next
  FROM marks GROUP BY 1, 2 WINDOW w AS (PARTITION BY neighborhood_id ORDER BY moment)
), hours AS (
  SELECT neighborhood_id, strftime(moment, '%Y-%m') AS year_month, sum(date_diff('microsecond', moment, next)) / 3600000000.0 AS h
  FROM levels WHERE open > 0 GROUP BY 1, 2
), members AS (
  SELECT n.neighborhood_id, n.district, count(DISTINCT s.subscriber_id) AS c
  FROM neighborhoods n LEFT JOIN subscribers s ON s.neighborhood_id = n.neighborhood_id GROUP BY 1, 2
), districts AS (SELECT district, CAST(sum(c) AS BIGINT) AS c FROM members GROUP BY 1 HAVING sum(c) > 0)
SELECT m.district, h.year_month, CAST(sum(h.h * m.c) AS DOUBLE) AS subscriber_hours, any_value(d.c) AS subscriber_count,
  CAST(sum(h.h * m.c) / any_value(d.c) AS DOUBLE) AS hours_per_subscriber
FROM hours h JOIN members m ON m.neighborhood_id = h.neighborhood_id JOIN districts d ON d.district = m.district
GROUP BY 1, 2
"""
