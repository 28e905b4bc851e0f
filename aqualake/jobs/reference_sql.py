"""Reference SQL over the raw operational tables, written independently of the Spark plans.

Each constant states in plain SQL (DuckDB dialect, tables registered as views
under their own names) what the job of the same name returns. Tests run both
and compare. Means and totals use exact integer arithmetic in hundredths.
"""

# Consumption facts: distinct readings with a consumption whose meter, subscriber and
# neighborhood all resolve.
FACT_CTE = """
WITH fact AS (
  SELECT r.reading_id, r.meter_id, r.read_on, m.subscriber_id, s.neighborhood_id, r.consumption
  FROM (SELECT DISTINCT * FROM readings) r
  JOIN meters m ON m.meter_id = r.meter_id
  JOIN subscribers s ON s.subscriber_id = m.subscriber_id
  WHERE r.consumption IS NOT NULL
    AND s.neighborhood_id IN (SELECT neighborhood_id FROM neighborhoods)
)
"""

# Calendar of observed days with ids ascending by date.
CALENDAR_CTE = """
, days AS (
  SELECT read_on AS d FROM readings UNION SELECT CAST(started_at AS DATE) FROM faults
), cal AS (
  SELECT row_number() OVER (ORDER BY d) AS date_id, d AS date FROM days
)
"""

# Distinct faults in a known neighborhood with duration in hundredths of an hour, half away from zero.
FAULT_CTE = """
, ff AS (
  SELECT DISTINCT fault_id, neighborhood_id, fault_type, started_at, ended_at,
    CASE WHEN ended_at IS NULL THEN NULL
         ELSE sign(date_diff('microsecond', started_at, ended_at))
              * ((abs(date_diff('microsecond', started_at, ended_at)) * 2 + 36000000) // 72000000) END AS dur_h
  FROM faults
  WHERE neighborhood_id IN (SELECT neighborhood_id FROM neighborhoods)
)
"""


def _mean_h(s: str, n: str, dtype: str = "DECIMAL(14,2)") -> str:
    """Exact mean of hundredths rounded half away from zero, as a decimal in units."""
    return (f"CAST(CAST(CASE WHEN {n} = 0 THEN NULL ELSE sign({s}) * ((abs({s}) * 2 + {n}) // (2 * {n})) END "
            f"AS DECIMAL(38,0)) / 100 AS {dtype})")


H = "CAST(consumption * 100 AS HUGEINT)"

CONSUMPTION_BY_NEIGHBORHOOD_SQL = FACT_CTE + """
SELECT n.neighborhood_name, n.district, CAST(sum(f.consumption) AS DECIMAL(20,2)) AS total_consumption
FROM fact f JOIN neighborhoods n ON n.neighborhood_id = f.neighborhood_id
GROUP BY 1, 2
"""

MONTHLY_CONSUMPTION_SQL = FACT_CTE + """
SELECT strftime(read_on, '%Y-%m') AS year_month, CAST(sum(consumption) AS DECIMAL(20,2)) AS total_consumption
FROM fact GROUP BY 1
"""

FAULTS_BY_DISTRICT_SQL = "WITH x AS (SELECT 1)" + FAULT_CTE + f"""
SELECT n.district, count(*) AS fault_count,
  {_mean_h('sum(dur_h)', 'count(dur_h)')} AS avg_duration_hours
FROM ff JOIN neighborhoods n ON n.neighborhood_id = ff.neighborhood_id
GROUP BY 1
"""

CONSUMPTION_BY_TARIFF_SQL = FACT_CTE + f"""
SELECT s.tariff, {_mean_h('sum(' + H + ')', 'count(*)')} AS avg_consumption, count(*) AS reading_count
FROM fact f JOIN subscribers s ON s.subscriber_id = f.subscriber_id
GROUP BY 1
"""

CONSUMPTION_BY_SEASON_SQL = FACT_CTE + f"""
SELECT CASE WHEN month(read_on) IN (12, 1, 2) THEN 'Kış' WHEN month(read_on) IN (3, 4, 5) THEN 'İlkbahar'
            WHEN month(read_on) IN (6, 7, 8) THEN 'Yaz' ELSE 'Sonbahar' END AS season,
  {_mean_h('sum(' + H + ')', 'count(*)')} AS avg_consumption
FROM fact GROUP BY 1
"""

DIM_NEIGHBORHOOD_SQL = "SELECT DISTINCT neighborhood_id, neighborhood_name, district FROM neighborhoods"

DIM_SUBSCRIBER_SQL = """
SELECT DISTINCT subscriber_id, full_name, tariff, neighborhood_id, CAST(year(subscribed_on) AS INTEGER) AS subscription_year
FROM subscribers WHERE neighborhood_id IN (SELECT neighborhood_id FROM neighborhoods)
"""

DIM_DATE_SQL = "WITH x AS (SELECT 1)" + CALENDAR_CTE + """
SELECT date_id, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  ['Ocak','Şubat','Mart','Nisan','Mayıs','Haziran','Temmuz','Ağustos','Eylül','Ekim','Kasım','Aralık'][month(date)]
    AS month_name,
  CAST(quarter(date) AS INTEGER) AS quarter,
  CASE WHEN month(date) IN (12, 1, 2) THEN 'Kış' WHEN month(date) IN (3, 4, 5) THEN 'İlkbahar'
       WHEN month(date) IN (6, 7, 8) THEN 'Yaz' ELSE 'Sonbahar' END AS season
FROM cal
"""

# Fact ids are consecutive in reading order.
FACT_CONSUMPTION_SQL = FACT_CTE + CALENDAR_CTE + """
SELECT row_number() OVER (ORDER BY f.reading_id) AS fact_id, f.reading_id, c.date_id, f.subscriber_id,
  f.neighborhood_id, f.consumption
FROM fact f JOIN cal c ON c.date = f.read_on
"""

FACT_FAULT_SQL = "WITH x AS (SELECT 1)" + CALENDAR_CTE + FAULT_CTE + """
SELECT row_number() OVER (ORDER BY ff.fault_id) AS fact_id, ff.fault_id, c.date_id, ff.neighborhood_id,
  ff.fault_type, CAST(ff.dur_h / 100.0 AS DECIMAL(10,2)) AS duration_hours
FROM ff JOIN cal c ON c.date = CAST(ff.started_at AS DATE)
"""

# Exact flag: (n*x - S)^2 * (n - 1) >= 4 * n * (n*Q - S^2) in hundredths.
SCORED_CTE = f"""
, mom AS (
  SELECT subscriber_id, count(*) AS n, sum({H}) AS s, sum({H} * {H}) AS q FROM fact GROUP BY 1
), scored AS (
  SELECT f.*, m.n, m.s, m.q, m.n * m.q - m.s * m.s AS v, m.n * {H} - m.s AS d
  FROM fact f JOIN mom m USING (subscriber_id)
)
"""

SUBSCRIBER_BASELINE_SQL = FACT_CTE + f"""
SELECT subscriber_id, count(*) AS reading_count, avg(CAST(consumption AS DOUBLE)) AS mean_consumption,
  coalesce(stddev_samp(CAST(consumption AS DOUBLE)), 0.0) AS std_consumption
FROM fact GROUP BY 1
"""

READING_ZSCORES_SQL = FACT_CTE + SCORED_CTE + """
SELECT reading_id, subscriber_id, consumption,
  CASE WHEN n > 1 AND v > 0 THEN CAST(d AS DOUBLE) / sqrt(CAST(n AS DOUBLE) * CAST(v AS DOUBLE) / (n - 1))
       ELSE 0.0 END AS z_score
FROM scored
"""

FLAGGED_CTE = SCORED_CTE + """
, flagged AS (
  SELECT *, CAST(d AS DOUBLE) / sqrt(CAST(n AS DOUBLE) * CAST(v AS DOUBLE) / (n - 1)) AS z
  FROM scored WHERE n > 1 AND v > 0 AND d * d * (n - 1) >= 4 * n * v
)
"""

DETECT_ANOMALIES_SQL = FACT_CTE + CALENDAR_CTE + FLAGGED_CTE + """
SELECT row_number() OVER (ORDER BY reading_id) AS anomaly_id, reading_id, subscriber_id, neighborhood_id,
  c.date_id, consumption,
  CAST(round_even(CAST(s AS DOUBLE) / n, 0) / 100 AS DECIMAL(10,2)) AS subscriber_mean,
  CAST(round_even(sqrt(CAST(v AS DOUBLE) / (n * (n - 1))), 0) / 100 AS DECIMAL(10,2)) AS subscriber_std,
  CAST(round_even(z * 100, 0) / 100 AS DECIMAL(10,2)) AS z_score,
  CASE WHEN z > 0 THEN 'Yüksek Tüketim' ELSE 'Düşük Tüketim' END AS anomaly_type
FROM flagged JOIN cal c ON c.date = flagged.read_on
"""

TOP_ANOMALIES_SQL = f"""
SELECT reading_id, subscriber_id, neighborhood_id, date_id, consumption, subscriber_mean, subscriber_std,
  z_score, anomaly_type
FROM ({DETECT_ANOMALIES_SQL}) a
ORDER BY abs(z_score) DESC, reading_id LIMIT 5
"""

ANOMALIES_BY_NEIGHBORHOOD_SQL = f"""
SELECT n.neighborhood_name, count(*) AS anomaly_count
FROM ({DETECT_ANOMALIES_SQL}) a JOIN neighborhoods n ON n.neighborhood_id = a.neighborhood_id
GROUP BY 1
"""

ANOMALY_REPORT_SQL = FACT_CTE + CALENDAR_CTE + FLAGGED_CTE + """
SELECT row_number() OVER (ORDER BY reading_id) AS anomaly_id, reading_id, n.neighborhood_name, n.district,
  flagged.read_on, s.full_name, consumption,
  CAST(round_even(CAST(flagged.s AS DOUBLE) / flagged.n, 0) / 100 AS DECIMAL(10,2)) AS subscriber_mean,
  CAST(round_even(z * 100, 0) / 100 AS DECIMAL(10,2)) AS z_score,
  CASE WHEN z > 0 THEN 'Yüksek Tüketim' ELSE 'Düşük Tüketim' END AS anomaly_type
FROM flagged
JOIN neighborhoods n ON n.neighborhood_id = flagged.neighborhood_id
JOIN subscribers s ON s.subscriber_id = flagged.subscriber_id
"""

MONTHLY_CONSUMPTION_BY_NEIGHBORHOOD_SQL = FACT_CTE + """
SELECT neighborhood_id, strftime(read_on, '%Y-%m') AS year_month,
  CAST(sum(consumption) AS DECIMAL(20,2)) AS total_consumption
FROM fact GROUP BY 1, 2
"""

MONTHLY_CONSUMPTION_BY_TARIFF_SQL = FACT_CTE + """
SELECT s.tariff, strftime(read_on, '%Y-%m') AS year_month, CAST(sum(consumption) AS DECIMAL(20,2)) AS total_consumption,
  count(*) AS reading_count
FROM fact f JOIN subscribers s ON s.subscriber_id = f.subscriber_id GROUP BY 1, 2
"""

CONSUMPTION_BY_DISTRICT_SQL = FACT_CTE + """
SELECT n.district, CAST(sum(consumption) AS DECIMAL(20,2)) AS total_consumption, count(*) AS reading_count,
  count(DISTINCT subscriber_id) AS subscriber_count
FROM fact f JOIN neighborhoods n ON n.neighborhood_id = f.neighborhood_id GROUP BY 1
"""

CONSUMPTION_BY_METER_TYPE_SQL = FACT_CTE + f"""
SELECT m.meter_type, {_mean_h('sum(' + H + ')', 'count(*)')} AS avg_consumption, count(*) AS reading_count
FROM fact f JOIN meters m ON m.meter_id = f.meter_id GROUP BY 1
"""

TOP_SUBSCRIBERS_SQL = FACT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY t DESC, f.subscriber_id) AS INTEGER) AS rank, f.subscriber_id, s.full_name,
  CAST(t AS DECIMAL(20,2)) AS total_consumption
FROM (SELECT subscriber_id, sum(consumption) AS t FROM fact GROUP BY 1) f
JOIN subscribers s ON s.subscriber_id = f.subscriber_id
ORDER BY rank LIMIT 100
"""

ANNUAL_CONSUMPTION_PER_SUBSCRIBER_SQL = FACT_CTE + """
SELECT subscriber_id, CAST(year(read_on) AS INTEGER) AS year, CAST(sum(consumption) AS DECIMAL(20,2)) AS total_consumption,
  count(*) AS reading_count
FROM fact GROUP BY 1, 2
"""

YEAR_OVER_YEAR_MONTHLY_CHANGE_SQL = FACT_CTE + """
, m AS (
  SELECT neighborhood_id, year(read_on) AS year, month(read_on) AS month, sum(consumption) AS t FROM fact GROUP BY 1, 2, 3
)
SELECT a.neighborhood_id, CAST(a.year AS INTEGER) AS year, CAST(a.month AS INTEGER) AS month,
  CAST(a.t AS DECIMAL(20,2)) AS total_consumption,
  CAST(b.t AS DECIMAL(20,2)) AS previous_total,
  CASE WHEN b.t IS NULL OR b.t = 0 THEN NULL ELSE CAST(a.t - b.t AS DOUBLE) / CAST(b.t AS DOUBLE) * 100 END AS change_pct
FROM m a LEFT JOIN m b ON b.neighborhood_id = a.neighborhood_id AND b.month = a.month AND b.year = a.year - 1
"""

ROLLING_CONSUMPTION_AVERAGE_SQL = FACT_CTE + """
SELECT reading_id, subscriber_id, read_on,
  CAST(avg(consumption) OVER (PARTITION BY subscriber_id ORDER BY read_on, reading_id
                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_avg
FROM fact
"""

TARIFF_SEASON_MATRIX_SQL = FACT_CTE + f"""
SELECT s.tariff,
  CASE WHEN month(read_on) IN (12, 1, 2) THEN 'Kış' WHEN month(read_on) IN (3, 4, 5) THEN 'İlkbahar'
       WHEN month(read_on) IN (6, 7, 8) THEN 'Yaz' ELSE 'Sonbahar' END AS season,
  {_mean_h('sum(' + H + ')', 'count(*)')} AS avg_consumption, count(*) AS reading_count
FROM fact f JOIN subscribers s ON s.subscriber_id = f.subscriber_id GROUP BY 1, 2
"""

MEDIAN_CONSUMPTION_BY_TARIFF_SQL = FACT_CTE + """
SELECT s.tariff, CAST(median(CAST(consumption AS DOUBLE)) AS DECIMAL(12,3)) AS median_consumption, count(*) AS reading_count
FROM fact f JOIN subscribers s ON s.subscriber_id = f.subscriber_id GROUP BY 1
"""

CONSUMPTION_PER_SUBSCRIBER_BY_NEIGHBORHOOD_SQL = FACT_CTE + f"""
SELECT neighborhood_id, count(DISTINCT subscriber_id) AS subscriber_count,
  CAST(sum(consumption) AS DECIMAL(20,2)) AS total_consumption,
  {_mean_h('sum(' + H + ')', 'count(DISTINCT subscriber_id)', 'DECIMAL(20,2)')} AS per_subscriber
FROM fact GROUP BY 1
"""

CONSUMPTION_BY_SUBSCRIPTION_YEAR_SQL = FACT_CTE + f"""
SELECT CAST(year(s.subscribed_on) AS INTEGER) AS subscription_year,
  {_mean_h('sum(' + H + ')', 'count(*)')} AS avg_consumption, count(*) AS reading_count,
  count(DISTINCT f.subscriber_id) AS subscriber_count
FROM fact f JOIN subscribers s ON s.subscriber_id = f.subscriber_id GROUP BY 1
"""

SEASONAL_FACTOR_ESTIMATE_SQL = FACT_CTE + """
SELECT CAST(month(read_on) AS INTEGER) AS month,
  avg(CAST(consumption AS DOUBLE)) / (SELECT avg(CAST(consumption AS DOUBLE)) FROM fact) AS factor,
  count(*) AS reading_count
FROM fact GROUP BY 1
"""

ANOMALIES_BY_DISTRICT_SQL = f"""
SELECT n.district, count(*) AS anomaly_count, count(*) FILTER (WHERE anomaly_type = 'Yüksek Tüketim') AS high_count,
  count(*) FILTER (WHERE anomaly_type = 'Düşük Tüketim') AS low_count
FROM ({DETECT_ANOMALIES_SQL}) a JOIN neighborhoods n ON n.neighborhood_id = a.neighborhood_id GROUP BY 1
"""

ANOMALIES_BY_MONTH_SQL = FACT_CTE + CALENDAR_CTE + FLAGGED_CTE + """
SELECT strftime(read_on, '%Y-%m') AS year_month, count(*) AS anomaly_count,
  count(*) FILTER (WHERE z > 0) AS high_count, count(*) FILTER (WHERE z <= 0) AS low_count
FROM flagged GROUP BY 1
"""

ANOMALY_RATE_BY_TARIFF_SQL = FACT_CTE + SCORED_CTE + """
SELECT s.tariff, count(*) AS reading_count,
  count(*) FILTER (WHERE n > 1 AND v > 0 AND d * d * (n - 1) >= 4 * n * v) AS anomaly_count,
  CAST(count(*) FILTER (WHERE n > 1 AND v > 0 AND d * d * (n - 1) >= 4 * n * v) AS DOUBLE) / count(*) AS anomaly_rate
FROM scored JOIN subscribers s ON s.subscriber_id = scored.subscriber_id GROUP BY 1
"""

APPROX_CONSUMPTION_QUANTILES_COUNTS_SQL = FACT_CTE + """
SELECT s.tariff, count(*) AS reading_count
FROM fact f JOIN subscribers s ON s.subscriber_id = f.subscriber_id GROUP BY 1
"""

SCHEMA_VIOLATIONS_SQL = """
WITH v AS (
  SELECT DISTINCT 'neighborhoods' AS table_name, neighborhood_id AS row_key, 'neighborhood_name' AS column_name,
    length(neighborhood_name) AS len, 100 AS lim FROM neighborhoods
  UNION ALL SELECT DISTINCT 'neighborhoods', neighborhood_id, 'district', length(district), 100 FROM neighborhoods
  UNION ALL SELECT DISTINCT 'subscribers', subscriber_id, 'full_name', length(full_name), 150 FROM subscribers
  UNION ALL SELECT DISTINCT 'subscribers', subscriber_id, 'address', length(address), 255 FROM subscribers
  UNION ALL SELECT DISTINCT 'subscribers', subscriber_id, 'tariff', length(tariff), 50 FROM subscribers
  UNION ALL SELECT DISTINCT 'subscribers', subscriber_id, 'phone', length(phone), 50 FROM subscribers
  UNION ALL SELECT DISTINCT 'meters', meter_id, 'meter_type', length(meter_type), 50 FROM meters
  UNION ALL SELECT DISTINCT 'faults', fault_id, 'fault_type', length(fault_type), 100 FROM faults
  UNION ALL SELECT DISTINCT 'faults', fault_id, 'status', length(status), 30 FROM faults
)
SELECT DISTINCT table_name, row_key, column_name, CAST(len AS INTEGER) AS length FROM v WHERE len > lim
"""

NULL_VIOLATIONS_SQL = """
SELECT 'neighborhoods', 'neighborhood_id', count(*) FILTER (WHERE neighborhood_id IS NULL) FROM (SELECT DISTINCT * FROM neighborhoods)
UNION ALL SELECT 'neighborhoods', 'neighborhood_name', count(*) FILTER (WHERE neighborhood_name IS NULL) FROM (SELECT DISTINCT * FROM neighborhoods)
UNION ALL SELECT 'neighborhoods', 'district', count(*) FILTER (WHERE district IS NULL) FROM (SELECT DISTINCT * FROM neighborhoods)
UNION ALL SELECT 'subscribers', 'subscriber_id', count(*) FILTER (WHERE subscriber_id IS NULL) FROM (SELECT DISTINCT * FROM subscribers)
UNION ALL SELECT 'subscribers', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM (SELECT DISTINCT * FROM subscribers)
UNION ALL SELECT 'subscribers', 'neighborhood_id', count(*) FILTER (WHERE neighborhood_id IS NULL) FROM (SELECT DISTINCT * FROM subscribers)
UNION ALL SELECT 'subscribers', 'tariff', count(*) FILTER (WHERE tariff IS NULL) FROM (SELECT DISTINCT * FROM subscribers)
UNION ALL SELECT 'subscribers', 'subscribed_on', count(*) FILTER (WHERE subscribed_on IS NULL) FROM (SELECT DISTINCT * FROM subscribers)
UNION ALL SELECT 'meters', 'meter_id', count(*) FILTER (WHERE meter_id IS NULL) FROM (SELECT DISTINCT * FROM meters)
UNION ALL SELECT 'meters', 'subscriber_id', count(*) FILTER (WHERE subscriber_id IS NULL) FROM (SELECT DISTINCT * FROM meters)
UNION ALL SELECT 'meters', 'installed_on', count(*) FILTER (WHERE installed_on IS NULL) FROM (SELECT DISTINCT * FROM meters)
UNION ALL SELECT 'readings', 'reading_id', count(*) FILTER (WHERE reading_id IS NULL) FROM (SELECT DISTINCT * FROM readings)
UNION ALL SELECT 'readings', 'meter_id', count(*) FILTER (WHERE meter_id IS NULL) FROM (SELECT DISTINCT * FROM readings)
UNION ALL SELECT 'readings', 'read_on', count(*) FILTER (WHERE read_on IS NULL) FROM (SELECT DISTINCT * FROM readings)
UNION ALL SELECT 'readings', 'register_value', count(*) FILTER (WHERE register_value IS NULL) FROM (SELECT DISTINCT * FROM readings)
UNION ALL SELECT 'readings', 'consumption', count(*) FILTER (WHERE consumption IS NULL) FROM (SELECT DISTINCT * FROM readings)
UNION ALL SELECT 'faults', 'fault_id', count(*) FILTER (WHERE fault_id IS NULL) FROM (SELECT DISTINCT * FROM faults)
UNION ALL SELECT 'faults', 'neighborhood_id', count(*) FILTER (WHERE neighborhood_id IS NULL) FROM (SELECT DISTINCT * FROM faults)
UNION ALL SELECT 'faults', 'started_at', count(*) FILTER (WHERE started_at IS NULL) FROM (SELECT DISTINCT * FROM faults)
"""

DUPLICATE_KEYS_SQL = """
SELECT 'neighborhoods' AS table_name, neighborhood_id AS key_value, count(*) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM neighborhoods x WHERE x.neighborhood_id = n.neighborhood_id)) AS distinct_rows
FROM neighborhoods n GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'subscribers', subscriber_id, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers x WHERE x.subscriber_id = n.subscriber_id))
FROM subscribers n GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'meters', meter_id, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM meters x WHERE x.meter_id = n.meter_id))
FROM meters n GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'readings', reading_id, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM readings x WHERE x.reading_id = n.reading_id))
FROM readings n GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'faults', fault_id, count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM faults x WHERE x.fault_id = n.fault_id))
FROM faults n GROUP BY 2 HAVING count(*) > 1
"""

ORPHAN_KEYS_SQL = """
SELECT DISTINCT 'readings' AS child_table, reading_id AS row_key, 'meter_id' AS fk_column, meter_id AS fk_value
FROM readings WHERE meter_id IS NOT NULL AND meter_id NOT IN (SELECT meter_id FROM meters WHERE meter_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'meters', meter_id, 'subscriber_id', subscriber_id
FROM meters WHERE subscriber_id IS NOT NULL
  AND subscriber_id NOT IN (SELECT subscriber_id FROM subscribers WHERE subscriber_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'subscribers', subscriber_id, 'neighborhood_id', neighborhood_id
FROM subscribers WHERE neighborhood_id IS NOT NULL
  AND neighborhood_id NOT IN (SELECT neighborhood_id FROM neighborhoods WHERE neighborhood_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'faults', fault_id, 'neighborhood_id', neighborhood_id
FROM faults WHERE neighborhood_id IS NOT NULL
  AND neighborhood_id NOT IN (SELECT neighborhood_id FROM neighborhoods WHERE neighborhood_id IS NOT NULL)
"""

DEDUP_READINGS_SQL = "SELECT DISTINCT * FROM readings"

PREV_REGISTER_CTE = """
WITH r AS (
  SELECT *, lag(register_value) OVER (PARTITION BY meter_id ORDER BY read_on, reading_id) AS prev
  FROM (SELECT DISTINCT * FROM readings)
)
"""

REGISTER_CONSISTENCY_SQL = PREV_REGISTER_CTE + """
SELECT reading_id, meter_id, read_on, consumption, CAST(register_value - prev AS DECIMAL(11,2)) AS register_delta
FROM r WHERE prev IS NOT NULL AND consumption IS NOT NULL AND consumption <> register_value - prev
"""

REGISTER_DELTA_SQL = PREV_REGISTER_CTE + """
SELECT reading_id, meter_id, read_on, CAST(register_value - prev AS DECIMAL(11,2)) AS derived_consumption FROM r
"""

REGISTER_DROPS_SQL = PREV_REGISTER_CTE + """
SELECT reading_id, meter_id, read_on, prev AS previous_register, register_value FROM r WHERE register_value < prev
"""

RUNNING_REGISTER_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings),
o AS (
  SELECT *,
    first_value(register_value - coalesce(consumption, 0)) OVER w AS opening,
    sum(coalesce(consumption, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM r WINDOW w AS (PARTITION BY meter_id ORDER BY read_on, reading_id)
)
SELECT reading_id, meter_id, read_on, CAST(opening + run AS DECIMAL(20,2)) AS running_register FROM o
"""

READING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT meter_id, read_on FROM readings),
g AS (SELECT meter_id, lag(read_on) OVER (PARTITION BY meter_id ORDER BY read_on) AS gap_start, read_on AS gap_end FROM d)
SELECT meter_id, gap_start, gap_end, CAST(date_diff('day', gap_start, gap_end) AS INTEGER) AS gap_days
FROM g WHERE date_diff('day', gap_start, gap_end) > 45
"""

LATE_ENTRIES_SQL = """
WITH r AS (SELECT DISTINCT reading_id, meter_id, read_on FROM readings),
m AS (SELECT *, max(read_on) OVER (PARTITION BY meter_id ORDER BY reading_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_entered_on FROM r)
SELECT reading_id, meter_id, read_on, latest_entered_on FROM m WHERE latest_entered_on > read_on
"""

READINGS_BEFORE_INSTALLATION_SQL = """
SELECT DISTINCT r.reading_id, r.meter_id, r.read_on, m.installed_on
FROM readings r JOIN meters m ON m.meter_id = r.meter_id WHERE r.read_on < m.installed_on
"""

FAULT_STATUS_CONFLICTS_SQL = """
SELECT DISTINCT fault_id, 'closed_without_end' AS issue, status, started_at, ended_at FROM faults
WHERE status = 'Kapalı' AND ended_at IS NULL
UNION ALL
SELECT DISTINCT fault_id, 'open_with_end', status, started_at, ended_at FROM faults
WHERE status IN ('Devam Ediyor', 'Açık') AND ended_at IS NOT NULL
UNION ALL
SELECT DISTINCT fault_id, 'end_before_start', status, started_at, ended_at FROM faults WHERE ended_at < started_at
"""

DATA_QUALITY_SUMMARY_SQL = """
SELECT 'neighborhoods' AS table_name, (SELECT count(*) FROM neighborhoods) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM neighborhoods)) AS distinct_rows,
  (SELECT count(DISTINCT neighborhood_id) FROM neighborhoods) AS distinct_keys, 0 AS orphan_rows
UNION ALL SELECT 'subscribers', (SELECT count(*) FROM subscribers), (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers)),
  (SELECT count(DISTINCT subscriber_id) FROM subscribers),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers WHERE neighborhood_id IS NOT NULL
     AND neighborhood_id NOT IN (SELECT neighborhood_id FROM neighborhoods WHERE neighborhood_id IS NOT NULL)))
UNION ALL SELECT 'meters', (SELECT count(*) FROM meters), (SELECT count(*) FROM (SELECT DISTINCT * FROM meters)),
  (SELECT count(DISTINCT meter_id) FROM meters),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM meters WHERE subscriber_id IS NOT NULL
     AND subscriber_id NOT IN (SELECT subscriber_id FROM subscribers WHERE subscriber_id IS NOT NULL)))
UNION ALL SELECT 'readings', (SELECT count(*) FROM readings), (SELECT count(*) FROM (SELECT DISTINCT * FROM readings)),
  (SELECT count(DISTINCT reading_id) FROM readings),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM readings WHERE meter_id IS NOT NULL
     AND meter_id NOT IN (SELECT meter_id FROM meters WHERE meter_id IS NOT NULL)))
UNION ALL SELECT 'faults', (SELECT count(*) FROM faults), (SELECT count(*) FROM (SELECT DISTINCT * FROM faults)),
  (SELECT count(DISTINCT fault_id) FROM faults),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM faults WHERE neighborhood_id IS NOT NULL
     AND neighborhood_id NOT IN (SELECT neighborhood_id FROM neighborhoods WHERE neighborhood_id IS NOT NULL)))
"""

TARIFF_SPELLING_VARIANTS_SQL = """
SELECT tariff,
  CASE lower(replace(replace(trim(tariff, ' ' || chr(9) || chr(10) || chr(13)), 'İ', 'i'), 'I', 'ı'))
    WHEN 'konut' THEN 'Konut' WHEN 'ticari' THEN 'Ticari' WHEN 'resmi' THEN 'Resmi' END AS canonical,
  count(DISTINCT subscriber_id) AS subscriber_count
FROM subscribers GROUP BY 1
"""

METER_COUNTS_CTE = """
WITH mc AS (
  SELECT s.subscriber_id, count(DISTINCT m.meter_id) AS meter_count
  FROM (SELECT DISTINCT subscriber_id FROM subscribers) s LEFT JOIN meters m ON m.subscriber_id = s.subscriber_id
  GROUP BY 1
)
"""

SUBSCRIBERS_WITHOUT_READINGS_SQL = METER_COUNTS_CTE + """
SELECT subscriber_id, meter_count FROM mc
WHERE subscriber_id NOT IN (
  SELECT m.subscriber_id FROM meters m WHERE m.meter_id IN (SELECT meter_id FROM readings) AND m.subscriber_id IS NOT NULL)
"""

METERS_PER_SUBSCRIBER_SQL = METER_COUNTS_CTE + """
SELECT meter_count, count(*) AS subscriber_count FROM mc GROUP BY 1
"""

STALE_METERS_SQL = """
SELECT m.meter_id, m.subscriber_id, l.last_read_on
FROM (SELECT DISTINCT meter_id, subscriber_id FROM meters) m
LEFT JOIN (SELECT meter_id, max(read_on) AS last_read_on FROM readings GROUP BY 1) l ON l.meter_id = m.meter_id
WHERE l.last_read_on IS NULL OR l.last_read_on < DATE '2024-10-02'
"""

SAME_DAY_READINGS_SQL = """
SELECT meter_id, read_on, count(DISTINCT reading_id) AS reading_count,
  CAST(sum(consumption) AS DECIMAL(20,2)) AS total_consumption
FROM (SELECT DISTINCT * FROM readings) GROUP BY 1, 2 HAVING count(DISTINCT reading_id) >= 2
"""

ASSIGN_READING_KEYS_SQL = """
SELECT reading_id, row_number() OVER (ORDER BY reading_id) AS seq FROM (SELECT DISTINCT reading_id FROM readings)
"""

READING_SCHEDULE_SQL = """
SELECT m.meter_id, CAST(13 - k AS INTEGER) AS period, CAST(DATE '2025-01-01' - INTERVAL (30 * k) DAY AS DATE) AS scheduled_on
FROM (SELECT DISTINCT meter_id FROM meters) m, range(1, 13) t(k)
"""

SEASONAL_EXPECTED_CONSUMPTION_SQL = """
WITH s AS (
  SELECT m.meter_id, CAST(13 - k AS INTEGER) AS period, CAST(DATE '2025-01-01' - INTERVAL (30 * k) DAY AS DATE) AS scheduled_on
  FROM (SELECT DISTINCT meter_id FROM meters) m, range(1, 13) t(k)
), b AS (
  SELECT meter_id, sum(CAST(consumption * 100 AS HUGEINT)) AS sh, count(consumption) AS n
  FROM (SELECT DISTINCT * FROM readings) GROUP BY 1
), f AS (
  SELECT s.*, b.sh * [80, 80, 90, 100, 110, 140, 160, 150, 120, 100, 90, 85][month(scheduled_on)] AS num, b.n * 100 AS den
  FROM s LEFT JOIN b USING (meter_id)
)
SELECT meter_id, period, scheduled_on,
  CAST(CAST(CASE WHEN den IS NULL OR den = 0 THEN NULL ELSE sign(num) * ((abs(num) * 2 + den) // (2 * den)) END
    AS DECIMAL(38,0)) / 100 AS DECIMAL(14,2)) AS expected_consumption
FROM f
"""

FAULT_CLOSE_TIME_SQL = """
SELECT DISTINCT fault_id, status, started_at,
  CASE WHEN status = 'Kapalı' THEN started_at + to_hours(CAST(1 + fault_id % 48 AS BIGINT)) END AS planned_end
FROM faults
"""

FAULT_DURATION_BY_TYPE_SQL = "WITH x AS (SELECT 1)" + FAULT_CTE + f"""
SELECT fault_type, count(*) AS fault_count, count(dur_h) AS ended_count,
  {_mean_h('sum(dur_h)', 'count(dur_h)')} AS avg_duration_hours,
  CAST(max(dur_h) / 100.0 AS DECIMAL(10,2)) AS max_duration_hours
FROM ff GROUP BY 1
"""

DISTRICT_MONTHLY_FAULTS_SQL = """
SELECT n.district, strftime(f.started_at, '%Y-%m') AS year_month, count(*) AS fault_count
FROM (SELECT DISTINCT fault_id, neighborhood_id, started_at FROM faults) f
JOIN neighborhoods n ON n.neighborhood_id = f.neighborhood_id GROUP BY 1, 2
"""

OPEN_FAULT_BACKLOG_SQL = """
SELECT n.district, count(*) AS open_count, min(f.started_at) AS oldest_started_at
FROM (SELECT DISTINCT fault_id, neighborhood_id, started_at FROM faults WHERE ended_at IS NULL) f
JOIN neighborhoods n ON n.neighborhood_id = f.neighborhood_id GROUP BY 1
"""

CONCURRENT_FAULTS_PEAK_SQL = """
WITH f AS (
  SELECT DISTINCT x.fault_id, n.district, x.started_at AS s, coalesce(x.ended_at, TIMESTAMP '2025-01-01 00:00:00') AS e
  FROM faults x JOIN neighborhoods n ON n.neighborhood_id = x.neighborhood_id
), live AS (SELECT * FROM f WHERE e > s),
inst AS (SELECT DISTINCT district, s AS t FROM live),
cnt AS (
  SELECT i.district, i.t, (SELECT count(*) FROM live l WHERE l.district = i.district AND l.s <= i.t AND l.e > i.t) AS k
  FROM inst i
)
SELECT district, max(k) AS peak_open, arg_min(t, (-k, t)) AS peak_at FROM cnt GROUP BY 1
"""

CONSUMPTION_DURING_FAULTS_SQL = FACT_CTE + """
, f AS (SELECT DISTINCT fault_id, neighborhood_id, started_at, ended_at FROM faults)
SELECT fa.reading_id, fa.neighborhood_id, fa.read_on, fa.consumption, count(*) AS fault_count
FROM fact fa JOIN f ON f.neighborhood_id = fa.neighborhood_id
  AND fa.read_on >= CAST(f.started_at AS DATE)
  AND fa.read_on <= CASE WHEN f.ended_at IS NOT NULL AND f.ended_at >= f.started_at THEN CAST(f.ended_at AS DATE)
                         ELSE CAST(f.started_at AS DATE) END
GROUP BY 1, 2, 3, 4
"""

STREAM_READINGS_TO_FACT_SQL = FACT_CTE + """
SELECT reading_id, read_on, subscriber_id, neighborhood_id, consumption FROM fact
"""

STREAM_METER_LAST_STATE_SQL = """
SELECT meter_id, arg_max(reading_id, (read_on, reading_id)) AS reading_id, max(read_on) AS read_on,
  arg_max(register_value, (read_on, reading_id)) AS register_value
FROM readings GROUP BY 1
"""

STREAM_DAILY_FAULT_COUNTS_SQL = """
SELECT n.district, CAST(f.started_at AS DATE) AS start_day, count(DISTINCT f.fault_id) AS fault_count
FROM faults f JOIN neighborhoods n ON n.neighborhood_id = f.neighborhood_id GROUP BY 1, 2
"""

DISTRICT_FAULT_RATE_SQL = """
WITH f AS (
  SELECT n.district, year(x.started_at) AS year, count(*) AS fault_count
  FROM (SELECT DISTINCT fault_id, neighborhood_id, started_at FROM faults) x
  JOIN neighborhoods n ON n.neighborhood_id = x.neighborhood_id GROUP BY 1, 2
), s AS (
  SELECT n.district, count(*) AS subscriber_count
  FROM (SELECT DISTINCT subscriber_id, neighborhood_id FROM subscribers) x
  JOIN neighborhoods n ON n.neighborhood_id = x.neighborhood_id GROUP BY 1
)
SELECT f.district, CAST(f.year AS INTEGER) AS year, f.fault_count, coalesce(s.subscriber_count, 0) AS subscriber_count,
  CASE WHEN s.subscriber_count > 0 THEN f.fault_count * 1000.0 / s.subscriber_count END AS faults_per_1000_subscribers
FROM f LEFT JOIN s USING (district)
"""

METER_REPLACEMENTS_SQL = PREV_REGISTER_CTE + """
SELECT reading_id, meter_id, read_on, prev AS previous_register, register_value
FROM r WHERE register_value < prev AND register_value <= consumption
"""

# Rows written per warehouse table; the quarantine holds every distinct reading that is not a
# fact row, and the distinct subscribers and faults whose neighborhood is unknown.
BUILD_WAREHOUSE_SQL = FACT_CTE + CALENDAR_CTE + FAULT_CTE + """
SELECT 'dim_neighborhood' AS table_name,
  (SELECT count(*) FROM (SELECT DISTINCT neighborhood_id, neighborhood_name, district FROM neighborhoods)) AS row_count
UNION ALL SELECT 'dim_subscriber', (SELECT count(*) FROM (
  SELECT DISTINCT subscriber_id, full_name, tariff, neighborhood_id, year(subscribed_on) FROM subscribers
  WHERE neighborhood_id IN (SELECT neighborhood_id FROM neighborhoods)))
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM cal)
UNION ALL SELECT 'fact_consumption', (SELECT count(*) FROM fact)
UNION ALL SELECT 'fact_fault', (SELECT count(*) FROM ff)
UNION ALL SELECT 'quarantine',
  (SELECT count(*) FROM (SELECT DISTINCT * FROM readings)) - (SELECT count(*) FROM fact)
  + (SELECT count(*) FROM (SELECT DISTINCT * FROM subscribers
       WHERE neighborhood_id NOT IN (SELECT neighborhood_id FROM neighborhoods)))
  + (SELECT count(*) FROM (SELECT DISTINCT * FROM faults
       WHERE neighborhood_id NOT IN (SELECT neighborhood_id FROM neighborhoods)))
"""

NIGHTLY_REFRESH_SQL = BUILD_WAREHOUSE_SQL + "UNION ALL SELECT 'anomalies', (" + FACT_CTE + SCORED_CTE + """
  SELECT count(*) FROM scored WHERE n > 1 AND v > 0 AND d * d * (n - 1) >= 4 * n * v)
"""


def _ingest_sql() -> str:
    """Accepted and quarantined distinct rows per table, by the declared rules."""
    from aqualake.schemas import OPERATIONAL_RULES

    parts = []
    for name, rule in OPERATIONAL_RULES.items():
        checks = [f"{c} IS NULL" for c in rule.not_null]
        checks += [f"length({c}) > {lim}" for c, lim in rule.max_length.items()]
        checks.append(f"({rule.key} IS NOT NULL AND count(*) OVER (PARTITION BY {rule.key}) > 1)")
        checks += [f"({fk.column} IS NOT NULL AND {fk.column} NOT IN "
                   f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL))"
                   for fk in rule.foreign_keys]
        bad = "coalesce(" + " OR ".join(checks) + ", false)"
        parts.append(f"""
SELECT '{name}' AS table_name, CASE WHEN bad THEN 'quarantined' ELSE 'accepted' END AS outcome, count(*) AS row_count
FROM (SELECT {bad} AS bad FROM (SELECT DISTINCT * FROM {name})) GROUP BY 1, 2""")
    return "\nUNION ALL".join(parts)


INGEST_OPERATIONAL_TABLES_SQL = _ingest_sql()

STREAM_ANOMALY_DETECTION_SQL = f"""
SELECT reading_id, subscriber_id, consumption, subscriber_mean, subscriber_std, z_score, anomaly_type
FROM ({DETECT_ANOMALIES_SQL}) a
"""
