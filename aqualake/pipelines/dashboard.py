"""The dashboard: a lasting warehouse, refreshed from the extract, and reports stored beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.jobs import BuiltWarehouse
from aqualake.jobs import reference_sql as ref
from aqualake.pipelines import warehouse as wp
from aqualake.plans import reports as rp
from aqualake.sources import tables as tb

# Reports by name, with the columns that are measures; the first other column labels the rows.
MEASURES = {
    "consumption_by_neighborhood": ("total_consumption",),
    "monthly_consumption": ("total_consumption",),
    "faults_by_district": ("fault_count", "avg_duration_hours"),
    "consumption_by_tariff": ("avg_consumption", "reading_count"),
    "consumption_by_season": ("avg_consumption",),
    "anomalies_by_neighborhood": ("anomaly_count",),
}


def stored_reports(built: BuiltWarehouse) -> dict[str, DataFrame]:
    """Every dashboard and anomaly report, computed from the tables of a stored warehouse alone."""
    places, small = built.dim_neighborhood, built.small_neighborhoods
    return {
        "consumption_by_neighborhood": rp.consumption_by_neighborhood(built.facts, places, neighborhoods_small=small),
        "monthly_consumption": rp.monthly_consumption(built.facts),
        "faults_by_district": rp.faults_by_district(built.fault_facts, places, neighborhoods_small=small),
        "consumption_by_tariff": rp.consumption_by_tariff(built.facts, built.dim_subscriber,
                                                          subscribers_small=built.small_subscribers),
        "consumption_by_season": rp.consumption_by_season(built.facts),
        "anomalies_by_neighborhood": rp.anomalies_by_neighborhood(built.anomalies, places, neighborhoods_small=small),
        "anomaly_report": rp.anomaly_report(built.anomalies, places, built.calendar, built.dim_subscriber,
                                            neighborhoods_small=small, subscribers_small=built.small_subscribers),
    }


def measures(report: DataFrame, name: str) -> DataFrame:
    """A report as one row per row and measure: report, label, district, metric, value."""
    label = report.columns[0]
    district = F.col("district") if label != "district" and "district" in report.columns else F.lit("")
    values = F.array(*[F.struct(F.lit(metric).alias("metric"), F.col(metric).cast("decimal(20,2)").alias("value"))
                       for metric in MEASURES[name]])
    return report.select(F.lit(name).alias("report"), F.col(label).alias("label"), district.alias("district"), F.inline(values))


def refresh_dashboard(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Bring the warehouse under ``target`` in line with the extract, then replace all reports stored with it.

    The reports become current together, after the warehouse they were computed
    from. Returns the measures of the six dashboard reports, as stored.
    """
    wp.nightly_refresh(spark, root, target)
    tables = {f"report_{name}": tb.store_version(target, f"report_{name}", report)
              for name, report in stored_reports(BuiltWarehouse(spark, target)).items()}
    tb.publish(spark, target, tables)
    parts = [measures(tb.read_current(spark, target, f"report_{name}"), name) for name in MEASURES]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


REFRESH_DASHBOARD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, {label} AS label, {district} AS district, '{metric}' AS metric, "
    f"CAST({metric} AS DECIMAL(20,2)) AS value FROM ({sql})"
    for name, label, district, sql in (
        ("consumption_by_neighborhood", "neighborhood_name", "district", ref.CONSUMPTION_BY_NEIGHBORHOOD_SQL),
        ("monthly_consumption", "year_month", "''", ref.MONTHLY_CONSUMPTION_SQL),
        ("faults_by_district", "district", "''", ref.FAULTS_BY_DISTRICT_SQL),
        ("consumption_by_tariff", "tariff", "''", ref.CONSUMPTION_BY_TARIFF_SQL),
        ("consumption_by_season", "season", "''", ref.CONSUMPTION_BY_SEASON_SQL),
        ("anomalies_by_neighborhood", "neighborhood_name", "''", ref.ANOMALIES_BY_NEIGHBORHOOD_SQL),
    ) for metric in MEASURES[name])
