"""Writing jobs run against the operational extract; an extract's warehouse keeps one place in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqualake.jobs import Extract
from aqualake.pipelines import cleaning as cl
from aqualake.pipelines import dashboard as dash
from aqualake.pipelines import ingest as ing
from aqualake.pipelines import warehouse as wp
from aqualake.plans import anomaly as det
from aqualake.session import checkpointed, lasting_dir, run_dir
from aqualake.sources import tables as tb
from aqualake.sources.operational import read_operational


def ingest_operational_tables(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the raw tables into accepted and quarantined rows; counts per outcome."""
    return ing.ingest(spark, root, run_dir(spark, "ingest"))


def clean_operational_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write cleaned copies of the raw tables; every changed value with its old and new text."""
    return cl.clean_tables(spark, read_operational(spark, root), lasting_dir(spark, "clean", root))


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Validate the extract and write the star schema and quarantine; rows per table."""
    return wp.build_warehouse(spark, root, lasting_dir(spark, "warehouse", root))


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the warehouse and rerun the detector; rows written per table."""
    return wp.nightly_refresh(spark, root, lasting_dir(spark, "warehouse", root))


def refresh_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the extract's warehouse and every report stored with it; all measures of the dashboard."""
    return dash.refresh_dashboard(spark, root, lasting_dir(spark, "warehouse", root))


def detect_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Score the extract's consumption facts, replace the anomalies table kept for the extract and return it.

    The rows read and flagged are kept with the table's version. The table has
    a place of its own: its calendar keys are those of the present extract,
    which a warehouse built earlier may not share.
    """
    ex = Extract(spark, root)
    target = lasting_dir(spark, "anomalies", root)
    facts = checkpointed(ex.dated_facts)
    anomalies = det.detect_anomalies(facts, groups_small=ex.small_subscribers)
    tb.write_version(spark, target, "anomalies", anomalies, rows_read=facts.count())
    return tb.read_current(spark, target, "anomalies")
