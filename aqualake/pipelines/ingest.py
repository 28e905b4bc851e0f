"""Ingest the raw operational tables: declared schemas, exact repeats once, accepted or quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.pipelines import validation as v
from aqualake.schemas import OPERATIONAL_RULES
from aqualake.sources.operational import read_operational
from aqualake.sources import tables as tb
from aqualake.sources.sinks import new_version_path, write_new_observed


def split_table(tables: dict[str, DataFrame], table: str) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantine records) of one table; foreign keys checked against raw parents."""
    checked = v.row_violations(tables[table], table, tables)
    accepted = checked.where(F.size("_rules") == 0).drop("_rules")
    rejected = checked.where(F.size("_rules") > 0)
    return accepted, v.quarantine_record(rejected, table, F.array_join("_rules", ","))


def ingest(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write accepted rows per table and quarantined rows with the broken rules; return the counts.

    Accepted rows become the versioned table ``accepted_<table>`` under
    ``target``; quarantined rows of all tables become one table
    ``quarantine`` with the source table's name and the broken rules.
    """
    tables = read_operational(spark, root)
    counts = []
    rejected_parts = []
    for name in OPERATIONAL_RULES:
        accepted, rejected = split_table(tables, name)
        counts.append((name, "accepted", tb.write_version(spark, target, f"accepted_{name}", accepted)))
        rejected_parts.append(rejected)
    quarantine = rejected_parts[0]
    for part in rejected_parts[1:]:
        quarantine = quarantine.unionByName(part)
    per_table = [F.count_if(F.col("table_name") == F.lit(n)).alias(n) for n in OPERATIONAL_RULES]
    path = new_version_path(f"{target}/quarantine")
    got = write_new_observed(quarantine, path, *per_table)
    tb.publish(spark, target, {"quarantine": {"paths": [path], "rows": int(got["rows"])}})
    counts += [(n, "quarantined", int(got[n])) for n in OPERATIONAL_RULES]
    return spark.createDataFrame([c for c in counts if c[2] > 0], "table_name string, outcome string, row_count bigint")
