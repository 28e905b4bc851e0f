"""Parallel extraction of the operational tables from the utility's database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.schemas import OPERATIONAL_RULES


def extract_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    source_table: str | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read one table over JDBC in ``num_partitions`` parallel key ranges.

    The key bounds come from one ``min``/``max`` query, so each task reads a
    disjoint slice of the key range. Columns are cast to the declared schema.
    """
    rule = OPERATIONAL_RULES[table]
    source = source_table or table
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({rule.key}) AS lo, MAX({rule.key}) AS hi FROM {source}) b",
                        properties=props)
        .first()
    )
    lo, hi = bounds["lo"] if bounds else None, bounds["hi"] if bounds else None
    if lo is None:
        df = spark.read.jdbc(url, source, properties=props)
    else:
        df = spark.read.jdbc(
            url, source, column=rule.key, lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=max(1, num_partitions), properties=props,
        )
    return conform(df, table)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast columns by name to the declared schema of ``table``; missing columns stay absent."""
    schema = OPERATIONAL_RULES[table].schema
    present = {c.lower(): c for c in df.columns}
    cols = [F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name)
            for f in schema.fields if f.name.lower() in present]
    return df.select(*cols)


def extract_operational_database(
    spark: SparkSession, url: str, *, num_partitions: int = 8,
    properties: dict[str, str] | None = None, table_names: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """All five operational tables, each read in parallel key ranges."""
    names = table_names or {}
    return {
        t: extract_table(spark, url, t, source_table=names.get(t), num_partitions=num_partitions,
                         properties=properties)
        for t in OPERATIONAL_RULES
    }
