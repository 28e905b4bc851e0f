"""Read the operational extract with its declared schemas.

Each table is one Parquet dataset ``<root>/<table>.parquet``. Reading with the
declared schema avoids inference and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqualake.schemas import OPERATIONAL_RULES


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One operational table with its declared schema."""
    return spark.read.schema(OPERATIONAL_RULES[table].schema).parquet(table_path(root, table))


def read_operational(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All five operational tables, keyed by table name."""
    return {name: read_table(spark, root, name) for name in OPERATIONAL_RULES}
