"""Versioned Parquet tables: every write goes to a new folder, one manifest names the current ones.

The tables of a warehouse live under ``<root>/<table>/`` as version folders.
Each change adds a manifest under ``<root>/_manifests/`` that lists the folders
and row counts of all current tables. The newest readable manifest counts, so
several tables change together, a manifest cut off while it was written is
passed over, and no stored file is ever deleted or overwritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from aqualake.sources.sinks import list_names, new_version_path, path_exists, read_marker, write_marker, write_new


def read_if_whole(spark: SparkSession, path: str) -> dict | None:
    """A marker's contents, or None if it is missing or was cut off."""
    try:
        return read_marker(spark, path)
    except json.JSONDecodeError:
        return None


def manifest(spark: SparkSession, root: str) -> dict[str, dict]:
    """The current tables under ``root``: name to {"paths", "rows"}."""
    for name in sorted(list_names(spark, f"{root}/_manifests"), reverse=True):
        if name.endswith(".json") and (found := read_if_whole(spark, f"{root}/_manifests/{name}")) is not None:
            return found
    return {}


def publish(spark: SparkSession, root: str, changes: dict[str, dict]) -> None:
    """Make ``changes`` current, all at once; other tables stay as they are."""
    names = list_names(spark, f"{root}/_manifests")
    number = 1 + max((int(name.split("-")[0]) for name in names if name.endswith(".json")), default=0)
    write_marker(spark, f"{root}/_manifests/{number:012d}-{uuid.uuid4().hex[:8]}.json", manifest(spark, root) | changes)


def published(spark: SparkSession, root: str, table: str) -> dict | None:
    """The current version of a table: {"paths", "rows"}, or None if it was never published."""
    return manifest(spark, root).get(table)


def store_version(root: str, table: str, df: DataFrame) -> dict:
    """Write ``df`` as a new version of ``table`` without making it current yet."""
    path = new_version_path(f"{root}/{table}")
    return {"rows": write_new(df, path), "paths": [path]}


def write_version(spark: SparkSession, root: str, table: str, df: DataFrame, **facts: int) -> int:
    """Write ``df`` as a new version of ``table`` and make it the current one; returns its rows.

    ``facts`` are further numbers to keep with the version, such as the rows it was made from.
    """
    version = store_version(root, table, df)
    publish(spark, root, {table: version | facts})
    return version["rows"]


def extended_version(spark: SparkSession, root: str, table: str, df: DataFrame) -> dict:
    """Write ``df`` as a further folder of ``table``; returns the longer version without making it current yet."""
    current = published(spark, root, table) or {"rows": 0, "paths": []}
    added = store_version(root, table, df)
    return {"rows": current["rows"] + added["rows"], "paths": current["paths"] + added["paths"]}


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current version of ``table``."""
    version = published(spark, root, table)
    if version is None:
        raise FileNotFoundError(f"table {table} has not been published under {root}")
    return spark.read.parquet(*version["paths"])


def is_whole(spark: SparkSession, version: dict | None) -> bool:
    """Whether every folder of a version was committed."""
    return version is not None and all(path_exists(spark, f"{path}/_SUCCESS") for path in version["paths"])
