"""Writing and finding files: Parquet folders with their row counts, small text files, listings."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    write_text(spark, path, json.dumps(payload, sort_keys=True))


def read_marker(spark: SparkSession, path: str) -> dict | None:
    text = read_text(spark, path)
    return json.loads(text) if text else None


def write_new(df: DataFrame, path: str, by: str | None = None) -> int:
    """Write ``df`` as Parquet into the new folder ``path`` and return the rows written.

    The folder must not exist yet, so nothing already stored is touched. An
    empty result is still written with its full schema. ``by`` names a column
    whose values get a subfolder each.
    """
    return int(write_new_observed(df, path, by=by)["rows"])


def write_new_observed(df: DataFrame, path: str, *metrics, by: str | None = None) -> dict:
    """Like :func:`write_new`, also collecting the given aggregate ``metrics`` of the written rows."""
    obs = Observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"), *metrics)
    counted.write.mode("errorifexists").parquet(path, partitionBy=by)
    got = dict(obs.get)
    if int(got["rows"]) == 0 and not _has_parquet(df.sparkSession, path):
        df.sparkSession.createDataFrame([], df.schema).coalesce(1).write.mode("append").parquet(path)
    return got


def new_version_path(table_path: str) -> str:
    """A folder for a new version of the table stored under ``table_path``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{table_path}/version-{stamp}-{uuid.uuid4().hex[:12]}"


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(p)]


def file_stamps(spark: SparkSession, path: str) -> list[str]:
    """Name, size and time of change of every file of a stored table; they differ after it is rewritten."""
    fs, p = _fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath().getName()}:{file.getLen()}:{file.getModificationTime()}")
    return sorted(found)


def _has_parquet(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    return any(str(st.getPath().getName()).endswith(".parquet") for st in fs.listStatus(p))
