"""Session helpers: where jobs keep their output, and a session for the command line."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job output and lineage cuts.

    It is the folder the session names in ``spark.checkpoint.dir``. Only a
    local session may run without one; it then gets a fresh folder of its own,
    which is also registered as the checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder the executors can reach")
        path = tempfile.mkdtemp(prefix="aqualake-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, cutting its lineage.

    A lost executor then recomputes from the checkpoint files, not from the
    whole plan that produced them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/aqualake/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder under the shared folder that every run of a job over ``source`` uses."""
    return f"{shared_dir(spark)}/aqualake/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def build_session(app_name: str = "aqualake", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (adaptive execution, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
