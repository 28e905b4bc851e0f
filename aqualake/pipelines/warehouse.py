"""Build, resume and refresh the warehouse; append facts; merge dimensions.

The warehouse tables (``dim_neighborhood``, ``dim_subscriber``, ``dim_date``,
``fact_consumption``, ``fact_fault``, ``quarantine``, ``anomalies``) are
versioned tables under the target folder (see :mod:`aqualake.sources.tables`).
A build writes new versions and makes them current together at its end, so
readers never see tables of different builds. All ids are assigned from source
keys, so a rebuild writes the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.jobs import Extract
from aqualake.operators.skew import MAX_BROADCAST_ROWS, capped_counts, fits_broadcast, lookup_join
from aqualake.pipelines import validation as v
from aqualake.plans import anomaly as det
from aqualake.plans import warehouse as wh
from aqualake.schemas import OPERATIONAL_RULES
from aqualake.session import checkpointed, run_dir
from aqualake.sources import tables as tb
from aqualake.sources.operational import table_path
from aqualake.sources.sinks import file_stamps, list_names, path_exists, write_marker, write_new

WAREHOUSE_ORDER = ("dim_neighborhood", "dim_subscriber", "dim_date", "fact_consumption", "fact_fault", "quarantine")


def quarantine(ex: Extract, resolved: DataFrame | None = None) -> DataFrame:
    """Rows the warehouse definitions exclude for a broken rule, with the reason.

    Readings with a NULL consumption or an unknown meter, subscriber or
    neighborhood; subscribers and faults with an unknown neighborhood.
    ``resolved`` is the output of :func:`wh.resolve_readings`, when at hand.
    """
    if resolved is None:
        resolved = resolved_readings(ex)
    readings = resolved.where(F.col("_reason").isNotNull())
    subs = v.unknown_neighborhood(ex.subscribers, ex.neighborhoods, ex.small_neighborhoods)
    faults = v.unknown_neighborhood(ex.faults, ex.neighborhoods, ex.small_neighborhoods)
    unknown = F.lit("unknown_neighborhood")
    return (v.quarantine_record(readings, "readings", F.col("_reason"))
            .unionByName(v.quarantine_record(subs, "subscribers", unknown))
            .unionByName(v.quarantine_record(faults, "faults", unknown)))


def resolved_readings(ex: Extract) -> DataFrame:
    return wh.resolve_readings(ex.readings, ex.meters, ex.subscribers, ex.neighborhoods,
                               neighborhoods_small=ex.small_neighborhoods, subscribers_small=ex.small_subscribers,
                               meters_small=ex.small_meters)


def warehouse_tables(ex: Extract, calendar: Callable[[], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Plans of every warehouse table, by name, in load order.

    ``calendar`` gives the calendar to date facts by. Readings are deduplicated and resolved once; that result is stored
    in the shared folder on first use, and both the consumption fact and the
    quarantine read it, so the readings are shuffled once per build. It is stored by column, as
    numbering the facts goes through their ids several times.
    """
    shared: dict[str, DataFrame] = {}

    def resolved() -> DataFrame:
        if "r" not in shared:
            path = run_dir(ex.spark, "resolved")
            write_new(resolved_readings(ex), path)
            shared["r"] = ex.spark.read.parquet(path)
        return shared["r"]

    def facts() -> DataFrame:
        rows = resolved().where(F.col("_reason").isNull()).select(*wh.FACT_COLUMNS)
        return wh.fact_consumption(rows, calendar(), materialize=False)

    return {
        "dim_neighborhood": lambda: ex.dim_neighborhood,
        "dim_subscriber": lambda: ex.dim_subscriber,
        "dim_date": lambda: ex.calendar,
        "fact_consumption": facts,
        "fact_fault": lambda: wh.fact_fault(ex.fault_facts, calendar()),
        "quarantine": lambda: quarantine(ex, resolved()),
    }


def validate(ex: Extract) -> None:
    """Check all five inputs before anything is written; raise :class:`BuildError` on a problem.

    The stored schemas must carry the declared columns and types, and no key
    may be carried by two different rows (dimensions and facts are keyed by
    source ids, so such a conflict cannot be loaded consistently).
    """
    problems = v.check_declared_columns(ex.spark, ex.root)
    if problems:
        raise v.BuildError("; ".join(problems))
    parts = [v.conflicting_keys(getattr(ex, t), t).limit(5) for t in OPERATIONAL_RULES]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    found: dict[str, list[int]] = {}
    for r in union.collect():  # at most five keys per table
        found.setdefault(r["table_name"], []).append(r["key_value"])
    if found:
        raise v.BuildError("; ".join(f"{t}: conflicting rows for keys {keys}" for t, keys in found.items()))


def write_warehouse_table(spark: SparkSession, target: str, table: str, df: DataFrame) -> int:
    """Publish ``df`` as the new version of one warehouse table; returns the rows written."""
    return tb.write_version(spark, target, table, df)


def _audit(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def input_fingerprint(spark: SparkSession, root: str) -> str:
    """Digest of the files of all input tables; a build is only resumed on the input it began with."""
    files = [f"{name}/{stamp}" for name in OPERATIONAL_RULES for stamp in file_stamps(spark, table_path(root, name))]
    return sha256("\n".join(files).encode()).hexdigest()


class Build:
    """One run of the warehouse build: its notes say which input it reads and which tables it has written.

    Tables become current together, when all are written. Until then readers
    see the earlier warehouse, and a stopped build can be taken up again.
    """

    def __init__(self, spark: SparkSession, root: str, target: str, name: str | None = None):
        self.spark, self.target = spark, target
        self.extract = Extract(spark, root)
        self.plans = warehouse_tables(self.extract, self.calendar)
        self.notes = f"{target}/_builds/{name or self._next_name()}"
        self.done = {}
        for table in WAREHOUSE_ORDER if name else ():
            version = tb.read_if_whole(spark, f"{self.notes}/{table}.json")
            if tb.is_whole(spark, version):
                self.done[table] = version
        if not name:
            write_marker(spark, f"{self.notes}/input.json", {"input": input_fingerprint(spark, root)})

    def _next_name(self) -> str:
        numbers = [int(name.split("-")[0]) for name in list_names(self.spark, f"{self.target}/_builds")]
        return f"{1 + max(numbers, default=0):012d}-{uuid4().hex[:8]}"

    @classmethod
    def latest(cls, spark: SparkSession, root: str, target: str) -> Build | None:
        """The last build under ``target``, if it began with the present input."""
        names = sorted(list_names(spark, f"{target}/_builds"))
        noted = tb.read_if_whole(spark, f"{target}/_builds/{names[-1]}/input.json") if names else None
        return cls(spark, root, target, names[-1]) if noted == {"input": input_fingerprint(spark, root)} else None

    def calendar(self) -> DataFrame:
        """The calendar as this build wrote it, so facts don't derive it from all readings again."""
        if "dim_date" not in self.done:
            self.write("dim_date")
        return self.spark.read.parquet(*self.done["dim_date"]["paths"])

    def write(self, table: str) -> None:
        self.done[table] = tb.store_version(self.target, table, self.plans[table]())
        write_marker(self.spark, f"{self.notes}/{table}.json", self.done[table])

    def finish(self) -> DataFrame:
        """Writes the missing tables, makes all current at once, and returns the audit. A finished build is left alone."""
        if not path_exists(self.spark, f"{self.notes}/finished.json"):
            for table in WAREHOUSE_ORDER:
                if table not in self.done:
                    self.write(table)
            tb.publish(self.spark, self.target, self.done)
            write_marker(self.spark, f"{self.notes}/finished.json", {"finished": True})
        return _audit(self.spark, [(table, int(self.done[table]["rows"])) for table in WAREHOUSE_ORDER])


def build_warehouse(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Validate the extract under ``root``, then write every warehouse table under ``target``.

    The tables replace an earlier build together. Returns the audit: rows written per table.
    """
    validate(Extract(spark, root))
    return Build(spark, root, target).finish()


def resume_build(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Finish a stopped build: keep the tables it completed, write partial and missing ones.

    Ids depend only on source keys, so the result equals an uninterrupted
    build. Resuming a finished build writes nothing. If the input has changed
    since the build began, a new one is made.
    """
    build = Build.latest(spark, root, target)
    return build.finish() if build else build_warehouse(spark, root, target)


def run_detector(spark: SparkSession, warehouse: str, *, threshold: float = det.THRESHOLD,
                 detected_at: Column | None = None) -> tuple[int, int]:
    """Score the warehouse's consumption facts and replace its anomalies table.

    Returns (fact rows read, anomalies written). An empty result still writes
    the table with its full schema.
    """
    facts = tb.read_current(spark, warehouse, "fact_consumption")
    subs = tb.read_current(spark, warehouse, "dim_subscriber")
    small = capped_counts({"s": subs})["s"] <= MAX_BROADCAST_ROWS
    anomalies = det.detect_anomalies(facts, threshold, detected_at=detected_at, groups_small=small)
    read = facts.count()
    return read, tb.write_version(spark, warehouse, "anomalies", anomalies, rows_read=read)


def nightly_refresh(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Rebuild the warehouse, then rerun the detector; the audit of both.

    If the build fails the detector does not run and the earlier anomalies
    table is left as it was; the error is raised.
    """
    audit = build_warehouse(spark, root, target).collect()
    _, flagged = run_detector(spark, target)
    return _audit(spark, [(r["table_name"], r["row_count"]) for r in audit] + [("anomalies", flagged)])


def not_loaded(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows of a batch whose ``key`` is not among the stored ones.

    The stored table is large and the batch small, so the batch's keys are sent
    to the stored rows, and only what they find there comes back.
    """
    keys = batch.select(key).distinct()
    found = lookup_join(stored.select(key), keys, [key], "left_semi", right_small=fits_broadcast(keys), skewed=False)
    return batch.join(found, key, "left_anti").select(*batch.columns)


def extend_tables(spark: SparkSession, warehouse: str, additions: dict[str, DataFrame]) -> dict[str, int]:
    """Add rows to stored tables, all current at once; returns how many each table got. Stored rows aren't rewritten."""
    added, changes = {}, {}
    for table, rows in additions.items():
        before = tb.published(spark, warehouse, table)["rows"]
        version = tb.extended_version(spark, warehouse, table, rows)
        added[table] = version["rows"] - before
        if added[table]:
            changes[table] = version
    if changes:
        tb.publish(spark, warehouse, changes)
    return added


def extended_calendar(spark: SparkSession, warehouse: str, days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored calendar with ``days`` (column ``date``) it lacks, and these new rows alone."""
    calendar = tb.read_current(spark, warehouse, "dim_date")
    unseen = checkpointed(wh.unseen_days(days, calendar))
    return calendar.unionByName(unseen), unseen


def append_facts(spark: SparkSession, warehouse: str, batch: DataFrame) -> int:
    """Append consumption facts not yet loaded, numbered after the current maximum fact_id; returns how many.

    ``batch`` holds reading_id, read_on, subscriber_id, neighborhood_id and
    consumption. Rows whose reading_id is already in the table are skipped, so
    appending the same batch twice adds nothing. Days the calendar lacks are
    added to it, and both tables become current together.
    """
    existing = tb.read_current(spark, warehouse, "fact_consumption")
    new = checkpointed(not_loaded(batch, existing, "reading_id"))
    calendar, unseen = extended_calendar(spark, warehouse, new.select(F.col("read_on").alias("date")))
    facts = wh.fact_consumption(new, calendar, existing=existing, materialize=False)
    return extend_tables(spark, warehouse, {"dim_date": unseen, "fact_consumption": facts})["fact_consumption"]


def load_batch(ex: Extract, warehouse: str, readings: DataFrame, faults: DataFrame) -> DataFrame:
    """Load later readings and faults into a stored warehouse; the audit tells how many rows each table got.

    Owners come from the extract ``ex``. Both fact tables number their new rows
    after the largest stored id, days the calendar lacks get the next date ids,
    and rows that can't load go to the quarantine with the reason. Rows that are
    in a fact table or the quarantine already are skipped, so loading a batch
    again changes nothing. All tables become current together.
    """
    spark = ex.spark
    stored = {table: tb.read_current(spark, warehouse, table) for table in ("fact_consumption", "fact_fault", "quarantine")}

    def new_rows(batch: DataFrame, table: str, key: str, fact: str) -> DataFrame:
        rejected = stored["quarantine"].where(F.col("table_name") == table).select(F.col("row_key").alias(key))
        return checkpointed(not_loaded(not_loaded(batch.dropDuplicates([key]), stored[fact], key), rejected, key))

    new_readings = new_rows(readings, "readings", "reading_id", "fact_consumption")
    new_faults = new_rows(faults, "faults", "fault_id", "fact_fault")
    calendar, unseen = extended_calendar(spark, warehouse, wh.observed_days(new_readings, new_faults))
    batch = Extract(spark, ex.root)
    batch.readings, batch.faults = new_readings, new_faults
    batch.subscribers, batch.neighborhoods = ex.subscribers, ex.neighborhoods
    resolved = checkpointed(resolved_readings(batch))
    loadable = resolved.where(F.col("_reason").isNull()).select(*wh.FACT_COLUMNS)
    added = extend_tables(spark, warehouse, {
        "dim_date": unseen,
        "fact_consumption": wh.fact_consumption(loadable, calendar, existing=stored["fact_consumption"], materialize=False),
        "fact_fault": wh.fact_fault(batch.fault_facts, calendar, existing=stored["fact_fault"]),
        "quarantine": quarantine(batch, resolved).where(F.col("table_name") != "subscribers"),
    })
    return _audit(spark, list(added.items()))


def merge_dimension(existing: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Members in ``changes`` take its values; the other existing members are kept."""
    return changes.unionByName(existing.join(changes.select(key), key, "left_anti"))


def upsert_dimension(spark: SparkSession, warehouse: str, table: str, changes: DataFrame, key: str) -> int:
    """Merge ``changes`` into a dimension by ``key`` and publish the result in place of the old version.

    The merged rows are a new version of the table, so the write never reads
    files it replaces. Replaying the same changes gives the same table.
    """
    existing = tb.read_current(spark, warehouse, table)
    merged = merge_dimension(existing, changes.select(*existing.columns), key)
    return tb.write_version(spark, warehouse, table, merged)
