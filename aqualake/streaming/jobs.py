"""Streaming loads and aggregates over the reading and fault streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.functions.calendar import year_month
from aqualake.operators.skew import broadcast_if_small, capped_counts, hot_from_counts, MAX_BROADCAST_ROWS, lookup_join
from aqualake.pipelines import validation as v
from aqualake.operators.zscore import centred, group_moments, spread_columns
from aqualake.plans import anomaly as det
from aqualake.plans import warehouse as wh
from aqualake.schemas import FAULTS, READINGS
from aqualake.session import checkpointed
from aqualake.sources.operational import read_table
from aqualake.sources.sinks import list_names, new_version_path, read_marker, write_marker, write_new

FILES_PER_BATCH = 1

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ADAPTIVE = "spark.sql.adaptive.enabled"


def reading_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Readings arriving as Parquet files in ``source``; repeats of a reading_id are dropped in state."""
    return (spark.readStream.schema(READINGS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
            .dropDuplicates(["reading_id"]))


def fault_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Faults arriving as Parquet files in ``source``; repeats of a fault_id are dropped in state."""
    return (spark.readStream.schema(FAULTS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
            .dropDuplicates(["fault_id"]))


def _run(stream: DataFrame, checkpoint: str, *, batch: Callable, mode: str = "append") -> None:
    """Run a streaming query over everything available now, in micro-batches, and wait for it.

    ``batch`` may use its rows any number of times. Without a streaming
    aggregate they are computed once, as each time would read the files again
    and go through the stream's state.

    Spark turns adaptive execution off for a stream, as its state needs fixed
    partitions. What ``batch`` does with the rows doesn't, so it gets the
    session's own setting back.
    """
    conf = stream.sparkSession.conf
    before, adaptive = conf.get(STATE_STORE), conf.get(ADAPTIVE)

    def keep(rows: DataFrame, epoch: int) -> None:
        rows = rows.persist()
        batch_conf = rows.sparkSession.conf
        stream_adaptive = batch_conf.get(ADAPTIVE)
        try:
            rows.count()  # before jobs that run at the same time ask for the rows
            batch_conf.set(ADAPTIVE, adaptive)
            batch(rows, epoch)
        finally:
            batch_conf.set(ADAPTIVE, stream_adaptive)
            rows.unpersist()

    # The state of a long stream outgrows memory; this store keeps it on disk. A query keeps the store it began with.
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(availableNow=True)
        query = writer.foreachBatch(keep if mode == "append" else batch).start()
        query.awaitTermination()
    finally:
        conf.set(STATE_STORE, before)
    if query.exception() is not None:
        raise query.exception()


class StaticOwners:
    """The static meter -> subscriber -> neighborhood table a reading stream is joined to.

    It is put together once, when a stream begins; batches only look meters up in it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.neighborhoods = read_table(spark, root, "neighborhoods")
        self.subscribers = read_table(spark, root, "subscribers")
        self.meters = read_table(spark, root, "meters")
        sizes = capped_counts({"n": self.neighborhoods, "s": self.subscribers, "m": self.meters})
        self.small_neighborhoods = sizes["n"] <= MAX_BROADCAST_ROWS
        self.small_meters = sizes["m"] <= MAX_BROADCAST_ROWS
        self.small_subscribers = sizes["s"] <= MAX_BROADCAST_ROWS
        self.status = checkpointed(wh.meter_status(self.meters, self.subscribers, self.neighborhoods,
                                                   neighborhoods_small=self.small_neighborhoods,
                                                   subscribers_small=self.small_subscribers))
        self.owners = self.status.where("_sub_ok AND _nb_ok").select("meter_id", "subscriber_id", "neighborhood_id")

    def facts(self, readings: DataFrame) -> DataFrame:
        """Loadable rows of a batch: consumption present and the owner chain resolved."""
        rd = readings.where(F.col("consumption").isNotNull())
        return lookup_join(rd, self.owners, ["meter_id"], row_id=["reading_id"], right_small=self.small_meters) \
            .select(*wh.FACT_COLUMNS)

    def resolved(self, readings: DataFrame) -> DataFrame:
        """Rows of a batch with their owners and the reason why they cannot load, NULL for loadable ones."""
        return wh.resolve_by_status(readings, self.status, meters_small=self.small_meters)


class EpochSink:
    """Per-micro-batch output that a replayed epoch replaces without deleting anything.

    Each attempt of epoch N writes a new folder under ``<base>/epoch-N/``; the
    marker ``<base>/_epochs/N.json`` then names it. A replay after a failure
    writes a fresh folder and moves the marker, so readers only ever see
    committed attempts, once per epoch.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def write(self, df: DataFrame, epoch: int) -> int:
        path = new_version_path(f"{self.base}/epoch-{epoch}")
        rows = write_new(df, path)
        write_marker(self.spark, f"{self.base}/_epochs/{epoch}.json", {"epoch": epoch, "path": path, "rows": rows})
        return rows

    def committed(self, up_to: int | None = None) -> list[tuple[int, str]]:
        """(epoch, folder) of every committed epoch, oldest first, optionally up to ``up_to``."""
        out = []
        for name in list_names(self.spark, f"{self.base}/_epochs"):
            if not name.endswith(".json"):
                continue
            epoch = int(name[:-5])
            if up_to is None or epoch <= up_to:
                out.append((epoch, read_marker(self.spark, f"{self.base}/_epochs/{name}")["path"]))
        return sorted(out)

    def read(self, schema: str, up_to: int | None = None, with_epoch: bool = False) -> DataFrame:
        """All committed rows, read as one table of many folders, so the plan stays small after many epochs."""
        parts = self.committed(up_to)
        if not parts:
            empty = self.spark.createDataFrame([], schema)
            return empty.withColumn("epoch", F.lit(None).cast("long")) if with_epoch else empty
        rows = self.spark.read.option("basePath", self.base).schema(schema).parquet(*[path for _, path in parts])
        if with_epoch:
            return rows.withColumn("epoch", F.regexp_extract(F.col("_metadata.file_path"), r"/epoch-(\d+)/", 1)
                                   .cast("long"))
        return rows

    def latest(self, schema: str) -> DataFrame:
        parts = self.committed()
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(parts[-1][1])


def readings_to_fact(spark: SparkSession, root: str, source: str, target: str, checkpoint: str,
                     *, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Load the reading stream into ``<target>/fact`` and ``<target>/quarantine``; return the fact.

    Repeats are dropped across batches by the stream's reading_id state. Each
    epoch writes its own partition, replacing it if the epoch is replayed.
    """
    static = StaticOwners(spark, root)
    facts, quarantine = EpochSink(spark, f"{target}/fact"), EpochSink(spark, f"{target}/quarantine")

    def load(batch: DataFrame, epoch: int) -> None:
        resolved = static.resolved(batch).persist()
        facts.write(resolved.where(F.col("_reason").isNull()).select(*wh.FACT_COLUMNS), epoch)
        rejected = resolved.where(F.col("_reason").isNotNull()).select(*batch.columns, "_reason")
        quarantine.write(v.quarantine_record(rejected, "readings", F.col("_reason")), epoch)
        resolved.unpersist()

    _run(reading_stream(spark, source, files_per_batch), checkpoint, batch=load)
    return facts.read("reading_id bigint, meter_id bigint, read_on date, subscriber_id bigint, "
                      "neighborhood_id bigint, consumption decimal(10,2)")


def monthly_consumption(spark: SparkSession, root: str, source: str, target: str, checkpoint: str,
                        *, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Monthly totals kept up to date from the reading stream; late readings update their month.

    Each batch finds its readings' owners like a batch job would, whatever the
    size of the meter table, and stores the sums of its months. The totals add
    up the stored sums, of which a month has one per batch at most.
    """
    static = StaticOwners(spark, root)
    sink = EpochSink(spark, f"{target}/monthly")

    def add(batch: DataFrame, epoch: int) -> None:
        sink.write(static.facts(batch).groupBy(year_month(F.col("read_on")).alias("year_month")).agg(
            F.sum("consumption").cast("decimal(20,2)").alias("total_consumption")), epoch)

    _run(reading_stream(spark, source, files_per_batch), checkpoint, batch=add)
    return (sink.read("year_month string, total_consumption decimal(20,2)").groupBy("year_month")
            .agg(F.sum("total_consumption").cast("decimal(20,2)").alias("total_consumption")))


def meter_last_state(spark: SparkSession, source: str, target: str, checkpoint: str,
                     *, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Each meter's latest reading (greatest day, then greatest id), upserted per batch.

    The streaming aggregate emits only the meters a batch changed (update
    mode); they replace their rows in the state table.
    """
    latest = reading_stream(spark, source, files_per_batch).groupBy("meter_id").agg(
        F.max_by(F.struct("reading_id", "read_on", "register_value"), F.struct("read_on", "reading_id")).alias("_l"))
    changed_cols = ["meter_id", F.col("_l.reading_id").alias("reading_id"), F.col("_l.read_on").alias("read_on"),
                    F.col("_l.register_value").alias("register_value")]
    sink = EpochSink(spark, f"{target}/meter_state")
    schema = "meter_id bigint, reading_id bigint, read_on date, register_value decimal(10,2)"

    def upsert(batch: DataFrame, epoch: int) -> None:
        changed = batch.select(*changed_cols)
        earlier = [p for e, p in sink.committed() if e < epoch]
        if earlier:
            kept = spark.read.parquet(earlier[-1]).join(changed.select("meter_id"), "meter_id", "left_anti")
            changed = changed.unionByName(kept)
        sink.write(changed, epoch)

    _run(latest, checkpoint, batch=upsert, mode="update")
    return sink.latest(schema)


def daily_fault_counts(spark: SparkSession, root: str, source: str, target: str, checkpoint: str,
                       *, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Faults per district and start day from the fault stream, each fault counted once."""
    nb = read_table(spark, root, "neighborhoods").select("neighborhood_id", "district").distinct()
    nb = broadcast_if_small(nb)
    counts = (fault_stream(spark, source, files_per_batch).join(nb, "neighborhood_id")
              .groupBy("district", F.to_date("started_at").alias("start_day"))
              .agg(F.count(F.lit(1)).alias("fault_count")))
    sink = EpochSink(spark, f"{target}/daily_faults")
    _run(counts, checkpoint, batch=sink.write, mode="complete")
    return sink.latest("district string, start_day date, fault_count bigint")


def value_band(value: Column) -> Column:
    """A number for the size of a value: it grows with the value, by 1 whenever the value grows by about 40 %."""
    return (F.signum(value) * F.floor(F.log2(1 + F.abs(value)) * 2)).cast("int")


class BandedFacts(EpochSink):
    """Facts of every epoch in one folder per value band, so a reader opens only the bands it needs."""

    SCHEMA = "reading_id bigint, read_on date, subscriber_id bigint, neighborhood_id bigint, consumption decimal(10,2)"

    def write(self, df: DataFrame, epoch: int) -> int:
        path = new_version_path(f"{self.base}/epoch-{epoch}")
        rows = df.select("reading_id", "read_on", "subscriber_id", "neighborhood_id", "consumption",
                         value_band(F.col("consumption").cast("double")).alias("band"))
        count = write_new(rows.hint("rebalance", "band"), path, by="band")
        bands = [int(name.removeprefix("band=")) for name in list_names(self.spark, path) if name.startswith("band=")]
        write_marker(self.spark, f"{self.base}/_epochs/{epoch}.json",
                     {"epoch": epoch, "path": path, "rows": count, "bands": sorted(bands)})
        return count

    def read_bands(self, bands: set[int], up_to: int) -> DataFrame:
        """Facts of the committed epochs up to ``up_to`` whose values lie in ``bands``."""
        markers = [read_marker(self.spark, f"{self.base}/_epochs/{epoch}.json") for epoch, _ in self.committed(up_to)]
        folders = [f"{marker['path']}/band={band}" for marker in markers for band in marker["bands"] if band in bands]
        if not folders:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(*folders)


def moved_bands(moments: DataFrame) -> DataFrame:
    """Where values may lie whose verdict a batch has changed: subscriber_id, band, and the range ``low`` to ``high``.

    ``moments`` has each subscriber's _n, _s and _q with the batch and ``b_n``,
    ``b_s`` and ``b_q`` of the batch alone. Values are flagged outside of two
    limits around the mean. As the batch moves these, only values between an
    old limit and the new one can change sides. A range has a row for each band
    it touches. Subscribers without earlier readings have none.
    """
    exact = "decimal(38,0)"
    sums = {"now": (F.col("_n"), F.col("_s"), F.col("_q")),
            "old": (F.col("_n") - F.col("b_n"), (F.col("_s") - F.col("b_s")).cast(exact), (F.col("_q") - F.col("b_q")).cast(exact))}
    # Step by step, so that what a later step uses several times is worked out once.
    stats = moments.where(F.col("_n") > F.col("b_n")).select("subscriber_id", *[
        column.alias(f"{when}_{name}") for when, of in sums.items() for name, column in zip("nsq", of)])
    stats = stats.select("*", *[column.alias(f"{when}_{name}") for when in sums for name, column in zip(
        ("centre", "r", "near"), centred(*[F.col(f"{when}_{part}") for part in "nsq"]))])
    stats = stats.select("subscriber_id", *[column.alias(f"{when}_{name}") for when in sums for name, column in spread_columns(
        *[F.col(f"{when}_{part}") for part in ("n", "s", "r", "near")]).items()])

    def between(side: float) -> Column:
        ends = [F.col(f"{when}_mean") + F.col(f"{when}_std") * side for when in sums]
        # Amounts are whole hundredths, so one more on either side covers what doubles round away.
        return F.struct((F.least(*ends) - 0.01).alias("low"), (F.greatest(*ends) + 0.01).alias("high"))

    # The outer forms keep Spark from testing the arrays first, which would work out the statistics again for each test.
    ranges = stats.select("subscriber_id", F.inline_outer(F.array(between(-det.THRESHOLD), between(det.THRESHOLD))))
    return ranges.select("subscriber_id", "low", "high",
                         F.explode_outer(F.sequence(value_band(F.col("low")), value_band(F.col("high")))).alias("band"))


def anomaly_detection(spark: SparkSession, root: str, source: str, target: str, checkpoint: str,
                      *, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Whole-history z-score verdicts kept current as readings stream in.

    Every batch stores its facts by value band and its subscribers' moments.
    The moments move the limits beyond which a subscriber's readings are
    flagged. Judged anew are the batch, what was flagged before, and stored
    values between an old and a new limit; the rest of the history is not
    read. The verdicts of a subscriber replace its earlier ones, so flags that
    no longer hold are withdrawn.
    """
    static = StaticOwners(spark, root)
    facts_sink, moments_sink = BandedFacts(spark, f"{target}/facts"), EpochSink(spark, f"{target}/moments")
    verdict_sink = EpochSink(spark, f"{target}/verdicts")
    moment_schema = "subscriber_id bigint, _n bigint, _s decimal(38,0), _q decimal(38,0)"
    small = static.small_subscribers

    def rescore(batch: DataFrame, epoch: int) -> None:
        facts = static.facts(batch).persist()
        facts_sink.write(facts, epoch)
        moments_sink.write(group_moments(facts, "subscriber_id", "consumption"), epoch)
        sums = {"n": "long", "s": "decimal(38,0)", "q": "decimal(38,0)"}
        newest = F.col("epoch") == epoch
        moments = checkpointed(
            moments_sink.read(moment_schema, up_to=epoch, with_epoch=True).groupBy("subscriber_id")
            .agg(*[F.sum(f"_{part}").cast(kind).alias(f"_{part}") for part, kind in sums.items()],
                 *[F.sum(F.when(newest, F.col(f"_{part}"))).cast(kind).alias(f"b_{part}") for part, kind in sums.items()])
            .where(F.col("b_n").isNotNull()))
        moved = checkpointed(moved_bands(moments))
        bands = {row.band for row in moved.select("band").distinct().collect()}  # values have about 100 bands in all
        stored = facts_sink.read_bands(bands, epoch - 1).withColumn("band", value_band(F.col("consumption").cast("double")))
        hot = hot_from_counts(moments, "_n").select("subscriber_id", "_salts")
        hot_bands = hot.join(moved.select("subscriber_id", "band").distinct(), "subscriber_id")
        between = (lookup_join(stored, moved, ["subscriber_id", "band"], row_id=["reading_id"], hot=hot_bands, right_small=small)
                   .where(F.col("consumption").cast("double").between(F.col("low"), F.col("high"))))
        earlier = lookup_join(latest_verdicts(verdict_sink, up_to=epoch - 1), moments.select("subscriber_id"), ["subscriber_id"],
                              "left_semi", row_id=["reading_id"], hot=hot, right_small=small)
        columns = ["reading_id", "read_on", "subscriber_id", "neighborhood_id", "consumption"]
        again = between.select(*columns).unionByName(earlier.select(*columns)).dropDuplicates(["reading_id"])
        judged = facts.select(*columns).unionByName(again)
        flagged = det.flagged_readings(judged, moments=moments.select("subscriber_id", "_n", "_s", "_q"), groups_small=small)
        verdict_sink.write(moments.select("subscriber_id").join(flagged, "subscriber_id", "left"), epoch)
        facts.unpersist()

    _run(reading_stream(spark, source, files_per_batch), checkpoint, batch=rescore)
    return latest_verdicts(verdict_sink).select("reading_id", "subscriber_id", "consumption", "subscriber_mean",
                                                "subscriber_std", "z_score", "anomaly_type")


def latest_verdicts(sink: EpochSink, up_to: int | None = None) -> DataFrame:
    """Flagged readings of each subscriber's most recent verdict."""
    schema = ("subscriber_id bigint, reading_id bigint, neighborhood_id bigint, read_on date, consumption decimal(10,2), "
              "subscriber_mean decimal(10,2), subscriber_std decimal(10,2), z_score decimal(10,2), anomaly_type string")
    verdicts = sink.read(schema, up_to=up_to, with_epoch=True)
    last = verdicts.groupBy("subscriber_id").agg(F.max("epoch").alias("epoch"))
    return verdicts.join(last, ["subscriber_id", "epoch"]).where(F.col("reading_id").isNotNull()).drop("epoch")
