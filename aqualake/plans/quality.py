"""Data-quality checks on the raw operational extract.

Spark's Parquet tables enforce no keys, NOT NULL or length limits, so these
checks report what a declared schema would have rejected. Each check returns
the offending rows (or a one-row-per-item summary); none drops data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aqualake.functions.text import canonical_label, code_points
from aqualake.operators.skew import fits_broadcast, lookup_join
from aqualake.schemas import OPERATIONAL_RULES, WAREHOUSE_REQUIRED


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def length_violations(df: DataFrame, table: str) -> DataFrame:
    """(table_name, row_key, column_name, length) for text longer than its declared limit."""
    rule = OPERATIONAL_RULES[table]
    cols = [c for c in rule.max_length if c in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, row_key bigint, column_name string, length int")
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), code_points(F.col(c)).alias("length"),
                               F.lit(rule.max_length[c]).alias("limit")) for c in cols])
    return (df.select(F.col(rule.key).alias("row_key"), F.explode(items).alias("_v"))
            .where(F.col("_v.length") > F.col("_v.limit"))
            .select(F.lit(table).alias("table_name"), "row_key", "_v.column_name", "_v.length")
            .distinct())


def schema_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored text value longer than its declared limit, across the given tables."""
    return _union_all([length_violations(df, t) for t, df in tables.items()
                       if OPERATIONAL_RULES[t].max_length])


def null_counts(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """(table_name, column_name, null_count) over distinct rows, in one pass over ``df``."""
    key = OPERATIONAL_RULES[table].key
    proj = list(dict.fromkeys([key, *columns]))
    rows = df.select(*proj).distinct() if len(proj) < len(df.columns) else df.distinct()
    agg = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"))
                                  for c in columns]))
    return agg.select(F.lit(table).alias("table_name"), stacked.alias("_v")).select(
        "table_name", "_v.column_name", "_v.null_count")


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts for every column the warehouse requires, zeros included."""
    return _union_all([null_counts(tables[t], t, cols) for t, cols in WAREHOUSE_REQUIRED.items() if t in tables])


def duplicate_keys(df: DataFrame, table: str) -> DataFrame:
    """Key values stored in two or more rows, with how many rows and how many different rows."""
    key = OPERATIONAL_RULES[table].key
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") >= 2)
    dup_keys = counts.select(key)
    distinct_rows = (lookup_join(df, dup_keys, [key], "left_semi", row_id=df.columns,
                                 right_small=fits_broadcast(dup_keys, screen=False)).distinct()
                     .groupBy(key).agg(F.count(F.lit(1)).alias("distinct_rows")))
    return counts.join(distinct_rows, key).select(
        F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"),
        F.col("row_count").cast("long"), F.col("distinct_rows").cast("long"))


REFERENCES = (
    ("readings", "meter_id", "meters", "meter_id"),
    ("meters", "subscriber_id", "subscribers", "subscriber_id"),
    ("subscribers", "neighborhood_id", "neighborhoods", "neighborhood_id"),
    ("faults", "neighborhood_id", "neighborhoods", "neighborhood_id"),
)


def dangling_rows(child: DataFrame, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``fk`` matches no ``parent_key`` value.

    The distinct foreign-key values are matched first (a small, unskewed
    anti-join); only then are the child rows with a dangling value picked.
    """
    values = child.select(fk).where(F.col(fk).isNotNull()).distinct()
    missing = values.join(parent.select(F.col(parent_key).alias(fk)).distinct(), fk, "left_anti")
    return lookup_join(child, missing, [fk], "left_semi", row_id=child.columns,
                       right_small=fits_broadcast(missing, screen=False))


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct child row whose reference matches no stored parent row."""
    parts = []
    for child, fk, parent, pk in REFERENCES:
        key = OPERATIONAL_RULES[child].key
        rows = dangling_rows(tables[child], fk, tables[parent], pk)
        parts.append(rows.select(F.lit(child).alias("child_table"), F.col(key).cast("long").alias("row_key"),
                                 F.lit(fk).alias("fk_column"), F.col(fk).cast("long").alias("fk_value")).distinct())
    return _union_all(parts)


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add declared defaults for columns the extract omits; explicit NULLs are kept."""
    rule = OPERATIONAL_RULES[table]
    out = df
    for col, value in rule.defaults.items():
        if col not in df.columns:
            dtype = rule.schema[col].dataType
            out = out.withColumn(col, F.lit(value).cast(dtype))
    return out


def status_conflicts(faults: DataFrame, closed: str = "Kapalı", open_states: tuple[str, ...] = ("Devam Ediyor", "Açık")) -> DataFrame:
    """Faults whose status, end and start contradict each other; one row per fault and issue."""
    s, e = F.col("status"), F.col("ended_at")
    issues = F.array(
        F.when((s == closed) & e.isNull(), F.lit("closed_without_end")),
        F.when(s.isin(*open_states) & e.isNotNull(), F.lit("open_with_end")),
        F.when(e < F.col("started_at"), F.lit("end_before_start")),
    )
    return (faults.select("fault_id", "status", "started_at", "ended_at")
            .withColumn("issue", F.explode(F.filter(issues, lambda x: x.isNotNull())))
            .select("fault_id", "issue", "status", "started_at", "ended_at").distinct())


def readings_before_installation(readings: DataFrame, meters: DataFrame, *, meters_small: bool | None = None) -> DataFrame:
    """Distinct readings of known meters dated before the meter's installation."""
    rd = readings.select("reading_id", "meter_id", "read_on").dropDuplicates(["reading_id"])
    j = lookup_join(rd, meters.select("meter_id", "installed_on"), ["meter_id"], row_id=["reading_id"],
                    right_small=meters_small)
    return j.where(F.col("read_on") < F.col("installed_on")).select("reading_id", "meter_id", "read_on", "installed_on")


def quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: stored rows, distinct rows, distinct keys and distinct rows with a dangling reference."""
    dangling = {child: dangling_rows(tables[child], fk, tables[parent], pk).distinct()
                for child, fk, parent, pk in REFERENCES}
    parts = []
    for t, df in tables.items():
        key = OPERATIONAL_RULES[t].key
        distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
        orphan = dangling[t].agg(F.count(F.lit(1))).scalar() if t in dangling else F.lit(0)
        parts.append(df.agg(
            F.lit(t).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count"),
            distinct_rows.cast("long").alias("distinct_rows"),
            F.countDistinct(key).cast("long").alias("distinct_keys"),
            orphan.cast("long").alias("orphan_rows")))
    return _union_all(parts)


def tariff_variants(subscribers: DataFrame) -> DataFrame:
    """Each stored tariff spelling, the canonical tariff it stands for (or NULL) and its subscribers."""
    return (subscribers.select("subscriber_id", "tariff").distinct()
            .groupBy("tariff").agg(F.countDistinct("subscriber_id").alias("subscriber_count"))
            .select("tariff", canonical_label(F.col("tariff")).alias("canonical"), "subscriber_count"))


def meter_counts(subscribers: DataFrame, meters: DataFrame) -> DataFrame:
    """Every distinct subscriber with the number of distinct meters it owns (possibly 0)."""
    per = meters.select("meter_id", "subscriber_id").distinct().groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("meter_count"))
    subs = subscribers.select("subscriber_id").distinct()
    return subs.join(per, "subscriber_id", "left").select(
        "subscriber_id", F.coalesce(F.col("meter_count"), F.lit(0)).cast("long").alias("meter_count"))


def subscribers_without_readings(subscribers: DataFrame, meters: DataFrame, readings: DataFrame) -> DataFrame:
    """Subscribers none of whose meters has a reading, with their meter counts."""
    read_meters = readings.select("meter_id").distinct()
    owners_read = meters.select("meter_id", "subscriber_id").join(read_meters, "meter_id", "left_semi") \
        .select("subscriber_id").distinct()
    return meter_counts(subscribers, meters).join(owners_read, "subscriber_id", "left_anti")


def meters_per_subscriber(subscribers: DataFrame, meters: DataFrame) -> DataFrame:
    """How many subscribers own 0, 1, 2, ... meters."""
    return meter_counts(subscribers, meters).groupBy("meter_count").agg(
        F.count(F.lit(1)).cast("long").alias("subscriber_count"))


def stale_meters(meters: DataFrame, readings: DataFrame, as_of: str = "2024-12-31", days: int = 90) -> DataFrame:
    """Meters with no reading in the ``days`` before ``as_of`` (never-read meters included)."""
    last = readings.groupBy("meter_id").agg(F.max("read_on").alias("last_read_on"))
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    return (meters.select("meter_id", "subscriber_id").distinct().join(last, "meter_id", "left")
            .where(F.col("last_read_on").isNull() | (F.col("last_read_on") < cutoff))
            .select("meter_id", "subscriber_id", "last_read_on"))


def same_day_readings(readings: DataFrame) -> DataFrame:
    """Meters read more than once on one day, with the readings and their exact total."""
    rd = readings.select("reading_id", "meter_id", "read_on", "consumption").dropDuplicates(["reading_id"])
    return (rd.groupBy("meter_id", "read_on")
            .agg(F.countDistinct("reading_id").alias("reading_count"),
                 F.sum("consumption").cast("decimal(20,2)").alias("total_consumption"))
            .where(F.col("reading_count") >= 2)
            .select("meter_id", "read_on", F.col("reading_count").cast("long"), "total_consumption"))



def conform_schema(df: DataFrame, schema: StructType, max_length: dict[str, int] | None = None,
                   key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Coerce ``df`` to ``schema`` by column name and list the values that do not fit.

    Returns (conformed rows, offenders). Decimals are rounded to the declared
    scale; a value that overflows the declared precision or does not parse
    becomes NULL in the conformed rows and is listed as an offender, as is
    text longer than its limit in ``max_length``. Offenders are
    (row_key, column_name, value) with the value as text.
    """
    lengths = max_length or {}
    conformed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    problems = []
    for f in schema.fields:
        raw, cast = F.col(f.name), F.col(f.name).try_cast(f.dataType)
        bad = raw.isNotNull() & cast.isNull()
        if f.name in lengths:
            bad = bad | (code_points(raw.cast("string")) > lengths[f.name])
        problems.append(F.when(bad, F.struct(F.lit(f.name).alias("column_name"),
                                            raw.cast("string").alias("value"))))
    row_key = F.col(key).cast("long") if key else F.lit(None).cast("long")
    offenders = (df.select(row_key.alias("row_key"), F.explode(F.filter(F.array(*problems),
                                                                       lambda x: x.isNotNull())).alias("_p"))
                 .select("row_key", "_p.column_name", "_p.value"))
    return df.select(*conformed), offenders
