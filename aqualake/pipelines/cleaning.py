"""Clean copies of the operational tables, with a log of every value that was changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqualake.functions.text import canonical_label, composed, single_spaced, turkish_lower
from aqualake.labels import FAULT_STATUSES, METER_TYPES, TARIFFS
from aqualake.operators.sequence import ordered_lags
from aqualake.operators.skew import fits_broadcast, lookup_join
from aqualake.plans.warehouse import distinct_readings
from aqualake.schemas import OPERATIONAL_RULES
from aqualake.session import checkpointed
from aqualake.sources import tables as tb

# Text columns that are kept as they were written.
FREE_TEXT = {"description"}

# Columns with a fixed set of labels.
LABELS = {"tariff": TARIFFS, "meter_type": METER_TYPES, "status": FAULT_STATUSES}

# Columns that take the most frequent of their equal spellings.
COMMON_SPELLING = {"fault_type"}


def common_spellings(texts: DataFrame, column: str) -> DataFrame:
    """For each group of spellings that differ in case only, the most frequent one; on a tie the first by code point."""
    counted = texts.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return (counted.groupBy(turkish_lower(F.col(column)).alias("_key"))
            .agg(F.min_by(column, F.struct((-F.col("n")).alias("n"), column)).alias("_common")))


def tidied(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows with tidy text columns and ``_old``, a struct of these columns as they were."""
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in FREE_TEXT]
    old = F.struct(*texts) if texts else F.struct(F.lit(None).alias("none"))
    clean = {name: composed(single_spaced(F.col(name))) for name in texts}
    rows = df.distinct().withColumn("_old", old).withColumns(clean)
    rows = rows.withColumns({name: F.coalesce(canonical_label(F.col(name), labels), F.col(name))
                             for name, labels in LABELS.items() if name in texts})
    for name in COMMON_SPELLING & set(texts):
        rows = checkpointed(rows)
        spellings = common_spellings(rows, name)
        rows = (lookup_join(rows.withColumn("_key", turkish_lower(F.col(name))), spellings, ["_key"], "left",
                            row_id=[OPERATIONAL_RULES[table].key], right_small=fits_broadcast(spellings, screen=False))
                .withColumn(name, F.col("_common")).drop("_key", "_common"))
    return rows


def filled_consumption(readings: DataFrame) -> DataFrame:
    """reading_id and consumption of the readings whose missing consumption follows from the meter's register.

    It is the rise of the register since the meter's previous reading. Without
    one, or where the register fell, it stays missing. Only meters that lack a
    consumption are put in order.
    """
    missing = readings.where(F.col("consumption").isNull()).select("meter_id").distinct()
    some = lookup_join(readings, missing, ["meter_id"], "left_semi", row_id=["reading_id"],
                       right_small=fits_broadcast(missing, screen=False))
    lagged = ordered_lags(some.select("reading_id", "meter_id", "read_on", "register_value", "consumption"),
                          ["meter_id"], ["read_on", "reading_id"], ["register_value"])
    rise = F.col("register_value") - F.col("prev1_register_value")
    return (lagged.where(F.col("consumption").isNull() & (rise >= 0))
            .select("reading_id", rise.cast("decimal(10,2)").alias("_filled")))


def changed_values(rows: DataFrame, table: str, old: dict[str, Column]) -> DataFrame:
    """One row per value that differs from its ``old`` one: table_name, row_id, column_name, old_value, new_value."""
    values = [F.struct(F.lit(name).alias("column_name"), was.cast("string").alias("old_value"),
                       F.col(name).cast("string").alias("new_value")) for name, was in old.items()]
    return (rows.select(F.lit(table).alias("table_name"), F.col(OPERATIONAL_RULES[table].key).alias("row_id"),
                        F.inline(F.filter(F.array(*values), lambda v: ~v["old_value"].eqNullSafe(v["new_value"])))))


def clean(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Cleaned tables and the log of their changed values; cleaning them again changes nothing.

    Text loses outer white space, inner runs of it become one space, and it is
    put in composed Unicode form. Labels take their fixed spelling, fault types
    their most frequent one, and a missing consumption comes from the register.
    Exact repeats are kept once.
    """
    cleaned, logs = {}, []
    for table, df in tables.items():
        if table == "readings":
            readings = distinct_readings(df)
            filled = checkpointed(filled_consumption(readings))
            rows = lookup_join(readings, filled, ["reading_id"], "left", skewed=False,
                               right_small=fits_broadcast(filled, screen=False))
            cleaned[table] = rows.withColumn("consumption", F.coalesce("consumption", "_filled")).select(*df.columns)
            logs.append(changed_values(filled.withColumnRenamed("_filled", "consumption"), table,
                                       {"consumption": F.lit(None)}))
        else:
            rows = checkpointed(tidied(df, table))
            cleaned[table] = rows.select(*df.columns)
            logs.append(changed_values(rows, table, {name: F.col("_old")[name] for name in rows.schema["_old"].dataType.names}))
    log = logs[0]
    for more in logs[1:]:
        log = log.unionByName(more)
    return cleaned, log


def clean_tables(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Store cleaned copies of the tables and the log of changes under ``target``, all current at once; returns the log."""
    cleaned, log = clean(tables)
    tb.publish(spark, target, {name: tb.store_version(target, name, df) for name, df in {**cleaned, "changes": log}.items()})
    return tb.read_current(spark, target, "changes")


# White space as Unicode defines it.
_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _tidy_sql(column: str) -> str:
    return f"nfc_normalize(trim(regexp_replace({column}, '{_SPACE}', ' ', 'g')))"


def _label_sql(column: str, labels: tuple[str, ...]) -> str:
    cases = " ".join(f"WHEN '{label.lower()}' THEN '{label}'" for label in labels)
    tidy = _tidy_sql(column)
    return f"CASE lower(translate({tidy}, 'İI', 'iı')) {cases} ELSE {tidy} END"


def _log_sql(table: str, key: str, column: str, new: str) -> str:
    return (f"SELECT '{table}' AS table_name, {key} AS row_id, '{column}' AS column_name, {column} AS old_value, "
            f"{new} AS new_value FROM (SELECT DISTINCT * FROM {table}) WHERE {new} IS DISTINCT FROM {column}")


CLEAN_OPERATIONAL_TABLES_SQL = f"""
WITH kinds AS (
  SELECT fault_id, fault_type, {_tidy_sql("fault_type")} AS tidy FROM (SELECT DISTINCT * FROM faults)
), common AS (
  SELECT lower(translate(tidy, 'İI', 'iı')) AS k, tidy, row_number() OVER (
    PARTITION BY lower(translate(tidy, 'İI', 'iı')) ORDER BY count(*) DESC, tidy) AS place
  FROM kinds GROUP BY tidy
), registers AS (
  SELECT *, register_value - lag(register_value) OVER (PARTITION BY meter_id ORDER BY read_on, reading_id) AS rise
  FROM (SELECT DISTINCT * FROM readings)
)
SELECT 'faults' AS table_name, fault_id AS row_id, 'fault_type' AS column_name, fault_type AS old_value, c.tidy AS new_value
FROM kinds JOIN common c ON c.k = lower(translate(kinds.tidy, 'İI', 'iı')) AND c.place = 1 WHERE c.tidy <> fault_type
UNION ALL
SELECT 'readings', reading_id, 'consumption', NULL, CAST(CAST(rise AS DECIMAL(10,2)) AS VARCHAR)
FROM registers WHERE consumption IS NULL AND rise >= 0
UNION ALL
""" + "\nUNION ALL\n".join(
    [_log_sql(table, key, column, _tidy_sql(column)) for table, key, column in (
        ("neighborhoods", "neighborhood_id", "neighborhood_name"), ("neighborhoods", "neighborhood_id", "district"),
        ("subscribers", "subscriber_id", "full_name"), ("subscribers", "subscriber_id", "address"),
        ("subscribers", "subscriber_id", "phone"))]
    + [_log_sql(table, key, column, _label_sql(column, LABELS[column])) for table, key, column in (
        ("subscribers", "subscriber_id", "tariff"), ("meters", "meter_id", "meter_type"), ("faults", "fault_id", "status"))])
