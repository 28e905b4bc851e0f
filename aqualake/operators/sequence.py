"""Ordered per-key windows that stay parallel when one key is huge.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key into one
task. For keys holding a large share of the rows (one bulk-supply meter may
carry a tenth of all readings) that task becomes the whole job. Here hot keys
are cut into ranges of the leading order column, and a value of it that alone
fills several ranges (one day of a bulk meter) is cut by the next order column.
Each (key, range) is one window partition; a small second step carries values across range borders:

* lags: the first ``k`` and last ``k`` rows of every range are windowed again
  per key, which gives the true predecessors of each range's first rows;
* running aggregates: per-range totals are accumulated per key and combined
  with the running value inside the range.

Cold keys get a single range, so they behave exactly like a plain window and
take no part in the second step.
The split keys are found first (a partial aggregate; at most 1,000 keys);
when no key needs more than one range, the job is a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqualake.operators.skew import HOT_SHARE, hot_keys


def _lead_number(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType.typeName()
    if dtype == "date":
        return F.unix_date(F.col(col)).cast("long")
    if dtype.startswith("timestamp"):
        return F.unix_date(F.to_date(F.col(col))).cast("long")
    return F.col(col).cast("long")


def _next_order(df: DataFrame, order: Sequence[str]) -> str | None:
    """The second order column when ranges may be cut by it: a whole number, under a leading day or number."""
    if len(order) < 2 or df.schema[order[0]].dataType.typeName().startswith("timestamp"):
        return None
    return order[1] if df.schema[order[1]].dataType.typeName() in ("integer", "long") else None


def split_keys(
    df: DataFrame,
    key: Sequence[str],
    lead: str,
    then: str | None = None,
    *,
    min_share: float = HOT_SHARE,
    partitions: int | None = None,
) -> DataFrame | None:
    """The keys too big for one window partition, with their range count and ``lead`` bounds.

    Returns a small literal table (key..., _salts, _lo, _hi, _busy), or None
    when no key needs more than one range. It holds at most ``1 / min_share``
    rows, so collecting it is bounded. ``_busy`` maps each ``lead`` value with
    the rows of two ranges or more to its number of parts and its bounds in
    ``then``, the next order column; such values never outnumber the ranges.
    """
    key = list(key)
    tagged = df.select(*key, _lead_number(df, lead).alias("_lead"),
                       (F.col(then) if then else F.lit(None)).cast("long").alias("_then"))
    hot = hot_keys(tagged, key, min_share=min_share, partitions=partitions,
                   extra=[F.min("_lead").alias("_lo"), F.max("_lead").alias("_hi")])
    hot = hot.where(F.col("_salts") > 1).select(*key, "_salts", "_lo", "_hi", (F.col("_n") / F.col("_salts")).alias("_size"))
    rows = hot.collect()
    if not rows:
        return None
    split = df.sparkSession.createDataFrame(rows, hot.schema)
    parts = F.floor(F.col("_n") / F.col("_size")).cast("long")
    busy = (tagged.where(F.col("_then").isNotNull()).join(F.broadcast(split), key)
            .groupBy(*key, "_lead", "_size").agg(F.count(F.lit(1)).alias("_n"), F.min("_then").alias("first"),
                                                 F.max("_then").alias("last"))
            .where(F.col("_n") >= F.col("_size") * 2)
            .groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct(
                "_lead", F.struct(parts.alias("parts"), "first", "last")))).alias("_busy")))
    split = split.join(busy, key, "left").drop("_size")
    return df.sparkSession.createDataFrame(split.collect(), split.schema)


def with_ranges(
    df: DataFrame,
    key: Sequence[str],
    lead: str,
    then: str | None = None,
    *,
    min_share: float = HOT_SHARE,
    partitions: int | None = None,
    split: DataFrame | None = None,
) -> DataFrame:
    """Add ``_rg``: 0 for cold keys; for hot keys an equal-width range of ``lead``, from 1.

    The number of ranges of a hot key follows its share of the rows, so each
    range is about one average shuffle partition. A key with busy ``lead``
    values gets a range for each value, and several for each busy one.
    """
    key = list(key)
    tagged = df.withColumn("_lead", _lead_number(df, lead))
    if split is None:
        split = split_keys(df, key, lead, then, min_share=min_share, partitions=partitions)
    if split is None:
        return tagged.withColumn("_rg", F.lit(0).cast("long")).drop("_lead")
    h = F.broadcast(split)
    since = F.col("_lead") - F.col("_lo")
    rng = F.floor(since * F.col("_salts") / (F.col("_hi") - F.col("_lo") + 1)) + 1
    if then:
        own = F.try_element_at("_busy", F.col("_lead"))
        part = F.floor((F.col(then) - own["first"]) * own["parts"] / (own["last"] - own["first"] + 1))
        stride = F.array_max(F.transform(F.map_values("_busy"), lambda value: value["parts"]))
        rng = F.when(F.col("_busy").isNull(), rng).otherwise(since * stride + F.coalesce(part, F.lit(0)) + 1)
    # Rows without a lead value come first in the order, so they belong to the first range.
    rng = F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.coalesce(rng, F.lit(1))).cast("long")
    return tagged.join(h, key, "left").withColumn("_rg", rng).drop("_salts", "_lo", "_hi", "_busy", "_lead")


def ordered_lags(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    k: int = 1,
    *,
    source: DataFrame | None = None,
    min_share: float = HOT_SHARE,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prev{j}_{v}`` = value ``v`` of the j-th preceding row of the key, j = 1..k.

    ``order`` must give a total order within each key; hot keys are cut on its
    first two columns. ``source`` is a table to look for hot keys in when
    ``df`` costs much to compute; it holds at least the keys and days of ``df``.
    """
    key, order = list(key), list(order)
    names = [(j, v, f"prev{j}_{v}") for j in range(1, k + 1) for v in values]
    then = _next_order(df, order)
    split = split_keys(df if source is None else source, key, order[0], then, min_share=min_share,
                       partitions=partitions)
    if split is None:
        plain = Window.partitionBy(*key).orderBy(*order)
        return df.select("*", *[F.lag(v, j).over(plain).alias(name) for j, v, name in names])
    d = with_ranges(df, key, order[0], then, split=split)
    part = key + ["_rg"]
    w = Window.partitionBy(*part).orderBy(*order)
    d = (d.withColumn("_r", F.row_number().over(w))
         .withColumn("_c", F.count(F.lit(1)).over(Window.partitionBy(*part))))
    for j, v, name in names:
        d = d.withColumn(name, F.lag(v, j).over(w))
    body = d.where((F.col("_rg") == 0) | (F.col("_r") > k))
    edges = d.where((F.col("_rg") > 0) & ((F.col("_r") <= k) | (F.col("_r") > F.col("_c") - k)))
    we = Window.partitionBy(*key).orderBy(*order)
    for j, v, name in names:
        edges = edges.withColumn(name, F.lag(v, j).over(we))
    heads = edges.where(F.col("_r") <= k)
    return body.unionByName(heads).drop("_r", "_c", "_rg")


def running_aggregate(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    *,
    agg: str = "sum",
    inclusive: bool = True,
    split: DataFrame | None = None,
    min_share: float = HOT_SHARE,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = running ``sum`` or ``max`` of ``value`` over the key's rows in ``order``.

    With ``inclusive=False`` the current row is left out (NULL for the first row).
    NULL values are ignored, as in SQL aggregates. ``split`` is the result of
    :func:`split_keys`, when at hand.
    """
    if agg not in ("sum", "max"):
        raise ValueError("agg must be 'sum' or 'max'")
    fn = F.sum if agg == "sum" else F.max
    key, order = list(key), list(order)
    end = 0 if inclusive else -1
    then = _next_order(df, order)
    if split is None:
        split = split_keys(df, key, order[0], then, min_share=min_share, partitions=partitions)
    if split is None:
        plain = Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        return df.withColumn(out, fn(value).over(plain))
    d = with_ranges(df, key, order[0], then, split=split)
    part = key + ["_rg"]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_local", fn(value).over(w))
    totals = d.where(F.col("_rg") > 0).groupBy(*part).agg(fn(value).alias("_tot"))
    carry = totals.withColumn(
        "_carry",
        fn("_tot").over(Window.partitionBy(*key).orderBy("_rg").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*part, "_carry")
    joined = d.join(carry, part, "left")
    if agg == "sum":
        combined = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0)))
    else:
        combined = F.greatest(F.col("_carry"), F.col("_local"))
    return joined.withColumn(out, combined).drop("_local", "_carry", "_rg")
