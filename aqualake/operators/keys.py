"""Consecutive surrogate keys without a single-task global sort.

Rows are cut into ranges of the ordering column that hold about equally many
rows, however its values are spread: the borders are quantiles of a sample.
Each range is counted, the cumulative counts give each range its first id, and
rows are numbered within their range. The sample only shapes the ranges; the
ids don't depend on it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqualake.operators.skew import shuffle_partitions
from aqualake.session import checkpointed

ROWS_PER_RANGE = 2_000_000

# The borders travel with the plan, so past this number ranges hold more rows instead.
MAX_RANGES = 10_000

# Rows that the borders are taken from, for each range.
SAMPLED_PER_RANGE = 100


def range_borders(df: DataFrame, col: str, ranges: int, rows: int) -> list[int]:
    """Ascending first values of all but the first of ``ranges`` ranges with about equally many of ``rows`` rows."""
    share = min(1.0, ranges * SAMPLED_PER_RANGE / max(rows, 1))
    sample = df.select(F.col(col).cast("long").alias("v"))
    sample = sample.sample(share, seed=1) if share < 1 else sample
    cuts = [cut / ranges for cut in range(1, ranges)]
    found = sample.agg(F.percentile_approx("v", cuts, 20 * max(ranges, 500))).first()[0] if cuts else []
    return sorted(set(found or []))


def range_of(value: Column, borders: list[int]) -> Column:
    """The number of borders up to ``value``, by binary search."""
    if not borders:
        return F.lit(0)
    steps = [1 << bit for bit in reversed(range(len(borders).bit_length()))]
    table = F.lit(borders).cast("array<bigint>")
    return F.reduce(F.lit(steps).cast("array<int>"), F.lit(0), lambda low, step: F.when(
        F.get(table, low + step - 1) <= value, low + step).otherwise(low))


def with_key_ranges(df: DataFrame, order_col: str, *, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``_range``, ascending with ``order_col``: one for each shuffle partition, more for a large table."""
    rows = df.count()
    ranges = min(max(shuffle_partitions(df), -(-rows // rows_per_range)), MAX_RANGES)
    return df.withColumn("_range", range_of(F.col(order_col), range_borders(df, order_col, ranges, rows)))


def assign_consecutive_ids(
    df: DataFrame,
    order_col: str,
    id_col: str,
    *,
    start: int | Column = 1,
    rows_per_range: int = ROWS_PER_RANGE,
    materialize: bool = True,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ascending ``order_col`` (a unique whole number).

    ``start`` may be a Column, e.g. a scalar subquery for the current maximum plus one.
    Numbering reads the input several times, so by default it is first
    checkpointed to the shared checkpoint folder. ``materialize=False`` is for
    an input that already reads from a checkpoint or table.
    """
    if materialize:
        df = checkpointed(df)
    tagged = with_key_ranges(df, order_col, rows_per_range=rows_per_range)
    sizes = dict(tagged.groupBy("_range").count().collect())  # one row per range, MAX_RANGES at most
    firsts = [0, *accumulate(sizes.get(number, 0) for number in range(max(sizes, default=0)))]
    before = F.get(F.lit(firsts).cast("array<bigint>"), F.col("_range"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    return tagged.withColumn(id_col, (before + within + (F.lit(start) - 1)).cast("bigint")).drop("_range")


def continue_ids(df: DataFrame, order_col: str, id_col: str, existing: DataFrame | None = None, *,
                 materialize: bool = True) -> DataFrame:
    """Number new rows after the largest ``id_col`` of ``existing``, from 1 without any."""
    top = existing.agg(F.max(id_col)).first()[0] if existing is not None else None
    return assign_consecutive_ids(df, order_col, id_col, start=(top or 0) + 1, materialize=materialize)
