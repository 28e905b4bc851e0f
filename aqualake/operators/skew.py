"""Skew-safe joins: find hot keys, salt them, and broadcast only bounded tables.

A single meter or subscriber can carry a large share of all readings. A plain
shuffle join on such a key sends all of its rows to one task. Here the hot keys
are found first with a partial aggregate; only their rows are spread over
several salt values, and only their partner rows are replicated.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds at least this share of the rows, so there are at
# most 1 / HOT_SHARE hot keys and the hot-key table is safe to broadcast.
HOT_SHARE = 0.001

# Largest number of rows a table may have to be broadcast after a size check.
MAX_BROADCAST_ROWS = 1_000_000

# Tables whose estimated size exceeds this are not counted at all: they are too big to broadcast.
MAX_BROADCAST_BYTES = 512 * 1024 * 1024

# Estimated bytes of a table whose rows one task should group or sort at once: about a million readings.
PART_BYTES = 8 * 1024 * 1024

# Estimates from here on only say that the size is unknown.
UNKNOWN_BYTES = 1 << 44


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


_SIZE = re.compile(r"sizeInBytes=([0-9.]+(?:E[+-]?[0-9]+)?) ?(B|KiB|MiB|GiB|TiB|PiB|EiB)")
_UNITS = ("B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB")


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (for a file scan: the bytes of its files); no job runs.

    Estimates of deep plans can grow without bound; anything past 2^62 is reported as 2^62.
    """
    text = str(df._jdf.queryExecution().optimizedPlan().stats().simpleString())
    match = _SIZE.search(text)
    if not match:
        return 1 << 62
    size = float(match.group(1)) * 1024 ** _UNITS.index(match.group(2))
    return int(min(size, float(1 << 62)))


def part_count(df: DataFrame) -> int | None:
    """Number of parts to shuffle a large ``df`` into, so that a task needs no more memory as the table grows.

    Adaptive execution merges parts by their compressed bytes, which may hold
    many millions of short rows; it leaves a given number of parts alone. None
    for tables of a few parts and of unknown size, which are left to it.
    """
    size = estimated_bytes(df)
    if size <= 4 * PART_BYTES or size >= UNKNOWN_BYTES:
        return None
    return max(shuffle_partitions(df), -(-size // PART_BYTES))


def shuffled(df: DataFrame, keys: Sequence[str], parts: int | None) -> DataFrame:
    """``df`` with equal ``keys`` in one partition, of ``parts`` if given."""
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, *, screen: bool = True) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Tables estimated above ``MAX_BROADCAST_BYTES`` are rejected without a job;
    others are counted up to ``max_rows + 1`` rows. ``screen=False`` skips the
    estimate, for small derived tables whose estimate is far too high (after
    an explode, say) and which are cheap to compute.
    """
    return capped_counts({"t": df}, max_rows, screen=screen)["t"] <= max_rows


def capped_counts(tables: dict[str, DataFrame], cap: int = MAX_BROADCAST_ROWS, *,
                  screen: bool = True) -> dict[str, int]:
    """Row counts of several tables, each counted no further than ``cap + 1`` rows, in one job.

    A table whose size estimate is above ``MAX_BROADCAST_BYTES`` is reported as
    ``cap + 1`` without reading it, so a check never scans a large table.
    """
    if not tables:
        return {}
    big = {name for name, df in tables.items() if screen and estimated_bytes(df) > MAX_BROADCAST_BYTES}
    small = {name: df for name, df in tables.items() if name not in big}
    if not small:
        return {name: cap + 1 for name in tables}
    parts = [df.limit(cap + 1).select(F.lit(name).alias("_t")) for name, df in small.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    got = {r["_t"]: int(r["n"]) for r in union.groupBy("_t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: (cap + 1 if name in big else got.get(name, 0)) for name in tables}


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, *,
                       small: bool | None = None) -> DataFrame:
    """``df`` marked for broadcast when its size allows (checked unless ``small`` is given)."""
    if small is None:
        small = fits_broadcast(df, max_rows)
    return F.broadcast(df) if small else df


def hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    *,
    min_share: float = HOT_SHARE,
    partitions: int | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows of ``df``.

    Returns ``keys``, ``_n`` (rows of the key) and ``_salts``: the number of
    parts the key should be split into so that each part is about the size of
    an average shuffle partition. By construction there are at most
    ``1 / min_share`` rows. ``extra`` adds further per-key aggregates.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *extra)
    return hot_from_counts(counts, "_n", min_share=min_share, partitions=partitions)


def hot_from_counts(
    counts: DataFrame,
    n_col: str = "_n",
    *,
    min_share: float = HOT_SHARE,
    partitions: int | None = None,
) -> DataFrame:
    """Hot keys of a table of per-key row counts already at hand (e.g. group moments).

    Adds ``_salts`` like :func:`hot_keys`; at most ``1 / min_share`` rows.
    """
    parts = partitions or shuffle_partitions(counts)
    total = counts.agg(F.sum(n_col)).scalar()
    salts = F.least(F.lit(parts), F.ceil(F.col(n_col) * F.lit(parts) / total).cast("int"))
    return (counts.where(F.col(n_col) >= total * F.lit(min_share))
            .withColumn("_salts", F.greatest(F.lit(1), salts)))


def salt_rows(df: DataFrame, hot: DataFrame, keys: Sequence[str], row_id: Sequence[str]) -> DataFrame:
    """Add ``_salt``: 0 for cold keys, a stable hash of ``row_id`` mod the key's salts for hot ones."""
    h = F.broadcast(hot.select(*keys, "_salts"))
    salt = F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in row_id]), F.col("_salts")).cast("int"))
    return df.join(h, list(keys), "left").withColumn("_salt", salt).drop("_salts")


def replicate_rows(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_salt``: one copy per salt value for hot keys, salt 0 for the rest."""
    h = F.broadcast(hot.select(*keys, "_salts"))
    n = F.coalesce(F.col("_salts"), F.lit(1))
    return (df.join(h, list(keys), "left")
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), n - 1)))
            .drop("_salts"))


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: Sequence[str] | None = None,
    hot: DataFrame | None = None,
    right_small: bool | None = None,
    skewed: bool = True,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    min_share: float = HOT_SHARE,
    partitions: int | None = None,
) -> DataFrame:
    """Many-to-one join: broadcast ``right`` when its size is known to be small, else salt hot keys.

    ``right_small`` is the caller's size verdict, usually from a cheap check of
    the source table ``right`` derives from; without it ``right`` is checked.
    ``skewed=False`` says ``left`` has at most a few rows per key (e.g. it is
    already aggregated by the key), so a plain shuffle join needs no salting.
    """
    if right_small is None:
        right_small = fits_broadcast(right, max_broadcast_rows)
    if right_small:
        return left.join(F.broadcast(right), list(keys), how)
    if not skewed:
        return left.join(right, list(keys), how)
    return salted_join(left, right, keys, how, row_id=row_id, hot=hot,
                       min_share=min_share, partitions=partitions)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: Sequence[str] | None = None,
    hot: DataFrame | None = None,
    min_share: float = HOT_SHARE,
    partitions: int | None = None,
) -> DataFrame:
    """Many-to-one join of a large, possibly skewed ``left`` to ``right`` on ``keys``.

    Rows of hot keys on the left are spread over several salt values by a
    stable hash of ``row_id`` (default: all left columns), and the matching
    right rows are replicated once per salt. Cold keys join as usual. The
    result equals ``left.join(right, keys, how)`` for inner, left, semi and
    anti joins.
    """
    keys = list(keys)
    if hot is None:
        hot = hot_keys(left, keys, min_share=min_share, partitions=partitions)
    ids = list(row_id) if row_id else [c for c in left.columns]
    l_salted = salt_rows(left, hot, keys, ids)
    r_salted = replicate_rows(right, hot, keys)
    return l_salted.join(r_salted, keys + ["_salt"], how).drop("_salt")
