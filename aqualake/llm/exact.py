"""Exact deduplication with an extendible-hash index kept in shared files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqualake.llm.texts import stored, table, without_ids
from aqualake.operators.skew import shuffle_partitions

# Distinct keys a bucket of the index may hold before it is split.
BUCKET_KEYS = 1_000_000

# Deepest directory: 2^20 cells, enough for 10^12 keys; small enough to broadcast at any size of corpus.
MAX_DEPTH = 20


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def text_key(body: Column, bits: int = 64) -> Column:
    """The index key of a normalised text: the first ``bits`` bits of its 64-bit hash."""
    unused = F.lit(64 - bits)
    return F.call_function("shiftleft", F.call_function("shiftrightunsigned", F.xxhash64(body), unused), unused)


def prefix(key: Column, depth: Column) -> Column:
    """The first ``depth`` bits of a 64-bit key, as a number."""
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", key, (64 - depth).cast("int")))


def deepest(n_keys: int, bucket_keys: int) -> int:
    """Bits of the finest directory for so many keys: four doublings more than even buckets need."""
    return min(MAX_DEPTH, (n_keys // bucket_keys).bit_length() + 4)


def directory(keys: DataFrame, bucket_keys: int, max_depth: int) -> DataFrame:
    """Directory of the index over distinct 64-bit ``key`` values: ``cell`` (leading bits) to ``bucket``.

    Doubling the directory adds one bit of the key. A bucket with more than
    ``bucket_keys`` keys is split at each doubling until it fits or
    ``max_depth`` is reached; a bucket that fits keeps its depth and owns all
    cells below it. Buckets are numbered in key order, so each owns one range.
    """
    cells = keys.groupBy(prefix(F.col("key"), F.lit(max_depth)).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    levels = (cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth))))
              .withColumn("node", F.call_function("shiftright", "cell", (max_depth - F.col("depth")).cast("int"))))
    nodes = levels.groupBy("depth", "node").agg(F.sum("n").alias("n"))
    fitting = nodes.where((F.col("n") <= bucket_keys) | (F.col("depth") == max_depth))
    owner = (levels.select("cell", "depth", "node").join(fitting.select("depth", "node"), ["depth", "node"])
             .groupBy("cell").agg(F.min(F.struct("depth", "node")).alias("own")))
    first_cell = F.call_function("shiftleft", "own.node", (max_depth - F.col("own.depth")).cast("int"))
    return owner.select("cell", first_cell.alias("bucket"))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, key_bits: int = 64,
                bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Index of the distinct texts: bucket, key, chain, keep_id, group_size, text_sha256.

    Rows are first combined by key and whole text, so Spark compares the bytes
    of texts that share a key, and a large group of copies shrinks to one row
    per task before the shuffle. The entries are then dealt to the tasks that
    own their buckets. Different texts with one key form a chain, numbered by
    their smallest id. ``key_bits`` shortens the key, to try out collisions.
    """
    text = normalised(F.col(text_col))
    groups = (docs.select(F.col(id_col).alias("id"), text.alias("body"))
              .withColumn("key", text_key(F.col("body"), key_bits))
              .groupBy("key", "body").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("key", "keep_id", "group_size", F.sha2("body", 256).alias("text_sha256")))
    entries = stored(groups, "exact-entries")
    max_depth = deepest(entries.count(), bucket_keys)
    cells = directory(entries.select("key").distinct(), bucket_keys, max_depth)
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("keep_id", "text_sha256"))
    owned = (entries.withColumn("cell", prefix(F.col("key"), F.lit(max_depth)))
             .join(F.broadcast(cells), "cell").drop("cell")
             .repartitionByRange(shuffle_partitions(docs), "bucket", "key")
             .withColumn("chain", chain))
    return stored(owned, "exact-index")


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, key_bits: int = 64,
                    bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they match after each run of ASCII white space became
    one space; a null text equals an empty one. Of equal texts the row with the
    smallest id is kept. Of repeated rows with one id and one text, one is
    kept. Rows with a null id are kept only when no equal text has an id. An
    empty table gives an empty result; other columns are ignored.
    """
    index = build_index(docs, id_col, text_col, key_bits=key_bits, bucket_keys=bucket_keys)
    rows = (docs.select(F.col(id_col).alias("_id"), normalised(F.col(text_col)).alias("body"))
            .select("_id", text_key(F.col("body"), key_bits).alias("key"), F.sha2("body", 256).alias("text_sha256")))
    found = rows.join(index.select("key", "text_sha256", "keep_id", "group_size"), ["key", "text_sha256"])
    # Only rows with the id that stays can be kept; numbering them settles repeated rows.
    stays = F.col("_id").eqNullSafe(F.col("keep_id"))
    nth = F.row_number().over(Window.partitionBy("_id", "text_sha256").orderBy("keep_id"))
    return (found.withColumn("kept", stays & (nth == 1))
            .select(F.col("_id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, as :func:`find_duplicates` decides."""
    found = stored(find_duplicates(docs, id_col, text_col), "exact-found")
    ids = found.groupBy(id_col).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    repeated = ids.where((F.col("n") > 1) | F.col(id_col).isNull())
    once = without_ids(docs, id_col, ids.where(~F.col("kept") | (F.col("n") > 1)).select(id_col))
    if repeated.isEmpty():
        return once
    once = once.where(F.col(id_col).isNotNull())
    # Ids that occur more than once: choose by id and text, then keep one of identical choices. The document's own
    # columns stay in one struct, so no name of theirs can clash.
    key = ["_id", "_sha"]
    keepers = found.where("kept").select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_sha"))
    keepers = keepers.join(repeated.select(F.col(id_col).alias("_rid")), F.col("_id").eqNullSafe(F.col("_rid")), "left_semi")
    again = docs.select(F.struct(*map(docs.__getitem__, docs.columns)).alias("_doc"), docs[id_col].alias("_id"),
                        F.sha2(normalised(docs[text_col]), 256).alias("_sha"))
    keepers = keepers.toDF("_kept_id", "_kept_sha")
    again = (again.join(keepers, F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_sha") == F.col("_kept_sha")), "left_semi")
             .dropDuplicates(key).select(*[F.col("_doc").getField(name).alias(name) for name in docs.columns]))
    return once.unionByName(again)
