"""Token counts through a digest cache: only texts that no earlier run has counted are encoded."""

from __future__ import annotations

import hashlib
import re
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aqualake.llm.texts import stored, text_function
from aqualake.session import run_dir

# Distinct words a worker remembers; past it the memory starts afresh. It changes the speed only.
WORDS_REMEMBERED = 700_000

# Characters that Python takes for white space and the tokenizers do not.
_separators = re.compile("[\x1c-\x1f]").search


class WordCounter:
    """Counts tokens with a tokenizer that drops white space, so words can be encoded once and summed.

    Each distinct word of a text, with the punctuation attached to it, goes
    through the library as it stands; special strings are treated as the
    tokenizer's file says.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(each) for each in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > WORDS_REMEMBERED:
            self.known = {}
        words = [[text] if _separators(text) else text.split() for text in texts]
        new = list({word for each in words for word in each} - self.known.keys())
        self.known.update(zip(new, self.lengths(new)))
        return [sum(map(self.known.__getitem__, each)) for each in words]


class Definition:
    """What the tasks are sent. A Python worker builds its counter once and keeps it, with the words it knows."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def counter(self) -> WordCounter:
        return WordCounter(self.text)


def drops_space(definition: str) -> bool:
    """True when the tokenizer splits at white space and drops it: counts then add up over words."""
    tokenizer = Tokenizer.from_str(definition)
    probes = ("a", "b.", "7", "é")
    apart = sum(len(tokenizer.encode(p, add_special_tokens=False)) for p in probes)
    return all(len(tokenizer.encode(space.join(probes) + space, add_special_tokens=False)) == apart
               for space in (" ", "  ", "\n", "\t \n"))


def counter(spark: SparkSession, definition: str):
    """Column function: text to its number of tokens under a tokenizer definition (the JSON of its file)."""
    shared = spark.sparkContext.broadcast(Definition(definition))
    by_word = drops_space(definition)

    def setup():
        words = shared.value.counter
        count = words.count if by_word else words.lengths
        return lambda texts: pa.array(count(texts), pa.int64())

    return text_function("long", setup)


def read_definition(spark: SparkSession, path: str) -> str:
    """The JSON of a tokenizer file on any storage Spark reads."""
    return spark.read.text(path, wholetext=True).first()[0]


def normalised(text: Column, by_word: bool) -> Column:
    """The text as far as the count depends on it: with white space dropped by the tokenizer, runs count as one."""
    text = F.coalesce(text, F.lit(""))
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ") if by_word else text


def count_tokens(docs: DataFrame, definition: str, cache: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes (UTF-8) and n_tokens of the whole text.

    ``cache`` is a folder with the columns version, digest and n_tokens. Counts
    found there by the digests of the tokenizer and of the normalised text are
    reused; each text that is missing is encoded once, however often it occurs,
    and appended. Without ``cache`` the run starts an empty one of its own. A
    null text counts as empty and has no tokens. Counts that two runs append at
    once are equal, so repeated cache rows do no harm.
    """
    spark = docs.sparkSession
    cache = cache or run_dir(spark, "token-counts")
    version = hashlib.sha256(definition.encode()).hexdigest()
    by_word = drops_space(definition)
    body = normalised(F.col(text_col), by_word)
    texts = docs.select(body.alias("body")).select(F.unhex(F.sha2("body", 256)).alias("digest"), "body")

    schema = "version string, digest binary, n_tokens long"
    spark.createDataFrame([], schema).write.mode("append").parquet(cache)
    known = spark.read.schema(schema).parquet(cache).where(F.col("version") == version)
    misses = texts.distinct()
    if not known.isEmpty():
        misses = misses.join(known.select("digest"), "digest", "left_anti")
    (misses.select(F.lit(version).alias("version"), "digest", counter(spark, definition)("body").alias("n_tokens"))
     .write.mode("append").parquet(cache))

    counts = stored(spark.read.schema(schema).parquet(cache).where(F.col("version") == version)
                    .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "token-counts-found")
    rows = docs.select(F.col(id_col).alias("_id"), F.octet_length(F.coalesce(text_col, F.lit(""))).cast("long")
                       .alias("n_bytes"), F.unhex(F.sha2(body, 256)).alias("digest"))
    return rows.join(counts, "digest").select(F.col("_id").alias(id_col), "n_bytes", "n_tokens")
