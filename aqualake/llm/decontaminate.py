"""Benchmark decontamination: size-partitioned MinHash containment search of test items in whole documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.llm.texts import text_function

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Benchmark text searched in one pass over the documents; a larger benchmark is searched in several passes.
BLOCK_BYTES = 32 << 20

# Items of fewer words are phrases of everyday text, so only a document that says nothing else counts.
SHORTEST_PASSAGE = 3

# Scripts written without spaces, in which every character counts as a word: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

_words = re.compile(rf"[^\W{UNSPACED}]+|(?=\w)[{UNSPACED}]").findall
_FACTOR = 0x9E3779B97F4A7C15


def shingle_hashes(words: list[str], size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words. Hashes agree within one Python process only."""
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for at in range(size):
        total = total * np.uint64(_FACTOR) + each[at:at + count]
    return total ^ total >> np.uint64(29)


def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[at:] for at in range(size))))


class ItemIndex:
    """Sketches of test items, in partitions by number of shingles.

    An item's sketch holds the smallest hashes of its shingles. A document
    that contains at least the share ``containment`` of an item lacks at most
    the rest, so a sketch one longer than that rest always has a hash in
    common with it. The sketch length is the one its size partition needs.
    Items too short for a shingle are kept whole, by their number of words.
    """

    def __init__(self, items: list[tuple[int, str]], size: int, containment: float):
        self.size, self.containment = size, containment
        self.items: list[tuple[int, set]] = []
        self.short: dict[int, dict[tuple[str, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
        sketches: dict[int, list[tuple[np.ndarray, int]]] = defaultdict(list)
        for item_id, text in items:
            words = _words(text.lower())
            hashes = np.unique(shingle_hashes(words, size))
            if len(hashes):
                sketches[len(hashes).bit_length()].append((hashes, len(self.items)))
                self.items.append((item_id, shingles(words, size)))
            elif words:
                self.short[len(words)][tuple(words)].append(item_id)
        hashed, owners = [], []
        for partition, members in sketches.items():
            length = int((1 - containment) * ((1 << partition) - 1) + 1e-9) + 1
            for hashes, item in members:
                hashed.append(hashes[:length])
                owners.append(np.full(len(hashed[-1]), item))
        self.hashes = np.concatenate(hashed) if hashed else np.zeros(0, np.uint64)
        self.owners = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.owners = self.hashes[order], self.owners[order]

    def find(self, text: str) -> list[dict]:
        """Items of which ``text`` holds enough shingles, with the exact share."""
        words = _words(text.lower())
        return self.short_items(words) + self.long_items(words)

    def short_items(self, words: list[str]) -> list[dict]:
        """Items without a shingle whose words all stand in a row."""
        found = []
        for length, items in self.short.items():
            if length >= SHORTEST_PASSAGE or length == len(words):
                for met in shingles(words, length) & items.keys():
                    found += [{"item_id": item_id, "containment": 1.0} for item_id in items[met]]
        return found

    def long_items(self, words: list[str]) -> list[dict]:
        hashes = shingle_hashes(words, self.size)
        if not len(hashes) or not len(self.hashes):
            return []
        first = np.searchsorted(self.hashes, hashes)
        met = hashes[self.hashes[np.minimum(first, len(self.hashes) - 1)] == hashes]
        if not len(met):
            return []
        candidates = np.unique(self.owners[np.isin(self.hashes, met)])
        present = shingles(words, self.size)
        found = []
        for item_id, wanted in map(self.items.__getitem__, candidates.tolist()):
            share = len(wanted & present) / len(wanted)
            if share >= self.containment:
                found.append({"item_id": item_id, "containment": share})
        return found


class Benchmark:
    """What the tasks are sent: a block of test items. A Python worker builds their index once and keeps it."""

    def __init__(self, items: list[tuple[int, str]], size: int, containment: float):
        self.items, self.size, self.containment = items, size, containment

    @cached_property
    def index(self) -> ItemIndex:
        return ItemIndex(self.items, self.size, self.containment)


def searchers(spark: SparkSession, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", *,
              shingle: int = SHINGLE_WORDS, containment: float = MIN_CONTAINMENT) -> list[Callable[..., Column]]:
    """Column functions from a text to the benchmark items it contains, one per block of the benchmark.

    A block has at most about ``BLOCK_BYTES`` of text, so what is sent to the
    tasks is bounded; every item is in one block.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    part = F.pmod(F.xxhash64("text"), F.lit(blocks))
    return [_searcher(spark, [tuple(row) for row in items.where(part == block).distinct().collect()],
                      shingle, containment) for block in range(blocks)]


def _searcher(spark: SparkSession, items: list[tuple[int, str]], shingle: int,
              containment: float) -> Callable[..., Column]:
    shared = spark.sparkContext.broadcast(Benchmark(items, shingle, containment))
    found = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))

    def setup():
        find = shared.value.index.find
        return lambda texts: pa.array(map(find, texts), found)

    return text_function("array<struct<item_id: long, containment: double>>", setup)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 **options) -> DataFrame:
    """One row per document and benchmark item it contains: id, item_id, containment.

    Containment is the share of the item's distinct shingles of five words
    that occur in the document; 0.8 or more counts. Words are runs of letters,
    digits and underscores in lower case; in scripts without spaces every
    character is one. An item of three or four words is found where they stand
    in a row, a shorter one only in a document that holds nothing else. Texts
    without words match nothing. Repeated rows match once each.
    """
    hits = [docs.select(F.col(id_col), F.explode(search(F.col(text_col))).alias("hit"))
            for search in searchers(docs.sparkSession, benchmark, **options)]
    union = hits[0]
    for more in hits[1:]:
        union = union.unionByName(more)
    return union.select(id_col, "hit.item_id", "hit.containment")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item."""
    for search in searchers(docs.sparkSession, benchmark, **options):
        docs = docs.where(F.size(search(F.col(text_col))) == 0)
    return docs
