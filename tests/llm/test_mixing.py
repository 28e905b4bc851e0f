"""Mixing sources: word counts, targets by hand, and copies near the targets."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aqualake.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def documents(sizes: dict[str | None, list[int]]) -> list[tuple]:
    rows = [(source, size) for source, each in sizes.items() for size in each]
    return [(at, " \n".join(["word"] * size), source, "another size") for at, (source, size) in enumerate(rows)]


def targets(sizes: dict[str | None, int], weights=(5, 2, 1), most=3) -> dict[str | None, float]:
    """Shares the excess again and again, as a person would."""
    names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
    weight = {name: weights[at % len(weights)] for at, name in enumerate(names)}
    found, rest = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while rest > 1e-9:
        growing = [name for name in names if found[name] < most * sizes[name]]
        whole = sum(weight[name] for name in growing)
        for name in growing:
            found[name] += rest * weight[name] / whole
        rest = 0.0
        for name in names:
            rest += max(found[name] - most * sizes[name], 0)
            found[name] = min(found[name], float(most * sizes[name]))
    return found


@pytest.mark.parametrize("text", [None, "", "  ", "one", " one\ttwo\x0bthree\n", "a b c", "wow www", "\x1fx y"])
def test_word_count(spark, text):
    df = spark.createDataFrame([(text,)], "text string").select(mixing.word_count(F.col("text")))
    assert df.first()[0] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


CASES = {
    "one large source": {"a": [1] * 50 + [7] * 20, "b": [40 + at % 9 for at in range(300)], "c": [3, 5, 80] * 30},
    "null source last": {None: list(range(1, 60)), "Z": list(range(5, 90)), "a": [10] * 40, "é": [12] * 70},
    "sources stop one after another": {"a": [2, 3], "b": [10] * 4, "c": [500] * 30, "d": [4] * 5, "e": [100] * 9},
    "source without words": {"a": [0, 0, 0], "b": [9] * 30, "c": [11] * 30},
}


@pytest.mark.parametrize("name", CASES)
def test_takes_near_the_target(spark, name):
    sizes = CASES[name]
    rows = documents(sizes)
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(row.doc_id for row in found) == [row[0] for row in rows]
    wanted, taken = targets({source: sum(each) for source, each in sizes.items()}), defaultdict(int)
    for row in found:
        assert row.size == len((rows[row.doc_id][1]).split()) and row.source == rows[row.doc_id][2]
        assert row.source_size == sum(sizes[row.source]) and row.target == pytest.approx(wanted[row.source])
        assert row.taken == row.size * row.copies and 0 <= row.copies <= 3
        taken[row.source] += row.taken
    for source, each in sizes.items():
        assert abs(taken[source] - wanted[source]) <= max(each) / 2 + 1e-5 * wanted[source]


def test_rates_have_the_least_relative_entropy(spark):
    """Logarithms of the rates are proportional to size, which only the balanced rates have."""
    rows = documents({"a": [10] * 4000 + [20] * 4000 + [30] * 4000, "b": [1] * 90_000})
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), weights=(1, 2)).where("source = 'a'")
    rate = {row["size"]: row["mean"] for row in found.groupBy("size").agg({"copies": "avg"})
            .withColumnRenamed("avg(copies)", "mean").collect()}
    assert rate[10] < 1
    assert rate[20] == pytest.approx(rate[10] ** 2, rel=0.01) and rate[30] == pytest.approx(rate[10] ** 3, rel=0.01)


def test_reruns_agree_over_other_partitions_and_blocks(spark, monkeypatch):
    docs = spark.createDataFrame(documents({"a": [5] * 300 + list(range(1, 90)), "b": [8] * 900, None: [20] * 40}), SCHEMA)
    first = sorted(mixing.mix_sources(docs.repartition(3)).collect())
    assert first == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    monkeypatch.setattr(mixing, "BLOCK_DOCS", 100)
    split = mixing.mix_sources(docs).groupBy("source").sum("taken").collect()
    whole = defaultdict(int)
    for row in first:
        whole[row.source] += row.taken
    assert all(abs(total - whole[source]) <= 90 for source, total in split)


def test_odd_rows(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    silent = mixing.mix_sources(spark.createDataFrame([(1, None, None, None), (2, " ", "a", None)], SCHEMA)).collect()
    assert {(row.doc_id, row.size, row.target, row.taken) for row in silent} == {(1, 0, 0.0, 0), (2, 0, 0.0, 0)}
    rows = [(None, "a b", "s", None), (None, "a b", "s", None), (7, "a b", "s", None), (7, "a b", "s", None)]
    assert [row.taken for row in mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()] == [2] * 4
