"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from aqualake.llm import periodic, queries


def every_run(words: list) -> list[tuple[int, int, int]]:
    """Runs by the definition: for each period, the longest stretches it holds in, the smallest period first."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        first = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at + period - first
                if at > first and length >= max(24, 3 * period):
                    found.setdefault((first, length), period)
                first = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def kept(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in dropped)


def made_texts(seed: int) -> list[list[str]]:
    """Made-up texts with repeats of many lengths, some broken, nested or next to each other."""
    rng = random.Random(seed)
    texts = []
    for _ in range(40):
        words: list[str] = []
        for _ in range(rng.randint(0, 5)):
            letters = "abcdefghijklmnopqrstuvwxyz"[:rng.choice([1, 2, 3, 26])]
            part = [rng.choice(letters) * rng.randint(1, 2) for _ in range(rng.randint(1, rng.choice([2, 9, 40, 130])))]
            words += part * rng.randint(1, 7) + part[:rng.randint(0, len(part))]
            if words and rng.random() < 0.2:
                words[rng.randrange(len(words))] = "x"
        texts.append(words)
    return texts


@pytest.mark.parametrize("seed", range(6))
def test_finds_every_run(seed):
    texts = made_texts(seed)
    found = list(periodic.text_runs([[word.encode() for word in words] for words in texts]))
    assert [list(map(tuple, runs.tolist())) for runs in found] == [every_run(words) for words in texts]


def test_transform_and_back():
    rows = np.random.default_rng(1).integers(0, periodic.PRIME, (3, 64)).astype(np.uint64)
    assert (periodic.restore(periodic.transform(rows)) == rows).all()


def test_equal_sums_of_different_words(monkeypatch):
    """With sums that always agree, only the comparison of the words can be right."""
    words = np.array(([1, 2, 3] * 12 + list(range(50, 70))) * 2)
    monkeypatch.setattr(periodic.Matches, "equal", lambda self, start, distance, length: np.ones(len(start), bool))
    assert list(map(tuple, periodic.periodic_runs(words).tolist())) == every_run(words.tolist())


def test_long_text_of_one_word():
    runs = next(iter(periodic.text_runs([[b"na"] * 200_000])))
    assert runs.tolist() == [[0, 200_000, 1]]


def test_summary_of_documents(spark):
    texts = [" \n".join(words) for words in made_texts(9)] + ["", None, "short", " a\tb " * 30]
    rows = [(at, text, -1) for at, text in enumerate(texts)] + [(0, texts[0], -1)]
    found = queries.run_summary(spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(3)).collect()
    assert sorted(row.doc_id for row in found) == sorted(row[0] for row in rows)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = every_run(words)
        best = max(runs, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        assert row.n_runs == len(runs) and row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert (row.start, row.length, row.period) == (best or (None,) * 3)
        assert row.exponent_milli == (best and 1000 * best[1] // best[2])
        assert row.collapsed_sha256 == hashlib.sha256(kept(words, runs).encode()).hexdigest()
    assert queries.run_summary(spark.createDataFrame([], "doc_id long, text string")).collect() == []
