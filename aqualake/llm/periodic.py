"""Periodic runs of words, such as a passage repeated back to back, found by block convolution."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.llm.texts import text_function

# A run has at least so many words and so many periods.
MIN_WORDS = 24
MIN_PERIODS = 3

# Words of a block at the finest scale. A run of MIN_WORDS holds such a block and its next occurrence.
BLOCK = 8

# A prime with roots of unity for transforms of up to 2^23 numbers, and a generator of its units.
PRIME = 998_244_353
GENERATOR = 3

# Numbers transformed at once.
NUMBERS_AT_ONCE = 1 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@cache
def roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, PRIME - 2, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, in bit-reversed order."""
    prime, half = np.uint64(PRIME), rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % prime, (low + prime - high) * roots(2 * half, False) % prime], 2)
        half //= 2
    return rows.reshape(len(rows), -1)


def restore(rows: np.ndarray) -> np.ndarray:
    """Inverse of :func:`transform`."""
    prime, size, half = np.uint64(PRIME), rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * roots(2 * half, True) % prime
        rows = np.stack([(low + high) % prime, (low + prime - high) % prime], 2)
        half *= 2
    return rows.reshape(len(rows), -1) * np.uint64(pow(size, PRIME - 2, PRIME)) % prime


def occurrences(words: np.ndarray, starts: np.ndarray, block: int, nearest: int, farthest: int) -> tuple:
    """Arrays (start, distance): where the block at ``start`` comes again at a distance in the given range.

    The sum of squared differences between a block and each place of the words
    after it is the sum of both squares less twice their convolution. It is 0
    exactly where all words match; taken modulo the prime it may also be 0
    elsewhere, which extending the match brings to light.
    """
    prime = np.uint64(PRIME)
    span = farthest - nearest + block
    places = np.minimum(starts[:, None] + np.arange(nearest, nearest + span), len(words) - 1)
    own, following = np.zeros((2, len(starts), 1 << (span - 1).bit_length()), np.uint64)
    own[:, :block] = words[starts[:, None] + np.arange(block)[::-1]]
    following[:, :span] = words[places]
    products = restore(transform(own) * transform(following) % prime)[:, block - 1:span]
    squares = np.cumsum(following[:, :span] ** 2 % prime, 1)
    squares = squares[:, block - 1:] - np.pad(squares, ((0, 0), (1, 0)))[:, :span - block + 1]
    own_squares = (own ** 2 % prime).sum(1, keepdims=True, dtype=np.uint64)
    row, distance = np.nonzero((squares + own_squares) % prime == 2 * products % prime)
    start, distance = starts[row], distance + nearest
    inside = start + distance + block <= len(words)
    return start[inside], distance[inside]


class Matches:
    """How far two places of a text match, by prefix sums of word hashes; equal stretches have equal sums."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(words), _FACTOR)]), dtype=np.uint64)
        hashed = (words + np.uint64(1)) * _FACTOR
        hashed ^= hashed >> np.uint64(31)
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hashed * self.powers[:-1], dtype=np.uint64)])

    def equal(self, start: np.ndarray, distance: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words at ``start`` seem to come again at a distance."""
        other = start + distance
        return ((self.sums[start + length] - self.sums[start]) * self.powers[distance]
                == self.sums[other + length] - self.sums[other])

    def extended(self, start: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of the longest stretch around ``start`` whose words come again at a distance."""
        first, end = start.copy(), start.copy()
        step = 1 << max(len(self.words).bit_length() - 1, 0)
        while step:
            fits = np.flatnonzero(end + distance + step <= len(self.words))
            end[fits] += step * self.equal(end[fits], distance[fits], np.full(len(fits), step))
            fits = np.flatnonzero(first >= step)
            first[fits] -= step * self.equal(first[fits] - step, distance[fits], np.full(len(fits), step))
            step //= 2
        return first, end


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """All runs of ``words`` (whole numbers below the prime) as rows start, length, period.

    A run is a stretch in which words one period apart are equal, with at least
    ``MIN_WORDS`` words and ``MIN_PERIODS`` of its smallest periods, as long as
    it can be. At each scale, blocks of 2^k words look for their next
    occurrence 2^k to 2^(k+1) words on; any run with a period in this range
    holds a block of the grid and its next occurrence. At the finest scale
    the distances begin at 1.
    """
    words = words.astype(np.uint64)
    runs = np.zeros((0, 3), np.int64)
    if len(words) < MIN_WORDS:
        return runs
    matches, block = Matches(words), BLOCK
    # Blocks whose first words never come again have no occurrence at any distance.
    opening = matches.sums[BLOCK:] - matches.sums[:-BLOCK]
    opening *= matches.powers[len(words) - np.arange(len(opening))]
    _, which, times = np.unique(opening, return_inverse=True, return_counts=True)
    again = times[which] > 1
    while MIN_PERIODS * block <= len(words) or block == BLOCK:
        nearest, farthest = 1 if block == BLOCK else block, 2 * block - 1
        grid = np.arange(0, len(words) - block, block)
        grid = grid[again[grid] & ~within(runs, grid, block + farthest)]
        many = max(NUMBERS_AT_ONCE // (2 * (farthest + 1)), 1)
        found = [runs]
        for at in range(0, len(grid), many):
            start, period = occurrences(words, grid[at:at + many], block, nearest, farthest)
            new = longest(*matches.extended(start, period), period)
            if not all(np.array_equal(words[a:a + size - p], words[a + p:a + size]) for a, size, p in new.tolist()):
                # Different stretches had equal sums, so compare the words themselves.
                new = longest(*compared(words, np.unique(period)))
            found.append(new)
        runs = smallest_periods(np.concatenate(found))
        block *= 2
    return runs


def within(runs: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` words from each start lie in a run of a finer scale; there they only repeat its period."""
    ends = np.maximum.accumulate(np.concatenate([[0], runs[:, 0] + runs[:, 1]]))
    return starts + length <= ends[np.searchsorted(runs[:, 0], starts, "right")]


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Distinct runs by start, then period; of all periods of one stretch the smallest counts."""
    runs = np.unique(runs, axis=0)
    runs = runs[np.unique(runs[:, :2], axis=0, return_index=True)[1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def longest(first: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The runs among stretches whose words come again one period on."""
    length = end + period - first
    long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    return smallest_periods(np.stack([first, length, period], 1)[long])


def compared(words: np.ndarray, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and period of every stretch whose words come again one of the periods on."""
    found = []
    for period in periods.tolist():
        equal = np.pad(words[:-period] == words[period:], 1).astype(np.int8)
        first, end = np.flatnonzero(np.diff(equal) == 1), np.flatnonzero(np.diff(equal) == -1)
        found.append((first, end, np.full(len(first), period)))
    return tuple(np.concatenate(part) for part in zip(*found))


def numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Words of all texts as numbers, with a number of its own after each text, and where each text begins."""
    known: dict[bytes, int] = {}
    numbers = [np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
               for words in texts]
    ends = [np.array([len(known) + at]) for at in range(len(texts))]
    sizes = [len(words) + 1 for words in texts]
    return (np.concatenate([part for pair in zip(numbers, ends) for part in pair]),
            np.concatenate([[0], np.cumsum(sizes)]))


def repeats(words: list[bytes]) -> bool:
    """Whether some ``BLOCK`` words in a row come again; texts without any have no run."""
    if len(words) < MIN_WORDS:
        return False
    each = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    total = np.zeros(len(words) - BLOCK + 1, np.uint64)
    for at in range(BLOCK):
        total = total * _FACTOR + each[at:at + len(total)]
    total.sort()
    return bool((total[1:] == total[:-1]).any())


def text_runs(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    """The runs of every text. Texts are searched together, as one row of words that no run can cross."""
    chosen = [at for at, words in enumerate(texts) if repeats(words)]
    none = np.zeros((0, 3), np.int64)
    if not chosen:
        return (none for _ in texts)
    words, begins = numbered([texts[at] for at in chosen])
    runs = periodic_runs(words)
    cuts = np.searchsorted(runs[:, 0], begins)
    own = {at: runs[a:b] - [begin, 0, 0] for at, begin, a, b in zip(chosen, begins, cuts, cuts[1:])}
    return (own.get(at, none) for at in range(len(texts)))


def collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by single spaces, with only the first period of every run."""
    if len(runs):
        start, length, period = runs.T
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        words = [words[at] for at in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words).decode()


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``runs`` (start, length and period in words) and the ``collapsed`` text.

    Words are runs of characters other than ASCII white space, numbered from 0.
    Runs are in order of start, then period; see :func:`periodic_runs`. The
    collapsed text keeps the first period of each run, and single spaces
    between words. Whole texts are searched, whatever their length; null,
    empty and short texts have no run. Repeated rows are searched each.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def setup():
        def values(texts: list[str]) -> pa.Array:
            split = [text.encode().split() for text in texts]
            found = list(text_runs(split))
            columns = [pa.array(part) for part in np.concatenate([np.zeros((0, 3), np.int64), *found]).T]
            offsets = np.cumsum([0, *map(len, found)])
            runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(run)))
            return pa.StructArray.from_arrays([runs, pa.array(map(collapsed, split, found), pa.string())], ["runs", "collapsed"])

        return values

    find = text_function("runs array<struct<start: long, length: long, period: long>>, collapsed string", setup)
    return docs.select(F.col(id_col), find(F.col(text_col)).alias("found")).select(id_col, "found.runs", "found.collapsed")
