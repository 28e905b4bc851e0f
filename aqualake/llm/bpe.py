"""Byte-level BPE by merge replay: every merge is applied in rank order to all distinct words at once."""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence
from functools import cached_property
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from aqualake.llm.texts import text_function

# The split pattern that belongs to the public byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Letters and numbers that Unicode added after version 16. Encoders built on that version take them for signs.
NEWER_LETTERS = (
    r"\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    r"\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    r"\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f"
    r"\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6"
    r"\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2"
    r"\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    r"\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    r"\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    r"\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    r"\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)

# Encoded words a worker remembers; past it the memory starts afresh. It changes the speed only.
WORDS_REMEMBERED = 500_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes to rank from a rank file (base64 token and rank per line) on any storage Spark reads."""
    lines = (row.value.split() for row in spark.read.text(path).toLocalIterator())
    return {base64.b64decode(line[0]): int(line[1]) for line in lines if line}

NO_MERGES: dict[int, int] = {}


class MergeReplay:
    """Encodes sets of words with one inverted index from mergeable pairs to their positions.

    The index holds, for the token each pair merges into, the places where that
    pair stands in any of the words. Merges run in rank order; each one touches
    only its own places and the two neighbours of each. The result equals
    merging every word on its own, lowest rank first and leftmost on ties.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        # For each left token, the right tokens it merges with and what they become.
        self.merges: list[dict[int, int]] = [NO_MERGES] * (max(ranks.values()) + 1)
        self.bytes_merge = np.full((256, 256), -1)
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    if self.merges[left] is NO_MERGES:
                        self.merges[left] = {}
                    self.merges[left][right] = rank
            if len(token) == 2:
                self.bytes_merge[token[0], token[1]] = rank

    def index(self, letters: np.ndarray, inside: np.ndarray) -> dict[int, list[int]]:
        """Positions of the byte pairs that merge, by the token they merge into."""
        merged = np.where(inside[:-1] & inside[1:], self.bytes_merge[letters[:-1], letters[1:]], -1)
        order = np.argsort(merged, kind="stable")[np.count_nonzero(merged < 0):]
        found, starts = np.unique(merged[order], return_index=True)
        order, ends = order.tolist(), [*starts[1:].tolist(), len(order)]
        return {rank: order[a:b] for rank, a, b in zip(found.tolist(), starts.tolist(), ends)}

    def encode(self, words: Sequence[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers."""
        # Every word is followed by one place that holds no token.
        letters = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64)
        inside = np.ones(len(letters), bool)
        inside[ends - 1] = False
        token = np.where(inside, self.single[letters], -1).tolist()
        places = self.index(letters, inside)
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        merges, due = self.merges, sorted(places)

        while due:
            rank = heappop(due)
            spots = places.pop(rank)
            spots.sort()
            for done, at in enumerate(spots, 1):
                right = after[at]
                if token[at] < 0 or token[right] < 0 or merges[token[at]].get(token[right]) != rank:
                    continue
                token[at] = rank
                token[right] = -1
                last = after[at] = after[right]
                before[last] = at
                if token[last] >= 0 and (merged := merges[rank].get(token[last])) is not None:
                    if merged in places:
                        places[merged].append(at)
                    else:
                        places[merged] = [at]
                        heappush(due, merged)
                first = before[at]
                if first >= 0 and token[first] >= 0 and (merged := merges[token[first]].get(rank)) is not None:
                    if merged in places:
                        places[merged].append(first)
                    else:
                        places[merged] = [first]
                        heappush(due, merged)
                if due and due[0] < rank and done < len(spots):
                    # A merge of lower rank became possible; it goes before the rest of this one.
                    places[rank] = spots[done:] + places.get(rank, [])
                    heappush(due, rank)
                    break

        ids = np.array(token, np.int64)
        left = np.concatenate(([0], np.cumsum(ids >= 0)))[np.concatenate(([0], ends))] * 4
        data = ids[ids >= 0].astype("<u4").tobytes()
        return [data[a:b] for a, b in zip(left.tolist(), left[1:].tolist())]


class Encoder:
    """Encodes texts: splits them by the pattern and replays the merges over the words not seen before."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.usual = regex.compile(pattern).findall
        self.newer = regex.compile(f"[{NEWER_LETTERS}]").search
        classes = {r"[^\s\p{L}\p{N}]": rf"(?:[^\s\p{{L}}\p{{N}}]|[{NEWER_LETTERS}])",
                   r"\p{L}": rf"(?:(?![{NEWER_LETTERS}])\p{{L}})", r"\p{N}": rf"(?:(?![{NEWER_LETTERS}])\p{{N}})"}
        self.careful = regex.compile(regex.sub(r"\[\^\\s\\p\{L\}\\p\{N\}\]|\\p\{[LN]\}", lambda m: classes[m[0]], pattern)).findall
        self.replay = MergeReplay(ranks)
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The matches of the pattern, with letters and numbers as Unicode 16 has them."""
        return self.usual(text) if text.isascii() or not self.newer(text) else self.careful(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [self.split(text) for text in texts]
        if len(self.known) > WORDS_REMEMBERED:
            self.known = {}
        new = sorted({word for words in pieces for word in words} - self.known.keys())
        self.known.update(zip(new, self.replay.encode([word.encode() for word in new])))
        return [b"".join(map(self.known.__getitem__, words)) for words in pieces]


class Decoder:
    """Turns token ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.token = {rank: token for token, rank in ranks.items()}

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Vocabulary:
    """What the tasks are sent. A Python worker builds its coders once and keeps them, with the words they know."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.pattern = ranks, pattern

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.ranks, self.pattern)

    @cached_property
    def decoder(self) -> Decoder:
        return Decoder(self.ranks)


def encoder(spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[..., Column]:
    """Column function: text to ``token_ids``, little-endian unsigned 32-bit integers in one binary value.

    Whole texts are encoded, whatever their length; empty and null texts give
    no ids. Special tokens are not recognised. Equal texts give equal ids.
    """
    shared = spark.sparkContext.broadcast(Vocabulary(ranks, pattern))

    def setup():
        encode = shared.value.encoder.encode
        return lambda texts: pa.array(encode(texts), pa.binary())

    return text_function("binary", setup)


def round_trip(spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[..., Column]:
    """Column function: text to its ``token_ids`` and the bytes ``decoded`` from them, in one pass."""
    shared = spark.sparkContext.broadcast(Vocabulary(ranks, pattern))

    def setup():
        encode, decode = shared.value.encoder.encode, shared.value.decoder.decode

        def values(texts: list[str]) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(map(decode, ids), pa.binary())], ["token_ids", "decoded"])

        return values

    return text_function("token_ids binary, decoded binary", setup)
