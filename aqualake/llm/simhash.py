"""Near-duplicate detection with SimHash fingerprints, linked by a self-join of their binary trie."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualake.llm.components import connected_components
from aqualake.llm.texts import stored, text_function, without_ids
from aqualake.operators.skew import fits_broadcast, lookup_join

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

# Distinct fingerprints below a subtree of the trie if they were spread evenly.
SUBTREE_SIZE = 1 << 14

# Fingerprints, visiting ones included, that one task compares. A subtree with more is split STEP_BITS further down.
GROUP_SIZE = 1 << 21
STEP_BITS = 6

# Node pairs followed at once while two subtrees are traversed.
PAIRS_AT_ONCE = 1 << 18

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: a bit is 1 when it is set in over half of the shingles' hashes.

    Words end at ASCII white space, A-Z count as lower case, repeated shingles
    count each time. A shorter text is one shingle; no words give 0.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    ends = np.cumsum([len(word) + 1 for word in words])
    body = b" ".join(words)
    size = min(shingle, len(words))
    starts = [0, *ends[:len(words) - size].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(body[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(shingle: int = SHINGLE_WORDS):
    """Column function: text to its fingerprint as a signed 64-bit number; a null text counts as empty."""

    def setup():
        return lambda texts: pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return text_function("long", setup)


def trie_pairs(prints: np.ndarray, visitors: np.ndarray, max_bits: int):
    """Yields arrays (i, j): ``prints[i]`` and ``(prints + visitors)[j]`` differ in at most ``max_bits`` bits.

    Both arrays are sorted and distinct, so a trie node is a range of one.
    Pairs of nodes go down together, a bit at a time; a pair ends as soon as
    its prefixes differ in too many bits. Each pair of prints comes once.
    """
    for other in (prints, visitors):
        if not len(prints) or not len(other):
            continue
        same = other is prints
        stack = [(0, np.array([[0, len(prints), 0, len(other), 0]], np.int64))]
        while stack:
            depth, nodes = stack.pop()
            if len(nodes) > PAIRS_AT_ONCE:
                half = len(nodes) // 2
                stack += [(depth, nodes[:half]), (depth, nodes[half:])]
                continue
            a0, a1, b0, b1, errors = nodes.T
            leaf = (a1 - a0 == 1) & (b1 - b0 == 1) if depth < 64 else np.ones(len(nodes), bool)
            i, j = a0[leaf], b0[leaf]
            near = np.bitwise_count(prints[i] ^ other[j]) <= max_bits
            near &= (i < j) if same else True
            if near.any():
                yield i[near], j[near] + (0 if same else len(prints))
            nodes = nodes[~leaf]
            if not len(nodes):
                continue
            a0, a1, b0, b1, errors = nodes.T
            shift = np.uint64(63 - depth)
            zeros_a = np.concatenate(([0], np.cumsum((prints >> shift & np.uint64(1)) == 0)))
            zeros_b = zeros_a if same else np.concatenate(([0], np.cumsum((other >> shift & np.uint64(1)) == 0)))
            am, bm = a0 + zeros_a[a1] - zeros_a[a0], b0 + zeros_b[b1] - zeros_b[b0]
            crossed = errors + 1
            down = [(a0, am, b0, bm, errors), (am, a1, bm, b1, errors), (a0, am, bm, b1, crossed)]
            mirrored = np.where(same & (a0 == b0) & (a1 == b1), max_bits + 1, crossed)
            down.append((am, a1, b0, bm, mirrored))
            pairs = np.concatenate([np.stack(child, 1) for child in down])
            pairs = pairs[(pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3]) & (pairs[:, 4] <= max_bits)]
            if len(pairs):
                stack.append((depth + 1, pairs))


def _spanning_links(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merges the classes of linked members in place; a label is the smallest member of a class."""
    while True:
        low = np.minimum(labels[i], labels[j])
        before = labels.copy()
        for ends in (i, j):
            np.minimum.at(labels, labels[ends], low)
            np.minimum.at(labels, ends, low)
        labels[:] = labels[labels]
        if (labels == before).all():
            return


def _subtree_links(max_bits: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(bits=rows["bits"].to_numpy(np.int64).view(np.uint64)).sort_values("bits")
        own, visiting = rows[rows["own"]], rows[~rows["own"]]
        nodes = np.concatenate([own["node"].to_numpy(np.int64), visiting["node"].to_numpy(np.int64)])
        labels = np.arange(len(nodes))
        for i, j in trie_pairs(own["bits"].to_numpy(), visiting["bits"].to_numpy(), max_bits):
            _spanning_links(labels, i, j)
        linked = np.flatnonzero(labels != np.arange(len(nodes)))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[labels[linked]]})

    return links


def go_down(visits: DataFrame, depth: int, step: int, max_bits: int) -> DataFrame:
    """Deals the rows of subtrees at ``depth`` to the subtrees ``step`` bits further down.

    A fingerprint belongs to the subtree of its own prefix and visits those
    whose prefix is near enough; ``errors`` counts the bits that differ so far.
    Of two subtrees with a common parent, only one visits the other.
    """
    flips = [sum(1 << bit for bit in chosen) for k in range(max_bits + 1) for chosen in combinations(range(step), k)]
    part = F.call_function("shiftrightunsigned", "bits", F.lit(64 - depth - step)).bitwiseAND((1 << step) - 1)
    target = F.col("part").bitwiseXOR(F.col("flip"))
    return (visits.withColumn("part", part)
            .withColumn("flip", F.explode(F.array(*[F.lit(flip).cast("long") for flip in flips])))
            .withColumn("errors", F.col("errors") + F.bit_count("flip"))
            .where((F.col("errors") <= max_bits) & (~F.col("own") | (target <= F.col("part"))))
            .select(F.call_function("shiftleft", "subtree", F.lit(step)).bitwiseOR(target).alias("subtree"), "bits", "node",
                    (F.col("own") & (F.col("flip") == 0)).alias("own"), "errors"))


def subtrees(prints: DataFrame, max_bits: int = MAX_BITS, *, subtree_size: int = SUBTREE_SIZE,
             group_size: int = GROUP_SIZE) -> list[DataFrame]:
    """The self-join of the trie as groups for single tasks: subtree, bits, node, own, errors; one table for each depth.

    Only subtrees with more than ``group_size`` rows are split again, as deep as
    needed. A full prefix has one fingerprint of its own and few that are near
    enough to visit it, so every group ends up small.
    """
    visits = prints.select(F.lit(0).cast("long").alias("subtree"), "bits", "node", F.lit(True).alias("own"),
                           F.lit(0).alias("errors"))
    depth, step, levels = 0, min((prints.count() // subtree_size).bit_length(), 16), []
    while True:
        if step:
            visits = go_down(visits, depth, step, max_bits)
            depth += step
        large = (visits.groupBy("subtree").agg(F.count(F.lit(1)).alias("n"), F.bool_or("own").alias("owner"))
                 .where(F.col("n") > group_size).select("subtree", "owner"))
        if depth == 64 or large.isEmpty():
            return [*levels, visits]
        large = stored(large, "simhash-large")
        split = {"row_id": ["bits"], "right_small": fits_broadcast(large)}
        levels.append(lookup_join(visits, large, ["subtree"], "left_anti", **split))
        # Where no fingerprint lives, there is nothing to visit.
        visits = stored(lookup_join(visits, large.where("owner"), ["subtree"], "left_semi", **split), "simhash-split")
        step = min(STEP_BITS, 64 - depth)


def trie_links(prints: DataFrame, max_bits: int = MAX_BITS, **sizes: int) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has distinct ``bits`` and a ``node`` id for each. Each subtree is
    joined with itself and with the fingerprints that visit it. Of the pairs
    found there, only as many links are returned as are needed to connect its
    members. ``sizes`` are those of :func:`subtrees`.
    """
    joined = [level.drop("errors").groupBy("subtree").applyInPandas(_subtree_links(max_bits), "a long, b long")
              for level in subtrees(prints, max_bits, **sizes)]
    return reduce(DataFrame.unionByName, joined)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest id that can be reached over links between
    fingerprints with at most ``max_bits`` differing bits, the row's own
    included. Texts without words have fingerprint zero and are linked like any
    other. Equal fingerprints meet in one row before the join, so copies make
    no pairs. An id must be an integer; rows with a null id join the component
    of their fingerprint but name none. An empty table gives an empty result.
    """
    rows = stored(docs.select(F.col(id_col).cast("long").alias("node"), fingerprints(shingle)(text_col).alias("bits")),
                  "simhash-prints")
    prints = stored(rows.groupBy("bits").agg(F.min("node").alias("node")), "simhash-distinct")
    links = trie_links(prints.where("node is not null"), max_bits)
    component = connected_components(links).withColumnRenamed("node", "member")
    members = stored(prints.join(component, prints.node == component.member, "left")
                     .select("bits", F.coalesce("component", prints.node).alias("component_id")), "simhash-members")
    hexed = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return rows.join(members, "bits").select(F.col("node").alias(id_col), hexed.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                         shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Rows with a null id stay. Ids are expected to be distinct, as after exact deduplication.
    """
    found = near_duplicates(docs, id_col, text_col, shingle=shingle, max_bits=max_bits)
    return without_ids(docs, id_col, found.where(F.col(id_col) != F.col("component_id")).select(id_col))
