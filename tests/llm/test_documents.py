"""Document operators against brute force, library encoders and exact round trips. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from aqualake.llm import bpe, components, decontaminate, exact, simhash, toxicity

WORDS = [a + b for a in ("ta", "ri", "mo", "ke", "su", "lo", "ven", "pi") for b in ("n", "rto", "la", "xi", "", "dde")]
SCHEMA = "doc_id long, text string, lang string, body string, key string, node string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, rows):
    """Documents with extra columns whose names clash with names used inside the operators."""
    return spark.createDataFrame([(i, t, None, "b", "k", "n") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    base = sentence(rng, 60)
    rows = [(1, base), (2, base.replace(" ", "\t \n")), (3, base + " "), (4, None), (5, ""), (6, " "), (7, "\x0b\x0c"),
            (8, "é ü 漢字"), (9, base), (9, base), (10, sentence(rng, 40_000)), (None, base), (None, "only here"),
            (11, "a b"), (12, "a b"), (13, "two words"), (14, "Two  WORDS")]
    return rows + [(i, sentence(rng, rng.randint(1, 80))) for i in range(20, 60)]


def squeeze(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates_match_brute_force(spark, odd_rows):
    for options in ({}, {"key_bits": 3, "bucket_keys": 2}):
        found = exact.find_duplicates(frame(spark, odd_rows), **options).collect()
        assert len(found) == len(odd_rows)
        groups = {}
        for i, t in odd_rows:
            groups.setdefault(hashlib.sha256(squeeze(t).encode()).hexdigest(), []).append(i)
        for sha, ids in groups.items():
            rows = [r for r in found if r.text_sha256 == sha]
            known = [i for i in ids if i is not None]
            assert sorted((r.doc_id is None, r.doc_id or 0) for r in rows) == sorted((i is None, i or 0) for i in ids)
            assert {(r.keep_id, r.group_size) for r in rows} == {(min(known) if known else None, len(ids))}
            assert [r.doc_id for r in rows if r.kept] == [min(known) if known else None]


def test_dropping_copies_keeps_one_whole_row_of_each_text(spark, odd_rows):
    docs = frame(spark, [*odd_rows, (70, "same"), (70, "same"), (70, "other")])
    left = exact.drop_duplicates(docs)
    assert left.columns == docs.columns
    texts = [squeeze(r.text) for r in left.collect()]
    assert sorted(texts) == sorted({squeeze(r.text) for r in docs.collect()})


def test_directory_splits_only_overfull_buckets(spark):
    keys = [i << 56 for i in range(8)] + [-1 << 63 | 1]
    cells = exact.directory(spark.createDataFrame([(k,) for k in keys], "key long"), 4, 8).collect()
    owners = {r.cell: r.bucket for r in cells}
    assert len(owners) == 9 and len({owners[c] for c in range(4)}) == 1 and owners[0] != owners[4] != owners[128]


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    assert exact.find_duplicates(docs).isEmpty() and exact.drop_duplicates(docs).isEmpty()
    assert simhash.near_duplicates(docs).isEmpty() and simhash.drop_near_duplicates(docs).isEmpty()
    assert decontaminate.contaminated(docs, bench).isEmpty()
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.fit(docs, labels)
    assert frame(spark, [(1, "x")]).where(toxicity.scorer(spark, model)("text") >= 0.5).isEmpty()


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42)
              for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, odd_rows):
    rng = random.Random(9)
    rows = [(i, t) for i, t in odd_rows if i is not None]
    base = sentence(rng, 900).split()
    for i in range(100, 160):
        words = list(base)
        words[rng.randrange(900)] = rng.choice(WORDS)
        rows.append((i, " ".join(words)))
    found = simhash.near_duplicates(frame(spark, rows)).collect()
    prints = {i: brute_fingerprint(t) for i, t in rows}
    assert len(found) == len(rows)
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] and len(r.fingerprint) == 16 for r in found)
    reach = {i: i for i in prints}
    for _ in range(len(prints)):
        better = {i: min(reach[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if better == reach:
            break
        reach = better
    assert {r.doc_id: r.component_id for r in found} == reach
    assert len(set(reach.values())) < len(reach) - 20


@pytest.mark.parametrize("max_bits", [0, 1, 2, 4])
def test_trie_finds_every_near_pair_once(max_bits):
    rng = np.random.default_rng(max_bits)
    seeds = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 4)).astype(np.uint64))
             for _ in range(300)]
    values = np.unique(np.concatenate([seeds, rng.choice(seeds, 300) ^ np.array(flips, np.uint64)]))
    own, visiting = np.sort(values[::2]), np.sort(values[1::2])
    both = np.concatenate([own, visiting])
    found = [pair for i, j in simhash.trie_pairs(own, visiting, max_bits) for pair in zip(i.tolist(), j.tolist())]
    wanted = {(i, j) for i in range(len(own)) for j in range(i + 1, len(both))
              if int(own[i] ^ both[j]).bit_count() <= max_bits}
    assert len(found) == len(set(found)) and set(found) == wanted


def test_subtrees_lose_no_link(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for value in list(prints):
        for _ in range(4):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(value)
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p, n) for n, p in enumerate(prints)]
    links = simhash.trie_links(spark.createDataFrame(signed, "bits long, node long"), 2, subtree_size=20, group_size=60)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    reach = list(range(len(prints)))
    changed = True
    while changed:
        better = [min(reach[j] for j in range(len(prints)) if (p ^ prints[j]).bit_count() <= 2) for p in prints]
        changed, reach = better != reach, better
    assert [found.get(n, n) for n in range(len(prints))] == reach


def test_prints_with_a_common_prefix_are_split_as_deep_as_needed(spark):
    shared = 0xABCDE << 44
    prints = spark.range(100_000).select(
        (F.xxhash64("id").bitwiseAND((1 << 44) - 1).bitwiseOR(F.lit(shared - (1 << 64)))).alias("bits"), F.col("id").alias("node"))
    twins = prints.where("node < 50").select(F.col("bits").bitwiseXOR((1 << 43) + 1).alias("bits"), (F.col("node") + 200_000).alias("node"))
    sizes = {"subtree_size": 20_000, "group_size": 20_000}
    levels = simhash.subtrees(prints.unionByName(twins), 2, **sizes)
    assert len(levels) > 1
    assert max(level.groupBy("subtree").count().agg(F.max("count")).first()[0] or 0 for level in levels) <= 20_000
    found = {r.node: r.component for r in
             components.connected_components(simhash.trie_links(prints.unionByName(twins), 2, **sizes)).collect()}
    assert all(found[node + 200_000] == found[node] for node in range(50))


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3), (259, 300)]
    found = {r.node: r.component for r in
             components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, 300, *range(200, 260)]}}


def containment(item, text):
    pieces = [re.findall(r"\w+", t.lower()) for t in (item, text or "")]
    size = min(5, max(len(pieces[0]), 3))  # an item of three or four words is one shingle
    wanted, present = ({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} for w in pieces)
    return len(wanted & present) / len(wanted) if wanted else 0


def test_contained_items_match_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    items = [(i, sentence(rng, rng.randint(3, 90))) for i in range(40)] + [(41, None), (42, ""), (43, "Ünder Straße")]
    rows = [(0, None), (1, "")]
    for i in range(2, 60):
        _, item = items[rng.randrange(40)]
        words = item.split()
        if rng.random() < 0.6:
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, f"{sentence(rng, rng.randint(0, 3000))}. {' '.join(words).upper()}\n{sentence(rng, 30)}"))
    wanted = {(d, i): containment(item or "", text) for d, text in rows for i, item in items}
    wanted = {pair: share for pair, share in wanted.items() if share >= 0.8}
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 2000):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        found = decontaminate.contaminated(frame(spark, rows), bench).collect()
        assert {(r.doc_id, r.item_id): r.containment for r in found} == wanted and len(found) == len(wanted)
        clean = decontaminate.drop_contaminated(frame(spark, rows), bench)
        assert {r.doc_id for r in clean.collect()} == {d for d, _ in rows} - {d for d, _ in wanted}
    assert len(wanted) > 20


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_byte_tokens_equal_the_library(spark, ranks, odd_rows):
    assert base64.b64encode(b"the") and len(ranks) == 50256
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = [t for _, t in odd_rows] + ["<|endoftext|> it's  WE'LL", "aaaaaaaaaaaaaaaaaaaaa" * 40, "\n\n  \t x", "🙂🙂é́"]
    texts += ["".join(rng.choice("abcdetnos hiE'\n1é漢-") for _ in range(300)) for _ in range(150)]
    rows = frame(spark, list(enumerate(texts))).select("doc_id", bpe.round_trip(spark, ranks)("text").alias("c"))
    for row in rows.collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.c.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.c.decoded == text.encode()


def test_every_character_is_split_as_the_library_does(ranks):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codes = [code for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    texts = ["".join(f"a{chr(code)}1{chr(code)}?" for code in codes[at:at + 5000]) for at in range(0, len(codes), 5000)]
    encoded = bpe.Encoder(ranks).encode(texts)
    assert all(np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text) for ids, text in zip(encoded, texts))


def test_toxicity_is_learned_for_unseen_texts(spark):
    rng = random.Random(4)
    rude = ["vorgak", "zumbrel", "quaffox"]
    docs, labels = [], []
    for i in range(900):
        words = sentence(rng, rng.randint(5, 60)).split()
        toxic = i % 4 == 0
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(rude) + rng.choice(WORDS))
        docs.append((i, " ".join(words)))
        labels.append((i, None if i % 50 == 1 else int(toxic), 1))
    docs += [(None, "vorgak"), (1000, None), (1001, "")]
    labels += [(None, 1, 1), (3, None, 1), (2000, 1, 1)]
    model = toxicity.fit(frame(spark, docs), spark.createDataFrame(labels, "doc_id long, toxic int, text int"))
    rows = frame(spark, docs).select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                                     toxicity.scorer(spark, model)("text").alias("score")).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert {r.doc_id for r in unseen} == {i for i in range(900) if crc32(str(i).encode()) % 5 == 0}
    right = [(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in unseen]
    assert np.mean(right) > 0.95


def test_toxicity_thresholds_weigh_classes_as_the_corpus_does(spark, monkeypatch):
    monkeypatch.setattr(toxicity.training_ids, "__defaults__", (60,))
    rng = random.Random(6)
    rows = [(i, f"{sentence(rng, 20)} {'vorgak' if i % 10 == 0 or i % 7 == 0 else ''}") for i in range(3000)]
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i, _ in rows], "doc_id long, toxic int")
    known = toxicity.known_labels(labels, "doc_id")
    chosen = {r._id for r in toxicity.training_ids(known).collect()}
    seen = []
    monkeypatch.setattr(toxicity, "thresholds", lambda counts, sampled: seen.append((counts, sampled)) or {})
    toxicity.fit(frame(spark, rows), labels)
    counts, sampled = seen[0]
    wanted = [i for i, _ in rows if crc32(str(i).encode()) % 5 and i not in chosen]
    assert sampled == {0: 60, 1: 60}
    assert [sum(n for *_, label, n in counts if label == value) for value in (0, 1)] == [
        sum((i % 10 == 0) == value for i in wanted) for value in (0, 1)]


def test_threshold_is_the_best_for_the_whole_corpus():
    # Bin 9 has more toxic than clean texts only when the classes weigh alike.
    counts = [("en", 20, 1, 60), ("en", 9, 1, 40), ("en", 9, 0, 150), ("en", 0, 0, 850), ("fr", 3, 1, 2)]
    found = toxicity.thresholds(counts, {0: 0, 1: 0})
    assert 9 * toxicity.BIN < found["en"] <= 20 * toxicity.BIN and found["fr"] == found["en"]
    found = toxicity.thresholds(counts, {0: 0, 1: 918})
    assert 0 < found["en"] <= 9 * toxicity.BIN
