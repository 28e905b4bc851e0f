"""Every corpus query and the pipeline, from stored tables to result columns. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from types import SimpleNamespace

import corpus_pipeline
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aqualake.llm import bpe, queries

CALM = "river garden window morning bread letter music table forest candle winter harbour story lamp village".split()
RUDE = "grobbish snivelling wretchlump foulmug".split()
QUESTION = "Which harbour did the seven grey boats leave before the long winter storm came down from the north"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, _body string, _doc int, token_ids int"


def made_documents() -> list[tuple[int | None, str | None]]:
    """Calm and rude texts, copies, near copies, a leaked question, secrets, null and empty texts, a repeated row."""
    rng = random.Random(8)
    texts = [" ".join(rng.choices(CALM, k=rng.randint(40, 60))) for _ in range(240)]
    rude = [" ".join(rng.choices(CALM, k=25) + rng.choices(RUDE, k=12)) for _ in range(60)]
    rows = list(enumerate(texts + rude))
    extra = [texts[0], texts[0].replace(" ", "\n"), f"{texts[1]} {QUESTION}? {texts[2]}", None, "", "Naïve 漢字 ࢏ don't  stop",
             'password = "hunter2222" and AKIA' + "A1" * 9 + " or " + "0f" * 15, texts[3]]
    rows += [(1000 + at, text) for at, text in enumerate(extra)]
    return rows + [(1007, texts[3])]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    root, rows = str(tmp_path_factory.mktemp("corpus")), made_documents()

    def save(name: str, values: list[tuple], schema: str) -> None:
        spark.createDataFrame(values, schema).repartition(2).write.parquet(f"{root}/{name}.parquet")

    save("documents", [(at, text, "en", "s", 1, "x", "y", 5, 6) for at, text in rows], SCHEMA)
    save("labels", [(at, 1, int(240 <= at < 300)) for at in range(300)], "doc_id long, quality int, toxic int")
    save("benchmark", [(1, QUESTION), (2, None), (3, "Who wrote Hamlet?")], "item_id long, text string")
    pages = [(1, "http://News.example.org/es/x?a", "<p>" + "The boats were in the harbour and it was late. " * 4), (2, None, None),
             (3, "https://shop.com/de/", "")]
    save("pages", pages, "page_id long, url string, html string")
    return SimpleNamespace(root=root, rows=rows, texts=dict(rows))


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_byte_tokens(spark, corpus):
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = queries.byte_tokens(spark, corpus.root).collect()
    assert len(found) == len(corpus.rows)
    for row in found:
        text = corpus.texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert row.n_tokens == len(ids) and row.decoded_sha256 == sha(text.encode())
        assert row.ids_sha256 == sha(b"".join(number.to_bytes(4, "little") for number in ids))


def test_secret_spans(spark, corpus):
    rules = {"assign": r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]{6,}))""",
             "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
    for row in queries.secret_spans(spark, corpus.root).collect():
        text = corpus.texts[row.doc_id] or ""
        wanted = [(found.start(), at, f"{kind}:{found.start()}:{found.end()}") for at, (kind, rule) in enumerate(rules.items())
                  for found in re.finditer(rule, text)]
        spans = [span for *_, span in sorted(wanted)]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(kind) for s in spans) for kind in rules)
        assert row.base_sha256 == sha(",".join(spans).encode()) and set(spans) <= set(row.spans.split(","))


def test_token_budget(spark, corpus):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in queries.token_budget(spark, corpus.root).collect():
        text = corpus.texts[row.doc_id] or ""
        size = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), size, size > 2048)


def test_toxicity_scores(spark, corpus):
    found = queries.toxicity_scores(spark, corpus.root).collect()
    assert len(found) == len(corpus.rows)
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in found)
    unseen = [row for row in found if row.held_out and row.doc_id < 300]
    assert sum(row.predicted == (row.doc_id >= 240) for row in unseen) >= 0.9 * len(unseen)


def test_groups_of_equal_and_similar_documents(spark, corpus):
    exact = {row.doc_id: row for row in queries.exact_duplicates(spark, corpus.root).collect()}
    assert (exact[1001].keep_id, exact[1001].group_size, exact[1001].kept) == (0, 3, False)
    assert exact[1003].keep_id == exact[1004].keep_id == 1003 and exact[5].kept
    near = {row.doc_id: row for row in queries.near_duplicate_groups(spark, corpus.root).collect()}
    assert near[0].component_id == near[1000].component_id == 0 and near[1003].fingerprint == "0" * 16


def test_benchmark_leaks_and_short_items(spark, corpus):
    assert [tuple(row) for row in queries.benchmark_leaks(spark, corpus.root).collect()] == [(1002, 1, 1.0)]


def test_pages(spark, corpus):
    texts = {row.page_id: row for row in queries.page_texts(spark, corpus.root).collect()}
    assert texts[1].n_chars == len(texts[1].text) > 100 and (texts[2].text, texts[3].n_chars) == ("", 0)
    urls = {row.page_id: row for row in queries.url_verdicts(spark, corpus.root).collect()}
    assert [(urls[at].host, urls[at].path, urls[at].rule) for at in (1, 2, 3)] == [
        ("news.example.org", "/es/x", "example.org/es/"), ("", "", None), ("shop.com", "/de/", "com/de/")]
    assert (urls[1].verdict, urls[3].verdict) == ("block", "block") and urls[2].verdict in ("allow", "block")
    records = queries.web_archive_records(spark, corpus.root).collect()
    assert {row.page_id: row.payload_bytes for row in records} == {1: 191, 2: 0, 3: 0}


def test_pipeline(spark, corpus):
    """Each stage removes its own documents only, and the tokens give back every text that is left."""
    docs = spark.read.parquet(f"{corpus.root}/documents.parquet")
    calm = corpus_pipeline.remove_toxic(spark, docs, corpus.root)
    kept = {row.doc_id for row in calm.collect()}
    assert sum(at in kept for at in range(240)) >= 228 and sum(at in kept for at in range(240, 300)) <= 6
    once = corpus_pipeline.remove_copies(spark, docs, corpus.root).collect()
    texts = [re.sub(r"\s+", " ", row.text or "") for row in once]
    assert len(texts) == len(set(texts)) == len({re.sub(r"\s+", " ", text or "") for _, text in corpus.rows})
    assert all((row._id, row._body, row._doc) == ("x", "y", 5) for row in once)
    clean = corpus_pipeline.remove_benchmark_leaks(spark, docs, corpus.root).collect()
    assert {at for at, _ in corpus.rows} - {row.doc_id for row in clean} == {1002}
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decode = bpe.Decoder(ranks).decode
    final = corpus_pipeline.run(spark, corpus.root).collect()
    assert 200 < len(final) < 260 and all(decode(row.token_ids).decode() == (row.text or "") for row in final)


def test_pipeline_without_documents(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus.root}/{name}.parquet").where(F.lit(name == "benchmark")).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("item, text, found", [
    ("Who wrote Hamlet?", "They asked: who wrote Hamlet, and why?", True), ("Who wrote Hamlet?", "Who wrote that?", False),
    ("Paris", "Paris.", True), ("Paris", "We went to Paris in May.", False), ("?!", "?!", False),
    ("中国最长的河流是哪一条", "问题：中国最长的河流是哪一条？答案在下面。", True), ("中国最长的河流是哪一条", "中国最高的山是哪一座", False),
])
def test_short_items_and_unspaced_scripts(item, text, found):
    from aqualake.llm.decontaminate import ItemIndex
    assert bool(ItemIndex([(1, item)], 5, 0.8).find(text)) == found
