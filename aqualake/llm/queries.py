"""The corpus operators over the tables of a folder: one function of (spark, root) for each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.llm import (
    bpe, decontaminate, exact, html, mixing, periodic, secrets, simhash, token_counts, toxicity, urls, warc,
)
from aqualake.llm.texts import table


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the document that stays for its text and how many share the text."""
    return exact.find_duplicates(table(spark, root, "documents"))


def byte_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of byte-level BPE tokens of every document, with digests of its ids and of the text decoded from them."""
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = table(spark, root, "documents").select("doc_id", bpe.round_trip(spark, ranks)("text").alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
                        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and the share of each that was found."""
    return decontaminate.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, from a model that never saw the labels of the held-out fifth."""
    docs = table(spark, root, "documents")
    score = toxicity.scorer(spark, toxicity.fit(docs, table(spark, root, "labels")))
    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def web_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from normalised WARC archives, with size and digest of its payload."""
    index = warc.archive_pages(table(spark, root, "pages"))
    return warc.read_records(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                           "refers_to")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by rule, a digest of the rules' findings, and all spans."""
    found = secrets.find_secrets(table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind != "learned")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return html.extract_text(table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


SITE_RULES = (
    urls.SiteRule("allow", "org/"),
    urls.SiteRule("block", "example.org/es/"),
    urls.SiteRule("block", "example.org/en/1"),
    urls.SiteRule("allow", "com/fr/"),
    urls.SiteRule("block", "com/de/"),
)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every web page, by site rules and then by the general patterns."""
    return urls.judge_urls(table(spark, root, "pages"), SITE_RULES)


def token_budget(spark: SparkSession, root: str) -> DataFrame:
    """Size and number of tokens of every document, and whether it is longer than 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.count_tokens(table(spark, root, "documents"), token_counts.read_definition(spark, path))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that a mix of all sources by weight takes, with the target of its source."""
    return mixing.mix_sources(table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def run_summary(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods, and digests of all and of the rest."""
    found = periodic.find_runs(docs)
    # Runs come in order of start, then period, so the first of several equally good ones stays.
    best = F.reduce("runs", F.try_element_at("runs", F.lit(1)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.call_function("div", F.col("best.length") * 1000, F.col("best.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
