"""URL filters: pattern rules found by their rarest literal token, so few regular expressions run on a URL."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqualake.llm.texts import text_function


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    site: str

    @property
    def pattern(self) -> str:
        host, _, path = self.site.partition("/")
        return rf"(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}"

    @property
    def tokens(self) -> list[str]:
        """Words that every URL under the rule has in full; the path's last one may go on in the URL."""
        host, _, path = self.site.partition("/")
        return _tokens(host) + _tokens(re.sub(r"[A-Za-z0-9]+$", "", path))


@dataclass(frozen=True)
class PatternRule:
    """A verdict for URLs whose host and path match an expression; ``tokens`` are words each such URL has."""

    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def word_rules(verdict: str, words: Sequence[str]) -> list[PatternRule]:
    """Rules for single words that stand alone in a host name, between dots, hyphens or its ends."""
    return [PatternRule(verdict, rf"(?:[^/]*[.-])?{re.escape(word)}[.-][^/]*/?", (word,)) for word in words]


# Words of host names that mark gambling, pill, adult, loan and advertising sites.
UNWANTED_HOST_WORDS = (
    "casino", "casinos", "poker", "jackpot", "roulette", "bets", "betting", "gambling", "lottery",
    "pills", "viagra", "cialis", "pharmacy", "porn", "xxx", "sex", "escort", "escorts", "payday",
    "ads", "adserver", "adservice", "doubleclick", "popunder", "replica", "warez",
)

DEFAULT_RULES = tuple(word_rules("block", UNWANTED_HOST_WORDS))

_find_tokens = re.compile(r"[a-z0-9]+").findall


def _tokens(text: str) -> list[str]:
    return _find_tokens(text.lower())


class RuleIndex:
    """Rules by their rarest token; a rule without one is tried on every URL."""

    def __init__(self, rules: Sequence[SiteRule | PatternRule], frequency: dict[str, int]):
        self.by_token: dict[str, list] = defaultdict(list)
        self.always: list = []
        for place, rule in enumerate(rules):
            tokens = sorted(set(rule.tokens), key=lambda token: (frequency.get(token, 0), -len(token), token))
            entry = (place, rule, re.compile(rule.pattern, re.DOTALL))
            (self.by_token[tokens[0]] if tokens else self.always).append(entry)

    def matching(self, address: str) -> list[tuple[int, SiteRule | PatternRule]]:
        candidates = list(self.always)
        for token in set(_tokens(address)):
            candidates += self.by_token.get(token, ())
        return [(place, rule) for place, rule, pattern in candidates if pattern.match(address)]

    def judge(self, address: str) -> tuple[str | None, str]:
        """The longest site rule that fits decides; else the first pattern rule; else the URL is allowed."""
        found = self.matching(address)
        sites = [(-len(rule.site), place, rule) for place, rule in found if isinstance(rule, SiteRule)]
        if sites:
            rule = min(sites, key=lambda each: each[:2])[2]
            return rule.site, rule.verdict
        patterns = [(place, rule) for place, rule in found if isinstance(rule, PatternRule)]
        return None, min(patterns, key=lambda each: each[0])[1].verdict if patterns else "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of a URL; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host, path = F.regexp_extract(url, parts, 1), F.regexp_extract(url, parts, 2)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def token_counts(addresses: DataFrame, tokens: set[str]) -> dict[str, int]:
    """How many addresses hold each of the rules' tokens; bounded by the number of tokens in the rules."""
    words = F.array_distinct(F.split(F.lower("address"), "[^a-z0-9]+"))
    wanted = F.array(*map(F.lit, sorted(tokens))) if tokens else F.array().cast("array<string>")
    counts = (addresses.select(F.explode(F.array_intersect(words, wanted)).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("n")))
    return Counter({row.token: row.n for row in counts.collect()})


def judge_urls(pages: DataFrame, site_rules: Sequence[SiteRule], pattern_rules: Sequence[PatternRule] = DEFAULT_RULES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule and verdict (allow or block).

    ``rule`` names the site rule that decided, the longest that fits; without
    one it is null and the pattern rules decide. URLs that no rule fits are
    allowed, as are null URLs and those without ``://``, whose host and path are
    empty. The rules travel to the tasks with the function, so their number is
    bounded by what a list in a program holds, not by the data.
    """
    rules = [*site_rules, *pattern_rules]
    urls = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"))
    host, path = host_and_path(F.col("_url"))
    urls = urls.select("_id", host.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    frequency = token_counts(urls.select(address.alias("address")), {t for rule in rules for t in rule.tokens})

    def setup():
        judge = RuleIndex(rules, frequency).judge

        def values(addresses: list[str]) -> pa.Array:
            judged = [judge(each) for each in addresses]
            return pa.StructArray.from_arrays([pa.array([rule for rule, _ in judged], pa.string()),
                                               pa.array([verdict for _, verdict in judged], pa.string())],
                                              ["rule", "verdict"])

        return values

    judged = urls.withColumn("judged", text_function("rule string, verdict string", setup)(address))
    return judged.select(F.col("_id").alias(id_col), "host", "path", "judged.rule", "judged.verdict")
