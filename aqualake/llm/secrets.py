"""Secret scans: fixed rules, and a character convolutional network over every other suspicious string."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.llm.texts import stored, text_function

KINDS = ("assign", "access", "hex", "learned")

_assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_access = re.compile(r"AKIA[A-Z0-9]+")
_hex = re.compile(r"[0-9a-f]{24,}")

# Strings the network judges: long runs of key characters, and shorter ones where a credential is expected, which is
# after a word for it or between user name and host of an address.
_long = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
HINTS = ("pass", "pwd", "key", "auth", "login", "secret", "token", "bearer")
_hinted = re.compile(r"""(?:pass(?:word)?|pwd|key|auth|login|secret|token|bearer)(?:["']?[ ]?[:=][ ]?["']?|[ ])([^\s"'<>]{8,})""",
                     re.IGNORECASE)
_address = re.compile(r"://[^\s/:@]{1,64}:([^\s/@]{4,})(?=@)")

CONTEXT = 20
DIMENSIONS = 8
WIDTH = 5
FILTERS = 48

# Characters of a candidate that the network looks at together.
WINDOW = 96

# Generated keys and other strings that the network begins with, and that every task keeps learning from.
GENERATED = 8000
MIN_RECALL = 0.98
EPOCHS = 12

# The network then goes through all findings of the corpus this many times; one task learns from about so many of them.
ROUNDS = 2
FINDINGS_PER_TASK = 20_000

# However many there are, a label's findings in the corpus weigh as much as this part of the generated ones at most.
CORPUS_SHARE = 0.25

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Findings of the fixed rules, leftmost and non-overlapping within each kind; positions are code points."""
    spans = [("assign", *found.span()) for found in _assign.finditer(text) if len(found[2]) >= 6]
    spans += [("access", *found.span()) for found in _access.finditer(text) if len(found[0]) >= 20]
    spans += [("hex", *found.span()) for found in _hex.finditer(text)]
    return spans


def candidates(text: str) -> list[tuple[int, int]]:
    """Spans of the strings to judge; none overlap."""
    spans = [found.span(1) for found in _address.finditer(text)] if "://" in text else []
    lowered = text.lower()
    if any(hint in lowered for hint in HINTS):
        spans += untouched([found.span(1) for found in _hinted.finditer(text)], spans)
    return sorted([*spans, *untouched([found.span() for found in _long.finditer(text)], spans)])


def excerpt(text: str, start: int, end: int) -> tuple[str, str, str]:
    """A candidate with the characters before and after it."""
    return text[max(start - CONTEXT, 0):start], text[start:end], text[end:end + CONTEXT]


def untouched(spans: list[tuple[int, int]], others: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The spans that share no character with any of the others. Neither list has overlapping spans of its own kind."""
    others = sorted(others)  # a copy, so the caller may add to its list meanwhile
    starts, ends = [start for start, _ in others], list(accumulate((end for _, end in others), max))
    for start, end in spans:
        before = bisect_left(starts, end)
        if not before or ends[before - 1] <= start:
            yield start, end


def codes(found: tuple[str, str, str]) -> np.ndarray:
    """Character numbers; those of the candidate differ from those of its surroundings."""
    before, own, after = (np.frombuffer(part.encode("ascii", "replace"), np.uint8).astype(np.int32) for part in found)
    return np.concatenate([before + 1, own + 129, after + 1])


class Network:
    """Character embeddings, one layer of filters with mean and max pooling, and a calibrated logistic output."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, 0.3, (257, DIMENSIONS)).astype(np.float32)
        self.embedding[0] = 0
        self.filters = random.normal(0, 0.2, (WIDTH * DIMENSIONS, FILTERS)).astype(np.float32)
        self.output = random.normal(0, 0.2, 2 * FILTERS).astype(np.float32)
        self.offset = np.zeros(1, np.float32)
        # Squared changes so far; the larger they are, the smaller the next steps.
        self.seen = {name: np.full_like(getattr(self, name), 1e-2) for name in ("embedding", "filters", "output", "offset")}
        self.thresholds: dict[str, float] = {}

    def parts(self) -> list[np.ndarray]:
        """All arrays that learning changes, always in the same order."""
        return [part for name, seen in self.seen.items() for part in (getattr(self, name), seen)]

    def forward(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds of equally long rows, and what the backward step needs."""
        vectors = self.embedding[rows]
        count = rows.shape[1] - WIDTH + 1
        windows = np.concatenate([vectors[:, at:at + count] for at in range(WIDTH)], 2)
        active = np.maximum(windows @ self.filters, 0)
        pooled = np.concatenate([active.max(1), active.mean(1)], 1)
        return pooled @ self.output + self.offset, pooled, active, windows

    def raw(self, found: tuple[str, str, str]) -> float:
        """Log-odds of a finding. A long one is judged by its most suspicious window, so memory stays small."""
        before, own, after = found
        starts = range(0, max(len(own) - WINDOW // 2, 1), WINDOW // 2)
        return max(float(self.forward(padded([codes((before, own[at:at + WINDOW], after))]))[0][0]) for at in starts)

    def accepts(self, found: tuple[str, str, str]) -> bool:
        return self.raw(found) >= self.thresholds[shape(found[1])]


def padded(rows: list[np.ndarray]) -> np.ndarray:
    length = max(WIDTH, *(len(row) for row in rows)) if len(rows) > 1 else max(WIDTH, len(rows[0]))
    out = np.zeros((len(rows), length), np.int32)
    for row, values in zip(out, rows):
        row[:len(values)] = values
    return out


def shape(own: str) -> str:
    """Group of candidates with a threshold of its own."""
    if own.isdigit():
        return "number"
    return "plain" if own.isalnum() else "punctuated"


def generated_findings(count: int, seed: int = 5) -> list[tuple[tuple[str, str, str], int]]:
    """Made-up labelled findings: random keys and passwords against numbers, words, names, paths and identifiers."""
    random = Random(seed)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    syllables = ["con", "ter", "al", "is", "ver", "net", "pro", "ma", "da", "ta", "file", "page", "user", "id", "test"]

    def run(letters: str, low: int, high: int) -> str:
        return "".join(random.choice(letters) for _ in range(random.randint(low, high)))

    def syllable() -> str:
        """A known syllable, or one that can be spoken, as in names and other languages."""
        spoken = (random.choice(["b", "br", "c", "ch", "d", "f", "g", "h", "j", "l", "m", "n", "p", "r", "s", "sh", "t", "th", "v", "w"]),
                  random.choice(["a", "e", "i", "o", "u", "ou", "ea", "ie"]), random.choice(["", "", "l", "n", "r", "s", "t", "nt", "dge", "ck"]))
        return random.choice(syllables) if random.random() < 0.3 else "".join(spoken)

    def word() -> str:
        return "".join(syllable() for _ in range(random.randint(1, 3)))

    every = lower + upper + digits

    def mixed() -> str:
        """A password made of a word with other signs."""
        return word().capitalize() + run(digits, 1, 4) + run("!#$%&*?_", 0, 2) + run(every, 1, 4)

    keys = [lambda: run(every, 16, 64), lambda: run(lower + upper, 16, 48), lambda: run(lower, 16, 32),
            lambda: run(every + "+/", 28, 64) + "==", lambda: f"{run(lower, 2, 4)}_{run(every, 24, 40)}",
            lambda: f"{run(lower, 2, 3)}-{run(lower, 3, 5)}-{run(every, 24, 48)}", lambda: run(upper + digits, 16, 40)]
    others = [lambda: run(digits, 16, 24), lambda: f"{word()}{word()}-{run(digits, 4, 10)}-{word()}",
              lambda: "/" + "/".join([word(), run(digits, 4, 4), run(digits, 2, 2), "-".join(word() for _ in range(4))]),
              lambda: f"{word()}/{word()}/{word()}{run(digits, 1, 4)}", lambda: f"{word()}_{word()}_{word()}_{run(digits, 1, 3)}",
              lambda: "=" * random.randint(12, 40) + run(digits, 1, 4), lambda: f"{word()}{word()}{word()}{run(digits, 0, 4)}",
              lambda: "-".join(run(digits, 4, 4) for _ in range(4)), lambda: "-".join(word() for _ in range(5)),
              lambda: "-".join(run("0123456789abcdef", size, size) for size in (8, 4, 4, 4, 12))]
    hints = [" password ", " pwd=", "login: ", ' auth="']
    lead = ["", " ", " id ", " export K=", '"auth": "', " header: Bearer "]
    rows = []
    for at in range(count):
        hinted = random.random() < 0.3
        if hinted and at % 2 and random.random() < 0.5:
            # Whatever stands between user name and host is a password, also a plain word.
            own = random.choice([mixed, lambda: word() + word() + run(digits, 0, 3)])()
            before, after = f"{word()}://{run(lower, 2, 8)}:", f"@{word()}.{word()}/{word()}"
        elif hinted:
            own, before = (mixed() if at % 2 else word() + word()), word() + random.choice(hints)
            after = random.choice(["", " ", '" '])
        else:
            own = random.choice(keys if at % 2 else others)()
            before, after = f"{word()} {word()}{random.choice(lead) if random.random() < 0.5 else ' '}", f" {word()} {word()}"
        if len(own) >= (8 if hinted else 16):
            rows.append(((before[-CONTEXT:], own, after[:CONTEXT]), at % 2))
    return rows


def learn(network: Network, rows: list[np.ndarray], wanted: np.ndarray, weights: np.ndarray, epochs: int,
          rate: float = 0.05, batch: int = 64) -> None:
    """Fits the network further to character numbers of findings, their labels and weights."""
    random = np.random.default_rng(1)

    def adjust(name: str, change: np.ndarray) -> None:
        network.seen[name] += change ** 2
        getattr(network, name)[...] -= rate * change / np.sqrt(network.seen[name])

    for _ in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            numbers = padded([rows[at] for at in chosen])
            raw, pooled, active, windows = network.forward(numbers)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - wanted[chosen]
            error = (error * weights[chosen] / len(chosen)).astype(np.float32)
            back = np.outer(error, network.output)
            top = active.argmax(1)
            grid = np.repeat(back[:, None, FILTERS:] / active.shape[1], active.shape[1], 1)
            np.add.at(grid, (np.arange(len(chosen))[:, None], top, np.arange(FILTERS)), back[:, :FILTERS])
            grid *= active > 0
            spread = (grid @ network.filters.T).reshape(*grid.shape[:2], WIDTH, DIMENSIONS)
            embedding = np.zeros_like(network.embedding)
            for at in range(WIDTH):
                np.add.at(embedding, numbers[:, at:at + grid.shape[1]], spread[:, :, at])
            embedding[0] = 0
            adjust("filters", np.tensordot(windows, grid, ((0, 1), (0, 1))))
            adjust("embedding", embedding)
            adjust("output", error @ pooled)
            adjust("offset", error.sum(keepdims=True))


def low_end(keys: list[tuple[str, float, float]]) -> float:
    """The score that ``MIN_RECALL`` of the keys' weight reaches."""
    scores, weights = np.array([key[1:] for key in sorted(keys, key=lambda key: key[1])]).T
    return float(scores[np.searchsorted(weights.cumsum(), (1 - MIN_RECALL) * weights.sum())])


def set_thresholds(network: Network, keys: list[tuple[str, float, float]]) -> None:
    """Sets for each shape the highest threshold that keeps ``MIN_RECALL`` of held-out keys: shape, score and weight."""
    usual = low_end(keys) if keys else np.inf
    for each in ("number", "plain", "punctuated"):
        own = [key for key in keys if key[0] == each]
        # Strings of digits alone are keys only where enough labelled keys look like that.
        network.thresholds[each] = (low_end(own) if sum(key[2] for key in own) >= 20
                                    else np.inf if each == "number" else usual)


Finding = tuple[tuple[str, str, str], int]


def split(findings: list[Finding]) -> tuple[list[Finding], list[Finding]]:
    """Findings to learn from, and every fifth one, held out for the thresholds."""
    return [each for at, each in enumerate(findings) if at % 5], findings[::5]


def encoded(findings: Iterable[Finding]) -> tuple[list[np.ndarray], np.ndarray]:
    """Character numbers and labels of findings."""
    rows, labels = [], []
    for (before, own, after), label in findings:
        rows.append(codes((before, own[:WINDOW], after)))
        labels.append(label)
    return rows, np.array(labels, np.float32)


def scored_keys(network: Network, findings: list[Finding]) -> list[tuple[str, float, float]]:
    return [(shape(found[1]), network.raw(found), 1.0) for found, label in findings if label]


def train(findings: list[Finding]) -> Network:
    """A network fitted to labelled findings, with thresholds by those it didn't learn from."""
    network = Network()
    learned, held = split(findings)
    rows, wanted = encoded(learned)
    learn(network, rows, wanted, np.ones(len(rows)), EPOCHS)
    set_thresholds(network, scored_keys(network, held))
    return network


_ordinary = re.compile(r"[^\W\d_]{4,} [^\W\d_]{4,} [^\W\d_]{4,}(?: [^\W\d_]{4,})?")


def random_sign(text: str) -> str:
    """What joins the words of a counterexample; it differs from text to text."""
    return ("", "-", "/", "_")[len(text) % 4]


def corpus_findings(docs: DataFrame, text_col: str) -> DataFrame:
    """All different candidates of the corpus that a fixed rule finds (label 1), and strings made of its ordinary words (0).

    The former are examples of keys in their surroundings. What no rule finds
    may still be a key, so counterexamples are neighbouring words put together.
    Of long candidates the first ``WINDOW`` characters are kept. ``held`` marks
    about every fifth row, chosen by its text.
    """
    item = pa.struct([("before", pa.string()), ("own", pa.string()), ("after", pa.string()), ("label", pa.int64())])

    def setup():
        def known(text: str) -> list[dict]:
            base = [span for _, *span in base_spans(text)]
            spans = candidates(text)
            free = set(untouched(spans, base))
            found = [(*excerpt(text, start, end), 1) for start, end in spans if (start, end) not in free]
            found = [(before, own[:WINDOW], after, label) for before, own, after, label in found]
            if not found and (words := _ordinary.search(text)):
                found = [(text[max(words.start() - CONTEXT, 0):words.start()], re.sub(r"\W", random_sign(text), words[0]),
                          text[words.end():words.end() + CONTEXT], 0)]
            return [dict(zip(("before", "own", "after", "label"), each)) for each in found]

        return lambda texts: pa.array(map(known, texts), pa.list_(item))

    find = text_function("array<struct<before: string, own: string, after: string, label: long>>", setup)
    found = docs.select(F.explode(find(F.col(text_col))).alias("f")).select("f.*").distinct()
    return stored(found.withColumn("held", F.pmod(F.xxhash64("before", "own", "after"), F.lit(5)) == 0), "secret-findings")


def as_findings(batches: Iterator[pd.DataFrame]) -> Iterator[Finding]:
    for batch in batches:
        for before, own, after, label in zip(batch["before"], batch["own"], batch["after"], batch["label"]):
            yield (before, own, after), label


def learn_together(network: Network, findings: DataFrame, made: Broadcast, parts: int) -> None:
    """One round over all findings: each task fits the network to its part of them, and the results are averaged.

    Findings are dealt to tasks and ordered by their text, so reruns agree.
    """
    def fit_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, wanted = encoded(as_findings(batches))
        if rows:
            made_rows, made_wanted = encoded(made.value)
            most = CORPUS_SHARE * len(made_rows)
            weights = np.where(wanted == 1, min(1, most / max(wanted.sum(), 1)), min(1, most / max((1 - wanted).sum(), 1)))
            learn(network, rows + made_rows, np.concatenate([wanted, made_wanted]),
                  np.concatenate([weights, np.ones(len(made_rows))]), 1)
            yield pd.DataFrame({"values": [np.concatenate([part.ravel() for part in network.parts()])]})

    text = ["before", "own", "after", "label"]
    fitted = findings.select(*text).repartition(parts, *text).sortWithinPartitions(*text).mapInPandas(fit_part, "values array<double>")
    # Decimals add up to the same sum in any order.
    means = (fitted.select(F.posexplode("values").alias("at", "value")).groupBy("at")
             .agg(F.avg(F.col("value").cast("decimal(28,14)")).cast("double").alias("value")))
    values = np.array([row.value for row in sorted(means.collect())], np.float32)  # one row per number of the network
    for part in network.parts():
        part[...], values = values[:part.size].reshape(part.shape), values[part.size:]


def corpus_keys(network: Network, held: DataFrame) -> list[tuple[str, float, float]]:
    """Shape, score and number of the corpus's held-out keys; scores are rounded, so there are few rows."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(kind, round(value, 2)) for kind, value, _ in scored_keys(network, list(as_findings([batch])))],
                               columns=["shape", "score"])

    scores = held.where(F.col("label") == 1).mapInPandas(score, "shape string, score double")
    return [(row.shape, row.score, row.n) for row in scores.groupBy("shape", "score").agg(F.count(F.lit(1)).alias("n")).collect()]


def scanner(spark: SparkSession, network: Network) -> Callable[..., Column]:
    """Column function: text to its ``kind``, ``start`` and ``end`` spans, in order of start, then kind."""
    shared = spark.sparkContext.broadcast(network)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def setup():
        network = shared.value

        def scan(text: str) -> list[dict]:
            spans = base_spans(text)
            for start, end in untouched(candidates(text), [span for _, *span in spans]):
                if network.accepts(excerpt(text, start, end)):
                    spans.append(("learned", start, end))
            spans.sort(key=lambda each: (each[1], KINDS.index(each[0])))
            return [{"kind": kind, "start": start, "end": end} for kind, start, end in spans]

        return lambda texts: pa.array(map(scan, texts), pa.list_(span))

    return text_function("array<struct<kind: string, start: long, end: long>>", setup)


def fit(docs: DataFrame, text_col: str = "text") -> Network:
    """A network trained on generated findings, then on all of the corpus's own together with these."""
    made = generated_findings(GENERATED)
    network = train(made)
    findings = corpus_findings(docs, text_col)
    learned = findings.where(~F.col("held"))
    rows = learned.count()
    made, held = split(made)
    shared = docs.sparkSession.sparkContext.broadcast(made)
    for _ in range(ROUNDS if rows else 0):
        learn_together(network, learned, shared, -(-rows // FINDINGS_PER_TASK))
    keys, found = scored_keys(network, held), corpus_keys(network, findings.where("held"))
    weight = min(1, 2 * CORPUS_SHARE * len(keys) / max(sum(count for _, _, count in found), 1))
    set_thresholds(network, keys + [(kind, score, count * weight) for kind, score, count in found])
    return network


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and the spans of its secrets.

    The rules' findings always stay; the network adds strings that look like
    keys and touch none of them. Null and empty texts have no spans.
    """
    scan = scanner(docs.sparkSession, fit(docs, text_col))
    return docs.select(F.col(id_col), scan(F.col(text_col)).alias("spans"))
