"""Toxicity scores from a small convolutional text classifier, trained with numpy on labelled documents."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cached_property
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqualake.llm.texts import text_function
from aqualake.operators.skew import broadcast_if_small

# Rows of each class the model learns from at most; a fixed pseudo-random choice when there are more.
TRAINING_ROWS = 3000

# Log-odds are counted in bins of this width to find the thresholds.
BIN = 1 / 64

SLOTS = 1 << 15
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 8

# Passes over the training texts at least, and texts read in all at least.
EPOCHS = 6
TEXTS_READ = 20_000

NO_WORDS = [0] * (max(WIDTHS) - 1)
PREFIXES = (4, 5, 6)

# Words of a text that meet the filters at once; the maxima are carried on, so whole texts count.
WORDS_AT_ONCE = 1 << 14
WORDS_REMEMBERED = 150_000

# Frequent short words of each language; a text's language is guessed from them, never read from a column.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "it", "was", "for", "with", "as", "be", "on", "this", "are"),
    "fr": ("le", "la", "les", "des", "et", "un", "une", "du", "est", "dans", "qui", "que", "pour", "par", "sur", "au"),
    "de": ("der", "die", "das", "und", "ist", "den", "von", "zu", "mit", "sich", "auf", "nicht", "ein", "eine", "dem"),
    "es": ("el", "los", "las", "de", "y", "en", "una", "por", "con", "para", "se", "del", "al", "lo", "como", "más"),
}

_words = re.compile(r"\w+").findall


_all_stop_words = {word for stops in STOP_WORDS.values() for word in stops}


def guess_language(words: list[str]) -> str:
    """The language with the most different stop words in a text; ties and no words give the first."""
    found = _all_stop_words.intersection(words)
    return max(STOP_WORDS, key=lambda language: len(found.intersection(STOP_WORDS[language])))


def word_slots(word: str) -> tuple[int, ...]:
    """Embedding slots of a word: its own and those of its beginnings, so that inflected forms share some."""
    return (crc32(word.encode()) % SLOTS, *[crc32(word[:n].encode(), n) % SLOTS for n in PREFIXES])


class Model:
    """Hashed word embeddings, filters of several widths with max pooling, and a logistic output.

    A filter's response to consecutive words is the sum of what each word adds
    at its place in the window, so a word meets the filters once however often
    it occurs. Number 0 stands for no word and adds nothing.
    """

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, 0.1, (SLOTS, DIMENSIONS)).astype(np.float32)
        self.filters = random.normal(0, 0.3, (sum(WIDTHS), DIMENSIONS, FILTERS)).astype(np.float32)
        self.bias = np.zeros((len(WIDTHS), FILTERS), np.float32)
        self.output = random.normal(0, 0.3, (len(WIDTHS), FILTERS)).astype(np.float32)
        self.offset = np.full(1, -2, np.float32)
        self.thresholds: dict[str, float] = {}

    @cached_property
    def reader(self) -> Reader:
        """The reader that a Python worker builds once and keeps for its later tasks."""
        return Reader(self)

    def vectors(self, slots: np.ndarray) -> np.ndarray:
        return self.embedding[slots].sum(1)

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to each filter at each place of its window."""
        return np.einsum("nd,pdf->npf", vectors, self.filters, optimize=True)

    @staticmethod
    def responses(parts: np.ndarray) -> list[np.ndarray]:
        """Responses of the filters of each width at each word, given the parts of the words and the no-words after."""
        count, place, found = len(parts) - max(WIDTHS) + 1, 0, []
        for width in WIDTHS:
            response = parts[:count, place]
            for at in range(1, width):
                response = response + parts[at:at + count, place + at]
            found.append(response)
            place += width
        return found

    def raw(self, parts: np.ndarray, numbers: list[int]) -> float:
        """Log-odds of a text given its words' numbers."""
        pooled = np.full_like(self.bias, -np.inf)
        for at in range(0, len(numbers), WORDS_AT_ONCE):
            some = numbers[at:at + WORDS_AT_ONCE + max(WIDTHS) - 1] + NO_WORDS
            pooled = np.maximum(pooled, [each.max(0) for each in self.responses(parts.take(some, 0))])
        return float((np.maximum(pooled + self.bias, 0) * self.output).sum() + self.offset[0])

    def score(self, raw: float, language: str) -> float:
        """Probability, shifted so that the language's threshold lies at one half."""
        return float(1 / (1 + np.exp(-np.clip(raw - self.thresholds.get(language, 0.0), -30, 30))))


class Numbers(dict):
    """Numbers words from 1 in the order they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self) + 1
        return number


class Reader:
    """Scores texts with a model and remembers what each word adds to the filters."""

    def __init__(self, model: Model):
        self.model = model
        self.numbers = Numbers()
        self.parts = np.zeros((1, sum(WIDTHS), FILTERS), np.float32)

    def read(self, text: str) -> tuple[float, str]:
        """Log-odds and language of a text."""
        if len(self.numbers) > WORDS_REMEMBERED:
            self.numbers = Numbers()
        words = _words(text.lower())
        before = len(self.numbers)
        numbers = [self.numbers[word] for word in words]
        if len(self.numbers) > before:
            new = list(islice(reversed(self.numbers), len(self.numbers) - before))[::-1]
            self.remember(before + 1, self.model.parts(self.model.vectors(np.array(list(map(word_slots, new))))))
        return self.model.raw(self.parts, numbers), guess_language(words)

    def remember(self, first: int, parts: np.ndarray) -> None:
        last = first + len(parts)
        if last > len(self.parts):
            larger = np.zeros((max(last, 2 * len(self.parts)), *self.parts.shape[1:]), np.float32)
            larger[:first] = self.parts[:first]
            self.parts = larger
        self.parts[first:last] = parts

    def score(self, text: str) -> float:
        return self.model.score(*self.read(text))


def train(texts: list[str], labels: list[int], rate: float = 0.1, batch: int = 16) -> Model:
    """Fits the model's weights with Adagrad."""
    model = Model()
    wanted = np.array(labels, np.float32)
    number = Numbers()
    rows = [np.array([number[word] for word in _words(text.lower())] + NO_WORDS, np.int32) for text in texts]
    slots = np.array([(0,) * (1 + len(PREFIXES)), *map(word_slots, number)])
    seen = {name: np.full_like(getattr(model, name), 1e-2)
            for name in ("embedding", "filters", "bias", "output", "offset")}

    def adjust(name: str, change: np.ndarray) -> None:
        seen[name] += change ** 2
        getattr(model, name)[...] -= rate * change / np.sqrt(seen[name])

    learning = [at for at, row in enumerate(rows) if len(row) > len(NO_WORDS)]
    rare = float(np.sqrt((wanted == 0).sum() / max(wanted.sum(), 1)))
    random = np.random.default_rng(11)
    for _ in range(max(EPOCHS, TEXTS_READ // max(len(learning), 1)) if learning else 0):
        order = random.permutation(learning)
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            words, numbers = np.unique(np.concatenate([rows[at] for at in chosen]), return_inverse=True)
            vectors = model.vectors(slots[words]) * (words > 0)[:, None]
            parts = model.parts(vectors)
            ends = np.cumsum([len(rows[at]) for at in chosen])
            spans = list(zip(np.concatenate(([0], ends[:-1])), ends))
            best = np.zeros((len(chosen), len(WIDTHS), FILTERS), np.float32)
            where = np.zeros(best.shape, np.int64)
            for one, (a, b) in enumerate(spans):
                for k, each in enumerate(model.responses(parts[numbers[a:b]])):
                    where[one, k] = each.argmax(0)
                    best[one, k] = each[where[one, k], np.arange(FILTERS)]
                where[one] += a
            active = np.maximum(best + model.bias, 0)
            guess = 1 / (1 + np.exp(-np.clip((active * model.output).sum((1, 2)) + model.offset, -30, 30)))
            error = ((guess - wanted[chosen]) * np.where(wanted[chosen] == 1, rare, 1)).astype(np.float32)
            back = error[:, None, None] * model.output * (active > 0)

            filters, moved, touched, place = np.zeros_like(model.filters), [], [], 0
            for k, width in enumerate(WIDTHS):
                for at in range(width):
                    word = numbers[where[:, k] + at]
                    filters[place] = np.einsum("bf,bfd->df", back[:, k], vectors[word])
                    moved.append((back[:, k, :, None] * model.filters[place].T).reshape(-1, DIMENSIONS))
                    touched.append(words[word].ravel())
                    place += 1
            touched, moved = np.concatenate(touched), np.concatenate(moved)
            real = (touched > 0) & moved.any(1)
            used, which = np.unique(slots[touched[real]], return_inverse=True)
            change = np.zeros((len(used), DIMENSIONS), np.float32)
            np.add.at(change, which.ravel(), np.repeat(moved[real], slots.shape[1], 0))
            seen["embedding"][used] += change ** 2
            model.embedding[used] -= rate * change / np.sqrt(seen["embedding"][used])
            adjust("filters", filters)
            adjust("bias", back.sum(0))
            adjust("output", (error[:, None, None] * active).sum(0))
            adjust("offset", error.sum(keepdims=True))

    return model


def best_threshold(bins: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The log-odds that separate the classes with the best F1, given each bin's weight of either class.

    It lies in the middle of the gap below the last bin that counts as toxic.
    """
    order = np.argsort(-bins, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.cumsum(clean[order] + toxic[order]) + toxic.sum())
    at = int(f1.argmax())
    last = bins[order[at]]
    below = bins[order[at + 1]] if at + 1 < len(bins) else last - 1
    return float(last + below + 1) / 2 * BIN


def thresholds(counts: list[tuple[str, int, int, int]], sampled: dict[int, int]) -> dict[str, float]:
    """A threshold for each language from rows of language, bin, label and number of texts.

    ``sampled`` has the number of texts of each label that the model learned
    from. They are missing in the counts, so the others of their label count
    for them: the classes then weigh as in the whole corpus. A language with
    fewer than ten toxic texts, or none that is clean, gets the threshold of all.
    """
    languages = np.array([language for language, *_ in counts])
    bins, labels, texts = (np.array([row[at] for row in counts], np.float64) for at in (1, 2, 3))
    weights = {label: 1 + sampled[label] / max(texts[labels == label].sum(), 1) for label in (0, 1)}

    def best(own: np.ndarray, usual: float) -> float:
        toxic = own & (labels == 1)
        if texts[toxic].sum() < 10 or not (own & (labels == 0)).any():
            return usual
        each, at = np.unique(bins[own], return_inverse=True)
        sums = [np.bincount(at, texts[own] * (labels[own] == label) * weights[label], len(each)) for label in (0, 1)]
        return best_threshold(each, *sums)

    usual = best(np.ones(len(counts), bool), 0.0)
    return {language: best(languages == language, usual) for language in STOP_WORDS}


def held_out(id_col: Column) -> Column:
    """True for the fifth of the ids whose labels are never learned from."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def known_labels(labels: DataFrame, id_col: str) -> DataFrame:
    """Ids with one undisputed label, without the held-out fifth."""
    return (labels.select(F.col(id_col).alias("_id"), F.col("toxic").cast("int").alias("toxic"))
            .where(F.col("toxic").isin(0, 1) & ~held_out(F.col("_id")))
            .groupBy("_id").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("least"))
            .where(F.col("toxic") == F.col("least")).drop("least"))


def training_ids(known: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Up to ``rows`` labelled ids of each class, chosen by a hash; at least a fifth is left for the thresholds."""
    free = known.where(F.pmod(F.xxhash64("_id", F.lit(2)), F.lit(5)) != 0)
    chosen = [free.where(F.col("toxic") == value).orderBy(F.xxhash64("_id", F.lit(1)), "_id").limit(rows)
              for value in (0, 1)]
    return chosen[0].unionByName(chosen[1])


def training_rows(docs: DataFrame, chosen: DataFrame) -> list[tuple[str, int]]:
    """Texts and labels of the chosen ids, one for each id."""
    found = (docs.join(F.broadcast(chosen), "_id").dropDuplicates(["_id"])
             .orderBy(F.xxhash64("_id", F.lit(1)), "_id"))
    return [(row.text, row.toxic) for row in found.toLocalIterator()]


def score_counts(docs: DataFrame, known: DataFrame, model: Model) -> list[tuple[str, int, int, int]]:
    """Number of labelled texts by guessed language, bin of log-odds and label."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    item = pa.struct([("language", pa.string()), ("bin", pa.int32())])

    def setup():
        read = shared.value.reader.read

        def place(text: str) -> dict:
            raw, language = read(text)
            return {"language": language, "bin": int(np.floor(np.clip(raw, -30, 30) / BIN))}

        return lambda texts: pa.array(map(place, texts), item)

    place = text_function("struct<language: string, bin: int>", setup)
    placed = docs.join(broadcast_if_small(known), "_id").select("toxic", place("text").alias("at"))
    counts = placed.groupBy("at.language", "at.bin", "toxic").agg(F.count(F.lit(1)).alias("n")).collect()
    return sorted((row.language, row.bin, row.toxic, row.n) for row in counts)


def scorer(spark: SparkSession, model: Model) -> Callable[..., Column]:
    """Column function: text to a toxicity score from 0 to 1; from 0.5 on a text counts as toxic."""
    shared = spark.sparkContext.broadcast(model)

    def setup():
        score = shared.value.reader.score
        return lambda texts: pa.array(map(score, texts), pa.float64())

    return text_function("double", setup)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """A model trained on the labelled part of ``docs``. Without labels of both classes it rejects nothing.

    A bounded sample gives the weights; all other labelled texts give the thresholds.
    """
    docs = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = known_labels(labels, id_col)
    chosen = training_ids(known)
    rows = training_rows(docs, chosen)
    sampled = {value: sum(toxic == value for _, toxic in rows) for value in (0, 1)}
    if not all(sampled.values()):
        model = Model()
        model.output[:], model.offset[:] = 0, -5
        return model
    model = train([text for text, _ in rows], [toxic for _, toxic in rows])
    others = known.join(F.broadcast(chosen.select("_id")), "_id", "left_anti")
    model.thresholds = thresholds(score_counts(docs, others, model), sampled)
    return model
