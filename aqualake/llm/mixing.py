"""Mixing the sources of a corpus to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqualake.llm.texts import stored
from aqualake.operators.skew import fits_broadcast, lookup_join

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3

# Rates are whole numbers of this unit, so all sums are exact and a rerun gives the same copies.
UNIT = 1 << 24

# Newton's method ends when every source is this near to its target, as a share of it.
TOLERANCE = 1e-6
MAX_STEPS = 80

# Places between two whole copies where the running total of a source may start.
STARTS = 64

# Documents of one source and size are numbered in blocks of about so many of the corpus's documents.
BLOCK_DOCS = 1_000_000

SOURCE = ["named", "source"]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "w")
    return F.char_length(F.translate(marks, " \t\n\x0b\x0c\r", "")).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int], max_copies: int) -> DataFrame:
    """``sources`` with ``target``: all words shared by weight, up to ``max_copies`` times the words a source has.

    Weights repeat in the order of the source names. What a stopped source
    can't take is shared again by weight, until no source is above its limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("named").desc(), "source")) - 1
    cycle = F.array(*[F.lit(float(weight)) for weight in weights])
    sources = stored(sources.withColumn("weight", F.element_at(cycle, F.pmod(place, F.lit(len(weights))) + 1))
                     .withColumn("limit", F.col("source_size") * float(max_copies)), "mix-sources")
    total, share = sources.agg(F.sum("source_size"), F.sum("source_size") / F.sum("weight")).first()
    while total:
        stops = F.col("weight") * share > F.col("limit")
        stopped, weight = sources.agg(F.sum(F.when(stops, F.col("limit")).otherwise(0.0)),
                                      F.sum(F.when(stops, 0.0).otherwise(F.col("weight")))).first()
        if not weight or (total - stopped) / weight <= share:
            break
        share = (total - stopped) / weight
    return sources.withColumn("target", F.least(F.col("limit"), F.col("weight") * F.lit(share or 0.0)))


def tilted_rate(tilt: Column, size: Column, max_copies: int) -> Column:
    """Copies of a document in units: exp(tilt x size), at most ``max_copies``, which a null tilt stands for."""
    top = float(max_copies * UNIT)
    return F.coalesce(F.round(F.least(F.exp(tilt * size) * UNIT, F.lit(top))), F.lit(top)).cast("long")


def newton_step(sizes: DataFrame, state: DataFrame, max_copies: int, small: bool) -> DataFrame:
    """The next tilt of every source, and whether the one it had meets the target.

    The words a tilt takes grow with it, so each step also narrows the range
    the solution lies in; a step that leaves this range goes to its middle.
    """
    exact = "decimal(38,0)"
    rate = tilted_rate(F.col("tilt"), F.col("size"), max_copies)
    words = F.col("n") * F.col("size")
    taken = words.cast("decimal(20,0)") * rate.cast("decimal(10,0)")
    free = rate < max_copies * UNIT
    sums = (lookup_join(sizes, state, SOURCE, right_small=small, row_id=["size"]).groupBy(*state.columns)
            .agg(F.sum(taken).cast(exact).cast("double").alias("taken"),
                 F.sum(F.when(free, taken * F.col("size").cast("decimal(12,0)")).otherwise(0)).cast(exact).cast("double")
                 .alias("slope")))
    wanted = F.col("target") * UNIT
    low = F.when(F.col("taken") < wanted, F.col("tilt")).otherwise(F.col("low"))
    high = F.when(F.col("taken") >= wanted, F.col("tilt")).otherwise(F.col("high"))
    sums = (sums.withColumn("met", F.col("tilt").isNull() | (F.abs(F.col("taken") - wanted) <= TOLERANCE * wanted))
            .withColumn("low", low).withColumn("high", high))
    step = F.col("tilt") + F.try_divide(F.ln(F.try_divide(wanted, F.col("taken"))) * F.col("taken"), F.col("slope"))
    # Without an upper end a step may only grow so fast; it would land where every document is at its limit.
    step = F.least(step, F.col("low") * 4 + F.col("pace") * 4)
    inside = (step > F.coalesce("low", F.lit(float("-inf")))) & (step < F.coalesce("high", F.lit(float("inf"))))
    middle = (F.coalesce("low", F.col("high") - F.col("pace")) + F.coalesce("high", F.col("low") + F.col("pace"))) / 2
    return sums.select(*SOURCE, "target", "pace", "low", "high", "met", F.when(F.col("met"), F.col("tilt")).when(
        inside, step).otherwise(middle).alias("tilt"))


def balance(sizes: DataFrame, sources: DataFrame, max_copies: int, small: bool) -> DataFrame:
    """The tilt of every source.

    Of all rates that take a source's target in words, exp(tilt x size) has
    the least relative entropy to one copy of each document; the tilt solves
    the dual problem. A source at its limit needs no tilt: all its documents
    are taken ``max_copies`` times.
    """
    none = F.lit(None).cast("double")
    stops = F.col("target") >= F.col("limit")
    state = sources.select(*SOURCE, "target", (F.col("docs") / F.greatest("source_size", F.lit(1))).alias("pace"),
                           none.alias("low"), none.alias("high"), F.lit(False).alias("met"),
                           F.when(stops, none).otherwise(F.lit(0.0)).alias("tilt"))
    for _ in range(MAX_STEPS):
        state = stored(newton_step(sizes, state.drop("met"), max_copies, small), "mix-tilts")
        if state.where(~F.col("met")).isEmpty():
            break
    return state.select(*SOURCE, "tilt")


def whole(units: Column) -> Column:
    return F.call_function("div", units, F.lit(UNIT))


def best_starts(rated: DataFrame) -> DataFrame:
    """For every source the ``start`` of its running total whose whole copies come nearest to the target."""
    start = F.explode(F.sequence(F.lit(0), F.lit(UNIT - 1), F.lit(UNIT // STARTS)))
    before = F.col("start") + F.col("before")
    words = (whole(before + F.col("n") * F.col("rate")) - whole(before)) * F.col("size")
    tried = (rated.withColumn("start", start).groupBy(*SOURCE, "start")
             .agg(F.abs(F.sum(words) - F.max("target")).alias("miss")))
    return tried.groupBy(*SOURCE).agg(F.min_by("start", F.struct("miss", "start")).alias("start"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
                weights: Sequence[int] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How often a mix takes each document: id, source, size, source_size, target, copies and taken.

    ``size`` counts words, ``target`` is the number of words wanted from the
    document's source and ``taken`` is size times copies. Sources share the
    words of the corpus by ``weights``, given in turn to the source names in
    code point order, a null source last. Where a source must shrink its long
    documents give way first; where it must grow they are repeated first.

    Whole copies come from the rates by rounding down their running total over
    the documents of a source, from short to long, so a source misses its
    target by less than its longest document. A null text has size 0. Repeated
    rows and rows with a null id are documents of their own. An empty table
    gives an empty result; other columns are ignored.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).isNotNull().alias("named"),
                               F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mix-sizes")
    sized = sized.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(sized.count() // BLOCK_DOCS + 1)))
    group, block = [*SOURCE, "size"], [*SOURCE, "size", "block"]
    blocks = stored(sized.groupBy(*block).agg(F.count(F.lit(1)).alias("n")), "mix-blocks")
    sizes = stored(blocks.groupBy(*group).agg(F.sum("n").alias("n")), "mix-groups")
    sources = source_targets(sizes.groupBy(*SOURCE).agg(F.sum(F.col("n") * F.col("size")).alias("source_size"),
                                                        F.sum("n").alias("docs")), weights, max_copies)
    small = fits_broadcast(sources)
    known = sources.join(balance(sizes, sources, max_copies, small), SOURCE)

    # Rates in units, and their running total before each group of documents with one source and size.
    shorter = Window.partitionBy(*SOURCE).orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rated = stored(
        lookup_join(sizes, known.select(*SOURCE, "source_size", "target", "tilt"), SOURCE, right_small=small,
                    row_id=["size"])
        .withColumn("rate", tilted_rate(F.col("tilt"), F.col("size"), max_copies))
        .withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(shorter), F.lit(0))), "mix-rates")
    rated = lookup_join(rated, best_starts(rated), SOURCE, right_small=small, row_id=["size"]).drop("n")
    earlier = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(blocks.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
                    .join(rated, group)
                    .select(*block, "source_size", "target", "rate",
                            (F.col("start") + F.col("before") + F.col("earlier") * F.col("rate")).alias("before")),
                    "mix-starts")

    nth = F.row_number().over(Window.partitionBy(*block).orderBy("id"))
    placed = lookup_join(sized.withColumn("nth", nth), starts, block, row_id=["id"])
    before, rate = F.col("before"), F.col("rate")
    copies = whole(before + F.col("nth") * rate) - whole(before + (F.col("nth") - 1) * rate)
    return (placed.withColumn("copies", copies)
            .select(F.col("id").alias(id_col), F.when(F.col("named"), F.col("source")).alias("source"), "size",
                    "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
