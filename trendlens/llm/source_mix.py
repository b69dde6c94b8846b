"""Mixing sources to target weights by Pareto order sampling.

Sources get shares of a word budget by weight. A source asked for more
than it has repeats documents: whole copies every document gets for
certain, and the fraction left is the chance of one copy more. Pareto
order sampling draws that copy: each document has a random number u and
an inclusion chance p, documents are ranked by the odds of u over the odds
of p, and the first ones are taken. The sample is closed where the words
taken come nearest to the words wanted, so its size is fixed in words.

A document's chance can differ from its source's mean through a weight
column (for example a quality score): its copies are in proportion to it.

Ranks are summed in two steps, over narrow rank slices and inside the one
slice where the sample closes, so that no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.columns import free_name
from trendlens.session import written

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096


def word_count(text: str) -> Column:
    """Runs of characters other than space and \\t to \\r; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: float = 3.0) -> DataFrame:
    """(source, source_size, target): the budget's share of each row of sizes (source, source_size).

    Sources ordered by code point, null last, take the weights in turn.
    The shares add up to all sizes; a source takes at most max_copies times
    its size, and what it can't take goes to the others by weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(rank, F.lit(len(weights))) + 1).cast("int"))
    # A source is full once the rate (words for each unit of weight) reaches limit / weight. In the order of that
    # ratio the full sources come first, and the rate of the rest is what is left over their weight.
    limit = F.col("source_size") * F.lit(max_copies)
    order = Window.orderBy(F.col("ratio"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    rated = (
        sizes.select("source", "source_size", weight.alias("weight"), limit.alias("limit"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("full_before", F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("weight_left", F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("budget", F.sum("source_size").over(everything))
        .withColumn("rate", (F.col("budget") - F.coalesce("full_before", F.lit(0.0))) / F.col("weight_left"))
        .withColumn("final_rate", F.max(F.when(F.col("rate") <= F.col("ratio"), F.col("rate"))).over(everything))
    )
    target = F.least(F.col("limit"), F.col("weight") * F.coalesce("final_rate", "ratio"))
    return rated.select("source", "source_size", target.alias("target"))


def _random(id_col: str, seed: int) -> Column:
    """A number between 0 and 1 that depends on the id and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + F.lit(0.5)) * F.lit(2.0**-53)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_copies: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weight_col: str | None = None,
    seed: int = 17,
) -> DataFrame:
    """(id, source, size, source_size, target, copies) for every row of docs.

    size counts words, target is the words wanted of the row's source and
    copies how often the mix takes the row, at most max_copies. With
    weight_col, a row's expected copies follow that column (null and
    negative count as 0) instead of being equal within a source.

    A null source is a source of its own. Texts without words have size 0;
    they take part in the ranking and change no total. Rows that repeat an
    id draw the same random number. Reruns give the same result.
    """
    own = F.lit(1.0) if weight_col is None else F.greatest(F.coalesce(F.col(weight_col).cast("double"), F.lit(0.0)), F.lit(0.0))
    rows = written(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"), own.alias("own")
        ),
        "sizes",
    )
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("own")).alias("own_size"))
    targets = source_targets(sums, weights, max_copies).withColumnRenamed("source", "of")
    rates = sums.join(targets.drop("source_size"), F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "source_size", "target", F.coalesce(F.try_divide("target", "own_size"), F.lit(0.0)).alias("rate")
    )
    expected = F.least(F.col("own") * F.col("rate"), F.lit(float(max_copies)))
    u = _random("id", seed)
    chance = F.col("expected") - F.col("whole")
    # q / (1 + q) of the Pareto rank q = odds(u) / odds(p), which keeps the order and lies between 0 and 1.
    place = (u * (1 - chance)) / (u * (1 - chance) + (1 - u) * chance)
    drawn = written(
        rows.join(rates, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("expected", expected)
        .withColumn("whole", F.floor("expected"))
        .withColumn("place", F.when(F.col("whole") < max_copies, place))
        .withColumn("slice", F.least(F.floor(F.col("place") * SLICES), F.lit(SLICES - 1)))
        .select("id", "source", "size", "source_size", "target", "whole", "place", "slice"),
        "ranked",
    )
    # Words that whole copies leave open, and where in the ranking each slice begins.
    certain = drawn.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    slices = drawn.where(F.col("slice").isNotNull()).groupBy("source", "target", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    opened = (
        slices.join(certain.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("open", F.col("target") - F.col("certain") - F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .select("of", F.col("slice").alias("of_slice"), "open", "words")
    )
    at = drawn.join(
        opened, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("of_slice")), "left"
    ).drop("of", "of_slice")
    result = ["id", "source", "size", "source_size", "target", "whole"]
    settled = F.col("open").isNull() | (F.col("open") <= 0) | (F.col("open") >= F.col("words"))
    decided = at.where(settled).select(
        *result, (F.col("whole") + F.coalesce((F.col("open") > 0).cast("long"), F.lit(0))).alias("copies")
    )
    # The slice where the sample closes: a row is taken if more than half of it fits.
    before = Window.partitionBy("source", "slice").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    fits = F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("size") / 2 <= F.col("open")
    closing = at.where(~settled).select(*result, (F.col("whole") + fits.cast("long")).alias("copies"))
    return _corrected(written(decided.unionByName(closing), "drawn"), max_copies)


def _corrected(drawn: DataFrame, max_copies: float) -> DataFrame:
    """Bring each source's words nearer to its target by one document, drawn or dropped.

    The sample closes on a whole document, which in a small source can be
    a good part of the target. Of all single changes (one copy more, or
    the drawn copy taken back) the one that leaves the smallest gap is made.
    """
    gaps = drawn.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    change = F.when(F.col("copies") > F.col("whole"), -1).when(F.col("copies") + 1 <= max_copies, 1).otherwise(0)
    moved = drawn.join(gaps.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    left = F.abs(F.col("gap") - change * F.col("size"))
    best = (
        moved.where(left < F.abs("gap"))
        .groupBy("source")
        .agg(F.min(F.struct(left.alias("left"), F.col("id"), change.alias("change"))).alias("best"))
        .select(F.col("source").alias("of"), F.col("best.id").alias("of_id"), F.col("best.change").alias("change"))
    )
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("id") == F.col("of_id"))
    return drawn.join(best, same, "left").select(
        "id", "source", "size", "source_size", "target", (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """The rows of docs, each as often as the mix takes it. Rows that repeat an id are all taken as often."""
    of, times, copy = (free_name(docs, x) for x in ("of", "times", "copy"))
    copies = mix_sources(docs, id_col=id_col, **how).groupBy("id").agg(F.max("copies").alias(times))
    chosen = copies.where(F.col(times) > 0).withColumnRenamed("id", of)
    repeated = docs.join(chosen, docs[id_col].eqNullSafe(chosen[of]))
    return repeated.withColumn(copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(times)))).select(*docs.columns)
