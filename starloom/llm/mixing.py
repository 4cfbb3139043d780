"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words. A document's expected number of copies is its source's
target over the source's size: the whole part is certain, the rest is the probability of one
more copy. These extra copies are drawn by order sampling: documents are ranked by their
random odds over their inclusion odds, and a source takes the lowest ranks until its target
is reached, so the sample has a fixed size in words. Random numbers are hashes of the
document's id, so a rerun draws the same mix.

Ranks are cut without sorting a source: sums per rank interval find the interval in which
the target falls, twice over, and only the documents of that last interval are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
BREAKS = " \t\n\x0b\x0c\r"
INTERVALS = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    kept = F.btrim(text, F.lit(BREAKS))
    return F.when(F.length(kept) > 0, F.size(F.split(kept, WORD_BREAK))).otherwise(0).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_copies: float) -> DataFrame:
    """Targets per source from (source, source_size), one row per source.

    The sources share ``share`` times all words by weight; none gets more than
    ``max_copies`` times its size, and what it can't take goes to the others by weight.
    Sources are served in the order in which they fill up as the shares grow: one is full if
    its limit is below its share of what the earlier ones left.
    """
    alphabetical = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(alphabetical) - 1) % len(weights) + 1).cast("int"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (sizes.withColumn("weight", weight)
            .withColumn("limit", max_copies * F.col("source_size"))
            .withColumn("level", level)
            .withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
            .withColumn("level", F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "level")))
                        .over(everyone)["level"])
            .select("source", "source_size",
                    F.when(F.col("open"), F.col("level") * F.col("weight")).otherwise(F.col("limit")).alias("target")))


def _random(seed: int) -> Column:
    """A number above 0 and below 1 that depends on the document's id alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 12) + 0.5) / float(1 << 52)


def _rank(u: Column, chance: Column) -> Column:
    """Random odds over inclusion odds, brought into 0 to 1 without changing the order."""
    ratio = u / (1 - u) * (1 - chance) / chance
    return F.when(chance > 0, ratio / (1 + ratio))


def _cut(units: DataFrame, start: Column, width: float) -> DataFrame:
    """Per source, the interval of ranks in which its missing words are reached."""
    step = F.least(F.floor((F.col("rank") - start) / width), F.lit(INTERVALS - 1))
    sums = units.groupBy("source", "rest", start.alias("low"), step.alias("step")).agg(F.sum("size").alias("words"))
    ranks = Window.partitionBy("source").orderBy("step")
    return (sums.withColumn("sum", F.sum("words").over(ranks))
            .where((F.col("sum") > F.col("rest")) & (F.col("sum") - F.col("words") <= F.col("rest")))
            .select("source", (F.col("low") + F.col("step") * width).alias("low"),
                    (F.col("rest") - F.col("sum") + F.col("words")).alias("rest")))


def _inside(units: DataFrame, cut: DataFrame, width: float) -> DataFrame:
    a, b = units.drop("rest").alias("a"), cut.alias("b")
    return (a.join(b, F.col("a.source").eqNullSafe(F.col("b.source")))
            .where((F.col("rank") >= F.col("b.low")) & (F.col("rank") < F.col("b.low") + width))
            .select("a.source", "rank", "size", "rest", "b.low"))


def _selection(docs: DataFrame, weights, share, max_copies, seed: int) -> DataFrame:
    """Per source: target, certain copies, the rank below which documents get one more, and
    the rank of the single document whose size fits the words still missing best."""
    sized = stored(docs.select("source", _random(seed).alias("u"), word_count(F.col("text")).alias("size"))
                   .groupBy("source", "u").agg(F.sum("size").alias("size")), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sources, weights, share, max_copies)
                     .withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                 .otherwise(0))
                     .withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
                     .withColumn("chance", F.when(F.col("source_size") > 0, F.col("rest") / F.col("source_size"))
                                 .otherwise(0.0)), "mix-targets")
    t = targets.select(F.col("source").alias("s"), "rest", "chance")
    units = (sized.where("size > 0").join(t, F.col("source").eqNullSafe(F.col("s"))).where("chance > 0")
             .select("source", _rank(F.col("u"), F.col("chance")).alias("rank"), "size", "rest"))
    coarse = _cut(units, F.lit(0.0), 1 / INTERVALS)
    part = _inside(units, coarse, 1 / INTERVALS)
    fine = _cut(part, F.col("low"), 1 / INTERVALS**2)
    last = _inside(part, fine, 1 / INTERVALS**2)
    ranks = Window.partitionBy("source").orderBy("rank")
    cuts = stored(last.withColumn("sum", F.sum("size").over(ranks)).where("sum > rest")
                  .groupBy("source").agg(F.min(F.struct("rank", (F.col("rest") - F.col("sum") + F.col("size")).alias("gap")))
                                         .alias("cut"))
                  .select(F.col("source").alias("s"), "cut.rank", "cut.gap"), "mix-cuts")
    c = cuts.select("s", F.col("rank").alias("below"), "gap")
    fit = F.abs(F.col("size") - F.col("gap"))
    extra = (units.join(c, F.col("source").eqNullSafe(F.col("s"))).where((F.col("rank") >= F.col("below")) & (fit < F.col("gap")))
             .groupBy("source").agg(F.min(F.struct(fit.alias("fit"), "rank"))["rank"].alias("extra"))
             .withColumnRenamed("source", "x"))
    return stored(targets.join(c, F.col("source").eqNullSafe(F.col("s")), "left")
                  .join(extra, F.col("source").eqNullSafe(F.col("x")), "left")
                  .select("source", "source_size", "target", "copies", "chance", "below", "extra"), "mix-selection")


def draw_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                max_copies: int = 2, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with one more column, the struct ``mix``: size, source_size, target, copies.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Sources in code point order, null
    last, take ``weights`` in turn. Null and empty texts have size 0 and add nothing. Rows
    that share a ``doc_id`` and source, or have none, are drawn together. An empty table
    gives an empty result. Only one row per source is joined to the documents.
    """
    chosen = _selection(docs, weights, share, max_copies, seed).select(F.struct("*").alias("_of"))
    rank = _rank(_random(seed), F.col("_of.chance"))
    more = (F.col("_of.chance") > 0) & (F.col("_of.below").isNull() | (rank < F.col("_of.below"))
                                        | F.coalesce(rank == F.col("_of.extra"), F.lit(False)))
    mix = F.struct(word_count(F.col("text")).alias("size"), F.col("_of.source_size"), F.col("_of.target"),
                   (F.col("_of.copies") + more.cast("int")).cast("bigint").alias("copies"))
    return (docs.join(chosen, docs["source"].eqNullSafe(F.col("_of.source")))
            .select(*[docs[c] for c in docs.columns if c != "mix"], mix.alias("mix")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`draw_copies` takes it."""
    drawn = draw_copies(docs, **options)
    return (drawn.where("mix.copies > 0")
            .withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).drop("mix"))


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes."""
    return draw_copies(docs.select("doc_id", "text", "source"), **options).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
