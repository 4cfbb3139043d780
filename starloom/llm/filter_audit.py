"""How the order of text filters changes what each of them removes.

Five filters each fail or pass every text, which gives a text one of 32 masks. Documents are
counted per part of the corpus and mask; only these few cells are then taken through all 120
orders of the filters. Each cell folds over the array of orders into 600 weighted steps, one
per order and place in it, and the cells of a part are summed step by step.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import stored

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = "[#$%&*|]"
WEIGHTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def text_masks(docs: DataFrame) -> DataFrame:
    """doc_id, part, digest (of the text) and mask: the filters A to D that the text fails, as bits."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, SPACE), "").alias("words"))
    counted = texts.select("doc_id", "part", "text", F.size("words").alias("n"), F.size(F.array_distinct("words")).alias("distinct"))
    fails = {
        "A": F.col("n") < MIN_WORDS,
        "B": 100 * F.col("distinct") < MIN_DISTINCT_PERCENT * F.col("n"),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length("text"),
        "D": F.col("text").rlike(SYMBOLS),
    }
    mask = sum((F.when(failed, _bit(letter)).otherwise(0) for letter, failed in fails.items()), F.lit(0))
    return counted.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask"))


def mask_cells(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and mask, filter E included: n, good and toxic.

    E fails a text that a smaller ``doc_id`` holds too. The first row of each text is found by
    digest and id together, so a text with very many copies never meets in one task.
    """
    first = masks.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    marked = masks.join(first, (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    copies = F.when(F.col("first_digest").isNull(), _bit("E")).otherwise(0)
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        *(F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(to)
          for c, to in (("quality", "good"), ("toxic", "toxic"))))
    return (marked.select("doc_id", "part", (F.col("mask") + copies).alias("mask"))
            .join(known, F.col("doc_id") == F.col("labelled"), "left").groupBy("part", "mask")
            .agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic"))))


def _number(letter: Column) -> Column:
    """Place of a filter's letter in the alphabet, from 1."""
    return F.ascii(letter) - ord("A") + 1


def _place(order: Column, step: int) -> Column:
    letter = F.substring(order, step, 1)
    bits = F.array(*(F.lit(_bit(f)) for f in FILTERS))
    return F.struct(F.lit(step).alias("step"), letter.alias("filter"), F.element_at(bits, _number(letter)).alias("bit"))


def _fails(place: Column) -> Column:
    return F.col("mask").bitwiseAND(place["bit"]) != 0


def _steps(order: Column) -> Column:
    """A cell's weights at the five steps of one order."""
    places = F.array(*(_place(order, step) for step in range(1, len(FILTERS) + 1)))
    removed_at = F.aggregate(places, F.lit(0), lambda at, p: F.when((at == 0) & _fails(p), p["step"]).otherwise(at))

    def weigh(p: Column, end: Column) -> Column:
        here = end == p["step"]
        counts = {
            "kept": ("n", (end == 0) | (end > p["step"])), "removed": ("n", here),
            "redundant": ("n", (end > 0) & (end < p["step"]) & _fails(p)), "unique_fails": ("n", F.col("mask") == p["bit"]),
            "good_lost": ("good", here), "toxic_lost": ("toxic", here)}
        return F.struct(order.alias("filter_order"), p["step"].alias("step"), p["filter"].alias("filter"),
                        *(F.when(counts[w][1], F.col(counts[w][0])).otherwise(F.lit(0)).cast("long").alias(w) for w in WEIGHTS))

    # An outer array of one element binds the step, so it is found once per order.
    return F.flatten(F.transform(F.array(removed_at), lambda end: F.transform(places, lambda p: weigh(p, end))))


def _add(a: Column, b: Column) -> Column:
    return F.struct(*(a[c].alias(c) for c in ("filter_order", "step", "filter")), *((a[w] + b[w]).alias(w) for w in WEIGHTS))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: part, filter_order, step, kept, removed,
    redundant, unique_fails, good_lost, toxic_lost, shapley.

    The filters fail a text of fewer than 50 words (A), with under 65% distinct words (B), with over
    5% capital letters (C), with a symbol such as ``#`` or ``|`` (D), or equal to the text of a
    smaller ``doc_id`` (E). ``redundant`` counts what the step's filter would have removed had no
    earlier one done so, ``unique_fails`` what no other filter fails, ``good_lost`` and
    ``toxic_lost`` the removed documents so labelled, and ``shapley`` what the filter removes over
    all orders.

    ``docs`` needs ``doc_id``, ``text`` and ``source``, which is the part; ``labels`` needs
    ``doc_id``, ``quality`` and ``toxic``; other columns are ignored. A null text is empty, a null
    source the part ''. Rows that share a ``doc_id`` aren't copies of each other; rows without one
    count as later than all others of their text. An id labelled twice has both labels. An empty
    table gives no rows.
    """
    cells = mask_cells(stored(text_masks(docs), "filter-masks"), labels)
    orders = F.array(*map(F.lit, ORDERS))
    folded = cells.select("part", F.flatten(F.transform(orders, _steps)).alias("steps"))
    # A part has 32 cells at most.
    lists = folded.groupBy("part").agg(F.collect_list("steps").alias("cells"))
    total = F.aggregate(F.slice("cells", 2, len(ORDERS)), F.element_at("cells", 1), lambda a, b: F.zip_with(a, b, _add))
    removed = F.transform(F.array(*map(F.lit, FILTERS)), lambda letter: F.aggregate(
        "steps", F.lit(0).cast("long"), lambda n, s: n + F.when(s["filter"] == letter, s["removed"]).otherwise(0)))
    return (lists.select("part", total.alias("steps")).select("part", "steps", removed.alias("by_filter"))
            .select("part", "by_filter", F.explode("steps").alias("s"))
            .select("part", "s.filter_order", "s.step", *(f"s.{w}" for w in WEIGHTS),
                    F.element_at("by_filter", _number(F.col("s.filter"))).alias("shapley")))
