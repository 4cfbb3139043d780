"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Texts are compared by distinct shingles of five words. An item of n shingles is contained if
a document holds at least ``min_containment`` of them. Any ``n - needed + 1`` of its shingles
then include one that the document holds. The search takes those with the smallest hashes:
the item's MinHash sketch, whose length depends on the item's size class. A document that holds
one of them is a candidate, and the item's shingles in it are counted exactly.

Documents look up their shingles in the items' where they are read, so texts never move. The
items' shingles are broadcast in slices of a fixed size, however large the benchmark is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import stored

SHINGLE_WORDS = 5
SLICE_SHINGLES = 500_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingle(words: Column, start: Column) -> Column:
    return F.xxhash64(*[F.get(words, start + k) for k in range(SHINGLE_WORDS)])


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in lower case and without punctuation."""

    def runs(words: Column) -> Column:
        starts = F.slice(F.sequence(F.lit(0), F.size(words)), 1, F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0)))
        return F.transform(starts, lambda i: _shingle(words, i))

    # An outer array of one element binds the words, so a text is split once.
    return F.flatten(F.transform(F.array(_words(text)), runs))


def shingle_rows(docs: DataFrame) -> DataFrame:
    """One row (doc_id, digest of the text, hash) for each of a document's :func:`shingles`;
    compiled code makes them."""
    return (docs.select("doc_id", F.xxhash64("text").alias("digest"), _words(F.col("text")).alias("words"))
            .select("doc_id", "digest", "words", F.posexplode("words").alias("start", "word"))
            .where(F.col("start") <= F.size("words") - SHINGLE_WORDS)
            .select("doc_id", "digest", _shingle(F.col("words"), F.col("start")).alias("hash")))


def _item_shingles(items: DataFrame, min_containment: float) -> DataFrame:
    """One row (item, item_id, n, hash, in_sketch) for each shingle of an item."""
    top = F.pow(2.0, F.ceil(F.log2("n")))  # largest size of the item's class
    length = F.floor((1 - min_containment) * top + 1e-9) + 1
    by_hash = F.array_sort("shingles")
    return (items.select("item", "item_id", F.size("shingles").cast("bigint").alias("n"), by_hash.alias("shingles"))
            .select("item", "item_id", "n", F.posexplode("shingles").alias("place", "hash"))
            .select("item", "item_id", "n", "hash", (F.col("place") < length).alias("in_sketch")))


def find_contained(docs: DataFrame, benchmark: DataFrame, min_containment: float = 0.8) -> DataFrame:
    """Pairs of documents and benchmark items they contain: doc_id, item_id, n_shingles (of
    the item), n_shared, containment.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. Null and empty texts and items of fewer than five words match
    nothing. Repeated items count once; an item id with several texts is found by any of them.
    Of rows that share a ``doc_id``, or have none, the best match is returned. An empty table
    on either side gives no pairs.
    """
    texts = benchmark.select("item_id", F.array_distinct(shingles(F.col("text"))).alias("shingles")).distinct()
    items = texts.where(F.size("shingles") > 0).withColumn("item", F.xxhash64("item_id", "shingles"))
    shingled = stored(_item_shingles(items, min_containment), "benchmark-shingles")
    slices = -(-shingled.count() // SLICE_SHINGLES) or 1
    hits = reduce(DataFrame.union, (
        shingle_rows(docs).join(F.broadcast(shingled.where(F.pmod("hash", F.lit(slices)) == k)), "hash") for k in range(slices)))
    # Rows that share an id are told apart by their texts.
    shared = (hits.groupBy("doc_id", "digest", "item", "item_id", "n")
              .agg(F.count_distinct("hash").alias("n_shared"), F.max("in_sketch").alias("candidate")).where("candidate")
              .select("doc_id", "item_id", F.col("n").alias("n_shingles"), "n_shared", (F.col("n_shared") / F.col("n")).alias("containment"))
              .where(F.col("containment") >= min_containment))
    best = F.max(F.struct("containment", "n_shared", "n_shingles"))
    return (shared.groupBy("doc_id", "item_id").agg(best.alias("b"))
            .select("doc_id", "item_id", "b.n_shingles", "b.n_shared", "b.containment"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_containment: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns, whatever their names."""
    found = stored(find_contained(docs, benchmark, min_containment).select("doc_id").distinct(), "contaminated")
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")
