"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, from edges ``a``, ``b``.

    Two steps alternate until nothing changes: every node links its larger neighbours, then its
    smaller ones, to the smallest of all. Each result is written, so a lost executor costs little.
    Edges with a null end are ignored.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, F.col("b") > F.col("a"))
        links = stored(_to_smallest(large, F.lit(True)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _to_smallest(links: DataFrame, moved) -> DataFrame:
    """Link the moved neighbours of each node ``a``, and the node itself, to the smallest of them and it."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = links.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return near.unionByName(own).where("a != b").distinct()
