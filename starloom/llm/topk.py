"""Exact top-k vector search by MaxScore over shards of the candidates.

The dimensions of a query are its terms. In a shard, a term's bound is the most it can add to
any score there. Terms are ordered by bound; once a query has k scores, its weakest one is
the mark to beat, and the longest run of weak terms whose bounds can't lift a candidate over
the mark is non-essential. Essential terms are added up for all candidates of a block; the others only
for candidates that can still reach the mark. Shards keep k results per query, which a
last step merges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 1 << 14
QUERY_ROWS = 1 << 11
BLOCK_ROWS = 1 << 11
EXACT = 2.0**53


def integer_vector(vector: Column, factor: int = 256) -> Column:
    """Components as floor(factor * x), x as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("bigint"))


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _search(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """The k best rows of one shard for every query: (query_id, vec_id, score)."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    low, high = rows.min(axis=0), rows.max(axis=0)
    for query, query_id in zip(queries, query_ids, strict=True):
        bounds = np.maximum(query * low, query * high)
        terms = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # bound of the terms from each place on
        best_scores, best_ids = np.empty(0, rows.dtype), np.empty(0, ids.dtype)
        for at in range(0, len(rows), BLOCK_ROWS):
            block, block_ids = rows[at:at + BLOCK_ROWS], ids[at:at + BLOCK_ROWS]
            kept = np.flatnonzero(block_ids != query_id)
            if len(best_scores) < k:
                scores = block[kept] @ query
            else:
                mark = best_scores[-1]
                # Non-essential terms may add half of the mark at most: few candidates then need them.
                cut = max(1, int(np.argmax(rest <= mark / 2))) if mark > 0 else len(terms)
                scores = (block[:, terms[:cut]] @ query[terms[:cut]])[kept]
                alive = scores + rest[cut] > mark
                kept, scores = kept[alive], scores[alive]
                if cut < len(terms) and len(kept):
                    scores = scores + block[np.ix_(kept, terms[cut:])] @ query[terms[cut:]]
            scores, found = np.concatenate([best_scores, scores]), np.concatenate([best_ids, block_ids[kept]])
            top = np.lexsort((found, -scores))[:k]
            best_scores, best_ids = scores[top], found[top]
        yield from ((query_id, i, s) for i, s in zip(best_ids.tolist(), best_scores.tolist()))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, factor: int = 256) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows, ties to the smaller id:
    query_id, rank, vec_id, score.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors that are
    null or empty, hold null or non-finite components, or have no ``vec_id`` take no part;
    vectors of another length than the query's aren't compared with it. Every repeated row is a
    candidate of its own, but never for a query of its id, and a repeated query is answered once. An empty table
    or one without queries gives no rows. A score beyond 2^53 can't be added up exactly and makes the job fail.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    whole = usable.select(F.col("vec_id").cast("bigint"), integer_vector(F.col("embedding"), factor).alias("v"),
                          F.size("embedding").alias("width"), is_query.alias("asks"))
    shards = max(1, -(-whole.count() // SHARD_ROWS))
    candidates = whole.withColumn("shard", F.pmod(F.xxhash64("vec_id", "v"), F.lit(shards)))
    asked = whole.where("asks").dropDuplicates(["vec_id"])
    groups = max(1, -(-asked.count() // QUERY_ROWS))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(groups)))
    left = asked.withColumn("shard", F.explode(F.sequence(_long(0), _long(shards - 1))))
    right = candidates.withColumn("block", F.explode(F.sequence(_long(0), _long(groups - 1))))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(queries) and len(rows):
            q, r = (np.stack(x["v"].to_numpy()).astype(np.float64) for x in (queries, rows))
            if q.shape[1] * max(1, np.abs(q).max()) * max(1, np.abs(r).max()) >= EXACT:
                raise OverflowError("components are too large for exact scores")
            found = list(_search(q, queries["vec_id"].to_numpy(), r, rows["vec_id"].to_numpy(), k))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["shard", "block", "width"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
