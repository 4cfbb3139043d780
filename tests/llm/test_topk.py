"""Exact vector search against all inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starloom.llm import topk


def test_top_k(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 70)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(240, 8)) * np.array([1, 1, .5, .3, .1, .1, .05, .01])).round(2)
    vectors[7] = vectors[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(300, None), (350, [float("nan")] * 8), (400, [1.0, None] * 4)]
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(vectors * 256).astype(int)
    want = set()
    for q in range(0, 240, 50):
        scores = whole @ whole[q]
        best = sorted((-scores[i], i) for i in range(240) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want
    assert topk.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") == 0).count() == 0
