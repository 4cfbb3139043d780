"""Keep the documents that read like trusted ones: rules plus a hashed n-gram likelihood ratio.

Two multinomials count the runs of four bytes of a text in 65,536 hash buckets: one over the
trusted texts, one over the whole corpus. A text's score is the mean, over its runs, of the log
ratio of the two, so long and short texts compare. Runs that trusted texts avoid, such as
strings of symbols, pull it down. A text is dropped if the rules reject it or if its score is
below a fixed threshold, so the verdict on a text never depends on chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import rows

RUN_BYTES = 4
BUCKET_BITS = 16
TRUSTED_TEXTS = 20_000
MIN_RATIO = -0.25
PIECE = 1 << 20  # bytes of a long text that are hashed at once

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

COUNTS_SCHEMA = "bucket int, corpus long, trusted long"
REPORT = [("n_words", "long"), ("word_chars", "long"), ("n_symbols", "long"), ("n_dup_lines", "long"),
          ("n_repeat_words", "long"), ("base_failed", "boolean"), ("ratio", "double"), ("kept", "boolean")]


def run_buckets(data: bytes) -> Iterator[np.ndarray]:
    """Hash buckets of all runs of four bytes, in pieces; shorter texts are filled up with spaces."""
    codes = np.frombuffer(data.ljust(RUN_BYTES), np.uint8)
    for start in range(0, len(codes) - RUN_BYTES + 1, PIECE):
        part = codes[start:start + PIECE + RUN_BYTES - 1].astype(np.uint32)
        n = len(part) - RUN_BYTES + 1
        runs = part[:n].copy()
        for k in range(1, RUN_BYTES):
            runs |= part[k:k + n] << np.uint32(8 * k)
        yield (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def repeated_words(words: list[bytes], run: int = REPEAT_WORDS) -> int:
    """Words inside runs of ``run`` words that the text holds twice or more, the first one included."""
    numbers: dict[bytes, int] = {}
    first = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs, counts = first, None
    for k in range(1, run):  # number the runs of k + 1 words by their first k and their last
        if len(first) <= k:
            return 0
        _, runs, counts = np.unique(runs[:len(first) - k] * len(numbers) + first[k:],
                                    return_inverse=True, return_counts=True)
        if len(counts) == len(runs):
            return 0
    edges = np.zeros(len(first) + 1, np.int64)
    starts = np.flatnonzero(counts[runs] > 1)
    edges[starts] += 1
    edges[starts + run] -= 1
    return int(np.count_nonzero(edges.cumsum() > 0))


def rule_figures(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and words in repeated runs."""
    data = text.encode()
    words = data.split()  # at ASCII white space
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (len(words), len(text) - len(data) + sum(map(len, words)), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _trusted_sample(trusted: DataFrame, size: int) -> DataFrame:
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).select(F.col("doc_id").alias("trusted_id"))


def learn_ratios(docs: DataFrame, trusted: DataFrame, trusted_texts: int = TRUSTED_TEXTS) -> np.ndarray:
    """Log ratio of every bucket's share in trusted texts to its share in all of ``docs``.

    ``trusted`` lists trusted documents by ``doc_id``. At most ``trusted_texts`` of them, the
    first by hash, form the trusted side; the corpus side always counts every text. Both shares are
    taken as counts in the trusted texts, one more each, so rare runs tell little. Without any
    trusted text all ratios are 0.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for text, is_trusted in rows(batches):
            for part in run_buckets(text.encode()):
                found = np.bincount(part, minlength=1 << BUCKET_BITS)
                counts[0] += found
                if is_trusted:
                    counts[1] += found
        held = np.flatnonzero(counts[0])
        yield pa.record_batch([pa.array(held, pa.int32()), *(pa.array(c[held]) for c in counts)],
                              names=["bucket", "corpus", "trusted"])

    sample = F.broadcast(_trusted_sample(trusted, trusted_texts))  # its size is bounded
    texts = docs.select("doc_id", "text").where("text != ''").join(sample, F.col("doc_id") == F.col("trusted_id"), "left")
    counted = (texts.select("text", F.col("trusted_id").isNotNull()).mapInArrow(count, COUNTS_SCHEMA)
               .groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).toArrow())
    both = np.zeros((2, 1 << BUCKET_BITS))
    both[:, counted.column(0).to_numpy()] = [counted.column(1).to_numpy(), counted.column(2).to_numpy()]
    expected = both[0] * (both[1].sum() / max(both[0].sum(), 1))
    return np.log((both[1] + 1) / (expected + 1))


def judge_quality(docs: DataFrame, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, ratio and kept.

    Words are what ASCII white space separates. The rules reject texts of fewer than 10 words
    and texts of which more than 20% of the words lie in runs of five words that occur twice.
    All others are kept if ``ratio``, the mean of ``ratios`` over the text, is ``min_ratio`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts count as empty
    and are rejected, with a ratio of 0. Repeated rows and rows without an id get a row each.
    """
    names = [name for name, _ in REPORT]

    def verdict(text: str) -> tuple:
        figures = rule_figures(text)
        failed = figures[0] < MIN_WORDS or 100 * figures[-1] > MAX_REPEAT_PERCENT * figures[0]
        runs = [ratios[part] for part in run_buckets(text.encode())] if text else []
        ratio = sum(float(r.sum()) for r in runs) / max(sum(map(len, runs)), 1)
        return *figures, failed, ratio, not failed and ratio >= min_ratio

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(verdict(t or "") for t in batch.column(1).to_pylist()), strict=True)
            if batch.num_rows:
                yield pa.record_batch([batch.column(0), *map(pa.array, columns)], names=["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, ", ".join([f"doc_id {kind}", *(f"{name} {kind}" for name, kind in REPORT)]))
