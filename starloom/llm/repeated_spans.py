"""Remove every byte covered by a long string that also occurs elsewhere in the corpus.

All texts together don't fit one suffix array, so strings that can be equal are brought together:

1. Every string of ``length`` bytes is led by an anchor, the place of the smallest hash of 64
   bytes inside it. Equal strings have equal anchors. Neighbouring strings with one anchor form
   a segment.
2. Segments are counted by their contents. Those that occur twice are covered as a whole; those
   whose anchor occurs nowhere else are unique. Neither needs its text again.
3. For the rest, one copy of each segment is sorted with the others of its anchor in a suffix
   array, whose neighbours with a common prefix of ``length`` bytes are repeats.
   An anchor with very many different segments is counted string by string instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.suffix_array import common_prefixes, suffix_array
from starloom.llm.tables import rows, stored, to_batches

ANCHOR_BYTES = 64
PIECE_BYTES = 1 << 19
BLOCK_BYTES = 1 << 18
MAX_SEGMENTS = 20_000
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
SYMBOLS = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class RollingHash:
    """Hashes of any substrings of one text, from sums over its bytes modulo 2^64."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._powers) <= len(data):
            size = max(PIECE_BYTES * 2, len(data) + 1)
            for name, base in (("_powers", BASE), ("_inverse", INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.cumprod(steps, dtype=np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(SYMBOLS[data] * self._powers[:len(data)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self._sums[end] - self._sums[start]) * self._inverse[start]
        x = (x ^ (x >> np.uint64(32))) * GOLDEN
        return x ^ (x >> np.uint64(29))

    def every(self, width: int) -> np.ndarray:
        """Hashes of all substrings of one width."""
        x = (self._sums[width:] - self._sums[:-width]) * self._inverse[:len(self._sums) - width]
        x = (x ^ (x >> np.uint64(32))) * GOLDEN
        return x ^ (x >> np.uint64(29))


def segments(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, content hash, first string and number of strings of each segment.

    A long text is taken in pieces; cutting a segment there only makes two of it.
    """
    width = length - ANCHOR_BYTES + 1
    for at in range(0, max(0, len(text) - length + 1), PIECE_BYTES):
        data = np.frombuffer(text, np.uint8, min(PIECE_BYTES + length - 1, len(text) - at), at)
        hashes = RollingHash(data)
        grams = hashes.every(ANCHOR_BYTES)
        # The low bits hold the place, so the smallest value also tells where it is.
        low = np.uint64((1 << 20) - 1)
        best = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        reach = 1
        while reach < width:
            step = min(reach, width - reach)
            best = np.minimum(best[:-step], best[step:])
            reach += step
        anchors = (best & low).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        count = np.diff(np.append(first, len(anchors)))
        yield grams[anchors[first]], hashes(first, first + count + length - 1), first + at, count


SEGMENTS = "key bigint, anchor bigint, content bigint, start int, strings int"
SPANS_ARROW = pa.schema([("key", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
TEXT_ARROW = pa.schema([("anchor", pa.int64()), ("key", pa.int64()), ("start", pa.int32()), ("once", pa.bool_()), ("piece", pa.binary())])
STRINGS_ARROW = pa.schema([("one", pa.int64()), ("two", pa.int64()), ("key", pa.int64()), ("start", pa.int32())])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every text without the bytes that repeated strings cover: doc_id, n_bytes, n_removed, n_spans, kept (the
    remaining bytes) and kept_sha256.

    A byte goes if a string of ``length`` bytes that covers it also starts elsewhere in any text, its own
    included; overlaps count, and matches never cross texts. ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored. A null or empty text has 0 bytes and loses none. Repeated rows are copies of each
    other. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for anchor, content, start, count in segments(text.encode(), length):
                    yield pa.record_batch([pa.array(np.full(len(start), key)), pa.array(anchor.view(np.int64)),
                                           pa.array(content.view(np.int64)), pa.array(start.astype(np.int32)),
                                           pa.array(count.astype(np.int32))], names=["key", "anchor", "content", "start", "strings"])

    long = texts.where(F.octet_length("text") >= length).select("key", "text")
    found = stored(long.mapInArrow(cut, SEGMENTS), "segments")
    kinds = stored(found.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "strings")).alias("one")), "segment-kinds")
    whole = found.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "key", "start", (F.col("start") + F.col("strings") + length - 1).alias("end"))
    crowded = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ = (kinds.join(crowded, "anchor").select("one.key", F.struct(
        "one.start", "one.strings", "anchor", (F.col("n") == 1).alias("once"), (F.col("kinds") > MAX_SEGMENTS).alias("many")).alias("s"))
        .groupBy("key").agg(F.collect_list("s").alias("wanted")))
    wanted = stored(long.dropDuplicates(["key"]).join(open_, "key").select("key", "text", "wanted").mapInArrow(
        _pieces_of(length), "anchor bigint, key bigint, start int, once boolean, many boolean, piece binary"), "segment-texts")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_batches(_repeats(rows(batches), length), SPANS_ARROW)

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # sorting costs more than its bytes tell
    some = (wanted.where("not many").select("anchor", "key", "start", "once", "piece").repartition(tasks, "anchor")
            .sortWithinPartitions("anchor").mapInArrow(match, "key bigint, start int, end int"))
    spans = stored(whole.unionByName(some).unionByName(_counted_strings(wanted.where("many"), length))
                   .groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")


def _pieces_of(length: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*list(TEXT_ARROW)[:4], ("many", pa.bool_()), ("piece", pa.binary())])
        records = ((s["anchor"], key, s["start"], s["once"], s["many"], data[s["start"]:s["start"] + s["strings"] + length - 1])
                   for key, text, wanted in rows(batches) for data in [text.encode()] for s in wanted)
        yield from to_batches(records, schema)

    return pieces


def _counted_strings(wanted: DataFrame, length: int) -> DataFrame:
    """Repeats among the segments of crowded anchors, by two hashes of every string."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, start, piece in rows(batches):
            data = np.frombuffer(piece, np.uint8)
            one, two = RollingHash(data).every(length), RollingHash(data ^ 0x55).every(length)
            yield pa.record_batch([pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(np.full(len(one), key)),
                                   pa.array(np.arange(start, start + len(one), dtype=np.int32))], schema=STRINGS_ARROW)

    every = wanted.select("key", "start", "piece").mapInArrow(strings, "one bigint, two bigint, key bigint, start int")
    twice = every.groupBy("one", "two").count().where("count > 1").drop("count")
    return every.join(twice, ["one", "two"]).select("key", "start", (F.col("start") + length).alias("end"))


def _repeats(records: Iterable[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """Covered spans of the segments that occur once, from blocks of whole anchors."""
    block: list[tuple] = []
    size = 0
    for _, same in groupby(records, key=lambda r: r[0]):
        own = list(same)
        if block and size + sum(len(r[4]) for r in own) > BLOCK_BYTES:
            yield from _block_repeats(block, length)
            block, size = [], 0
        block += own
        size += sum(len(r[4]) for r in own)
    if block:
        yield from _block_repeats(block, length)


def _block_repeats(block: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    data = b"\xff".join(r[4] for r in block)  # no UTF-8 text holds this byte
    order = suffix_array(data, length)
    same = common_prefixes(data, order, length)
    repeated = np.zeros(len(data) + 1, bool)
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    begin = 0
    for _, key, start, once, piece in block:
        if once:
            hits = repeated[begin:begin + max(0, len(piece) - length + 1)]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hits, [False]])))
            for a, b in edges.reshape(-1, 2).tolist():
                yield key, start + a, start + b + length - 1
        begin += len(piece) + 1


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            data, kept, removed, runs, end = text.encode(), [], 0, 0, -1
            at = 0
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                if span[0] > at or end < 0:
                    kept.append(data[at:span[0]])
                    runs += 1
                    at = span[0]
                if span[1] > at:
                    removed += span[1] - at
                    at = span[1]
                end = at
            kept.append(data[at:])
            rest = b"".join(kept)
            out.append((len(data), removed, runs, rest, hashlib.sha256(rest).hexdigest()))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        yield pa.record_batch([batch.column(0), *[pa.array([r[i] for r in out], t) for i, t in enumerate(types)]],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])
