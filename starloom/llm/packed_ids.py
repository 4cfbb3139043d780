"""Token ids in fixed-width bit-packed files.

Every id takes the fewest bits that hold the largest id of the vocabulary. A file holds
whole documents in ascending ``doc_id`` order::

    magic "IDPACK01" | bits u32 | ids per block u32 | documents u64 | ids u64
    doc_id i64 x documents | end of each document, in ids of this file, u64 x documents
    byte offset of each block after this header u64 x (blocks + 1)
    blocks: ids, most significant bit first, each block padded to a whole byte

(integers little-endian). The offsets let a reader unpack any range of ids with numpy
without touching the rest. Files are written by the tasks through ``pyarrow.fs`` under names
of their own; the returned manifest lists those of the successful tasks, so a repeated task
never spoils the output.
"""

from __future__ import annotations

import functools
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import rows, stored, to_batches
from starloom.llm.word_pieces import WordPieces, words
from starloom.session import new_work_dir

MAGIC = b"IDPACK01"
HEADER = struct.Struct("<8sIIQQ")
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 23
MAX_WORDS = 300_000
MAX_ENDINGS = 1000

MANIFEST = "part bigint, file_no bigint, path string, documents bigint, ids bigint"
MANIFEST_ARROW = pa.schema([("part", pa.int64()), ("file_no", pa.int64()), ("path", pa.string()),
                            ("documents", pa.int64()), ("ids", pa.int64())])
INDEX_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                         ("ids_crc32", pa.int64())])


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-wide numbers, most significant bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits:]).tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f">u{bits // 8}", count).astype(np.uint32)
    flat = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits:] = flat
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The store behind a path as Spark writes it (``s3a://`` is ``s3://`` to Arrow)."""
    uri = re.sub(r"^s3[an]:", "s3:", uri)
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def write_file(path: str, doc_ids: list[int], ids: list[np.ndarray], bits: int,
               block_ids: int = BLOCK_IDS) -> None:
    flat = np.concatenate(ids) if ids else np.empty(0, np.uint32)
    blocks = [pack(flat[i:i + block_ids], bits) for i in range(0, len(flat), block_ids)]
    fs, name = file_system(path)
    with fs.open_output_stream(name) as out:
        out.write(HEADER.pack(MAGIC, bits, block_ids, len(doc_ids), len(flat)))
        out.write(np.asarray(doc_ids, "<i8").tobytes())
        out.write(np.cumsum([len(x) for x in ids], dtype="<u8").tobytes())
        out.write(np.cumsum([0, *map(len, blocks)], dtype="<u8").tobytes())
        for block in blocks:
            out.write(block)


class PackedFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        fs, name = file_system(path)
        self._file = fs.open_input_file(name)
        magic, self.bits, self.block_ids, documents, ids = HEADER.unpack(self._file.read(HEADER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} holds no packed ids")
        self.doc_ids = np.frombuffer(self._file.read(8 * documents), "<i8")
        self.ends = np.frombuffer(self._file.read(8 * documents), "<u8").astype(np.int64)
        blocks = -(-ids // self.block_ids)
        self._offsets = np.frombuffer(self._file.read(8 * (blocks + 1)), "<u8").astype(np.int64)
        self._data = HEADER.size + 16 * documents + 8 * (blocks + 1)
        self._ids = ids
        self._last: tuple[int, np.ndarray] = (-1, np.empty(0, np.uint32))

    def _block(self, number: int) -> np.ndarray:
        if self._last[0] != number:
            self._file.seek(self._data + int(self._offsets[number]))
            data = self._file.read(int(self._offsets[number + 1] - self._offsets[number]))
            count = min(self.block_ids, self._ids - number * self.block_ids)
            self._last = (number, unpack(data, count, self.bits))
        return self._last[1]

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, counted from the file's first."""
        if start >= end:
            return np.empty(0, np.uint32)
        first, last = start // self.block_ids, (end - 1) // self.block_ids
        got = [self._block(b)[max(0, start - b * self.block_ids):end - b * self.block_ids]
               for b in range(first, last + 1)]
        return got[0] if len(got) == 1 else np.concatenate(got)

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Every document: its id, its first id's place in the file, its ids."""
        start = 0
        for doc_id, end in zip(self.doc_ids.tolist(), self.ends.tolist(), strict=True):
            yield doc_id, start, self.ids(start, end)
            start = end

    def close(self) -> None:
        self._file.close()


class WordIds:
    """Ids of whole texts; the tokenizer's model encodes each distinct word once.

    Texts are cut at ASCII white space first; only a new word is searched for other white space.
    """

    def __init__(self, path: str):
        self._cut = WordPieces(path)
        self._encode = self._cut.tokenizer.model.tokenize
        self._endings: dict[str, list[int]] = {}  # ids of the full stops and commas that end words
        self.bits = max(1, (self._cut.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length())
        self._clear()

    def _clear(self) -> None:
        self._at: dict[str, int] = {}
        self._flat, self._begin, self._size = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)
        self._uses = np.empty(0, np.int64)

    def _forget_rare(self) -> None:
        """Keep the words used again since they were learned, if they are at most half of all."""
        known, uses = list(self._at), self._uses
        again = np.flatnonzero(uses > 1)
        if 2 * len(again) > MAX_WORDS:
            return self._clear()
        size = self._size[again]
        total = np.cumsum(size)
        self._flat = self._flat[np.arange(size.sum()) + np.repeat(self._begin[again] - total + size, size)]
        self._at = {known[i]: k for k, i in enumerate(again.tolist())}
        self._begin, self._size, self._uses = total - size, size, np.zeros(len(again), np.int64)

    def _learn(self, new: list[str]) -> None:
        ids: list[int] = []
        size, cut, encode, endings = [], self._cut, self._encode, self._endings
        for word in new:
            before = len(ids)
            core = word.rstrip(".,")
            letters = cut.letters(core)
            if letters is not None:
                ids += [t.id for t in encode(letters)]
                rest = word[len(core):]
            else:
                rest = word
            if rest:
                found = endings.get(rest)
                if found is None:
                    pieces = chain.from_iterable(map(cut, words(rest)))
                    found = [i for p in pieces for i in ([p] if isinstance(p, int) else [t.id for t in encode(p)])]
                    if letters is not None and len(endings) < MAX_ENDINGS:
                        endings[rest] = found
                ids += found
            size.append(len(ids) - before)
        self._at.update(zip(new, range(len(self._at), len(self._at) + len(new)), strict=True))
        sizes = np.array(size, np.int64)
        self._begin = np.concatenate([self._begin, len(self._flat) + np.cumsum(sizes) - sizes])
        self._size = np.concatenate([self._size, sizes])
        self._uses = np.concatenate([self._uses, np.zeros(len(sizes), np.int64)])
        self._flat = np.concatenate([self._flat, np.array(ids, np.uint32)])

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """Ids of each text and ``end_id``; a null text is an empty one."""
        cut = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = cut.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._at) > MAX_WORDS:
            self._forget_rare()
        places = np.array([*map(self._at.get, distinct)], np.float64)  # NaN for new words
        new = np.flatnonzero(np.isnan(places))
        if len(new):
            places[new] = np.arange(len(self._at), len(self._at) + len(new))
            self._learn([distinct[i] for i in new.tolist()])
        lengths = pc.list_value_length(cut).to_numpy().astype(np.int64)
        at = places.astype(np.int64)[coded.indices.to_numpy()]
        self._uses += np.bincount(at, minlength=len(self._uses))
        size = self._size[at]
        total = np.cumsum(size)
        flat = self._flat[np.arange(size.sum()) + np.repeat(self._begin[at] - total + size, size)]
        ends = np.append(0, total)[lengths.cumsum()]
        return np.split(np.insert(flat, ends, end_id), (ends + np.arange(1, len(cut) + 1))[:-1])


@functools.lru_cache(maxsize=2)
def words_of(path: str) -> WordIds:
    """The tokenizer with the words seen so far, kept by each Python worker."""
    return WordIds(path)


def write_token_ids(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1,
                    parts: int | None = None) -> DataFrame:
    """Encode every whole text and write the ids below ``folder``; returns the manifest.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text
    gives only ``end_id``. Rows without a ``doc_id`` can't be ordered or found and make the
    job fail. Rows that share a ``doc_id`` are all written, next to each other. An empty
    table gives an empty manifest. The manifest has one row per file: ``part`` and
    ``file_no`` in ``doc_id`` order, path, documents and ids.

    Texts are encoded where they are read; only packed ids are shuffled, by ranges of
    ``doc_id`` that hold about the same number of documents.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = np.unique(np.array(cuts, np.float64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of(tokenizer_file)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                some = batch.slice(i, 500)
                ids = words.encode(some.column(1), end_id)
                doc_ids = some.column(0)
                part = np.searchsorted(bounds, doc_ids.to_numpy(zero_copy_only=False), "left")
                yield pa.record_batch({"part": pa.array(part, pa.int32()), "doc_id": doc_ids,
                                       "ids": pa.array([pack(x, words.bits) for x in ids], pa.binary()),
                                       "n": pa.array([len(x) for x in ids], pa.int64())})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_batches(_files(rows(batches), words_of(tokenizer_file).bits, folder), MANIFEST_ARROW)

    kept = docs.select(F.when(F.col("doc_id").isNull(), F.raise_error("a document has no doc_id"))
                       .otherwise(F.col("doc_id").cast("bigint")).alias("doc_id"), "text")
    file_system(folder)[0].create_dir(file_system(folder)[1], recursive=True)
    encoded = kept.mapInArrow(encode, "part int, doc_id bigint, ids binary, n bigint")
    ordered = encoded.repartitionById(parts, "part").sortWithinPartitions("part", "doc_id", "ids")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-id-files")


def _files(records: Iterable[tuple], bits: int, folder: str) -> Iterator[tuple]:
    doc_ids: list[int] = []
    ids: list[np.ndarray] = []
    total, now, number = 0, None, 0

    def flush() -> tuple:
        path = f"{folder}/ids-{now:06d}-{number:04d}-{uuid.uuid4().hex[:12]}.bin"
        write_file(path, doc_ids, ids, bits)
        return now, number, path, len(doc_ids), total

    for part, doc_id, packed, n in records:
        if doc_ids and (part != now or total >= FILE_IDS):
            yield flush()
            number = number + 1 if part == now else 0
            doc_ids, ids, total = [], [], 0
        now = part
        doc_ids.append(doc_id)
        ids.append(unpack(packed, n, bits))
        total += n
    if doc_ids:
        yield flush()


def read_token_ids(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest back: per document its first id's place in the whole
    output, its number of ids and their CRC-32 as little-endian 32-bit integers."""
    before = Window.orderBy("part", "file_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_batches(_documents(rows(batches)), INDEX_ARROW)

    files = placed.select("path", "base").repartition(
        int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")
    return files.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _documents(files: Iterable[tuple[str, int]]) -> Iterator[tuple]:
    for path, base in files:
        packed = PackedFile(path)
        for doc_id, start, ids in packed.documents():
            yield doc_id, base + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())
        packed.close()


def index_token_ids(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Write all texts' ids below the session's shared work folder and index the files."""
    folder = new_work_dir(docs.sparkSession, "token-ids")
    return read_token_ids(write_token_ids(docs, tokenizer_file, folder, end_id))
