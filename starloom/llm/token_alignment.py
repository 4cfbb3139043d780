"""Align the tokens of two tokenizers and count which of them cover the same bytes.

Both tokenizers cut the same bytes, so each text has two ascending lists of byte offsets where
tokens end. Their common offsets cut the tokens into groups. They are found by a galloping
intersection: the shorter list drives, each of its ends leaping ahead in the longer one by
doubling steps, then halving the last leap. Ranks in the two lists slice the groups.

A pair of tokens from one group is a link. How many documents hold a link is counted once per
block of documents, two megabytes of text, so frequent pairs travel once per block and never
once per document.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.tables import rows, stored

# How a byte-level tokenizer cuts a text before it merges bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
KEPT_WORDS = 300_000
KEPT_TOKENS = 2_000_000  # of the kept words; a text without spaces is one word
STRIDE = 16
CHUNK_BYTES = 1 << 19
BLOCK_BYTES = 1 << 21
# Spark reads a row group of so few rows whole, so each holds a block or two. Parquet's writer looks at its size after
# every hundredth row unless told otherwise.
BLOCK_FILES = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1", "parquet.block.size": str(1 << 20)}
PAIR_BITS = 20  # of a pair's code, for the second tokenizer's id


def gallop(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For every value of ``short`` the number of values in ``long`` below it; both ascend.

    Every sixteenth value is placed first, by the same search, and the others start from there.
    """
    if not len(short):
        return np.zeros(0, np.int64)
    low = np.zeros(len(short), np.int64)
    if len(short) > STRIDE:
        low = np.repeat(gallop(short[::STRIDE], long), STRIDE)[:len(short)]
    padded = np.append(long, np.iinfo(long.dtype).max)
    end, step = len(long), 1
    high = low.copy()
    ahead = np.arange(len(short))
    while len(ahead := ahead[padded[high[ahead]] < short[ahead]]):  # those that leap on
        low[ahead] = high[ahead] + 1
        high[ahead] = np.minimum(high[ahead] + step, end)
        step *= 2
    while len(ahead := np.flatnonzero(low < high)):
        middle = (low[ahead] + high[ahead]) // 2
        below = padded[middle] < short[ahead]
        low[ahead[below]] = middle[below] + 1
        high[ahead[~below]] = middle[~below]
    return low


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks in ``a`` and in ``b`` of the values that both ascending lists hold."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    at = gallop(a, b)
    both = np.flatnonzero(np.append(b, -1)[at] == a)
    return both, at[both]


def _spread(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of several runs of the given lengths."""
    return np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)


class TokenizerPair:
    """A byte-level tokenizer from a rank file and a sentencepiece model, with their tokens' bytes."""

    def __init__(self, rank_file: str, piece_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.first_bytes[rank] = token
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second.vocab_size())]
        self.sizes = [np.array(list(map(len, table)), np.int64) for table in (self.first_bytes, self.second_bytes)]
        # Each id with the marks that may follow it in a written list of groups.
        self.written = [f"{i}{mark}" for table, marks in ((self.first_bytes, ",|"), (self.second_bytes, ",;"))
                        for i in range(len(table)) for mark in marks]
        self.second_written = 2 * len(self.first_bytes)
        if any("▁" in piece.lstrip("▁") for piece in map(self.second.id_to_piece, range(self.second.vocab_size()))):
            raise ValueError("only models whose pieces end before a space can be used word by word")
        self._forget()

    def _forget(self) -> None:
        """Start without any known word."""
        self.numbers: dict[str, int] = {}
        self.changed = np.zeros(0, bool)
        self.ids, self.counts, self.starts = ([np.zeros(0, np.int64)] * 2 for _ in range(3))

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def _learn(self, words: list[str]) -> None:
        """Keep the tokens of new words, each with a space before it."""
        edges = [not w or w[0].isspace() or w[-1].isspace() for w in words]
        alone = [w for w, edge in zip(words, edges) if edge]
        joined = [w for w, edge in zip(words, edges) if not edge]
        first = [self.first.encode_to_numpy(" " + w, disallowed_special=()) for w in alone]
        counts = [np.array(list(map(len, first)), np.int64)]
        if joined:  # one call for all; the offsets where words end cut its tokens
            first.append(self.first.encode_to_numpy(" " + " ".join(joined), disallowed_special=()))
            stops = np.array([len(w.encode()) + 1 for w in joined]).cumsum()
            ends = np.searchsorted(self.sizes[0][first[-1]].cumsum(), stops, "right")
            counts.append(np.diff(ends, prepend=0))
        words = alone + joined
        second = self.second.encode(words, num_threads=1)
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.changed = np.append(self.changed, [
            b"".join(map(self.second_bytes.__getitem__, ids)) != b" " + w.encode() for w, ids in zip(words, second)])
        self.ids = [np.concatenate([self.ids[0], *first]).astype(np.int64),
                    np.append(self.ids[1], np.fromiter(chain.from_iterable(second), np.int64))]
        self.counts = [np.concatenate([self.counts[0], *counts]), np.append(self.counts[1], np.array(list(map(len, second)), np.int64))]
        self.starts = [c.cumsum() - c for c in self.counts]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For both, all ids and their number per text; none if the text is empty or the second
        tokenizer changes its bytes. The first maps every byte to a token, so it never does.

        Neither joins bytes across a single space between two words, so each word is encoded once.
        """
        if len(self.numbers) > KEPT_WORDS or max(map(len, self.ids)) > KEPT_TOKENS:
            self._forget()
        words = [WORD_BREAK.split(t) if t else [] for t in texts]
        if new := {w for some in words for w in some}.difference(self.numbers):
            self._learn(list(new))
        which = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64)
        text = np.repeat(np.arange(len(texts)), list(map(len, words)))
        whole = ~np.isin(text, text[self.changed[which]])
        which, text = which[whole], text[whole]
        encoded = []
        for ids, counts, starts in zip(self.ids, self.counts, self.starts):
            per_text = np.zeros(len(texts), np.int64)
            np.add.at(per_text, text, counts[which])
            encoded.append((ids[np.repeat(starts[which], counts[which]) + _spread(counts[which])], per_text))
        return encoded


@functools.lru_cache(maxsize=2)
def tokenizer_pair(rank_file: str, piece_file: str) -> TokenizerPair:
    """The loaded tokenizers, kept by each Python worker for its later tasks."""
    return TokenizerPair(rank_file, piece_file)


class Chunk(NamedTuple):
    """Aligned texts: figures per text, and per text its distinct links with their numbers."""

    figures: list[np.ndarray]  # n_a, n_b, n_groups, n_links
    groups: list[str]
    text: np.ndarray
    pair: np.ndarray
    links: np.ndarray


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of each group's distinct tokens, by group."""
    keys, counts = np.unique(group << PAIR_BITS | ids, return_counts=True)
    return keys >> PAIR_BITS, keys & ((1 << PAIR_BITS) - 1), counts


def _digests(pair: TokenizerPair, ids: tuple[np.ndarray, ...], counts: list[np.ndarray], text_groups: np.ndarray) -> list[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; '' for texts without any."""
    ends = [c.cumsum() for c in counts]
    order = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    for which, before in ((0, ends[1] - counts[1]), (1, ends[0])):  # tokens of the other side that come first
        codes = 2 * ids[which]
        codes[ends[which] - 1] += 1
        order[np.arange(len(codes)) + np.repeat(before, counts[which])] = codes + which * pair.second_written
    written = list(map(pair.written.__getitem__, order.tolist()))
    stops = np.append(0, ends[0] + ends[1])[text_groups.cumsum()].tolist()
    return [hashlib.sha256("".join(written[start:stop])[:-1].encode()).hexdigest() if stop > start else ""
            for start, stop in zip([0, *stops], stops)]


def align(pair: TokenizerPair, texts: list[str | None]) -> Chunk:
    """Align all tokens of several texts at once."""
    ids, per_text = zip(*pair.encode([t or "" for t in texts]), strict=True)
    at = common_ends(*(sizes[i].cumsum() for sizes, i in zip(pair.sizes, ids, strict=True)))
    counts = [np.diff(ranks, prepend=-1) for ranks in at]  # tokens per group
    owner = np.repeat(np.arange(len(texts)), per_text[0])[at[0]]  # text of each group
    text_groups = np.bincount(owner, minlength=len(texts))
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, owner, counts[0] * counts[1])

    # Every distinct first token of a group meets every distinct second one; a repeated token counts in the weight.
    groups = np.arange(len(owner))
    (group_a, a, n_a), (group_b, b, n_b) = (_distinct(np.repeat(groups, c), i) for c, i in zip(counts, ids, strict=True))
    in_group = np.bincount(group_b, minlength=len(groups))
    partners = in_group[group_a]
    meets = np.repeat((in_group.cumsum() - in_group)[group_a], partners) + _spread(partners)
    code = (np.repeat(a, partners) << PAIR_BITS) | b[meets]
    text = np.repeat(owner[group_a], partners)
    order = np.lexsort((code, text))
    code, text = code[order], text[order]
    new = np.flatnonzero(np.diff(code, prepend=-1) | np.diff(text, prepend=-1))
    weights = (np.repeat(n_a, partners) * n_b[meets])[order]
    links = np.add.reduceat(weights, new) if len(new) else weights
    return Chunk([*per_text, text_groups, n_links], _digests(pair, ids, counts, text_groups), text[new], code[new], links)


BLOCK = ("block long, doc_ids array<{id}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
         "groups_sha256 array<string>, pairs array<long>, pair_docs array<long>, link_docs array<int>, link_pairs array<int>, "
         "links array<long>")
RESULT = ("doc_id {id}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _chunks(records: Iterable[tuple], most: int) -> Iterator[list[tuple]]:
    """Lists of (doc_id, text) with about ``most`` characters, one row at least."""
    part, size = [], 0
    for record in records:
        part.append(record)
        size += len(record[1] or "") + 100
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part


def _block(number: int, doc_ids: list, chunks: list[Chunk], kind: pa.DataType) -> pa.RecordBatch:
    """One row with all documents of a block and their links to the block's distinct pairs."""
    firsts = np.cumsum([0] + [len(c.groups) for c in chunks])
    pairs, places, held = np.unique(np.concatenate([c.pair for c in chunks]), return_inverse=True, return_counts=True)
    columns = {
        "block": number, "doc_ids": pa.array(doc_ids, kind),
        **{name: np.concatenate([c.figures[k] for c in chunks]) for k, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
        "groups_sha256": [g for c in chunks for g in c.groups], "pairs": pairs, "pair_docs": held,
        "link_docs": np.concatenate([c.text + first for c, first in zip(chunks, firsts)]).astype(np.int32),
        "link_pairs": places.astype(np.int32), "links": np.concatenate([c.links for c in chunks])}
    lists = {k: v if k == "block" else pa.array(v) for k, v in columns.items()}
    return pa.record_batch({k: pa.array([v], pa.int64()) if k == "block" else pa.ListArray.from_arrays([0, len(v)], v)
                            for k, v in lists.items()})


def aligned_blocks(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """Blocks of aligned documents, a row each."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(rank_file, piece_file)
        kinds: list[pa.DataType] = []

        def records():
            for batch in batches:
                kinds[:] = [batch.schema.field(0).type]
                yield from rows([batch])

        number = TaskContext.get().partitionId() << 32
        for k, part in enumerate(_chunks(records(), BLOCK_BYTES)):
            chunks = [align(pair, [text for _, text in some]) for some in _chunks(part, CHUNK_BYTES)]
            yield _block(number + k, [doc_id for doc_id, _ in part], chunks, kinds[0])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(blocks, BLOCK.format(id=kind))


def _link_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each block, with the counts of their links added up."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].values for name in batch.schema.names}
            doc, pair, links = (row[c].to_numpy() for c in ("link_docs", "link_pairs", "links"))
            sums = []
            for found in ("best", "counts"):
                total = np.zeros(len(row["doc_ids"]), np.int64)
                np.add.at(total, doc, links * row[found].to_numpy(zero_copy_only=False)[pair])
                sums.append(pa.array(total))
            yield pa.record_batch([row["doc_ids"], row["n_a"], row["n_b"], row["n_groups"], row["n_links"], *sums, row["groups_sha256"]],
                                  names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def align_tokens(docs: DataFrame, rank_file: str, piece_file: str) -> DataFrame:
    """One row per document: doc_id, n_a and n_b (tokens of each tokenizer), n_groups, n_links,
    n_best, count_sum and groups_sha256.

    The first tokenizer reads the text after a space, the second adds that space itself. A
    pair's count is the number of documents that hold it linked. ``n_best`` is the number of links
    whose count is the highest of their first token, ``count_sum`` the sum of all links' counts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts, and
    those that a tokenizer changes, have no tokens: zeros and ''. Repeated rows count as documents
    of their own. An empty table gives no rows.
    """
    blocks = stored(aligned_blocks(docs, rank_file, piece_file), "aligned-blocks", BLOCK_FILES)
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("place", "p"))
    counts = held.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.pair_docs").alias("count"))
    # At most one row for each token of the second vocabulary.
    same_first = Window.partitionBy(F.shiftright("pair", PAIR_BITS))
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(same_first)).cast("long"))
    answers = (held.select("block", "place", F.col("p.pairs").alias("pair")).join(counts, "pair").groupBy("block")
               .agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("found")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    nothing = F.array().cast("array<long>")
    return (blocks.drop("pairs", "pair_docs").join(answers, "block", "left")
            .select("*", F.coalesce("found.count", nothing).alias("counts"), F.coalesce("found.best", nothing).alias("best"))
            .drop("block", "found").mapInArrow(_link_sums, RESULT.format(id=kind)))
