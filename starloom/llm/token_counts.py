"""Exact token counts of whole texts by a compiled finite-state transducer.

A byte-pair tokenizer that drops white space works on pieces (runs of letters, digits or
signs inside a word). :class:`PieceTransducer` compiles its merge table into a
deterministic transducer over the symbols of a piece: each transition carries the number
of tokens that are certain once the symbol is read, each state the number still open if
the piece ended there. States are built when a text first reaches them.

Words are arcs from the start state back to it, so a text's count is the sum over its
words. A text is cut into chunks of fixed length; the state map of a chunk holds the
tokens of its inner words and the word fragments at both ends, whose count depends on
the neighbours. Maps compose associatively, so the chunks of a text are joined pairwise
in a logarithmic number of steps.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.word_pieces import SPACE, WordPieces, words

EDGES = re.compile(f"([^{SPACE}]*)(.*?)([^{SPACE}]*)", re.DOTALL)
CHUNK_CHARS = 1 << 20
MAX_STATES = 200_000
MAX_WORDS = 600_000


class PieceTransducer:
    """Deterministic transducer from the symbols of one piece to its number of tokens.

    After a prefix of a piece, what follows depends only on the places where a token may
    still be open: for each, its node in the trie of tokens, the token before it and the
    tokens emitted up to it. That tuple is the state. Counts are kept relative to the
    smallest one, which never falls, so a transition emits the difference.
    """

    def __init__(self, merges: list[tuple[str, str]], symbols: list[str], suffix: str):
        self._suffix = suffix
        self._children: list[dict[str, int]] = [{}]
        self._token: list[int] = [-1]
        number = {s: i for i, s in enumerate(symbols)}
        spelled: list[tuple[str, ...]] = [(s,) for s in symbols]
        # Per token: when its merge runs (-1: never) and the two tokens it joins.
        self._made = [-1] * len(symbols)
        self._halves = [(-1, -1)] * len(symbols)
        self._rank: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(merges):
            left, right = number[a], number[b]
            self._rank[(left, right)] = rank
            if a + b not in number:
                number[a + b] = len(spelled)
                spelled.append(spelled[left] + spelled[right])
                self._made.append(rank)
                self._halves.append((left, right))
        whole = [True] * len(spelled)
        for token, (left, right) in enumerate(self._halves):
            if left >= 0:  # a token whose halves merge otherwise first is never a result
                whole[token] = whole[left] and whole[right] and self._apart(left, right, self._made[token])
            if whole[token]:
                self._add(token, spelled[token])
        self._fits: dict[tuple[int, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        start = ((0, -1, 0),)
        self._numbers = {start: 0}
        self._states = [start]
        self._moves: list[dict[str, tuple[int, int]]] = [{}]

    @property
    def states(self) -> int:
        return len(self._states)

    def _add(self, token: int, parts: tuple[str, ...]) -> None:
        node = 0
        for part in parts:
            nxt = self._children[node].get(part)
            if nxt is None:
                nxt = len(self._children)
                self._children[node][part] = nxt
                self._children.append({})
                self._token.append(-1)
            node = nxt
        self._token[node] = token

    def _apart(self, left: int, right: int, limit: int) -> bool:
        """Whether no merge before ``limit`` runs across the border of two tokens.

        Undoes the merges of both tokens, latest first; of equal merges the left one runs first.
        """
        while True:
            if self._rank.get((left, right), limit) < limit:
                return False
            if self._made[left] > self._made[right]:
                limit, left = self._made[left], self._halves[left][1]
            elif self._made[right] >= 0:
                limit, right = self._made[right] + 1, self._halves[right][0]
            else:
                return True

    def _follows(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens side by side."""
        if left < 0:
            return True
        known = self._fits.get((left, right))
        if known is None:
            known = self._fits[(left, right)] = self._apart(left, right, len(self._rank) + 1)
        return known

    def _move(self, number: int, symbol: str) -> tuple[int, int]:
        """Compile one transition: (next state or -1 at the end of a piece, tokens emitted)."""
        open_, done = [], None
        for node, before, count in self._states[number]:
            nxt = self._children[node].get(symbol)
            if nxt is None:
                continue
            token = self._token[nxt]
            if done is None and token >= 0 and self._follows(before, token):
                done = (token, count + 1)
            if self._children[nxt]:
                open_.append((nxt, before, count))
        if done is None:
            raise ValueError(f"the vocabulary has no token for {symbol!r}")
        if self._suffix and symbol.endswith(self._suffix):
            move = (-1, done[1])
        else:
            open_.append((0, *done))
            least = min(count for _, _, count in open_)
            state = tuple((node, before, count - least) for node, before, count in open_)
            nxt = self._numbers.get(state)
            if nxt is None:
                nxt = self._numbers[state] = len(self._states)
                self._states.append(state)
                self._moves.append({})
            move = (nxt, least)
        self._moves[number][symbol] = move
        return move

    def count(self, piece: str) -> int:
        """Tokens of a piece, given as the tokenizer's byte symbols."""
        state, total = 0, 0
        for symbol in piece[:-1]:
            state, emitted = self._moves[state].get(symbol) or self._move(state, symbol)
            total += emitted
        last = piece[-1] + self._suffix
        return total + (self._moves[state].get(last) or self._move(state, last))[1]


class ChunkMap(NamedTuple):
    """What a chunk does to the count: ``inner`` is None if it holds no white space."""

    head: str
    inner: int | None
    tail: str


class TokenCounter(dict):
    """Tokens per word, compiled on first use; ``counter[word]`` is the word's arc."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        self._cut = WordPieces(path)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        made = {a + b for a, b in merges}
        self._pieces = PieceTransducer(merges, [t for t in model["vocab"] if t not in made],
                                       model.get("end_of_word_suffix") or "")

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        if self._pieces.states >= MAX_STATES:
            self._pieces.reset()
        count = sum(1 if isinstance(p, int) else self._pieces.count(p) for p in self._cut(word))
        self[word] = count
        return count

    def _inner(self, text: str) -> int:
        return sum(map(self.__getitem__, words(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        head, inner, tail = EDGES.fullmatch(chunk).groups()
        return ChunkMap(head, self._inner(inner), tail) if inner else ChunkMap(head, None, tail)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks; the word across the cut is counted here."""
        if a.inner is None and b.inner is None:
            return ChunkMap(a.head + a.tail + b.head + b.tail, None, "")
        if a.inner is None:
            return ChunkMap(a.head + a.tail + b.head, b.inner, b.tail)
        if b.inner is None:
            return ChunkMap(a.head, a.inner, a.tail + b.head + b.tail)
        cut = a.tail + b.head
        return ChunkMap(a.head, a.inner + (self[cut] if cut else 0) + b.inner, b.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text."""
        if len(text) <= chunk_chars:
            return self._inner(text)
        maps = [self.chunk_map(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            joined = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = joined + maps[len(joined) * 2:]
        whole = maps[0]
        return sum(self[w] for w in (whole.head, whole.tail) if w) + (whole.inner or 0)


@functools.lru_cache(maxsize=2)
def counter_of(path: str) -> TokenCounter:
    """The compiled tokenizer, kept by each Python worker for its later tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``max_tokens``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text
    has 0 bytes and 0 tokens. Repeated rows give repeated results, an empty table none.
    Special tokens' strings inside a text count as one token each, as the library reads them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(tokenizer_file)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            tokens = [counter.count(t) if t else 0 for t in texts]
            sizes = [len(t.encode()) if t else 0 for t in texts]
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_bytes": pa.array(sizes, pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([n > max_tokens for n in tokens], pa.bool_())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
