"""Probability of whole texts under a subword lattice model.

A word can be written as any sequence of pieces of an existing subword vocabulary, or as one
arc of its own if the corpus taught it. The model sums over all these segmentations with a
forward recursion that keeps its values in range by a running logarithm. Words of the training
texts give up a little of their probability, which the pieces spread over all other strings.
Texts come in groups (languages), each with word and piece frequencies of its own. A text is
scored under the group that fits its frequent words best, times that group's share of the texts;
the terms of the other groups, far smaller, are left out.

Word counts cover all training texts and stay distributed. Only a bounded number of the most
frequent words is sent to every task; all other words are joined to the counts.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import stored

END = b""  # the token after the last word; no word is empty
HEAD_WORDS = 200_000
COUNTED_WORDS = 300_000
MAX_WORDS = 300_000
MAX_GROUPS = 8
DISCOUNT = 0.6
ELSEWHERE = 0.2
PIECE_ROUNDS = 2
WORD_START = "▁"
SMALL = 1e-200


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end token."""
    return [*text.encode().lower().split(), END] if text else [END]


class Lattice(dict):
    """Natural log of a word's probability as pieces, kept for the words seen last."""

    def __init__(self, pieces: dict[str, float], stop: float):
        super().__init__()
        # Beginnings of pieces are kept with 0, so that a search ends where no piece goes on.
        self._pieces = {p[:n]: 0.0 for p in pieces for n in range(1, len(p))} | pieces
        self._logs = {p: math.log(w) if w else -math.inf for p, w in self._pieces.items()}
        self._stop = math.log(stop)
        self._longest = max(map(len, pieces))
        self._least = min(pieces.values())

    def __missing__(self, word: bytes) -> float:
        if len(self) >= MAX_WORDS:
            self.clear()
        found = self[word] = self.log_probability(word.decode(errors="replace"))
        return found

    def log_probability(self, word: str) -> float:
        """Forward recursion over all segmentations; a character that no piece holds is written as bytes."""
        text = WORD_START + word
        ahead, log_scale = [0.0] * (len(text) + 1), 0.0
        ahead[0] = 1.0
        get = self._pieces.get
        for i in range(len(text)):
            here = ahead[i]
            if not here:
                continue
            stop = min(len(text), i + self._longest)
            if here < SMALL:
                log_scale += math.log(here)
                for j in range(i + 1, stop + 1):
                    ahead[j] /= here
                here = 1.0
            for j in range(i + 1, stop + 1):
                p = get(text[i:j])
                if p is None:
                    break
                ahead[j] += here * p
            if not get(text[i]):
                ahead[i + 1] += here * max(SMALL, self._least ** len(text[i].encode()))
        return math.log(ahead[-1]) + log_scale + self._stop

    def best(self, word: str) -> list[str]:
        """The pieces of the most probable segmentation."""
        text = WORD_START + word
        scores, origin = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        for i in range(len(text)):
            here = scores[i]
            for j in range(i + 1, min(len(text), i + self._longest) + 1):
                log = self._logs.get(text[i:j])
                if log is None:
                    break
                if here + log > scores[j]:
                    scores[j], origin[j] = here + log, i
            if scores[i + 1] == -math.inf:
                scores[i + 1], origin[i + 1] = here - 700, i
        pieces, j = [], len(text)
        while j:
            pieces.append(text[origin[j]:j])
            j = origin[j]
        return [p for p in reversed(pieces) if self._pieces.get(p)]


class LanguageModel(NamedTuple):
    words: DataFrame  # word, total, counts (per group)
    groups: list  # values of the group column; the last group holds all others
    tokens: list[int]
    distinct: list[int]
    texts: list[int]
    total: int
    vocabulary: int
    pieces: list[tuple[dict[str, float], float]]  # per group: probability of each piece and of a word's end


def _group(docs: DataFrame, column: str | None, groups: list) -> Column:
    """The place of a row's group in the list, or the one after the last."""
    if not column or not groups:
        return F.lit(0)
    place = F.array_position(F.array(*map(F.lit, groups)), F.col(column))
    return F.coalesce(F.when(place > 0, place - 1), F.lit(len(groups))).cast("int")


def learn_words(docs: DataFrame, vocabulary_file: str, group_column: str | None = "lang") -> LanguageModel:
    """Count the words of all texts and weigh the vocabulary's pieces by the words seen once."""
    groups = []
    if group_column:
        sizes = docs.groupBy(group_column).count().where(F.col(group_column).isNotNull())
        groups = [r[0] for r in sizes.orderBy(F.desc("count"), group_column).limit(MAX_GROUPS).collect()]
    width = len(groups) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [Counter() for _ in range(width)]
        for batch in batches:
            for group, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[group].update(words_of(text))
                if sum(map(len, seen)) > COUNTED_WORDS:
                    yield from _counted(seen)
                    seen = [Counter() for _ in range(width)]
        yield from _counted(seen)

    parts = docs.select(_group(docs, group_column, groups).alias("g"), "text").mapInArrow(count, "word binary, g int, n bigint")
    per_group = [F.sum(F.when(F.col("g") == i, F.col("n")).otherwise(0)) for i in range(width)]
    words = stored(parts.groupBy("word").agg(F.sum("n").alias("total"), F.array(*per_group).alias("counts")), "word-counts")
    each = [f(i) for i in range(width) for f in (lambda i: F.sum(F.col("counts")[i]), lambda i: F.count_if(F.col("counts")[i] > 0),
                                                 lambda i: F.sum(F.when(F.col("word") == F.lit(END), F.col("counts")[i])))]
    total, vocabulary, *rest = (v or 0 for v in words.agg(F.sum("total"), F.count("*"), *each).first())
    model = LanguageModel(words, groups, rest[::3], rest[1::3], rest[2::3], total, vocabulary, [])
    pieces = [_weights(Counter(), vocabulary_file)] * width
    for _ in range(PIECE_ROUNDS):
        pieces = _weigh_pieces(words, vocabulary_file, pieces)
    return model._replace(pieces=pieces)


def _counted(seen: list[Counter]) -> Iterator[pa.RecordBatch]:
    for group, counter in enumerate(seen):
        if counter:
            yield pa.record_batch({"word": pa.array(list(counter), pa.binary()), "g": pa.array([group] * len(counter), pa.int32()),
                                   "n": pa.array(list(counter.values()), pa.int64())})


@functools.lru_cache(maxsize=2)
def _vocabulary(path: str) -> list[str]:
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    return [processor.id_to_piece(i) for i in range(processor.get_piece_size())
            if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]


def _weights(counts: Counter, vocabulary_file: str) -> tuple[dict[str, float], float]:
    pieces = _vocabulary(vocabulary_file)
    whole = sum(counts.values()) + 0.1 * len(pieces) + 1
    return {p: (counts[p] + 0.1) / whole for p in pieces}, (counts[""] + 1) / whole


def _weigh_pieces(words: DataFrame, vocabulary_file: str, pieces: list) -> list[tuple[dict[str, float], float]]:
    """New weights per group from the best segmentation of every word seen once under the present ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices, seen = [Lattice(*p) for p in pieces], Counter()
        for batch in batches:
            for word, group in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen.update((group, p) for p in lattices[group].best(word.decode(errors="replace")))
                seen[(group, "")] += 1
        yield pa.record_batch({"g": pa.array([g for g, _ in seen], pa.int32()), "piece": pa.array([p for _, p in seen], pa.string()),
                               "n": pa.array(list(seen.values()), pa.int64())})

    rare = words.where((F.col("total") == 1) & (F.col("word") != F.lit(END))).select(
        "word", (F.array_position("counts", F.lit(1).cast("bigint")) - 1).cast("int").alias("g"))
    counts = [Counter() for _ in pieces]
    for group, piece, n in rare.mapInArrow(count, "g int, piece string, n bigint").groupBy("g", "piece").agg(F.sum("n")).collect():
        counts[group][piece] = n
    return [_weights(c, vocabulary_file) for c in counts]


def _base_score(model: LanguageModel) -> Column:
    return F.log10((F.coalesce("total", F.lit(0)) + 1) / float(model.total + model.vocabulary + 1))


def _log_probability(model: LanguageModel, group: int, spelled: Column) -> Column:
    """Of a word with its total and counts: its own arc in the lattice of a group plus the pieces'.

    What the group's discount frees goes to words of other groups and, mostly, to the pieces.
    """
    own = F.coalesce(F.col("counts")[group], F.lit(0))
    tokens, distinct = model.tokens[group], model.distinct[group]
    free = DISCOUNT * distinct / tokens if tokens else 1.0
    others = F.coalesce("total", F.lit(0)) * (free * ELSEWHERE / max(1, model.total))
    arc = F.when(own > 0, (own - DISCOUNT) / float(tokens or 1)).otherwise(0.0) + others
    pieces = math.log(free * (1 - ELSEWHERE)) + spelled
    return F.when(arc > 0, F.log(arc + F.exp(pieces))).otherwise(pieces)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs`` (``doc_id`` and ``text``; other columns are ignored): doc_id, n_tokens, n_known,
    train_tokens, base_score, score.

    ``score`` is the log10 probability of the text, ``base_score`` that of an add-one word model.
    A null or empty text is the end token alone. Repeated rows are scored one by one; an
    empty table gives no rows.
    """
    spark, width, lattices = docs.sparkSession, len(model.tokens), model.pieces

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = [Lattice(*p) for p in lattices]
        for batch in batches:
            logs = [[s[w] for s in spelled] for w in batch.column(0).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(logs, pa.list_(pa.float64()))],
                                  names=["word", "total", "counts", "spelled"])

    frequencies = (model.words.groupBy(F.least("total", F.lit(100_000)).alias("total")).agg(F.count("*")).collect())
    least, room = 1 << 60, HEAD_WORDS
    for count, n in sorted(map(tuple, frequencies), reverse=True):
        room -= n
        if room < 0:
            break
        least = count
    logs = [_log_probability(model, i, F.col("spelled")[i]) for i in range(width)]
    head = (model.words.where(F.col("total") >= F.lit(least))
            .mapInArrow(spell, "word binary, total bigint, counts array<bigint>, spelled array<double>")
            .select("word", _base_score(model).alias("base"), F.array(*logs).alias("logs")).toArrow())
    table = spark.sparkContext.broadcast((
        head.column("word").to_pylist(), head.column("base").to_numpy(),
        np.array(head.column("logs").to_pylist(), np.float64).reshape(-1, width)))
    shares = np.log(np.maximum(model.texts, 1e-9) / max(1, sum(model.texts)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, bases, logs = table.value
        place = {w: i for i, w in enumerate(names)}
        spelled = [Lattice(*p) for p in lattices]
        for batch in batches:
            out = []
            for text in batch.column(2).to_pylist():
                words = words_of(text)
                at = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
                known = at[at >= 0]
                sums = logs[known].sum(axis=0) + shares
                group = int(np.argmax(sums))
                rest = Counter(words[i] for i in np.flatnonzero(at < 0))
                out.append((len(words), len(known), float(bases[known].sum()), float(sums[group]), group,
                            [{"word": w, "n": n, "spelled": spelled[group][w]} for w, n in rest.items()]))
            columns = [pa.array([r[i] for r in out], t) for i, t in enumerate(HEAD_TYPES)]
            yield pa.record_batch([batch.column(0), batch.column(1), *columns],
                                  names=["row", "doc_id", "n_tokens", "n_known", "base", "log", "g", "rest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    first = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        score, f"row bigint, doc_id {kind}, n_tokens bigint, n_known bigint, base double, log double, g int, "
               "rest array<struct<word:binary,n:bigint,spelled:double>>"), "text-scores")
    rare = first.select("row", "g", F.explode("rest").alias("r")).select("row", "g", "r.*")
    of_group = F.element_at(F.array(*[_log_probability(model, i, F.col("spelled")) for i in range(width)]), F.col("g") + 1)
    others = (rare.join(model.words.where(F.col("total") < F.lit(least)), "word", "left")
              .select("row", (F.col("n") * (F.coalesce("total", F.lit(0)) > 0).cast("int")).alias("n_known"),
                      (F.col("n") * _base_score(model)).alias("base"), (F.col("n") * of_group).alias("log")))
    heads = first.select("row", "n_known", "base", "log", "doc_id", "n_tokens")
    return (heads.unionByName(others, allowMissingColumns=True).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                 F.sum("base").alias("base_score"), F.sum("log").alias("log"))
            .select("doc_id", "n_tokens", "n_known", F.lit(model.total).cast("bigint").alias("train_tokens"), "base_score",
                    (F.col("log") / math.log(10)).alias("score")))


HEAD_TYPES = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int32(),
              pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64()), ("spelled", pa.float64())]))]
