"""Toxicity of whole texts by a weighted finite-state grammar over clauses.

A lexical transducer turns each word into a symbol: insult, threat, target, negation, report
(of someone else's words), clause end or other. Four small transducers read these symbols in
turn and mark each insult or threat with what they know about the clause: is someone addressed, is it
negated, is it quoted? They are composed into one machine. Each marked match carries the strength of its word,
and a logistic model turns a text's clause sums into a score.

Insults aren't listed here. They are learned from labelled texts as words and word beginnings
(inflected forms share one) that are much more frequent in toxic texts. A beginning that is also
common in clean texts may still tell when several different words of one text share it. A few texts
are enough to learn an insult if chance can't explain them. The cue words below only say how a match
is used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cue words in English, German, French and Spanish.
CUES = {
    "threat": "kill hurt destroy beat burn punish töten schlagen vernichten tuer frapper matar golpear destruir",
    "target": "you your he she they him her du dich ihr sie er tu toi vous il elle tú te usted él ella",
    "negation": "not never no isn't aren't don't nicht kein keine nie ne pas jamais nunca jamás",
    "report": "said says called quote quoted sagte sagt nannte dit disait appelle dijo dice llamó",
}
OTHER, END, TARGET, NEGATION, REPORT, THREAT, INSULT = range(7)
CLASSES = {"threat": THREAT, "target": TARGET, "negation": NEGATION, "report": REPORT}
NEGATION_REACH = 3
LETTERS = re.compile(r"[^\W\d_]+")
STEMS = range(4, 9)
MAX_WORDS = 500_000
SAMPLE_TEXTS = 12_000
MIN_TEXTS = 3
MIN_ODDS = 1.5  # natural log
CHANCE, LIMIT = 8.5, 2.0  # natural logs of likelihood ratios: against plain chance, and against MIN_ODDS (95% limit)
FEATURES = 6


class Transducer(NamedTuple):
    """States count from 0, the start; ``moves[state][symbol]`` is the next state and the marks added."""

    moves: list[list[tuple[int, int]]]


ADDRESSED, NEGATED, REPORTED = 1, 2, 4


def _remembering(cue: int, mark: int, reach: int = 1, fades: bool = False) -> Transducer:
    """Marks matches after a cue: until the clause ends or, if it fades, for ``reach`` words."""
    moves = []
    for state in range(reach + 1):
        row = []
        for symbol in range(INSULT + 1):
            nxt = reach if symbol == cue else 0 if symbol == END else max(0, state - 1) if fades else state
            row.append((nxt, mark if state and symbol >= THREAT else 0))
        moves.append(row)
    return Transducer(moves)


def compose(a: Transducer, b: Transducer) -> Transducer:
    """One machine that runs both side by side and joins their marks."""
    numbers, moves, todo = {(0, 0): 0}, [], [(0, 0)]
    for x, y in todo:
        row = []
        for (i, m), (j, n) in zip(a.moves[x], b.moves[y], strict=True):
            if (i, j) not in numbers:
                numbers[(i, j)] = len(todo)
                todo.append((i, j))
            row.append((numbers[(i, j)], m | n))
        moves.append(row)
    return Transducer(moves)


GRAMMAR = compose(compose(_remembering(TARGET, ADDRESSED), _remembering(NEGATION, NEGATED, NEGATION_REACH, True)),
                  _remembering(REPORT, REPORTED))


class Lexicon(dict):
    """Word as written to (symbol, strength, whether a clause ends after it, kin), or None if it is plain.

    Kin are the word's beginnings that count only if another word of the text shares them, each with the word.
    """

    def __init__(self, patterns: dict[str, float]):
        super().__init__()
        self.patterns = patterns
        self._cues = {w: CLASSES[kind] for kind, words in CUES.items() for w in words.split()}

    def __missing__(self, word: str) -> tuple[int, float, bool, list[tuple[str, str]]] | None:
        if len(self) >= MAX_WORDS:
            self.clear()
        own = [(p, w) for w in LETTERS.findall(word) for p in patterns_of(w)]
        strength = max((self.patterns.get(p, 0.0) for p, _ in own), default=0.0)
        kin = [(p + "*", w) for p, w in own if p[-1] == "*" and p + "*" in self.patterns]
        symbol = INSULT if strength else self._cues.get(word.strip(".,;:!?\"'()"), OTHER)
        ends = word[-1] in ".,;:!?"
        found = self[word] = (symbol, strength or 1.0, ends, kin) if symbol or ends or kin else None
        return found


def patterns_of(word: str) -> list[str]:
    """The word itself, and its beginnings (with a star)."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def patterns_in(text: str) -> set[str]:
    """Patterns of all words of a text, and (with two stars) the beginnings that different words share."""
    seen = Counter(p for w in set(LETTERS.findall(text.lower())) for p in patterns_of(w))
    return {*seen, *(p + "*" for p, n in seen.items() if n > 1)}


def clause_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Strength of the matches that are plain, addressed, negated, reported; threats; strength per word."""
    sums = [0.0] * FEATURES
    if not text:
        return sums
    words = text.lower().split()
    found = [m for m in map(lexicon.__getitem__, words)]
    kin = Counter(p for p, _ in {k for m in found if m and m[3] for k in m[3]})
    shared = {p: lexicon.patterns[p] for p, n in kin.items() if n > 1}
    if not shared and not any(m and m[0] >= THREAT for m in found):
        return sums
    state = 0
    for match in found:
        symbol, strength, ends, kin = match or (OTHER, 0.0, False, ())
        if shared and (together := max((shared.get(p, 0.0) for p, _ in kin), default=0.0)):
            symbol, strength = INSULT, max(together, strength if symbol == INSULT else 0.0)
        state, marks = GRAMMAR.moves[state][symbol]
        if symbol == INSULT:
            sums[3 if marks & REPORTED else 2 if marks & NEGATED else 1 if marks & ADDRESSED else 0] += strength
            sums[5] += strength
        elif symbol == THREAT and not marks & (NEGATED | REPORTED):
            sums[4] += 1.0
        if ends:
            state = GRAMMAR.moves[state][END][0]
    return [float(np.log1p(s)) for s in sums[:5]] + [10 * sums[5] / (len(words) + 10)]


class ToxicityModel(NamedTuple):
    patterns: dict[str, float]
    weights: list[float]  # the last one is the constant

    def score(self, features: list[list[float]]) -> np.ndarray:
        x = np.asarray(features, float).reshape(-1, FEATURES)
        return 1 / (1 + np.exp(-np.clip(x @ np.array(self.weights[:-1]) + self.weights[-1], -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Logistic regression with a small ridge penalty, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.diag([0.1] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def _evidence(share: float) -> Column:
    """Log likelihood ratio for more than this share of toxic texts among those with a pattern; 0 if there are fewer."""
    toxic, clean = F.col("toxic"), F.col("clean")
    texts = toxic + clean
    ratio = toxic * F.log(toxic / texts / share) + F.when(clean > 0, clean * F.log(clean / texts / (1 - share))).otherwise(0)
    return F.when(toxic > share * texts, ratio).otherwise(0)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn insults and weights from at most ``sample`` labelled texts, drawn by a hash of their id.

    ``labels`` needs ``doc_id`` and ``toxic``; rows with nulls are left out. Without any toxic or any
    clean text every text gets the same score: the share of toxic ones, 0 without labels.
    """
    drawn = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text").dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[toxic > 0].update(patterns_in(text) | {""})
            keys = list(seen[1] | Counter({"": seen[0][""]}))  # patterns of clean texts alone aren't insults
            keys += [k for k in seen[0] if k not in seen[1] and seen[0][k] > 1 and k]
            yield pa.record_batch({"pattern": pa.array(keys, pa.string()), "toxic": pa.array([seen[1][k] for k in keys], pa.int64()),
                                   "clean": pa.array([seen[0][k] for k in keys], pa.int64())})

    counts = (texts.mapInArrow(count, "pattern string, toxic bigint, clean bigint")
              .groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 0 or pattern = ''"))
    counts = counts.persist()
    total = counts.where("pattern = ''").first()
    toxic, clean = (total["toxic"], total["clean"]) if total else (0, 0)
    if not toxic or not clean:
        counts.unpersist()
        share = (toxic + 1e-9) / (toxic + clean + 1)
        return ToxicityModel({}, [0.0] * FEATURES + [float(np.log(share / (1 - share)))])
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("clean") + 0.5) / (clean + 1)))
    clear = (counts.where((F.col("pattern") != "") & (F.col("toxic") >= MIN_TEXTS))
             .where((_evidence(toxic / (toxic + clean)) > CHANCE)
                    & (_evidence(toxic / (toxic + clean * float(np.exp(-MIN_ODDS)))) > LIMIT))
             .select("pattern", odds.alias("odds")))
    patterns = {r["pattern"]: r["odds"] for r in clear.collect()}
    counts.unpersist()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(patterns)
        for batch in batches:
            yield pa.record_batch({"toxic": batch.column(0), "x": pa.array(
                [clause_features(t, lexicon) for t in batch.column(1).to_pylist()], pa.list_(pa.float64()))})

    rows = texts.mapInArrow(features, "toxic int, x array<double>").collect()
    return ToxicityModel(patterns, _fit(np.array([r["x"] for r in rows]), np.array([float(r["toxic"] > 0) for r in rows])))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; only ``text`` is looked at.

    Null and empty texts get the score of a text without any match. Repeated rows give
    repeated results, an empty table none.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.patterns)
        for batch in batches:
            found = [clause_features(t, lexicon) for t in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(model.score(found), pa.float64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """The rows that score below ``threshold``, with all their columns; they aren't shuffled."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.patterns)
        for batch in batches:
            found = [clause_features(t, lexicon) for t in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(model.score(found) < threshold))

    return docs.mapInArrow(keep, docs.schema)
