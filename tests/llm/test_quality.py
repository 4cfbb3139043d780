"""Text rules and the likelihood ratio, against plain versions on made-up texts."""

import random
import re

import numpy as np
import pytest

from starloom.llm import quality

WORD = re.compile("[^\x20\x09-\x0d]+")
GOOD = "the river runs past the old mill and the garden wall where children play until dark".split()
# Made up: texts whose words end in symbols, as badly extracted pages have them.
JUNK = [w + end for w in GOOD for end in ("***", "&&&", "$$$")]


def plain_figures(text):
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(covered))


def test_figures_equal_a_plain_count():
    draw = random.Random(5)
    parts = ["a", "b", "é", " x", "#", "<b>", "\n", "\n", " ", "\t", "\x1c", "\x0b", "\u0085", "long|word"]
    for n in range(400):
        text = "".join(draw.choice(parts) + draw.choice(["", " "]) for _ in range(draw.randrange(n // 4 + 1)))
        assert quality.rule_figures(text) == plain_figures(text), repr(text)


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    data = bytes(range(256)) * 9
    whole = np.concatenate(list(quality.run_buckets(data)))
    monkeypatch.setattr(quality, "PIECE", 100)
    assert np.array_equal(np.concatenate(list(quality.run_buckets(data))), whole)
    assert len(whole) == len(data) - 3


def prose(draw, words, n=60):
    return " ".join(draw.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    draw = random.Random(1)
    rows = [(i, prose(draw, JUNK if i % 5 == 0 else GOOD)) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "too short"), (None, prose(draw, GOOD)), (1, rows[1][1]),
             (1003, "one two three four five six " * 20), (1004, prose(draw, GOOD, 30_000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as kept", "1 as trusted", "2 as ratio")
    trusted = spark.createDataFrame([(i,) for i in range(300) if i % 5 and i % 2] + [(None,)], "doc_id long")
    return docs, trusted


def test_junk_goes_and_held_out_prose_stays(corpus):
    docs, trusted = corpus
    found = quality.judge_quality(docs, quality.learn_ratios(docs, trusted)).collect()
    assert len(found) == docs.count()
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert all(kept[i] == (i % 5 != 0) for i in range(300))
    assert [kept[i] for i in (1000, 1001, 1002, 1003, 1004, None)] == [False] * 5 + [True]
    again = quality.judge_quality(docs.repartition(5), quality.learn_ratios(docs.repartition(3), trusted)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_ratios_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(1, "abcdabcd"), (2, "abcx"), (3, None)], "doc_id long, text string")
    ratios = quality.learn_ratios(docs, spark.createDataFrame([(1,), (9,)], "doc_id long"))
    abcd, abcx = (next(quality.run_buckets(t))[0] for t in (b"abcd", b"abcx"))
    assert ratios[abcd] == pytest.approx(np.log((2 + 1) / (2 * 5 / 6 + 1)))
    assert ratios[abcx] == pytest.approx(np.log((0 + 1) / (1 * 5 / 6 + 1)))


def test_without_trusted_texts_only_the_rules_decide(corpus):
    docs, trusted = corpus
    ratios = quality.learn_ratios(docs, trusted.limit(0))
    assert not ratios.any()
    found = quality.judge_quality(docs, ratios)
    assert found.where("kept = base_failed").count() == 0
    assert quality.judge_quality(docs.limit(0), quality.learn_ratios(docs.limit(0), trusted)).count() == 0
