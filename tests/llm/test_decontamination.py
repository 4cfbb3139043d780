"""Contained benchmark items against brute force, on made-up texts."""

import random
import re

import pytest

from starloom.llm import decontamination
from starloom.llm.decontamination import drop_contaminated, find_contained


def runs(text):
    words = [w for w in re.split(r"[^\w]+|_", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def made_up(draw, n):
    return [draw.choice("abcdefgh") * draw.randrange(1, 4) for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(8)
    items = [(i, " ".join(made_up(draw, draw.choice([3, 5, 6, 9, 20, 60])))) for i in range(60)] + [(7, "one more text of item seven"), (99, None)]
    docs = [(0, None), (1, ""), (None, items[0][1])]
    for i in range(2, 300):
        words = made_up(draw, draw.randrange(60))
        for _ in range(draw.randrange(3)):
            passage = draw.choice(items[:-1])[1].split() if draw.random() < 0.9 else []
            if passage and draw.random() < 0.5:  # most of it, with one word changed
                passage[draw.randrange(len(passage))] = "changed"
            at = draw.randrange(len(words) + 1)
            words[at:at] = passage
        docs.append((i, draw.choice([" ", ", ", "\n"]).join(words)))
    docs += [docs[50], (60, docs[61][1])]
    return (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as _leak", "2 as hash", "3 as item"),
            spark.createDataFrame(items[:-1] + [(99, "")], "item_id long, text string"), docs, items[:-1])


@pytest.mark.parametrize("slice_shingles", [500_000, 40])
def test_pairs_equal_brute_force(tables, monkeypatch, slice_shingles):
    monkeypatch.setattr(decontamination, "SLICE_SHINGLES", slice_shingles)
    docs, benchmark, doc_rows, item_rows = tables
    expected = {}
    for doc_id, text in doc_rows:
        own = runs(text)
        for item_id, item in item_rows:
            wanted = runs(item)
            if wanted and len(own & wanted) / len(wanted) >= 0.8:
                figures = (len(own & wanted) / len(wanted), len(own & wanted), len(wanted))
                expected[doc_id, item_id] = max(expected.get((doc_id, item_id), figures), figures)
    found = {(r["doc_id"], r["item_id"]): (r["containment"], r["n_shared"], r["n_shingles"])
             for r in find_contained(docs, benchmark).collect()}
    assert len(expected) > 50 and found == expected


def test_clean_documents_stay_with_their_columns(tables):
    docs, benchmark, doc_rows, _ = tables
    leaks = {r[0] for r in find_contained(docs, benchmark).select("doc_id").collect()}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(str(r[0]) for r in kept.collect()) == sorted(str(d) for d, _ in doc_rows if d not in leaks)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(doc_rows)
