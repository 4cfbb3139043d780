"""The audit of filter orders against a plain simulation of every order."""

import random
import re
from collections import defaultdict

from starloom.llm.filter_audit import ORDERS, audit_filters

DOCS = "doc_id long, text string, source string, mask int, n string"
LABELS = "doc_id long, quality int, toxic int"


def plain_audit(docs, labels):
    by_id = {d: (q == 1, t == 1) for d, q, t in labels}
    least = {}
    for d, text, *_ in docs:
        least[text or ""] = min(least.get(text or "", d), d)
    failing = []
    for d, text, source, *_ in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": least[text] < d}
        failing.append((d, source or "", {f for f in fails if fails[f]}))
    out = defaultdict(lambda: [0] * 6)
    shapley = defaultdict(int)
    for order in ORDERS:
        for d, part, fails in failing:
            gone = False
            for step, f in enumerate(order, 1):
                row = out[part, order, step]
                row[3] += fails == {f}
                if gone:
                    row[2] += f in fails
                elif f in fails:
                    gone = True
                    row[1] += 1
                    row[4] += by_id.get(d, (0, 0))[0]
                    row[5] += by_id.get(d, (0, 0))[1]
                    shapley[part, f] += 1
                row[0] += not gone
    return {(*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def made_up_documents():
    draw = random.Random(3)
    many = [f"w{i}" for i in range(90)]
    texts = [None, "", " ", "Short TEXT", "a | b " * 40, " ".join(many)]
    for _ in range(60):
        words = draw.sample(many, draw.randrange(20, 90)) + ["same"] * draw.randrange(40)
        texts.append("\x0b".join(draw.choice([w, w.upper()]) if draw.random() < 0.3 else w for w in words) + draw.choice(["", "#", "\n"]))
    return [(i, draw.choice(texts), draw.choice(["a", "a", "b", "", None]), 7, "x") for i in range(300)]


def test_every_order_equals_a_plain_simulation(spark):
    docs = made_up_documents()
    labels = [(i, i % 3 % 2, int(i % 7 == 0)) for i in range(0, 320, 2)] + [(1, None, None)]
    found = audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                             "toxic_lost", "shapley"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == 600 * 3
    assert set(rows) == plain_audit(docs, labels)


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    docs = [(5, "same", "s", 0, ""), (5, "same", "s", 0, ""), (None, "same", "s", 0, ""), (None, "alone", "s", 0, "")]
    table, labels = spark.createDataFrame(docs, DOCS), spark.createDataFrame([], LABELS)
    first = audit_filters(table, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["removed"], first["kept"]) == (1, 3)
    assert audit_filters(table.limit(0), labels).count() == 0
