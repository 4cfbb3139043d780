"""Aligned tokens against a plain alignment with both tokenizer libraries."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm import token_alignment as ta
from starloom.llm.tables import stored


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def test_galloping_finds_the_common_ends():
    draw = np.random.default_rng(4)
    for n, m, top in [(0, 0, 1), (0, 5, 9), (1, 1, 3), (40, 3000, 4000), (900, 700, 1500), (5000, 20, 9000)]:
        a, b = (np.sort(draw.choice(top, k, replace=False)).astype(np.int64) for k in (n, m))
        at_a, at_b = ta.common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
        assert ta.gallop(a, b).tolist() == np.searchsorted(b, a).tolist()


def plain_groups(text, first, letters, second):
    """Groups of one text by walking both token lists side by side."""
    if not text:
        return []
    a = first.encode(" " + text, add_special_tokens=False)
    b = second.encode(text)
    a_bytes = [bytes(letters[c] for c in token) for token in a.tokens]
    b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in ((i, second.id_to_piece(i)) for i in b)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(a_bytes):
        ga, gb = [a.ids[i]], [b[j]]
        x, y = len(a_bytes[i]), len(b_bytes[j])
        while x != y:
            if x < y:
                i += 1
                x += len(a_bytes[i])
                ga.append(a.ids[i])
            else:
                j += 1
                y += len(b_bytes[j])
                gb.append(b[j])
        i, j = i + 1, j + 1
        groups.append((ga, gb))
    return groups


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    docs = [plain_groups(t, first, letters, second) for t in texts]
    links = [Counter((a, b) for ga, gb in groups for a in ga for b in gb) for groups in docs]
    count = Counter(pair for doc in links for pair in doc)
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    for groups, doc in zip(docs, links):
        written = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups)
        yield (sum(len(ga) for ga, _ in groups), sum(len(gb) for _, gb in groups), len(groups), sum(doc.values()),
               sum(n for pair, n in doc.items() if count[pair] == best[pair[0]]), sum(n * count[pair] for pair, n in doc.items()),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


def made_up_texts():
    draw = random.Random(2)
    parts = ["the ", "unlikely", " re", "ndering", "über", "  ", "\n\n", "\t", "12345", "<|endoftext|>", "</s>", "東京", "👩‍🚀", "'ll",
             "▁", "ﬁ", "\x00", "é", "ABC", "!!", "<0x41>", " ", "x" * 300]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 40))) for _ in range(250)]
    return [None, "", " ", "plain words", "plain words", *texts, "many words of one long text " * 3000]


def test_alignment_equals_a_plain_walk(spark, files):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as pairs", "2 as block")
    found = {r["doc_id"]: tuple(r)[1:] for r in ta.align_tokens(docs.repartition(3), *files).collect()}
    assert found == dict(enumerate(plain_alignment(texts)))


def test_small_chunks_give_the_same_links(files, monkeypatch):
    pair = ta.tokenizer_pair(*files)
    texts = made_up_texts()[:60]
    whole, single = ta.align(pair, texts), [ta.align(pair, [t]) for t in texts]
    assert whole.groups == [g for c in single for g in c.groups]
    assert whole.links.tolist() == [n for c in single for n in c.links.tolist()]


def test_words_are_learned_anew_when_too_many_are_kept(files, monkeypatch):
    pair = ta.TokenizerPair(*files)
    texts = made_up_texts()
    whole = [ids.tolist() for ids, _ in pair.encode([t or "" for t in texts])]
    monkeypatch.setattr(ta, "KEPT_WORDS", 50)
    parts = [pair.encode([t or ""]) for t in texts]
    assert whole == [[i for part in parts for i in part[which][0].tolist()] for which in (0, 1)]


def test_repeated_rows_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(7, "same text"), (7, "same text"), (None, "same text")], "doc_id long, text string")
    rows = ta.align_tokens(docs, *files).collect()
    assert len(rows) == 3 and len({tuple(r)[1:] for r in rows}) == 1
    assert rows[0]["count_sum"] == 3 * rows[0]["n_links"]
    assert ta.align_tokens(docs.limit(0), *files).count() == 0


def test_stored_blocks_are_read_one_or_two_at_a_time(spark):
    wide = spark.range(0, 12, 1, 1).selectExpr("transform(sequence(1, 200000), i -> xxhash64(i, id)) AS links")
    (path,) = stored(wide, "test-blocks", ta.BLOCK_FILES).inputFiles()
    assert pq.ParquetFile(path.removeprefix("file://")).metadata.num_row_groups >= 6
