"""Text operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starloom.llm import (chat_template, decontamination, lattice_lm, mixing, ngram_join, packed_ids, repeated_spans,
                          token_counts, toxicity)
from starloom.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, size string, start int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "sü") for b in ("n", "ra", "st", "vo", "é")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def frame(spark, texts):
    """Documents with columns whose names clash with the operators' results."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}" if i % 7 else None, "x", "y", 0) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 400)
    return [(0, None), (1, ""), (2, " \n"), (3, "Word"), (4, long), (5, long), (6, long[:1500] + " new end"), (7, prose(2, 90)),
            (8, prose(3, 20000)), (9, "a<|endoftext|>b don't 12.5 İ漢 \x1cab\xa0c"), (10, prose(4, 60) + "\n" + long[300:900]),
            (11, "=" * 700), (12, "Word"), (13, prose(5, 200)), (14, prose(5, 200) + " kan lost")]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts(spark, texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts}
    got = token_counts.count_tokens(frame(spark, texts), tokenizer).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == want
    assert all(r["over_limit"] == (want[r["doc_id"]] > 2048) for r in got)
    counter = token_counts.counter_of(tokenizer)
    assert all(counter.count(t, chunk) == want[i] for i, t in texts if t and len(t) < 5000 for chunk in (1, 7, 100))


def test_packed_ids(spark, texts, tokenizer, scratch):
    library = Tokenizer.from_file(tokenizer)
    manifest = packed_ids.write_token_ids(frame(spark, texts), tokenizer, scratch, parts=3)
    got = {r["doc_id"]: r for r in packed_ids.read_token_ids(manifest).collect()}
    start = 0
    for i, t in texts:
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert packed_ids.index_token_ids(frame(spark, []), tokenizer).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 8, 15, 16, 17, 32])
def test_bit_packing_and_random_access(tmp_path, bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, dtype=np.uint64).astype(np.uint32)
    path = str(tmp_path / "ids.bin")
    packed_ids.write_file(path, [5, 9], [ids[:300], ids[300:]], bits, block_ids=64)
    file = packed_ids.PackedFile(path)
    assert all((file.ids(a, b) == ids[a:b]).all() for a, b in [(0, 1000), (63, 65), (500, 500), (999, 1000)])


def test_suffix_arrays():
    rng = random.Random(0)
    for _ in range(300):
        data = bytes(rng.choices(b"ab\xff" if rng.random() < 0.7 else b"a", k=rng.randint(1, 50)))
        order = suffix_array(data, 9).tolist()
        assert sorted(order) == list(range(len(data)))
        assert [data[i:i + 9] for i in order] == sorted(data[i:i + 9] for i in range(len(data)))
        same = [data[i:i + 9] == data[j:j + 9] and max(i, j) + 9 <= len(data) for i, j in zip(order, order[1:])]
        assert common_prefixes(data, np.array(order), 9).tolist() == same


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_spans(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeated_spans, "MAX_SEGMENTS", crowded)
    starts: dict[bytes, int] = {}
    data = {i: (t or "").encode() for i, t in texts}
    for d in data.values():
        for p in range(len(d) - 199):
            starts[d[p:p + 200]] = starts.get(d[p:p + 200], 0) + 1
    got = {r["doc_id"]: r for r in repeated_spans.remove_repeats(frame(spark, texts)).collect()}
    for i, d in data.items():
        covered = np.zeros(len(d), bool)
        for p in range(len(d) - 199):
            if starts[d[p:p + 200]] > 1:
                covered[p:p + 200] = True
        kept = bytes(b for b, c in zip(d, covered) if not c)
        runs = int(np.count_nonzero(np.diff(np.append(0, covered.astype(int))) == 1))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(d), covered.sum(), runs), i
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_ngram_components(spark, texts):
    rng = random.Random(3)
    base = prose(9, 60).split()
    near = [(100 + i, " ".join(w if rng.random() > 0.02 else "changed" for w in base)) for i in range(40)]
    rows = texts + near
    sets = {i: shingle_set(t, 4) for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.ngram_components(frame(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = ngram_join.keep_one_per_group(frame(spark, rows[:8]), 4, 85)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _ in rows[:8] if group[i] == i}


def test_mixing(spark):
    rows = frame(spark, [(i, prose(i, i % 40)) for i in range(600)] + [(600, None)])
    drawn = mixing.draw_copies(rows).select("doc_id", "source", "mix.*").toPandas()
    again = mixing.draw_copies(rows.repartition(5)).select("doc_id", "mix.copies").toPandas()
    assert drawn.sort_values("doc_id")["copies"].tolist() == again.sort_values("doc_id")["copies"].tolist()
    assert drawn["copies"].max() <= 2 and len(drawn) == 601
    drawn["taken"] = drawn["copies"] * drawn["size"]
    sources = drawn.groupby("source", dropna=False).agg({"target": "first", "taken": "sum", "source_size": "first", "size": "sum"})
    assert (sources["source_size"] == sources["size"]).all()
    assert (abs(sources["taken"] - sources["target"]) <= 20).all()
    assert sources["target"].sum() == pytest.approx(1.5 * sources["size"].sum())
    mixed = mixing.mixed_documents(rows)
    assert mixed.columns == rows.columns and mixed.count() == drawn["copies"].sum()
    assert mixing.mix_report(frame(spark, [])).count() == 0


def test_decontamination(spark):
    item = prose(50, 30)
    words = item.split()
    docs = frame(spark, [(1, prose(1, 3000) + " " + item.upper() + ", " + prose(2, 3000)), (2, prose(3, 500)), (3, None),
                         (4, " ".join(words[:27])), (5, " ".join(words[:12])), (6, "")])
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in decontamination.find_contained(docs, benchmark).collect()}
    assert got == {(1, 7): 1.0, (4, 7): pytest.approx(23 / 26)}
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {2, 3, 5, 6}
    assert decontamination.find_contained(docs, benchmark.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # Made up: "grobar" and its forms stand for an insult.
    def text(i):
        return prose(i, 40) + (f". you grobar{'en' if i % 4 else 'isch'}, " + prose(i + 1, 5) if i % 5 == 0 else "")

    docs = frame(spark, [(i, text(i)) for i in range(300)] + [(300, None), (301, "")])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(7, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(200, 300))
    assert 0 <= scores[300] == scores[301] < 0.3
    kept = toxicity.drop_toxic(docs, model, 0.3)
    assert kept.columns == docs.columns and kept.count() == 302 - 60
    assert toxicity.learn_toxicity(docs, labels.limit(0)).patterns == {}


def test_toxicity_of_rare_insults(spark):
    # Made up: "grobar" is a common insult, "zwirb" a rare one; single words with "plumb" are harmless, several are not.
    def text(i):
        rare = {1: " zwirbel", 2: " plumbata plumbero plumbist"}.get(i % 250, " plumb" + WORDS[i % 30] if i % 50 == 3 else "")
        return prose(i, 12) + (" grobar" if i % 5 == 0 else rare)

    docs = frame(spark, [(i, text(i)) for i in range(2500)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0 or i % 250 in (1, 2))) for i in range(2000)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0 or i % 250 in (1, 2)) for i in range(2000, 2500))


def test_chats_read_back(spark):
    # Made up turns, one of them with the template's own control strings.
    turns = [(1, 0, "user", "Hi <|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<~| \\n <~~|\n<|im_end|>"),
             (1, 1, "assistant", None), (2, None, None, "x"), (2, 5, "a\nb\\n", "é")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_template.read_chats(chat_template.format_chats(rows)).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1]["turns_sha256"] == sha(f"user\n{turns[0][3]}\nassistant\n\nassistant\n{turns[1][3]}\n")
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[1]["loss_sha256"]) == (3, len(turns[1][3]), sha(turns[1][3]))
    assert got[2]["turns_sha256"] == sha("\nx\na\nb\\n\né\n") and got[2]["loss_chars"] == 0


def test_template_folding_and_sandbox():
    assert chat_template.parse("a{{ 'b' + \"c\" }}{% if 1 == 2 %}no{% else %}d{% endif %}") == (
        chat_template.Output(chat_template.Const("abcd")),)
    for source in ("{{ x.__class__ }}", "{{ f(1) }}", "{% for x in y %}", "{{ 'a' | upper }}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.compile_template(source)


def test_lattice_sums_over_all_segmentations():
    start = lattice_lm.WORD_START
    pieces = {start: 0.2, start + "a": 0.1, "a": 0.3, "b": 0.2, "ab": 0.1}
    lattice = lattice_lm.Lattice(pieces, 0.5)
    assert lattice[b"ab"] == pytest.approx(np.log(0.5 * (0.2 * 0.3 * 0.2 + 0.2 * 0.1 + 0.1 * 0.2)))
    assert lattice.best("ab") in ([start, "ab"], [start + "a", "b"])
    assert lattice[b"a" * 3000] < -3000 and np.isfinite(lattice["漢".encode()])


def test_language_model(spark, texts):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = frame(spark, texts)
    model = lattice_lm.learn_words(docs.where("doc_id < 10"), vocabulary)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""] for i, t in texts}
    counts: dict[str, int] = {}
    for i in range(10):
        for w in words[i]:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in lattice_lm.score_texts(docs, model).collect():
        own = words[r["doc_id"]]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_token_ids_stay_right_when_rare_words_are_forgotten(tokenizer, monkeypatch):
    texts = [f"often seen, word{i} word{i // 3}" for i in range(60)]
    whole = packed_ids.WordIds(tokenizer).encode(pa.array(texts), 1)
    monkeypatch.setattr(packed_ids, "MAX_WORDS", 20)
    small = packed_ids.WordIds(tokenizer)
    parts = [ids.tolist() for i in range(0, 60, 4) for ids in small.encode(pa.array(texts[i:i + 4]), 1)]
    assert parts == [ids.tolist() for ids in whole]


def test_the_end_of_a_sentence_is_encoded_once(tokenizer):
    known, encoded = packed_ids.WordIds(tokenizer), []
    encode = known._encode
    known._encode = lambda piece: encoded.append(piece) or encode(piece)
    for text in ("one.", "two.", "Three."):
        known.encode(pa.array([text]), 1)
    assert encoded.count(".") == 1
