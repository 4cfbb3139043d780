"""The prefix-tree join connects the same sets as comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.llm import ngram_join


def _groups(n: int, links) -> list[int]:
    group = list(range(n))
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("edits, percent", [(3, 85), (10, 80), (40, 80)])
def test_links_connect_what_all_pairs_connect(monkeypatch, edits, percent):
    monkeypatch.setattr(ngram_join, "PART_SETS", 16)
    rng = np.random.default_rng(edits)
    base, sets = rng.integers(0, 1 << 60, 120), {}
    for _ in range(90):
        one = base[:rng.integers(80, 121)].copy()
        one[rng.integers(0, len(one), rng.integers(0, edits + 1))] = rng.integers(0, 1 << 60)
        one = np.unique(one).astype(np.uint64)
        sets[one.tobytes()] = one
    sets = [*sets.values(), np.array([1], np.uint64), np.array([1, 2], np.uint64)]
    pairs = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b))]
    links = ngram_join.link_sets(sets, (percent, 100))
    assert set(map(frozenset, links)) <= set(map(frozenset, pairs))
    assert _groups(len(sets), links) == _groups(len(sets), pairs)


def test_small_linked_sets_share_a_signature():
    # All five hashes fall into the same slice, however the slices are cut.
    grams = np.array([1640572994654484464, 2492090653401037754, 2605539086445985706, 4415586853957397856, 4977610123805721976], np.uint64)
    rng = np.random.default_rng(5)
    pairs = [(grams, np.delete(grams, i), 0.8) for i in range(5)]
    for threshold in (0.8, 0.85):
        for size in range(1, 13):
            for _ in range(50):
                own = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
                left = rng.permutation(own)[:max(1, int(np.ceil(threshold * size - 1e-9)))]
                pairs.append((own, np.sort(left), threshold))
    for a, b, threshold in pairs:
        assert np.intersect1d(ngram_join.signatures(a, threshold), ngram_join.signatures(b, threshold)).size


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_linked_sets_of_any_size_share_a_signature_and_others_rarely_do(threshold):
    rng, unlike, met = np.random.default_rng(7), 0, 0
    for size in [*range(8, 90), 130, 200, 400, 900, 3000]:
        for grown in (0, 1):  # the same size, or one set inside the other
            shared = int(np.ceil(threshold * size - 1e-9)) if grown else int(np.ceil(2 * threshold * size / (1 + threshold) - 1e-9))
            for _ in range(8):
                both = rng.integers(0, 1 << 64, 2 * size, dtype=np.uint64)
                a = np.sort(both[:size])
                b = np.sort(both[:shared] if grown else both[size - shared:2 * size - shared])
                keys = ngram_join.signatures(a, threshold)
                assert np.intersect1d(keys, ngram_join.signatures(b, threshold)).size
                if size >= 60:
                    unlike += 1
                    met += bool(np.intersect1d(keys, ngram_join.signatures(np.sort(both[size * 7 // 10:size * 17 // 10]), threshold)).size)
    assert met < 0.15 * unlike
