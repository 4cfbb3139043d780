"""Suffix arrays by two-stage sorting, for text blocks that fit a task."""

from __future__ import annotations

import numpy as np


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Suffixes of ``data`` in order of their first ``depth`` bytes.

    Only suffixes smaller than their successor are sorted directly. One scan over the result,
    from the smallest on, puts every other suffix into its place: the suffix before the one
    just met follows those of its first byte that are already there.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    codes = np.frombuffer(data, np.uint8)
    # The last byte before a change decides for its whole run; the end of the data is smaller than any byte.
    change = np.flatnonzero(np.append(codes[1:] != codes[:-1], True))
    falls = np.append(codes[change[:-1]] > codes[change[1:]], True)
    larger = np.repeat(falls, np.diff(np.append(-1, change)))
    direct = sorted(np.flatnonzero(~larger).tolist(), key=lambda i: data[i:i + depth])
    sizes, direct_sizes = np.bincount(codes, minlength=256), np.bincount(codes[~larger], minlength=256)
    ends = np.cumsum(sizes)
    # Smaller suffixes fill the end of their first byte's bucket.
    placed = np.full(n, -1, np.int64)
    shift = np.repeat(ends - np.cumsum(direct_sizes), direct_sizes)
    placed[np.arange(len(direct)) + shift] = direct
    out, head = placed.tolist(), (ends - sizes).tolist()
    before = np.where(np.append(False, larger[:-1]), np.append(0, codes[:-1]), -1).tolist()
    out[head[data[-1]]] = n - 1  # the suffix before the empty one comes first
    head[data[-1]] += 1
    for i in out:
        byte = before[i]
        if byte >= 0:
            at = head[byte]
            out[at] = i - 1
            head[byte] = at + 1
    return np.array(out, np.int64)


def common_prefixes(data: bytes, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix and the next one in order agree in their first ``depth`` bytes, 8 at least."""
    padded = np.frombuffer(data + bytes(depth + 8), np.uint8)
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(np.uint64).ravel()
    a, b = order[:-1], order[1:]
    alive = np.flatnonzero(np.maximum(a, b) + depth <= len(data))
    for at in [*range(0, depth - 8, 8), max(0, depth - 8)]:  # most pairs differ early
        alive = alive[words[a[alive] + at] == words[b[alive] + at]]
    out = np.zeros(max(0, len(order) - 1), bool)
    out[alive] = True
    return out
