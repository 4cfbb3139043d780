"""N-gram Jaccard self-join of whole texts: a prefix-tree join in blocks of similar texts.

1. Each text becomes a set of hashed word n-grams. Equal sets are one node from here on.
2. Blocks: the hash range is cut into slices, small sets in several ways. Two linked sets differ in so
   few n-grams that some slices hold exactly the same ones; equal slices put them into one block.
   Slices are as large as a chance of a billionth to miss a link allows, so that sets which merely
   share a passage rarely meet. Sets of fewer than ten n-grams
   are too small for that: of those, linked ones always share one of their first n-grams in the order of
   the hashes. Only the smallest set of a slice or first n-gram is linked to the others, so large groups of
   copies make no pairs.
3. Join: the sets of a block, their n-grams in one global order (frequent ones first), form a
   compressed trie. Each set walks it, sharing partial overlaps between the sets below a node; a
   subtree is left when the n-grams still to come can't reach the threshold, or when none of
   its sets is both unconnected with the walking one and similar enough by counts per bucket.
   Large blocks are joined as a grid of parts.
4. The links found connect all sets that any chain of links connects.
"""

from __future__ import annotations

import functools
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.tables import rows, stored, to_batches

PART_SETS = 2048
SMALL_SET = 10
MIX = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that any of their bits may be used."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    x = (x ^ (x >> np.uint64(29))) * SEEDS[0]
    return x ^ (x >> np.uint64(32))


class NgramSets:
    """Hashed n-gram sets of texts: words between ASCII white space, A-Z in lower case.

    Spark starts all its Python workers with the same hash seed, so their sets agree.
    """

    def __init__(self, words: int):
        self._n = words

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes. Fewer words than n make one n-gram; no words make none."""
        words = text.encode().lower().split() if text else []
        if not words:
            return np.empty(0, np.uint64)
        hashed = _mixed(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
        n = min(self._n, len(words))
        grams = np.full(len(words) - n + 1, n, np.uint64)
        for i in range(n):
            grams = _mixed(grams * SEEDS[1] + hashed[i:len(words) - n + 1 + i])
        return np.unique(grams)


def set_name(grams: np.ndarray) -> int | None:
    """A 64-bit name that equal sets share; the empty set has none."""
    if not len(grams):
        return None
    return int(_mixed(np.array([len(grams)], np.uint64) + np.add.reduce(_mixed(grams))).view(np.int64)[0])


def _missed(differing: int, shared: int, slices: int) -> float:
    """Bound on the chance that no slice holds shared n-grams alone, for sets with so many differing and shared ones.

    Few n-grams spread more evenly over the slices than independent draws would; the exact number of
    slices without a differing one is worth its work there.
    """
    empty = (1 - 1 / slices) ** shared
    if differing > 150:
        return (1 - (1 - 1 / slices) ** differing * (1 - empty)) ** slices
    taken = np.arange(slices + 1)
    chance = np.zeros(slices + 1)
    chance[0] = 1
    for _ in range(differing):
        fresh = chance * (1 - taken / slices)
        chance = chance * taken / slices
        chance[1:] += fresh[:-1]
    return float(chance @ empty ** (slices - taken))


@functools.cache
def slicing(level: int, threshold: float) -> tuple[int, int]:
    """Slices for sets of this size band, and in how many ways sets are cut.

    As few slices as find all links but one in a billion: the larger a slice, the rarer do sets that
    aren't similar share one.
    """
    ways = max(1, 8 - level // 2)
    least, most = math.ceil(max(1.5 ** level, SMALL_SET / threshold)), math.ceil(1.5 ** (level + 1)) - 1
    cases: dict[int, int] = {}
    for size in {int(x) for x in np.linspace(least, most, 9)} if least <= most else ():
        for other in {int(x) for x in np.linspace(math.ceil(threshold * size - 1e-9), size, 9)}:
            shared = math.ceil(threshold * (size + other) / (1 + threshold) - 1e-9)
            if shared <= other:
                differing = size + other - 2 * shared
                cases[differing] = min(shared, cases.get(differing, shared))
    slices = 1
    for differing, shared in sorted(cases.items(), reverse=True):
        while slices < most and _missed(differing, shared, slices) ** ways > 1e-9:
            slices += max(1, slices // 32)
    return slices, ways


def _levels(size: int, threshold: float) -> list[int]:
    """Sizes fall into bands; a set uses its own band and the next if a linked set may lie there."""
    band = int(math.log(size) / math.log(1.5))
    top = int(math.log(size / threshold + 1e-9) / math.log(1.5))
    return [band, top] if top > band else [band]


def first_grams(grams: np.ndarray, threshold: float) -> np.ndarray:
    """One hash for each of the n-grams that a linked set can't miss all of: without them too few are left to share."""
    return _mixed(grams[:len(grams) - math.ceil(threshold * len(grams) - 1e-9) + 1] ^ SEEDS[2])


def signatures(grams: np.ndarray, threshold: float) -> np.ndarray:
    """One hash for each slice that holds n-grams, however the set is cut. Sets below ``SMALL_SET`` and
    those that may link with them have their first n-grams."""
    found = [first_grams(grams, threshold)] if len(grams) * threshold < SMALL_SET else []
    if len(grams) < SMALL_SET:
        return found[0]
    for level in _levels(len(grams), threshold):
        m, ways = slicing(level, threshold)
        for way in range(ways):
            order = grams if not way else np.sort(_mixed(grams ^ np.uint64(way)))
            part = ((order >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32)
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            sums = np.add.reduceat(_mixed(order ^ MIX), starts)
            found.append(_mixed(sums + part[starts] * SEEDS[3] + np.uint64(level * 16 + way)))
    return np.concatenate(found)


class _Node:
    __slots__ = ("grams", "children", "members", "least", "most", "start", "end")

    def __init__(self, grams: np.ndarray):
        self.grams, self.children, self.members = grams, [], []
        self.least, self.most, self.start, self.end = 1 << 60, 0, 0, 0


def _trie(sets: list[np.ndarray]) -> _Node:
    """Compressed trie of sorted sequences; built from neighbours in lexicographic order."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    root = _Node(np.empty(0, np.int64))
    path, depths = [root], [0]
    before = np.empty(0, np.int64)
    for i in order:
        own = sets[i]
        n = min(len(own), len(before))
        apart = np.flatnonzero(own[:n] != before[:n])
        shared = int(apart[0]) if len(apart) else n
        while depths[-1] > shared:
            if depths[-2] >= shared:
                path.pop()
                depths.pop()
                continue
            low, at = path.pop(), shared - depths[-2]
            depths.pop()
            split = _Node(low.grams[:at])
            low.grams = low.grams[at:]
            split.children.append(low)
            path[-1].children[-1] = split
            path.append(split)
            depths.append(shared)
        if len(own) > shared:
            leaf = _Node(own[shared:])
            path[-1].children.append(leaf)
            path.append(leaf)
            depths.append(len(own))
        path[-1].members.append(i)
        before = own
    return root


def _measure(root: _Node, sets: list[np.ndarray]) -> list[int]:
    """Smallest and largest set below each node, and where its sets stand in the returned order."""
    nodes, todo, members = [], [root], []
    while todo:
        node = todo.pop()
        nodes.append(node)
        node.start = len(members)
        members += node.members
        todo += node.children
    for node in reversed(nodes):
        sizes = [len(sets[i]) for i in node.members]
        node.least = min([*sizes, *(c.least for c in node.children)], default=0)
        node.most = max([*sizes, *(c.most for c in node.children)], default=0)
        node.end = max([node.start + len(node.members), *(c.end for c in node.children)])
    return members


def _bucket_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams of each set fall into each bucket. The smaller counts of two sets add up to
    at least what they share."""
    buckets = 1 << min(12, max(len(s) for s in sets).bit_length())
    counts = [np.bincount(s % buckets, minlength=buckets) for s in sets]
    kind = np.min_scalar_type(max(c.max() for c in counts))
    return np.stack([c.astype(kind) for c in counts])


def link_sets(sets: list[np.ndarray], threshold: tuple[int, int]) -> list[tuple[int, int]]:
    """Links that connect what all pairs with ``hundreds * shared >= percent * union`` connect."""
    percent, both = threshold[0], sum(threshold)
    names, where, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(names), np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(names))
    ends = np.cumsum([len(s) for s in sets])
    ranked = [np.sort(x) for x in np.split(place[where], ends[:-1])]
    root = _trie(ranked)
    order = _measure(root, ranked)
    ranked = [ranked[i] for i in order]  # from here on, sets are numbered as they stand in the trie
    sizes, buckets = np.array([len(s) for s in ranked]), _bucket_counts(ranked)
    group, has, found = np.arange(len(sets)), np.zeros(len(names), bool), []
    for i, own in enumerate(ranked):
        # Later sets that aren't connected yet and may share enough; the walk leaves all others out.
        least = -(-percent * (len(own) + sizes) // both)
        rest = i + 1 + np.flatnonzero((group[i + 1:] != group[i]) & (np.minimum(sizes, len(own)) >= least)[i + 1:])
        for part in np.split(rest, range(PART_SETS, len(rest), PART_SETS)):
            part = part[np.minimum(buckets[part], buckets[i]).sum(axis=1, dtype=np.int64) >= least[part]]
            if len(part):
                has[own] = True
                for j in _walk(root, own, has, part.tolist(), percent, both):
                    if group[i] != group[j]:
                        found.append((order[i], order[j]))
                        group[group == group[j]] = group[i]
                has[own] = False
    return found


def _walk(root: _Node, own: np.ndarray, has: np.ndarray, wanted: list[int], percent: int, both: int) -> Iterator[int]:
    """Those of the ``wanted`` sets that link with ``own``."""
    size = len(own)
    stack: list[tuple[_Node, int, int]] = [(root, 0, 0)]
    while stack:
        node, depth, shared = stack.pop()
        at = bisect_left(wanted, node.start)
        if at == len(wanted) or wanted[at] >= node.end:
            continue
        grams = node.grams
        if len(grams):
            shared += int(np.count_nonzero(has[grams]))
            depth += len(grams)
            left = min(node.most - depth, size - int(np.searchsorted(own, grams[-1], "right")))
            # shared / union >= p is the same as shared * (1 + p) >= p * (size + other size)
            if (shared + left) * both < percent * (size + node.least):
                continue
        if shared * both >= percent * (size + depth):
            while at < len(wanted) and wanted[at] < node.start + len(node.members):
                yield wanted[at]
                at += 1
        stack += [(c, depth, shared) for c in node.children]


def ngram_components(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Groups of texts whose n-gram sets are linked: doc_id, n_shingles, component_id.

    Two texts link when ``100 * shared >= percent * union`` of their sets of ``words``-word n-grams.
    ``component_id`` is the smallest ``doc_id`` reachable by links. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts
    have no n-grams and stay alone. Repeated rows are copies of each other; a text whose rows have no ``doc_id`` is linked with
    its copies only. An empty table gives no rows.
    """
    threshold = percent / 100

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets_of = NgramSets(words)
        for batch in batches:
            sets = [sets_of(t) for t in batch.column(1).to_pylist()]
            names = [set_name(s) for s in sets]
            keys = [signatures(s, threshold).view(np.int64) if len(s) else [] for s in sets]
            yield pa.record_batch({"doc_id": batch.column(0), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                                   "node": pa.array(names, pa.int64()), "keys": pa.array(keys, pa.list_(pa.int64()))})

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = stored(texts.mapInArrow(sign, "doc_id bigint, n_shingles bigint, node bigint, keys array<bigint>"), "ngram-sets")
    slices = signed.select("node", F.explode("keys").alias("key"))
    shared = stored(slices.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("top")).where("b != top")
                    .select("key", "b"), "ngram-slices")
    near = slices.join(shared, "key").select(F.col("node").alias("a"), "b").where("a != b").distinct()
    blocks = connected_components(near)
    blocks = stored(blocks.unionByName(blocks.select(F.col("component").alias("node"), "component")).distinct(), "ngram-blocks")
    links = stored(_join_blocks(texts, signed, blocks, words, percent), "ngram-links")
    groups = connected_components(links)
    named = signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "group", F.coalesce("component", "node")).select("doc_id", "n_shingles", "group")
    smallest = named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return named.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def _join_blocks(texts: DataFrame, signed: DataFrame, blocks: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the sets of each block, from one text of each set."""
    # Linked sets are of similar size, so a block is joined band by band; see _levels.
    band = F.array_distinct(F.array(*[F.floor(F.log(x) / math.log(1.5) + 1e-9) for x in (
        F.col("size"), F.col("size") * (100 / percent))]))
    one = (signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size")).join(blocks, "node")
           .select("component", "node", "doc_id", F.explode(band).alias("band")))
    parts = one.groupBy("component", "band").agg(F.count("*").alias("sets")).where("sets > 1").withColumn(
        "parts", F.ceil(F.col("sets") / PART_SETS).cast("int"))
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    grid = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(
        F.col("component"), F.col("band"), F.least(i, part).alias("x"), F.greatest(i, part).alias("y")))
    needed = one.join(parts, ["component", "band"]).groupBy("doc_id", "node").agg(F.flatten(F.collect_list(grid)).alias("cells"))
    cells = texts.join(needed, "doc_id").select(F.explode("cells").alias("cell"), "node", "text").select("cell.*", "node", "text")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_batches(_block_links(rows(batches), NgramSets(words), percent), pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    # A fixed number of partitions: the work grows faster than the bytes by which Spark would merge them.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (cells.repartition(tasks, "component", "band", "x", "y").sortWithinPartitions("component", "band", "x", "y", "node")
            .mapInArrow(join, "a bigint, b bigint"))


def _block_links(records: Iterable[tuple], sets_of: NgramSets, percent: int) -> Iterator[tuple[int, int]]:
    for _, block in groupby(records, key=lambda r: r[:4]):
        members = {node: own for *_, node, text in block if set_name(own := sets_of(text)) == node}
        if len(members) > 1:
            nodes = list(members)
            yield from ((nodes[i], nodes[j]) for i, j in link_sets(list(members.values()), (percent, 100)))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of linked texts, with all its columns."""
    groups = ngram_components(docs, words, percent)
    others = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct(), "copies")
    return docs.join(others, docs["doc_id"] == F.col("_copy"), "left_anti")
