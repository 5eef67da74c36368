"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A text's fingerprint takes, bit by bit, the majority of the 64-bit hashes of
its word shingles.  Texts are linked when their fingerprints differ in at most
``max_bits`` bits, and a group is everything reachable over links.

Finding the links:

1. Equal fingerprints are merged first, so copies cost one row however many
   there are.
2. Of two fingerprints within ``max_bits``, one 32-bit half differs in at most
   ``max_bits // 2`` bits.  Each half gets a vantage-point tree of its own with
   that smaller radius, which leaves far fewer points near the boundaries.
3. The upper levels of a tree are built on a bounded sample.  They cut all
   fingerprints into shards by Hamming distance to the vantage points; by the
   triangle inequality a fingerprint has to visit another shard only if its
   distance is within the radius of the boundary.
4. Each shard goes on splitting by the same rule and compares whole
   fingerprints in the leaves.  It returns a spanning forest of the links it
   found, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopledger.llm.components import connected_components
from shopledger.session import checkpoint_dir

HASH_SEED = 42
# Distinct fingerprints the upper tree levels are learned from, and the size they aim at per shard.
SAMPLE_ROWS = 1 << 17
SHARD_ROWS = 1 << 14
LEAF_ROWS = 512
# Hashes of one text whose bits are counted at a time.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the lower-cased (A-Z) text as an unsigned 64-bit number; 0 without a word."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    if len(tokens) < shingle_words:
        return xxh64_intdigest(b" ".join(tokens), HASH_SEED)
    shingles = map(b" ".join, zip(*(tokens[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8", len(tokens) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def fingerprints(documents: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, print)`` per document; ``print`` holds the 64 bits as a signed long."""
    return (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words), "doc_id long, print long"))


class Split(NamedTuple):
    """An inner node: points within ``limit`` bits of ``vantage`` go inside, others outside."""

    vantage: int
    limit: int
    inside: Split | int
    outside: Split | int


def _cut(half: np.ndarray) -> tuple[int, int] | None:
    """A vantage point and limit that part the points about evenly, or None if all are at one distance."""
    best = None
    for vantage in half[:: max(1, len(half) // 8)][:8]:
        counts = np.bincount(np.bitwise_count(half ^ vantage), minlength=33)
        inside = np.cumsum(counts)[:-1]
        # Uneven halves and crowded boundaries both cost comparisons.
        cost = np.abs(2 * inside - len(half)) + counts[1:]
        cost = np.where((inside > 0) & (inside < len(half)), cost, np.iinfo(np.int64).max)
        limit = int(cost.argmin())
        if 0 < inside[limit] < len(half) and (best is None or cost[limit] < best[0]):
            best = (cost[limit], int(vantage), limit)
    return best and best[1:]


def _grow(half: np.ndarray, leaf_rows: int, leaves: list[int]) -> Split | int:
    """A tree over sample points; leaves are numbered in order of creation."""
    cut = _cut(half) if len(half) > leaf_rows else None
    if cut is None:
        leaves.append(len(half))
        return len(leaves) - 1
    near = np.bitwise_count(half ^ np.uint32(cut[0])) <= cut[1]
    return Split(*cut, _grow(half[near], leaf_rows, leaves), _grow(half[~near], leaf_rows, leaves))


def _route(tree: Split | int, half: np.ndarray, home: np.ndarray, guests: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(leaf, home indexes, guest indexes)``: where points belong, and which others may have a link there.

    Of a pair on both sides of a boundary only the outer point visits the
    inner side; that is enough to meet.
    """
    if not len(home) and not len(guests):
        return
    if isinstance(tree, int):
        yield tree, home, guests
        return
    at, guest_at = (np.bitwise_count(half[x] ^ np.uint32(tree.vantage)).astype(int) for x in (home, guests))
    outer = at > tree.limit
    visitors = np.concatenate([guests[guest_at <= tree.limit + radius], home[outer & (at <= tree.limit + radius)]])
    yield from _route(tree.inside, half, home[~outer], visitors, radius)
    yield from _route(tree.outside, half, home[outer], guests[guest_at > tree.limit - radius], radius)


def _halves(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (prints >> np.uint64(32)).astype(np.uint32), prints.astype(np.uint32)


def _shards(batches: Iterator[pd.DataFrame], trees: tuple[Split | int, ...], radius: int) -> Iterator[pd.DataFrame]:
    for frame in batches:
        prints = frame["print"].to_numpy().view(np.uint64)
        for side, (tree, half) in enumerate(zip(trees, _halves(prints))):
            for leaf, home, guests in _route(tree, half, np.arange(len(half)), np.arange(0), radius):
                at = np.concatenate([home, guests])
                yield pd.DataFrame({"side": side, "leaf": leaf, "home": np.arange(len(at)) < len(home),
                                    "node": frame["node"].to_numpy()[at], "print": frame["print"].to_numpy()[at]})


class _Forest:
    """Union-find over the points of one shard."""

    def __init__(self, size: int) -> None:
        self.parent = np.arange(size)

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def flatten(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if (up == self.parent).all():
                return up
            self.parent = up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        top = self.flatten()
        pairs = np.unique(np.stack([top[a], top[b]], axis=1), axis=0)
        for x, y in pairs[pairs[:, 0] != pairs[:, 1]]:
            x, y = self.root(x), self.root(y)
            self.parent[max(x, y)] = min(x, y)


def _compare(prints: np.ndarray, home: np.ndarray, guests: np.ndarray, max_bits: int, forest: _Forest) -> None:
    others = np.concatenate([home, guests])
    for i in range(0, len(home), LEAF_ROWS):
        rows = home[i:i + LEAF_ROWS]
        for j in range(i, len(others), 4 * LEAF_ROWS):
            block = others[j:j + 4 * LEAF_ROWS]
            a, b = np.nonzero(np.bitwise_count(prints[rows][:, None] ^ prints[block][None, :]) <= max_bits)
            apart = rows[a] != block[b]
            if apart.any():
                forest.link(rows[a[apart]], block[b[apart]])


def _link_shard(shard: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Spanning links ``(a, b)`` between the nodes of one shard."""
    prints = shard["print"].to_numpy().view(np.uint64)
    half = _halves(prints)[int(shard["side"].iloc[0])]
    at_home = shard["home"].to_numpy()
    forest = _Forest(len(shard))
    todo = [(np.flatnonzero(at_home), np.flatnonzero(~at_home))]
    while todo:
        home, guests = todo.pop()
        cut = _cut(half[home]) if len(home) > LEAF_ROWS else None
        if cut is None:
            _compare(prints, home, guests, max_bits, forest)
        else:
            todo += [(h, g) for _, h, g in _route(Split(*cut, 0, 1), half, home, guests, max_bits // 2) if len(h)]
    top = forest.flatten()
    linked = np.flatnonzero(top != np.arange(len(top)))
    nodes = shard["node"].to_numpy()
    return pd.DataFrame({"a": nodes[linked], "b": nodes[top[linked]]})


def links(points: DataFrame, max_bits: int, sample_rows: int = SAMPLE_ROWS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Edges ``(a, b)`` that connect all ``points(node, print)`` within ``max_bits`` of each other.

    ``print`` must be distinct.  Groups come out connected, not as all pairs.
    ``sample_rows`` bounds what the driver sees; it only shapes the shards.
    """
    total = points.count()
    sample = points.select("print").orderBy(F.xxhash64("print"), "print").limit(sample_rows).toPandas()
    seen = sample["print"].to_numpy(np.int64).view(np.uint64)
    leaf_rows = max(8, int(shard_rows * len(seen) / max(total, 1)))
    trees = tuple(_grow(half, leaf_rows, []) for half in _halves(seen))
    return (points.select("node", "print")
            .mapInPandas(partial(_shards, trees=trees, radius=max_bits // 2),
                         "side int, leaf int, home boolean, node long, print long")
            .groupBy("side", "leaf").applyInPandas(partial(_link_shard, max_bits=max_bits), "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest ``doc_id`` reachable over links, the document itself included.
    Null, empty and blank texts have fingerprint zero and link like any other.
    Repeated rows stay and share a component.  An empty table gives no rows.
    Other input columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, shingle_words, doc_id, text).checkpoint()
    points = prints.groupBy("print").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint()
    roots = connected_components(links(points, max_bits))
    # Only shared or linked fingerprints need a lookup; every other document is its own component.
    known = (points.join(roots, "node", "left")
             .where((F.col("copies") > 1) | F.col("root").isNotNull())
             .select("print", F.coalesce("root", "node").alias("_component")))
    return (prints.join(known, "print", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                    F.coalesce("_component", "doc_id").alias("component_id")))
