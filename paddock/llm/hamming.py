"""Groups 64-bit fingerprints that differ in few bits, with vantage-point trees.

A vantage point splits a set of fingerprints by their Hamming distance to it.
By the triangle inequality two fingerprints within r bits of each other have
distances to the vantage point that differ by r at most.  So if the inner half
holds distances up to m, only its members beyond m - r can be linked to the
outer half; copies of these cross over, and each half is then searched alone.
The same split deals the fingerprints out to shards and searches inside each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.tables import store

# Fingerprints that a shard holds on average, and the most shards there are.  The tree that deals
# them out is fitted on this many fingerprints for each shard, so it stays under a few MB.
SHARD_ROWS = 2_048
MOST_SHARDS = 4_096
SAMPLED_PER_SHARD = 16

# Sets up to this size are compared pair by pair.
LEAF_ROWS = 128


def distances(prints: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(prints ^ point)


@dataclass
class Split:
    """An inner node: distances up to ``radius`` from ``point`` go left, the others right."""

    point: np.uint64
    radius: int
    left: Split | int
    right: Split | int


def halve(prints: np.ndarray, tries: int = 4) -> tuple[np.uint64, int] | None:
    """The vantage point, of a few, whose median distance divides the set most evenly."""
    best, found = len(prints) * 0.9, None
    for at in np.linspace(0, len(prints) - 1, tries).astype(int):
        from_point = distances(prints, prints[at])
        for radius in {int(np.median(from_point)), int(np.median(from_point)) - 1}:
            larger = max(n := int((from_point <= radius).sum()), len(prints) - n)
            if larger < best:
                best, found = larger, (prints[at], radius)
    return found


def plan_shards(sample: np.ndarray, shards: int) -> tuple[Split | int, int]:
    """A tree with about ``shards`` leaves that hold equal parts of the sample."""
    count = 0

    def grow(prints: np.ndarray, leaves: int) -> Split | int:
        nonlocal count
        cut = halve(prints) if leaves > 1 and len(prints) > 1 else None
        if cut is None:
            count += 1
            return count - 1
        near = distances(prints, cut[0]) <= cut[1]
        return Split(*cut, grow(prints[near], leaves // 2), grow(prints[~near], leaves - leaves // 2))

    return grow(sample, shards), count


def deal_out(tree: Split | int, prints: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shard numbers, each with the fingerprints it has to see."""
    if not len(prints):
        return
    if not isinstance(tree, Split):
        yield tree, prints
        return
    from_point = distances(prints, tree.point).astype(np.int64)
    yield from deal_out(tree.left, prints[from_point <= tree.radius], bits)
    yield from deal_out(tree.right, prints[from_point > tree.radius - bits], bits)


def links_among(prints: np.ndarray, bits: int) -> np.ndarray:
    """Links (rows of two fingerprints) that join all within ``bits`` of each other into groups.

    Not every close pair gets a link of its own, but close fingerprints always
    end in one group, so a set of many near copies gives few links.
    """
    found: list[np.ndarray] = []
    waiting = [prints]
    while waiting:
        some = waiting.pop()
        if len(some) <= LEAF_ROWS:
            found.append(links_in_leaf(some, bits))
            continue
        cut = halve(some)
        if cut is not None:
            from_point = distances(some, cut[0]).astype(np.int64)
            inner, outer = some[from_point <= cut[1]], some[from_point > cut[1] - bits]
            if len(outer) < 0.95 * len(some):
                waiting += [inner, outer]
                continue
        found.append(links_in_cluster(some, bits))
    return np.concatenate([np.empty((0, 2), np.uint64), *found])


def links_in_leaf(prints: np.ndarray, bits: int) -> np.ndarray:
    """Compare every pair; each fingerprint is linked to the first one of its group."""
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= bits
    group = np.arange(len(prints))
    while len(prints):
        lower = np.where(close, group[None, :], len(prints)).min(axis=1)
        if (lower == group).all():
            break
        group = lower
    linked = np.flatnonzero(group != np.arange(len(prints)))
    return np.stack([prints[linked], prints[group[linked]]], axis=1)


def links_in_cluster(prints: np.ndarray, bits: int) -> np.ndarray:
    """For sets that distances cannot divide: take off the ball around one member after another.

    A ball is one group by itself.  Only what lies within twice the distance can
    touch it, and each such fingerprint needs a single link to the ball.
    """
    found = [np.empty((0, 2), np.uint64)]
    while len(prints):
        point = prints[0]
        from_point = distances(prints, point)
        ball, rest = prints[from_point <= bits], prints[from_point > bits]
        found.append(np.stack([ball[1:], np.full(len(ball) - 1, point)], axis=1))
        around = rest[from_point[from_point > bits] <= 2 * bits]
        for start in range(0, len(ball), 1_024):
            if not len(around):
                break
            some = ball[start : start + 1_024]
            touches = np.concatenate([
                (np.bitwise_count(part[:, None] ^ some[None, :]) <= bits).any(axis=1)
                for part in np.array_split(around, len(around) // 4_096 + 1)
            ])
            found.append(np.stack([around[touches], np.full(int(touches.sum()), point)], axis=1))
            around = around[~touches]
        prints = rest
    return np.concatenate(found)


def group_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """Groups of fingerprints, linked wherever two differ in ``bits`` bits at most.

    Takes distinct values in the column ``fingerprint`` (a signed 64-bit
    integer).  Returns ``fingerprint, root`` for each one that has a link; all
    members of a group share the root.  Fingerprints without a link have no row.
    """
    rows = prints.count()
    shards = int(min(MOST_SHARDS, rows // SHARD_ROWS + 1))
    sample = [
        r.fingerprint
        for r in prints.orderBy(F.xxhash64(F.lit("shard"), "fingerprint")).limit(shards * SAMPLED_PER_SHARD).collect()
    ]
    tree, shards = plan_shards(np.array(sample, np.int64).view(np.uint64), shards)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column("fingerprint").to_pylist(), np.int64).view(np.uint64)
            for shard, seen in deal_out(tree, values, bits):
                yield pa.RecordBatch.from_pydict(
                    {"shard": np.full(len(seen), shard, np.int32), "fingerprint": seen.view(np.int64)}
                )

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        links = links_among(shard["fingerprint"].to_numpy().view(np.uint64), bits).view(np.int64)
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]}).drop_duplicates()

    dealt = prints.select("fingerprint").mapInArrow(route, "shard int, fingerprint long")
    links = dealt.groupBy("shard").applyInPandas(link, "a long, b long")
    return connected_components(store(links, "close-fingerprints")).withColumnsRenamed({"node": "fingerprint"})
