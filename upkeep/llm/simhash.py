"""Near duplicates by SimHash: fingerprints of word shingles, linked when they differ in few bits.

Equal fingerprints are joined first, so copies never meet in a search.  The distinct
fingerprints go through vantage-point trees under the Hamming distance.  A small top tree, built
on a bounded sample, divides them into shards.  By the triangle inequality a fingerprint's
neighbours can only lie in shards whose border is near enough, so it visits just those as a
query.  Each shard builds its own tree, finds all pairs within reach exactly and returns
only a spanning forest of them.  Connected components of the forests give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upkeep.llm.components import smallest_reachable
from upkeep.llm.texts import parts_for, record_batch, stored, utf8

#: Fingerprints that the top tree is built on, and that one shard should hold.
SAMPLED, PER_SHARD = 8_192, 50_000
LEAF = 64
SHINGLES_AT_ONCE = 50_000

PRINTS = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])


def fingerprint(text: bytes, size: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else iter([b" ".join(words)])
    n = max(1, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        many = min(SHINGLES_AT_ONCE, n - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), 42) for _ in range(many)), np.uint64, many)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch(PRINTS, (batch["doc_id"], [fingerprint(t.as_py(), size) for t in batch["text"]]))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text")).mapInArrow(make, "doc_id long, fingerprint long")


@dataclass
class Node:
    """Points within `radius` of the vantage point are inside, the others outside.  A leaf has a number or its points."""

    point: np.uint64 = np.uint64(0)
    radius: int = 0
    inside: Node | None = None
    outside: Node | None = None
    leaf: object = None

    @staticmethod
    def grown(points: np.ndarray, at: np.ndarray, most: int, rng: np.random.Generator) -> Node:
        """The tree of `points[at]` with at most `most` points in a leaf."""
        if len(at) <= most:
            return Node(leaf=at)
        best = None
        for point in rng.choice(points[at], 4):
            distance = np.bitwise_count(points[at] ^ point).astype(np.int64)
            counts = np.cumsum(np.bincount(distance, minlength=65))
            radius = int(np.argmin(np.abs(counts - len(at) / 2)))
            # The fewer points near the border, the fewer searches cross it.
            crossing = np.count_nonzero(np.abs(2 * (distance - radius) - 1) <= 3) + abs(int(counts[radius]) - len(at) / 2)
            if 0 < counts[radius] < len(at) and (best is None or crossing < best[0]):
                best = crossing, point, radius, distance
        if best is None:
            return Node(leaf=at)
        _, point, radius, distance = best
        within = distance <= radius
        return Node(point, radius, Node.grown(points, at[within], most, rng), Node.grown(points, at[~within], most, rng))

    def search(self, queries: np.ndarray, at: np.ndarray, reach: int) -> Iterator[tuple[object, np.ndarray]]:
        """Each leaf that may hold a point within `reach` of some of `queries[at]`, with those queries."""
        if not len(at):
            return
        if self.leaf is not None:
            yield self.leaf, at
            return
        distance = np.bitwise_count(queries[at] ^ self.point).astype(np.int64)
        yield from self.inside.search(queries, at[distance - reach <= self.radius], reach)
        yield from self.outside.search(queries, at[distance + reach > self.radius], reach)

    def leaves(self) -> Iterator[Node]:
        if self.leaf is not None:
            yield self
        else:
            yield from self.inside.leaves()
            yield from self.outside.leaves()


def forest(members: np.ndarray, visitors: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect each fingerprint to the first of its group in the shard: groups under links that have a member at an end."""
    points = np.concatenate([members, visitors])
    root = np.arange(len(points))
    tree = Node.grown(members, np.arange(len(members)), LEAF, np.random.default_rng(0))

    def top(at: np.ndarray) -> np.ndarray:
        above = root[at]
        while not np.array_equal(higher := root[above], above):
            above = higher
        root[at] = above
        return above

    for leaf, at in tree.search(points, np.arange(len(points)), reach):
        for some in np.array_split(at, max(1, len(at) * len(leaf) >> 22)):
            q, m = np.nonzero(np.bitwise_count(points[some][:, None] ^ members[leaf][None, :]) <= reach)
            a, b = some[q], leaf[m]
            a, b = a[a != b], b[a != b]
            while len(a):
                a, b = top(a), top(b)
                a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
                root[b] = a
    above = top(np.arange(len(points)))
    linked = np.flatnonzero(above != np.arange(len(points)))
    return points[linked], points[above[linked]]


def links(spark: SparkSession, prints: DataFrame, reach: int) -> DataFrame:
    """Pairs (a, b) that connect all distinct fingerprints within `reach` bits of each other, directly or in steps."""
    n = prints.count()
    share = min(1.0, SAMPLED / max(n, 1))
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).limit(2 * SAMPLED).toPandas()
    sample = np.sort(sample["fingerprint"].to_numpy(np.int64)).view(np.uint64)
    shards = parts_for(n, PER_SHARD, 2 * spark.sparkContext.defaultParallelism)
    tree = Node.grown(sample, np.arange(len(sample)), max(1, len(sample) // shards), np.random.default_rng(0))
    for number, leaf in enumerate(tree.leaves()):
        leaf.leaf = number
    top = spark.sparkContext.broadcast(tree)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            every = np.arange(len(own))
            home = np.zeros(len(own), np.int64)
            for shard, at in top.value.search(own, every, 0):
                home[at] = shard
            for shard, at in top.value.search(own, every, reach):
                yield pd.DataFrame({"shard": shard, "fingerprint": own[at].view(np.int64), "member": home[at] == shard})

    def connect(shard: pd.DataFrame) -> pd.DataFrame:
        own = shard["fingerprint"].to_numpy(np.int64).view(np.uint64)
        member = shard["member"].to_numpy(bool)
        a, b = forest(np.sort(own[member]), np.sort(own[~member]), reach)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = prints.mapInPandas(deal, "shard long, fingerprint long, member boolean")
    return dealt.groupBy("shard").applyInPandas(connect, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, size: int = 3, reach: int = 2) -> DataFrame:
    """Group texts whose SimHashes differ in at most `reach` bits, directly or through others.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id of
    the group, for each row.  Texts without words share fingerprint 0 and so form a group.
    Rows without a doc_id get their group's smallest doc_id, null if it has none.  Repeated rows
    stay repeated; other columns are ignored.
    """
    prints = stored(spark, fingerprints(docs, size), "fingerprints")
    distinct = stored(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    found = links(spark, distinct.select("fingerprint"), reach)
    groups = smallest_reachable(spark, found)
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = stored(spark, named.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
