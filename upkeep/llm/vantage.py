"""Nearest neighbours by cosine, with a vantage-point tree in each shard.

On unit vectors the cosine orders points as the Euclidean distance does, which obeys the
triangle inequality.  Vectors are dealt evenly over shards.  Every shard sees all queries in
batches and prunes the branches that cannot hold a nearer point.  `relax` scales the
distance that a branch must be beaten by: 1 is exact search, less prunes more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from upkeep.llm.texts import parts_for, record_batch

PER_SHARD, LEAF = 50_000, 128
#: Neighbours fetched at first beyond those asked for, and the distance by which the last must be farther than the k-th.
SPARE, CLEARLY = 4, 1e-6

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


@dataclass
class Branch:
    point: np.ndarray | None = None
    radius: float = 0.0
    inside: Branch | None = None
    outside: Branch | None = None
    leaf: np.ndarray | None = None


class VantageTree:
    """Searches a matrix of distinct unit vectors for many queries at once."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.rng = np.random.default_rng(0)
        self.top = self._grow(np.arange(len(points)))

    def _grow(self, at: np.ndarray) -> Branch:
        if len(at) <= LEAF:
            return Branch(leaf=at)
        point = self.points[self.rng.choice(at)]
        distance = np.linalg.norm(self.points[at] - point, axis=1)
        radius = float(np.median(distance))
        inside = distance <= radius
        if inside.all():
            return Branch(leaf=at)
        return Branch(point, radius, self._grow(at[inside]), self._grow(at[~inside]))

    def search(self, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and distances of the k nearest points of each query, nearest first; -1 where there are fewer."""
        best = np.full((len(queries), k), np.inf)
        rows = np.full((len(queries), k), -1)
        self._visit(self.top, queries, np.arange(len(queries)), best, rows, relax)
        return rows, best

    def _visit(self, branch: Branch, queries: np.ndarray, at: np.ndarray, best: np.ndarray, rows: np.ndarray, relax: float) -> None:
        if not len(at):
            return
        if branch.leaf is not None:
            distance = np.sqrt(np.maximum(0, 2 - 2 * queries[at] @ self.points[branch.leaf].T))
            every = np.hstack([best[at], distance])
            names = np.hstack([rows[at], np.broadcast_to(branch.leaf, distance.shape)])
            nearest = np.argsort(every, axis=1, kind="stable")[:, : best.shape[1]]
            best[at], rows[at] = np.take_along_axis(every, nearest, 1), np.take_along_axis(names, nearest, 1)
            return
        gap = np.linalg.norm(queries[at] - branch.point, axis=1) - branch.radius
        near = gap <= 0
        for first, second, some, beyond in ((branch.inside, branch.outside, at[near], -gap[near]), (branch.outside, branch.inside, at[~near], gap[~near])):
            self._visit(first, queries, some, best, rows, relax)
            # 1e-7: distances of unit vectors are rounded.
            self._visit(second, queries, some[beyond <= relax * best[some, -1] + 1e-7], best, rows, relax)


class Shard:
    """Vectors of one length with their tree; of equal vectors only the smallest ids can be among the nearest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        if (np.diff(ids[order]) == 0).any():
            # Of rows with the same id, the smallest vector stays.
            order = np.lexsort((*vectors.T[::-1], ids))
            order = order[np.concatenate([[True], np.diff(ids[order]) != 0])]
        ids, vectors = ids[order], vectors[order]
        self.vectors, which = np.unique(vectors, axis=0, return_inverse=True)
        which = which.reshape(-1)
        order = np.argsort(which, kind="stable")
        self.ids = [x[: k + 1] for x in np.split(ids[order], np.cumsum(np.bincount(which))[:-1])]
        self.norms = np.sqrt((self.vectors * self.vectors).sum(1))
        self.tree = VantageTree(self.vectors / self.norms[:, None])

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> Iterator[tuple[int, int, float]]:
        """The k nearest others of each query, ties by id; searches on until the next point is clearly farther than the k-th."""
        norms = np.sqrt((queries * queries).sum(1))
        units, open_, most = queries / norms[:, None], np.arange(len(queries)), k + 1 + SPARE
        while len(open_):
            rows, distances = self.tree.search(units[open_], min(most, len(self.vectors)), relax)
            # The query itself may be one of the k + 1 nearest.
            done = (distances[:, -1] > distances[:, min(k, len(self.vectors) - 1)] + CLEARLY) | (most >= len(self.vectors))
            for at, found in zip(open_[done].tolist(), rows[done]):
                found = found[found >= 0]
                scores = (self.vectors[found] * queries[at]).sum(1) / (self.norms[found] * norms[at])
                every = [(-s, i) for s, r in zip(scores.tolist(), found) for i in self.ids[r].tolist() if i != ids[at]]
                yield from ((int(ids[at]), i, -s) for s, i in sorted(every)[:k])
            open_, most = open_[~done], 4 * most


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5, relax: float = 1.0) -> DataFrame:
    """The k nearest vectors of each query: query_id, rank from 1, vec_id and score, the cosine.

    `vectors` needs vec_id and embedding.  Null, empty and zero vectors, and those with null or
    non-finite components, take no part, nor do rows without an id.  Vectors are only compared
    with others of their length.  Ties go to the smaller vec_id; of rows that repeat an id,
    the one with the smallest vector counts.  Fewer than k candidates are all returned.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    usable = "vec_id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = rows.where(usable)
    shards = parts_for(rows.count(), PER_SHARD, 2 * spark.sparkContext.defaultParallelism)
    members = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = rows.where("is_query").groupBy("vec_id", F.size("vector").alias("length")).agg(F.min("vector").alias("vector"))
    queries = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), "vec_id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard and vector length, the members of each first."""
        shard, key, ids, kept = None, None, [], []
        for batch in batches:
            frame = batch.to_pandas()
            for (number, length, asks), part in frame.groupby(["shard", "length", "asks"], sort=True):
                if key != (number, length):
                    shard, key, ids, kept = None, (number, length), [], []
                own, matrix = part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy())
                if not asks:
                    ids.append(own)
                    kept.append(matrix)
                elif kept or shard:
                    if shard is None:
                        shard, kept = Shard(np.concatenate(ids), np.concatenate(kept), k), []
                    found = list(shard.nearest(own, matrix, k, relax))
                    if found:
                        yield record_batch(FOUND, zip(*found))

    order = ["shard", "length", "asks"]
    dealt = members.union(queries).withColumn("length", F.size("vector")).repartition(shards, "shard").sortWithinPartitions(*order)
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
