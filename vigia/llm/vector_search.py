"""Approximate nearest neighbours by inner product, with collision counting over single projections.

Vectors are dealt into shards. A shard keeps its vectors' values along each of
some fixed directions as one sorted array per direction. Around a query's own
value a window is opened in every array, and a vector collides with the query
where its place in the array lies within the window: close vectors do so in
most windows. The windows widen until few vectors have as many collisions as a
neighbour can be expected to have, and these are verified.
Vectors of unequal length are lifted onto a sphere first, where the largest
inner product is the smallest distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Half the width of the windows at each step, in standard deviations of the projections of unit vectors.
WIDTHS = (0.5, 1.5)


def directions(dimension: int, least: int = 64) -> np.ndarray:
    """Columns of random rotations of the space, ``least`` or more; the same ones in every task."""
    draw = np.random.default_rng(dimension)
    turns = [np.linalg.qr(draw.normal(size=(dimension, dimension)))[0] for _ in range(math.ceil(least / dimension))]
    return np.concatenate(turns, axis=1)[:, : max(least, dimension)]


class CollisionIndex:
    """Sorted projections of one shard's vectors, and the place of every vector in each of them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        height = np.sqrt(np.maximum(0, 1 - (vectors**2).sum(axis=1) / longest**2))
        lifted = np.concatenate((vectors / longest, height[:, None]), axis=1)
        self.directions = directions(lifted.shape[1])
        values = (lifted @ self.directions).T
        self.values = np.sort(values, axis=1)
        place = np.argsort(np.argsort(values, axis=1), axis=1)
        self.places = place.astype(np.min_scalar_type(len(ids)))

    def expected(self, product: float, half: float, slack: float = 1.5) -> float:
        """Collisions that a lifted vector with this inner product has in nearly every case."""
        spread = math.sqrt(max(1e-12, 2 - 2 * product) / self.directions.shape[0])
        hit = math.erf(half / spread / math.sqrt(2))
        windows = self.directions.shape[1]
        return windows * hit - slack * math.sqrt(windows * hit * (1 - hit))

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int, most_verified: float = 0.05) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, place in the shard and inner product of each query's ``k`` nearest vectors.

        Windows widen until at most the share ``most_verified`` is left to
        verify, or to the last width; all that is left is verified.
        """
        size = np.sqrt((queries**2).sum(axis=1, keepdims=True))
        own = np.concatenate((queries / size, np.zeros_like(size)), axis=1) @ self.directions
        halves = [w / math.sqrt(self.directions.shape[0]) for w in WIDTHS]
        edges = np.stack([
            np.stack([np.searchsorted(values, q + step) for values, q in zip(self.values, own.T)])
            for step in [*(-h for h in reversed(halves)), *halves]
        ])  # edge of the windows, direction, query
        found = []
        for n in range(len(queries)):
            chosen = self._candidates(edges[:, :, n], halves, queries[n], float(size[n, 0]), k, most_verified)
            chosen = chosen[self.ids[chosen] != query_ids[n]]
            rough = self.vectors[chosen] @ queries[n]
            if len(rough) > k:  # the last digits depend on a vector's place here, so those close to the limit stay
                chosen = chosen[rough >= np.partition(rough, -k)[-k] - 1e-9 * self.longest * size[n, 0]]
            products = (self.vectors[chosen] * queries[n]).sum(axis=1)  # row by row, so that equal vectors score alike
            best = np.lexsort((self.ids[chosen], -products))[:k]
            found.append((np.full(len(best), n), chosen[best], products[best]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _candidates(self, edges: np.ndarray, halves: list[float], query: np.ndarray, size: float, k: int, most_verified: float) -> np.ndarray:
        rows = len(self.ids)
        if rows <= 4 * k:
            return np.arange(rows)
        for step, half in enumerate(halves):
            left, right = edges[len(halves) - 1 - step], edges[len(halves) + step]
            # below the left edge the difference wraps around and is large
            inside = self.places - left.astype(self.places.dtype)[:, None] < (right - left).astype(self.places.dtype)[:, None]
            counts = inside.view(np.uint8).sum(axis=0, dtype=np.min_scalar_type(len(inside)))
            likely = np.argpartition(counts, -4 * k)[-4 * k :]
            reached = np.partition(self.vectors[likely] @ query, -k - 1)[-k - 1]  # one more, as the query may be among them
            chosen = counts >= self.expected(reached / (size * self.longest), half)
            if np.count_nonzero(chosen) <= max(4 * k, most_verified * rows):
                break
        chosen[likely] = True
        return np.flatnonzero(chosen)


def _usable(vector: Column) -> Column:
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, shard_rows: int = 8192, block_rows: int = 2048) -> DataFrame:
    """The ``k`` nearest vectors of each query, by largest inner product: query_id, rank, vec_id, score.

    Reads vec_id and embedding. Every row is indexed, and every row that
    ``is_query`` selects is a query. Rows with the query's own vec_id are not
    its neighbours; a repeated vec_id is one query, with its smallest vector.
    Rows without an id and vectors that are null, zero or hold a null or
    non-finite value take no part. Vectors are compared with those of equal
    dimension. Ties go to the smaller vec_id. A task holds one shard and one
    block of queries, so its memory does not grow with the table.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).withColumn("dims", F.size("embedding"))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    count, asked, longest = rows.agg(F.count("*"), F.count_if("asks"), F.max(length)).first()
    shards, blocks = max(1, math.ceil(count / shard_rows)), max(1, math.ceil(asked / block_rows))
    dealt = lambda parts, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    indexed = rows.select("dims", dealt(shards, 1).alias("shard"), every(blocks).alias("block"), "vec_id", "embedding")
    queries = rows.where("asks").groupBy("dims", "vec_id").agg(F.min("embedding").alias("embedding"))
    queries = queries.select("dims", every(shards).alias("shard"), dealt(blocks, 2).alias("block"), "vec_id", "embedding")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["embedding"].combine_chunks()
        return table["vec_id"].to_numpy(), values.flatten().to_numpy().reshape(len(values), -1)

    def search(key: tuple, held: pa.Table, asking: pa.Table) -> pa.Table:
        if held.num_rows and asking.num_rows:
            (ids, own), (query_ids, asked) = matrix(held), matrix(asking)
            query, place, product = CollisionIndex(ids, own, longest).search(asked, query_ids, k)
            return pa.table({"query_id": query_ids[query], "vec_id": ids[place], "score": product})
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    keys, tasks = ("dims", "shard", "block"), 3 * shards * blocks  # a number of its own keeps small groups apart
    grouped = lambda df: df.withColumn("vec_id", F.col("vec_id").cast("long")).repartition(tasks, *keys).groupBy(*keys)
    found = grouped(indexed).cogroup(grouped(queries)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
