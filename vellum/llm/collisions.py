"""Nearest vectors by inner product, found by counting collisions of single projections.

Every vector of a shard is projected on ``PROJECTIONS`` random directions, and
each direction keeps the vectors' ranks in sorted order. A query opens a window
around its own projection in each; a vector that lies in more than a threshold
of the windows is looked at in full. The windows grow with a search radius (the
same sorted arrays serve every radius) until the k-th neighbour found is no
farther than that radius, where a vector that near has passed the threshold
with a chance known beforehand. No number of candidates ends the search early.

Inner products become distances by scaling a shard's vectors into the unit ball
and lifting them onto the sphere with one more component. Queries travel in
blocks of bounded size, each block one pass over all vectors.

Rows without an id, and vectors that are null, empty, zero or hold null or
non-finite components, take no part. Equal inner products go by ascending id.
Rows that repeat an id are candidates each, but never of a query of that id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.batches import map_batches
from vellum.llm.vectors import is_whole, matrix_of, shape_of
from vellum.session import cut_lineage, fresh_dir

PROJECTIONS = 128
WIDTH = 1.6  # half a window's width, in search radii
ALLOWED = 1.3  # standard deviations by which a neighbour at the radius may miss its expected collisions
SHARE = 0.8904  # chance that a normal value lies within WIDTH
THRESHOLD = int(np.ceil(PROJECTIONS * SHARE - ALLOWED * np.sqrt(PROJECTIONS * SHARE * (1 - SHARE))))
SHARD_ROWS = 65_000  # ranks are 16-bit numbers
LEAST_ROWS = 8_000
BLOCK_QUERIES = 32_768
QUERIES_AT_ONCE = 256  # each takes memory for a look at every few vectors of a shard


def directions(components: int) -> np.ndarray:
    """One direction a column, in sets that are orthogonal to each other, scaled so that a unit vector projects to a variance of 1."""
    draw, found = np.random.default_rng(0), []
    while sum(f.shape[1] for f in found) < PROJECTIONS:
        found.append(np.linalg.qr(draw.standard_normal((components, components)))[0] * np.sqrt(components))
    return np.hstack(found)[:, :PROJECTIONS]


class Shard:
    """Sorted projections of some vectors; ``keys`` are their ids."""

    def __init__(self, keys: pa.Array, vectors: np.ndarray, k: int):
        place = np.empty(len(keys), np.int64)
        place[pc.sort_indices(keys).to_numpy()] = np.arange(len(keys))
        order = np.argsort(place)
        _, same = np.unique(vectors[order].view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
        # Of equal vectors only the k + 1 smallest ids can be among a query's neighbours.
        by_vector = np.argsort(same, kind="stable")
        first = np.flatnonzero(np.diff(same[by_vector], prepend=-1))
        within = np.arange(len(same)) - np.repeat(first, np.diff(first, append=len(same)))
        kept = order[np.sort(by_vector[within <= k])]
        self.keys, self.vectors, self.k = keys.take(pa.array(kept)), vectors[kept], k
        self.ids = self.keys.to_numpy(zero_copy_only=False)
        squares = (self.vectors**2).sum(axis=1)
        self.scale = np.sqrt(squares.max())
        lifted = np.hstack([self.vectors / self.scale, np.sqrt(np.maximum(0, 1 - squares / self.scale**2))[:, None]])
        self.directions = directions(lifted.shape[1])
        projected = np.ascontiguousarray((lifted @ self.directions).T)
        order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1)
        self.ranks = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.ranks, order, np.arange(len(kept), dtype=np.uint16)[None, :], axis=1)

    def search(self, ids: np.ndarray, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Positions and inner products of each query's ``k`` nearest vectors, nearest first."""
        parts = [slice(at, at + QUERIES_AT_ONCE) for at in range(0, len(queries), QUERIES_AT_ONCE)]
        return [found for part in parts for found in self._search(ids[part], queries[part])]

    def _search(self, ids: np.ndarray, queries: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        sizes = np.sqrt((queries**2).sum(axis=1))
        projected = (queries / sizes[:, None]) @ self.directions[:-1]
        # A look at every few vectors tells which radii are worth trying.
        some = 2 - 2 * np.sort(queries @ self.vectors[:: max(1, self.k // 4)].T / (self.scale * sizes[:, None]), axis=1)[:, ::-1]
        radii = np.hstack([np.sqrt(np.maximum(some[:, 3::4], 1e-12)), np.full((len(queries), 1), np.inf)])
        found: list = [None] * len(queries)
        active, radius = np.arange(len(queries)), radii[:, 0].copy()
        while len(active):
            reach = WIDTH * radius[active]
            low, high = (np.empty((len(active), PROJECTIONS), np.uint16) for _ in range(2))
            for p, line in enumerate(self.sorted):
                low[:, p] = np.searchsorted(line, projected[active, p] - reach)
                high[:, p] = np.searchsorted(line, projected[active, p] + reach, "right")
            wide, going_on = high - low, []
            for at, q in enumerate(active):
                inside = (self.ranks - low[at, :, None]) < wide[at, :, None]
                near = np.flatnonzero(np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8) >= THRESHOLD)
                near = near[self.ids[near] != ids[q]]
                score = (self.vectors[near] * queries[q]).sum(axis=1)
                if len(near) > self.k:
                    enough = score >= np.partition(score, -self.k)[-self.k]
                    near, score = near[enough], score[enough]
                order = np.lexsort((near, -score))[: self.k]
                found[q] = near[order], score[order]
                farthest = np.inf if len(order) < self.k else np.sqrt(max(0, 2 - 2 * score[order[-1]] / (self.scale * sizes[q])))
                if farthest > radius[q] * (1 + 1e-9) and radius[q] < np.inf:
                    radius[q] = min(farthest, radii[q][np.searchsorted(radii[q], radius[q] * 1.02)])
                    going_on.append(q)
            active = np.array(going_on, np.int64)
        return found


def nearest(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` nearest other rows to each row that ``queries`` selects."""
    spark, kind = vectors.sparkSession, vectors.schema[key].dataType.simpleString()
    usable = is_whole(vector) & F.exists(F.col(f"`{vector}`"), lambda c: c != 0) & F.col(f"`{key}`").isNotNull()
    as_doubles = F.col(f"`{vector}`").cast("array<double>").alias("vector")
    found = vectors.where(usable)
    rows, components = shape_of(found, vector)
    asked = cut_lineage(found.where(queries).select(F.monotonically_increasing_id().alias("query"), F.col(f"`{key}`").alias("query_id"), as_doubles))
    blocks = -(-asked.count() // BLOCK_QUERIES)
    shards = max(-(-rows // SHARD_ROWS), min(spark.sparkContext.defaultParallelism, -(-rows // LEAST_ROWS)), 1)
    dealt = found.select(F.col(f"`{key}`").alias("id"), as_doubles).repartition(shards)
    folder = fresh_dir(spark, "nearest")
    spark.createDataFrame([], f"query bigint, id {kind}, score double").write.parquet(folder)
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow().combine_chunks()
        own = [part.column(c).combine_chunks() for c in ("query", "query_id", "vector")]
        shared = spark.sparkContext.broadcast((own[0].to_numpy(), own[1].to_numpy(zero_copy_only=False), matrix_of(own[2], components)))

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                for at in range(0, len(batch), LEAST_ROWS):
                    piece = batch.slice(at, LEAST_ROWS)
                    if size + len(piece) > SHARD_ROWS:
                        yield answers(held)
                        held, size = [], 0
                    held.append(piece)
                    size += len(piece)
            if held:
                yield answers(held)

        def answers(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            numbers, ids, wanted = shared.value
            shard = Shard(pa.concat_arrays([b.column(0) for b in held]), np.concatenate([matrix_of(b.column(1), components) for b in held]), k)
            near = shard.search(ids, wanted)
            columns = [
                pa.array(np.repeat(numbers, [len(n) for n, _ in near])),
                shard.keys.take(pa.array(np.concatenate([n for n, _ in near]))),
                pa.array(np.concatenate([s for _, s in near])),
            ]
            return pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

        map_batches(dealt, look, f"query bigint, id {kind}, score double").write.mode("append").parquet(folder)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = spark.read.parquet(folder).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.drop("vector"), "query").select("query_id", "rank", "id", "score")
