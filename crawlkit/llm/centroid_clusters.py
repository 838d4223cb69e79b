"""Cluster vectors around centroids, measuring a vector again only when it may have changed sides.

Components are scaled and rounded down to integers, so every distance and every
mean is exact and the result doesn't depend on how rows are spread over tasks.

Vectors lie in blocks, and each block keeps a heap for each cluster. A vector's
key is the gap between the second nearest centroid and its own, plus how far
centroids had moved when it was measured. As they move on, the cluster's drift
grows by what could have closed a gap; only vectors whose key it has passed are
popped and measured against all centroids. Sums change by the vectors that
moved, so a round costs little once most vectors have settled.

Vectors take part if they have the right number of components, all finite and
after scaling below ``LARGEST``, beyond which distances don't fit 64 bits. Null
and repeated ids are clustered like others. Other columns are left out. Fewer
vectors than clusters give a cluster to each.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.frames import written

SCALE = 64
#: Components must be smaller than this after scaling.
LARGEST = 1 << 27
#: Vectors that share a row, and the heaps, of the written table.
BLOCK = 8192
#: Up to this size, products of components add up exactly in floating point.
_EXACT = 1 << 22


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers for the components of vectors."""
    return np.floor(SCALE * vectors.astype(np.float64)).astype(np.int64)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between two sets of integer vectors."""
    kind = np.float64 if max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) < _EXACT else np.int64
    a, b = points.astype(kind), centroids.astype(kind)
    if kind is np.int64:
        return np.stack([((a - centroid) ** 2).sum(axis=1) for centroid in b], axis=1)
    return ((a**2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b**2).sum(axis=1)).astype(np.int64)


@dataclass
class Heaps:
    """For each cluster, a heap of (key, vector) pairs; a vector is its place in the block."""

    of: list[list[tuple[float, int]]]

    @classmethod
    def unpack(cls, sizes: np.ndarray, keys: np.ndarray, members: np.ndarray) -> Heaps:
        pairs = list(zip(keys.tolist(), members.tolist(), strict=True))
        ends = np.cumsum(sizes).tolist()
        return cls([pairs[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)])

    def packed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs = [pair for heap in self.of for pair in heap]
        keys, members = zip(*pairs, strict=True) if pairs else ((), ())
        return np.array([len(heap) for heap in self.of], np.int32), np.array(keys, np.float64), np.array(members, np.int32)

    def expired(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pop the vectors whose key their cluster's drift has reached; returns them and their clusters."""
        found, left = [], []
        for cluster, heap in enumerate(self.of):
            while heap and heap[0][0] <= drift[cluster]:
                found.append(heapq.heappop(heap)[1])
                left.append(cluster)
        return np.array(found, np.int64), np.array(left, np.int64)

    def add(self, members: np.ndarray, clusters: np.ndarray, keys: np.ndarray) -> None:
        for member, cluster, key in zip(members.tolist(), clusters.tolist(), keys.tolist(), strict=True):
            heapq.heappush(self.of[cluster], (key, member))


def measured(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the first of equal ones) and a safe lower limit of its gap."""
    distances = squared_distances(points, centroids)
    nearest = distances.argmin(axis=1)
    if len(centroids) == 1:
        return nearest, np.full(len(points), np.inf)
    first, second = np.sqrt(np.partition(distances, 1, axis=1)[:, :2].astype(np.float64)).T
    # Rounded towards zero, so that rounding never hides a change.
    return nearest, second * (1 - 1e-12) - first * (1 + 1e-12) - 1e-9


def drifts(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """By how much the gaps of each cluster's vectors may have closed: its own move and the largest other one."""
    moved = np.sqrt(((after - before).astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-12)
    others = [np.delete(moved, i).max(initial=0) for i in range(len(moved))]
    return moved + np.array(others)


#: A block: ids, scaled vectors, its heaps, and by how much it changed each cluster's sums and, last, size.
_BLOCK_ROW = "ids array<long>, points binary, sizes binary, keys binary, members binary, change array<long>"


def _block_row(ids: pa.Array, points: np.ndarray, heaps: Heaps, change: np.ndarray) -> pa.RecordBatch:
    row = [pa.array([value.tobytes()], pa.binary()) for value in (points, *heaps.packed())]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (ids, pa.array(change.ravel(), pa.int64()))]
    return pa.RecordBatch.from_arrays([lists[0], *row, lists[1]], ["ids", "points", "sizes", "keys", "members", "change"])


@dataclass
class Model:
    """Centroids, and by how much each cluster's gaps may have closed since the start."""

    centroids: np.ndarray
    drift: np.ndarray

    def settle(self, points: np.ndarray, heaps: Heaps, first: bool) -> np.ndarray:
        """Measure the vectors whose gap has expired; returns the change of sums and sizes."""
        members, left = heaps.expired(self.drift)
        nearest, gap = measured(points[members], self.centroids)
        heaps.add(members, nearest, gap + self.drift[nearest])
        moved = np.c_[points[members], np.ones(len(members), np.int64)].astype(np.int64)
        change = np.zeros((len(self.centroids), points.shape[1] + 1), np.int64)
        np.add.at(change, nearest, moved)
        if not first:
            np.subtract.at(change, left, moved)
        return change


def _first_blocks(vectors: DataFrame, model: Model) -> DataFrame:
    """Gather vectors into blocks and measure each one."""
    clusters, dimensions = model.centroids.shape

    def block(ids: list[pa.Array], parts: list[np.ndarray]) -> pa.RecordBatch:
        points = np.concatenate(parts)
        heaps = Heaps([[(-np.inf, i) for i in range(len(points))], *([] for _ in range(clusters - 1))])
        change = model.settle(points, heaps, first=True)
        return _block_row(pa.chunked_array(ids, pa.int64()).combine_chunks(), points, heaps, change)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, waiting = [], [], 0
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
            ids.append(batch.column("id"))
            parts.append(scaled(flat.reshape(batch.num_rows, dimensions)).astype(np.int32))
            waiting += batch.num_rows
            if waiting >= BLOCK:
                yield block(ids, parts)
                ids, parts, waiting = [], [], 0
        if waiting:
            yield block(ids, parts)

    return vectors.mapInArrow(run, _BLOCK_ROW)


def _settled(blocks: DataFrame, model: Model, answer: str | None = None) -> DataFrame:
    """Bring every block up to date; with ``answer``, return its vectors instead of the block."""
    clusters, dimensions = model.centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                points, sizes, keys, members = (
                    np.frombuffer(row[name].as_buffer(), kind)
                    for name, kind in (("points", np.int32), ("sizes", np.int32), ("keys", np.float64), ("members", np.int32))
                )
                points, heaps = points.reshape(-1, dimensions), Heaps.unpack(sizes, keys, members)
                change = model.settle(points, heaps, first=False)
                if not answer:
                    yield _block_row(row["ids"].values, points, heaps, change)
                    continue
                sizes, _, members = heaps.packed()
                cluster = np.empty(len(points), np.int32)
                cluster[members] = np.repeat(np.arange(clusters, dtype=np.int32), sizes)
                distance = ((points.astype(np.int64) - model.centroids[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([row["ids"].values, pa.array(cluster), pa.array(distance)], [answer, "cluster", "distance"])

    return blocks.mapInArrow(run, f"{answer} long, cluster int, distance long" if answer else _BLOCK_ROW)


def usable_vectors(vectors: DataFrame, key: str, vector: str, dimensions: int) -> DataFrame:
    """``id`` and ``vector`` of the rows that take part."""
    inside = F.forall("vector", lambda x: F.abs(x.cast("double")) < LARGEST // SCALE)
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    return rows.where((F.size("vector") == dimensions) & inside)


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded id hashes lowest; of rows with one id, the smaller vector."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    chosen = rows.orderBy(order, "vector").limit(clusters).select("vector").collect()
    return scaled(np.array([row.vector for row in chosen])) if chosen else np.zeros((0, 0), np.int64)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, dimensions: int = 64,
    key: str = "vec_id", vector: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Every vector's key, ``cluster`` and squared ``distance``, and the centroids, which fit the driver.

    Each round assigns all vectors to the nearest centroid, equal distances to
    the smaller number, and moves centroids to the mean, rounded down; the
    vectors are then assigned once more. A cluster without vectors stays.
    """
    rows = usable_vectors(vectors, key, vector, dimensions)
    centroids = first_centroids(rows, clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], f"{key} long, cluster int, distance long"), centroids
    model = Model(centroids, np.zeros(len(centroids)))
    totals = np.zeros((len(centroids), dimensions + 1), dtype=object)
    blocks = _first_blocks(rows, model)
    for left in reversed(range(rounds)):
        blocks = written(blocks, "vector-blocks")
        changes = blocks.select(F.posexplode("change").alias("at", "by")).groupBy("at").agg(F.sum(F.col("by").cast("decimal(38,0)")))
        for at, by in changes.collect():
            totals[divmod(at, dimensions + 1)] += int(by)
        filled = totals[:, -1] > 0
        moved = model.centroids.copy()
        moved[filled] = (totals[filled, :-1] // totals[filled, -1:]).astype(np.int64)
        model = Model(moved, model.drift + drifts(model.centroids, moved))
        if left:
            blocks = _settled(blocks, model)
    return written(_settled(blocks, model, answer=key), "clusters"), model.centroids


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster, distance and centroid digest of every embedding, with the inertia of its cluster and of all."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
    digests = [(i, hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest()) for i, row in enumerate(centroids)]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each cluster, whatever the number of vectors.
    found = F.broadcast(named.join(sums.withColumn("inertia", sums.agg(F.sum("cluster_inertia")).scalar()), "cluster"))
    return assigned.join(found, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
