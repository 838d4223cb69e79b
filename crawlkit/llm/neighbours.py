"""Nearest neighbours by cosine with an adaptive scan over dimensions.

Vectors are scaled to length one and rotated at random, so the first
dimensions of any two vectors already estimate their distance. An index deals
all vectors into lists around centroids. Within a probed list the rotated
vectors are compared by blocks of columns, many queries at a time; after each
block a test of the hypothesis "this candidate is nearer than the best ones of
a small sample" drops candidates whose partial distance is too large. What is
left is scored again in double precision on the vectors as given.

The number of lists grows with the table. Centroids are fitted on
``PER_LIST`` vectors for each list, chosen by a hash of their id, and on this
bounded sample it is measured how many lists a query must probe to find
``RECALL`` of its neighbours. Every vector is indexed. Large lists are cut into
parts and their queries into blocks, each pair of which is searched on its own,
so no task holds a whole list or all that ask for it.

Vectors that are null, zero, or hold a null or non-finite component take no
part, nor do those of another length than most, or without a key. Of several
queries with one key the smallest vector counts; rows that share a key are
candidates each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.llm.frames import written

#: Fewest and most lists, and vectors of the sample for each.
LISTS = 64, 256
PER_LIST = 256
#: Share of the neighbours whose lists are probed, measured with so many vectors of the sample.
RECALL = 0.98
TRIALS = 512
#: Columns of a block, and how far a partial distance may exceed its expected share.
BLOCK = 16
SLACK = 2.1
#: Vectors of a list that are searched together.
PART = 4096
#: Queries that are searched together.
QUERIES = 16_384
#: Numbers that a comparison holds at a time.
HELD = 1 << 21
#: Vectors of the sample that tell how far a query's neighbours can be at most.
NEAR_ENOUGH = 2048


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def _matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The column ``vector``, a row for each vector."""
    vectors = rows.column("vector")
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return flat.to_numpy().reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of tiny or huge numbers stay in range
    return scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, dimensions)))[0]


def _slices(rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The rows in turn, so many at a time that ``width`` numbers for each stay within ``HELD``."""
    step = max(1, HELD // width)
    for at in range(0, len(rows), step):
        yield rows[at : at + step]


def _nearest_lists(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate([(some @ centroids.T).argmax(axis=1) for some in _slices(vectors, len(centroids))])


def fit_centroids(vectors: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means."""
    rng = np.random.default_rng(11)
    distinct = np.unique(vectors, axis=0)
    centroids = distinct[rng.choice(len(distinct), min(lists, len(distinct)), replace=False)]
    for _ in range(rounds):
        nearest = _nearest_lists(vectors, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        filled = np.linalg.norm(sums, axis=1) > 1e-12
        centroids[filled] = _unit(sums[filled])
    return centroids


def needed_probes(sample: np.ndarray, centroids: np.ndarray, k: int, recall: float = RECALL) -> int:
    """How many lists to probe so that they hold ``recall`` of the ``k`` nearest vectors.

    Measured with vectors of the sample as queries against the whole sample. In
    the full table neighbours are nearer, and so in nearer lists.
    """
    k = min(k, len(sample) - 1)
    if k < 1:
        return len(centroids)
    lists = _nearest_lists(sample, centroids)
    found = []
    for own in _slices(np.arange(min(TRIALS, len(sample))), len(sample)):
        likeness = sample[own] @ sample.T
        likeness[np.arange(len(own)), own] = -np.inf
        nearest = np.argpartition(likeness, -k, axis=1)[:, -k:]
        places = np.argsort(np.argsort(-(sample[own] @ centroids.T), axis=1, kind="stable"), axis=1)
        found.append(np.take_along_axis(places, lists[nearest], axis=1))
    found = np.sort(np.concatenate(found), axis=None)
    return int(found[int(np.ceil(recall * len(found))) - 1]) + 1


def farthest(
    queries: np.ndarray, own: np.ndarray, probed: np.ndarray, sample: np.ndarray, ids: np.ndarray, lists: np.ndarray, k: int
) -> np.ndarray:
    """For each query a squared distance within which its ``probed`` lists surely hold its ``k`` nearest.

    Counted are vectors of the sample in these lists. There must be ``2 * k`` of
    them, so that enough are left should the test drop some.
    """
    if len(sample) < 2 * k:
        return np.full(len(queries), np.inf)
    bars = []
    for some in _slices(np.arange(len(queries)), len(sample)):
        searched = np.zeros((len(some), max(lists.max(), probed.max()) + 1), bool)
        np.put_along_axis(searched, probed[some], True, axis=1)
        apart = 2 - 2 * (queries[some] @ sample.T)
        apart[~searched[:, lists] | (own[some, None] == ids)] = np.inf
        bars.append(np.partition(apart, 2 * k - 1, axis=1)[:, 2 * k - 1])
    return np.concatenate(bars)


def scan(
    queries: np.ndarray, own: np.ndarray, bars: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a candidate that may be among its ``k`` nearest in this list, as places of both.

    All vectors have length one and are rotated. After each block a pair drops
    out as soon as the test says that it misses the query's bar, and a
    candidate is left out of the further blocks when few others are wanted.
    """
    dimensions = vectors.shape[1]
    left = np.arange(len(ids))
    wanted = own[:, None] != ids
    apart = np.zeros(wanted.shape)
    for at in range(0, dimensions, BLOCK):
        seen = min(dimensions, at + BLOCK)
        mine, theirs = queries[:, at:seen], vectors[left, at:seen]
        apart += (mine**2).sum(axis=1)[:, None] + (theirs**2).sum(axis=1) - 2 * (mine @ theirs.T)
        share = seen / dimensions
        limit = bars * share * (1 + SLACK / np.sqrt(seen)) ** 2 if share < 1 else bars
        wanted &= apart <= limit[:, None] + 1e-9
        some = wanted.any(axis=0)
        if 2 * some.sum() < len(left):
            left, wanted, apart = left[some], wanted[:, some], apart[:, some]
    if len(left) > k:
        apart[~wanted] = np.inf
        wanted &= apart <= np.partition(apart, k - 1, axis=1)[:, k - 1 : k] + 1e-9
    asking, found = np.nonzero(wanted)
    return asking, left[found]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
    lists: int | None = None, probes: int | None = None,
) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank``, key and ``score``.

    A vector with the query's own key is no candidate. Ties go to the smaller
    key. ``lists`` and ``probes`` are chosen by the table unless they are given.
    """
    spark = vectors.sparkSession

    def chosen(table: DataFrame) -> DataFrame:
        return usable(table.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("id is not null"), "vector")

    rows = chosen(vectors)
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == common[0])
    asked = chosen(queries).where(F.size("vector") == common[0]).groupBy("id").agg(F.min("vector").alias("vector"))
    lists = lists or int(np.clip(np.sqrt(common[1]), *LISTS))
    sample = rows.orderBy(F.xxhash64("id"), "vector").limit(PER_LIST * lists).toArrow()
    turn = rotation(common[0])
    turned = _unit(_matrix(sample)) @ turn
    few, few_ids = turned[:NEAR_ENOUGH].copy(), sample.column("id").to_numpy()[:NEAR_ENOUGH].copy()
    del sample
    centroids = fit_centroids(turned, lists)
    probes = probes or needed_probes(turned, centroids, k)
    few_lists = _nearest_lists(few, centroids)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _nearest_lists(_unit(_matrix(batch)) @ turn, centroids).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near)], ["id", "vector", "list"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                turned = _unit(_matrix(batch)) @ turn
                near = np.argsort(-(turned @ centroids.T), axis=1, kind="stable")[:, :probes]
                lists = pa.array(near.astype(np.int32).tolist(), pa.list_(pa.int32()))
                bars = pa.array(farthest(turned, batch.column("id").to_numpy(), near, few, few_ids, few_lists, k))
                yield pa.RecordBatch.from_arrays([*batch.columns, bars, lists], ["id", "vector", "bar", "lists"])

    indexed = written(rows.mapInArrow(deal, "id long, vector array<double>, list int"), "vector-lists")
    # A list's vectors are spread over as many parts as its size calls for.
    parts = indexed.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    left = indexed.join(F.broadcast(parts), "list").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    asked = asked.mapInArrow(ask, "id long, vector array<double>, bar double, lists array<int>")
    probed = written(asked.select("id", "vector", "bar", F.explode("lists").alias("list")), "probed-lists")
    blocks = probed.groupBy("list").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("blocks"))
    asking = blocks.select(F.col("list").alias("list"), F.sequence(F.lit(0), F.col("blocks") - 1).alias("asking"))
    left = left.join(F.broadcast(asking), "list").withColumn("block", F.explode("asking")).drop("parts", "asking")
    spread = parts.select(F.col("list").alias("list"), F.sequence(F.lit(0), F.col("parts") - 1).alias("spread"))
    right = probed.join(F.broadcast(blocks), "list").join(F.broadcast(spread), "list")
    right = right.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("part", F.explode("spread"))
    right = right.drop("blocks", "spread")

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(candidates) and len(wanted):
            ids, own, bars = candidates.column("id").to_numpy(), wanted.column("id").to_numpy(), wanted.column("bar").to_numpy()
            given, asked_for = _unit(_matrix(candidates)), _unit(_matrix(wanted))
            turned = given @ turn
            for some in _slices(np.arange(len(own)), len(ids)):
                asking, near = scan(asked_for[some] @ turn, own[some], bars[some], turned, ids, k)
                asking = some[asking]
                pairs = _slices(np.arange(len(near)), given.shape[1])
                score = np.concatenate([np.empty(0), *((given[near[at]] * asked_for[asking[at]]).sum(axis=1) for at in pairs)])
                order = np.lexsort((ids[near], -score, asking))
                asking, near, score = asking[order], near[order], score[order]
                best = np.arange(len(asking)) - np.searchsorted(asking, asking) < k
                found.append((own[asking[best]], ids[near[best]], score[best]))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    pairs = left.groupBy("list", "part", "block").cogroup(right.groupBy("list", "part", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of every embedding whose id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
