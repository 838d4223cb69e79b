"""Neighbours, shards, URL filters and token counts against plain versions of the same work."""

import itertools
import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from crawlkit.llm import jaccard_join, neighbours, sharding, token_files, url_filters
from crawlkit.llm.byte_bpe import read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vector_table(spark, vectors):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")


@pytest.mark.parametrize("spread", [0.2, 100.0])
def test_neighbours_find_most_of_the_nearest(spark, monkeypatch, spread):
    """Vectors around few centres, and ones without any order; lists and queries are cut into small parts."""
    monkeypatch.setattr(neighbours, "PART", 100)
    monkeypatch.setattr(neighbours, "QUERIES", 20)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((40, 64))[rng.integers(0, 40, 4000)] + spread * rng.standard_normal((4000, 64))
    table = vector_table(spark, vectors)
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    likeness = unit[::20] @ unit.T
    likeness[np.arange(200), np.arange(0, 4000, 20)] = -2
    nearest = np.argsort(-likeness, axis=1)[:, :5]
    expected = {(20 * i, j) for i, row in enumerate(nearest.tolist()) for j in row}
    assert len(found) == 1000 and len(expected & {(r.query_id, r.vec_id) for r in found}) >= 900
    assert all(abs(r.score - likeness[r.query_id // 20, r.vec_id]) < 1e-12 for r in found)


def test_fewer_lists_are_probed_where_vectors_lie_in_groups():
    rng = np.random.default_rng(5)
    centres = neighbours._unit(rng.standard_normal((64, 32)))
    grouped = neighbours._unit(centres[rng.integers(0, 64, 4000)] + 0.02 * rng.standard_normal((4000, 32)))
    loose = neighbours._unit(rng.standard_normal((4000, 32)))
    assert neighbours.needed_probes(grouped, centres, 5) < 4 < 16 < neighbours.needed_probes(loose, centres, 5) <= 64
    assert neighbours.needed_probes(loose[:1], centres, 5) == 64


def test_fitting_holds_little_more_than_the_sample():
    sample = neighbours._unit(np.random.default_rng(5).standard_normal((40_000, 16)))
    tracemalloc.start()
    centroids = neighbours.fit_centroids(sample, 128, rounds=1)
    probes = neighbours.needed_probes(sample, centroids, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 1 <= probes <= 128 and peak < 64 << 20


def test_few_candidates_of_all_lists_are_left_to_score():
    """A bar that holds for all lists keeps the work of a query from growing with the number of lists."""
    rng = np.random.default_rng(9)
    vectors, ids = neighbours._unit(rng.standard_normal((8000, 64))), np.arange(8000)
    queries = ids[::80]
    lists = ids // 100
    probed = np.tile(np.arange(80), (100, 1))
    bars = neighbours.farthest(vectors[queries], queries, probed, vectors[::4], ids[::4], lists[::4], 5)
    kept = set()
    for part in np.split(ids, 80):
        asking, near = neighbours.scan(vectors[queries], queries, bars, vectors[part], part, 5)
        kept |= set(zip(queries[asking].tolist(), part[near].tolist(), strict=True))
    likeness = vectors[queries] @ vectors.T
    likeness[np.arange(100), queries] = -2
    nearest = {(q, i) for q, row in zip(queries.tolist(), np.argsort(-likeness, axis=1)[:, :5].tolist(), strict=True) for i in row}
    assert len(nearest & kept) >= 495 and len(kept) < 100 * 60


def test_as_many_neighbours_as_asked_for_though_nearer_ones_lie_in_other_lists(spark):
    table = vector_table(spark, np.random.default_rng(4).standard_normal((600, 64)))
    found = neighbours.nearest(table, table.where("vec_id % 5 = 0"), lists=8, probes=2)
    assert found.groupBy("query_id").count().where("count = 5").count() == 120


def test_neighbours_of_odd_rows(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.9, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]), (4, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id is null or vec_id in (1, 3)")).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(1, 1, 2), (1, 2, 4)]
    assert neighbours.nearest(table.where("false"), table).count() == 0


def test_slots_number_each_shard_without_gaps(spark):
    keys = spark.range(3000).select(F.when(F.col("id") > 20, F.col("id")).alias("key"))
    rows = sharding.with_slots(keys.withColumn("shard", sharding.shard_of(F.col("key"), [1.0] * 5)), "shard", "key").collect()
    slots = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    assert len(rows) == 3000 and all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert len({r.shard for r in rows if r.key is None}) == 1


def test_a_cascade_is_exact_for_thousands_of_keys(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = universe.where(F.crc32(F.col("key").cast("binary")) % 7 == 0)
    cascade = url_filters.build_cascade(listed, universe)
    found = {r.key for r in universe.where(url_filters.is_listed(F.col("key"), cascade)).collect()}
    assert len(cascade) > 2 and found == {k for k in (f"host{i}" for i in range(20_000)) if zlib.crc32(k.encode()) % 7 == 0}


@pytest.mark.parametrize("block", [3, 1000])
def test_token_counts_belong_to_their_documents(spark, tmp_dir, block):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["one two three", "", None, "x" * 50, "one two three", "a b c " * 40, "é\n\n"] * 3
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    stretches = token_files.write_token_files(documents, f"{tmp_dir}/tokens", ranks, 50_256)
    counts = token_files.with_documents(token_files.count_tokens(token_files.file_sizes(stretches), 50_256, block), stretches)
    vocabulary = {token: rank for rank, token in enumerate(read_ranks(ranks))}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    expected = {i: len(plain.encode(text or "")) for i, text in enumerate(texts)}
    assert {r.doc_id: r.n_tokens for r in counts.collect()} == expected and counts.where("closed").count() == len(texts)


def test_groups_compared_together_give_the_pairs_of_each_group():
    rng = np.random.default_rng(5)
    sets, groups = [], []
    for group, members in enumerate([2] * 50 + [7] * 5 + [jaccard_join.SMALL_GROUP + 9]):
        shared = rng.integers(0, 2**63, 30 + 9 * group, dtype=np.uint64)
        for _ in range(members):
            sets.append(np.unique(np.r_[shared, rng.integers(0, 2**63, int(rng.integers(0, 60)), dtype=np.uint64)]))
            groups.append(group)
    sizes = np.array([len(x) for x in sets])
    sketches = jaccard_join.parity_sketches(np.concatenate(sets), np.r_[0, np.cumsum(sizes)])
    ids, component = np.arange(len(sets)), rng.integers(0, 3, len(sets))
    columns = {"signature": groups, "doc_id": ids, "size": sizes, "component": component, "side": np.full(len(sets), -1), "sketch": sketches}
    shuffled = pa.table(columns).take(pa.array(rng.permutation(len(sets))))
    found = jaccard_join._near_pairs_of_groups(shuffled).to_pydict()
    found = set(zip(found["a"], found["b"], strict=True))

    similar, possible = set(), set()
    for a, b in itertools.combinations(ids.tolist(), 2):
        if groups[a] == groups[b] and component[a] != component[b]:
            possible.add((a, b))
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 80 * (sizes[a] + sizes[b] - common):
                similar.add((a, b))
    assert similar and similar <= found <= possible
