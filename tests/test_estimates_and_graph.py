"""Approximate reports within their stated error, and graph jobs on the snapshot."""

import collections
import math

import pyarrow.parquet as pq
import pytest

from compare import data_dir
from crawlkit import jobs
from link_model import Pages, authority


def test_approx_unique_urls_within_five_percent(spark):
    base = data_dir("sf0.01")
    attempted, fetched = collections.defaultdict(set), collections.defaultdict(set)
    for r in pq.read_table(f"{base}/fetch_log.parquet").to_pylist():
        attempted[r["run_id"]].add(r["url"])
        if r["error"] is None:
            fetched[r["run_id"]].add(r["url"])
    got = {r.run_id: (r.attempted_urls, r.fetched_urls) for r in jobs.approx_unique_urls(spark, base).collect()}
    assert set(got) == set(attempted)
    for run, (a, f) in got.items():
        for est, exact in ((a, len(attempted[run])), (f, len(fetched[run]))):
            if exact < 100:
                assert est == exact
            else:
                assert abs(est - exact) <= 0.05 * exact


def test_approx_latency_quantiles_rank_error(spark):
    base = data_dir("sf0.01")
    per_host = collections.defaultdict(list)
    for r in pq.read_table(f"{base}/web_snapshot.parquet").to_pylist():
        if r["latency_ms"] is not None:
            per_host[authority(r["url"])].append(r["latency_ms"])
    got = {r.host: r for r in jobs.approx_latency_quantiles(spark, base).collect()}
    assert set(got) == set(per_host)
    for host, values in per_host.items():
        values.sort()
        n = len(values)
        assert got[host].n == n
        for q, v in ((0.5, got[host].p50), (0.9, got[host].p90), (0.99, got[host].p99)):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= max(1, 0.01 * n)


def _power_iteration(nodes, edges, d=0.85, tol=1e-12):
    out = collections.defaultdict(list)
    for s, t in edges:
        out[s].append(t)
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    while True:
        dangling = sum(r[v] for v in nodes if not out[v])
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for s, ts in out.items():
            for t in ts:
                nxt[t] += d * r[s] / len(ts)
        if max(abs(nxt[v] - r[v]) for v in nodes) < tol:
            return nxt
        r = nxt


def test_link_pagerank_on_the_snapshot(spark):
    base = data_dir("sf0.01")
    pages = Pages(base)
    nodes = set(pages.by_url)
    edges = {(s, d) for s, _, _, d, _ in pages.crawlable_rows() if s != d and s in nodes and d in nodes}
    want = _power_iteration(sorted(nodes), sorted(edges))
    got = {r.url: r.rank for r in jobs.link_pagerank(spark, base).collect()}
    assert set(got) == nodes
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)
    for u in nodes:
        assert got[u] == pytest.approx(want[u], rel=1e-4)
