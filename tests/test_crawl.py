"""The snapshot crawl against a plain sequential breadth-first model."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from crawlkit.functions.html_anchors import anchor_hrefs
from crawlkit.functions.url_resolve import resolve
from crawlkit.plans import crawl as crawl_plan
from crawlkit.sources.tables import read_table

VALID = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?# ]+(?:[/?#].*)?$", re.S)


def _authority(url):
    m = re.match(r"^.*?://([^/?#]*)", url, re.S)
    return re.sub(r"^.*@", "", m.group(1)) if m else ""


def _partition(url, n):
    host = re.sub(r":[0-9]*$", "", _authority(url))
    host = re.sub(r"^\[(.*)\]$", r"\1", host)
    return hashlib.md5(host.encode()).digest()[0] % n


def _valid(url):
    return bool(VALID.match(url)) and not re.search(r"[\x00-\x1f\x7f]", url) and not re.search(r"%(?![0-9A-Fa-f]{2})", url)


def _selected(url, html, max_links=5, external_slots=2):
    """The link budget walked one anchor at a time."""
    kept = []
    for href in anchor_hrefs(html):
        dst = resolve(url, href)
        if dst is None or not dst.startswith("http") or any(s in dst for s in ("#", "javascript:", "mailto:")):
            continue
        if len(kept) >= max_links:
            break
        internal = _authority(dst) == _authority(url)
        if internal or len(kept) < external_slots:
            kept.append(dst)
    return kept


def model_crawl(base, n=4, max_depth=2, firewall=False):
    web = {r["url"]: r for r in pq.read_table(f"{base}/web_snapshot.parquet").to_pylist()}
    seeds = pq.read_table(f"{base}/start_urls.parquet").to_pylist()
    lists = {}
    for s in seeds:
        if s["url"] is not None:
            lists.setdefault(s["list_id"], set()).add(s["url"])
    out = {}
    for list_id, urls in lists.items():
        seen = {u: (0, False) for u in urls}
        level = sorted(urls)
        for depth in range(max_depth + 1):
            nxt = {}
            for u in level:
                page = web.get(u)
                lower_scheme = u.split("://", 1)[0].lower() if "://" in u else ""
                if not _valid(u):
                    err = "bad_request"
                elif page is None or lower_scheme not in ("http", "https"):
                    err = "transport"
                elif page["latency_ms"] is not None and page["latency_ms"] > 10000:
                    err = "timeout"
                else:
                    err = None
                out[(list_id, u)] = (depth, err, seen[u][1])
                if err is None and depth < max_depth:
                    src_p = _partition(u, n)
                    for dst in _selected(u, page["html"] or ""):
                        dst_p = _partition(dst, n)
                        if firewall and dst_p != src_p:
                            continue
                        if dst in seen:
                            continue
                        nxt[dst] = nxt.get(dst, False) or (dst_p != src_p and not firewall)
            for dst, exchanged in nxt.items():
                seen[dst] = (depth + 1, exchanged)
            level = sorted(nxt)
    return out


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def _run(spark, base, path, **kw):
    web = read_table(spark, base, "web_snapshot")
    seeds = read_table(spark, base, "start_urls")
    index = crawl_plan.write_link_index(web, f"{path}/index")
    return crawl_plan.crawl(seeds, index, f"{path}/crawl", **kw)


def _as_dict(df):
    return {(r.list_id, r.url): (r.depth, r.error, r.exchanged) for r in df.collect()}


def test_crawl_equals_sequential_model(spark, base, tmp_dir):
    got = _as_dict(_run(spark, base, tmp_dir))
    assert got == model_crawl(base)


def test_firewall_equals_model_and_is_subset(spark, base, tmp_dir):
    walled = _as_dict(_run(spark, base, tmp_dir + "/fw", firewall=True))
    assert walled == model_crawl(base, firewall=True)
    full = model_crawl(base)
    assert set(walled) <= set(full)
    one = _as_dict(_run(spark, base, tmp_dir + "/fw1", firewall=True, n=1))
    assert {k: v[:2] for k, v in one.items()} == {k: v[:2] for k, v in full.items()}


def test_partition_count_changes_only_exchange_flags(spark, base, tmp_dir):
    a = _as_dict(_run(spark, base, tmp_dir + "/n2", n=2))
    b = _as_dict(_run(spark, base, tmp_dir + "/n8", n=8))
    assert {k: v[:2] for k, v in a.items()} == {k: v[:2] for k, v in b.items()}
    one = _as_dict(_run(spark, base, tmp_dir + "/n1", n=1))
    assert not any(v[2] for v in one.values())


def test_resume_after_stop_gives_same_result(spark, base, tmp_dir):
    full = _as_dict(_run(spark, base, tmp_dir + "/once"))
    _run(spark, base, tmp_dir + "/twice", max_new_levels=1)
    partial = _as_dict(crawl_plan.read_results(spark, tmp_dir + "/twice/crawl"))
    assert {v[0] for v in partial.values()} == {0}
    resumed = _as_dict(_run(spark, base, tmp_dir + "/twice"))
    assert resumed == full


def test_links_are_selected_targets_in_order(spark, base, tmp_dir):
    res = _run(spark, base, tmp_dir + "/links")
    web = {r["url"]: r for r in pq.read_table(f"{base}/web_snapshot.parquet").to_pylist()}
    for r in res.where((F.col("error").isNull()) & (F.col("depth") < 2)).collect():
        assert r.links == _selected(r.url, web[r.url]["html"] or "")
    assert res.where((F.col("depth") == 2) & (F.size("links") > 0)).count() == 0


def test_coverage_gain_against_models(spark, base, tmp_dir):
    from crawlkit.operators.fetch import seed_only_fetch

    res = _run(spark, base, tmp_dir + "/gain")
    seeds = read_table(spark, base, "start_urls")
    got = {
        r.list_id: tuple(r)[1:5] + (None if r.coverage_gain_pct is None else round(r.coverage_gain_pct, 9),)
        for r in crawl_plan.coverage_gain(res, seed_only_fetch(seeds, read_table(spark, base, "web_snapshot"))).collect()
    }
    crawl = model_crawl(base)
    web = {r["url"]: r for r in pq.read_table(f"{base}/web_snapshot.parquet").to_pylist()}
    want = {}
    for s in pq.read_table(f"{base}/start_urls.parquet").to_pylist():
        if s["url"] is None:
            continue
        rows = {u: v for (l, u), v in crawl.items() if l == s["list_id"]}
        ok_seeds = {
            u for (l, u), v in crawl.items() if l == s["list_id"] and v[0] == 0 and v[1] is None
        }
        u = sum(1 for v in rows.values() if v[1] is None)
        ub = len(ok_seeds)
        want[s["list_id"]] = (
            ub, len(rows), u, sum(1 for v in rows.values() if v[2]),
            None if ub == 0 else round(100 * (u - ub) / ub, 9),
        )
    assert web and got == want


def test_exchange_scaling_equals_crawls_at_each_partition_count(spark, base, tmp_dir):
    res = _run(spark, base, tmp_dir + "/scaling")
    got = {(r.list_id, r.n): (r.crawl_pages, r.exchanges) for r in crawl_plan.exchanges_by_partition_count(res).collect()}
    want = {}
    for n in (1, 2, 4, 8):
        for (list_id, _), (_, err, exchanged) in model_crawl(base, n=n).items():
            pages, x = want.get((list_id, n), (0, 0))
            want[(list_id, n)] = (pages + (err is None), x + bool(exchanged))
    assert got == want


def test_depth_summary_and_firewall_loss_against_models(spark, base, tmp_dir):
    full = _run(spark, base, tmp_dir + "/full")
    walled = _run(spark, base, tmp_dir + "/walled", firewall=True)
    summary = {(r.list_id, r.depth): (r.attempted, r.fetched) for r in crawl_plan.depth_summary(full).collect()}
    model = model_crawl(base)
    want = {}
    for (list_id, _), (depth, err, _) in model.items():
        a, f = want.get((list_id, depth), (0, 0))
        want[(list_id, depth)] = (a + 1, f + (err is None))
    assert summary == want
    walled_model = model_crawl(base, firewall=True)
    loss = {(r.list_id, r.url): (r.depth, r.error) for r in crawl_plan.firewall_loss(full, walled).collect()}
    assert loss == {k: v[:2] for k, v in model.items() if k not in walled_model}


def test_crawl_does_not_depend_on_seed_order(spark, base, tmp_dir):
    web = read_table(spark, base, "web_snapshot")
    seeds = read_table(spark, base, "start_urls").orderBy(F.desc("start_id")).repartition(3)
    index = crawl_plan.write_link_index(web.repartition(5), f"{tmp_dir}/index")
    got = _as_dict(crawl_plan.crawl(seeds, index, f"{tmp_dir}/crawl"))
    assert got == model_crawl(base)


@pytest.mark.parametrize("rows, hashes", [("0", "4000000"), ("0", "0")])
def test_crawl_without_broadcast_frontiers(spark, base, tmp_dir, rows, hashes):
    """Frontiers above the broadcast limits take the hash-reduced or the plain shuffle join."""
    spark.conf.set("crawlkit.broadcast.maxRows", rows)
    spark.conf.set("crawlkit.broadcast.maxHashes", hashes)
    try:
        got = _as_dict(_run(spark, base, f"{tmp_dir}/{hashes}"))
    finally:
        spark.conf.unset("crawlkit.broadcast.maxRows")
        spark.conf.unset("crawlkit.broadcast.maxHashes")
    assert got == model_crawl(base)
