"""Link stages and link reports against the page-by-page Python model."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from compare import data_dir
from crawlkit import jobs
from link_model import Pages, authority, count_distinct, fetch_error, partition

SCALES = ["sf0.01", "odd"]


def _base(scale):
    return data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module", params=SCALES)
def world(request):
    base = _base(request.param)
    return base, Pages(base)


def _rows(df):
    return _sorted(tuple(r) for r in df.collect())


def _sorted(rows):
    return sorted(rows, key=repr)


def test_anchor_stages(spark, world):
    base, pages = world
    want_anchors = _sorted((src, pos, href) for src, a in pages.anchors.items() for pos, href, _ in a)
    want_resolved = _sorted(
        (src, pos, href, dst) for src, a in pages.anchors.items() for pos, href, dst in a if dst is not None
    )
    assert _rows(jobs.extract_anchors(spark, base)) == want_anchors
    assert _rows(jobs.resolve_links(spark, base)) == want_resolved


def test_crawlable_and_selected(spark, world):
    base, pages = world
    crawl = list(pages.crawlable_rows())
    assert _rows(jobs.filter_links(spark, base)) == _sorted((s, p, h, d) for s, p, h, d, _ in crawl)
    assert _rows(jobs.classify_links(spark, base)) == _sorted((s, p, d, i) for s, p, _, d, i in crawl)
    assert _rows(jobs.select_links(spark, base)) == _sorted(pages.selected_rows())


def test_selection_loss(spark, world):
    base, pages = world
    want = []
    for r in pages.rows:
        u = r["url"]
        a = pages.anchors.get(u, [])
        c = pages.crawlable.get(u, [])
        want.append(
            (
                u,
                len(a),
                sum(1 for x in a if x[2] is not None),
                len(c),
                sum(1 for x in c if x[3]),
                len(pages.selected.get(u, [])),
            )
        )
    assert _rows(jobs.selection_loss(spark, base)) == _sorted(want)


def test_page_results(spark, world):
    base, pages = world
    want = []
    for r in pages.rows:
        u = r["url"]
        err = fetch_error(u, r)
        links = [] if err else [d for _, d, _, _ in pages.selected.get(u, [])]
        n_bytes = 0 if err else len((r["html"] or "").encode("utf-8"))
        want.append((u, partition(u, 4), None if err else r["status"], n_bytes, err, links))
    got = [(u, p, s, b, e, list(l)) for u, p, s, b, e, l in jobs.page_results(spark, base).collect()]
    assert sorted(got, key=repr) == _sorted(want)


def test_host_link_graph(spark, world):
    base, pages = world
    rows = [(authority(s), authority(d), s, d) for s, _, _, d, _ in pages.crawlable_rows()]
    n_links = collections.Counter((a, b) for a, b, _, _ in rows)
    n_pages = count_distinct(((a, b), s) for a, b, s, _ in rows)
    n_targets = count_distinct(((a, b), d) for a, b, _, d in rows)
    want = _sorted((a, b, n, n_pages[(a, b)], n_targets[(a, b)]) for (a, b), n in n_links.items())
    assert _rows(jobs.host_link_graph(spark, base)) == want


def test_inlink_counts(spark, world):
    base, pages = world
    rows = list(pages.crawlable_rows())
    in_pages = count_distinct((d, s) for s, _, _, d, _ in rows if s != d)
    in_hosts = count_distinct((d, authority(s)) for s, _, _, d, _ in rows if s != d)
    targets = {d for _, _, _, d, _ in rows}
    counted = [(d, in_pages.get(d, 0), in_hosts.get(d, 0)) for d in targets]
    counted.sort(key=lambda t: (-t[1], -t[2], t[0].encode("utf-8")))
    want = [(i, d, p, h, d in pages.by_url) for i, (d, p, h) in enumerate(counted[:100], 1)]
    assert _rows(jobs.inlink_counts(spark, base)) == _sorted(want)


def test_dangling_links(spark, world):
    base, pages = world
    missing = [(authority(s), d) for s, _, _, d, _ in pages.crawlable_rows() if d not in pages.by_url]
    n_links = collections.Counter(h for h, _ in missing)
    targets = collections.defaultdict(set)
    for h, d in missing:
        targets[h].add(d)
    want = sorted(
        (h, n, len(targets[h]), sorted(targets[h], key=lambda u: u.encode("utf-8"))[:3]) for h, n in n_links.items()
    )
    got = sorted((h, n, t, list(s)) for h, n, t, s in jobs.dangling_links(spark, base).collect())
    assert got == want


def test_broken_links(spark, world):
    base, pages = world
    want = []
    for s, pos, d, _, _ in pages.selected_rows():
        r = pages.by_url.get(d)
        if r is None:
            continue
        bad_status = r["status"] is not None and r["status"] >= 400
        slow = r["latency_ms"] is not None and r["latency_ms"] > 10_000
        if bad_status or slow:
            want.append((s, pos, d, r["status"], "status" if bad_status else "timeout"))
    got = sorted((tuple(r) for r in jobs.broken_links(spark, base).collect()), key=repr)
    assert got == _sorted(want)


def test_exchange_reports(spark, world):
    base, pages = world
    sel = [(s, d) for s, _, d, _, _ in pages.selected_rows()]
    pairs = [((partition(s, 4), partition(d, 4)), d) for s, d in sel]
    n_links = collections.Counter(k for k, _ in pairs)
    n_urls = count_distinct(pairs)
    assert _rows(jobs.exchange_matrix(spark, base)) == _sorted((a, b, n, n_urls[(a, b)]) for (a, b), n in n_links.items())
    crossing = count_distinct((d, s) for s, d in sel if partition(s, 4) != partition(d, 4))
    assert _rows(jobs.exchanged_urls(spark, base)) == _sorted((d, partition(d, 4), n) for d, n in crossing.items())


def test_expand_frontier(spark, world):
    base, pages = world
    seeds = pq.read_table(f"{base}/start_urls.parquet").to_pylist()
    lists = collections.defaultdict(set)
    for s in seeds:
        if s["url"] is not None:
            lists[s["list_id"]].add(s["url"])
    want = {}
    for list_id, urls in lists.items():
        for u in urls:
            if fetch_error(u, pages.by_url.get(u)) is not None:
                continue
            for _, d, _, _ in pages.selected.get(u, []):
                if d in urls:
                    continue
                key = (list_id, d)
                want[key] = want.get(key, False) or partition(u, 4) != partition(d, 4)
    got = {(l, u): x for l, u, depth, x in jobs.expand_frontier(spark, base).collect() if depth == 1}
    assert got == want
