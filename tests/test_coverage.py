"""The pages that seed lists miss, against plain searches from every page."""

import random
from collections import defaultdict

from compare import data_dir
from crawlkit import jobs
from crawlkit.operators.coverage import missing_seeds


def reached(starts, links):
    found, waiting = set(starts), list(starts)
    while waiting:
        for target in links[waiting.pop()] - found:
            found.add(target)
            waiting.append(target)
    return found


def groups_without_seed(pages, links, seeds):
    """Groups found by a search from every page: those whose pages are led to by nothing else."""
    from_page = {page: reached([page], links) for page in pages}
    leading = defaultdict(set)
    for page, found in from_page.items():
        for target in found:
            leading[target].add(page)
    return {(min(leading[page]), len(leading[page])) for page in pages if leading[page] <= from_page[page] and not leading[page] & seeds}


def test_groups_equal_searches_from_every_page(spark, tmp_dir):
    """120 made-up graphs of different density, side by side in one table."""
    rng = random.Random(4)
    pages, edges, seeds = [], [], set()
    for g in range(120):
        own = [f"http://g{g}.example/{i:02}" for i in range(rng.randint(1, 12))]
        pages += own
        edges += [(rng.choice(own), rng.choice(own)) for _ in range(int(len(own) * rng.choice([0, 0.7, 1.2, 2])))]
        seeds |= {page for page in own if rng.random() < 0.1}
    ring = [f"http://ring.example/{i:02}" for i in range(15)]
    pages += ring
    edges += list(zip(ring, ring[1:] + ring[:1], strict=True))
    links = defaultdict(set)
    for source, target in edges:
        links[source].add(target)

    rows = missing_seeds(
        spark.createDataFrame([(p,) for p in pages], "url string"),
        spark.createDataFrame(edges, "src_url string, dst_url string"),
        spark.createDataFrame([(s,) for s in [*seeds, "http://elsewhere.example/", None]], "url string"),
        f"{tmp_dir}/groups",
    ).collect()
    found = {(r.url, r.pages) for r in rows}
    assert found == groups_without_seed(pages, links, seeds) and len(found) == len(rows)
    added = {r.url for r in rows}
    assert reached(seeds | added, links) == set(pages)
    assert all(reached((seeds | added) - {url}, links) != set(pages) for url in added)


def test_stored_pages_can_all_be_reached(spark):
    """With the pages found as one more seed list, every stored page is reachable."""
    base = data_dir("sf0.001")
    added = {r.url for r in jobs.missing_seeds(spark, base).collect()}
    links = defaultdict(set)
    timed_out = {r.url for r in jobs.fetch_snapshot(spark, base).collect() if r.error == "timeout"}
    web = {r.url: r.latency_ms for r in jobs._web(spark, base).select("url", "latency_ms").collect()}
    timed_out |= {url for url, ms in web.items() if ms is not None and ms > 10_000}
    for r in jobs.filter_links(spark, base).collect():
        if r.src_url not in timed_out and r.dst_url in web:
            links[r.src_url].add(r.dst_url)
    seeds = {r.url for r in jobs.seed_frontier(spark, base).collect()} & set(web)
    assert reached(seeds | added, links) == set(web)
    assert all(url not in reached((seeds | added) - {url}, links) for url in added)
