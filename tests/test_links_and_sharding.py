"""Link budget, internal/external classification and the partition hash, on rows built here."""

import pytest
from pyspark.sql import functions as F

from crawlkit import jobs
from crawlkit.functions.urls import hostname, partition_of_host
from crawlkit.operators import links, sharding
from crawlkit.sources.tables import START_URLS


def _page(pattern: str) -> str:
    anchors = []
    for i, kind in enumerate(pattern):
        host = "a.example" if kind == "I" else f"e{i}.example"
        anchors.append(f'<a href="https://{host}/p{i}">x</a>')
    return "<html><body>" + "".join(anchors) + "</body></html>"


@pytest.mark.parametrize(
    "pattern, kept",
    [
        ("EEEE", [0, 1]),
        ("IIE", [0, 1]),
        ("IEEI", [0, 1, 3]),
        ("EIEIIII", [0, 1, 3, 4, 5]),
        ("IIIIIII", [0, 1, 2, 3, 4]),
    ],
)
def test_link_budget_patterns(spark, pattern, kept):
    web = spark.createDataFrame([("https://a.example/start", _page(pattern))], "url string, html string")
    got = [r.pos for r in links.select_links(web).orderBy("pos").collect()]
    assert got == kept


def test_duplicates_and_self_links_use_slots(spark):
    html = '<a href="/same">a</a>' * 7
    web = spark.createDataFrame([("https://a.example/same", html)], "url string, html string")
    rows = links.select_links(web).orderBy("pos").collect()
    assert [r.slot for r in rows] == [1, 2, 3, 4, 5]
    assert {r.dst_url for r in rows} == {"https://a.example/same"}


def test_link_stages_on_odd_page(spark):
    # A made-up page mixing every kind of anchor the stages must tell apart.
    html = (
        '<a href="x">1</a><a href="//b.example/y">2</a><a href="/z#top">3</a>'
        '<a href="mailto:m@a.example">4</a><a href="/%zz">5</a><a href="javascript:void(0)">6</a>'
        '<a href="https://a.example:8080/q">7</a><a href="HTTP://a.example/r">8</a>'
    )
    web = spark.createDataFrame(
        [("https://a.example/d/p", html), ("https://a.example/none", None)], "url string, html string"
    )
    loss = {r.url: r for r in links.selection_loss(web).collect()}
    page = loss["https://a.example/d/p"]
    assert (page.anchors, page.resolved, page.crawlable, page.internal) == (8, 7, 4, 2)
    assert loss["https://a.example/none"].anchors == 0
    classified = {r.pos: r.is_internal for r in links.classify_links(web).collect()}
    assert classified == {0: True, 1: False, 6: False, 7: True}


@pytest.mark.parametrize(
    "host, first_byte",
    [("a.example", 175), ("A.example", 223), ("www.a.example", 170), ("b.example", 121), ("::1", 131), ("", 212)],
)
def test_partition_hash_vectors(spark, host, first_byte):
    df = spark.createDataFrame([(host,)], "h string")
    row = df.select(*[partition_of_host(F.col("h"), n).alias(f"p{n}") for n in (2, 4, 8, 256)]).first()
    assert (row.p2, row.p4, row.p8, row.p256) == (first_byte % 2, first_byte % 4, first_byte % 8, first_byte)


def test_hostname_drops_port_userinfo_and_brackets(spark):
    df = spark.createDataFrame(
        [("https://u:p@[fd00::17]:8443/a",), ("http://A.example:80",), ("no-scheme/x",)], "url string"
    )
    assert [r.h for r in df.select(hostname("url").alias("h")).collect()] == ["fd00::17", "A.example", ""]


def test_exchanged_urls_empty_with_one_partition(spark):
    html = '<a href="https://b.example/x">x</a><a href="https://c.example/y">y</a>'
    web = spark.createDataFrame([("https://a.example/", html)], "url string, html string")
    assert sharding.exchanged_urls(links.select_links(web), n=1).count() == 0
    assert sharding.exchanged_urls(links.select_links(web), n=256).count() == 2


def _walk(kinds, max_links, external_slots):
    """The budget walked one link at a time: stop when full, keep internal links,
    keep an external one only while fewer than ``external_slots`` links are held."""
    kept = []
    for pos, internal in enumerate(kinds):
        if len(kept) >= max_links:
            break
        if internal or len(kept) < external_slots:
            kept.append(pos)
    return kept


@pytest.mark.parametrize("max_links, external_slots", [(5, 2), (3, 1), (4, 0), (6, 3)])
def test_link_budget_equals_walk_on_every_pattern(spark, max_links, external_slots):
    import itertools

    patterns = [p for n in range(1, 11) for p in itertools.product([True, False], repeat=n)]
    rows = [
        (i, [(pos, f"h{pos}", f"https://x/{pos}", internal) for pos, internal in enumerate(p)])
        for i, p in enumerate(patterns)
    ]
    df = spark.createDataFrame(
        rows, "id int, crawlable array<struct<pos:int, href:string, dst_url:string, is_internal:boolean>>"
    )
    chosen = df.select("id", links.budgeted_links(F.col("crawlable"), max_links, external_slots).alias("s"))
    got = {r.id: [x.pos for x in r.s] for r in chosen.collect()}
    assert all(got[i] == _walk(p, max_links, external_slots) for i, p in enumerate(patterns))
    assert all([x.slot for x in r.s] == list(range(1, len(r.s) + 1)) for r in chosen.collect())


def test_politeness_plan_per_host_queues(spark):
    import os
    import re

    import pyarrow.parquet as pq

    from crawlkit.operators.fetch import seed_frontier
    from crawlkit.sources.tables import read_table

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    frontier = seed_frontier(read_table(spark, base, "start_urls"))
    got = {
        (r.list_id, r.url): (r.slot, r.start_ms)
        for r in sharding.politeness_plan(frontier, n=4, delay_ms=200, by="hostname").collect()
    }

    def host(url):
        m = re.match(r"^.*?://([^/?#]*)", url, re.S)
        h = re.sub(r"^.*@", "", m.group(1)) if m else ""
        return re.sub(r"^\[(.*)\]$", r"\1", re.sub(r":[0-9]*$", "", h))

    queues = {}
    for s in pq.read_table(f"{base}/start_urls.parquet").to_pylist():
        if s["url"] is not None:
            queues.setdefault((s["list_id"], host(s["url"])), set()).add(s["url"])
    want = {}
    for (list_id, _), urls in queues.items():
        for slot, url in enumerate(sorted(urls, key=lambda u: u.encode("utf-8"))):
            want[(list_id, url)] = (slot, slot * 200)
    assert got == want


def test_seeds_without_a_url_are_written_apart(spark, tmp_dir):
    rows = [(1, "l", 0, "http://a.example/"), (2, "l", 1, None), (3, "l", 2, None)]
    spark.createDataFrame(rows, START_URLS).write.parquet(f"{tmp_dir}/start_urls.parquet")
    assert jobs.seed_frontier(spark, tmp_dir, f"{tmp_dir}/rejected").count() == 1
    rejected = spark.read.parquet(f"{tmp_dir}/rejected").collect()
    assert sorted((r.start_id, r.reason) for r in rejected) == [(2, "null url"), (3, "null url")]


def test_pages_are_parsed_a_few_at_a_time():
    import pyarrow as pa

    pages = pa.RecordBatch.from_pydict({"url": [f"https://a.example/{i}" for i in range(300)], "html": ["<a href=/x>"] * 300})
    parsed = list(links._anchor_batches([pages]))
    assert max(batch.num_rows for batch in parsed) <= links.PAGES_AT_ONCE
    assert [url for batch in parsed for url in batch.column("url").to_pylist()] == pages.column("url").to_pylist()
