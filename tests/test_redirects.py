"""Redirect chains and robots.txt rules against a client that follows one URL at a time."""

import gzip
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from compare import data_dir
from crawlkit import jobs
from crawlkit.functions.robots import allows, rules_for
from crawlkit.functions.url_resolve import resolve
from crawlkit.operators import redirects
from crawlkit.sources.tables import RECORDED_RESPONSES
from link_model import http_scheme, partition, valid
from payload_model import decoded


def header(row, name):
    return next((h["value"] for h in row["headers"] or [] if h["name"].lower() == name), None)


def follow(url, by_url):
    """(final_url, hops, status, total_ms, outcome) of one chain."""
    total = 0
    for hops in range(10):
        row = by_url.get(url)
        if row is None:
            return url, hops, None, total, "missing"
        total += row["latency_ms"] or 0
        if total > 10_000:
            return url, hops, None, total, "timeout"
        location = header(row, "location")
        if row["status"] not in (301, 302, 303, 307, 308) or not location:
            return url, hops, row["status"], total, "ok"
        if hops == 9:
            return url, hops, None, total, "too_many"
        target = resolve(url, location)
        if target is None or target.split(":")[0] not in ("http", "https"):
            return url, hops, None, total, "bad_location"
        url = target
    raise AssertionError("unreachable")


def test_reports_equal_following_each_url(spark):
    rows = pq.read_table(f"{data_dir('sf0.01')}/recorded_responses.parquet").to_pylist()
    by_url = {r["url"]: r for r in rows}
    found = {r.url: tuple(r)[1:] for r in jobs.redirect_report(spark, data_dir("sf0.01")).collect()}
    assert found == {url: follow(url, by_url) for url in by_url}


@pytest.mark.parametrize("limit", ["500000", "0"])
def test_loops_long_chains_and_slow_ones(spark, tmp_dir, limit):
    """Made-up answers: chains of nine to eleven requests, a loop, and time that runs out on the way."""
    def row(url, target=None, ms=1, status=302):
        return url, status, [("LOCATION", target), ("location", "http://never.example/")] if target is not None else [], None, ms

    rows = [row(f"http://a.example/{i}", f"{i + 1}", status=307) for i in range(11)] + [row("http://a.example/11", status=200)]
    rows += [row("http://b.example/", "http://b.example/"), row("http://c.example/1", "/2", 6000), row("http://c.example/2", "/3", 4001)]
    rows += [row("http://c.example/3", "/4", 6000), row("http://c.example/4", "", 4000), row("http://d.example/", "ftp://d.example/", None)]
    table = spark.createDataFrame(rows, RECORDED_RESPONSES)
    spark.conf.set("crawlkit.broadcast.maxRows", limit)
    try:
        found = {r.url.removeprefix("http://"): (r.hops, r.total_ms, r.outcome) for r in redirects.follow_redirects(table, f"{tmp_dir}/chains").collect()}
    finally:
        spark.conf.unset("crawlkit.broadcast.maxRows")
    assert found["a.example/2"] == (9, 10, "ok") and found["a.example/1"] == (9, 10, "too_many")
    assert found["b.example/"] == (9, 10, "too_many") and found["d.example/"] == (0, 0, "bad_location")
    assert found["c.example/1"] == (1, 10001, "timeout") and found["c.example/3"] == (1, 10000, "ok")
    assert follow("x", {}) == ("x", 0, None, 0, "missing")


ROBOTS = """\ufeff# made up for the test
Disallow: /before-any-group
User-Agent: other
Crawl-delay: 3
user-agent: CRAWLER  # both are meant
Disallow: /shop
Allow: /shop/open$
allow: /*.html

Disallow:
User-agent: *
Disallow: /
User-agent: crawler
Disallow: /b%7ar/é?q=a:b
Disallow: /same
Allow: /same
Disallow: /star-%2A-
"""


@pytest.mark.parametrize(
    "path, allowed",
    [
        ("", True), ("/shop", False), ("/shopping?x", False), ("/shop/open", True), ("/shop/open/2", False), ("/shop/a.html", True),
        ("/SHOP", True), ("/bzr/%c3%a9?q=a%3Ab", False), ("/b%7Ar/é?q=a:b&c", False), ("/same/1", True), ("/star-*-", False),
        ("/star-x-", True), ("/before-any-group", True), ("/robots.txt", True), ("/x#/shop", True), ("?/shop", True),
    ],
)
def test_the_longest_rule_of_all_groups_wins(path, allowed):
    for newline in ("\n", "\r\n"):
        assert allows(rules_for(ROBOTS.replace("\n", newline), "crawler"), f"http://a.example{path}") is allowed
    assert not allows(rules_for(ROBOTS, "unknown"), "http://a.example/x")


def plain_rules(text):
    """(pattern, allow) pairs that hold for "crawler", as regular expressions."""
    groups, names, rules = defaultdict(list), [], True
    for line in text.splitlines():
        key, colon, value = line.split("#")[0].partition(":")
        key, value = key.strip().lower(), value.strip()
        if key == "user-agent":
            names = [value.lower()] if rules else [*names, value.lower()]
            groups[value.lower()] += []
            rules = False
        elif key in ("allow", "disallow"):
            rules = True
            for name in names if value else ():
                path = "".join(c if c.isascii() else "".join(f"%{b:02X}" for b in c.encode()) for c in value)
                end = path.endswith("$")
                groups[name].append((len(path), key == "allow", ".*".join(map(re.escape, path.removesuffix("$").split("*"))) + ("$" if end else "")))
    return groups["crawler"] if "crawler" in groups else groups["*"]


def test_next_fetches_equal_a_plain_plan(spark):
    base = data_dir("sf0.01")
    by_url = {r["url"]: r for r in pq.read_table(f"{base}/recorded_responses.parquet").to_pylist()}

    def allowed(url):
        if not valid(url) or not http_scheme(url):
            return False
        site, path = re.match(r"([^:]*://[^/?#]*)([^#]*)", url).groups()
        final, _, status, _, outcome = follow(f"{site}/robots.txt", by_url)
        if outcome != "ok" or not 200 <= status < 300:
            return outcome == "ok" and 400 <= status < 500
        row = by_url[final]
        body = decoded({"body": row["body"], "content_encoding": header(row, "content-encoding")})[0] or b""
        fitting = [rule for rule in plain_rules(body.decode("utf-8", "replace")) if re.match(rule[2], path if path.startswith("/") else f"/{path}")]
        return path == "/robots.txt" or not fitting or max(fitting)[1]

    queues, expected = defaultdict(list), {}
    for r in jobs.drop_visited(spark, base).collect():
        if allowed(r.url):
            queues[r.run_id, partition(r.url, 4)].append((r.depth, r.url.encode(), r.url))
        else:
            expected[r.run_id, r.url] = (r.depth, partition(r.url, 4), False, None)
    for (run_id, owner), queue in queues.items():
        for place, (depth, _, url) in enumerate(sorted(queue)):
            expected[run_id, url] = (depth, owner, True, 200 * place)
    found = {(r.run_id, r.url): tuple(r)[2:] for r in jobs.continue_crawl(spark, base).collect()}
    assert found == expected and len({row[2] for row in found.values()}) == 2


def test_a_compressed_file_is_read(spark, tmp_dir):
    """A made-up site that compresses its rules."""
    body = gzip.compress(b"User-agent: *\nDisallow: /a")
    recorded = spark.createDataFrame([("http://a.example/robots.txt", 200, [("Content-encoding", "GZIP")], body, 5)], RECORDED_RESPONSES)
    frontier = spark.createDataFrame([("r", f"http://a.example/{p}", 1) for p in "abc"], "run_id string, url string, depth int")
    found = {r.url[-1]: r.start_ms for r in redirects.plan_next_fetches(frontier, recorded, f"{tmp_dir}/plan").collect()}
    assert found == {"a": None, "b": 0, "c": 200}
