"""HTTP fetching through an in-process transport: no network is used."""

import gzip
import pickle
import sys
import time
from types import SimpleNamespace

import pyarrow as pa
import pytest

from pyspark import cloudpickle
from pyspark.sql import functions as F

from crawlkit.plans import crawl as crawl_plan
from crawlkit.plans.http_crawl import http_crawl
from crawlkit.sources import http
from crawlkit.sources.http import TransportError, fetch_http


class FakeWeb:
    """Serves made-up pages from a dict; unknown hosts fail like a DNS error."""

    def __init__(self, pages, slow=()):
        self.pages = pages
        self.slow = set(slow)

    def __call__(self, url, headers, timeout_s):
        if url in self.slow:
            raise TimeoutError("too slow")
        if url not in self.pages:
            raise TransportError("no such host")
        status, html = self.pages[url]
        return status, {"Content-Encoding": "gzip"}, gzip.compress(html.encode())


# Ship this module's fake transport to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGES = {
    "https://a.example/": (200, '<a href="/1">1</a><a href="https://b.example/">b</a><a href="/2">2</a>'),
    "https://a.example/1": (404, '<a href="/3">3</a>'),
    "https://a.example/2": (200, '<a href="/1">1</a>'),
    "https://a.example/3": (200, ""),
    "https://b.example/": (500, '<a href="https://a.example/3">3</a><a href="/gone">g</a>'),
    "https://b.example/gone": (200, "x"),
}


def test_fetch_http_outcomes(spark, tmp_dir):
    urls = ["https://a.example/", "https://a.example/1", "https://nowhere.invalid/", "ht tp://bad", "https://a.example/2"]
    req = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {
        r.url: (r.status, r.error)
        for r in fetch_http(req, f"{tmp_dir}/r", n=2, delay_ms=0, transport=FakeWeb(PAGES, slow={"https://a.example/2"})).collect()
    }
    assert got == {
        "https://a.example/": (200, None),
        "https://a.example/1": (404, None),
        "https://nowhere.invalid/": (None, "transport"),
        "ht tp://bad": (None, "bad_request"),
        "https://a.example/2": (None, "timeout"),
    }


def test_large_bodies_are_passed_on_one_by_one(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(http, "HELD_BYTES", 10)
    req = spark.createDataFrame([(u,) for u in PAGES], "url string")
    found = fetch_http(req, f"{tmp_dir}/r", n=2, delay_ms=0, transport=FakeWeb(PAGES)).collect()
    assert {r.url: gzip.decompress(r.body).decode() for r in found} == {url: html for url, (_, html) in PAGES.items()}


def test_http_crawl_equals_snapshot_crawl(spark, tmp_dir):
    seeds = spark.createDataFrame(
        [(1, "L", 0, "https://a.example/"), (2, "L", 1, "https://missing.example/"), (3, "M", 0, "https://b.example/")],
        "start_id long, list_id string, list_pos int, url string",
    )
    tokens = spark.createDataFrame([], "origin string, token string, expires_at timestamp")
    live = http_crawl(seeds, tokens, f"{tmp_dir}/live", n=2, delay_ms=0, transport=FakeWeb(PAGES))
    web = spark.createDataFrame(
        [(u, s, 10, h) for u, (s, h) in PAGES.items()], "url string, status int, latency_ms long, html string"
    )
    index = crawl_plan.write_link_index(web, f"{tmp_dir}/index")
    stored = crawl_plan.crawl(seeds, index, f"{tmp_dir}/stored", n=2)
    cols = ["list_id", "url", "depth", "partition_id", "exchanged", "status", "n_bytes", "error", "links"]
    a = sorted(tuple(r) for r in live.select(*cols).collect())
    b = sorted(tuple(r) for r in stored.select(*cols).collect())
    assert a == b
    assert live.where((F.col("list_id") == "L") & (F.col("url") == "https://a.example/3")).first().depth == 2


class FakeSite(http.HttpTransport):
    """Connections that answer from a dict of made-up pages, and drop the one given request."""

    def __init__(self, answers, dropped=None):
        super().__init__()
        self.answers, self.dropped, self.opened, self.sent = answers, dropped, [], []

    def connect(self, scheme, host, timeout_s):
        self.opened.append(f"{scheme}://{host}")
        site, transport = self.opened[-1], self

        class Connection:
            def request(self, method, target, headers):
                transport.sent.append((site + target, headers.get("Authorization")))
                if len(transport.sent) == transport.dropped:
                    raise ConnectionResetError("made up for the test")
                self.url = site + target

            def getresponse(self):
                status, location = transport.answers[self.url]
                headers = [("location", location)] if location else []
                return SimpleNamespace(status=status, getheaders=lambda: headers, read=lambda: self.url.encode())

            def close(self):
                pass

        return Connection()


def test_only_web_urls_are_fetched_and_tokens_stay_with_their_host():
    assert http.request_url("http://a.example/é x?q=ü 1") == "http://a.example/%C3%A9%20x?q=%C3%BC%201"
    with pytest.raises(TransportError):
        http.request_url("file://localhost/etc/hostname")
    site = FakeSite({
        "http://a.example/": (302, "/x"), "http://a.example/x": (301, "//b.example/"), "http://b.example/": (404, None),
        "http://a.example/ftp": (302, "ftp://a.example/x"), "http://a.example/loop": (302, "loop"), "http://a.example/bare": (302, None),
    })
    token = {"Authorization": "Bearer made-up"}
    assert site("http://a.example", token, 1) == (404, {}, b"http://b.example/")
    assert site.sent == [("http://a.example/", "Bearer made-up"), ("http://a.example/x", "Bearer made-up"), ("http://b.example/", None)]
    assert site("http://a.example/bare", token, 1)[0] == 302
    for url in ("http://a.example/ftp", "http://a.example/loop"):
        with pytest.raises(TransportError):
            site(url, token, 1)


def test_connections_are_kept_and_opened_again_when_lost():
    answers = {f"https://{host}.example/{i}": (200, None) for host in "abcdefghijkl" for i in range(3)}
    site = FakeSite(answers, dropped=2)
    for url in answers:
        assert site(url, {}, 1)[2] == url.encode()
    assert site.opened == ["https://a.example", *(f"https://{host}.example" for host in "abcdefghijkl")]
    assert len(site._open) == site.KEPT
    with pytest.raises(TransportError):  # a new connection that fails is not tried again
        FakeSite(answers, dropped=1)("https://a.example/0", {}, 1)
    assert pickle.loads(pickle.dumps(http.HttpTransport()))._open == {}


def test_waits_for_sites_that_do_not_answer_overlap(monkeypatch):
    """Made-up sites: one takes no connection, one refuses it after a while, and one answers."""
    tried = []

    def create_connection(address, timeout=None, *_, **__):
        tried.append(address[0])
        if address[0] == "up.example":
            return SimpleNamespace(close=lambda: None)
        time.sleep(0.2)
        raise TimeoutError if address[0] == "silent.example" else OSError("no route")

    monkeypatch.setattr(http.socket, "create_connection", create_connection)
    monkeypatch.setattr(http, "LONG_WAIT_MS", 100)
    monkeypatch.setattr(http.HttpTransport, "_proxy", lambda *_: None)
    get = http.HttpTransport._get

    def answered(self, url, headers, timeout_s):
        return (200, {}, url.encode()) if "//up." in url else get(self, url, headers, timeout_s)

    monkeypatch.setattr(http.HttpTransport, "_get", answered)
    urls = [f"http://{host}.example/{i}" for host in ("silent", "unrouted", "up") for i in range(20)]
    rows = [{"url": url, "partition_id": 0, "headers": [], "_valid": True} for url in urls]
    started = time.monotonic()
    found = pa.Table.from_batches(http._fetcher(http.HttpTransport(), 1000, 0)([pa.RecordBatch.from_pylist(rows)])).to_pylist()
    assert time.monotonic() - started < 4  # one after another, 40 waits take 8 s
    assert [(r["url"], r["error"]) for r in found] == list(zip(urls, ["timeout"] * 20 + ["transport"] * 20 + [None] * 20))
    assert [tried.count(f"{host}.example") for host in ("silent", "unrouted", "up")] == [20, 20, 1]
    assert all(r["latency_ms"] >= 200 for r in found[:40])


def test_trusted_certificates_are_read_once():
    transport = http.HttpTransport()
    first, second = (transport.connect("https", f"{name}.example", 1) for name in "ab")
    assert first._context is second._context and first._context.verify_mode == http.ssl.CERT_REQUIRED
