"""Plain-Python models of the link stages and link reports, one page at a time.

They use the library's per-page tokenizer and resolver (tested on their own
with vectors), so comparing them with the Spark jobs checks everything Spark
adds on top: filters, the per-page budget, partition hashing, joins, windows
and aggregates.
"""

from __future__ import annotations

import collections
import hashlib
import re

import pyarrow.parquet as pq

from crawlkit.functions.html_anchors import anchor_hrefs
from crawlkit.functions.url_resolve import resolve

_VALID = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?# ]+(?:[/?#].*)?$", re.S)
TIMEOUT_MS = 10_000


def authority(url: str) -> str:
    m = re.match(r"^.*?://([^/?#]*)", url, re.S)
    return re.sub(r"^.*@", "", m.group(1)) if m else ""


def partition(url: str, n: int) -> int:
    host = re.sub(r":[0-9]*$", "", authority(url))
    host = re.sub(r"^\[(.*)\]$", r"\1", host)
    return hashlib.md5(host.encode()).digest()[0] % n


def valid(url: str) -> bool:
    return (
        bool(_VALID.match(url))
        and not re.search(r"[\x00-\x1f\x7f]", url)
        and not re.search(r"%(?![0-9A-Fa-f]{2})", url)
    )


def http_scheme(url: str) -> bool:
    m = re.match(r"^([^:]*)://", url, re.S)
    return bool(m) and m.group(1).lower() in ("http", "https")


def crawlable(dst: str | None) -> bool:
    return dst is not None and dst.startswith("http") and not any(
        s in dst for s in ("#", "javascript:", "mailto:")
    )


def fetch_error(url: str, row: dict | None) -> str | None:
    if not valid(url):
        return "bad_request"
    if row is None or not http_scheme(url):
        return "transport"
    if row["latency_ms"] is not None and row["latency_ms"] > TIMEOUT_MS:
        return "timeout"
    return None


def snapshot(base: str) -> list[dict]:
    return pq.read_table(f"{base}/web_snapshot.parquet").to_pylist()


class Pages:
    """Every link stage of every snapshot page."""

    def __init__(self, base: str, max_links: int = 5, external_slots: int = 2):
        self.rows = snapshot(base)
        self.by_url = {r["url"]: r for r in self.rows}
        self.anchors: dict[str, list[tuple[int, str, str | None]]] = {}
        self.crawlable: dict[str, list[tuple[int, str, str, bool]]] = {}
        self.selected: dict[str, list[tuple[int, str, bool, int]]] = {}
        for r in self.rows:
            url, html = r["url"], r["html"]
            if html is None:
                continue
            anchors = [(pos, href, resolve(url, href)) for pos, href in enumerate(anchor_hrefs(html))]
            self.anchors[url] = anchors
            links = [
                (pos, href, dst, authority(dst) == authority(url)) for pos, href, dst in anchors if crawlable(dst)
            ]
            self.crawlable[url] = links
            kept = [l for rank, l in enumerate(links, 1) if l[3] or rank <= external_slots][:max_links]
            self.selected[url] = [(pos, dst, internal, slot) for slot, (pos, _, dst, internal) in enumerate(kept, 1)]

    def crawlable_rows(self):
        for src, links in self.crawlable.items():
            for pos, href, dst, internal in links:
                yield src, pos, href, dst, internal

    def selected_rows(self):
        for src, links in self.selected.items():
            for pos, dst, internal, slot in links:
                yield src, pos, dst, internal, slot


def count_distinct(pairs) -> dict:
    sets = collections.defaultdict(set)
    for k, v in pairs:
        sets[k].add(v)
    return {k: len(v) for k, v in sets.items()}
