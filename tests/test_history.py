"""Page versions against reading each URL's captures in order."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq

from compare import data_dir
from crawlkit import jobs
from crawlkit.operators.history import page_history
from crawlkit.sources.tables import ENCODED_RESPONSES, WEB_SNAPSHOT
from payload_model import decoded


def plain_history(web, responses):
    captures = defaultdict(list)
    for r in web:
        captures[r["url"]].append((r["captured_at"], -1, r["status"], r["html"]))
    for r in responses:
        body = decoded(r)[0]
        html = None if body is None else body.decode("utf-8", "replace")
        captures[r["url"]].append((r["fetched_at"], r["response_id"], r["status"], html))
    history = set()
    for url, found in captures.items():
        versions = []
        for at, _, status, html in sorted(found, key=lambda c: c[:2]):
            if versions and versions[-1][1:3] == [status, html]:
                versions[-1][3] += 1
            else:
                versions.append([at, status, html, 1])
        ends = [v[0] for v in versions[1:]] + [None]
        history |= {(url, i, v[0], end, *v[1:]) for i, (v, end) in enumerate(zip(versions, ends, strict=True), 1)}
    return history


def rows_of(table):
    return {tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in table.collect()}


def test_history_equals_reading_captures_in_order(spark):
    base = data_dir("sf0.01")
    tables = [pq.read_table(f"{base}/{name}.parquet").to_pylist() for name in ("web_snapshot", "encoded_responses")]
    expected = {tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in plain_history(*tables)}
    assert rows_of(jobs.page_history(spark, base)) == expected


def test_the_newest_version_is_the_refreshed_page(spark):
    base = data_dir("sf0.001")
    newest = {r.url: (r.status, r.html) for r in jobs.page_history(spark, base).where("valid_to is null").collect()}
    assert newest == {r.url: (r.status, r.html) for r in jobs.snapshot_upsert(spark, base).collect()}


def test_a_page_that_returns_gets_a_new_version(spark):
    """Made-up captures of one page, some at the same time and one without a body."""
    at = [dt.datetime(2026, 3, 2, hour) for hour in range(4)]
    web = [{"url": "u", "status": 200, "latency_ms": 1, "html": "a", "captured_at": at[1]}]
    bodies = [(1, 0, b"a"), (2, 1, b"a"), (3, 1, None), (4, 1, None), (5, 2, b"a"), (6, 3, b"a"), (7, 3, b"b")]
    responses = [
        {"response_id": i, "url": "u", "status": 200, "content_encoding": None, "body": body, "fetched_at": at[hour]}
        for i, hour, body in bodies
    ]
    tables = [
        spark.createDataFrame([tuple(r[f] for f in schema.fieldNames()) for r in rows], schema)
        for rows, schema in ((web, WEB_SNAPSHOT), (responses, ENCODED_RESPONSES))
    ]
    found = sorted((r.version, r.html, r.captures) for r in page_history(*tables).collect())
    assert found == [(1, "a", 3), (2, None, 2), (3, "a", 2), (4, "b", 1)]
