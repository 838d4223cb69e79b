"""API-log, request-header and response-decoding jobs against plain-Python models."""

import collections
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from compare import data_dir
from crawlkit import jobs
from payload_model import decoded as _decoded

SCALES = ["sf0.01", "odd"]


def _base(scale):
    return data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _distinct_requests(base):
    return {r["request_id"]: r for r in _table(base, "api_log")}


def _json_object(body):
    if body is None:
        return None

    def reject(name):
        raise ValueError(name)

    try:
        value = json.loads(body, object_pairs_hook=dict, parse_constant=reject)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def login_outcome(status, body):
    obj = _json_object(body) if status in (200, 201) else None
    if obj is not None and obj.get("status") in ("success", "ok"):
        outcome = "status_ok"
    elif obj is not None and "token" in obj:
        outcome = "token"
    elif obj is not None and "user" in obj:
        outcome = "user"
    elif status == 200:
        outcome = "http_200"
    elif status in (400, 401, 422):
        outcome = "rejected"
    else:
        outcome = "unexpected"
    success = outcome in ("status_ok", "token", "user", "http_200")
    has_token = outcome in ("status_ok", "token") and "token" in obj
    return outcome, success, has_token


def triage(status, body):
    category = {200: "ok", 401: "auth_required", 403: "auth_required", 404: "not_found"}.get(status, "unexpected")
    raw = (body or "").encode("utf-8")
    preview = None
    if body is not None and category == "ok":
        preview = body if len(raw) <= 200 else raw[:200].decode("utf-8", errors="replace") + "..."
    elif category == "unexpected":
        preview = body
    return category, len(raw), preview


@pytest.fixture(scope="module", params=SCALES)
def base(request):
    return _base(request.param)


def test_classify_logins(spark, base):
    want = sorted((rid, *login_outcome(r["status"], r["body"])) for rid, r in _distinct_requests(base).items())
    got = sorted(tuple(r) for r in jobs.classify_logins(spark, base).collect())
    assert got == want


def test_triage_responses(spark, base):
    want = sorted((rid, r["status"], *triage(r["status"], r["body"])) for rid, r in _distinct_requests(base).items())
    got = sorted(tuple(r) for r in jobs.triage_responses(spark, base).collect())
    assert got == want


def test_api_endpoint_health(spark, base):
    groups = collections.defaultdict(list)
    for r in _distinct_requests(base).values():
        hour = r["ts"].replace(minute=0, second=0, microsecond=0)
        groups[(r["endpoint"], hour)].append(r)
    want = []
    for (endpoint, hour), rows in groups.items():
        cats = collections.Counter(triage(r["status"], r["body"])[0] for r in rows)
        failed = sum(1 for r in rows if not login_outcome(r["status"], r["body"])[1])
        want.append(
            (endpoint, hour, len(rows), cats["ok"], cats["auth_required"], cats["not_found"], cats["unexpected"],
             round(failed / len(rows), 9))
        )
    got = []
    for r in jobs.api_endpoint_health(spark, base).collect():
        hour = r["hour"].replace(tzinfo=None) if r["hour"].tzinfo else r["hour"]
        got.append((*r[:1], hour, *r[2:7], round(r[7], 9)))
    want = [(e, h.replace(tzinfo=None), *rest) for e, h, *rest in want]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_api_log_ingest_writes_no_token_values(spark, base):
    rows = _distinct_requests(base)
    got = {r["request_id"]: r for r in jobs.api_log_ingest(spark, base).collect()}
    assert set(got) == {k for k, r in rows.items() if r["status"] is not None}
    tokens = set()
    for r in rows.values():
        obj = _json_object(r["body"])
        if obj and isinstance(obj.get("token"), str) and len(obj["token"]) >= 8:
            tokens.add(obj["token"])
    for rid, g in got.items():
        r = rows[rid]
        assert (g["outcome"], g["success"], g["has_token"]) == login_outcome(r["status"], r["body"])
        assert (g["category"], g["n_bytes"]) == triage(r["status"], r["body"])[:2]
        assert not any(t in (g["preview"] or "") for t in tokens)


def _origin(url):
    m = re.match(r"^(.*?://[^/?#]*)", url, re.S)
    return m.group(1) if m else None


def test_build_requests(spark, base):
    tokens = {t["origin"]: t["token"] for t in _table(base, "site_tokens") if t["token"] not in (None, "")}
    want = []
    for s in _table(base, "start_urls"):
        o = _origin(s["url"])
        token = tokens.get(o)
        want.append((s["start_id"], s["url"], o, token is not None, None if token is None else "Bearer " + token))
    got = []
    for r in jobs.build_requests(spark, base).collect():
        h = r["headers"]
        assert h["Accept-Encoding"] == "gzip" and h["Connection"] == "keep-alive" and "User-Agent" in h
        assert len(h) == (8 if r["has_token"] else 7)
        got.append((r["start_id"], r["url"], r["origin"], r["has_token"], h.get("Authorization")))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_decode_responses_and_encoding_report(spark, base):
    rows = _table(base, "encoded_responses")
    want = []
    report = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in rows:
        data, not_gzip, cut = _decoded(r)
        n = len(data or b"")
        html = None if data is None else data.decode("utf-8", errors="replace")
        want.append((r["response_id"], r["url"], r["status"], data, n, html))
        g = report[r["content_encoding"]]
        g[0] += 1
        g[1] += len(r["body"] or b"")
        g[2] += n
        g[3] += int(not_gzip)
        g[4] += int(cut)
    got = [(a, b, c, None if d is None else bytes(d), e, f) for a, b, c, d, e, f in jobs.decode_responses(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    got_report = sorted((tuple(r) for r in jobs.encoding_report(spark, base).collect()), key=repr)
    assert got_report == sorted(((k, *v) for k, v in report.items()), key=repr)
