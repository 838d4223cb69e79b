"""Distributed HTTP fetching, one client per crawl partition.

Requests are routed with ``repartitionById`` so that crawl partition ``i``
(first MD5 byte of the hostname modulo ``n``) is exactly task ``i``: every
site is fetched by one task, one request at a time over a kept connection, with
a pause after each successful fetch. After a request that failed only after a long
wait, the sites of the next URLs are tried for a connection together, so that
the waits for sites that don't answer overlap; each URL still has an attempt of
its own with the whole timeout. Responses are written once to Parquet before anything
reads them, because recomputing a plan would send the requests again; task
retries can still repeat a request (at-least-once).

The transport is a picklable callable ``transport(url, headers, timeout_s)``
returning ``(status, headers, body)`` and raising :class:`TransportError` or
:class:`TimeoutError` on failure; tests pass an in-process one.
"""

from __future__ import annotations

import http.client
import socket
import ssl
import time
import urllib.parse
import urllib.request
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit.functions.urls import is_valid_url, partition_of

RESPONSES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_encoding", T.StringType()),
        T.StructField("body", T.BinaryType()),
        T.StructField("error", T.StringType()),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


class TransportError(Exception):
    """The request could not be completed (DNS, connection, protocol)."""


def request_url(url: str) -> str:
    """The URL as sent: spaces and non-ASCII characters after the host are percent-encoded.

    Only http and https are fetched; anything else, such as a file on the
    worker, is refused.
    """
    parts = urllib.parse.urlsplit(url)
    if parts.scheme.lower() not in ("http", "https"):
        raise TransportError(f"scheme {parts.scheme!r} is not fetched")
    path, query = (urllib.parse.quote(x, safe="%/:;=@&?+$,!*'()[]~") for x in (parts.path, parts.query))
    return urllib.parse.urlunsplit((parts.scheme, parts.netloc, path, query, ""))


class HttpTransport:
    """HTTP(S) GET with the standard library; follows up to ten redirects.

    The connection to a site stays open for its next request. A task asks for
    one site's URLs in a row, so it keeps only the connections used last.
    Proxies are taken from the environment.
    """

    KEPT = 8
    REDIRECTS = (301, 302, 303, 307, 308)

    def __init__(self):
        self._open: dict[tuple[str, str], http.client.HTTPConnection] = {}
        self._context: ssl.SSLContext | None = None

    def __reduce__(self):
        return type(self), ()  # connections stay where they were opened

    def connect(self, scheme: str, host: str, timeout_s: float) -> http.client.HTTPConnection:
        """A new connection to a site (host and port), or to the proxy in front of it."""
        proxy = self._proxy(scheme, host)
        if scheme != "https":
            return http.client.HTTPConnection(proxy or host, timeout=timeout_s)
        if not self._context:  # reading the trusted certificates takes long, so it is done once
            self._context = ssl.create_default_context()
            self._context.set_alpn_protocols(["http/1.1"])
        connection = http.client.HTTPSConnection(proxy or host, timeout=timeout_s, context=self._context)
        if proxy:
            connection.set_tunnel(host)
        return connection

    def _proxy(self, scheme: str, host: str) -> str | None:
        address = urllib.request.getproxies().get(scheme)
        if not address or urllib.request.proxy_bypass(host):
            return None
        return urllib.parse.urlsplit(address if "://" in address else f"//{address}").netloc

    @staticmethod
    def _site(parts: urllib.parse.SplitResult) -> tuple[str, str]:
        return parts.scheme.lower(), parts.netloc.rpartition("@")[2]

    def unreached(self, urls: list[str], timeout_s: float) -> dict[str, tuple[str, int]]:
        """The URLs that no connection can be made for: ``timeout`` or ``transport``, and the milliseconds waited.

        Each has a connection of its own, and they are tried at the same time.
        A site is first asked for one only; its other URLs are tried when that fails.
        """
        first, others, addresses = {}, {}, {}
        for url in urls:
            try:
                site = self._site(urllib.parse.urlsplit(request_url(url)))
                if site not in addresses:
                    connection = self.connect(*site, timeout_s)
                    addresses[site] = connection.host, connection.port
                    first[url] = site
                else:
                    others[url] = site
            except (TransportError, OSError, ValueError, http.client.HTTPException):
                continue  # its request will say what is wrong

        def attempt(site: tuple[str, str]) -> tuple[str, int] | None:
            started = time.monotonic()
            try:
                socket.create_connection(addresses[site], timeout_s).close()
                return None
            except TimeoutError:
                error = "timeout"
            except (OSError, ValueError):
                error = "transport"
            return error, int((time.monotonic() - started) * 1000)

        with ThreadPoolExecutor(max(1, len(urls))) as pool:
            found = dict(zip(first, pool.map(attempt, first.values()), strict=True))
            failed = {site for url, site in first.items() if found[url]}
            others = {url: site for url, site in others.items() if site in failed}
            found |= zip(others, pool.map(attempt, others.values()), strict=True)
        return {url: failure for url, failure in found.items() if failure}

    def _get(self, url: str, headers: dict, timeout_s: float):
        parts = urllib.parse.urlsplit(url)
        site = self._site(parts)
        target = urllib.parse.urlunsplit(("", "", parts.path or "/", parts.query, ""))
        if site[0] == "http" and self._proxy(*site):
            target = f"http://{site[1]}{target}"
        connection = self._open.pop(site, None)
        used = connection is not None
        while True:
            connection = connection or self.connect(*site, timeout_s)
            try:
                connection.request("GET", target, headers=headers)
                answer = connection.getresponse()
                try:
                    body = answer.read()
                except http.client.IncompleteRead as e:
                    body = e.partial  # a body cut short is kept as far as it arrived
                    connection.close()
            except (ConnectionError, http.client.BadStatusLine):
                connection.close()
                if not used:
                    raise
                connection, used = None, False  # the site had closed it in the meantime
                continue
            except BaseException:
                connection.close()
                raise
            self._open[site] = connection
            if len(self._open) > self.KEPT:
                self._open.pop(next(iter(self._open))).close()
            return answer.status, dict(answer.getheaders()), body

    def __call__(self, url: str, headers: dict, timeout_s: float):
        headers = dict(headers or {})
        try:
            url = request_url(url)
            for _ in range(10):
                status, found, body = self._get(url, headers, timeout_s)
                location = next((value for name, value in found.items() if name.lower() == "location"), None)
                if status not in self.REDIRECTS or not location:
                    return status, found, body
                following = request_url(urllib.parse.urljoin(url, location))
                if urllib.parse.urlsplit(following)[:2] != urllib.parse.urlsplit(url)[:2]:
                    headers = {name: value for name, value in headers.items() if name.lower() != "authorization"}
                url = following
        except TimeoutError:
            raise
        except (OSError, ValueError, http.client.HTTPException) as e:
            raise TransportError(str(e)) from e
        raise TransportError("more than ten requests in a row")


#: Bodies that a task holds before it passes them on.
HELD_BYTES = 16 << 20
#: After a failure that took so long, so many of the next URLs are tried for a connection together.
LONG_WAIT_MS = 1000
TRIED = 256
_BATCH = [
    ("url", "string"),
    ("partition_id", "int32"),
    ("status", "int32"),
    ("content_encoding", "string"),
    ("body", "binary"),
    ("error", "string"),
    ("latency_ms", "int64"),
]


def _fetcher(transport, timeout_ms: int, delay_ms: int):
    def fetch_partition(batches):
        import datetime as dt

        import pyarrow as pa

        kinds = [*((name, pa.type_for_alias(kind)) for name, kind in _BATCH), ("fetched_at", pa.timestamp("us", tz="UTC"))]
        out, held = [], 0
        for batch in batches:
            rows, unreached, tried = batch.to_pylist(), {}, 0
            for i, row in enumerate(rows):
                started = time.monotonic()
                status = encoding = body = error = None
                if not row["_valid"]:
                    error = "bad_request"
                elif row["url"] not in unreached:
                    try:
                        headers = dict(row["headers"] or [])
                        status, resp_headers, body = transport(row["url"], headers, timeout_ms / 1000.0)
                        lowered = {k.lower(): v for k, v in (resp_headers or {}).items()}
                        encoding = lowered.get("content-encoding")
                    except TimeoutError:
                        error = "timeout"
                    except Exception:
                        error = "transport"
                elapsed = int((time.monotonic() - started) * 1000)
                if row["url"] in unreached:
                    error, elapsed = unreached.pop(row["url"])
                elif error and elapsed >= LONG_WAIT_MS and i >= tried and hasattr(transport, "unreached"):
                    tried = i + 1 + TRIED
                    coming = [r["url"] for r in rows[i + 1 : tried] if r["_valid"]]
                    unreached = transport.unreached(coming, timeout_ms / 1000.0)
                now = dt.datetime.now(dt.timezone.utc)
                out.append((row["url"], row["partition_id"], status, encoding, body, error, elapsed, now))
                held += len(body or b"")
                if held >= HELD_BYTES:
                    yield _response_batch(out, kinds)
                    out, held = [], 0
                if error is None and delay_ms > 0:
                    time.sleep(delay_ms / 1000.0)
        if out:
            yield _response_batch(out, kinds)

    return fetch_partition


def _response_batch(rows, kinds):
    import pyarrow as pa

    columns = [pa.array(column, kind) for column, (_, kind) in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, [name for name, _ in kinds])


def fetch_http(
    requests: DataFrame,
    out_path: str,
    n: int = 4,
    timeout_ms: int = 10_000,
    delay_ms: int = 200,
    transport=None,
) -> DataFrame:
    """GET every distinct URL of ``requests`` (columns ``url``, optional ``headers`` map).

    Returns the written response table: url, partition_id, status,
    content_encoding, body, error (``bad_request``, ``transport``,
    ``timeout``) and latency_ms. 4xx and 5xx answers are responses.
    """
    spark = requests.sparkSession
    if "headers" not in requests.columns:
        requests = requests.withColumn("headers", F.create_map().cast("map<string,string>"))
    jobs = (
        requests.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.first("headers").alias("headers"))
        .withColumn("partition_id", partition_of("url", n))
        .withColumn("_valid", F.coalesce(is_valid_url("url"), F.lit(False)))
        .repartitionById(n, F.col("partition_id"))
        .sortWithinPartitions("url")
    )
    fetched = jobs.mapInArrow(_fetcher(transport or HttpTransport(), timeout_ms, delay_ms), RESPONSES)
    fetched.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(RESPONSES).parquet(out_path)
