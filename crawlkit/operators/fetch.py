"""Seeds and the fetch step over a stored web snapshot.

The fetch rule, applied to a URL and its snapshot row (if any):

* ``bad_request`` when no request can be built from the URL;
* ``transport`` when the snapshot has no row with exactly that URL, or the
  scheme is neither http nor https;
* ``timeout`` when the stored latency exceeds the timeout (unknown latency is
  not a timeout);
* otherwise success, whatever the HTTP status: 4xx and 5xx pages are fetched
  pages. On error the status is null and the size 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlkit.functions.urls import is_http_scheme, is_valid_url
from crawlkit.plans.storage import broadcast_rows_limit, has_at_most, lookup_join

DEFAULT_TIMEOUT_MS = 10_000


def seed_frontier(start_urls: DataFrame) -> DataFrame:
    """Depth-0 jobs: one row per distinct (list_id, url), URL exactly as stored.

    ``valid`` flags seeds no request can be built from; they are kept so that
    the crawl reports them as ``bad_request`` instead of failing.
    """
    return (
        start_urls.where(F.col("url").isNotNull())
        .groupBy("list_id", "url")
        .agg(F.min("list_pos").alias("first_pos"))
        .select(
            "list_id",
            "url",
            F.lit(0).alias("depth"),
            F.lit(False).alias("exchanged"),
            "first_pos",
            is_valid_url("url").alias("valid"),
        )
    )


def rejected_seeds(start_urls: DataFrame) -> DataFrame:
    """Seed rows that cannot become jobs at all (no URL), with a reason."""
    return start_urls.where(F.col("url").isNull()).withColumn("reason", F.lit("null url"))


def snapshot_lookup(web: DataFrame) -> DataFrame:
    """The columns of the snapshot a fetch needs; the body is reduced to its byte size.

    A link index has them already, so given one, no body is read.
    """
    if "snap_bytes" in web.columns:
        return web.select("url", "snap_status", "latency_ms", "snap_bytes", "in_snapshot")
    return web.select(
        "url",
        F.col("status").alias("snap_status"),
        "latency_ms",
        F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("snap_bytes"),
        F.lit(True).alias("in_snapshot"),
    )


def fetch_error(url: Column, in_snapshot: Column, latency_ms: Column, timeout_ms: int) -> Column:
    return (
        F.when(~is_valid_url(url), F.lit("bad_request"))
        .when(in_snapshot.isNull() | ~is_http_scheme(url), F.lit("transport"))
        .when(latency_ms > F.lit(timeout_ms), F.lit("timeout"))
    )


def apply_fetch_rule(joined: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Add ``error``, ``status`` and ``n_bytes`` to rows joined with :func:`snapshot_lookup`."""
    err = fetch_error(F.col("url"), F.col("in_snapshot"), F.col("latency_ms"), timeout_ms)
    return (
        joined.withColumn("error", err)
        .withColumn("status", F.when(F.col("error").isNull(), F.col("snap_status")))
        .withColumn(
            "n_bytes",
            F.when(F.col("error").isNull(), F.col("snap_bytes")).otherwise(F.lit(0)).cast("long"),
        )
    )


def fetch_rows(requests: DataFrame, web: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Fetch every row of ``requests`` (by its ``url``) from the snapshot; rows are not deduplicated."""
    bounded = has_at_most(requests.select("url").distinct(), broadcast_rows_limit(requests.sparkSession))
    joined = lookup_join(requests, snapshot_lookup(web), "url", bounded)
    return apply_fetch_rule(joined, timeout_ms)


def fetch_snapshot(requests: DataFrame, web: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """One response or error row per distinct requested URL, no retry."""
    urls = requests.where(F.col("url").isNotNull()).select("url").distinct()
    return fetch_rows(urls, web, timeout_ms).select("url", "status", "n_bytes", "error")


def seed_only_fetch(start_urls: DataFrame, web: DataFrame, timeout_ms: int = DEFAULT_TIMEOUT_MS) -> DataFrame:
    """Baseline run: every seed row fetched as stored, duplicates included, no links followed."""
    rows = start_urls.where(F.col("url").isNotNull())
    return fetch_rows(rows, web, timeout_ms).select(
        "start_id", "list_id", "list_pos", "url", "status", "n_bytes", "error"
    )


def seed_quality(start_urls: DataFrame, web: DataFrame) -> DataFrame:
    """Per seed list: duplicates, unparsable seeds, fragments, seeds missing from the snapshot."""
    known = web.select("url", F.lit(True).alias("in_snapshot"))
    urls = start_urls.select("url").where(F.col("url").isNotNull()).distinct()
    bounded = has_at_most(urls, broadcast_rows_limit(start_urls.sparkSession))
    rows = lookup_join(start_urls, known, "url", bounded)
    valid = F.coalesce(is_valid_url("url"), F.lit(False))
    return rows.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("seeds"),
        F.count_distinct("url").alias("distinct_urls"),
        F.count_if(~valid).alias("invalid"),
        F.count_if(F.col("url").contains("#")).alias("with_fragment"),
        F.count_if(valid & F.col("in_snapshot").isNull()).alias("missing"),
        F.count_if(F.col("url").rlike(r"(?s)^\s|\s$")).alias("untrimmed"),
    )
