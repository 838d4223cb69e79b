"""The depth-limited crawl over live hosts.

Same level-by-level plan and result table as the snapshot crawl, but each
level's distinct URLs are fetched with :func:`crawlkit.sources.http.fetch_http`
(one client per crawl partition, politeness pauses), decoded, and parsed for
links. Each level's responses are written before use and reused on resume,
so a restarted crawl does not fetch a finished level again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.functions.urls import partition_of
from crawlkit.operators.fetch import seed_frontier
from crawlkit.operators.links import budgeted_links, crawlable_links, page_anchors
from crawlkit.operators.responses import decoded_bodies, with_request_headers
from crawlkit.plans.crawl import RESULT_SCHEMA, next_frontier, read_results, write_level
from crawlkit.plans.storage import path_exists, touch
from crawlkit.sources.http import RESPONSES, fetch_http


def fetched_pages(responses: DataFrame) -> DataFrame:
    """Responses turned into (url, status, n_bytes, error, crawlable links)."""
    decoded = decoded_bodies(responses.withColumnRenamed("fetched_at", "_fetched_at")).select(
        "url",
        "status",
        "error",
        F.when(F.col("error").isNull(), F.coalesce(F.octet_length("decoded"), F.lit(0))).otherwise(0).cast("long").alias("n_bytes"),
        F.make_valid_utf8(F.col("decoded").cast("string")).alias("html"),
    )
    return page_anchors(decoded).select(
        "url",
        "status",
        "n_bytes",
        "error",
        crawlable_links(F.col("anchors"), F.col("url")).alias("crawlable"),
        F.lit(True).alias("_fetched"),
    )


def http_crawl(
    seeds: DataFrame,
    site_tokens: DataFrame,
    out_path: str,
    *,
    n: int = 4,
    max_depth: int = 2,
    max_links: int = 5,
    external_slots: int = 2,
    timeout_ms: int = 10_000,
    delay_ms: int = 200,
    transport=None,
) -> DataFrame:
    """Crawl each seed list over live hosts; returns the written result table."""
    spark = seeds.sparkSession
    results_path = f"{out_path}/results"
    for d in range(max_depth + 1):
        if path_exists(spark, f"{out_path}/_levels/depth-{d}"):
            continue
        if d == 0:
            frontier = seed_frontier(seeds).select("list_id", "url", "exchanged")
        else:
            written = spark.read.schema(RESULT_SCHEMA).parquet(results_path)
            frontier = next_frontier(written.where(F.col("depth") == d - 1), written.where(F.col("depth") < d), n)
        frontier_path = f"{out_path}/frontier/depth={d}"
        frontier.write.mode("overwrite").parquet(frontier_path)
        frontier = spark.read.parquet(frontier_path)
        responses_path = f"{out_path}/responses/depth={d}"
        if path_exists(spark, f"{responses_path}/_SUCCESS"):
            responses = spark.read.schema(RESPONSES).parquet(responses_path)
        else:
            requests = with_request_headers(frontier.select("url").distinct(), site_tokens)
            responses = fetch_http(
                requests, responses_path, n=n, timeout_ms=timeout_ms, delay_ms=delay_ms, transport=transport
            )
        pages = fetched_pages(responses)
        # A job without a response row was never sent; report it as a transport failure.
        error = F.when(F.col("_fetched").isNull(), F.lit("transport")).otherwise(F.col("error"))
        follow = error.isNull() & F.lit(d < max_depth)
        selected = F.transform(budgeted_links(F.col("crawlable"), max_links, external_slots), lambda s: s["dst_url"])
        empty = F.array().cast("array<string>")
        level = frontier.join(pages, "url", "left").select(
            "list_id",
            "url",
            F.lit(d).alias("depth"),
            partition_of("url", n).alias("partition_id"),
            "exchanged",
            "status",
            F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"),
            error.alias("error"),
            F.when(follow, F.coalesce(selected, empty)).otherwise(empty).alias("links"),
        )
        write_level(level, results_path, d)
        touch(spark, f"{out_path}/_levels/depth-{d}")
    return read_results(spark, out_path)
