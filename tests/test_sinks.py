"""Keyed upserts: any split of the input, in any order, replayed, equals one merge."""

import os
import pytest
from pyspark.sql import functions as F

from compare import data_dir, normalise
from crawlkit import jobs
from crawlkit.sources.tables import read_table


@pytest.fixture(params=[("500000", "4000000"), ("0", "4000000"), ("0", "0")])
def join_limits(spark, request):
    """Broadcast keys, broadcast key hashes, or plain shuffle joins."""
    rows, hashes = request.param
    spark.conf.set("crawlkit.broadcast.maxRows", rows)
    spark.conf.set("crawlkit.broadcast.maxHashes", hashes)
    yield
    spark.conf.unset("crawlkit.broadcast.maxRows")
    spark.conf.unset("crawlkit.broadcast.maxHashes")


def _snapshot_model(base):
    import pyarrow.parquet as pq

    from payload_model import decoded

    best = {}
    for r in pq.read_table(f"{base}/web_snapshot.parquet").to_pylist():
        best[r["url"]] = ((r["captured_at"], 0, -1), (r["url"], r["status"], r["latency_ms"], r["html"], r["captured_at"]))
    for r in pq.read_table(f"{base}/encoded_responses.parquet").to_pylist():
        data = decoded(r)[0]
        html = None if data is None else data.decode("utf-8", errors="replace")
        key = (r["fetched_at"], 1, r["response_id"])
        row = (r["url"], r["status"], None, html, r["fetched_at"])
        if r["url"] not in best or key > best[r["url"]][0]:
            best[r["url"]] = (key, row)
    return normalise(v[1] for v in best.values())


def test_crawl_log_keeps_run_ids_as_text(spark, tmp_dir):
    log = read_table(spark, data_dir("sf0.001"), "fetch_log").limit(5).withColumn("run_id", F.lit("007"))
    log.write.parquet(f"{tmp_dir}/fetch_log.parquet")
    assert {r.run_id for r in jobs.crawl_log_lines(spark, str(tmp_dir)).collect()} == {"007"}
    log.limit(0).write.parquet(f"{tmp_dir}/empty/fetch_log.parquet")
    assert jobs.crawl_log_lines(spark, f"{tmp_dir}/empty").collect() == []
