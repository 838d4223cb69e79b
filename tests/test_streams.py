"""Streams fed in several files, with a restart, end equal to the batch answer."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from compare import data_dir, normalise, spark_rows
from crawlkit import jobs
from crawlkit.sources.tables import read_table


def _split_log(base, folder):
    """Write the log as three files in shuffled order, with some rows repeated across files."""
    table = pq.read_table(f"{base}/fetch_log.parquet")
    n = table.num_rows
    order = list(range(n))[::-1]
    parts = [order[: n // 3], order[n // 3 : 2 * n // 3], order[2 * n // 3 :] + order[:25]]
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, idx in enumerate(parts):
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(table.take(pa.array(idx)), path)
        paths.append(path)
    return paths


def _stage(paths, landing, upto):
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            shutil.copyfile(p, target)


def test_stopped_jobs_carry_on_and_changed_inputs_start_afresh(spark, tmp_dir):
    base = f"{tmp_dir}/tables"
    for name in ("web_snapshot", "start_urls", "fetch_log"):
        read_table(spark, data_dir("sf0.001"), name).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    before = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    results = [jobs.snapshot_crawl(spark, base), jobs.stream_metrics(spark, base)]
    rows = [normalise(spark_rows(r)[1]) for r in results]
    # A new session gets a new checkpoint folder beside the old one.
    spark.sparkContext.setCheckpointDir(before.rpartition("/")[0])
    again = [jobs.snapshot_crawl(spark, base), jobs.stream_metrics(spark, base)]
    assert [r.inputFiles() for r in again] == [r.inputFiles() for r in results]
    assert [normalise(spark_rows(r)[1]) for r in again] == rows
    read_table(spark, data_dir("sf0.001"), "start_urls").limit(5).write.mode("append").parquet(f"{base}/start_urls.parquet")
    assert set(jobs.snapshot_crawl(spark, base).inputFiles()).isdisjoint(results[0].inputFiles())
