"""A scaling experiment over stored pages, logged as if it had been run.

Each seed list is one experiment with three runs: a serial fetch of its seeds
alone, and crawls by two and by four workers. The crawled URLs don't depend on
the number of workers, so one crawl per list serves both.

Attempts are timed by a simulated clock. An attempt lasts as long as the stored
page took to answer, and a pause follows each success. A worker makes one
attempt at a time, in a fixed order, and none starts on a depth before all have
finished the one above. So an attempt starts at the sum of what its worker did
before it at that depth, plus the longest worker's time at each depth above.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.functions.urls import partition_of
from crawlkit.operators import metrics
from crawlkit.operators.fetch import DEFAULT_TIMEOUT_MS, fetch_rows
from crawlkit.plans.crawl import exchange_flags
from crawlkit.plans.ordered import with_running_sum_before
from crawlkit.sources.tables import CRAWL_RUNS, FETCH_LOG, read_table, table_path

PAUSE_MS = 200
WORKERS = (2, 4)


def serial_attempts(seeds: DataFrame, index: DataFrame) -> DataFrame:
    """Every seed row fetched from a link index, in the order of its list."""
    rows = seeds.where(F.col("url").isNotNull())
    return fetch_rows(rows, index).select(
        F.concat("list_id", F.lit("/serial")).alias("run_id"),
        F.lit(0).alias("partition_id"),
        "url",
        F.lit(0).alias("depth"),
        F.lit(False).alias("exchanged"),
        "status",
        "error",
        "n_bytes",
        F.array().cast("array<string>").alias("links"),
        "latency_ms",
        "list_pos",
        "start_id",
    )


def parallel_attempts(results: DataFrame, workers: tuple[int, ...] = WORKERS) -> DataFrame:
    """The attempts of one crawl, once for each number of workers."""
    flagged = results.join(exchange_flags(results, workers), ["list_id", "url"], "left")
    runs = F.array(
        *(
            F.struct(
                F.concat("list_id", F.lit(f"/parallel-{n}")).alias("run_id"),
                partition_of("url", n).alias("partition_id"),
                F.coalesce(f"_x{n}", F.lit(False)).alias("exchanged"),
            )
            for n in workers
        )
    )
    return flagged.select(
        F.inline(runs), "url", "depth", "status", "error", "n_bytes", "links", "latency_ms",
        F.lit(None).cast("int").alias("list_pos"), F.lit(None).cast("long").alias("start_id"),
    )


def timed_log(attempts: DataFrame, start: dt.datetime, pause_ms: int = PAUSE_MS) -> tuple[DataFrame, DataFrame]:
    """Attempts as fetch-log rows, and ``wall_ms`` of each run with any.

    A worker's queue may hold a large share of all attempts, so its running
    sum is taken in blocks over many tasks.
    """
    lasted = F.when(F.col("error").isNull(), F.coalesce("latency_ms", F.lit(0)) + pause_ms).when(
        F.col("error") == "timeout", F.lit(DEFAULT_TIMEOUT_MS)
    )
    queue = ["run_id", "depth", "partition_id"]
    rows = attempts.withColumn("_ms", F.coalesce(lasted, F.lit(0)).cast("long"))
    timed = with_running_sum_before(rows, queue, ["list_pos", "start_id", "url"], "_ms", "_before", row_id="event_id")
    # One row for each run and depth from here on.
    longest = timed.groupBy(*queue).agg(F.sum("_ms").alias("_ms")).groupBy("run_id", "depth").agg(F.max("_ms").alias("_ms"))
    above = Window.partitionBy("run_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    begins = longest.select("run_id", "depth", F.coalesce(F.sum("_ms").over(above), F.lit(0)).alias("_depth_start"))
    since_start = (F.col("_depth_start") + F.col("_before")) * 1000
    log = timed.join(begins, ["run_id", "depth"]).withColumn(
        "ts", F.timestamp_micros(F.unix_micros(F.lit(start)) + since_start)
    )
    return log.select(*FETCH_LOG.fieldNames()), longest.groupBy("run_id").agg(F.sum("_ms").alias("wall_ms"))


def run_table(seeds: DataFrame, walls: DataFrame, start: dt.datetime, max_depth: int = 2, max_links: int = 5) -> DataFrame:
    """One row for each run of every list's experiment, also for runs without attempts."""
    runs = [("serial", "serial", 1, 0), *((f"parallel-{n}", "parallel", n, max_depth) for n in WORKERS)]
    kinds = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("name", "mode", "workers", "max_depth"), run, strict=True))) for run in runs))
    return (
        seeds.select(F.col("list_id").alias("experiment"))
        .distinct()
        .select("experiment", F.inline(kinds))
        .withColumn("run_id", F.concat_ws("/", "experiment", "name"))
        .join(walls, "run_id", "left")
        .select(
            "run_id",
            "experiment",
            "mode",
            "workers",
            F.col("experiment").alias("start_list"),
            "max_depth",
            F.lit(max_links).alias("max_links"),
            F.lit(start).alias("started_at"),
            F.coalesce("wall_ms", F.lit(0)).cast("long").alias("wall_ms"),
        )
    )


def write_experiment(seeds: DataFrame, results: DataFrame, index: DataFrame, start: dt.datetime, folder: str) -> None:
    """Write ``fetch_log`` and ``crawl_runs`` of all experiments into a folder that every log report can read.

    ``results`` is the crawl's table with latencies.
    """
    attempts = serial_attempts(seeds, index).unionByName(parallel_attempts(results))
    log, walls = timed_log(attempts, start)
    log.write.mode("overwrite").parquet(table_path(folder, "fetch_log"))
    run_table(seeds, walls, start).select(*CRAWL_RUNS.fieldNames()).write.mode("overwrite").parquet(table_path(folder, "crawl_runs"))


def experiment_results(spark: SparkSession, folder: str) -> DataFrame:
    """Counters and ratios of every run in a folder from :func:`write_experiment`, baselines included."""
    runs = read_table(spark, folder, "crawl_runs")
    counters = metrics.crawl_metrics(read_table(spark, folder, "fetch_log"), runs)
    compared = metrics.run_comparison(counters, runs)
    return compared.join(counters.drop("workers"), "run_id").select(
        "experiment", "run_id", "workers", "total_visited", "unique_urls", "exchanges", "errors", "total_time_ms",
        "ms_per_url", "work_speedup", "page_ratio", "time_ratio", "exchange_ratio", "any_faster",
    )
