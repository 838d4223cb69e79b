"""Reports over the fetch log: hosts, depths, partitions, time buckets and waste.

Every report first drops repeated records (same ``event_id``). Grouped
counters are plain ``groupBy`` aggregates, so a run or host holding a large
share of the log is pre-aggregated map-side before the shuffle. Reports that
need row order within a run or host use the block scans of
:mod:`crawlkit.plans.ordered` instead of one window per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.functions.urls import authority, hostname
from crawlkit.operators.metrics import dedup_log
from crawlkit.plans.ordered import with_previous_row, with_running_max_before, with_running_sum_before


def domain_distribution(fetch_log: DataFrame, k: int | None = None) -> DataFrame:
    """Per run and host (authority): attempts, pages, bytes and links to other hosts; optionally top k."""
    log = dedup_log(fetch_log).withColumn("host", authority("url"))
    cross = F.size(
        F.filter(F.coalesce("links", F.array().cast("array<string>")), lambda l: authority(l) != F.col("host"))
    )
    report = log.groupBy("run_id", "host").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("error").isNull()).alias("pages"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.sum(cross).cast("long").alias("cross_links"),
    )
    if k is not None:
        top = Window.partitionBy("run_id").orderBy(F.desc("pages"), F.asc("host"))
        report = report.withColumn("_r", F.row_number().over(top)).where(F.col("_r") <= k).drop("_r")
    return report


def depth_profile(fetch_log: DataFrame) -> DataFrame:
    """Per run and depth: attempts, pages, distinct pages and distinct pages up to that depth."""
    log = dedup_log(fetch_log)
    ok = F.col("error").isNull()
    per_depth = log.groupBy("run_id", "depth").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("pages"),
        F.count_distinct(F.when(ok, F.col("url"))).alias("unique_pages"),
    )
    first_depth = log.where(ok).groupBy("run_id", "url").agg(F.min("depth").alias("depth"))
    new_at = first_depth.groupBy("run_id", "depth").agg(F.count(F.lit(1)).alias("new_pages"))
    running = Window.partitionBy("run_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_depth.join(new_at, ["run_id", "depth"], "left")
        .withColumn("cum_unique_pages", F.sum(F.coalesce("new_pages", F.lit(0))).over(running).cast("long"))
        .select("run_id", "depth", "attempts", "pages", "unique_pages", "cum_unique_pages")
    )


def partition_load(fetch_log: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per run and partition (idle partitions included): attempts, errors, bytes and share."""
    runs = crawl_runs.select("run_id", "workers")
    log = dedup_log(fetch_log).join(runs.select("run_id"), "run_id", "left_semi")
    used = log.groupBy("run_id", "partition_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("bytes"),
    )
    expected = runs.where(F.col("workers") > 0).select(
        "run_id", F.explode(F.sequence(F.lit(0), F.col("workers") - 1)).alias("partition_id")
    )
    per_run = Window.partitionBy("run_id")
    return (
        expected.join(used, ["run_id", "partition_id"], "full")
        .select(
            "run_id",
            "partition_id",
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
            F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        )
        .withColumn(
            "share",
            F.try_divide(F.col("attempts").cast("double"), F.sum("attempts").over(per_run).cast("double")),
        )
    )


def host_error_rates(fetch_log: DataFrame) -> DataFrame:
    """Per run and hostname: attempts, errors by kind and the error rate."""
    log = dedup_log(fetch_log).withColumn("hostname", hostname("url"))
    return log.groupBy("run_id", "hostname").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("error") == "timeout").alias("timeouts"),
        F.count_if(F.col("error") == "transport").alias("transports"),
        F.count_if(F.col("error") == "bad_request").alias("bad_requests"),
        (F.count_if(F.col("error").isNotNull()) / F.count(F.lit(1))).alias("error_rate"),
    )


def heavy_hitter_hosts(fetch_log: DataFrame, k: int = 20) -> DataFrame:
    """The k hostnames with most attempts over the whole log, with their share of all attempts."""
    log = dedup_log(fetch_log).withColumn("hostname", hostname("url"))
    per_host = log.groupBy("hostname").agg(F.count(F.lit(1)).alias("attempts"))
    top = per_host.orderBy(F.desc("attempts"), F.asc("hostname")).limit(k)
    # The total is a scalar subquery over the per-host counts (one row per
    # host), not a second pass over the log.
    total = per_host.agg(F.sum("attempts")).scalar()
    # The ranking window sees only the k rows that survived the top-k.
    ranked = Window.orderBy(F.desc("attempts"), F.asc("hostname"))
    return top.select(
        F.row_number().over(ranked).alias("rank"),
        "hostname",
        "attempts",
        (F.col("attempts") / total).alias("share"),
    )


def approx_unique_urls(fetch_log: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct URLs attempted and fetched per run, estimated with HyperLogLog++.

    Runs whose estimate is under ``exact_below`` are recounted exactly, so
    small counts carry no estimation error; large runs stay one pass.
    """
    ok = F.col("error").isNull()
    estimate = fetch_log.groupBy("run_id").agg(
        F.approx_count_distinct("url", rsd).alias("attempted_est"),
        F.approx_count_distinct(F.when(ok, F.col("url")), rsd).alias("fetched_est"),
    )
    small = estimate.where(
        (F.col("attempted_est") < exact_below) | (F.col("fetched_est") < exact_below)
    ).select("run_id")
    exact = (
        fetch_log.join(small, "run_id", "left_semi")
        .groupBy("run_id")
        .agg(
            F.count_distinct("url").alias("attempted_exact"),
            F.count_distinct(F.when(ok, F.col("url"))).alias("fetched_exact"),
        )
    )
    return estimate.join(exact, "run_id", "left").select(
        "run_id",
        F.when(F.col("attempted_est") < exact_below, F.col("attempted_exact"))
        .otherwise(F.col("attempted_est"))
        .cast("long")
        .alias("attempted_urls"),
        F.when(F.col("fetched_est") < exact_below, F.col("fetched_exact"))
        .otherwise(F.col("fetched_est"))
        .cast("long")
        .alias("fetched_urls"),
    )


def repeat_attempts(fetch_log: DataFrame) -> DataFrame:
    """URLs a run attempted more than once, with their depths and whether any attempt succeeded."""
    log = dedup_log(fetch_log)
    return (
        log.groupBy("run_id", "url")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.sort_array(F.collect_set("depth")).alias("depths"),
            F.bool_or(F.col("error").isNull()).alias("any_success"),
        )
        .where(F.col("attempts") >= 2)
    )


def status_mix(fetch_log: DataFrame) -> DataFrame:
    """Fetched pages per run and HTTP status class (4xx and 5xx pages are fetched pages)."""
    s = F.col("status")
    status_class = (
        F.when(s.isNull(), F.lit("unknown"))
        .when((s >= 100) & (s <= 599), F.concat((s / 100).cast("int").cast("string"), F.lit("xx")))
        .otherwise(F.lit("other"))
    )
    log = dedup_log(fetch_log).where(F.col("error").isNull()).withColumn("status_class", status_class)
    return log.groupBy("run_id", "status_class").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_distinct("url").alias("unique_urls"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("bytes"),
    )


def crawl_rates(fetch_log: DataFrame, width: str = "1 minute") -> DataFrame:
    """Error rate and exchange rate per run and tumbling time bucket."""
    log = dedup_log(fetch_log)
    return (
        log.groupBy("run_id", F.window("ts", width).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("error").isNotNull()).alias("_errors"),
            F.count_if(F.col("exchanged")).alias("_exchanged"),
        )
        .select(
            "run_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "attempts",
            (F.col("_errors") / F.col("attempts")).alias("error_rate"),
            (F.col("_exchanged") / F.col("attempts")).alias("exchange_rate"),
        )
    )


def coverage_growth(fetch_log: DataFrame) -> DataFrame:
    """Cumulative distinct successfully fetched URLs of each run by minute.

    Only distinct values and minimums are used, which repeated log records
    cannot change, so the log is not deduplicated first (no extra shuffle).
    """
    log = fetch_log.withColumn("minute", F.date_trunc("minute", "ts"))
    minutes = log.select("run_id", "minute").distinct()
    covered = (
        log.where(F.col("error").isNull())
        .groupBy("run_id", "url")
        .agg(F.min("ts").alias("first_ok"))
        .groupBy("run_id", F.date_trunc("minute", "first_ok").alias("minute"))
        .agg(F.count(F.lit(1)).alias("new_urls"))
    )
    running = Window.partitionBy("run_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return (
        minutes.join(covered, ["run_id", "minute"], "left")
        .withColumn("new_urls", F.coalesce("new_urls", F.lit(0)).cast("long"))
        .withColumn("cum_urls", F.sum("new_urls").over(running).cast("long"))
    )


def late_arrivals(fetch_log: DataFrame) -> DataFrame:
    """Per run: rows whose timestamp is earlier than some row logged before them, and by how much."""
    log = dedup_log(fetch_log).select("run_id", "event_id", "ts")
    scanned = with_running_max_before(log, ["run_id"], ["event_id"], "ts", "prev_max_ts")
    late = F.col("prev_max_ts") > F.col("ts")
    lateness = F.floor((F.unix_micros("prev_max_ts") - F.unix_micros("ts")) / F.lit(1000)).cast("long")
    return scanned.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, lateness)).alias("max_lateness_ms"),
    )


def politeness_violations(fetch_log: DataFrame, delay_ms: int = 200) -> DataFrame:
    """Attempts that hit a hostname within ``delay_ms`` of the previous attempt to it in the run."""
    log = dedup_log(fetch_log).select("event_id", "run_id", "ts", hostname("url").alias("hostname"))
    scanned = with_previous_row(log, ["run_id", "hostname"], ["ts", "event_id"], ["ts"])
    gap = F.floor((F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1000)).cast("long")
    diff_us = F.unix_micros("ts") - F.unix_micros("prev_ts")
    return scanned.where(F.col("prev_ts").isNotNull() & (diff_us < F.lit(delay_ms * 1000))).select(
        "event_id", "run_id", "hostname", gap.alias("gap_ms")
    )


def run_overlap(fetch_log: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Overlap of the fetched URL sets of every ordered pair of runs in one experiment.

    URLs are grouped by the set of runs that fetched them, so the pair counts
    are computed on one row per distinct run set, not one row per URL and pair.
    The only pairs ever formed are pairs of runs within one experiment (the
    report's own rows), from the run table and the run sets; their number
    grows with the runs of an experiment, never with the URLs.
    """
    runs = crawl_runs.select("run_id", "experiment")
    fetched = (
        fetch_log.where(F.col("error").isNull()).select("run_id", "url").distinct().join(runs, "run_id")
    )
    sizes = fetched.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    run_sets = (
        fetched.groupBy("experiment", "url")
        .agg(F.sort_array(F.collect_set("run_id")).alias("members"))
        .groupBy("experiment", "members")
        .agg(F.count(F.lit(1)).alias("n_urls"))
    )
    common = (
        run_sets.select("experiment", "members", "n_urls", F.explode("members").alias("run_a"))
        .select("experiment", "run_a", "n_urls", F.explode("members").alias("run_b"))
        .where(F.col("run_a") != F.col("run_b"))
        .groupBy("experiment", "run_a", "run_b")
        .agg(F.sum("n_urls").alias("common"))
    )
    pairs = (
        runs.withColumnRenamed("run_id", "run_a")
        .join(runs.withColumnRenamed("run_id", "run_b"), "experiment")
        .where(F.col("run_a") != F.col("run_b"))
    )
    size_a = sizes.select(F.col("run_id").alias("run_a"), F.col("n").alias("n_a"))
    size_b = sizes.select(F.col("run_id").alias("run_b"), F.col("n").alias("n_b"))
    c = F.coalesce("common", F.lit(0)).cast("long")
    na = F.coalesce("n_a", F.lit(0)).cast("long")
    nb = F.coalesce("n_b", F.lit(0)).cast("long")
    return (
        pairs.join(common, ["experiment", "run_a", "run_b"], "left")
        .join(size_a, "run_a", "left")
        .join(size_b, "run_b", "left")
        .select(
            "experiment",
            "run_a",
            "run_b",
            c.alias("common"),
            (na - c).alias("only_a"),
            F.try_divide(c.cast("double"), (na + nb - c).cast("double")).alias("jaccard"),
        )
    )


def mark_visited(fetch_log: DataFrame) -> DataFrame:
    """Every attempted URL of each run, failures included, at its smallest depth."""
    return fetch_log.groupBy("run_id", "url").agg(F.min("depth").alias("depth"))


def drop_visited(fetch_log: DataFrame) -> DataFrame:
    """Links a run discovered but never attempted, at their smallest discovery depth.

    Only minimums and distinct counts are used, which repeated log records
    cannot change, so the log is not deduplicated first (no extra shuffle).
    """
    candidates = (
        fetch_log.where(F.col("links").isNotNull())
        .select("run_id", "event_id", (F.col("depth") + 1).alias("depth"), F.explode("links").alias("url"))
        .where(F.col("url").isNotNull())
    )
    # Distinct first: repeated attempts collapse map-side before the shuffle.
    attempted = fetch_log.select("run_id", "url").where(F.col("url").isNotNull()).distinct()
    return (
        candidates.join(attempted, ["run_id", "url"], "left_anti")
        .groupBy("run_id", "url")
        .agg(F.min("depth").cast("int").alias("depth"), F.count_distinct("event_id").alias("n_sources"))
    )


def host_outages(fetch_log: DataFrame, min_failures: int = 3) -> DataFrame:
    """Unbroken stretches of at least ``min_failures`` failed attempts at a hostname, over all runs.

    Rows of a hostname are told apart by how many of its attempts succeeded
    before them: a stretch of failures and the success that ends it share that
    number. It is counted in blocks, so a busy site is spread over many tasks,
    and a long outage is summed up before it is shuffled. Attempts that sent
    nothing (``bad_request``) are left out.
    """
    sent = dedup_log(fetch_log).where(F.coalesce(F.col("error") != "bad_request", F.lit(True)))
    rows = sent.select(
        hostname("url").alias("hostname"), "ts", "event_id", "run_id", F.col("error").isNull().cast("long").alias("answered")
    )
    counted = with_running_sum_before(rows, ["hostname"], ["ts", "event_id"], "answered", "stretch")
    failed = F.col("answered") == 0
    at = F.when(failed, F.struct("ts", "event_id"))
    per_run = counted.groupBy("hostname", "stretch", "run_id").agg(
        F.min(at).alias("first"),
        F.max(at).alias("last"),
        F.min(F.when(~failed, F.col("ts"))).alias("recovered_at"),
        F.count_if(failed).alias("failures"),
    )
    return (
        per_run.groupBy("hostname", "stretch")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.min("recovered_at").alias("recovered_at"),
            F.sum("failures").alias("failures"),
            F.count_if(F.col("failures") > 0).alias("runs"),
        )
        .where(F.col("failures") >= min_failures)
        .select(
            F.col("first.event_id").alias("first_event_id"),
            "hostname",
            F.col("first.ts").alias("started_at"),
            F.col("last.ts").alias("last_failed_at"),
            "recovered_at",
            "failures",
            "runs",
        )
    )
