"""Run metrics from the fetch log and comparisons against a serial baseline.

A run's metrics: successful fetches (``total_visited``), distinct successful
URLs (``unique_urls``, U), distinct exchanged URLs (``exchanges``, X), errors
and elapsed time (``total_time_ms``, T). The baseline of an experiment is its
single ``serial`` run; experiments with no or several serial runs have none.
Every ratio divides with ``try_divide``, so a zero or null divisor gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_log(fetch_log: DataFrame) -> DataFrame:
    """Drop repeated log records; records with the same event_id are copies."""
    return fetch_log.dropDuplicates(["event_id"])


def crawl_metrics(fetch_log: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """One row per run in the log or the run table, with counters and elapsed time."""
    log = dedup_log(fetch_log)
    ok = F.col("error").isNull()
    # Two levels instead of two distinct counts in one aggregate (which would
    # copy every log row once per distinct column before the shuffle): first
    # one row per (run, url), partially aggregated map-side, then per run.
    per_url = log.groupBy("run_id", "url").agg(
        F.count_if(ok).alias("_ok"),
        F.count_if(~ok).alias("_errors"),
        F.bool_or(ok).alias("_any_ok"),
        F.bool_or(F.col("exchanged")).alias("_any_exchanged"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
    )
    has_url = F.col("url").isNotNull()
    per_run = per_url.groupBy("run_id").agg(
        F.sum("_ok").alias("total_visited"),
        F.count_if(has_url & F.col("_any_ok")).alias("unique_urls"),
        F.count_if(has_url & F.col("_any_exchanged")).alias("exchanges"),
        F.sum("_errors").alias("errors"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )
    runs = crawl_runs.select("run_id", "workers", "wall_ms")
    span_ms = F.floor((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1000)).cast("long")
    return per_run.join(runs, "run_id", "full").select(
        "run_id",
        "workers",
        F.coalesce("total_visited", F.lit(0)).cast("long").alias("total_visited"),
        F.coalesce("unique_urls", F.lit(0)).cast("long").alias("unique_urls"),
        F.coalesce("exchanges", F.lit(0)).cast("long").alias("exchanges"),
        F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        F.coalesce(F.col("wall_ms"), span_ms).alias("total_time_ms"),
    )


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def with_baseline(metrics: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Each run of the run table with its metrics and its experiment's baseline metrics.

    Adds ``experiment``, ``mode``, ``run_workers``, ``T``, ``U``, ``X`` and
    the baseline's ``Tb``, ``Ub`` (null when the experiment has no baseline)
    and ``has_baseline``.
    """
    runs = crawl_runs.select("run_id", "experiment", "mode", F.col("workers").alias("run_workers"))
    m = metrics.select(
        "run_id",
        F.col("total_time_ms").alias("T"),
        F.col("unique_urls").alias("U"),
        F.col("exchanges").alias("X"),
    )
    serial = crawl_runs.where(F.col("mode") == "serial")
    single = serial.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("n_serial"), F.min("run_id").alias("baseline_run")
    ).where(F.col("n_serial") == 1)
    base = single.join(m.withColumnRenamed("run_id", "baseline_run"), "baseline_run", "left").select(
        "experiment", "baseline_run", F.col("T").alias("Tb"), F.col("U").alias("Ub")
    )
    return (
        runs.join(m, "run_id", "left")
        .join(base, "experiment", "left")
        .withColumn("has_baseline", F.col("baseline_run").isNotNull())
    )


def _ms_per_url() -> Column:
    return _div(F.col("T"), F.greatest(F.col("U"), F.lit(1).cast("long")))


def _work_speedup() -> Column:
    return F.try_divide(_div(F.col("Tb"), F.col("Ub")), _ms_per_url())


def work_speedup(metrics: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Time per unique page and speedup in work per page against the baseline."""
    return with_baseline(metrics, crawl_runs).select(
        "run_id", "experiment", _ms_per_url().alias("ms_per_url"), _work_speedup().alias("work_speedup")
    )


def work_multiplier(metrics: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Page ratio U / Ub and time ratio T / Tb of runs with a baseline."""
    return (
        with_baseline(metrics, crawl_runs)
        .where("has_baseline")
        .select(
            "run_id",
            "experiment",
            _div(F.col("U"), F.col("Ub")).alias("page_ratio"),
            _div(F.col("T"), F.col("Tb")).alias("time_ratio"),
        )
    )


def projected_speedup(metrics: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """For runs that found more pages than the baseline: the baseline's time at its pace, and the speedup."""
    projected = _div(F.col("Tb").cast("double") * F.col("U"), F.col("Ub"))
    return (
        with_baseline(metrics, crawl_runs)
        .where(
            F.col("has_baseline")
            & (F.col("run_id") != F.col("baseline_run"))
            & (F.col("U") > F.col("Ub"))
            & (F.col("Ub") > 0)
        )
        .select(
            "run_id",
            "experiment",
            projected.alias("projected_ms"),
            F.try_divide(projected, F.col("T").cast("double")).alias("projected_speedup"),
        )
    )


def exchange_ratio(metrics: DataFrame) -> DataFrame:
    """Exchanged URLs per unique fetched URL, for every run."""
    return metrics.select(
        "run_id",
        "exchanges",
        "unique_urls",
        _div(F.col("exchanges"), F.greatest(F.col("unique_urls"), F.lit(1).cast("long"))).alias("exchange_ratio"),
    )


def _any_faster(speedups: DataFrame) -> DataFrame:
    return speedups.groupBy("experiment").agg(
        F.count_if(F.col("mode") != "serial").alias("n_runs"),
        F.bool_or(F.when(F.col("mode") != "serial", F.col("work_speedup") > 1.0)).alias("faster"),
    )


def scaling_verdict(metrics: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per experiment: whether some non-serial run beats the baseline in work per page."""
    speedups = with_baseline(metrics, crawl_runs).withColumn("work_speedup", _work_speedup())
    return _any_faster(speedups).select("experiment", "n_runs", "faster")


def scaling_efficiency(metrics: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Classic speedup Tb / T, efficiency per worker and coverage gain against the baseline."""
    speedup = _div(F.col("Tb"), F.col("T"))
    return (
        with_baseline(metrics, crawl_runs)
        .where("has_baseline")
        .select(
            "run_id",
            "experiment",
            F.col("run_workers").alias("workers"),
            speedup.alias("speedup"),
            F.try_divide(speedup, F.col("run_workers").cast("double")).alias("efficiency"),
            _div(F.lit(100) * (F.col("U") - F.col("Ub")), F.col("Ub")).alias("coverage_gain_pct"),
        )
    )


def run_comparison(metrics: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """All ratios of every run, baselines included, against its baseline, with the experiment's verdict."""
    rows = with_baseline(metrics, crawl_runs).withColumn("work_speedup", _work_speedup())
    verdict = _any_faster(rows).select("experiment", F.col("faster").alias("any_faster"))
    speedup = _div(F.col("Tb"), F.col("T"))
    return rows.join(verdict, "experiment", "left").select(
        "run_id",
        "experiment",
        "mode",
        "has_baseline",
        F.col("run_workers").alias("workers"),
        _ms_per_url().alias("ms_per_url"),
        "work_speedup",
        _div(F.col("U"), F.col("Ub")).alias("page_ratio"),
        _div(F.col("T"), F.col("Tb")).alias("time_ratio"),
        _div(F.col("X"), F.greatest(F.col("U"), F.lit(1).cast("long"))).alias("exchange_ratio"),
        speedup.alias("speedup"),
        F.try_divide(speedup, F.col("run_workers").cast("double")).alias("efficiency"),
        _div(F.lit(100) * (F.col("U") - F.col("Ub")), F.col("Ub")).alias("coverage_gain_pct"),
        "any_faster",
    )


def experiment_report(metrics: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """All ratios of each non-serial run against its baseline, with the experiment's verdict."""
    rows = run_comparison(metrics, crawl_runs).where(F.col("has_baseline") & (F.col("mode") != "serial"))
    return rows.drop("mode", "has_baseline")
