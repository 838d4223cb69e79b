"""Ready-to-run jobs: each takes a session and a folder of input tables.

Every function here reads the crawler's Parquet tables from ``base_dir``,
runs one analysis with its documented defaults and returns the result as a
DataFrame. Jobs that must materialise state (crawls, ingests, upserts,
streams) write under the session's checkpoint directory and return what they
wrote, read back. Jobs over crawlable or selected links read the snapshot's
shared link index, which the first of them builds there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.functions.urls import partition_of
from crawlkit.operators import coverage, fetch, freshness, graph, history, links, log_reports, metrics, redirects, responses, search, sharding
from crawlkit.plans import crawl as crawl_plan
from crawlkit.plans import experiment as experiment_plan
from crawlkit.plans import http_crawl as http_plan
from crawlkit.plans import priority_crawl as priority_plan
from crawlkit.sources import http as http_source
from crawlkit.plans.storage import files_fingerprint
from crawlkit.session import prepare_session, resumable_path, scratch_path
from crawlkit.sinks import tables as sinks
from crawlkit.sinks import warc
from crawlkit.sources.tables import API_LOG, FETCH_LOG, read_table, table_path
from crawlkit.streaming import log_streams

# End of the period the tables cover; tokens expiring before it count as expired.
DATA_PERIOD_END = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, base_dir, name)


# ----------------------------------------------------------------- run metrics


def _metrics(spark, base_dir):
    log = _t(spark, base_dir, "fetch_log")
    runs = _t(spark, base_dir, "crawl_runs")
    return metrics.crawl_metrics(log, runs), runs


def crawl_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _metrics(spark, base_dir)[0]


def work_speedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.work_speedup(*_metrics(spark, base_dir))


def work_multiplier(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.work_multiplier(*_metrics(spark, base_dir))


def projected_speedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.projected_speedup(*_metrics(spark, base_dir))


def exchange_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.exchange_ratio(_metrics(spark, base_dir)[0])


def scaling_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.scaling_verdict(*_metrics(spark, base_dir))


def scaling_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.scaling_efficiency(*_metrics(spark, base_dir))


def experiment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.experiment_report(*_metrics(spark, base_dir))


# ----------------------------------------------------------------- fetch-log reports


def _log(spark, base_dir):
    return _t(spark, base_dir, "fetch_log")


def domain_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.domain_distribution(_log(spark, base_dir))


def depth_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.depth_profile(_log(spark, base_dir))


def partition_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.partition_load(_log(spark, base_dir), _t(spark, base_dir, "crawl_runs"))


def host_error_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.host_error_rates(_log(spark, base_dir))


def heavy_hitter_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.heavy_hitter_hosts(_log(spark, base_dir), k=20)


def approx_unique_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.approx_unique_urls(_log(spark, base_dir))


def repeat_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.repeat_attempts(_log(spark, base_dir))


def status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.status_mix(_log(spark, base_dir))


def crawl_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.crawl_rates(_log(spark, base_dir), "1 minute")


def coverage_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.coverage_growth(_log(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.late_arrivals(_log(spark, base_dir))


def politeness_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.politeness_violations(_log(spark, base_dir), delay_ms=200)


def host_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.host_outages(_log(spark, base_dir), min_failures=3)


def balanced_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sharding.balanced_partitions(_log(spark, base_dir), n=4)


def run_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.run_overlap(_log(spark, base_dir), _t(spark, base_dir, "crawl_runs"))


def mark_visited(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.mark_visited(_log(spark, base_dir))


def drop_visited(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_reports.drop_visited(_log(spark, base_dir))


# ----------------------------------------------------------------- API log


def classify_logins(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.classify_logins(_t(spark, base_dir, "api_log")).select(
        "request_id", "outcome", "success", "has_token"
    )


def triage_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.triage_responses(_t(spark, base_dir, "api_log")).select(
        "request_id", "status", "category", "n_bytes", "preview"
    )


def api_endpoint_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.api_endpoint_health(_t(spark, base_dir, "api_log"))


# ----------------------------------------------------------------- seeds and fetching


def seed_frontier(spark: SparkSession, base_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Seeds without a URL can't become jobs: they are written to ``rejected_path`` with the reason."""
    seeds = _t(spark, base_dir, "start_urls")
    rejected_path = rejected_path or f"{scratch_path(spark, 'seed-frontier')}/rejected"
    sinks.add_to_quarantine(fetch.rejected_seeds(seeds), rejected_path)
    return fetch.seed_frontier(seeds)


def fetch_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.fetch_snapshot(_t(spark, base_dir, "start_urls"), _index(spark, base_dir))


def seed_only_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.seed_only_fetch(_t(spark, base_dir, "start_urls"), _index(spark, base_dir))


def seed_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return fetch.seed_quality(_t(spark, base_dir, "start_urls"), _t(spark, base_dir, "web_snapshot"))


def build_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.build_requests(_t(spark, base_dir, "start_urls"), _t(spark, base_dir, "site_tokens")).select(
        "start_id", "url", "origin", "headers", "has_token"
    )


def token_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.token_coverage(
        _t(spark, base_dir, "start_urls"), _t(spark, base_dir, "site_tokens"), DATA_PERIOD_END
    )


def seed_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return sharding.seed_distribution(_t(spark, base_dir, "start_urls"), n=4)


def politeness_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    frontier = fetch.seed_frontier(_t(spark, base_dir, "start_urls"))
    return sharding.politeness_plan(frontier, n=4, delay_ms=200, by="partition_id")


# ----------------------------------------------------------------- link tables


def _web(spark, base_dir):
    return _t(spark, base_dir, "web_snapshot")


def extract_anchors(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.extract_anchors(_web(spark, base_dir))


def resolve_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.resolve_links(_web(spark, base_dir))


def _index(spark, base_dir):
    """The snapshot's shared link index: pages are parsed once for every link report."""
    return crawl_plan.shared_link_index(_web(spark, base_dir))


def _crawlable(spark, base_dir):
    return links.index_crawlable_edges(_index(spark, base_dir))


def _selected(spark, base_dir):
    return links.index_selected_edges(_index(spark, base_dir))


def filter_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return _crawlable(spark, base_dir).select("src_url", "pos", "href", "dst_url")


def classify_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return _crawlable(spark, base_dir).select("src_url", "pos", "dst_url", "is_internal")


def select_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return _selected(spark, base_dir).select("src_url", "pos", "dst_url", "is_internal", "slot")


def selection_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    return links.selection_loss(_web(spark, base_dir))


def page_results(spark: SparkSession, base_dir: str) -> DataFrame:
    fetched = fetch.apply_fetch_rule(_index(spark, base_dir))
    chosen = F.transform(links.budgeted_links(F.col("crawlable")), lambda s: s["dst_url"])
    empty = F.array().cast("array<string>")
    return fetched.select(
        "url",
        partition_of("url", 4).alias("partition_id"),
        "status",
        "n_bytes",
        "error",
        F.when(F.col("error").isNull(), chosen).otherwise(empty).alias("links"),
    )


def assign_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sharding.assign_partitions(_web(spark, base_dir).select("url"), n=4)


def exchanged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return sharding.exchanged_urls(_selected(spark, base_dir), n=4)


def exchange_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return sharding.exchange_matrix(_selected(spark, base_dir), n=4)


def host_link_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.host_link_graph(_crawlable(spark, base_dir))


def inlink_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.inlink_counts(_crawlable(spark, base_dir), _web(spark, base_dir), k=100)


def dangling_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.dangling_links(_crawlable(spark, base_dir), _web(spark, base_dir))


def broken_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.broken_links(_selected(spark, base_dir), _web(spark, base_dir))


def latency_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.latency_profile(_web(spark, base_dir))


def approx_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.approx_latency_quantiles(_web(spark, base_dir))


def link_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    web = _web(spark, base_dir)
    work = scratch_path(spark, "pagerank")
    index = crawl_plan.shared_link_index(web)
    crawlable = index.select(F.col("url").alias("src_url"), F.inline("crawlable")).select("src_url", "dst_url")
    edges = graph.snapshot_edges(crawlable, web)
    return graph.pagerank(edges, web.select("url"), f"{work}/iterations")


def _followed_links(index, work):
    """Distinct links between stored pages, from pages that answer in time."""
    edges = (
        index.where(~(F.col("latency_ms") > 10_000) | F.col("latency_ms").isNull())
        .select(F.col("url").alias("src_url"), F.inline("crawlable"))
        .select("src_url", "dst_url")
        .join(index.select(F.col("url").alias("dst_url")), "dst_url", "left_semi")
        .distinct()
    )
    edges.write.mode("overwrite").parquet(f"{work}/edges")
    return index.sparkSession.read.parquet(f"{work}/edges")


def reachability_hops(spark: SparkSession, base_dir: str) -> DataFrame:
    seeds = _t(spark, base_dir, "start_urls")
    work = scratch_path(spark, "reachability")
    index = _index(spark, base_dir)
    edges = _followed_links(index, work)
    known = seeds.select("list_id", "url").where(F.col("url").isNotNull()).distinct()
    return graph.reachability(known.join(index.select("url"), "url", "left_semi"), edges, f"{work}/bfs")


def missing_seeds(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, "missing-seeds")
    index = _index(spark, base_dir)
    links = _followed_links(index, work)
    return coverage.missing_seeds(index.select("url"), links, _t(spark, base_dir, "start_urls"), f"{work}/groups")


def search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return search.write_search_index(_web(spark, base_dir), scratch_path(spark, "search-index"))


# ----------------------------------------------------------------- crawls


def _crawl(spark, base_dir, name, firewall=False, n=4):
    web = _web(spark, base_dir)
    seeds = _t(spark, base_dir, "start_urls")
    work = scratch_path(spark, name)
    index = crawl_plan.shared_link_index(web)
    return crawl_plan.crawl(seeds, index, f"{work}/crawl", n=n, firewall=firewall), (seeds, index, work)


def snapshot_crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carries on after the last finished level if it was stopped, also in a new session."""
    web, seeds = _web(spark, base_dir), _t(spark, base_dir, "start_urls")
    inputs = files_fingerprint(web) + files_fingerprint(seeds)
    folder = resumable_path(spark, "snapshot-crawl", inputs, n=4)
    return crawl_plan.crawl(seeds, crawl_plan.shared_link_index(web), folder, n=4, by_list=True)


def crawl_depth_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl_plan.depth_summary(_crawl(spark, base_dir, "depth-summary")[0])


def firewall_crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    result = _crawl(spark, base_dir, "firewall-crawl", firewall=True)[0]
    return result.select("list_id", "url", "depth", "partition_id", "exchanged", "status", "n_bytes", "error")


def firewall_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    full, (seeds, index, work) = _crawl(spark, base_dir, "firewall-loss")
    walled = crawl_plan.crawl(seeds, index, f"{work}/firewall", n=4, firewall=True)
    return crawl_plan.firewall_loss(full, walled)


def crawl_coverage_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    results, (seeds, _, _) = _crawl(spark, base_dir, "coverage-gain")
    return crawl_plan.coverage_gain(results, fetch.seed_only_fetch(seeds, _index(spark, base_dir)))


def exchange_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    return crawl_plan.exchanges_by_partition_count(_crawl(spark, base_dir, "exchange-scaling")[0], (1, 2, 4, 8))


def _experiment(spark, base_dir):
    """A folder with the log and the run table of an experiment with every seed list."""
    _, (seeds, index, work) = _crawl(spark, base_dir, "experiment")
    results = crawl_plan.read_timed_results(spark, f"{work}/crawl")
    experiment_plan.write_experiment(seeds, results, index, DATA_PERIOD_END, f"{work}/logged")
    return f"{work}/logged"


def crawl_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return _log(spark, _experiment(spark, base_dir))


def crawl_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return experiment_plan.experiment_results(spark, _experiment(spark, base_dir))


def priority_crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    seeds = _t(spark, base_dir, "start_urls")
    return priority_plan.priority_crawl(seeds, _index(spark, base_dir), scratch_path(spark, "priority-crawl"))


def expand_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    seeds = _t(spark, base_dir, "start_urls")
    return crawl_plan.first_expansion(seeds, _index(spark, base_dir), n=4)


def fetch_http(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = responses.with_request_headers(_t(spark, base_dir, "start_urls").select("url").distinct(), _t(spark, base_dir, "site_tokens"))
    return http_source.fetch_http(requests, f"{scratch_path(spark, 'fetch-http')}/responses", n=4)


def http_crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    seeds = _t(spark, base_dir, "start_urls")
    return http_plan.http_crawl(seeds, _t(spark, base_dir, "site_tokens"), scratch_path(spark, "http-crawl"), n=4)


# ----------------------------------------------------------------- recorded responses


def redirect_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return redirects.follow_redirects(_t(spark, base_dir, "recorded_responses"), scratch_path(spark, "redirects"))


def continue_crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    recorded = _t(spark, base_dir, "recorded_responses")
    return redirects.plan_next_fetches(drop_visited(spark, base_dir), recorded, scratch_path(spark, "continue-crawl"))


# ----------------------------------------------------------------- responses


def decode_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.decode_responses(_t(spark, base_dir, "encoded_responses"))


def encoding_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.encoding_report(_t(spark, base_dir, "encoded_responses"))


def page_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.page_history(_web(spark, base_dir), _t(spark, base_dir, "encoded_responses"))


def recrawl_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    rates = freshness.change_rates(_web(spark, base_dir), _t(spark, base_dir, "encoded_responses"))
    return freshness.recrawl_plan(rates, scratch_path(spark, "recrawl-plan"))


# ----------------------------------------------------------------- sinks


def fetch_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, "fetch-log-ingest")
    return sinks.ingest_fetch_log(_log(spark, base_dir), f"{work}/clean", f"{work}/quarantine")


def api_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, "api-log-ingest")
    return sinks.ingest_api_log(_t(spark, base_dir, "api_log"), f"{work}/classified", f"{work}/quarantine")


def crawl_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, "crawl-log")
    lines = sinks.crawl_log_lines(_log(spark, base_dir))
    sinks.write_crawl_log(lines, f"{work}/lines", "parquet")
    # Run ids such as 007 are folder names here, and would come back as numbers without the schema.
    return spark.read.schema(lines.schema).parquet(f"{work}/lines").select("event_id", "run_id", "depth", "line")


def visited_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, "visited")
    return sinks.merge_visited(_log(spark, base_dir), f"{work}/visited")


def snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, "snapshot")
    return sinks.merge_snapshot(_web(spark, base_dir), _t(spark, base_dir, "encoded_responses"), f"{work}/snapshot")


def warc_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return warc.export_warc(_t(spark, base_dir, "encoded_responses"), scratch_path(spark, "warc"))


# ----------------------------------------------------------------- streams


def _log_stream(spark, base_dir, name="fetch_log", schema=FETCH_LOG):
    prepare_session(spark)
    return log_streams.read_stream(spark, table_path(base_dir, name) + "*", schema)


def _stream_folder(spark, base_dir, name, table="fetch_log"):
    """Where a stream over a table keeps its result and checkpoint; a stopped one carries on there."""
    return resumable_path(spark, name, files_fingerprint(_t(spark, base_dir, table)))


def stream_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    work = _stream_folder(spark, base_dir, "stream-metrics")
    for q in log_streams.metrics_streams(_log_stream(spark, base_dir), f"{work}/out", f"{work}/checkpoints"):
        log_streams.run_to_completion(q)
    return log_streams.read_metrics(spark, f"{work}/out")


def stream_crawl_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    work = _stream_folder(spark, base_dir, "stream-rates")
    log_streams.run_to_completion(
        log_streams.rates_stream(_log_stream(spark, base_dir), f"{work}/out", f"{work}/checkpoint")
    )
    return log_streams.read_rates(spark, f"{work}/out")


def stream_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    work = _stream_folder(spark, base_dir, "stream-frontier")
    log_streams.run_to_completion(
        log_streams.frontier_stream(_log_stream(spark, base_dir), f"{work}/out", f"{work}/checkpoint")
    )
    return spark.read.parquet(f"{work}/out").select("run_id", "url", "partition_id", "first_depth")


def stream_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    work = _stream_folder(spark, base_dir, "stream-activity")
    log_streams.run_to_completion(
        log_streams.activity_stream(_log_stream(spark, base_dir), f"{work}/out", f"{work}/checkpoint")
    )
    return log_streams.read_activity(spark, f"{work}/out")


def stream_partition_load(spark: SparkSession, base_dir: str) -> DataFrame:
    work = _stream_folder(spark, base_dir, "stream-partitions")
    log_streams.run_to_completion(
        log_streams.partition_load_stream(_log_stream(spark, base_dir), f"{work}/out", f"{work}/checkpoint")
    )
    return log_streams.read_current(spark, f"{work}/out", log_streams.PARTITION_KEYS)


def stream_login_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    work = _stream_folder(spark, base_dir, "stream-logins", "api_log")
    stream = _log_stream(spark, base_dir, "api_log", API_LOG)
    log_streams.run_to_completion(log_streams.login_outcomes_stream(stream, f"{work}/out", f"{work}/checkpoint"))
    return log_streams.read_current(spark, f"{work}/out", log_streams.LOGIN_KEYS)


def fetch_log_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    work = _stream_folder(spark, base_dir, "stream-ingest")
    for q in log_streams.ingest_streams(
        _log_stream(spark, base_dir), f"{work}/clean", f"{work}/quarantine", f"{work}/checkpoints"
    ):
        log_streams.run_to_completion(q)
    return sinks.read_fetch_log_table(spark, f"{work}/clean")
