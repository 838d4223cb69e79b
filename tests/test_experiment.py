"""The logged scaling experiment against a plain simulation of its workers."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from compare import data_dir
from crawlkit import jobs
from crawlkit.plans import experiment
from test_crawl import _partition, model_crawl

START = dt.datetime(2026, 3, 9)


def simulated_log(base):
    """(run, url, depth, worker, exchanged, ms since the start) of every attempt, one worker after the other."""
    web = {r["url"]: r for r in pq.read_table(f"{base}/web_snapshot.parquet").to_pylist()}
    seeds = pq.read_table(f"{base}/start_urls.parquet").to_pylist()
    queues = defaultdict(list)
    errors = {}
    for n in (2, 4):
        for (list_id, url), (depth, error, exchanged) in model_crawl(base, n).items():
            errors[url] = error
            queues[f"{list_id}/parallel-{n}", depth, _partition(url, n)].append((url, url, exchanged))
    for s in seeds:
        if s["url"] is not None:
            queues[f"{s['list_id']}/serial", 0, 0].append(((s["list_pos"], s["start_id"]), s["url"], False))
    log, free = Counter(), defaultdict(int)
    for depth in range(3):
        ends = defaultdict(int)
        for (run, _, worker), queue in ((k, q) for k, q in queues.items() if k[1] == depth):
            clock = free[run]
            for _, url, exchanged in sorted(queue, key=lambda a: a[0] if isinstance(a[0], tuple) else a[0].encode()):
                log[run, url, depth, worker, exchanged, clock] += 1
                error = errors[url]
                clock += (web[url]["latency_ms"] or 0) + 200 if error is None else 10_000 if error == "timeout" else 0
            ends[run] = max(ends[run], clock)
        free.update(ends)
    return log, free


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_log_equals_a_simulation(spark, base):
    rows = jobs.crawl_run_log(spark, base).collect()
    found = Counter(
        (r.run_id, r.url, r.depth, r.partition_id, r.exchanged, round((r.ts.timestamp() - START.replace(tzinfo=dt.timezone.utc).timestamp()) * 1000))
        for r in rows
    )
    assert found == simulated_log(base)[0]
    assert len({r.event_id for r in rows}) == len(rows)
    assert all(r.links == [] for r in rows if r.run_id.endswith("/serial"))


def test_experiment_agrees_with_its_written_tables(spark, base):
    rows = {r.run_id: r for r in jobs.crawl_experiment(spark, base).collect()}
    _, ends = simulated_log(base)
    assert {run: r.total_time_ms for run, r in rows.items()} == {run: ends.get(run, 0) for run in rows}
    assert set(ends) <= set(rows) and len(rows) % 3 == 0
    for run, r in rows.items():
        other = rows[f"{r.experiment}/parallel-2"]
        assert run.endswith("/serial") or r.unique_urls == other.unique_urls
        assert r.any_faster == other.any_faster


def test_reports_read_the_written_experiment(spark, base):
    folder = jobs._experiment(spark, base)
    report = {r.run_id: r.work_speedup for r in jobs.experiment_report(spark, folder).collect()}
    whole = {r.run_id: r.work_speedup for r in experiment.experiment_results(spark, folder).collect()}
    assert report and all(whole[run] == speedup for run, speedup in report.items())
