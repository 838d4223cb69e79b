"""Outages and balanced partitions of sites against plain models."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from crawlkit import jobs
from crawlkit.operators import log_reports, sharding
from crawlkit.sources.tables import FETCH_LOG
from link_model import authority


def site(url):
    host = authority(url)
    host = host[: host.rindex(":")] if ":" in host and host[host.rindex(":") + 1 :].isdigit() else host
    return host[1:-1] if host.startswith("[") and host.endswith("]") else host


def log_rows(base):
    return list({r["event_id"]: r for r in pq.read_table(f"{base}/fetch_log.parquet").to_pylist()}.values())


def outages(rows, least=3):
    hosts = defaultdict(list)
    for r in rows:
        if r["error"] != "bad_request":
            hosts[site(r["url"])].append((r["ts"], r["event_id"], r["error"], r["run_id"]))
    for host, attempts in hosts.items():
        stretch = []
        for attempt in [*sorted(attempts), (None, None, None, None)]:
            if attempt[2] is not None:
                stretch.append(attempt)
                continue
            if len(stretch) >= least:
                yield stretch[0][1], host, stretch[0][0], stretch[-1][0], attempt[0], len(stretch), len({a[3] for a in stretch})
            stretch = []


def test_outages_equal_reading_each_site_in_order(spark):
    base = data_dir("sf0.01")
    found = {tuple(r) for r in jobs.host_outages(spark, base).collect()}
    expected = {(a, b, *(t and t.replace(tzinfo=None) for t in times), c, d) for a, b, *times, c, d in outages(log_rows(base))}
    assert {(r[0], r[1], *(t and t.replace(tzinfo=None) for t in r[2:5]), *r[5:]) for r in found} == expected and expected


def made_up_log(spark, urls):
    """One attempt for each URL, all failed but every seventh."""
    rows = [(i, None, f"r{i % 2}", 0, url, 0, False, None, None if i % 7 == 6 else "transport", 0, []) for i, url in enumerate(urls)]
    return spark.createDataFrame(rows, FETCH_LOG).withColumn("ts", F.expr("timestamp_seconds(event_id div 2)"))


def test_an_outage_spans_many_blocks(spark):
    log = made_up_log(spark, ["http://a.example/"] * 700 + ["http://b.example/"] * 2)
    found = log_reports.host_outages(log, min_failures=6).collect()
    assert sorted(r.first_event_id for r in found) == list(range(0, 700, 7))
    assert all(r.failures == 6 and r.runs == 2 and r.recovered_at >= r.last_failed_at for r in found)


def check_balance(rows, n):
    attempts = sorted((r.attempts for r in rows), reverse=True)
    loads = Counter()
    for r in rows:
        loads[r.partition_id] += r.attempts
    assert all(r.partition_attempts == loads[r.partition_id] and 0 <= r.partition_id < n for r in rows)
    bound = max(attempts[0], Fraction(sum(attempts), n) + (attempts[n] if len(attempts) > n else 0))
    assert max(loads.values()) <= bound


def test_no_partition_does_much_more_than_others(spark):
    base = data_dir("sf0.01")
    rows = jobs.balanced_partitions(spark, base).collect()
    assert {r.hostname: r.attempts for r in rows} == Counter(site(r["url"]) for r in log_rows(base))
    check_balance(rows, 4)


@pytest.mark.parametrize("sizes", [[1], [5, 5, 5], [9, 1, 1, 1, 1], [50, 3, 3, 3, 3, 2, 1, 1], None])
def test_balance_of_made_up_sites(spark, sizes):
    sizes = sizes or [random.Random(1).randint(1, 30) for _ in range(40)]
    urls = [f"http://s{i}.example/" for i, size in enumerate(sizes) for _ in range(size)]
    first = sharding.balanced_partitions(made_up_log(spark, urls), n=3).collect()
    assert len(first) == len(sizes)
    check_balance(first, 3)
    again = sharding.balanced_partitions(made_up_log(spark, urls[::-1]).repartition(5), n=3).collect()
    assert set(first) == set(again)
