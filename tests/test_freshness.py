"""The recrawl plan against the conditions that the best plan meets."""

import math

import pytest

from compare import data_dir
from crawlkit import jobs
from crawlkit.operators.freshness import recrawl_plan


def gain(r, f):
    """What a little more fetching of a page adds to its freshness."""
    return 1 / r if f == 0 else (1 - math.exp(-r / f)) / r - math.exp(-r / f) / f


def check_best(rows):
    changing = [r for r in rows if r.changes_per_day > 0]
    assert sum(r.fetches_per_day for r in rows) == pytest.approx(len(rows) / 7, rel=1e-9)
    fetched = [gain(r.changes_per_day, r.fetches_per_day) for r in changing if r.fetches_per_day > 0]
    assert max(fetched) == pytest.approx(min(fetched), rel=1e-6)
    assert all(gain(r.changes_per_day, 0) <= min(fetched) * (1 + 1e-6) for r in changing if r.fetches_per_day == 0)
    for r in rows:
        f, c = r.fetches_per_day, r.changes_per_day
        assert r.freshness == pytest.approx(1 if c == 0 else 0 if f == 0 else f / c * (1 - math.exp(-c / f)), rel=1e-9)


def test_no_other_plan_is_fresher(spark, tmp_dir):
    """Made-up rates: some unknown, some zero, many equal, and some too fast."""
    rates = [0.0, 0.01, 0.2, 0.2, 0.2, 1.5, 3.0, 40.0, 5000.0, None, None]
    table = spark.createDataFrame([(f"u{i}", r) for i, r in enumerate(rates)], "url string, changes_per_day double")
    rows = recrawl_plan(table, f"{tmp_dir}/plan").collect()
    assert len(rows) == len(rates) and {r.changes_per_day for r in rows if r.url in ("u9", "u10")} == {0.2}
    check_best(rows)
    assert any(r.fetches_per_day == 0 for r in rows if r.changes_per_day > 0)


@pytest.mark.parametrize("rates, fetches", [([], []), ([0.0, 0.0], [0, 0]), ([None], [1 / 7])])
def test_few_pages(spark, tmp_dir, rates, fetches):
    table = spark.createDataFrame([(f"u{i}", r) for i, r in enumerate(rates)], "url string, changes_per_day double")
    assert [r.fetches_per_day for r in recrawl_plan(table, f"{tmp_dir}/plan").collect()] == pytest.approx(fetches)


def test_rates_follow_from_the_history_of_stored_pages(spark):
    base = data_dir("sf0.001")
    rows = {r.url: r for r in jobs.recrawl_plan(spark, base).collect()}
    check_best(list(rows.values()))
    versions = {}
    for r in jobs.page_history(spark, base).select("url", "version", "captures", "valid_from").collect():
        versions.setdefault(r.url, []).append(r)
    assert set(rows) == set(versions)
    for url, found in versions.items():
        n, x = sum(v.captures for v in found) - 1, len(found) - 1
        if n and x == n:  # every capture is a version, so its times are known
            days = (max(v.valid_from for v in found) - min(v.valid_from for v in found)).total_seconds() / 86400
            if days:
                assert rows[url].changes_per_day == pytest.approx(-math.log((n - x + 0.5) / (n + 0.5)) * n / days)
