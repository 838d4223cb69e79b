"""The best-first crawl against a plain one that keeps its whole frontier in a dict."""

import pytest

from compare import data_dir
from crawlkit import jobs
from crawlkit.plans import priority_crawl as plan
from crawlkit.plans.priority_crawl import priority_crawl
from link_model import Pages, fetch_error


def plain_crawl(seeds, pages):
    waiting, done, number = dict.fromkeys(seeds, 0), {}, 0
    while waiting:
        number += 1
        best = sorted(waiting, key=lambda url: (-waiting[url], url.encode()))[: (len(waiting) + 1) // 2]
        for url in best:
            page = pages.by_url.get(url)
            error = fetch_error(url, page)
            done[url] = (number, waiting.pop(url), None if error else page["status"], error)
        for url in best:
            if done[url][3] is None:
                for target in {dst for _, dst, _, _ in pages.selected.get(url, [])} - set(done):
                    waiting[target] = waiting.get(target, 0) + 1
    return done


@pytest.fixture(scope="module")
def world(spark):
    base = data_dir("sf0.001")
    seeds = jobs._t(spark, base, "start_urls")
    return seeds, jobs._index(spark, base), plain_crawl({r.url for r in seeds.collect()}, Pages(base))


def found(results):
    rows = results.collect()
    assert len({r.url for r in rows}) == len(rows)
    return {r.url: (r.round, r.priority, r.status, r.error) for r in rows}


@pytest.mark.parametrize("block", [5, 100_000])
def test_equals_plain_crawl(world, tmp_dir, monkeypatch, block):
    monkeypatch.setattr(plan, "BLOCK", block)
    seeds, index, expected = world
    assert max(priority for _, priority, _, _ in expected.values()) > 2
    assert found(priority_crawl(seeds, index, f"{tmp_dir}/crawl")) == expected


def test_a_stopped_crawl_goes_on(world, tmp_dir, monkeypatch):
    seeds, index, expected = world
    rounds = []

    def stopping(*args):
        rounds.append(1)
        if len(rounds) == 4:
            raise InterruptedError("made up for the test")
        return lookup(*args)

    lookup = plan.lookup_join
    monkeypatch.setattr(plan, "lookup_join", stopping)
    with pytest.raises(InterruptedError):
        priority_crawl(seeds, index, f"{tmp_dir}/crawl")
    assert found(priority_crawl(seeds, index, f"{tmp_dir}/crawl")) == expected
    assert len(rounds) == max(number for number, *_ in expected.values()) + 1


def test_no_seeds(world, tmp_dir):
    seeds, index, _ = world
    nothing = priority_crawl(seeds.where("false"), index, f"{tmp_dir}/crawl")
    assert nothing.collect() == [] and nothing.columns == ["url", "round", "priority", "status", "error"]
