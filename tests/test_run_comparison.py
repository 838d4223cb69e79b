"""Run comparison formulas on a hand-built metrics table."""

import pytest

from crawlkit.operators import metrics

RUNS = "run_id string, experiment string, mode string, workers int, start_list string, max_depth int, max_links int, started_at timestamp, wall_ms long"
METRICS = "run_id string, workers int, total_visited long, unique_urls long, exchanges long, errors long, total_time_ms long"


@pytest.fixture()
def tables(spark):
    runs = spark.createDataFrame(
        [
            ("base", "e1", "serial", 1, "l", 0, 5, None, 6330),
            ("p2", "e1", "parallel", 2, "l", 2, 5, None, 32460),
            ("p8", "e1", "parallel", 8, "l", 2, 5, None, 32580),
            ("empty", "e1", "parallel", 4, "l", 2, 5, None, 1000),
            ("z-base", "e2", "serial", 1, "l", 0, 5, None, 100),
            ("z-run", "e2", "parallel", 4, "l", 2, 5, None, 50),
            ("x1", "e3", "serial", 1, "l", 0, 5, None, 10),
            ("x2", "e3", "serial", 1, "l", 0, 5, None, 10),
            ("x3", "e3", "parallel", 2, "l", 2, 5, None, 10),
        ],
        RUNS,
    )
    m = spark.createDataFrame(
        [
            ("base", 1, 5, 5, 0, 0, 6330),
            ("p2", 2, 82, 82, 210, 0, 32460),
            ("p8", 8, 82, 82, 62269594, 0, 32580),
            ("empty", 4, 0, 0, 0, 3, 1000),
            ("z-base", 1, 0, 0, 0, 4, 100),
            ("z-run", 4, 10, 10, 1, 0, 50),
            ("x1", 1, 1, 1, 0, 0, 10),
            ("x2", 1, 1, 1, 0, 0, 10),
            ("x3", 2, 1, 1, 0, 0, 10),
        ],
        METRICS,
    )
    return m, runs


def test_work_speedup(tables):
    rows = {r.run_id: r for r in metrics.work_speedup(*tables).collect()}
    assert rows["base"].ms_per_url == pytest.approx(1266.0)
    assert rows["base"].work_speedup == pytest.approx(1.0)
    assert rows["p2"].ms_per_url == pytest.approx(395.85, abs=0.01)
    assert rows["p2"].work_speedup == pytest.approx(3.198, abs=0.001)
    assert rows["p8"].work_speedup == pytest.approx(3.186, abs=0.001)
    # No pages: the divisor becomes 1.
    assert rows["empty"].ms_per_url == pytest.approx(1000.0)
    # A baseline without pages gives null, as does an experiment with two serial runs.
    assert rows["z-run"].work_speedup is None
    assert rows["x3"].work_speedup is None


def test_ratios_and_verdict(tables):
    mult = {r.run_id: r for r in metrics.work_multiplier(*tables).collect()}
    assert mult["p2"].page_ratio == pytest.approx(16.4)
    assert "x3" not in mult
    proj = {r.run_id: r for r in metrics.projected_speedup(*tables).collect()}
    assert set(proj) == {"p2", "p8"}
    assert proj["p2"].projected_ms == pytest.approx(103812.0)
    ex = {r.run_id: r for r in metrics.exchange_ratio(tables[0]).collect()}
    assert ex["p2"].exchange_ratio == pytest.approx(2.56, abs=0.01)
    assert ex["p8"].exchange_ratio == pytest.approx(759385.29, abs=0.01)
    eff = {r.run_id: r for r in metrics.scaling_efficiency(*tables).collect()}
    assert eff["p2"].efficiency == pytest.approx(0.0975, abs=0.001)
    assert eff["p8"].efficiency == pytest.approx(0.0243, abs=0.001)
    assert eff["z-run"].coverage_gain_pct is None
    verdict = {r.experiment: r for r in metrics.scaling_verdict(*tables).collect()}
    assert verdict["e1"].faster is True and verdict["e1"].n_runs == 3
    assert verdict["e2"].faster is None
    assert verdict["e3"].faster is None
