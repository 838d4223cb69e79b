"""Every job runs on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from crawlkit import jobs

NAMES = [
    n
    for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
]


@pytest.mark.parametrize("name", sorted(NAMES))
def test_job_runs_on_odd_tables(spark, name):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    df = getattr(jobs, name)(spark, base)
    assert df.count() >= 0
