"""Every query that has reference SQL returns exactly the reference rows.

They are compared on the sf0.01 tables and on the small odd tables (nulls,
repeated rows, repeated keys).
"""

import os

import pytest

from compare import data_dir, diff, duck_rows, normalise, spark_rows
from crawlkit import jobs
from crawlkit.reference_sql import reference_sql

CASES = sorted(reference_sql().items())
SCALES = ["sf0.01", "odd"]


def _base(scale):
    return data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name, sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, name, sql, scale):
    base = _base(scale)
    want_cols, want = duck_rows(sql, base)
    got_cols, got = spark_rows(getattr(jobs, name)(spark, base))
    assert got_cols == want_cols
    a, b = normalise(got), normalise(want)
    assert a == b, diff(a, b)
