"""Derived tables are keyed by their inputs and published only when complete."""

import os

from crawlkit.plans.storage import derived_table, input_fingerprint


def test_fingerprint_follows_plan_and_files(spark, tmp_dir):
    src = f"{tmp_dir}/t"
    spark.range(10).write.parquet(src)
    a = input_fingerprint(spark.read.parquet(src))
    assert a == input_fingerprint(spark.read.parquet(src))
    assert a != input_fingerprint(spark.read.parquet(src).where("id > 3"))
    spark.range(5).write.mode("append").parquet(src)
    assert a != input_fingerprint(spark.read.parquet(src))


def test_derived_table_is_built_once(spark, tmp_dir):
    calls = []

    def build():
        calls.append(1)
        return spark.range(7)

    folder = f"{tmp_dir}/derived"
    assert derived_table(spark, folder, build).count() == 7
    assert derived_table(spark, folder, build).count() == 7
    assert len(calls) == 1
    assert len([n for n in os.listdir(folder) if n.startswith("_ready-")]) == 1
