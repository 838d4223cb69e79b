"""Block-wise ordered scans equal the plain window over the whole group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from crawlkit.plans.ordered import with_previous_row, with_row_number


def _table(spark):
    # One group holds most rows, so it is cut into several blocks.
    hot = [("hot", (i * 37) % 1000, f"u{i}") for i in range(1000)]
    cold = [(f"g{j}", i, f"v{i}") for j in range(5) for i in range(3)]
    return spark.createDataFrame(hot + cold, "grp string, k int, url string")


def test_row_number_in_blocks(spark):
    df = _table(spark)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("grp").orderBy("k", "url")).cast("long"))
    got = with_row_number(df, ["grp"], ["k", "url"], "rn", n_blocks=7)
    assert sorted(got.collect()) == sorted(want.collect())


def test_previous_row_in_blocks(spark):
    df = _table(spark)
    w = Window.partitionBy("grp").orderBy("k", "url")
    want = df.withColumn("prev_k", F.lag("k").over(w))
    got = with_previous_row(df, ["grp"], ["k", "url"], ["k"], n_blocks=7)
    assert sorted(got.select("grp", "k", "url", "prev_k").collect()) == sorted(want.collect())
