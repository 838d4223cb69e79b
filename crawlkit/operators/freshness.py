"""How often to fetch each page again, so that a stored snapshot stays as fresh as a budget of fetches allows.

A page that changes ``r`` times a day and is fetched ``f`` times a day is
current for the share ``f/r * (1 - exp(-r/f))`` of the time. The sum over all
pages is largest when one more fetch would gain the same everywhere it is made:
``1 - (1 + s) * exp(-s) = price * r`` with ``s = r/f``. So one number, the
price, fixes all frequencies. It is found by summing the fetches for many prices
in one pass over the distinct rates, and again between the two that enclose the
budget. Pages with ``price * r >= 1`` change too fast to be worth a fetch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit.operators.history import captures_with_changes
from crawlkit.plans.ordered import with_running_sum_before

#: Prices compared in one pass, and how exactly the last one is known.
PRICES = 64
EXACT = 1e-13
_DAY = 86_400_000_000


def change_rates(web: DataFrame, responses: DataFrame) -> DataFrame:
    """``changes_per_day`` of each URL, estimated from its captures; null where they tell nothing."""
    seen = captures_with_changes(web, responses).groupBy("url").agg(
        (F.count(F.lit(1)) - 1).alias("n"),
        (F.sum("new") - 1).alias("x"),
        ((F.unix_micros(F.max("at")) - F.unix_micros(F.min("at"))) / _DAY).alias("days"),
    )
    rate = F.log((F.col("n") + 0.5) / (F.col("n") - F.col("x") + 0.5)) * F.col("n") / F.col("days")
    return seen.select("url", F.when((F.col("n") > 0) & (F.col("days") > 0), rate).alias("changes_per_day"))


def fetches_at(price: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Fetches a day for rates above 0 at a price; both are arrays that fit together."""
    gain = price * rate
    low, high = np.full(gain.shape, 1e-9), np.full(gain.shape, 800.0)
    for _ in range(70):  # halves the range of s in its logarithm
        middle = np.sqrt(low * high)
        below = -np.expm1(-middle) - middle * np.exp(-middle) < gain
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return np.where(gain < 1, rate / np.sqrt(low * high), 0.0)


def _total_fetches(rates: DataFrame, prices: np.ndarray) -> np.ndarray:
    """Fetches a day of all pages together, for each price."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rate, pages = (batch.column(name).to_numpy() for name in ("rate", "pages"))
            sums = [float((fetches_at(price, rate) * pages).sum()) for price in prices]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(prices)), pa.int32()), pa.array(sums, pa.float64())], ["at", "fetches"])

    found = rates.mapInArrow(run, "at int, fetches double").groupBy("at").agg(F.sum("fetches")).collect()
    totals = np.zeros(len(prices))
    for at, fetches in found:
        totals[at] = fetches
    return totals


def best_price(rates: DataFrame, budget: float) -> float:
    """The price at which pages with the given ``rate`` (above 0) take just the budget of fetches."""
    slowest = rates.agg(F.min("rate")).first()[0]
    if slowest is None:
        return 1.0
    low, high = 1e-24 / slowest, 1 / slowest
    while high / low > 1 + EXACT:
        prices = np.geomspace(low, high, PRICES)
        enough = int((_total_fetches(rates, prices) > budget).sum())  # totals fall as prices rise
        new = prices[max(enough - 1, 0)], prices[min(enough, PRICES - 1)]
        if new == (low, high):
            break
        low, high = new
    return float(high)


def median_rate(known: DataFrame) -> float:
    """The lower median of ``rate`` over all ``pages``, 1 without any; found by running sums in blocks."""
    total = known.agg(F.sum("pages")).first()[0]
    if not total:
        return 1.0
    placed = with_running_sum_before(known.withColumn("_all", F.lit(0)), ["_all"], ["rate"], "pages", "before")
    return placed.where(2 * (F.col("before") + F.col("pages")) >= total).agg(F.min("rate")).first()[0]


def recrawl_plan(rates: DataFrame, work_path: str, share: float = 1 / 7) -> DataFrame:
    """``fetches_per_day`` and expected ``freshness`` of each URL, for a budget of ``share`` fetches a day and URL.

    URLs without a rate of their own get the median of the others. Pages that
    never changed need no fetch.
    """
    spark = rates.sparkSession
    rates.write.mode("overwrite").parquet(f"{work_path}/rates")
    rates = spark.read.parquet(f"{work_path}/rates")
    known = rates.where("changes_per_day is not null").groupBy(F.col("changes_per_day").alias("rate")).agg(F.count(F.lit(1)).alias("pages"))
    whole = rates.fillna({"changes_per_day": median_rate(known)})
    distinct = whole.where("changes_per_day > 0").groupBy(F.col("changes_per_day").alias("rate")).agg(F.count(F.lit(1)).alias("pages"))
    distinct.write.mode("overwrite").parquet(f"{work_path}/distinct")
    price = best_price(spark.read.parquet(f"{work_path}/distinct"), share * rates.count())

    @F.pandas_udf(T.DoubleType())
    def fetches(rate: pd.Series) -> pd.Series:
        return pd.Series(np.where(rate > 0, fetches_at(price, np.maximum(rate, 1e-300)), 0.0))

    r, f = F.col("changes_per_day"), F.col("fetches_per_day")
    current = F.when(r == 0, 1.0).when(f == 0, 0.0).otherwise(-f / r * F.expm1(-r / f))
    return whole.withColumn("fetches_per_day", fetches("changes_per_day")).withColumn("freshness", current)
