"""Crawl a stored web snapshot best pages first.

All seed lists feed one frontier. Its URLs are ordered by the number of fetched
pages that link to them, and each round attempts the better half. So pages that
many others recommend are stored early, wherever a crawl is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.operators.fetch import DEFAULT_TIMEOUT_MS, apply_fetch_rule
from crawlkit.operators.links import budgeted_links
from crawlkit.plans.ordered import with_row_number
from crawlkit.plans.storage import broadcast_hashes_limit, broadcast_rows_limit, cut_to_keys, lookup_join, path_exists

#: A frontier of up to so many URLs is put in order by one task, a larger one in blocks.
BLOCK = 100_000
RESULTS = "url string, priority long, status int, error string, links array<string>, round int"


def priority_crawl(
    seeds: DataFrame, index: DataFrame, out_path: str, max_links: int = 5, external_slots: int = 2,
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
) -> DataFrame:
    """One row per URL attempted, with its ``round`` (from 1) and the ``priority`` it had there.

    ``seeds`` has ``url``; ``index`` is a link index. A URL's priority is the
    number of pages fetched in earlier rounds that select it; ties go to the
    smaller URL. Every URL is attempted once, and the crawl ends when none is
    left. Each round is written, so a crawl that was stopped goes on from its
    last round when called with the same ``out_path``.
    """
    spark = seeds.sparkSession

    def waiting_path(number: int) -> str:
        return f"{out_path}/frontiers/{number}"

    if not path_exists(spark, f"{waiting_path(1)}/_SUCCESS"):
        first = seeds.select("url").where("url is not null").distinct().withColumn("priority", F.lit(0).cast("long"))
        first.write.mode("overwrite").parquet(waiting_path(1))
    number = 1
    while path_exists(spark, f"{waiting_path(number + 1)}/_SUCCESS"):
        number += 1
    selected = F.transform(budgeted_links(F.col("crawlable"), max_links, external_slots), lambda link: link["dst_url"])
    while waiting := (frontier := spark.read.schema("url string, priority long").parquet(waiting_path(number))).count():
        half = (waiting + 1) // 2
        ordered = frontier.select(F.lit(0).alias("all"), "url", "priority", (-F.col("priority")).alias("worse"))
        if waiting <= BLOCK:
            placed = ordered.withColumn("place", F.row_number().over(Window.partitionBy("all").orderBy("worse", "url")))
        else:
            placed = with_row_number(ordered, ["all"], ["worse", "url"], "place")
        chosen = placed.where(F.col("place") <= half).select("url", "priority")
        fetched = apply_fetch_rule(lookup_join(chosen, index, "url", half <= broadcast_rows_limit(spark)), timeout_ms)
        links = F.when(F.col("error").isNull(), F.array_distinct(selected))
        attempts = fetched.select("url", "priority", "status", "error", links.alias("links"))
        attempts.write.mode("overwrite").parquet(f"{out_path}/results/round={number}")

        results = spark.read.schema(RESULTS).parquet(f"{out_path}/results").where(F.col("round") <= number)
        found = results.where(F.col("round") == number).select(F.explode("links").alias("url"), F.lit(1).alias("priority"))
        left = placed.where(F.col("place") > half).select("url", "priority")
        known = left.union(found).groupBy("url").agg(F.sum("priority").alias("priority"))
        few = waiting + half * max_links <= broadcast_hashes_limit(spark)
        attempted = cut_to_keys(results.select("url"), "url", left.select("url").union(found.select("url")), "url", few)
        known.join(attempted, "url", "left_anti").write.mode("overwrite").parquet(waiting_path(number + 1))
        number += 1
    if number == 1:
        return spark.createDataFrame([], "url string, round int, priority long, status int, error string")
    return spark.read.schema(RESULTS).parquet(f"{out_path}/results").select("url", "round", "priority", "status", "error")
