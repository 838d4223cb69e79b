"""Follow redirects over recorded responses, and plan a crawl's next fetches by the sites' robots.txt files."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit.functions.robots import allows, rules_for
from crawlkit.functions.url_resolve import resolve
from crawlkit.functions.urls import is_http_scheme, is_valid_url, origin, partition_of
from crawlkit.operators.responses import decoded_bodies
from crawlkit.plans.ordered import with_row_number
from crawlkit.plans.storage import broadcast_rows_limit, lookup_join

REDIRECTS = (301, 302, 303, 307, 308)
MOST_REQUESTS = 10
TIMEOUT_MS = 10_000


@F.pandas_udf(T.StringType())
def _resolved(base: pd.Series, reference: pd.Series) -> pd.Series:
    return pd.Series([resolve(*pair) for pair in zip(base, reference, strict=True)], dtype=object)


def first_header(name: str):
    """Value of the first header with a name, in any case; null when there is none."""
    return F.get(F.filter("headers", lambda header: F.lower(header["name"]) == name), F.lit(0))["value"]


def recorded_answers(recorded: DataFrame) -> DataFrame:
    """One small row per URL: ``status``, ``latency_ms``, whether it ``leads_on``, and the URL it leads to.

    ``next_url`` is null when the location can't be requested. Of several rows
    for one URL, the smallest counts.
    """
    location = F.when(F.col("status").isin(*REDIRECTS), first_header("location"))
    rows = recorded.select("url", "status", F.coalesce("latency_ms", F.lit(0)).alias("latency_ms"), location.alias("location"))
    leads_on = F.coalesce(F.col("location") != "", F.lit(False))
    once = rows.groupBy("url").agg(F.min(F.struct("status", "latency_ms", "location")).alias("answer")).select("url", "answer.*")
    target = once.withColumn("leads_on", leads_on).withColumn("target", _resolved("url", F.when(F.col("leads_on"), F.col("location"))))
    return target.select(
        "url", "status", "latency_ms", "leads_on", F.when(F.col("target").rlike("^https?:"), F.col("target")).alias("next_url")
    )


def _judged(requests: DataFrame) -> DataFrame:
    """Rows after an answer, with ``outcome``; null while the chain goes on."""
    outcome = (
        F.when(F.col("leads_on").isNull(), "missing")
        .when(F.col("total_ms") > TIMEOUT_MS, "timeout")
        .when(~F.col("leads_on"), "ok")
        .when(F.col("hops") + 1 == MOST_REQUESTS, "too_many")
        .when(F.col("next_url").isNull(), "bad_location")
    )
    return requests.withColumn("outcome", outcome).select(
        "url", "final_url", "hops", F.when(F.col("outcome") == "ok", F.col("status")).alias("status"), "total_ms", "outcome", "next_url"
    )


def follow_redirects(recorded: DataFrame, work_path: str, starts: DataFrame | None = None) -> DataFrame:
    """Where every recorded URL leads in the end, or only those in ``starts``.

    All chains take one step a round, by a join with the answers; finished ones
    leave. Each round is written, so a lost executor costs one round at most,
    and a table without redirects needs one round only.
    """
    spark = recorded.sparkSession
    recorded_answers(recorded).write.mode("overwrite").parquet(f"{work_path}/answers")
    answers = spark.read.parquet(f"{work_path}/answers")
    first = answers if starts is None else answers.join(starts.select("url").distinct(), "url", "left_semi")
    step = first.withColumns({"final_url": F.col("url"), "hops": F.lit(0), "total_ms": F.col("latency_ms")})
    known = answers.withColumnRenamed("url", "final_url")
    for hops in range(MOST_REQUESTS):
        _judged(step).write.mode("overwrite").parquet(f"{work_path}/rounds/round={hops}")
        waiting = spark.read.parquet(f"{work_path}/rounds/round={hops}").where("outcome is null")
        left = waiting.count()
        if not left:
            break
        asked = waiting.select("url", F.col("next_url").alias("final_url"), (F.col("hops") + 1).alias("hops"), F.col("total_ms").alias("before"))
        answered = lookup_join(asked, known, "final_url", left <= broadcast_rows_limit(spark))
        step = answered.withColumn("total_ms", F.col("before") + F.coalesce("latency_ms", F.lit(0)))
    done = spark.read.parquet(f"{work_path}/rounds").where("outcome is not null")
    return done.select("url", "final_url", "hops", "status", "total_ms", "outcome")


def robots_rules(recorded: DataFrame, files: DataFrame, agent: str, work_path: str) -> DataFrame:
    """``rules`` of each robots.txt URL in ``files``; null where everything is forbidden.

    A file that is gone (4xx) forbids nothing; one that can't be had forbids all.
    """
    found = follow_redirects(recorded, work_path, files)
    bodies = recorded.select(F.col("url").alias("final_url"), "body", first_header("content-encoding").alias("content_encoding"))
    good = found.where("outcome = 'ok' and status between 200 and 299").select("url", "final_url")
    texts = decoded_bodies(bodies.join(good, "final_url")).select(
        "url", F.coalesce(F.make_valid_utf8(F.col("decoded").cast("string")), F.lit("")).alias("text")
    )

    @F.pandas_udf(T.StringType())
    def chosen(files: pd.Series) -> pd.Series:
        return files.map(lambda text: rules_for(text, agent))

    gone = found.where("outcome = 'ok' and status between 400 and 499").select("url", F.lit("").alias("rules"))
    return texts.select("url", chosen("text").alias("rules")).unionByName(gone).dropDuplicates(["url"])


@F.pandas_udf(T.BooleanType())
def _allowed(rules: pd.Series, urls: pd.Series) -> pd.Series:
    return pd.Series([rule is not None and allows(rule, url) for rule, url in zip(rules, urls, strict=True)], dtype=bool)


def plan_next_fetches(
    frontier: DataFrame, recorded: DataFrame, work_path: str, agent: str = "crawler", n: int = 4, delay_ms: int = 200
) -> DataFrame:
    """A run's frontier with what the sites allow, and start times ``delay_ms`` apart in each partition.

    Forbidden URLs, and those no request can be built from, have no start time.
    """
    usable = is_valid_url("url") & is_http_scheme("url")
    rows = frontier.select("run_id", "url", "depth", partition_of("url", n).alias("partition_id"), usable.alias("usable")).withColumn(
        "robots", F.when(F.col("usable"), F.concat(origin("url"), F.lit("/robots.txt")))
    )
    files = rows.select(F.col("robots").alias("url")).where("url is not null").distinct()
    rules = robots_rules(recorded, files, agent, work_path).withColumnRenamed("url", "robots")
    judged = rows.join(rules, "robots", "left").withColumn("allowed", F.col("usable") & _allowed("rules", "url"))
    queued = with_row_number(judged.drop("robots", "rules"), ["run_id", "partition_id", "allowed"], ["depth", "url"], "place")
    start = F.when(F.col("allowed"), (F.col("place") - 1) * delay_ms)
    return queued.select("run_id", "url", "depth", "partition_id", "allowed", start.cast("long").alias("start_ms"))
