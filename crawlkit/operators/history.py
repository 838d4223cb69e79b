"""The versions that each stored page has gone through, from its capture and all recorded responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.operators.responses import decoded_bodies
from crawlkit.plans.ordered import with_previous_row, with_running_sum_before

def decoded_pages(responses: DataFrame) -> DataFrame:
    """Responses with their decoded body as ``html``."""
    return decoded_bodies(responses).withColumn("html", F.make_valid_utf8(F.col("decoded").cast("string")))


#: A capture's place among those of its URL; the snapshot's own has no response_id and comes first.
_PLACE = ["at", "response_id"]


def captures(web: DataFrame, responses: DataFrame) -> DataFrame:
    """Every capture of every URL with a digest in place of its body."""
    stored = web.select("url", F.col("captured_at").alias("at"), F.lit(None).cast("long").alias("response_id"), "status", "html")
    fetched = decoded_pages(responses).select("url", F.col("fetched_at").alias("at"), "response_id", "status", "html")
    digest = F.sha2(F.col("html").cast("binary"), 256).alias("digest")
    return stored.unionByName(fetched).select("url", *_PLACE, "status", digest)


def captures_with_changes(web: DataFrame, responses: DataFrame) -> DataFrame:
    """Every capture, with ``new`` 1 where its status or body differs from the one before, else 0."""
    behind = with_previous_row(captures(web, responses), ["url"], _PLACE, ["status", "digest", "at"])
    equal = [F.col(name).eqNullSafe(F.col(f"prev_{name}")) for name in ("status", "digest")]
    same = F.col("prev_at").isNotNull() & equal[0] & equal[1]
    return behind.select("url", *_PLACE, "status", (~same).cast("long").alias("new"))


def page_history(web: DataFrame, responses: DataFrame) -> DataFrame:
    """One row for each version of each page, with the time in which it was current.

    Neighbouring captures with equal status and body are one version. They are
    compared by digest, in blocks, so a URL captured very often is spread over
    many tasks; only the first capture of each version is then looked up with
    its body.
    """
    changes = captures_with_changes(web, responses)
    numbered = with_running_sum_before(changes, ["url"], _PLACE, "new", "older")
    versions = numbered.groupBy("url", (F.col("older") + F.col("new")).cast("int").alias("version")).agg(
        F.min(F.struct(*_PLACE, "status")).alias("first"), F.count(F.lit(1)).alias("captures")
    )
    versions = versions.select(
        "url", "version", F.col("first.at").alias("valid_from"), "first.response_id", "first.status", "captures"
    ).checkpoint()
    following = versions.select("url", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    dated = versions.join(following, ["url", "version"], "left")
    stored = dated.where("response_id is null").join(web.select("url", "html"), "url")
    wanted = dated.where("response_id is not null")
    bodies = decoded_pages(responses.join(wanted.select("response_id"), "response_id", "left_semi")).select("response_id", "html")
    columns = ["url", "version", "valid_from", "valid_to", "status", "html", "captures"]
    return stored.select(*columns).unionByName(wanted.join(bodies, "response_id").select(*columns))
