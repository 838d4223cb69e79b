"""Host sharding: which crawl partition owns a URL, and what crosses partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlkit.functions.urls import hostname, partition_of, partition_of_host
from crawlkit.operators.metrics import dedup_log
from crawlkit.plans.ordered import with_row_number, with_running_sum_before


def assign_partitions(df: DataFrame, n: int = 4, url_col: str = "url") -> DataFrame:
    """Add ``hostname`` and ``partition_id``: first MD5 byte of the hostname modulo ``n``."""
    return df.withColumn("hostname", hostname(url_col)).withColumn(
        "partition_id", partition_of_host(F.col("hostname"), n)
    )


def seed_distribution(start_urls: DataFrame, n: int = 4) -> DataFrame:
    """Each seed row with its owning partition and that partition's seed count in the list."""
    seeds = start_urls.withColumn("partition_id", partition_of("url", n))
    # An aggregate joined back, not a window: a list holding a large share of
    # the seeds is counted map-side, and the join of its few count rows to its
    # many seed rows can be split by adaptive skew handling.
    counts = seeds.groupBy(F.col("list_id").alias("_l"), F.col("partition_id").alias("_p")).agg(
        F.count(F.lit(1)).alias("partition_seeds")
    )
    # Null-safe keys, so rows without a partition are counted together as a window would.
    same = F.col("list_id").eqNullSafe(F.col("_l")) & F.col("partition_id").eqNullSafe(F.col("_p"))
    return seeds.join(counts, same, "left").select(
        "start_id", "list_id", "list_pos", "url", "partition_id", "partition_seeds"
    )


def politeness_plan(frontier: DataFrame, n: int = 4, delay_ms: int = 200, by: str = "partition_id") -> DataFrame:
    """Paced fetch plan: per (list, group) URLs ordered by depth then url get slots ``delay_ms`` apart.

    ``by`` is ``partition_id`` (one fetch queue per crawl partition) or
    ``hostname`` (one queue per site).
    """
    if by not in ("partition_id", "hostname"):
        raise ValueError("by must be 'partition_id' or 'hostname'")
    df = frontier.withColumn("partition_id", partition_of("url", n))
    if by == "hostname":
        df = df.withColumn("hostname", hostname("url"))
    # A queue holds a list's URLs of one partition or site, so it can be a
    # large share of the frontier: it is numbered block by block.
    numbered = with_row_number(df, ["list_id", by], ["depth", "url"], "_rn")
    return (
        numbered.withColumn("slot", (F.col("_rn") - 1).cast("long"))
        .withColumn("start_ms", F.col("slot") * F.lit(delay_ms).cast("long"))
        .select("list_id", "url", "partition_id", "slot", "start_ms")
    )


def exchanged_urls(selected: DataFrame, n: int = 4) -> DataFrame:
    """Targets selected by a page of another partition, once each, with how many such pages."""
    return (
        selected.withColumn("src_partition", partition_of("src_url", n))
        .withColumn("partition_id", partition_of("dst_url", n))
        .where(F.col("src_partition") != F.col("partition_id"))
        .groupBy(F.col("dst_url").alias("url"), "partition_id")
        .agg(F.count_distinct("src_url").alias("n_sources"))
    )


def exchange_matrix(selected: DataFrame, n: int = 4) -> DataFrame:
    """Selected links counted per (source partition, target partition)."""
    return (
        selected.withColumn("src_partition", partition_of("src_url", n))
        .withColumn("dst_partition", partition_of("dst_url", n))
        .groupBy("src_partition", "dst_partition")
        .agg(F.count(F.lit(1)).alias("n_links"), F.count_distinct("dst_url").alias("n_urls"))
    )


def balanced_partitions(fetch_log: DataFrame, n: int = 4) -> DataFrame:
    """Give every site to one of ``n`` partitions so that their logged attempts differ little.

    The ``n`` busiest sites get a partition each. The others are laid end to
    end, each as long as its attempts, along the room that those partitions
    have left up to the average; a site goes where it begins. So a partition
    exceeds the average by less than the busiest of the other sites, unless one
    site alone does. Sites are laid out by running sums in blocks, never in one
    task. Ties go by hostname, so a log always gives the same assignment.
    """
    sites = dedup_log(fetch_log).groupBy(hostname("url").alias("hostname")).agg(F.count(F.lit(1)).alias("attempts"))
    busiest = Window.orderBy(F.desc("attempts"), "hostname")
    # Only the n busiest sites reach these windows.
    top = sites.orderBy(F.desc("attempts"), "hostname").limit(n).withColumn("partition_id", F.row_number().over(busiest) - 1)
    total = sites.agg(F.sum("attempts")).scalar()
    room = F.greatest(total - F.col("attempts") * n, F.lit(0))
    ends = top.select("partition_id", F.sum(room).over(busiest.rowsBetween(Window.unboundedPreceding, 0)).alias("end"))
    # Where the room of each partition ends, times n to stay with whole numbers.
    borders = ends.agg(F.transform(F.array_sort(F.collect_list(F.struct("partition_id", "end"))), lambda x: x["end"])).scalar()
    rest = sites.join(F.broadcast(top.select("hostname")), "hostname", "left_anti").withColumn("_all", F.lit(0))
    laid = with_running_sum_before(rest, ["_all"], ["hostname"], "attempts", "begin").withColumn("borders", borders)
    placed = laid.withColumn("partition_id", F.size(F.filter("borders", lambda end: end <= F.col("begin") * n)))
    columns = ["hostname", "attempts", "partition_id"]
    assigned = top.select(*columns).unionByName(placed.select(*columns))
    loads = assigned.groupBy("partition_id").agg(F.sum("attempts").alias("partition_attempts"))
    return assigned.join(F.broadcast(loads), "partition_id").select(*columns, "partition_attempts")
