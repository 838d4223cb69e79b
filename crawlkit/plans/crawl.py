"""Depth-limited breadth-first crawl of a stored web snapshot.

The crawl is lossless and deterministic: each seed list is crawled on its
own, every URL is attempted once per list at the smallest depth it is
reachable, and the result does not depend on the number of partitions, which
only decides ``partition_id`` and whether a URL had to be exchanged.

How it runs on a cluster:

1. :func:`link_index` parses the snapshot once, map-side with no shuffle of the
   page bodies, into one small row per page: status, latency, body size and
   the ordered crawlable links. The per-page budget is applied later with
   array functions, so one index serves every budget and partition count.
2. Each level is one job: the frontier is joined to the index on ``url``
   (broadcasting the frontier's URLs when their number is bounded, else a
   shuffle join), the fetch rule is applied, and the level is written to the
   result table, in a folder of its own (``depth=d``).
   Writing each level cuts the lineage, so the loop's plans stay short.
3. The next frontier is the selected links of the last written level,
   grouped by (list, URL) with a partial aggregate, minus everything already
   attempted (an anti-join on the written table); it is computed inside the
   next level's job. A marker per finished level lets a restarted job resume
   after the last finished level.

No URL set is ever collected to the driver; the driver only advances depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit.functions.urls import partition_of
from crawlkit.operators.fetch import DEFAULT_TIMEOUT_MS, apply_fetch_rule, seed_frontier
from crawlkit.operators.links import budgeted_links, crawlable_links, page_anchors
from crawlkit.plans.storage import (
    broadcast_rows_limit,
    derived_table,
    has_at_most,
    input_fingerprint,
    lookup_join,
    path_exists,
    touch,
)
from crawlkit.session import checkpoint_dir

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("exchanged", T.BooleanType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("links", T.ArrayType(T.StringType())),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("list_id", T.StringType()),
        T.StructField("depth", T.IntegerType()),
    ]
)

RESULT_COLUMNS = ["list_id", "url", "depth", "partition_id", "exchanged", "status", "n_bytes", "error", "links"]


def link_index(web: DataFrame) -> DataFrame:
    """One row per snapshot page: fetch facts and its ordered crawlable links.

    Columns: url, snap_status, latency_ms, snap_bytes, in_snapshot and
    ``crawlable`` (array of pos, href, dst_url, is_internal).
    """
    pages = web.select(
        "url",
        F.col("status").alias("snap_status"),
        "latency_ms",
        F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("snap_bytes"),
        F.lit(True).alias("in_snapshot"),
        "html",
    )
    return page_anchors(pages).select(
        "url",
        "snap_status",
        "latency_ms",
        "snap_bytes",
        "in_snapshot",
        crawlable_links(F.col("anchors"), F.col("url")).alias("crawlable"),
    )


def write_link_index(web: DataFrame, path: str) -> DataFrame:
    """Materialise :func:`link_index` at ``path`` (reused if already complete) and read it back."""
    spark = web.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        link_index(web).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def shared_link_index(web: DataFrame) -> DataFrame:
    """The link index of a snapshot, built once and shared by every job that needs it.

    It is a derived table under the checkpoint directory, keyed by a digest
    of the snapshot's plan and files, so crawls, reachability and PageRank
    over the same snapshot parse its pages once, and a changed snapshot gets
    a new index.
    """
    spark = web.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/crawlkit/link-index/{input_fingerprint(web)}"
    return derived_table(spark, folder, lambda: link_index(web))


def fetch_level(
    frontier: DataFrame,
    index: DataFrame,
    depth: int,
    *,
    n: int,
    max_depth: int,
    max_links: int,
    external_slots: int,
    timeout_ms: int,
    bounded: bool,
) -> DataFrame:
    """Fetch one level's jobs from the index and attach each page's selected links."""
    joined = lookup_join(frontier.select("list_id", "url", "exchanged"), index, "url", bounded)
    fetched = apply_fetch_rule(joined, timeout_ms)
    follow = F.col("error").isNull() & F.lit(depth < max_depth)
    selected = F.transform(budgeted_links(F.col("crawlable"), max_links, external_slots), lambda s: s["dst_url"])
    return fetched.select(
        "list_id",
        "url",
        F.lit(depth).alias("depth"),
        partition_of("url", n).alias("partition_id"),
        "exchanged",
        "status",
        "n_bytes",
        "error",
        F.when(follow, F.coalesce(selected, F.array().cast("array<string>")))
        .otherwise(F.array().cast("array<string>"))
        .alias("links"),
        "latency_ms",
    )


def next_frontier(level: DataFrame, attempted: DataFrame, n: int, firewall: bool = False) -> DataFrame:
    """Jobs one level deeper: selected links of successful pages not attempted yet.

    ``exchanged`` is true when some selecting page belongs to another
    partition than the target. In firewall mode a target is only followed
    from pages of its own partition, and nothing is exchanged.
    """
    edges = (
        level.where(F.col("error").isNull() & (F.size("links") > 0))
        .select("list_id", F.col("partition_id").alias("src_partition"), F.explode("links").alias("url"), "depth")
        .withColumn("dst_partition", partition_of("url", n))
    )
    if firewall:
        edges = edges.where(F.col("src_partition") == F.col("dst_partition"))
    candidates = edges.groupBy("list_id", "url").agg(
        F.max("depth").alias("src_depth"),
        F.bool_or(F.col("src_partition") != F.col("dst_partition")).alias("exchanged"),
    )
    if firewall:
        candidates = candidates.withColumn("exchanged", F.lit(False))
    return candidates.join(attempted.select("list_id", "url"), ["list_id", "url"], "left_anti").select(
        "url", "exchanged", "list_id", (F.col("src_depth") + 1).cast("int").alias("depth")
    )


def write_level(level: DataFrame, results_path: str, depth: int, by_list: bool = False) -> None:
    """Write one crawl level as the folder ``depth=<depth>`` of the result table.

    Each level owns its folder, so writing a level again after a failure
    replaces only that level's own files. With ``by_list`` each list has a
    folder of its own; rebalancing on ``list_id`` gives one file per list,
    except that a list holding a large share of the level is split over
    several tasks.
    """
    level, path = level.drop("depth"), f"{results_path}/depth={depth}"
    if by_list:
        level.hint("rebalance", "list_id").write.mode("overwrite").partitionBy("list_id").parquet(path)
    else:
        level.write.mode("overwrite").parquet(path)


def read_results(spark: SparkSession, out_path: str) -> DataFrame:
    """The crawl's result table, in the documented column order."""
    return read_timed_results(spark, out_path).select(*RESULT_COLUMNS)


def read_timed_results(spark: SparkSession, out_path: str) -> DataFrame:
    """The crawl's result table with the ``latency_ms`` of each stored page."""
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{out_path}/results")


def crawl(
    seeds: DataFrame,
    index: DataFrame,
    out_path: str,
    *,
    n: int = 4,
    max_depth: int = 2,
    max_links: int = 5,
    external_slots: int = 2,
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
    firewall: bool = False,
    max_new_levels: int | None = None,
    by_list: bool = False,
) -> DataFrame:
    """Crawl each seed list to ``max_depth`` over a link index; returns the written result table.

    ``seeds`` has ``list_id`` and ``url``; duplicate seeds are attempted once.
    Results go to ``{out_path}/results`` partitioned by depth, and by list_id
    too with ``by_list``, which suits a table that is kept and read by list. If
    ``out_path`` holds a partly finished crawl with the same inputs, it resumes
    after the last finished level. ``max_new_levels`` stops after that many
    newly finished levels; a later call carries on from there.
    """
    spark = seeds.sparkSession
    results_path = f"{out_path}/results"
    limit = broadcast_rows_limit(spark)

    def marker(d: int) -> str:
        return f"{out_path}/_levels/depth-{d}"

    finished = 0
    for d in range(max_depth + 1):
        if path_exists(spark, marker(d)):
            continue
        if max_new_levels is not None and finished >= max_new_levels:
            break
        finished += 1
        if d == 0:
            frontier = seed_frontier(seeds).select("list_id", "url", "exchanged")
            bounded = has_at_most(seeds, limit)
        else:
            written = spark.read.schema(RESULT_SCHEMA).parquet(results_path)
            previous = written.where(F.col("depth") == d - 1)
            frontier = next_frontier(previous, written.where(F.col("depth") < d), n, firewall)
            # Each fetched page selects at most max_links targets; counting a
            # written level reads only Parquet footers.
            bounded = previous.count() * max_links <= limit
            if not bounded:
                # Its hashes are counted before it is joined, so it is written instead of being worked out twice.
                frontier.write.mode("overwrite").parquet(f"{out_path}/_frontiers/depth-{d}")
                frontier = spark.read.parquet(f"{out_path}/_frontiers/depth-{d}")
        level = fetch_level(
            frontier,
            index,
            d,
            n=n,
            max_depth=max_depth,
            max_links=max_links,
            external_slots=external_slots,
            timeout_ms=timeout_ms,
            bounded=bounded,
        )
        write_level(level, results_path, d, by_list)
        touch(spark, marker(d))
    return read_results(spark, out_path)


def depth_summary(results: DataFrame) -> DataFrame:
    """Per list and depth: URLs attempted and URLs fetched without error."""
    return results.groupBy("list_id", "depth").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.col("error").isNull()).alias("fetched"),
    )


def first_expansion(
    seeds: DataFrame,
    index: DataFrame,
    *,
    n: int = 4,
    max_depth: int = 2,
    max_links: int = 5,
    external_slots: int = 2,
    timeout_ms: int = DEFAULT_TIMEOUT_MS,
) -> DataFrame:
    """The depth-1 frontier of the crawl: selected links of the seed pages not among the seeds."""
    frontier = seed_frontier(seeds).select("list_id", "url", "exchanged")
    bounded = has_at_most(frontier.select("url").distinct(), broadcast_rows_limit(seeds.sparkSession))
    level0 = fetch_level(
        frontier,
        index,
        0,
        n=n,
        max_depth=max_depth,
        max_links=max_links,
        external_slots=external_slots,
        timeout_ms=timeout_ms,
        bounded=bounded,
    )
    return next_frontier(level0, frontier, n).select("list_id", "url", "depth", "exchanged")


def firewall_loss(full: DataFrame, firewalled: DataFrame) -> DataFrame:
    """URLs the exchanging crawl reaches but the firewalled crawl does not."""
    return full.join(firewalled.select("list_id", "url"), ["list_id", "url"], "left_anti").select(
        "list_id", "url", "depth", "error"
    )


def coverage_gain(results: DataFrame, seed_fetch: DataFrame) -> DataFrame:
    """Per seed list: what following links adds over fetching the seeds alone.

    ``results`` is a crawl's result table (one row per list and URL) and
    ``seed_fetch`` the seed-only fetch of the same lists. ``seed_pages`` and
    ``crawl_pages`` count distinct URLs fetched without error;
    ``coverage_gain_pct`` is ``100 * (crawl_pages - seed_pages) / seed_pages``
    (null when no seed was fetched) and ``exchange_ratio`` the exchanged URLs
    per crawled page.
    """
    crawled = results.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("crawl_attempts"),
        F.count_if(F.col("error").isNull()).alias("crawl_pages"),
        F.count_if(F.col("exchanged")).alias("exchanges"),
    )
    seeded = (
        seed_fetch.where(F.col("error").isNull())
        .select("list_id", "url")
        .distinct()
        .groupBy("list_id")
        .agg(F.count(F.lit(1)).alias("seed_pages"))
    )
    zero = F.lit(0).cast("long")
    u = F.coalesce("crawl_pages", zero)
    ub = F.coalesce("seed_pages", zero)
    x = F.coalesce("exchanges", zero)
    return crawled.join(seeded, "list_id", "full").select(
        "list_id",
        ub.alias("seed_pages"),
        F.coalesce("crawl_attempts", zero).alias("crawl_attempts"),
        u.alias("crawl_pages"),
        x.alias("exchanges"),
        F.try_divide((F.lit(100) * (u - ub)).cast("double"), ub.cast("double")).alias("coverage_gain_pct"),
        F.try_divide(x.cast("double"), F.greatest(u, F.lit(1).cast("long")).cast("double")).alias("exchange_ratio"),
    )


def exchange_flags(results: DataFrame, counts: tuple[int, ...]) -> DataFrame:
    """Per list and URL below the seeds: under each partition count ``n``, whether it was exchanged (``_x<n>``).

    The crawled URLs, their depths and the pages that select them do not
    depend on the number of partitions; only which selecting pages belong to
    another partition does. So from one crawl's result table, a URL admitted
    at depth d + 1 is exchanged under ``n`` when some depth-d page of its list
    that selected it hashes to another partition under ``n``.
    """
    selecting = results.where(F.col("error").isNull() & (F.size("links") > 0)).select(
        "list_id", F.col("url").alias("src_url"), (F.col("depth") + 1).alias("depth"), F.explode("links").alias("url")
    )
    admitted = results.where(F.col("depth") > 0).select("list_id", "url", "depth")
    edges = selecting.join(admitted, ["list_id", "url", "depth"])
    crosses = [
        F.bool_or(partition_of("src_url", n) != partition_of("url", n)).alias(f"_x{n}") for n in counts
    ]
    return edges.groupBy("list_id", "url").agg(*crosses)


def exchanges_by_partition_count(results: DataFrame, counts: tuple[int, ...] = (1, 2, 4, 8)) -> DataFrame:
    """Exchanged URLs of one crawl under several partition counts, per seed list.

    One crawl answers for all counts (see :func:`exchange_flags`). The flags
    are counted in one pass, then unpivoted to one row per (list, n) with
    ``crawl_pages``, ``exchanges`` and ``exchange_ratio``.
    """
    per_list = exchange_flags(results, counts).groupBy("list_id").agg(*[F.count_if(F.col(f"_x{n}")).alias(f"_x{n}") for n in counts])
    pages = results.groupBy("list_id").agg(F.count_if(F.col("error").isNull()).alias("crawl_pages"))
    stacked = pages.join(per_list, "list_id", "left").select(
        "list_id",
        "crawl_pages",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("n"), F.coalesce(F.col(f"_x{n}"), F.lit(0).cast("long")).alias("exchanges"))
                    for n in counts
                ]
            )
        ).alias("_e"),
    )
    return stacked.select(
        "list_id",
        F.col("_e.n").alias("n"),
        "crawl_pages",
        F.col("_e.exchanges").alias("exchanges"),
        F.try_divide(
            F.col("_e.exchanges").cast("double"), F.greatest("crawl_pages", F.lit(1).cast("long")).cast("double")
        ).alias("exchange_ratio"),
    )
