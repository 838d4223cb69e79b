"""The fewest pages to add to a crawl's seeds so that links lead to every stored page.

Pages that can reach each other form a group. A group needs a seed of its own
if no link enters it from outside; then one page of it is enough. Such groups
are found by following links from many pages at once, never page by page:

1. Pages that the seeds reach are left out. What remains has no links into it.
2. A page that no other remaining page links to is a group of its own. Such
   pages and all they reach are left out.
3. Each page left takes the smallest number among those that lead to it. In a
   group without links into it, all take that of the smallest member. Pages
   behind a link from a page with another number can't be in one.
4. From the smallest member of each group found, links are followed backwards:
   this gives exactly its pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlkit.operators.graph import reachability
from crawlkit.session import checkpoint_dir


def _reached(starts: DataFrame, edges: DataFrame, path: str) -> DataFrame:
    """Nodes that can be reached from any of the starts, these included."""
    sources = starts.select(F.lit(0).alias("list_id"), F.col("node").alias("url"))
    return reachability(sources, edges, path).select(F.col("url").alias("node"))


def _inside(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges into the given nodes; none of these is linked to from elsewhere."""
    return edges.join(nodes.select(F.col("node").alias("dst_url")), "dst_url", "left_semi")


def smallest_ancestors(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``label`` of each node: the smallest node from which links lead to it, itself included.

    Only nodes whose label changed in one round pass it on in the next. Each
    round is checkpointed.
    """
    checkpoint_dir(nodes.sparkSession)
    labels = nodes.select("node", F.col("node").alias("label"), F.lit(True).alias("changed")).checkpoint()
    while labels.where("changed").limit(1).count():
        passed = (
            labels.where("changed")
            .join(edges, F.col("node") == F.col("src_url"))
            .groupBy("dst_url")
            .agg(F.min("label").alias("passed"))
        )
        smaller = F.coalesce(F.col("passed") < F.col("label"), F.lit(False))
        labels = (
            labels.join(passed, F.col("node") == F.col("dst_url"), "left")
            .select("node", F.least("label", "passed").alias("label"), smaller.alias("changed"))
            .checkpoint()
        )
    return labels.select("node", "label")


def missing_seeds(pages: DataFrame, links: DataFrame, seeds: DataFrame, work_path: str) -> DataFrame:
    """One row for each group of pages that needs a seed: its smallest ``url`` and how many ``pages`` it has.

    ``links`` has (src_url, dst_url) between stored pages; links of a page to
    itself change nothing. Pages are numbered first, so that rounds shuffle
    numbers and not URLs.
    """
    spark = pages.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{work_path}/{name}")
        return spark.read.parquet(f"{work_path}/{name}")

    numbers = stored(pages.select("url").distinct().withColumn("node", F.monotonically_increasing_id()), "numbers")
    source = numbers.select(F.col("url").alias("src_url"), F.col("node").alias("src"))
    target = numbers.select(F.col("url").alias("dst_url"), F.col("node").alias("dst"))
    numbered = links.join(source, "src_url").join(target, "dst_url").where("src != dst")
    edges = stored(numbered.select(F.col("src").alias("src_url"), F.col("dst").alias("dst_url")).distinct(), "edges")

    seeded = _reached(numbers.join(seeds.select("url").distinct(), "url", "left_semi"), edges, f"{work_path}/from-seeds")
    left = stored(numbers.select("node").join(seeded, "node", "left_anti"), "unreached")
    edges = stored(_inside(edges, left), "unreached-edges")

    alone = stored(left.join(edges, F.col("node") == F.col("dst_url"), "left_anti"), "alone")
    behind = _reached(alone, edges, f"{work_path}/from-alone")
    left = stored(left.join(behind, "node", "left_anti"), "cyclic")
    edges = stored(_inside(edges, left), "cyclic-edges")

    labels = stored(smallest_ancestors(left, edges), "labels")
    ends = [labels.select(F.col("node").alias(f"{end}_url"), F.col("label").alias(end)) for end in ("src", "dst")]
    crossing = edges.join(ends[0], "src_url").join(ends[1], "dst_url").where("src != dst")
    entered = _reached(crossing.select(F.col("dst_url").alias("node")), edges, f"{work_path}/entered")
    roots = labels.where("node = label").join(entered, "node", "left_anti")
    back = edges.select(F.col("dst_url").alias("src_url"), F.col("src_url").alias("dst_url"))
    starts = roots.select(F.col("node").alias("list_id"), F.col("node").alias("url"))
    groups = reachability(starts, back, f"{work_path}/groups")

    members = groups.select(F.col("list_id").alias("group"), F.col("url").alias("node")).unionByName(
        alone.select(F.col("node").alias("group"), "node")
    )
    sizes = members.join(numbers, "node").groupBy("group").agg(F.min("url").alias("url"), F.count(F.lit(1)).alias("pages"))
    return sizes.select("url", "pages")
