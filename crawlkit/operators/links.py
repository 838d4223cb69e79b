"""Link-table jobs: anchors, resolution, filtering, classification and selection.

The expensive step, tokenizing each page and resolving its hrefs, runs once per
page in an Arrow-batched Python task and yields an ordered array of anchors.
Everything after that (crawlability, internal/external, the per-page link
budget) is computed with array higher-order functions in the JVM on that one
row, so no stage below needs a shuffle: a page's links never leave the task
that parsed it. The edge tables are the arrays exploded with ``inline``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit.functions.html_anchors import anchor_hrefs
from crawlkit.functions.url_resolve import resolve
from crawlkit.functions.urls import authority, is_crawlable

ANCHOR = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("href", T.StringType()),
        T.StructField("dst_url", T.StringType()),
    ]
)
ANCHORS = T.ArrayType(ANCHOR)

#: So many pages of a batch are held as Python objects at a time.
PAGES_AT_ONCE = 64


def page_slices(batches):
    """Batches of pages cut into short ones, so that a task's memory doesn't grow with the rows of a batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _anchor_batches(batches):
    import pyarrow as pa

    arrow_type = pa.list_(
        pa.struct([("pos", pa.int32()), ("href", pa.string()), ("dst_url", pa.string())])
    )
    for batch in page_slices(batches):
        names = batch.schema.names
        urls = batch.column(names.index("url")).to_pylist()
        pages = batch.column(names.index("html")).to_pylist()
        anchors = []
        for url, page in zip(urls, pages):
            if page is None:
                anchors.append([])
                continue
            anchors.append(
                [
                    {"pos": i, "href": href, "dst_url": resolve(url, href)}
                    for i, href in enumerate(anchor_hrefs(page))
                ]
            )
        keep = [i for i, name in enumerate(names) if name != "html"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(i) for i in keep] + [pa.array(anchors, type=arrow_type)],
            names=[names[i] for i in keep] + ["anchors"],
        )


def page_anchors(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column of a page table by its ordered ``anchors`` array.

    Each anchor is ``(pos, href, dst_url)``: position in document order, the
    decoded href and the href resolved against the page's ``url`` (null when
    it cannot be parsed). Pages with null html get an empty array.
    """
    # Batches of pages handed to Python are bounded in bytes by Spark
    # (spark.sql.execution.arrow.maxBytesPerBatch), so long pages cannot make
    # one batch outgrow a worker's memory. build_session also keeps batches
    # short in rows, which lets parsing overlap with the transfer.
    spark = pages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        # Too few input splits to keep every core parsing; large inputs have
        # far more splits than cores and are never reshuffled here.
        pages = pages.repartition(cores)
    out_fields = [f for f in pages.schema.fields if f.name != "html"]
    schema = T.StructType(out_fields + [T.StructField("anchors", ANCHORS)])
    return pages.mapInArrow(_anchor_batches, schema)


def crawlable_links(anchors: Column, src_url: Column) -> Column:
    """Anchors whose target is crawlable, each marked internal or external.

    Internal means the target's authority (host and port, case-sensitive)
    equals the page's authority, whatever the schemes.
    """
    src_auth = authority(src_url)
    kept = F.filter(anchors, lambda a: a["dst_url"].isNotNull() & is_crawlable(a["dst_url"]))
    return F.transform(
        kept,
        lambda a: F.struct(
            a["pos"].alias("pos"),
            a["href"].alias("href"),
            a["dst_url"].alias("dst_url"),
            (authority(a["dst_url"]) == src_auth).alias("is_internal"),
        ),
    )


def budgeted_links(crawlable: Column, max_links: int = 5, external_slots: int = 2) -> Column:
    """The per-page link budget applied to an ordered array of crawlable links.

    Walking links in order, the first ``external_slots`` are kept whatever
    their kind, later ones only when internal, and at most ``max_links`` in all.
    Duplicates and self-links take slots like any other link.
    """
    ranked = F.transform(crawlable, lambda a, i: F.struct(a.alias("link"), (i + 1).alias("rank")))
    eligible = F.filter(ranked, lambda r: r["link"]["is_internal"] | (r["rank"] <= external_slots))
    chosen = F.slice(eligible, 1, max_links)
    return F.transform(
        chosen,
        lambda r, i: F.struct(
            r["link"]["pos"].alias("pos"),
            r["link"]["dst_url"].alias("dst_url"),
            r["link"]["is_internal"].alias("is_internal"),
            (i + 1).alias("slot"),
        ),
    )


def page_links(pages: DataFrame, max_links: int = 5, external_slots: int = 2) -> DataFrame:
    """One row per page with ``anchors``, ``crawlable`` and ``selected`` arrays."""
    return (
        page_anchors(pages)
        .withColumn("crawlable", crawlable_links(F.col("anchors"), F.col("url")))
        .withColumn("selected", budgeted_links(F.col("crawlable"), max_links, external_slots))
    )


def extract_anchors(pages: DataFrame) -> DataFrame:
    """One row per ``<a href>`` of each page with non-null html, in document order."""
    return (
        page_anchors(pages.where(F.col("html").isNotNull()).select("url", "html"))
        .select(F.col("url").alias("src_url"), F.inline("anchors"))
        .select("src_url", "pos", "href")
    )


def resolve_links(pages: DataFrame) -> DataFrame:
    """Edge table: each anchor's href resolved against its page's URL; unparsable ones dropped."""
    return (
        page_anchors(pages.where(F.col("html").isNotNull()).select("url", "html"))
        .select(F.col("url").alias("src_url"), F.inline("anchors"))
        .where(F.col("dst_url").isNotNull())
        .select("src_url", "pos", "href", "dst_url")
    )


def _crawlable_rows(pages: DataFrame) -> DataFrame:
    return (
        page_anchors(pages.where(F.col("html").isNotNull()).select("url", "html"))
        .select(F.col("url").alias("src_url"), F.inline(crawlable_links(F.col("anchors"), F.col("url"))))
    )


def filter_links(pages: DataFrame) -> DataFrame:
    """Crawlable edges only: targets starting with 'http' without '#', 'javascript:' or 'mailto:'."""
    return _crawlable_rows(pages).select("src_url", "pos", "href", "dst_url")


def classify_links(pages: DataFrame) -> DataFrame:
    """Crawlable edges marked internal when source and target authorities are equal."""
    return _crawlable_rows(pages).select("src_url", "pos", "dst_url", "is_internal")


def select_links(pages: DataFrame, max_links: int = 5, external_slots: int = 2) -> DataFrame:
    """Crawlable edges kept by the per-page link budget, with their slot (1-based)."""
    return (
        page_links(pages.where(F.col("html").isNotNull()).select("url", "html"), max_links, external_slots)
        .select(F.col("url").alias("src_url"), F.inline("selected"))
        .select("src_url", "pos", "dst_url", "is_internal", "slot")
    )


def selection_loss(pages: DataFrame, max_links: int = 5, external_slots: int = 2) -> DataFrame:
    """Per page, how many anchors survive each stage of link processing."""
    return page_links(pages.select("url", "html"), max_links, external_slots).select(
        "url",
        F.size("anchors").cast("long").alias("anchors"),
        F.size(F.filter("anchors", lambda a: a["dst_url"].isNotNull())).cast("long").alias("resolved"),
        F.size("crawlable").cast("long").alias("crawlable"),
        F.size(F.filter("crawlable", lambda a: a["is_internal"])).cast("long").alias("internal"),
        F.size("selected").cast("long").alias("selected"),
    )


def index_crawlable_edges(index: DataFrame) -> DataFrame:
    """Crawlable edges (src_url, pos, href, dst_url, is_internal) from a link index.

    The index holds each page's crawlable links in order, so reports over
    crawlable or selected links read it instead of parsing pages again.
    """
    return index.select(F.col("url").alias("src_url"), F.inline("crawlable"))


def index_selected_edges(index: DataFrame, max_links: int = 5, external_slots: int = 2) -> DataFrame:
    """Selected edges (src_url, pos, dst_url, is_internal, slot) from a link index."""
    return index.select(
        F.col("url").alias("src_url"), F.inline(budgeted_links(F.col("crawlable"), max_links, external_slots))
    )
