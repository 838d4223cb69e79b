"""Assign records to weighted shards by rendezvous hashing.

Every (key, shard) pair has its own pseudo-random draw, scaled by the shard's
weight, and a record goes to the shard with the best draw. The key and the
shards alone decide, so no table of assignments is needed, and a new shard
takes records only into itself: about its share of the total weight.

A null key is a key like any other, so rows without one share a shard. Sizes
and checksums of a null text are those of an empty one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 24
#: Rows of a shard are numbered in so many parts at once.
PARTS = 1024


def _draw(key: Column, shard: int, weight: float) -> Column:
    """A draw from an exponential distribution with the weight as its rate; the smallest wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return -F.log(uniform) / F.lit(float(weight))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of a key among shards with these positive weights."""
    draws = [F.struct(_draw(key, i, w).alias("draw"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return F.array_min(F.array(*draws))["shard"]


def with_slots(rows: DataFrame, shard: str, key: str) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as ``slot``.

    A shard's rows are dealt into parts by key hash; the parts' sizes give
    each part its first number, so no task ever sees a whole shard.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(PARTS)))
    sizes = dealt.groupBy(shard, "_part").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(shard, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"))
    numbered = dealt.withColumn("_at", F.row_number().over(Window.partitionBy(shard, "_part").orderBy(key)))
    # At most one row for each shard and part, whatever the number of records.
    joined = numbered.join(F.broadcast(first), [shard, "_part"])
    return joined.withColumn("slot", F.col("_first") + F.col("_at") - 1).drop("_part", "_first", "_at")


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = SHARDS) -> DataFrame:
    """Shard, place in the shard, size and checksum of every document, and its shard were there one more."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return with_slots(documents, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
