"""Drop lines that an earlier document has, in a collection that documents join and leave.

A folder holds the collection's state. Its exact part is a table of references:
one row for each document and line, added when the document joins and taken
back when it leaves. In front of it stand cuckoo filters, one for each shard of
the lines' hashes, which hold every line once, or twice if several documents
have it. They tell which lines need a look into the table: of a document that
joins, those already known, and of a text to clean, those held more than once.
When a document leaves, its fingerprints do too, so lines it alone kept from
others come back.

A line's key is the line without white space at its ends, with A-Z in lower
case; keys of under ``SHORTEST`` code points are never dropped. The document
with the smallest id keeps a line. Null texts have one empty line. Rows without
a ``doc_id`` keep all lines and count for no others; rows that share one are one
document. Documents that join again, or leave without being there, change
nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.cuckoo import SLOTS, CuckooFilter
from crawlkit.llm.frames import extended, written
from crawlkit.plans.storage import path_exists, touch
from crawlkit.session import scratch_path

SHORTEST = 10
#: Buckets of a shard's filter, and the share of slots that is filled before there are more shards.
BUCKETS = 1 << 14
LOAD = 0.75

_REFERENCE = "key binary, doc_id long, change int"
_FILTER = "shard int, slots binary, held long, full boolean"


def line_keys(text: str) -> list[bytes]:
    """The key of every line of a text; empty for lines too short to be dropped."""
    # In UTF-8 only A-Z change, and no byte of a longer character looks like white space.
    keys = [line.strip(b" \t\n\x0b\x0c\r") for line in text.encode().lower().split(b"\n")]
    return [key if len(key) >= SHORTEST and (key.isascii() or len(key.decode()) >= SHORTEST) else b"" for key in keys]


def _digest(key: bytes) -> bytes:
    return hashlib.md5(key, usedforsecurity=False).digest()


def _packed(keys: pa.ChunkedArray) -> np.ndarray:
    """Keys as rows of 16 bytes."""
    return np.frombuffer(b"".join(keys.to_pylist()) or bytearray(), np.uint8).reshape(-1, 16)


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _filter(rows: pa.Table) -> CuckooFilter:
    """The filter in a row of the filters' table; an empty one where there are no slots yet."""
    return CuckooFilter(BUCKETS, rows.column("slots")[0].as_py(), rows.column("full")[0].as_py())


def line_references(documents: DataFrame) -> DataFrame:
    """``key`` (a 128-bit hash) of every line that may be dropped, once for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                own = {key for key in line_keys(text or "") if key}
                keys.extend(map(_digest, own))
                owners.extend([doc_id] * len(own))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(owners, pa.int64())], ["key", "doc_id"])

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, "key binary, doc_id long")


class LineIndex:
    """The references and filters in a folder. Each change is a new version, which counts once it is complete."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.version = spark, path, 0
        while path_exists(spark, f"{path}/{self.version + 1}/_ready"):
            self.version += 1

    def _all(self, table: str, schema: str) -> DataFrame:
        paths = [f"{self.path}/{v}/{table}" for v in range(1, self.version + 1)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def documents(self) -> DataFrame:
        """Ids of the documents in the collection."""
        return self._all("documents", "doc_id long, change int").groupBy("doc_id").agg(F.sum("change").alias("n")).where("n > 0").select("doc_id")

    def references(self) -> DataFrame:
        """``key`` and ``doc_id`` of every line that a document in the collection has."""
        rows = self._all("references", _REFERENCE)
        if not any(path_exists(self.spark, f"{self.path}/{v}/_removal") for v in range(1, self.version + 1)):
            return rows.select("key", "doc_id")
        return rows.groupBy("key", "doc_id").agg(F.sum("change").alias("n")).where("n > 0").select("key", "doc_id")

    def filters(self) -> DataFrame:
        return self.spark.read.schema(_FILTER).parquet(f"{self.path}/{self.version}/filters")

    def counted(self, keys: DataFrame) -> DataFrame:
        """Distinct ``key`` rows with ``copies``: how often the filters hold them, at least."""
        if not self.version:
            return keys.withColumn("copies", F.lit(0))

        def probe(rows: pa.Table, filters: pa.Table) -> pa.Table:
            copies = _filter(filters).count(_packed(rows.column("key"))) if len(rows) else np.zeros(0)
            return rows.drop(["shard"]).append_column("copies", pa.array(copies.astype(np.int32)))

        filters = self.filters()
        dealt = keys.withColumn("shard", _shard(filters.count()))
        return dealt.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(probe, extended(keys.schema, "copies int"))

    def add(self, documents: DataFrame) -> None:
        """Let documents join."""
        ids = documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"))
        if self.version:
            ids = ids.join(self.documents(), "doc_id", "left_anti")
        fresh = written(ids, "new-documents")
        if self.version:
            documents = documents.join(fresh, "doc_id", "left_semi")
        references = line_references(documents)
        if fresh.where("rows > 1").limit(1).count():
            references = references.distinct()
        self._change(fresh.select("doc_id"), references, 1)

    def remove(self, documents: DataFrame) -> None:
        """Let the documents with the given ``doc_id`` leave."""
        gone = written(documents.select("doc_id").distinct().join(self.documents(), "doc_id", "left_semi"), "old-documents")
        self._change(gone, self.references().join(gone, "doc_id", "left_semi"), -1)

    def _change(self, documents: DataFrame, references: DataFrame, change: int) -> None:
        """Write the next version: what joins or leaves, and filters that follow the exact counts."""
        folder = f"{self.path}/{self.version + 1}"
        documents.withColumn("change", F.lit(change)).write.mode("overwrite").parquet(f"{folder}/documents")
        references.select("key", "doc_id", F.lit(change).alias("change")).write.mode("overwrite").parquet(f"{folder}/references")
        moved = self.spark.read.schema(_REFERENCE).parquet(f"{folder}/references")
        keys = moved.groupBy("key").agg(F.sum("change").alias("by"))
        before = F.lit(0)
        if self.version:
            keys = written(self.counted(keys), "moved-lines")
            # The filters miss no line, so only those they know are looked up.
            known = self.references().join(keys.where("copies > 0").select("key"), "key", "left_semi")
            keys = keys.join(known.groupBy("key").agg(F.count("*").alias("held")), "key", "left")
            before = F.coalesce("held", F.lit(0))
        copies = F.least(before + F.col("by"), F.lit(2)) - F.least(before, F.lit(2))
        changes = written(keys.select("key", copies.cast("int").alias("copies")).where("copies != 0"), "filter-changes")
        self._write_filters(changes, folder)
        if change < 0:
            touch(self.spark, f"{folder}/_removal")
        touch(self.spark, f"{folder}/_ready")
        self.version += 1

    def _write_filters(self, changes: DataFrame, folder: str) -> None:
        """Apply changes to the filters, or build them anew with more shards when they fill up."""
        room = int(BUCKETS * SLOTS * LOAD)
        shards, held = self.filters().agg(F.count("*"), F.sum("held")).first() if self.version else (0, 0)
        total = held + changes.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
        if shards and total <= room * shards:
            old = self.filters()
        else:
            if self.version:
                before = self.references().groupBy("key").agg(F.least(F.count("*"), F.lit(2)).alias("copies"))
                changes = before.unionByName(changes).groupBy("key").agg(F.sum("copies").alias("copies"))
            shards = (2 if shards else 1) * total // room + 1
            old = self.spark.range(shards).selectExpr("int(id) as shard", "binary(null) as slots", "0L as held", "false as full")

        def update(rows: pa.Table, filters: pa.Table) -> pa.Table:
            found, keys = _filter(filters), _packed(rows.column("key"))
            copies = rows.column("copies").to_numpy()
            found.remove(np.repeat(keys, np.maximum(-copies, 0), axis=0))
            found.add(np.repeat(keys, np.maximum(copies, 0), axis=0))
            values = [filters.column("shard")[0].as_py()], [found.slots.tobytes()], [np.count_nonzero(found.slots)], [found.full]
            kinds = (pa.int32(), pa.binary(), pa.int64(), pa.bool_())
            arrays = [pa.array(value, kind) for value, kind in zip(values, kinds, strict=True)]
            return pa.table(arrays, ["shard", "slots", "held", "full"])

        dealt = changes.select("key", F.col("copies").cast("int").alias("copies"), _shard(shards).alias("shard"))
        new = dealt.groupBy("shard").cogroup(old.groupBy("shard")).applyInArrow(update, _FILTER)
        new.write.mode("overwrite").parquet(f"{folder}/filters")

    def repeated(self, documents: DataFrame) -> DataFrame:
        """``doc_id`` and ``keys`` of the lines that documents of the collection have to drop."""
        own = self.references().join(documents.select("doc_id"), "doc_id", "left_semi")
        several = self.counted(own.select("key").distinct()).where("copies > 1")
        first = (
            self.references()
            .join(several, "key", "left_semi")
            .groupBy("key")
            .agg(F.min("doc_id").alias("first"))
        )
        later = own.join(first, "key").where(F.col("doc_id") > F.col("first"))
        return later.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))

    def clean(self, documents: DataFrame) -> DataFrame:
        """Documents of the collection without the lines that an earlier one has, with ``n_lines`` and ``n_dropped``."""
        kept = documents.drop("n_lines", "n_dropped")
        own = kept.columns
        keys = "keys"
        while keys in own:
            keys += "_"

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, counts, dropped = [], [], []
                for text, gone in zip(batch.column("text").to_pylist(), batch.column(keys).to_pylist(), strict=True):
                    lines = (text or "").split("\n")
                    counts.append(len(lines))
                    if gone:
                        gone = set(gone)
                        lines = [line for line, key in zip(lines, line_keys(text), strict=True) if not key or _digest(key) not in gone]
                        text = "\n".join(lines)
                    texts.append(text)
                    dropped.append(counts[-1] - len(lines))
                columns = {name: batch.column(name) for name in own} | {"text": pa.array(texts, pa.string())}
                columns |= {"n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        joined = kept.join(self.repeated(documents).withColumnRenamed("keys", keys), "doc_id", "left")
        return joined.mapInArrow(run, extended(kept.schema, "n_lines long, n_dropped long"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, dropped lines and a digest of the rest of every document, in a collection of all of them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    index = LineIndex(spark, scratch_path(spark, "line-index"))
    index.add(documents)
    return index.clean(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )
