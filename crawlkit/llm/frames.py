"""Helpers shared by the text operators: schemas, written intermediate tables, sized joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from crawlkit.session import scratch_path

#: A written table up to this size is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def extended(schema: StructType, more: str) -> StructType:
    """A schema with the columns of a DDL string appended."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared checkpoint folder and read it back.

    This cuts the lineage: work done so far survives a lost executor.
    """
    spark = table.sparkSession
    path = scratch_path(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def table_bytes(table: DataFrame) -> int:
    """Size on disk of a table returned by ``written``."""
    spark: SparkSession = table.sparkSession
    files = table.inputFiles()
    if not files:
        return 0
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.getContentSummary(folder).getLength()


def sized(table: DataFrame) -> DataFrame:
    """A written table, marked for broadcast only if its files are small enough."""
    return F.broadcast(table) if table_bytes(table) <= BROADCAST_BYTES else table


def shared_keys(rows: DataFrame, key: str, owner: str) -> DataFrame:
    """Rows whose 64-bit ``key`` another owner has too; an owner may have a key once only.

    The rows of a task are sorted and stream through it, each compared with
    its neighbours, so no group is ever held, however many rows share a key.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, joined = None, False  # the row not yet decided, and whether the one before it has its key
        for batch in batches:
            if batch.num_rows:
                rows = batch if last is None else pa.concat_batches([last, batch])
                keys = rows.column(key).to_numpy()
                same = keys[1:] == keys[:-1]
                before = np.r_[joined, same]
                yield rows.slice(0, len(keys) - 1).filter(pa.array(before[:-1] | same))
                last, joined = rows.slice(len(keys) - 1), bool(before[-1])
        if joined:
            yield last

    return rows.repartition(key).sortWithinPartitions(key, owner).mapInArrow(run, rows.schema)


def packed(table: DataFrame, column: str = "text") -> DataFrame:
    """A table whose texts are compressed one by one, for shuffles that carry them; see :func:`unpacked`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            texts = [
                None if text is None else len(data := text.encode()).to_bytes(8, "little") + codec.compress(data, asbytes=True)
                for text in batch.column(column).to_pylist()
            ]
            yield batch.set_column(batch.schema.get_field_index(column), column, pa.array(texts, pa.binary()))

    fields = [StructField(f.name, BinaryType()) if f.name == column else f for f in table.schema.fields]
    return table.mapInArrow(run, StructType(fields))


def unpacked(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Batches of a packed table with their texts."""
    codec = pa.Codec("zstd")
    for batch in batches:
        texts = [
            None if data is None else codec.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
            for data in batch.column(column).to_pylist()
        ]
        yield batch.set_column(batch.schema.get_field_index(column), column, pa.array(texts, pa.binary()).cast(pa.string()))


def _own_ids(documents: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is theirs alone; if some have none or share it, all are numbered in its order.

    Rows with one id are ordered by their text, those without one come last.
    """
    shared = documents.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 or doc_id is null")
    if not shared.limit(1).count():
        return documents
    ordered = documents.orderBy(F.asc_nulls_last("doc_id"), "text")
    return written(ordered.withColumn("doc_id", F.monotonically_increasing_id()), "numbered-documents")


def shielded(documents: DataFrame, stage: Callable[[DataFrame], DataFrame], own_ids: bool = False) -> DataFrame:
    """Run a stage that changes or drops documents, whatever other columns they have.

    The stage sees ``doc_id``, ``text``, ``source`` and ``n_chars``, as far as
    they exist, and the whole row in ``given``, which it must keep. With
    ``own_ids`` each row has an id of its own there.
    """
    used = [name for name in ("doc_id", "text", "source", "n_chars") if name in documents.columns]
    kept = [F.col(f"`{name}`") for name in documents.columns if name not in ("text", "n_chars")]
    rows = documents.select(*used, F.struct(*kept).alias("given"))
    done = stage(_own_ids(rows) if own_ids else rows)
    return done.select(*(F.col(name) if name in ("text", "n_chars") else F.col("given")[name].alias(name) for name in documents.columns))
