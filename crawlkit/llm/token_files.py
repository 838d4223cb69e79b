"""Count the tokens of every document in flat token files that have no index.

A token file is a plain run of unsigned 16-bit ids in which an end id closes
each document. Files are read in blocks of a fixed size, each by a range read
of its own, and numpy searches a block for end ids at once. A document may
begin any number of blocks before its end, so a prefix scan over the blocks'
last end positions tells each block where its first document began.

Which documents a file holds, and in which order, is kept in a table beside the
files, so that counts can be named by document.

An empty document has no tokens. Ids after the last end id form an unfinished
document (``closed`` is false). A null text is written as an empty document.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.llm.byte_bpe import load
from crawlkit.llm.frames import written
from crawlkit.llm.word_hashes import text_buffer, text_slices
from crawlkit.session import scratch_path

WIDTH = 2
#: Tokens of a block.
BLOCK = 1 << 22


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path) if ":/" in path else f"file://{path}")


def write_token_files(documents: DataFrame, folder: str, ranks: str, end: int) -> DataFrame:
    """Write the documents' ids (``doc_id``, ``text``) as one token file for each task.

    Returns a row for each stretch of a file: its number of ``tokens``, the
    place of its ``first`` document in the file, and all its ``doc_ids``.
    ``folder`` must be shared storage. A file's name belongs to one attempt of
    a task, and only files in the returned table count, so repeated attempts
    do no harm.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = load(ranks).lookup
        name = f"{folder}/tokens-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.bin"
        system, path = _opened(name)
        system.create_dir(os.path.dirname(path))
        first = 0
        with system.open_output_stream(path) as out:
            for batch in text_slices(batches):
                found = lookup.of(*text_buffer(batch.column("text")))
                ids = np.insert(found.ids, found.first[1:], end)
                out.write(ids.astype("<u2").tobytes())
                held = pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([len(ids)]), pa.array([first]), held], ["file", "tokens", "first", "doc_ids"]
                )
                first += batch.num_rows

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return written(rows.mapInArrow(run, "file string, tokens long, first long, doc_ids array<long>"), "token-files")


def file_sizes(stretches: DataFrame) -> DataFrame:
    """Each ``file`` and its number of ``tokens``."""
    return stretches.groupBy("file").agg(F.sum("tokens").alias("tokens"))


def with_documents(counts: DataFrame, stretches: DataFrame) -> DataFrame:
    """Give counts the ``doc_id`` of their document; an unfinished one has none."""
    places = stretches.select("file", "first", F.posexplode("doc_ids").alias("at", "doc_id"))
    return counts.join(places.select("file", (F.col("first") + F.col("at")).alias("document"), "doc_id"), ["file", "document"], "left")


def _document_ends(files: DataFrame, end: int, block: int) -> DataFrame:
    """Each block's ``ends``: positions in its file just after an end id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, number in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist(), strict=True):
                system, path = _opened(name)
                with system.open_input_file(path) as data:
                    data.seek(number * block * WIDTH)
                    ids = np.frombuffer(data.read(block * WIDTH), "<u2")
                ends = np.flatnonzero(ids == end) + number * block + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name]), pa.array([number]), pa.array([ends])], ["file", "block", "ends"]
                )

    blocks = F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("tokens") / block) - 1, F.lit(0)))
    pieces = files.select("file", F.explode(blocks).alias("block"))
    return pieces.repartition("file", "block").mapInArrow(run, "file string, block long, ends array<long>")


def count_tokens(files: DataFrame, end: int, block: int = BLOCK) -> DataFrame:
    """``file``, ``document`` (from 0), ``start``, ``n_tokens`` without the end id, and ``closed``.

    ``files`` lists each ``file`` and its number of ``tokens``.
    """
    ends = written(_document_ends(files, end, block), "document-ends")
    order = Window.partitionBy("file").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    sums = ends.select("file", "block", F.size("ends").alias("found"), F.array_max("ends").alias("last"))
    begun = sums.select(
        "file",
        "block",
        F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("begin"),
    )
    joined = ends.join(begun, ["file", "block"])
    starts = F.concat(F.array("begin"), "ends")
    whole = joined.select("file", "before", starts.alias("starts"), F.posexplode("ends").alias("at", "stop")).select(
        "file",
        (F.col("before") + F.col("at")).alias("document"),
        F.get("starts", F.col("at")).alias("start"),
        (F.col("stop") - F.get("starts", F.col("at")) - 1).alias("n_tokens"),
        F.lit(True).alias("closed"),
    )
    tails = sums.groupBy("file").agg(F.sum("found").alias("document"), F.coalesce(F.max("last"), F.lit(0)).alias("start"))
    tails = tails.join(files, "file").where("tokens > start")
    unfinished = tails.select("file", "document", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"), F.lit(False))
    return whole.union(unfinished)


def document_token_counts(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Write all documents as token files and count the tokens of each from the files alone."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    end = 50_256  # the vocabulary's free id
    stretches = write_token_files(documents, scratch_path(spark, "tokens"), ranks, end)
    counts = with_documents(count_tokens(file_sizes(stretches), end), stretches)
    return counts.select("doc_id", "n_tokens", F.substring_index("file", "/", -1).alias("file"), "document", "start", "closed")
