"""Pack documents into token sequences of fixed length by vector best fit.

Every document's ids, closed by an end id, are cut into pieces no longer than
a sequence. A sequence has three capacities: tokens, documents (pieces) and
attention cost (the sum of squared piece lengths). Pieces are placed largest
first; among the open sequences with room in every capacity the one that fits
best is taken, by the weighted norm of what would stay free or by the weighted
dot product of demand and free room.

Each task packs blocks of up to ``block`` pieces, so memory is bounded and no
piece waits for the whole table; only the last sequences of a block can be
left part empty. A null text counts as empty: its piece is the end id alone.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from crawlkit.llm.frames import extended
from crawlkit.llm.pretokens import PretokenIds
from crawlkit.llm.word_hashes import text_buffer, text_slices

SEQUENCE_TOKENS = 1024
END_ID = 2
#: Bytes of text that a task encodes at a time; the arrays for them take tens of times as much memory.
SLICE_BYTES = 1 << 20


@functools.lru_cache(maxsize=2)
def _lookup(path: str) -> PretokenIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
    tokenizer = Tokenizer.from_file(path)

    def encode(tokens: Sequence[bytes]) -> list[list[int]]:
        texts = [token.decode() for token in tokens]
        return [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return PretokenIds(encode)


def piece_bounds(tokens: int, longest: int) -> list[int]:
    """Where the pieces of a document of ``tokens`` ids begin and end; only the first may be short."""
    head = tokens % longest or longest
    return [0, *range(head, tokens + 1, longest)]


def token_pieces(
    documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", longest: int = SEQUENCE_TOKENS, end: int = END_ID
) -> DataFrame:
    """Pieces of every document: key, ``piece``, ``start``, ``length``, ``ids_crc32`` and the packed ``tokens``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that every
    executor can open.
    """
    rows = documents.select(key, text)
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, tokens binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _lookup(tokenizer)
        for batch in text_slices(batches, text, SLICE_BYTES):
            found = lookup.of(*text_buffer(batch.column(text)))
            owner, piece, start, length, crc, tokens = [], [], [], [], [], []
            for i, (a, b) in enumerate(pairwise(found.first.tolist())):
                packed = np.append(found.ids[a:b], np.uint32(end)).astype("<u4").tobytes()
                for k, (low, high) in enumerate(pairwise(piece_bounds(b - a + 1, longest))):
                    part = packed[4 * low : 4 * high]
                    owner.append(i)
                    piece.append(k)
                    start.append(low)
                    length.append(high - low)
                    crc.append(zlib.crc32(part))
                    tokens.append(part)
            columns = [batch.column(key).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32())]
            columns += [pa.array(x, pa.int64()) for x in (start, length, crc)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(tokens, pa.binary())], [key, "piece", "start", "length", "ids_crc32", "tokens"]
            )

    return rows.mapInArrow(run, schema)


def best_fit(
    demands: np.ndarray, capacities: np.ndarray, weights: np.ndarray, measure: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """Bin of every item, and how much of the first capacity was taken there before it.

    ``demands`` has a row for each item and a column for each capacity. No
    item may exceed a capacity on its own. ``measure`` is ``norm`` (smallest
    weighted norm of the free room left) or ``dot`` (largest weighted dot
    product of demand and free room); ties go to the bin opened first.
    """
    share = demands / capacities
    if (share > 1).any():
        raise ValueError("an item exceeds a capacity")
    n = len(demands)
    bins, before = np.zeros(n, np.int64), np.zeros(n)
    order = np.argsort(-share[:, 0], kind="stable")
    least = share.min(axis=0) if n else share
    free = np.empty((n, share.shape[1]))  # of open bins, in the order they were opened
    names = np.empty(n, np.int64)
    count = opened = 0
    slack = 1e-9
    for i in order.tolist():
        need = share[i]
        room = free[:count]
        fits = np.flatnonzero((room >= need - slack).all(axis=1))
        if len(fits):
            left = room[fits] - need
            score = -(weights * left**2).sum(axis=1) if measure == "norm" else room[fits] @ (weights * need)
            at = int(fits[np.argmax(score)])
        else:
            free[count], names[count] = 1.0, opened
            at, count, opened = count, count + 1, opened + 1
        bins[i], before[i] = names[at], (1 - free[at, 0]) * capacities[0]
        free[at] -= need
        if (free[at] < least - slack).any():  # nothing fits any more
            free[at : count - 1], names[at : count - 1] = free[at + 1 : count].copy(), names[at + 1 : count].copy()
            count -= 1
    return bins, np.rint(before)


def pack_pieces(
    pieces: DataFrame,
    by: Sequence[str] = ("doc_id", "piece"),
    tokens: int = SEQUENCE_TOKENS,
    documents: int | None = None,
    attention: int | None = None,
    weights: Sequence[float] = (1.0, 1e-6, 1e-6),
    measure: str = "norm",
    block: int = 1 << 15,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    A sequence takes at most ``tokens`` tokens, ``documents`` pieces and an
    ``attention`` cost; the last two default to what ``tokens`` allows anyway.
    ``by`` orders the pieces, so a task that runs again packs them alike.
    """
    capacities = np.array([tokens, documents or tokens, attention or tokens**2], dtype=float)
    weighted = np.array(weights)
    rows = pieces.drop("sequence_id", "offset")

    def packed(held: list[pa.RecordBatch], first: int) -> tuple[list[pa.RecordBatch], int]:
        table = pa.Table.from_batches(held)
        length = table.column("length").to_numpy().astype(float)
        bins, before = best_fit(np.column_stack([length, np.ones_like(length), length**2]), capacities, weighted, measure)
        table = table.append_column("sequence_id", pa.array(first + bins)).append_column("offset", pa.array(before.astype(np.int64)))
        return table.to_batches(), first + (int(bins.max()) + 1 if len(bins) else 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= block:
                held, first = packed(held, first)
                while held:  # a block is let go before the next one is read
                    yield held.pop(0)
        if held:
            yield from packed(held, first)[0]

    dealt = rows.repartition(*by).sortWithinPartitions(*by)
    return dealt.mapInArrow(run, extended(rows.schema, "sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens, with checksums for the ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(documents, tokenizer).drop("tokens")


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Cut and pack documents: every piece with its place and its ``tokens``.

    ``tokens`` holds the ids as 32-bit little-endian integers. The pieces of a
    sequence, joined in the order of ``offset``, are its training input.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(token_pieces(documents, tokenizer))
