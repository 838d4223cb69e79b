"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists the byte strings of a vocabulary by merge rank. The model is
serialised straight from it, without training: every byte becomes one private
character, a piece's score is its negative rank, and the normaliser is the
identity, so sentencepiece merges exactly the pairs that the ranks call for.
Texts are cut into pre-tokens first and each is encoded on its own. Decoding
maps ids back to pieces and pieces back to bytes.

Nulls count as empty texts, which have no tokens. Columns of the input are kept
except ``tokens`` and ``decoded``, which are replaced.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from crawlkit.llm.frames import extended
from crawlkit.llm.pretokens import PretokenIds
from crawlkit.llm.word_hashes import text_buffer, text_slices

#: Byte b is written as the character with this code plus b: letters that no normaliser touches.
_FIRST_CHARACTER = 0x100


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file (base64 token and rank per line) in rank order."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} are not 0 to {len(ranked) - 1}, each once")
    return [token for _, token in ranked]


def _as_characters(data: bytes) -> str:
    return (np.frombuffer(data, np.uint8).astype("<u2") + _FIRST_CHARACTER).tobytes().decode("utf-16-le")


def serialized_model(vocabulary: Sequence[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks; its unknown piece comes last."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, token in enumerate(vocabulary):
        model.pieces.add(piece=_as_characters(token), score=-rank)
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary: Sequence[bytes]) -> None:
        self.pieces = np.array(vocabulary, dtype=object)
        processor = sentencepiece.SentencePieceProcessor(model_proto=serialized_model(vocabulary))
        # A pre-token that is itself in the vocabulary is one token, even where merges miss it.
        whole = processor.encode([_as_characters(token) for token in vocabulary], num_threads=1)
        missed = {token: [rank] for rank, (token, ids) in enumerate(zip(vocabulary, whole, strict=True)) if ids != [rank]}

        def encode(tokens: Sequence[bytes]) -> list[list[int]]:
            ends = list(accumulate(map(len, tokens), initial=0))
            text = _as_characters(b"".join(tokens))
            found = processor.encode([text[a:b] for a, b in pairwise(ends)], num_threads=1)
            return [missed.get(token, ids) for token, ids in zip(tokens, found, strict=True)] if missed else found

        self.lookup = PretokenIds(encode)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.pieces[ids])


@functools.lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The encoder for a rank file; kept by the Python worker between batches."""
    return ByteBpe(read_ranks(path))


def encode_and_decode(texts: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Add ``tokens`` (ids as little-endian unsigned 32-bit integers) and ``decoded`` (their bytes).

    ``ranks`` is the path of a rank file that every executor can open.
    """
    kept = texts.drop("tokens", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks)
        for batch in text_slices(batches, text):
            found = bpe.lookup.of(*text_buffer(batch.column(text)))
            ids = [found.ids[a:b] for a, b in pairwise(found.first.tolist())]
            tokens = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
            decoded = pa.array([bpe.decode(x) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens, decoded], [*batch.schema.names, "tokens", "decoded"])

    return kept.mapInArrow(run, extended(kept.schema, "tokens binary, decoded binary"))


def round_trip_digests(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(documents, ranks).select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
