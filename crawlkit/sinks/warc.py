"""Write stored responses as web archive (WARC/1.1) files, with an index that finds each record.

Every record is a gzip member of its own, so one can be read alone from its
file, offset and length, and a whole file is still a valid gzip file.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import http.client
import re
import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

INDEX = "response_id long, url string, status int, fetched_at timestamp, digest string, file string, offset long, length long"
#: A file is closed once it has reached this size.
FILE_BYTES = 1 << 30
_BREAK = re.compile(r"\r\n|[\r\n]")
_ESCAPED = re.compile(r"[^\x21-\x7e]+")


def record(response_id: int, url: str, status: int, fetched_at: dt.datetime, encoding: str | None, body: bytes) -> tuple[bytes, str]:
    """A response record, not yet compressed, and the digest of its body."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()
    head = f"HTTP/1.1 {status} {http.client.responses.get(status, '')}\r\n"
    if encoding is not None:
        head += f"Content-Encoding: {_BREAK.sub(' ', encoding)}\r\n"
    answer = f"{head}Content-Length: {len(body)}\r\n\r\n".encode() + body
    target = _ESCAPED.sub(lambda found: urllib.parse.quote(found.group()), url)
    at = fetched_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    fields = {
        "WARC-Type": "response",
        # The same row gets the same id whenever it is written.
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{response_id} {at} {digest} {target}')}>",
        "WARC-Date": at,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(answer),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + answer + b"\r\n\r\n", digest


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path) if ":/" in path else f"file://{path}")


class _Archive:
    """One file, written under a name of its own and named for good when it is complete."""

    def __init__(self, folder: str, name: str):
        self.path, self.size = f"{folder}/{name}", 0
        self._system, self._final = file_system(self.path)
        self._draft = f"{file_system(folder)[1]}/_drafts/{uuid.uuid4().hex}"
        self._system.create_dir(self._draft.rpartition("/")[0])
        self._out = self._system.open_output_stream(self._draft, compression=None)

    def add(self, data: bytes) -> tuple[int, int]:
        """Offset and length of the new member."""
        member = gzip.compress(data, mtime=0)
        self._out.write(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def close(self) -> None:
        self._out.close()
        self._system.move(self._draft, self._final)


def export_warc(responses: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all responses under ``{folder}/archive`` and return the index, one row each.

    ``folder`` must be new and on shared storage. Each task writes files of its
    own, named by its number, so a repeated task replaces what it wrote before;
    unfinished files stay in ``_drafts``. A null body is written as an empty one.
    """
    archive = re.sub("^file:/+", "/", f"{folder}/archive")  # so that the index names files as any tool opens them

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, out = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            places = []
            for row in batch.to_pylist():
                if out is None:
                    out = _Archive(archive, f"responses-{task:06d}-{number:04d}.warc.gz")
                    number += 1
                data, digest = record(
                    row["response_id"], row["url"], row["status"], row["fetched_at"], row["content_encoding"], row["body"] or b""
                )
                places.append((digest, out.path, *out.add(data)))
                if out.size >= file_bytes:
                    out.close()
                    out = None
            if places:
                digests, files, offsets, lengths = zip(*places, strict=True)
                kept = [batch.column(name) for name in ("response_id", "url", "status", "fetched_at")]
                found = [pa.array(digests), pa.array(files), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
                names = ["response_id", "url", "status", "fetched_at", "digest", "file", "offset", "length"]
                yield pa.RecordBatch.from_arrays([*kept, *found], names)
        if out is not None:
            out.close()

    rows = responses.select("response_id", "url", "status", "fetched_at", "content_encoding", "body")
    rows.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return responses.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_record(file: str, offset: int, length: int) -> bytes:
    """One record, as its index row finds it."""
    system, path = file_system(file)
    with system.open_input_file(path) as data:
        data.seek(offset)
        return gzip.decompress(data.read(length))
