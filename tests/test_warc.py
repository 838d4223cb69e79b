"""Archive files read back without the library: every response is there once, and each record stands alone."""

import base64
import datetime as dt
import glob
import gzip
import hashlib

import pyarrow.parquet as pq

from compare import data_dir
from crawlkit import jobs
from crawlkit.sinks.warc import export_warc, read_record


def parsed(data):
    """Header fields of a record, and the status line, headers and body of the response in it."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    assert version == "WARC/1.1" and rest[size:] == b"\r\n\r\n"
    answer, _, body = rest[:size].partition(b"\r\n\r\n")
    first, *lines = answer.decode().split("\r\n")
    return fields, first, dict(line.split(": ", 1) for line in lines), body


def test_every_stored_response_is_archived_once(spark):
    base = data_dir("sf0.01")
    index = jobs.warc_export(spark, base).collect()
    given = {r["response_id"]: r for r in pq.read_table(f"{base}/encoded_responses.parquet").to_pylist()}
    assert sorted(r.response_id for r in index) == sorted(given)
    for row in index:
        with open(row.file, "rb") as data:
            data.seek(row.offset)
            fields, first, headers, body = parsed(gzip.decompress(data.read(row.length)))
        want = given[row.response_id]
        assert (row.url, row.status, body) == (want["url"], want["status"], want["body"])
        assert first.split(" ", 2)[:2] == ["HTTP/1.1", str(want["status"])]
        assert headers.get("Content-Encoding") == want["content_encoding"] and int(headers["Content-Length"]) == len(body)
        digest = "sha1:" + base64.b32encode(hashlib.sha1(want["body"]).digest()).decode()
        assert row.digest == fields["WARC-Payload-Digest"] == digest
        at = want["fetched_at"].replace(tzinfo=dt.timezone.utc)
        assert dt.datetime.fromisoformat(fields["WARC-Date"]) == at
    places = sorted((r.file, r.offset, r.length) for r in index)
    ends = {}
    for file, offset, length in places:  # no gaps, so nothing else is in the files
        assert offset == ends.get(file, 0)
        ends[file] = offset + length
    folder = places[0][0].rpartition("/")[0]
    assert {file: len(open(file, "rb").read()) for file in glob.glob(f"{folder}/*.warc.gz")} == ends


def test_small_files_and_odd_values(spark, tmp_dir):
    at = dt.datetime(2026, 3, 2, 1, 2, 3, 4, tzinfo=dt.timezone.utc)
    rows = [
        (1, "https://a.example/é x\n", 200, at, "gzip\r\nbr", b"abc"), (1, "https://a.example/é x\n", 200, at, None, None),
        (2, "https://a.example/%20", 799, at, "", b"\r\n\r\n"),
    ]
    schema = "response_id long, url string, status int, fetched_at timestamp, content_encoding string, body binary"
    index = export_warc(spark.createDataFrame(rows, schema).coalesce(1), f"{tmp_dir}/warc", file_bytes=1)
    found = sorted((parsed(read_record(r.file, r.offset, r.length)) for r in index.collect()), key=lambda r: (r[1], r[3]))
    assert index.select("file").distinct().count() == 3
    assert [r[3] for r in found] == [b"", b"abc", b"\r\n\r\n"]
    assert found[1][0]["WARC-Target-URI"] == "https://a.example/%C3%A9%20x%0A"
    assert found[1][0]["WARC-Date"] == "2026-03-02T01:02:03.000004Z"
    assert found[1][2] == {"Content-Encoding": "gzip br", "Content-Length": "3"}
    assert found[2][0]["WARC-Target-URI"] == "https://a.example/%20"
    assert export_warc(spark.createDataFrame([], schema), f"{tmp_dir}/none").count() == 0
