"""Plain-Python model of response decoding, shared by the tests."""

import zlib

from crawlkit.functions.payloads import gzip_header_length


def gunzip(body):
    """Decode gzip members one byte at a time, keeping what decoded before a fault."""
    out = b""
    truncated = False
    rest = body
    while True:
        d = zlib.decompressobj(16 + zlib.MAX_WBITS)
        for i in range(len(rest)):
            try:
                out += d.decompress(rest[i : i + 1])
            except zlib.error:
                return out, True
            if d.eof:
                break
        if not d.eof:
            return out, True
        rest = d.unused_data
        if not rest or gzip_header_length(rest) is None:
            return out, truncated


def decoded(row):
    body = row["body"]
    wants = (row["content_encoding"] or "").lower() == "gzip"
    if body is None or not wants or gzip_header_length(body) is None:
        return body, wants and body is not None, False
    data, cut = gunzip(body)
    return data, False, cut
