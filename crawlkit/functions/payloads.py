"""Per-record helpers for response bodies: gzip decoding and login JSON inspection.

They run inside Arrow-batched tasks; Spark distributes the records.
"""

from __future__ import annotations

import json
import re
import zlib

_FTEXT, _FHCRC, _FEXTRA, _FNAME, _FCOMMENT = 1, 2, 4, 8, 16


def gzip_header_length(body: bytes) -> int | None:
    """Length of a complete, valid gzip member header at the start of ``body``; None if absent."""
    if len(body) < 10 or body[0] != 0x1F or body[1] != 0x8B or body[2] != 8:
        return None
    flags = body[3]
    if flags & 0xE0:
        return None
    pos = 10
    if flags & _FEXTRA:
        if len(body) < pos + 2:
            return None
        xlen = body[pos] | (body[pos + 1] << 8)
        pos += 2 + xlen
        if len(body) < pos:
            return None
    for flag in (_FNAME, _FCOMMENT):
        if flags & flag:
            end = body.find(b"\x00", pos)
            if end < 0:
                return None
            pos = end + 1
    if flags & _FHCRC:
        pos += 2
        if len(body) < pos:
            return None
    return pos


def _inflate_prefix(data: bytes) -> tuple[bytes, bool, bytes]:
    """Inflate a raw deflate stream; returns (output, complete, bytes after the stream).

    On corrupt input the bytes decoded before the fault are returned.
    """
    d = zlib.decompressobj(-zlib.MAX_WBITS)
    out = bytearray()
    chunk = 4096
    for start in range(0, len(data), chunk):
        piece = data[start : start + chunk]
        saved = d.copy()
        try:
            out += d.decompress(piece)
        except zlib.error:
            # Replay the failing chunk one byte at a time to keep every byte
            # that decoded before the fault.
            d = saved
            for i in range(len(piece)):
                try:
                    out += d.decompress(piece[i : i + 1])
                except zlib.error:
                    return bytes(out), False, b""
            return bytes(out), False, b""
        if d.eof:
            return bytes(out), True, d.unused_data
    return bytes(out), d.eof, d.unused_data


def gunzip_lenient(body: bytes) -> tuple[bytes, bool, bool]:
    """Decode a body declared as gzip.

    Returns (decoded, had_header, truncated). A body without a valid gzip
    header is returned unchanged. A stream that ends early or is corrupt
    yields what decoded before the fault, with ``truncated`` set.
    Concatenated members are decoded one after another.
    """
    header = gzip_header_length(body)
    if header is None:
        return body, False, False
    out = bytearray()
    rest = body
    while True:
        data, complete, unused = _inflate_prefix(rest[header:])
        out += data
        if not complete or len(unused) < 8:
            return bytes(out), True, True
        # The member trailer holds the CRC-32 and length of the member's data.
        crc = int.from_bytes(unused[0:4], "little")
        size = int.from_bytes(unused[4:8], "little")
        if crc != zlib.crc32(data) or size != len(data) & 0xFFFFFFFF:
            return bytes(out), True, True
        rest = unused[8:]
        header = gzip_header_length(rest) if rest else None
        if header is None:
            return bytes(out), True, False


def _pairs_last_wins(pairs):
    return dict(pairs)


def login_json_facts(body: str | None) -> tuple[bool, str | None, bool, bool]:
    """Inspect a login response body.

    Returns (is_object, status_value, has_token_key, has_user_key). The body
    must be exactly one strict JSON object, white space around it allowed;
    with duplicate keys the last value counts. ``status_value`` is the
    ``status`` member when it is a string, else None.
    """
    if body is None:
        return False, None, False, False
    try:
        value = json.loads(body, object_pairs_hook=_pairs_last_wins, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None, False, False
    if not isinstance(value, dict):
        return False, None, False, False
    status = value.get("status")
    return True, status if isinstance(status, str) else None, "token" in value, "user" in value


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


# A token's key with its colon: in equal quotes on both sides, escaped or not, or bare.
_TOKEN_KEY = re.compile(
    r"""(?:(\\*["'])(?:access_|refresh_)?token\1|(?<![\w"'\\-])(?:access_|refresh_)?token)\s*:\s*""", re.IGNORECASE
)
_QUOTE = re.compile(r"""(\\*)(["'])""")
_BARE = re.compile(r"[^,}\]\s]*")


def _closing_quote(text: str, at: int, escapes: int, quote: str) -> int:
    """Where the closing quote's backslashes begin, for a value opened by ``escapes`` of them; -1 if it never closes.

    Each level of JSON inside JSON doubles the backslashes and adds one, so a
    quote inside the value has more than the one that ends it.
    """
    start = at
    while (at := text.find(quote, at)) >= 0:
        first = at
        while first > start and text[first - 1] == "\\":
            first -= 1
        more = at - first - escapes
        if more >= 0 and more % (2 * (escapes + 1)) == 0:
            return at - escapes
        at += 1
    return -1


def _closing_bracket(text: str, at: int) -> int:
    """Behind the bracket that closes the one at ``at``, brackets in quotes aside; the text's end if there is none."""
    depth = 0
    while at < len(text):
        if quote := _QUOTE.match(text, at):
            end = _closing_quote(text, quote.end(), len(quote.group(1)), quote.group(2))
            if end < 0:
                break
            at = end + len(quote.group())
            continue
        depth += (text[at] in "{[") - (text[at] in "}]")
        at += 1
        if not depth:
            return at
    return len(text)


def redact_tokens(text: str) -> str:
    """Replace the value of every ``token``, ``access_token`` and ``refresh_token`` by [redacted].

    This also holds in broken JSON and in JSON inside strings. Quotes stay, and
    a value whose quote never closes goes on to the end. An object or array is
    replaced as a whole; a bare null stays.
    """
    out, at = [], 0
    while key := _TOKEN_KEY.search(text, at):
        start = key.end()
        if quote := _QUOTE.match(text, start):
            start = quote.end()
            end = _closing_quote(text, start, len(quote.group(1)), quote.group(2))
            end = len(text) if end < 0 else end
        elif text[start : start + 1] in ("{", "["):
            end = _closing_bracket(text, start)
        else:
            end = _BARE.match(text, start).end()
            if text[start:end] in ("", "null"):
                out.append(text[at:end])
                at = end
                continue
        out += [text[at:start], "[redacted]"]
        at = end
    return "".join(out) + text[at:]
