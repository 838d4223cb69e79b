"""Anchor extraction from raw HTML, following the HTML5 tokenizer rules.

This is the per-page helper behind :func:`crawlkit.operators.links.extract_anchors`.
It runs inside Arrow-batched Python tasks; Spark partitions the pages and
explodes the result. Only what decides which ``<a href>`` elements exist is
modelled: comments and bogus comments, raw-text and escapable raw-text elements
(whose content is never markup), tag and attribute tokenization (case, quoting,
duplicate attributes) and character references inside attribute values.
Tree repair that clones or moves elements is not modelled.
"""

from __future__ import annotations

import html
import html.entities
import re
from collections.abc import Iterator

# Elements whose content the tokenizer reads as text, so any "<a" inside them
# is not a tag. noscript is raw text because scripting is assumed enabled.
RAW_TEXT_ELEMENTS = frozenset(
    ["script", "style", "textarea", "title", "noscript", "xmp", "iframe", "noembed", "noframes"]
)
# Those of them whose content is not part of what a page says.
HIDDEN_ELEMENTS = frozenset(["script", "style", "textarea", "noscript"])

_WS = " \t\n\f\r"
# Upper- to lower-case for ASCII letters only, as HTML compares names.
_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# What ends a raw-text element: its end tag in any case, up to the character after the name.
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[{_WS}/>]|\Z)", re.ASCII | re.IGNORECASE) for name in RAW_TEXT_ELEMENTS
}
_NAMED = html.entities.html5
_CHARREF = re.compile(r"&(#[xX][0-9a-fA-F]+;?|#[0-9]+;?|[0-9A-Za-z]+;?)")


def _decode_attribute(value: str) -> str:
    """Decode character references the way they are decoded in an attribute value."""
    if "&" not in value:
        return value

    def repl(m: re.Match) -> str:
        body = m.group(1)
        if body[0] == "#":
            return html.unescape(m.group(0))
        if body in _NAMED:
            # A legacy reference without ';' followed by '=' stays literal.
            if not body.endswith(";"):
                nxt = value[m.end() : m.end() + 1]
                if nxt == "=":
                    return m.group(0)
            return _NAMED[body]
        return m.group(0)

    return _CHARREF.sub(repl, value)


def _skip_to(text: str, i: int, needle: str) -> int:
    j = text.find(needle, i)
    return len(text) if j < 0 else j + len(needle)


def _comment_end(text: str, i: int) -> int:
    """i points just after '<!--'; return the index after the comment."""
    if text.startswith(">", i):
        return i + 1
    if text.startswith("->", i):
        return i + 2
    j = i
    n = len(text)
    while j < n:
        k = text.find("--", j)
        if k < 0:
            return n
        if text.startswith("--!>", k):
            return k + 4
        if text.startswith("-->", k):
            return k + 3
        j = k + 1
    return n


def _raw_text_end(text: str, i: int, name: str) -> tuple[int, int]:
    """Where the content of a raw-text element ends, and the index just after its end tag."""
    end = _RAW_TEXT_END[name].search(text, i)
    if end is None:
        return len(text), len(text)
    return end.start(), _skip_to(text, end.end(), ">")


def _parse_tag(text: str, i: int):
    """Tokenize a start or end tag whose name starts at i.

    Returns (name, attributes, end_index) or None when the input ends inside
    the tag, in which case the tag is dropped. Attributes keep the first value
    of a repeated name, with character references decoded.
    """
    n = len(text)
    j = i
    while j < n and text[j] not in _WS + "/>":
        j += 1
    name = text[i:j].translate(_ASCII_LOWER)
    attrs: dict[str, str] = {}
    while True:
        while j < n and text[j] in _WS:
            j += 1
        if j >= n:
            return None
        c = text[j]
        if c == ">":
            return name, attrs, j + 1
        if c == "/":
            j += 1
            continue
        # Attribute name; a leading '=' belongs to the name.
        k = j + 1
        while k < n and text[k] not in _WS + "/>=":
            k += 1
        aname = text[j:k].translate(_ASCII_LOWER)
        j = k
        while j < n and text[j] in _WS:
            j += 1
        value = ""
        if j < n and text[j] == "=":
            j += 1
            while j < n and text[j] in _WS:
                j += 1
            if j >= n:
                return None
            q = text[j]
            if q in "\"'":
                end = text.find(q, j + 1)
                if end < 0:
                    return None
                value = text[j + 1 : end]
                j = end + 1
            elif q == ">":
                value = ""
            else:
                k = j
                while k < n and text[k] not in _WS + ">":
                    k += 1
                value = text[j:k]
                j = k
            value = _decode_attribute(value)
        if aname not in attrs:
            attrs[aname] = value


def _tokens(text: str) -> Iterator[tuple[str, str | None, dict[str, str] | None]]:
    """The page as (text before it, tag, attributes), in document order.

    The tag is ``a`` or ``/a``, the name of a raw-text element whose content is
    the text, ``""`` for anything else that is no text, and null at the end.
    Text is given as written, before character references are decoded.
    """
    n = len(text)
    i = start = 0
    before = ""  # text in front of an empty end tag, which is nothing at all
    while True:
        lt = text.find("<", i)
        if lt < 0 or lt + 1 >= n:
            yield before + text[start:], None, None
            return
        c = text[lt + 1]
        name, attrs = "", None
        if c == "!":
            i = _comment_end(text, lt + 4) if text.startswith("<!--", lt) else _skip_to(text, lt + 2, ">")
        elif c == "?":
            i = _skip_to(text, lt + 2, ">")
        elif c == "/" and text.startswith("</>", lt):
            before += text[start:lt]
            i = start = lt + 3
            continue
        elif c == "/" and not (lt + 2 < n and text[lt + 2].isascii() and text[lt + 2].isalpha()):
            i = _skip_to(text, lt + 2, ">")
        elif c == "/" or (c.isascii() and c.isalpha()):
            tag = _parse_tag(text, lt + 1 + (c == "/"))
            if tag is None:
                yield before + text[start:lt], None, None
                return
            name, attrs, i = tag
            name = "/" * (c == "/") + name
        else:
            i = lt + 1
            continue
        yield before + text[start:lt], name if name in ("a", "/a") else "", attrs
        before = ""
        if name == "plaintext":
            yield text[i:], name, None
            yield "", None, None
            return
        if name in RAW_TEXT_ELEMENTS:
            end, after = _raw_text_end(text, i, name)
            yield text[i:end], name, None
            i = after
        start = i


def anchor_hrefs(text: str | None) -> list[str]:
    """The href values of the <a> elements of a page, in document order."""
    return [attrs["href"] for _, tag, attrs in _tokens(text or "") if tag == "a" and "href" in attrs]


def _decode_text(value: str) -> str:
    """Decode character references in text; one for a control character stays a separator."""
    return _CHARREF.sub(lambda m: html.unescape(m.group()) or " ", value) if "&" in value else value


def page_texts(text: str | None) -> tuple[list[str], list[tuple[str, int, int]]]:
    """The pieces of text a page shows, and each link as its href and the range of its pieces.

    Tags and comments divide pieces. A link's text ends at the next ``<a>`` or
    ``</a>`` tag. Scripts, styles, text areas and noscript elements are left out.
    """
    pieces: list[str] = []
    links: list[tuple[str, int, int]] = []
    href, first = None, 0
    for piece, tag, attrs in _tokens(text or ""):
        if tag not in HIDDEN_ELEMENTS and piece:
            literal = tag in RAW_TEXT_ELEMENTS and tag != "title" or tag == "plaintext"
            pieces.append(piece if literal else _decode_text(piece))
        if tag in ("a", "/a", None):
            if href is not None:
                links.append((href, first, len(pieces)))
            href, first = attrs.get("href") if tag == "a" else None, len(pieces)
    return pieces, links
