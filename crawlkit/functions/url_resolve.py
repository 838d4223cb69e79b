"""Reference resolution of link targets (RFC 3986 section 5.2).

Per-link helper used inside Arrow-batched tasks by
:func:`crawlkit.operators.links.resolve_links`. The base is the URL the page
was requested under. Results follow these rules:

* the scheme is lower-cased, the authority and query are kept as written;
* dot segments are removed from the path;
* spaces and non-ASCII characters in the path become UTF-8 percent escapes
  with upper-case hex, existing escapes are kept;
* an empty fragment is dropped, so ``#`` gives the base without fragment;
* a reference with an ASCII control character, or a result whose path has
  a ``%`` not followed by two hex digits, cannot be parsed and gives None;
* references with a scheme that carry no ``//`` authority (``mailto:``,
  ``javascript:``) resolve to themselves with the scheme lower-cased.
"""

from __future__ import annotations

import re

_SCHEME = re.compile(r"([A-Za-z][A-Za-z0-9+.\-]*):")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")
_NEEDS_ESCAPE = re.compile(r"[^\x21-\x7e]")


def split_reference(ref: str):
    """Split a URI reference into (scheme, authority, path, query, fragment).

    Missing components are None; an empty but present component is ''.
    """
    fragment = None
    if "#" in ref:
        ref, fragment = ref.split("#", 1)
    scheme = None
    m = _SCHEME.match(ref)
    if m:
        scheme = m.group(1)
        ref = ref[m.end() :]
    query = None
    if "?" in ref:
        ref, query = ref.split("?", 1)
    authority = None
    if ref.startswith("//"):
        end = ref.find("/", 2)
        if end < 0:
            authority, ref = ref[2:], ""
        else:
            authority, ref = ref[2:end], ref[end:]
    return scheme, authority, ref, query, fragment


def remove_dot_segments(path: str) -> str:
    """RFC 3986 section 5.2.4."""
    out: list[str] = []
    inp = path
    while inp:
        if inp.startswith("../"):
            inp = inp[3:]
        elif inp.startswith("./"):
            inp = inp[2:]
        elif inp.startswith("/./"):
            inp = inp[2:]
        elif inp == "/.":
            inp = "/"
        elif inp.startswith("/../"):
            inp = inp[3:]
            if out:
                out.pop()
        elif inp == "/..":
            inp = "/"
            if out:
                out.pop()
        elif inp in (".", ".."):
            inp = ""
        else:
            start = 1 if inp.startswith("/") else 0
            nxt = inp.find("/", start)
            if nxt < 0:
                out.append(inp)
                inp = ""
            else:
                out.append(inp[:nxt])
                inp = inp[nxt:]
    return "".join(out)


def _escape_path(path: str) -> str:
    if not _NEEDS_ESCAPE.search(path):
        return path
    return _NEEDS_ESCAPE.sub(
        lambda m: "".join(f"%{b:02X}" for b in m.group(0).encode("utf-8", "surrogatepass")), path
    )


def resolve(base: str | None, href: str | None) -> str | None:
    """Resolve ``href`` against ``base``; None when either cannot be parsed."""
    if base is None or href is None:
        return None
    if _CONTROL.search(href) or _CONTROL.search(base):
        return None
    r_scheme, r_auth, r_path, r_query, r_frag = split_reference(href)
    b_scheme, b_auth, b_path, b_query, _ = split_reference(base)

    if r_scheme is not None and r_auth is None and not r_path.startswith("/"):
        # Opaque reference such as mailto: or javascript:; kept as written.
        out = r_scheme.lower() + ":" + r_path
        if r_query is not None:
            out += "?" + r_query
        if r_frag:
            out += "#" + r_frag
        return out

    if r_scheme is not None:
        scheme, auth, path, query = r_scheme, r_auth, remove_dot_segments(r_path), r_query
    elif r_auth is not None:
        scheme, auth, path, query = b_scheme, r_auth, remove_dot_segments(r_path), r_query
    elif r_path == "":
        scheme, auth, path = b_scheme, b_auth, b_path
        query = r_query if r_query is not None else b_query
    else:
        scheme, auth, query = b_scheme, b_auth, r_query
        if r_path.startswith("/"):
            path = remove_dot_segments(r_path)
        else:
            if b_auth is not None and b_path == "":
                merged = "/" + r_path
            else:
                merged = b_path[: b_path.rfind("/") + 1] + r_path
            path = remove_dot_segments(merged)
    if auth is not None and path and not path.startswith("/"):
        path = "/" + path
    if _BAD_ESCAPE.search(path):
        return None
    out = ""
    if scheme is not None:
        out += scheme.lower() + ":"
    if auth is not None:
        out += "//" + auth
    out += _escape_path(path)
    if query is not None:
        out += "?" + query
    if r_frag:
        out += "#" + r_frag
    return out
