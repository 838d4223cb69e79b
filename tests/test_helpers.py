"""Per-record helpers: anchor tokenizing, URL resolution, gzip and login JSON."""

import gzip

import pytest

from crawlkit.functions.html_anchors import anchor_hrefs
from crawlkit.functions.payloads import gunzip_lenient, login_json_facts
from crawlkit.functions.url_resolve import resolve

BASE = "https://a.example/d/p?q=1"


@pytest.mark.parametrize(
    "href, want",
    [
        ("x", "https://a.example/d/x"),
        ("../../x", "https://a.example/x"),
        ("?z=2", "https://a.example/d/p?z=2"),
        ("", "https://a.example/d/p?q=1"),
        ("#", "https://a.example/d/p?q=1"),
        ("/für", "https://a.example/f%C3%BCr"),
        ("/a b,", "https://a.example/a%20b,"),
        ("HTTP://a.example/x", "http://a.example/x"),
        ("//b.example/a/../c", "https://b.example/c"),
        ("https://A.example/x", "https://A.example/x"),
        ("https://a.example:443/x", "https://a.example:443/x"),
        ("httpx://b.example/", "httpx://b.example/"),
        ("/x#top", "https://a.example/x#top"),
        ("/go?to=mailto:x", "https://a.example/go?to=mailto:x"),
        ("javascript:void(0)", "javascript:void(0)"),
        ("ftp://b.example/", "ftp://b.example/"),
        ("MAILTO:x@b.example", "mailto:x@b.example"),
        ("/%zz", None),
        ("/bad\npath", None),
        ("/p/%C3%A9 x", "https://a.example/p/%C3%A9%20x"),
        ("./", "https://a.example/d/"),
        ("..", "https://a.example/"),
    ],
)
def test_resolve_vectors(href, want):
    assert resolve(BASE, href) == want


def test_resolve_against_base_with_fragment_and_no_path():
    assert resolve("https://h.example/a#part1", "#") == "https://h.example/a"
    assert resolve("https://h.example", "x") == "https://h.example/x"
    assert resolve("https://[fd00::17]:8443/a/b", "../c") == "https://[fd00::17]:8443/c"


def test_anchor_rules():
    page = (
        "<A HREF=/u><a href><a href=\"first\" href=\"second\">"
        "<a href='x?a=1&amp;b=2&c=3&copy=4&copy;'>"
        "<a name=x><link href=y><abbr href=z>"
        "<!-- <a href=c> --><script>var t='<a href=\"/s\">'</script>"
        "<style>a{}</style><textarea><a href=t></textarea>"
        "<noscript><a href=n></noscript><title><a href=ti></title>"
        "<a class=nav href=q >"
    )
    assert anchor_hrefs(page) == ["/u", "", "first", "x?a=1&b=2&c=3&copy=4©", "q"]


def test_anchor_edge_cases():
    assert anchor_hrefs(None) == []
    assert anchor_hrefs("<a href='unterminated") == []
    assert anchor_hrefs("<!--> <a href=a> <!---> <a href=b>") == ["a", "b"]
    assert anchor_hrefs("<SCRIPT>x</script ><a href=after>") == ["after"]
    assert anchor_hrefs("<a\nhref=\"  spaced  \">") == ["  spaced  "]


@pytest.mark.parametrize(
    "end, ends",
    [
        ("</SCRIPT>", True), ("</ScRiPt\n>", True), ("</script/>", True), ("</script a='b'>", True),
        ("</scripts>", False), ("</ script>", False), ("</script\x0b>", False),
        # Letters whose upper or lower case is an ASCII letter are no part of a tag name.
        ("</\u017fcript>", False), ("</scr\u0131pt>", False), ("</scr\u0130pt>", False),
    ],
)
def test_end_of_raw_text(end, ends):
    # \u0130 grows when it is lower-cased, which must not move what follows.
    page = f"\u0130<script><a href=in>{end}<a href=between></script><a href=after>"
    assert anchor_hrefs(page) == ["between", "after"][not ends :]


def test_raw_text_without_an_end():
    assert anchor_hrefs("<a href=a><title><a href=b>") == ["a"]
    assert anchor_hrefs("<a href=a><title><a href=b></TITLE") == ["a"]
    assert anchor_hrefs("<a href=a><title></title <a href=b><a href=c>") == ["a", "c"]


def test_gzip_decoding():
    assert gunzip_lenient(gzip.compress(b"hello")) == (b"hello", True, False)
    assert gunzip_lenient(b"hello") == (b"hello", False, False)
    import random

    rng = random.Random(7)
    text = bytes(rng.choice(b"abcdefghijklmnopqrstuvwxyz ") for _ in range(20000))
    data = gzip.compress(text)
    out, had_header, truncated = gunzip_lenient(data[: len(data) // 2])
    assert had_header and truncated
    assert text.startswith(out) and len(out) > 5000
    # A stream corrupted on purpose, made up for the test.
    corrupt = data[:200] + bytes(b ^ 0xFF for b in data[200:400]) + data[400:]
    out, had_header, truncated = gunzip_lenient(corrupt)
    assert had_header and truncated
    two = gzip.compress(b"one") + gzip.compress(b"two")
    assert gunzip_lenient(two) == (b"onetwo", True, False)


# Login replies made up for the test; "t" is not a real token.
@pytest.mark.parametrize(
    "body, want",
    [
        ('{"status":"success","token":"t"}', (True, "success", True, False)),
        ('  {"user":{"id":1}}\n', (True, None, False, True)),
        ('{"token":null}', (True, None, True, False)),
        ('{"status":"ok","status":"fail"}', (True, "fail", False, False)),
        ("{'status':'ok'}", (False, None, False, False)),
        ('{"status":"ok"} trailing', (False, None, False, False)),
        ('[{"status":"ok"}]', (False, None, False, False)),
        ("not json. ", (False, None, False, False)),
        (None, (False, None, False, False)),
    ],
)
def test_login_json_facts(body, want):
    assert login_json_facts(body) == want


def test_raw_text_end_tag_after_characters_that_lengthen_when_lowered():
    # 'İ' lower-cases to two code points; the end tag must still be found.
    page = "<p>İİİİ</p><SCRIPT>x</SCRIPT><a href=/after>a</a><script>y</script><a href=/z>z</a>"
    assert anchor_hrefs(page) == ["/after", "/z"]
