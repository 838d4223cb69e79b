"""The search index on made-up pages, and against a plain count over stored ones."""

import html
import re
from collections import Counter

import regex

from compare import data_dir
from crawlkit import jobs
from crawlkit.functions.html_anchors import page_texts
from link_model import Pages

HIDDEN = re.compile(r"(?is)<!--.*?-->|<(script|style|textarea|noscript)\b.*?</\1\s*>")
LINK = re.compile(r"(?is)<a\b(?=[^>]*\bhref)[^>]*>(.*?)(?=<a\b|</a\b|$)")


def words(text):
    """Words of a text in which "<" stands for each tag."""
    return [word.lower() for part in text.split("<") for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", html.unescape(part))]


PAGES = {
    "https://a.example/": """<title>Caf&eacute; &lt;b&gt; NEWS</title><!-- hidden --><p>one<b>two</b> x</>y 3&#1;4
        <script>var hidden = "<a href=/x>no</a>"</script><noscript>hidden</noscript><textarea>hidden</textarea>
        <a href="/b">Good News</a> <a href="/b">news <i>to</i>day</a> <a href="/">self</a> <a href="#x">part</a>""",
    "https://a.example/b": '<A HREF="https://c.example/">open <a name=x>closed</a> ΟΔΟΣ <a href="/">home news',
    "https://a.example/none": None,
}
EXPECTED = {
    "https://a.example/": "café b news one two x y 3 4 good news news to day self part",
    "https://a.example/b": "open closed οδος home news",
}
LINKED = {"https://a.example/b": "good news news to day", "https://c.example/": "open", "https://a.example/": "home news"}


def test_text_of_links_ends_where_the_link_does():
    assert page_texts("a<a href=1>b<plaintext>c</a>&amp;") == (["a", "b", "c</a>&amp;"], [("1", 1, 3)])
    assert page_texts("x < y &lt;<a href=1") == (["x < y <"], [])
    assert page_texts(None) == ([], [])


def test_stored_pages_against_plain_patterns(spark):
    base = data_dir("sf0.001")
    rows = {(r.word, r.url): (r.in_page, r.in_links) for r in jobs.search_index(spark, base).collect()}
    pages = Pages(base)
    shown, linked = Counter(), Counter()
    for page in pages.rows:
        url = page["url"]
        text = HIDDEN.sub("<x>", page["html"] or "")
        shown.update((word, url) for word in words(re.sub("<[^>]*>", "<", text)))
        found = [words(re.sub("<[^>]*>", "<", link)) for link in LINK.findall(text)]
        assert len(found) == len(pages.anchors.get(url, []))
        for pos, _, dst, _ in pages.crawlable.get(url, []):
            if dst != url:
                linked.update((word, dst) for word in found[pos])
    assert rows == {key: (shown[key], linked[key]) for key in shown | linked}
