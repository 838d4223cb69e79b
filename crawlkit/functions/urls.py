"""URL expressions evaluated inside the JVM (no Python in the hot path).

Two notions of host are used, on purpose:

* ``authority`` keeps the port and the case: it decides whether a link is
  internal and groups per-site reports;
* ``hostname`` drops the port and IPv6 brackets: it decides which crawl
  partition owns a URL, so every port of a site lands in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text after the first "://" up to the first "/", "?" or "#".
_AUTHORITY_RE = r"(?s)^.*?://([^/?#]*)"
# A URL a request can be built from: scheme "://" non-empty authority without
# spaces, and nothing after it that is unparsable.
_VALID_PREFIX_RE = r"(?s)^[A-Za-z][A-Za-z0-9+.\-]*://[^/?# ]+(?:[/?#].*)?$"
_CONTROL_RE = r"[\x00-\x1f\x7f]"
_BAD_ESCAPE_RE = r"%(?![0-9A-Fa-f]{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def authority(url) -> Column:
    """Authority of a URL without any ``userinfo@`` prefix; '' when there is no '://'."""
    raw = F.regexp_extract(_col(url), _AUTHORITY_RE, 1)
    return F.regexp_replace(raw, r"^.*@", "")


def hostname(url) -> Column:
    """Authority without a trailing ``:port`` and without IPv6 brackets; case kept."""
    no_port = F.regexp_replace(authority(url), r":[0-9]*$", "")
    return F.regexp_replace(no_port, r"^\[(.*)\]$", "$1")


def partition_of_host(host, n: int) -> Column:
    """First byte of MD5(hostname) modulo ``n``."""
    first_byte = F.conv(F.substring(F.md5(_col(host)), 1, 2), 16, 10).cast("int")
    return F.pmod(first_byte, F.lit(n)).cast("int")


def partition_of(url, n: int) -> Column:
    """Crawl partition that owns a URL: hash of its hostname, so ports do not matter."""
    return partition_of_host(hostname(url), n)


def origin(url) -> Column:
    """Scheme as written, '://' and the authority (userinfo kept); null without '://'."""
    u = _col(url)
    return F.when(
        u.contains("://"), F.regexp_extract(u, r"(?s)^(.*?://[^/?#]*)", 1)
    )


def is_valid_url(url) -> Column:
    """Whether a request can be built for this URL (scheme, authority, escapes)."""
    u = _col(url)
    return (
        u.rlike(_VALID_PREFIX_RE)
        & ~u.rlike(_CONTROL_RE)
        & ~u.rlike(_BAD_ESCAPE_RE)
    )


def is_http_scheme(url) -> Column:
    return F.lower(F.regexp_extract(_col(url), r"(?s)^([^:]*)://", 1)).isin("http", "https")


def is_crawlable(url) -> Column:
    """Crawlable target: starts with 'http', no '#', 'javascript:' or 'mailto:' anywhere."""
    u = _col(url)
    return (
        u.startswith("http")
        & ~u.contains("#")
        & ~u.contains("javascript:")
        & ~u.contains("mailto:")
    )
