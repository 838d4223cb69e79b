"""Rules of robots.txt files (RFC 9309): which of them hold for a crawler, and whether they allow a URL.

Per-record helpers; Spark distributes the files and the URLs.
"""

from __future__ import annotations

import functools
import re

_LINE = re.compile(r"\s*([A-Za-z-]+)\s*:\s*([^#]*)")
_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})")
_UNRESERVED = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-._~")
# A rule writes these as escapes when it means the characters themselves.
_SPECIAL = {"*": "%2A", "$": "%24"}


def comparable(path: str) -> str:
    """A path and query with escapes written in one way, so that equal ones have equal text.

    Non-ASCII characters are escaped, escaped letters and digits are not. In
    the query, reserved characters count the same escaped or not.
    """
    path = re.sub(r"[^\x21-\x7e]", lambda m: "".join(f"%{b:02X}" for b in m.group().encode("utf-8", "replace")), path)
    before, mark, query = path.partition("?")

    def plain(m: re.Match, reserved: str = "") -> str:
        character = chr(int(m.group(1), 16))
        return character if character in _UNRESERVED or character in reserved else m.group().upper()

    return _ESCAPE.sub(plain, before) + mark + _ESCAPE.sub(lambda m: plain(m, ":/?#[]@!&'()+,;="), query)


def rules_for(text: str, agent: str) -> str:
    """The rules of all groups that name the agent, else of those for any agent.

    One rule a line: + for allow or - for disallow, then the path. Rules
    without a path are left out.
    """
    groups: dict[str, list[str]] = {"*": []}
    names: list[str] = []
    open_group = False  # whether the last line that counts named an agent
    for line in re.split(r"\r\n|\n|\r", text.removeprefix("\ufeff")):
        found = _LINE.match(line)
        if not found:
            continue
        key, value = found.group(1).lower(), found.group(2).strip()
        if key == "user-agent":
            names = [*names, value.lower()] if open_group else [value.lower()]
            groups.setdefault(value.lower(), [])
            open_group = True
        elif key in ("allow", "disallow"):
            open_group = False
            if value:
                for name in names:
                    groups[name].append(("+" if key == "allow" else "-") + comparable(value))
    return "\n".join(groups.get(agent.lower(), groups["*"]))


def matches(rule: str, path: str) -> bool:
    """Whether a rule's path fits: ``*`` is any text, ``$`` at the end stands for the end."""
    whole = rule.endswith("$")
    first, *parts = (rule[:-1] if whole else rule).split("*")
    if not path.startswith(first):
        return False
    at = len(first)
    if not parts:
        return not whole or at == len(path)
    for part in parts[:-1]:
        at = path.find(part, at)
        if at < 0:
            return False
        at += len(part)
    last = parts[-1]
    return path.endswith(last) and len(path) - len(last) >= at if whole else path.find(last, at) >= 0


@functools.lru_cache(maxsize=4096)
def _by_length(rules: str) -> list[tuple[str, bool]]:
    """Longest rules first; of equal ones, allow before disallow."""
    found = [(rule[1:], rule[0] == "+") for rule in rules.split("\n") if rule]
    return sorted(found, key=lambda rule: (-len(rule[0]), not rule[1]))


def allows(rules: str, url: str) -> bool:
    """Whether rules from :func:`rules_for` allow a URL; the file itself is always allowed."""
    target = re.sub(r"^[^:]*://[^/?#]*", "", url, count=1).split("#", 1)[0]
    target = comparable(target if target.startswith("/") else "/" + target)
    if target == "/robots.txt":
        return True
    target = re.sub(r"[*$]", lambda m: _SPECIAL[m.group()], target)
    return next((allow for rule, allow in _by_length(rules) if matches(rule, target)), True)
