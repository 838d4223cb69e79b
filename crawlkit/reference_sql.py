"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` file lies beside the module that implements the query
``NAME`` (``operators/``, ``sinks/`` or ``streaming/``) and computes the same
result over the input tables registered as views under their own names.
Tests compare the Spark jobs with these statements on small tables.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("crawlkit.operators", "crawlkit.sinks", "crawlkit.streaming")


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL, for every query that has one."""
    out: dict[str, str] = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
