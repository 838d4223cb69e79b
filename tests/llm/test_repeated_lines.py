"""Line dedup on texts made up for the tests, while documents join and leave."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from crawlkit.llm import repeated_lines
from crawlkit.llm.cuckoo import CuckooFilter

SCHEMA = "doc_id long, text string, keys string, n_lines long"
LINES = ["Terms of service apply", "terms OF service apply \t", "short", "", "\x0bÉcole élémentaire", "école élémentaire", "漢字漢字漢字漢字漢字", "漢字 only nine"]


def random_texts(ids, seed):
    rng = np.random.default_rng(seed)
    lines = [*LINES, *(f"line number {k}" for k in range(40))]
    return {i: None if i % 17 == 5 else "\n".join(rng.choice(lines, rng.integers(1, 12))) for i in ids}


def plain_result(texts):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    owners = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            owners[key(line)].add(i)
    found = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(owners[key(line)]) == i]
        found[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return found


@pytest.mark.parametrize("buckets", [1 << 14, 4])
def test_documents_join_and_leave(spark, tmp_dir, monkeypatch, buckets):
    """With four buckets a shard, the filters are built anew as they fill up, and some overflow."""
    monkeypatch.setattr(repeated_lines, "BUCKETS", buckets)
    texts = random_texts(range(60), 1)
    table = spark.createDataFrame([(i, text, "x", 0) for i, text in texts.items()], SCHEMA)
    index = repeated_lines.LineIndex(spark, f"{tmp_dir}/lines")

    def check(ids):
        held = {i: texts[i] for i in ids}
        given = table.where(table.doc_id.isin(list(ids)))
        found = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in index.clean(given).collect()}
        assert found == plain_result(held)

    index.add(table.where("doc_id >= 30"))
    check(range(30, 60))
    index.add(table.where("doc_id < 40"))  # ten of them are there already
    check(range(60))
    index.remove(table.where("doc_id < 20"))
    index.remove(table.where("doc_id < 5"))
    index = repeated_lines.LineIndex(spark, f"{tmp_dir}/lines")
    check(range(20, 60))


def test_rows_without_their_own_id(spark, tmp_dir):
    rows = [(None, "the same long line"), (3, "the same long line"), (3, "the same long line"), (4, "The same long line")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    index = repeated_lines.LineIndex(spark, f"{tmp_dir}/lines")
    index.add(table.limit(0))
    index.add(table)
    assert Counter((r.doc_id, r.n_dropped) for r in index.clean(table).collect()) == {(None, 0): 1, (3, 0): 2, (4, 1): 1}


def test_filter_counts_copies_and_forgets_them():
    keys = np.random.default_rng(2).integers(0, 256, (3000, 16), dtype=np.uint8)
    found = CuckooFilter(1024)
    found.add(np.repeat(keys, 1 + np.arange(3000) % 2, axis=0)[: 3000])
    assert not found.full
    held = np.bincount(np.repeat(np.arange(3000), 1 + np.arange(3000) % 2)[:3000], minlength=3000)
    assert (found.count(keys) >= held).all() and (found.count(keys) > held).mean() < 0.01
    found.remove(keys[:1000])
    assert (found.count(keys)[:1000] >= held[:1000] - 1).all() and np.count_nonzero(found.slots) == 2000
    found.add(keys)
    found.add(keys)
    assert found.full and (found.count(keys) > 1).all()
