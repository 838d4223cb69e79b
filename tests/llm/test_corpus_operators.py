"""Corpus operators on small rows made up for the tests, against plain Python versions."""

import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crawlkit.llm import byte_bpe, jaccard_join, packing, private_data, quality_rules, repeated_passages, sharding
from crawlkit.llm import frames, neighbours, url_filters
from crawlkit.llm.word_hashes import text_buffer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STORY = " ".join(f"w{i}" for i in range(60))
# Made-up texts: copies, near copies, shared passages, repeats, odd and missing ones.
TEXTS = {
    1: STORY, 2: STORY, 3: STORY.replace("w59", "end"), 4: "new start " + " ".join(STORY.split()[10:40]), 5: None,
    6: "", 7: " \n\t ", 8: "One two", 9: "one TWO", 10: "no " * 40, 11: "a b c d e", 12: "née 漢字 'll it's\x0b\n\n x",
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "en", None if i % 5 == 0 else "s", len(text or "")) for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_bpe_equals_tiktoken():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = byte_bpe.read_ranks(path)
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    parts = ["'", "s", "ll", " ", "\n", "é", "漢", "1", "!", "\xa0", "\x1c", "word", "'re"]
    rng = np.random.default_rng(1)
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(5000)]
    bpe = byte_bpe.load(path)
    found = bpe.lookup.of(*text_buffer(pa.array(texts)))
    for i, text in enumerate(texts):
        ids = found.ids[found.first[i] : found.first[i + 1]]
        assert ids.tolist() == plain.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_similar_documents_equal_all_pairs(documents):
    sets = {}
    for i, text in TEXTS.items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(documents).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}


def test_groups_of_near_copies_equal_all_pairs(spark, monkeypatch):
    """Many variants of one text around the threshold, and other texts that share a passage with it."""
    monkeypatch.setattr(jaccard_join, "COMMON", 3)
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):
        words = list(base) if i % 3 else [f"x{i}-{k}" for k in range(60)] + base[:60]
        for at in rng.integers(0, 120, rng.integers(0, 6)).tolist():
            words[at] = f"new{rng.integers(0, 9)}"
        texts.append(words[: rng.integers(100, 121)])
    sets = [{tuple(words[k : k + 5]) for k in range(len(words) - 4)} for words in texts]
    component = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(documents).collect()}
    assert found == dict(enumerate(component))
    assert 5 < len(set(component)) < 145


@pytest.mark.parametrize("group", [20_000, 1])
def test_repeated_windows_go(documents, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    first, expected = {}, {}
    for i, text in TEXTS.items():
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone |= set(range(k, k + 13))
        expected[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    found = repeated_passages.without_repeats(documents, single_spaced=True).collect()
    assert {r.doc_id: r.text for r in found} == expected


def test_repeats_inside_documents_count_for_the_size_of_a_group(spark, monkeypatch):
    """Two made-up documents that hold one passage 50 times each."""
    monkeypatch.setattr(repeated_passages, "GROUP", 60)
    documents = spark.createDataFrame([(i, f"{STORY} " * 50) for i in (1, 2)], "doc_id long, text string")
    assert repeated_passages.frequent_prefixes(repeated_passages._prefix_table(documents)).count() > 0
    found = {r.doc_id: r.text for r in repeated_passages.without_repeats(documents, single_spaced=True).collect()}
    assert found == {1: " ".join([STORY] * 50), 2: ""}


def test_packing_fills_sequences_without_gaps(documents):
    rows = packing.pack_documents(documents).toPandas().sort_values(["sequence_id", "offset"])
    assert set(rows.doc_id) == set(TEXTS)
    before = rows.groupby("sequence_id").length.cumsum() - rows.length
    assert (before == rows.offset).all() and rows.groupby("sequence_id").length.sum().max() <= 1024


def test_packed_sequences_hold_the_tokens(spark):
    """A made-up text longer than a sequence, and short ones."""
    texts = {1: " ".join(f"word{i}" for i in range(900)), 2: "One two", 3: "", 4: None, 5: "née 漢字\n"}
    rows = packing.pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).toPandas()
    sequences = {i: b"".join(group.tokens) for i, group in rows.sort_values("offset").groupby("sequence_id")}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in texts.items():
        pieces = rows[rows.doc_id == i].sort_values("piece").itertuples()
        found = b"".join(sequences[p.sequence_id][4 * p.offset : 4 * (p.offset + p.length)] for p in pieces)
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(found, "<u4").tolist() == expected


def test_best_fit_keeps_every_capacity():
    demands = np.random.default_rng(2).uniform(1, 60, (300, 3))
    for measure in ("norm", "dot"):
        bins, _ = packing.best_fit(demands, np.array([100.0, 90.0, 80.0]), np.ones(3), measure)
        used = np.array([demands[bins == b].sum(axis=0) for b in np.unique(bins)])
        assert (used <= np.array([100, 90, 80]) + 1e-6).all()


def test_patterns_find_private_data():
    text = "mail a.b@c.example.org, 10.0.0.1 and 300.1.1.1, card 4111 1111 1111 1111, call +1 (555) 010-9999"
    kinds = [(private_data.KINDS[kind], text[start:end]) for start, kind, end in private_data.pattern_spans(text)]
    assert kinds == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]


def test_shards_grow_only_into_the_new_one(spark):
    keys = spark.range(5000)
    both = keys.select(
        sharding.shard_of(keys.id, [1.0, 2.0, 1.0]).alias("old"), sharding.shard_of(keys.id, [1.0, 2.0, 1.0, 1.0]).alias("new")
    ).toPandas()
    moved = both[both.old != both.new]
    assert (moved.new == 3).all() and 0.15 < len(moved) / 5000 < 0.25 and 0.45 < (both.old == 1).mean() < 0.55


def test_longest_rule_decides(spark):
    urls = ["http://www.Example.com/en/x", "http://a.example.com/en/", "http://x.com", "x", None, "ftp://b.net/fr/?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filters.judge_urls(pages, url_filters.RULES).collect()}
    assert found == {
        0: ("www.example.com/en/", "allow"), 1: ("example.com/en/", "block"), 2: (None, "allow"), 3: (None, "allow"),
        4: (None, "allow"), 5: ("net/fr/", "block"),
    }


def test_neighbours_leave_out_vectors_without_direction(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (4, [0.0, 0.0]), (5, None), (6, [float("nan"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.where("vec_id in (1, 4)")).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(1, 1, 2), (1, 2, 3)]


def test_quality_measures(documents):
    found = {r.doc_id: r for r in quality_rules.judge_documents(documents).collect()}
    assert found[1].kept and not found[8].kept and found[5].n_words == 0
    assert (found[10].n_words, found[10].n_repeat_words, found[10].base_failed) == (40, 40, True)


def test_lines_of_different_documents_are_boilerplate(spark):
    """Made-up pages: 25 different ones share a menu, and 30 copies of one text share every line."""
    menu = [f"menu entry {i}" for i in range(20)]
    pages = [(i, "\n".join([*menu, f"story {i}"]), "news") for i in range(25)]
    copies = [(100 + i, "first line\nsecond line", "news") for i in range(30)]
    lines = quality_rules.line_table(spark.createDataFrame(pages + copies, "doc_id long, text string, source string"))
    found = quality_rules.boilerplate(lines).join(lines, ["host", "line"]).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in found} == {i: 20 for i in range(25)}


def test_rows_without_their_own_id_are_judged_alone(spark):
    """Made-up pages with a common menu: some have no id, some share one, and some come three times."""
    menu = " ".join(f"menu{i}" for i in range(70))
    story = {i: " ".join(f"story{i}-{k}" for k in range(60)) for i in range(25)}
    ids = {i: None if i < 10 else 7 if i < 20 else i for i in story}
    rows = [(ids[i], f"{menu}\n{text}", "news") for i, text in story.items() for _ in range(3 if i % 2 else 1)]
    poor = [(None, "too short", "news"), (7, "too short", "news")]
    documents = spark.createDataFrame(rows + poor, "doc_id long, text string, source string").withColumn("n_chars", F.length("text"))
    found = Counter((r.doc_id, r.text) for r in quality_rules.keep_good_documents(documents).collect())
    assert found == {(ids[i], text): 3 if i % 2 else 1 for i, text in story.items()}


def test_empty_tables_give_empty_results(nothing):
    for operator in (
        jaccard_join.one_of_each, repeated_passages.drop_repeats, private_data.mask_private_data,
        quality_rules.keep_good_documents, packing.pack_documents,
    ):
        assert operator(nothing).count() == 0


def test_stages_take_any_rows(spark):
    """Made-up documents: ids are missing or shared, rows come twice, and columns have the operators' own names."""
    names = ["document", "boilerplate_lines", "windows", "n_words", "spans", "given", "size", "a.b", "packed", "lines"]
    stories = [" ".join(f"s{i}-{k}" for k in range(60)) for i in range(6)]
    passage = " ".join(f"p{k}" for k in range(20))
    rows = [
        (1, f"{stories[0]} {passage}"), (1, f"{stories[1]} {passage}"), (None, stories[2]), (None, f"{stories[3]} {passage}"),
        (None, stories[2]), (2, f"{stories[4]} call +1 (555) 010-9999"), (2, f"{stories[4]} call +1 (555) 010-9999"), (3, None),
    ]
    schema = ", ".join(["doc_id long, text string, source string, n_chars long", *(f"`{name}` string" for name in names)])
    given = spark.createDataFrame([(*row, None, 0, *names) for row in rows], schema)
    for stage in (
        quality_rules.keep_good_documents, jaccard_join.one_of_each, repeated_passages.drop_repeats, private_data.mask_private_data,
    ):
        given = frames.written(stage(given), "stage")
        assert given.columns[4:] == names and all(tuple(r)[4:] == tuple(names) for r in given.collect())
    assert Counter((r.doc_id, r.text) for r in given.collect()) == Counter(
        [(1, f"{stories[0]} {passage}"), (1, stories[1]), (None, stories[2]), (None, stories[3]), (2, f"{stories[4]} call [PHONE]")]
    )
    assert set(packing.pack_documents(given).toPandas().doc_id.fillna(-1)) == {1, 2, -1}
