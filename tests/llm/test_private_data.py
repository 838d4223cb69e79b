"""The skip-chain field on texts made up for the tests. All numbers and addresses are invented."""

import numpy as np
import pytest

from crawlkit.llm import private_data


def made_up_texts(count, seed):
    rng = np.random.default_rng(seed)
    texts = []
    for _ in range(count):
        phone = f"+1 555 {rng.integers(100, 999)}-{rng.integers(1000, 9999)}"
        ip = ".".join(map(str, rng.integers(1, 10, 4)))
        parts = [f"call {phone} now", f"host {ip} is up", f"order {rng.integers(10**7, 10**8)} shipped", f"call {phone} again", f"ping {ip} twice"]
        texts.append(" and ".join(parts[i] for i in rng.permutation(5)[: rng.integers(2, 6)]))
    return texts


@pytest.fixture(scope="module")
def field(spark):
    rows = list(enumerate(made_up_texts(600, 1)))
    return private_data.fit_field(spark.createDataFrame(rows, "doc_id long, text string"))


def test_hidden_mentions_are_found_by_their_repetitions(field):
    """The share is measured on documents that the fit has not seen."""
    assert field.found >= 0.9


def test_a_repetition_that_no_pattern_matches_is_found(field):
    text = "call +1-555-010-9999 now, or ring 555-010-9999 later; order 50209999 shipped"
    base = private_data.pattern_spans(text)
    added = set(field.spans(text, base)) - set(base)
    assert {text[start:end] for start, _, end in added} == {"555-010-9999"}


def test_words_alone_are_left_and_patterns_stay(field):
    for text in ("order 4111111111111112 shipped", "", "mail a@b.example and 10.0.0.1", "call 555-010-9999"):
        base = private_data.pattern_spans(text)
        assert field.spans(text, base) == base


def test_every_row_is_searched_by_its_own_text(spark):
    """Also without ids, without text, or with nothing to fit on."""
    rows = [(None, "mail a.b@c.example"), (1, None), (1, ""), (2, "x" * 100_000 + " 10.0.0.1")]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.spans for r in found.collect()) == ["", "", "email:5:18", "ip:100001:100009"]
