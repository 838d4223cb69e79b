"""Ids of pre-tokens: what an encoder is asked, and what comes back."""

import numpy as np

from crawlkit.llm.pretokens import ASKED, PretokenIds


def test_encoder_gets_few_pretokens_at_a_time():
    asked = []

    def encode(tokens):
        asked.append(len(tokens))
        return [list(token) for token in tokens]

    words = [f" {'abcdefghij'[i % 10]}{chr(0x4E00 + i // 10)}" for i in range(2 * ASKED + 5)]
    texts = ["".join(words[:ASKED]).encode(), b"", "".join(words[ASKED:]).encode()]
    found = PretokenIds(encode).of(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert [bytes(found.ids[a:b].tolist()) for a, b in zip(found.first, found.first[1:], strict=False)] == texts
    assert sum(asked) == len(words)
    assert max(asked) <= ASKED
