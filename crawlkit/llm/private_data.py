"""Find personal data: patterns, and a skip-chain conditional random field that adds what they miss.

Patterns find e-mail addresses, IP addresses, card numbers (Luhn) and phone
numbers. A conditional random field then labels every word with a digit or an
``@``. Neighbouring words share a potential, and so do repeated or similar
words anywhere in a document, so that evidence for one mention reaches the
others through loopy message passing. Matches of the patterns keep their label.
How much a repeated mention counts, and how certain a label must be, is chosen
on documents held out of the fit: some mentions there lose their label and their
features, and as many as possible must be found again by their repetitions alone.
A word only takes a label that some repetition of it has from a pattern, so a
number that merely looks like a card stays.

The field is fitted on the patterns' own labels over at most
``FIT_DOCUMENTS`` documents that hold such words, chosen by a hash of their id.
Everything else covers all documents and whole texts. Null texts are empty.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.frames import extended, shielded
from crawlkit.llm.word_hashes import text_slices

KINDS = ("email", "ip", "card", "phone")
FIT_DOCUMENTS = 4000
#: Words that the fit takes from a document.
FIT_WORDS = 50
#: Choices for the largest potential between similar words, and for the certainty
#: from which a word that no pattern matches counts as personal data.
LIMITS = (6.0, 4.0, 3.0, 2.0)
CERTAINTIES = (0.9, 0.97, 0.99)
#: Share of the words without a label that may get one on held-out documents.
MOST_WRONG = 0.001
#: One in so many sampled documents is held out.
HELD_OUT = 5
FEATURES = 1 << 11

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_SIGN = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")

Span = tuple[int, int, int]  # start, kind as its place in KINDS, end


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Matches of the patterns, by start and then kind.

    An address is found from its ``@``: what may stand before it is read
    backwards, so long words without one cost nothing.
    """
    found: list[Span] = []
    free = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        head = text[free : match.start()]
        local = len(head) - len(head.rstrip(_LOCAL))
        if local:
            found.append((match.start() - local, 0, match.end()))
            free = match.end()
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in match[0].split(".")):
                found.append((match.start(), 1, match.end()))
        for match in _CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((match.start(), 2, match.end()))
        for match in _PHONE.finditer(text):
            if 9 <= len(_DIGIT.findall(match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


@dataclass
class Mentions:
    """Words with a digit or an ``@`` of one text, and the edges between them."""

    spans: list[tuple[int, int]]
    features: np.ndarray  # a row of feature numbers for each word
    labels: np.ndarray  # 0: none, else 1 + kind of the pattern that matches
    near: np.ndarray  # pairs of neighbours
    alike: np.ndarray  # pairs of repeated or similar words


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % FEATURES


def mentions(text: str, base: list[Span]) -> Mentions:
    spans, features, near, alike = [], [], [], []
    last_word, last_end, seen = "", -2, {}
    for match in _WORD.finditer(text):
        word = match[0]
        if not _SIGN.search(word):
            last_word = word
            continue
        core = word.strip("\"'.,;:!?%$#*&=<>|")
        start = match.start() + word.find(core)
        digits = "".join(_DIGIT.findall(core))
        shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]", "9", core))
        shape = shape if len(shape) < 24 else "long"
        before = last_word.lower().strip("\"'.,;:!?%$#*&")
        features.append([_bucket(f) for f in (f"s {shape}", f"n {len(digits)}", f"w {before}", f"b {shape} {before}")])
        spans.append((start, start + len(core)))
        here = len(spans) - 1
        if last_end + 1 == match.start() and here:
            near.append((here - 1, here))
        key = digits[-7:] if len(digits) >= 7 else core.lower()
        if key in seen:
            alike.append((seen[key], here))
        seen[key] = here
        last_word, last_end = word, match.end()
    labels = np.zeros(len(spans), np.int64)
    at = 0
    for i, (start, end) in enumerate(spans):
        while at < len(base) and base[at][2] <= start:
            at += 1
        for begin, kind, stop in base[at : at + len(KINDS)]:
            if begin < end and stop > start:
                labels[i] = 1 + kind
                break
    pairs = [np.array(x, np.int64).reshape(-1, 2) for x in (near, alike)]
    return Mentions(spans, np.array(features, np.int64).reshape(-1, 4), labels, *pairs)


@dataclass
class SkipChainField:
    """Weights of features, and potentials of label pairs for neighbours and for similar words.

    ``found`` is the share of hidden mentions that were found again when the
    field was calibrated; NaN if there were none.
    """

    weights: np.ndarray
    near: np.ndarray
    alike: np.ndarray
    certain: float = CERTAINTIES[-1]
    found: float = float("nan")

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, near: np.ndarray, alike: np.ndarray) -> SkipChainField:
        """Fit node weights by logistic regression; pair potentials are smoothed log ratios of label pairs."""
        kinds = 1 + len(KINDS)
        weights = np.zeros((FEATURES + 1, kinds))  # the last feature says nothing
        wanted = np.eye(kinds)[labels]
        use = 1 + np.bincount(features.ravel(), minlength=FEATURES + 1)[:, None]
        for _ in range(150):
            step = np.zeros_like(weights)
            error = wanted - _softmax(weights[features].sum(axis=1))
            for column in features.T:
                np.add.at(step, column, error)
            weights += step / use - 1e-3 * weights
        share = np.bincount(labels, minlength=kinds) + 1.0
        share /= share.sum()

        def potential(pairs: np.ndarray) -> np.ndarray:
            count = np.outer(share, share) * 10
            np.add.at(count, (labels[pairs[:, 0]], labels[pairs[:, 1]]), 1)
            count = count + count.T
            return np.log(count / count.sum() / np.outer(share, share))

        return cls(weights, np.clip(potential(near), -LIMITS[-1], LIMITS[-1]), potential(alike))

    def calibrated(self, held_out: list[Mentions]) -> SkipChainField:
        """The field with the limit and certainty that find most hidden mentions and label few other words."""
        tests = []
        for words in held_out:
            first, again = words.alike.T
            hidden = again[(words.labels[first] == words.labels[again]) & (words.labels[again] > 0)]
            features, labels = words.features.copy(), words.labels.copy()
            features[hidden], labels[hidden] = FEATURES, 0
            tests.append((Mentions([], features, labels, words.near, words.alike), words.labels, hidden))
        best = (-1.0, replace(self, alike=np.clip(self.alike, -LIMITS[-1], LIMITS[-1])))
        for limit in LIMITS:
            field = replace(self, alike=np.clip(self.alike, -limit, limit))
            odds = [field.marginals(words) for words, _, _ in tests]
            for certain in CERTAINTIES:
                field = replace(field, certain=certain)
                hits = hidden_words = wrong = free = 0
                for p, (words, labels, hidden) in zip(odds, tests, strict=True):
                    given = field.new_labels(words, p)
                    hits += int((given[hidden] == labels[hidden]).sum())
                    hidden_words += len(hidden)
                    wrong += int((given[labels == 0] > 0).sum())
                    free += int((labels == 0).sum())
                if hidden_words and wrong <= MOST_WRONG * free and hits / hidden_words > best[0]:
                    best = (hits / hidden_words, replace(field, found=hits / hidden_words))
        return best[1]

    def marginals(self, words: Mentions, rounds: int = 10) -> np.ndarray:
        """Label probabilities of every word after loopy message passing."""
        node = self.weights[words.features].sum(axis=1)
        fixed = words.labels > 0
        node[fixed, words.labels[fixed]] += 20
        edges = np.concatenate([words.near, words.alike])
        if len(edges):
            pair = np.concatenate([np.repeat(p[None], len(e), 0) for p, e in ((self.near, words.near), (self.alike, words.alike))])
            source, target = np.r_[edges[:, 0], edges[:, 1]], np.r_[edges[:, 1], edges[:, 0]]
            pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
            back = np.r_[np.arange(len(edges)) + len(edges), np.arange(len(edges))]
            sent = np.zeros((len(source), node.shape[1]))
            for _ in range(rounds):
                belief = node.copy()
                np.add.at(belief, target, sent)
                out = (belief[source] - sent[back])[:, :, None] + pair
                top = out.max(axis=1)
                new = top + np.log(np.exp(out - top[:, None]).sum(axis=1))
                sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
            np.add.at(node, target, sent)
        return _softmax(node)

    @staticmethod
    def repeated_labels(words: Mentions) -> np.ndarray:
        """For each word and label, whether a pattern gives it to the word or to a repetition, directly or by others."""
        has = np.eye(1 + len(KINDS), dtype=bool)[words.labels]
        has[:, 0] = False
        before = -1
        while before != (before := has.sum()):
            for a, b in (words.alike.T, words.alike.T[::-1]):
                np.logical_or.at(has, b, has[a])
        return has

    def new_labels(self, words: Mentions, odds: np.ndarray) -> np.ndarray:
        """Labels of the words that no pattern matches; 0 where there is none."""
        label = odds.argmax(axis=1)
        sure = (odds.max(axis=1) >= self.certain) & (words.labels == 0)
        return np.where(sure & self.repeated_labels(words)[np.arange(len(label)), label], label, 0)

    def spans(self, text: str, base: list[Span]) -> list[Span]:
        """The patterns' spans and those the field adds; neighbours of one kind become one span."""
        words = mentions(text, base)
        if not len(words.spans) or (words.labels > 0).all():
            return base
        label = self.new_labels(words, self.marginals(words))
        joined = {int(b) for a, b in words.near if label[a] == label[b] > 0}
        added: list[Span] = []
        for i in np.flatnonzero(label).tolist():
            start, end = words.spans[i]
            if i in joined:
                added[-1] = (added[-1][0], added[-1][1], end)
            else:
                added.append((start, int(label[i]) - 1, end))
        return sorted(base + added)


def _softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def fit_field(documents: DataFrame) -> SkipChainField:
    """Fit the field on a bounded sample of the documents."""
    marked = documents.where(F.col("text").rlike("[0-9@]"))
    chosen = marked.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(FIT_DOCUMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                words = mentions(text, pattern_spans(text))
                n = min(len(words.spans), FIT_WORDS)
                pairs = [x[(x < n).all(axis=1)].ravel().tolist() for x in (words.near, words.alike)]
                rows.append([words.features[:n].ravel().tolist(), words.labels[:n].tolist(), *pairs])
            columns = [pa.array(list(c), pa.list_(pa.int64())) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["features", "labels", "near", "alike"])

    sample = marked.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    found = sample.mapInArrow(run, "features array<long>, labels array<long>, near array<long>, alike array<long>").toPandas()
    words = [
        Mentions([], *(np.asarray(column, np.int64).reshape(shape) for column, shape in zip(row, ((-1, 4), -1, (-1, 2), (-1, 2)), strict=True)))
        for row in found.itertuples(index=False)
    ]
    fitted = [w for i, w in enumerate(words) if i % HELD_OUT]
    first = np.cumsum([0, *(len(w.labels) for w in fitted)])[:-1]
    pairs = [
        np.concatenate([np.zeros((0, 2), np.int64), *(getattr(w, name) + at for w, at in zip(fitted, first, strict=True))])
        for name in ("near", "alike")
    ]
    features = np.concatenate([np.zeros((0, 4), np.int64), *(w.features for w in fitted)])
    labels = np.concatenate([np.zeros(0, np.int64), *(w.labels for w in fitted)])
    return SkipChainField.fit(features, labels, *pairs).calibrated([w for w in words[::HELD_OUT] if len(w.labels)])


def find_private_data(documents: DataFrame, mask: bool = False) -> DataFrame:
    """Add ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_spans`` and ``spans`` to documents.

    The counts and ``base_spans`` are the patterns' matches. Spans are written
    ``kind:start:end`` in characters, end exclusive, joined by commas.
    ``mask`` puts ``[KIND]`` in place of every span of the text.
    """
    field = fit_field(documents)
    added = [f"n_{kind}" for kind in KINDS] + ["base_spans", "spans"]
    kept = documents.drop(*added)
    own = kept.columns

    def written_out(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            counts, base_spans, all_spans, texts = [], [], [], []
            for text in batch.column("text").to_pylist():
                base = every = []
                if text and _SIGN.search(text):
                    base = pattern_spans(text)
                    every = field.spans(text, base)
                if mask and every:
                    parts, at = [], 0
                    for start, kind, end in every:
                        if start >= at:
                            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
                        at = max(at, end)
                    text = "".join([*parts, text[at:]])
                counts.append([sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))])
                base_spans.append(written_out(base))
                all_spans.append(written_out(every))
                texts.append(text)
            columns = {name: batch.column(name) for name in own}
            if mask:
                columns["text"] = pa.array(texts, pa.string())
            numbers = [pa.array(list(c), pa.int64()) for c in zip(*counts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*columns.values(), *numbers, pa.array(base_spans), pa.array(all_spans)], [*own, *added]
            )

    longs = ", ".join(f"n_{kind} long" for kind in KINDS)
    return kept.mapInArrow(run, extended(kept.schema, f"{longs}, base_spans string, spans string"))


def mask_private_data(documents: DataFrame) -> DataFrame:
    """Documents with personal data replaced by its kind; every row by its own text, whatever its id."""

    def stage(rows: DataFrame) -> DataFrame:
        return find_private_data(rows, mask=True).withColumn("n_chars", F.length("text").cast("long"))

    return shielded(documents, stage)


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find_private_data(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    counts = [f"n_{kind}" for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
