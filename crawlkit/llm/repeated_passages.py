"""Remove passages that an earlier document already has, with prefix-partitioned suffix trees.

A window is ``WINDOW`` consecutive words of one document. Words covered by a
window that also occurs in a document with a smaller id are removed.

The suffixes that can start such a window are dealt into groups by a prefix of
variable length: the words up to the end of the window's smallest three-word
hash. Equal windows share it, and neighbouring suffixes with the same one
travel as one row. Only prefixes that two documents have go on. A prefix too
frequent for a group in memory is lengthened to the whole window. A task reads
its groups in order, sorts their suffixes and takes common prefix lengths;
inner nodes of this suffix tree that are a window deep are the repeats, and the
first leaf below a node names the smallest document.

Null texts have no words. ``without_repeats`` needs ids that are not null and
unique; ``drop_repeats`` takes any rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.frames import extended, packed, shared_keys, shielded, sized, unpacked, written
from crawlkit.llm.pretokens import gathered
from crawlkit.llm.word_hashes import Words, mixed, split_words, text_buffer, text_slices, window_hashes

WINDOW = 13
GRAM = 3
#: Occurrences of a prefix above which the whole window takes its place.
GROUP = 20_000
#: Suffixes that a task sorts together, at least.
TREE = 200_000


def window_prefixes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows as the index of their first word, where each one's prefix hash lies, and that hash."""
    grams = window_hashes(words, GRAM)[0]
    places = WINDOW - GRAM + 1
    n = len(grams)
    local = np.arange(n) - np.repeat(words.first[:-1], words.count())
    # Equal hashes in a row, as in "no no no", are told apart by their place, so that few are chosen.
    order = (grams & ~np.uint64(15)) | (local % places).astype(np.uint64)
    last = np.repeat(words.first[1:], words.count())
    windows = np.flatnonzero(np.arange(n) + WINDOW <= last)
    best, at = order[windows], windows.copy()
    for k in range(1, places):
        other = order[windows + k]
        less = other < best
        best[less], at[less] = other[less], windows[less] + k
    return windows, at, grams[at] & ~np.uint64(15)


def _owners(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.first) - 1), words.count())


def _prefix_table(documents: DataFrame) -> DataFrame:
    """Every prefix of a document once, with how many ``times`` it occurs there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(*text_buffer(batch.column("text")))
            _, at, prefix = window_prefixes(words)
            chosen = np.flatnonzero(np.r_[True, at[1:] != at[:-1]][: len(at)])
            ids = batch.column("doc_id").to_numpy()[_owners(words)[at[chosen]]]
            found = np.rec.fromarrays([ids, prefix[chosen].view(np.int64)], names="doc_id,prefix")
            rows, times = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.ascontiguousarray(rows[name])) for name in ("prefix", "doc_id")), pa.array(times, pa.int64())],
                ["prefix", "doc_id", "times"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "prefix long, doc_id long, times long")


def _suffix_table(documents: DataFrame) -> DataFrame:
    """For packed texts: suffixes with a shared prefix: ``key``, ``doc_id``, ``start``, their number and their words as 32-bit codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(unpacked(batches)):
            words = split_words(*text_buffer(batch.column("text")))
            windows, at, prefix = window_prefixes(words)
            owner = _owners(words)[windows]
            known, frequent = np.zeros(len(windows), bool), np.zeros(len(windows), bool)
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1)).tolist()
            for name, flags in (("prefixes", known), ("frequent", frequent)):
                for i, found in enumerate(batch.column(name)):
                    if len(found.values):
                        a, b = bounds[i], bounds[i + 1]
                        flags[a:b] = np.isin(prefix[a:b], found.values.to_numpy().view(np.uint64))
            ids = batch.column("doc_id").to_numpy()
            codes = (words.hash >> np.uint64(32)).astype(">u4")
            local = windows - words.first[owner]

            rare = np.flatnonzero(known & ~frequent)
            opens = np.ones(len(rare), dtype=bool)
            opens[1:] = (at[rare[1:]] != at[rare[:-1]]) | (rare[1:] != rare[:-1] + 1)
            begin = np.flatnonzero(opens)
            count = np.diff(np.r_[begin, len(rare)])
            head = rare[begin]
            spans = zip(windows[head].tolist(), count.tolist(), strict=True)
            texts = pa.array([codes[a : a + n + WINDOW - 1].tobytes() for a, n in spans], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (prefix[head].view(np.int64), ids[owner[head]], local[head], count)] + [texts],
                ["key", "doc_id", "start", "count", "words"],
            )
            often = np.flatnonzero(frequent)
            whole = mixed(window_hashes(words, WINDOW)[0][windows[often]]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (whole, ids[owner[often]], local[often], np.ones(len(often), np.int64))]
                + [pa.nulls(len(often), pa.binary())],
                ["key", "doc_id", "start", "count", "words"],
            )

    return documents.select("doc_id", "text", "prefixes", "frequent").mapInArrow(
        run, "key long, doc_id long, start long, count long, words binary"
    )


def repeated_leaves(suffixes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which suffixes lie below a node of full depth that a smaller owner reaches too.

    ``suffixes`` has a row of big-endian word codes for each suffix. Sorted
    suffixes are the leaves of the tree; where neighbours have all words in
    common, a node of full depth holds both.
    """
    leaves = np.ascontiguousarray(suffixes).view(f"S{4 * suffixes.shape[1]}").ravel()
    order = np.lexsort((owner, leaves))
    same = suffixes[order[1:]] == suffixes[order[:-1]]
    node = np.r_[0, np.cumsum(~same.all(axis=1))]
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    repeated = np.empty(len(order), dtype=bool)
    repeated[order] = owner[order] > owner[order[first]][node]
    return repeated


def _repeats(suffixes: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and a bit for each following suffix that repeats an earlier document."""

    def tree(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        count, start, ids = (rows.column(c).to_numpy() for c in ("count", "start", "doc_id"))
        codes = np.frombuffer(b"".join(rows.column("words").to_pylist()), ">u4")
        row = np.repeat(np.arange(len(count)), count)
        at = gathered(np.arange(len(codes)), np.r_[0, np.cumsum(count + WINDOW - 1)][:-1], count)
        found = repeated_leaves(codes[at[:, None] + np.arange(WINDOW)], ids[row])
        bit = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        bits = np.bincount(row, weights=found * 2.0**bit, minlength=len(count)).astype(np.int64)
        some = bits > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (ids, start, bits)], ["doc_id", "start", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        waiting = 0
        key = first = None  # of whole windows: the last key and its smallest document
        for batch in batches:
            single = batch.column("words").is_null()
            windows = batch.filter(single)
            if windows.num_rows:
                keys, ids = windows.column("key").to_numpy(), windows.column("doc_id").to_numpy()
                opens = np.r_[keys[0] != key, keys[1:] != keys[:-1]]
                opens[0] = True
                heads = ids[opens]
                if keys[0] == key:
                    heads[0] = first
                least = heads[np.cumsum(opens) - 1]
                key, first = keys[-1], least[-1]
                later = ids > least
                start = windows.column("start").to_numpy()[later]
                columns = [pa.array(x) for x in (ids[later], start, np.ones(len(start), np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "bits"])
            held.append(batch.filter(pc.invert(single)))
            waiting += batch.num_rows
            if 6 * waiting >= TREE:
                rows = pa.Table.from_batches(held)
                keys = rows.column("key").to_numpy()
                whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last group may go on
                if whole:
                    yield from tree(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
                waiting = len(keys) - whole
        if held and (rows := pa.Table.from_batches(held)).num_rows:
            yield from tree(rows)

    dealt = suffixes.repartition("key").sortWithinPartitions("key", "doc_id", "start")
    return dealt.mapInArrow(run, "doc_id long, start long, bits long")


def frequent_prefixes(shared: DataFrame) -> DataFrame:
    """Prefixes with too many occurrences, in all documents together, to be sorted by one task."""
    return shared.groupBy("prefix").agg(F.sum("times").alias("times")).where(F.col("times") > GROUP).select("prefix")


def repeats_of(documents: DataFrame) -> DataFrame:
    """Repeated windows of every document that has any: ``doc_id`` and ``windows`` (``start``, ``bits``)."""
    texts = documents.select("doc_id", "text")
    shared = written(shared_keys(_prefix_table(texts), "prefix", "doc_id"), "shared-prefixes")
    often = written(frequent_prefixes(shared), "frequent-prefixes")
    marked = shared.join(sized(often.withColumn("often", F.lit(True))), "prefix", "left")
    lists = marked.groupBy("doc_id").agg(
        F.collect_list("prefix").alias("prefixes"), F.collect_list(F.when(F.col("often"), F.col("prefix"))).alias("frequent")
    )
    # Both joins that carry texts always shuffle them alike, so the disk needed grows with the table and never jumps.
    suffixes = _suffix_table(packed(texts).join(written(lists, "document-prefixes"), "doc_id"))
    return written(_repeats(suffixes).groupBy("doc_id").agg(F.collect_list(F.struct("start", "bits")).alias("windows")), "repeats")


def without_repeats(documents: DataFrame, single_spaced: bool = False) -> DataFrame:
    """Documents without repeated passages, with ``n_words`` and ``n_removed``.

    White space before a removed word goes with it; ``single_spaced`` joins
    the words that stay with one space instead.
    """
    kept = documents.drop("n_words", "n_removed", "windows")
    own = kept.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(unpacked(batches)):
            raw, offsets = text_buffer(batch.column("text"))
            words = split_words(raw, offsets)
            edges = np.zeros(len(words.hash) + 1, np.int64)
            for first, windows in zip(words.first.tolist(), batch.column("windows"), strict=False):
                if windows.is_valid:
                    start, bits = (windows.values.field(c).to_numpy() for c in ("start", "bits"))
                    for k in range(int(bits.max()).bit_length()):
                        begin = first + start[(bits >> k) & 1 == 1] + k
                        np.add.at(edges, begin, 1)
                        np.add.at(edges, begin + WINDOW, -1)
            stays = np.cumsum(edges)[:-1] == 0
            total = np.r_[0, np.cumsum(stays)]
            left = total[words.first[1:]] - total[words.first[:-1]]
            count = words.count()
            texts = []
            data = raw.tobytes()
            for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
                chosen = np.flatnonzero(stays[a:b]) + a
                if single_spaced:
                    spans = zip(words.start[chosen].tolist(), words.end[chosen].tolist(), strict=True)
                    texts.append(b" ".join([data[s:e] for s, e in spans]))
                elif len(chosen) == b - a:
                    texts.append(data[offsets[i] : offsets[i + 1]])
                else:
                    before = np.r_[offsets[i], words.end[a : b - 1]]
                    spans = zip(before[chosen - a].tolist(), words.end[chosen].tolist(), strict=True)
                    texts.append(b"".join([data[s:e] for s, e in spans]).lstrip(b" \t\n\x0b\x0c\r"))
            columns = {name: batch.column(name) for name in own}
            columns["text"] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(count), pa.array(count - left)], [*own, "n_words", "n_removed"])

    joined = packed(kept).join(repeats_of(documents), "doc_id", "left")
    return joined.mapInArrow(run, extended(kept.schema, "n_words long, n_removed long"))


def drop_repeats(documents: DataFrame) -> DataFrame:
    """Documents with their columns, less repeated passages; those left without words go.

    Rows that share an id are documents of their own, in the order of their
    texts, and rows without one come last.
    """

    def stage(rows: DataFrame) -> DataFrame:
        cut = without_repeats(rows).where("n_words > n_removed or n_words = 0")
        return cut.withColumn("n_chars", F.length("text").cast("long"))

    return shielded(documents, stage, own_ids=True)


def repeat_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, removed words and a digest of the rest of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(documents, single_spaced=True).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
