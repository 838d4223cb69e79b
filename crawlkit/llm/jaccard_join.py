"""Exact Jaccard join of documents by their word shingles, with PartEnum signatures.

Documents are sets of distinct five-word shingles (A-Z lower-cased; a text of
fewer words is one shingle). Two sets whose Jaccard similarity is at least
4/5 differ in at most a ninth of their summed sizes. So sizes are cut into
bands, the shingle domain is cut into more parts than sets of a band may
differ in, and at least one part of two similar sets is identical: its hash is
a signature that both have. Parts without shingles make no signature; a set
with so many of them that a match could hide there uses further ways to cut
the domain.

The domain is cut into some more parts than needed, so similar sets share not
one but several signatures. Each set may then forget as many of its most common
signatures as it has to spare: the rarest one that two similar sets share stays
with both. This keeps documents apart that share no more than a common passage.

Equal sets are joined first. Groups with a common signature are not expanded
into pairs: each set is compared with the smallest id of its group, which
connects most of them. Where a group still has sets of several components, its
sketches are compared in blocks inside tasks, and only pairs of different
components that may be similar come out. A parity sketch never drops a similar
pair; what it leaves is compared exactly.

Null, empty and word-less texts have no shingles and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlkit.llm.frames import shared_keys, shielded, sized, written
from crawlkit.llm.word_hashes import mixed, split_words, text_buffer, text_slices, window_hashes

SHINGLE = 5
#: Ways to cut the shingle domain for sets with many empty parts; the last one also signs empty parts.
CUTS = 4
#: Parts beyond the fewest needed, as a share of the shingles that two similar sets may differ in.
SPARE = 0.3
#: Signatures with fewer documents all count as equally rare.
COMMON = 50
#: Most documents, and bytes of their sketches, that one side of a block comparison should hold.
BLOCK_ROWS, BLOCK_BYTES = 2_000, 16 << 20
#: Groups with fewer documents are compared many at a time, in blocks of about so many rows.
SMALL_GROUP, SMALL_GROUPS_ROWS = 64, 20_000
#: 64-bit words of sketches that are compared at once.
COMPARED_WORDS = 1 << 18


def shingle_sets(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one after another, and where each text's begin."""
    words = split_words(raw, offsets, fold_case=True)
    count = words.count()
    hashes, fits = window_hashes(words, SHINGLE)
    for size in range(1, SHINGLE):
        short = words.first[:-1][count == size]
        if len(short):
            hashes[short] = window_hashes(words, size)[0][short]
            fits[short] = True
    owner = np.repeat(np.arange(len(count)), count)[fits]
    return _distinct(hashes[fits], owner, len(count))


def _distinct(hashes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.searchsorted(owner, np.arange(texts + 1))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(texts + 1))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def parity_sketches(flat: np.ndarray, first: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its hashes falls on each bit; two to four bits for each hash."""
    size = np.diff(first)
    bits = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(2 * size, 1))).astype(np.int64))
    base = np.r_[0, np.cumsum(bits)]
    place = (flat & np.repeat(bits - 1, size).astype(np.uint64)).astype(np.int64) + np.repeat(base[:-1], size)
    packed = np.packbits((np.bincount(place, minlength=int(base[-1])) & 1).astype(bool), bitorder="little").tobytes()
    return [packed[a // 8 : b // 8] for a, b in zip(base[:-1].tolist(), base[1:].tolist(), strict=True)]


def sketch_distance(a: bytes, b: bytes) -> int:
    """A lower bound of the number of hashes that only one of two sets has."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    if len(x) > len(y):
        x, y = y, x
    return int(np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0) ^ x).sum())


def _band_starts() -> np.ndarray:
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 5 // 4 + 1)
    return np.array(starts)


_BANDS = _band_starts()


def signatures(flat: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of every set, the set each belongs to, its band, and how many like it the set can spare.

    A set signs for its own band of sizes and for the next one, where larger
    partners are. Of the signatures with the same set, band and spare number
    above zero, a similar set has more than the spare number.
    """
    size = np.diff(first)
    own = np.searchsorted(_BANDS, size, side="right") - 1
    found: list[tuple[np.ndarray, ...]] = []
    for ahead in (0, 1):
        sets = np.flatnonzero(size > 0)
        hashes, starts = flat, np.r_[first[:-1][sets], len(flat)]
        for cut in range(CUTS):
            if not len(sets):
                break
            n = np.diff(starts)
            band = own[sets] + ahead
            differ = 2 * (_BANDS[band + 1] - 1) // 9
            parts = differ + 1 + np.ceil(SPARE * differ).astype(np.int64)
            part = ((hashes >> np.uint64(32)) * np.repeat(parts, n).astype(np.uint64)) >> np.uint64(32)
            owner = np.repeat(np.arange(len(sets)), n)
            opens = np.ones(len(hashes), dtype=bool)
            opens[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
            begin = np.flatnonzero(opens)
            tag = mixed((band * CUTS + cut).astype(np.uint64) << np.uint64(32))
            content = _sums(mixed(hashes), np.r_[begin, len(hashes)])
            owner_of = owner[begin]
            spare = np.bincount(owner_of, minlength=len(sets)) - differ - 1
            signed = mixed(content + mixed(tag[owner_of] + part[begin]))
            found.append((signed, sets[owner_of], band[owner_of], np.maximum(spare, 0)[owner_of]))
            hidden = np.flatnonzero(spare < 0)
            if cut == CUTS - 1:
                for i in hidden.tolist():
                    empty = np.setdiff1d(np.arange(parts[i], dtype=np.uint64), part[starts[i] : starts[i + 1]])
                    signed = mixed(mixed(tag[i] + empty))
                    found.append((signed, *(np.full(len(empty), x) for x in (sets[i], band[i], 0))))
            else:
                inside = np.isin(owner, hidden)
                again = mixed(hashes[inside] + np.uint64(cut + 1))
                renamed = np.searchsorted(hidden, owner[inside])
                hashes, starts = _distinct(again, renamed, len(hidden))
                sets = sets[hidden]
    none = (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    return tuple(np.concatenate(columns) for columns in zip(none, *found, strict=True))


def _set_table(documents: DataFrame) -> DataFrame:
    """Size, digest and sketch of every document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            flat, first = shingle_sets(*text_buffer(batch.column("text")))
            digests = [_sums(mixed(flat + np.uint64(salt)), first).view(np.int64) for salt in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), *map(pa.array, digests), pa.array(parity_sketches(flat, first))],
                ["doc_id", "size", "digest", "check", "sketch"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, size long, digest long, check long, sketch binary"
    )


def _signature_table(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, owner, band, spare = signatures(*shingle_sets(*text_buffer(batch.column("text"))))
            ids = batch.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(ids[owner]), pa.array(band.astype(np.int32)), pa.array(spare.astype(np.int32))],
                ["signature", "doc_id", "band", "spare"],
            )

    return documents.select("doc_id", "text").mapInArrow(run, "signature long, doc_id long, band int, spare int")


def _without_common(groups: DataFrame) -> DataFrame:
    """``signature`` and ``doc_id`` without the most common signatures that each document can spare."""
    common = groups.groupBy("signature").agg(F.count("*").alias("documents")).where(F.col("documents") >= COMMON)
    ranked = groups.join(sized(written(common, "common-signatures")), "signature", "left")
    order = Window.partitionBy("doc_id", "band", "spare").orderBy(F.desc_nulls_last("documents"), "signature")
    return ranked.withColumn("place", F.row_number().over(order)).where("place > spare").select("signature", "doc_id")


def _sets_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            flat, first = shingle_sets(*text_buffer(batch.column("text")))
            sets = [flat[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    chosen = documents.select("doc_id", "text").join(sized(wanted), "doc_id", "left_semi")
    return chosen.mapInArrow(run, "doc_id long, shingles binary")


def _similar(documents: DataFrame, table: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) whose sets have a Jaccard similarity of at least 4/5."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = ((batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()) // 9).tolist()
            sketches = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist(), most, strict=True)
            keep = pa.array([sketch_distance(x, y) <= limit for x, y, limit in sketches], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                p, q = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                common = len(np.intersect1d(p, q, assume_unique=True))
                keep.append(100 * common >= 80 * (len(p) + len(q) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(rows: DataFrame, name: str, **columns: str) -> DataFrame:
        return rows.select(F.col("doc_id").alias(name), *[F.col(c).alias(alias) for c, alias in columns.items()])

    sketched = pairs.join(side(table, "a", size="size_a", sketch="sketch_a"), "a")
    sketched = sketched.join(side(table, "b", size="size_b", sketch="sketch_b"), "b")
    sketched = sketched.where("5 * size_a >= 4 * size_b and 5 * size_b >= 4 * size_a")
    likely = written(sketched.mapInArrow(near, "a long, b long"), "likely-pairs")
    wanted = written(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "likely-documents")
    sets = written(_sets_of(documents, wanted), "shingle-sets")
    compared = likely.join(side(sets, "a", shingles="set_a"), "a").join(side(sets, "b", shingles="set_b"), "b")
    return compared.mapInArrow(exact, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id`` and smallest reachable id, ``component``, of every linked document but the smallest ones.

    Alternately ties each id's larger and smaller neighbours to its smallest
    neighbour until only stars around the smallest ids are left.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        large = written(large, "edges")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        tied = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = written(tied.unionByName(low.withColumnRenamed("m", "v")).distinct(), "edges")


def _near_pairs(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block, in pairs, that lie in different components and may be similar by their sketches."""
    size, component, side = (batch.column(c).to_numpy() for c in ("size", "component", "side"))
    sketches = batch.column("sketch").to_pylist()
    length = np.array([len(x) // 8 for x in sketches])
    order = np.argsort(length, kind="stable")
    size, component, side, length = size[order], component[order], side[order], length[order]
    kinds = np.unique(length).tolist()
    of_length = [np.frombuffer(b"".join(sketches[i] for i in order[length == n].tolist()), np.uint64) for n in kinds]
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
    begin = 0
    for k, short in enumerate(kinds):
        folded = np.concatenate(
            [np.bitwise_xor.reduce(x.reshape(-1, n // short, short), axis=1) for x, n in zip(of_length[k:], kinds[k:], strict=True)]
        )
        end = int(np.searchsorted(length, short, side="right"))
        step = max(1, COMPARED_WORDS // folded.size)
        for at in range(begin, end, step):
            these = np.arange(at, min(at + step, end))
            differ = np.bitwise_count(folded[these - begin, None] ^ folded).sum(axis=2, dtype=np.int64)
            near = differ <= (size[these, None] + size[begin:]) // 9
            near &= component[these, None] != component[begin:]
            near &= (side[these, None] != side[begin:]) | (side[begin:] < 0)
            i, j = np.nonzero(near)
            found.append((order[these[i]], order[begin + j]))
        begin = end
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _near_pairs_of_small_groups(block: pa.Table, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_near_pairs``, within each of many groups that lie one after another.

    ``left`` is the number of rows of its group from each row on. Rows are
    compared with the next one of their group, then with the one after it, and
    so on, for all groups at once.
    """
    size, component, side = (block.column(c).to_numpy() for c in ("size", "component", "side"))
    sketches = block.column("sketch").to_pylist()
    length = np.array([len(x) // 8 for x in sketches], np.int64)
    # Sets of similar size have sketches of one length, or of one and its double, which is folded.
    tables = []
    for n in np.unique(length).tolist():
        place, parts, known = np.zeros(len(length), np.int64), [], 0
        for times in (1, 2):
            rows = np.flatnonzero(length == times * n)
            words = np.frombuffer(b"".join(sketches[i] for i in rows.tolist()), np.uint64)
            parts.append(np.bitwise_xor.reduce(words.reshape(-1, times, n), axis=1))
            place[rows] = known + np.arange(len(rows))
            known += len(rows)
        tables.append((n, place, np.concatenate(parts)))
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
    for step in range(1, int(left.max(initial=0))):
        i = np.flatnonzero(left > step)
        j = i + step
        likely = (component[i] != component[j]) & ((side[i] != side[j]) | (side[j] < 0))
        likely &= (5 * size[i] >= 4 * size[j]) & (5 * size[j] >= 4 * size[i])
        i, j = i[likely], j[likely]
        shorter = np.minimum(length[i], length[j])
        for n, place, words in tables:
            a, b = i[shorter == n], j[shorter == n]
            differ = np.bitwise_count(words[place[a]] ^ words[place[b]]).sum(axis=1, dtype=np.int64)
            near = differ <= (size[a] + size[b]) // 9
            found.append((a[near], b[near]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _near_pairs_of_groups(block: pa.Table) -> pa.Table:
    """Ids of the pairs that may be similar within each signature's rows of a block."""
    block = block.sort_by("signature").combine_chunks()
    signature, ids = block.column("signature").to_numpy(), block.column("doc_id").to_numpy()
    first = np.flatnonzero(np.r_[True, signature[1:] != signature[:-1]])
    count = np.diff(np.r_[first, len(signature)])
    left = np.repeat(first + count, count) - np.arange(len(signature))
    small = np.flatnonzero(np.repeat(count < SMALL_GROUP, count))
    i, j = _near_pairs_of_small_groups(block.take(pa.array(small)), left[small])
    found = [(small[i], small[j])]
    for begin, rows in zip(first[count >= SMALL_GROUP].tolist(), count[count >= SMALL_GROUP].tolist(), strict=True):
        i, j = _near_pairs(block.slice(begin, rows))
        found.append((begin + i, begin + j))
    a, b = (ids[np.concatenate(side)] for side in zip(*found, strict=True))
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
    return pa.table({"a": pairs[0], "b": pairs[1]})


def _open_pairs(groups: DataFrame, table: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs that may be similar, of the groups that still have sets of several components.

    A large group is cut into blocks, and each two of them meet in a task of
    their own, so that no task holds more than two blocks. All other groups are
    dealt to blocks that hold many of them, since most have a few members only.
    """
    placed = groups.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    placed = written(placed, "placed-groups")
    mixed_groups = placed.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    placed = placed.join(sized(written(mixed_groups.select("signature"), "open-groups")), "signature", "left_semi")
    placed = written(placed.join(table.select("doc_id", "size", "sketch"), "doc_id"), "open-members")
    need = F.greatest(F.count("*") / BLOCK_ROWS, F.sum(F.length("sketch")) / BLOCK_BYTES)
    blocks = written(placed.groupBy("signature").agg(F.ceil(need).cast("int").alias("blocks")), "blocks")
    dealt = placed.join(sized(blocks), "signature").withColumn("home", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("low", F.least("home", "other")).withColumn("high", F.greatest("home", "other"))
    dealt = dealt.withColumn("side", F.when(F.col("low") < F.col("high"), F.col("home")).otherwise(-1))
    total = placed.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.length("sketch")), F.lit(0)).alias("bytes")).first()
    shared = max(4 * placed.sparkSession.sparkContext.defaultParallelism, total["rows"] // SMALL_GROUPS_ROWS, total["bytes"] // BLOCK_BYTES)
    own = F.col("blocks") > 1
    dealt = dealt.withColumn("block", F.when(own, F.col("signature")).otherwise(F.pmod(F.xxhash64("signature"), F.lit(shared))))
    return dealt.groupBy("block", "low", "high").applyInArrow(_near_pairs_of_groups, "a long, b long").distinct()


def similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, of every document."""
    table = written(_set_table(documents), "set-table")
    same = table.where("size > 0").groupBy("size", "digest", "check").agg(F.min("doc_id").alias("first_id"))
    joined = table.drop("sketch").join(same, ["size", "digest", "check"], "left")
    named = written(joined.select("doc_id", "size", F.coalesce("first_id", "doc_id").alias("first_id")), "equal-sets")
    copies = written(named.where("doc_id <> first_id").select("doc_id"), "copies")
    distinct = documents.select("doc_id", "text").join(sized(copies), "doc_id", "left_anti")
    signed = written(shared_keys(_signature_table(distinct), "signature", "doc_id"), "shared-signatures")
    groups = written(_without_common(signed), "signature-groups")

    hub = groups.groupBy("signature").agg(F.min("doc_id").alias("a"))
    pairs = groups.join(hub, "signature").where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    components = connected_components(_similar(documents, table, pairs))
    links = components.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))
    left = written(_open_pairs(groups, table, components), "open-pairs")
    components = connected_components(links.unionByName(_similar(documents, table, left)))
    found = named.join(components.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    return found.select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first_id").alias("component_id")
    )


def one_of_each(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of every group of similar ones.

    Rows that share an id are documents of their own, in the order of their
    texts, and rows without one come last. So of rows that are repeated, one
    stays. Documents without words all stay.
    """

    def stage(rows: DataFrame) -> DataFrame:
        first = similar_documents(rows).where("doc_id = component_id").select("doc_id")
        return rows.join(first, "doc_id", "left_semi")

    return shielded(documents, stage, own_ids=True)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and component of every document."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
