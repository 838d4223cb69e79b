"""Small storage helpers for jobs that materialise intermediate tables."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Above this many rows a side of a join is never broadcast. The broadcast
# sides are URL tables (a URL, a few flags or a rank), so this is about 50 MB
# sent through the driver to every executor; set crawlkit.broadcast.maxRows
# to change it.
DEFAULT_BROADCAST_ROWS = 500_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def has_at_most(df: DataFrame, rows: int) -> bool:
    """Whether ``df`` has at most ``rows`` rows; reads no more than rows + 1 of them."""
    return df.limit(rows + 1).count() <= rows


def broadcast_rows_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("crawlkit.broadcast.maxRows", str(DEFAULT_BROADCAST_ROWS)))


# Above this many distinct key hashes the lookup table is not reduced by a
# broadcast hash set (8 bytes a key, so about 32 MB of hashes); set
# crawlkit.broadcast.maxHashes to change it.
DEFAULT_BROADCAST_HASHES = 4_000_000


def broadcast_hashes_limit(spark: SparkSession) -> int:
    return int(spark.conf.get("crawlkit.broadcast.maxHashes", str(DEFAULT_BROADCAST_HASHES)))


def lookup_join(keys: DataFrame, table: DataFrame, on: str, bounded: bool) -> DataFrame:
    """Left join of a key table to a large lookup table, preserving every key row.

    When the keys are known to be few (``bounded``), the distinct keys are
    broadcast into a map-side inner join against the large table, so the large
    table is scanned but never shuffled; the matched rows (at most one per key)
    are then joined back to the keys.

    Otherwise, when the keys' distinct 64-bit hashes fit under
    ``crawlkit.broadcast.maxHashes``, only those hashes are broadcast: the
    large table is cut map-side to rows whose key hash is wanted (a hash
    collision only lets an extra row through, which the exact join then
    drops), so the shuffle of the exact join carries about as many table rows
    as there are keys instead of the whole table. Beyond that limit both sides
    are shuffled on the key and adaptive execution handles skew.
    """
    if bounded:
        wanted = F.broadcast(keys.select(on).distinct())
        matched = table.join(wanted, on, "inner")
        return keys.join(matched, on, "left")
    return keys.join(cut_to_keys(table, on, keys, on), on, "left")


def cut_to_keys(
    table: DataFrame, table_key: str, keys: DataFrame, key: str, known_within_limit: bool = False
) -> DataFrame:
    """``table`` cut map-side to rows whose ``table_key`` may be among ``keys[key]``.

    The distinct 64-bit hashes of the wanted keys are broadcast when they fit
    under ``crawlkit.broadcast.maxHashes`` (counted here unless the caller
    already knows, ``known_within_limit``); a hash collision only lets an
    extra row through, so an exact join must follow. Beyond the limit the
    table is returned whole.
    """
    hashes = keys.select(F.xxhash64(key).alias("_key_hash")).distinct()
    if not known_within_limit and not has_at_most(hashes, broadcast_hashes_limit(keys.sparkSession)):
        return table
    return (
        table.withColumn("_key_hash", F.xxhash64(table_key))
        .join(F.broadcast(hashes), "_key_hash", "left_semi")
        .drop("_key_hash")
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def files_fingerprint(df: DataFrame) -> str:
    """A digest of the name, size and time of every input file; the same in every session.

    Files are listed once per folder (one call per folder, not per file).
    """
    spark = df.sparkSession
    digest = hashlib.sha256()
    folders: dict[str, set[str]] = {}
    for f in df.inputFiles():
        folder, _, name = f.rpartition("/")
        folders.setdefault(folder, set()).add(name)
    for folder in sorted(folders):
        hpath, fs = _fs(spark, folder)
        for status in sorted(fs.listStatus(hpath), key=lambda s: s.getPath().getName()):
            name = status.getPath().getName()
            if name in folders[folder]:
                digest.update(f"{folder}/{name}|{status.getLen()}|{status.getModificationTime()}\n".encode())
    return digest.hexdigest()


def input_fingerprint(df: DataFrame) -> str:
    """A digest of a file-based DataFrame within a session: its plan and its input files."""
    return hashlib.sha256(f"{df.semanticHash()} {files_fingerprint(df)}".encode()).hexdigest()[:24]


def ready_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the markers in a folder, in order; none if it doesn't exist."""
    hpath, fs = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def derived_table(spark: SparkSession, folder: str, build) -> DataFrame:
    """Read the table materialised in ``folder``, writing ``build()`` there first if none is ready.

    Each writer uses its own attempt folder and then publishes a ready
    marker naming it, so concurrent writers never overwrite each other's
    files and readers only see complete tables.
    """
    hpath, fs = _fs(spark, folder)
    ready = []
    if fs.exists(hpath):
        ready = sorted(
            s.getPath().getName()[len("_ready-") :]
            for s in fs.listStatus(hpath)
            if s.getPath().getName().startswith("_ready-")
        )
    if not ready:
        attempt = uuid.uuid4().hex[:12]
        build().write.mode("overwrite").parquet(f"{folder}/{attempt}")
        touch(spark, f"{folder}/_ready-{attempt}")
        ready = [attempt]
    return spark.read.parquet(f"{folder}/{ready[0]}")


def split_by_key_hashes(table: DataFrame, keys: DataFrame, cols: list[str]):
    """Split ``table`` map-side into (rows surely not among ``keys``, candidate rows).

    The distinct 64-bit hashes of the key columns ``cols`` of ``keys`` are
    broadcast; a row whose hash is not among them cannot match a key. The
    candidates still need an exact join (a collision only adds a candidate).
    Returns None when the hashes exceed ``crawlkit.broadcast.maxHashes``.
    """
    hashes = keys.select(F.xxhash64(*cols).alias("_key_hash")).distinct()
    if not has_at_most(hashes, broadcast_hashes_limit(keys.sparkSession)):
        return None
    hashed = table.withColumn("_key_hash", F.xxhash64(*cols))
    wanted = F.broadcast(hashes)
    surely_not = hashed.join(wanted, "_key_hash", "left_anti").drop("_key_hash")
    candidates = hashed.join(wanted, "_key_hash", "left_semi").drop("_key_hash")
    return surely_not, candidates
