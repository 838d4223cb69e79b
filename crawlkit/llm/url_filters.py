"""Allow and block URLs by host and path rules held in Bloom filter cascades.

A rule names a host, which covers its subdomains, and the beginning of a path,
such as ``example.com/en/``. The longest rule that fits a URL decides.

A cascade answers exactly whether a key is listed, for every key the corpus can
ask about. The first filter holds the listed keys; the second holds the corpus
keys that the first lets through wrongly; the third the listed keys that the
second catches wrongly; and so on until none is left. The first filter's size
follows the ratio of corpus keys to listed keys, so what is held grows with the
list and the logarithm of that ratio. Looking up a URL needs no join.

Null URLs and those without ``://`` have an empty host and path; no rule fits
them, and what no rule fits is allowed.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.frames import written

#: Rules of the crawl: what each says about a host, its subdomains and paths that begin so.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: Bits held by a byte, so that each byte is an ASCII character whose value SQL can read.
BITS = 7
#: Bits that are gathered in one number while a filter is built: those of eight bytes.
WORD = 8 * BITS


@dataclass
class BloomFilter:
    """Bits of a Bloom filter, the number of hashes, and a seed of its own.

    A query holds them as one binary value, whatever their number.
    """

    data: bytes
    hashes: int
    seed: int

    def _places(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(BITS * len(self.data))) for i in range(self.hashes)]

    def may_hold(self, key: Column) -> Column:
        data = F.lit(bytearray(self.data))

        def is_set(place: Column) -> Column:
            byte = F.ascii(F.substring(data, (place / BITS).cast("int") + 1, F.lit(1)).cast("string"))
            return F.getbit(byte, (place % BITS).cast("int")) == 1

        return functools.reduce(Column.__and__, map(is_set, self._places(key)))

    @classmethod
    def of(cls, keys: DataFrame, rate: float, seed: int) -> BloomFilter:
        """A filter of the ``key`` column that lets through about ``rate`` of other keys.

        Only its bits reach the driver: about 1.5 for each key and halving of the rate.
        """
        bits = max(1.0, -math.log2(rate))
        words = max(1, math.ceil(keys.count() * bits * 1.4427 / WORD))
        empty = cls(bytes(8 * words), math.ceil(bits), seed)
        place = keys.select(F.explode(F.array(*empty._places(F.col("key")))).alias("place"))
        by_word = place.groupBy((F.col("place") / WORD).cast("int").alias("word"))
        data = bytearray(empty.data)
        for row in by_word.agg(F.bit_or(F.expr(f"shiftleft(1L, cast(place % {WORD} as int))")).alias("bits")).collect():
            data[8 * row.word : 8 * row.word + 8] = [row.bits >> BITS * i & 127 for i in range(8)]
        return cls(bytes(data), empty.hashes, seed)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell exactly which ``key`` values of ``universe`` are ``listed``."""
    listed = written(listed.select("key").where("key is not null").distinct(), "listed-keys")
    others = universe.select("key").where("key is not null").distinct().join(listed, "key", "left_anti")
    others = written(others, "other-keys")
    inside, outside = listed, others
    levels: list[BloomFilter] = []
    ratio = max(1.0, others.count() / max(1, listed.count()))
    while not inside.isEmpty():
        level = BloomFilter.of(inside, 0.5 / ratio if not levels else 0.5, len(levels))
        levels.append(level)
        wrongly = written(outside.where(level.may_hold(F.col("key"))), "let-through")
        inside, outside = wrongly, inside
    return levels


def is_listed(key: Column, cascade: Sequence[BloomFilter]) -> Column:
    """Whether a key of the universe is listed: what the last filter that holds it stands for."""
    found = F.lit(len(cascade) % 2 == 1)
    for i, level in reversed(list(enumerate(cascade))):
        found = F.when(level.may_hold(key), found).otherwise(F.lit(i % 2 == 1))
    return F.coalesce(found, F.lit(False))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path of a URL, both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (
        F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def rule_keys(host: Column, path: Column, rules: Sequence[str]) -> list[Column]:
    """The keys under which a rule could fit, one for each number of host labels and path length in use."""
    shapes = sorted({(rule.partition("/")[0].count(".") + 1, len(rule) - rule.index("/")) for rule in rules})
    return [F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)) for labels, length in shapes]


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` to rows with a ``url``."""
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    split = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    keys = rule_keys(F.col("host"), F.col("path"), list(rules))
    universe = written(split.select(F.explode(F.array(*keys)).alias("key")).distinct(), "url-keys")
    cascades = {
        verdict: build_cascade(
            spark.createDataFrame([(rule,) for rule, says in rules.items() if says == verdict], "key string"), universe
        )
        for verdict in sorted(set(rules.values()))
    }

    def fitting(key: Column) -> Column:
        says = F.coalesce(*[F.when(is_listed(key, cascade), F.lit(verdict)) for verdict, cascade in cascades.items()])
        return F.when(says.isNotNull(), F.struct(F.length(key).alias("length"), key.alias("rule"), says.alias("verdict")))

    best = F.array_max(F.array(*[fitting(key) for key in keys]))
    return (
        split.withColumn("_best", best)
        .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit("allow"))})
        .drop("_best")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")
