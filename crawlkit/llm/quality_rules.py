"""Quality rules for documents, with boilerplate found by cross-document line frequency.

Two kinds of rules, all in DataFrame functions:

* Rules on one text: too few words, or too many of them in repeated
  three-word windows.
* Line frequency: lines are normalised and hashed, and the distinct documents
  of a host that hold each are counted. A line above the host's limit is
  boilerplate and is removed; a document that keeps too little of its text
  afterwards is depleted and rejected.

Copies of one document count once in the line frequency, or else a document
copied often would lose every line. They are recognised by a hash of the whole
text; texts that differ anywhere are different documents. Null texts have no words and null hosts form one
host. A document without words fails the rules on its text.

Every row is judged by its own text, also when its ``doc_id`` is null or
another row has it too, and a row that comes several times is kept as often.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlkit.llm.frames import shielded, written

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
#: Percent of a document's words that may lie in repeated three-word windows.
MOST_REPEATED = 50
#: A line is boilerplate above this many documents of its host ...
LINE_DOCUMENTS = 20
#: ... and above this share of them.
LINE_SHARE = 0.005
#: A document needs this share of its characters outside boilerplate lines.
LEAST_KEPT = 0.3


def _without(text: Column, characters: str, instead: str = "") -> Column:
    """Text with single characters replaced; much faster than a pattern or ``translate``."""
    return functools.reduce(lambda found, c: F.replace(found, F.lit(c), F.lit(instead)), characters, text)


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _document(host: Column, content: Column) -> Column:
    """Names a document even if its ``doc_id`` is null or not its own; nulls inside a struct are equal."""
    return F.struct("doc_id", host.alias("host"), content.alias("content"))


def _host() -> Column:
    return F.coalesce("source", F.lit(""))


def text_measures(documents: DataFrame) -> DataFrame:
    """``document`` with counts of words, characters, symbols, repeated lines and repeated words.

    Three-word windows are found again by sorting: a window's hash and its
    place share one 64-bit integer, so equal windows become neighbours.
    """
    text = F.coalesce("text", F.lit(""))
    document = _document(_host(), F.xxhash64("text")).alias("document")
    split = documents.select(document, text.alias("text"), _lines(text).alias("lines")).select(
        "document",
        F.length("text").cast("long").alias("n_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.array_remove(F.split(_without(F.col("text"), WHITE[1:], " "), " "), "").alias("words"),
    )
    # The lowest bits, as many as the number of words needs, hold the place.
    low = F.pow(F.lit(2.0), F.length(F.bin(F.size("words")))).cast("long") - 1
    counted = split.withColumn("low", F.coalesce(low, F.lit(0)))

    def placed(word: Column, i: Column) -> Column:
        window = F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
        return window.bitwiseAND(F.bitwise_not("low")).bitwiseOR(i.cast("long"))

    full = F.greatest(F.size("words") - 2, F.lit(0))
    windows = counted.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_chars",
        "n_symbols",
        "n_dup_lines",
        "low",
        F.sort_array(F.slice(F.transform("words", placed), F.lit(1), full)).alias("windows"),
    )

    def again(window: Column, i: Column) -> Column:
        group = window.bitwiseOR(F.col("low"))
        return (group == F.get("windows", i - 1).bitwiseOR(F.col("low"))) | (
            group == F.get("windows", i + 1).bitwiseOR(F.col("low"))
        )

    places = windows.withColumn(
        "places", F.transform(F.filter("windows", again), lambda window: window.bitwiseAND(F.col("low")))
    )
    later = [F.transform("places", lambda place: place + 1), F.transform("places", lambda place: place + 2)]
    repeated = F.size(F.array_distinct(F.concat("places", *later))).cast("long")
    return places.withColumn("n_repeat_words", repeated).drop("low", "windows", "places")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def line_table(documents: DataFrame) -> DataFrame:
    """Lines with words of every document: ``doc_id``, ``host``, ``content``, ``place``, ``line`` hash and ``chars``.

    ``content`` is a hash of the whole text, which only its copies share.
    """
    found = documents.select(
        "doc_id",
        _host().alias("host"),
        F.xxhash64("text").alias("content"),
        F.transform(
            _lines(F.coalesce("text", F.lit(""))),
            lambda line, i: F.struct(i.alias("place"), _line_hash(line).alias("line"), F.length(line).alias("chars")),
        ).alias("lines"),
    )
    return found.select("doc_id", "host", "content", F.inline("lines"))


def boilerplate(lines: DataFrame, documents: int = LINE_DOCUMENTS, share: float = LINE_SHARE) -> DataFrame:
    """``host`` and ``line`` of lines in more than ``documents`` and more than ``share`` of a host's documents.

    Copies count once among the documents that hold a line.
    """
    once = lines.groupBy("host", "line", "content").agg(F.lit(1).alias("_"))
    spread = once.groupBy("host", "line").agg(F.count("*").alias("held_by")).where(F.col("held_by") > documents)
    size = lines.select("host", "doc_id", "content").distinct().groupBy("host").agg(F.count("*").alias("size"))
    return spread.join(size, "host").where(F.col("held_by") > share * F.col("size")).select("host", "line")


def judge_documents(documents: DataFrame) -> DataFrame:
    """``document`` and ``doc_id`` of every row with its measures, ``base_failed``, ``boilerplate_chars``, ``boilerplate_lines`` and ``kept``."""
    lines = written(line_table(documents), "lines")
    document = _document(F.col("host"), F.col("content")).alias("document")
    found = lines.join(boilerplate(lines), ["host", "line"]).groupBy(document)
    # A set, as a row that comes several times has each of its lines as often.
    removed = found.agg(F.collect_set(F.struct("place", "line", "chars")).alias("found")).select(
        "document",
        F.aggregate("found", F.lit(0).cast("long"), lambda sum_, line: sum_ + line.chars).alias("boilerplate_chars"),
        F.array_distinct("found.line").alias("boilerplate_lines"),
    )
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_chars") - F.col("boilerplate_chars")
    # Written first: a filter pushed below the measures would work them out again for every word.
    return (
        written(text_measures(documents), "measures")
        .join(removed, "document", "left")
        .withColumn("doc_id", F.col("document.doc_id"))
        .withColumns({"base_failed": failed, "boilerplate_chars": F.coalesce("boilerplate_chars", F.lit(0))})
        .withColumn("kept", ~F.col("base_failed") & (left >= LEAST_KEPT * F.col("n_chars")))
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """Documents that pass, without their boilerplate lines; ``n_chars`` follows the text."""
    return shielded(documents, _good_documents)


def _good_documents(documents: DataFrame) -> DataFrame:
    verdict = judge_documents(documents).where("kept").select("document", "boilerplate_lines").dropDuplicates(["document"])
    joined = documents.withColumn("document", _document(_host(), F.xxhash64("text"))).join(verdict, "document")

    def stays(raw: Column) -> Column:
        return ~F.array_contains("boilerplate_lines", _line_hash(raw))

    cut = F.array_join(F.filter(F.split("text", "\n"), stays), "\n")
    text = F.when(F.col("boilerplate_lines").isNull(), F.col("text")).otherwise(cut)
    return joined.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_documents(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
