"""Quality rules for documents, written with Spark's own functions only.

Base rules judge a document by itself: its length and its repeated phrases. The
line rule judges it against its host: lines that the host repeats in many
different documents (menus, banners, notices) are removed, and a document of which
little else is left is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.tables import kept, read

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where lambdas use it again and again."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: what stands between spaces, tabs and line ends."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[ \t\n\x0B\f\r]+")).otherwise(F.array().cast("array<string>"))


def _count_of(text: Column, characters: str) -> Column:
    """How many of the given characters a text has."""
    rest = text
    for character in characters:
        rest = F.replace(rest, F.lit(character), F.lit(""))
    return (F.length(text) - F.length(rest)).cast("long")


def repeated_words(own: Column) -> Column:
    """Words that lie in a run of three words found twice or more in the text."""
    def count(w: Column) -> Column:
        starts = F.when(F.size(w) > 2, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        runs = F.sort_array(F.transform(starts, lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("run"), i.alias("at"))))
        return _let(runs, lambda r: _let(
            F.sort_array(F.transform(F.filter(r, lambda x, i: (
                F.coalesce(F.get(r, i - 1)["run"] == x["run"], F.lit(False))
                | F.coalesce(F.get(r, i + 1)["run"] == x["run"], F.lit(False)))), lambda x: x["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(3), p - F.coalesce(F.get(at, i - 1), F.lit(-3)))),
                F.lit(0).cast("long"), lambda total, covered: total + covered)))

    return _let(own, count)


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0)


def _plain(line: Column) -> Column:
    """A line without case, digits and spacing, so that counters and dates don't hide a repeat."""
    plain = F.regexp_replace(F.lower(F.btrim(line, F.lit(SPACE))), r"[ \t\x0B\f\r]+", " ")
    return F.regexp_replace(plain, "[0-9]", "0")


def _text_lines(docs: DataFrame, host: str) -> DataFrame:
    """The lines of every distinct text of a host: text_id, at, line and n_words.

    ``text_id`` and ``line`` are hashes that include the host.
    """
    def facts(line: Column) -> Column:
        return _let(_plain(line), lambda x: F.struct(
            F.xxhash64(F.col(host), x).alias("line"), (_count_of(x, " ") + 1).cast("int").alias("n_words")))

    return docs.where("text is not null").select(
        F.xxhash64(host, "text").alias("text_id"), F.posexplode(F.transform(_lines(F.col("text")), facts)).alias("at", "own")) \
        .select("text_id", "at", "own.*").distinct()


def repeated_lines(docs: DataFrame, host: str, max_documents: int) -> DataFrame:
    """Per text, the lines to remove because its host repeats them: text_id, lines and their n_words.

    A line goes if more than ``max_documents`` different documents of the host have it,
    however large the host is. Near copies count as one document and so keep what they
    share: a text that consists mostly of lines that are also elsewhere counts as the one
    among these with the least hash, any other text as the least of its remaining lines.
    The text with the smallest id keeps each line.
    """
    lines = kept(_text_lines(docs, host), "lines")
    common = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents)
    marked = lines.join(common, "line", "left").withColumn("common", F.col("n").isNotNull())
    whole = Window.partitionBy("text_id")
    least = lambda which: F.min(F.when(which, F.col("line"))).over(whole)
    copied = 2 * F.sum(F.when(F.col("common"), F.col("n_words")).otherwise(0)).over(whole) > F.sum("n_words").over(whole)
    found = kept(marked.select("text_id", "line", "n_words", "common",
                               F.when(copied, least(F.col("common"))).otherwise(least(~F.col("common"))).alias("document"))
                 .where("common").drop("common"), "common-lines")
    repeated = found.groupBy("line", "document").agg(F.min("text_id").alias("first_text")) \
        .groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.min("first_text").alias("first_text")) \
        .where(F.col("documents") > max_documents)
    return found.join(repeated, "line").where("text_id != first_text").groupBy("text_id").agg(
        F.collect_set("line").alias("lines"), F.sum("n_words").alias("n_words"))


def judge(docs: DataFrame, host: str = "source", max_documents: int = 10, least_left: float = 0.2) -> DataFrame:
    """``docs`` with the verdict of the rules in added columns.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
      ``n_dup_lines`` (lines with a word that equal an earlier one) and
      ``n_repeat_words``: counts over the whole text.
    - ``base_failed``: fewer than 50 words, or over half of them in repeated runs of three.
    - ``clean_text``: the text without the lines that the host repeats in more
      than ``max_documents`` documents (see ``repeated_lines``). One text of the host
      keeps each such line, so no content is lost.
    - ``kept``: not ``base_failed``, and at least ``least_left`` of the words are left.

    A null text has no words and fails. Rows without a host form one host.
    Repeated rows get equal verdicts. Added columns replace those of the same name.
    """
    gone = kept(repeated_lines(docs, host, max_documents), "repeated-lines") \
        .select(F.col("text_id").alias("_id"), F.col("lines").alias("_lines"), F.col("n_words").alias("_gone"))
    text = F.coalesce("text", F.lit(""))
    lines = _lines(text)
    counts = _let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    measured = docs.withColumns({
        "_text_id": F.xxhash64(host, "text"),
        "_counts": counts,
        "n_symbols": _count_of(text, SYMBOLS),
        "n_dup_lines": _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
    }).withColumns({name: F.col("_counts")[name] for name in ("n_words", "word_chars", "n_repeat_words")}).drop("_counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    clean = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(
        "_lines", F.xxhash64(F.col(host), _plain(line)))), "\n")
    left = F.col("n_words") - F.coalesce("_gone", F.lit(0))
    return measured.join(gone.hint("merge"), F.col("_text_id") == F.col("_id"), "left") \
        .withColumn("clean_text", F.when(F.col("_lines").isNull() | F.col("text").isNull(), F.col("text")).otherwise(clean)) \
        .withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & (left >= least_left * F.col("n_words"))) \
        .drop("_text_id", "_id", "_lines", "_gone")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, without the lines that their host repeats; columns as in ``docs``.

    ``n_chars``, where there is such a column, follows the cleaned text.
    """
    judged = judge(docs).where("kept").withColumn("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        judged = judged.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return judged.select(docs.columns)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for all ``documents``."""
    return judge(read(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
