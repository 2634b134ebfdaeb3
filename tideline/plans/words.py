"""Word jobs over free text lines.

Words are what splitting a line on the space character U+0020 gives, with
empty strings dropped; tabs and every other character belong to words.
Words compare exactly (case, accents and Unicode forms matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import prefix
from ..sources.tables import read_table


def words_of(line: str | Column) -> Column:
    """The words of a line as an array; empty for null, empty or all-space lines."""
    c = F.col(line) if isinstance(line, str) else line
    return F.filter(F.coalesce(F.split(c, " "), F.array().cast("array<string>")),
                    lambda w: w != "")


def word_rows(lines: DataFrame, line_col: str = "line", drop_if_contains: str | None = None,
              keep_empty: bool = False) -> DataFrame:
    """One row per word: the line's other columns, ``pos`` (from 1), ``word``, ``len``.

    ``len`` counts Unicode code points. With ``drop_if_contains``, lines
    containing that text give no words. With ``keep_empty``, a line with no
    words gives one row with ``pos``, ``word`` and ``len`` null (a left
    lateral join); otherwise such lines vanish.
    """
    ws = words_of(line_col)
    if drop_if_contains is not None:
        ws = F.when(F.coalesce(F.col(line_col).contains(drop_if_contains), F.lit(False)),
                    F.array().cast("array<string>")).otherwise(ws)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    rest = [c for c in lines.columns if c != line_col]
    out = lines.select(*rest, explode(ws).alias("_p", "word"))
    return out.select(*rest, (F.col("_p") + 1).cast("int").alias("pos"), "word",
                      F.length("word").cast("int").alias("len"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one row per line (``line``); a stream with ``readStream``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def word_count_frame(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences per distinct word; partial counts are combined before the shuffle."""
    words = lines.select(F.explode(words_of(line_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count words over all text lines."""
    return word_count_frame(read_table(spark, base_dir, "text_lines"))


WORDS_CTE = """w AS (SELECT line_id, unnest(generate_series(1, len(ws))) AS pos, unnest(ws) AS word
       FROM (SELECT line_id, list_filter(string_split(line, ' '), lambda x: x <> '') AS ws
             FROM text_lines WHERE line IS NOT NULL))"""

WORD_COUNT_SQL = f"""
WITH {WORDS_CTE}
SELECT word, count(*) AS cnt FROM w GROUP BY word
"""


def word_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word occurrence, in line order, how often that word has occurred so far.

    A running count keyed by word; very common words are split into
    ranges of lines (see :mod:`tideline.operators.prefix`).
    """
    occ = word_rows(read_table(spark, base_dir, "text_lines")).select("line_id", "pos", "word")
    out = prefix.running(occ, ["word"], ["line_id", "pos"], {"cnt": ("count", F.lit(1))})
    return out.select("line_id", "pos", "word", "cnt")


WORD_RUNNING_COUNT_SQL = f"""
WITH {WORDS_CTE}
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS cnt FROM w
"""


def word_lengths_lateral(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per word with its length; lines with no words (or containing 'zs') vanish."""
    return word_rows(read_table(spark, base_dir, "text_lines"), drop_if_contains="zs")


LATERAL_CTE = """w AS (SELECT line_id, unnest(generate_series(1, len(ws))) AS pos, unnest(ws) AS word
       FROM (SELECT line_id, list_filter(string_split(line, ' '), lambda x: x <> '') AS ws
             FROM text_lines WHERE line IS NOT NULL AND NOT contains(line, 'zs')))"""

WORD_LENGTHS_LATERAL_SQL = f"""
WITH {LATERAL_CTE}
SELECT line_id, CAST(pos AS INTEGER) AS pos, word, CAST(length(word) AS INTEGER) AS len FROM w
"""


def word_lengths_lateral_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """As the lateral form, but a line with no words stays as one row of nulls."""
    return word_rows(read_table(spark, base_dir, "text_lines"), drop_if_contains="zs",
                     keep_empty=True)


WORD_LENGTHS_LATERAL_LEFT_SQL = f"""
WITH {LATERAL_CTE}
SELECT line_id, CAST(pos AS INTEGER) AS pos, word, CAST(length(word) AS INTEGER) AS len FROM w
UNION ALL
SELECT line_id, NULL, NULL, NULL FROM text_lines t
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.line_id = t.line_id)
"""
