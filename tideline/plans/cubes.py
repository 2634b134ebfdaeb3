"""Multi-dimensional rollups per event-time window.

The window is part of every grouping set, so it is never rolled up; Spark
plans the sets as one ``Expand`` over a single scan. ``gid`` is the grouping
id with bit 3 for ``a`` down to bit 0 for ``d``; the window's own bit above
them is always clear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table

_WINDOWED = """SELECT w_start_n, a, b, c, d, score FROM (
  SELECT *, ts - ts % 3600000 AS w_start_n FROM {facts})"""

_OUT = """timestamp_millis(w_start_n) AS w_start, timestamp_millis(w_start_n + 3600000) AS w_end"""


def _run(spark: SparkSession, base_dir: str, body: str) -> DataFrame:
    facts = read_table(spark, base_dir, "cube_fact")
    return spark.sql(body.format(windowed=_WINDOWED, out=_OUT), facts=facts)


def window_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, score totals per dimension ``a`` and for the whole window."""
    return _run(spark, base_dir, """
SELECT {out}, a, grouping(a) = 1 AS is_total, sum(score) AS score_sum, count(*) AS n
FROM ({windowed}) GROUP BY w_start_n, GROUPING SETS ((a), ())""")


def window_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, hierarchical totals over a, b, c, d (five prefix sets)."""
    return _run(spark, base_dir, """
SELECT {out}, a, b, c, d, CAST(grouping_id() AS BIGINT) AS gid,
       sum(score) AS score_sum, count(*) AS n
FROM ({windowed}) GROUP BY w_start_n, ROLLUP (a, b, c, d)""")


def window_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour, totals over all sixteen subsets of a, b, c, d."""
    return _run(spark, base_dir, """
SELECT {out}, a, b, c, d, CAST(grouping_id() AS BIGINT) AS gid,
       sum(score) AS score_sum, count(*) AS n
FROM ({windowed}) GROUP BY w_start_n, CUBE (a, b, c, d)""")


_DUCK_W = "make_timestamp((ts - ts % 3600000) * 1000) AS w_start, make_timestamp((ts - ts % 3600000 + 3600000) * 1000) AS w_end"

WINDOW_GROUPING_SETS_SQL = f"""
SELECT {_DUCK_W}, a, grouping(a) = 1 AS is_total, CAST(sum(score) AS BIGINT) AS score_sum, count(*) AS n
FROM cube_fact GROUP BY GROUPING SETS ((ts - ts % 3600000, a), (ts - ts % 3600000))
"""

WINDOW_ROLLUP_SQL = f"""
SELECT {_DUCK_W}, a, b, c, d, CAST(grouping(a, b, c, d) AS BIGINT) AS gid,
       CAST(sum(score) AS BIGINT) AS score_sum, count(*) AS n
FROM cube_fact GROUP BY GROUPING SETS ((ts - ts % 3600000, a, b, c, d), (ts - ts % 3600000, a, b, c),
  (ts - ts % 3600000, a, b), (ts - ts % 3600000, a), (ts - ts % 3600000))
"""

WINDOW_CUBE_SQL = f"""
SELECT {_DUCK_W}, a, b, c, d, CAST(grouping(a, b, c, d) AS BIGINT) AS gid,
       CAST(sum(score) AS BIGINT) AS score_sum, count(*) AS n
FROM cube_fact GROUP BY ts - ts % 3600000, CUBE (a, b, c, d)
"""
