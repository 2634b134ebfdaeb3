"""Time and count windows.

Time windows are half-open ``[start, end)`` and aligned to the epoch; empty
windows produce nothing. Tumbling and sliding windows use Spark's ``window``
so the same code runs on batch and streaming frames. Sessions and count
windows are built from skew-safe running aggregates (:mod:`.prefix`), so a
hot key does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import prefix


def window_aggregate(df: DataFrame, keys: Sequence[str], et: str, size: str,
                     aggs: Sequence[Column], slide: str | None = None) -> DataFrame:
    """Aggregate per key and tumbling (or, with ``slide``, hopping) window.

    Output columns: ``keys``, ``w_start``, ``w_end`` and the aggregates.
    Partial aggregation runs before the shuffle, so hot keys are combined
    map-side.
    """
    win = F.window(et, size) if slide is None else F.window(et, size, slide)
    grouped = df.groupBy(*keys, win.alias("w")).agg(*aggs)
    rest = [c for c in grouped.columns if c not in (*keys, "w")]
    return grouped.select(*keys, F.col("w.start").alias("w_start"),
                          F.col("w.end").alias("w_end"), *rest)


def cumulate_ends(ts: str | Column, step: int, max_size: int) -> Column:
    """Ends of the cumulating windows holding ``ts`` (epoch numbers).

    Windows start at the ``max_size``-aligned instant below ``ts`` and end
    every ``step`` up to ``max_size``: ``[D, D + k * step)``. A row belongs
    to every window whose end is above it.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    start = c - F.pmod(c, F.lit(max_size))
    first_end = c - F.pmod(c, F.lit(step)) + F.lit(step)
    return F.sequence(first_end, start + F.lit(max_size), F.lit(step))


def sessionize(df: DataFrame, keys: Sequence[str], t: str, seq: str,
               reach: Column, name: str = "session",
               rows_per_bucket: int = prefix.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Label rows with a session number per key.

    Each row covers ``[t, reach)``. Rows in ``(t, seq)`` order start a new
    session when ``t`` lies beyond the furthest reach of all earlier rows of
    the key; a row exactly at that reach joins it (windows that touch
    merge). For a fixed gap ``g``, ``reach = t + g``. The session number is
    the running count of starts, so both steps are associative scans.
    """
    reached = prefix.running(df.withColumn("_reach", reach), keys, [t, seq],
                             {"_reach_before": ("max", F.col("_reach"))}, exclusive=True,
                             rows_per_bucket=rows_per_bucket)
    flagged = reached.withColumn(
        "_starts", F.when(F.col("_reach_before").isNull()
                          | (F.col(t) > F.col("_reach_before")), 1).otherwise(0))
    numbered = prefix.running(flagged, keys, [t, seq], {name: ("sum", F.col("_starts"))},
                              rows_per_bucket=rows_per_bucket)
    return numbered.drop("_reach_before", "_starts")


def count_tumble(df: DataFrame, keys: Sequence[str], seq: str, n: int,
                 aggs: Sequence[Column],
                 rows_per_bucket: int = prefix.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Aggregate every ``n`` consecutive rows of a key in ``seq`` order.

    A trailing group with fewer than ``n`` rows never fires. Output:
    ``keys``, ``first_seq``, ``last_seq`` and the aggregates.
    """
    numbered = prefix.row_position(df, keys, [seq], "_pos", rows_per_bucket=rows_per_bucket)
    grouped = (numbered.groupBy(*keys, F.floor((F.col("_pos") - 1) / F.lit(n)).alias("_g"))
               .agg(F.count(F.lit(1)).alias("_rows"), F.min(seq).alias("first_seq"),
                    F.max(seq).alias("last_seq"), *aggs))
    return grouped.where(F.col("_rows") == n).drop("_g", "_rows")


def count_slide(df: DataFrame, keys: Sequence[str], seq: str, n: int,
                value: str, rows_per_bucket: int = prefix.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """At every row, aggregate it and up to ``n - 1`` rows before it in ``seq`` order.

    Windows slide within blocks of positions, which also hold the last rows of
    the block before, so a hot key is spread over many tasks. Output: ``keys``,
    ``seq``, ``n`` (rows in the window) and ``vc_sum`` (sum of non-null ``value``).
    """
    numbered = prefix.row_position(df, keys, [seq], "_pos", rows_per_bucket=rows_per_bucket)
    blocks = prefix.position_blocks(numbered.select(*keys, seq, value, "_pos"), "_pos", before=n - 1,
                                    rows_per_block=rows_per_bucket)
    frame = Window.partitionBy(*keys, "_block").orderBy("_pos").rowsBetween(1 - n, 0)
    return (blocks.select(*keys, seq, "_own", F.count(F.lit(1)).over(frame).cast("int").alias("n"),
                          F.sum(value).over(frame).alias("vc_sum"))
            .where("_own").drop("_own"))
