"""Watermark replay and late-data handling on batch tables.

A stream's watermark after a row is the largest event time seen so far
minus the out-of-order allowance minus 1 ms. In a batch table that is an
exclusive running maximum in arrival order, computed without a single
partition (see :mod:`.prefix`). The same columns decide which rows a
windowed stream would still accept, which it would drop, and which it
would send to a late-data output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import prefix


def with_watermark_replay(df: DataFrame, seq: str, ts: str, delay: int,
                          name: str = "watermark",
                          rows_per_bucket: int = prefix.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``name``: the watermark in force when each row arrived (null for the first).

    ``ts`` and ``delay`` are in the same unit (milliseconds for the
    1 ms offset to mean what it says).
    """
    seen = prefix.running(df, [], [seq], {"_max_before": ("max", F.col(ts))}, exclusive=True,
                          rows_per_bucket=rows_per_bucket)
    return seen.withColumn(name, F.col("_max_before") - F.lit(delay) - F.lit(1)).drop("_max_before")


def flag_late(df: DataFrame, ts: str, watermark: str = "watermark",
              name: str = "is_late") -> DataFrame:
    """Add ``name``: the row's time is at or behind the watermark."""
    return df.withColumn(name, F.coalesce(F.col(ts) <= F.col(watermark), F.lit(False)))


def window_closing(df: DataFrame, ts: str, size: int, lateness: int,
                   watermark: str = "watermark", name: str = "is_dropped") -> DataFrame:
    """Add ``w_start_n``/``w_end_n`` (epoch numbers) and ``name``.

    A row is dropped when its tumbling window ``[start, start + size)``
    closed for good before it arrived: the watermark had reached
    ``end - 1 + lateness``.
    """
    start = F.col(ts) - F.pmod(F.col(ts), F.lit(size))
    out = df.withColumn("w_start_n", start).withColumn("w_end_n", start + F.lit(size))
    closed = F.col(watermark) >= F.col("w_end_n") - F.lit(1) + F.lit(lateness)
    return out.withColumn(name, F.coalesce(closed, F.lit(False)))
