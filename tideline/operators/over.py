"""OVER-window sums by event time.

``ROWS`` frames are running aggregates (:mod:`.prefix`). ``RANGE`` frames
give readings at the same instant one result, so rows are first summed per
(key, instant); that also shrinks the data before the ordered step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import prefix


def range_running_sum(df: DataFrame, keys: Sequence[str], t: str, value: str,
                      out: str = "vc_sum",
                      rows_per_bucket: int = prefix.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """``sum(value) OVER (PARTITION BY keys ORDER BY t RANGE UNBOUNDED PRECEDING)``."""
    per_instant = df.groupBy(*keys, t).agg(F.sum(value).alias("_s"))
    ran = prefix.running(per_instant, keys, [t], {out: ("sum", F.col("_s"))},
                         rows_per_bucket=rows_per_bucket)
    return df.join(ran.drop("_s"), [*keys, t], "left")


def range_interval_sum(df: DataFrame, keys: Sequence[str], t: str, value: str, width: int,
                       out: str = "vc_sum",
                       rows_per_bucket: int = prefix.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Sum of whole-number ``value`` over rows of the key with ``t`` in ``[t - width, t]``.

    The sum of a frame is the running total at its end less the total before
    its start. Each instant therefore adds a second mark at ``t - width``, and
    one running sum over all marks gives both totals. Running sums are split
    by range, so neither a busy key nor a wide frame lands in one task.
    """
    per_instant = df.groupBy(*keys, t).agg(F.sum(value).alias("_s"), F.count(value).alias("_n"))
    start = F.struct((F.col(t) - F.lit(width)).alias("_at"), F.lit(-1).alias("_sign"),
                     F.lit(None).cast(per_instant.schema["_s"].dataType).alias("_s"), F.lit(0).cast("long").alias("_n"))
    end = F.struct(F.col(t).alias("_at"), F.lit(1).alias("_sign"), F.col("_s"), F.col("_n"))
    marks = per_instant.select(*keys, t, F.explode(F.array(start, end)).alias("_m")).select(*keys, t, "_m.*")
    totals = prefix.running(marks, keys, ["_at", "_sign"], {"_total": ("sum", F.col("_s")), "_count": ("sum", F.col("_n"))},
                            rows_per_bucket=rows_per_bucket)
    summed = totals.groupBy(*keys, t).agg(
        F.sum(F.col("_sign") * F.coalesce("_total", F.lit(0))).alias("_sum"), F.sum(F.col("_sign") * F.col("_count")).alias("_rows"))
    return df.join(summed.select(*keys, t, F.when(F.col("_rows") > 0, F.col("_sum")).alias(out)), [*keys, t], "left")
