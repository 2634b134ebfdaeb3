"""Keyed aggregation that stays balanced when one key holds a large share of rows.

Spark already aggregates partially before the shuffle, so a hot key
arrives at the final stage as one partial row per task. The two-stage form
below is for aggregates whose first stage cannot be combined map-side
(distinct counts, pandas aggregates) or for very wide partial states: rows
are first grouped by (key, salt), with the salt a hash of a row id, and the
small per-salt results are then combined per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_aggregate(df: DataFrame, keys: Sequence[str], aggs) -> DataFrame:
    """``GROUP BY keys`` with the given aggregate columns."""
    return df.groupBy(*keys).agg(*aggs)


def two_stage_count(df: DataFrame, keys: Sequence[str], row_id: str, salts: int = 64,
                    distinct: bool = False, out: str = "n") -> DataFrame:
    """Rows (or distinct ``row_id`` values) per key, counted per (key, salt) first.

    With ``distinct``, the salt is a hash of ``row_id``, so equal ids share
    a salt and counting distinct ids per salt is exact.
    """
    salt = F.pmod(F.xxhash64(F.col(row_id)), F.lit(salts)).alias("_salt")
    inner = F.count_distinct(row_id) if distinct else F.count(F.lit(1))
    per_salt = df.groupBy(*keys, salt).agg(inner.alias("_n"))
    return per_salt.groupBy(*keys).agg(F.sum("_n").alias(out))
