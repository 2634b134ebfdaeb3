"""Repartitioning: by key, pseudo-random and even.

Spark repartitions implicitly before keyed aggregations and joins; these
helpers are for the places where a job chooses the layout itself, for
example before a per-partition writer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def by_key(df: DataFrame, keys: Sequence[str | Column], n: int | None = None) -> DataFrame:
    """Hash-partition on ``keys``: all rows of a key land in one partition."""
    return df.repartition(n, *keys) if n else df.repartition(*keys)


#: Rows that a task holds at once where a step has to remember all rows of its task.
ROWS_PER_TASK = 1_000_000


def task_count(df: DataFrame, held: int = 1) -> int:
    """Into how many parts to deal ``df`` so that no task holds many rows and no core is idle.

    ``held`` is how often a step has to remember each row of ``df``.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() * held / ROWS_PER_TASK))


def in_small_tasks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition on ``keys`` into parts of about :data:`ROWS_PER_TASK` rows, however large the table.

    Aggregates by these keys then need no shuffle of their own, and what one of
    their tasks remembers does not grow with the table. Rows are not combined
    before this shuffle, so no single key should hold a large share of them.
    """
    return df.repartition(task_count(df), *keys)


def pseudo_random(df: DataFrame, n: int, seq: str = "seq", seed: int = 42) -> DataFrame:
    """Spread rows over ``n`` partitions by a seeded hash of the arrival number.

    Unlike a random number, the hash gives every row the same partition when
    a lost task is recomputed, so retries neither lose nor duplicate rows.
    """
    return df.repartition(n, F.pmod(F.xxhash64(F.col(seq), F.lit(seed)), F.lit(n)))


def even(df: DataFrame, n: int) -> DataFrame:
    """Round-robin rows over ``n`` partitions of near-equal size."""
    return df.repartition(n)
